"""Each text operator against a plain version of what it returns, on odd rows and on the smallest tables."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reviewscope.llm import language_model, mixing, nearest, packing, private_data, quality, similar, token_files
from reviewscope.sources.store import new_folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def rows(df, *columns):
    return [tuple(row) for row in df.select(*columns).collect()]


def in_order(found):
    return sorted(found, key=lambda row: tuple((x is None, str(type(x)), x) if x is not None else (True, "", 0) for x in row))


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(params=["odd", "table"])
def texts(request, odd_documents, documents):
    return odd_documents if request.param == "odd" else documents


def encoded(tokenizer_file, text):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_files_return_every_text(spark, texts, tokenizer_file):
    path = new_folder(spark, "tokens")
    token_files.write_token_files(texts, path, tokenizer_file)
    found = sorted((r.start, r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in token_files.read_token_files(spark, path).collect())
    ordered = sorted(rows(texts, "doc_id", "text"), key=lambda r: (r[0] is None, r[0] or 0, r[1] or ""))
    at = 0
    for (start, doc_id, ids), (want_id, text) in zip(found, ordered, strict=True):
        want = [*encoded(tokenizer_file, text), 0]
        assert (start, doc_id, ids) == (at, want_id, want)
        at += len(want)


def test_packed_sequences_hold_every_piece_without_gaps(texts, tokenizer_file):
    found = packing.pack_documents(texts, tokenizer_file, capacity=64).collect()
    want = []
    for doc_id, text in rows(texts, "doc_id", "text"):
        ids = [*encoded(tokenizer_file, text), 2]
        first = len(ids) - (-(-len(ids) // 64) - 1) * 64
        cuts = [0, *range(first, len(ids) + 1, 64)]
        want += [(doc_id, i, a, b - a, crc(ids[a:b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    assert in_order((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found) == in_order(want)
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    assert len(sequences) <= math.ceil(sum(r.length for r in found) / 64 * 1.05) + 1


def test_mix_comes_near_its_targets(texts):
    found = mixing.mixed_sizes(texts).collect()
    sizes, taken, target = Counter(), Counter(), {}
    for r in found:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.taken <= 3 * r.size and r.taken % max(r.size, 1) == 0
    assert sum(sizes.values()) == sum(len(WORD.findall(t or "")) for _, t in rows(texts, "doc_id", "text"))
    assert in_order(map(tuple, found)) == in_order(map(tuple, mixing.mixed_sizes(texts).collect()))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    left, open_ = float(sum(sizes.values())), set(order)
    want = {}
    while open_:
        level = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if weights[s] * level > 3 * sizes[s]}
        for s in full or open_:
            want[s] = 3.0 * sizes[s] if full else weights[s] * level
            left -= want[s] if full else 0
        open_ = open_ - full if full else set()
    assert target == pytest.approx(want)
    largest = max(r.size for r in found)
    assert all(abs(taken[s] - target[s]) <= largest for s in order)


def test_a_long_document_leaves_room_for_those_that_fit(spark):
    sizes = {0: 20_000, **dict.fromkeys(range(1, 401), 50)}
    made = [(i, "long", "w " * n) for i, n in sizes.items()] + [(1000 + i, "other", "w " * 50) for i in range(1000)]
    documents = spark.createDataFrame(made, "doc_id long, source string, text string")
    for seed in range(40):  # until the long document is drawn early
        draws = rows(documents.filter("source = 'long'").select("doc_id", mixing._draw(seed).alias("draw")), "draw", "doc_id")
        if [i for _, i in sorted(draws)].index(0) < 20:
            break
    found = mixing.mixed_sizes(documents, weights=(1, 8), seed=seed).filter("source = 'long'").collect()
    assert abs(sum(r.taken for r in found) - found[0].target) <= 25


def test_documents_are_drawn_as_often_as_their_probability_says(spark):
    """Words made up for the test: short and long texts in one source, of which a part is wanted once more."""
    made = [(i, "a" if i % 4 else "b", "w " * (20 if i % 3 else 1000)) for i in range(20_000)]
    documents = spark.createDataFrame(made, "doc_id long, source string, text string").repartition(8)
    plan, fillers, sizes = mixing.sampling_plan(documents)
    found = (mixing._copies(sizes, plan, fillers).groupBy("source", "size")
             .agg(F.avg(F.col("copies") - F.col("whole")).alias("drawn"), F.avg("probability").alias("probability"), F.count("*").alias("n")).collect())
    chances = {(r.source, r.size): r.probability for r in found}
    for r in found:
        assert abs(r.drawn - r.probability) < 5 * (r.probability * (1 - r.probability) / r.n) ** 0.5 + 0.01, r
    assert any(chances[s, 1000] > chances[s, 20] + 0.02 for s in "ab")


def test_mixed_documents_repeat_as_planned(texts):
    plan = Counter()
    for r in mixing.mixed_sizes(texts).collect():
        plan[r.doc_id] += r.copies
    mixed = mixing.mix_sources(texts)
    assert mixed.columns == texts.columns
    assert Counter(r.doc_id for r in mixed.select("doc_id").collect()) == +plan


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80), (2, 50)])
def test_similar_groups_lose_no_link(texts, width, percent):
    docs = []
    for doc_id, text in rows(texts, "doc_id", "text"):
        w = WORD.findall(lower(text))
        docs.append((doc_id, {tuple(w[i:i + width]) for i in range(len(w) - width + 1)} or ({tuple(w)} if w else set())))
    label = list(range(len(docs)))
    for i, (_, a) in enumerate(docs):
        for j, (_, b) in enumerate(docs[:i]):
            if a and b and label[i] != label[j] and 100 * len(a & b) >= percent * len(a | b):
                label = [label[i] if x == label[j] else x for x in label]
    smallest = {x: min((d for (d, _), y in zip(docs, label) if x == y and d is not None), default=None) for x in label}
    want = [(d, len(s), smallest[x]) for (d, s), x in zip(docs, label)]
    assert in_order(rows(similar.similar_groups(texts, width, percent), "doc_id", "n_shingles", "component_id")) == in_order(want)


def test_large_neighbourhoods_are_cut_and_linked_the_same(documents):
    one = similar.similar_groups(documents, 3, 60)
    cut = similar.similar_groups(documents, 3, 60, most_members=300)
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, cut.collect()))


def test_one_copy_stays_when_ids_repeat_or_are_missing(spark):
    copies = {text: " ".join(f"{text}{i}" for i in range(30)) for text in "abcd"}
    made = [(7, "a"), (3, "a"), (3, "a"), (None, "a"), (None, "b"), (None, "b"), (3, "c"), (9, "d"), (None, "d")]
    documents = spark.createDataFrame([(i, copies[text], text) for i, text in made], "doc_id long, text string, name string")
    kept = similar.keep_one_per_group(documents)
    assert kept.columns == documents.columns
    assert in_order(rows(kept, "name", "doc_id")) == [("a", 3), ("b", None), ("c", 3), ("d", 9)]


def test_scores_follow_the_training_counts(texts):
    found = language_model.score_texts(texts).collect()
    docs = [(d, [*WORD.findall(lower(t)), None], d is not None and zlib.crc32(str(d).encode()) % 5 == 1) for d, t in rows(texts, "doc_id", "text")]
    counts = Counter(w for _, words, held in docs if not held for w in words)
    total, distinct = sum(counts.values()), len(counts)
    want = [(d, held, len(ws), sum(counts[w] > 0 for w in ws), total,
             round(sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in ws), 4)) for d, ws, held in docs]
    assert in_order((*r[:5], round(r.base_score, 4)) for r in found) == in_order(want)
    assert all(r.score < 0 for r in found)


def test_model_predicts_held_out_texts_better_than_single_words(documents):
    held = [r for r in language_model.score_texts(documents).collect() if r.held_out]
    assert sum(r.score for r in held) > 0.95 * sum(r.base_score for r in held)


def test_nearest_vectors_equal_all_inner_products(spark):
    rng = np.random.default_rng(5)
    values = [(i, [float(x) for x in rng.normal(size=8)]) for i in range(600)]
    values += [(600 + i, values[i][1]) for i in range(20)]
    values += [(700, None), (701, [float("nan")] * 8), (702, [0.5] * 3), (None, [1.0] * 8), (703, []), (704, [0.0] * 8)]
    df = spark.createDataFrame(values, "vec_id long, vector array<double>").repartition(3)
    found = nearest.nearest_vectors(df, df.filter("vec_id % 100 = 0"), k=5).collect()
    good = {i: np.floor(1024 * np.array(v)).astype(int) for i, v in values if i is not None and v and all(map(math.isfinite, v))}
    want = []
    for q in (i for i in good if i % 100 == 0):
        scores = sorted((-int(good[q] @ v), i) for i, v in good.items() if i != q and len(v) == len(good[q]))[:5]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in found) == sorted(want)


def base_spans(text):
    """The personal data that needs no context, by the plain patterns."""
    def luhn(s):
        return sum(sum(divmod(int(x) * (1 + i % 2), 10)) for i, x in enumerate(reversed(s))) % 10 == 0
    checks = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
              ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(x) <= 255 for x in s.split("."))),
              ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= len(re.sub("[ -]", "", s)) <= 19 and luhn(re.sub("[ -]", "", s))),
              ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(re.sub("[^0-9]", "", s)) <= 15)]
    found = [(m.start(), k, m.end(), kind) for k, (kind, pattern, good) in enumerate(checks) for m in re.finditer(pattern, text) if good(m[0])]
    return [(kind, a, b) for a, _, b, kind in sorted(found)]


def test_personal_data_equals_the_plain_patterns(spark, documents):
    # Made up for the test: no real person, card or account.
    made = ["", None, "a@b.co, x.y+z@mail.example.org!", "@@ a@b a@b. .@x.y.z a@b.c@d.e", "1.2.3.4 1.2.3.4.5 256.1.1.1 001.02.3.4 1.2.3.4.5.6.7.8",
            "4111 1111 1111 1111 and 4111-1111-1111-1112", "+1 (555) 010-9999 +12 3 +49.30.1234567", "é🎉 a@b.co 漢字 10.0.0.1", "9" * 3000,
            "call 555-010-1234 or account GB82 WEST 1234 5698 7654 32"]
    df = documents.select("doc_id", "text").unionByName(spark.createDataFrame([(10_000_000 + i, t) for i, t in enumerate(made)], "doc_id long, text string"))
    texts = dict(rows(df, "doc_id", "text"))
    for r in private_data.personal_data(df).collect():
        want = base_spans(texts[r.doc_id] or "")
        listed = ",".join(f"{k}:{a}:{b}" for k, a, b in want)
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest(), (r.spans, listed)
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(sum(k == kind for k, *_ in want) for kind in ("email", "ip", "card", "phone"))
        assert {f"{k}:{a}:{b}" for k, a, b in want} <= set(r.spans.split(",")) | {""}


def found_pieces(text, kind):
    return [text[a:b] for a, k, b in private_data.find_spans(text)[1] if private_data.KINDS[k] == kind]


@pytest.mark.parametrize("after", ["", " BIC", " 2024", " BIC ABCD 2024", ".", " BE68 5390 0754 7034"])
def test_account_numbers_end_at_their_length(after):
    # Example numbers for documentation: no real accounts.
    for account in ("BE68 5390 0754 7034", "BE68539007547034", "ES91 2100 0418 4502 0005 1332", "PL61 1090 1014 0000 0712 1981 2874",
                    "DE89 3704 0044 0532 0130 00", "NO93 8601 1117 947"):
        assert found_pieces(f"Pay to {account}{after}", "account")[0] == account


def test_a_nearby_word_is_enough_for_an_account_number():
    # Made up for the test: the check digits are wrong.
    assert found_pieces("my account is BE00 5390 0754 7034 BIC", "account") == ["BE00 5390 0754 7034"]
    assert found_pieces("the part is BE00 5390 0754 7034 BIC", "account") == []


def test_checks_and_nearby_words_add_up():
    # Made up for the test.
    word = private_data._ACCOUNT_WORD
    plain, named, other = (private_data.score(f"{before} X", len(before) + 1, word) for before in ("see", "iban", "invoice"))
    assert other < plain < private_data.LEAST < named < private_data.score("iban X", 5, word, checked=True)
    assert found_pieces("invoice phone 555-010-1234", "national_phone") and not found_pieces("invoice 555-010-1234", "national_phone")


def test_access_keys_are_found_whole():
    # Made up for the test: no real keys.
    for key in ("abcdefgh" * 40 + "1", "x" * 70 + "7" + "y" * 300, "wJalrXUtn/K7MDENG/bPxRfi+CYEXAMPLE/KEYab", "/abc+" * 5 + "12==",
                "eyJhbGciOiJub25lIn0.eyJzdWIiOiIxMjM0In0.c2lnbmF0dXJl_-x9"):
        for before, after in (("secret: ", ""), ("API_KEY=", " and more"), ('token = "', '"'), ("the password is here, key: ", "."),
                              ("secret: the_name_of_the_longest_token: ", "")):
            assert found_pieces(before + key + after, "access_key") == [key]
    assert found_pieces("secret: " + "abcdefgh" * 40, "access_key") == []


def test_masked_texts_hold_no_personal_data(odd_documents, documents):
    masked = private_data.mask_personal_data(documents)
    assert masked.columns == documents.columns and masked.count() == documents.count()
    assert not [t for _, t in rows(masked, "doc_id", "text") if t and any(k == "email" for k, *_ in base_spans(t))]
    assert in_order(rows(private_data.mask_personal_data(odd_documents), "doc_id", "text")) == in_order(rows(odd_documents, "doc_id", "text"))


def test_quality_figures_equal_a_plain_count(texts):
    want = []
    for doc_id, text in rows(texts, "doc_id", "text"):
        text = text or ""
        words = WORD.findall(text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        times = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
        want.append((doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed))
    found = quality.judge_documents(texts)
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert in_order(rows(found, *columns)) == in_order(want)
    assert found.filter("kept AND base_failed").isEmpty()


def test_quality_agrees_with_labels(spark, tables_dir, documents):
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    judged = quality.judge_documents(documents).join(labels, "doc_id").select("kept", "quality_label" if "quality_label" in labels.columns else labels["quality"]).collect()
    assert sum(bool(kept) == bool(label) for kept, label in judged) > 0.7 * len(judged)


@pytest.mark.parametrize("operator", [
    similar.similar_groups, similar.keep_one_per_group, language_model.score_texts, mixing.mixed_sizes, mixing.mix_sources,
    private_data.personal_data, private_data.mask_personal_data, quality.judge_documents, quality.keep_good_documents])
def test_empty_tables_give_empty_results(documents, operator):
    assert operator(documents.limit(0)).count() == 0


def test_pieces_are_packed_where_they_lie(documents, tokenizer_file):
    plan = packing.pack_documents(documents.repartition(3), tokenizer_file, with_ids=True)._jdf.queryExecution().executedPlan().toString()
    shuffled = [line for line in plan.splitlines() if "Exchange" in line and "BroadcastExchange" not in line]
    assert shuffled and all("ids" not in line and "rangepartitioning" not in line for line in shuffled)


def test_equal_values_are_counted_across_calls():
    values, met = np.random.default_rng(1).integers(0, 9, 300), np.zeros(9, np.int64)
    found = np.concatenate([packing.count_equal(part, met) for part in np.split(values, [0, 7, 150])])
    assert found.tolist() == [int((values[:i] == x).sum()) for i, x in enumerate(values)]
