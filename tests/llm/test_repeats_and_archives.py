"""Repeated passages against a set of all windows, and web archives against the pages written to them."""

import base64
import hashlib

from pyspark.sql import functions as F

from reviewscope.llm.repeats import LENGTH, remove_repeats, repeated_windows
from reviewscope.llm.web_archive import GAP, HTTP_HEAD, MAGIC, payload_digest, read_archive, write_archive
from reviewscope.sources.store import new_folder


def plain_removal(docs):
    seen, out = set(), []
    for doc_id, text in sorted(docs):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - LENGTH + 1):
            window = data[at:at + LENGTH]
            if window in seen:
                gone[at:at + LENGTH] = b"\1" * LENGTH
            seen.add(window)
        out.append((doc_id, len(data), bytes(x for x, g in zip(data, gone) if not g)))
    return out


def test_repeats_equal_a_plain_search(spark, documents):
    # Texts made up for the test: short periods, exact lengths around the window, several bytes per character.
    made = ["abc" * 35, "abc" * 40, "x" * 5000, None, "", "q" * 99, "q" * 100, "zq" + "q" * 100, "é漢字🎉" * 30, "é漢字🎉" * 30, "ab" * 51,
            "0123456789" * 10 + "abcdefghijklmnopqrstuvwxyz" * 4 + "0123456789" * 10]
    rows = [(10_000_000 + i, text) for i, text in enumerate(made)]
    df = documents.select("doc_id", "text").unionByName(spark.createDataFrame(rows, "doc_id long, text string"))
    found = remove_repeats(df).select("doc_id", "n_bytes", "kept").collect()
    assert sorted((d, n, bytes(kept)) for d, n, kept in found) == plain_removal([tuple(r) for r in df.collect()])


def test_merged_shards_find_what_one_shard_finds():
    strings = [(f"{i % 7} some words that fill the text {i % 3} " * 6).encode() for i in range(60)]
    one, many = (repeated_windows(strings, size) for size in (1 << 20, 300))
    assert [w.tolist() for w in one] == [w.tolist() for w in many]
    assert sum(map(len, one)) > 0


def test_archives_return_pages_and_ignore_records_inside_payloads(spark):
    # A record made up for the test that lies inside the payload of others.
    inner = MAGIC + "WARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 62" + GAP + HTTP_HEAD + "xxx" + GAP
    pages = [(1, "a"), (2, "a"), (3, None), (4, ""), (5, "before " + inner + " after"), (6, MAGIC), (7, MAGIC * 2 + "é" + GAP), (8, GAP), (9, inner)]
    df = spark.createDataFrame([(i, "u\r\nX: y", html) for i, html in pages], "page_id long, url string, html string").repartition(3)
    path = new_folder(spark, "warc")
    write_archive(df, path)
    largest = {html or "": i for i, html in pages}
    want = []
    for i, html in pages:
        data, stored = (html or "").encode(), largest[html or ""]
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        want.append((i, len(data), digest, "response" if stored == i else "revisit", None if stored == i else stored))
    assert sorted(map(tuple, read_archive(spark, path).collect())) == want


def test_a_payload_is_hashed_once(spark):
    digest = spark.range(3).select(F.when(F.col("id") > 1, payload_digest(F.col("id").cast("string"))).alias("digest"))
    assert digest._jdf.queryExecution().optimizedPlan().toString().count("sha1(") == 1
    assert digest.collect()[2].digest == base64.b32encode(hashlib.sha1(b"2").digest()).decode()
