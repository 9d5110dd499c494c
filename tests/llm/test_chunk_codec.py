import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reviewscope.llm import chunk_codec
from reviewscope.llm.words import Texts

PIECES = ["a", "b", "the ", " ", "  ", "\n", "'s", "'re", "'", "é", "漢", "🎉", "<|endoftext|>", "<|endof", "text|>", "<|", "|>", "12", "!!", "\t",
          "Hello", "x" * 20, " ", "\r\n", "ll"]


@pytest.mark.parametrize("cut_bits", [2, 4, 10])
def test_ids_and_texts_equal_the_library(tokenizer_file, monkeypatch, cut_bits):
    """Random texts made up for the test; with few cut bits, chunks are only some bytes long and joins are everywhere."""
    monkeypatch.setattr(chunk_codec, "CUT_BITS", cut_bits)
    library, codec = Tokenizer.from_file(tokenizer_file), chunk_codec.ChunkCodec(tokenizer_file, most_ids=5_000)
    some = random.Random(cut_bits)
    for _ in range(5):
        texts = ["".join(some.choice(PIECES) for _ in range(some.randint(0, 150))) for _ in range(200)] * 2
        ids, before = codec.encode(Texts(pa.array(texts)))
        expected = [x.ids for x in library.encode_batch(texts, add_special_tokens=False)]
        assert [ids[a:b].tolist() for a, b in zip(before, before[1:])] == expected
        assert chunk_codec._strings(codec.decode(ids, before)) == [library.decode(x, skip_special_tokens=False) for x in expected]


def test_a_shared_passage_is_encoded_once(tokenizer_file):
    codec = chunk_codec.ChunkCodec(tokenizer_file)
    some = random.Random(0)
    passage = " ".join("".join(some.choices("abcdefgh", k=5)) for _ in range(4_000))
    codec.encode(Texts(pa.array([f"first {passage}"])))
    known = len(codec.known)
    codec.encode(Texts(pa.array([f"another beginning {passage} and end"])))
    assert known > 10 and len(codec.known) <= known + 3  # only the chunks at the two ends differ


def test_round_trip_of_odd_documents(spark, odd_documents, tokenizer_file):
    encoded = chunk_codec.encode_documents(odd_documents, tokenizer_file)
    decoded = chunk_codec.decode_documents(encoded, tokenizer_file)
    original = odd_documents.withColumn("text", F.coalesce("text", F.lit("")))
    assert sorted(decoded.select(original.columns).collect(), key=str) == sorted(original.collect(), key=str)
    assert chunk_codec.encode_documents(odd_documents.limit(0), tokenizer_file).count() == 0


def test_ids_that_make_no_text(spark, tokenizer_file):
    """Null and unknown ids stand for nothing, and half a character is replaced."""
    half = Tokenizer.from_file(tokenizer_file).encode("漢", add_special_tokens=False).ids[0]
    ids = spark.createDataFrame([(1, None), (2, []), (3, [999_999]), (4, [half])], "doc_id long, ids array<int>")
    assert {r.doc_id: r.text for r in chunk_codec.decode_documents(ids, tokenizer_file).collect()} == {1: "", 2: "", 3: "", 4: "�"}
