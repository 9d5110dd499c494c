import os

import pytest

#: Rows made up for the tests: nulls, empty texts, ties, repeats, long words and characters of several bytes.
ODD_TEXTS = [
    (1, "the quick brown fox jumps over the lazy dog and runs far away"),
    (2, "The quick brown fox jumps over the lazy dog and runs far away"),
    (2, "The quick brown fox jumps over the lazy dog and runs far away"),
    (3, None), (4, ""), (5, " \n\t "), (6, "one"), (7, "One"), (8, "two words"),
    (9, "é ü 漢字 🎉 naïve space   wide"), (10, "x" * 5000 + " tail"), (None, "no id at all"), (11, "a b c " * 700),
    (12, "it's  3.14 <|endoftext|> don't\r\nstop\x0b\x0c end"),
]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Documents with the odd texts, and columns whose names the operators also use."""
    rows = [(doc_id, text, ("b", None, "a")[i % 3], i, "mine", 0.5) for i, (doc_id, text) in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size long, node string, rank double").repartition(3)


@pytest.fixture(scope="session")
def tables_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def documents(spark, tables_dir):
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


@pytest.fixture(scope="session")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
