import random

import pyarrow as pa
import pytest

from reviewscope.llm.periodic import periodic_runs, strongest, text_runs
from reviewscope.llm.words import Texts


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Runs by brute force: for each period, all stretches equal to themselves one period before."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        at = period
        while at < len(words):
            end = at
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - at + period >= max(6, 4 * period):
                found.setdefault((at - period, end), period)
            at = end + 1
    return sorted(((a, b - a, p) for (a, b), p in found.items()), key=lambda r: (r[0], r[2]))


def random_text(some: random.Random) -> str:
    words = [some.choice("abc"[:some.randint(1, 3)]) for _ in range(some.randint(0, 40))]
    period = [some.choice("abcd") for _ in range(some.randint(1, 13))]
    loop = (period * 12)[:some.randint(2, 12) * len(period) // 2]
    return " ".join((words + loop + words[:some.randint(0, 9)]) * some.choice([1, 1, 5]))


@pytest.mark.parametrize("seed", range(5))
def test_runs_equal_brute_force(seed):
    some = random.Random(seed)
    texts = [random_text(some) for _ in range(400)]
    for text, found in zip(texts, text_runs(Texts(pa.array(texts)))):
        assert [tuple(run) for run in found.tolist()] == plain_runs(text.split()), text


def test_runs_stay_within_their_text():
    assert [len(x) for x in text_runs(Texts(pa.array(["a a a", "a a a", "", "a a a a a a"])))] == [0, 0, 0, 1]


def test_strongest_compares_exactly():
    assert strongest([[0, 9_007_199_254_740_993, 3], [5, 9_007_199_254_740_992, 3], [9, 6, 1]]) == [0, 9_007_199_254_740_993, 3]
    assert strongest([[4, 8, 2], [4, 12, 3], [9, 4, 1]]) == [4, 8, 2]
    assert strongest([]) is None


def test_odd_documents(spark, odd_documents):
    found = periodic_runs(odd_documents)
    assert found.columns == ["doc_id", "source", "size", "node", "rank", "runs", "strongest", "collapsed"]
    by_size = {row["size"]: row for row in found.collect()}
    loop = by_size[12]  # "a b c " 700 times
    assert loop.collapsed == "a b c" and loop.strongest == (0, 2100, 3) and loop.runs == [(0, 2100, 3)]
    assert all(row.runs == [] and row.strongest is None for size, row in by_size.items() if size != 12)
    assert [by_size[k].collapsed for k in (3, 4, 5)] == ["", "", ""]
    assert periodic_runs(odd_documents.limit(0)).count() == 0
