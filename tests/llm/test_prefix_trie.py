import hashlib
import random

import pytest

from reviewscope.llm import prefix_trie as trie


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Every node by brute force: all prefixes of all conversations in one dictionary."""
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    out = []
    for path, own in members.items():
        below = [p for p in members if p[:len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(q[:-1] == p for q in members if q)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(path))
        out.append((min(own), len(path), min(members[path[:-1]]) if path else None, len(own), len(children), len(leaves), saved,
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def nodes(df) -> list[tuple]:
    return sorted((tuple(row) for row in df.collect()), key=str)


def rows(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    return [(c, i, role, text) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]


SCHEMA = "conv_id long, turn long, role string, text string"


@pytest.mark.parametrize("seed", range(3))
def test_nodes_equal_brute_force_over_many_shards(spark, seed, monkeypatch):
    """Random chats made up for the test, with a large group of equal ones that splitters cut through."""
    monkeypatch.setattr(trie, "LISTED", 7)
    some = random.Random(seed)
    chats = {c: [(some.choice("ua"), some.choice(["x", "yé", "zzz"])) for _ in range(some.choice([1, 2, 2, 5]))] for c in range(90)}
    chats.update({c: chats[7] for c in range(30, 70)})
    df = spark.createDataFrame(rows(chats), SCHEMA).repartition(4)
    assert nodes(trie.prefix_trie(df)) == plain_trie(chats)


def test_a_splitter_cut_short_changes_no_node(spark, monkeypatch):
    monkeypatch.setattr(trie, "SPLITTER_TURNS", 2)
    chats = {c: [("u", "same")] * (c % 9 + 1) for c in range(40)}
    assert nodes(trie.prefix_trie(spark.createDataFrame(rows(chats), SCHEMA))) == plain_trie(chats)


def test_odd_rows(spark):
    """Nulls, repeated turn numbers, a row without a conversation, a very long text and a clashing column."""
    found = spark.createDataFrame(
        [(1, None, None, None, 5), (1, 0, "u", "hi", 5), (1, 0, "u", "hi", 5), (2, 3, "", "", 5), (None, 0, "u", "lost", 5), (3, 1, "a", "x" * 100_000, 5)],
        f"{SCHEMA}, depth long")
    chats = {1: [("", ""), ("u", "hi"), ("u", "hi")], 2: [("", "")], 3: [("a", "x" * 100_000)]}
    assert nodes(trie.prefix_trie(found)) == plain_trie(chats)
    assert trie.prefix_trie(found.limit(0)).count() == 0


def test_conversations_without_turns_end_at_the_root(spark):
    paths = trie.conversation_paths(spark.createDataFrame(rows({1: [("u", "a")]}), SCHEMA))
    empty = paths.selectExpr("conv_id + 1 AS conv_id", "slice(turns, 1, 0) AS turns")
    assert nodes(trie.trie_nodes(paths.union(empty))) == plain_trie({1: [("u", "a")], 2: []})
