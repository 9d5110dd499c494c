"""The trie of conversations that start with the same turns, with figures for each node.

In the order of their turns, the conversations below a node follow each other.
So they are sorted into shards cut at splitter conversations, and a node that no
splitter passes through lies in one shard, which finishes it. The trie of the
splitters' paths is the skeleton: it is small and sent to all tasks. Shards report
partial figures for its nodes, and these are added up afterwards.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewscope.sources.store import spool

#: Bytes of a turn's digest.
DIGEST = 16
#: A splitter is cut to so many turns, so the skeleton has no more than this for each shard.
SPLITTER_TURNS = 256
#: Conversations looked at to place one splitter.
LOOKED_AT = 8
#: Ids of conversations that end at a skeleton node travel as texts of about this many ids.
LISTED = 50_000

NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
#: ``key`` marks nodes of the skeleton, ``parent_key`` nodes right below one, and ``ends`` a list of conversations ending at one.
_PARTIAL = f"{NODE}, key binary, parent_key binary, chars long, shard int, part int, ends string"
_TYPES = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
_SCHEMA = pa.schema([(name, _TYPES[kind]) for name, kind in map(str.split, _PARTIAL.split(", "))])


def conversation_paths(conversations: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id`` and its ``turns`` in order, each a digest of role and text, and the text's length.

    Turns are ordered by ``turn``, null first, ties by role and digest. A null role or text is
    empty. Rows without a ``conv_id`` belong to no conversation. A conversation takes
    about 20 bytes for each turn, whatever the length of its texts.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.substring(F.sha2(F.concat(F.length(role), F.lit(":"), role, text).cast("binary"), 256), 1, 2 * DIGEST))
    turn = F.struct("turn", role.alias("role"), digest.alias("digest"), F.length(text).alias("chars"))
    return (conversations.filter("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
                         .select("conv_id", F.expr("transform(turns, t -> struct(t.digest, t.chars))").alias("turns")))


def _shared(a: bytes, b: bytes) -> int:
    """The number of turns that two paths start with in common."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n // DIGEST
    low, high = 0, n // DIGEST  # the first low turns are equal, the first high ones are not
    while high - low > 1:
        middle = (low + high) // 2
        if a[low * DIGEST:middle * DIGEST] == b[low * DIGEST:middle * DIGEST]:
            low = middle
        else:
            high = middle
    return low


def _splitters(paths: DataFrame, shards: int) -> list[tuple[bytes, int]]:
    """Evenly spaced conversations, by path and id, of a few that a hash of the id picks."""
    every = max(1, paths.count() // (shards * LOOKED_AT))
    some = (paths.filter(F.pmod(F.xxhash64("conv_id"), F.lit(every)) == 0)
                 .select(F.substring("path", 1, SPLITTER_TURNS * DIGEST), "conv_id").collect())  # LOOKED_AT for each shard
    some = sorted((bytes(path), conv_id) for path, conv_id in some)
    return sorted({some[i * len(some) // shards] for i in range(1, shards)}) if some else []


class _Node:
    """A node on the path of the conversation at hand."""

    __slots__ = ("chars", "first", "n", "children", "leaves", "saved", "ends", "listed", "waiting")

    def __init__(self, chars: int):
        self.chars, self.first, self.n, self.children, self.leaves, self.saved = chars, None, 0, 0, 0, 0
        self.ends, self.listed = hashlib.sha256(), []  # conversations that end here: hashed, or listed for the skeleton
        self.waiting: list[dict] = []  # finished children, which lack this node's smallest conversation


def _key(path: bytes) -> bytes:
    return hashlib.blake2b(path, digest_size=16).digest()


class _Shard:
    """Finishes the nodes of one shard from its conversations in order of path and id."""

    def __init__(self, number: int, splitters: list[tuple[bytes, int]]):
        self.number, self.borders = number, [s[0] for s in splitters[max(0, number - 1):number + 1]]
        self.path, self.open, self.parts = b"", [_Node(0)], 0
        self.skeleton = 0  # depth down to which the open nodes are part of the skeleton
        self.rows: list[dict] = []

    def add(self, path: bytes, chars: list[int], conv_id: int) -> None:
        depth = len(path) // DIGEST
        if path != self.path:
            self.close(_shared(path, self.path))
            self.open += [_Node(x) for x in chars[len(self.open) - 1:]]
            self.path, self.skeleton = path, max((_shared(path, b) for b in self.borders), default=0)
        node = self.open[-1]
        node.n += 1
        node.first = conv_id if node.first is None else min(node.first, conv_id)
        if depth > self.skeleton:
            node.ends.update(f"{',' if node.n > 1 else ''}{conv_id}".encode())
        else:
            node.listed.append(conv_id)
            if len(node.listed) == LISTED:
                self.list_ends(node, depth)

    def list_ends(self, node: _Node, depth: int) -> None:
        self.rows.append({"key": _key(self.path[:depth * DIGEST]), "shard": self.number, "part": self.parts, "ends": ",".join(map(str, node.listed))})
        node.listed, self.parts = [], self.parts + 1

    def end(self) -> list[dict]:
        """The last rows, after the last conversation."""
        self.close(-1)
        return self.rows

    def close(self, depth: int) -> None:
        """Finish the open nodes below ``depth``."""
        while len(self.open) - 1 > depth:
            self.finish(self.open.pop(), len(self.open))

    def finish(self, node: _Node, depth: int) -> None:
        row = {"conv_id": node.first, "depth": depth, "n_convs": node.n, "n_children": node.children}
        if depth <= self.skeleton:  # other shards may add to it, and to what lies above
            if node.listed:
                self.list_ends(node, depth)
            above = _key(self.path[:(depth - 1) * DIGEST]) if depth else None
            self.rows.append(row | {"key": _key(self.path[:depth * DIGEST]), "parent_key": above, "chars": node.chars,
                                    "n_leaves": node.leaves, "saved_tokens": node.saved})
            return
        above = self.open[-1]
        node.leaves += not node.children
        node.saved += (node.n - 1) * node.chars
        row |= {"n_leaves": node.leaves, "saved_tokens": node.saved, "ends_sha256": node.ends.hexdigest()}
        self.rows += [child | {"parent_conv_id": node.first} for child in node.waiting]
        if depth - 1 > self.skeleton:
            above.waiting.append(row)
        else:
            self.rows.append(row | {"parent_key": _key(self.path[:(depth - 1) * DIGEST])})
        above.n += node.n
        above.first = node.first if above.first is None else min(above.first, node.first)
        above.children += 1
        above.leaves += node.leaves
        above.saved += node.saved


def _finished_shards(batches: Iterator[pa.RecordBatch], splitters: list[tuple[bytes, int]]) -> Iterator[pa.RecordBatch]:
    """Turns conversations sorted by shard, path and id into finished nodes and partial figures of the skeleton."""
    shard = None
    for batch in batches:
        for number, path, chars, conv_id in zip(*(batch.column(n).to_pylist() for n in ("shard", "path", "chars", "conv_id"))):
            if shard is None or shard.number != number:
                if shard:
                    yield pa.RecordBatch.from_pylist(shard.end(), _SCHEMA)
                shard = _Shard(number, splitters)
            shard.add(path, chars, conv_id)
            if len(shard.rows) >= 10_000:
                yield pa.RecordBatch.from_pylist(shard.rows, _SCHEMA)
                shard.rows = []
    if shard:
        yield pa.RecordBatch.from_pylist(shard.end(), _SCHEMA)


def _hashed_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each key over its listed conversations, which come in order, a bounded part at a time."""
    key, hashed = None, None
    for batch in batches:
        found = []
        for new, ends in zip(batch.column("key").to_pylist(), batch.column("ends").to_pylist()):
            if new != key:
                found += [(key, hashed.hexdigest())] if hashed else []
                key, hashed = new, hashlib.sha256(ends.encode())
            else:
                hashed.update(f",{ends}".encode())
        yield _digests(found)
    if hashed:
        yield _digests([(key, hashed.hexdigest())])


def _digests(found: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([k for k, _ in found], pa.binary()), pa.array([h for _, h in found], pa.string())],
                                      names=["key", "ends_sha256"])


def _add_up(skeleton: pa.Table) -> pa.Table:
    """Complete the nodes of the skeleton, from the deepest up to the root."""
    rows = {r["key"]: r for r in skeleton.to_pylist()}
    for row in sorted(rows.values(), key=lambda r: -r["depth"]):
        row["n_leaves"] += not row["n_children"]
        row["saved_tokens"] += (row["n_convs"] - 1) * row["chars"]
        if row["depth"]:
            above = rows[row["parent_key"]]
            above["conv_id"] = min(x for x in (above["conv_id"], row["conv_id"]) if x is not None)
            above["n_children"] += 1
            for name in ("n_convs", "n_leaves", "saved_tokens"):
                above[name] += row[name]
    for row in rows.values():
        row["parent_conv_id"] = rows[row["parent_key"]]["conv_id"] if row["depth"] else None
    return pa.Table.from_pylist([*rows.values()], skeleton.schema)


def trie_nodes(paths: DataFrame) -> DataFrame:
    """One row per node of the trie of conversations given as :func:`conversation_paths` gives them.

    A node stands for the conversations that start with the same ``depth`` turns; the
    root, at depth 0, stands for all of them, also those without turns. Columns:
    ``conv_id``, the smallest of these conversations, and that of the node above; their
    number ``n_convs``; nodes right below; leaves at or below the node;
    ``saved_tokens``, the characters that the subtree holds once instead of once per
    conversation; and a digest of the ids of conversations that end at the node.
    Without conversations there is no node.
    """
    spark = paths.sparkSession
    paths = spool(paths.select("conv_id", F.expr("unhex(array_join(transform(turns, t -> hex(t.digest)), ''))").alias("path"), F.expr("turns.chars").alias("chars")))
    splitters = spark.sparkContext.broadcast(_splitters(paths, int(spark.conf.get("spark.sql.shuffle.partitions"))))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = zip(batch.column("path").to_pylist(), batch.column("conv_id").to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([bisect_right(splitters.value, x) for x in places], pa.int32())],
                                             names=["conv_id", "path", "chars", "shard"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _finished_shards(batches, splitters.value)

    dealt = paths.mapInArrow(deal, "conv_id long, path binary, chars array<int>, shard int")
    nodes = spool(dealt.repartition("shard").sortWithinPartitions("shard", "path", "conv_id").mapInArrow(run, _PARTIAL))
    ends = (nodes.filter("ends IS NOT NULL").select("key", "shard", "part", "ends").repartition("key").sortWithinPartitions("key", "shard", "part")
                 .mapInArrow(_hashed_ends, "key binary, ends_sha256 string"))
    figures = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    partial = (nodes.filter("key IS NOT NULL AND ends IS NULL").groupBy("key", "parent_key", "depth", "chars")
                    .agg(F.min("conv_id").alias("conv_id"), F.lit(None).cast("long").alias("parent_conv_id"), *figures))
    skeleton = spool(partial.groupBy().applyInArrow(_add_up, partial.schema))  # SPLITTER_TURNS nodes for each shard at most
    names = [column.split()[0] for column in NODE.split(", ")]
    above = skeleton.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("_above"))
    finished = (nodes.filter("key IS NULL").join(F.broadcast(above), "parent_key", "left")
                     .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_above")))
    complete = skeleton.join(ends, "key", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)))
    return finished.select(*names).unionByName(complete.select(*names))


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """The nodes of the trie of ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``); see :func:`trie_nodes`."""
    return trie_nodes(conversation_paths(conversations))
