"""Link documents whose sets of word runs have a high Jaccard similarity, and find the linked groups.

Each set is hashed into groups, and the group counts make it a point. The sum of
the smaller counts of two points bounds the overlap of their sets, and so does
the sum of a point's counts and the upper corner of a box of points, which is
what an R-tree over the points prunes by. Surviving pairs are compared exactly.

Points that cannot be linked never meet in a task. Two linked sets differ in
few elements, so with a few more groups than that, some group is the same in
both: documents that share such a group form a neighbourhood, and a tree is
built for each neighbourhood, or for pairs of parts of a very large one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.llm.chunks import chunk_texts, rows_of, text_chunks
from reviewscope.llm.words import Texts, frees_memory, hash_runs, hash_windows, mix, slices
from reviewscope.operators.components import connected_components
from reviewscope.sources.store import spool

DIMENSIONS = 64
LEAF = 64
#: Elements that are compared at once.
VERIFIED = 1 << 20
#: Sets whose sizes lie between two neighbouring powers of this share a number of groups.
SIZE_STEP = 1.5
_TEXT_BITS = 21
_ODD = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: Texts, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``width`` words; shorter texts are one run."""
    starts, ends, before = texts.words()
    words = hash_runs(texts.data, starts, ends)
    runs = hash_windows(words, width)
    for a, b in zip(before[:-1].tolist(), before[1:].tolist()):
        if b - a >= width:
            run = np.sort(runs[a:b - width + 1])
            new = np.ones(len(run), bool)
            np.not_equal(run[1:], run[:-1], out=new[1:])
            yield run[new]
        else:
            yield hash_windows(words[a:b], b - a) if b > a else np.zeros(0, np.uint64)


def set_name(members: np.ndarray) -> int:
    """One number for a whole set; equal sets have equal numbers."""
    return int(mix(mix(members).sum(keepdims=True) + np.array([len(members)], np.uint64) * _ODD).view(np.int64)[0])


def shared_groups(members: np.ndarray, percent: int) -> np.ndarray:
    """Keys such that two different sets at ``percent`` or more have one in common.

    Sets of s and t elements that are linked differ in at most
    (s + t) (100 - percent) / (100 + percent). Sets of similar sizes are dealt into
    the same groups, more than they may have differences. A set that may have d
    differences to a partner shares all but d of its groups with it, so the first
    d + 1 of them, in one order for all sets, are enough as keys. Groups of many
    elements come first, since unlike sets rarely share one. Linked sets without a
    common key would both have no more than d groups; such sets get one more key
    that they all share.
    """
    keys = []
    size = len(members)
    largest = size * 100 // percent  # of the sets that can be linked with this one
    step = int(np.floor(np.log(size) / np.log(SIZE_STEP) + 1e-9)) if size else 0
    while size and SIZE_STEP ** step <= size * 100 / percent + 1e-6:
        end = int(np.ceil(SIZE_STEP ** (step + 1)))
        most = end * 2 * (100 - percent) // (100 + percent)
        if most:
            differences = (size + min(largest, end)) * (100 - percent) // (100 + percent)
            groups = most * 5 // 4 + 6
            group = (members >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)  # ascending, as members are
            first = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
            salt = mix(np.array([step + 1], np.uint64) * _ODD)
            key = mix(np.add.reduceat(mix(members), first) + mix(group[first] + salt))
            keys.append(key[np.lexsort((key, first - np.append(first[1:], size)))[:differences + 1]])
            if len(first) <= differences:
                keys.append(salt)
        step += 1
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def _described(chunks: DataFrame, width: int, percent: int) -> DataFrame:
    """Each text's place in the chunks (``text_id``), set size, set name (``node``) and keys."""
    @frees_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            sizes, names, keys, seen = [], [], [], set()
            for members in shingle_sets(chunk_texts(row, lower=True), width):
                name = set_name(members) if len(members) else None
                sizes.append(len(members))
                names.append(name)
                keys.append(shared_groups(members[:0] if name in seen else members, percent))  # a set needs its keys once
                seen.add(name)
            bounds = np.cumsum([0, *map(len, keys)])
            ids = (row["chunk"] << _TEXT_BITS) + np.arange(len(sizes))
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(names, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.concatenate(keys).view(np.int64)))],
                names=["doc_id", "text_id", "n_shingles", "node", "keys"])

    return spool(chunks.mapInArrow(run, "doc_id long, text_id long, n_shingles long, node long, keys array<long>"))


def neighbours(keyed: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) that connect all nodes with a common key, one fewer than the nodes of a key.

    Rows are dealt out by ranges of key and node, so a very frequent key is
    spread over tasks; each range also reports its two ends to be connected.
    """
    @frees_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = node = None
        first = True
        for batch in batches:
            if not batch.num_rows:
                continue
            keys, nodes = (batch.column(n).to_numpy() for n in ("key", "node"))
            if first:
                yield pa.RecordBatch.from_pydict({"key": keys[:1], "a": nodes[:1], "b": nodes[:1]})
                first = False
            else:
                keys, nodes = np.append(key, keys), np.append(node, nodes)
            near = np.flatnonzero((keys[1:] == keys[:-1]) & (nodes[1:] != nodes[:-1]))
            yield pa.RecordBatch.from_pydict({"key": keys[near], "a": nodes[near], "b": nodes[near + 1]})
            key, node = keys[-1], nodes[-1]
        if not first:
            yield pa.RecordBatch.from_pydict({"key": [key], "a": [node], "b": [node]})

    found = spool(keyed.repartitionByRange("key", "node").sortWithinPartitions("key", "node")
                       .mapInArrow(run, "key long, a long, b long").distinct())
    ends = found.filter("a = b").groupBy("key").agg(F.sort_array(F.collect_set("a")).alias("ends"))  # two for each range
    ends = ends.select(F.explode(F.arrays_zip(F.expr("slice(ends, 1, size(ends) - 1)").alias("a"),
                                              F.expr("slice(ends, 2, size(ends) - 1)").alias("b"))).alias("pair")).select("pair.a", "pair.b")
    return found.filter("a <> b").select("a", "b").unionByName(ends)


class CountTree:
    """An R-tree over the group counts of sets; a leaf is a box around ``LEAF`` points of similar size."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        points = np.array([np.bincount((s & np.uint64(DIMENSIONS - 1)).astype(np.int64), minlength=DIMENSIONS) for s in sets])
        self.order = np.lexsort((*points.T[:4], self.sizes))
        self.place = np.argsort(self.order)
        self.sorted_sizes = self.sizes[self.order]
        self.points = np.ascontiguousarray(points[self.order].T.astype(np.min_scalar_type(int(points.max()))))
        self.corners = np.maximum.reduceat(self.points, np.arange(0, len(sets), LEAF), axis=1)

    def candidates(self, i: int, percent: int) -> np.ndarray:
        """Entries before i in the order whose sizes and counts allow a similarity of ``percent`` to it."""
        end = int(self.place[i])
        begin = int(np.searchsorted(self.sorted_sizes, -(-self.sizes[i] * percent // 100)))

        def allowed(points: np.ndarray, sizes: np.ndarray) -> np.ndarray:
            shared = np.minimum(points, self.points[:, end:end + 1]).sum(0, dtype=np.int32)
            return np.flatnonzero((100 + percent) * shared.astype(np.int64) >= percent * (sizes + self.sizes[i]))

        leaf, last = begin // LEAF, -(-end // LEAF)
        leaves = leaf + allowed(self.corners[:, leaf:last], self.sorted_sizes[leaf * LEAF:last * LEAF:LEAF])
        if begin >= end or not len(leaves):
            return self.order[:0]
        inside = (leaves[:, None] * LEAF + np.arange(LEAF)).ravel()  # only boxes that allow a link are opened
        inside = inside[(inside >= begin) & (inside < end)]
        return self.order[inside[allowed(self.points[:, inside], self.sorted_sizes[inside])]]


def link_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Verified links that connect all sets that any links connect."""
    tree, label, links = CountTree(sets), np.arange(len(sets)), []
    members = np.unique(np.concatenate(sets), return_inverse=True)[1]
    start = np.cumsum(tree.sizes) - tree.sizes
    marked = np.zeros(len(members), bool)
    for i in tree.order.tolist():
        found = tree.candidates(i, percent)
        found = found[label[found] != label[i]]
        own = members[start[i]:start[i] + tree.sizes[i]]
        marked[own] = True
        some = max(1, VERIFIED // (2 * len(own)))  # candidates are of about this size
        for at in range(0, len(found), some):
            part = found[at:at + some]
            size = tree.sizes[part]
            before = np.cumsum(size) - size
            shared = np.add.reduceat(marked[members[np.repeat(start[part] - before, size) + np.arange(size.sum())]], before, dtype=np.int64)
            linked = part[100 * shared >= percent * (size + len(own) - shared)]
            labels, first = np.unique(label[linked], return_index=True)
            links += [(i, int(j)) for j in linked[first][labels != label[i]]]
            label[np.isin(label, labels)] = label[i]
        marked[own] = False
    return links


def _send_texts(left: pa.Table, right: pa.Table) -> pa.Table:
    """The texts of a chunk that are wanted, once for each cell that wants them."""
    row = next(rows_of(left.to_batches()), None)
    if row is None or not right.num_rows:
        return right.select(["place", "p", "q", "node"]).slice(0, 0).append_column("text", pa.array([], pa.binary()))
    texts = chunk_texts(row, lower=True)
    at = right.column("text_id").to_numpy() & ((1 << _TEXT_BITS) - 1)
    data = [texts.data[texts.bounds[i]:texts.bounds[i + 1]].tobytes() for i in at.tolist()]
    return right.select(["place", "p", "q", "node"]).append_column("text", pa.array(data, pa.binary()))


def _links_in_neighbourhoods(chunks: DataFrame, wanted: DataFrame, width: int, percent: int, most_members: int) -> DataFrame:
    """Links (``a``, ``b``) between the sets of each neighbourhood (``place``, ``node``, ``n_shingles``, ``text_id``).

    A neighbourhood with more than ``most_members`` shingles is cut into parts,
    and every two parts meet in a task of their own.
    """
    sizes = wanted.groupBy("place").agg(F.ceil(F.sum("n_shingles") / most_members).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    cells = (wanted.join(sizes, "place").withColumn("part", part)
                   .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
                   .select("place", F.least("part", "other").alias("p"), F.greatest("part", "other").alias("q"), "node", "text_id",
                           F.shiftright("text_id", _TEXT_BITS).alias("chunk")))
    sent = (chunks.groupBy("chunk").cogroup(cells.groupBy("chunk"))
                  .applyInArrow(_send_texts, "place long, p int, q int, node long, text binary"))

    @frees_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, names, sets = None, [], []

        def links() -> pa.RecordBatch:
            found = np.array(link_sets(sets, percent), np.int64).reshape(-1, 2)
            own = np.array(names, np.int64)
            return pa.RecordBatch.from_pydict({"a": own[found[:, 0]], "b": own[found[:, 1]]})

        for batch in batches:
            for some in slices(batch, "text"):
                keys = zip(*(some.column(n).to_pylist() for n in ("place", "p", "q")))
                for key, node, members in zip(keys, some.column("node").to_pylist(), shingle_sets(Texts(some.column("text")), width)):
                    if key != cell:
                        if len(sets) > 1:
                            yield links()
                        cell, names, sets = key, [], []
                    names.append(node)
                    sets.append(members)
        if len(sets) > 1:
            yield links()

    keys = ["place", "p", "q"]
    return sent.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, "a long, b long")


def similar_groups(documents: DataFrame, width: int = 5, percent: int = 80, most_members: int = 2_000_000) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest doc_id linked to it over any steps.

    Documents link when their sets of ``width``-word runs have a Jaccard
    similarity of at least ``percent`` hundredths. A document without words has
    an empty set and is linked with nothing. Rows that repeat a doc_id are
    documents of their own; a null doc_id is larger than all others. Columns other than
    ``doc_id`` and ``text`` play no part.
    """
    chunks = text_chunks(documents)
    described = _described(chunks, width, percent)
    nodes = described.filter("node IS NOT NULL").groupBy("node").agg(F.min("text_id").alias("text_id"), F.max("n_shingles").alias("n_shingles"))
    places = connected_components(neighbours(described.select(F.explode("keys").alias("key"), "node")))
    wanted = spool(places.withColumnRenamed("component", "place").join(nodes, "node"))
    links = _links_in_neighbourhoods(chunks, wanted, width, percent, most_members)
    groups = spool(connected_components(links))
    rows = (described.select("doc_id", "n_shingles", "node").join(groups, "node", "left")
                     .withColumn("component", F.coalesce("component", "node")))
    smallest = rows.filter("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return rows.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"))


def keep_one_per_group(documents: DataFrame, **options) -> DataFrame:
    """One document of each group of documents that are linked over any steps: one with the smallest doc_id.

    Every row is a document of its own, also if its doc_id is repeated or null;
    a null doc_id is larger than all others.
    """
    numbered = spool(documents.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("row")))
    groups = similar_groups(numbered.select(F.col("number").alias("doc_id"), "row.text"), **options)
    members = spool(groups.select(F.col("doc_id").alias("number"), F.col("component_id").alias("component"))
                          .join(numbered.select("number", "row.doc_id"), "number"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "number"))
    kept = members.groupBy("component").agg(first.alias("kept"), F.count("*").alias("size")).filter("size > 1")
    dropped = spool(members.join(kept, "component").filter("number != kept.number").select("number"))
    return numbered.join(dropped, "number", "left_anti").select("row.*")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of the documents table that share nine tenths of their three-word runs."""
    return similar_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"), width=3, percent=90)
