"""Write pages to WARC files and read them back, trusting no boundary that the chain of records does not reach.

A file is split at every place that looks like the start of a record, also
inside payloads. Each such candidate names its successor by its own length.
Only candidates reached from the start of the file along these links are
records, which pointer jumping finds in a number of steps that grows with the
logarithm of the chain.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewscope.sources.store import new_folder, spool

MAGIC = "WARC/1.1\r\n"
GAP = "\r\n\r\n"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + GAP


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base32."""
    def base32(digest: Column) -> Column:
        fives = [F.lpad(F.conv(F.substring(digest, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
        return F.translate(F.upper(F.concat(*fives)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")

    # As an array's element the digest is computed once, not for each of its eight parts.
    return F.transform(F.array(F.sha1(payload.cast("binary"))), base32)[0]


def write_archive(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write a WARC record for each row of ``pages`` (``page_id``, ``url``, ``html``) into new files at ``path``.

    Of pages with the same payload of at least ``least_bytes``, the one with
    the largest page_id is stored and the others refer to it. Rows that repeat
    that page_id are all stored. A null payload is empty; a null id is smaller than all
    others and a null url is left out.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("payload"), payload_digest(payload).alias("digest"))
    copies = (rows.filter(F.octet_length("payload") >= least_bytes).groupBy("digest")
                  .agg(F.max("page_id").alias("stored"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"))
    rows = rows.join(spool(copies), "digest", "left")
    revisit = F.col("stored").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("stored"))
    block = F.concat(F.lit(HTTP_HEAD), F.when(revisit, "").otherwise(F.col("payload")))

    def name(number: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(number).cast("string"), F.lit("")), F.lit(">"))

    headers = [("WARC-Type", F.when(revisit, "revisit").otherwise("response")), ("WARC-Record-ID", name("page_id")),
               ("WARC-Target-URI", F.regexp_replace("url", r"\s", "%20")), ("WARC-Date", F.lit("1970-01-01T00:00:00Z")),
               ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")), ("WARC-Refers-To", F.when(revisit, name("stored"))),
               ("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
               ("Content-Type", F.lit("application/http;msgtype=response")), ("Content-Length", F.octet_length(block).cast("string"))]
    lines = F.concat_ws("\r\n", *[F.concat(F.lit(f"{key}: "), value) for key, value in headers])
    record = F.concat(F.lit(MAGIC), lines, F.lit(GAP), block)
    rows.select(record.alias("value")).write.option("lineSep", GAP).text(path)


def reachable(successors: np.ndarray) -> np.ndarray:
    """Flags of the entries on the chain that starts at entry 0; each names a later entry, or their number for the end."""
    n = len(successors)
    jump = np.append(successors, n)
    reached = np.zeros(n + 1, bool)
    reached[0] = True
    while True:
        reached[jump[reached]] = True
        if (jump == n).all():
            return reached[:n]
        jump = jump[jump]


def _owners(candidates: pa.Table) -> pa.Table:
    """For one file, the record in which each candidate lies: itself if it is a record."""
    candidates = candidates.sort_by("start")
    start, end = (candidates.column(n).to_numpy() for n in ("start", "end"))
    after = np.searchsorted(start, end)
    exact = (end > start) & ((after == len(start)) | (start[np.minimum(after, len(start) - 1)] == end))
    whole = int(candidates.column("start")[-1].as_py() + candidates.column("size")[-1].as_py())
    exact &= (after < len(start)) | (end == whole)
    kept = reachable(np.where(exact, after, len(start)))
    owner = start[np.maximum.accumulate(np.where(kept, np.arange(len(start)), 0))]
    return pa.Table.from_pydict({"file": candidates.column("file"), "start": start, "owner": owner})


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the WARC files at ``path``: its page, type, and the size and digest of its full payload.

    Text that only looks like a record inside a payload stays part of it. A
    chain that breaks off ends at its last record.
    """
    pieces = (spark.read.option("lineSep", MAGIC).text(path)
                   .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                           F.monotonically_increasing_id().alias("row"), "value"))
    head = F.substring_index("value", GAP, 1)
    rest = F.substring(F.col("value"), F.length(head) + 5, F.length("value"))
    length = F.regexp_extract(head, r"(?i)(?:^|\r\n)Content-Length: *([0-9]{1,18})", 1).try_cast("long")
    http = F.length(F.substring_index(rest, GAP, 1)) + 5
    inside = F.substring(rest, http, F.length(rest) - http - 3)
    whole = F.octet_length(rest) == length + 4
    found = spool(pieces.select(
        "file", "block", "row", F.octet_length("value").alias("length"), head.alias("head"),
        (F.octet_length(head) + 4 + length + 4).alias("record"), F.when(whole, F.octet_length(inside)).alias("payload_bytes"),
        F.when(whole, payload_digest(inside)).alias("payload_digest")))
    # A file starts with a magic, so its first piece is the empty text before it.
    in_block = Window.partitionBy("file", "block").orderBy("row")
    sizes = found.groupBy("file", "block").agg(F.sum(F.col("length") + len(MAGIC)).alias("bytes"))
    before = sizes.withColumn("before", F.sum("bytes").over(Window.partitionBy("file").orderBy("block")) - F.col("bytes")).drop("bytes")
    placed = (found.join(before, ["file", "block"])
                   .withColumn("start", F.col("before") + F.sum(F.col("length") + len(MAGIC)).over(in_block) - F.col("length") - 2 * len(MAGIC))
                   .withColumn("size", F.col("length") + len(MAGIC)))
    placed = spool(placed.filter("start >= 0").drop("before", "length"))
    ends = placed.select("file", "start", "size", F.coalesce(F.col("start") + len(MAGIC) + F.col("record"), F.lit(-1)).alias("end"))
    owned = spool(placed.join(ends.groupBy("file").applyInArrow(_owners, "file string, start long, owner long"), ["file", "start"]))
    records = owned.filter("start = owner")
    torn = spool(owned.filter("start <> owner").select("file", "owner").distinct())
    if not torn.isEmpty():
        # Payloads that contain the magic are put together again from all their pieces.
        parts = owned.join(torn, ["file", "owner"], "left_semi").select("file", "row", "owner", "start")
        texts = (pieces.join(parts, ["file", "row"]).groupBy("file", "owner")
                       .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("start", "value"))), lambda x: x["value"]), MAGIC).alias("value")))
        joined = texts.select("file", F.col("owner").alias("start"), F.octet_length(inside).alias("_bytes"), payload_digest(inside).alias("_digest"))
        records = (records.join(joined, ["file", "start"], "left")
                          .withColumn("payload_bytes", F.coalesce("_bytes", "payload_bytes")).withColumn("payload_digest", F.coalesce("_digest", "payload_digest")))

    def header(name: str, value: str) -> Column:
        return F.regexp_extract("head", rf"(?i)(?:^|\r\n){name}: *{value}", 1)

    records = spool(records.select(
        header("WARC-Record-ID", "<urn:page:(-?[0-9]+)>").try_cast("long").alias("page_id"), F.col("payload_bytes").cast("long").alias("payload_bytes"),
        "payload_digest", header("WARC-Type", "([a-z]+)").alias("record_type"),
        header("WARC-Refers-To", "<urn:page:(-?[0-9]+)>").try_cast("long").alias("refers_to"),
        header("WARC-Payload-Digest", "sha1:([A-Z2-7]+)").alias("named_digest")))
    stored = (records.filter("record_type = 'response'").groupBy(F.col("payload_digest").alias("named_digest"))
                     .agg(F.max("payload_bytes").alias("stored_bytes")))
    revisits = records.filter("record_type = 'revisit'").join(stored, "named_digest", "left").select(
        "page_id", F.col("stored_bytes").alias("payload_bytes"), F.col("named_digest").alias("payload_digest"), "record_type", "refers_to")
    return records.filter("record_type <> 'revisit'").select(revisits.columns).unionByName(revisits)


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the pages table as WARC files and return the records read back from them."""
    path = new_folder(spark, "warc")
    write_archive(spark.read.parquet(f"{tables_dir}/pages.parquet"), path)
    return read_archive(spark, path)
