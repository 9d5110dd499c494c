"""Writes that were stopped half-way leave files without a success marker; a rerun must count each row once."""

import os
from reviewscope.schema import LOAD_ORDER
from reviewscope.sources.store import new_folder
from reviewscope.streaming.changelog import batch_dir, read_batches, write_batch


def interrupt(path):
    os.remove(f"{path.removeprefix('file:')}/_SUCCESS")


def empty_tables(spark):
    return {s.name: spark.createDataFrame([], s.struct) for s in LOAD_ORDER}


def one_state(spark, name="lamps"):
    """Empty tables but for one category, made up for the test."""
    tables = empty_tables(spark)
    spec = LOAD_ORDER[0]
    return spec, tables | {spec.name: spark.createDataFrame([(name,) * len(spec.columns)], spec.struct)}


def test_an_interrupted_batch_is_not_read_and_is_written_anew(spark):
    log = new_folder(spark, "log")
    rows = spark.range(3)
    write_batch(rows, log, 0)
    write_batch(rows, log, 1)
    interrupt(batch_dir(log, 1))
    assert read_batches(spark, log, rows.schema).count() == 3
    write_batch(rows, log, 1)
    write_batch(rows, log, 1)
    found = read_batches(spark, log, rows.schema).collect()
    assert sorted((r.batch_id, r.id) for r in found) == [(b, i) for b in (0, 1) for i in range(3)]
