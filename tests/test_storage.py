"""Stored tables: dense index, versioned replacement, insert-only merges."""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import functions as F

from vaxlake.operators.index import with_row_index
from vaxlake.operators.sinks import replace_indexed
from vaxlake.operators.storage import (
    commit,
    insert_new_keys,
    latest_version,
    read_table,
    upsert,
)


def fresh(scratch, name):
    return os.path.join(scratch, f"{name}-{uuid.uuid4().hex[:8]}")


def test_row_index_is_dense_over_many_partitions(spark, scratch):
    path = fresh(scratch, "idx")
    spark.range(0, 10007, 1, 13).write.parquet(path)
    indexed = with_row_index(spark.read.parquet(path))
    stats = indexed.agg(F.min("index"), F.max("index"), F.countDistinct("index"),
                        F.count(F.lit(1))).first()
    assert tuple(stats) == (0, 10006, 10007, 10007)


def test_replace_indexed_keeps_rows_and_previous_version(spark, scratch):
    path = fresh(scratch, "tbl")
    first = replace_indexed(spark.range(5).toDF("x"), path)
    assert sorted(r["index"] for r in first.collect()) == [0, 1, 2, 3, 4]
    before = latest_version(spark, path)
    second = replace_indexed(spark.range(3).toDF("x"), path)
    assert second.count() == 3
    assert latest_version(spark, path) != before
    assert spark.read.parquet(before).count() == 5


def test_insert_new_keys_is_idempotent(spark, scratch):
    path = fresh(scratch, "merge")
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (3, "c")], "k int, v string")
    insert_new_keys(rows.where("k < 3"), path, ["k"])
    insert_new_keys(rows, path, ["k"])
    stored = insert_new_keys(rows.where("k >= 2"), path, ["k"])
    assert sorted(r.k for r in stored.collect()) == [1, 2, 3]


def test_upsert_replaces_by_key(spark, scratch):
    path = fresh(scratch, "ups")
    upsert(spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"), path, ["k"])
    upsert(spark.createDataFrame([(2, "B"), (3, "c")], "k int, v string"), path, ["k"])
    assert sorted(tuple(r) for r in read_table(spark, path).collect()) == [
        (1, "a"), (2, "B"), (3, "c")]


def test_interrupted_append_adds_no_rows(spark, scratch):
    path = fresh(scratch, "stopped")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    # Files of an append whose job commit never came.
    rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}/attempt=0-stopped")
    assert sorted(r.k for r in insert_new_keys(rows, path, ["k"]).collect()) == [1, 2]
    assert insert_new_keys(rows, path, ["k"]).count() == 2


def test_the_version_committed_last_is_read_whatever_its_id(spark, scratch):
    path = fresh(scratch, "ids")
    for version, n in (("zzz", 1), ("aaa", 2)):
        spark.range(n).write.parquet(f"{path}/v={version}")
        commit(spark, f"{path}/v={version}")
        time.sleep(0.05)
    assert read_table(spark, path).count() == 2
