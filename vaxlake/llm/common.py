"""Helpers shared by the corpus operators: stored tables, Arrow blocks, components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxlake.session import run_dir

BLOCK_BYTES = 16 << 20


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A table of the data folder."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Cuts the lineage: later steps read finished files that every executor can
    reach, so a lost executor costs no recomputation of earlier steps.
    """
    path = run_dir(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hash_share(column: str, divisor: int) -> Column:
    """crc32 of the column's text form, modulo ``divisor``; null counts as ''."""
    text = F.coalesce(F.col(column).cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % divisor


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that ``column`` holds about ``limit`` bytes in each.

    A single longer value still gets a block of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.binary_length(batch.column(column)).fill_null(0)
        part = np.cumsum(sizes.to_numpy(zero_copy_only=False)) // limit
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        starts[0] = 0
        for a, b in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(a, b - a)


def local_forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spanning stars of the graph with edges (a, b): (vertex, least vertex reachable).

    Repeated hooking to the smaller root and pointer jumping, all in numpy.
    """
    nodes, flat = np.unique(np.concatenate([a, b]), return_inverse=True)
    u, v = flat[: len(a)], flat[len(a):]
    root = np.arange(len(nodes))
    while len(u):
        np.minimum.at(root, np.maximum(u, v), np.minimum(u, v))
        while True:
            jumped = root[root]
            if np.array_equal(jumped, root):
                break
            root = jumped
        u, v = root[u], root[v]
        open_ = u != v
        u, v = u[open_], v[open_]
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def _forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            a, b = local_forest(batch.column(0).to_numpy(), batch.column(1).to_numpy())
            yield pa.record_batch({"a": a, "b": b})


def components(edges: DataFrame, job: str) -> DataFrame:
    """Connected components of the edges (a, b), both long and not null.

    Returns (node, component_id) for each vertex that is not the least of its
    component; component_id is that least vertex. Alternates the large-star and
    small-star steps, which halve the depth of every tree each time and never
    list the pairs within a component. Each step is stored, so vertices of high
    degree meet their minimum in a join that adaptive execution can split.
    """
    step = stored(edges.select("a", "b").where("a <> b").mapInArrow(_forests, "a long, b long")
                  .distinct(), job)
    while not _are_stars(step):
        both = step.union(step.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = stored(both.groupBy("a").agg(F.min("b").alias("m"))
                       .select("a", F.least("a", "m").alias("m")), job)
        large = stored(both.where("b > a").join(least, "a")
                       .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct(), job)
        down = stored(large.groupBy("a").agg(F.min("b").alias("m")), job)
        small = large.join(down, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        step = stored(small.union(down.select("a", F.col("m").alias("b"))).distinct(), job)
    return step.select(F.col("a").alias("node"), F.col("b").alias("component_id"))


def _are_stars(edges: DataFrame) -> bool:
    """True if every vertex has one parent and no parent has a parent."""
    parents = edges.select(F.col("b").alias("a")).distinct()
    return (edges.groupBy("a").count().where("count > 1").isEmpty()
            and edges.join(parents, "a", "left_semi").isEmpty())


def whole_groups(batches: Iterator[pa.RecordBatch], key: str = "bucket",
                 least: int = 100_000) -> Iterator[pa.Table]:
    """Join batches sorted by ``key`` into tables that never split a key's rows.

    Each table has about ``least`` rows, or one larger group.
    """
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        last = int(np.flatnonzero(keys != keys[-1])[-1]) + 1 if keys[0] != keys[-1] else 0
        if held and not last and held[-1].column(key)[-1].as_py() != keys[-1]:
            if rows >= least:
                yield pa.Table.from_batches(held)
                held, rows = [], 0
        elif last and rows + last >= least:
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held, rows, batch = [], 0, batch.slice(last)
        held.append(batch)
        rows += batch.num_rows
    if held:
        yield pa.Table.from_batches(held)
