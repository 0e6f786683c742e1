"""Stored tables with all-or-nothing replacement and insert-only merges.

A stored table is a folder of versions, ``<table>/v=<id>/``. A version is
visible to readers only once its ``_COMMITTED`` marker exists, and the marker
is written after every file of the version is in place. Replacing a table
therefore never exposes a half-written result and never loses the previous
one when a job fails. Several tables can share one version id and be
committed together (see ``vaxlake.plans.load``).
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MARKER = "_COMMITTED"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def touch(spark: SparkSession, path: str) -> None:
    fs, p = _hadoop_path(spark, path)
    fs.create(p, True).close()


def make_folder(spark: SparkSession, path: str) -> str:
    """Create the folder unless it exists; return its path."""
    fs, p = _hadoop_path(spark, path)
    fs.mkdirs(p)
    return path


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def new_version_id() -> str:
    """Sortable, unique version id: milliseconds since epoch plus randomness."""
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def version_path(table_path: str, version: str) -> str:
    return f"{table_path.rstrip('/')}/v={version}"


def commit(spark: SparkSession, path: str) -> None:
    """Make a fully written version visible."""
    touch(spark, f"{path.rstrip('/')}/{MARKER}")


def is_committed(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path.rstrip('/')}/{MARKER}")


def is_written(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished its job commit."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def latest_version(spark: SparkSession, table_path: str) -> str | None:
    """Path of the version committed last, whatever its id, or None."""
    committed = []
    for v in list_children(spark, table_path):
        candidate = f"{table_path.rstrip('/')}/{v}"
        if v.startswith("v=") and is_committed(spark, candidate):
            fs, marker = _hadoop_path(spark, f"{candidate}/{MARKER}")
            committed.append((fs.getFileStatus(marker).getModificationTime(), v, candidate))
    return max(committed)[2] if committed else None


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when any parquet data file lies below ``path``."""
    fs, p = _hadoop_path(spark, path)
    files = fs.listFiles(p, True)
    while files.hasNext():
        if files.next().getPath().getName().endswith(".parquet"):
            return True
    return False


def finished_attempt(spark: SparkSession, folder: str) -> str | None:
    """The first write attempt below ``folder`` that completed, or None.

    Writes that may be repeated after a failure go to a fresh
    ``attempt=<id>`` folder each time; an attempt counts once Spark's job
    commit has left its ``_SUCCESS`` marker. Unfinished attempts are never read
    and never deleted.
    """
    for child in sorted(c for c in list_children(spark, folder) if c.startswith("attempt=")):
        candidate = f"{folder.rstrip('/')}/{child}"
        if is_written(spark, candidate):
            return candidate
    return None


def write_once(df: DataFrame, folder: str, partition_by: str | None = None) -> str:
    """Write ``df`` below ``folder`` unless an earlier attempt finished; return
    the finished attempt's path. ``partition_by`` names a column to partition
    the files by."""
    spark = df.sparkSession
    done = finished_attempt(spark, folder)
    return done if done is not None else write_attempt(df, folder, partition_by)


def write_attempt(df: DataFrame, folder: str, partition_by: str | None = None) -> str:
    """Write ``df`` as a new attempt below ``folder`` and return its path."""
    target = f"{folder.rstrip('/')}/attempt={new_version_id()}"
    writer = df.write.mode("errorifexists")
    if partition_by is not None:
        writer = writer.partitionBy(partition_by)
    writer.parquet(target)
    return target


def replace_table(df: DataFrame, table_path: str) -> str:
    """Write ``df`` as the new version of a stored table and commit it."""
    spark = df.sparkSession
    target = version_path(table_path, new_version_id())
    df.write.mode("errorifexists").parquet(target)
    commit(spark, target)
    return target


def replace_tables(tables: Mapping[str, DataFrame], folder: str) -> str:
    """Write several tables as one new version of ``folder`` and commit them together.

    Each lies in a subfolder of its name; readers see all of them or none.
    """
    target = version_path(folder, new_version_id())
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{target}/{name}")
        spark = df.sparkSession
    commit(spark, target)
    return target


def read_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest committed version of a stored table."""
    latest = latest_version(spark, table_path)
    if latest is None:
        raise FileNotFoundError(f"no committed version under {table_path}")
    return spark.read.parquet(latest)


def insert_new_keys(rows: DataFrame, table_path: str, key: Sequence[str],
                    partition_by: tuple[str, Column] | None = None) -> DataFrame:
    """Merge ``rows`` into an append-only stored table by ``key``.

    Only keys not stored yet are appended, once each, so merging the same rows
    again, in any split or order, adds nothing. Each append is an attempt of its
    own below ``table_path`` and counts once it has finished, so one that was
    interrupted leaves no rows. With ``partition_by`` = (name, expression of the
    key columns), the files are partitioned by that column and only the stored
    partitions that the incoming rows touch are read for the comparison. Assumes
    a single writer at a time.
    """
    spark = rows.sparkSession
    fresh = rows.dropDuplicates(list(key))
    name = partition_by[0] if partition_by is not None else None
    if partition_by is not None:
        fresh = fresh.withColumn(*partition_by)
    stored = appended(spark, table_path, fresh)
    if name is not None:
        # As literals the touched partitions prune the scan; a partition column has few values.
        touched = [r[0] for r in fresh.select(name).distinct().collect()]
        stored = stored.where(F.col(name).isin(touched))
    write_attempt(fresh.join(stored.select(*key), list(key), "left_anti"), table_path, name)
    return appended(spark, table_path, fresh)


def appended(spark: SparkSession, table_path: str, like: DataFrame) -> DataFrame:
    """All finished appends of a table with the columns of ``like``."""
    paths = [f"{table_path.rstrip('/')}/{c}" for c in list_children(spark, table_path)
             if c.startswith("attempt=")]
    paths = [p for p in paths if is_written(spark, p) and has_data_files(spark, p)]
    if not paths:
        return spark.createDataFrame([], like.schema)
    return (spark.read.schema(like.schema).option("basePath", table_path).parquet(*paths)
            .select(*like.columns))


def upsert(rows: DataFrame, table_path: str, key: Sequence[str]) -> DataFrame:
    """Replace stored rows by key with ``rows`` and add new keys, as a new version."""
    spark = rows.sparkSession
    latest = latest_version(spark, table_path)
    merged = rows
    if latest is not None:
        kept = spark.read.parquet(latest).join(rows.select(*key), list(key), "left_anti")
        merged = kept.unionByName(rows)
    replace_table(merged, table_path)
    return read_table(spark, table_path)
