"""Sinks that replace a stored table with a result carrying a 0-based index."""

from __future__ import annotations

from pyspark.sql import DataFrame

from vaxlake.operators.index import with_row_index
from vaxlake.operators.storage import (
    commit,
    new_version_id,
    read_table,
    version_path,
)


def replace_indexed(df: DataFrame, table_path: str, index: str = "index") -> DataFrame:
    """Replace a stored table with ``df`` plus a dense 0-based ``index``.

    The rows are first written to a staging folder, so the numbering pass reads
    a fixed input whose partitions are identical on every evaluation; the
    numbered rows become the table's new committed version. Returns the stored
    table.
    """
    spark = df.sparkSession
    version = new_version_id()
    staging = f"{table_path.rstrip('/')}/_staging/{version}"
    df.write.mode("errorifexists").parquet(staging)
    numbered = with_row_index(spark.read.parquet(staging), index)
    target = version_path(table_path, version)
    numbered.write.mode("errorifexists").parquet(target)
    commit(spark, target)
    return read_table(spark, table_path)
