"""Relational databases as sources and sinks, through Spark's JDBC connector.

A query result is read either as one partition (``query``) or, when a
numeric or date column bounds it, as ``num_partitions`` parallel range reads
(``dbtable`` as a subquery plus ``partitionColumn``), so a large extract is
spread over the executors instead of one connection.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_query(spark: SparkSession, url: str, query: str,
               properties: Mapping[str, str] | None = None,
               partition_column: str | None = None, lower_bound=None, upper_bound=None,
               num_partitions: int | None = None, fetch_size: int = 10000) -> DataFrame:
    """Load the result of ``query`` from the database at ``url``.

    ``properties`` carries user, password, driver and other connector options.
    With ``partition_column`` and both bounds, the read is split into
    ``num_partitions`` ranges of that column; rows outside the bounds are
    still read, by the first and last range.
    """
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", fetch_size)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None:
            raise ValueError("partitioned reads need lower_bound and upper_bound")
        reader = (reader.option("dbtable", f"({query}) q")
                  .option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound))
                  .option("numPartitions", num_partitions or spark.sparkContext.defaultParallelism))
    else:
        reader = reader.option("query", query)
    return reader.load()


def append_table(df: DataFrame, url: str, table: str,
                 properties: Mapping[str, str] | None = None,
                 batch_size: int = 10000) -> None:
    """Append rows to a database table by column name, without an index column."""
    writer = df.write.format("jdbc").mode("append").option("url", url).option(
        "dbtable", table).option("batchsize", batch_size)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
