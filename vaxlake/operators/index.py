"""A dense 0-based row index without moving every row into one partition.

Each row gets ``offset(partition) + position within partition``: the rows per
partition are counted (one small row per partition), turned into running
offsets, and joined back by partition id. The input must be deterministic
across its two evaluations, so callers pass a DataFrame read back from
storage (a written or checkpointed table).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_row_index(df: DataFrame, name: str = "index") -> DataFrame:
    """Add ``name``: 0..n-1, each once. ``df`` must re-read identically."""
    tagged = df.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id())
    # monotonically_increasing_id puts the partition id in the upper 31 bits
    # and the row's position in the lower 33.
    position = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).cast("long")).select("_pid", "_offset")
    # One row per input partition: a proven small side.
    return (tagged.join(F.broadcast(offsets), "_pid")
                  .withColumn(name, (F.col("_offset") + position).cast("long"))
                  .drop("_pid", "_mid", "_offset"))
