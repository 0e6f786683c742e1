"""Exact copies of documents, found by a stream whose keyed state never expires.

Files of documents are read as a stream. The state store on disk keeps one entry
per digest: how many texts had it, and the id and place (file and row) of the one
that stays. Files that arrive later continue the same state. Equal digests are only
hits: the texts behind them are compared byte for byte with the text at the kept
place, and texts that merely share a digest are told apart.

Everything runs in built-in functions; a group of copies is counted within each
task before its rows meet.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxlake.llm.common import stored
from vaxlake.session import run_dir

# State lies on disk, and a task closes its part when it ends: few parts are open at once.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _texts(documents: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """(doc_id, file, row, text, digest) of rows read from files; null text is empty."""
    # Batch and streaming reads write the start of a local path in different ways.
    file = F.regexp_replace("_metadata.file_path", ":/+", ":/")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return documents.select(F.col("doc_id").cast("long"), file.alias("file"),
                            F.col("_metadata.row_index").alias("row"), text.alias("text"),
                            digest(text).alias("digest"))


def follow_copies(spark: SparkSession, path: str, checkpoint: str,
                  digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Take in all files at ``path`` that ``checkpoint`` has not seen; return its state.

    One row per digest: (digest, last, n_rows), where ``last`` is the doc_id, file
    and row of the document that stays, the greatest in that order.
    """
    # A pattern that matches the path alone lets a stream read a single file, too.
    files = spark.readStream.schema(spark.read.parquet(path).schema).parquet(f"{path[:-1]}[{path[-1]}]")
    seen = _texts(files, digest).groupBy("digest").agg(
        F.max(F.struct("doc_id", "file", "row")).alias("last"), F.count("*").alias("n_rows"))
    before = {key: spark.conf.get(key, None) for key in STATE_SETTINGS}
    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        query = (seen.writeStream.outputMode("update").format("noop").option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    query.awaitTermination()
    return spark.read.format("statestore").load(checkpoint).select(
        "key.digest", F.col("value.max").alias("last"), F.col("value.count").alias("n_rows"))


def copy_groups(spark: SparkSession, path: str, checkpoint: str | None = None,
                digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Each document at ``path`` with its group of equal texts.

    Returns doc_id, keep_id (the greatest doc_id of the group), group_size, kept and
    digest. Exactly one row of each group is kept, also where rows repeat a doc_id;
    rows without doc_id stay only if their whole group has none. Null text equals
    empty text; an empty table gives no rows. With the ``checkpoint`` of an earlier
    call for the same folder, only files added since then go through the stream.
    """
    checkpoint = checkpoint or run_dir(spark, "copies-state")
    groups = stored(follow_copies(spark, path, checkpoint, digest), "copies")
    rows = _texts(spark.read.parquet(path), digest)
    at_place = (F.col("file") == F.col("last.file")) & (F.col("row") == F.col("last.row"))

    hits = stored(rows.join(groups.where("n_rows > 1"), "digest")
                  .select("digest", "text", at_place.alias("located")), "copies")
    mixed = stored(hits.groupBy("digest", "text").agg(F.bool_or("located").alias("located"))
                   .where("not located").select("digest").distinct(), "copies")
    columns = ["doc_id", F.col("last.doc_id").alias("keep_id"), F.col("n_rows").alias("group_size"),
               at_place.alias("kept"), "digest"]
    if mixed.isEmpty():
        return rows.drop("text").join(groups, "digest").select(*columns)
    apart = rows.join(mixed, "digest", "left_semi")
    texts = apart.groupBy("digest", "text").agg(
        F.max(F.struct("doc_id", "file", "row")).alias("last"), F.count("*").alias("n_rows"))
    return (rows.drop("text").join(groups.join(mixed, "digest", "left_anti"), "digest").select(*columns)
            .union(apart.join(texts, ["digest", "text"]).select(*columns)))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the document that stays of its group of equal texts."""
    return copy_groups(spark, f"{folder}/documents.parquet").select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
