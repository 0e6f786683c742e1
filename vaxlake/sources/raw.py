"""Raw sheet tables: one parquet table per sheet, read with explicit schemas.

Column names are matched after trimming surrounding white space and lower
casing, because spreadsheet headers often carry stray spaces. Every raw
column is then read with the type the data model declares for it, so a
drifted file fails at planning time rather than producing wrong answers.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from vaxlake.schema import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    """Location of raw table ``name`` inside ``folder``."""
    if "://" in folder:
        return f"{folder.rstrip('/')}/{name}.parquet"
    return os.path.join(folder, f"{name}.parquet")


_COLUMNS_SEEN: dict[tuple, list[str]] = {}


def file_columns(spark: SparkSession, path: str) -> list[str]:
    """Column names stored in the parquet files at ``path``.

    Remembered per process for the same files (names, sizes and modification
    times), so repeated queries over unchanged inputs skip the footer read.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    state = (path, tuple((str(st.getPath()), st.getLen(), st.getModificationTime())
                         for st in fs.listStatus(p)))
    if state not in _COLUMNS_SEEN:
        _COLUMNS_SEEN[state] = spark.read.parquet(path).columns
    return _COLUMNS_SEEN[state]


def read_raw(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read one raw table with an explicit schema, trimming header names.

    The file's own column names are looked up once (parquet footers), each is
    matched to the declared column by its trimmed, lower-cased form, and the
    declared type is imposed on the scan. Columns the model does not know are
    not read.
    """
    file_names = file_columns(spark, path)
    by_clean = {n.strip().lower(): n for n in file_names}
    missing = [f.name for f in schema.fields if f.name not in by_clean]
    if missing:
        raise ValueError(f"{path}: missing columns {missing}; found {file_names}")
    read_schema = StructType([
        StructField(by_clean[f.name], f.dataType, True) for f in schema.fields])
    df = spark.read.schema(read_schema).parquet(path)
    return df.toDF(*[f.name for f in schema.fields])


class RawTables:
    """Lazily opened raw sheet tables of one data set.

    ``RawTables(spark, folder)["appointments"]`` (or ``.appointments``) is a
    DataFrame with the declared schema. ``overrides`` replaces individual
    tables with DataFrames, e.g. for incremental runs or tests.
    """

    def __init__(self, spark: SparkSession, folder: str | None,
                 overrides: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if name not in TABLE_SCHEMAS:
                raise KeyError(f"unknown raw table {name!r}")
            if self.folder is None:
                raise KeyError(f"raw table {name!r} was not supplied")
            self._frames[name] = read_raw(self.spark, table_path(self.folder, name),
                                          TABLE_SCHEMAS[name])
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_SCHEMAS:
            raise AttributeError(name)
        return self[name]

    def derived(self, name: str) -> DataFrame | None:
        """A table computed from the sheets earlier and supplied with them, or None."""
        return self._frames.get(name)

    def with_tables(self, **frames: DataFrame) -> "RawTables":
        """A copy in which the given tables are replaced.

        Tables derived from the sheets earlier no longer hold then and are left out.
        """
        merged = {name: df for name, df in self._frames.items() if name in TABLE_SCHEMAS} | frames
        return RawTables(self.spark, self.folder, merged)


def open_tables(spark: SparkSession, source: "str | RawTables") -> RawTables:
    """Accept a folder path or already opened tables."""
    if isinstance(source, RawTables):
        return source
    return RawTables(spark, source)
