"""Reading the named Parquet tables of a data folder and other batch sources."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def scan_text(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """One row per line in column ``line``; .gz, .bz2 and other codecs decode by extension."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def scan_table(spark: SparkSession, name: str, start_date: str | None = None,
               end_date: str | None = None, date_col: str = "date") -> DataFrame:
    """A catalog table, whole or for an inclusive date range; either end may be left open.

    The range is pushed into the scan, and prunes folders of a table partitioned by ``date_col``.
    """
    df = spark.table(name)
    if start_date is not None:
        df = df.where(F.col(date_col) >= start_date)
    if end_date is not None:
        df = df.where(F.col(date_col) <= end_date)
    return df


def scan_inline(spark: SparkSession, rows: Iterable, schema) -> DataFrame:
    return spark.createDataFrame(list(rows), schema)


def sql_over_views(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Name DataFrames as temporary views and answer ``sql`` over them."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
