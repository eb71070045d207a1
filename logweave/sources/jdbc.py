"""Relational databases through Spark's JDBC source and sink.

Connection details (URL, table, user, password, driver) are arguments; nothing
is read from files or the environment.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SAVE_MODES = ("errorifexists", "overwrite", "append")


def scan_jdbc_range(spark: SparkSession, url: str, table: str, key: str, lo: int, hi: int, partitions: int,
                    properties: Mapping[str, str] | None = None) -> DataFrame:
    """Rows with ``lo <= key <= hi``, read in ``partitions`` parallel slices of the key range.

    The bounds only shape the slices, so the range predicate is added as well;
    Spark pushes it into each slice's query. ``lo > hi`` gives no rows.
    """
    if lo > hi:
        return spark.read.jdbc(url, table, properties=dict(properties or {})).where(F.lit(False))
    df = spark.read.jdbc(url, table, column=key, lowerBound=lo, upperBound=hi + 1,
                         numPartitions=max(1, partitions), properties=dict(properties or {}))
    return df.where(F.col(key).between(lo, hi))


def sink_jdbc(df: DataFrame, url: str, table: str, mode: str = "errorifexists",
              properties: Mapping[str, str] | None = None) -> None:
    """Write a report table: fail if it exists (default), overwrite it, or append to it."""
    if mode not in SAVE_MODES:
        raise ValueError(f"mode must be one of {SAVE_MODES}")
    df.write.mode(mode).jdbc(url, table, properties=dict(properties or {}))


def sink_jdbc_append(df: DataFrame, url: str, table: str, columns: Sequence[str], batch_size: int = 1000,
                     properties: Mapping[str, str] | None = None) -> None:
    """Append rows into chosen columns of an existing table; each task inserts in batches."""
    props = dict(properties or {})
    props["batchsize"] = str(batch_size)
    df.select(*columns).write.mode("append").jdbc(url, table, properties=props)
