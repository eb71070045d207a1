"""Joins: size-checked broadcast, dictionary fill, and the bucketed range join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A side is broadcast only when its counted rows stay under this bound;
# otherwise the join shuffles both sides on the key.
DEFAULT_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast after counting it; larger inputs are left to a shuffle join.

    Meant for reference data (dictionaries, range rules) whose size does not grow
    with traffic. The count is one small job over that table.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def dictionary(entries: DataFrame, key: str, value: str) -> DataFrame:
    """One row per key: the greatest non-empty value, so repeated keys cannot multiply rows."""
    return (entries.where(F.col(value).isNotNull() & (F.col(value) != ""))
            .groupBy(key).agg(F.max(value).alias(value)))


def lookup_fill(df: DataFrame, dict_df: DataFrame, df_key: str, dict_key: str, dict_value: str,
                current: str, out: str, default: str, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``out`` = ``current`` when present, else the dictionary value for ``df_key``, else ``default``."""
    d = dictionary(dict_df, dict_key, dict_value).select(
        F.col(dict_key).alias("_dict_key"), F.col(dict_value).alias("_dict_value"))
    joined = df.join(bounded_broadcast(d, max_rows), F.col(df_key) == F.col("_dict_key"), "left")
    return joined.withColumn(out, F.coalesce(F.col(current), F.col("_dict_value"), F.lit(default))) \
                 .drop("_dict_key", "_dict_value")
