"""Ranking: top and bottom n per group, global top k, and global positions after a sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.operators.joins import bounded_broadcast


def top_n_per_group(df: DataFrame, group: str | Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group under ``order``, numbered 1..n.

    ``row_number() <= n`` is planned as a per-partition group limit before the
    shuffle, so only n rows per group and task cross the network.
    """
    groups = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows overall, numbered 1..k (a take-ordered plan, never a full sort)."""
    head = df.orderBy(*order).limit(k)
    return head.select(F.row_number().over(Window.orderBy(*order)).alias(rank_col), *df.columns)


def with_positions(df: DataFrame, order: Sequence[Column], pos_col: str = "pos") -> DataFrame:
    """Add the 1-based place of every row in the total order ``order``.

    The rows are range-partitioned and sorted inside partitions; a row's place is
    the count of rows in earlier partitions plus its index inside its own. Only
    one count per partition is gathered, so no task ever holds the whole table.
    The sorted rows are checkpointed once (to the session's checkpoint folder) so
    the counts and the rows see the very same partitions, whatever adaptive
    execution decides. ``order`` must be a total order (end it with a unique key).
    """
    sorted_df = (df.repartitionByRange(*order).sortWithinPartitions(*order)
                 .withColumn("_pid", F.spark_partition_id())
                 .withColumn("_local", F.monotonically_increasing_id())
                 .checkpoint(eager=True))
    starts = sorted_df.groupBy("_pid").agg(F.min("_local").alias("_first"), F.count(F.lit(1)).alias("_n"))
    offsets = starts.select("_pid", "_first", F.coalesce(F.sum("_n").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    placed = sorted_df.join(bounded_broadcast(offsets, 1_000_000), "_pid")
    return placed.select((F.col("_offset") + F.col("_local") - F.col("_first") + 1).alias(pos_col),
                         *df.columns)
