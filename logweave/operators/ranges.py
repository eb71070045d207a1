"""Range joins: which closed interval [start, end] holds each point.

A plain ``between`` join compares every point with every range. Here each range is
exploded into the fixed-width buckets it touches (``value >> bits``), each point
gets its one bucket, and the join is an equi-join on the bucket with ``between``
as a residual condition. With disjoint ranges the bucket table has fewer than
``2**(32 - bits) + n`` rows for 32-bit points, whatever the number of ranges, so it
can be broadcast; past the broadcast bound the same join shuffles on the bucket
and adaptive execution splits hot buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.operators.joins import DEFAULT_BROADCAST_ROWS, bounded_broadcast

BUCKET_BITS = 16


class InvalidRanges(ValueError):
    """The range rules are malformed (start after end) or overlap."""


def range_buckets(ranges: DataFrame, start: str, end: str, bits: int = BUCKET_BITS) -> DataFrame:
    """One row per (range, bucket it touches); malformed ranges are left out."""
    return (ranges.where(F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(start) <= F.col(end)))
            .withColumn("_bucket", F.explode(F.sequence(F.shiftright(start, bits), F.shiftright(end, bits)))))


def validate_ranges(ranges: DataFrame, start: str, end: str, bits: int = BUCKET_BITS) -> None:
    """Raise ``InvalidRanges`` if any range has start > end or two ranges overlap.

    Two overlapping ranges share an address and therefore a bucket. Inside each
    bucket, ranges sorted by start overlap a predecessor exactly when their start
    is not above the greatest end seen before them.
    """
    malformed = ranges.where(F.col(start) > F.col(end)).limit(1).count()
    if malformed:
        raise InvalidRanges("a range starts after its end")
    before = (Window.partitionBy("_bucket").orderBy(F.col(start), F.col(end))
              .rowsBetween(Window.unboundedPreceding, -1))
    overlaps = (range_buckets(ranges, start, end, bits)
                .withColumn("_prev_end", F.max(end).over(before))
                .where(F.col("_prev_end") >= F.col(start)).limit(1).count())
    if overlaps:
        raise InvalidRanges("two ranges overlap")


def join_range(points: DataFrame, ranges: DataFrame, point: str, start: str, end: str,
               keep: Sequence[str] | None = None, how: str = "inner", bits: int = BUCKET_BITS,
               max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Points joined to every range holding them (``how='inner'``), or kept unmatched (``'left'``).

    ``keep`` names the range columns to carry (default: all of them).
    """
    keep = list(keep) if keep is not None else ranges.columns
    cols = list(dict.fromkeys([start, end, *keep]))
    buckets = range_buckets(ranges.select(*cols), start, end, bits).select(
        F.col("_bucket").alias("_rb"), *[F.col(c).alias(f"_r_{c}") for c in cols])
    buckets = bounded_broadcast(buckets, max_broadcast_rows)
    probe = points.withColumn("_pb", F.shiftright(F.col(point), bits))
    cond = (F.col("_pb") == F.col("_rb")) & F.col(point).between(F.col(f"_r_{start}"), F.col(f"_r_{end}"))
    joined = probe.join(buckets, cond, how)
    return joined.select(*points.columns, *[F.col(f"_r_{c}").alias(c) for c in keep])


def lookup_range(points: DataFrame, ranges: DataFrame, point: str, start: str, end: str,
                 label: str, out: str | None = None, default: str = "unknown", validate: bool = True,
                 bits: int = BUCKET_BITS, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Exactly one row per point, labelled by the range holding it or ``default``.

    Ranges may come in any order; they are checked to be well formed and
    disjoint first, which is what guarantees one row per point.
    """
    if validate:
        validate_ranges(ranges, start, end, bits)
    out = out or label
    joined = join_range(points, ranges.select(start, end, label).withColumnRenamed(label, "_label"),
                        point, start, end, keep=["_label"], how="left", bits=bits,
                        max_broadcast_rows=max_broadcast_rows)
    return joined.withColumn(out, F.coalesce(F.col("_label"), F.lit(default))).drop("_label")
