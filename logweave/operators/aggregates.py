"""Grouped measures: ad funnels, geometric mean, bucket histograms and shares."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FUNNEL_RULES = ("sql", "vector")


def _money(flag: Column, amount: str) -> Column:
    """Sum of ``amount``/1000 over flagged rows, exact in decimal, returned as double.

    An amount too large for the decimal type counts as missing.
    """
    total = F.sum(F.when(flag, F.col(amount).try_cast("decimal(24,6)")).otherwise(F.lit(0).cast("decimal(24,6)")))
    return (total / F.lit(1000)).cast("double")


def funnel_measures(rules: str = "sql", raw: bool = True) -> list[Column]:
    """Aggregate expressions of the ad funnel over a typed bid log.

    ``rules='sql'`` counts a win from ``iswin``; ``rules='vector'`` counts a win as a
    billed bid without an order and reads processing stages as exact values.
    """
    if rules not in FUNNEL_RULES:
        raise ValueError(f"rules must be one of {FUNNEL_RULES}")
    rm, pn = F.col("requestmode"), F.col("processnode")
    eff, billed = F.col("iseffective") == 1, (F.col("iseffective") == 1) & (F.col("isbilling") == 1)
    bid = billed & (F.col("isbid") == 1) & (F.col("adorderid") != 0)
    if rules == "sql":
        raw_req, valid_req = (rm == 1) & (pn >= 1), (rm == 1) & (pn >= 2)
        win = billed & (F.col("iswin") == 1)
    else:
        raw_req, valid_req = (rm == 1) & pn.isin(1, 2, 3), (rm == 1) & pn.isin(2, 3)
        win = billed & (F.col("isbid") == 1) & (F.col("adorderid") == 0)
    measures = [F.count_if(raw_req).alias("raw_requests")] if raw else []
    measures += [
        F.count_if(valid_req).alias("valid_requests"),
        F.count_if((rm == 1) & (pn == 3)).alias("ad_requests"),
        F.count_if(bid).alias("bids"),
        F.count_if(win).alias("wins"),
        _money(win, "winprice").alias("ad_spend"),
        _money(win, "adpayment").alias("ad_cost"),
        F.count_if((rm == 2) & eff).alias("impressions"),
        F.count_if((rm == 3) & eff).alias("clicks"),
    ]
    return measures


def funnel(bids: DataFrame, keys: Sequence[str], rules: str = "sql", raw: bool = True) -> DataFrame:
    """One row per key combination; a single grouped aggregate with map-side partial sums."""
    return bids.groupBy(*keys).agg(*funnel_measures(rules, raw))


def geometric_mean(col: str | Column) -> Column:
    """Geometric mean in log space, so large groups never overflow.

    NULLs are skipped; any negative value gives NULL; otherwise any zero gives 0;
    a group with no values gives NULL. Partial aggregation applies.
    """
    x = F.col(col) if isinstance(col, str) else col
    log_mean = F.exp(F.avg(F.when(x > 0, F.ln(x))))
    return (F.when(F.count_if(x < 0) > 0, F.lit(None).cast("double"))
             .when(F.count_if(x == 0) > 0, F.lit(0.0))
             .otherwise(log_mean))


def histogram(df: DataFrame, value: str, buckets: Sequence[tuple[str, int, int | None]],
              count_name: str = "sessions") -> DataFrame:
    """Rows per bucket, every bucket present (0 when empty), in bucket order.

    Counts are one aggregate row; the bucket list is a small literal table.
    """
    counts = df.agg(*[F.count_if(_in(F.col(value), lo, hi)).alias(f"b{i}")
                      for i, (_, lo, hi) in enumerate(buckets)])
    stack = ", ".join(f"'{label}', b{i}" for i, (label, _, _) in enumerate(buckets))
    return counts.selectExpr(f"stack({len(buckets)}, {stack}) AS (bucket, {count_name})")


def _in(value: Column, lo: int, hi: int | None) -> Column:
    return value >= lo if hi is None else value.between(lo, hi)


def share(part: str, total: str) -> Column:
    """``part / max(total, 1)`` rounded half-up to two places, in exact integer arithmetic.

    Rounding a double quotient can land on the wrong side of a half (0.285 is
    stored as 0.28499...), so the rounding is done on integers before one division.
    """
    t = f"greatest({total}, 1)"
    return F.expr(f"(({part} * 200 + {t}) div ({t} * 2)) / 100")
