"""Order messages from the queue: parsing with quarantine, and revenue reports.

A message value is space-delimited: event time (epoch ms), buyer IP, category,
product id, price. Records whose price is not a plain decimal, or that stop
early, are set aside with their queue position instead of failing the job.
Money is summed exactly as decimal(18,2) and returned as double.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.fields import field, int_or_null, split_fields
from logweave.functions.network import ip_to_number
from logweave.operators.ranges import lookup_range
from logweave.plans.geo import ACCESS_IPS_SQL, UNKNOWN, count_by, ip_lookup, ranges
from logweave.session import shared_folder
from logweave.sources.tables import read_table

# A price: digits, optionally a point and one or two decimals.
PRICE_PATTERN = r"^[0-9]+([.][0-9]{1,2})?\z"
# Event times beyond the year 9999, either way, are errors and become NULL.
EVENT_MS_LIMIT = 253_402_300_799_999
ORDER_COLUMNS = ["msg_partition", "msg_offset", "event_time", "ip_num", "category", "product_id", "price"]


def _parts():
    return split_fields("value", " ")


def order_is_valid():
    """True for messages with five fields and a plain decimal price that fits its type."""
    price = field(_parts(), 4)
    return (F.size(_parts()) >= 5) & F.coalesce(price.rlike(PRICE_PATTERN) & price.try_cast("decimal(18,2)").isNotNull(), F.lit(False))


def parse_orders(messages: DataFrame) -> DataFrame:
    """Typed rows of the valid order messages."""
    parts = _parts()
    event_ms = int_or_null(field(parts, 0), "bigint")
    return messages.where(order_is_valid()).select(
        F.col("msg_partition"), F.col("msg_offset"),
        F.timestamp_millis(F.when(event_ms.between(-EVENT_MS_LIMIT, EVENT_MS_LIMIT), event_ms)).alias("event_time"),
        ip_to_number(field(parts, 1)).alias("ip_num"),
        field(parts, 2).alias("category"),
        int_or_null(field(parts, 3), "bigint").alias("product_id"),
        field(parts, 4).try_cast("decimal(18,2)").alias("price"))


def quarantined_orders(messages: DataFrame) -> DataFrame:
    """Messages that cannot be parsed, with their queue position."""
    return messages.where(~order_is_valid()).select("msg_partition", "msg_offset", "value")


def order_events_parse(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Valid orders; unparseable records are written to ``quarantine`` as Parquet."""
    messages = read_table(spark, data_dir, "order_events")
    quarantine = quarantine or shared_folder(spark, "order_quarantine")
    quarantined_orders(messages).write.mode("overwrite").parquet(quarantine)
    return parse_orders(messages)


def orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid, typed order records of a data folder."""
    return parse_orders(read_table(spark, data_dir, "order_events"))


def revenue(price: str = "price"):
    """Sum of price, exact in decimal, as double (0 when there are no rows)."""
    return F.coalesce(F.sum(price), F.lit(0)).cast("double").alias("revenue")


def revenue_total_of(parsed: DataFrame) -> DataFrame:
    """One row: total revenue of the orders."""
    return parsed.agg(revenue())


def revenue_by_category_of(parsed: DataFrame) -> DataFrame:
    """Revenue per category text."""
    return parsed.groupBy("category").agg(revenue())


def locate_orders(parsed: DataFrame, rules: DataFrame, validate: bool = True) -> DataFrame:
    """Orders with the province of the buyer address, or "unknown"."""
    return lookup_range(parsed, rules, "ip_num", "start_num", "end_num", "province",
                        default=UNKNOWN, validate=validate)


def revenue_by_province_of(parsed: DataFrame, rules: DataFrame, validate: bool = True) -> DataFrame:
    """Revenue per buyer province label."""
    return locate_orders(parsed, rules, validate).groupBy("province").agg(revenue())


def revenue_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total revenue of the valid order messages."""
    return revenue_total_of(orders(spark, data_dir))


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per category of the valid order messages."""
    return revenue_by_category_of(orders(spark, data_dir))


def revenue_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per buyer province of the valid order messages, "unknown" included."""
    return revenue_by_province_of(orders(spark, data_dir), ranges(spark, data_dir))


def province_hits_and_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Access hits and order revenue side by side per province label, with revenue per hit."""
    hits = count_by(ip_lookup(spark, data_dir), "province")
    money = revenue_by_province(spark, data_dir)
    both = hits.join(money, "province", "full_outer")
    whole = both.select("province", F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits"), F.coalesce("revenue", F.lit(0.0)).alias("revenue"))
    return whole.withColumn("revenue_per_hit", F.when(F.col("hits") > 0, F.col("revenue") / F.col("hits")))


# Reference SQL (DuckDB) for valid order records.
ORDERS_SQL = """
WITH m AS (SELECT msg_partition, msg_offset, string_split(value, ' ') AS p FROM order_events),
orders AS (
  SELECT msg_partition, msg_offset,
    make_timestamp(CAST(CASE WHEN regexp_full_match(trim(p[1]), '[+-]?[0-9]+') THEN TRY_CAST(trim(p[1]) AS BIGINT) END AS BIGINT) * 1000) AS event_time,
    CASE WHEN regexp_full_match(p[2], '[0-9]{1,3}[.][0-9]{1,3}[.][0-9]{1,3}[.][0-9]{1,3}')
      AND TRY_CAST(string_split(p[2], '.')[1] AS BIGINT) <= 255 AND TRY_CAST(string_split(p[2], '.')[2] AS BIGINT) <= 255
      AND TRY_CAST(string_split(p[2], '.')[3] AS BIGINT) <= 255 AND TRY_CAST(string_split(p[2], '.')[4] AS BIGINT) <= 255
    THEN TRY_CAST(string_split(p[2], '.')[1] AS BIGINT) * 16777216 + TRY_CAST(string_split(p[2], '.')[2] AS BIGINT) * 65536
       + TRY_CAST(string_split(p[2], '.')[3] AS BIGINT) * 256 + TRY_CAST(string_split(p[2], '.')[4] AS BIGINT) END AS ip_num,
    p[3] AS category,
    CASE WHEN regexp_full_match(trim(p[4]), '[+-]?[0-9]+') THEN TRY_CAST(trim(p[4]) AS BIGINT) END AS product_id,
    CAST(p[5] AS DECIMAL(18,2)) AS price
  FROM m WHERE len(p) >= 5 AND regexp_full_match(p[5], '[0-9]+([.][0-9]{1,2})?'))
"""

ORDER_EVENTS_PARSE_SQL = ORDERS_SQL + "SELECT * FROM orders"

REVENUE_TOTAL_SQL = ORDERS_SQL + "SELECT CAST(COALESCE(SUM(price), 0) AS DOUBLE) AS revenue FROM orders"

REVENUE_BY_CATEGORY_SQL = ORDERS_SQL + """
SELECT category, CAST(SUM(price) AS DOUBLE) AS revenue FROM orders GROUP BY category
"""

REVENUE_BY_PROVINCE_SQL = ORDERS_SQL + """
SELECT COALESCE(r.province, 'unknown') AS province, CAST(SUM(o.price) AS DOUBLE) AS revenue
FROM orders o LEFT JOIN ip_ranges r ON o.ip_num BETWEEN r.start_num AND r.end_num GROUP BY 1
"""

PROVINCE_HITS_AND_REVENUE_SQL = ACCESS_IPS_SQL.rstrip() + ",\n" + ORDERS_SQL.strip()[len("WITH"):] + """,
hits AS (SELECT COALESCE(r.province, 'unknown') AS province, COUNT(*) AS hits
         FROM access_ips a LEFT JOIN ip_ranges r ON a.ip_num BETWEEN r.start_num AND r.end_num GROUP BY 1),
rev AS (SELECT COALESCE(r.province, 'unknown') AS province, CAST(SUM(o.price) AS DOUBLE) AS revenue
        FROM orders o LEFT JOIN ip_ranges r ON o.ip_num BETWEEN r.start_num AND r.end_num GROUP BY 1)
SELECT COALESCE(h.province, v.province) AS province, COALESCE(h.hits, 0) AS hits,
  COALESCE(v.revenue, 0.0) AS revenue,
  CASE WHEN h.hits > 0 THEN COALESCE(v.revenue, 0.0) / h.hits END AS revenue_per_hit
FROM hits h FULL OUTER JOIN rev v ON h.province = v.province
"""
