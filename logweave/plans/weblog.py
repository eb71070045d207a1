"""HTTP server log: page views, visitors per day (exact and approximate) and top URLs.

A line is split on single spaces: the visitor is the first field, the bracketed
time stamp field 3 and the page URL field 10.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.functions.fields import field, split_fields
from logweave.operators.ranking import top_k
from logweave.session import pin_utc
from logweave.sources.tables import read_table

STAMP_FORMAT = "dd/MMM/yyyy:HH:mm:ss"


def web_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw server log of a data folder, with the session time zone pinned to UTC."""
    pin_utc(spark)
    return read_table(spark, data_dir, "web_lines")


def visitor(line: str = "line"):
    """Text before the first space (the whole line if there is none); empty text is no visitor."""
    return F.nullif(F.substring_index(F.col(line), " ", 1), F.lit(""))


def time_of(line: str = "line"):
    """Time of the '[dd/Mon/yyyy:HH:mm:ss' stamp in field 3; NULL if missing or unreadable."""
    stamp = field(split_fields(line, " "), 3)
    return F.when(stamp.startswith("["), F.try_to_timestamp(F.substr(stamp, F.lit(2)), F.lit(STAMP_FORMAT)))


def day_of(line: str = "line"):
    """Date of the line's time stamp; NULL if missing or unreadable."""
    return F.to_date(time_of(line))


def page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: every line of the server log counts as a page view."""
    return web_lines(spark, data_dir).agg(F.count(F.lit(1)).alias("page_views"))


def unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: exact number of distinct non-empty visitors."""
    return web_lines(spark, data_dir).agg(F.count_distinct(visitor()).alias("unique_visitors"))


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return (web_lines(spark, data_dir).select(day_of().alias("day"), visitor().alias("visitor"))
            .where(F.col("day").isNotNull()))


def daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views and exact distinct visitors per day of the time stamp."""
    return _daily(spark, data_dir).groupBy("day").agg(
        F.count(F.lit(1)).alias("page_views"), F.count_distinct("visitor").alias("unique_visitors"))


def unique_visitors_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Visitors per day from HyperLogLog++ sketches: fixed memory per day, merged across tasks."""
    return _daily(spark, data_dir).groupBy("day").agg(
        F.count(F.lit(1)).alias("page_views"), F.approx_count_distinct("visitor", rsd).alias("approx_visitors"))


def daily_web_visits(spark: SparkSession, data_dir: str, gap: str = "30 minutes") -> DataFrame:
    """Visits per day of their start, with bounce rate, pages per visit and mean duration.

    A visit ends when its visitor is idle for longer than ``gap``. Lines are first counted per visitor
    and second, so that a crawler costs one row for each second of the log at most.
    """
    seconds = (web_lines(spark, data_dir).select(visitor().alias("visitor"), time_of().alias("ts"))
               .where("visitor IS NOT NULL AND ts IS NOT NULL").groupBy("visitor", "ts").agg(F.count(F.lit(1)).alias("lines")))
    in_time = Window.partitionBy("visitor").orderBy("ts")
    new = F.coalesce(F.col("ts") > F.lag("ts").over(in_time) + F.expr(f"INTERVAL {gap}"), F.lit(True))
    visits = (seconds.withColumn("new", new.cast("int")).withColumn("visit", F.sum("new").over(in_time)).groupBy("visitor", "visit")
              .agg(F.min("ts").alias("start"), F.max("ts").alias("end"), F.sum("lines").alias("lines")))
    count = F.count(F.lit(1))
    return visits.groupBy(F.to_date("start").alias("day")).agg(
        count.alias("visits"), F.count_if(F.col("lines") == 1).alias("bounces"), (F.count_if(F.col("lines") == 1) / count).alias("bounce_rate"),
        (F.sum("lines") / count).alias("pages_per_visit"), F.avg(F.unix_seconds("end") - F.unix_seconds("start")).alias("avg_visit_seconds"))


def top_urls(spark: SparkSession, data_dir: str, k: int = 5, by: str = "count") -> DataFrame:
    """The k most visited page URLs (field 10, http or https only), ties by URL.

    ``by='url'`` instead returns the k URLs that come last in text order, the last one first.
    """
    parts = split_fields("line", " ")
    url = field(parts, 10)
    hits = (web_lines(spark, data_dir).where(F.size(parts) >= 11).select(url.alias("url"))
            .where(F.col("url").startswith("http://") | F.col("url").startswith("https://"))
            .groupBy("url").agg(F.count(F.lit(1)).alias("hits")))
    order = [F.desc("url")] if by == "url" else [F.desc("hits"), F.asc("url")]
    return top_k(hits, order, k)


def top_urls_by_url(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k page URLs that come last in text order, with their hits."""
    return top_urls(spark, data_dir, k, by="url")


# Reference SQL (DuckDB).
PAGE_VIEWS_SQL = "SELECT COUNT(*) AS page_views FROM web_lines"

UNIQUE_VISITORS_SQL = """
SELECT COUNT(DISTINCT NULLIF(split_part(line, ' ', 1), '')) AS unique_visitors FROM web_lines
"""

DAILY_TRAFFIC_SQL = """
WITH d AS (SELECT NULLIF(split_part(line, ' ', 1), '') AS visitor,
  CASE WHEN starts_with(string_split(line, ' ')[4], '[')
       THEN CAST(try_strptime(substr(string_split(line, ' ')[4], 2), '%d/%b/%Y:%H:%M:%S') AS DATE) END AS day
  FROM web_lines)
SELECT day, COUNT(*) AS page_views, COUNT(DISTINCT visitor) AS unique_visitors FROM d WHERE day IS NOT NULL GROUP BY day
"""

DAILY_WEB_VISITS_SQL = """
WITH l AS (SELECT NULLIF(split_part(line, ' ', 1), '') AS visitor,
  CASE WHEN starts_with(string_split(line, ' ')[4], '[') THEN try_strptime(substr(string_split(line, ' ')[4], 2), '%d/%b/%Y:%H:%M:%S') END AS ts
  FROM web_lines),
n AS (SELECT *, CASE WHEN ts <= lag(ts) OVER (PARTITION BY visitor ORDER BY ts) + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS new
      FROM l WHERE visitor IS NOT NULL AND ts IS NOT NULL),
v AS (SELECT visitor, ts, SUM(new) OVER (PARTITION BY visitor ORDER BY ts) AS visit FROM n),
visits AS (SELECT MIN(ts) AS start, epoch(MAX(ts)) - epoch(MIN(ts)) AS seconds, COUNT(*) AS lines FROM v GROUP BY visitor, visit)
SELECT CAST(start AS DATE) AS day, COUNT(*) AS visits, COUNT(*) FILTER (WHERE lines = 1) AS bounces,
  COUNT(*) FILTER (WHERE lines = 1) / COUNT(*) AS bounce_rate, SUM(lines) / COUNT(*) AS pages_per_visit, AVG(seconds) AS avg_visit_seconds
FROM visits GROUP BY 1
"""

TOP_URLS_SQL = """
WITH u AS (SELECT string_split(line, ' ')[11] AS url FROM web_lines WHERE len(string_split(line, ' ')) >= 11),
h AS (SELECT url, COUNT(*) AS hits FROM u WHERE starts_with(url, 'http://') OR starts_with(url, 'https://') GROUP BY url)
SELECT CAST(row_number() OVER (ORDER BY hits DESC, url) AS INTEGER) AS rank, url, hits FROM h ORDER BY rank LIMIT 5
"""
