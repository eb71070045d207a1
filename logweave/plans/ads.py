"""Ad bid log: ETL of raw pipe-delimited lines to typed Parquet, and funnel reports.

A raw bid line has at least 20 pipe-separated fields. The typed table keeps the
fourteen report fields; numbers that do not parse become 0, empty text NULL.
Reports are single grouped aggregates over the typed rows, so Spark computes
partial sums on the map side and shuffles only one row per group and task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.fields import (decimal_or_null, decimal_or_zero, field, int_or_null, int_or_zero,
                                       split_fields, text_or_null)
from logweave.operators.aggregates import funnel
from logweave.operators.joins import bounded_broadcast, dictionary, lookup_fill
from logweave.session import shared_folder
from logweave.sources.sinks import (sink_json, sink_parquet, sink_parquet_partitioned, sink_text)
from logweave.sources.tables import read_table, scan_text
from logweave.sources.jdbc import sink_jdbc

MIN_FIELDS = 20

# Report fields of the bid log: name -> (zero-based position, kind).
BID_FIELDS = {
    "sessionid": (0, "text"),
    "provincename": (6, "text"),
    "cityname": (7, "text"),
    "appname": (1, "text"),
    "appid": (2, "text"),
    "requestmode": (10, "int"),
    "processnode": (11, "int"),
    "iseffective": (12, "int"),
    "isbilling": (13, "int"),
    "isbid": (14, "int"),
    "adorderid": (15, "int"),
    "iswin": (16, "int"),
    "winprice": (17, "decimal"),
    "adpayment": (18, "decimal"),
}
SHORT_FIELDS = ("sessionid", "provincename")
# Further fields that only audience tags and click rankings use.
TAG_FIELDS = {"os": (5, "text"), "network": (8, "text"), "ad_slot": (9, "text")}


def parse_bid_lines(lines: DataFrame, fields: dict = BID_FIELDS, min_fields: int = MIN_FIELDS,
                    line_col: str = "line") -> DataFrame:
    """Typed bid rows from raw lines; lines with fewer than ``min_fields`` fields are dropped."""
    guard = max(min_fields, max(pos for pos, _ in fields.values()) + 1)
    parts = split_fields(line_col, "|")
    kinds = {"text": text_or_null, "int": int_or_zero, "decimal": decimal_or_zero}
    return (lines.where(F.size(parts) >= guard)
            .select(*[kinds[kind](field(parts, pos)).alias(name) for name, (pos, kind) in fields.items()]))


def typed_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed bid log of a data folder (lines with fewer than 20 fields dropped)."""
    return parse_bid_lines(read_table(spark, data_dir, "bid_log"))


def etl_log_to_parquet(lines: DataFrame, dst: str, fields: dict = BID_FIELDS, codec: str = "snappy",
                       partitions: int | None = None) -> None:
    """Raw bid lines to a typed Parquet folder, replacing previous output."""
    sink_parquet(parse_bid_lines(lines, fields), dst, codec, partitions)


def etl_text_to_parquet(spark: SparkSession, src: str, dst: str, fields: dict = BID_FIELDS,
                        codec: str = "snappy", partitions: int | None = None) -> None:
    """The same ETL from plain or compressed text files."""
    etl_log_to_parquet(scan_text(spark, src), dst, fields, codec, partitions)


def bid_log_to_parquet(spark: SparkSession, data_dir: str, dst: str | None = None,
                       codec: str = "snappy", partitions: int | None = None) -> DataFrame:
    """Write the fourteen-field typed bid log as Parquet and return it as written."""
    dst = dst or shared_folder(spark, "bid_log_parquet")
    etl_log_to_parquet(read_table(spark, data_dir, "bid_log"), dst, BID_FIELDS, codec, partitions)
    return spark.read.parquet(dst)


def bid_log_to_parquet_short(spark: SparkSession, data_dir: str, dst: str | None = None,
                             codec: str = "snappy", partitions: int | None = None) -> DataFrame:
    """The two-column layout (session id and province) of the same ETL."""
    dst = dst or shared_folder(spark, "bid_log_short")
    fields = {k: BID_FIELDS[k] for k in SHORT_FIELDS}
    etl_log_to_parquet(read_table(spark, data_dir, "bid_log"), dst, fields, codec, partitions)
    return spark.read.parquet(dst)


def bid_log_by_province(spark: SparkSession, data_dir: str, dst: str | None = None) -> DataFrame:
    """Typed bid log written as one Parquet folder per province, read back whole."""
    dst = dst or shared_folder(spark, "bid_log_by_province")
    bids = typed_bids(spark, data_dir)
    sink_parquet_partitioned(bids, dst, "provincename")
    return spark.read.schema(bids.schema).parquet(dst).select(*BID_FIELDS)


def province_counts(bids: DataFrame) -> DataFrame:
    """Rows per province, NULL forming its own group."""
    return bids.groupBy("provincename").agg(F.count(F.lit(1)).alias("ct"))


def province_counts_json(spark: SparkSession, data_dir: str, dst: str | None = None) -> DataFrame:
    """Rows per province (NULL its own group), saved as one JSON-lines file."""
    dst = dst or shared_folder(spark, "province_counts_json")
    sink_json(province_counts(typed_bids(spark, data_dir)), dst)
    return spark.read.schema("provincename string, ct bigint").json(dst)


def raw_key_counts(lines: DataFrame, sep: str, position: int, min_fields: int,
                   key: str = "key", line_col: str = "line") -> DataFrame:
    """Line counts by one field straight from raw text, the field taken exactly as written."""
    parts = split_fields(line_col, sep)
    return (lines.where(F.size(parts) >= min_fields)
            .groupBy(field(parts, position).alias(key)).agg(F.count(F.lit(1)).alias("ct")))


def province_counts_raw_text(spark: SparkSession, data_dir: str, dst: str | None = None) -> DataFrame:
    """Raw lines counted by the province field, saved as 'province,count' text lines."""
    dst = dst or shared_folder(spark, "province_counts_text")
    counts = raw_key_counts(read_table(spark, data_dir, "bid_log"), "|", 6, MIN_FIELDS, "provincename")
    sink_text(counts, dst, ",", single_file=True)
    back = spark.read.text(dst)
    return back.select(F.regexp_extract("value", r"^(.*),([0-9]+)$", 1).alias("provincename"),
                       F.regexp_extract("value", r"^(.*),([0-9]+)$", 2).cast("bigint").alias("ct"))


def area_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight funnel measures per province and city."""
    return funnel(typed_bids(spark, data_dir), ["provincename", "cityname"], "sql", raw=False).select(
        "provincename", "cityname", "valid_requests", "ad_requests", "bids", "wins", "impressions",
        "clicks", "ad_cost", "ad_spend")


def area_funnel_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine funnel measures per province and city, raw requests included."""
    return funnel(typed_bids(spark, data_dir), ["provincename", "cityname"], "sql")


def area_funnel_vector_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine measures under the alternative rules: a win is a billed bid without an order."""
    return funnel(typed_bids(spark, data_dir), ["provincename", "cityname"], "vector")


def fill_app_names(bids: DataFrame, catalog: DataFrame) -> DataFrame:
    """``app_name``: the logged name, else the dictionary's name for the id, else 'other'."""
    return lookup_fill(bids, catalog, "appid", "app_id", "app_name", "appname", "app_name", "other")


def bid_app_name_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every typed bid row with an app name: logged, else from the dictionary by id, else "other"."""
    filled = fill_app_names(typed_bids(spark, data_dir), read_table(spark, data_dir, "app_catalog"))
    return filled.select("sessionid", "appid", "appname", "app_name", "provincename")


def audience_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every session's tags by type, each weighted by the number of log rows that carry it.

    Types are the system, network, ad slot, province and city of a row, its app's name and its app's category.
    """
    bids = parse_bid_lines(read_table(spark, data_dir, "bid_log"), BID_FIELDS | TAG_FIELDS).where("sessionid IS NOT NULL")
    catalog = read_table(spark, data_dir, "app_catalog")
    categories = dictionary(catalog, "app_id", "category").withColumnRenamed("app_id", "appid")
    tagged = fill_app_names(bids, catalog).join(bounded_broadcast(categories), "appid", "left")
    tags = {"os": "os", "network": "network", "adslot": "ad_slot", "province": "provincename", "city": "cityname", "app": "app_name", "category": "category"}
    each = F.explode(F.array(*(F.struct(F.lit(kind).alias("tag_type"), F.col(name).alias("tag")) for kind, name in tags.items()))).alias("t")
    return tagged.select("sessionid", each).where("t.tag IS NOT NULL").groupBy("sessionid", "t.tag_type", "t.tag").agg(F.count(F.lit(1)).alias("weight"))


def bid_log_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, how many raw lines have which problem in which field, beside the day's lines.

    The load drops short lines and reads malformed numbers as 0; here they are counted, along with
    repeated lines, missing values and app ids that the dictionary lacks.
    """
    parts = F.col("parts")
    lines = read_table(spark, data_dir, "bid_log").select("line", split_fields("line", "|").alias("parts")).select(
        "line", "parts", F.to_date(F.try_to_timestamp(field(parts, 3), F.lit("yyyy-MM-dd HH:mm:ss"))).alias("day"))

    def problem(when: Column, name: str, label: str) -> Column:
        return F.when(when, F.struct(F.lit(name).alias("field"), F.lit(label).alias("problem")))

    known = read_table(spark, data_dir, "app_catalog").select(F.col("app_id").alias("known_id")).distinct()
    checked = lines.join(bounded_broadcast(known), field(parts, BID_FIELDS["appid"][0]) == F.col("known_id"), "left")
    short, found = F.size("parts") < MIN_FIELDS, []
    for name, (position, kind) in BID_FIELDS.items():
        value = field(parts, position)
        empty = (value if kind == "text" else F.trim(value)) == ""
        found.append(problem(~short & empty, name, "missing"))
        if kind != "text":
            readable = int_or_null(value, "int") if kind == "int" else decimal_or_null(value)
            found.append(problem(~short & ~empty & readable.isNull(), name, "malformed"))
    found += [problem(short, "line", "short"), problem(~short & (field(parts, BID_FIELDS["appid"][0]) != "") & F.col("known_id").isNull(), "appid", "unknown")]
    by_field = (checked.select("day", F.explode(F.array_compact(F.array(*found))).alias("p")).groupBy("day", "p.field", "p.problem")
                .agg(F.count(F.lit(1)).alias("lines")))
    # Lines are compared by digest, which is shorter to shuffle.
    copies = lines.groupBy("day", F.sha2("line", 256)).agg((F.count(F.lit(1)) - 1).alias("extra")).where("extra > 0")
    repeated = copies.groupBy("day").agg(F.sum("extra").alias("lines")).select("day", F.lit("line").alias("field"), F.lit("repeated").alias("problem"), "lines")
    totals = lines.groupBy(F.col("day").alias("_day")).agg(F.count(F.lit(1)).alias("day_lines"))
    return (by_field.unionByName(repeated).join(totals, F.col("day").eqNullSafe(F.col("_day")))
            .select("day", "field", "problem", "lines", "day_lines"))


APP_REPORT_COLUMNS = ["app_name", "raw_requests", "valid_requests", "ad_requests", "bids", "wins",
                      "ad_spend", "ad_cost", "impressions", "clicks"]


def app_funnel(bids: DataFrame, catalog: DataFrame | None, rules: str = "sql") -> DataFrame:
    """Nine measures per app name, over rows that carry an app id or name."""
    kept = bids.where(F.col("appid").isNotNull() | F.col("appname").isNotNull())
    if catalog is None:
        named = kept.withColumn("app_name", F.coalesce("appname", F.lit("other")))
    else:
        named = fill_app_names(kept, catalog)
    return funnel(named, ["app_name"], rules).select(*APP_REPORT_COLUMNS)


def app_funnel_report(spark: SparkSession, data_dir: str, dst: str | None = None) -> DataFrame:
    """The app funnel, saved as comma-separated text lines in report order.

    The report (one row per app) is checkpointed once, so writing it and
    returning it do not scan the bid log twice.
    """
    dst = dst or shared_folder(spark, "app_funnel_report")
    report = app_funnel(typed_bids(spark, data_dir), read_table(spark, data_dir, "app_catalog")).checkpoint()
    sink_text(report, dst, ",")
    return report


# Reference SQL (DuckDB) for the typed bid log; every ad report below builds on it.
TYPED_BIDS_SQL = """
WITH parts AS (SELECT string_split(line, '|') AS p FROM bid_log),
bids AS (
  SELECT NULLIF(p[1], '') AS sessionid, NULLIF(p[7], '') AS provincename, NULLIF(p[8], '') AS cityname,
    NULLIF(p[2], '') AS appname, NULLIF(p[3], '') AS appid,
    COALESCE(CASE WHEN regexp_full_match(trim(p[11]), '[+-]?[0-9]+') THEN TRY_CAST(trim(p[11]) AS INTEGER) END, 0) AS requestmode,
    COALESCE(CASE WHEN regexp_full_match(trim(p[12]), '[+-]?[0-9]+') THEN TRY_CAST(trim(p[12]) AS INTEGER) END, 0) AS processnode,
    COALESCE(CASE WHEN regexp_full_match(trim(p[13]), '[+-]?[0-9]+') THEN TRY_CAST(trim(p[13]) AS INTEGER) END, 0) AS iseffective,
    COALESCE(CASE WHEN regexp_full_match(trim(p[14]), '[+-]?[0-9]+') THEN TRY_CAST(trim(p[14]) AS INTEGER) END, 0) AS isbilling,
    COALESCE(CASE WHEN regexp_full_match(trim(p[15]), '[+-]?[0-9]+') THEN TRY_CAST(trim(p[15]) AS INTEGER) END, 0) AS isbid,
    COALESCE(CASE WHEN regexp_full_match(trim(p[16]), '[+-]?[0-9]+') THEN TRY_CAST(trim(p[16]) AS INTEGER) END, 0) AS adorderid,
    COALESCE(CASE WHEN regexp_full_match(trim(p[17]), '[+-]?[0-9]+') THEN TRY_CAST(trim(p[17]) AS INTEGER) END, 0) AS iswin,
    COALESCE(CASE WHEN regexp_full_match(trim(p[18]), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(trim(p[18]) AS DOUBLE) END, 0) AS winprice,
    COALESCE(CASE WHEN regexp_full_match(trim(p[19]), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(trim(p[19]) AS DOUBLE) END, 0) AS adpayment
  FROM parts WHERE len(p) >= 20)
"""

BID_LOG_ROWS_SQL = TYPED_BIDS_SQL + "SELECT * FROM bids"

BID_LOG_SHORT_ROWS_SQL = TYPED_BIDS_SQL + "SELECT sessionid, provincename FROM bids"

PROVINCE_COUNTS_SQL = TYPED_BIDS_SQL + "SELECT provincename, COUNT(*) AS ct FROM bids GROUP BY provincename"

PROVINCE_COUNTS_RAW_TEXT_SQL = """
SELECT string_split(line, '|')[7] AS provincename, COUNT(*) AS ct
FROM bid_log WHERE len(string_split(line, '|')) >= 20 GROUP BY 1
"""

_FUNNEL_SQL = """
  COUNT(*) FILTER (WHERE requestmode = 1 AND processnode >= 1) AS raw_requests,
  COUNT(*) FILTER (WHERE requestmode = 1 AND processnode >= 2) AS valid_requests,
  COUNT(*) FILTER (WHERE requestmode = 1 AND processnode = 3) AS ad_requests,
  COUNT(*) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND isbid = 1 AND adorderid <> 0) AS bids,
  COUNT(*) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND iswin = 1) AS wins,
  CAST(SUM(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN CAST(winprice AS DECIMAL(24,6)) ELSE 0 END) / 1000 AS DOUBLE) AS ad_spend,
  CAST(SUM(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN CAST(adpayment AS DECIMAL(24,6)) ELSE 0 END) / 1000 AS DOUBLE) AS ad_cost,
  COUNT(*) FILTER (WHERE requestmode = 2 AND iseffective = 1) AS impressions,
  COUNT(*) FILTER (WHERE requestmode = 3 AND iseffective = 1) AS clicks
"""

AREA_FUNNEL_SQL = TYPED_BIDS_SQL + """
SELECT provincename, cityname, valid_requests, ad_requests, bids, wins, impressions, clicks, ad_cost, ad_spend
FROM (SELECT provincename, cityname, """ + _FUNNEL_SQL + """ FROM bids GROUP BY provincename, cityname)
"""

AREA_FUNNEL_FULL_SQL = TYPED_BIDS_SQL + """
SELECT provincename, cityname, """ + _FUNNEL_SQL + """ FROM bids GROUP BY provincename, cityname
"""

AREA_FUNNEL_VECTOR_RULES_SQL = TYPED_BIDS_SQL + """
SELECT provincename, cityname,
  COUNT(*) FILTER (WHERE requestmode = 1 AND processnode IN (1, 2, 3)) AS raw_requests,
  COUNT(*) FILTER (WHERE requestmode = 1 AND processnode IN (2, 3)) AS valid_requests,
  COUNT(*) FILTER (WHERE requestmode = 1 AND processnode = 3) AS ad_requests,
  COUNT(*) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND isbid = 1 AND adorderid <> 0) AS bids,
  COUNT(*) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND isbid = 1 AND adorderid = 0) AS wins,
  CAST(SUM(CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 AND adorderid = 0 THEN CAST(winprice AS DECIMAL(24,6)) ELSE 0 END) / 1000 AS DOUBLE) AS ad_spend,
  CAST(SUM(CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 AND adorderid = 0 THEN CAST(adpayment AS DECIMAL(24,6)) ELSE 0 END) / 1000 AS DOUBLE) AS ad_cost,
  COUNT(*) FILTER (WHERE requestmode = 2 AND iseffective = 1) AS impressions,
  COUNT(*) FILTER (WHERE requestmode = 3 AND iseffective = 1) AS clicks
FROM bids GROUP BY provincename, cityname
"""

_APP_DICT_SQL = """,
dict AS (SELECT app_id, MAX(app_name) AS dict_name FROM app_catalog
         WHERE app_name IS NOT NULL AND app_name <> '' GROUP BY app_id),
named AS (SELECT b.*, COALESCE(b.appname, d.dict_name, 'other') AS app_name
          FROM bids b LEFT JOIN dict d ON b.appid = d.app_id)
"""

BID_APP_NAME_FILL_SQL = TYPED_BIDS_SQL + _APP_DICT_SQL + """
SELECT sessionid, appid, appname, app_name, provincename FROM named
"""

APP_FUNNEL_REPORT_SQL = TYPED_BIDS_SQL + _APP_DICT_SQL + """
SELECT app_name, """ + _FUNNEL_SQL + """ FROM named
WHERE appid IS NOT NULL OR appname IS NOT NULL GROUP BY app_name
"""


def province_counts_jdbc(spark: SparkSession, data_dir: str, url: str, table: str, mode: str = "errorifexists",
                         properties: dict | None = None) -> DataFrame:
    """Province counts stored in a database table; returns the report rows written."""
    report = province_counts(typed_bids(spark, data_dir))
    sink_jdbc(report, url, table, mode, properties)
    return report


def app_funnel_vector_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The app funnel under the alternative measure rules (a win is a billed bid without an order)."""
    return app_funnel(typed_bids(spark, data_dir), read_table(spark, data_dir, "app_catalog"), "vector")


APP_FUNNEL_VECTOR_RULES_SQL = TYPED_BIDS_SQL + _APP_DICT_SQL + """
SELECT app_name,
  COUNT(*) FILTER (WHERE requestmode = 1 AND processnode IN (1, 2, 3)) AS raw_requests,
  COUNT(*) FILTER (WHERE requestmode = 1 AND processnode IN (2, 3)) AS valid_requests,
  COUNT(*) FILTER (WHERE requestmode = 1 AND processnode = 3) AS ad_requests,
  COUNT(*) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND isbid = 1 AND adorderid <> 0) AS bids,
  COUNT(*) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND isbid = 1 AND adorderid = 0) AS wins,
  CAST(SUM(CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 AND adorderid = 0 THEN CAST(winprice AS DECIMAL(24,6)) ELSE 0 END) / 1000 AS DOUBLE) AS ad_spend,
  CAST(SUM(CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 AND adorderid = 0 THEN CAST(adpayment AS DECIMAL(24,6)) ELSE 0 END) / 1000 AS DOUBLE) AS ad_cost,
  COUNT(*) FILTER (WHERE requestmode = 2 AND iseffective = 1) AS impressions,
  COUNT(*) FILTER (WHERE requestmode = 3 AND iseffective = 1) AS clicks
FROM named WHERE appid IS NOT NULL OR appname IS NOT NULL GROUP BY app_name
"""

AUDIENCE_TAGS_SQL = TYPED_BIDS_SQL.replace("SELECT NULLIF(p[1], '')", "SELECT NULLIF(p[6], '') AS os, NULLIF(p[9], '') AS network, NULLIF(p[10], '') AS ad_slot, NULLIF(p[1], '')") + _APP_DICT_SQL + """,
cat AS (SELECT app_id, MAX(category) AS category FROM app_catalog WHERE category <> '' GROUP BY app_id),
t AS (SELECT sessionid, unnest([{'k': 'os', 'v': os}, {'k': 'network', 'v': network}, {'k': 'adslot', 'v': ad_slot}, {'k': 'province', 'v': provincename},
        {'k': 'city', 'v': cityname}, {'k': 'app', 'v': app_name}, {'k': 'category', 'v': category}]) AS t
      FROM named LEFT JOIN cat ON appid = cat.app_id WHERE sessionid IS NOT NULL)
SELECT sessionid, t.k AS tag_type, t.v AS tag, COUNT(*) AS weight FROM t WHERE t.v IS NOT NULL GROUP BY ALL
"""


def _quality_checks_sql() -> str:
    checks = []
    for name, (position, kind) in BID_FIELDS.items():
        value = f"p[{position + 1}]"
        if kind == "text":
            checks.append(f"SELECT day, '{name}' AS field, 'missing' AS problem FROM long WHERE {value} = ''")
            continue
        pattern, sql_type = ("[+-]?[0-9]+", "INTEGER") if kind == "int" else ("[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)", "DOUBLE")
        checks.append(f"SELECT day, '{name}', 'missing' FROM long WHERE trim({value}) = ''")
        checks.append(f"SELECT day, '{name}', 'malformed' FROM long WHERE trim({value}) <> '' "
                      f"AND (NOT regexp_full_match(trim({value}), '{pattern}') OR TRY_CAST(trim({value}) AS {sql_type}) IS NULL)")
    return " UNION ALL ".join(checks)


BID_LOG_QUALITY_SQL = """
WITH l AS (SELECT line, string_split(line, '|') AS p, CAST(try_strptime(string_split(line, '|')[4], '%Y-%m-%d %H:%M:%S') AS DATE) AS day FROM bid_log),
long AS (SELECT * FROM l WHERE len(p) >= 20),
found AS (""" + _quality_checks_sql() + """
  UNION ALL SELECT day, 'line', 'short' FROM l WHERE len(p) < 20
  UNION ALL SELECT day, 'line', 'repeated' FROM (SELECT day, row_number() OVER (PARTITION BY line) AS n FROM l) WHERE n > 1
  UNION ALL SELECT day, 'appid', 'unknown' FROM long WHERE p[3] <> '' AND p[3] NOT IN (SELECT app_id FROM app_catalog)),
days AS (SELECT day, COUNT(*) AS day_lines FROM l GROUP BY day)
SELECT f.day, field, problem, COUNT(*) AS lines, ANY_VALUE(day_lines) AS day_lines
FROM found f JOIN days d ON f.day IS NOT DISTINCT FROM d.day GROUP BY 1, 2, 3
"""
