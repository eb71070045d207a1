"""Shop clickstream: per-session rollups, user enrichment, task filters and bucket shares.

A session is never materialised as a group of rows: one grouped aggregate over
``session_id`` computes its user, times, depth and distinct keyword and category
sets, with map-side partial aggregation. Joins to users shuffle on ``user_id``
(or broadcast when the user table is small); adaptive execution splits the
partitions of very active users.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from logweave.functions.lists import id_list
from logweave.functions.packing import pack_fields, unpack_field
from logweave.functions.times import TIME_FORMAT, parse_action_time, time_keys
from logweave.operators.aggregates import histogram, share
from logweave.operators.filters import as_list, filter_sessions
from logweave.session import pin_utc, shared_folder
from logweave.sources.sinks import sink_table
from logweave.sources.tables import read_table, scan_table

# Duration buckets in seconds and depth buckets in actions: (label, low, high), both
# edges inclusive, None for an open top.
VISIT_BUCKETS = [("1s_3s", 1, 3), ("4s_6s", 4, 6), ("7s_9s", 7, 9), ("10s_30s", 10, 30),
                 ("30s_60s", 31, 60), ("1m_3m", 61, 180), ("3m_10m", 181, 600),
                 ("10m_30m", 601, 1800), ("30m", 1801, None)]
STEP_BUCKETS = [("1_3", 1, 3), ("4_6", 4, 6), ("7_9", 7, 9), ("10_30", 10, 30),
                ("30_60", 31, 60), ("60", 61, None)]

# The shipped session task: only the age range takes effect; dates cover the log.
SHIPPED_TASK = {"start_date": "2026-03-01", "end_date": "2026-04-01", "start_age": 20, "end_age": 50}

SESSION_COLUMNS = ["session_id", "user_id", "start_time", "visit_length", "step_length",
                   "search_keywords", "click_category_ids"]
USER_COLUMNS = ["age", "professional", "city", "sex"]
ID_LIST_COLUMNS = ["order_category_ids", "order_product_ids", "pay_category_ids", "pay_product_ids"]


def actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clickstream of a data folder, with the session time zone pinned to UTC."""
    pin_utc(spark)
    return read_table(spark, data_dir, "visit_actions")


def with_action_ts(df: DataFrame) -> DataFrame:
    """Adds the parsed action time as action_ts."""
    return df.withColumn("action_ts", parse_action_time(F.col("action_time")))


def session_rollup_of(acts: DataFrame) -> DataFrame:
    """One row per session_id: smallest user, start, duration, depth, keyword and category sets."""
    ts = parse_action_time(F.col("action_time"))
    kw = F.col("search_keyword")
    cat = F.col("click_category_id")
    rolled = acts.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        F.min(ts).alias("start_time"),
        F.max(ts).alias("_end"),
        F.count(F.lit(1)).alias("step_length"),
        F.array_sort(F.collect_set(F.when(kw.isNotNull() & (kw != ""), kw))).alias("search_keywords"),
        F.array_sort(F.collect_set(F.when(cat != -1, cat))).alias("click_category_ids"))
    return rolled.select(
        "session_id", "user_id", "start_time",
        (F.unix_seconds("_end") - F.unix_seconds("start_time")).alias("visit_length"),
        "step_length", "search_keywords", "click_category_ids")


def session_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per session of the clickstream."""
    return session_rollup_of(actions(spark, data_dir))


def visit_action_time_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every action with its parsed time and zero-padded day, hour and minute keys."""
    ts = parse_action_time(F.col("action_time"))
    keys = time_keys(F.col("action_ts"))
    return (actions(spark, data_dir).select("session_id", "action_time", ts.alias("action_ts"))
            .select("session_id", "action_time", "action_ts", *[v.alias(k) for k, v in keys.items()]))


def visit_action_id_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every action with its order and payment id lists as clean integer arrays."""
    return actions(spark, data_dir).select("session_id", *[id_list(F.col(c)).alias(c) for c in ID_LIST_COLUMNS])


def session_info_pack_of(sessions: DataFrame) -> DataFrame:
    """Each rollup as one 'sessionid=...|searchKeywords=...|...' record."""
    info = pack_fields([
        ("sessionid", F.col("session_id")),
        ("searchKeywords", F.array_join("search_keywords", ",")),
        ("clickCategoryIds", F.array_join(F.col("click_category_ids").cast("array<string>"), ",")),
        ("visitLength", F.col("visit_length")),
        ("stepLength", F.col("step_length")),
        ("startTime", F.date_format("start_time", TIME_FORMAT)),
    ])
    return sessions.select("session_id", "user_id", info.alias("info"))


def session_info_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every session rollup packed as one key=value record."""
    return session_info_pack_of(session_rollup(spark, data_dir))


def _unpack_int(info, key: str):
    value = unpack_field(info, key)
    return F.when(value.rlike(r"^[+-]?[0-9]+\z"), value.try_cast("bigint"))


def session_info_unpack_of(packed: DataFrame) -> DataFrame:
    """Typed fields read back out of packed session records."""
    info = F.col("info")
    return packed.select(
        unpack_field(info, "sessionid").alias("session_id"),
        unpack_field(info, "searchKeywords").alias("search_keywords"),
        unpack_field(info, "clickCategoryIds").alias("click_category_ids"),
        _unpack_int(info, "visitLength").alias("visit_length"),
        _unpack_int(info, "stepLength").alias("step_length"),
        unpack_field(info, "startTime").alias("start_time"))


def session_info_unpack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields read back from the packed session records."""
    return session_info_unpack_of(session_info_pack(spark, data_dir))


def visit_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per duration bucket, all nine buckets present."""
    return histogram(session_rollup(spark, data_dir), "visit_length", VISIT_BUCKETS)


def step_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per depth bucket, all six buckets present."""
    return histogram(session_rollup(spark, data_dir), "step_length", STEP_BUCKETS)


def _bucket_counts():
    v, s = F.col("visit_length"), F.col("step_length")
    out = [F.count(F.lit(1)).alias("session_count")]
    for label, lo, hi in VISIT_BUCKETS:
        out.append(F.count_if(v >= lo if hi is None else v.between(lo, hi)).alias(f"visit_{label}"))
    for label, lo, hi in STEP_BUCKETS:
        out.append(F.count_if(s >= lo if hi is None else s.between(lo, hi)).alias(f"step_{label}"))
    return out


def bucket_names() -> list[str]:
    """Output names of the duration and depth share columns, in order."""
    return [f"visit_{b[0]}" for b in VISIT_BUCKETS] + [f"step_{b[0]}" for b in STEP_BUCKETS]


def session_ratios_of(sessions: DataFrame) -> DataFrame:
    """Session count and every bucket's share, in one aggregate pass."""
    counts = sessions.agg(*_bucket_counts())
    return counts.select("session_count", *[share(n, "session_count").alias(n) for n in bucket_names()])


def session_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session count and every bucket share over all sessions."""
    return session_ratios_of(session_rollup(spark, data_dir))


def session_ratios_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The session count and bucket shares of each day on which sessions start; NULL if no start is known."""
    counts = session_rollup(spark, data_dir).groupBy(F.to_date("start_time").alias("day")).agg(*_bucket_counts())
    return counts.select("day", "session_count", *[share(n, "session_count").alias(n) for n in bucket_names()])


def users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user profiles of a data folder."""
    return read_table(spark, data_dir, "app_users")


def join_users(sessions: DataFrame, users_df: DataFrame) -> DataFrame:
    """Sessions with the user's age, profession, city and sex; sessions without a user drop out."""
    return sessions.join(users_df.select("user_id", *USER_COLUMNS), "user_id", "inner").select(
        *SESSION_COLUMNS, *USER_COLUMNS)


def session_user_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions with their user's age, profession, city and sex; sessions without a user dropped."""
    return join_users(session_rollup(spark, data_dir), users(spark, data_dir))


def session_filter(spark: SparkSession, data_dir: str, params: Mapping = SHIPPED_TASK) -> DataFrame:
    """Enriched sessions that meet the task parameters (by default the shipped task: ages 20 to 50)."""
    return filter_sessions(session_user_join(spark, data_dir), params)


def filter_with_counters(sessions: DataFrame, params: Mapping,
                         observation: Observation | None = None) -> tuple[DataFrame, Observation]:
    """Filtered sessions plus an ``Observation`` holding the session and bucket counters.

    The counters are gathered by the same pass that produces the rows and are
    available once an action over the returned DataFrame has finished.
    """
    observation = observation or Observation("session_counters")
    kept = filter_sessions(sessions, params).observe(observation, *_bucket_counts())
    return kept, observation


def session_filter_counters(spark: SparkSession, data_dir: str, params: Mapping = SHIPPED_TASK,
                            observation: Observation | None = None) -> DataFrame:
    """The filtered sessions. Pass an ``observation`` to read the session and bucket counters from
    it; the pass that produces the rows fills it."""
    kept, _ = filter_with_counters(session_user_join(spark, data_dir), params, observation)
    return kept


SHOP_TABLES = {"user_visit_action": "visit_actions", "user_info": "app_users", "product_info": "products"}

# The clickstream has a folder per load date, and lies in buckets by session for the rollup. Users
# lie in buckets by id for the join.
TABLE_LAYOUT = {"visit_actions": {"partition_by": ["date"], "bucket_by": "session_id"}, "app_users": {"bucket_by": "user_id"}}


def load_shop_tables(spark: SparkSession, data_dir: str, names: Mapping[str, str] = SHOP_TABLES, buckets: int = 8) -> DataFrame:
    """Drop and recreate the catalog tables the session jobs read; rows are copied unchanged."""
    for table, source in names.items():
        sink_table(read_table(spark, data_dir, source), table, shared_folder(spark, f"catalog-{table}"),
                   buckets=buckets, **TABLE_LAYOUT.get(source, {}))
    counts = [spark.table(t).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(t).alias("table_name"), "row_count") for t in names]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def shop_tables_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the action, user and product tables into the catalog and reports their row counts."""
    return load_shop_tables(spark, data_dir)


def session_report_from_catalog(spark: SparkSession, params: Mapping, actions_table: str = "user_visit_action",
                                users_table: str = "user_info") -> DataFrame:
    """The session job: date range from the catalog, rollup, user join, filter, shares in one pass.

    Over tables written by ``load_shop_tables`` only the folders of the date range are read, and the
    clickstream is rolled up where it lies, without a shuffle.
    """
    pin_utc(spark)
    acts = scan_table(spark, actions_table, params["start_date"], params["end_date"])
    sessions = join_users(session_rollup_of(acts), spark.table(users_table))
    return session_ratios_of(filter_sessions(sessions, params))


def session_report_catalog(spark: SparkSession, data_dir: str, params: Mapping = SHIPPED_TASK) -> DataFrame:
    """Loads the shop tables into the catalog and runs the session job on them, as a nightly run does."""
    load_shop_tables(spark, data_dir)
    return session_report_from_catalog(spark, params)


def session_report(spark: SparkSession, data_dir: str, params: Mapping = SHIPPED_TASK) -> DataFrame:
    """The session job over a data folder: bucket shares for the task parameters.

    The files are named in the catalog where they lie, under names private to this run, so nothing
    is copied and existing tables stay as they are. The names go once the report is planned.
    """
    names = {source: f"{source}_{uuid.uuid4().hex}" for source in ("visit_actions", "app_users")}
    try:
        for source, name in names.items():
            spark.catalog.createTable(name, f"{data_dir.rstrip('/')}/{source}.parquet", "parquet")
        report = session_report_from_catalog(spark, params, *names.values())
        report.schema
    finally:
        for name in names.values():
            spark.sql(f"DROP TABLE IF EXISTS {name}")
    return report


def page_flow_conversion_of(acts: DataFrame, flow: str = "1,2,3,4,5,6,7") -> DataFrame:
    """Single-jump conversion along ``flow``: jumps a->b over views of a, per consecutive pair.

    Neighbouring actions are found within each minute of a session; the last page of a minute
    then meets the first of the session's next one. A long session so spreads over many
    tasks, and only one row per minute of it comes together.
    """
    pages = [int(p) for p in as_list(flow)]
    pairs = list(zip(pages, pages[1:]))
    timed = with_action_ts(acts).where(F.col("action_ts").isNotNull()).select("session_id", "action_ts", "page_id")
    minutes = timed.withColumn("minute", F.date_trunc("minute", "action_ts"))
    in_minute = Window.partitionBy("session_id", "minute").orderBy("action_ts", "page_id")
    within = minutes.select("page_id", F.lead("page_id").over(in_minute).alias("next_page"))
    visit = F.struct("action_ts", "page_id")
    ends = minutes.groupBy("session_id", "minute").agg(F.min(visit).alias("first"), F.max(visit).alias("last"))
    between = ends.select(F.col("last.page_id").alias("page_id"), F.lead("first.page_id").over(
        Window.partitionBy("session_id").orderBy("minute")).alias("next_page"))
    jumps = (within.unionByName(between).where("next_page IS NOT NULL")
             .where(F.concat_ws("_", "page_id", "next_page").isin([f"{a}_{b}" for a, b in pairs]))
             .groupBy("page_id", "next_page").agg(F.count(F.lit(1)).alias("jumps")))
    views = (timed.where(F.col("page_id").isin(sorted({a for a, _ in pairs})))
             .groupBy("page_id").agg(F.count(F.lit(1)).alias("from_views")))
    wanted = acts.sparkSession.createDataFrame(
        [(f"{a}_{b}", a, b) for a, b in pairs], "page_flow string, page_id long, next_page long")
    joined = (wanted.join(jumps, ["page_id", "next_page"], "left").join(views, "page_id", "left")
              .select("page_flow", F.coalesce("jumps", F.lit(0)).alias("jumps"),
                      F.coalesce("from_views", F.lit(0)).alias("from_views")))
    return joined.select("page_flow", "jumps", "from_views", share("jumps", "from_views").alias("rate"))


def page_flow_conversion(spark: SparkSession, data_dir: str, flow: str = "1,2,3,4,5,6,7") -> DataFrame:
    """Single-jump conversion rates along the target page flow."""
    return page_flow_conversion_of(actions(spark, data_dir), flow)


def top_categories_of(acts: DataFrame, n: int = 10) -> DataFrame:
    """Categories ranked by clicks, then orders, then payments (each order or payment row counts once)."""
    clicks = acts.where(F.col("click_category_id") != -1).select(
        F.col("click_category_id").alias("category_id"), F.lit(1).alias("c"), F.lit(0).alias("o"), F.lit(0).alias("p"))
    ords = acts.select(F.explode(F.array_distinct(id_list(F.col("order_category_ids")))).alias("category_id"),
                       F.lit(0).alias("c"), F.lit(1).alias("o"), F.lit(0).alias("p"))
    pays = acts.select(F.explode(F.array_distinct(id_list(F.col("pay_category_ids")))).alias("category_id"),
                       F.lit(0).alias("c"), F.lit(0).alias("o"), F.lit(1).alias("p"))
    totals = (clicks.unionByName(ords).unionByName(pays).groupBy("category_id")
              .agg(F.sum("c").cast("bigint").alias("clicks"), F.sum("o").cast("bigint").alias("orders"),
                   F.sum("p").cast("bigint").alias("payments")))
    order = [F.desc("clicks"), F.desc("orders"), F.desc("payments"), F.asc("category_id")]
    top = totals.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "category_id", "clicks", "orders", "payments")


def top_categories(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n categories ranked by clicks, orders and payments."""
    return top_categories_of(actions(spark, data_dir), n)


def hourly_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions, searches, clicks, orders and payments per calendar hour."""
    keyed = actions(spark, data_dir).withColumn(
        "hour_key", time_keys(parse_action_time(F.col("action_time")))["hour_key"])
    return (keyed.where(F.col("hour_key").isNotNull()).groupBy("hour_key").agg(
        F.count(F.lit(1)).alias("actions"),
        F.count_if(F.col("search_keyword").isNotNull()).alias("searches"),
        F.count_if(F.col("click_category_id") != -1).alias("clicks"),
        F.count_if(F.col("order_category_ids").isNotNull()).alias("orders"),
        F.count_if(F.col("pay_category_ids").isNotNull()).alias("payments")))


def session_duration_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentiles of duration and depth from mergeable sketches."""
    qs = [0.5, 0.9, 0.99]
    agg = session_rollup(spark, data_dir).agg(
        F.percentile_approx("visit_length", qs, accuracy).alias("v"),
        F.percentile_approx("step_length", qs, accuracy).alias("s"))
    names = ["p50", "p90", "p99"]
    return agg.select(*[F.get("v", i).cast("bigint").alias(f"visit_{n}") for i, n in enumerate(names)],
                      *[F.get("s", i).cast("bigint").alias(f"step_{n}") for i, n in enumerate(names)])


def search_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches and distinct sessions per exact keyword."""
    kw = F.col("search_keyword")
    return (actions(spark, data_dir).where(kw.isNotNull() & (kw != "")).groupBy("search_keyword")
            .agg(F.count(F.lit(1)).alias("searches"), F.count_distinct("session_id").alias("sessions")))


def product_status_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with the integer ``product_status`` read from their JSON extra info.

    It is NULL unless the whole text is one JSON object.
    """
    # JSON readers stop after the first value; within brackets, anything after it is an error.
    listed = F.from_json(F.concat(F.lit("["), "extend_info", F.lit("]")), "array<map<string,string>>")
    raw = F.when(F.size(listed) == 1, F.get(listed, 0)["product_status"])
    status = F.when(F.trim(raw).rlike(r"^[+-]?[0-9]+\z"), F.trim(raw).try_cast("int"))
    return read_table(spark, data_dir, "products").select("product_id", "product_name", status.alias("product_status"))


# Reference SQL (DuckDB). Sessions are rolled up from the parsed actions.
SESSIONS_SQL = """
WITH va AS (SELECT *, try_strptime(action_time, '%Y-%m-%d %-H:%M:%S') AS ts FROM visit_actions),
sessions AS (
  SELECT session_id, MIN(user_id) AS user_id, MIN(ts) AS start_time,
    CAST(epoch(MAX(ts)) - epoch(MIN(ts)) AS BIGINT) AS visit_length, COUNT(*) AS step_length,
    COALESCE(list_sort(list_distinct(list(search_keyword) FILTER (WHERE search_keyword IS NOT NULL AND search_keyword <> ''))), []) AS search_keywords,
    COALESCE(list_sort(list_distinct(list(click_category_id) FILTER (WHERE click_category_id <> -1))), []) AS click_category_ids
  FROM va GROUP BY session_id)
"""

SESSION_ROLLUP_SQL = SESSIONS_SQL + "SELECT * FROM sessions"

VISIT_ACTION_TIME_KEYS_SQL = """
WITH va AS (SELECT *, try_strptime(action_time, '%Y-%m-%d %-H:%M:%S') AS ts FROM visit_actions)
SELECT session_id, action_time, ts AS action_ts, strftime(ts, '%Y%m%d') AS date_key,
  strftime(ts, '%Y-%m-%d_%H') AS hour_key, strftime(ts, '%Y%m%d%H%M') AS minute_key FROM va
"""

_ID_LIST = ("list_filter(list_transform(string_split({c}, ','), lambda x: CASE WHEN regexp_full_match(trim(x), "
            "'[+-]?[0-9]+') THEN TRY_CAST(trim(x) AS BIGINT) END), lambda x: x IS NOT NULL)")

ID_LISTS_SQL = "SELECT session_id, " + ", ".join(_ID_LIST.format(c=c) + f" AS {c}" for c in ID_LIST_COLUMNS) + " FROM visit_actions"

VISIT_ACTION_ID_LISTS_SQL = ID_LISTS_SQL

_PACKED_SQL = SESSIONS_SQL + """,
packed AS (
  SELECT session_id, user_id,
    'sessionid=' || session_id || '|searchKeywords=' || array_to_string(search_keywords, ',')
    || '|clickCategoryIds=' || array_to_string(click_category_ids, ',')
    || '|visitLength=' || COALESCE(CAST(visit_length AS VARCHAR), '') || '|stepLength=' || CAST(step_length AS VARCHAR)
    || '|startTime=' || COALESCE(strftime(start_time, '%Y-%m-%d %H:%M:%S'), '') AS info
  FROM sessions)
"""

SESSION_INFO_PACK_SQL = _PACKED_SQL + "SELECT session_id, user_id, info FROM packed"

_UNPACK = ("NULLIF(CASE WHEN contains(list_filter(string_split(info, '|'), lambda x: split_part(x, '=', 1) = '{k}')[1], '=') "
           "THEN substr(list_filter(string_split(info, '|'), lambda x: split_part(x, '=', 1) = '{k}')[1], {n}) END, '')")

SESSION_INFO_UNPACK_SQL = _PACKED_SQL + "SELECT " + ", ".join([
    _UNPACK.format(k="sessionid", n=11) + " AS session_id",
    _UNPACK.format(k="searchKeywords", n=16) + " AS search_keywords",
    _UNPACK.format(k="clickCategoryIds", n=18) + " AS click_category_ids",
    "TRY_CAST(" + _UNPACK.format(k="visitLength", n=13) + " AS BIGINT) AS visit_length",
    "TRY_CAST(" + _UNPACK.format(k="stepLength", n=12) + " AS BIGINT) AS step_length",
    _UNPACK.format(k="startTime", n=11) + " AS start_time",
]) + " FROM packed"


def _buckets_values(buckets) -> str:
    top = 9223372036854775807
    return ", ".join(f"('{label}', {lo}, {top if hi is None else hi}, {i})" for i, (label, lo, hi) in enumerate(buckets))


VISIT_LENGTH_HISTOGRAM_SQL = SESSIONS_SQL + f"""
SELECT b.bucket, COUNT(s.session_id) AS sessions
FROM (VALUES {_buckets_values(VISIT_BUCKETS)}) b(bucket, lo, hi, ord)
LEFT JOIN sessions s ON s.visit_length BETWEEN b.lo AND b.hi GROUP BY b.bucket, b.ord
"""

STEP_LENGTH_HISTOGRAM_SQL = SESSIONS_SQL + f"""
SELECT b.bucket, COUNT(s.session_id) AS sessions
FROM (VALUES {_buckets_values(STEP_BUCKETS)}) b(bucket, lo, hi, ord)
LEFT JOIN sessions s ON s.step_length BETWEEN b.lo AND b.hi GROUP BY b.bucket, b.ord
"""


def _ratios_select(source: str) -> str:
    parts = []
    for prefix, col, buckets in (("visit", "visit_length", VISIT_BUCKETS), ("step", "step_length", STEP_BUCKETS)):
        for label, lo, hi in buckets:
            cond = f"{col} >= {lo}" if hi is None else f"{col} BETWEEN {lo} AND {hi}"
            n = f"COUNT(*) FILTER (WHERE {cond})"
            parts.append(f"(({n} * 200 + greatest(COUNT(*), 1)) // (greatest(COUNT(*), 1) * 2)) / 100 AS {prefix}_{label}")
    return "SELECT COUNT(*) AS session_count, " + ", ".join(parts) + f" FROM {source}"


SESSION_RATIOS_SQL = SESSIONS_SQL + _ratios_select("sessions")

SESSION_RATIOS_BY_DAY_SQL = SESSIONS_SQL + _ratios_select("sessions").replace("SELECT", "SELECT CAST(start_time AS DATE) AS day,", 1) + " GROUP BY 1"

_JOINED_SQL = SESSIONS_SQL + """,
joined AS (SELECT s.*, u.age, u.professional, u.city, u.sex FROM sessions s JOIN app_users u ON s.user_id = u.user_id)
"""

SESSION_USER_JOIN_SQL = _JOINED_SQL + "SELECT * FROM joined"

SESSION_FILTER_SQL = _JOINED_SQL + "SELECT * FROM joined WHERE age BETWEEN 20 AND 50"

SESSION_REPORT_SQL = SESSIONS_SQL.replace(
    "FROM visit_actions)", "FROM visit_actions WHERE date BETWEEN '2026-03-01' AND '2026-04-01')") + """,
joined AS (SELECT s.*, u.age FROM sessions s JOIN app_users u ON s.user_id = u.user_id),
kept AS (SELECT * FROM joined WHERE age BETWEEN 20 AND 50)
""" + _ratios_select("kept")

SHOP_TABLES_LOAD_SQL = """
SELECT 'user_visit_action' AS table_name, COUNT(*) AS row_count FROM visit_actions
UNION ALL SELECT 'user_info', COUNT(*) FROM app_users
UNION ALL SELECT 'product_info', COUNT(*) FROM products
"""

PAGE_FLOW_CONVERSION_SQL = """
WITH t AS (SELECT session_id, page_id, try_strptime(action_time, '%Y-%m-%d %-H:%M:%S') AS ts FROM visit_actions),
timed AS (SELECT * FROM t WHERE ts IS NOT NULL),
steps AS (SELECT page_id AS a, lead(page_id) OVER (PARTITION BY session_id ORDER BY ts, page_id) AS b FROM timed),
jumps AS (SELECT a, b, COUNT(*) AS j FROM steps WHERE b IS NOT NULL GROUP BY a, b),
views AS (SELECT page_id AS a, COUNT(*) AS v FROM timed GROUP BY page_id),
pairs AS (SELECT * FROM (VALUES ('1_2', 1, 2), ('2_3', 2, 3), ('3_4', 3, 4), ('4_5', 4, 5), ('5_6', 5, 6), ('6_7', 6, 7)) p(page_flow, a, b))
SELECT page_flow, COALESCE(j, 0) AS jumps, COALESCE(v, 0) AS from_views,
  ((COALESCE(j, 0) * 200 + greatest(COALESCE(v, 0), 1)) // (greatest(COALESCE(v, 0), 1) * 2)) / 100 AS rate
FROM pairs LEFT JOIN jumps USING (a, b) LEFT JOIN views USING (a)
"""

TOP_CATEGORIES_SQL = f"""
WITH hits AS (
  SELECT click_category_id AS category_id, 1 AS c, 0 AS o, 0 AS p FROM visit_actions WHERE click_category_id <> -1
  UNION ALL SELECT unnest(list_distinct({_ID_LIST.format(c="order_category_ids")})), 0, 1, 0 FROM visit_actions
  UNION ALL SELECT unnest(list_distinct({_ID_LIST.format(c="pay_category_ids")})), 0, 0, 1 FROM visit_actions),
totals AS (SELECT category_id, SUM(c) AS clicks, SUM(o) AS orders, SUM(p) AS payments FROM hits GROUP BY category_id)
SELECT CAST(row_number() OVER (ORDER BY clicks DESC, orders DESC, payments DESC, category_id) AS INTEGER) AS rank,
  category_id, CAST(clicks AS BIGINT) AS clicks, CAST(orders AS BIGINT) AS orders, CAST(payments AS BIGINT) AS payments
FROM totals ORDER BY rank LIMIT 10
"""

HOURLY_ACTION_COUNTS_SQL = """
WITH va AS (SELECT *, strftime(try_strptime(action_time, '%Y-%m-%d %-H:%M:%S'), '%Y-%m-%d_%H') AS hour_key FROM visit_actions)
SELECT hour_key, COUNT(*) AS actions, COUNT(*) FILTER (WHERE search_keyword IS NOT NULL) AS searches,
  COUNT(*) FILTER (WHERE click_category_id <> -1) AS clicks,
  COUNT(*) FILTER (WHERE order_category_ids IS NOT NULL) AS orders,
  COUNT(*) FILTER (WHERE pay_category_ids IS NOT NULL) AS payments
FROM va WHERE hour_key IS NOT NULL GROUP BY hour_key
"""

SEARCH_KEYWORD_COUNTS_SQL = """
SELECT search_keyword, COUNT(*) AS searches, COUNT(DISTINCT session_id) AS sessions
FROM visit_actions WHERE search_keyword IS NOT NULL AND search_keyword <> '' GROUP BY search_keyword
"""

PRODUCT_STATUS_EXTRACT_SQL = """
WITH raw AS (SELECT product_id, product_name,
  CASE WHEN json_valid(extend_info) AND json_type(extend_info) = 'OBJECT'
       THEN trim(json_extract_string(extend_info, '$.product_status')) END AS s FROM products)
SELECT product_id, product_name,
  CASE WHEN regexp_full_match(s, '[+-]?[0-9]+') THEN TRY_CAST(s AS INTEGER) END AS product_status FROM raw
"""
