"""Shopper behaviour over the clickstream: active users, retention, baskets, regions, searches and segments.

Actions count by their own time, in UTC, not by the day on which they were loaded. Every report first
reduces the clickstream to small keys within each scan task, so that a shopper or session with
very many actions costs one row per day or second.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.functions.lists import id_list
from logweave.operators.joins import bounded_broadcast
from logweave.operators.ranking import top_n_per_group
from logweave.plans.sessions import ID_LISTS_SQL, PRODUCT_STATUS_EXTRACT_SQL, actions, product_status_extract, with_action_ts

# Sales region of each city id.
REGIONS = {0: "north", 1: "east", 2: "east", 3: "south", 4: "south", 5: "central", 6: "central", 7: "northwest", 8: "southwest", 9: "northeast"}


def timed_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions with a readable time, as ``action_ts``."""
    return with_action_ts(actions(spark, data_dir)).where("action_ts IS NOT NULL")


def user_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user_id, day), once for each day on which a user acted."""
    return timed_actions(spark, data_dir).select("user_id", F.to_date("action_ts").alias("day")).distinct()


def active_users(spark: SparkSession, data_dir: str, week: int = 7, month: int = 30) -> DataFrame:
    """Users active on each day, within the week and the month that end with it, and their ratio.

    A user who acted on a day counts for the windows that end from that day on, until the window has
    passed or the user acts again. Each user's days thus become steps up and down, and one running
    sum over the calendar gives exact distinct counts without comparing days with each other.
    """
    after = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))

    def steps(name: str, length: int) -> list[Column]:
        over = F.least(F.date_add("day", length), F.coalesce("after", F.date_add("day", length)))
        return [F.struct(F.lit(name).alias("name"), day.alias("day"), F.lit(n).alias("n")) for day, n in ((F.col("day"), 1), (over, -1))]

    windows = {"daily_users": 1, "weekly_users": week, "monthly_users": month}
    changes = (user_days(spark, data_dir).withColumn("after", after)
               .select(F.explode(F.array(*(s for name, length in windows.items() for s in steps(name, length)))).alias("s")).select("s.*"))
    by_day = changes.groupBy("day").agg(*(F.sum(F.when(F.col("name") == name, F.col("n")).otherwise(0)).alias(name) for name in windows))
    calendar = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row per day
    return (by_day.select("day", *(F.sum(name).over(calendar).alias(name) for name in windows)).where("daily_users > 0")
            .withColumn("stickiness", F.col("daily_users") / F.col("monthly_users")))


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the users first seen on a day are active again so many days later, and their share."""
    seen = user_days(spark, data_dir).withColumn("cohort_day", F.min("day").over(Window.partitionBy("user_id")))
    counts = seen.groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("day_offset")).agg(F.count(F.lit(1)).alias("active_users"))
    cohort = F.max(F.when(F.col("day_offset") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_day"))
    return counts.select("cohort_day", "day_offset", cohort.alias("cohort_users"), "active_users", (F.col("active_users") / cohort).alias("retention"))


def products_bought_together(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """For each ordered product, the ``n`` products most often in the same order, and how often."""
    orders = actions(spark, data_dir).where("order_product_ids IS NOT NULL").select(
        F.array_sort(F.array_distinct(id_list(F.col("order_product_ids")))).alias("ids"))
    held = orders.select(F.explode("ids").alias("product_id")).groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    # Each pair is counted once, smaller id first, and turned round afterwards.
    pairs = F.flatten(F.transform("ids", lambda a, i: F.transform(F.slice("ids", i + 2, F.size("ids")), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    together = orders.select(F.explode(pairs).alias("p")).groupBy("p.a", "p.b").agg(F.count(F.lit(1)).alias("together"))
    both = together.select(F.explode(F.array(*(F.struct(F.col(own).alias("product_id"), F.col(other).alias("related_product_id"))
                                               for own, other in ("ab", "ba")))).alias("p"), "together").select("p.*", "together")
    best = top_n_per_group(both, "product_id", [F.desc("together"), F.asc("related_product_id")], n)
    return best.join(held, "product_id").select("product_id", "rank", "related_product_id", "together",
                                                (F.col("together") / F.col("orders")).alias("confidence"))


def region_top_products(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` most clicked products of each sales region, with the cities of the clicks."""
    regions = F.create_map(*(F.lit(x) for city in REGIONS.items() for x in city))
    region = F.coalesce(F.try_element_at(regions, F.col("city_id").cast("int")), F.lit("unknown"))
    clicks = (actions(spark, data_dir).where("click_product_id <> -1").groupBy(region.alias("region"), F.col("click_product_id").alias("product_id"))
              .agg(F.count(F.lit(1)).alias("clicks"), F.array_sort(F.collect_set("city_id")).alias("city_ids")))
    best = top_n_per_group(clicks, "region", [F.desc("clicks"), F.asc("product_id")], n)
    return bounded_broadcast(best).join(product_status_extract(spark, data_dir), "product_id", "left").select(
        "region", "rank", "product_id", "clicks", "city_ids", "product_name", "product_status")


def search_payment_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches per keyword, and the orders and payments whose latest search in the session was for it.

    Orders and payments without a search before them are in the row without a keyword.
    """
    keyword = F.nullif("search_keyword", F.lit(""))
    events = timed_actions(spark, data_dir).select(
        "session_id", "action_ts", keyword.alias("keyword"), F.when(F.col("order_category_ids").isNotNull(), 1).otherwise(0).alias("orders"),
        F.when(F.col("pay_category_ids").isNotNull(), 1).otherwise(0).alias("payments")).where("keyword IS NOT NULL OR orders + payments > 0")
    # Within a second only the greatest keyword can be credited.
    seconds = events.groupBy("session_id", "action_ts").agg(F.max("keyword").alias("keyword"), F.sum("orders").alias("orders"), F.sum("payments").alias("payments"))
    so_far = Window.partitionBy("session_id").orderBy("action_ts").rowsBetween(Window.unboundedPreceding, 0)
    credited = (seconds.select(F.last("keyword", ignorenulls=True).over(so_far).alias("keyword"), F.lit(0).alias("searches"), "orders", "payments")
                .where("orders + payments > 0"))
    searched = events.where("keyword IS NOT NULL").select("keyword", F.lit(1).alias("searches"), F.lit(0).alias("orders"), F.lit(0).alias("payments"))
    return searched.unionByName(credited).groupBy(F.col("keyword").alias("search_keyword")).agg(
        *(F.sum(name).alias(name) for name in ("searches", "orders", "payments")))


def user_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days since a user's last action, their sessions and their payments."""
    acts = timed_actions(spark, data_dir)
    users = acts.groupBy("user_id").agg(F.to_date(F.max("action_ts")).alias("last"), F.count_distinct("session_id").alias("sessions"),
                                        F.count("pay_category_ids").alias("payments")).checkpoint()
    latest = users.agg(F.max("last")).first()[0]
    return users.select("user_id", F.date_diff(F.lit(latest), "last").alias("recency_days"), "sessions", "payments")


def user_segments(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Users in ``k`` segments of similar recency, sessions and payments, found by k-means.

    Measures are taken as ln(1 + x) and scaled to equal spread. Users with equal measures are one weighted
    point, so they share a segment and clustering reads few rows however many users there are.
    """
    names = ["recency_days", "sessions", "payments"]
    users = user_measures(spark, data_dir)
    logs = users.select(*(F.log1p(name).alias(name) for name in names))
    spread = logs.agg(*(f(name).alias(f"{label}_{name}") for name in names for label, f in (("mean", F.mean), ("sd", F.stddev_pop)))).first()
    scaled = [((F.log1p(name) - F.lit(spread[f"mean_{name}"])) / F.lit(spread[f"sd_{name}"] or 1.0)).alias(f"_{name}") for name in names]
    points = users.groupBy(*names).agg(F.count(F.lit(1)).cast("double").alias("_users")).select(*names, "_users", *scaled)
    points = VectorAssembler(inputCols=[f"_{name}" for name in names], outputCol="_point").transform(points).checkpoint()
    if points.count() <= k:
        placed = points.select(*names, F.row_number().over(Window.orderBy(*names)).alias("segment"))
    else:
        # A start at k points of their own seldom leaves a segment empty; if so, another start is tried.
        for seed in range(20):
            means = KMeans(k=k, featuresCol="_point", weightCol="_users", predictionCol="segment", initMode="random", seed=seed, maxIter=300, tol=1e-9)
            placed = means.fit(points).transform(points).select(*names, (F.col("segment") + 1).alias("segment"))
            if placed.select("segment").distinct().count() == k:
                break
    return users.join(placed, names).select("user_id", "segment", *names)


# Reference SQL (DuckDB).
_TIMED_SQL = "WITH va AS (SELECT *, try_strptime(action_time, '%Y-%m-%d %-H:%M:%S') AS ts FROM visit_actions)"

ACTIVE_USERS_SQL = _TIMED_SQL + """,
d AS (SELECT DISTINCT user_id, CAST(ts AS DATE) AS day FROM va WHERE ts IS NOT NULL),
days AS (SELECT DISTINCT day FROM d),
n AS (SELECT days.day, COUNT(DISTINCT user_id) FILTER (WHERE d.day = days.day) AS daily_users,
        COUNT(DISTINCT user_id) FILTER (WHERE d.day > days.day - 7) AS weekly_users, COUNT(DISTINCT user_id) AS monthly_users
      FROM days JOIN d ON d.day <= days.day AND d.day > days.day - 30 GROUP BY days.day)
SELECT *, daily_users / monthly_users AS stickiness FROM n
"""

USER_RETENTION_SQL = _TIMED_SQL + """,
d AS (SELECT DISTINCT user_id, CAST(ts AS DATE) AS day FROM va WHERE ts IS NOT NULL),
c AS (SELECT user_id, MIN(day) AS cohort_day FROM d GROUP BY user_id),
size AS (SELECT cohort_day, COUNT(*) AS cohort_users FROM c GROUP BY cohort_day)
SELECT cohort_day, CAST(day - cohort_day AS INTEGER) AS day_offset, ANY_VALUE(cohort_users) AS cohort_users, COUNT(*) AS active_users,
  COUNT(*) / ANY_VALUE(cohort_users) AS retention
FROM d JOIN c USING (user_id) JOIN size USING (cohort_day) GROUP BY 1, 2
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH o AS (SELECT row_number() OVER () AS order_no, order_product_ids AS ids FROM ({ID_LISTS_SQL}) WHERE order_product_ids IS NOT NULL),
p AS (SELECT DISTINCT order_no, unnest(ids) AS id FROM o),
held AS (SELECT id, COUNT(*) AS orders FROM p GROUP BY id),
t AS (SELECT a.id AS product_id, b.id AS related_product_id, COUNT(*) AS together FROM p a JOIN p b ON a.order_no = b.order_no AND a.id <> b.id GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY product_id ORDER BY together DESC, related_product_id) AS INTEGER) AS rank FROM t)
SELECT product_id, rank, related_product_id, together, together / orders AS confidence FROM r JOIN held ON id = product_id WHERE rank <= 5
"""

REGION_TOP_PRODUCTS_SQL = f"""
WITH s AS ({PRODUCT_STATUS_EXTRACT_SQL}),
c AS (SELECT CASE WHEN city_id = 0 THEN 'north' WHEN city_id IN (1, 2) THEN 'east' WHEN city_id IN (3, 4) THEN 'south'
    WHEN city_id IN (5, 6) THEN 'central' WHEN city_id = 7 THEN 'northwest' WHEN city_id = 8 THEN 'southwest' WHEN city_id = 9 THEN 'northeast'
    ELSE 'unknown' END AS region, click_product_id AS product_id, COUNT(*) AS clicks, list_sort(list_distinct(list(city_id))) AS city_ids
  FROM visit_actions WHERE click_product_id <> -1 GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY region ORDER BY clicks DESC, product_id) AS INTEGER) AS rank FROM c)
SELECT region, rank, product_id, clicks, city_ids, product_name, product_status FROM r LEFT JOIN s USING (product_id) WHERE rank <= 3
"""

SEARCH_PAYMENT_ATTRIBUTION_SQL = _TIMED_SQL + """,
s AS (SELECT session_id, ts, search_keyword AS keyword FROM va WHERE ts IS NOT NULL AND search_keyword <> ''),
b AS (SELECT session_id, ts, CAST(order_category_ids IS NOT NULL AS INTEGER) AS orders, CAST(pay_category_ids IS NOT NULL AS INTEGER) AS payments
      FROM va WHERE ts IS NOT NULL AND (order_category_ids IS NOT NULL OR pay_category_ids IS NOT NULL)),
credited AS (SELECT (SELECT s.keyword FROM s WHERE s.session_id = b.session_id AND s.ts <= b.ts ORDER BY s.ts DESC, s.keyword DESC LIMIT 1) AS keyword,
               orders, payments FROM b)
SELECT keyword AS search_keyword, CAST(SUM(searches) AS BIGINT) AS searches, CAST(SUM(orders) AS BIGINT) AS orders, CAST(SUM(payments) AS BIGINT) AS payments
FROM (SELECT keyword, 1 AS searches, 0 AS orders, 0 AS payments FROM s UNION ALL SELECT keyword, 0, orders, payments FROM credited) GROUP BY keyword
"""
