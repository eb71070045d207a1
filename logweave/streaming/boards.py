"""Lists that streams keep current: the most clicked ads of each province, and orders not yet paid.

Both count or compare in Spark's state and upsert absolute values, so neither the order of the
records nor their split into batches matters, and a batch delivered twice changes nothing.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.lists import id_list
from logweave.functions.times import TIME_FORMAT
from logweave.operators.joins import bounded_broadcast
from logweave.operators.ranking import top_n_per_group
from logweave.plans.ads import BID_FIELDS, TAG_FIELDS, TYPED_BIDS_SQL, parse_bid_lines
from logweave.plans.sessions import ID_LISTS_SQL, with_action_ts
from logweave.session import pin_utc
from logweave.sources.tables import read_table
from logweave.streaming.jobs import DRAIN, run_streams, stream_paths
from logweave.streaming.sources import stream_table
from logweave.streaming.store import KeyValueStore

CLICK_KEYS = ["day", "provincename", "ad_slot"]


# --- most clicked ads ------------------------------------------------------------

def ad_click_counts(lines: DataFrame) -> DataFrame:
    """Effective clicks per day, province and ad slot over raw bid lines."""
    fields = BID_FIELDS | TAG_FIELDS | {"request_time": (3, "text")}
    clicks = parse_bid_lines(lines, fields).where("requestmode = 3 AND iseffective = 1 AND ad_slot IS NOT NULL").select(
        F.to_date(F.try_to_timestamp("request_time", F.lit(TIME_FORMAT))).alias("day"), "provincename", "ad_slot")
    return clicks.where("day IS NOT NULL").groupBy(*CLICK_KEYS).agg(F.count(F.lit(1)).alias("clicks"))


def run_top_ads(lines: DataFrame, counts: KeyValueStore, board: KeyValueStore, checkpoint: str, n: int = 3,
                trigger: Mapping = DRAIN) -> None:
    """After each batch, ranks the ads again in the days and provinces that it touched.

    Counts only grow, so a place on the board is replaced but never falls vacant.
    """
    def rank(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            counts.upsert(batch, batch_id)
            touched = bounded_broadcast(batch.select(F.col("day").alias("_day"), F.col("provincename").alias("_province")).distinct())
            current = counts.read(batch.sparkSession).join(
                touched, (F.col("day") == F.col("_day")) & F.col("provincename").eqNullSafe(F.col("_province")), "left_semi")
            board.upsert(top_n_per_group(current, ["day", "provincename"], [F.desc("clicks"), F.asc("ad_slot")], n), batch_id)
        finally:
            batch.unpersist()

    run_streams(trigger, ad_click_counts(lines).writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(rank))


def ad_stores(path: str) -> tuple[KeyValueStore, KeyValueStore]:
    """The stores of click counts and of the board."""
    return (KeyValueStore(f"{path}-counts", CLICK_KEYS, ["clicks"], "day date, provincename string, ad_slot string, clicks bigint"),
            KeyValueStore(path, ["day", "provincename", "rank"], ["ad_slot", "clicks"],
                          "day date, provincename string, rank int, ad_slot string, clicks bigint"))


def province_top_ads_stream(spark: SparkSession, data_dir: str, n: int = 3, root: str | None = None) -> DataFrame:
    """The ``n`` most clicked ad slots of each day and province, kept by a stream over the bid log."""
    pin_utc(spark)
    checkpoint, path = stream_paths(spark, "top_ads", root)
    counts, board = ad_stores(path)
    run_top_ads(stream_table(spark, data_dir, "bid_log"), counts, board, checkpoint, n)
    return board.read(spark)


# --- unpaid orders ---------------------------------------------------------------

def order_states(actions: DataFrame) -> DataFrame:
    """The latest order and the latest payment of each user and product, as far as there are any."""
    def events(ids: str, ordered: Column, paid: Column) -> Column:
        products = F.coalesce(id_list(F.col(ids)), F.array().cast("array<bigint>"))
        return F.transform(products, lambda product: F.struct(product.alias("product_id"), ordered.alias("ordered"), paid.alias("paid")))

    time, never = F.col("action_ts"), F.lit(None).cast("timestamp")
    each = F.concat(events("order_product_ids", time, never), events("pay_product_ids", never, time))
    return (with_action_ts(actions).where("action_ts IS NOT NULL").select("user_id", F.explode(each).alias("e"))
            .groupBy("user_id", "e.product_id").agg(F.max("e.ordered").alias("ordered"), F.max("e.paid").alias("paid")))


def order_store(path: str) -> KeyValueStore:
    """Store of the latest order and payment keyed by (user_id, product_id)."""
    return KeyValueStore(path, ["user_id", "product_id"], ["ordered", "paid"],
                         "user_id bigint, product_id bigint, ordered timestamp, paid timestamp")


def run_unpaid_orders(actions: DataFrame, store: KeyValueStore, checkpoint: str, trigger: Mapping = DRAIN) -> None:
    """Keeps the state of every ordered or paid product in ``store``."""
    run_streams(trigger, order_states(actions).writeStream.outputMode("update")
                .option("checkpointLocation", checkpoint).foreachBatch(store.upsert))


def unpaid_orders(store: KeyValueStore, products: DataFrame) -> DataFrame:
    """The reminder list as it stands: orders without a payment at the same time or later."""
    unpaid = store.read(products.sparkSession).where("ordered IS NOT NULL AND (paid IS NULL OR ordered > paid)")
    return unpaid.join(products.select("product_id", "product_name"), "product_id", "left").select(
        "user_id", "product_id", "product_name", F.col("ordered").alias("last_order_time"))


def unpaid_orders_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Products ordered but not paid for since, kept by a stream over the clickstream."""
    pin_utc(spark)
    checkpoint, path = stream_paths(spark, "unpaid_orders", root)
    store = order_store(path)
    run_unpaid_orders(stream_table(spark, data_dir, "visit_actions"), store, checkpoint)
    return unpaid_orders(store, read_table(spark, data_dir, "products"))


# Reference SQL (DuckDB): what each list holds once the whole table is consumed.
PROVINCE_TOP_ADS_STREAM_SQL = TYPED_BIDS_SQL.replace("SELECT NULLIF(p[1], '')", "SELECT NULLIF(p[10], '') AS ad_slot, p[4] AS request_time, NULLIF(p[1], '')") + """,
c AS (SELECT CAST(try_strptime(request_time, '%Y-%m-%d %H:%M:%S') AS DATE) AS day, provincename, ad_slot, COUNT(*) AS clicks
      FROM bids WHERE requestmode = 3 AND iseffective = 1 AND ad_slot IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY day, provincename ORDER BY clicks DESC, ad_slot) AS INTEGER) AS rank FROM c WHERE day IS NOT NULL)
SELECT day, provincename, rank, ad_slot, clicks FROM r WHERE rank <= 3
"""

UNPAID_ORDERS_STREAM_SQL = ID_LISTS_SQL.replace("SELECT session_id", "WITH l AS (SELECT user_id, try_strptime(action_time, '%Y-%m-%d %-H:%M:%S') AS ts", 1) + """),
o AS (SELECT user_id, unnest(order_product_ids) AS product_id, ts FROM l WHERE ts IS NOT NULL),
p AS (SELECT user_id, unnest(pay_product_ids) AS product_id, ts FROM l WHERE ts IS NOT NULL),
lo AS (SELECT user_id, product_id, MAX(ts) AS ordered FROM o GROUP BY ALL),
lp AS (SELECT user_id, product_id, MAX(ts) AS paid FROM p GROUP BY ALL)
SELECT user_id, product_id, product_name, ordered AS last_order_time
FROM lo LEFT JOIN lp USING (user_id, product_id) LEFT JOIN products USING (product_id) WHERE paid IS NULL OR ordered > paid
"""
