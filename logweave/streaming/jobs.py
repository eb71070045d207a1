"""Streaming jobs over queue records.

Each job is one streaming query with its own checkpoint: offsets and state are
restored from it on restart, and the sink commits a batch only through the
checkpoint, so a stopped or killed query resumes without losing or repeating
records. Running totals stay in Spark's state store; the sink upserts absolute
values, which makes replayed batches harmless.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from logweave.functions.text import tokens
from logweave.plans.geo import ranges
from logweave.plans.orders import ORDERS_SQL, locate_orders, parse_orders, quarantined_orders
from logweave.operators.ranges import validate_ranges
from logweave.session import pin_utc, shared_folder
from logweave.streaming.sources import stream_queue_table
from logweave.streaming.store import KeyValueStore

DRAIN = {"availableNow": True}
REVENUE_METRICS = ("total", "category", "province")


def run_streams(trigger: Mapping, *writers: DataStreamWriter) -> None:
    """Start all streams together and wait for them; if one fails, the others stop too."""
    queries = []
    try:
        for writer in writers:
            queries.append(writer.trigger(**dict(trigger)).start())
        while any(query.isActive for query in queries):
            for query in queries:
                query.awaitTermination(1)
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def stream_paths(spark: SparkSession, label: str, root: str | None) -> tuple[str, str]:
    root = (root or shared_folder(spark, label)).rstrip("/")
    return f"{root}/checkpoint", f"{root}/store"


# --- decoding -----------------------------------------------------------------

def decode_to_files(records: DataFrame, out: str, checkpoint: str, trigger: Mapping = DRAIN) -> None:
    """Every record once, key and value as text, into Parquet files (exactly once via the checkpoint)."""
    run_streams(trigger, records.writeStream.format("parquet").option("path", out)
         .option("checkpointLocation", checkpoint).outputMode("append"))


def stream_message_decode(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Decodes the text queue as a stream into files and returns what was written."""
    checkpoint, out = stream_paths(spark, "message_decode", root)
    records = stream_queue_table(spark, data_dir, "word_messages")
    decode_to_files(records.select("msg_partition", "msg_offset", "msg_key", "value"), out, checkpoint)
    return spark.read.parquet(out)


# --- word counts --------------------------------------------------------------

def message_words(records: DataFrame) -> DataFrame:
    """One row per token of each message: value split on single spaces, empty tokens dropped."""
    return records.select("msg_ts", F.explode(tokens(F.col("value"), "[ ]")).alias("word"))


def batch_word_counts(records: DataFrame, interval: str = "5 seconds") -> DataFrame:
    """Counts per (batch_start, word), batch_start being arrival time floored to ``interval``."""
    counts = message_words(records).groupBy(F.window("msg_ts", interval).alias("_w"), "word").agg(F.count(F.lit(1)).alias("cnt"))
    return counts.select(F.col("_w.start").alias("batch_start"), "word", "cnt")


def running_word_counts(records: DataFrame) -> DataFrame:
    """Cumulative occurrences per word over a stream of messages."""
    return message_words(records).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def batch_word_count_store(path: str) -> KeyValueStore:
    """Store of counts keyed by (batch_start, word)."""
    return KeyValueStore(path, ["batch_start", "word"], ["cnt"], "batch_start timestamp, word string, cnt bigint", summed=True)


def word_count_store(path: str) -> KeyValueStore:
    """Store of running counts keyed by word."""
    return KeyValueStore(path, ["word"], ["cnt"], "word string, cnt bigint")


def run_batch_word_count(records: DataFrame, store: KeyValueStore, checkpoint: str,
                         interval: str = "5 seconds", trigger: Mapping = DRAIN) -> None:
    """Runs the per-batch word count into ``store`` until the trigger ends.

    Each micro-batch stores the counts of its own messages, however late they are; reading the
    store adds them up. No state is kept, and a replayed batch changes nothing.
    """
    def count(batch: DataFrame, batch_id: int) -> None:
        store.upsert(batch_word_counts(batch, interval), batch_id)

    run_streams(trigger, records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(count))


def run_running_word_count(records: DataFrame, store: KeyValueStore, checkpoint: str,
                           trigger: Mapping = DRAIN) -> None:
    """Cumulative counts; every word is emitted after each batch (complete mode) and none expires.

    Each batch's counts replace the ones before, so the store holds the vocabulary twice at most.
    """
    run_streams(trigger, running_word_counts(records).writeStream.outputMode("complete")
         .option("checkpointLocation", checkpoint).foreachBatch(store.replace))


def stream_batch_word_count(spark: SparkSession, data_dir: str, interval: str = "5 seconds",
                            root: str | None = None) -> DataFrame:
    """Per-batch word counts of the text queue, as held by the store at the end."""
    pin_utc(spark)
    checkpoint, path = stream_paths(spark, "batch_word_count", root)
    store = batch_word_count_store(path)
    run_batch_word_count(stream_queue_table(spark, data_dir, "word_messages"), store, checkpoint, interval)
    return store.read(spark)


def stream_running_word_count(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Running word counts of the text queue, as held by the store at the end."""
    checkpoint, path = stream_paths(spark, "running_word_count", root)
    store = word_count_store(path)
    run_running_word_count(stream_queue_table(spark, data_dir, "word_messages"), store, checkpoint)
    return store.read(spark)


# --- order revenue ------------------------------------------------------------

def revenue_rows(parsed: DataFrame, rules: DataFrame | None, metrics: Sequence[str] = REVENUE_METRICS) -> DataFrame:
    """Each order as one (metric, key, price) row per metric, so one aggregation serves all totals.

    Rules are joined as a static side.
    """
    located = locate_orders(parsed, rules, validate=False) if "province" in metrics else parsed
    keys = {"total": F.lit("all"), "category": F.col("category"), "province": F.col("province")}
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), keys[m].alias("key")) for m in metrics])
    return located.select(F.explode(pairs).alias("_mk"), "price").select("_mk.metric", "_mk.key", "price")


def running_revenue(parsed: DataFrame, rules: DataFrame | None, metrics: Sequence[str] = REVENUE_METRICS) -> DataFrame:
    """Running revenue per (metric, key) over a stream of parsed orders."""
    return (revenue_rows(parsed, rules, metrics).groupBy("metric", "key")
            .agg(F.sum("price").cast("double").alias("revenue")))


def revenue_store(path: str) -> KeyValueStore:
    """Store of revenue keyed by (metric, key)."""
    return KeyValueStore(path, ["metric", "key"], ["revenue"], "metric string, key string, revenue double")


def run_order_revenue(records: DataFrame, rules: DataFrame, store: KeyValueStore, checkpoint: str,
                      quarantine: str | None = None, metrics: Sequence[str] = REVENUE_METRICS,
                      trigger: Mapping = DRAIN) -> None:
    """The real-time order job: one aggregation and one checkpoint for all totals.

    Range rules are validated and copied once at start, so later changes to their files don't
    matter. Unparseable records go to ``quarantine`` through a second query with its own
    checkpoint, which runs beside the first. The total is 0 until an order arrives.
    """
    if "province" in metrics:
        rules = rules.checkpoint()
        validate_ranges(rules, "start_num", "end_num")
    if "total" in metrics:
        store.upsert(records.sparkSession.createDataFrame([("total", "all", 0.0)], store.schema), -1)
    totals = running_revenue(parse_orders(records), rules, metrics)
    writers = [totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(store.upsert)]
    if quarantine:
        writers.append(quarantined_orders(records).writeStream.format("parquet").option("path", f"{quarantine}/rows")
                       .option("checkpointLocation", f"{quarantine}/checkpoint").outputMode("append"))
    run_streams(trigger, *writers)


def _revenue_job(spark: SparkSession, data_dir: str, label: str, metrics: Sequence[str],
                 root: str | None, quarantine: bool = False) -> KeyValueStore:
    checkpoint, path = stream_paths(spark, label, root)
    store = revenue_store(path)
    run_order_revenue(stream_queue_table(spark, data_dir, "order_events"), ranges(spark, data_dir), store,
                      checkpoint, f"{path}-quarantine" if quarantine else None, metrics)
    return store


def order_revenue_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The real-time order job over the order queue; returns the store content at the end."""
    return _revenue_job(spark, data_dir, "order_revenue", REVENUE_METRICS, root, quarantine=True).read(spark)


def revenue_counters_upsert(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Revenue counters upserted per batch as absolute values; returns the store content."""
    return _revenue_job(spark, data_dir, "revenue_counters", REVENUE_METRICS, root).read(spark)


def stream_revenue_total(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Running total revenue of the order queue, final value."""
    store = _revenue_job(spark, data_dir, "revenue_total", ["total"], root)
    return store.read(spark).select("revenue")


def stream_revenue_by_category(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Running revenue per category of the order queue, latest values."""
    store = _revenue_job(spark, data_dir, "revenue_by_category", ["category"], root)
    return store.read(spark).select(F.col("key").alias("category"), "revenue")


def stream_revenue_by_province(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Running revenue per buyer province of the order queue, latest values."""
    store = _revenue_job(spark, data_dir, "revenue_by_province", ["province"], root)
    return store.read(spark).select(F.col("key").alias("province"), "revenue")


# Reference SQL (DuckDB): what each stream holds once the whole queue is consumed.
MESSAGE_DECODE_SQL = "SELECT msg_partition, msg_offset, msg_key, value FROM word_messages"

_MESSAGE_WORDS_SQL = """
WITH w AS (SELECT msg_ts, unnest(list_filter(string_split(value, ' '), lambda t: t <> '')) AS word FROM word_messages)
"""

BATCH_WORD_COUNT_SQL = _MESSAGE_WORDS_SQL + """
SELECT to_timestamp(floor(epoch(msg_ts) / 5) * 5) AS batch_start, word, COUNT(*) AS cnt FROM w GROUP BY ALL
"""

RUNNING_WORD_COUNT_SQL = _MESSAGE_WORDS_SQL + "SELECT word, COUNT(*) AS cnt FROM w GROUP BY word"

ORDER_REVENUE_STREAM_SQL = ORDERS_SQL + """,
located AS (SELECT o.*, COALESCE(r.province, 'unknown') AS province
            FROM orders o LEFT JOIN ip_ranges r ON o.ip_num BETWEEN r.start_num AND r.end_num)
SELECT 'total' AS metric, 'all' AS key, CAST(COALESCE(SUM(price), 0) AS DOUBLE) AS revenue FROM located
UNION ALL SELECT 'category', category, CAST(SUM(price) AS DOUBLE) FROM located GROUP BY category
UNION ALL SELECT 'province', province, CAST(SUM(price) AS DOUBLE) FROM located GROUP BY province
"""
