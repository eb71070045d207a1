import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from logweave.plans import orders
from logweave.streaming import boards, jobs
from logweave.streaming.sources import QUEUE_SCHEMA, stream_records, stream_table
from logweave.streaming.store import KeyValueStore
from tests.compare import assert_same_rows

QUERIES = [
    (jobs.stream_message_decode, jobs.MESSAGE_DECODE_SQL),
    (jobs.stream_batch_word_count, jobs.BATCH_WORD_COUNT_SQL),
    (jobs.stream_running_word_count, jobs.RUNNING_WORD_COUNT_SQL),
    (jobs.stream_revenue_total, orders.REVENUE_TOTAL_SQL),
    (jobs.stream_revenue_by_category, orders.REVENUE_BY_CATEGORY_SQL),
    (jobs.stream_revenue_by_province, orders.REVENUE_BY_PROVINCE_SQL),
    (jobs.order_revenue_stream, jobs.ORDER_REVENUE_STREAM_SQL),
    (jobs.revenue_counters_upsert, jobs.ORDER_REVENUE_STREAM_SQL),
    (boards.province_top_ads_stream, boards.PROVINCE_TOP_ADS_STREAM_SQL),
    (boards.unpaid_orders_stream, boards.UNPAID_ORDERS_STREAM_SQL),
]


@pytest.mark.parametrize("job,sql", QUERIES, ids=[q[0].__name__ for q in QUERIES])
def test_stream_result_equals_batch_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", QUERIES, ids=[q[0].__name__ for q in QUERIES])
def test_odd_rows_stream_result_equals_batch_sql(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), sql, odd)


def _write_batch(spark, folder, name, rows):
    # Made-up queue records for the test.
    df = spark.createDataFrame(rows, "msg_partition int, msg_offset long, msg_key string, value string, msg_ts timestamp")
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def _ts(s):
    import datetime
    return datetime.datetime.fromisoformat(s)


def _records(spark, folder):
    return stream_records(spark, "parquet", {"recursiveFileLookup": "true", "maxFilesPerTrigger": "1"},
                          folder, QUEUE_SCHEMA)


def test_running_word_count_survives_restart(spark, tmp_path):
    src, root = str(tmp_path / "src"), str(tmp_path / "job")
    store = jobs.word_count_store(root + "/store")
    _write_batch(spark, src, "b1", [(0, 1, None, "a b a", _ts("2026-03-01 00:00:01"))])
    jobs.run_running_word_count(_records(spark, src), store, root + "/checkpoint")
    assert sorted(tuple(r) for r in store.read(spark).collect()) == [("a", 2), ("b", 1)]
    _write_batch(spark, src, "b2", [(0, 2, None, "b c", _ts("2026-03-01 00:00:07"))])
    jobs.run_running_word_count(_records(spark, src), store, root + "/checkpoint")
    assert sorted(tuple(r) for r in store.read(spark).collect()) == [("a", 2), ("b", 2), ("c", 1)]


def test_batch_word_count_keeps_batches_apart(spark, tmp_path):
    src, root = str(tmp_path / "src"), str(tmp_path / "job")
    store = jobs.batch_word_count_store(root + "/store")
    _write_batch(spark, src, "b1", [(0, 1, None, "a b a", _ts("2026-03-01 00:00:01"))])
    _write_batch(spark, src, "b2", [(0, 2, None, " b  c ", _ts("2026-03-01 00:00:07"))])
    jobs.run_batch_word_count(_records(spark, src), store, root + "/checkpoint")
    got = sorted((r.batch_start.second, r.word, r.cnt) for r in store.read(spark).collect())
    assert got == [(0, "a", 2), (0, "b", 1), (5, "b", 1), (5, "c", 1)]


def test_replayed_batch_does_not_double_count(spark, tmp_path):
    store = jobs.revenue_store(str(tmp_path / "store"))
    batch = spark.createDataFrame([("total", "all", 5.0)], "metric string, key string, revenue double")
    store.upsert(batch, 0)
    store.upsert(batch, 0)
    store.upsert(spark.createDataFrame([("total", "all", 7.5)], "metric string, key string, revenue double"), 1)
    store.upsert(spark.createDataFrame([], "metric string, key string, revenue double"), 2)
    assert [tuple(r) for r in store.read(spark).collect()] == [("total", "all", 7.5)]
    assert store.manifest(spark)["last_batch"] == 1


def _totals(spark, rows):
    return spark.createDataFrame(rows, "metric string, key string, revenue double")


def test_long_stream_keeps_few_folders_and_every_value(spark, tmp_path):
    path, want = str(tmp_path / "store"), {}
    for run in range(2):
        store = KeyValueStore(path, ["metric", "key"], ["revenue"], "metric string, key string, revenue double", merge_every=4)
        for batch in range(run * 14, run * 14 + 14):
            rows = [("category", f"k{batch % 5}", float(batch)), ("category", f"only{batch}", 1.0)]
            want.update({key: value for _, key, value in rows})
            store.upsert(_totals(spark, rows), batch)
            store.upsert(_totals(spark, [("category", "k0", -1.0)]), batch)
            assert len(store.manifest(spark)["recent"]) < 4
    assert {r["key"]: r["revenue"] for r in store.read(spark).collect()} == want
    # Two generations of each run: a base and at most four batches, with their manifests.
    assert len(os.listdir(path)) < 2 * 2 * 2 * 5 + 10


def test_summed_store_adds_each_batch_once_across_merges(spark, tmp_path):
    store = KeyValueStore(str(tmp_path / "store"), ["metric", "key"], ["revenue"], "metric string, key string, revenue double",
                          summed=True, merge_every=3)
    for batch in range(8):
        for _ in range(2):
            store.upsert(_totals(spark, [("total", "all", 2.0), ("batch", str(batch), 1.0)]), batch)
    got = {r["key"]: r["revenue"] for r in store.read(spark).collect()}
    assert got == {"all": 16.0, **{str(b): 1.0 for b in range(8)}}


def test_snapshots_replace_each_other_and_one_stays_for_recovery(spark, tmp_path):
    store = jobs.word_count_store(str(tmp_path / "store"))
    for batch in range(5):
        store.replace(spark.createDataFrame([(f"w{i}", batch) for i in range(batch + 1)], "word string, cnt long"), batch)
    assert sorted(tuple(r) for r in store.read(spark).collect()) == [(f"w{i}", 4) for i in range(5)]
    assert sum(name.startswith("base") for name in os.listdir(tmp_path / "store")) == 2


def test_crash_before_the_manifest_leaves_the_store_as_it_was(spark, tmp_path, monkeypatch):
    store = jobs.revenue_store(str(tmp_path / "store"))
    store.upsert(_totals(spark, [("total", "all", 5.0)]), 0)
    with monkeypatch.context() as patch:
        patch.setattr(store, "_switch", lambda *args, **kwargs: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            store.upsert(_totals(spark, [("total", "all", 7.5)]), 1)
    restarted = jobs.revenue_store(str(tmp_path / "store"))
    assert restarted.read(spark).first()["revenue"] == 5.0
    restarted.upsert(_totals(spark, [("total", "all", 7.5)]), 1)
    assert restarted.read(spark).first()["revenue"] == 7.5


@pytest.mark.parametrize("after_output", [False, True])
def test_stream_killed_within_a_batch_counts_every_order_once(spark, tmp_path, after_output):
    src, root = str(tmp_path / "src"), str(tmp_path / "job")
    rules = spark.createDataFrame([(0, 100000000, "P")], "start_num long, end_num long, province string")
    for n in range(4):
        _write_batch(spark, src, f"b{n}", [(0, n, None, "1772313142424 1.2.3.4 pets 7 1.50", _ts(f"2026-03-01 00:00:0{n}"))])

    class Killed(KeyValueStore):
        def upsert(self, batch, batch_id):
            if batch_id == 2 and not after_output:
                raise RuntimeError("killed")
            super().upsert(batch, batch_id)
            if batch_id == 2:
                raise RuntimeError("killed")

    whole = jobs.revenue_store(root + "/store")
    killed = Killed(whole.path, whole.keys, whole.values, whole.schema)
    with pytest.raises(StreamingQueryException, match="killed"):
        jobs.run_order_revenue(_records(spark, src), rules, killed, root + "/checkpoint")
    jobs.run_order_revenue(_records(spark, src), rules, whole, root + "/checkpoint")
    assert {tuple(r) for r in whole.read(spark).collect()} == {("total", "all", 6.0), ("category", "pets", 6.0), ("province", "P", 6.0)}


def test_revenue_stream_survives_restart(spark, tmp_path, sf001):
    src, root = str(tmp_path / "src"), str(tmp_path / "job")
    store = jobs.revenue_store(root + "/store")
    rules = spark.createDataFrame([(0, 100000000, "P")], "start_num long, end_num long, province string")
    _write_batch(spark, src, "b1", [(0, 1, None, "1772313142424 1.2.3.4 pets 7 13.61", _ts("2026-03-01 00:00:01")),
                                    (0, 2, None, "1772313142424 9.9.9.9 pets 7 n/a", _ts("2026-03-01 00:00:02"))])
    jobs.run_order_revenue(_records(spark, src), rules, store, root + "/checkpoint")
    _write_batch(spark, src, "b2", [(0, 3, None, "1772313142424 200.1.1.1 toys 8 1.39", _ts("2026-03-01 00:00:09"))])
    jobs.run_order_revenue(_records(spark, src), rules, store, root + "/checkpoint")
    got = sorted(tuple(r) for r in store.read(spark).collect())
    assert got == [("category", "pets", 13.61), ("category", "toys", 1.39),
                   ("province", "P", 13.61), ("province", "unknown", 1.39), ("total", "all", 15.0)]


def test_stream_reads_a_table_stored_as_a_folder_and_counts_late_words(spark, tmp_path):
    rows = [(0, i, None, v, t) for i, (v, t) in enumerate(
        [("a b", "2026-03-01 10:00:00"), ("a", "2026-03-01 12:00:00"), ("a", "2026-03-01 10:00:01")])]
    for row in rows:
        (spark.createDataFrame([row], "msg_partition int, msg_offset long, msg_key string, value string, msg_ts string")
         .withColumn("msg_ts", F.col("msg_ts").cast("timestamp")).coalesce(1)
         .write.mode("append").parquet(str(tmp_path / "word_messages.parquet")))
    assert {tuple(r) for r in jobs.stream_running_word_count(spark, str(tmp_path)).collect()} == {("a", 3), ("b", 1)}
    late = jobs.stream_batch_word_count(spark, str(tmp_path)).where("word = 'a'").collect()
    assert sorted(r["cnt"] for r in late) == [1, 2]


def test_order_stream_sets_bad_records_aside_and_starts_from_zero(spark, tmp_path):
    src, root, rules_path = (str(tmp_path / name) for name in ("src", "job", "rules"))
    spark.createDataFrame([(0, 100000000, "P")], "start_num long, end_num long, province string").write.parquet(rules_path)
    _write_batch(spark, src, "b1", [(0, 1, None, "1772313142424 1.2.3.4 pets 7 n/a", _ts("2026-03-01 00:00:01"))])
    store = jobs.revenue_store(root + "/store")
    jobs.run_order_revenue(_records(spark, src), spark.read.parquet(rules_path), store, root + "/checkpoint", root + "/bad")
    assert [tuple(r) for r in store.read(spark).collect()] == [("total", "all", 0.0)]
    assert spark.read.parquet(root + "/bad/rows").count() == 1


def test_ad_board_changes_with_every_batch_and_survives_a_restart(spark, tmp_path):
    # Made-up bid lines: clicks on slots of one province, in three files.
    def lines(*slots):
        rows = [("|".join(["s", "app", "42", "2026-03-01 10:00:00", "1.2.3.4", "ios", "", "C", "wifi", slot, "3", "3", "1", "1", "1", "7", "1", "2", "1", "ua"]),)
                for slot in slots]
        spark.createDataFrame(rows, "line string").coalesce(1).write.mode("append").parquet(str(tmp_path / "bid_log.parquet"))

    def run():
        boards.run_top_ads(stream_table(spark, str(tmp_path), "bid_log", 1), counts, board, str(tmp_path / "checkpoint"), n=2)
        return [tuple(r)[1:] for r in board.read(spark).orderBy("rank").collect()]

    counts, board = boards.ad_stores(str(tmp_path / "board"))
    lines("b", "b", "c", "")
    assert run() == [(None, 1, "b", 2), (None, 2, "c", 1)]
    lines("a", "c", "c")
    lines("a")
    counts, board = boards.ad_stores(str(tmp_path / "board"))
    assert run() == [(None, 1, "c", 3), (None, 2, "a", 2)]


def test_paid_products_leave_the_reminder_list(spark, tmp_path):
    def act(time, orders=None, pays=None, user=1):
        row = [("2026-03-01 " + time, user, orders, pays)]
        (spark.createDataFrame(row, "action_time string, user_id long, order_product_ids string, pay_product_ids string").coalesce(1)
         .write.mode("append").parquet(str(tmp_path / "visit_actions.parquet")))

    def run():
        boards.run_unpaid_orders(stream_table(spark, str(tmp_path), "visit_actions", 1), store, str(tmp_path / "checkpoint"))
        return sorted((r["user_id"], r["product_id"], r["last_order_time"].hour) for r in boards.unpaid_orders(store, products).collect())

    products = spark.createDataFrame([(7, "seven")], "product_id long, product_name string")
    store = boards.order_store(str(tmp_path / "store"))
    act("9:00:00", orders="7,8,,x")
    act("8:00:00", pays="8")
    assert run() == [(1, 7, 9), (1, 8, 9)]
    act("9:00:00", pays="7")
    act("10:00:00", orders="8", user=2)
    assert run() == [(1, 8, 9), (2, 8, 10)]
