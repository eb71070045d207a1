import datetime

import pytest
from pyspark.sql import Observation, Row

from logweave.plans import sessions as S
from tests.compare import assert_same_rows

QUERIES = [
    (S.session_rollup, S.SESSION_ROLLUP_SQL),
    (S.visit_action_time_keys, S.VISIT_ACTION_TIME_KEYS_SQL),
    (S.visit_action_id_lists, S.VISIT_ACTION_ID_LISTS_SQL),
    (S.session_info_pack, S.SESSION_INFO_PACK_SQL),
    (S.session_info_unpack, S.SESSION_INFO_UNPACK_SQL),
    (S.visit_length_histogram, S.VISIT_LENGTH_HISTOGRAM_SQL),
    (S.step_length_histogram, S.STEP_LENGTH_HISTOGRAM_SQL),
    (S.session_ratios, S.SESSION_RATIOS_SQL),
    (S.session_ratios_by_day, S.SESSION_RATIOS_BY_DAY_SQL),
    (S.session_user_join, S.SESSION_USER_JOIN_SQL),
    (S.session_filter, S.SESSION_FILTER_SQL),
    (S.session_filter_counters, S.SESSION_FILTER_SQL),
    (S.session_report, S.SESSION_REPORT_SQL),
    (S.shop_tables_load, S.SHOP_TABLES_LOAD_SQL),
    (S.session_report_catalog, S.SESSION_REPORT_SQL),
    (S.page_flow_conversion, S.PAGE_FLOW_CONVERSION_SQL),
    (S.top_categories, S.TOP_CATEGORIES_SQL),
    (S.hourly_action_counts, S.HOURLY_ACTION_COUNTS_SQL),
    (S.search_keyword_counts, S.SEARCH_KEYWORD_COUNTS_SQL),
    (S.product_status_extract, S.PRODUCT_STATUS_EXTRACT_SQL),
]


@pytest.mark.parametrize("job,sql", QUERIES, ids=[q[0].__name__ for q in QUERIES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", QUERIES, ids=[q[0].__name__ for q in QUERIES])
def test_odd_rows_match_reference_sql(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), sql, odd)


ACTION_SCHEMA = ("date string, user_id long, session_id string, page_id long, action_time string, "
                 "search_keyword string, click_category_id long, click_product_id long, "
                 "order_category_ids string, order_product_ids string, pay_category_ids string, "
                 "pay_product_ids string, city_id long")


def _act(sid, t, page=1, kw=None, cat=-1, orders=None, pays=None, user=1):
    return ("2026-03-01", user, sid, page, t, kw, cat, -1, orders, None, pays, None, 0)


def test_rollup_of_one_session(spark):
    rows = [_act("s", "2026-03-01 7:00:05", cat=12), _act("s", "2026-03-01 7:00:00", cat=1),
            _act("s", "2026-03-01 7:00:02", cat=12, kw="b"), _act("s", None, kw="a", user=0),
            _act("s", "garbage", kw="")]
    r = S.session_rollup_of(spark.createDataFrame(rows, ACTION_SCHEMA)).first()
    assert (r.visit_length, r.step_length, r.click_category_ids, r.search_keywords, r.user_id) == (
        5, 5, [1, 12], ["a", "b"], 0)
    assert r.start_time == datetime.datetime(2026, 3, 1, 7, 0, 0)


def _sessions(spark, durations):
    rows = [(f"s{i}", d, 1) for i, d in enumerate(durations)]
    return spark.createDataFrame(rows, "session_id string, visit_length long, step_length long")


def test_ratio_rounding_and_zero_second_sessions(spark):
    r = S.session_ratios_of(_sessions(spark, [0, 3, 4, 30, 31, 1800, 1801, 1801])).first()
    assert r.session_count == 8
    assert (r.visit_1s_3s, r.visit_4s_6s, r.visit_10s_30s, r.visit_30s_60s, r.visit_10m_30m, r.visit_30m) == (
        0.13, 0.13, 0.13, 0.13, 0.13, 0.25)
    assert r.step_1_3 == 1.0


def test_ratios_of_no_sessions_are_zero(spark):
    r = S.session_ratios_of(_sessions(spark, [])).first()
    assert r.session_count == 0 and r.visit_30m == 0.0


def test_histogram_has_every_bucket(spark):
    h = S.histogram(_sessions(spark, [0, 5, None]), "visit_length", S.VISIT_BUCKETS).collect()
    assert [x.bucket for x in h] == [b[0] for b in S.VISIT_BUCKETS]
    assert sum(x.sessions for x in h) == 1


def _enriched(spark):
    rows = [("a", 30, "male", "p1", "c1", ["kw1"], [3]), ("b", None, "male", "p2", "c2", [], []),
            ("c", 55, "Female", "p1", None, ["kw2", "kw1"], [4, 5])]
    return spark.createDataFrame(rows, "session_id string, age int, sex string, professional string, "
                                       "city string, search_keywords array<string>, click_category_ids array<bigint>")


def test_filter_parameters(spark):
    df = _enriched(spark)

    def ids(params):
        return sorted(r.session_id for r in S.filter_sessions(df, params).collect())

    assert ids({"start_age": 20}) == ["a", "b", "c"]
    assert ids({"start_age": 20, "end_age": 50}) == ["a"]
    assert ids({"sex": "male"}) == ["a", "b"]
    assert ids({"sex": ""}) == ["a", "b", "c"]
    assert ids({"professionals": "p1,p9"}) == ["a", "c"]
    assert ids({"cities": "c2"}) == ["b"]
    assert ids({"cities": "c9"}) == []
    assert ids({"keywords": "kw1"}) == ["a", "c"]
    assert ids({"category_ids": "5,7"}) == ["c"]
    assert ids({"category_ids": "abc"}) == []


def test_counters_come_from_the_filtering_pass(spark):
    df = spark.createDataFrame([("a", 30, 2, 12), ("b", 60, 0, 100), ("c", 10, 5, 1)],
                               "session_id string, age int, visit_length long, step_length long")
    kept, obs = S.filter_with_counters(df, {"start_age": 20, "end_age": 70})
    assert kept.count() == 2
    counters = obs.get
    assert counters["session_count"] == 2
    assert counters["visit_1s_3s"] == 1 and counters["step_10_30"] == 1 and counters["step_60"] == 1


def test_caller_reads_the_counters_of_the_job(spark, sf001):
    counters = Observation("counters")
    assert S.session_filter_counters(spark, sf001, observation=counters).count() == counters.get["session_count"] > 0


def test_report_leaves_the_catalog_alone(spark, sf001):
    before = {t.name for t in spark.catalog.listTables()}
    report = S.session_report(spark, sf001)
    assert {t.name for t in spark.catalog.listTables()} == before
    assert report.first()["session_count"] > 0


def test_quantiles_are_within_rank_tolerance(spark, sf001):
    got = S.session_duration_quantiles(spark, sf001).first()
    rolled = S.session_rollup(spark, sf001).collect()
    for col, prefix in (("visit_length", "visit"), ("step_length", "step")):
        values = sorted(getattr(r, col) for r in rolled if getattr(r, col) is not None)
        n = len(values)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(got, f"{prefix}_{name}")
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (col, q, v)
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_page_flow_small(spark):
    rows = [_act("s", "2026-03-01 7:00:00", page=1), _act("s", "2026-03-01 7:00:01", page=2),
            _act("s", "2026-03-01 7:00:02", page=3), _act("t", "2026-03-01 7:00:00", page=1),
            _act("t", "2026-03-01 7:00:03", page=3), _act("t", None, page=2)]
    got = {r.page_flow: (r.jumps, r.from_views, r.rate)
           for r in S.page_flow_conversion_of(spark.createDataFrame(rows, ACTION_SCHEMA), "1,2,3").collect()}
    assert got == {"1_2": (1, 2, 0.5), "2_3": (1, 1, 1.0)}


def test_unpack_rules(spark):
    # Made-up packed records for the test.
    df = spark.createDataFrame([Row(info="sessionid=x|visitLength=|stepLength|stepLength=4|searchKeywords=a=b")])
    r = S.session_info_unpack_of(df).first()
    assert (r.session_id, r.visit_length, r.step_length, r.search_keywords, r.start_time) == (
        "x", None, None, "a=b", None)


def test_page_flow_with_one_session_holding_most_rows(spark):
    import random
    rng = random.Random(7)
    base = datetime.datetime(2026, 3, 1, 0, 0, 0)
    rows = []
    for i in range(3000):
        t = base + datetime.timedelta(seconds=i // 3)
        rows.append(_act("hot", f"{t:%Y-%m-%d} {t.hour}:{t:%M:%S}", page=rng.randint(1, 8)))
    for s in range(200):
        for i in range(rng.randint(1, 6)):
            t = base + datetime.timedelta(seconds=i)
            rows.append(_act(f"s{s}", f"{t:%Y-%m-%d} {t.hour}:{t:%M:%S}", page=rng.randint(1, 8)))
    df = spark.createDataFrame(rows, ACTION_SCHEMA).repartition(8)
    got = {r.page_flow: (r.jumps, r.from_views) for r in S.page_flow_conversion_of(df).collect()}

    by_session = {}
    for r in rows:
        by_session.setdefault(r[2], []).append((datetime.datetime.strptime(r[4], "%Y-%m-%d %H:%M:%S"), r[3]))
    jumps, views = {}, {}
    for acts in by_session.values():
        acts.sort()
        for (_, a), (_, b) in zip(acts, acts[1:]):
            jumps[(a, b)] = jumps.get((a, b), 0) + 1
        for _, a in acts:
            views[a] = views.get(a, 0) + 1
    want = {f"{a}_{a + 1}": (jumps.get((a, a + 1), 0), views.get(a, 0)) for a in range(1, 7)}
    assert got == want


def test_product_status_needs_a_whole_json_object(spark, tmp_path):
    texts = {'{"product_status": 1}': 1, ' {"product_status": " 2 ", "x": [1, {"y": 2}]} ': 2, '{"product_status": 1} junk': None,
             '{"product_status": 1}}': None, '{"product_status": 1} {"a": 2}': None, '{"product_status": 1.5}': None, '[1]': None, "": None,
             '{"product_status": 1': None, "{}": None}
    rows = [(i, "p", text) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "product_id long, product_name string, extend_info string").write.parquet(str(tmp_path / "products.parquet"))
    got = {r["product_id"]: r["product_status"] for r in S.product_status_extract(spark, str(tmp_path)).collect()}
    assert got == dict(enumerate(texts.values()))
