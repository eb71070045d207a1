import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from logweave.functions.network import ip_to_number
from logweave.operators.ranges import InvalidRanges, join_range, lookup_range
from logweave.plans import geo, orders
from tests.compare import assert_same_rows

QUERIES = [
    (geo.ip_to_number_job, geo.IP_TO_NUMBER_SQL, False),
    (geo.ip_range_join, geo.IP_RANGE_JOIN_SQL, False),
    (geo.ip_lookup, geo.IP_LOOKUP_SQL, False),
    (geo.hits_by_province_matched, geo.HITS_BY_PROVINCE_MATCHED_SQL, True),
    (geo.hits_by_province, geo.HITS_BY_PROVINCE_SQL, True),
    (geo.ip_rule_gaps, geo.IP_RULE_GAPS_SQL, False),
    (geo.sql_ip_lookup_function, geo.HITS_BY_PROVINCE_SQL, False),
    (orders.order_events_parse, orders.ORDER_EVENTS_PARSE_SQL, False),
    (orders.revenue_total, orders.REVENUE_TOTAL_SQL, False),
    (orders.revenue_by_category, orders.REVENUE_BY_CATEGORY_SQL, False),
    (orders.revenue_by_province, orders.REVENUE_BY_PROVINCE_SQL, False),
    (orders.province_hits_and_revenue, orders.PROVINCE_HITS_AND_REVENUE_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", QUERIES, ids=[q[0].__name__ for q in QUERIES])
def test_matches_reference_sql(spark, sf001, job, sql, ordered):
    assert_same_rows(job(spark, sf001), sql, sf001, ordered=ordered)


@pytest.mark.parametrize("job,sql,ordered", QUERIES, ids=[q[0].__name__ for q in QUERIES])
def test_odd_rows_match_reference_sql(spark, odd, job, sql, ordered):
    assert_same_rows(job(spark, odd), sql, odd, ordered=ordered)


def test_ip_encoding_edges(spark):
    ips = ["0.0.0.0", "1.0.0.0", "255.255.255.255", "1.2.3", "1.2.3.256", "1.2.3.4.5", "a.b.c.d", "",
           "01.002.3.4", " 1.2.3.4", "1.2.3.4\n", None]
    df = spark.createDataFrame([(i,) for i in ips], "ip string")
    got = [r[0] for r in df.select(ip_to_number(F.col("ip"))).collect()]
    assert got == [0, 16777216, 4294967295, None, None, None, None, None, 16909060, None, None, None]


def _ranges(spark, rows):
    return spark.createDataFrame(rows, "start_num long, end_num long, province string")


def test_range_join_and_lookup_edges(spark):
    rules = _ranges(spark, [(30, 70000, "B"), (10, 20, "A")])
    points = spark.createDataFrame([(9,), (10,), (20,), (21,), (65536,), (None,)], "ip_num long")
    looked = lookup_range(points, rules, "ip_num", "start_num", "end_num", "province")
    assert sorted((r.ip_num or -1, r.province) for r in looked.collect()) == [
        (-1, "unknown"), (9, "unknown"), (10, "A"), (20, "A"), (21, "unknown"), (65536, "B")]
    joined = join_range(points, rules, "ip_num", "start_num", "end_num")
    assert joined.count() == 3


def test_lookup_rejects_bad_rules(spark):
    points = spark.createDataFrame([(1,)], "ip_num long")
    with pytest.raises(InvalidRanges):
        lookup_range(points, _ranges(spark, [(10, 5, "x")]), "ip_num", "start_num", "end_num", "province")
    with pytest.raises(InvalidRanges):
        lookup_range(points, _ranges(spark, [(0, 100000, "x"), (70000, 80000, "y")]),
                     "ip_num", "start_num", "end_num", "province")


def test_range_join_plans_no_nested_loop(spark, sf001):
    plan = geo.ip_lookup(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "BroadcastHashJoin" in plan


def test_sql_function_equals_range_lookup(spark):
    rules = _ranges(spark, [(30, 70000, "B"), (10, 20, "A"), (80000, 90000, None)])
    geo.province_lookup_function(spark, rules)
    points = spark.createDataFrame([(9,), (10,), (65536,), (85000,), (None,)], "ip_num long")
    points.createOrReplaceTempView("probe_points")
    got = spark.sql("SELECT ip_num, ip_to_province(ip_num) AS p FROM probe_points").collect()
    assert sorted((r.ip_num or -1, r.p) for r in got) == [
        (-1, "unknown"), (9, "unknown"), (10, "A"), (65536, "B"), (85000, "unknown")]


def test_order_parsing_and_quarantine(spark, tmp_path):
    # Made-up queue records for the test.
    rows = [Row(msg_partition=0, msg_offset=1, value="1772313142424 1.2.3.4 pets 7 13.61"),
            Row(msg_partition=0, msg_offset=2, value="1772313142424 1.2.3.4 pets 7 13,61"),
            Row(msg_partition=0, msg_offset=3, value="1772313142424 1.2.3.4 pets"),
            Row(msg_partition=0, msg_offset=4, value="x bad Grocery y 5")]
    msgs = spark.createDataFrame(rows)
    parsed = orders.parse_orders(msgs).collect()
    assert [(r.msg_offset, r.category, r.product_id, float(r.price)) for r in parsed] == [
        (1, "pets", 7, 13.61), (4, "Grocery", None, 5.0)]
    assert parsed[1].event_time is None and parsed[1].ip_num is None
    assert sorted(r.msg_offset for r in orders.quarantined_orders(msgs).collect()) == [2, 3]


def test_gaps_lie_between_and_around_rules(spark):
    rules = _ranges(spark, [(100, 199, "B"), (0, 9, "A"), (200, 300, "C"), (20, 29, None)])
    assert sorted(tuple(r)[:2] for r in geo.gaps_between(rules).collect()) == [(10, 19), (30, 99), (301, 4294967295)]
    assert [tuple(r) for r in geo.gaps_between(rules.limit(0)).collect()] == [(0, 4294967295, None, None)]
