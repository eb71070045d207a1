"""Physical plans: jobs stay inside the JVM, prune columns and avoid nested-loop joins."""

import pytest

from logweave.plans import ads, courses, geo, orders, people, sessions, weblog, words
from logweave.session import shared_folder
from logweave.sources.sinks import sink_table
from logweave.sources.tables import scan_table

JVM_ONLY = [ads.area_funnel, ads.app_funnel_vector_rules, geo.ip_lookup, geo.ip_range_join,
            orders.revenue_by_province, sessions.session_user_join, sessions.top_categories,
            sessions.hourly_action_counts, weblog.top_urls, weblog.daily_traffic,
            courses.top_teachers_per_subject, words.word_count, people.geometric_mean_by_nation]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JVM_ONLY, ids=[j.__name__ for j in JVM_ONLY])
def test_no_python_and_no_nested_loop(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert "EvalPython" not in plan and "InPandas" not in plan
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan


def test_scans_read_only_needed_columns(spark, sf0001):
    assert "ReadSchema: struct<line:string>" in _plan(ads.area_funnel(spark, sf0001))
    plan = _plan(sessions.search_keyword_counts(spark, sf0001))
    assert "ReadSchema: struct<session_id:string,search_keyword:string>" in plan
    assert "PushedFilters: [IsNotNull(search_keyword), Not(EqualTo(search_keyword,))]" in plan


def test_top_n_limits_before_the_shuffle(spark, sf0001):
    plan = _plan(courses.top_teachers_per_subject(spark, sf0001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_partial_aggregation_before_shuffle(spark, sf0001):
    plan = _plan(ads.area_funnel(spark, sf0001))
    assert "partial_count" in plan


def test_sql_geometric_mean_shuffles_buffers_only(spark, sf0001):
    plan = _plan(people.geometric_mean_sql(spark, sf0001))
    below_first_shuffle = plan[plan.rindex("Exchange hashpartitioning"):]
    assert "partial_count(fv" in below_first_shuffle and "FileScan" in below_first_shuffle


def test_session_report_pushes_date_range_into_catalog_scan(spark, sf0001):
    sessions.load_shop_tables(spark, sf0001, {"user_visit_action": "visit_actions", "user_info": "app_users"})
    task = {"start_date": "2026-03-02", "end_date": "2026-03-05", "start_age": 20, "end_age": 50}
    plan = _plan(sessions.session_report_from_catalog(spark, task))
    assert "GreaterThanOrEqual(age,20)" in plan
    scan = next(node for node in plan.split("\n") if "FileScan" in node and "user_visit_action" in node)
    # Only the folders of load dates within the range are read.
    dates = spark.table("user_visit_action").where("date BETWEEN '2026-03-02' AND '2026-03-05'").select("date").distinct().count()
    assert f"InMemoryFileIndex({dates} paths)" in scan and "Bucketed: true" in scan
    assert "PartitionFilters: [isnotnull(date" in scan
    assert "Exchange hashpartitioning(session_id" not in plan


def test_bucketed_join_shuffles_neither_table(spark, sf0001):
    users = spark.read.parquet(f"{sf0001}/app_users.parquet")
    for name in ("users_left", "users_right"):
        sink_table(users, name, shared_folder(spark, name), bucket_by="user_id", buckets=4)
    joined = spark.table("users_left").hint("merge").join(spark.table("users_right"), "user_id")
    assert "Exchange" not in _plan(joined) and joined.count() == users.count()


def test_catalog_range_may_be_open_at_either_end(spark):
    rows = spark.createDataFrame([(d, i) for i, d in enumerate(["2026-03-01", "2026-03-02", None, "2026-03-03"])], "date string, n int")
    sink_table(rows, "dated", shared_folder(spark, "dated"), partition_by=["date"])

    def kept(*ends):
        return sorted(r["n"] for r in scan_table(spark, "dated", *ends).collect())
    assert (kept(), kept("2026-03-02"), kept(None, "2026-03-02"), kept("2026-03-02", "2026-03-02")) == ([0, 1, 2, 3], [1, 3], [0, 1], [1])
