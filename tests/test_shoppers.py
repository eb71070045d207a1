"""Shopper reports against reference SQL, and on small rows made up for the tests."""

import datetime
from collections import defaultdict

import numpy as np
import pytest

from logweave.plans import shoppers
from tests.compare import assert_same_rows

QUERIES = [
    (shoppers.active_users, shoppers.ACTIVE_USERS_SQL),
    (shoppers.user_retention, shoppers.USER_RETENTION_SQL),
    (shoppers.products_bought_together, shoppers.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (shoppers.region_top_products, shoppers.REGION_TOP_PRODUCTS_SQL),
    (shoppers.search_payment_attribution, shoppers.SEARCH_PAYMENT_ATTRIBUTION_SQL),
]
COLUMNS = ("date string, user_id long, session_id string, page_id long, action_time string, search_keyword string, click_category_id long, "
           "click_product_id long, order_category_ids string, order_product_ids string, pay_category_ids string, pay_product_ids string, city_id long")


@pytest.mark.parametrize("job,sql", QUERIES, ids=[q[0].__name__ for q in QUERIES])
def test_matches_reference_sql(spark, sf001, odd, job, sql):
    for folder in (sf001, odd):
        assert_same_rows(job(spark, folder), sql, folder)


def act(time, user=1, session="s", keyword=None, click=-1, orders=None, pays=None, city=0):
    return (None, user, session, 1, time, keyword, -1, click, orders, orders, pays, pays, city)


def folder_of(spark, tmp_path, rows, products=()):
    spark.createDataFrame(rows, COLUMNS).write.parquet(str(tmp_path / "visit_actions.parquet"))
    spark.createDataFrame(list(products), "product_id long, product_name string, extend_info string").write.parquet(str(tmp_path / "products.parquet"))
    return str(tmp_path)


def test_active_users_and_retention_count_each_user_once(spark, tmp_path):
    days = {1: [1, 2, 2, 9], 2: [2], 3: [8]}
    data = folder_of(spark, tmp_path, [act(f"2026-03-{d:02} 9:00:00", user=u) for u, active in days.items() for d in active] + [act(None, user=4)])
    active = {r["day"].day: tuple(r)[1:] for r in shoppers.active_users(spark, data).collect()}
    assert active == {1: (1, 1, 1, 1.0), 2: (2, 2, 2, 1.0), 8: (1, 3, 3, 1 / 3), 9: (1, 2, 3, 1 / 3)}
    kept = sorted((r["cohort_day"].day, *tuple(r)[1:]) for r in shoppers.user_retention(spark, data).collect())
    assert kept == [(1, 0, 1, 1, 1.0), (1, 1, 1, 1, 1.0), (1, 8, 1, 1, 1.0), (2, 0, 1, 1, 1.0), (8, 0, 1, 1, 1.0)]


def test_orders_and_payments_go_to_the_latest_search(spark, tmp_path):
    t = "2026-03-01 9:00:0"
    rows = [act(t + "1", orders="7"), act(t + "2", keyword="tea"), act(t + "2", keyword="cup"), act(t + "2", orders="7"), act(t + "3", keyword=""),
            act(t + "4", keyword="cup", pays="7"), act(t + "5", pays="7"), act(t + "5", session="other", pays="7")]
    got = {r["search_keyword"]: tuple(r)[1:] for r in shoppers.search_payment_attribution(spark, folder_of(spark, tmp_path, rows)).collect()}
    assert got == {None: (0, 1, 1), "tea": (1, 1, 0), "cup": (2, 0, 2)}


def test_baskets_and_regions(spark, tmp_path):
    t = "2026-03-01 9:00:00"
    rows = [act(t, orders="1,2,,2,3"), act(t, orders="2,1"), act(t, orders="9"), act(t, click=5, city=1), act(t, click=5, city=2), act(t, click=6, city=2),
            act(t, click=6, city=77)]
    data = folder_of(spark, tmp_path, rows, [(5, "five", '{"product_status": "1"}')])
    together = sorted(tuple(r) for r in shoppers.products_bought_together(spark, data).collect())
    assert together == [(1, 1, 2, 2, 1.0), (1, 2, 3, 1, 0.5), (2, 1, 1, 2, 1.0), (2, 2, 3, 1, 0.5), (3, 1, 1, 1, 1.0), (3, 2, 2, 1, 1.0)]
    regions = sorted(tuple(r) for r in shoppers.region_top_products(spark, data).collect())
    assert regions == [("east", 1, 5, 2, [1, 2], "five", 1), ("east", 2, 6, 1, [2], None, None), ("unknown", 1, 6, 1, [77], None, None)]


def test_segments_group_users_around_their_means(spark, sf001, tmp_path):
    rows = shoppers.user_segments(spark, sf001).collect()
    points = np.log1p(np.array([tuple(r)[2:] for r in rows], float))
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    own = np.array([r["segment"] for r in rows]) - 1
    assert set(own) == set(range(5))
    centres = np.array([points[own == s].mean(axis=0) for s in range(5)])
    distances = np.linalg.norm(points[:, None] - centres, axis=2)
    assert (distances.min(axis=1) < distances[np.arange(len(own)), own] - 1e-9).mean() <= 0.01
    by_measures = defaultdict(set)
    for r in rows:
        by_measures[tuple(r)[2:]].add(r["segment"])
    assert all(len(segments) == 1 for segments in by_measures.values())
    few = folder_of(spark, tmp_path, [act("2026-03-01 9:00:00", user=1), act("2026-03-01 9:00:00", user=2), act("2026-03-05 9:00:00", user=3)])
    found = {r["user_id"]: (r["segment"], r["recency_days"]) for r in shoppers.user_segments(spark, few).collect()}
    assert found == {1: (2, 4), 2: (2, 4), 3: (1, 0)}


def test_day_of_a_user_is_that_of_the_action(spark, tmp_path):
    data = folder_of(spark, tmp_path, [act("2026-03-01 23:59:59"), act("2026-03-02 0:00:00"), act("garbage")])
    assert sorted(r["day"] for r in shoppers.user_days(spark, data).collect()) == [datetime.date(2026, 3, 1), datetime.date(2026, 3, 2)]
