"""Recommendations on made-up groups of shoppers, and against the most popular products on held-out days."""

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from logweave.plans import recommendations
from logweave.plans.shoppers import timed_actions


def lists(found):
    out = defaultdict(list)
    for r in sorted(found.collect(), key=lambda r: (r["user_id"], r["rank"])):
        assert r["rank"] == len(out[r["user_id"]]) + 1
        out[r["user_id"]].append((r["product_id"], r["score"]))
    assert all(scores == sorted(scores, reverse=True) for scores in ([s for _, s in best] for best in out.values()))
    return {user: [p for p, _ in best] for user, best in out.items()}


def test_shoppers_get_products_of_their_own_group(spark):
    rng, rows, group_of = random.Random(5), [], {}
    for group, (users, products) in enumerate([(50, 40), (50, 40), (300, 60), (60, 120)]):
        for user in range(users):
            # Ids beyond 32 bits, as the shop has them.
            user_id = (group * 1000 + user) << 40
            group_of[user_id] = group
            rows += [(user_id, group * 1000 + p, rng.choice([1, 1, 4])) for p in rng.sample(range(products), products // 4)]
    best = lists(recommendations.recommend_products(spark.createDataFrame(rows, "user_id long, product_id long, times long")))
    had = {(user, product) for user, product, _ in rows}
    assert set(best) == set(group_of) and all(len(products) == len(set(products)) == 10 for products in best.values())
    assert not any((user, p) in had for user, products in best.items() for p in products)
    own = [p // 1000 == group_of[user] for user, products in best.items() for p in products]
    assert sum(own) >= 0.9 * len(own)


def test_lists_find_as_much_as_popularity_does(spark, sf001):
    acts = timed_actions(spark, sf001)
    last = acts.agg(F.max("action_ts") - F.expr("INTERVAL 7 DAYS")).first()[0]
    before = recommendations.touched_products(acts.where(F.col("action_ts") <= last)).checkpoint()
    new = {(r["user_id"], r["product_id"]) for r in recommendations.touched_products(acts.where(F.col("action_ts") > last)).collect()}
    had = defaultdict(set)
    for r in before.collect():
        had[r["user_id"]].add(r["product_id"])
    popular = [p for p, _ in Counter(p for products in had.values() for p in products).most_common()]
    plain = {user: [p for p in popular if p not in products][:10] for user, products in had.items()}
    best = lists(recommendations.recommend_products(before))
    assert all(len(best.get(user, [])) == len(products) for user, products in plain.items())

    def hits(chosen):
        return sum((user, p) in new for user, products in chosen.items() for p in products)

    assert hits(best) >= 0.8 * hits(plain)


def test_few_products_left_and_none_at_all(spark):
    table = spark.createDataFrame([(1, 7, 1), (1, 8, 1), (2, 8, 1), (3, 9, 1)], "user_id long, product_id long, times long")
    best = lists(recommendations.recommend_products(table))
    assert {user: sorted(products) for user, products in best.items()} == {1: [9], 2: [7, 9], 3: [7, 8]}
    assert recommendations.recommend_products(table.limit(0)).count() == 0
