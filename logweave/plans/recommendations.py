"""Products that suit a shopper, learned from what all shoppers clicked, ordered and paid for."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.lists import id_list
from logweave.operators.joins import bounded_broadcast
from logweave.operators.ranking import with_positions
from logweave.plans.sessions import actions

# Shoppers whose scores for all products are computed together.
SHOPPERS_AT_ONCE = 256


def touched_products(acts: DataFrame) -> DataFrame:
    """(user_id, product_id, times): how often each user clicked, ordered or paid for a product."""
    none = F.array().cast("array<bigint>")
    ids = F.concat(F.when(F.col("click_product_id") != -1, F.array("click_product_id")).otherwise(none),
                   *(F.coalesce(id_list(F.col(name)), none) for name in ("order_product_ids", "pay_product_ids")))
    return acts.select("user_id", F.explode(ids).alias("product_id")).groupBy("user_id", "product_id").agg(F.count(F.lit(1)).alias("times"))


def numbered(table: DataFrame, column: str, number: str) -> DataFrame:
    """The distinct values of ``column`` with a number from 1, since factors are learned for numbers of 32 bits."""
    return with_positions(table.select(column).where(F.col(column).isNotNull()).distinct(), [F.asc(column)], number).withColumn(number, F.col(number).cast("int"))


def recommend_products(touched: DataFrame, n: int = 10, factors: int = 16, strength: float = 0.5, popularity: float = 1.0,
                       seed: int = 7) -> DataFrame:
    """Return (user_id, rank, product_id, score): each user's ``n`` best products among those not touched.

    Alternating least squares describes users and products by ``factors`` numbers each, so that their
    products tell who would touch what. The share of users who touched a product is added with weight
    ``popularity``, which decides where the factors say little. ``strength`` holds the factors down.

    Every task receives all products' factors, 8 bytes each: the catalog is reference data that does not grow with traffic.
    A user's products are one row. An empty table gives an empty result.
    """
    users = numbered(touched, "user_id", "user")
    products = numbered(touched, "product_id", "product").checkpoint()
    schema = "user_id long, rank int, product_id long, score double"
    if products.isEmpty():
        return touched.sparkSession.createDataFrame([], schema)
    known = touched.join(users, "user_id").join(bounded_broadcast(products), "product_id").select("user_id", "user", "product", "times").checkpoint()
    model = ALS(rank=factors, maxIter=10, regParam=strength, implicitPrefs=True, userCol="user", itemCol="product", ratingCol="times", seed=seed).fit(known)

    shares = known.groupBy("product").agg(F.count(F.lit(1)).alias("users"))
    catalog = products.join(shares, "product").join(model.itemFactors.withColumnRenamed("id", "product"), "product").orderBy("product").collect()
    ids = np.array([r["product_id"] for r in catalog])
    weights = np.array([r["features"] for r in catalog], dtype=np.float64)
    liked = popularity * np.array([r["users"] for r in catalog]) / max(1, known.select("user").distinct().count())
    shared = touched.sparkSession.sparkContext.broadcast((ids, weights, liked))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, weights, liked = shared.value
        for whole in batches:
            for at in range(0, whole.num_rows, SHOPPERS_AT_ONCE):
                batch = whole.slice(at, SHOPPERS_AT_ONCE)
                scores = np.array(batch.column("features").to_pylist()) @ weights.T + liked
                for row, had in enumerate(batch.column("had").to_pylist()):
                    scores[row, np.array(had) - 1] = -np.inf
                order = np.argpartition(-scores, min(n, len(ids)) - 1, axis=1)[:, :n]
                order = np.take_along_axis(order, np.argsort(-np.take_along_axis(scores, order, axis=1), axis=1), axis=1)
                row, place = np.nonzero(np.isfinite(np.take_along_axis(scores, order, axis=1)))
                chosen = order[row, place]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("user_id").take(pa.array(row)), pa.array((place + 1).astype(np.int32)), pa.array(ids[chosen]), pa.array(scores[row, chosen])],
                    names=["user_id", "rank", "product_id", "score"])

    shoppers = known.groupBy("user_id", "user").agg(F.collect_list("product").alias("had"))
    described = shoppers.join(model.userFactors.withColumnRenamed("id", "user"), "user").select("user_id", "features", "had")
    return described.mapInArrow(best, schema)


def product_recommendations(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Ten products for every shopper that they have not clicked, ordered or paid for yet."""
    return recommend_products(touched_products(actions(spark, data_dir)), n)
