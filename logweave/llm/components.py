"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, component) for every node of ``links`` (a, b); a component's id is its smallest node.

    Alternates two steps until nothing changes: every node hands its larger neighbours, then its
    smaller ones, to the smallest node it knows. Links thus turn into stars in a number of rounds
    that grows with the logarithm of the graph. Minima combine before the shuffle, so a node with
    very many links is no burden. Links with a null end and links of a node to itself are ignored.
    """
    stars = (links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
             .where("a IS NOT NULL AND b IS NOT NULL AND a <> b").distinct().checkpoint())
    before = None
    while True:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = small.unionByName(least.withColumnRenamed("m", "v")).distinct().checkpoint()
        now = tuple(stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())
        if now == before:
            break
        before = now
    return (stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()))
