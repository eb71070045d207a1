"""Exact top-k search over vectors by distributed score histograms.

Queries go in blocks of bounded size. For each block every candidate is scored, and tasks only
report how many scores fall into each bin of each query. The merged histogram tells which bin
holds a query's k-th best score; the next pass splits that bin, until it is a single score. One
last pass then returns what lies above the k-th score, and fills up with the smallest ids at it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.session import shared_folder
from logweave.sources.tables import read_table

# Queries that are scored together: their vectors are what every task receives.
QUERY_BLOCK = 8192
BINS = 256
# Candidates scored at a time: bounds a task's matrix of scores.
CANDIDATES = 256
FOUND = "query_id long, vec_id long, score long"


def whole_numbers(vectors: DataFrame, scale: int, id_col: str, vector_col: str) -> DataFrame:
    """(vec_id, v): each component x as floor(scale * x). Vectors that are null, or hold a null or
    non-finite component, are left out."""
    v = F.col(vector_col)
    usable = v.isNotNull() & F.col(id_col).isNotNull() & F.forall(
        v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.coalesce(usable, F.lit(False))).select(
        F.col(id_col).cast("long").alias("vec_id"), F.transform(v, lambda x: F.floor(x.cast("double") * scale)).alias("v"))


def _matrix(vectors: list[list[int]], width: int) -> np.ndarray:
    """Rows of ``width`` numbers; shorter vectors count as ending in zeros."""
    out = np.zeros((len(vectors), width), np.int64)
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v[:width]
    return out


class _Block:
    """A block of queries, and for each the range of scores that holds its k-th best."""

    def __init__(self, rows: list, k: int, reach: int) -> None:
        self.ids = np.array([r["vec_id"] for r in rows], np.int64)
        self.width = max((len(r["v"]) for r in rows), default=0)
        self.queries = _matrix([r["v"] for r in rows], self.width)
        self.k = k
        # By Cauchy and Schwarz no score lies outside +-reach.
        self.step = max(1, -(-(2 * reach + 1) // BINS))
        self.span = self.step * BINS
        self.low = np.full(len(rows), -reach, np.int64)
        self.above = np.zeros(len(rows), np.int64)  # how many scores lie beyond the range
        # Doubles multiply faster and are exact for whole numbers below 2^53.
        self.exact = reach < 1 << 52

    def scores(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(candidate ids, scores by query and candidate); a query's score with itself is masked."""
        queries = self.queries.astype(np.float64) if self.exact else self.queries
        for batch in batches:
            for at in range(0, batch.num_rows, CANDIDATES):
                part = batch.slice(at, CANDIDATES)
                ids = part.column("vec_id").to_numpy()
                found = queries @ _matrix(part.column("v").to_pylist(), self.width).astype(queries.dtype).T
                own = np.ma.array(found.astype(np.int64), mask=self.ids[:, None] == ids[None, :])
                yield ids, own

    def histogram(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(self.ids), BINS), np.int64)
        rows = np.arange(len(self.ids))[:, None] * BINS
        for _, scores in self.scores(batches):
            over = scores.data - self.low[:, None]
            inside = (over >= 0) & (over < self.span) & ~scores.mask
            counts += np.bincount((rows + over // self.step)[inside], minlength=counts.size).reshape(counts.shape)
        query, level = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(query.astype(np.int32)), pa.array(level.astype(np.int32)), pa.array(counts[query, level])],
                                         names=["query", "level", "n"])

    def refine(self, merged: DataFrame) -> None:
        """Narrow each query's range to the bin where the count from the top reaches k."""
        counts = np.zeros((len(self.ids), BINS), np.int64)
        for r in merged.toLocalIterator():
            counts[r["query"], r["level"]] = r["n"]
        from_top = counts[:, ::-1].cumsum(axis=1)[:, ::-1] + self.above[:, None]
        # The highest bin from which on there are k scores; the lowest if there are fewer.
        level = np.maximum(0, (from_top >= self.k).sum(axis=1) - 1)
        self.above = from_top[np.arange(len(level)), level] - counts[np.arange(len(level)), level]
        self.low = self.low + level * self.step
        self.span, self.step = self.step, -(-self.step // BINS) if self.step > 1 else 0

    def select(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Scores above the k-th, and at it the k smallest ids of this task, for each query."""
        query, vec_id, score = ([np.zeros(0, np.int64)] for _ in range(3))
        ties: tuple[np.ndarray, np.ndarray] = (np.zeros(0, np.int64), np.zeros(0, np.int64))
        for ids, scores in self.scores(batches):
            q, c = np.nonzero((scores.data > self.low[:, None]) & ~scores.mask)
            query.append(q)
            vec_id.append(ids[c])
            score.append(scores.data[q, c])
            q, c = np.nonzero((scores.data == self.low[:, None]) & ~scores.mask)
            q, i = np.concatenate([ties[0], q]), np.concatenate([ties[1], ids[c]])
            order = np.lexsort((i, q))
            q, i = q[order], i[order]
            first = np.arange(len(q)) - np.searchsorted(q, q) < self.k
            ties = q[first], i[first]
        query.append(ties[0])
        vec_id.append(ties[1])
        score.append(self.low[ties[0]])
        yield pa.RecordBatch.from_arrays([pa.array(self.ids[np.concatenate(query)]), pa.array(np.concatenate(vec_id)), pa.array(np.concatenate(score))],
                                         names=["query_id", "vec_id", "score"])


def top_k(queries: DataFrame, candidates: DataFrame, k: int, scale: int = 64, id_col: str = "vec_id",
          vector_col: str = "embedding", query_block: int = QUERY_BLOCK) -> DataFrame:
    """Return (query_id, rank, vec_id, score): each query's ``k`` candidates of highest inner product.

    Components become whole numbers, floor(scale * x), so scores are exact and ties real; they go
    to the smaller id. A query is never its own candidate. With fewer candidates than ``k``, all are
    returned. Ids must be whole numbers. Rows of ``queries`` with the same id are one query; if their
    vectors differ, the one that sorts first is searched.

    Vectors that are null or hold null or non-finite components, and rows with a null id, take no
    part. Vectors of unequal length are compared as if the shorter ended in zeros. Repeated
    candidates each count and take a rank each, but copies of a query are not its candidates. Empty tables give an empty result, and other columns are ignored.
    """
    spark = candidates.sparkSession
    pool = whole_numbers(candidates, scale, id_col, vector_col).checkpoint()
    asked = whole_numbers(queries, scale, id_col, vector_col).groupBy("vec_id").agg(F.min("v").alias("v")).withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), F.lit(max(1, -(-queries.count() * 5 // (query_block * 4)))))).checkpoint()

    def longest(table: DataFrame) -> int:
        norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
        return int(table.agg(F.max(norm)).first()[0] or 0) + 1

    reach = longest(pool) * longest(asked)
    folder = shared_folder(spark, "nearest")
    spark.createDataFrame([], FOUND).write.parquet(f"{folder}/block=-1")
    for number in sorted(r["block"] for r in asked.select("block").distinct().collect()):
        block = _Block(asked.where(F.col("block") == number).select("vec_id", "v").orderBy("vec_id").collect(), k, reach)
        while block.step:
            shared = spark.sparkContext.broadcast(block)
            bins = pool.mapInArrow(lambda batches, b=shared: b.value.histogram(batches), "query int, level int, n long")
            block.refine(bins.groupBy("query", "level").agg(F.sum("n").alias("n")))
        shared = spark.sparkContext.broadcast(block)
        pool.mapInArrow(lambda batches, b=shared: b.value.select(batches), FOUND).write.parquet(f"{folder}/block={number}")
        shared.unpersist()
    found = spark.read.schema(FOUND).parquet(folder)
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, data_dir: str, k: int = 20, every: int = 20) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, searched among all embeddings."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_k(vectors.where(F.col("vec_id") % every == 0), vectors, k)
