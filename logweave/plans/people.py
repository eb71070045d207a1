"""People records: multi-key sort, numeric filter, nation joins and geometric means."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType, LongType, NumericType

from logweave.operators.aggregates import geometric_mean
from logweave.operators.joins import bounded_broadcast
from logweave.operators.ranking import with_positions
from logweave.sources.tables import read_table
from logweave.sources.jdbc import scan_jdbc_range

PEOPLE_COLUMNS = ["id", "name", "age", "fv", "nation"]
# A number as text: optional sign, digits with an optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def people(spark: SparkSession, data_dir: str) -> DataFrame:
    """The people table of a data folder."""
    return read_table(spark, data_dir, "people")


def people_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everyone by face value descending, then age ascending, then id; NULLs last; with places."""
    order = [F.col("fv").desc_nulls_last(), F.col("age").asc_nulls_last(), F.col("id").asc()]
    return with_positions(people(spark, data_dir).select("id", "name", "age", "fv"), order)


def numeric_filter(df: DataFrame, column: str = "fv", threshold: float = 99) -> DataFrame:
    """Rows whose column is strictly above ``threshold``; NaN is not a number.

    Numeric columns are compared as they are, which reaches the scan; text is trimmed and read as a
    number.
    """
    if isinstance(df.schema[column].dataType, NumericType):
        return df.where((F.col(column) > F.lit(threshold)) & ~F.isnan(column))
    text = F.trim(F.col(column).cast("string"))
    return df.where(F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double")) > F.lit(float(threshold)))


def people_numeric_filter(spark: SparkSession, data_dir: str, column: str = "fv", threshold: float = 99) -> DataFrame:
    """People whose chosen column, read as a number, exceeds the threshold."""
    return numeric_filter(people(spark, data_dir).select(*PEOPLE_COLUMNS), column, threshold)


def nation_join(spark: SparkSession, data_dir: str, how: str) -> DataFrame:
    """People joined to their nation on the exact name (nation table broadcast after a size check)."""
    nations = read_table(spark, data_dir, "nation").select("n_name", "n_nationkey", "n_regionkey")
    joined = people(spark, data_dir).join(bounded_broadcast(nations), F.col("nation") == F.col("n_name"), how)
    return joined.select("id", "name", "nation", "n_nationkey", "n_regionkey")


def people_nation_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every person with nation attributes, NULL when the nation matches nothing."""
    return nation_join(spark, data_dir, "left")


def people_nation_inner_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """People whose nation matches a nation row, with its attributes."""
    return nation_join(spark, data_dir, "inner")


def geometric_mean_by_nation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per nation: count of face values and their geometric mean (log form, partial aggregation)."""
    return people(spark, data_dir).groupBy("nation").agg(
        F.count("fv").alias("n"), geometric_mean("fv").alias("geo_mean"))


def merge_buffers(x: pd.Series) -> dict:
    """Buffers of values merged into one: how many, the sum of their logarithms, zeros and negatives.

    ``x`` holds such buffers, or the values themselves.
    """
    if len(x) and isinstance(x.iloc[0], dict):
        return pd.DataFrame(list(x)).sum().to_dict()
    values = x.dropna().to_numpy(dtype="float64")
    return {"n": len(values), "log_sum": np.log(values[values > 0]).sum(), "zeros": (values == 0).sum(), "negatives": (values < 0).sum()}


@pandas_udf(DoubleType())
def geo_mean_udf(x: pd.Series) -> float:
    """Geometric mean for SQL callers, with the NULL, negative and zero rules of ``geometric_mean``."""
    buffer = merge_buffers(x)
    if buffer["n"] == 0 or buffer["negatives"] > 0:
        return None
    return 0.0 if buffer["zeros"] > 0 else float(np.exp(buffer["log_sum"] / buffer["n"]))


@pandas_udf(LongType())
def geo_count_udf(x: pd.Series) -> int:
    """How many values ``geo_mean`` takes in: built-in counts can't stand beside it in one GROUP BY."""
    return int(merge_buffers(x)["n"])


# Grouped SQL over ``people`` in two phases. Each scan task first folds its rows into one buffer per
# nation; only buffers are shuffled, and the aggregates merge those of a nation.
GEOMETRIC_MEAN_SPARK_SQL = """
SELECT nation, geo_mean_count(buffer) AS n, geo_mean(buffer) AS geo_mean
FROM (SELECT nation, named_struct(
        'n', COUNT(fv), 'log_sum', COALESCE(SUM(CASE WHEN fv > 0 THEN ln(fv) END), 0.0D),
        'zeros', COUNT_IF(fv = 0), 'negatives', COUNT_IF(fv < 0)) AS buffer
      FROM people GROUP BY nation, spark_partition_id())
GROUP BY nation
"""


def register_geo_mean(spark: SparkSession, name: str = "geo_mean") -> None:
    """Make ``geo_mean(x)`` and ``geo_mean_count(x)`` callable as aggregates in SQL text.

    ``x`` may be a number column. Spark then brings all values of a group to one task, so SQL over
    large groups should fold them into buffers first, as ``GEOMETRIC_MEAN_SPARK_SQL`` does.
    """
    spark.udf.register(name, geo_mean_udf)
    spark.udf.register(f"{name}_count", geo_count_udf)


def geometric_mean_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geometric mean of face value per nation through the registered SQL aggregate."""
    register_geo_mean(spark)
    people(spark, data_dir).createOrReplaceTempView("people")
    return spark.sql(GEOMETRIC_MEAN_SPARK_SQL)


# Reference SQL (DuckDB).
PEOPLE_SORT_SQL = """
SELECT row_number() OVER (ORDER BY fv DESC NULLS LAST, age ASC NULLS LAST, id) AS pos, id, name, age, fv FROM people
"""

PEOPLE_NUMERIC_FILTER_SQL = """
SELECT id, name, age, fv, nation FROM people WHERE TRY_CAST(trim(CAST(fv AS VARCHAR)) AS DOUBLE) > 99
"""

PEOPLE_NATION_LEFT_JOIN_SQL = """
SELECT p.id, p.name, p.nation, n.n_nationkey, n.n_regionkey FROM people p LEFT JOIN nation n ON p.nation = n.n_name
"""

PEOPLE_NATION_INNER_JOIN_SQL = """
SELECT p.id, p.name, p.nation, n.n_nationkey, n.n_regionkey FROM people p JOIN nation n ON p.nation = n.n_name
"""

GEOMETRIC_MEAN_BY_NATION_SQL = """
SELECT nation, COUNT(fv) AS n,
  CASE WHEN COUNT(fv) FILTER (WHERE fv < 0) > 0 THEN NULL
       WHEN COUNT(fv) FILTER (WHERE fv = 0) > 0 THEN 0.0
       ELSE exp(avg(ln(fv)) FILTER (WHERE fv > 0)) END AS geo_mean
FROM people GROUP BY nation
"""


def people_range_read_jdbc(spark: SparkSession, url: str, table: str, lo: int, hi: int, partitions: int,
                           properties: dict | None = None) -> DataFrame:
    """People rows with ids in [lo, hi] read from a database table in parallel slices."""
    return scan_jdbc_range(spark, url, table, "id", lo, hi, partitions, properties).select(*PEOPLE_COLUMNS)
