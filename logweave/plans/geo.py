"""IP geolocation of the web access log: address encoding, range joins and hit counts.

Access lines are pipe-delimited with the client address in field 1. Addresses are
located through ``ip_ranges`` (closed, disjoint ranges in any order) with the
bucketed range join of ``logweave.operators.ranges``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from logweave.functions.fields import field, split_fields
from logweave.functions.network import ip_to_number
from logweave.operators.ranges import join_range, lookup_range, validate_ranges
from logweave.operators.ranking import with_positions
from logweave.sources.tables import read_table
from logweave.sources.jdbc import sink_jdbc_append

UNKNOWN = "unknown"
LAST_ADDRESS = (1 << 32) - 1


def encode_ips(lines: DataFrame, line_col: str = "line", sep: str = "|", position: int = 1) -> DataFrame:
    """``ip`` (the raw field) and ``ip_num`` (its 32-bit value or NULL) for every line."""
    ip = field(split_fields(line_col, sep), position)
    return lines.select(ip.alias("ip")).withColumn("ip_num", ip_to_number(F.col("ip")))


def ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The geolocation rules: closed ranges with their province."""
    return read_table(spark, data_dir, "ip_ranges").select("start_num", "end_num", "province")


def ip_to_number_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client address and its 32-bit number for every access line."""
    return encode_ips(read_table(spark, data_dir, "access_lines"))


def ip_range_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (line, containing range) pair; unmatched and malformed addresses vanish."""
    return join_range(ip_to_number_job(spark, data_dir), ranges(spark, data_dir), "ip_num",
                      "start_num", "end_num", keep=["start_num", "end_num", "province"])


def ip_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per access line with its province or 'unknown'."""
    return lookup_range(ip_to_number_job(spark, data_dir), ranges(spark, data_dir), "ip_num",
                        "start_num", "end_num", "province", default=UNKNOWN)


def count_by(df: DataFrame, key: str, name: str = "hits") -> DataFrame:
    """Rows per key, largest first, ties by key."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name)).orderBy(F.desc(name), F.asc(key))


def hits_by_province_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits per province over addresses some range contains, largest first."""
    return count_by(ip_range_join(spark, data_dir), "province")


def hits_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits per province label, unmatched and malformed addresses under "unknown", largest first."""
    return count_by(ip_lookup(spark, data_dir), "province")


def gaps_between(rules: DataFrame) -> DataFrame:
    """The longest runs of addresses that no rule holds, each with the provinces on either side."""
    edges = rules.sparkSession.createDataFrame([(-1, -1, None), (LAST_ADDRESS + 1, LAST_ADDRESS + 1, None)], rules.schema)
    placed = with_positions(rules.unionByName(edges), [F.asc("start_num")])
    after = placed.select((F.col("pos") - 1).alias("pos"), F.col("start_num").alias("next_start"), F.col("province").alias("province_after"))
    return placed.join(after, "pos").where("next_start > end_num + 1").select(
        (F.col("end_num") + 1).alias("gap_start"), (F.col("next_start") - 1).alias("gap_end"), F.col("province").alias("province_before"), "province_after")


def ip_rule_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps in the geolocation rules that hold access hits, with the hits and distinct addresses in them."""
    rules = ranges(spark, data_dir)
    validate_ranges(rules, "start_num", "end_num")
    # Counted per address first, so that a busy client is one row.
    hits = ip_to_number_job(spark, data_dir).where("ip_num IS NOT NULL").groupBy("ip_num").agg(F.count(F.lit(1)).alias("hits"))
    keys = ["gap_start", "gap_end", "province_before", "province_after"]
    return (join_range(hits, gaps_between(rules), "ip_num", "gap_start", "gap_end").groupBy(*keys)
            .agg(F.sum("hits").alias("hits"), F.count(F.lit(1)).alias("addresses"))
            .select("gap_start", "gap_end", "hits", "addresses", "province_before", "province_after"))


def merged_ranges(rules: DataFrame) -> DataFrame:
    """Disjoint ranges with neighbours of the same province made one, within each 65,536 addresses."""
    stretch = Window.partitionBy(F.shiftright("start_num", 16)).orderBy("start_num")
    goes_on = ((F.lag("end_num").over(stretch) + 1 == F.col("start_num"))
               & F.lag("province").over(stretch).eqNullSafe(F.col("province")))
    numbered = (rules.withColumn("_new", F.when(goes_on, 0).otherwise(1))
                .withColumn("_run", F.sum("_new").over(stretch)).withColumn("_stretch", F.shiftright("start_num", 16)))
    return numbered.groupBy("_stretch", "_run").agg(
        F.min("start_num").alias("start_num"), F.max("end_num").alias("end_num"), F.first("province").alias("province")
    ).drop("_stretch", "_run")


def province_lookup_function(spark: SparkSession, rules: DataFrame, name: str = "ip_to_province", default: str = UNKNOWN):
    """Register ``name(ip_num bigint) -> string`` for SQL text, backed by broadcast sorted rules.

    The rules are validated, merged and held as numbers, 20 bytes each; every task
    binary-searches Arrow batches of addresses in them with numpy.
    """
    validate_ranges(rules, "start_num", "end_num")
    table = merged_ranges(rules).orderBy("start_num").toPandas()
    codes, provinces = pd.factorize(table["province"])
    # A NULL province has code -1, which picks the default at the end.
    shared = spark.sparkContext.broadcast((table["start_num"].to_numpy(np.int64), table["end_num"].to_numpy(np.int64),
                                           codes.astype(np.int32), np.array([*provinces, default], dtype=object)))

    @pandas_udf("string")
    def lookup(ip_num: pd.Series) -> pd.Series:
        starts, ends, codes, labels = shared.value
        points = ip_num.fillna(-1).to_numpy(np.int64)
        at = np.searchsorted(starts, points, side="right") - 1
        hit = at >= 0
        hit[hit] = points[hit] <= ends[at[hit]]
        found = np.full(len(points), -1)
        found[hit] = codes[at[hit]]
        return pd.Series(labels[found], dtype=object)

    spark.udf.register(name, lookup)
    return lookup


SQL_HITS_BY_PROVINCE = """
SELECT ip_to_province(ip_num) AS province, COUNT(*) AS hits
FROM access_ips GROUP BY ip_to_province(ip_num)
"""


def sql_ip_lookup_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits per province through the registered SQL function."""
    province_lookup_function(spark, ranges(spark, data_dir))
    ip_to_number_job(spark, data_dir).createOrReplaceTempView("access_ips")
    return spark.sql(SQL_HITS_BY_PROVINCE)


# Reference SQL (DuckDB): addresses of the access log.
ACCESS_IPS_SQL = """
WITH a AS (SELECT string_split(line, '|')[2] AS ip FROM access_lines),
access_ips AS (
  SELECT ip, CASE WHEN regexp_full_match(ip, '[0-9]{1,3}[.][0-9]{1,3}[.][0-9]{1,3}[.][0-9]{1,3}')
      AND TRY_CAST(string_split(ip, '.')[1] AS BIGINT) <= 255 AND TRY_CAST(string_split(ip, '.')[2] AS BIGINT) <= 255
      AND TRY_CAST(string_split(ip, '.')[3] AS BIGINT) <= 255 AND TRY_CAST(string_split(ip, '.')[4] AS BIGINT) <= 255
    THEN TRY_CAST(string_split(ip, '.')[1] AS BIGINT) * 16777216 + TRY_CAST(string_split(ip, '.')[2] AS BIGINT) * 65536
       + TRY_CAST(string_split(ip, '.')[3] AS BIGINT) * 256 + TRY_CAST(string_split(ip, '.')[4] AS BIGINT) END AS ip_num
  FROM a)
"""

IP_TO_NUMBER_SQL = ACCESS_IPS_SQL + "SELECT ip, ip_num FROM access_ips"

IP_RANGE_JOIN_SQL = ACCESS_IPS_SQL + """
SELECT a.ip, a.ip_num, r.start_num, r.end_num, r.province
FROM access_ips a JOIN ip_ranges r ON a.ip_num BETWEEN r.start_num AND r.end_num
"""

IP_LOOKUP_SQL = ACCESS_IPS_SQL + """
SELECT a.ip, a.ip_num, COALESCE(r.province, 'unknown') AS province
FROM access_ips a LEFT JOIN ip_ranges r ON a.ip_num BETWEEN r.start_num AND r.end_num
"""

HITS_BY_PROVINCE_MATCHED_SQL = ACCESS_IPS_SQL + """
SELECT r.province, COUNT(*) AS hits
FROM access_ips a JOIN ip_ranges r ON a.ip_num BETWEEN r.start_num AND r.end_num
GROUP BY r.province ORDER BY hits DESC, province ASC
"""

HITS_BY_PROVINCE_SQL = ACCESS_IPS_SQL + """
SELECT COALESCE(r.province, 'unknown') AS province, COUNT(*) AS hits
FROM access_ips a LEFT JOIN ip_ranges r ON a.ip_num BETWEEN r.start_num AND r.end_num
GROUP BY 1 ORDER BY hits DESC, province ASC
"""


IP_RULE_GAPS_SQL = ACCESS_IPS_SQL + """,
edges AS (SELECT start_num, end_num, province FROM ip_ranges UNION ALL VALUES (-1, -1, NULL), (4294967296, 4294967296, NULL)),
n AS (SELECT end_num + 1 AS gap_start, lead(start_num) OVER (ORDER BY start_num) - 1 AS gap_end, province AS province_before,
        lead(province) OVER (ORDER BY start_num) AS province_after FROM edges)
SELECT gap_start, gap_end, COUNT(*) AS hits, COUNT(DISTINCT ip_num) AS addresses, province_before, province_after
FROM access_ips JOIN n ON ip_num BETWEEN gap_start AND gap_end GROUP BY ALL
"""


def hits_by_province_jdbc(spark: SparkSession, data_dir: str, url: str, table: str, batch_size: int = 1000,
                          properties: dict | None = None) -> DataFrame:
    """Per-province hits appended into the (province, counts) columns of an existing table."""
    report = hits_by_province(spark, data_dir).select("province", F.col("hits").cast("int").alias("counts"))
    sink_jdbc_append(report, url, table, ["province", "counts"], batch_size, properties)
    return report
