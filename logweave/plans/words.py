"""Word counts over the document corpus, as DataFrame code and as SQL text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.text import tokens
from logweave.session import shared_folder
from logweave.sources.sinks import sink_text
from logweave.sources.tables import read_table, sql_over_views


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document ids and texts of a data folder."""
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def tokenize(docs: DataFrame) -> DataFrame:
    """One row per kept token with its 0-based position in the document."""
    return docs.select("doc_id", F.posexplode(tokens(F.col("text"))).alias("position", "word")).select(
        "doc_id", F.col("position").cast("int").alias("position"), "word")


def word_counts(docs: DataFrame) -> DataFrame:
    """Occurrences per distinct word; partial counts are combined before the shuffle."""
    return (docs.select(F.explode(tokens(F.col("text"))).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("cnt")))


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token occurrence of every document with its position."""
    return tokenize(documents(spark, data_dir))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences per distinct word over all documents."""
    return word_counts(documents(spark, data_dir))


def word_count_sorted_text(spark: SparkSession, data_dir: str, dst: str | None = None) -> DataFrame:
    """Counts by frequency, then word, saved as '(word,count)' lines in that order.

    The global sort range-partitions the counts; part files follow partition
    order, so reading them in name order gives the sorted list.
    """
    dst = dst or shared_folder(spark, "word_counts_text")
    ordered = word_counts(documents(spark, data_dir)).orderBy(F.desc("cnt"), F.asc("word"))
    sink_text(ordered, dst, ",", wrap=("(", ")"))
    return read_word_count_text(spark, dst)


def read_word_count_text(spark: SparkSession, path: str) -> DataFrame:
    """Counts read back from '(word,count)' lines (the last comma separates), in sorted order."""
    pattern = r"(?s)^\((.*),([0-9]+)\)\z"
    lines = spark.read.text(path)
    return (lines.select(F.regexp_extract("value", pattern, 1).alias("word"),
                         F.regexp_extract("value", pattern, 2).cast("bigint").alias("cnt"))
            .orderBy(F.desc("cnt"), F.asc("word")))


# The count as SQL text over a view named ``documents``.
WORD_COUNT_SPARK_SQL = r"""
SELECT word, COUNT(*) AS cnt
FROM (SELECT explode(array_remove(split(text, '[ \\n\\r]+', -1), '')) AS word FROM documents)
GROUP BY word
"""


def sql_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word count answered by SQL text over a view named documents."""
    return sql_over_views(spark, WORD_COUNT_SPARK_SQL, documents=documents(spark, data_dir))


# Reference SQL (DuckDB).
TOKENIZE_DOCUMENTS_SQL = r"""
WITH t AS (SELECT doc_id, list_filter(regexp_split_to_array(text, '[ \n\r]'), lambda w: w <> '') AS ws FROM documents)
SELECT doc_id, CAST(generate_subscripts(ws, 1) - 1 AS INTEGER) AS position, unnest(ws) AS word FROM t
"""

WORD_COUNT_SQL = r"""
WITH t AS (SELECT unnest(list_filter(regexp_split_to_array(text, '[ \n\r]'), lambda w: w <> '')) AS word FROM documents)
SELECT word, COUNT(*) AS cnt FROM t GROUP BY word
"""

WORD_COUNT_SORTED_TEXT_SQL = WORD_COUNT_SQL + " ORDER BY cnt DESC, word"
