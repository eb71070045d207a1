"""Course-page hits: subject and teacher from each URL, hit counts and per-subject rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.ranking import top_n_per_group
from logweave.session import shared_folder
from logweave.sources.sinks import sink_per_group
from logweave.sources.tables import read_table

# scheme://host/path; the host is everything up to the next '/'.
URL_PATTERN = r"(?s)^[A-Za-z][A-Za-z0-9+.-]*://([^/]+)/(.*)\z"


def split_urls(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``subject`` (first host label, lower case) and ``teacher`` (text after the last '/')."""
    clean = F.regexp_replace(F.col(line_col), r"^\s+|\s+\z", "")
    return (lines.select(clean.alias("_u")).where(F.col("_u").rlike(URL_PATTERN))
            .select(F.lower(F.substring_index(F.regexp_extract("_u", URL_PATTERN, 1), ".", 1)).alias("subject"),
                    F.substring_index("_u", "/", -1).alias("teacher")))


def course_url_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subject and teacher of every well-formed course-page hit."""
    return split_urls(read_table(spark, data_dir, "course_urls"))


def subject_teacher_counts(hits: DataFrame) -> DataFrame:
    """Hits per (subject, teacher)."""
    return hits.groupBy("subject", "teacher").agg(F.count(F.lit(1)).alias("hits"))


def subject_teacher_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits per (subject, teacher) over the course log."""
    return subject_teacher_counts(course_url_split(spark, data_dir))


def teacher_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits per teacher across subjects, most visited first."""
    return (course_url_split(spark, data_dir).groupBy("teacher").agg(F.count(F.lit(1)).alias("hits"))
            .orderBy(F.desc("hits"), F.asc("teacher")))


def top_teachers_per_subject(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Each subject's n most visited teachers, ties by name."""
    ranked = top_n_per_group(subject_teacher_hits(spark, data_dir), "subject",
                             [F.desc("hits"), F.asc("teacher")], n)
    return ranked.select("subject", "rank", "teacher", "hits")


def bottom_teachers_per_subject(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Each subject's n least visited teachers, ties by name."""
    ranked = top_n_per_group(subject_teacher_hits(spark, data_dir), "subject",
                             [F.asc("hits"), F.asc("teacher")], n)
    return ranked.select("subject", "rank", "teacher", "hits")


def subject_ranked_files(spark: SparkSession, data_dir: str, dst: str | None = None) -> DataFrame:
    """Each subject's teacher ranking in its own folder, sorted by hits then teacher."""
    dst = dst or shared_folder(spark, "subject_rankings")
    hits = subject_teacher_hits(spark, data_dir)
    sink_per_group(hits, dst, "subject", [F.desc("hits"), F.asc("teacher")])
    return spark.read.schema(hits.schema).parquet(dst).select("subject", "teacher", "hits")


def distinct_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The subjects present in the course log."""
    return course_url_split(spark, data_dir).select("subject").distinct()


# Reference SQL (DuckDB).
COURSE_HITS_SQL = r"""
WITH c AS (SELECT regexp_replace(line, '^\s+|\s+$', '', 'g') AS u FROM course_urls),
hits AS (SELECT lower(split_part(regexp_extract(u, '^[A-Za-z][A-Za-z0-9+.-]*://([^/]+)/(.*)$', 1), '.', 1)) AS subject,
  regexp_extract(u, '[^/]*$', 0) AS teacher
  FROM c WHERE regexp_full_match(u, '[A-Za-z][A-Za-z0-9+.-]*://([^/]+)/(.*)', 's'))
"""

COURSE_URL_SPLIT_SQL = COURSE_HITS_SQL + "SELECT subject, teacher FROM hits"

SUBJECT_TEACHER_HITS_SQL = COURSE_HITS_SQL + "SELECT subject, teacher, COUNT(*) AS hits FROM hits GROUP BY ALL"

TEACHER_HITS_SQL = COURSE_HITS_SQL + """
SELECT teacher, COUNT(*) AS hits FROM hits GROUP BY teacher ORDER BY hits DESC, teacher
"""

TOP_TEACHERS_PER_SUBJECT_SQL = COURSE_HITS_SQL + """,
c2 AS (SELECT subject, teacher, COUNT(*) AS hits FROM hits GROUP BY ALL),
r AS (SELECT subject, CAST(row_number() OVER (PARTITION BY subject ORDER BY hits DESC, teacher) AS INTEGER) AS rank,
  teacher, hits FROM c2)
SELECT * FROM r WHERE rank <= 3
"""

BOTTOM_TEACHERS_PER_SUBJECT_SQL = TOP_TEACHERS_PER_SUBJECT_SQL.replace("ORDER BY hits DESC, teacher", "ORDER BY hits ASC, teacher")

DISTINCT_SUBJECTS_SQL = COURSE_HITS_SQL + "SELECT DISTINCT subject FROM hits"
