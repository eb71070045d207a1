import os

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from logweave.operators.ranking import top_n_per_group, with_positions
from logweave.plans import courses, people, weblog, words
from tests.compare import assert_same_rows, duck_rows

QUERIES = [
    (weblog.page_views, weblog.PAGE_VIEWS_SQL, False),
    (weblog.unique_visitors, weblog.UNIQUE_VISITORS_SQL, False),
    (weblog.daily_traffic, weblog.DAILY_TRAFFIC_SQL, False),
    (weblog.daily_web_visits, weblog.DAILY_WEB_VISITS_SQL, False),
    (weblog.top_urls, weblog.TOP_URLS_SQL, False),
    (courses.course_url_split, courses.COURSE_URL_SPLIT_SQL, False),
    (courses.subject_teacher_hits, courses.SUBJECT_TEACHER_HITS_SQL, False),
    (courses.teacher_hits, courses.TEACHER_HITS_SQL, True),
    (courses.top_teachers_per_subject, courses.TOP_TEACHERS_PER_SUBJECT_SQL, False),
    (courses.bottom_teachers_per_subject, courses.BOTTOM_TEACHERS_PER_SUBJECT_SQL, False),
    (courses.subject_ranked_files, courses.SUBJECT_TEACHER_HITS_SQL, False),
    (courses.distinct_subjects, courses.DISTINCT_SUBJECTS_SQL, False),
    (words.tokenize_documents, words.TOKENIZE_DOCUMENTS_SQL, False),
    (words.word_count, words.WORD_COUNT_SQL, False),
    (words.word_count_sorted_text, words.WORD_COUNT_SORTED_TEXT_SQL, True),
    (words.sql_word_count, words.WORD_COUNT_SQL, False),
    (people.people_sort, people.PEOPLE_SORT_SQL, False),
    (people.people_numeric_filter, people.PEOPLE_NUMERIC_FILTER_SQL, False),
    (people.people_nation_left_join, people.PEOPLE_NATION_LEFT_JOIN_SQL, False),
    (people.people_nation_inner_join, people.PEOPLE_NATION_INNER_JOIN_SQL, False),
    (people.geometric_mean_by_nation, people.GEOMETRIC_MEAN_BY_NATION_SQL, False),
    (people.geometric_mean_sql, people.GEOMETRIC_MEAN_BY_NATION_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", QUERIES, ids=[q[0].__name__ for q in QUERIES])
def test_matches_reference_sql(spark, sf001, job, sql, ordered):
    assert_same_rows(job(spark, sf001), sql, sf001, ordered=ordered)


@pytest.mark.parametrize("job,sql,ordered", QUERIES, ids=[q[0].__name__ for q in QUERIES])
def test_odd_rows_match_reference_sql(spark, odd, job, sql, ordered):
    assert_same_rows(job(spark, odd), sql, odd, ordered=ordered)


def test_approx_visitors_within_five_percent(spark, sf001):
    exact = {r.day: r.unique_visitors for r in weblog.daily_traffic(spark, sf001).collect()}
    approx = weblog.unique_visitors_approx(spark, sf001).collect()
    assert {r.day for r in approx} == set(exact)
    for r in approx:
        assert abs(r.approx_visitors - exact[r.day]) <= 0.05 * exact[r.day]


def test_top_and_bottom_per_group(spark):
    counts = [("a", "x", 15), ("a", "y", 6), ("a", "z", 2), ("b", "p", 9), ("b", "q", 6), ("c", "r", 3), ("c", "s", 1)]
    df = spark.createDataFrame(counts, "subject string, teacher string, hits long")
    top = top_n_per_group(df, "subject", [F.desc("hits"), F.asc("teacher")], 1).collect()
    assert sorted(r.teacher for r in top) == ["p", "r", "x"]
    bottom = top_n_per_group(df, "subject", [F.asc("hits"), F.asc("teacher")], 1).collect()
    assert sorted(r.teacher for r in bottom) == ["q", "s", "z"]


def test_ranked_files_are_sorted_per_folder(spark, sf001, tmp_path):
    dst = str(tmp_path / "ranked")
    courses.subject_ranked_files(spark, sf001, dst)
    for folder in sorted(os.listdir(dst)):
        if not folder.startswith("subject="):
            continue
        parts = sorted(f for f in os.listdir(os.path.join(dst, folder)) if f.endswith(".parquet"))
        rows = []
        for p in parts:
            rows += [(-r.hits, r.teacher) for r in spark.read.parquet(os.path.join(dst, folder, p)).collect()]
        assert rows == sorted(rows)


def test_sorted_word_text_lines(spark, sf0001, tmp_path):
    dst = str(tmp_path / "wc")
    words.word_count_sorted_text(spark, sf0001, dst)
    lines = []
    for name in sorted(f for f in os.listdir(dst) if f.startswith("part-")):
        with open(os.path.join(dst, name), encoding="utf-8") as fh:
            lines += fh.read().splitlines()
    _, want = duck_rows(words.WORD_COUNT_SORTED_TEXT_SQL, sf0001)
    assert lines == [f"({w},{c})" for w, c in want]


def test_tokenizer_edges(spark):
    docs = spark.createDataFrame([(1, " a  b\r\nc\td, "), (2, None), (3, "")], "doc_id long, text string")
    got = [(r.doc_id, r.position, r.word) for r in words.tokenize(docs).collect()]
    assert got == [(1, 0, "a"), (1, 1, "b"), (1, 2, "c\td,")]


def test_positions_cover_every_row_once(spark):
    df = spark.range(0, 5000).select((F.col("id") % 7).alias("k"), F.col("id")).repartition(13)
    placed = with_positions(df, [F.desc("k"), F.asc("id")]).collect()
    assert sorted(r.pos for r in placed) == list(range(1, 5001))
    by_pos = [(r.k, r.id) for r in sorted(placed, key=lambda r: r.pos)]
    assert by_pos == sorted(by_pos, key=lambda t: (-t[0], t[1]))


def test_geometric_mean_edges(spark):
    rows = [("big", float(i)) for i in range(1, 172)] + [("a", 2.0), ("a", 8.0), ("a", None),
                                                          ("z", 0.0), ("z", 5.0), ("n", -1.0), ("n", 5.0),
                                                          ("e", None)]
    df = spark.createDataFrame([(i, n, v) for i, (n, v) in enumerate(rows)], "id long, nation string, fv double")
    df.createOrReplaceTempView("people")
    people.register_geo_mean(spark)
    via_sql = {r.nation: (r.n, r.geo_mean) for r in spark.sql(people.GEOMETRIC_MEAN_SPARK_SQL).collect()}
    via_df = {r.nation: (r.n, r.g) for r in df.groupBy("nation").agg(
        F.count("fv").alias("n"), people.geometric_mean("fv").alias("g")).collect()}
    plain = {r[0]: (r[1], r[2]) for r in spark.sql("SELECT nation, geo_mean_count(fv), geo_mean(fv) FROM people GROUP BY nation").collect()}
    for got in (via_sql, via_df, plain):
        assert round(got["big"][1], 6) == 64.204572
        assert got["a"] == (2, pytest.approx(4.0)) and got["z"] == (2, 0.0)
        assert got["n"] == (2, None) and got["e"] == (0, None)


def test_numeric_filter_reads_text(spark):
    # Made-up people rows for the test.
    df = spark.createDataFrame([Row(id=1, name=" 150 "), Row(id=2, name="abc"), Row(id=3, name="99"),
                                Row(id=4, name="NaN"), Row(id=5, name=None)])
    assert [r.id for r in people.numeric_filter(df, "name", 99).collect()] == [1]


def test_top_urls_in_text_order(spark, sf001):
    by_url = [r.url for r in weblog.top_urls(spark, sf001, k=3, by="url").orderBy("rank").collect()]
    all_urls = sorted((r.url for r in weblog.top_urls(spark, sf001, k=10_000).collect()), reverse=True)
    assert by_url == all_urls[:3]


def test_visits_end_after_more_than_the_gap(spark, tmp_path):
    # Made-up log lines: one visitor pauses for exactly the gap, then for a second more, past midnight.
    lines = [f"1.1.1.1 - - [{t} +0000] x" for t in ("01/Mar/2026:23:00:00", "01/Mar/2026:23:30:00", "02/Mar/2026:00:00:00", "02/Mar/2026:00:30:01")]
    lines += ["2.2.2.2 - - [02/Mar/2026:10:00:00 +0000] x", "2.2.2.2 - - [02/Mar/2026:10:00:00 +0000] x", "3.3.3.3 - -", " - - [02/Mar/2026:10:00:00"]
    spark.createDataFrame([(line,) for line in lines], "line string").write.parquet(str(tmp_path / "web_lines.parquet"))
    got = sorted((r["day"].day, *tuple(r)[1:]) for r in weblog.daily_web_visits(spark, str(tmp_path)).collect())
    assert got == [(1, 1, 0, 0.0, 3.0, 3600.0), (2, 2, 1, 0.5, 1.5, 0.0)]
