import bz2
import os

import pytest
from pyspark.sql import Row

from logweave.plans import ads
from tests.compare import assert_same_rows

QUERIES = [
    (ads.area_funnel, ads.AREA_FUNNEL_SQL),
    (ads.area_funnel_full, ads.AREA_FUNNEL_FULL_SQL),
    (ads.area_funnel_vector_rules, ads.AREA_FUNNEL_VECTOR_RULES_SQL),
    (ads.audience_tags, ads.AUDIENCE_TAGS_SQL),
    (ads.bid_log_quality, ads.BID_LOG_QUALITY_SQL),
    (ads.bid_app_name_fill, ads.BID_APP_NAME_FILL_SQL),
    (ads.app_funnel_report, ads.APP_FUNNEL_REPORT_SQL),
    (ads.app_funnel_vector_rules, ads.APP_FUNNEL_VECTOR_RULES_SQL),
    (ads.province_counts_json, ads.PROVINCE_COUNTS_SQL),
    (ads.province_counts_raw_text, ads.PROVINCE_COUNTS_RAW_TEXT_SQL),
    (ads.bid_log_to_parquet, ads.BID_LOG_ROWS_SQL),
    (ads.bid_log_to_parquet_short, ads.BID_LOG_SHORT_ROWS_SQL),
    (ads.bid_log_by_province, ads.BID_LOG_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", QUERIES, ids=[q[0].__name__ for q in QUERIES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", QUERIES[:7], ids=[q[0].__name__ for q in QUERIES[:7]])
def test_odd_rows_match_reference_sql(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), sql, odd)


def _line(**over):
    fields = ["s1", "app", "42", "t", "1.2.3.4", "ios", "P", "C", "wifi", "9",
              "1", "3", "1", "1", "1", "7", "1", "2000", "1000", "ua"]
    for pos, value in over.items():
        fields[int(pos[1:])] = value
    return "|".join(fields)


def test_funnel_rule_sets_on_one_row(spark):
    lines = spark.createDataFrame([Row(line=_line())])
    bids = ads.parse_bid_lines(lines)
    sql_rules = ads.funnel(bids, ["provincename"], "sql").first()
    assert (sql_rules.bids, sql_rules.wins, sql_rules.ad_spend, sql_rules.ad_cost) == (1, 1, 2.0, 1.0)
    vec = ads.funnel(bids, ["provincename"], "vector").first()
    assert (vec.bids, vec.wins, vec.ad_spend, vec.ad_cost) == (1, 0, 0.0, 0.0)


def test_dirty_numbers_and_short_lines(spark):
    rows = [_line(f10=" 01 ", f11="null", f17=" 12.5", f18="1e3"), _line(f12=""), "a|b|c"]
    bids = ads.parse_bid_lines(spark.createDataFrame([Row(line=r) for r in rows])).collect()
    assert len(bids) == 2
    assert (bids[0].requestmode, bids[0].processnode, bids[0].winprice, bids[0].adpayment) == (1, 0, 12.5, 0.0)
    assert bids[1].iseffective == 0


def test_etl_reads_compressed_text(spark, tmp_path):
    src = tmp_path / "log.bz2"
    src.write_bytes(bz2.compress(("\n".join([_line(), _line(f6=""), "short|line"]) + "\n").encode()))
    dst = str(tmp_path / "out")
    ads.etl_text_to_parquet(spark, str(src), dst, codec="gzip", partitions=1)
    back = spark.read.parquet(dst).collect()
    assert [r.provincename for r in back] == ["P", None]
    assert all(f.endswith(".gz.parquet") for f in os.listdir(dst) if f.startswith("part-"))


def test_dictionary_repeats_do_not_multiply_rows(spark):
    bids = ads.parse_bid_lines(spark.createDataFrame([Row(line=_line(f1=""))]))
    catalog = spark.createDataFrame([("42", "b", "c"), ("42", "a", "c"), ("42", "", "c")],
                                    "app_id string, app_name string, category string")
    rows = ads.fill_app_names(bids, catalog).collect()
    assert [r.app_name for r in rows] == ["b"]


def test_quality_report_counts_what_the_load_repairs(spark, tmp_path):
    time = "2026-03-01 10:00:00"
    lines = [_line(_3=time), _line(_3=time), _line(_3=time), _line(_3="soon", _10="x", _17=" ", _18="1,5"), f"s|a|b|{time}", _line(_3=time, _2="", _6="")]
    spark.createDataFrame([(line,) for line in lines], "line string").write.parquet(str(tmp_path / "bid_log.parquet"))
    spark.createDataFrame([("42", "app", "c")], "app_id string, app_name string, category string").write.parquet(str(tmp_path / "app_catalog.parquet"))
    got = {(r["day"] and r["day"].day, r["field"], r["problem"]): (r["lines"], r["day_lines"]) for r in ads.bid_log_quality(spark, str(tmp_path)).collect()}
    assert got == {(1, "line", "repeated"): (2, 5), (1, "line", "short"): (1, 5), (1, "appid", "missing"): (1, 5), (1, "provincename", "missing"): (1, 5),
                   (None, "requestmode", "malformed"): (1, 1), (None, "winprice", "missing"): (1, 1), (None, "adpayment", "malformed"): (1, 1)}
    tags = {tuple(r)[1:] for r in ads.audience_tags(spark, str(tmp_path)).where("tag_type IN ('category', 'app', 'province')").collect()}
    assert tags == {("category", "c", 4), ("app", "app", 5), ("province", "P", 4)}
