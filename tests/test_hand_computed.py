"""Jobs on a few rows made up for the tests, with results worked out by hand."""

import datetime

from logweave.plans import courses, orders, sessions, weblog

ACTIONS = ("date string, user_id long, session_id string, page_id long, action_time string, search_keyword string, click_category_id long, "
           "click_product_id long, order_category_ids string, order_product_ids string, pay_category_ids string, pay_product_ids string, city_id long")


def act(session="s", time="2026-03-01 7:05:09", keyword=None, category=-1, orders=None, pays=None):
    return ("2026-03-01", 1, session, 1, time, keyword, category, -1, orders, None, pays, None, 0)


def table(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(str(folder / f"{name}.parquet"))


def rows_of(found):
    return sorted((tuple(r) for r in found.collect()), key=str)


def test_hours_categories_and_keywords(spark, tmp_path):
    table(spark, tmp_path, "visit_actions", [
        act(keyword="tea"), act(keyword="tea"), act("t", keyword="tea"), act(keyword="Tea"), act(keyword=""), act(time="2026-03-01 17:00:00", category=4),
        act(time="2026-03-01 17:59:59", category=4), act(time="2026-03-01 17:30:00", category=5), act(orders="5,5,6"), act(pays="6"), act(time=None, orders="6"),
    ], ACTIONS)
    data = str(tmp_path)
    assert rows_of(sessions.hourly_action_counts(spark, data)) == [("2026-03-01_07", 7, 5, 0, 1, 1), ("2026-03-01_17", 3, 0, 3, 0, 0)]
    assert rows_of(sessions.top_categories(spark, data)) == [(1, 4, 2, 0, 0), (2, 5, 1, 1, 0), (3, 6, 0, 2, 1)]
    assert rows_of(sessions.search_keyword_counts(spark, data)) == [("Tea", 1, 1), ("tea", 3, 2)]


def test_time_keys_id_lists_and_packed_sessions(spark, tmp_path):
    table(spark, tmp_path, "visit_actions", [act(keyword="b", category=12), act(time="2026-03-01 7:06:00", keyword="a", category=3),
                                             act("t", time="noon", orders=",12, 40 ,,x,12", pays="")], ACTIONS)
    data, seven = str(tmp_path), datetime.datetime(2026, 3, 1, 7, 5, 9)
    keys = {r[1]: r[2:] for r in rows_of(sessions.visit_action_time_keys(spark, data))}
    assert keys["2026-03-01 7:05:09"] == (seven, "20260301", "2026-03-01_07", "202603010705") and keys["noon"] == (None,) * 4
    lists = sessions.visit_action_id_lists(spark, data).where("session_id = 't'").first()
    assert (lists["order_category_ids"], lists["order_product_ids"], lists["pay_category_ids"]) == ([12, 40, 12], None, [])
    packed = {r["session_id"]: r["info"] for r in sessions.session_info_pack(spark, data).collect()}
    assert packed["s"] == "sessionid=s|searchKeywords=a,b|clickCategoryIds=3,12|visitLength=51|stepLength=2|startTime=2026-03-01 07:05:09"
    assert packed["t"] == "sessionid=t|searchKeywords=|clickCategoryIds=|visitLength=|stepLength=1|startTime="


def test_traffic_per_day(spark, tmp_path):
    lines = ["1.1.1.1 - - [01/Mar/2026:00:00:00 +0000] x", "1.1.1.1 - - [01/Mar/2026:23:59:59 +0000] x", " - - [01/Mar/2026:01:00:00 +0000]",
             "2.2.2.2 - - [02/Mar/2026:00:00:00 +0000] x", "2.2.2.2 - - 02/Mar/2026:00:00:00", "2.2.2.2 - - [32/Mar/2026:00:00:00", "short"]
    table(spark, tmp_path, "web_lines", [(line,) for line in lines], "line string")
    assert rows_of(weblog.daily_traffic(spark, str(tmp_path))) == [(datetime.date(2026, 3, 1), 3, 1), (datetime.date(2026, 3, 2), 1, 1)]


def test_course_urls(spark, tmp_path):
    lines = ["http://Maths.academy.example/Ada\r", "  http://art.academy.example/x/Bo  ", "http://art.academy.example/", "http://art.academy.example", "", "art/Bo"]
    table(spark, tmp_path, "course_urls", [(line,) for line in lines], "line string")
    assert rows_of(courses.course_url_split(spark, str(tmp_path))) == [("art", ""), ("art", "Bo"), ("maths", "Ada")]


def test_hits_beside_revenue(spark, tmp_path):
    table(spark, tmp_path, "ip_ranges", [(0, 255, "A"), (256, 511, "B"), (512, 767, "C")], "start_num long, end_num long, province string")
    table(spark, tmp_path, "access_lines", [(f"20260301000000|{ip}|h",) for ip in ("0.0.0.1", "0.0.0.2", "0.0.1.1", "9.9.9.9", "bad")], "line string")
    table(spark, tmp_path, "order_events", [(0, i, None, f"1772313142424 {ip} pets 7 {price}", datetime.datetime(2026, 3, 1)) for i, (ip, price) in enumerate(
        [("0.0.0.9", "1.50"), ("0.0.0.9", "0.50"), ("0.0.2.1", "4")])], "msg_partition int, msg_offset long, msg_key string, value string, msg_ts timestamp")
    assert rows_of(orders.province_hits_and_revenue(spark, str(tmp_path))) == [
        ("A", 2, 2.0, 1.0), ("B", 1, 0.0, 0.0), ("C", 0, 4.0, None), ("unknown", 2, 0.0, 0.0)]
