"""The log reports on a small hand-made click log (made up for the test)."""

import pytest

from quarry.operators import searchlog as ops

ROWS = [
    (1, "20240101000005", "u1", "glass", 1, 1, "a"),
    (2, "20240101000005", "u1", "glass", 2, 2, "a"),
    (3, "20240101010000", "u1", "red box", 10, 1, "b"),
    (4, "20240101020000", "u2", "www.x", 11, 1, "c"),
    (5, "20240101020100", "u2", "天气", None, 1, "www.d"),
    (6, "20240102000000", "u3", "  ", 3, 1, "e"),
    (7, "20240102000001", "u4", " ", 1, 1, "f"),
    (8, "20240102000002", "", "glass", 1, 1, "g"),
]
SCHEMA = "line_no long, ts string, uid string, keyword string, rank int, click_order int, url string"


@pytest.fixture()
def log(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_cleaning_keeps_the_first_six_rows(log):
    assert sorted(r.line_no for r in ops.drop_blank_keys(log).collect()) == [1, 2, 3, 4, 5, 6]


def test_report_figures(log):
    clean = ops.drop_blank_keys(log)
    assert ops.log_row_count(clean).first().n == 6
    assert ops.nonempty_query_count(clean).first().n == 6
    assert ops.singleton_record_count(clean).first().n == 4
    assert ops.distinct_user_count(clean).first().n == 3
    assert ops.avg_keyword_chars(clean).first().avg_chars == pytest.approx(26 / 6)
    assert tuple(ops.user_frequency_buckets(clean).first()) == (1, 1, 1, 0)
    assert tuple(ops.heavy_user_count(clean).first()) == (1, 1)
    assert ops.top_rank_clicks(clean).first().n == 4
    assert ops.url_query_count(clean).first().n == 1
    top = ops.top_keywords(clean, 50).collect()
    assert (top[0].keyword, top[0].cnt) == ("glass", 2)
    report = ops.search_log_report(clean).first()
    assert (report.total_rows, report.singleton_records, report.distinct_users, report.heavy_users,
            report.top10_rank_clicks, report.www_queries) == (6, 4, 3, 1, 4, 1)


def test_terms_of_glass(spark):
    one = spark.createDataFrame([(1, "glass")], "line_no long, keyword string")
    r = ops.avg_keyword_terms(one).first()
    assert (r.avg_terms, r.avg_terms_literal) == (1.0, 2.0)
