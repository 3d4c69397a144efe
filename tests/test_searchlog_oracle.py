"""Search-log jobs against the same results stated in SQL and run on DuckDB."""

import pytest

from compare import assert_same, duck
from quarry.plans import searchlog as p

CASES = [
    (p.log_row_count, p.LOG_ROW_COUNT_SQL),
    (p.nonempty_query_count, p.NONEMPTY_QUERY_COUNT_SQL),
    (p.singleton_record_count, p.SINGLETON_RECORD_COUNT_SQL),
    (p.distinct_user_count, p.DISTINCT_USER_COUNT_SQL),
    (p.distinct_users, p.DISTINCT_USERS_SQL),
    (p.avg_keyword_chars, p.AVG_KEYWORD_CHARS_SQL),
    (p.avg_keyword_terms, p.AVG_KEYWORD_TERMS_SQL),
    (p.user_frequency_buckets, p.USER_FREQUENCY_BUCKETS_SQL),
    (p.heavy_user_count, p.HEAVY_USER_COUNT_SQL),
    (p.top_rank_clicks, p.TOP_RANK_CLICKS_SQL),
    (p.url_query_count, p.URL_QUERY_COUNT_SQL),
    (p.clicks_by_rank, p.CLICKS_BY_RANK_SQL),
    (p.top_keywords, p.TOP_KEYWORDS_SQL),
    (p.keyword_top_per_hour, p.KEYWORD_TOP_PER_HOUR_SQL),
    (p.keyword_user_reach, p.KEYWORD_USER_REACH_SQL),
    (p.keyword_rank_profile, p.KEYWORD_RANK_PROFILE_SQL),
    (p.user_activity_profile, p.USER_ACTIVITY_PROFILE_SQL),
    (p.hourly_query_volume, p.HOURLY_QUERY_VOLUME_SQL),
    (p.user_keyword_history, p.USER_KEYWORD_HISTORY_SQL),
    (p.running_avg_history_size, p.RUNNING_AVG_HISTORY_SIZE_SQL),
    (p.add_time_parts, p.ADD_TIME_PARTS_SQL),
    (p.drop_blank_keys, p.DROP_BLANK_KEYS_SQL),
    (p.search_log_report, p.SEARCH_LOG_REPORT_SQL),
    (p.url_host_clicks, p.URL_HOST_CLICKS_SQL),
]


@pytest.mark.parametrize("base", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, base, job, sql):
    base_dir = f"{data_root}/{base}"
    assert_same(job(spark, base_dir), duck(base_dir), sql)
