"""Search-log report jobs over the stored click log ``query_log``.

Each job takes ``(spark, base_dir)``, reads the tables under ``base_dir`` and
returns a DataFrame. The ``*_SQL`` constants state the same results in plain
SQL over tables registered under their own names; the test suite runs them on
DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import approx, quality, searchlog as ops
from quarry.sources.tables import read_table


def _log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "query_log")


def _clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.drop_blank_keys(_log(spark, base_dir))


# Rows kept by the log cleaning: user and keyword each not NULL, '' or one space.
CLEAN_LOG_SQL = """
SELECT * FROM query_log
WHERE uid IS NOT NULL AND uid <> '' AND uid <> ' '
  AND keyword IS NOT NULL AND keyword <> '' AND keyword <> ' '
"""

# Integer year, month, day, hour pieces of ts; NULL unless all digits.
TIME_PARTS_SQL = """
CASE WHEN regexp_full_match(substring(ts, 1, 4), '[0-9]{4}') THEN CAST(substring(ts, 1, 4) AS INTEGER) END AS year,
CASE WHEN regexp_full_match(substring(ts, 5, 2), '[0-9]{2}') THEN CAST(substring(ts, 5, 2) AS INTEGER) END AS month,
CASE WHEN regexp_full_match(substring(ts, 7, 2), '[0-9]{2}') THEN CAST(substring(ts, 7, 2) AS INTEGER) END AS day,
CASE WHEN regexp_full_match(substring(ts, 9, 2), '[0-9]{2}') THEN CAST(substring(ts, 9, 2) AS INTEGER) END AS hour
"""


def log_row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row of the click log, repeated records included."""
    return ops.log_row_count(_log(spark, base_dir))


LOG_ROW_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS n FROM query_log"


def nonempty_query_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks whose keyword is present and not ''; one space counts."""
    return ops.nonempty_query_count(_log(spark, base_dir))


NONEMPTY_QUERY_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS n FROM query_log WHERE keyword IS NOT NULL AND keyword <> ''"


def singleton_record_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """(ts, uid, keyword, url) combinations seen exactly once."""
    return ops.singleton_record_count(_log(spark, base_dir))


SINGLETON_RECORD_COUNT_SQL = """
SELECT CAST(count(*) FILTER (WHERE c = 1) AS BIGINT) AS n
FROM (SELECT count(*) AS c FROM query_log GROUP BY ts, uid, keyword, url)
"""


def distinct_user_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact number of distinct non-NULL users."""
    return ops.distinct_user_count(_log(spark, base_dir))


DISTINCT_USER_COUNT_SQL = "SELECT CAST(count(DISTINCT uid) AS BIGINT) AS n FROM query_log"


def distinct_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct user once (NULL included as one row)."""
    return ops.distinct_users(_log(spark, base_dir))


DISTINCT_USERS_SQL = "SELECT DISTINCT uid FROM query_log"


def avg_keyword_chars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean keyword length in code points."""
    return ops.avg_keyword_chars(_log(spark, base_dir))


AVG_KEYWORD_CHARS_SQL = "SELECT CAST(avg(length(keyword)) AS DOUBLE) AS avg_chars FROM query_log"


def avg_keyword_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean pieces per keyword by whitespace runs and by the literal 's+' pattern."""
    return ops.avg_keyword_terms(_log(spark, base_dir))


AVG_KEYWORD_TERMS_SQL = """
SELECT CAST(avg(len(regexp_extract_all(keyword, '[ \\t\\n\\x0b\\f\\r]+')) + 1) AS DOUBLE) AS avg_terms,
       CAST(avg(len(regexp_extract_all(keyword, 's+')) + 1) AS DOUBLE) AS avg_terms_literal
FROM query_log WHERE keyword IS NOT NULL
"""


def user_frequency_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users with 1, 2, 3 and more than 3 clicks (NULL user is one group)."""
    return ops.user_frequency_buckets(_log(spark, base_dir))


USER_FREQUENCY_BUCKETS_SQL = """
SELECT CAST(count(*) FILTER (WHERE c = 1) AS BIGINT) AS n1,
       CAST(count(*) FILTER (WHERE c = 2) AS BIGINT) AS n2,
       CAST(count(*) FILTER (WHERE c = 3) AS BIGINT) AS n3,
       CAST(count(*) FILTER (WHERE c > 3) AS BIGINT) AS n_more
FROM (SELECT uid, count(*) AS c FROM query_log GROUP BY uid)
"""


def heavy_user_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users with more than two clicks, in the HAVING and the SUM(IF) forms."""
    return ops.heavy_user_count(_log(spark, base_dir))


HEAVY_USER_COUNT_SQL = """
SELECT CAST(count(uid) FILTER (WHERE c > 2) AS BIGINT) AS n_having,
       CAST(count(*) FILTER (WHERE c > 2) AS BIGINT) AS n_sum_if
FROM (SELECT uid, count(*) AS c FROM query_log GROUP BY uid)
"""


def top_rank_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks on results ranked 10 or better (no lower bound)."""
    return ops.top_rank_clicks(_log(spark, base_dir))


TOP_RANK_CLICKS_SQL = "SELECT CAST(count(*) AS BIGINT) AS n FROM query_log WHERE rank < 11"


def url_query_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Searches whose keyword contains 'www' (case-sensitive)."""
    return ops.url_query_count(_log(spark, base_dir))


URL_QUERY_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS n FROM query_log WHERE contains(keyword, 'www')"


def clicks_by_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks and share of all clicks per rank value."""
    return ops.clicks_by_rank(_log(spark, base_dir))


CLICKS_BY_RANK_SQL = """
SELECT rank, CAST(count(*) AS BIGINT) AS clicks,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM query_log) AS share
FROM query_log GROUP BY rank
"""


def top_keywords(spark: SparkSession, base_dir: str, k: int = 50) -> DataFrame:
    """The 50 most frequent exact keywords of the raw log."""
    return ops.top_keywords(_log(spark, base_dir), k)


TOP_KEYWORDS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, keyword ASC NULLS LAST) AS INTEGER) AS pos, keyword, cnt
FROM (SELECT keyword, CAST(count(*) AS BIGINT) AS cnt FROM query_log GROUP BY keyword)
ORDER BY cnt DESC, keyword ASC NULLS LAST LIMIT 50
"""


def keyword_top_per_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three most frequent keywords of each hour of the cleaned log."""
    return ops.keyword_top_per_hour(_clean(spark, base_dir))


KEYWORD_TOP_PER_HOUR_SQL = f"""
SELECT hour_key, pos, keyword, cnt FROM (
  SELECT hour_key, keyword, cnt,
         CAST(row_number() OVER (PARTITION BY hour_key ORDER BY cnt DESC, keyword ASC) AS INTEGER) AS pos
  FROM (SELECT substring(ts, 1, 10) AS hour_key, keyword, CAST(count(*) AS BIGINT) AS cnt
        FROM ({CLEAN_LOG_SQL}) GROUP BY 1, 2))
WHERE pos <= 3
"""


def keyword_user_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks and distinct users per keyword of the cleaned log."""
    return ops.keyword_user_reach(_clean(spark, base_dir))


KEYWORD_USER_REACH_SQL = f"""
SELECT keyword, CAST(count(*) AS BIGINT) AS clicks, CAST(count(DISTINCT uid) AS BIGINT) AS users
FROM ({CLEAN_LOG_SQL}) GROUP BY keyword
"""


def keyword_rank_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks, mean rank and top-ten share per keyword of the cleaned log."""
    return ops.keyword_rank_profile(_clean(spark, base_dir))


KEYWORD_RANK_PROFILE_SQL = f"""
SELECT keyword, CAST(count(*) AS BIGINT) AS clicks, CAST(avg(rank) AS DOUBLE) AS avg_rank,
       CAST(count(*) FILTER (WHERE rank <= 10) AS DOUBLE) / count(*) AS top10_share
FROM ({CLEAN_LOG_SQL}) GROUP BY keyword
"""


def user_activity_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user of the cleaned log: clicks, keywords, first and last time, bucket."""
    return ops.user_activity_profile(_clean(spark, base_dir))


USER_ACTIVITY_PROFILE_SQL = f"""
SELECT uid, CAST(count(*) AS BIGINT) AS clicks, CAST(count(DISTINCT keyword) AS BIGINT) AS keywords,
       min(ts) AS first_ts, max(ts) AS last_ts,
       CASE count(*) WHEN 1 THEN '1' WHEN 2 THEN '2' WHEN 3 THEN '3' ELSE 'more' END AS bucket
FROM ({CLEAN_LOG_SQL}) GROUP BY uid
"""


def hourly_query_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks and distinct users per hour partition of the raw log."""
    return ops.hourly_query_volume(_log(spark, base_dir))


HOURLY_QUERY_VOLUME_SQL = f"""
SELECT year, month, day, hour, CAST(count(*) AS BIGINT) AS clicks, CAST(count(DISTINCT uid) AS BIGINT) AS users
FROM (SELECT uid, {TIME_PARTS_SQL} FROM query_log)
GROUP BY year, month, day, hour
"""


def user_keyword_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user, keywords in time order, the last one and the count."""
    return ops.user_keyword_history(_log(spark, base_dir))


USER_KEYWORD_HISTORY_SQL = """
SELECT uid, list(keyword ORDER BY ts, line_no) AS items,
       last(keyword ORDER BY ts, line_no) AS last_item, CAST(count(*) AS BIGINT) AS n_items
FROM query_log WHERE uid IS NOT NULL AND keyword IS NOT NULL GROUP BY uid
"""


def running_avg_history_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and hour, keywords searched and their running mean over hours."""
    return ops.running_avg_history_size(_log(spark, base_dir))


RUNNING_AVG_HISTORY_SIZE_SQL = """
SELECT uid, hour_key, n,
       CAST(avg(n) OVER (PARTITION BY uid ORDER BY hour_key RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS running_avg
FROM (SELECT uid, substring(ts, 1, 10) AS hour_key, CAST(count(keyword) AS BIGINT) AS n
      FROM query_log WHERE uid IS NOT NULL GROUP BY 1, 2)
"""


def add_time_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The click log with integer year, month, day and hour appended."""
    return ops.add_time_parts(_log(spark, base_dir))


ADD_TIME_PARTS_SQL = f"SELECT *, {TIME_PARTS_SQL} FROM query_log"


def drop_blank_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """The click log without rows whose user or keyword is blank."""
    return _clean(spark, base_dir)


DROP_BLANK_KEYS_SQL = CLEAN_LOG_SQL


def search_log_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """All report figures of the cleaned log in one row."""
    return ops.search_log_report(_clean(spark, base_dir))


SEARCH_LOG_REPORT_SQL = f"""
WITH c AS ({CLEAN_LOG_SQL}),
u AS (SELECT uid, count(*) AS n FROM c GROUP BY uid)
SELECT
  (SELECT CAST(count(*) AS BIGINT) FROM c) AS total_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM c WHERE keyword IS NOT NULL AND keyword <> '') AS nonempty_queries,
  (SELECT CAST(count(*) AS BIGINT) FROM (SELECT count(*) AS k FROM c GROUP BY ts, uid, keyword, url) WHERE k = 1) AS singleton_records,
  (SELECT CAST(count(DISTINCT uid) AS BIGINT) FROM c) AS distinct_users,
  (SELECT CAST(avg(length(keyword)) AS DOUBLE) FROM c) AS avg_keyword_chars,
  (SELECT CAST(avg(len(regexp_extract_all(keyword, '[ \\t\\n\\x0b\\f\\r]+')) + 1) AS DOUBLE) FROM c) AS avg_keyword_terms,
  (SELECT CAST(count(*) AS BIGINT) FROM u WHERE n = 1) AS users_1,
  (SELECT CAST(count(*) AS BIGINT) FROM u WHERE n = 2) AS users_2,
  (SELECT CAST(count(*) AS BIGINT) FROM u WHERE n = 3) AS users_3,
  (SELECT CAST(count(*) AS BIGINT) FROM u WHERE n > 3) AS users_more,
  (SELECT CAST(count(*) AS BIGINT) FROM u WHERE n > 2) AS heavy_users,
  (SELECT CAST(count(*) AS BIGINT) FROM c WHERE rank <= 10) AS top10_rank_clicks,
  (SELECT CAST(count(*) AS BIGINT) FROM c WHERE contains(keyword, 'www')) AS www_queries
"""


def approx_distinct_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct users estimated with a HyperLogLog++ sketch."""
    return approx.approx_distinct(_log(spark, base_dir), "uid")


def approx_distinct_keywords_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct keywords per day estimated with one sketch per day."""
    return approx.approx_distinct_per_day(_log(spark, base_dir))


def approx_rank_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile rank from a quantile sketch."""
    return approx.approx_quantiles(_log(spark, base_dir), "rank", (0.5, 0.9, 0.99))


def approx_top_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    """Heavy-hitter keywords and their estimated counts from mergeable summaries."""
    return approx.heavy_hitters(_log(spark, base_dir), "keyword")


def url_host_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which sites take the clicks: clicks, users and mean rank per clicked host of the cleaned log."""
    return quality.host_clicks(_clean(spark, base_dir))


URL_HOST_CLICKS_SQL = f"""
SELECT lower(nullif(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]*)', 1), '')) AS host,
       CAST(count(*) AS BIGINT) AS clicks, CAST(count(DISTINCT uid) AS BIGINT) AS users,
       CAST(avg(rank) AS DOUBLE) AS avg_rank
FROM ({CLEAN_LOG_SQL}) GROUP BY 1
"""
