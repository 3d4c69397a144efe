"""User behaviour jobs over the stored click log ``query_log``: see ``quarry.operators.behaviour``.

All of them work on the cleaned log, without blank users or keywords.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import behaviour as ops, searchlog
from quarry.plans.searchlog import CLEAN_LOG_SQL
from quarry.sources.tables import read_table


def _clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return searchlog.drop_blank_keys(read_table(spark, base_dir, "query_log"))


# Cleaned rows with a real time (searched) or a real date (on_day).
TIMED_LOG_SQL = f"""
SELECT *, try_strptime(ts, '%Y%m%d%H%M%S') AS searched FROM ({CLEAN_LOG_SQL})
WHERE regexp_full_match(ts, '[0-9]{{14}}') AND try_strptime(ts, '%Y%m%d%H%M%S') IS NOT NULL
"""
DATED_LOG_SQL = f"""
SELECT *, CAST(try_strptime(ts[1:8], '%Y%m%d') AS DATE) AS on_day FROM ({CLEAN_LOG_SQL})
WHERE regexp_full_match(ts[1:8], '[0-9]{{8}}') AND try_strptime(ts[1:8], '%Y%m%d') IS NOT NULL
"""


def keyword_session_depth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Searches and deepest clicked rank of every user session, ended by 30 minutes without a click."""
    return ops.session_depth(_clean(spark, base_dir))


KEYWORD_SESSION_DEPTH_SQL = f"""
WITH t AS ({TIMED_LOG_SQL}),
s AS (SELECT *, CASE WHEN date_diff('second', lag(searched) OVER w, searched) < 1800 THEN 0 ELSE 1 END AS new
      FROM t WINDOW w AS (PARTITION BY uid ORDER BY searched, line_no)),
n AS (SELECT *, sum(new) OVER (PARTITION BY uid ORDER BY searched, line_no) AS session FROM s)
SELECT uid, min(ts) AS session_start, CAST(count(*) AS BIGINT) AS searches, max(rank) AS deepest_rank
FROM n GROUP BY uid, session
"""


def keyword_followups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which keywords the same users search next within half an hour, and how often."""
    return ops.keyword_followups(_clean(spark, base_dir))


KEYWORD_FOLLOWUPS_SQL = f"""
WITH t AS ({TIMED_LOG_SQL}),
s AS (SELECT uid, keyword, searched, lead(keyword) OVER w AS next_keyword, lead(searched) OVER w AS next_time
      FROM t WINDOW w AS (PARTITION BY uid ORDER BY ts, line_no))
SELECT keyword, next_keyword, CAST(count(*) AS BIGINT) AS times, CAST(count(DISTINCT uid) AS BIGINT) AS users
FROM s WHERE keyword <> next_keyword AND date_diff('second', searched, next_time) < 1800 GROUP BY keyword, next_keyword
"""


def keyword_daily_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks of every keyword per day and the change from the day before."""
    return ops.keyword_daily_trend(_clean(spark, base_dir))


KEYWORD_DAILY_TREND_SQL = f"""
WITH d AS ({DATED_LOG_SQL}),
c AS (SELECT on_day, ts[1:8] AS day, keyword, CAST(count(*) AS BIGINT) AS clicks FROM d GROUP BY ALL),
p AS (SELECT c.day, c.keyword, c.clicks,
        CASE WHEN EXISTS (SELECT 1 FROM d WHERE d.on_day = c.on_day - 1) THEN coalesce(b.clicks, 0) END AS prev_clicks
      FROM c LEFT JOIN c b ON b.keyword = c.keyword AND b.on_day = c.on_day - 1)
SELECT *, clicks - prev_clicks AS change FROM p
"""


def user_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Of the users first seen on a day, how many search again on each later day."""
    return ops.user_retention(_clean(spark, base_dir))


USER_RETENTION_SQL = f"""
WITH d AS (SELECT DISTINCT uid, on_day FROM ({DATED_LOG_SQL})),
f AS (SELECT uid, on_day, min(on_day) OVER (PARTITION BY uid) AS first FROM d),
c AS (SELECT first, CAST(on_day - first AS INTEGER) AS days_later, CAST(count(*) AS BIGINT) AS users FROM f GROUP BY ALL)
SELECT strftime(c.first, '%Y%m%d') AS first_day, c.days_later, c.users, c.users / z.users AS share
FROM c JOIN c z ON z.first = c.first AND z.days_later = 0
"""
