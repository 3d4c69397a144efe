"""Sessions, follow-ups, trends and returning users, against SQL and on small made-up logs."""

from datetime import datetime
from random import Random

import pytest

from compare import assert_same, duck
from quarry.operators import behaviour as ops
from quarry.plans import behaviour as p

CASES = [
    (p.keyword_session_depth, p.KEYWORD_SESSION_DEPTH_SQL),
    (p.keyword_followups, p.KEYWORD_FOLLOWUPS_SQL),
    (p.keyword_daily_trend, p.KEYWORD_DAILY_TREND_SQL),
    (p.user_retention, p.USER_RETENTION_SQL),
]
LOG = "line_no bigint, ts string, uid string, keyword string, rank int"


@pytest.mark.parametrize("base", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, base, job, sql):
    base_dir = f"{data_root}/{base}"
    assert_same(job(spark, base_dir), duck(base_dir), sql)


def test_session_ends_after_exactly_half_an_hour(spark):
    rows = [(1, "20240229235900", "u", "a", None), (2, "20240301002859", "u", "b", 4),  # 1799 s later: same session
            (3, "20240301005859", "u", "c", 2),  # 1800 s later: a new one
            (4, "20240301000500", "u", "late", 9),  # arrives late, belongs to the first
            (5, "20240230000000", "u", "no such day", 99), (6, "20240301006000", "u", "no such minute", 99), (7, "2024030100", "u", "short", 99)]
    got = {tuple(r) for r in ops.session_depth(spark.createDataFrame(rows, LOG)).collect()}
    assert got == {("u", "20240229235900", 3, 9), ("u", "20240301005859", 1, 2)}


def test_followups_across_slots(spark):
    rows = [(1, "20240101002959", "u", "a", 1), (2, "20240101003000", "u", "b", 1),  # on both sides of a slot's edge
            (3, "20240101005959", "u", "b", 1), (4, "20240101012959", "u", "c", 1),  # 1800 s later: none
            (6, "20240101013000", "v", "b", 1), (5, "20240101013000", "v", "a", 1)]  # one second: line_no decides
    got = {tuple(r) for r in ops.keyword_followups(spark.createDataFrame(rows, LOG)).collect()}
    assert got == {("a", "b", 2, 2)}


def test_followups_are_those_of_each_users_ordered_rows(spark):
    random, rows = Random(3), []
    for line in range(1500):  # made up; many rows near the times where slots meet
        hour, second = random.randrange(24), random.choice([0, 1, 1799, 1800, 1801, 3599, random.randrange(3600)])
        rows.append((line, f"20240301{hour:02}{second // 60:02}{second % 60:02}", random.choice("uvw") if line % 3 else "busy", random.choice("abcd"), 1))
    rows += rows[::7] + [(2000, None, "u", "a", 1), (2001, "20240301250000", "u", "b", 1)]  # repeated rows and no real times
    expected = {}
    real = sorted((r for r in rows if r[0] < 2000), key=lambda r: (r[2], r[1], r[0]))
    for (_, ts, user, keyword, _), (_, then, other, following, _) in zip(real, real[1:]):
        if user == other and keyword != following and (datetime.fromisoformat(f"{then[:8]}T{then[8:]}") - datetime.fromisoformat(f"{ts[:8]}T{ts[8:]}")).seconds < 1800:
            expected.setdefault((keyword, following), []).append(user)
    got = {(r.keyword, r.next_keyword): (r.times, r.users) for r in ops.keyword_followups(spark.createDataFrame(rows, LOG)).collect()}
    assert got == {pair: (len(users), len(set(users))) for pair, users in expected.items()}


def test_followups_read_the_log_once(spark, sf_dir):
    plan = p.keyword_followups(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and plan.count("Exchange hashpartitioning(uid") == 1


def test_trend_tells_a_gap_in_the_log_from_no_clicks(spark):
    rows = [(i, ts, "u", k, 1) for i, (ts, k) in enumerate(
        [("20240228", "a"), ("20240229", "b"), ("20240301", "a"), ("20240301", "a"), ("20240303", "a"), ("20240302x", "b")])]
    got = {tuple(r) for r in ops.keyword_daily_trend(spark.createDataFrame(rows[:5], LOG)).collect()}
    assert got == {("20240228", "a", 1, None, None), ("20240229", "b", 1, 0, 1), ("20240301", "a", 2, 0, 2), ("20240303", "a", 1, None, None)}


def test_retention_counts_each_user_once(spark):
    rows = [(i, ts, u, "k", 1) for i, (ts, u) in enumerate(
        [("20240228", "a"), ("20240228", "a"), ("20240228", "b"), ("20240301", "a"), ("20240301", "c")])]
    got = {tuple(r) for r in ops.user_retention(spark.createDataFrame(rows, LOG)).collect()}
    assert got == {("20240228", 0, 2, 1.0), ("20240228", 2, 1, 0.5), ("20240301", 0, 1, 1.0)}
