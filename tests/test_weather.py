"""Snapshot refresh, fallback, removal and forecast flattening."""

import pytest

from compare import assert_same, duck
from quarry.operators import snapshots
from quarry.plans import weather as wx

CASES = [
    (wx.snapshot_upsert, wx.SNAPSHOT_UPSERT_SQL),
    (wx.snapshot_fallback, wx.SNAPSHOT_FALLBACK_SQL),
    (wx.snapshot_delete, wx.SNAPSHOT_DELETE_SQL),
    (wx.weather_cache_refresh, wx.WEATHER_CACHE_REFRESH_SQL),
    (wx.daily_forecast_flatten, wx.DAILY_FORECAST_FLATTEN_SQL),
    (wx.hourly_forecast_flatten, wx.HOURLY_FORECAST_FLATTEN_SQL),
    (wx.cached_forecast_days, wx.CACHED_FORECAST_DAYS_SQL),
    (wx.forecast_accuracy_by_lead, wx.FORECAST_ACCURACY_BY_LEAD_SQL),
]


@pytest.mark.parametrize("base", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_sql(spark, data_root, base, job, sql):
    base_dir = f"{data_root}/{base}"
    assert_same(job(spark, base_dir), duck(base_dir), sql)


def test_upsert_is_idempotent(spark, sf_dir):
    cache = spark.read.parquet(f"{sf_dir}/weather_cache.parquet")
    fetches = spark.read.parquet(f"{sf_dir}/weather_fetches.parquet")
    once = snapshots.upsert(cache, fetches)
    twice = snapshots.upsert(once, fetches)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.count() == once.select("city").distinct().count()


def test_refresh_twice_keeps_cities_unique(spark, sf_dir, scratch):
    cache = spark.read.parquet(f"{sf_dir}/weather_cache.parquet")
    fetches = spark.read.parquet(f"{sf_dir}/weather_fetches.parquet")
    spark.sql("DROP TABLE IF EXISTS weather.refresh_check")
    first = wx.refresh_cache(spark, cache, fetches, f"{scratch}/a", "weather.refresh_check")
    second = wx.refresh_cache(spark, first, fetches, f"{scratch}/b", "weather.refresh_check")
    assert second.count() == second.select("city").distinct().count() == first.count()


def test_flatten_edge_payloads(spark):
    from quarry.operators import forecasts
    # Made-up payloads: negative fractional minimum, empty weather list, truncated JSON.
    rows = [
        (1, '{"list": [{"main": {"temp_min": -3.7}, "weather": [], "dt_txt": "2024-01-03 06:00:00"},'
            ' {"main": {"temp_min": null}, "weather": [{"icon": "01d"}], "dt_txt": "2024-01-03 09:00:00"}]}'),
        (2, '{"list": [{"main": {"temp_min": 1.5}, "dt_txt": "2024-01'),
        (3, None),
    ]
    df = spark.createDataFrame(rows, "payload_id long, body string")
    got = sorted(tuple(r) for r in forecasts.flatten_slots(df).collect())
    assert got == [(1, 0, "01-03", "06:00", -3, None), (1, 1, "01-03", "09:00", None, "01d")]


def test_readers_see_the_old_snapshot_until_the_new_one_is_written(spark, scratch, monkeypatch):
    cache = spark.createDataFrame([("A", "old")], "city string, content string")
    fetches = spark.createDataFrame([(1, "A", 1, "new")], "fetch_id long, city string, fetched_ms long, body string")
    table = "weather.readable_check"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    wx.refresh_cache(spark, cache, fetches.limit(0), f"{scratch}/a", table)
    upsert, seen = snapshots.upsert, []
    monkeypatch.setattr(snapshots, "upsert", lambda *a: (seen.append(spark.table(table).collect()), upsert(*a))[1])
    wx.refresh_cache(spark, cache, fetches, f"{scratch}/b", table)
    assert seen == [[("A", "old")]] and spark.table(table).collect() == [("A", "new")]


def test_forecasts_meet_observations_of_their_date(spark):
    import json

    from quarry.operators import forecasts

    def body(now, *days):
        return json.dumps({"error_code": 0, "result": {"realtime": {"temperature": now}, "future": [
            {"date": date, "temperature": span} for date, span in days]}})

    # Made-up payloads. The third has no whole number for today, the fourth no date.
    rows = [("A", body("5", ("d1", "0/9℃"), ("d2", "2/8℃"), ("d3", "1/4℃"))), ("A", body("3", ("d2", "0/0℃"))),
            ("A", body("3.5", ("d3", "0/0℃"))), ("A", body("9", (None, "0/0℃"), (None, "1/1℃"))), ("A", body("-1", ("d2", "x"), ("d1", "1-2℃")))]
    got = [tuple(r) for r in forecasts.forecast_accuracy(spark.createDataFrame(rows, "city string, body string")).collect()]
    assert got == [(1, 1, 3.0, 5.0)]
