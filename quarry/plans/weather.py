"""City weather snapshot jobs: refresh, fall back, remove and flatten forecasts.

The stored snapshot ``weather_cache`` holds the last known daily-forecast
payload per city. A refresh applies a batch of fetches (``weather_fetches``):
successful fetches replace or add cities, failed ones fall back to the stored
payload for display. The refreshed snapshot is written to a new folder and the
catalog table is switched to it in one step, so readers see either the old or
the new snapshot, never a mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import forecasts, snapshots
from quarry.session import new_work_dir
from quarry.sources.tables import publish_table, read_table

SNAPSHOT_TABLE = "weather.city_cache"


def _cache(spark, base_dir):
    return read_table(spark, base_dir, "weather_cache")


def _fetches(spark, base_dir):
    return read_table(spark, base_dir, "weather_fetches")


def snapshot_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The snapshot after upserting every successful fetch; the latest fetch per city wins."""
    return snapshots.upsert(_cache(spark, base_dir), _fetches(spark, base_dir))


LATEST_FETCH_SQL = """
SELECT city, body FROM weather_fetches WHERE body IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city ORDER BY fetched_ms DESC, fetch_id DESC) = 1
"""

SNAPSHOT_UPSERT_SQL = f"""
SELECT coalesce(u.city, c.city) AS city, coalesce(u.body, c.content) AS content
FROM weather_cache c FULL OUTER JOIN ({LATEST_FETCH_SQL}) u ON c.city = u.city
"""


def snapshot_fallback(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payload shown per fetch: fresh body, else stored non-empty content, else NULL."""
    return snapshots.fallback(_fetches(spark, base_dir), _cache(spark, base_dir))


SNAPSHOT_FALLBACK_SQL = """
SELECT f.fetch_id, f.city, coalesce(f.body, nullif(c.content, '')) AS content,
       CASE WHEN f.body IS NOT NULL THEN 'fresh' WHEN nullif(c.content, '') IS NOT NULL THEN 'stored' ELSE 'none' END AS origin
FROM weather_fetches f LEFT JOIN weather_cache c ON c.city = f.city
"""


def snapshot_delete(spark: SparkSession, base_dir: str) -> DataFrame:
    """The snapshot without the cities asked to be removed."""
    return snapshots.delete_keys(_cache(spark, base_dir), read_table(spark, base_dir, "city_removals"))


SNAPSHOT_DELETE_SQL = "SELECT * FROM weather_cache WHERE city NOT IN (SELECT city FROM city_removals)"


def refresh_cache(spark: SparkSession, cache: DataFrame, fetches: DataFrame, work: str,
                  table: str = SNAPSHOT_TABLE) -> DataFrame:
    """Apply a fetch batch: write the shown payloads, then publish the new snapshot."""
    snapshots.fallback(fetches, cache).write.mode("errorifexists").parquet(f"{work}/shown")
    return publish_table(snapshots.upsert(cache, fetches), f"{work}/snapshot", table)


def weather_cache_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole cache job over the stored snapshot and one fetch batch."""
    return refresh_cache(spark, _cache(spark, base_dir), _fetches(spark, base_dir),
                         new_work_dir(spark, "weather-refresh"))


WEATHER_CACHE_REFRESH_SQL = SNAPSHOT_UPSERT_SQL


def daily_forecast_flatten(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per forecast day of every good fetch."""
    return forecasts.flatten_daily(_fetches(spark, base_dir))


DAILY_FLAT_SQL = """
WITH g AS (
  SELECT {key} AS k, {body} AS body FROM {source}
  WHERE {body} IS NOT NULL AND json_valid({body})
    AND try_cast(json_extract({body}, '$.error_code') AS BIGINT) = 0
    AND json_type(json_extract({body}, '$.result')) = 'OBJECT'),
e AS (SELECT k, body, unnest(range(0, CAST(coalesce(json_array_length(body, '$.result.future'), 0) AS BIGINT))) AS pos FROM g)
SELECT k AS {key}, CAST(pos AS INTEGER) AS pos, {extra}
  json_extract_string(body, '$.result.future[' || pos || '].date') AS date,
  json_extract_string(body, '$.result.future[' || pos || '].temperature') AS temp_range,
  json_extract_string(body, '$.result.future[' || pos || '].weather') AS weather,
  json_extract_string(body, '$.result.future[' || pos || '].direct') AS direct{tail}
FROM e
"""

_NOW = """,
  json_extract_string(body, '$.result.realtime.temperature') AS now_temp,
  json_extract_string(body, '$.result.realtime.info') AS now_info,
  coalesce(json_extract_string(body, '$.result.realtime.direct'), 'null')
    || coalesce(json_extract_string(body, '$.result.realtime.power'), 'null') AS now_wind"""

DAILY_FORECAST_FLATTEN_SQL = DAILY_FLAT_SQL.format(
    key="fetch_id", body="body", source="weather_fetches",
    extra="json_extract_string(body, '$.result.city') AS city,", tail=_NOW)


def hourly_forecast_flatten(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per three-hour slot of every readable payload."""
    return forecasts.flatten_slots(read_table(spark, base_dir, "hourly_payloads"))


HOURLY_FORECAST_FLATTEN_SQL = """
WITH g AS (SELECT payload_id, body FROM hourly_payloads WHERE body IS NOT NULL AND json_valid(body)),
e AS (SELECT payload_id, body, unnest(range(0, CAST(coalesce(json_array_length(body, '$.list'), 0) AS BIGINT))) AS pos FROM g)
SELECT payload_id, CAST(pos AS INTEGER) AS pos,
  substring(json_extract_string(body, '$.list[' || pos || '].dt_txt'), 6, 5) AS month_day,
  substring(json_extract_string(body, '$.list[' || pos || '].dt_txt'), 12, 5) AS hour_minute,
  CAST(trunc(try_cast(json_extract(body, '$.list[' || pos || '].main.temp_min') AS DOUBLE)) AS INTEGER) AS temp,
  json_extract_string(body, '$.list[' || pos || '].weather[0].icon') AS icon
FROM e
"""


def cached_forecast_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refresh the snapshot with the fetch batch, then flatten every stored payload."""
    snap = refresh_cache(spark, _cache(spark, base_dir), _fetches(spark, base_dir),
                         new_work_dir(spark, "weather-days"))
    days = forecasts.flatten_daily(snap, id_col=None, body="content", key_col="city")
    return days.select("city", "pos", "date", "temp_range", "weather", "direct")


CACHED_FORECAST_DAYS_SQL = DAILY_FLAT_SQL.format(
    key="city", body="content", source=f"({SNAPSHOT_UPSERT_SQL})", extra="", tail="")


def forecast_accuracy_by_lead(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far forecast temperatures were from those observed later, by days ahead."""
    return forecasts.forecast_accuracy(_fetches(spark, base_dir))


FORECAST_ACCURACY_BY_LEAD_SQL = """
WITH g AS (
  SELECT city, body FROM weather_fetches
  WHERE body IS NOT NULL AND json_valid(body) AND try_cast(json_extract(body, '$.error_code') AS BIGINT) = 0
    AND json_type(json_extract(body, '$.result')) = 'OBJECT'),
e AS (SELECT city, body, unnest(range(0, CAST(coalesce(json_array_length(body, '$.result.future'), 0) AS BIGINT))) AS lead FROM g),
d AS (SELECT city, lead, json_extract_string(body, '$.result.future[' || lead || '].date') AS date,
        json_extract_string(body, '$.result.future[' || lead || '].temperature') AS range,
        json_extract_string(body, '$.result.realtime.temperature') AS now FROM e),
o AS (SELECT city, date, min(CAST(now AS INTEGER)) AS low, max(CAST(now AS INTEGER)) AS high FROM d
      WHERE lead = 0 AND regexp_full_match(now, '-?[0-9]+') GROUP BY city, date),
f AS (SELECT city, date, lead, CAST(split_part(range, '/', 1) AS INTEGER) AS low,
        CAST(replace(split_part(range, '/', 2), '℃', '') AS INTEGER) AS high FROM d
      WHERE lead > 0 AND regexp_full_match(range, '-?[0-9]+/-?[0-9]+℃'))
SELECT CAST(lead AS INTEGER) AS lead, CAST(count(*) AS BIGINT) AS forecasts,
  avg(abs(f.low - o.low)) AS low_error, avg(abs(f.high - o.high)) AS high_error
FROM f JOIN o ON o.city = f.city AND o.date = f.date GROUP BY lead
"""
