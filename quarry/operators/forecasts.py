"""Flattening nested forecast payloads stored as JSON strings.

Payloads are bound to declared schemas with ``from_json`` (nothing inferred).
A body that is not valid JSON binds to NULL fields and yields no rows; it never
fails the job. Arrays are flattened with ``posexplode`` so each element keeps
its 0-based position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry import schemas
from quarry.functions.values import strict_int


def _bound(body: str, schema):
    """``body`` bound to ``schema``; NULL unless it is exactly one valid JSON value.

    The parser stops at the end of the first value, so the body is read as the
    only element of an array, where anything after it is an error.
    """
    items = F.from_json(F.concat(F.lit("["), F.col(body), F.lit("]")), T.ArrayType(schema))
    return F.when(F.size(items) == 1, F.get(items, F.lit(0)))


def _null_as_text(c):
    return F.coalesce(c, F.lit("null"))


def flatten_daily(payloads: DataFrame, id_col: str | None = "fetch_id", body: str = "body",
                  key_col: str | None = None) -> DataFrame:
    """One row per forecast day of each good payload (error_code 0, result present).

    Columns: ``id_col`` (or ``key_col``), pos, city, date, temp_range, weather,
    direct, now_temp, now_info, now_wind. ``now_wind`` is the current wind
    direction followed by its power, a missing part written as 'null'.
    """
    ids = [c for c in (id_col, key_col) if c]
    parsed = payloads.select(*ids, _bound(body, schemas.DAILY_PAYLOAD).alias("j"))
    good = parsed.filter((F.col("j.error_code") == 0) & F.col("j.result").isNotNull())
    days = good.select(*ids, F.col("j.result").alias("r"), F.posexplode("j.result.future").alias("pos", "d"))
    rt = F.col("r.realtime")
    # A snapshot keyed by city keeps its key; otherwise the payload names the city.
    city = [] if "city" in ids else [F.col("r.city").alias("city")]
    return days.select(
        *ids, F.col("pos").cast("int").alias("pos"), *city,
        F.col("d.date").alias("date"), F.col("d.temperature").alias("temp_range"),
        F.col("d.weather").alias("weather"), F.col("d.direct").alias("direct"),
        rt["temperature"].alias("now_temp"), rt["info"].alias("now_info"),
        F.concat(_null_as_text(rt["direct"]), _null_as_text(rt["power"])).alias("now_wind"))


def flatten_slots(payloads: DataFrame, id_col: str = "payload_id", body: str = "body") -> DataFrame:
    """One row per three-hour slot: id, pos, month_day, hour_minute, temp, icon.

    ``temp`` is the slot's minimum temperature truncated toward zero; ``icon``
    is that of the first weather condition, NULL when there is none.
    """
    parsed = payloads.select(id_col, _bound(body, schemas.SLOT_PAYLOAD).alias("j"))
    slots = parsed.select(id_col, F.posexplode("j.list").alias("pos", "s"))
    t = F.col("s.dt_txt")
    return slots.select(
        id_col, F.col("pos").cast("int").alias("pos"),
        F.substring(t, 6, 5).alias("month_day"), F.substring(t, 12, 5).alias("hour_minute"),
        F.col("s.main.temp_min").try_cast("int").alias("temp"),
        F.get(F.col("s.weather"), 0)["icon"].alias("icon"))


TEMPERATURE_RANGE = r"\A(-?[0-9]+)/(-?[0-9]+)℃\z"


def forecast_accuracy(payloads: DataFrame, place: str = "city", body: str = "body") -> DataFrame:
    """Mean error of forecast low and high temperatures by days ahead: lead, forecasts, low_error, high_error.

    The first element of a payload's ``future`` is today, when its current temperature
    was observed; the later ones are forecasts. The smallest and largest observation
    of a place and date are compared with every forecast for them. Readings
    that are no whole numbers, or have no date, are left out.

    Equal readings are counted before they meet, so a window holds as many rows as
    there are different readings for one place and date.
    """
    parsed = payloads.select(F.col(place).alias("_place"), _bound(body, schemas.DAILY_PAYLOAD).alias("j"))
    good = parsed.filter((F.col("j.error_code") == 0) & F.col("j.result").isNotNull())
    days = good.select("_place", F.col("j.result.realtime.temperature").alias("_now"), F.posexplode("j.result.future").alias("lead", "_day"))
    stated = lambda part: strict_int(F.regexp_extract("_day.temperature", TEMPERATURE_RANGE, part))
    today = F.col("lead") == 0
    readings = days.select("_place", F.col("_day.date").alias("_date"), "lead",
                           F.when(today, strict_int("_now")).otherwise(stated(1)).alias("_low"),
                           F.when(today, strict_int("_now")).otherwise(stated(2)).alias("_high"))
    counted = readings.dropna(subset=["_date", "_low", "_high"]).groupBy("_place", "_date", "lead", "_low", "_high").count()
    same_day = Window.partitionBy("_place", "_date")
    judged = (counted.withColumn("_lowest", F.min(F.when(today, F.col("_low"))).over(same_day))
              .withColumn("_highest", F.max(F.when(today, F.col("_high"))).over(same_day))
              .filter(~today & F.col("_lowest").isNotNull()))
    n = F.sum("count")
    return judged.groupBy(F.col("lead").cast("int").alias("lead")).agg(
        n.alias("forecasts"), (F.sum(F.abs(F.col("_low") - F.col("_lowest")) * F.col("count")) / n).alias("low_error"),
        (F.sum(F.abs(F.col("_high") - F.col("_highest")) * F.col("count")) / n).alias("high_error"))
