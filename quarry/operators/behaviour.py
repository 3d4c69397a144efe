"""What users do over time: sessions, follow-up searches, daily trends and returning users.

Operators take the cleaned click log. A user or keyword may hold a large share of
all rows, so nothing sorts all of a user's raw rows in one task: time is cut into slots.
Those of sessions have the length of a session gap, so that two clicks in one slot are
always in one session. Those of follow-ups are longer, as rows near their edges are copied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.values import day_number, epoch_seconds

SESSION_GAP = 1800  # seconds
SLOT_GAPS = 8  # length of a slot of follow-ups, in gaps: longer ones copy fewer rows, shorter ones split busy users more


def session_depth(log: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Per session of a user: uid, session_start, searches (rows) and deepest_rank (largest, NULL ranks ignored).

    A session ends where ``gap`` seconds or more pass before the user's next row.
    Rows whose ``ts`` is no real time of 14 digits are left out. Per user, a task
    sees one row for each slot of ``gap`` seconds in which the user was active.
    """
    rows = log.select("uid", "rank", F.col("ts").try_cast("bigint").alias("_ts"), epoch_seconds().alias("_at"))
    slots = rows.filter(F.col("_at").isNotNull()).groupBy("uid", F.floor(F.col("_at") / gap).alias("_slot")).agg(
        F.min("_ts").alias("_ts"), F.min("_at").alias("_first"), F.max("_at").alias("_last"),
        F.count(F.lit(1)).alias("_n"), F.max("rank").alias("_rank"))
    by_time = Window.partitionBy("uid").orderBy("_slot")
    quiet = F.col("_first") - F.lag("_last").over(by_time)
    numbered = (slots.withColumn("_new", F.when(quiet < gap, 0).otherwise(1))
                .withColumn("_session", F.sum("_new").over(by_time)))
    return numbered.groupBy("uid", "_session").agg(
        F.lpad(F.min("_ts").cast("string"), 14, "0").alias("session_start"),
        F.sum("_n").alias("searches"), F.max("_rank").alias("deepest_rank")).drop("_session")


def keyword_followups(log: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Per pair of different keywords that users search one after the other within ``gap`` seconds:

    keyword, next_keyword, times and users. A user's rows are ordered by ``ts``, then
    ``line_no``; rows without a real time are left out. A task sees a user's rows
    of one slot of ``SLOT_GAPS * gap`` seconds and those of the ``gap`` seconds after it,
    where the slot's last row may have its follow-up.
    """
    rows = log.select("uid", "keyword", "line_no", epoch_seconds().alias("_at")).filter(F.col("_at").isNotNull())
    slot, before = (F.floor((F.col("_at") - back) / (SLOT_GAPS * gap)) for back in (0, gap))
    seen = rows.withColumn("_slot", F.explode(F.when(slot == before, F.array(slot)).otherwise(F.array(slot, before))))
    in_slot = Window.partitionBy("uid", "_slot").orderBy("_at", "line_no", "keyword")
    steps = (seen.withColumn("_own", F.col("_slot") == slot)
             .withColumn("next_keyword", F.lead("keyword").over(in_slot))
             .withColumn("_wait", F.lead("_at").over(in_slot) - F.col("_at")))
    pairs = steps.filter(F.col("_own") & (F.col("_wait") < gap) & (F.col("keyword") != F.col("next_keyword")))
    by_user = pairs.groupBy("keyword", "next_keyword", "uid").agg(F.count(F.lit(1)).alias("_n"))
    return by_user.groupBy("keyword", "next_keyword").agg(F.sum("_n").alias("times"), F.count(F.lit(1)).alias("users"))


def keyword_daily_trend(log: DataFrame) -> DataFrame:
    """Per day and keyword: clicks, prev_clicks (on the calendar day before) and their change.

    ``prev_clicks`` is 0 if the keyword had no click on that day, and NULL if nobody
    had: a gap in the log is no rise. Rows whose ``ts`` starts with no real date are
    left out. A keyword's window holds one row per day.
    """
    rows = log.select(day_number().alias("_day"), F.substring("ts", 1, 8).alias("day"), "keyword").filter(F.col("_day").isNotNull())
    counts = rows.groupBy("_day", "day", "keyword").agg(F.count(F.lit(1)).alias("clicks"))
    logged = rows.select((F.col("_day") + 1).alias("_day")).distinct().withColumn("_logged", F.lit(0))
    earlier = Window.partitionBy("keyword").orderBy("_day")
    before = F.when(F.lag("_day").over(earlier) == F.col("_day") - 1, F.lag("clicks").over(earlier))
    return (counts.withColumn("_before", before).join(logged, "_day", "left")
            .select("day", "keyword", "clicks", F.coalesce("_before", "_logged").alias("prev_clicks"))
            .withColumn("change", F.col("clicks") - F.col("prev_clicks")))


def user_retention(log: DataFrame) -> DataFrame:
    """Per day on which users were first seen, how many of them search again a number of days later.

    Columns: first_day (yyyyMMdd), days_later (0: the day itself), users and share of
    all users of that first day. Rows whose ``ts`` starts with no real date are left
    out. A user's window holds one row per active day.
    """
    active = log.select("uid", day_number().alias("_day")).filter(F.col("_day").isNotNull()).distinct()
    first = F.min("_day").over(Window.partitionBy("uid"))
    cohorts = (active.select(first.alias("_first"), "_day").groupBy("_first", (F.col("_day") - F.col("_first")).alias("days_later"))
               .agg(F.count(F.lit(1)).alias("users")))
    everyone = F.first("users").over(Window.partitionBy("_first").orderBy("days_later"))
    return cohorts.select(F.date_format(F.date_from_unix_date("_first"), "yyyyMMdd").alias("first_day"), "days_later", "users",
                          (F.col("users") / everyone).alias("share"))
