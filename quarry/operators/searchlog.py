"""Search-log warehouse operators: cleaning, enrichment and the report queries.

Every operator takes the click log as a DataFrame with the columns
``line_no, ts, uid, keyword, rank, click_order, url`` and returns a DataFrame.
Comparisons are exact on code points: no trimming, case folding or Unicode
normalisation. Aggregations rely on Spark's partial (map-side) aggregation, so
a hot keyword or user is pre-aggregated in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.values import is_present_key, time_parts

# Separators of the whitespace term count: space, tab, LF, VT, FF, CR (not U+3000).
TERM_SEPARATOR_PATTERN = "[ \t\n\u000b\f\r]+"
# The warehouse's literal term pattern: runs of the letter 's' ('glass' has 2 pieces).
LITERAL_TERM_PATTERN = "s+"


def drop_blank_keys(log: DataFrame, cols: tuple[str, ...] = ("uid", "keyword")) -> DataFrame:
    """Drop rows whose user or keyword is NULL, '' or exactly one space."""
    cond = None
    for c in cols:
        cond = is_present_key(c) if cond is None else cond & is_present_key(c)
    return log.filter(cond)


def add_time_parts(log: DataFrame, ts: str = "ts") -> DataFrame:
    """Append integer year, month, day, hour cut from the compact time string."""
    return log.select("*", *time_parts(ts))


def term_count(c, pattern: str = TERM_SEPARATOR_PATTERN):
    """Pieces of a string split at maximal runs of ``pattern``: runs + 1."""
    col = F.col(c) if isinstance(c, str) else c
    return F.size(F.regexp_extract_all(col, F.lit(pattern), 0)) + 1


def log_row_count(log: DataFrame) -> DataFrame:
    return log.agg(F.count(F.lit(1)).alias("n"))


def nonempty_query_count(log: DataFrame) -> DataFrame:
    k = F.col("keyword")
    return log.agg(F.count_if(k.isNotNull() & (k != "")).alias("n"))


def singleton_record_count(log: DataFrame, keys: tuple[str, ...] = ("ts", "uid", "keyword", "url")) -> DataFrame:
    """Key combinations seen exactly once; NULL groups like any value."""
    return (log.groupBy(*keys).agg(F.count(F.lit(1)).alias("c"))
            .agg(F.count_if(F.col("c") == 1).alias("n")))


def distinct_user_count(log: DataFrame) -> DataFrame:
    return log.agg(F.count_distinct("uid").alias("n"))


def distinct_users(log: DataFrame) -> DataFrame:
    return log.select("uid").distinct()


def avg_keyword_chars(log: DataFrame) -> DataFrame:
    return log.agg(F.avg(F.length("keyword")).cast("double").alias("avg_chars"))


def avg_keyword_terms(log: DataFrame) -> DataFrame:
    """Mean pieces per keyword by whitespace runs and by the literal 's+' pattern."""
    kw = log.filter(F.col("keyword").isNotNull())
    return kw.agg(
        F.avg(term_count("keyword")).cast("double").alias("avg_terms"),
        F.avg(term_count("keyword", LITERAL_TERM_PATTERN)).cast("double").alias("avg_terms_literal"),
    )


def _user_counts(log: DataFrame) -> DataFrame:
    return log.groupBy("uid").agg(F.count(F.lit(1)).alias("c"))


def user_frequency_buckets(log: DataFrame) -> DataFrame:
    """Users (NULL uid is one group) with exactly 1, 2, 3 and more than 3 rows."""
    c = F.col("c")
    return _user_counts(log).agg(
        F.count_if(c == 1).alias("n1"), F.count_if(c == 2).alias("n2"),
        F.count_if(c == 3).alias("n3"), F.count_if(c > 3).alias("n_more"))


def heavy_user_count(log: DataFrame, more_than: int = 2) -> DataFrame:
    """Users with more than ``more_than`` rows in both query forms.

    ``n_having`` counts non-NULL user groups (the HAVING form); ``n_sum_if``
    counts every group, the NULL group included (the SUM(IF) form).
    """
    c = F.col("c")
    return _user_counts(log).agg(
        F.count_if(F.col("uid").isNotNull() & (c > more_than)).alias("n_having"),
        F.count_if(c > more_than).alias("n_sum_if"))


def top_rank_clicks(log: DataFrame, max_rank: int = 10) -> DataFrame:
    return log.agg(F.count_if(F.col("rank") <= max_rank).alias("n"))


def url_query_count(log: DataFrame, needle: str = "www") -> DataFrame:
    return log.agg(F.count_if(F.col("keyword").contains(needle)).alias("n"))


def clicks_by_rank(log: DataFrame) -> DataFrame:
    """Clicks and share of all rows per rank value (NULL rank is one row).

    The total is a scalar subquery over the per-rank counts themselves, so the
    log is scanned once and the per-rank rows never meet in one task.
    """
    counts = log.groupBy("rank").agg(F.count(F.lit(1)).alias("clicks"))
    total = counts.agg(F.sum("clicks").cast("double")).scalar()
    return counts.select("rank", "clicks", (F.col("clicks") / total).alias("share"))


def keyword_counts(log: DataFrame) -> DataFrame:
    return log.groupBy("keyword").agg(F.count(F.lit(1)).alias("cnt"))


def top_keywords(log: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` most frequent exact keywords: pos, keyword, cnt.

    Ties go to the smaller keyword, NULL last. ``orderBy.limit`` plans as a
    per-task top-k followed by a k-row merge, never a global sort.
    """
    top = keyword_counts(log).orderBy(F.desc("cnt"), F.asc_nulls_last("keyword")).limit(k)
    w = Window.orderBy(F.desc("cnt"), F.asc_nulls_last("keyword"))
    return top.select(F.row_number().over(w).cast("int").alias("pos"), "keyword", "cnt")


def keyword_top_per_hour(log: DataFrame, per_hour: int = 3) -> DataFrame:
    """The ``per_hour`` most frequent keywords of each hour (first 10 ts characters).

    The row-number filter is planned with a per-task group limit before the
    shuffle, so only a few rows per hour and task move.
    """
    counts = (log.groupBy(F.substring("ts", 1, 10).alias("hour_key"), "keyword")
              .agg(F.count(F.lit(1)).alias("cnt")))
    w = Window.partitionBy("hour_key").orderBy(F.desc("cnt"), F.asc("keyword"))
    return (counts.withColumn("pos", F.row_number().over(w).cast("int"))
            .filter(F.col("pos") <= per_hour)
            .select("hour_key", "pos", "keyword", "cnt"))


def keyword_user_reach(log: DataFrame) -> DataFrame:
    return log.groupBy("keyword").agg(F.count(F.lit(1)).alias("clicks"), F.count_distinct("uid").alias("users"))


def keyword_rank_profile(log: DataFrame, top_n: int = 10) -> DataFrame:
    """Per keyword: clicks, mean rank and the share of clicks with rank <= ``top_n``."""
    clicks = F.count(F.lit(1))
    return log.groupBy("keyword").agg(
        clicks.alias("clicks"),
        F.avg("rank").cast("double").alias("avg_rank"),
        (F.count_if(F.col("rank") <= top_n) / clicks).alias("top10_share"))


def frequency_bucket(c):
    return (F.when(c == 1, "1").when(c == 2, "2").when(c == 3, "3").otherwise("more"))


def user_activity_profile(log: DataFrame) -> DataFrame:
    prof = log.groupBy("uid").agg(
        F.count(F.lit(1)).alias("clicks"), F.count_distinct("keyword").alias("keywords"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    return prof.withColumn("bucket", frequency_bucket(F.col("clicks")))


def hourly_query_volume(log: DataFrame) -> DataFrame:
    return (log.select(*time_parts("ts"), "uid")
            .groupBy("year", "month", "day", "hour")
            .agg(F.count(F.lit(1)).alias("clicks"), F.count_distinct("uid").alias("users")))


def group_history(df: DataFrame, key: str, value: str, order: tuple[str, ...]) -> DataFrame:
    """Per key: the values ordered by ``order`` (a total order), the last one and the count.

    Rows with a NULL key or value are skipped.
    """
    kept = df.filter(F.col(key).isNotNull() & F.col(value).isNotNull())
    entry = F.struct(*[F.col(o) for o in order], F.col(value).alias("_v"))
    hist = kept.groupBy(key).agg(F.array_sort(F.collect_list(entry)).alias("_h"))
    items = F.transform("_h", lambda e: e["_v"])
    return hist.select(key, items.alias("items")).select(
        key, "items", F.element_at("items", -1).alias("last_item"),
        F.size("items").cast("bigint").alias("n_items"))


def user_keyword_history(log: DataFrame) -> DataFrame:
    return group_history(log, "uid", "keyword", ("ts", "line_no"))


def running_avg_group_size(df: DataFrame, key: str, time: str, value: str) -> DataFrame:
    """Per (key, time) the count of non-NULL values, and its running mean in time order.

    The window runs over one row per (key, time), so its partitions hold at
    most the number of distinct times of one key.
    """
    groups = df.groupBy(key, time).agg(F.count(value).alias("n"))
    w = (Window.partitionBy(key).orderBy(time)
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return groups.withColumn("running_avg", F.avg("n").over(w).cast("double"))


def running_avg_history_size(log: DataFrame) -> DataFrame:
    hourly = (log.filter(F.col("uid").isNotNull())
              .select("uid", F.substring("ts", 1, 10).alias("hour_key"), "keyword"))
    return running_avg_group_size(hourly, "uid", "hour_key", "keyword")


def search_log_report(clean: DataFrame, top_n: int = 10, needle: str = "www") -> DataFrame:
    """Every report figure of the cleaned log in one row, from one scan.

    Stage 1 groups by (ts, uid, keyword, url), which also yields singleton
    records; stage 2 folds those groups per user; stage 3 folds users into one
    row. Each stage carries partial sums only, so no stage needs the raw rows
    of a hot user or keyword in one task.
    """
    kw = F.col("keyword")
    records = clean.groupBy("ts", "uid", "keyword", "url").agg(
        F.count(F.lit(1)).alias("c"),
        F.count_if(F.col("rank") <= top_n).alias("top"))
    rec_nonempty = F.when(kw.isNotNull() & (kw != ""), F.col("c")).otherwise(0)
    users = records.groupBy("uid").agg(
        F.sum("c").alias("c"),
        F.count_if(F.col("c") == 1).alias("singles"),
        F.sum(rec_nonempty).alias("nonempty"),
        F.sum(F.col("c") * F.length(kw)).alias("chars"),
        F.sum(F.when(kw.isNotNull(), F.col("c"))).alias("kw_rows"),
        F.sum(F.col("c") * term_count(kw)).alias("terms"),
        F.sum("top").alias("top"),
        F.sum(F.when(kw.contains(needle), F.col("c")).otherwise(0)).alias("www"))
    c = F.col("c")
    kw_rows = F.sum("kw_rows")
    return users.agg(
        F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce(F.sum("nonempty"), F.lit(0)).cast("bigint").alias("nonempty_queries"),
        F.coalesce(F.sum("singles"), F.lit(0)).cast("bigint").alias("singleton_records"),
        F.count("uid").alias("distinct_users"),
        (F.sum("chars") / kw_rows).cast("double").alias("avg_keyword_chars"),
        (F.sum("terms") / kw_rows).cast("double").alias("avg_keyword_terms"),
        F.count_if(F.col("uid").isNotNull() & (c == 1)).alias("users_1"),
        F.count_if(F.col("uid").isNotNull() & (c == 2)).alias("users_2"),
        F.count_if(F.col("uid").isNotNull() & (c == 3)).alias("users_3"),
        F.count_if(F.col("uid").isNotNull() & (c > 3)).alias("users_more"),
        F.count_if(F.col("uid").isNotNull() & (c > 2)).alias("heavy_users"),
        F.coalesce(F.sum("top"), F.lit(0)).cast("bigint").alias("top10_rank_clicks"),
        F.coalesce(F.sum("www"), F.lit(0)).cast("bigint").alias("www_queries"))


def distinct_records(log: DataFrame, keys: tuple[str, ...] = ("ts", "uid", "keyword", "url"), first: str = "line_no",
                     copies: str = "copies") -> DataFrame:
    """One row per combination of ``keys`` (NULL equals NULL): its row with the smallest ``first``, and its number of rows.

    All columns keep their values and order; ``copies`` is counted anew if it is there already.
    """
    rest = [c for c in log.columns if c not in (*keys, first, copies)]
    kept = log.groupBy(*keys).agg(F.min(F.struct(first, *rest)).alias("_kept"), F.count(F.lit(1)).alias(copies))
    return kept.select(*[c if c in keys else F.col(f"_kept.{c}").alias(c) for c in log.columns if c != copies], copies)
