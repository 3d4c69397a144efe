"""Data-quality summaries of raw log lines and clicked URLs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.sources.delimited import log_line_problem

# Host part of an absolute URL: after 'scheme://', up to '/', '?', '#' or ':'.
URL_HOST_PATTERN = r"\A[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]*)"


def url_host(url) -> "F.Column":
    """Lower-cased host of an absolute URL, NULL when there is none."""
    col = F.col(url) if isinstance(url, str) else url
    # nullif evaluates the extraction once; a CASE on it would run the regex twice.
    return F.lower(F.nullif(F.regexp_extract(col, URL_HOST_PATTERN, 1), F.lit("")))


def host_clicks(log: DataFrame) -> DataFrame:
    """Clicks, distinct users and mean clicked rank per clicked host (NULL host is one row)."""
    return (log.groupBy(url_host("url").alias("host"))
            .agg(F.count(F.lit(1)).alias("clicks"), F.count_distinct("uid").alias("users"),
                 F.avg("rank").cast("double").alias("avg_rank")))


def line_quality(lines: DataFrame) -> DataFrame:
    """Per raw log file: lines, valid lines, failures by reason and repeats of the previous line.

    A repeat is found by joining each line to the line before it on
    (file_name, line_no), an evenly spread key, so a large file is never
    ordered inside one task.
    """
    checked = lines.select("file_name", "line_no", "value", log_line_problem("value").alias("reason"))
    prev = lines.select("file_name", (F.col("line_no") + 1).alias("line_no"), F.col("value").alias("_prev"))
    repeats = (lines.select("file_name", "line_no", "value")
               .join(prev, ["file_name", "line_no"])
               .filter(F.col("value") == F.col("_prev"))
               .groupBy("file_name").agg(F.count(F.lit(1)).alias("repeated_lines")))
    reason = F.col("reason")
    per_file = checked.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(reason.isNull()).alias("valid_lines"),
        F.count_if(reason == "field_count").alias("bad_field_count"),
        F.count_if(reason == "bad_rank").alias("bad_rank"),
        F.count_if(reason == "bad_click_order").alias("bad_click_order"))
    return (per_file.join(repeats, "file_name", "left")
            .withColumn("repeated_lines", F.coalesce("repeated_lines", F.lit(0)).cast("bigint")))
