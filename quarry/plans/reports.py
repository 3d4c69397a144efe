"""The keyword report job and the chart-series export.

The report registers the click log in a database, asks for the ten most
frequent keywords of the cleaned log by the table's qualified name, writes
them once as a table, and derives the chart file {x, y, s} from that table, so
the aggregation over the whole log runs a single time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry import schemas
from quarry.operators import searchlog
from quarry.session import new_work_dir
from quarry.sources import files
from quarry.sources.tables import drop_external_table, read_table, table_path

REPORT_DATABASE = "search_logs"   # database holding the registered click log
SERIES_LABEL = "heat"             # series name of the keyword chart records

# Ten most frequent whole keywords of the cleaned log, by the table's qualified name.
TOP10_REPORT_QUERY = """
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, keyword ASC) AS INT) AS pos, keyword, cnt
FROM (
  SELECT keyword, count(*) AS cnt FROM {table}
  WHERE uid IS NOT NULL AND uid <> '' AND uid <> ' '
    AND keyword IS NOT NULL AND keyword <> '' AND keyword <> ' '
  GROUP BY keyword
  ORDER BY cnt DESC, keyword ASC
  LIMIT {k})
"""


def register_click_log(spark: SparkSession, base_dir: str, database: str = REPORT_DATABASE,
                       table: str = "query_log") -> str:
    """Declare the stored click log as an external table of ``database`` without copying it.

    Dropping the table later removes only the catalog entry, never the files.
    """
    name = f"{database}.{table}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    drop_external_table(spark, name)
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schemas.QUERY_LOG.fields)
    path = table_path(base_dir, "query_log").replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet LOCATION '{path}'")
    return name


def keyword_top10_report(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The report job: top ten keywords of the cleaned log plus the chart-series file."""
    name = register_click_log(spark, base_dir)
    top = spark.sql(TOP10_REPORT_QUERY.format(table=name, k=int(k)))
    work = new_work_dir(spark, "top10")
    top.write.mode("errorifexists").parquet(f"{work}/top10")
    stored = spark.read.parquet(f"{work}/top10")
    files.write_chart_series(files.chart_series(stored.orderBy("pos"), SERIES_LABEL), f"{work}/chart")
    return stored.select("pos", "keyword", F.col("cnt").cast("bigint").alias("cnt"))


KEYWORD_TOP10_REPORT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, keyword ASC) AS INTEGER) AS pos, keyword, cnt FROM (
  SELECT keyword, CAST(count(*) AS BIGINT) AS cnt FROM query_log
  WHERE uid IS NOT NULL AND uid <> '' AND uid <> ' ' AND keyword IS NOT NULL AND keyword <> '' AND keyword <> ' '
  GROUP BY keyword ORDER BY cnt DESC, keyword ASC LIMIT 10)
"""


def keyword_chart_series(spark: SparkSession, base_dir: str, n: int = 6,
                         label: str = SERIES_LABEL) -> DataFrame:
    """Leading keywords of the cleaned log as chart records, written as one JSON array."""
    clean = searchlog.drop_blank_keys(read_table(spark, base_dir, "query_log"))
    ranked = searchlog.top_keywords(clean, n)
    work = new_work_dir(spark, "chart")
    files.write_chart_series(files.chart_series(ranked, label), f"{work}/chart")
    return files.read_chart_series(spark, f"{work}/chart")


KEYWORD_CHART_SERIES_SQL = """
SELECT keyword AS x, CAST(count(*) AS BIGINT) AS y, 'heat' AS s FROM query_log
WHERE uid IS NOT NULL AND uid <> '' AND uid <> ' ' AND keyword IS NOT NULL AND keyword <> '' AND keyword <> ' '
GROUP BY keyword ORDER BY y DESC, keyword ASC LIMIT 6
"""
