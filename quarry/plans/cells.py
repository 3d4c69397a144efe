"""Cell-table jobs over the stored mutation log ``cell_mutations``.

Writes never touch existing mutation files: new puts and delete markers are
appended as new files of the cell table's folder, and compaction writes a new
folder and swaps the catalog table to it in one metadata step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import cells as ops
from quarry.operators.ranking import nth_smallest
from quarry.session import new_work_dir
from quarry.sources.exports import replace_folder
from quarry.sources.tables import drop_external_table, publish_table, read_table, table_path

NOW_MS = 1_706_486_400_000           # 2024-01-29 00:00 UTC, the export's clock
LOOKBACK_MS = 259_200_000            # three days
DEFAULT_PUT_TS = 1_706_745_600_000   # 2024-02-01 00:00 UTC, time of new puts and column deletes
ROW_DELETE_TS = 1_705_276_800_000    # 2024-01-15 00:00 UTC, cut-off of row deletes
RANGE_START, RANGE_STOP = "rk0000000010", "rk0000000020"
WIDE_QUALIFIERS = ("keyword", "name", "number", "click", "url", "rank")


def _mutations(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "cell_mutations")


def _requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "cell_requests")


class CellTable:
    """A cell table stored as Parquet mutation files: the base log plus appended batches."""

    def __init__(self, spark: SparkSession, base_paths: list[str], append_path: str):
        self.spark = spark
        self.base_paths = list(base_paths)
        self.append_path = append_path
        self._appended = False

    def append(self, batch: DataFrame) -> None:
        """Add mutations as new files; existing files are never rewritten."""
        batch.select(*ops.CELL_COLUMNS).write.mode("append").parquet(self.append_path)
        self._appended = True

    def mutations(self) -> DataFrame:
        from quarry.schemas import CELL_MUTATIONS
        paths = self.base_paths + ([self.append_path] if self._appended else [])
        return self.spark.read.schema(CELL_MUTATIONS).parquet(*paths)


def _table(spark: SparkSession, base_dir: str, purpose: str) -> CellTable:
    return CellTable(spark, [table_path(base_dir, "cell_mutations")], f"{new_work_dir(spark, purpose)}/appended")


# Resolution of visible versions in SQL over a mutation relation {m}.
VERSIONS_SQL = """
WITH m AS ({m}),
p AS (SELECT * FROM m WHERE op = 'put'),
v AS (
  SELECT p.* FROM p
  WHERE NOT EXISTS (SELECT 1 FROM m d WHERE d.op = 'delete_version' AND d.row_key = p.row_key
                    AND d.family IS NOT DISTINCT FROM p.family AND d.qualifier IS NOT DISTINCT FROM p.qualifier
                    AND d.ts_ms = p.ts_ms)
    AND NOT EXISTS (SELECT 1 FROM m d WHERE d.op = 'delete_column' AND d.row_key = p.row_key
                    AND d.family IS NOT DISTINCT FROM p.family AND d.qualifier IS NOT DISTINCT FROM p.qualifier
                    AND d.ts_ms >= p.ts_ms)
    AND NOT EXISTS (SELECT 1 FROM m d WHERE d.op = 'delete_row' AND d.row_key = p.row_key AND d.ts_ms >= p.ts_ms)),
ver AS (SELECT seq, row_key, family, qualifier, ts_ms, value FROM v
        QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier, ts_ms ORDER BY seq DESC) = 1)
"""

NEWEST_SQL = VERSIONS_SQL + """,
latest AS (SELECT row_key, family, qualifier, ts_ms, value FROM ver
           QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts_ms DESC) = 1)
"""

# Escaped export form of a binary value: printable ASCII except backslash stays, else \\xHH.
ESCAPE_SQL = """
array_to_string(list_transform(range(0, octet_length(value)), lambda i:
  CASE WHEN (instr('0123456789ABCDEF', substr(hex(value), 2 * i + 1, 1)) - 1) * 16
            + instr('0123456789ABCDEF', substr(hex(value), 2 * i + 2, 1)) - 1 BETWEEN 32 AND 126
        AND substr(hex(value), 2 * i + 1, 2) <> '5C'
       THEN chr(CAST((instr('0123456789ABCDEF', substr(hex(value), 2 * i + 1, 1)) - 1) * 16
            + instr('0123456789ABCDEF', substr(hex(value), 2 * i + 2, 1)) - 1 AS INTEGER))
       ELSE '\\x' || substr(hex(value), 2 * i + 1, 2) END), '')
"""


def cells_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest visible value of every cell."""
    return ops.scan(_mutations(spark, base_dir))


CELLS_SCAN_SQL = NEWEST_SQL.format(m="SELECT * FROM cell_mutations") + "SELECT * FROM latest"


def cells_range_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest visible values of rows in [rk0000000010, rk0000000020)."""
    return ops.range_scan(_mutations(spark, base_dir), RANGE_START, RANGE_STOP)


CELLS_RANGE_SCAN_SQL = (NEWEST_SQL.format(m="SELECT * FROM cell_mutations")
                        + f"SELECT * FROM latest WHERE row_key >= '{RANGE_START}' AND row_key < '{RANGE_STOP}'")


def cells_version_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every retained cf1:keyword version of the three days before the clock."""
    v = ops.version_scan(_mutations(spark, base_dir), "cf1", "keyword", NOW_MS, LOOKBACK_MS)
    return v.select("row_key", "ts_ms", "value")


CELLS_VERSION_SCAN_SQL = (VERSIONS_SQL.format(m="SELECT * FROM cell_mutations")
                          + f"SELECT row_key, ts_ms, value FROM ver WHERE family = 'cf1' AND qualifier = 'keyword'"
                          f" AND ts_ms >= {NOW_MS - LOOKBACK_MS} AND ts_ms < {NOW_MS}")


def cells_column_scan(spark: SparkSession, base_dir: str, family: str = "cf1",
                      qualifier: str = "keyword") -> DataFrame:
    """Newest visible value of one column (cf1:keyword) in every row that has it."""
    return ops.scan(_mutations(spark, base_dir), family=family, qualifier=qualifier)


CELLS_COLUMN_SCAN_SQL = (NEWEST_SQL.format(m="SELECT * FROM cell_mutations")
                         + "SELECT * FROM latest WHERE family = 'cf1' AND qualifier = 'keyword'")


def cells_get(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answers to the table of point lookups."""
    return ops.get(_mutations(spark, base_dir), _requests(spark, base_dir))


CELLS_GET_SQL = NEWEST_SQL.format(m="SELECT * FROM cell_mutations") + """
SELECT r.request_id, l.row_key, l.family, l.qualifier, l.ts_ms, l.value
FROM cell_requests r JOIN latest l ON l.row_key = r.row_key
  AND (r.family IS NULL OR r.family = l.family) AND (r.qualifier IS NULL OR r.qualifier = l.qualifier)
WHERE r.ts_ms IS NULL
UNION ALL
SELECT r.request_id, v.row_key, v.family, v.qualifier, v.ts_ms, v.value
FROM cell_requests r JOIN ver v ON v.row_key = r.row_key AND v.ts_ms = r.ts_ms
  AND (r.family IS NULL OR r.family = v.family) AND (r.qualifier IS NULL OR r.qualifier = v.qualifier)
WHERE r.ts_ms IS NOT NULL
"""


def cells_to_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    """Family cf1 as one row per row key and one column per qualifier."""
    latest = ops.scan(_mutations(spark, base_dir), family="cf1")
    return ops.to_wide(latest, "cf1", WIDE_QUALIFIERS)


CELLS_TO_WIDE_SQL = NEWEST_SQL.format(m="SELECT * FROM cell_mutations") + """
SELECT row_key,
  max(value) FILTER (WHERE qualifier = 'keyword') AS keyword, max(value) FILTER (WHERE qualifier = 'name') AS name,
  max(value) FILTER (WHERE qualifier = 'number') AS number, max(value) FILTER (WHERE qualifier = 'click') AS click,
  max(value) FILTER (WHERE qualifier = 'url') AS url, max(value) FILTER (WHERE qualifier = 'rank') AS rank
FROM latest WHERE family = 'cf1' GROUP BY row_key
"""


def _write_replacing(df: DataFrame, path: str) -> None:
    """Write text lines to ``path`` in place of an earlier export, which is moved aside."""
    replace_folder(df.sparkSession, path, df.select("line").write.text)


def cells_export(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Newest value of every cell as escaped text lines in ``target`` (default: a fresh folder), replacing an earlier export."""
    lines = ops.export_lines(ops.scan(_mutations(spark, base_dir)))
    out = target or f"{new_work_dir(spark, 'cells-export')}/export"
    _write_replacing(lines, out)
    return spark.read.format("text").load(out).withColumnRenamed("value", "line")


CELLS_EXPORT_SQL = NEWEST_SQL.format(m="SELECT * FROM cell_mutations") + f"""
SELECT row_key || chr(9) || coalesce(family, '') || chr(1) || coalesce(qualifier, '') || chr(1) || coalesce({ESCAPE_SQL}, '') || chr(1) || CAST(ts_ms AS VARCHAR) AS line
FROM latest
"""


def cell_recent_keyword_export(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Export job: every cf1:keyword version of the last three days as text lines in ``target``, replacing an earlier export."""
    v = ops.version_scan(_mutations(spark, base_dir), "cf1", "keyword", NOW_MS, LOOKBACK_MS)
    out = target or f"{new_work_dir(spark, 'keyword-export')}/export"
    _write_replacing(ops.export_lines(v), out)
    return spark.read.format("text").load(out).withColumnRenamed("value", "line")


CELL_RECENT_KEYWORD_EXPORT_SQL = VERSIONS_SQL.format(m="SELECT * FROM cell_mutations") + f"""
SELECT row_key || chr(9) || coalesce(family, '') || chr(1) || coalesce(qualifier, '') || chr(1) || coalesce({ESCAPE_SQL}, '') || chr(1) || CAST(ts_ms AS VARCHAR) AS line
FROM ver WHERE family = 'cf1' AND qualifier = 'keyword' AND ts_ms >= {NOW_MS - LOOKBACK_MS} AND ts_ms < {NOW_MS}
"""


def cells_put(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append one put per column request and read back the newest values."""
    table = _table(spark, base_dir, "cells-put")
    old = table.mutations()
    table.append(ops.puts_from_requests(_requests(spark, base_dir), ops.next_seq(old), DEFAULT_PUT_TS))
    return ops.scan(table.mutations())


_BATCH_BASE = "(SELECT max(seq) + 1 FROM cell_mutations) + request_id - (SELECT min(request_id) FROM cell_requests)"

CELLS_PUT_SQL = NEWEST_SQL.format(m=f"""
SELECT * FROM cell_mutations UNION ALL
SELECT {_BATCH_BASE} AS seq, row_key, family, qualifier, coalesce(ts_ms, {DEFAULT_PUT_TS}) AS ts_ms, 'put' AS op,
       encode(CAST(request_id AS VARCHAR)) AS value
FROM cell_requests WHERE family IS NOT NULL AND qualifier IS NOT NULL""") + "SELECT * FROM latest"


def cells_delete(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append column or version deletes per column request and read back the newest values."""
    table = _table(spark, base_dir, "cells-delete")
    old = table.mutations()
    table.append(ops.column_deletes_from_requests(_requests(spark, base_dir), ops.next_seq(old), DEFAULT_PUT_TS))
    return ops.scan(table.mutations())


CELLS_DELETE_SQL = NEWEST_SQL.format(m=f"""
SELECT * FROM cell_mutations UNION ALL
SELECT {_BATCH_BASE} AS seq, row_key, family, qualifier, coalesce(ts_ms, {DEFAULT_PUT_TS}) AS ts_ms,
       CASE WHEN ts_ms IS NOT NULL THEN 'delete_version' ELSE 'delete_column' END AS op, NULL AS value
FROM cell_requests WHERE family IS NOT NULL AND qualifier IS NOT NULL""") + "SELECT * FROM latest"


def cells_delete_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append a row delete per whole-row request and read back the newest values."""
    table = _table(spark, base_dir, "cells-delete-rows")
    old = table.mutations()
    table.append(ops.row_deletes_from_requests(_requests(spark, base_dir), ops.next_seq(old), ROW_DELETE_TS))
    return ops.scan(table.mutations())


CELLS_DELETE_ROWS_SQL = NEWEST_SQL.format(m=f"""
SELECT * FROM cell_mutations UNION ALL
SELECT (SELECT max(seq) + 1 FROM cell_mutations) + min(request_id) - (SELECT min(request_id) FROM cell_requests) AS seq,
       row_key, NULL AS family, NULL AS qualifier, {ROW_DELETE_TS} AS ts_ms, 'delete_row' AS op, NULL AS value
FROM cell_requests WHERE family IS NULL GROUP BY row_key""") + "SELECT * FROM latest"


def compact(spark: SparkSession, table_name: str, mutations: DataFrame, new_location: str) -> DataFrame:
    """Write the surviving versions to ``new_location`` and point ``table_name`` at it.

    The result is still a mutation log (every row a put), so every reader works
    on it unchanged. Files are range-partitioned and sorted by coordinate and
    time: row-key ranges and point lookups then skip files and row groups by
    their min/max statistics, and a hot row is split across files because the
    ranges cut on the full coordinate, not on the row key alone.
    """
    order = ["row_key", "family", "qualifier", "ts_ms"]
    survivors = ops.versions(mutations).withColumn("op", F.lit("put")).select(*ops.CELL_COLUMNS)
    return publish_table(survivors.repartitionByRange(*order).sortWithinPartitions(*order), new_location, table_name)


def cell_table_compaction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rewrite the mutation log as its surviving versions and swap the table to it."""
    spark.sql("CREATE DATABASE IF NOT EXISTS cells")
    name = "cells.mutations"
    drop_external_table(spark, name)
    spark.catalog.createTable(name, path=table_path(base_dir, "cell_mutations"), source="parquet")
    compacted = compact(spark, name, spark.table(name), f"{new_work_dir(spark, 'compaction')}/cells")
    return compacted.select("seq", *ops.COORD, "ts_ms", "value")


CELL_TABLE_COMPACTION_SQL = VERSIONS_SQL.format(m="SELECT * FROM cell_mutations") + "SELECT * FROM ver"


def cell_sync_delta(spark: SparkSession, base_dir: str) -> DataFrame:
    """What a replica that has the first half of all mutations must set or remove to catch up."""
    mutations = _mutations(spark, base_dir)
    return ops.sync_delta(mutations, nth_smallest(mutations, "seq", mutations.count() // 2))


_HALF_SQL = "SELECT * FROM cell_mutations QUALIFY row_number() OVER (ORDER BY seq) <= (SELECT count(*) // 2 FROM cell_mutations)"

CELL_SYNC_DELTA_SQL = f"""
WITH o AS ({NEWEST_SQL.format(m=_HALF_SQL)} SELECT * FROM latest),
n AS ({NEWEST_SQL.format(m="SELECT * FROM cell_mutations")} SELECT * FROM latest)
SELECT coalesce(n.row_key, o.row_key) AS row_key, coalesce(n.family, o.family) AS family,
  coalesce(n.qualifier, o.qualifier) AS qualifier, CASE WHEN n.ts_ms IS NULL THEN 'remove' ELSE 'set' END AS change, n.ts_ms, n.value
FROM o FULL OUTER JOIN n ON n.row_key = o.row_key AND n.family IS NOT DISTINCT FROM o.family AND n.qualifier IS NOT DISTINCT FROM o.qualifier
WHERE n.ts_ms IS DISTINCT FROM o.ts_ms OR n.value IS DISTINCT FROM o.value
"""
