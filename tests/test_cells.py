"""Versioned cell reads, writes and exports."""

import pytest

from compare import assert_same, duck
from quarry.operators import cells as ops
from quarry.plans import cells as c

CASES = [
    (c.cells_scan, c.CELLS_SCAN_SQL),
    (c.cells_range_scan, c.CELLS_RANGE_SCAN_SQL),
    (c.cells_column_scan, c.CELLS_COLUMN_SCAN_SQL),
    (c.cells_version_scan, c.CELLS_VERSION_SCAN_SQL),
    (c.cells_get, c.CELLS_GET_SQL),
    (c.cells_to_wide, c.CELLS_TO_WIDE_SQL),
    (c.cells_export, c.CELLS_EXPORT_SQL),
    (c.cell_recent_keyword_export, c.CELL_RECENT_KEYWORD_EXPORT_SQL),
    (c.cells_put, c.CELLS_PUT_SQL),
    (c.cells_delete, c.CELLS_DELETE_SQL),
    (c.cells_delete_rows, c.CELLS_DELETE_ROWS_SQL),
    (c.cell_table_compaction, c.CELL_TABLE_COMPACTION_SQL),
    (c.cell_sync_delta, c.CELL_SYNC_DELTA_SQL),
]


@pytest.mark.parametrize("base", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_sql(spark, data_root, base, job, sql):
    base_dir = f"{data_root}/{base}"
    assert_same(job(spark, base_dir), duck(base_dir), sql)


SCHEMA = "seq long, row_key string, family string, qualifier string, ts_ms long, op string, value binary"


def _m(spark, rows):
    full = [(i, "r", None if op == "delete_row" else "cf1", None if op == "delete_row" else "q", ts, op,
             None if v is None else v.encode()) for i, (op, ts, v) in enumerate(rows)]
    return spark.createDataFrame(full, SCHEMA)


VISIBILITY = [
    # (mutations in seq order, kwargs of the read, expected values)
    ([("put", 10, "a"), ("put", 20, "b")], None, ["b"]),
    ([("put", 10, "a"), ("put", 10, "b")], None, ["b"]),
    ([("put", 10, "a"), ("put", 20, "b"), ("delete_version", 20, None)], None, ["a"]),
    ([("delete_column", 15, None), ("put", 10, "a"), ("put", 20, "b")], (0, 30), ["b"]),
    ([("put", 10, "a"), ("put", 20, "b")], (10, 20), ["a"]),
    ([("put", 10, "a"), ("delete_row", 50, None)], (0, 30), []),
    ([("put", 10, "a"), ("delete_row", 5, None), ("put", 7, "c")], None, ["a"]),
]


@pytest.mark.parametrize("rows,window,want", VISIBILITY)
def test_visibility_rules(spark, rows, window, want):
    m = _m(spark, rows)
    if window is None:
        got = [bytes(r.value).decode() for r in ops.scan(m).collect()]
    else:
        got = sorted(bytes(r.value).decode() for r in
                     ops.version_scan(m, "cf1", "q", now_ms=window[1], lookback_ms=window[1] - window[0]).collect())
    assert got == want


def test_export_escapes_bytes(spark):
    df = spark.createDataFrame([("r", "cf1", "q", 5, "é\\a\x01 ~".encode())],
                               "row_key string, family string, qualifier string, ts_ms long, value binary")
    line = ops.export_lines(df).first().line
    assert line == "r\tcf1\u0001q\u0001\\xC3\\xA9\\x5Ca\\x01 ~\u00015"


def test_compacted_table_reads_like_the_log(spark, data_root, scratch):
    base = f"{data_root}/sf0.01"
    mutations = spark.read.parquet(f"{base}/cell_mutations.parquet")
    spark.sql("CREATE DATABASE IF NOT EXISTS cells")
    from quarry.sources.tables import drop_external_table
    drop_external_table(spark, "cells.compaction_check")
    spark.catalog.createTable("cells.compaction_check", path=f"{base}/cell_mutations.parquet", source="parquet")
    table = c.compact(spark, "cells.compaction_check", spark.table("cells.compaction_check"), f"{scratch}/compacted")
    assert sorted(ops.scan(table).collect()) == sorted(ops.scan(mutations).collect())
    key = lambda r: (r.row_key, r.family, r.qualifier, r.ts_ms)
    assert sorted(ops.versions(table).collect(), key=key) == sorted(ops.versions(mutations).collect(), key=key)


def test_get_rows_by_key_column_and_version(spark):
    m = _m(spark, [("put", 10, "a"), ("put", 20, "b")])
    assert [bytes(r.value) for r in ops.get_rows(m, ["r"]).collect()] == [b"b"]
    assert [bytes(r.value) for r in ops.get_rows(m, ["r"], "cf1", "q", 10).collect()] == [b"a"]
    assert ops.get_rows(m, ["R", " r"]).count() == 0


def test_null_coordinates_are_equal(spark):
    rows = [(0, "r", None, "q", 10, "put", b"a"), (1, "r", None, "q", 20, "delete_column", None),
            (2, "r", "cf1", None, 10, "put", b"b"), (3, "r", "cf1", None, 10, "delete_version", None),
            (4, None, "cf1", "q", 10, "put", b"c"), (5, None, None, None, 10, "delete_row", None),
            (6, "r", None, None, 10, "put", b"d"), (7, "r", None, None, 12, "put", b"e")]
    m = spark.createDataFrame(rows, SCHEMA)
    assert [tuple(r) for r in ops.scan(m).collect()] == [("r", None, None, 12, b"e")]


def test_sync_delta_leads_from_the_old_state_to_the_new(spark, data_root):
    from quarry.operators.ranking import nth_smallest
    m = spark.read.parquet(f"{data_root}/odd/cell_mutations.parquet")
    state = lambda df: {(r.row_key, r.family, r.qualifier): (r.ts_ms, r.value) for r in ops.scan(df).collect()}
    seqs = sorted(r.seq for r in m.select("seq").collect())
    for n in (0, 1, len(seqs) // 3, len(seqs)):
        cut = nth_smallest(m, "seq", n)
        assert cut == (seqs[n - 1] if n else None)
        old = state(m.filter(m.seq <= cut)) if n else {}
        for r in ops.sync_delta(m, cut).collect():
            key = (r.row_key, r.family, r.qualifier)
            if r.change == "set":
                assert old.get(key) != (r.ts_ms, r.value)
                old[key] = (r.ts_ms, r.value)
            else:
                assert (r.change, r.ts_ms, r.value) == ("remove", None, None)
                del old[key]
        assert old == state(m)


def test_second_export_replaces_the_first(spark, sf_dir, data_root, scratch):
    target = f"{scratch}/cells"
    c.cells_export(spark, sf_dir, target)
    second = c.cells_export(spark, f"{data_root}/odd", target)
    assert sorted(second.collect()) == sorted(c.cells_export(spark, f"{data_root}/odd").collect())
