"""Ingest, sampling, quarantine, external table and partitioned-load jobs."""

import pytest
from quarry.operators import sampling
from quarry.plans import reports as r


def test_delimited_edge_lines(spark):
    from quarry.sources.delimited import parse_log_lines, quarantine_log_lines
    # Deliberately malformed log lines, made up for the test.
    raw = [
        ("f", 1, '20240101\tu1\t"quoted\t7\t2\turl\r'),
        ("f", 2, ""),
        ("f", 3, "t\t\\N\t\t abc\t\t"),
        ("f", 4, "t\tu\tk\t99999999999\t-3\tx\textra"),
        ("f", 5, "t\tu\tk\t+5\t1e3"),
    ]
    df = spark.createDataFrame(raw, "file_name string, line_no long, value string")
    got = {r.line_no: r for r in parse_log_lines(df, keep=("line_no",)).collect()}
    assert got[1].keyword == '"quoted' and got[1].rank == 7 and got[1].url == "url\r"
    assert got[2].ts == "" and got[2].uid is None and got[2].rank is None
    assert got[3].uid is None and got[3].keyword == "" and got[3].rank is None and got[3].url == ""
    assert got[4].rank is None and got[4].click_order == -3 and got[4].url == "x"
    assert got[5].rank is None and got[5].click_order is None and got[5].url is None
    reasons = {r.line_no: r.reason for r in quarantine_log_lines(df).collect()}
    assert reasons == {2: "field_count", 3: "bad_rank", 4: "field_count", 5: "field_count"}


def test_sample_is_independent_of_partitioning(spark, sf_dir):
    log = spark.read.parquet(f"{sf_dir}/query_log.parquet")
    a = sampling.seeded_sample(log, "42", ("line_no",), n=1234)
    b = sampling.seeded_sample(log.repartition(7), "42", ("line_no",), n=1234)
    ids_a = sorted(r.line_no for r in a.select("line_no").collect())
    ids_b = sorted(r.line_no for r in b.select("line_no").collect())
    assert len(ids_a) == 1234 and ids_a == ids_b


def test_sample_refines_large_prefixes(spark, sf_dir, monkeypatch):
    # Force the prefix descent even on small input and compare with a plain sort.
    monkeypatch.setattr(sampling, "SORT_LIMIT", 2)
    log = spark.read.parquet(f"{sf_dir}/query_log.parquet")
    got = sorted(r.line_no for r in sampling.seeded_sample(log, "7", ("line_no",), n=5000).collect())
    want = sorted(r.line_no for r in log.withColumn("k", sampling.seeded_key("7", "line_no"))
                  .orderBy("k", "line_no").limit(5000).collect())
    assert got == want


def test_deduplicated_log_holds_no_more_copies(spark, data_root):
    from quarry.operators import searchlog
    log = spark.read.parquet(f"{data_root}/odd/query_log.parquet")
    once = searchlog.distinct_records(log)
    assert once.agg({"copies": "sum"}).first()[0] == log.count()
    twice = searchlog.distinct_records(once)
    assert twice.columns == once.columns and twice.filter("copies > 1").isEmpty()
    assert sorted(twice.drop("copies").collect(), key=str) == sorted(once.drop("copies").collect(), key=str)
