"""Column expressions and sinks on small rows built here, odd values included."""

import os

from quarry.functions.values import is_present_key, strict_int, time_parts


def test_strict_int(spark):
    values = ["7", "-3", "007", "2147483647", "2147483648", "-2147483648", " 7", "7 ", "+5", "1e3",
              "3.5", "abc", "", "-", "7\n", "٧", None]
    want = [7, -3, 7, 2147483647, None, -2147483648, None, None, None, None,
            None, None, None, None, None, None, None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: r.p for r in df.select("i", strict_int("v").alias("p")).collect()}
    assert [got[i] for i in range(len(values))] == want


def test_time_parts(spark):
    rows = [("20240102131415",), ("2024010213",), ("202401021",), ("",), ("2024x10213",), (None,),
            ("99991399",)]
    df = spark.createDataFrame(rows, "ts string")
    got = [tuple(r) for r in df.select(*time_parts("ts")).collect()]
    assert got == [(2024, 1, 2, 13), (2024, 1, 2, 13), (2024, 1, 2, None), (None, None, None, None),
                   (2024, None, 2, 13), (None, None, None, None), (9999, 13, 99, None)]


def test_blank_keys(spark):
    values = [None, "", " ", "  ", "\t", "　", " a", "a"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.k for r in df.select(is_present_key("v").alias("k")).collect()]
    assert got == [False, False, False, True, True, True, True, True]


def test_command_line_usage_errors():
    import subprocess
    import sys
    for args in (["wordcount", "only-one"], ["export-cells"], []):
        done = subprocess.run([sys.executable, "-m", "quarry", *args], capture_output=True, text=True)
        assert done.returncode == 2 and "usage" in done.stderr


def test_scale_settings_cover_the_input():
    from quarry.session import scale_settings
    big = scale_settings(100 * 2 ** 40, 8000)
    assert int(big["spark.sql.shuffle.partitions"]) * (256 << 20) >= 100 * 2 ** 40
    small = scale_settings(10 << 20, 8)
    assert small["spark.sql.shuffle.partitions"] == "24"


def test_delimited_scan_with_any_schema(spark, scratch):
    import os
    from pyspark.sql import types as T
    from quarry.sources.delimited import read_delimited
    os.makedirs(f"{scratch}/d")
    # Made-up pipe-separated rows with a missing field, a null marker and bad numbers.
    with open(f"{scratch}/d/a.txt", "w", encoding="utf-8") as fh:
        fh.write("x|12|1.5\n|NA|abc\ny|99999999999|\nz\n")
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("n", T.LongType()),
                           T.StructField("v", T.DoubleType())])
    got = sorted(read_delimited(spark, f"{scratch}/d", schema, sep="|", null_marker="NA").collect(),
                 key=lambda r: r.name)
    assert [tuple(r) for r in got] == [("", None, None), ("x", 12, 1.5), ("y", 99999999999, None), ("z", None, None)]
