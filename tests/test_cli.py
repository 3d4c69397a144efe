"""The command-line jobs, run as separate processes on the smallest tables."""

import json
import os
import subprocess
import sys

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _run(*args):
    env = dict(os.environ, PYTHONPATH=REPO + os.pathsep + os.environ.get("PYTHONPATH", ""))
    done = subprocess.run([sys.executable, "-m", "quarry", *args], capture_output=True, text=True, env=env,
                          timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]


def test_export_and_report_commands(spark, data_root, scratch):
    from quarry.operators import cells, searchlog
    base = f"{data_root}/sf0.001"
    _run("export-cells", f"{base}/cell_mutations.parquet", f"{scratch}/export", "--now-ms", "1706486400000")
    got = sorted(r.value for r in spark.read.text(f"{scratch}/export").collect())
    mutations = spark.read.parquet(f"{base}/cell_mutations.parquet")
    want = sorted(r.line for r in cells.export_lines(
        cells.version_scan(mutations, "cf1", "keyword", 1706486400000)).collect())
    assert got == want

    _run("keyword-report", f"{base}/query_log.parquet", f"{scratch}/report", "--top", "5")
    chart = json.loads("".join(r.value for r in spark.read.text(f"{scratch}/report/chart").collect()))
    log = spark.read.parquet(f"{base}/query_log.parquet")
    top = searchlog.top_keywords(searchlog.drop_blank_keys(log), 5).collect()
    assert [(c["x"], c["y"], c["s"]) for c in chart] == [(r.keyword, r.cnt, "heat") for r in top]


def test_wordcount_command(spark, scratch):
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/a.txt", "w", encoding="utf-8") as fh:
        fh.write("hello world\ndog fish\nhello\n")
    _run("wordcount", f"{scratch}/in", f"{scratch}/out")
    lines = sorted(r.value for r in spark.read.text(f"{scratch}/out").collect())
    assert lines == ["dog\t1", "fish\t1", "hello\t2", "world\t1"]
