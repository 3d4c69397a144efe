"""Command-line jobs.

    python -m quarry wordcount <input folder> <output folder>
    python -m quarry export-cells <mutation table> <output folder> [--now-ms N] [--lookback-ms N]
    python -m quarry keyword-report <click log table> <output folder> [--top N]
    python -m quarry ingest <raw line table> <output folder> [--seed S] [--fraction F]

``wordcount`` counts whitespace tokens of every text file under the input and
writes word<TAB>count lines to a new output folder. ``export-cells`` writes one
escaped text line per retained version of one column written in the lookback
window before the clock, to a new output folder. ``keyword-report`` writes
the most frequent keywords of the cleaned click log as a table and as a chart
file of {x, y, s} records. ``ingest`` draws the repeatable sample of raw log
lines (file_name, line_no, value), parses them, adds the hour parts, drops
blank users and keywords and writes the extended log, partitioned by hour.
"""

from __future__ import annotations

import argparse
import sys
import time


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="quarry")
    sub = p.add_subparsers(dest="command", required=True)
    wc = sub.add_parser("wordcount")
    wc.add_argument("input")
    wc.add_argument("output")
    ex = sub.add_parser("export-cells")
    ex.add_argument("mutations")
    ex.add_argument("output")
    ex.add_argument("--now-ms", type=int, default=None)
    ex.add_argument("--lookback-ms", type=int, default=259_200_000)
    ex.add_argument("--family", default="cf1")
    ex.add_argument("--qualifier", default="keyword")
    rp = sub.add_parser("keyword-report")
    rp.add_argument("log")
    rp.add_argument("output")
    rp.add_argument("--top", type=int, default=10)
    ig = sub.add_parser("ingest")
    ig.add_argument("lines")
    ig.add_argument("output")
    ig.add_argument("--seed", default="42")
    ig.add_argument("--fraction", type=float, default=0.5)
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    from quarry import schemas
    from quarry.operators import cells, searchlog
    from quarry.plans.wordcount import run_batch_word_count
    from quarry.session import build_session
    from quarry.sources import files

    spark = build_session(master="local[*]", app_name=f"quarry-{args.command}")
    if args.command == "wordcount":
        run_batch_word_count(spark, args.input, args.output)
    elif args.command == "export-cells":
        now_ms = args.now_ms if args.now_ms is not None else int(time.time() * 1000)
        mutations = spark.read.schema(schemas.CELL_MUTATIONS).parquet(args.mutations)
        kept = cells.version_scan(mutations, args.family, args.qualifier, now_ms, args.lookback_ms)
        cells.export_lines(kept).write.mode("errorifexists").text(args.output)
    elif args.command == "keyword-report":
        log = spark.read.schema(schemas.QUERY_LOG).parquet(args.log)
        top = searchlog.top_keywords(searchlog.drop_blank_keys(log), args.top)
        top.write.mode("errorifexists").parquet(f"{args.output}/top")
        stored = spark.read.parquet(f"{args.output}/top").orderBy("pos")
        files.write_chart_series(files.chart_series(stored, "heat"), f"{args.output}/chart")
    elif args.command == "ingest":
        from quarry.plans.warehouse import PARTITION_COLUMNS, prepare_log
        lines = spark.read.schema(schemas.LOG_LINES).parquet(args.lines)
        extended = prepare_log(lines, seed=args.seed, fraction=args.fraction)
        (extended.hint("rebalance", *PARTITION_COLUMNS).write.mode("errorifexists")
         .partitionBy(*PARTITION_COLUMNS).parquet(args.output))
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
