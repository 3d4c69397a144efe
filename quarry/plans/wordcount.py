"""Word-count jobs over the stored ``text_lines`` table and over text folders.

The batch job (``run_batch_word_count``) is the classic one: read every text
file under an input folder, split lines on whitespace, count each token with a
map-side combine, and write ``word<TAB>cnt`` lines to an output folder that
must not exist yet. It is also runnable from the command line:

    python -m quarry.plans.wordcount <input folder> <output folder>
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import text
from quarry.session import new_work_dir
from quarry.sources import exports, files
from quarry.sources.tables import read_or_empty, read_table

USAGE = "usage: wordcount <input folder> <output folder>"


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "text_lines")


def land_documents(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write text lines as UTF-8 files, one folder per document, lines in order.

    Range partitioning on (doc_id, line_no) keeps each document's lines
    contiguous and ordered; a very long document is split over several files
    of its folder rather than written by one task.
    """
    (lines.repartitionByRange("doc_id", "line_no").sortWithinPartitions("doc_id", "line_no")
     .select("doc_id", "value").write.mode(mode).partitionBy("doc_id").text(path))


def word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whitespace-token counts of every text line."""
    return text.word_count(_lines(spark, base_dir), "whitespace")


WORD_COUNT_SQL = """
SELECT word, CAST(count(*) AS BIGINT) AS cnt
FROM (SELECT unnest(regexp_extract_all(value, '[^ \\t\\n\\r\\f]+')) AS word FROM text_lines)
GROUP BY word
"""


def document_term_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of each document, weighted down where many documents share them."""
    return text.term_weights(_lines(spark, base_dir))


DOCUMENT_TERM_WEIGHTS_SQL = """
WITH c AS (SELECT doc_id, word, CAST(count(*) AS BIGINT) AS cnt
           FROM (SELECT doc_id, unnest(regexp_extract_all(value, '[^ \\t\\n\\r\\f]+')) AS word FROM text_lines) GROUP BY ALL),
d AS (SELECT word, CAST(count(*) AS BIGINT) AS docs FROM c GROUP BY word)
SELECT doc_id, word, cnt, docs, cnt * ln((SELECT count(DISTINCT doc_id) FROM text_lines) / docs) AS weight
FROM c JOIN d USING (word)
"""


def normalized_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of lower-cased ASCII word-character tokens."""
    return text.word_count(_lines(spark, base_dir), "normalized")


NORMALIZED_WORD_COUNT_SQL = """
SELECT word, CAST(count(*) AS BIGINT) AS cnt
FROM (SELECT unnest(regexp_extract_all(lower(value), '[a-z0-9_]+')) AS word FROM text_lines)
GROUP BY word
"""


def tokenize_whitespace(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per whitespace token: doc_id, line_no, pos, word."""
    return text.tokenize(_lines(spark, base_dir), "whitespace", keep=("doc_id", "line_no")).select(
        "doc_id", "line_no", F.col("pos").cast("int").alias("pos"), "word")


TOKENIZE_WHITESPACE_SQL = """
SELECT doc_id, line_no, CAST(unnest(range(0, len(t))) AS INTEGER) AS pos, unnest(t) AS word
FROM (SELECT doc_id, line_no, regexp_extract_all(value, '[^ \\t\\n\\r\\f]+') AS t FROM text_lines)
"""

# Single-space split with String.split rules: '' gives [''], trailing empties dropped.
SPACE_SPLIT_SQL = """
CASE WHEN value = '' THEN ['']
     WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
     ELSE string_split(rtrim(value, ' '), ' ') END
"""


def tokenize_space(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per single-space token: doc_id, line_no, pos, word."""
    return text.tokenize(_lines(spark, base_dir), "space", keep=("doc_id", "line_no")).select(
        "doc_id", "line_no", F.col("pos").cast("int").alias("pos"), "word")


TOKENIZE_SPACE_SQL = f"""
SELECT doc_id, line_no, CAST(unnest(range(0, len(t))) AS INTEGER) AS pos, unnest(t) AS word
FROM (SELECT doc_id, line_no, {SPACE_SPLIT_SQL} AS t FROM text_lines)
"""


def ranked_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Single-space word counts by count descending, saved as '(word,cnt)' lines in order."""
    ranked = text.ranked_word_count(_lines(spark, base_dir), "space")
    work = new_work_dir(spark, "ranked")
    files.pair_text_sink(ranked, f"{work}/pairs", style="tuple", order_by=["pos"])
    return ranked


RANKED_WORD_COUNT_SQL = f"""
SELECT row_number() OVER (ORDER BY cnt DESC, word ASC) AS pos, word, cnt FROM (
  SELECT word, CAST(count(*) AS BIGINT) AS cnt
  FROM (SELECT unnest({SPACE_SPLIT_SQL}) AS word FROM text_lines) GROUP BY word)
"""


def run_batch_word_count(spark: SparkSession, input_path: str | None, output_path: str | None) -> None:
    """Read text files under ``input_path``, count whitespace tokens, write word<TAB>cnt lines.

    Raises ``SystemExit(2)`` with a usage message when a path is missing, and
    refuses an existing output folder.
    """
    if not input_path or not output_path:
        print(USAGE, file=sys.stderr)
        raise SystemExit(2)
    lines = files.text_scan(spark, input_path)
    counts = text.word_count(lines, "whitespace")
    files.pair_text_sink(counts, output_path, style="tab", mode="errorifexists")


def read_pairs(spark: SparkSession, path: str, style: str = "tab") -> DataFrame:
    """Parse pair lines written by ``pair_text_sink`` back into word, cnt."""
    lines = spark.read.format("text").load(path)
    if style == "tab":
        pat = r"(?s)\A(.*)\t([0-9]+)\z"
    elif style == "tuple":
        pat = r"(?s)\A\((.*),([0-9]+)\)\z"
    else:
        pat = r"(?s)\A(.*) ([0-9]+)\z"
    return lines.select(F.regexp_extract("value", pat, 1).alias("word"),
                        F.regexp_extract("value", pat, 2).cast("bigint").alias("cnt"))


def batch_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole batch job: land the text lines as files, count, write, read the output back."""
    work = new_work_dir(spark, "wordcount")
    files.write_lines(_lines(spark, base_dir), f"{work}/input", order_by=("doc_id", "line_no"))
    run_batch_word_count(spark, f"{work}/input", f"{work}/output")
    return read_pairs(spark, f"{work}/output", "tab")


BATCH_WORD_COUNT_SQL = WORD_COUNT_SQL


def pair_text_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts written in the tab, tuple and space pair styles and read back."""
    counts = text.word_count(_lines(spark, base_dir), "whitespace")
    work = new_work_dir(spark, "pairs")
    files.pair_text_sink_styles(counts, f"{work}/pairs")
    out = None
    for style in files.PAIR_STYLES:
        styled = _styled_lines(read_or_empty(spark, f"{work}/pairs/style={style}", "value string", "text"), style)
        out = styled if out is None else out.unionByName(styled)
    return out


def _styled_lines(lines: DataFrame, style: str) -> DataFrame:
    pat = {"tab": r"(?s)\A(.*)\t[0-9]+\z", "tuple": r"(?s)\A\((.*),[0-9]+\)\z", "space": r"(?s)\A(.*) [0-9]+\z"}[style]
    return lines.select(F.lit(style).alias("style"), F.regexp_extract("value", pat, 1).alias("word"),
                        F.col("value").alias("line"))


PAIR_TEXT_SINK_SQL = f"""
WITH c AS ({WORD_COUNT_SQL})
SELECT 'tab' AS style, word, word || chr(9) || CAST(cnt AS VARCHAR) AS line FROM c
UNION ALL SELECT 'tuple', word, '(' || word || ',' || CAST(cnt AS VARCHAR) || ')' FROM c
UNION ALL SELECT 'space', word, word || ' ' || CAST(cnt AS VARCHAR) FROM c
"""


def text_line_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land one file per document and read the folder back as one row per line."""
    work = new_work_dir(spark, "textscan")
    exports.write_documents(_lines(spark, base_dir), f"{work}/docs")
    return files.text_scan(spark, f"{work}/docs")


# Lines of the landed files: each value plus LF, cut at CRLF, CR or LF, no row after the last terminator.
TEXT_LINE_SCAN_SQL = """
WITH x AS (
  SELECT string_split(replace(replace(value || chr(10), chr(13) || chr(10), chr(10)), chr(13), chr(10)), chr(10)) AS p
  FROM text_lines)
SELECT unnest(p[1:len(p) - 1]) AS value FROM x
"""


def document_file_export(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Whole export job: every document as one named text file in ``target`` (default: a fresh folder), and their digests."""
    target = target or f"{new_work_dir(spark, 'documents')}/export"
    exports.write_documents(_lines(spark, base_dir), target)
    return exports.file_digests(spark, target)


# Files doc-<doc_id>.txt hold the document's values in order, each followed by LF.
DOCUMENT_FILE_EXPORT_SQL = """
SELECT 'doc-' || doc_id || '.txt' AS file_name, CAST(strlen(body) AS BIGINT) AS size, sha256(body) AS sha256
FROM (SELECT doc_id, string_agg(value || chr(10), '' ORDER BY line_no) AS body FROM text_lines GROUP BY doc_id)
"""


def main(argv: list[str] | None = None) -> None:
    argv = sys.argv[1:] if argv is None else argv
    if len(argv) != 2:
        print(USAGE, file=sys.stderr)
        raise SystemExit(2)
    from quarry.session import build_session
    spark = build_session(app_name="wordcount")
    run_batch_word_count(spark, argv[0], argv[1])


if __name__ == "__main__":
    main()
