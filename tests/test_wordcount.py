"""Word-count jobs, tokenizers and pair sinks."""

import pytest

from compare import assert_same, duck
from quarry.operators import text
from quarry.plans import wordcount as wc

CASES = [
    (wc.word_count, wc.WORD_COUNT_SQL),
    (wc.normalized_word_count, wc.NORMALIZED_WORD_COUNT_SQL),
    (wc.tokenize_whitespace, wc.TOKENIZE_WHITESPACE_SQL),
    (wc.tokenize_space, wc.TOKENIZE_SPACE_SQL),
    (wc.ranked_word_count, wc.RANKED_WORD_COUNT_SQL),
    (wc.batch_word_count, wc.BATCH_WORD_COUNT_SQL),
    (wc.pair_text_sink, wc.PAIR_TEXT_SINK_SQL),
    (wc.text_line_scan, wc.TEXT_LINE_SCAN_SQL),
    (wc.document_term_weights, wc.DOCUMENT_TERM_WEIGHTS_SQL),
    (wc.document_file_export, wc.DOCUMENT_FILE_EXPORT_SQL),
]


@pytest.mark.parametrize("base", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, base, job, sql):
    base_dir = f"{data_root}/{base}"
    assert_same(job(spark, base_dir), duck(base_dir), sql)


TOKEN_CASES = [
    # (line, whitespace tokens, single-space tokens)
    ("", [], [""]),
    (" ", [], []),
    (" a", ["a"], ["", "a"]),
    ("a  b  ", ["a", "b"], ["a", "", "b"]),
    ("a\tb", ["a", "b"], ["a\tb"]),
    ("a \n", ["a"], ["a", "\n"]),
    ("a\x0bb", ["a\x0bb"], ["a\x0bb"]),
    ("a　b", ["a　b"], ["a　b"]),
    ("x\fy\rz", ["x", "y", "z"], ["x\fy\rz"]),
]


def test_ranked_small_text(spark):
    lines = ["red fox sees red barn", "fox runs", "red barn door"]
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    ranked = [tuple(r) for r in text.ranked_word_count(df).collect()]
    assert sorted(ranked) == [(1, "red", 3), (2, "barn", 2), (3, "fox", 2), (4, "door", 1), (5, "runs", 1), (6, "sees", 1)]
    mixed = spark.createDataFrame([("Tea tea TEA, crème_2",)], "value string")
    norm = {r.word: r.cnt for r in text.word_count(mixed, "normalized").collect()}
    assert norm == {"tea": 3, "cr": 1, "me_2": 1}


def test_batch_job_refuses_existing_output_and_missing_args(spark, scratch):
    df = spark.createDataFrame([("a b a",)], "value string")
    df.write.text(f"{scratch}/in")
    wc.run_batch_word_count(spark, f"{scratch}/in", f"{scratch}/out")
    assert sorted(tuple(r) for r in wc.read_pairs(spark, f"{scratch}/out").collect()) == [("a", 2), ("b", 1)]
    with pytest.raises(Exception):
        wc.run_batch_word_count(spark, f"{scratch}/in", f"{scratch}/out")
    with pytest.raises(SystemExit):
        wc.run_batch_word_count(spark, f"{scratch}/in", None)


def test_case_and_single_spaces(spark):
    df = spark.createDataFrame([("Oak  oak elm",), ("elm ash ",)], "value string")
    assert {r.word: r.cnt for r in text.word_count(df).collect()} == {"Oak": 1, "oak": 1, "elm": 2, "ash": 1}
    assert {r.word: r.cnt for r in text.word_count(df, "space").collect()} == {"Oak": 1, "": 1, "oak": 1, "elm": 2, "ash": 1}


def test_term_weights_count_documents_without_tokens(spark):
    import math
    lines = spark.createDataFrame([(1, "a b a"), (1, "a"), (2, "a"), (3, " "), (3, "")], "doc_id bigint, value string")
    got = {(r.doc_id, r.word): (r.cnt, r.docs, round(r.weight, 12)) for r in text.term_weights(lines).collect()}
    assert got == {(1, "a"): (3, 2, round(3 * math.log(1.5), 12)), (1, "b"): (1, 1, round(math.log(3), 12)), (2, "a"): (1, 2, round(math.log(1.5), 12))}
