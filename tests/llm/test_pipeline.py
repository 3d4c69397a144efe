"""Stages of the corpus pipeline on small made-up documents with clashing column names."""

import numpy as np
import pytest

import corpus_pipeline as pipeline

WORDS = "amber birch cedar delta ember fjord grove heath inlet jetty knoll ledge marsh notch oasis plain quarry ridge".split()
COLUMNS = "doc_id bigint, text string, source string, n_chars bigint, n_removed int, repetition string, decision string, kept boolean"


def prose(seed, n):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture()
def run(spark, scratch):
    """Applies a stage to texts by id; returns the ids and texts it leaves."""
    def apply(stage, texts, benchmark=()):
        spark.createDataFrame([(f"b{i}", t) for i, t in enumerate(benchmark)], "item_id string, text string").write.parquet(
            f"{scratch}/benchmark.parquet")
        rows = [(i, t, f"s{k % 2}", len(t or ""), 1, "x", "y", False) for k, (i, t) in enumerate(texts)]
        docs = spark.createDataFrame(rows, COLUMNS)
        found = stage(spark, docs, scratch)
        assert found.columns == docs.columns or stage is pipeline.mix
        return sorted(((r.doc_id, r.text) for r in found.collect()), key=str)
    return apply


def test_keep_good(run):
    good = [(i, prose(i, 60)) for i in range(30)] + [(40, None), (41, ""), (None, prose(50, 60))]
    junk = [(100 + i, "BUY NOW!!! " * 40) for i in range(4)]
    assert run(pipeline.keep_good, good + junk) == sorted(good, key=str)


def test_drop_near_copies(run):
    base = prose(1, 200)
    kept = [(1, base), (4, prose(2, 200)), (5, None), (6, ""), (7, "")]
    assert run(pipeline.drop_near_copies, kept + [(2, base), (3, base + " more"), (1, base)]) == sorted(kept, key=str)


def test_cut_repeats(run):
    passage = prose(3, 30)
    whole = [(1, passage), (4, None), (5, ""), (None, prose(4, 30))]
    found = run(pipeline.cut_repeats, whole + [(2, f"unlike {passage} others"), (3, passage)])
    assert found == sorted(whole + [(2, "unlike  others")], key=str)


def test_drop_contaminated(run):
    item = prose(7, 15)
    kept = [(1, prose(8, 50)), (3, None), (4, ""), (None, "word")]
    assert run(pipeline.drop_contaminated, kept + [(2, f"{prose(9, 20)} {item}")], [item]) == sorted(kept, key=str)


def test_mix(run):
    texts = [(i, prose(i, 50)) for i in range(40)] + [(50, None), (51, "")]
    taken = run(pipeline.mix, texts)
    assert {i for i, _ in taken} <= set(range(40)) and 55 <= len(taken) <= 62
