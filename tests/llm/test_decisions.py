"""Text statistics against plain Python, and rules on documents of known quality."""

import re
from collections import Counter

import numpy as np
import pytest

from quarry.llm import decisions

WORDS = "amber birch cedar delta ember fjord grove heath inlet jetty knoll ledge marsh notch oasis plain quarry ridge".split()
PHRASE = "a phrase of exactly eight words stands here"
# Made-up texts.
TEXTS = [None, "", " \n ", "one", "a b\na b\n\n\na b\r\nc", f"{PHRASE} x {PHRASE}\n{PHRASE}", "é　ü #1 <b>|&\tA! B?", "x " * 30,
         f"{PHRASE} and", f"{PHRASE} and", "go go go stop " * 9_000]


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    phrases = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    times = Counter(phrases)
    again = {i + k for i, phrase in enumerate(phrases) if times[phrase] > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)),
            len(again), sum(a == b for a, b in zip(words, words[1:])), len(re.findall("[A-Z]", text)), len(re.findall("[!?]", text)))


def test_text_statistics(spark):
    rows = spark.createDataFrame([(i, t, 7) for i, t in enumerate(TEXTS)], "doc_id bigint, text string, n_words int").coalesce(1)
    got = {r[0]: tuple(r[1:]) for r in decisions.text_statistics(rows).collect()}
    assert got == {i: plain(t) for i, t in enumerate(TEXTS)}


@pytest.fixture(scope="module")
def corpus(spark):
    """Good prose, and two kinds of bad texts: full of marks or of capitals. Made up."""
    random = np.random.default_rng(8)
    rows = []
    for i in range(400):
        words = random.choice(WORDS, 60).tolist()
        if i % 8 == 0:
            words = [w + "$$" for w in words]
        elif i % 8 == 1:
            words = [w.upper() for w in words]
        rows.append((i, " ".join(words), i % 8 > 1))
    return rows


def test_rules_judge_documents_they_have_not_seen(spark, corpus):
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in corpus] + [(900, None, "x"), (901, "short", "x")],
                                 "doc_id bigint, text string, rule string")
    labels = spark.createDataFrame([(i, int(good)) for i, _, good in corpus if i < 200] + [(None, 0), (5, None), (3, 1)],
                                   "doc_id bigint, quality int")
    judged, rules = decisions.judge_by_rules(docs, labels)
    got = {r.doc_id: r for r in judged.collect()}
    assert all(got[i].kept == good and not got[i].base_failed for i, _, good in corpus)
    assert got[900].base_failed and got[901].base_failed and not got[900].kept
    assert {c.measure for rule in rules for c in rule} <= set(decisions.MEASURES) and len(rules) == 2


def test_no_rules_without_bad_labels(spark, corpus):
    docs = spark.createDataFrame([(i, t) for i, t, _ in corpus[:50]], "doc_id bigint, text string")
    for labels in ([], [(i, 1) for i in range(50)]):
        judged, rules = decisions.judge_by_rules(docs, spark.createDataFrame(labels, "doc_id bigint, quality int"))
        assert rules == [] and judged.filter("kept").count() == 50
    assert decisions.judge_by_rules(docs.limit(0), spark.createDataFrame([], "doc_id bigint, quality int"))[0].count() == 0
