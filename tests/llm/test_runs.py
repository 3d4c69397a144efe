"""Periodic runs against a search of every period."""

import re

import numpy as np
import pytest

from quarry.llm import runs

# Made-up texts.
LOOP = "one two three four five six seven eight nine".split()
TEXTS = [None, "", "  ", "word", "a " * 23, "a " * 24, " ".join(LOOP * 4 + ["end"]), "start\n" + "\n".join(LOOP * 3), " ".join(LOOP * 2),
         "x y " * 20 + "z " * 30, "A a " * 6 + "a a " * 6, "é　b c " * 12, " ".join(LOOP * 4 + ["end"]), "go on " * 30_000]


def plain(words):
    """Runs (start, length, period) with their smallest periods."""
    n, found = len(words), []
    for period in range(1, n // runs.TIMES + 1):
        at = 0
        while at + period < n:
            end = at
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            if end > at and length >= max(runs.SHORTEST, runs.TIMES * period):
                own = words[at:at + length]
                if not any(own[p:] == own[:-p] for p in range(1, period)):
                    found.append((at, length, period))
            at = end + 1
        if found and found[0] == (0, n, found[0][2]):
            return found  # the whole text has one period; longer ones are its multiples
    return sorted(found)


def test_collapse_runs(spark):
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id bigint, text string, runs string").coalesce(1)
    got = {r.doc_id: r for r in runs.collapse_runs(rows).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        want = plain(words)
        dropped = {k for start, length, period in want for k in range(start + period, start + length)}
        assert [tuple(r) for r in got[i].runs] == want
        assert got[i].n_words == len(words)
        assert got[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)
    assert runs.collapse_runs(rows.limit(0)).count() == 0


@pytest.mark.parametrize("seed", range(4))
def test_stretches_keep_every_run(seed):
    random = np.random.default_rng(seed)
    for _ in range(200):
        words = random.integers(0, random.integers(1, 5), random.integers(0, 90)).tolist()
        period = int(random.integers(1, 12))
        words += (words[-period:] * 12)[:int(random.integers(0, 80))] + random.integers(0, 3, 10).tolist() + words[:40]
        hashes = np.array(words, np.uint64) * np.uint64(7919) + np.uint64(3)
        at = np.arange(len(words))
        spans = runs.possible_stretches(runs.Words(hashes, at, at + 1, 0 * at, np.array([0, len(at)])))
        assert sorted((a + at_, length, p) for a, b in spans for at_, length, p in runs.find_runs(words[a:b])) == plain(words)
