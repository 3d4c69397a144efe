"""Reject bad documents by a readable list of rules that is learnt from labelled ones.

Rules are conjunctions of thresholds on simple measures, such as ``capitals > 0.4``.
They are found by sequential covering: a rule grows by the threshold that helps most
until it covers bad documents only, loses its last conditions again if other documents
don't bear them out, and takes what it covers out of the search for the next one. The
list becomes one conditional expression that Spark evaluates on its own.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import stored
from quarry.llm.words import BETWEEN_SPACES, CODES, Words, find_words, span_hashes, text_slices

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_stutters",
              "n_capitals", "n_marks")
#: What rules may ask for: shares of a text's characters, words and lines.
MEASURES = {
    "words": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "marks": ("n_marks", "word_chars"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "stutters": ("n_stutters", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
}
SAMPLE = 20_000  # labelled documents that rules are learnt from
PHRASE = 8  # words
SURE = 0.9  # the least share of bad documents among those that a rule covers
LEAST = 5  # documents that a rule covers
_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_MARKS = np.isin(np.arange(256), np.frombuffer(b"!?", np.uint8))


class Condition(NamedTuple):
    measure: str
    above: bool
    bound: float


Rule = tuple[Condition, ...]


def _per_row(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[bounds])


def _again(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys another one of their row equals, and which an earlier one equals."""
    order = np.argsort(keys, kind="stable")
    same = (keys[order[1:]] == keys[order[:-1]]) & (rows[order[1:]] == rows[order[:-1]])
    any_, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    any_[order[:-1][same]] = True
    return any_ | later, later


def _repeated_words(words: Words) -> np.ndarray:
    """Whether each word lies in a phrase of ``PHRASE`` words that its row holds twice."""
    n = len(words.hashes) - PHRASE + 1
    if n < 2:
        return np.zeros(len(words.hashes), bool)
    phrase = np.zeros(n, np.uint64)
    for k in range(PHRASE):
        phrase = phrase * np.uint64(0xD6E8FEB86659FD93) + words.hashes[k:k + n]
    whole = np.flatnonzero(words.rows[:n] == words.rows[PHRASE - 1:])
    again = whole[_again(phrase[whole], words.rows[whole])[0]]
    steps = np.zeros(len(words.hashes) + 1, np.int64)
    steps[again] += 1
    steps[again + PHRASE] -= 1
    return np.cumsum(steps[:-1]) > 0


def _lines(data: np.ndarray, offsets: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Lines with a word, and those among them that equal an earlier line, for each row."""
    breaks = np.flatnonzero(data == 0x0A)
    starts = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    starts = starts[starts < len(data)]
    ends = np.append(starts[1:], len(data))
    ends = ends - ((ends > starts) & (data[ends - 1] == 0x0A))
    filled = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[filled], ends[filled]
    rows = np.searchsorted(offsets, starts, "right") - 1
    later = _again(span_hashes(data, starts, ends, CODES), rows)[1]
    n = len(offsets) - 1
    return np.bincount(rows, minlength=n), np.bincount(rows[later], minlength=n)


def count_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """``STATISTICS`` of each row of a slice, one column each."""
    words = find_words(data, offsets, BETWEEN_SPACES, CODES)
    letters = BETWEEN_SPACES[data] & ((data & 0xC0) != 0x80)  # the first byte of each character
    lines, repeated_lines = _lines(data, offsets, words)
    stutters = np.zeros(len(words.hashes), bool)
    stutters[1:] = (words.hashes[1:] == words.hashes[:-1]) & (words.rows[1:] == words.rows[:-1])
    return np.stack([
        np.diff(words.first), _per_row(letters, offsets), _per_row(_SYMBOLS[data], offsets), lines, repeated_lines,
        _per_row(_repeated_words(words), words.first), _per_row(stutters, words.first), _per_row((data >= 0x41) & (data <= 0x5A), offsets),
        _per_row(_MARKS[data], offsets)])


def text_statistics(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document row: ``key`` and ``STATISTICS`` of the whole text.

    Words are what white space (ASCII) separates. Counted are words, their characters
    (code points), characters of ``#*$%&|<>``, lines with a word, such lines that equal
    an earlier one, words in phrases of eight words that occur twice or more in the
    text, words that equal the one before, capitals A-Z, and exclamation and question
    marks. Null is an empty text,
    whose counts are 0. Other columns are ignored.
    """
    docs = documents.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    kind = docs.schema["doc"].dataType.simpleString()

    def count(batches):
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1)):
                found = [pa.array(x) for x in count_statistics(data, offsets)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(offsets) - 1), *found], ["doc", *STATISTICS])

    return docs.mapInArrow(count, f"doc {kind}, " + ", ".join(f"{s} bigint" for s in STATISTICS)).withColumnRenamed("doc", key)


def measure(name: str) -> Column:
    """A measure as an expression over ``STATISTICS``; shares of nothing are 0."""
    part, whole = MEASURES[name]
    return F.col(part).cast("double") if whole is None else F.col(part) / F.greatest(whole, F.lit(1))


def _covered(x: np.ndarray, rule: Rule) -> np.ndarray:
    inside = np.ones(len(x), bool)
    for name, above, bound in rule:
        values = x[:, list(MEASURES).index(name)]
        inside &= (values > bound) if above else (values <= bound)
    return inside


def _best_condition(x: np.ndarray, bad: np.ndarray) -> Condition | None:
    """The threshold that raises the share of bad documents most, few of them counting less than many."""
    best, condition = bad.mean() + 1e-9, None
    for k, name in enumerate(MEASURES):
        order = np.argsort(x[:, k], kind="stable")
        values, hits = x[order, k], np.cumsum(bad[order])
        cuts = np.flatnonzero(values[1:] > values[:-1])
        if not len(cuts):
            continue
        for above in (True, False):
            kept = hits[-1] - hits[cuts] if above else hits[cuts]
            of = len(x) - cuts - 1 if above else cuts + 1
            share = (kept + LEAST * bad.mean()) / (of + LEAST)
            at = int(np.argmax(share))
            if share[at] > best:
                best = share[at]
                condition = Condition(name, above, float(values[cuts[at]] + values[cuts[at] + 1]) / 2)
    return condition


def _grow(x: np.ndarray, bad: np.ndarray) -> Rule:
    rule: Rule = ()
    while bad.any() and not bad.all():
        condition = _best_condition(x, bad)
        if condition is None:
            break
        inside = _covered(x, (condition,))
        rule, x, bad = (*rule, condition), x[inside], bad[inside]
    return rule


def _worth(x: np.ndarray, bad: np.ndarray, rule: Rule) -> float:
    """Share of bad documents among those covered, held back by one that is not."""
    inside = _covered(x, rule)
    return bad[inside].sum() / (inside.sum() + 1)


def learn_rules(x: np.ndarray, bad: np.ndarray) -> list[Rule]:
    """Ordered rules that cover bad documents, from their ``MEASURES`` and labels.

    Every third document is kept from growing rules and prunes them instead. A rule
    is taken if it covers at least ``LEAST`` documents and at least ``SURE`` of them
    are bad, over all that are left and those that pruned it; else the bad documents
    it covers are given up. The list ends when no bad document is left to cover.
    """
    rules: list[Rule] = []
    testing = np.arange(len(x)) % 3 == 2
    while bad[~testing].any():
        rule = _grow(x[~testing], bad[~testing])
        if not rule:
            break
        rule = max((rule[:k] for k in range(1, len(rule) + 1)), key=lambda r: _worth(x[testing], bad[testing], r))
        inside = _covered(x, rule)
        sound = inside.sum() >= LEAST and all(bad[part].sum() >= SURE * part.sum() for part in (inside, inside & testing))
        if sound:
            rules.append(rule)
        left = ~inside if sound else ~(inside & bad)
        x, bad, testing = x[left], bad[left], testing[left]
    return rules


def rejecting_rule(rules: list[Rule]) -> Column:
    """The number, from 1, of the first rule that covers a document, or null: one ordered conditional expression."""
    found = F.lit(None).cast("int")
    for k in range(len(rules), 0, -1):
        covers = F.lit(True)
        for name, above, bound in rules[k - 1]:
            covers &= (measure(name) > bound) if above else (measure(name) <= bound)
        found = F.when(covers, k).otherwise(found)
    return found


def judge_by_rules(documents: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", text: str = "text",
                   least_words: int = 20, most_repeated: int = 30) -> tuple[DataFrame, list[Rule]]:
    """``text_statistics`` with ``base_failed``, ``rule`` and ``kept``, and the rules learnt.

    ``base_failed`` marks texts under ``least_words`` words, or with more than
    ``most_repeated`` percent of them in repeated phrases. Rules are learnt from rows of
    ``labels`` (``key``, ``label``: 1 good, 0 bad): all of them, or about ``SAMPLE``
    drawn by their ids. ``rule`` is the number of the first rule that a document
    meets, and ``kept`` says that it failed neither.

    Labels that are null, or whose key is, teach nothing; without any bad label
    there are no rules. Repeated rows are judged alike.
    """
    found = stored(text_statistics(documents, key, text), "text-statistics")
    repeated = 100 * F.col("n_repeat_words") > most_repeated * F.col("n_words")
    judged = found.withColumn("base_failed", (F.col("n_words") < least_words) | repeated)
    marked = labels.select(F.col(key).alias("_key"), F.col(label).alias("_label")).dropna().dropDuplicates(["_key"])
    share = min(1.0, SAMPLE / max(1, marked.count()))
    drawn = marked.filter(F.pmod(F.xxhash64("_key"), F.lit(1 << 30)) < int(share * (1 << 30)))
    sample = (judged.join(F.broadcast(drawn), F.col(key) == F.col("_key")).dropDuplicates(["_key"])
              .orderBy(F.xxhash64("_key", F.lit(1)), "_key").select(*[measure(m).alias(m) for m in MEASURES], "_label")).toPandas()
    rules = learn_rules(sample[list(MEASURES)].to_numpy(np.float64), sample["_label"].to_numpy() == 0)
    rule = rejecting_rule(rules)
    return judged.withColumn("rule", rule).withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()), rules
