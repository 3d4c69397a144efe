"""Judge text quality without labels.

Simple rules vote good, bad or nothing on every document. The rules overlap and
err, so expectation-maximisation estimates how often each is right from how they
agree over the whole corpus. The resulting posterior labels train a linear
scorer on hashed features, which also judges documents that no rule speaks on.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import stored
from quarry.llm.words import BETWEEN_SPACES, Words, find_words, mixed, text_slices

#: Each rule votes bad beyond the first bound of its measure and good beyond the second.
RULES = {
    "symbols": (0.06, 0.03),
    "capitals": (0.4, 0.15),
    "same_word_again": (0.2, 0.03),
    "repeated_phrases": (0.5, 0.15),
    "long_words": (0.9, 0.8),
    "separators": (0.2, 0.02),
}
GOOD = 0.8
EXPECTED = np.array([[0.35, 0.65], [0.005, 0.995]])  # votes bad and good on bad documents, then on good ones
PRIOR = 20  # documents that the expectation weighs as much as, whatever the size of the corpus
FEATURES = 1 << 12
SAMPLE = 4_000  # documents that the scorer is fitted on
SAMPLE_BYTES = 20_000  # the longest text among them
MIN_WORDS = 8
_PUNCTUATION = np.isin(np.arange(256), np.frombuffer(b"!\"#$%&()*+/:;<=>?@[\\]^_`{|}~", np.uint8))


def _per_row(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[bounds])


def _again(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Whether each word equals the one before, and whether its three-word phrase came earlier in the text."""
    n = len(words.hashes)
    same = np.zeros(n, bool)
    same[1:] = (words.hashes[1:] == words.hashes[:-1]) & (words.rows[1:] == words.rows[:-1])
    phrase = words.hashes * np.uint64(3)
    phrase[:-1] += words.hashes[1:] * np.uint64(5)
    phrase[:-2] += words.hashes[2:] * np.uint64(7)
    repeated = np.ones(n, bool)
    repeated[np.unique(mixed(phrase) ^ mixed(words.rows.astype(np.uint64)), return_index=True)[1]] = False
    return same, repeated


def measures(data: np.ndarray, offsets: np.ndarray, words: Words) -> np.ndarray:
    """The measure of each rule for each row, in the order of ``RULES``."""
    upper, lower = (data >= 0x41) & (data <= 0x5A), (data >= 0x61) & (data <= 0x7A)
    same, repeated = _again(words)
    length = words.ends - words.starts
    share = lambda part, whole: part / np.maximum(whole, 1)
    n_upper, n_words = _per_row(upper, offsets), np.diff(words.first)
    alone = (length == 1) & _PUNCTUATION[data[words.starts]] if len(length) else np.zeros(0, bool)
    return np.stack([
        share(_per_row(_PUNCTUATION[data], offsets), np.diff(offsets)),
        share(n_upper, n_upper + _per_row(lower, offsets)),
        share(_per_row(same, words.first), n_words), share(_per_row(repeated, words.first), n_words),
        share(_per_row(length > 3, words.first), n_words), share(_per_row(alone, words.first), n_words)], axis=1)


def votes(found: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """1 for good, 0 for bad, 2 for no vote. Rules are silent on texts of a few words."""
    bad, good = np.array(list(RULES.values())).T
    cast = np.where(found > bad, 0, np.where(found < good, 1, 2))
    cast[n_words < MIN_WORDS] = 2
    return cast


def features(data: np.ndarray, offsets: np.ndarray, words: Words) -> np.ndarray:
    """Hashed counts of byte pairs and of repetitions, each row scaled to length 1."""
    out = np.zeros((len(offsets) - 1, FEATURES), np.float32)
    same, repeated = _again(words)
    n_words = np.diff(words.first)
    extra = np.stack([_per_row(same, words.first), _per_row(repeated, words.first)], axis=1) / np.maximum(n_words, 1)[:, None]
    pairs = (data[:-1].astype(np.uint32) * np.uint32(40503) + data[1:]) * np.uint32(2654435761) >> np.uint32(32 - 12)
    for k in range(len(out)):
        a, b = offsets[k], offsets[k + 1]
        if b - a > 1:
            out[k] = np.bincount(pairs[a:b - 1], minlength=FEATURES)
            out[k] /= np.linalg.norm(out[k])
    out[:, :2] = extra
    return out


def estimate_accuracies(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote patterns.

    Returns the probability of each rule's bad and good vote, given bad and good
    documents (rule, class, vote), and the posterior probability of good for each
    pattern. Every rule starts from ``EXPECTED``: bad text is bad in few ways at a
    time, so most rules still vote good on it. From there the corpus decides; the
    expectation counts as ``PRIOR`` documents more. A rule's silence tells nothing.
    """
    n_rules, total = patterns.shape[1], counts.sum()
    chances = np.tile(EXPECTED, (n_rules, 1, 1))
    good = GOOD
    for _ in range(rounds):
        odds = np.log(good / (1 - good)) * np.ones(len(patterns))
        for r in range(n_rules):
            ratio = np.append(np.log(chances[r, 1] / chances[r, 0]), 0)
            odds += ratio[patterns[:, r]]
        posterior = 1 / (1 + np.exp(-odds))
        weights = np.stack([1 - posterior, posterior]) * counts
        good = np.clip((weights[1].sum() + GOOD * PRIOR) / (total + PRIOR), 0.01, 0.99)
        for r in range(n_rules):
            seen = np.stack([weights[:, patterns[:, r] == vote].sum(axis=1) for vote in (0, 1)], axis=1)
            drawn = seen + EXPECTED * PRIOR
            chances[r] = drawn / drawn.sum(axis=1, keepdims=True)
    return chances, posterior


def fit_scorer(x: np.ndarray, y: np.ndarray, rounds: int = 200, rate: float = 4.0, decay: float = 1e-5) -> np.ndarray:
    """Logistic regression on soft labels by accelerated gradient steps; the last weight is the bias."""
    y = y.astype(np.float32)
    w, ahead = np.zeros(x.shape[1] + 1, np.float32), np.zeros(x.shape[1] + 1, np.float32)
    for k in range(rounds):
        miss = 1 / (1 + np.exp(-(x @ ahead[:-1] + ahead[-1]))) - y
        step = np.append(x.T @ miss, miss.sum()).astype(np.float32) / max(len(y), 1) + decay * ahead
        new = (ahead - rate * step).astype(np.float32)
        ahead, w = new + np.float32(k / (k + 3)) * (new - w), new
    return w


def _slices(column: pa.Array):
    for k in range(0, len(column), 500):
        for _, data, offsets in text_slices(column.slice(k, 500), 1 << 19):
            yield data, offsets, find_words(data, offsets, BETWEEN_SPACES)


def judge_quality(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Quality of every document: ``key``, ``rule_score`` (posterior of the rules), ``score`` and ``kept``.

    ``score`` is the scorer's probability that the document is good; documents
    of at least 0.5 are kept. The rules and their agreement cover all documents;
    the scorer is fitted on at most ``SAMPLE`` of them, none longer than
    ``SAMPLE_BYTES``.

    Null and empty texts, and texts of fewer than ``MIN_WORDS`` words, say too
    little to be rejected: they are kept with a score of at least 0.5. Repeated
    rows are judged alike; other columns are ignored.
    """
    docs = documents.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    kind = docs.schema["doc"].dataType.simpleString()
    base = 3 ** np.arange(len(RULES))

    def vote(batches):
        for batch in batches:
            codes = [votes(measures(d, o, w), np.diff(w.first)) @ base for d, o, w in _slices(batch.column(0))]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(codes) if codes else [], pa.int64())], ["pattern"])

    found = docs.select("text").mapInArrow(vote, "pattern bigint").groupBy("pattern").count().toPandas()  # 3 ** rules at most
    codes = found["pattern"].to_numpy(np.int64)
    posterior = np.full(3 ** len(RULES), 0.5)
    posterior[codes] = estimate_accuracies(codes[:, None] // base % 3, found["count"].to_numpy(np.float64))[1]

    fitting = docs.filter(F.octet_length("text").between(1, SAMPLE_BYTES)).select("text", F.xxhash64("doc", "text").alias("draw"))
    n = max(1, fitting.count())
    sample = fitting.filter(F.pmod("draw", F.lit(1 << 30)) < int((1 << 30) * min(1.0, SAMPLE / n))).select("text")

    def describe(batches):
        for batch in batches:
            for d, o, w in _slices(batch.column(0)):
                x = features(d, o, w).astype(np.float16)
                y = posterior[votes(measures(d, o, w), np.diff(w.first)) @ base]
                row, at = np.nonzero(x)
                first = np.searchsorted(row, np.arange(len(x) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(y), pa.ListArray.from_arrays(first, pa.array(at.astype(np.int16))),
                     pa.ListArray.from_arrays(first, pa.array(x[row, at].astype(np.float32)))], ["y", "at", "x"])

    rows = stored(sample.mapInArrow(describe, "y double, at array<smallint>, x array<float>"), "quality-sample").toArrow()
    x = np.zeros((len(rows), FEATURES), np.float32)
    for k, (at, values) in enumerate(zip(rows["at"], rows["x"], strict=True)):
        x[k, at.values.to_numpy()] = values.values.to_numpy()
    weights = docs.sparkSession.sparkContext.broadcast(fit_scorer(x, rows["y"].to_numpy()))

    def score(batches):
        w_all = weights.value
        for batch in batches:
            rule, judged = [np.empty(0)], [np.empty(0)]
            for d, o, w in _slices(batch.column(1)):
                n_words = np.diff(w.first)
                rule.append(posterior[votes(measures(d, o, w), n_words) @ base])
                s = 1 / (1 + np.exp(-(features(d, o, w) @ w_all[:-1] + w_all[-1]).astype(np.float64)))
                judged.append(np.where(n_words < MIN_WORDS, np.maximum(s, 0.5), s))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate(rule)), pa.array(np.concatenate(judged))], ["doc", "rule_score", "score"])

    return (docs.mapInArrow(score, f"doc {kind}, rule_score double, score double")
            .select(F.col("doc").alias(key), "rule_score", "score", (F.col("score") >= 0.5).alias("kept")))
