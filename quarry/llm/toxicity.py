"""Score texts for toxicity with a string-kernel support vector machine.

Insults are inflected, and letters are put between theirs, so words are compared
by the letter triples they share as subsequences: gaps inside a triple lower its
weight. Insults spelled letter by letter, or with a letter in every gap, are read as
words as well. A Nyström map turns the kernel to a few landmark words into features for a
linear machine. A text is as toxic as its worst word. Labels belong to whole
texts: the machine is first taught the words that mark toxic samples, then in
turn the worst word of each toxic sample against the worst of the clean ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import BETWEEN_SPACES, Words, find_words, span_hashes, text_slices

GAP = 0.6  # weight of a triple for each byte between its letters
#: The letters of a triple lie at 0 and these distances.
TRIPLES = ((1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 4))
LANDMARKS = 160
LEAST = 0.4  # weaker similarities count as none
WORD = 32  # bytes; longer words are compared piece by piece
SPREAD = 7  # letters of the shortest word that may have one put into every gap
SAMPLE = 2_000  # labelled documents of each class that the machine is fitted on
SAMPLE_BYTES = 20_000  # the longest text among them

_codes = np.zeros(256, np.int32)
_codes[0x30:0x3A] = 27
_codes[0x61:0x7B] = np.arange(1, 27)
_codes[0x41:0x5B] = np.arange(1, 27)
_codes[0x80:] = 28 + np.arange(128) % 36
_WEIGHTS = np.array([GAP ** (last - 2) for _, last in TRIPLES], np.float32)


def join_letters(data: np.ndarray, words: Words, before: np.ndarray) -> Words:
    """Words with each run of single letters as one word; ``before`` counts the letters before each byte."""
    alone = before[words.ends] - before[words.starts] == 1
    begins = np.ones(len(alone), bool)
    begins[1:] = ~(alone[1:] & alone[:-1] & (words.rows[1:] == words.rows[:-1]))
    at = np.flatnonzero(begins)
    last = np.append(at[1:], len(alone))[:len(at)] - 1
    starts, ends, hashes = words.starts[at], words.ends[last], words.hashes[at]
    longer = last > at
    hashes[longer] = span_hashes(data, starts[longer], ends[longer])
    return Words(hashes, starts, ends, words.rows[at], np.searchsorted(at, words.first))


def without_inserted(letters: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Adds every second letter of longer words as a word of its own, which undoes a letter put into every gap."""
    sizes = (letters > 0).sum(axis=1) - 2
    long = np.flatnonzero(sizes >= SPREAD)
    closed = np.zeros((len(long), letters.shape[1]), letters.dtype)
    closed[:, 0] = letters[long, 0]
    closed[:, 1:WORD // 2 + 2] = letters[long, 1:WORD + 2:2]
    closed[np.arange(len(long)), (sizes[long] + 1) // 2 + 1] = letters[long, 0]
    number = np.full(len(letters), -1)
    number[long] = len(letters) + np.arange(len(long))
    also = places[number[places[:, 1]] >= 0]
    return np.vstack([letters, closed]), np.vstack([places, np.stack([also[:, 0], number[also[:, 1]]], axis=1)])


def word_letters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct words as rows of letter codes, and the row of ``offsets`` and word of each place they stand at.

    Punctuation is left out of words, and letters that stand alone one after another
    are one word. Returns (letters, pairs of text and word).
    """
    codes = _codes[data]
    before = np.concatenate(([0], np.cumsum(codes > 0)))
    words = join_letters(data, find_words(data, offsets, BETWEEN_SPACES), before)
    _, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
    starts, sizes = before[words.starts[first]], before[words.ends[first]] - before[words.starts[first]]
    letters = codes[codes > 0]
    pieces = np.maximum(1, -(-(sizes - WORD // 2) // (WORD // 2)))  # overlapping halves of long words
    word = np.repeat(np.arange(len(first)), pieces)
    part = np.arange(len(word)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    begin = starts[word] + part * (WORD // 2)
    left = np.minimum(starts[word] + sizes[word] - begin, WORD)
    at = np.arange(WORD + 2)
    table = np.zeros((len(word), WORD + 6), np.int32)
    inside = (at[None, :WORD] < left[:, None])
    table[:, 1:WORD + 1][inside] = letters[(begin[:, None] + at[None, :WORD])[inside]]
    table[:, 0] = 63  # words begin and end with a mark
    table[np.arange(len(word)), left + 1] = 63
    places = np.unique(words.rows * np.int64(len(first) + 1) + which) if len(which) else np.empty(0, np.int64)
    text, of = places // (len(first) + 1), places % (len(first) + 1)
    piece_first = np.cumsum(pieces) - pieces
    many = pieces[of] if len(of) else np.empty(0, np.int64)
    shift = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
    return table, np.stack([np.repeat(text, many), np.repeat(piece_first[of] if len(of) else many, many) + shift], axis=1)


def triples(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes and weights of the letter triples of each word (0 and 0 where a triple passes the word's end)."""
    width = letters.shape[1] - 4
    codes = np.stack([(letters[:, :width] << 12) | (letters[:, a:a + width] << 6) | letters[:, b:b + width] for a, b in TRIPLES], axis=2)
    there = np.stack([(letters[:, b:b + width] > 0) & (letters[:, :width] > 0) for _, b in TRIPLES], axis=2)
    weights = np.where(there, _WEIGHTS, np.float32(0))
    return np.where(there, codes, 0).reshape(len(letters), -1), weights.reshape(len(letters), -1)


class Machine:
    """The landmarks, the kernel to them and the linear machine on top."""

    def __init__(self, landmarks: np.ndarray):
        codes, weights = triples(landmarks)
        used = np.unique(codes[weights > 0])
        joined = (landmarks[:, :-2] << 12) | (landmarks[:, 1:-1] << 6) | landmarks[:, 2:]
        self.joined = np.zeros(1 << 18, bool)  # triples without gaps; words that have none of them are unlike all landmarks
        self.joined[joined[landmarks[:, 2:] > 0]] = True
        self.place = np.full(1 << 18, len(used), np.int32)
        self.place[used] = np.arange(len(used))
        table = np.zeros((len(used) + 1, len(landmarks)), np.float32)
        np.add.at(table, (self.place[codes], np.arange(len(landmarks))[:, None]), weights)
        table[-1] = 0
        self.table = table / np.sqrt((weights ** 2).sum(axis=1))
        gram = self.kernel(landmarks)
        values, vectors = np.linalg.eigh((gram + gram.T) / 2)
        good = values > 1e-3
        self.map = (vectors[:, good] / np.sqrt(values[good])).astype(np.float32)
        self.weights, self.bias = np.zeros(self.map.shape[1]), -1.0
        self.slope, self.middle = 1.0, 0.0

    def kernel(self, letters: np.ndarray) -> np.ndarray:
        """Normalised similarity of words to the landmarks; words with too few shared triples are never multiplied out."""
        out = np.zeros((len(letters), self.table.shape[1]), np.float32)
        joined = (letters[:, :-2] << 12) | (letters[:, 1:-1] << 6) | letters[:, 2:]
        some = self.joined[joined].any(axis=1)
        sizes = (letters > 0).sum(axis=1)
        for low, high in ((0, 10), (10, 14), (14, letters.shape[1])):  # short words need narrow tables only
            chosen = np.flatnonzero(some & (sizes > low) & (sizes <= high))
            for rows in np.array_split(chosen, 1 + len(chosen) // 10_000) if len(chosen) else ():
                codes, weights = triples(letters[rows, :high + 4])
                place = self.place[codes]
                known = np.where(place < len(self.table) - 1, weights, np.float32(0))
                size = np.maximum((weights ** 2).sum(axis=1), 1e-9)
                near = np.flatnonzero((known ** 2).sum(axis=1) >= LEAST ** 2 * size)
                for part in np.array_split(near, 1 + len(near) // 1000):
                    if len(part):
                        row, at = np.nonzero(known[part])
                        shared = self.table[place[part[row], at]] * known[part[row], at][:, None]
                        first = np.searchsorted(row, np.arange(len(part)))
                        out[rows[part]] = np.add.reduceat(shared, first, axis=0) / np.sqrt(size[part])[:, None]
        return np.where(out >= LEAST, out, np.float32(0))

    def margins(self, letters: np.ndarray) -> np.ndarray:
        return self.kernel(letters) @ (self.map @ self.weights).astype(np.float32) + self.bias

    def fit(self, kernel: np.ndarray, label: np.ndarray, cost: float = 100.0, rounds: int = 20) -> None:
        """Newton steps on the squared hinge loss; both classes weigh the same."""
        x = np.column_stack([kernel @ self.map, np.ones(len(kernel))]).astype(np.float64)
        side = np.where(label, 1.0, -1.0)
        weight = cost * np.where(label, len(label) / max(label.sum(), 1), len(label) / max((~label).sum(), 1)) / len(label)
        w = np.append(self.weights, self.bias)
        ridge = np.eye(len(w)) * 0.01
        for _ in range(rounds):
            active = side * (x @ w) < 1
            a = x[active] * weight[active, None]
            w = np.linalg.solve(ridge + a.T @ x[active], a.T @ side[active])
        self.weights, self.bias = w[:-1], w[-1]

    def probability(self, margin: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * (margin - self.middle), -500, 500)))


def worst(values: np.ndarray, places: np.ndarray, n: int, least: float) -> np.ndarray:
    """The largest value among the words of each text."""
    out = np.full(n, least)
    np.maximum.at(out, places[:, 0], values[places[:, 1]])
    return out


def train(texts: pa.Array, toxic: np.ndarray, rounds: int = 3) -> Machine | None:
    """Fit a machine on labelled texts; None if one of the classes is missing."""
    if toxic.all() or not toxic.any():
        return None
    parts, seen, row0 = [], {}, 0
    letters_all: list[np.ndarray] = []
    for _, data, offsets in text_slices(texts):
        letters, places = word_letters(data, offsets)
        number = np.array([seen.setdefault(x.tobytes(), len(seen)) for x in letters], np.int64)
        new = np.flatnonzero(number >= sum(map(len, letters_all)))
        letters_all.append(letters[new[np.unique(number[new], return_index=True)[1]]])
        parts.append(np.stack([places[:, 0] + row0, number[places[:, 1]]], axis=1))
        row0 += len(offsets) - 1
    letters, places = np.concatenate(letters_all), np.unique(np.concatenate(parts), axis=0)
    of_toxic = np.bincount(places[toxic[places[:, 0]], 1], minlength=len(letters))
    of_clean = np.bincount(places[~toxic[places[:, 0]], 1], minlength=len(letters))
    mark = (of_toxic / toxic.sum() - of_clean / (~toxic).sum()) / np.sqrt(of_toxic + of_clean + 3)
    first = np.argsort(-mark, kind="stable")[:LANDMARKS]
    # Insults are met in several toxic texts and hardly in clean ones.
    telling = (of_toxic >= 3) & (of_clean * toxic.sum() < 0.1 * of_toxic * (~toxic).sum())
    sure = (of_clean + 1) * toxic.sum() < 0.01 * of_toxic * (~toxic).sum()
    label = np.zeros(len(letters), bool)
    label[first] = telling[first]
    for landmarks in (first, None):
        if landmarks is None:  # once insults are known, only they are landmarks, and most words need no kernel
            found = np.flatnonzero(label) if label.any() else first
            landmarks = found[np.argsort(-mark[found], kind="stable")[:LANDMARKS // 2]]
        machine = Machine(letters[landmarks])
        kernel = machine.kernel(letters)
        speaks = np.flatnonzero(kernel.any(axis=1) | label)
        for _ in range(rounds):
            # The last row stands for all words that are like no landmark.
            machine.fit(np.vstack([kernel[speaks], np.zeros_like(kernel[:1])]), np.append(label[speaks], False))
            margin = kernel @ (machine.map @ machine.weights).astype(np.float32) + machine.bias
            # The worst word of every toxic text is an insult, and so are sure ones; no word of a clean text is.
            order = np.lexsort((-margin[places[:, 1]], places[:, 0]))
            top = order[np.unique(places[order, 0], return_index=True)[1]]
            label = sure.copy()
            label[places[top[toxic[places[top, 0]]], 1]] = True
            label &= telling
    score = worst(margin, places, len(toxic), machine.bias)
    cuts = np.unique(score)
    cuts = (cuts[1:] + cuts[:-1]) / 2 if len(cuts) > 1 else cuts
    right = [(score[toxic] >= c).mean() + 2 * (score[~toxic] < c).mean() for c in cuts]
    machine.middle, machine.slope = float(cuts[int(np.argmax(right))]), 3.0
    return machine


def score_toxicity(documents: DataFrame, labels: DataFrame, training: Column, key: str = "doc_id", text: str = "text",
                   label: str = "toxic") -> DataFrame:
    """Toxicity of every document: ``key``, ``score`` from 0 to 1 and ``predicted`` (1 from 0.5 on).

    ``labels`` hold ``key`` and ``label`` (0 or 1) of some documents; only those for
    which ``training``, a condition on ``key``, holds are learnt from: at most
    ``SAMPLE`` of each class, none longer than ``SAMPLE_BYTES``. Labels that are
    null count as missing; a document labelled both ways counts as toxic.

    Null and empty texts are scored like texts without any known insult. Without
    labels of both classes every score is 0. Other columns are ignored.
    """
    docs = documents.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    known = (labels.filter(training).filter(F.col(label).isin(0, 1) & F.col(key).isNotNull())
             .groupBy(F.col(key).alias("of")).agg(F.max(label).alias("toxic")).withColumn("draw", F.xxhash64("of")))
    sides = [known.filter(F.col("toxic") == side).orderBy("draw", "of").limit(2 * SAMPLE).select("of", "toxic") for side in (0, 1)]
    rows = (docs.join(F.broadcast(sides[0].union(sides[1])), F.col("doc") == F.col("of"))
            .filter(F.octet_length("text") <= SAMPLE_BYTES).select("doc", "text", "toxic").dropDuplicates(["text"]))
    sample = rows.filter("toxic = 0").orderBy(F.xxhash64("doc"), "doc", "text").limit(SAMPLE).union(
        rows.filter("toxic = 1").orderBy(F.xxhash64("doc"), "doc", "text").limit(SAMPLE)).toArrow()
    texts = sample["text"].combine_chunks() if sample.num_rows else pa.array([], pa.string())
    texts = texts if isinstance(texts, pa.Array) else pa.concat_arrays(texts.chunks)
    machine = docs.sparkSession.sparkContext.broadcast(train(texts, sample["toxic"].to_numpy() == 1) if len(texts) else None)

    def score(batches):
        judge = machine.value
        for batch in batches:
            scores = [np.zeros(len(batch) if judge is None else 0)]
            for _, data, offsets in text_slices(batch.column(1)) if judge else ():
                letters, places = without_inserted(*word_letters(data, offsets))
                scores.append(judge.probability(worst(judge.margins(letters), places, len(offsets) - 1, judge.bias)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(scores))], ["doc", "score"])

    return (docs.mapInArrow(score, f"doc {docs.schema['doc'].dataType.simpleString()}, score double")
            .select(F.col("doc").alias(key), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))
