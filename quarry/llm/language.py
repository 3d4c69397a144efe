"""Score how well text fits a corpus by logistic context mixing.

A text is a series of yes-or-no decisions. Several predictors give the chance of a one
after the last few symbols; each looks it up in a hashed table of counts from the training
text. A logistic mixer combines them with weights chosen by how well the longest context
is known, and a table of outcomes refines its chances. Both are learnt online from all
training text: every task follows its share, and the tasks' weights are averaged by how
many decisions taught them. The text's probability is the product over all decisions.

Two such mixers work together. The first one follows a text word by word and tells the next
word's group: words that tend to follow the same very frequent word, so that groups part
languages and topics. Within its group a word is as likely as it is frequent. Words that the
corpus lacks are spelled letter by letter by the second mixer; as spelling depends on the
word alone, each distinct word of a batch is spelled once.

Before that, one decision covers a whole phrase: whether it is one that followed the phrase
before it elsewhere in the training text. These contexts are as many as the corpus has
phrases, and are counted and looked up in Spark tables that grow with it.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import stored
from quarry.llm.words import BETWEEN_SPACES, Words, find_words, mixed, text_slices

#: The first and last symbol that each predictor sees, counted back from the next one: letters, then groups.
LETTERS = ((1, 2), (1, 3), (1, 4), (1, 5), (1, 6))
HISTORY = ((1, 0), (7, 8), (5, 6), (3, 4), (2, 3), (1, 2))  # the first one sees nothing
SLOTS = 1 << 20  # of each spelling predictor's table
PARTS = 64  # that a table is summed in
GATES = 12
STEPS = 33  # of the refining table
FREQUENT = 1 << 18  # words whose counts are sent to every task
TASK_WORDS = 500_000  # more distinct words that one more task learns to spell
PIECE = 4_000  # words spelled at a time
LESSON = 400  # words spelled between two changes of the weights
MOST = 48  # bytes of a word spelled at a time; the next ones begin anew
END = 0  # hash of the empty word, and the group that ends a text
OTHER = 1  # group of words that aren't among the frequent ones
CUES = 29  # very frequent words that groups are named after
GROUP_BITS = 5
GROUP_SLOTS = (2 + (1 << GROUP_BITS)) ** 2 << GROUP_BITS  # of each history predictor's table: two groups seen and the bits so far
BLOCK = 1 << 12  # groups told at a time
GROUP_LESSON = 1 << 11  # groups told between two changes of the weights
PHRASE = 12  # one word in so many ends a phrase
#: A phrase: hashes of the one before and its own, log10 probability of its frequent words, and its other words.
PHRASES = pa.list_(pa.struct([("before", pa.int64()), ("code", pa.int64()), ("value", pa.float32()),
                              ("rare", pa.list_(pa.struct([("hash", pa.int64()), ("letters", pa.float32())])))]))
_fold = np.arange(256, dtype=np.uint8)
_fold[0x41:0x5B] = np.arange(0x61, 0x7B)
_bit, _group = np.arange(GROUP_BITS), np.arange(1 << GROUP_BITS)[:, None]
_outcomes = _group >> (GROUP_BITS - 1 - _bit) & 1  # bits of each group, highest first
_nodes = (1 << _bit) + (_group >> (GROUP_BITS - _bit))  # the bits before each of them


def stretch(p: np.ndarray) -> np.ndarray:
    return np.log(p / (1 - p))


def squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def contexts(data: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
    """Hash of the letters that each predictor sees at each place; ``at`` counts places from the start of a string."""
    found, codes = [], data.astype(np.uint64) + np.uint64(1)
    for first, last in LETTERS:
        context = np.full(len(data), last, np.uint64)
        for back in range(first, last + 1):
            before = np.zeros(len(data), np.uint64)
            before[back:] = codes[:-back]
            context = context * np.uint64(257) + np.where(at >= back, before, np.uint64(0))
        found.append((mixed(context) >> np.uint64(32)).astype(np.uint32))
    return found


def decisions(data: np.ndarray, found: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Outcomes of the bits of each letter, highest first, and their slots in each predictor's table."""
    bit = np.arange(8)
    outcome = (data[:, None] >> (7 - bit).astype(np.uint8)) & np.uint8(1)
    node = (np.uint32(1) << bit.astype(np.uint32)) + (data.astype(np.uint32)[:, None] >> np.uint32(8) - bit.astype(np.uint32))
    node *= np.uint32(0x85EBCA6B)
    shift = np.uint32(33 - SLOTS.bit_length())
    places = np.empty((len(found), outcome.size), np.int64)
    for k, c in enumerate(found):
        places[k] = ((c[:, None] + node) * np.uint32(0xC2B2AE35) >> shift).ravel()
    return outcome.ravel().astype(np.int64), places


def spelled(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bits of some words, each closed by a zero byte: word, outcome and a slot for each predictor."""
    chunks = [(k, w[s:s + MOST]) for k, w in enumerate(words) for s in range(0, max(len(w), 1), MOST)]
    sizes = np.array([len(w) for _, w in chunks]) + 1
    data = np.frombuffer(b"".join(w + b"\0" for _, w in chunks), np.uint8)
    at = np.arange(len(data)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    word = np.repeat(np.array([k for k, _ in chunks]), sizes * 8)
    return word, *decisions(data, contexts(data, at))


def histories(groups: np.ndarray, at: np.ndarray) -> np.ndarray:
    """First slot of what each history predictor sees at each place; ``at`` counts places from the start of a text."""
    seen = np.zeros((max(last for _, last in HISTORY) + 1, len(groups)), np.int32)
    for back in range(1, len(seen)):
        seen[back, back:] = groups[:-back]
        seen[back, back:] += 1
        seen[back][at < back] = 0
    return np.stack([(seen[first] * (2 + (1 << GROUP_BITS)) + seen[last] if last else seen[0]) << GROUP_BITS for first, last in HISTORY])


def told(groups: np.ndarray, at: np.ndarray, block: int = BLOCK):
    """Bits of running groups, a block at a time: first place, outcome and a slot for each predictor."""
    found = histories(groups, at)
    for k in range(0, len(groups), block):
        some = groups[k:k + block]
        yield k, _outcomes.take(some, axis=0).ravel(), (found[:, k:k + block, None] + _nodes.take(some, axis=0)).reshape(len(found), -1)


def chances(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Stretched chance of a one; contexts never met say nothing."""
    total = zeros + ones
    p = np.clip((ones + 0.2) / (total + 0.4), 1e-5, 1 - 1e-5)
    return np.where(total > 0.5, stretch(p), 0).astype(np.float32)


def gates(total: np.ndarray) -> np.ndarray:
    """The set of weights to use, by how often the longest context was met."""
    return np.minimum(np.log2(np.maximum(total, 0) + 1), GATES - 1).astype(np.uint8)


class Lesson:
    """Online steps over the decisions of training text, ever smaller.

    Each decision is judged by what the tables hold without that occurrence.
    """

    def __init__(self, counts: np.ndarray, weights: np.ndarray):
        zeros, ones = np.maximum(counts[:, 0], 0), np.maximum(counts[:, 1], 0)
        self.inputs = np.stack([np.concatenate([chances(np.maximum(z - 1, 0), o), chances(z, np.maximum(o - 1, 0))])
                                for z, o in zip(zeros, ones, strict=True)])
        self.gate = gates(zeros[-1] + ones[-1] - 1)
        self.first = weights

    def follow(self, pieces, rate: float = 0.3) -> np.ndarray:
        """What some pieces (outcome, slots) teach: weights times decisions, decisions and outcomes, each by gate."""
        slots_each, weights = len(self.gate), self.first.copy()
        met, hits = np.zeros(GATES), np.zeros(GATES * STEPS * 2)
        for steps, (outcome, slots) in enumerate(pieces, 1):
            gate = self.gate.take(slots[-1]).astype(np.int64)
            other = outcome * slots_each
            seen = [table.take(s + other) for table, s in zip(self.inputs, slots, strict=True)]
            dot = np.zeros(len(gate), np.float32)
            for x, w in zip(seen, weights.T.astype(np.float32, order="C"), strict=True):
                dot += x * w.take(gate)
            np.clip(dot, -11.9, 11.9, out=dot)
            miss = outcome.astype(np.float32) - squash(dot)
            here = np.bincount(gate, minlength=GATES)
            change = np.stack([np.bincount(gate, miss * x, GATES) for x in seen], axis=1)
            weights += rate / steps ** 0.7 * change / np.maximum(here, 1)[:, None]
            met += here
            place = np.rint((dot + np.float32(12)) * np.float32((STEPS - 1) / 24)).astype(np.int64)
            hits += np.bincount((gate * STEPS + place) * 2 + outcome, minlength=len(hits))
        return np.concatenate([(weights * met[:, None]).ravel(), met, hits])


class Mixer:
    """Chances of all contexts, the mixing weights of each gate and the refining table."""

    def __init__(self, counts: np.ndarray):
        self.inputs = np.stack([chances(*table) for table in counts])
        self.gate = gates(counts[-1].sum(axis=0))
        trust = np.linspace(0.3, 1, GATES)[:, None]
        self.weights = np.hstack([np.repeat((1 - trust) / (len(counts) - 1), len(counts) - 1, axis=1), trust])
        self.refined = np.tile(squash(np.linspace(-12, 12, STEPS)), (GATES, 1))
        self.learnt = 0  # decisions that the weights were learnt from

    def learn(self, counts: np.ndarray, rows: DataFrame, pieces) -> None:
        """Learn from all ``rows``, whose batches ``pieces`` turns into outcomes and slots."""
        lesson = rows.sparkSession.sparkContext.broadcast(Lesson(counts, self.weights))

        def study(batches):
            taught = lesson.value.follow(piece for batch in batches for piece in pieces(batch))
            place = np.flatnonzero(taught)
            yield pa.RecordBatch.from_arrays([pa.array(place, pa.int64()), pa.array(taught[place], pa.float64())], ["place", "value"])

        total = np.zeros(self.weights.size + GATES + GATES * STEPS * 2)
        summed = rows.mapInArrow(study, "place bigint, value double").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
        total[summed["place"].to_numpy()] = summed["value"].to_numpy()  # as many as there are weights and outcomes
        weights, met, hits = np.split(total, [self.weights.size, self.weights.size + GATES])
        self.weights = np.where(met[:, None] > 0, weights.reshape(self.weights.shape) / np.maximum(met, 1)[:, None], self.weights)
        self.learnt += int(met.sum())
        hits = hits.reshape(GATES, STEPS, 2)
        self.refined = (hits[:, :, 1] + self.refined * 20) / (hits.sum(axis=2) + 20)

    def log10(self, outcome: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """Log10 probability of each outcome."""
        gate = self.gate.take(slots[-1]).astype(np.int64)
        dot = np.zeros(len(gate), np.float32)
        for table, s, weights in zip(self.inputs, slots, self.weights.T.astype(np.float32, order="C"), strict=True):
            dot += table.take(s) * weights.take(gate)
        np.clip(dot, -11.9, 11.9, out=dot)
        place = (dot + np.float32(12)) * np.float32((STEPS - 1) / 24)
        below = np.floor(place)
        low = below.astype(np.int64) + gate * STEPS
        refined = self.refined.astype(np.float32).ravel()
        better = refined.take(low)
        better += np.diff(refined, append=np.float32(0)).take(low) * (place - below)
        zero = np.clip(1 - (squash(dot) + better) / 2, np.float32(1e-6), np.float32(1 - 1e-6))
        return np.log(np.abs(outcome.astype(np.float32) - zero)) * np.float32(1 / np.log(10))

    def spell(self, words: list[bytes]) -> np.ndarray:
        """Log10 probability of each word."""
        out = np.zeros(len(words))
        for k in range(0, len(words), PIECE):
            word, outcome, slots = spelled(words[k:k + PIECE])
            out[k:k + PIECE] = np.bincount(word, self.log10(outcome, slots), minlength=len(words[k:k + PIECE]))
        return out

    def tell(self, groups: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Log10 probability of each of some running groups."""
        out = np.zeros(len(groups))
        for k, outcome, slots in told(groups, at):
            out[k:k + BLOCK] = self.log10(outcome, slots).reshape(-1, GROUP_BITS).sum(axis=1)
        return out


def phrases(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Phrases of the words of each row: first word, hash, and hash of the phrase before with its own (0: first in the row).

    Certain words end a phrase wherever they stand, so that equal passages have equal phrases.
    """
    begins = np.ones(len(words.hashes), bool)
    begins[1:] = (mixed(words.hashes[:-1]) % np.uint64(PHRASE) == 0) | (words.rows[1:] != words.rows[:-1])
    first = np.flatnonzero(begins)
    if not len(first):
        return first, np.empty(0, np.uint64), np.empty(0, np.uint64)
    place = np.arange(len(begins)) - np.repeat(first, np.diff(np.append(first, len(begins))))
    codes = np.add.reduceat(mixed(words.hashes + place.astype(np.uint64)), first)
    before = np.zeros(len(first), np.uint64)
    before[1:] = np.where(words.rows[first[1:]] == words.rows[first[:-1]], codes[:-1], np.uint64(0))
    return first, codes, before


def phrase_scores(scored: DataFrame) -> DataFrame:
    """What known phrases change in the score of each text: ``mark``, ``learnt``, ``gain``, ``known`` and ``rare``, a row per phrase.

    ``scored`` has the ``phrases`` of every text; equal texts are looked up once. A phrase of a training text is judged by its other occurrences only, so that texts score
    alike whether they were learnt from or not. How much the counts of a context are trusted
    depends on how often it was met, and follows from all training text.
    """
    own = F.col("learnt").cast("int")
    counted = scored.select("learnt", F.explode("phrases").alias("p")).groupBy("p.before", "p.code").agg(
        F.sum(own).alias("m"), F.count(F.lit(1)).alias("seen"))
    pairs = stored(counted, "phrases")  # those that only other texts hold have a count of 0
    again = F.sum(F.when(F.col("m") > 1, F.col("m")).otherwise(0)).alias("again")
    # A context seen once tells its own text nothing, and most contexts are seen once.
    totals = stored(pairs.groupBy("before").agg(F.sum("m").alias("n"), again, F.sum("seen").alias("seen"))
                    .filter("n > 0 and seen > 1").drop("seen"), "phrases-before")
    gate = lambda n: F.floor(F.log2(n)).cast("int")
    trusted = {r.gate: (r.again + 0.1) / (r.n + 1) for r in totals.filter("n > 1").groupBy(gate(F.col("n") - 1).alias("gate"))
               .agg(F.sum("again").alias("again"), F.sum("n").alias("n")).collect()}  # a row per power of two
    trust = F.get(F.array(*[F.lit(trusted.get(power, 0.05)) for power in range(64)]), gate(F.col("n")))
    known = stored(pairs.drop("seen").join(totals.select("before", "n"), "before"), "phrases-known")
    asked = scored.groupBy("mark", "learnt").agg(F.any_value("phrases").alias("phrases"))
    rows = asked.select("mark", "learnt", F.explode("phrases").alias("p")).select("mark", "learnt", "p.*")
    met = (rows.join(known, ["before", "code"], "left")
           .withColumn("m", F.coalesce("m", own) - own).withColumn("n", F.coalesce("n", own) - own).withColumn("trust", F.when(F.col("n") > 0, trust)))
    plain = F.when(F.size("rare") == 0, F.pow(F.lit(10.0), "value")).otherwise(0.0)
    gain = (F.when(F.col("m") > 0, F.log10(F.col("trust") * F.col("m") / F.col("n") + (1 - F.col("trust")) * plain) - F.col("value"))
            .when(F.col("n") > 0, F.log10(1 - F.col("trust"))).otherwise(0.0))
    return stored(met.select("mark", "learnt", gain.alias("gain"), (F.col("m") > 0).alias("known"), "rare"), "phrase-scores")


class Lexicon(NamedTuple):
    """The frequent words: sorted hashes, with the count and group of each."""

    hashes: np.ndarray
    counts: np.ndarray
    groups: np.ndarray

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Place of each hash, or -1."""
        if not len(self.hashes):
            return np.full(len(hashes), -1)
        # Hashes are spread evenly, so that their first bits nearly tell the place.
        begin = np.searchsorted(self.hashes, np.arange(1 << 18, dtype=np.uint64) << np.uint64(46))
        at = np.minimum(begin, len(self.hashes) - 1)[hashes >> np.uint64(46)]
        behind = np.flatnonzero(self.hashes[at] < hashes)
        while len(behind):
            at[behind] += 1
            behind = behind[at[behind] < len(self.hashes)]
            behind = behind[self.hashes[at[behind]] < hashes[behind]]
        np.minimum(at, len(self.hashes) - 1, out=at)
        return np.where(self.hashes[at] == hashes, at, -1)

    def running(self, words: Words, found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Groups of the words of each row and its end, with their places in the row and rows."""
        rows = len(words.first) - 1
        sizes = np.diff(words.first) + 1
        groups = np.full(len(found) + rows, END, np.uint8)
        groups[np.arange(len(found)) + words.rows] = np.where(found >= 0, self.groups[found] if len(self.groups) else OTHER, OTHER)
        row = np.repeat(np.arange(rows), sizes)
        return groups, np.arange(len(groups)) - (np.cumsum(sizes) - sizes)[row], row


def _strings(data: np.ndarray, words: Words, chosen: np.ndarray) -> list[bytes]:
    """Some words as lower-cased bytes."""
    folded = _fold[data].tobytes()
    return [folded[a:b] for a, b in zip(words.starts[chosen].tolist(), words.ends[chosen].tolist(), strict=True)]


def word_counts(documents: DataFrame) -> DataFrame:
    """``word`` (lower-cased bytes; the empty one ends each text), its ``hash`` and count ``n``."""
    def count(batches):
        for batch in batches:
            total: dict[bytes, list[int]] = {}
            for _, data, offsets in text_slices(batch.column(0)):
                words = find_words(data, offsets, BETWEEN_SPACES)
                hashes, first, times = np.unique(words.hashes, return_index=True, return_counts=True)
                strings = _strings(data, words, first)
                for word, code, n in zip(strings, hashes.view(np.int64).tolist(), times.tolist(), strict=True):
                    total.setdefault(word, [code, 0])[1] += n
            yield pa.RecordBatch.from_arrays(
                [pa.array([*total, b""], pa.binary()), pa.array([*(x[0] for x in total.values()), END], pa.int64()),
                 pa.array([*(x[1] for x in total.values()), len(batch)], pa.int64())], ["word", "hash", "n"])

    counted = documents.select("text").mapInArrow(count, "word binary, hash bigint, n bigint")
    return counted.groupBy("word", "hash").agg(F.sum("n").alias("n")).filter("n > 0")


def _tables(rows: DataFrame, predictors: int, slots: int, count) -> np.ndarray:
    """Sum of the tables (predictor, slot) in which ``count`` finds places for the batches of each task."""
    def fill(batches):
        table = np.zeros((predictors, slots), np.uint32)
        for batch in batches:
            for places in count(batch):
                for p in range(predictors):
                    np.add.at(table[p], places[p], np.uint32(1))
        parts = table.reshape(predictors * PARTS, -1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(parts))), pa.array([x.tobytes() for x in parts], pa.binary())],
                                         ["part", "counts"])

    def add(part):
        total = sum(np.frombuffer(x, np.uint32).astype(np.float64) for x in part["counts"])
        return part.head(1).assign(counts=[total.astype(np.float32).tobytes()])

    summed = rows.mapInArrow(fill, "part bigint, counts binary").groupBy("part").applyInPandas(add, "part bigint, counts binary")
    table = np.zeros((predictors * PARTS, slots // PARTS), np.float32)
    for row in stored(summed, "contexts").toLocalIterator():  # the tables have a fixed size
        table[row.part] = np.frombuffer(row.counts, np.float32)
    return table.reshape(predictors, slots)


def learn_spelling(vocabulary: DataFrame, distinct: int) -> Mixer:
    """A mixer that spells words, learnt from every distinct word."""
    def pieces(batch, size=LESSON):
        strings = batch.column(0).to_pylist()
        for k in range(0, len(strings), size):
            yield spelled(strings[k:k + size])[1:]

    def count(batch):
        for outcome, slots in pieces(batch, PIECE):
            yield slots + outcome * SLOTS

    words = vocabulary.filter("hash != 0").select("word").repartition(12 + distinct // TASK_WORDS)
    counts = _tables(words, len(LETTERS), 2 * SLOTS, count).reshape(len(LETTERS), 2, SLOTS)
    speller = Mixer(counts)
    speller.learn(counts, words, pieces)
    return speller


def group_words(texts: DataFrame, lexicon: Lexicon) -> Lexicon:
    """Put each frequent word in the group of the cue that it follows most often for that cue's frequency.

    Cues are the ``CUES`` most frequent words; a word follows the last one before it in its text.
    """
    cues = np.argsort(-lexicon.counts, kind="stable")[:CUES]
    number = np.full(len(lexicon.hashes) + 1, -1)  # the last place stands for words that aren't frequent
    number[cues] = np.arange(len(cues))
    known = texts.sparkSession.sparkContext.broadcast((lexicon, number))

    def follow(batches):
        frequent, cue_of = known.value
        total = np.zeros(len(frequent.hashes) * CUES, np.uint32)
        for batch in batches:
            for _, data, offsets in text_slices(batch.column(0), 4 << 20):
                words = find_words(data, offsets, BETWEEN_SPACES)
                word = frequent.find(words.hashes)
                cue = cue_of[word]
                last = np.maximum.accumulate(np.concatenate(([-1], np.where(cue >= 0, np.arange(len(cue)), -1))))[:-1]
                follows = (word >= 0) & (last >= words.first[words.rows])
                np.add.at(total, word[follows] * CUES + cue[last[follows]], np.uint32(1))
        pairs = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pairs, pa.int64()), pa.array(total[pairs], pa.int64())], ["pair", "n"])

    often = F.array(*[F.lit(float(n)) for n in lexicon.counts[cues]] or [F.lit(1.0)])
    cue = (F.col("pair") % CUES).cast("int")
    best = (texts.mapInArrow(follow, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
            .groupBy(F.floor(F.col("pair") / CUES).alias("word"))
            .agg(F.max_by(cue, F.struct(F.col("n") / F.get(often, cue), cue)).alias("cue")).toArrow())  # a row per frequent word
    groups = np.full(len(lexicon.hashes), OTHER + 1 + CUES, np.uint8)  # words that follow no cue
    groups[best["word"].to_numpy()] = best["cue"].to_numpy() + OTHER + 1
    return lexicon._replace(groups=groups)


def learn_groups(texts: DataFrame, lexicon) -> Mixer:
    """A mixer that tells the groups of running words, learnt from all texts."""
    def running(batch):
        for _, data, offsets in text_slices(batch.column(0)):
            words = find_words(data, offsets, BETWEEN_SPACES)
            yield lexicon.value.running(words, lexicon.value.find(words.hashes))[:2]

    def count(batch):
        for groups, at in running(batch):
            yield histories(groups, at) + groups.astype(np.int64)

    def pieces(batch):
        for groups, at in running(batch):
            for _, outcome, slots in told(groups, at, GROUP_LESSON):
                yield outcome, slots

    followed = _tables(texts, len(HISTORY), GROUP_SLOTS, count).reshape(len(HISTORY), -1, 1 << GROUP_BITS)
    counts = np.zeros((len(HISTORY), 2, followed.shape[1], 1 << GROUP_BITS), np.float32)
    for bit in range(GROUP_BITS):  # groups that share their first bits are told apart by the next one
        halves = followed.reshape(len(HISTORY), -1, 1 << bit, 2, 1 << GROUP_BITS - 1 - bit).sum(axis=-1)
        counts[..., 1 << bit:2 << bit] = np.moveaxis(halves, 3, 1)
    counts = counts.reshape(len(HISTORY), 2, GROUP_SLOTS)
    teller = Mixer(counts)
    teller.learn(counts, texts, pieces)
    return teller


def score_language(documents: DataFrame, training: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of every document under a model of the ``training`` documents, a condition on columns.

    Returns ``key``, ``n_tokens`` (words and one end), ``n_known`` (those met in
    training), ``train_tokens``, ``base_score`` (by word frequencies alone, 0.1
    added to each), ``score`` (by the model) and ``bits_per_byte``.

    Null is an empty text, which has its end only. Repeated rows are scored alike.
    A text that was learnt from is scored by the phrases of the others, its copies included.
    Without training text every word is unknown. Word counts, contexts and mixing
    weights are learnt from all training text.
    """
    docs = documents.select(F.col(key).alias("doc"), F.col(text).alias("text"), F.coalesce(training, F.lit(False)).alias("learnt"))
    texts = documents.filter(training).select(F.col(text).alias("text"))
    context = docs.sparkSession.sparkContext
    vocabulary = stored(word_counts(texts), "word-counts")
    distinct, tokens = vocabulary.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    size = tokens + 0.1 * (distinct + 1)
    once = vocabulary.filter("n = 1").count()
    ends = vocabulary.filter("hash = 0").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]

    common = vocabulary.filter("hash != 0 and n > 1").orderBy(F.desc("n"), "hash").limit(FREQUENT).select("hash", "n").toArrow()
    codes, counts = common["hash"].to_numpy().view(np.uint64), common["n"].to_numpy()
    order = np.argsort(codes)
    lexicon = group_words(texts, Lexicon(codes[order], counts[order], np.empty(0, np.uint8)))
    in_group = np.bincount(lexicon.groups, lexicon.counts, minlength=1 << GROUP_BITS)
    others = tokens - ends - int(lexicon.counts.sum())
    new = (once + 1) / (others + once + 2)  # chance that a word of the other group is new

    groups = learn_groups(texts, context.broadcast(lexicon))
    speller = learn_spelling(vocabulary, distinct)
    model = context.broadcast((lexicon, groups, speller))
    base = lambda n: np.log10((n + 0.1) / size)

    def score(batches):
        frequent, teller, judge = model.value
        values = np.append(np.log10(frequent.counts / in_group[frequent.groups]), 0.0)  # the last place stands for other words
        bases = np.append(base(frequent.counts), 0.0)
        for batch in batches:
            learnt = batch.column(2).to_numpy(zero_copy_only=False)
            out = {name: [] for name in ("mark", "n_bytes", "n_tokens", "n_known", "base", "score", "phrases")}
            for start, data, offsets in text_slices(batch.column(1), 4 << 20):
                words = find_words(data, offsets, BETWEEN_SPACES)
                rows = len(offsets) - 1
                found = frequent.find(words.hashes)
                met = found >= 0
                value = values[found]
                rare = np.flatnonzero(~met)
                letters = np.zeros(len(rare), np.float32)
                strange = np.flatnonzero(~learnt[start + words.rows[rare]])  # only texts that weren't learnt from can hold new words
                _, first, which = np.unique(words.hashes[rare[strange]], return_index=True, return_inverse=True)
                letters[strange] = (np.log10(new) + judge.spell(_strings(data, words, rare[strange[first]])))[which]
                running, place, row = frequent.running(words, found)
                add = lambda x: np.bincount(words.rows, x, minlength=rows)
                out["n_bytes"].append(np.diff(offsets))
                out["n_tokens"].append(np.diff(words.first) + 1)
                out["n_known"].append(add(met).astype(np.int64) + int(ends > 0))
                out["base"].append(add(bases[found]) + base(ends))
                told_groups = teller.tell(running, place)
                out["score"].append(add(value) + np.bincount(row, told_groups, minlength=rows))
                marks = np.zeros(len(found) + 1, np.uint64)
                np.cumsum(mixed(words.hashes + (np.arange(len(found)) - words.first[words.rows]).astype(np.uint64)), out=marks[1:])
                out["mark"].append((marks[words.first[1:]] - marks[words.first[:-1]]).view(np.int64))
                begin, code, before = phrases(words)
                each = value + told_groups[np.arange(len(found)) + words.rows]
                bounds = np.searchsorted(rare, np.append(begin, len(found))).astype(np.int32)
                strangers = pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays(
                    [pa.array(words.hashes[rare].view(np.int64)), pa.array(letters)], ["hash", "letters"]))
                out["phrases"].append(pa.ListArray.from_arrays(
                    np.searchsorted(begin, words.first).astype(np.int32), pa.StructArray.from_arrays(
                        [pa.array(before.view(np.int64)), pa.array(code.view(np.int64)),
                         pa.array((np.add.reduceat(each, begin) if len(begin) else each).astype(np.float32)), strangers],
                        ["before", "code", "value", "rare"])))
            column = lambda name, kind: pa.array(np.concatenate(out[name]) if out[name] else [], kind)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), *[column(x, pa.int64()) for x in ("mark", "n_bytes", "n_tokens", "n_known")],
                 column("base", pa.float64()), column("score", pa.float64()),
                 pa.concat_arrays(out["phrases"]) if out["phrases"] else pa.array([], PHRASES)],
                ["doc", "learnt", "mark", "n_bytes", "n_tokens", "n_known", "base", "score", "phrases"])

    kind = docs.schema["doc"].dataType.simpleString()
    scored = stored(docs.mapInArrow(score, f"doc {kind}, learnt boolean, mark bigint, n_bytes bigint, n_tokens bigint, n_known bigint, "
                                           "base double, score double, phrases array<struct<before: bigint, code: bigint, "
                                           "value: float, rare: array<struct<hash: bigint, letters: float>>>>"), "scored")
    # Words beyond the frequent ones find their counts by a join.
    phrased = phrase_scores(scored)
    rare = phrased.select("mark", "learnt", "known", F.explode("rare").alias("r")).select("mark", "learnt", "known", "r.*")
    n = F.coalesce("n", F.lit(0))
    more = F.when(F.col("known"), 0.0).when(n > 0, F.log10(n * (1 - new) / max(others, 1))).otherwise(F.col("letters"))
    looked_up = rare.join(vocabulary.select("hash", "n"), "hash", "left").select(
        "mark", "learnt", (n > 0).cast("bigint").alias("more_known"), F.log10((n + 0.1) / size).alias("more_base"), more.alias("more"))
    gains = phrased.filter("gain != 0").select("mark", "learnt", F.lit(0).cast("bigint").alias("more_known"),
                                               F.lit(0.0).alias("more_base"), F.col("gain").alias("more"))
    found = looked_up.unionByName(gains).groupBy("mark", "learnt").agg(*[F.sum(c).alias(c) for c in ("more_known", "more_base", "more")])
    joined = scored.join(found, ["mark", "learnt"], "left").withColumn("score", F.col("score") + F.coalesce("more", F.lit(0.0)))
    return joined.select(
        F.col("doc").alias(key), "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"), "score",
        (-F.col("score") / np.log10(2) / F.greatest("n_bytes", F.lit(1))).alias("bits_per_byte"))
