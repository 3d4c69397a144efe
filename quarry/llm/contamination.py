"""Find benchmark passages in training text with a positional inverted index.

The index stores the postings (document, word position) of the terms that
identify the benchmark: the rarest words of every window of consecutive item
words, rarity being counted over the whole corpus. Shifted by their offsets in
the item, the postings of one occurrence fall on the same place; places where
enough lists meet are read again word by word, which gives the exact phrases.
Places where the lists only meet within ``SLOP`` words are proximity matches.

Items are handled in blocks of bounded size, so what is sent to every task
doesn't grow with the benchmark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import stored
from quarry.llm.words import LETTERS_AND_DIGITS, Words, find_words, text_slices

WINDOW = 10
PROBES = 3
SLOP = 4
BLOCK_CHARS = 8_000_000
_FILTER_BITS = 22


def _words(column: pa.Array) -> Iterator[tuple[int, int, Words]]:
    for row, data, offsets in text_slices(column):
        yield row, len(offsets) - 1, find_words(data, offsets, LETTERS_AND_DIGITS)


class TermSet:
    """Sorted term hashes with a bit table in front that turns away most other words."""

    def __init__(self, terms: np.ndarray):
        self.terms = np.unique(terms)
        self.maybe = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe[self.terms >> np.uint64(64 - _FILTER_BITS)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Indices of the hashes that are terms, and which terms they are."""
        at = np.flatnonzero(self.maybe[hashes >> np.uint64(64 - _FILTER_BITS)])
        term = np.searchsorted(self.terms, hashes[at])
        term[term == len(self.terms)] = 0
        known = self.terms[term] == hashes[at] if len(self.terms) else np.zeros(0, bool)
        return at[known], term[known]


def _term_counts(documents: DataFrame, terms) -> np.ndarray:
    """Occurrences of every term in all documents."""
    def count(batches):
        known = terms.value
        total = np.zeros(len(known.terms), np.int64)
        for batch in batches:
            for _, _, words in _words(batch.column(0)):
                total += np.bincount(known.find(words.hashes)[1], minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["term", "n"])

    counted = documents.select("text").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
    out = np.zeros(len(terms.value.terms), np.int64)
    for row in counted.toLocalIterator():  # no more rows than terms in a block
        out[row.term] = row.n
    return out


def probe_positions(counts: np.ndarray) -> np.ndarray:
    """Positions in an item that are among the ``PROBES`` rarest of some window. ``counts``: of its words."""
    size = min(WINDOW, len(counts))
    windows = np.lib.stride_tricks.sliding_window_view(counts, size)
    rarest = np.argsort(windows, axis=1, kind="stable")[:, :PROBES]
    return np.unique(rarest + np.arange(len(windows))[:, None])


def _postings(documents: DataFrame, terms) -> DataFrame:
    """The index: ``doc``, ``term``, ``pos`` of each occurrence of a term."""
    def post(batches):
        known = terms.value
        for batch in batches:
            ids = batch.column(0)
            for row, _, words in _words(batch.column(1)):
                at, term = known.find(words.hashes)
                rows = words.rows[at]
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(rows + row)), pa.array(term.astype(np.int32)),
                     pa.array((at - words.first[rows]).astype(np.int64))], ["doc", "term", "pos"])

    return documents.select("doc", "text").mapInArrow(post, f"doc {documents.schema['doc'].dataType.simpleString()}, term int, pos bigint")


def occurring_windows(document: np.ndarray, item: np.ndarray, place: int) -> np.ndarray:
    """Document positions covered by item windows, when item word 0 lies at document word ``place``."""
    size = min(WINDOW, len(item))
    low, high = max(0, -place), min(len(item), len(document) - place)
    if high - low < size:
        return np.empty(0, np.int64)
    same = np.concatenate(([0], np.cumsum(document[place + low:place + high] == item[low:high])))
    begins = np.flatnonzero(same[size:] - same[:-size] == size)
    return np.unique(begins[:, None] + np.arange(size)) + place + low


def _read_again(items):
    """Check candidate places against whole texts and add to what earlier blocks of items found."""
    def check(batches):
        known = items.value
        for batch in batches:
            _, texts, candidates, *before = batch.columns
            n_words, hits, exact, near = [], [], [], []
            for row, size, words in _words(texts):
                n_words.append(np.diff(words.first))
                for k in range(size):
                    found = candidates[row + k].as_py() or ()
                    document = words.hashes[words.first[k]:words.first[k + 1]] if found else None
                    hit, here, close = (set(column[row + k].as_py()) for column in before)
                    for c in found:
                        name = known[c["item"]][0]
                        close.add(name)
                        for place in range(c["band"] * (SLOP + 1), (c["band"] + 2) * (SLOP + 1)):
                            covered = occurring_windows(document, known[c["item"]][1], place)
                            if len(covered):
                                hit.update(covered.tolist())
                                here.add(name)
                    hits.append(sorted(hit))
                    exact.append(sorted(here - {None}))
                    near.append(sorted(close - here - {None}))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), texts, pa.array(np.concatenate(n_words) if n_words else [], pa.int64()),
                 pa.array(hits, pa.list_(pa.int64())), pa.array(exact, pa.list_(pa.string())),
                 pa.array(near, pa.list_(pa.string()))], ["doc", "text", "n_words", "hits", "items", "near_items"])
    return check


def _candidates(documents: DataFrame, items: list[tuple[str | None, np.ndarray]]) -> DataFrame:
    """``doc`` and its candidate places, an array of (item, band of places), from the index."""
    spark = documents.sparkSession
    terms = spark.sparkContext.broadcast(TermSet(np.concatenate([words for _, words in items])))
    counts = _term_counts(documents, terms)
    probes = []
    for i, (_, words) in enumerate(items):
        term = np.searchsorted(terms.value.terms, words)
        probes += [(i, int(q), int(term[q]), min(PROBES, len(words))) for q in probe_positions(counts[term])]
    rare = spark.sparkContext.broadcast(TermSet(terms.value.terms[np.unique([p[2] for p in probes])]))
    number = {int(t): n for n, t in enumerate(np.unique([p[2] for p in probes]))}
    wanted = spark.createDataFrame([(i, q, number[t], need) for i, q, t, need in probes], "item int, q int, term int, need int")
    index = stored(_postings(documents, rare), "postings")
    band = F.floor((F.col("pos") - F.col("q")) / (SLOP + 1))
    met = (index.join(wanted, "term")
           .select("doc", "item", "q", "need", F.explode(F.array(band, band - 1)).alias("band"))
           .groupBy("doc", "item", "band", "need").agg(F.size(F.collect_set("q")).alias("met"))
           .filter("met >= need"))
    return met.groupBy("doc").agg(F.collect_list(F.struct("item", "band")).alias("places"))


def _item_words(tests: DataFrame) -> list[tuple[str | None, np.ndarray]]:
    """Ids and word hashes of one block of items; those without words are left out."""
    rows = tests.toArrow()
    items = []
    for column in rows["text"].chunks:
        for _, size, words in _words(column):
            items += [words.hashes[words.first[k]:words.first[k + 1]] for k in range(size)]
    return [(name, words) for name, words in zip(rows["item"].to_pylist(), items, strict=True) if len(words)]


def find_contamination(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                       item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """Which words of each document belong to benchmark passages.

    Returns one row per document row: ``key``, ``n_words``, ``n_hit`` (words
    inside an occurring window of ``WINDOW`` item words; a shorter item is one
    window), ``items`` (ids, as text, of the items with such windows, sorted)
    and ``near_items`` (items of which only the rarest words of a window stand
    close to their places).

    Null and empty texts have no words, and items without words match nothing.
    Rows that repeat an id are judged by their own text. Repeated items count
    once; items without an id mark words but aren't listed. Other columns are
    ignored.
    """
    docs = documents.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    tests = benchmark.select(F.col(item_key).cast("string").alias("item"), F.col(item_text).alias("text")).distinct()
    chars = tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + chars // BLOCK_CHARS
    schema = (f"doc {docs.schema['doc'].dataType.simpleString()}, text string, n_words bigint, hits array<bigint>, "
              "items array<string>, near_items array<string>")
    none = F.array().cast("array<string>")
    found = docs.select("doc", "text", F.lit(0).alias("n_words"), F.array().cast("array<bigint>").alias("hits"),
                        none.alias("items"), none.alias("near_items"))
    for block in range(blocks):
        items = _item_words(tests.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block))
        if items:
            places = _candidates(docs, items).withColumnRenamed("doc", "of")
            joined = found.join(places, F.col("doc").eqNullSafe(F.col("of")), "left")
        else:
            joined = found.withColumn("places", F.lit(None).cast("array<struct<item:int,band:bigint>>"))
        check = _read_again(docs.sparkSession.sparkContext.broadcast(items))
        found = joined.select("doc", "text", "places", "hits", "items", "near_items").mapInArrow(check, schema)
    return found.select(F.col("doc").alias(key), "n_words", F.size("hits").cast("bigint").alias("n_hit"), "items", "near_items")
