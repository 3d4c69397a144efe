"""Remove passages that already stand in an earlier document, with suffix arrays.

Any two equal strings of ``LENGTH`` bytes hold the same anchor at the same place:
the first of the ``GRAM`` bytes in them with the smallest hash. Neighbouring strings
with one anchor make a piece of text. Pieces meet by their anchor; equal ones are
brought down to the one of the smallest document. Different ones may still share some
strings. They are cut by how far their strings begin before the anchor, so that all
strings of a part hold a longer gram in common; parts meet by that gram, are laid end
to end in shards, and the shards' suffix arrays show the strings that they share.

A shard holds a bounded number of parts. Where an anchor has more different pieces
than that, its strings are compared singly: the smallest document of each string is
found by its digest, and joined to all others that hold it. So a passage may stand in
any number of documents.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.storage import stored
from quarry.llm.suffixes import common_prefixes, suffix_array
from quarry.llm.words import _BASE, _BASE_INVERSE, CODES, _powers, mixed, text_slices

LENGTH = 50
GRAM = 20
SHARD = 5_000  # parts of pieces
PART = 11  # strings of a part at most
_REACH = LENGTH - GRAM  # bytes that a string can reach beyond its anchor
_TAG = 32  # texts that share an id are told apart by a tag above this bit of their positions
_SHAPE = 1 << 10  # shapes of pieces: how far the anchor is from the first string, and how many strings there are
_LAST = (1 << 63) - 1


def _rolling(data: np.ndarray):
    """A function giving the hashes of strings of one length from the places where they start."""
    up, down = _powers(_BASE, len(data) + 1), _powers(_BASE_INVERSE, len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(CODES[data] * up[:-1], out=sums[1:])
    return lambda start, end: mixed((sums[end] - sums[start]) * down[start])


class Pieces(NamedTuple):
    """Runs of neighbouring strings with one anchor: row, first place in it, strings, anchor's distance, hashes."""

    rows: np.ndarray
    places: np.ndarray
    counts: np.ndarray
    before: np.ndarray  # bytes from the first string's start to the anchor
    anchors: np.ndarray
    hashes: np.ndarray


def find_pieces(data: np.ndarray, offsets: np.ndarray) -> Pieces:
    """The pieces of a slice; each string of ``LENGTH`` bytes within a row is in one of them."""
    n = len(data) - LENGTH + 1
    if n < 1:
        return Pieces(*[np.empty(0, np.int64)] * 4, *[np.empty(0, np.uint64)] * 2)
    string = _rolling(data)
    at = np.arange(n + _REACH)
    grams = string(at, at + GRAM)
    least, anchor, width = grams, at, 1  # the smallest hash in growing runs of neighbours, and where it is first
    while width <= _REACH:
        step = min(width, _REACH + 1 - width)
        left = least[:-step] <= least[step:]
        least, anchor = np.where(left, least[:-step], least[step:]), np.where(left, anchor[:-step], anchor[step:])
        width += step
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    start = np.flatnonzero(row[:n] == row[LENGTH - 1:])
    anchor = anchor[start]
    new = np.ones(len(start), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (row[start[1:]] != row[start[:-1]])
    first = np.flatnonzero(new)
    counts = np.diff(np.append(first, len(start)))
    begin, anchor = start[first], anchor[first]
    before = anchor - begin
    return Pieces(row[begin], begin - offsets[row[begin]], counts, before, grams[anchor],
                  mixed(string(begin, begin + counts - 1 + LENGTH) + before.astype(np.uint64)))


def _tag(text: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(text.tobytes(), digest_size=2).digest(), "big") << _TAG


def _slices(column: pa.Array):
    for row, data, offsets in text_slices(column, 1 << 20):
        yield row, data, offsets, np.array([_tag(data[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)], np.int64)


def _anchors(batches):
    for batch in batches:
        docs = batch.column(0).to_numpy()
        for first, data, offsets, tags in _slices(batch.column(1)):
            found = find_pieces(data, offsets)
            # All of this is shuffled. Anchors that share 48 bits by chance only make more pieces to compare.
            at = (found.places + tags[found.rows]) * _SHAPE + found.before * 32 + found.counts - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs[found.rows + first]), pa.array(at), pa.array(found.hashes.view(np.int64)),
                 pa.array((found.anchors >> np.uint64(16)).view(np.int64))], ["doc", "at", "piece", "anchor"])


def _parts(text: bytes, start: int, before: int, count: int, single: bool):
    """Parts of a piece: the gram that all strings of a part share, the part's place and its text.

    With ``single`` each string is a part, without a gram, and given as a digest.
    """
    if single:
        for s in range(start, start + count):
            yield None, s, hashlib.blake2b(text[s:s + LENGTH], digest_size=16).digest()
        return
    anchor = start + before
    for far in range(PART - 1, _REACH + PART, PART):  # strings that begin up to ``far`` bytes before the anchor
        a, b = max(start, anchor - far), min(start + count - 1, anchor - far + PART - 1)
        if a <= b:
            gram = text[anchor - far + PART - 1:anchor - far + LENGTH]
            yield int.from_bytes(hashlib.blake2b(gram, digest_size=8).digest(), "big", signed=True), a, text[a:b + LENGTH]


def _pieces(batches):
    """Parts of each document's open pieces; a part that a text repeats comes once, with all its places."""
    for batch in batches:
        docs = batch.column(0).to_numpy()
        for first, data, offsets, tags in _slices(batch.column(1)):
            keys, owners, places, texts = [], [], [], []
            for k, tag in enumerate(tags):
                text = data[offsets[k]:offsets[k + 1]].tobytes()
                found: dict[tuple, list[int]] = {}
                for piece in batch.column(2)[first + k].as_py():
                    if piece["place"] >> _TAG << _TAG == tag:
                        before, more = divmod(piece["shape"], 32)
                        for gram, at, part in _parts(text, piece["place"] - int(tag), before, more + 1, piece["n"] > SHARD):
                            found.setdefault((gram, part), []).append(at + int(tag))
                for (gram, part), at in found.items():
                    keys.append(gram)
                    owners.append(docs[first + k])
                    places.append(at)
                    texts.append(part)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), pa.array(owners, pa.int64()), pa.array(places, pa.list_(pa.int64())),
                 pa.array(texts, pa.binary())], ["key", "doc", "places", "text"])


_NO_SPANS = pd.DataFrame({"doc": [], "start": [], "end": []}, dtype="int64")


def _met(parts: pd.DataFrame) -> pd.DataFrame:
    """Parts whose gram also stands in another document."""
    _, key = np.unique(parts["key"].to_numpy(), return_inverse=True)
    docs = parts["doc"].to_numpy()
    low, high = np.full(len(docs), _LAST), np.full(len(docs), -_LAST)
    np.minimum.at(low, key, docs)
    np.maximum.at(high, key, docs)
    return parts[(low < high)[key]]


def shared_strings(parts: pd.DataFrame) -> pd.DataFrame:
    """Spans (doc, start, end) of strings of ``LENGTH`` bytes that also stand in a part of a smaller document."""
    parts = _met(parts)
    if not len(parts):
        return _NO_SPANS
    sizes = parts["text"].str.len().to_numpy()
    starts = np.cumsum(sizes + 1) - sizes - 1
    data = np.frombuffer(b"\0".join(parts["text"]) + b"\0", np.uint8)
    text = data.astype(np.int64) + 1
    text[starts + sizes] = 0  # ends each part
    order = suffix_array(text)
    owner = np.repeat(np.arange(len(sizes)), sizes + 1)[order]
    fits = order + LENGTH <= starts[owner] + sizes[owner]
    order, owner = order[fits], owner[fits]
    runs = np.flatnonzero(np.append(True, common_prefixes(data, order, LENGTH)[order[1:]] < LENGTH))
    docs = parts["doc"].to_numpy()[owner]
    least = np.repeat(np.minimum.reduceat(docs, runs), np.diff(np.append(runs, len(order))))
    late = np.flatnonzero(docs > least)
    if not len(late):
        return _NO_SPANS
    # A part stands at all its places.
    own, inside = owner[late], order[late] - starts[owner[late]]
    times = parts["places"].str.len().to_numpy()
    first = np.cumsum(times) - times
    repeat = np.repeat(np.arange(len(late)), times[own])
    nth = np.arange(len(repeat)) - np.repeat(np.cumsum(times[own]) - times[own], times[own])
    start = np.concatenate(parts["places"].to_numpy())[first[own[repeat]] + nth] + inside[repeat]
    doc = docs[late][repeat]
    by = np.lexsort((start, doc))
    doc, start = doc[by], start[by]
    new = np.ones(len(by), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + LENGTH)
    begins = np.flatnonzero(new)
    return pd.DataFrame({"doc": doc[begins], "start": start[begins], "end": start[np.append(begins[1:], len(by)) - 1] + LENGTH})


def later_strings(strings: DataFrame) -> DataFrame:
    """Spans (doc, start, end) of single strings (doc, place, text) that also stand in a smaller document."""
    first = stored(strings.groupBy("text").agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
                   .filter("first < last").select("text", "first"), "first-strings")
    return (strings.join(first, "text").filter("doc > first")
            .select("doc", F.col("place").alias("start"), (F.col("place") + LENGTH).alias("end")))


def repeated_spans(documents: DataFrame) -> DataFrame:
    """``doc`` and its repeated spans, an array of (start, end), from documents (doc, text)."""
    found = documents.mapInArrow(_anchors, "doc bigint, at bigint, piece bigint, anchor bigint")
    equal, near = Window.partitionBy("anchor", "piece"), Window.partitionBy("anchor")
    met = (found.repartition("anchor")
           .withColumn("first", F.min("doc").over(equal))
           .withColumn("low", F.min("piece").over(near)).withColumn("high", F.max("piece").over(near))
           .withColumn("n", F.count(F.when(F.col("doc") == F.col("first"), 1)).over(near)))
    met = stored(met.filter("doc > first or low != high")
                 .select("doc", F.shiftright("at", 10).alias("place"), (F.col("at") % _SHAPE).cast("smallint").alias("shape"), "n",
                         (F.col("doc") > F.col("first")).alias("late")), "anchors")
    whole = met.filter("late").select("doc", F.col("place").alias("start"), (F.col("place") + F.col("shape") % 32 + LENGTH).alias("end"))

    open_ = met.filter("not late").groupBy("doc").agg(F.collect_list(F.struct("place", "shape", "n")).alias("anchors"))
    pieces = stored(documents.join(open_, "doc").select("doc", "text", "anchors")
                    .mapInArrow(_pieces, "key bigint, doc bigint, places array<bigint>, text binary"), "pieces")
    long = pieces.filter("key IS NOT NULL")
    shards = 1 + long.count() // SHARD
    spans = (long.groupBy(F.pmod(F.xxhash64("key"), F.lit(shards)))
             .applyInPandas(shared_strings, "doc bigint, start bigint, end bigint"))
    single = later_strings(pieces.filter("key IS NULL").select("doc", F.explode("places").alias("place"), "text"))
    return whole.union(spans).union(single).groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def removed_bytes(size: int, tag: int, spans: list[dict]) -> np.ndarray:
    """Which bytes of a text its spans cover. Spans of other texts with the same id have other tags."""
    steps = np.zeros(size + 1, np.int64)
    for span in spans:
        if (span["end"] - 1) >> _TAG << _TAG == tag:
            steps[max(0, span["start"] - tag)] += 1
            steps[min(size, span["end"] - tag)] -= 1
    return np.cumsum(steps[:-1]) > 0


def remove_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text", with_text: bool = False) -> DataFrame:
    """Documents without the passages that earlier ones hold.

    A byte is removed if a string of ``LENGTH`` bytes that covers it also starts
    in a document with a smaller ``key`` (a number). Texts are compared as UTF-8
    and as they came in. Returns one row per document row: ``key``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal removed runs), ``kept_sha256`` of the
    remaining bytes and, if ``with_text``, those as ``text``, less any character
    that was cut in two.

    Null is an empty text, and texts under ``LENGTH`` bytes stay whole. Rows that
    repeat an id don't take from each other. A row without an id comes after all
    others. Other columns are ignored.
    """
    docs = documents.select(F.coalesce(F.col(key).cast("bigint"), F.lit(_LAST)).alias("doc"), F.col(text).alias("text"))

    def cut(batches):
        for batch in batches:
            out = {"n_bytes": [], "n_removed": [], "n_spans": [], "kept_sha256": [], "text": []}
            for first, data, offsets, tags in _slices(batch.column(1)):
                for k, tag in enumerate(tags):
                    own = data[offsets[k]:offsets[k + 1]]
                    gone = removed_bytes(len(own), int(tag), batch.column(2)[first + k].as_py() or [])
                    kept = own[~gone].tobytes()
                    out["n_bytes"].append(len(own))
                    out["n_removed"].append(int(gone.sum()))
                    out["n_spans"].append(int((gone[1:] & ~gone[:-1]).sum() + gone[:1].sum()))
                    out["kept_sha256"].append(hashlib.sha256(kept).hexdigest())
                    out["text"].append(kept.decode("utf-8", "ignore") if with_text else None)
            numbers = [pa.array(out[c], pa.int64()) for c in ("n_bytes", "n_removed", "n_spans")]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *numbers, pa.array(out["kept_sha256"], pa.string()), pa.array(out["text"], pa.string())],
                ["doc", *out])

    found = docs.join(repeated_spans(docs), "doc", "left").select("doc", "text", "spans").mapInArrow(
        cut, "doc bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, text string")
    return found.select(F.nullif("doc", F.lit(_LAST)).alias(key), "n_bytes", "n_removed", "n_spans", "kept_sha256",
                        *["text"] * with_text)
