"""Align the tokens of two tokenizers over the same text.

Both tokenizers cut a text's bytes into tokens. Where two cuts fall on one place, the
tokens before it can be compared. Such places are found by divide and conquer: the
shared cut nearest to the middle of an interval splits it in two, and an interval
without a shared cut is a group of tokens that only correspond as a whole. All
intervals of one depth are split at once.

Tokens of both kinds that end together are linked. One token's bytes then end with the
other's, so the number of different pairs is bounded by the lengths of the vocabularies'
entries, whatever the corpus: their counts are small enough to reach every task.
"""

from __future__ import annotations

import hashlib
import json
import os
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: How byte-level vocabularies cut text into words before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SLICE = 1 << 18  # characters aligned at once, or one longer text
_PAIR = 32  # a pair is its first id above this bit and its second below
_LINKS = "links array<bigint>"
_ROWS = 200  # whose links are counted at once


class Tokens(NamedTuple):
    """Vocabulary entries: their bytes, the number of these, and their ids as text followed by a separator."""

    entries: list[bytes]
    sizes: np.ndarray
    inner: np.ndarray  # before another token of the group
    last: np.ndarray  # at the end of a group's tokens of this kind


def _tokens(entries: list[bytes], end: str) -> Tokens:
    width = len(str(len(entries))) + 1
    return Tokens(entries, np.array([len(e) for e in entries], np.int64),
                  np.array([f"{i}," for i in range(len(entries))], f"S{width}"),
                  np.array([f"{i}{end}" for i in range(len(entries))], f"S{width}"))


def _byte_letters() -> dict[str, int]:
    """Which letter stands for each byte in a byte-level vocabulary: itself if it shows, else one from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + k): b for k, b in enumerate(hidden)}


@lru_cache(2)
def byte_tokenizer(path: str) -> tuple[tiktoken.Encoding, Tokens]:
    """A byte-level tokenizer from its JSON file. Ids follow the order of merges; special tokens are left out."""
    with open(path, encoding="utf-8") as file:
        stated = json.load(file)
    special = {t["id"] for t in stated["added_tokens"]}
    letters = _byte_letters()
    ranks = {bytes(letters[c] for c in entry): i for entry, i in stated["model"]["vocab"].items() if i not in special}
    entries = [b""] * (max(stated["model"]["vocab"].values()) + 1)
    for entry, i in ranks.items():
        entries[i] = entry
    return tiktoken.Encoding("bytes", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}), _tokens(entries, "|")


@lru_cache(2)
def piece_tokenizer(path: str) -> tuple[sentencepiece.SentencePieceProcessor, Tokens]:
    """A piece tokenizer from its model file; U+2581 stands for a space, <0xHH> for a byte."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    entries = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
               else model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.get_piece_size())]
    return model, _tokens(entries, ";")


def shared_cuts(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in two rising arrays of ends of all values that both hold, in order. The last values are equal."""
    found = [np.array([len(first) - 1])]
    low, high = np.array([0]), np.array([len(first) - 1])  # intervals of ``first`` that may hold a cut, without their end
    while len(low):
        middle = (low + high) // 2
        cut = np.full(len(low), -1)
        open_, step = np.flatnonzero(high > low), 0
        while len(open_):
            for at in (middle[open_] - step, middle[open_] + step) if step else (middle[open_],):
                inside = (at >= low[open_]) & (at < high[open_])
                ends = first[np.where(inside, at, 0)]
                common = inside & (second[np.searchsorted(second, ends)] == ends)
                cut[open_[common]] = at[common]
            step += 1
            left = (cut[open_] < 0) & ((middle[open_] - step >= low[open_]) | (middle[open_] + step < high[open_]))
            open_ = open_[left]
        low, high, cut = low[cut >= 0], high[cut >= 0], cut[cut >= 0]
        found.append(cut)
        low, high = np.stack([low, cut + 1], axis=1).ravel(), np.stack([cut, high], axis=1).ravel()
        low, high = low[low < high], high[low < high]
    cuts = np.sort(np.concatenate(found))
    return cuts, np.searchsorted(second, first[cuts])


def _byte_ids(text: str, path: str) -> np.ndarray:
    try:
        return byte_tokenizer(path)[0].encode_to_numpy(text, disallowed_special=()).astype(np.int64)
    except ValueError:  # a run of a million spaces is too long for its pattern matcher
        slower = Tokenizer.from_file(path)
        slower.encode_special_tokens = True
        return np.array(slower.encode(text, add_special_tokens=False).ids, np.int64)


def _tokenized(texts: list[str | None], byte_path: str, piece_path: str):
    """Rows that both tokenizers spell back, with their ids."""
    byte_tokens, (pieces, piece_tokens) = byte_tokenizer(byte_path)[1], piece_tokenizer(piece_path)
    for row, text in enumerate(texts):
        if not text:
            continue
        a = _byte_ids(" " + text, byte_path)
        b = np.array(pieces.encode(text), np.int64)
        spelt = b" " + text.encode()
        if (b"".join([byte_tokens.entries[i] for i in a.tolist()]) == spelt
                and b"".join([piece_tokens.entries[i] for i in b.tolist()]) == spelt):
            yield row, a, b


def _align_slice(texts: list[str | None], byte_path: str, piece_path: str) -> dict[str, list | np.ndarray]:
    n_a, n_b = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
    groups, links = [""] * len(texts), [np.empty(0, np.int64)] * len(texts)
    rows = list(_tokenized(texts, byte_path, piece_path))
    if rows:
        a_kind, b_kind = byte_tokenizer(byte_path)[1], piece_tokenizer(piece_path)[1]
        a, b = np.concatenate([r[1] for r in rows]), np.concatenate([r[2] for r in rows])
        a_cut, b_cut = shared_cuts(np.cumsum(a_kind.sizes[a]), np.cumsum(b_kind.sizes[b]))
        a_text, b_text = a_kind.inner[a], b_kind.inner[b]
        a_text[a_cut], b_text[b_cut] = a_kind.last[a[a_cut]], b_kind.last[b[b_cut]]
        # Tokens go into one sequence, group by group: first those of one kind, then those of the other.
        a_group = np.searchsorted(a_cut, np.arange(len(a)))
        b_group = np.searchsorted(b_cut, np.arange(len(b)))
        a_place = np.arange(len(a)) + np.concatenate([[0], b_cut + 1])[a_group]
        b_place = np.arange(len(b)) + (a_cut + 1)[b_group]
        spelt = np.zeros(len(a) + len(b), max(a_text.dtype, b_text.dtype))
        spelt[a_place], spelt[b_place] = a_text, b_text
        pair = a[a_cut] << _PAIR | b[b_cut]
        a_end, b_end = np.cumsum([len(r[1]) for r in rows]), np.cumsum([len(r[2]) for r in rows])
        upto = np.searchsorted(a_cut, a_end)
        for k, (row, own_a, own_b) in enumerate(rows):
            n_a[row], n_b[row] = len(own_a), len(own_b)
            text = spelt[a_end[k] - len(own_a) + b_end[k] - len(own_b):a_end[k] + b_end[k]].tobytes()
            groups[row] = text.replace(b"\0", b"")[:-1].decode()
            links[row] = pair[upto[k - 1] if k else 0:upto[k]]
    return {"n_a": n_a, "n_b": n_b, "groups": groups, "links": links}


def _slices(texts: list[str | None]):
    at = size = 0
    for k, text in enumerate(texts):
        size += len(text or "")
        if size >= SLICE or k == len(texts) - 1:
            yield texts[at:k + 1]
            at, size = k + 1, 0


def align_tokens(documents: DataFrame, byte_path: str | None = None, piece_path: str | None = None,
                 key: str = "doc_id", text: str = "text", digest: bool = False) -> DataFrame:
    """Each text in the tokens of a byte-level tokenizer (a) and a piece tokenizer (b), aligned.

    The paths must be readable on every executor; without them the files
    ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` of the folder TOKENIZER_DIR are
    taken. The byte-level tokenizer sees a space before each text, as the other adds
    one. Strings of special tokens are plain text.

    Returns one row per document row: ``key``, ``n_a`` and ``n_b`` tokens, ``groups``
    (``a1,a2|b1;a3|b2,b3``: ids in order, groups apart by ``;``) and ``links``, one for
    each pair of tokens that end together, for ``link_counts`` and ``weigh_links``.
    With ``digest``, ``groups`` is the SHA-256 of its text in lower-case hex, or still
    empty; the text itself is about four times as long as the document.

    Null and empty texts have no tokens, nor have those that a tokenizer doesn't spell
    back byte for byte. Repeated rows are aligned alike; other columns are ignored.
    """
    docs = documents.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    kind = docs.schema["doc"].dataType.simpleString()

    def align(batches):
        folder = os.environ.get("TOKENIZER_DIR", "")
        paths = (byte_path or os.path.join(folder, "byte_bpe_50k.json"), piece_path or os.path.join(folder, "piece_bpe_32k.model"))
        for batch in batches:
            done = 0
            for texts in _slices(batch.column(1).to_pylist()):
                found = _align_slice(texts, *paths)
                if digest:
                    found["groups"] = [g and hashlib.sha256(g.encode()).hexdigest() for g in found["groups"]]
                first = np.concatenate([[0], np.cumsum([len(x) for x in found["links"]])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, len(texts)), pa.array(found["n_a"]), pa.array(found["n_b"]),
                     pa.array(found["groups"], pa.string()),
                     pa.ListArray.from_arrays(first, pa.array(np.concatenate(found["links"])))],
                    ["doc", "n_a", "n_b", "groups", "links"])
                done += len(texts)

    return docs.mapInArrow(align, f"doc {kind}, n_a bigint, n_b bigint, groups string, {_LINKS}").withColumnRenamed("doc", key)


def _merged(pairs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    kept, at = np.unique(pairs, return_inverse=True)
    return kept, np.bincount(at, counts, len(kept)).astype(np.int64)


def link_counts(aligned: DataFrame) -> DataFrame:
    """How many links hold each pair of ids, over all rows: ``a``, ``b`` and ``count``."""

    def count(batches):
        pairs, counts = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            for k in range(0, len(batch), _ROWS):
                new = batch.column(0).slice(k, _ROWS).flatten().to_numpy()
                pairs, counts = _merged(np.concatenate([pairs, new]), np.concatenate([counts, np.ones(len(new), np.int64)]))
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "count"])

    found = aligned.select("links").mapInArrow(count, "pair bigint, count bigint").groupBy("pair").agg(F.sum("count").alias("count"))
    return found.select(F.shiftright("pair", _PAIR).cast("int").alias("a"),
                        F.col("pair").bitwiseAND((1 << _PAIR) - 1).cast("int").alias("b"), "count")


def weigh_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``aligned`` with two more columns in place of ``links``, from the ``link_counts`` of a corpus.

    ``n_best`` counts links whose pair is the most frequent one of its second id, ties
    included; ``count_sum`` adds up the counts of all links. Pairs that the corpus
    lacks count 0. ``counts`` holds at most as many pairs as the vocabularies' entries
    have endings, so it is sent to every task.
    """
    table = counts.toArrow()
    pair = table["a"].to_numpy().astype(np.int64) << _PAIR | table["b"].to_numpy()
    order = np.argsort(pair)
    pair, count, second = pair[order], table["count"].to_numpy()[order], table["b"].to_numpy()[order]
    highest = np.zeros(int(second.max()) + 1 if len(second) else 1, np.int64)
    np.maximum.at(highest, second, count)
    shared = aligned.sparkSession.sparkContext.broadcast((np.append(pair, -1), np.append(count, 0), np.append(count == highest[second], False)))

    def sums(links: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        pairs, counted, best = shared.value
        own = links.flatten().to_numpy()
        at = np.searchsorted(pairs[:-1], own)
        at = np.where(pairs[at] == own, at, len(pairs) - 1)
        upto = np.concatenate([[0], np.cumsum(links.value_lengths().fill_null(0).to_numpy())])
        return tuple(np.diff(np.concatenate([[0], np.cumsum(x[at], dtype=np.int64)])[upto]) for x in (best, counted))

    @F.arrow_udf("n_best bigint, count_sum bigint")
    def weigh(links: pa.Array) -> pa.Array:
        parts = [sums(links.slice(k, _ROWS)) for k in range(0, len(links), _ROWS)] or [(np.empty(0, np.int64),) * 2]
        return pa.StructArray.from_arrays([pa.array(np.concatenate(x)) for x in zip(*parts, strict=True)], ["n_best", "count_sum"])

    weighed = aligned.withColumn("_weighed", weigh("links"))
    return weighed.select(*[c for c in aligned.columns if c != "links"], "_weighed.n_best", "_weighed.count_sum")
