"""Words of Arrow text columns as 64-bit hashes, whole batches at a time.

Words are found on the UTF-8 bytes: white space, digits and ASCII letters are
single bytes, and every byte of a longer character counts as a word byte. ``A-Z``
hash like ``a-z``. Work space is bounded by ``SLICE`` bytes of text, or by the
longest text or word where that is longer.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE = 2 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))

_byte = np.arange(256)
BETWEEN_SPACES = ~(((_byte >= 0x09) & (_byte <= 0x0D)) | (_byte == 0x20))
LETTERS_AND_DIGITS = ((_byte >= 0x80) | ((_byte >= 0x30) & (_byte <= 0x39))
                      | ((_byte >= 0x41) & (_byte <= 0x5A)) | ((_byte >= 0x61) & (_byte <= 0x7A)))
CODES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64)
FOLDED_CODES = CODES.copy()
FOLDED_CODES[0x41:0x5B] = CODES[0x61:0x7B]


class Words(NamedTuple):
    """Words of a slice of rows: hash, byte span, row (from 0) and the first word of each row."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    first: np.ndarray


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser, so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP, _DOWN = _powers(_BASE, 1 << 16), _powers(_BASE_INVERSE, 1 << 16)


def text_slices(column: pa.Array, limit: int = SLICE) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bytes, offsets)`` of consecutive rows that hold at most ``limit`` bytes, or of one longer row.

    Null reads as empty text.
    """
    if column.null_count:
        column = pc.fill_null(column, "")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    if not len(column):
        return
    _, places, data = column.buffers()
    offsets = np.frombuffer(places, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        upto = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, data[offsets[row]:offsets[upto]], offsets[row:upto + 1] - offsets[row]
        row = upto


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = FOLDED_CODES) -> np.ndarray:
    """Hash of every byte span; spans are in order and don't overlap."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        upto = max(at + 1, int(np.searchsorted(ends, starts[at] + len(_UP) - 1, "right")))
        begin = starts[at]
        size = int(ends[upto - 1] - begin)
        up, down = (_UP, _DOWN) if size < len(_UP) else (_powers(_BASE, size + 1), _powers(_BASE_INVERSE, size + 1))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(codes[data[begin:begin + size]] * up[:size], out=sums[1:])
        s, e = starts[at:upto] - begin, ends[at:upto] - begin
        out[at:upto] = (sums[e] - sums[s]) * down[s]
        at = upto
    return mixed(out)


def find_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray, codes: np.ndarray = FOLDED_CODES) -> Words:
    """The words of a slice from ``text_slices``; ``word_bytes`` says which bytes words are made of.

    With ``CODES`` words are told apart by case, too.
    """
    inside = word_bytes[data]
    n = len(data)
    after = np.zeros(n + 1, bool)  # the byte before belongs to the same row and is a word byte
    after[1:] = inside
    after[offsets] = False
    starts = np.flatnonzero(inside & ~after[:-1])
    before = np.zeros(n + 1, bool)
    before[:-1] = inside
    before[offsets] = False
    ends = np.flatnonzero(inside & ~before[1:]) + 1
    first = np.searchsorted(starts, offsets)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    return Words(span_hashes(data, starts, ends, codes), starts, ends, rows, first)
