"""Suffix arrays by induced sorting, a bucket at a time."""

from __future__ import annotations

import numpy as np


def _types(text: np.ndarray) -> np.ndarray:
    """True where a suffix is smaller than the next one. The text ends with its only smallest symbol."""
    n = len(text)
    smaller = np.zeros(n, bool)
    smaller[-1] = True
    differs = np.flatnonzero(text[:-1] != text[1:])
    following = np.searchsorted(differs, np.arange(n - 1))  # the next place where a run of equal symbols ends
    smaller[:-1] = text[differs[following]] < text[differs[following] + 1]
    return smaller


def _induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, induced from the leftmost-smaller ones in the order given."""
    symbols = int(text.max()) + 1
    stars = np.split(leftmost[np.argsort(text[leftmost], kind="stable")],
                     np.cumsum(np.bincount(text[leftmost], minlength=symbols))[:-1])
    large = _sweep(text, ~smaller, stars, range(symbols), after=True)
    # Smaller suffixes are induced from the right; the leftmost-smaller ones find their final places on the way.
    small = _sweep(text, smaller, [x[::-1] for x in large], range(symbols - 1, -1, -1), after=True)
    small[0] = np.array([len(text) - 1])
    return np.concatenate([part for c in range(symbols) for part in (large[c], small[c][::-1])])


def _sweep(text: np.ndarray, wanted: np.ndarray, given: list[np.ndarray], order, after: bool) -> list[np.ndarray]:
    """Suffixes of the wanted type in each bucket, in the order in which a scan meets their successors."""
    symbols = len(given)
    waiting: list[list[np.ndarray]] = [[] for _ in range(symbols)]
    done = [np.empty(0, np.int64)] * symbols
    for c in order:
        wave = np.concatenate(waiting[c]) if waiting[c] else np.empty(0, np.int64)
        found = []
        while len(wave) or given is not None:
            last = not len(wave)
            source = given[c] if last else wave
            if not last:
                found.append(wave)
            before = source[source > 0] - 1
            before = before[wanted[before]]
            first = text[before]
            own = first == c
            wave = before[own] if not last else np.empty(0, np.int64)
            others, first = before[~own], first[~own]
            if len(others):
                by = np.argsort(first.astype(np.uint16) if symbols < 1 << 16 else first, kind="stable")
                others, first = others[by], first[by]
                cuts = np.flatnonzero(first[1:] != first[:-1]) + 1
                for part, to in zip(np.split(others, cuts), first[np.concatenate(([0], cuts))], strict=True):
                    waiting[to].append(part)
            if last:
                break
        done[c] = np.concatenate(found) if found else done[c]
    return done


def _ranked(names: np.ndarray) -> np.ndarray:
    """Order of the suffixes of the reduced text. Names of neighbours are joined until all are different."""
    n, step = len(names), 1
    rank = names.astype(np.int64)
    while True:
        ahead = np.full(n, -1, np.int64)
        ahead[:n - step] = rank[step:]
        pair = rank * (n + 2) + ahead + 1
        order = np.argsort(pair, kind="stable")
        new = np.zeros(n, np.int64)
        new[order[1:]] = np.cumsum(pair[order[1:]] != pair[order[:-1]])
        if new[order[-1]] == n - 1:
            return order
        rank, step = new, 2 * step


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of ``text`` (symbols from 0, up to a few thousand) in order.

    Leftmost-smaller substrings are sorted by inducing, named, and the text of
    their names is sorted in turn; all other suffixes are induced from them.
    """
    if len(text) < 2:
        return np.arange(len(text))
    text = np.append(text.astype(np.int64) + 1, 0)
    smaller = _types(text)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    by_substring = _induce(text, smaller, leftmost)
    star = np.zeros(len(text), bool)
    star[leftmost] = True
    order = by_substring[star[by_substring]]
    place = np.zeros(len(text), np.int64)
    place[leftmost] = np.arange(len(leftmost))
    end = np.append(leftmost[1:], len(text) - 1)[place[order]]
    length = end - order
    same = np.zeros(len(order), bool)
    same[1:] = length[1:] == length[:-1]
    open_ = np.flatnonzero(same)
    offset = 0
    while len(open_):  # neighbours in order are equal if all their symbols are
        equal = text[order[open_] + offset] == text[order[open_ - 1] + offset]
        same[open_[~equal]] = False
        open_ = open_[equal & (offset < length[open_])]
        offset += 1
    names = np.zeros(len(leftmost), np.int64)
    names[place[order]] = np.cumsum(~same) - 1
    return _induce(text, smaller, leftmost[_ranked(names)])[1:]


def common_prefixes(data: np.ndarray, suffixes: np.ndarray, most: int) -> np.ndarray:
    """For each suffix, by its start, the bytes it shares with the one before it in order, up to ``most``.

    Eight bytes are compared at a time: the lowest bit in which they differ tells how many are equal.
    """
    padded = np.concatenate([data, np.zeros(most + 8, np.uint8)])
    eight = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    shared = np.zeros(len(data), np.int64)
    here, before = suffixes[1:], suffixes[:-1]
    for offset in range(0, most, 8):
        differs = eight[here + offset] ^ eight[before + offset]
        lowest = differs & (~differs + np.uint64(1))
        shared[here] += np.where(differs == 0, 8, np.log2(np.maximum(lowest, 1)).astype(np.int64) // 8)
        here, before = here[differs == 0], before[differs == 0]
    return np.minimum(shared, most)
