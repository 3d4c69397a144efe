"""Find stretches of words that repeat periodically, and cut them down to one period.

A run is a stretch whose words equal those one period before, at least ``TIMES`` periods
and ``SHORTEST`` words long. Words are appended one by one to a suffix automaton. All
strings that end at a new word lie on one path of its tree of suffix links, and each of
them last ended somewhere before. Accessing the path in a link-cut tree recolours it and
shows it as a few segments of one last end each. Where the distance between the last and
the new end is within a segment's string length, the string touches or overlaps its last
occurrence: a square, which grows to a run as long as the following words keep it up.

Only stretches in which a run is possible are searched: in a run every short window of
words recurs at most a third of the run away.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import BETWEEN_SPACES, CODES, Words, find_words, text_slices

SHORTEST = 24
TIMES = 3
#: The longest window of which every one inside a run recurs in it.
WINDOW = 1 + min(max(SHORTEST, TIMES * period) - 2 * period for period in range(1, SHORTEST))


def _nearest(words: Words) -> np.ndarray:
    """For every window of words, by its start, how near it recurs in the same row (0: nowhere)."""
    n = len(words.hashes) - WINDOW + 1
    near = np.zeros(max(n, 0), np.int64)
    if n < 2:
        return near
    window = np.zeros(n, np.uint64)
    for k in range(WINDOW):
        window = window * np.uint64(0xD6E8FEB86659FD93) + words.hashes[k:k + n]
    order = np.argsort(window, kind="stable")
    gap = np.diff(order)
    gap[(window[order[1:]] != window[order[:-1]]) | (words.rows[order[1:]] != words.rows[order[:-1]])] = 0
    near[order[1:]] = gap
    earlier = near[order[:-1]]
    near[order[:-1]] = np.where((gap > 0) & ((earlier == 0) | (gap < earlier)), gap, earlier)
    near[words.rows[:n] != words.rows[WINDOW - 1:]] = 0
    return near


def possible_stretches(words: Words) -> list[tuple[int, int]]:
    """Spans of words outside of which no run lies, none of them across rows."""
    near = _nearest(words)
    open_ = near > 0
    while True:
        edges = np.diff(np.concatenate([[0], open_.astype(np.int8), [0]]))
        starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        length = ends - starts + WINDOW - 1
        short = np.zeros(len(open_), bool)
        short[open_] = near[open_] * TIMES > np.repeat(length, ends - starts)
        if not short.any():
            wide = length >= SHORTEST
            return list(zip(starts[wide].tolist(), (starts + length)[wide].tolist(), strict=True))
        open_ &= ~short


def _automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Suffix links, longest string lengths, and the state of each prefix, of a suffix automaton."""
    link, size, steps, ends = [-1], [0], [{}], []
    last = 0
    for word in words:
        new = len(link)
        link.append(0)
        size.append(size[last] + 1)
        steps.append({})
        at = last
        while at >= 0 and word not in steps[at]:
            steps[at][word] = new
            at = link[at]
        if at >= 0:
            to = steps[at][word]
            if size[to] != size[at] + 1:
                twin = len(link)
                link.append(link[to])
                size.append(size[at] + 1)
                steps.append(steps[to].copy())
                link[to] = twin
                while at >= 0 and steps[at].get(word) == to:
                    steps[at][word] = twin
                    at = link[at]
                to = twin
            link[new] = to
        ends.append(new)
        last = new
    return link, size, ends


class _Paths:
    """A link-cut tree over a fixed tree, whose preferred paths each have a colour.

    Each path is a splay tree ordered by depth; the colour stands at its root.
    """

    def __init__(self, parents: list[int]):
        self.up = parents
        self.shallower, self.deeper = [-1] * len(parents), [-1] * len(parents)
        self.colour = [-1] * len(parents)

    def _splay(self, v: int) -> None:
        up, shallower, deeper = self.up, self.shallower, self.deeper

        def rotate(v: int, p: int) -> None:
            g = up[p]
            if shallower[p] == v:
                inner = deeper[v]
                shallower[p], deeper[v] = inner, p
            else:
                inner = shallower[v]
                deeper[p], shallower[v] = inner, p
            if inner >= 0:
                up[inner] = p
            up[p], up[v] = v, g
            if g >= 0:
                if shallower[g] == p:
                    shallower[g] = v
                elif deeper[g] == p:
                    deeper[g] = v
                else:
                    self.colour[v] = self.colour[p]
            else:
                self.colour[v] = self.colour[p]

        while True:
            p = up[v]
            if p < 0 or (shallower[p] != v and deeper[p] != v):
                return
            g = up[p]
            if g >= 0 and (shallower[g] == p or deeper[g] == p):
                if (shallower[g] == p) == (shallower[p] == v):
                    rotate(p, g)
                else:
                    rotate(v, p)
                    p = g
            rotate(v, p)

    def access(self, v: int, colour: int) -> list[tuple[int, int]]:
        """Give the path from ``v`` to the root one colour; returns its segments before: deepest node, colour."""
        segments, below = [], -1
        while v >= 0:
            self._splay(v)
            before = self.colour[v]
            segments.append((v, before))
            if self.deeper[v] >= 0:
                self.colour[self.deeper[v]] = before
            self.deeper[v] = below
            below, v = v, self.up[v]
        self.colour[below] = colour
        return segments


def find_runs(words: list[int]) -> list[tuple[int, int, int]]:
    """All runs (start, length, period), by start and period, of a list of hashed words."""
    link, size, ends = _automaton(words)
    paths = _Paths(link)
    found = {}
    for end, state in enumerate(ends):
        for node, last in paths.access(state, end):
            period = end - last
            if last >= 0 and size[node] >= (TIMES - 1) * period and size[node] + period >= SHORTEST:
                found[end - period - size[node] + 1, period] = end + 1
    return sorted((start, end - start, period) for (start, period), end in found.items())


def _collapsed(data: np.ndarray, offsets: np.ndarray, words: Words, dropped: np.ndarray) -> pa.Array:
    """The words of each row that are not dropped, joined by one space."""
    n = len(words.starts)
    kept = np.flatnonzero(~dropped)
    last = np.zeros(n, bool)
    last[kept[np.append(words.rows[kept[1:]] != words.rows[kept[:-1]], True)[:len(kept)]]] = True
    steps = np.zeros(len(data) + 2, np.int8)
    steps[words.starts[kept]] += 1
    steps[words.ends[kept] + ~last[kept]] -= 1
    inside = np.cumsum(steps[:len(data)], dtype=np.int8) > 0
    text = data.copy()
    text[words.ends[words.ends < offsets[words.rows + 1]]] = 0x20
    places = np.concatenate([[0], np.cumsum(inside)])[offsets]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1,
                                 [None, pa.py_buffer(places.astype(np.int64)), pa.py_buffer(text[inside])])


def collapse_runs(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Periodic runs of words in each text, and the text with one period left of each.

    Words are what white space (ASCII) separates, compared exactly. Returns one row
    per document row: ``key``, ``n_words``, ``runs`` (start, length, period; numbered
    in words from 0, by start and period) and ``collapsed``: the words that are in no
    run, or among the first period of every run that they are in, joined by one space.

    Null and empty texts have no words and no runs. Repeated rows are searched alike;
    other columns are ignored. A text is searched in one task, and only the stretches
    of it that may hold runs are kept as an automaton.
    """
    docs = documents.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    kind = docs.schema["doc"].dataType.simpleString()

    def search(batches):
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1)):
                words = find_words(data, offsets, BETWEEN_SPACES, CODES)
                runs = [[] for _ in range(len(offsets) - 1)]
                steps = np.zeros(len(words.hashes) + 1, np.int64)
                for start, end in possible_stretches(words):
                    own = words.rows[start]
                    for at, length, period in find_runs(words.hashes[start:end].tolist()):
                        runs[own].append({"start": int(start + at - words.first[own]), "length": length, "period": period})
                        steps[start + at + period] += 1
                        steps[start + at + length] -= 1
                texts = _collapsed(data, offsets, words, np.cumsum(steps[:-1]) > 0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(runs)), pa.array(np.diff(words.first)),
                     pa.array(runs, pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))),
                     texts.cast(pa.string())], ["doc", "n_words", "runs", "collapsed"])

    return docs.mapInArrow(search, f"doc {kind}, n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, "
                                   "collapsed string").withColumnRenamed("doc", key)
