"""Near-duplicate documents by b-bit MinHash.

Documents become sets of word shingles. ``HASHES`` minima are taken of each set:
``ROWS`` of them at a time form the keys of ``BANDS`` buckets, in which
candidates meet, and the lowest ``BITS`` bits of each are packed into a short
signature. Equal bits of two signatures, corrected for chance, estimate their
similarity; pairs that may reach the threshold are confirmed on their full sets.

Equal sets are first brought down to one representative. Within a bucket, all
members are compared with its most central member, the one that shares most
buckets with others. Only where this leaves different groups in one bucket are
the members compared with each other: inside tasks, in blocks of bounded size,
so that neither a large group nor its pairs ever pass through one task. All joins
merge, since both sides grow with the documents: none is sent out whole through the
driver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.storage import stored
from quarry.llm.words import BETWEEN_SPACES, find_words, mixed, text_slices

BANDS, ROWS, BITS = 32, 4, 2
HASHES = BANDS * ROWS
BLOCK = 256  # documents
MARGIN = 5.0  # standard deviations of the estimate that a candidate may lie under the threshold

_random = np.random.default_rng(71)
_SCALE = _random.integers(0, 1 << 31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFT = _random.integers(0, 1 << 32, HASHES, dtype=np.uint32)
_PLACE = _random.integers(0, 1 << 62, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(column: pa.Array, words: int):
    """The sorted distinct shingle hashes of each text, in row order.

    A text of fewer than ``words`` words is one shingle; without words it is
    the empty set.
    """
    place = _PLACE if words <= len(_PLACE) else np.random.default_rng(words).integers(0, 1 << 63, words, dtype=np.uint64) | np.uint64(1)
    for _, data, offsets in text_slices(column):
        found = find_words(data, offsets, BETWEEN_SPACES)
        n = len(found.hashes)
        end = found.first[1:][found.rows]
        at = np.arange(n)
        total = np.zeros(n, np.uint64)
        for j in range(min(words, n)):
            total[:n - j] += np.where(at[:n - j] + j < end[:n - j], found.hashes[j:] * place[j], np.uint64(0))
        total = mixed(total)
        for a, b in zip(found.first[:-1], found.first[1:], strict=True):
            yield np.unique(total[a:max(b - words + 1, min(a + 1, b))])


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set that isn't empty."""
    low = shingles.astype(np.uint32)
    least = np.full(HASHES, np.uint32(0xFFFFFFFF))
    for k in range(0, len(low), 512):
        np.minimum(least, (low[k:k + 512, None] * _SCALE + _SHIFT).min(axis=0), out=least)
    return least


def packed_bits(least: np.ndarray) -> np.ndarray:
    """The lowest bits of the minima, packed into 64-bit words."""
    bits = mixed(least.astype(np.uint64)) & np.uint64((1 << BITS) - 1)
    per = 64 // BITS
    return np.bitwise_or.reduce(bits.reshape(-1, per) << (np.arange(per, dtype=np.uint64) * np.uint64(BITS)), axis=1)


def _signatures(documents: DataFrame, words: int) -> DataFrame:
    kind = documents.schema["doc"].dataType.simpleString()
    longs = HASHES * BITS // 64

    def sign(batches):
        for batch in batches:
            sizes, marks, bits, bands = [], [], [], []
            for shingles in shingle_sets(batch.column(1), words):
                sizes.append(len(shingles))
                marks.append((shingles.sum(dtype=np.uint64), mixed(shingles ^ _PLACE[0]).sum(dtype=np.uint64)))
                least = minima(shingles) if len(shingles) else np.zeros(HASHES, np.uint32)
                bits.append(packed_bits(least))
                keys = (least.astype(np.uint64).reshape(BANDS, ROWS) * _PLACE[:ROWS]).sum(axis=1, dtype=np.uint64)
                bands.append(mixed(keys + _PLACE[:BANDS]))
            marks = np.array(marks, np.uint64).reshape(-1, 2).view(np.int64)
            listed = lambda rows, width: pa.ListArray.from_arrays(
                np.arange(len(rows) + 1, dtype=np.int32) * width,
                pa.array(np.concatenate(rows).view(np.int64) if rows else np.empty(0, np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(marks[:, 0]), pa.array(marks[:, 1]),
                 listed(bits, longs), listed(bands, BANDS)], ["doc", "size", "mark", "check", "bits", "bands"])

    return documents.select("doc", "text").mapInArrow(
        sign, f"doc {kind}, size bigint, mark bigint, check bigint, bits array<bigint>, bands array<bigint>")


def least_estimate(percent: int) -> float:
    """The lowest estimate that a pair of the similarity asked for is expected to have."""
    chance = 2.0 ** -BITS
    share = chance + (1 - chance) * percent / 100
    return percent / 100 - MARGIN * (share * (1 - share) / HASHES) ** 0.5 / (1 - chance)


def corrected(equal, chance: float = 2.0 ** -BITS):
    """Similarity from the number of equal low bit groups, less those that are equal by chance."""
    return (equal / HASHES - chance) / (1 - chance)


def estimated_similarity(a: str, b: str) -> Column:
    """Estimated similarity of two sets from their signature columns."""
    ones = int("01" * 32, 2)
    equal = F.lit(0)
    for k in range(HASHES * BITS // 64):
        differ = F.col(a)[k].bitwiseXOR(F.col(b)[k])
        either = differ.bitwiseOR(F.shiftrightunsigned(differ, 1)).bitwiseAND(F.lit(ones))
        equal = equal + (64 // BITS - F.bit_count(either))
    return corrected(equal)


def _likely(pairs: DataFrame, signed: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose sizes and signatures allow the similarity asked for."""
    side = lambda x: signed.select(F.col("doc").alias(x), F.col("size").alias(f"{x}_size"), F.col("bits").alias(f"{x}_bits"))
    return (pairs.join(side("a").hint("merge"), "a").join(side("b").hint("merge"), "b")
            .filter(100 * F.least("a_size", "b_size") >= percent * F.greatest("a_size", "b_size"))
            .filter(estimated_similarity("a_bits", "b_bits") >= least_estimate(percent)).select("a", "b"))


def _confirmed(pairs: DataFrame, documents: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs whose full shingle sets reach the similarity."""
    side = lambda x: documents.select(F.col("doc").alias(x), F.col("text").alias(f"{x}_text"))
    kind = documents.schema["doc"].dataType.simpleString()

    def confirm(batches):
        for batch in batches:
            keep = []
            for a, b in zip(shingle_sets(batch.column(2), words), shingle_sets(batch.column(3), words), strict=True):
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return (pairs.join(side("a").hint("merge"), "a").join(side("b").hint("merge"), "b").select("a", "b", "a_text", "b_text")
            .mapInArrow(confirm, f"a {kind}, b {kind}"))


def linked_in_block(sets: list[np.ndarray], bits: np.ndarray, groups: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Positions of pairs from different groups whose sets reach the similarity."""
    sizes = np.array([len(x) for x in sets])
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    names, local = np.unique(np.concatenate(sets), return_inverse=True)
    inside, links = np.zeros(len(names), bool), []
    ones = np.uint64(int("01" * 32, 2))
    for k in range(len(sets) - 1):
        differ = bits[k + 1:] ^ bits[k]
        equal = HASHES - np.bitwise_count((differ | (differ >> np.uint64(1))) & ones).sum(axis=1, dtype=np.int64)
        likely = (corrected(equal) >= least_estimate(percent)) & (groups[k + 1:] != groups[k])
        if likely.any():
            own = local[starts[k]:starts[k] + sizes[k]]
            inside[own] = True
            both = np.add.reduceat(inside[local[starts[k + 1]:]], starts[k + 1:] - starts[k + 1], dtype=np.int64)
            inside[own] = False
            links += [(k, k + 1 + int(j)) for j in np.flatnonzero(
                likely & (100 * both >= percent * (sizes[k] + sizes[k + 1:] - both)))]
    return links


def _remaining(members: DataFrame, groups: DataFrame, signed: DataFrame, documents: DataFrame, words: int,
               percent: int) -> DataFrame:
    """Links (a, b) between different ``groups`` (node, component) that meet in a bucket of ``members`` (key, doc)."""
    kind = documents.schema["doc"].dataType.simpleString()
    grouped = stored(members.join(groups.hint("merge"), F.col("doc") == F.col("node"), "left")
                     .select("key", "doc", F.coalesce("component", "doc").alias("group")), "bucket-groups")
    mixed_keys = (grouped.groupBy("key").agg(F.min("doc").alias("first"), F.min("group").alias("low"), F.max("group").alias("high"))
                  .filter("low != high").select("key", "first"))
    open_docs = stored(grouped.join(mixed_keys.hint("merge"), "key"), "mixed-buckets")
    clusters = connected_components(open_docs.select(F.col("doc").alias("a"), F.col("first").alias("b")))
    sizes = clusters.groupBy("component").agg(F.count(F.lit(1)).alias("n"))
    total = max(1, open_docs.select("doc").distinct().count())
    blocks = F.ceil(F.col("n") / BLOCK)
    placed = (clusters.join(sizes.hint("merge"), "component").withColumn("blocks", blocks)
              .withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
              .select(F.col("node").alias("doc"), F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                      F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(1 + total // BLOCK)))
                      .otherwise(F.col("component")).alias("cluster"), (F.col("blocks") > 1).alias("large")))
    rows = (placed.join(open_docs.select("doc", "group").distinct().hint("merge"), "doc")
            .join(signed.select("doc", "bits").hint("merge"), "doc").join(documents.hint("merge"), "doc"))

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        block = block.drop_duplicates("doc")
        sets = list(shingle_sets(pa.array(block["text"], pa.string()), words))
        bits = np.stack(block["bits"].to_list()).view(np.uint64)
        docs = block["doc"].to_numpy()
        links = linked_in_block(sets, bits, block["group"].to_numpy(), percent)
        return pd.DataFrame({"a": docs[[a for a, _ in links]], "b": docs[[b for _, b in links]]})

    return (rows.select("large", "cluster", "i", "j", "doc", "group", "bits", "text")
            .groupBy("large", "cluster", "i", "j").applyInPandas(compare, f"a {kind}, b {kind}"))


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Groups of documents that are linked by near-duplicate pairs.

    Two documents are linked if ``100 * shared shingles >= percent * all their
    shingles``; shingles are ``words`` lower-cased words, and a shorter text is
    one shingle. Returns one row per document row: ``key``, ``n_shingles``,
    ``component_id`` (the smallest id of the group) and ``kept`` (whether the
    row has that id).

    Null texts and texts without words are linked with nothing. Rows that
    repeat an id belong to one group. A row without an id can only join a group
    of equal sets; otherwise its ``component_id`` is null and it is kept. Other
    columns are ignored.
    """
    docs = documents.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    signed = stored(_signatures(docs, words), "signatures")
    same = ["size", "mark", "check"]
    classes = stored(signed.filter("size > 0 and doc is not null").groupBy(*same).agg(F.min("doc").alias("first")), "equal-sets")
    chosen = stored(signed.join(classes.hint("merge"), same).filter("doc = first").drop("first").dropDuplicates(["doc", *same]), "representatives")

    held = chosen.select("doc", F.explode("bands").alias("key"))
    shared = held.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    members = stored(held.join(shared.hint("merge"), "key"), "buckets")
    central = members.groupBy("doc").agg(F.sum("n").alias("met"))
    pivots = (members.join(central.hint("merge"), "doc").groupBy("key")
              .agg(F.max_by("doc", F.struct("met", -F.col("doc"))).alias("pivot")))
    pairs = (members.join(pivots.hint("merge"), "key").filter("doc != pivot")
             .select(F.least("doc", "pivot").alias("a"), F.greatest("doc", "pivot").alias("b")).distinct())
    texts = docs.filter("doc is not null")
    links = stored(_confirmed(_likely(pairs, chosen, percent), texts, words, percent), "near-links")
    more = _remaining(members, connected_components(links), chosen, texts, words, percent)
    groups = connected_components(links.union(more))

    named = classes.join(groups.hint("merge"), F.col("first") == F.col("node"), "left").select(
        *[F.col(c).alias(f"_{c}") for c in same], F.coalesce("component", "first").alias("component"))
    matches = (F.col("size") == F.col("_size")) & (F.col("mark") == F.col("_mark")) & (F.col("check") == F.col("_check"))
    component = F.coalesce("component", "doc")
    return signed.join(named.hint("merge"), matches, "left").select(
        F.col("doc").alias(key), F.col("size").alias("n_shingles"), component.alias("component_id"),
        F.coalesce(F.col("doc") == component, component.isNull()).alias("kept"))
