"""Mix sources to target weights by capped water-filling.

Every source has a weight and may be repeated at most ``max_epochs`` times. The
wanted number of words is shared out by weight; a source whose share exceeds
its cap is clamped to it, and the excess is shared again among the others until
no source is above its cap. Each source then supplies whole repetitions of all
its documents plus a seeded part of one more repetition that ends at the target.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.storage import stored
from quarry.operators.ranking import with_global_position

WORD = r"[^\x20\x09-\x0D]+"
ROWS_PER_SLICE = 50_000


def word_count(text: str) -> Column:
    """Number of whitespace-separated words; null counts as no words."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("bigint")


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """``sources`` with a ``weight``: the given weights in turn, by code point order of ``source``, null last."""
    ranked = with_global_position(sources, [F.col("source").asc_nulls_last()], "_place")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return ranked.withColumn("weight", cycle[((F.col("_place") - 1) % len(weights)).cast("int")]).drop("_place")


def water_level(sources: DataFrame, wanted: float, max_epochs: float) -> float:
    """The words per unit of weight at which clamped shares add up to ``wanted``.

    Only sums leave the cluster in each pass. Infinite when every source is at
    its cap (the caps together hold less than ``wanted``).
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    level, clamped = 0.0, -1
    while True:
        over = cap < F.lit(level) * F.col("weight")
        row = sources.agg(
            F.count(F.when(over, 1)).alias("n"),
            F.coalesce(F.sum(F.when(over, cap)), F.lit(0.0)).alias("full"),
            F.coalesce(F.sum(F.when(~over, F.col("weight"))), F.lit(0.0)).alias("free")).first()
        if row.n == clamped:
            return level
        if not row.free:
            return math.inf
        clamped, level = row.n, (wanted - row.full) / row.free


def mix_sources(documents: DataFrame, weights: tuple[float, ...], share: float, max_epochs: float,
                key: str = "doc_id", source: str = "source", text: str = "text", seed: int = 11) -> DataFrame:
    """How many words of each document the mix takes.

    Returns one row per input row: ``key``, ``source``, ``size`` (words),
    ``source_size``, ``target`` (words wanted from the source) and ``taken``
    (words taken, repetitions counted). ``share`` is the size of the mix as a
    multiple of all words. ``weights`` are dealt to the sources in turn, in code
    point order.

    Null text has no words and nothing is taken from it; null is a source like
    any other; repeated rows count as documents of their own; other columns are
    ignored; an empty table gives no rows. The same rows and seed always give
    the same mix: one partial repetition visits documents in the order of a
    seeded hash, and the last one visited may be taken in part.
    """
    sized = stored(documents.select(
        F.col(key).alias("key"), F.col(source).alias("source"), word_count(text).alias("size"),
        F.xxhash64(F.lit(seed), F.col(key)).alias("draw")), "mix-sizes")
    totals = sized.agg(F.count(F.lit(1)), F.sum("size")).first()
    rows, words = totals[0], totals[1] or 0
    sources = stored(cyclic_weights(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights),
                     "mix-sources")
    level = water_level(sources, share * words, max_epochs)
    cap = F.col("source_size") * F.lit(float(max_epochs))
    target = cap if math.isinf(level) else F.least(cap, F.lit(level) * F.col("weight"))
    whole = F.floor(F.col("target") / F.greatest(F.col("source_size"), F.lit(1)))
    plan = (sources.withColumn("target", target).withColumn("whole", whole)
            .withColumn("cut", F.round(F.col("target") - F.col("whole") * F.col("source_size")).cast("bigint")))

    # Words that come before a document in its source's seeded order: running sums
    # inside slices of bounded size, plus the sums of the slices before.
    slices = max(1, rows // ROWS_PER_SLICE)
    sliced = sized.withColumn("slice", F.pmod(F.col("draw"), F.lit(slices)))
    in_slice = Window.partitionBy("source", "slice").orderBy("draw", "key", "size")
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (sliced.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
               .withColumn("offset", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0))))
    offsets = offsets.join(plan, offsets["source"].eqNullSafe(plan["source"])).select(
        offsets["source"].alias("of"), F.col("slice").alias("at"), "offset", "source_size", "target", "whole", "cut")
    placed = sliced.withColumn("upto", F.sum("size").over(
        in_slice.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    joined = placed.join(offsets, placed["source"].eqNullSafe(offsets["of"]) & (F.col("slice") == F.col("at")))
    before = F.col("offset") + F.col("upto") - F.col("size")
    part = F.greatest(F.lit(0), F.least(F.col("size"), F.col("cut") - before))
    return joined.select(F.col("key").alias(key), F.col("source").alias(source), "size", "source_size", "target",
                         (F.col("whole") * F.col("size") + part).cast("bigint").alias("taken"))
