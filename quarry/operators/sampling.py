"""Exact-size, repeatable sampling by a seeded hash.

Every row gets the key ``md5(seed + ':' + id...)`` (lower-case hex); the sample
is the ``n`` rows with the smallest keys, ties broken by the id columns. The
result depends only on the seed, the ids and ``n``, never on partitioning.

A plain ``orderBy(key).limit(n)`` would funnel ``n`` rows through one task. We
instead count rows per key prefix (a small, fixed number of groups), keep
every prefix wholly below the cut, and descend into the one prefix that
straddles it until it is small enough to sort. Each step is one aggregated
scan; only prefix counts (at most ``16 ** PREFIX_STEP`` rows) reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Hex digits added to the key prefix per refinement step: 16**3 = 4096 groups.
PREFIX_STEP = 3
# A straddling prefix with at most this many rows is sorted directly.
SORT_LIMIT = 200_000
# MD5 hex keys have 32 digits; refinement never goes past them.
KEY_DIGITS = 32


def seeded_key(seed: str, *ids: str) -> Column:
    parts = [F.lit(seed)]
    for i in ids:
        parts += [F.lit(":"), F.col(i).cast("string")]
    return F.md5(F.concat(*parts))


def _prefix_counts(df: DataFrame, length: int) -> list[tuple[str, int]]:
    rows = (df.groupBy(F.substring("_key", 1, length).alias("p"))
            .agg(F.count(F.lit(1)).alias("c")).collect())
    return sorted((r["p"], r["c"]) for r in rows)


def seeded_sample(df: DataFrame, seed: str, ids: tuple[str, ...], n: int | None = None,
                  fraction: float | None = None) -> DataFrame:
    """The ``n`` rows (or ``floor(fraction * rows)``) with the smallest seeded keys.

    ``ids`` must identify a row; they also break ties between equal keys.
    """
    keyed = df.withColumn("_key", seeded_key(seed, *ids))
    length = PREFIX_STEP
    counts = _prefix_counts(keyed, length)
    if n is None:
        if fraction is None:
            raise ValueError("give n or fraction")
        n = int(sum(c for _, c in counts) * fraction)
    columns = df.columns
    if n <= 0:
        return df.limit(0)

    below = None          # every key < below is in the sample
    scope = keyed         # rows under the straddling prefix
    need = n
    while True:
        cum = 0
        boundary = None
        for prefix, c in counts:
            if cum + c >= need:
                boundary = (prefix, c)
                break
            cum += c
        if boundary is None:
            # Fewer rows than asked: the whole scope is taken.
            taken = keyed.filter(F.col("_key") < below) if below is not None else None
            rest = scope
            break
        prefix, c = boundary
        below = prefix
        need -= cum
        scope = scope.filter(F.col("_key").startswith(prefix))
        if c == need:
            taken = keyed.filter(F.col("_key") < prefix)
            rest = scope
            break
        if c <= SORT_LIMIT or length >= KEY_DIGITS:
            taken = keyed.filter(F.col("_key") < prefix)
            rest = scope.orderBy("_key", *ids).limit(need)
            break
        length = min(length + PREFIX_STEP, KEY_DIGITS)
        counts = _prefix_counts(scope, length)

    parts = [x for x in (taken, rest) if x is not None]
    out = parts[0]
    for extra in parts[1:]:
        out = out.unionByName(extra)
    return out.select(*columns)
