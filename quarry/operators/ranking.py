"""Dense 1-based positions in a global order without a single-task window.

``row_number()`` over an unpartitioned window pulls every row into one task.
Instead the rows are range-sorted across tasks, tagged with
``monotonically_increasing_id`` (partition index in the upper bits, row index
in the lower 33), written once to the checkpoint folder so the tags are fixed,
and shifted by the row count of all earlier partitions. Only one row per
partition (a proven bound) is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_root

_ROW_BITS = 33


def with_global_position(df: DataFrame, order: list, name: str = "pos") -> DataFrame:
    """``df`` plus a bigint column ``name`` numbering rows 1.. in ``order``.

    ``order`` must be a total order for the numbering to be repeatable.
    """
    checkpoint_root(df.sparkSession)
    tagged = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.checkpoint(eager=True)
    part = F.shiftright("_mid", _ROW_BITS)
    sizes = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    row_in_part = F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    joined = tagged.join(F.broadcast(offsets), part == F.col("_part"))
    return joined.select(*df.columns, (F.col("_off") + row_in_part + 1).cast("bigint").alias(name))


def nth_smallest(df: DataFrame, column: str, n: int, ranges: int = 4096) -> int | None:
    """The ``n``-th smallest value (from 1) of a whole-number column, or None if there are fewer.

    Values are counted in at most ``ranges`` ranges, then those of the range that holds
    the answer in smaller ones, and so on: nothing is sorted, and only counts reach the driver.
    """
    low, high, total = df.agg(F.min(column), F.max(column), F.count(column)).first()
    if not 1 <= n <= total:
        return None
    while low < high:
        width = (high - low) // ranges + 1
        at = F.expr(f"(`{column}` - {low}) div {width}").alias("_range")
        for r in df.filter(F.col(column).between(low, high)).groupBy(at).count().orderBy("_range").collect():
            if n <= r["count"]:
                low, high = low + r["_range"] * width, min(high, low + (r["_range"] + 1) * width - 1)
                break
            n -= r["count"]
    return low
