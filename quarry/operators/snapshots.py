"""Keyed snapshots: one JSON payload per unique key, maintained by whole-table joins.

A snapshot is a DataFrame ``(key, content)`` with unique keys. Updates are
keyed payloads with an ordering column; the last update of a key wins.
Per-key reduction uses ``max_by`` with partial aggregation, so a key that
receives a large share of updates is reduced inside every task before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(updates: DataFrame, key: str, value: str, order: tuple[str, ...]) -> DataFrame:
    """The ``value`` of the last update per key by ``order`` (a total order)."""
    return (updates.groupBy(key)
            .agg(F.max_by(F.col(value), F.struct(*[F.col(o) for o in order])).alias(value)))


def upsert(snapshot: DataFrame, updates: DataFrame, key: str = "city", content: str = "content",
           body: str = "body", order: tuple[str, ...] = ("fetched_ms", "fetch_id")) -> DataFrame:
    """Replace known keys, insert unknown ones; the last update (by ``order``) wins.

    Updates with a NULL ``body`` are ignored. Applying the same updates twice
    gives the same snapshot.
    """
    fresh = latest_per_key(updates.filter(F.col(body).isNotNull()), key, body, order)
    merged = snapshot.select(key, content).join(fresh, key, "full_outer")
    return merged.select(key, F.coalesce(F.col(body), F.col(content)).alias(content))


def fallback(requests: DataFrame, snapshot: DataFrame, key: str = "city", content: str = "content",
             body: str = "body", request_id: str = "fetch_id") -> DataFrame:
    """Payload to show per request: fresh body, else stored content unless '', else NULL."""
    stored = snapshot.select(key, F.col(content).alias("_stored"))
    joined = requests.select(request_id, key, body).join(stored, key, "left")
    usable = F.when(F.col("_stored") != "", F.col("_stored"))
    return joined.select(
        request_id, key,
        F.coalesce(F.col(body), usable).alias("content"),
        F.when(F.col(body).isNotNull(), "fresh").when(usable.isNotNull(), "stored").otherwise("none").alias("origin"))


def delete_keys(snapshot: DataFrame, removals: DataFrame, key: str = "city") -> DataFrame:
    """Remove the listed keys (exact match); unknown and repeated keys are ignored."""
    return snapshot.join(removals.select(key), key, "left_anti")
