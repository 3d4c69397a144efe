"""Approximate nearest neighbours by a forest of random-projection trees.

Each tree halves the space again and again at the median of a random projection.
A query opens the leaves of all trees in one order, through a priority queue of
how far it lies on the wrong side of the splits above a leaf, and the vectors in
the opened leaves are ranked by their exact cosine.

The splits are fitted on a sample; every vector is put in a leaf of every tree.
Leaves are the unit of work, so no task holds more than a leaf and its queries.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.storage import stored

TREES = 6
SAMPLE = 20_000  # vectors that the splits are fitted on
LEAF = 400  # vectors that a leaf is meant to hold
MOST_LEVELS = 11
OPENED = 0.14  # share of all leaves that a query opens


class Forest:
    """Split directions and places of full binary trees; node 0 is the root, node n has children 2n+1 and 2n+2."""

    def __init__(self, sample: np.ndarray, levels: int, seed: int = 5):
        random = np.random.default_rng(seed)
        self.levels, nodes = levels, (1 << levels) - 1
        self.nodes = 2 * nodes + 1  # of a tree, with its leaves
        self.normals = np.zeros((TREES, nodes, sample.shape[1]))
        self.splits = np.zeros((TREES, nodes))
        for tree in range(TREES):
            parts = [np.arange(len(sample))]
            for node in range(nodes):
                rows = parts[node]
                normal = random.standard_normal(sample.shape[1])
                normal /= np.linalg.norm(normal)
                height = sample[rows] @ normal
                split = np.median(height) if len(rows) else 0.0
                self.normals[tree, node], self.splits[tree, node] = normal, split
                parts += [rows[height < split], rows[height >= split]]

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        out = np.zeros((len(vectors), TREES), np.int64)
        for tree in range(TREES):
            node = np.zeros(len(vectors), np.int64)
            for _ in range(self.levels):
                height = np.einsum("ij,ij->i", vectors, self.normals[tree, node])
                node = 2 * node + 1 + (height >= self.splits[tree, node])
            out[:, tree] = node
        return out

    def opened(self, vector: np.ndarray) -> list[tuple[int, int]]:
        """The leaves (tree, leaf) that a query opens, nearest first."""
        heights = self.normals @ vector - self.splits
        first_leaf, found = (1 << self.levels) - 1, []
        wanted = max(2 * TREES, round(OPENED * TREES * (1 << self.levels)))
        queue = [(0.0, tree, 0) for tree in range(TREES)]
        while queue and len(found) < wanted:
            cost, tree, node = heapq.heappop(queue)
            if node >= first_leaf:
                found.append((tree, node))
                continue
            height = heights[tree, node]
            own = 2 * node + 1 + int(height >= 0)
            heapq.heappush(queue, (cost, tree, own))
            heapq.heappush(queue, (cost + height * height, tree, 4 * node + 3 - own))
        return found


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length 1, in double precision."""
    wide = vectors.astype(np.float64)
    wide /= np.abs(wide).max(axis=1, keepdims=True)
    return wide / np.sqrt((wide * wide).sum(axis=1, keepdims=True))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def usable(vectors: DataFrame, width: int | None = None) -> DataFrame:
    """Rows (id, v) whose vector has a direction and the length ``width``, or else the commonest one."""
    least, most = F.array_min("v"), F.array_max("v")  # NaN counts as the greatest number
    finite = F.forall("v", lambda x: x.isNotNull()) & (least > float("-inf")) & (most < float("inf"))
    rows = vectors.filter(F.col("id").isNotNull() & finite & ((least != 0) | (most != 0)))
    if width is None:
        usual = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
        width = usual.n if usual else 0
    return rows.filter(F.size("v") == width)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id",
                       vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` found for each row of ``queries``, by cosine.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (the exact
    cosine); ties go to the smaller id. A row is never its own neighbour.

    Rows without an id, and vectors that are null, zero, of another length than
    most of ``vectors``, or hold a null or non-finite number take no part. Equal vectors are
    searched once, so any number of copies costs no more. Other columns are
    ignored.
    """
    rows = usable(vectors.select(F.col(key).cast("bigint").alias("id"), F.col(vector).alias("v")))
    spark = vectors.sparkSession
    result = "query_id bigint, rank int, vec_id bigint, score double"
    # No more than k copies of a vector, and the query itself, can be among the nearest.
    # Sorting by a hash first compares whole vectors only where the hashes are equal.
    order = Window.partitionBy("hash", "v").orderBy("id")
    distinct = stored(rows.distinct().withColumn("hash", F.xxhash64("v"))
                      .withColumn("place", F.row_number().over(order)).filter(F.col("place") <= k + 1)
                      .groupBy("hash", "v").agg(F.sort_array(F.collect_list("id")).alias("ids")).drop("hash"), "distinct-vectors")
    n = distinct.count()
    if not n:
        return spark.createDataFrame([], result)
    share = min(1.0, SAMPLE / n)
    sample = distinct.filter(F.pmod(F.xxhash64("v"), F.lit(1 << 30)) <= int(share * (1 << 30))).select("v").toArrow()["v"]
    width = len(distinct.first().v)
    asked = usable(queries.select(F.col(key).cast("bigint").alias("id"), F.col(vector).alias("v")), width).distinct()
    # Every distinct query vector has a number, which stands for it wherever the vector itself isn't needed.
    searched = stored(asked.select("v").distinct().withColumn("q", F.monotonically_increasing_id()), "query-vectors")
    fitted = unit(_matrix(pa.concat_arrays(sample.chunks), width)) if len(sample) else np.zeros((0, width))
    levels = int(np.clip(np.round(np.log2(max(1, n / LEAF))), 0, MOST_LEVELS))
    forest = spark.sparkContext.broadcast(Forest(fitted, levels))

    @F.arrow_udf("array<bigint>")
    def own_leaves(column: pa.Array) -> pa.Array:
        leaves = forest.value.leaves(unit(_matrix(column, width))) + np.arange(TREES) * forest.value.nodes
        return pa.ListArray.from_arrays(np.arange(len(column) + 1, dtype=np.int32) * TREES, leaves.ravel())

    @F.arrow_udf("array<bigint>")
    def opened_leaves(column: pa.Array) -> pa.Array:
        found = [[tree * forest.value.nodes + leaf for tree, leaf in forest.value.opened(x)] for x in unit(_matrix(column, width))]
        return pa.array(found, pa.list_(pa.int64()))

    def rank(members: pa.Table, visits: pa.Table) -> pa.Table:
        if not len(members) or not len(visits):
            return pa.table({"q": pa.array([], pa.int64()), "ids": pa.array([], pa.list_(pa.int64())), "score": pa.array([], pa.float64())})
        them, own = (unit(_matrix(x["v"].combine_chunks(), width)) for x in (members, visits))
        first, rows, best, scores = pc.list_element(members["ids"], 0).to_numpy(), [], [], []
        for k0 in range(0, len(own), 256):
            rough = own[k0:k0 + 256] @ them.T
            near = np.argsort(-rough, axis=1)[:, :k + 9]
            # Summed row by row, so that a pair scores the same in every leaf.
            exact = (them[near] * own[k0:k0 + 256, None]).sum(axis=2)
            order = np.lexsort((first[near], -exact), axis=1)[:, :k + 1]
            best.append(np.take_along_axis(near, order, 1).ravel())
            scores.append(np.take_along_axis(exact, order, 1).ravel())
            rows.append(np.repeat(np.arange(k0, k0 + len(near)), order.shape[1]))
        return pa.table({"q": visits["q"].take(pa.array(np.concatenate(rows))),
                         "ids": members["ids"].take(pa.array(np.concatenate(best))), "score": np.concatenate(scores)})

    members = distinct.select("v", "ids", F.explode(own_leaves("v")).alias("leaf"))
    visits = searched.select("v", "q", F.explode(opened_leaves("v")).alias("leaf"))
    found = members.groupBy("leaf").cogroup(visits.groupBy("leaf")).applyInArrow(rank, "q bigint, ids array<bigint>, score double")
    # A vector found in several trees has the same place each time, so each task passes on only its best ones.
    best = Window.partitionBy("q").orderBy(F.desc("score"), "ids")
    kept = found.withColumn("place", F.dense_rank().over(best)).filter(F.col("place") <= k + 1).distinct()
    joined = (asked.join(searched, "v").join(kept, "q").select(F.col("id").alias("query_id"), "score", F.explode("ids").alias("vec_id"))
              .filter("query_id != vec_id"))
    last = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (joined.withColumn("rank", F.row_number().over(last)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
