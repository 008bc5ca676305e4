"""Approximate nearest neighbours by stable projections and kd-trees.

Vectors are scaled to length one, so the largest cosine is the smallest distance, and
projected on a few random Gaussian directions. The square of a projected distance is then
the square of the true one times a chi-square variable. Each shard of vectors keeps a
kd-tree over its projections. A query visits leaves in the order of their projected
distance and compares the full vectors there. It stops once everything unseen would have
to be projected unusually far for being nearer than the current k-th neighbour: that is
the chi-square test.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SearchRules:
    """``confidence`` is the chance, per neighbour, that stopping loses nothing.

    A shard holds about ``shard_rows`` vectors and meets ``query_rows`` queries at a time,
    which bounds what one task keeps in memory.
    """

    neighbours: int = 5
    directions: int = 8
    confidence: float = 0.95
    leaf_rows: int = 64
    shard_rows: int = 8192
    query_rows: int = 2048


def chi_square_cdf(x: np.ndarray, degrees: int) -> np.ndarray:
    """Distribution function for an even number of degrees of freedom."""
    half = np.minimum(x / 2, 700)
    term, total = np.ones_like(half), np.ones_like(half)
    for i in range(1, degrees // 2):
        term = term * half / i
        total += term
    return 1 - np.exp(-half) * total


class ProjectionTree:
    """A kd-tree's leaves: row numbers and bounding boxes in the projected space."""

    def __init__(self, points: np.ndarray, leaf_rows: int):
        self.leaves: list[np.ndarray] = []
        waiting = [np.arange(len(points))]
        while waiting:
            rows = waiting.pop()
            if len(rows) <= leaf_rows:
                self.leaves.append(rows)
                continue
            axis = np.argmax(np.ptp(points[rows], axis=0))
            order = rows[np.argsort(points[rows, axis], kind="stable")]
            waiting += [order[: len(order) // 2], order[len(order) // 2 :]]
        self.low = np.array([points[r].min(0) for r in self.leaves])
        self.high = np.array([points[r].max(0) for r in self.leaves])

    def distances(self, query: np.ndarray) -> np.ndarray:
        """Squared distance from a projected query to each leaf's box."""
        gap = np.maximum(0, np.maximum(self.low - query, query - self.high))
        return (gap * gap).sum(1)


def search_shard(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, rules: SearchRules) -> list[tuple[int, int, float]]:
    """(query_id, vec_id, score) of each query's nearest vectors in one shard."""
    k = rules.neighbours
    # Copies of a vector have equal scores: only the smallest k + 1 ids can matter, one of them the query's own.
    order = np.lexsort((ids, *vectors.T))
    ids, vectors = ids[order], vectors[order]
    fresh = np.append(True, (vectors[1:] != vectors[:-1]).any(1))
    first = np.flatnonzero(fresh)
    size = np.diff(np.append(first, len(ids)))
    distinct = vectors[first]
    norms = np.sqrt((distinct * distinct).sum(1))
    units = distinct / norms[:, None]
    axes = np.random.default_rng(3).standard_normal((vectors.shape[1], rules.directions))
    tree = ProjectionTree(units @ axes, rules.leaf_rows)
    lengths = np.sqrt((queries * queries).sum(1))
    found = []
    for query_id, query, length in zip(query_ids.tolist(), queries, lengths):
        unit = query / length
        away = tree.distances(unit @ axes)
        rows, scores, worst = np.zeros(0, np.int64), np.zeros(0), np.inf
        visit = np.argsort(away, kind="stable")
        step = 4
        for at in range(0, len(visit), step):
            if np.isfinite(worst) and chi_square_cdf(away[visit[at]] / max(worst, 1e-12), rules.directions) >= rules.confidence:
                break
            new = np.concatenate([tree.leaves[leaf] for leaf in visit[at : at + step]])
            rows = np.append(rows, new)
            scores = np.append(scores, units[new] @ unit)
            if len(rows) > k + 1:
                keep = np.argpartition(-scores, k)[: k + 1]
                edge = scores[keep].min()
                keep = np.flatnonzero(scores >= edge - 1e-9)  # near ties are settled exactly below
                rows, scores = rows[keep], scores[keep]
            if size[rows].sum() > k:
                # The query itself may be among them, so the k-th other one is the (k + 1)-th.
                worst = 2 - 2 * scores.min()
        exact = (distinct[rows] * query).sum(1) / (norms[rows] * length)
        near = []
        for row, score in zip(rows.tolist(), exact.tolist()):
            copies = ids[first[row] : first[row] + min(size[row], k + 1)].tolist()
            near += [(-score, vec_id) for vec_id in copies if vec_id != query_id]
        found += [(query_id, vec_id, -score) for score, vec_id in sorted(near)[:k]]
    return found


def nearest_neighbours(vectors: DataFrame, every: int, rules: SearchRules = SearchRules()) -> DataFrame:
    """The nearest vectors by cosine of each row whose ``vec_id`` is divisible by ``every``.

    ``vectors`` has ``vec_id`` and ``embedding``. Returns query_id, rank (from 1), vec_id and
    score, the exact cosine in double precision; ties go to the smaller vec_id. A query never
    finds its own id. Vectors that are NULL, empty, zero or hold a NULL or non-finite
    component take no part, and vectors of different length never meet. Other columns are
    ignored.
    """
    numbers = F.col("embedding").cast("array<double>")
    valid = F.coalesce(F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(numbers, lambda x: x != 0), F.lit(False))
    rows = vectors.where("vec_id IS NOT NULL").where(valid).select("vec_id", numbers.alias("v"), F.size("embedding").alias("length"))
    shards = max(1, -(-vectors.count() // rules.shard_rows))
    blocks = max(1, -(-vectors.where(F.col("vec_id") % every == 0).count() // rules.query_rows))
    place = F.xxhash64("vec_id")
    shard, block = F.pmod(place, F.lit(shards)).cast("int"), F.pmod(place, F.lit(blocks)).cast("int")

    def numbered(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    data = rows.select("length", shard.alias("shard"), "vec_id", "v", numbered(blocks).alias("block"))
    queries = rows.where(F.col("vec_id") % every == 0).select("length", block.alias("block"), "vec_id", "v", numbered(shards).alias("shard"))

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        values = table["v"].combine_chunks()
        return table["vec_id"].to_numpy(), values.flatten().to_numpy().reshape(len(values), -1)

    def search(of_shard: pa.Table, of_block: pa.Table) -> pa.Table:
        found = search_shard(*matrix(of_shard), *matrix(of_block), rules) if len(of_shard) and len(of_block) else []
        query_ids, vec_ids, scores = zip(*found) if found else ((), (), ())
        return pa.table({"query_id": pa.array(query_ids, pa.int64()), "vec_id": pa.array(vec_ids, pa.int64()), "score": pa.array(scores, pa.float64())})

    keys = ["length", "shard", "block"]
    near = data.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= rules.neighbours)
    return ranked.select("query_id", "rank", "vec_id", "score")
