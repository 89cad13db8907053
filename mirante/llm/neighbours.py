"""Maximum inner product search using one vantage-point tree (Yianilos, 1993) per shard.

The inner product is not a metric, so the problem is reduced to Euclidean search. Within a shard, vectors are scaled to
a norm of at most 1 and augmented with a component that gives them unit norm; queries are normalised and padded with 0.
The nearest point then has the largest inner product. Sharding by norm keeps that component small and the bounds tight.

Each tree is stored implicitly in row order: the node over slots ``start`` to ``end`` holds its vantage point and radius
in the first slot, followed by the half of the points inside that radius, then the half outside. A task searches one
shard for one block of queries, so its memory is bounded and total work scales with queries times shards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    log2,
    pmod,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)

from mirante.llm.workspace import save_result
from mirante.operators.keyed import first_per_key
from mirante.operators.ranking import top_rows_per_group

_SHARD_KEYS = ["dimensions", "band", "part"]
_BANDS_PER_DOUBLING = 2
_ROUNDING_TOLERANCE = 1e-7
"""Slack for pruning bounds. Exceeds the rounding error of a cosine or a distance between unit vectors."""


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    """Keep one finite, non-zero vector without nulls per id, and add its ``dimensions`` and norm ``band``."""
    squared_norm = aggregate(
        col("embedding").cast("array<double>"), lit(0.0), lambda acc, x: acc + x * x
    )
    valid = vectors.select(
        col("vec_id").cast("long"), "embedding", squared_norm.alias("squared")
    )
    valid = valid.where(
        col("vec_id").isNotNull()
        & (col("squared") > 0)
        & (col("squared") < float("inf"))
    )
    band = F.round(log2("squared") * _BANDS_PER_DOUBLING / 2).cast("int")
    valid = valid.select(
        "vec_id", "embedding", size("embedding").alias("dimensions"), band.alias("band")
    )
    return first_per_key(valid, ["vec_id"], ["embedding"])


def _assign_partition(count_col: str) -> Column:
    return pmod(xxhash64("vec_id"), col(count_col))


def _explode_partitions(count_col: str) -> Column:
    return explode(sequence(lit(0).cast("long"), col(count_col) - 1))


def _embedding_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(float)
        .reshape(len(table), -1)
    )


def _split_index(start: int, end: int) -> int:
    return (start + 1 + end) // 2


def _build_tree(shard: pa.Table, leaf_rows: int) -> pa.Table:
    shard = shard.sort_by("vec_id")
    points = _embedding_matrix(shard)
    points /= np.linalg.norm(points, axis=1).max()
    points = np.column_stack(
        [points, np.sqrt(np.maximum(1 - (points**2).sum(axis=1), 0))]
    )
    order = np.arange(len(points))
    radii = np.full(len(points), np.nan)
    stack = [(0, len(points))]
    while stack:
        start, end = stack.pop()
        if end - start > leaf_rows:
            # Use the point farthest from the parent's vantage point, since distances vary most from a peripheral point.
            vantage = order[end - 1]
            others = order[start : end - 1].copy()
            distances = np.linalg.norm(points[others] - points[vantage], axis=1)
            by_distance = np.argsort(distances, kind="stable")
            middle = _split_index(start, end)
            order[start], order[start + 1 : end] = vantage, others[by_distance]
            radii[start] = distances[by_distance[middle - start - 1]]
            stack += [(start + 1, middle), (middle, end)]
    tree = shard.take(order).append_column("slot", pa.array(np.arange(len(order))))
    return tree.append_column("radius", pa.array(radii, mask=np.isnan(radii)))


def build_index(
    vectors: DataFrame, shard_rows: int = 16_384, leaf_rows: int = 256
) -> DataFrame:
    """Index each ``embedding`` in ``vectors`` by ``vec_id``. The index is a regular table that can be persisted.

    Rows with a null id are dropped, as are null, empty or zero vectors and those with a null or non-finite component.
    Duplicate ids keep the vector that sorts first. Sharding hashes the id, so identical vectors do not cause skew.
    """
    valid = save_result(_prepare_vectors(vectors))
    bands = save_result(
        valid.groupBy("dimensions", "band").agg(
            ceil(count("*") / shard_rows).alias("parts")
        )
    )
    sharded = valid.join(bands, ["dimensions", "band"]).withColumn(
        "part", _assign_partition("parts")
    )
    schema = sharded.withColumns(
        {"slot": col("vec_id"), "radius": lit(None).cast("double")}
    ).schema
    return save_result(
        sharded.groupBy(_SHARD_KEYS).applyInArrow(
            lambda shard: _build_tree(shard, leaf_rows), schema
        )
    )


class _TreeSearch:
    """Traverses one tree for a block of queries, tracking the top ``k`` results per query."""

    def __init__(self, tree: pa.Table, queries: pa.Table, k: int, relaxation: float):
        self.ids = tree["vec_id"].to_numpy()
        self.points = _embedding_matrix(tree)
        self.radii = tree["radius"].to_numpy()
        self.query_ids = queries["vec_id"].to_numpy()
        self.queries = _embedding_matrix(queries)
        self.scales = (
            np.linalg.norm(self.queries, axis=1)
            * np.linalg.norm(self.points, axis=1).max()
        )
        self.best_ids = np.zeros((len(queries), k), np.int64)
        self.best = np.full((len(queries), k), -np.inf)
        self.relaxation = relaxation

    def _distances(self, active: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(2 - 2 * scores / self.scales[active], 0))

    def _scan(self, start: int, end: int, active: np.ndarray) -> np.ndarray:
        """Update the top k of the ``active`` queries from a range of slots, and return the inner products."""
        products = self.queries[active] @ self.points[start:end].T
        is_candidate = (
            products
            >= (self.best[active, -1] - _ROUNDING_TOLERANCE * self.scales[active])[
                :, None
            ]
        )
        rows, slots = np.nonzero(
            is_candidate & (self.query_ids[active, None] != self.ids[start:end])
        )
        if len(rows):
            self._offer(active[rows], start + slots)
        return products

    def _offer(self, query_idx: np.ndarray, slots: np.ndarray) -> None:
        # Matrix product rounding depends on position. Sum in a fixed order so that identical vectors tie exactly.
        scores = sum(
            q[query_idx] * p[slots]
            for q, p in zip(self.queries.T, self.points.T, strict=True)
        )
        updated = np.flatnonzero(np.bincount(query_idx))
        k = self.best.shape[1]
        query_idx = np.append(query_idx, np.repeat(updated, k))
        ids = np.append(self.ids[slots], self.best_ids[updated])
        scores = np.append(scores, self.best[updated])
        order = np.lexsort((ids, -scores, query_idx))
        top_k = order[
            np.searchsorted(query_idx[order], updated)[:, None] + np.arange(k)
        ]
        self.best_ids[updated], self.best[updated] = ids[top_k], scores[top_k]

    def visit(self, start: int, end: int, active: np.ndarray) -> None:
        if start == end or not len(active):
            return
        if np.isnan(self.radii[start]):
            self._scan(start, end, active)
            return
        vantage_dist = self._distances(
            active, self._scan(start, start + 1, active)[:, 0]
        )
        is_inside = vantage_dist < self.radii[start]
        middle = _split_index(start, end)
        # By the triangle inequality, the distance to the boundary is a lower bound for the other subtree. Relaxation
        # inflates it, capped at the vantage distance for the inner subtree, which may hold copies of the vantage point.
        lower_bound = (
            np.abs(vantage_dist - self.radii[start]) - _ROUNDING_TOLERANCE
        ) * self.relaxation
        lower_bound = np.where(
            is_inside, lower_bound, np.minimum(lower_bound, vantage_dist)
        )

        def needs_other_subtree() -> np.ndarray:
            return lower_bound - _ROUNDING_TOLERANCE <= self._distances(
                active, self.best[active, -1]
            )

        # Each query searches its own subtree first, to tighten its bound before deciding whether to prune the other.
        self.visit(start + 1, middle, active[is_inside])
        self.visit(middle, end, active[~is_inside | needs_other_subtree()])
        self.visit(start + 1, middle, active[~is_inside & needs_other_subtree()])

    def found(self) -> dict[str, np.ndarray]:
        filled = np.nonzero(self.best > -np.inf)
        return {
            "query_id": self.query_ids[filled[0]],
            "vec_id": self.best_ids[filled],
            "score": self.best[filled],
        }


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    relaxation: float = 1.25,
    block_rows: int = 4096,
) -> DataFrame:
    """Return the top ``k`` neighbours found per query: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    The score is the exact inner product in double precision, and ties go to the smaller ``vec_id``. A branch is pruned
    unless it could hold a point ``relaxation`` times closer than the current k-th result; 1 makes the search exact.
    Results exclude the query's own id and vectors of a different dimension, so a query may get fewer than ``k`` rows.
    Queries that ``build_index`` would drop return no rows.
    """
    if relaxation < 1:
        raise ValueError("relaxation must be at least 1")

    def search_shard(tree: pa.Table, block: pa.Table) -> pa.Table:
        if not len(tree) or not len(block):
            return pa.schema(
                {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
            ).empty_table()
        searcher = _TreeSearch(tree.sort_by("slot"), block, k, relaxation)
        searcher.visit(0, len(tree), np.arange(len(block)))
        return pa.table(searcher.found())

    query_df = save_result(_prepare_vectors(queries).drop("band"))
    blocks = save_result(
        query_df.groupBy("dimensions").agg(
            ceil(count("*") / block_rows).alias("blocks")
        )
    )
    bands = save_result(index.select("dimensions", "band", "parts").distinct())
    trees = (
        index.join(blocks, "dimensions")
        .withColumn("block", _explode_partitions("blocks"))
        .drop("parts", "blocks")
    )
    query_df = query_df.join(blocks, "dimensions").withColumn(
        "block", _assign_partition("blocks")
    )
    query_df = (
        query_df.join(bands, "dimensions")
        .withColumn("part", _explode_partitions("parts"))
        .drop("parts", "blocks")
    )
    cogrouped = trees.groupBy(*_SHARD_KEYS, "block").cogroup(
        query_df.groupBy(*_SHARD_KEYS, "block")
    )
    hits = cogrouped.applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    return top_rows_per_group(
        hits, "query_id", k, [desc("score"), "vec_id"]
    ).withColumnRenamed("rank_no", "rank")


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours in ``retrieved``, for tuning ``relaxation``; 1 if none exist."""
    join_keys = ["query_id", "vec_id"]
    hits = exact.select(join_keys).join(
        retrieved.select(*join_keys, lit(1).alias("hit")), join_keys, "left"
    )
    return hits.agg(coalesce(avg(zeroifnull("hit")), lit(1.0))).first()[0]
