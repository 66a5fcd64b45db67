"""Exact top-k search over integer vectors, using one KD-tree per shard.

Each query first searches a single shard. Its k-th best score there becomes the initial lower bound for
pruning bounding boxes and hits in all other shards. Pruning skips most of the work for low-dimensional or
clustered vectors. For uniformly distributed high-dimensional vectors, nearly all leaves are scanned using
matrix multiplication.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.arrays import segment_indices
from shelfcast.llm.cluster import prepare_workers
from shelfcast.settings import require
from shelfcast.sources.folders import checkpoint

INNER_PRODUCT = "inner_product"
EUCLIDEAN = "euclidean"
HITS_SCHEMA = "query_id BIGINT, vec_id BIGINT, score BIGINT"
SCORE_SENTINEL = -(2**63)
# Maximum squared norms for which scores are exact in int64 and float64, respectively.
MAX_SQUARED_LENGTH = 2.0**60
MAX_FOR_DOUBLES = 2.0**50


@dataclass(frozen=True)
class KdSearchSettings:
    """Top-k search settings. The score is the inner product or the negative squared Euclidean distance.

    A task holds one shard of about ``shard_rows`` vectors and one block of about ``block_queries`` queries.
    """

    k: int = 5
    metric: str = INNER_PRODUCT
    shard_rows: int = 8192
    block_queries: int = 8192
    leaf_rows: int = 128

    def __post_init__(self) -> None:
        require(
            self.metric in (INNER_PRODUCT, EUCLIDEAN), f"unknown metric {self.metric}"
        )
        require(
            min(self.k, self.shard_rows, self.block_queries, self.leaf_rows - 1) >= 1,
            "a size is too small",
        )


class KdTree:
    """KD-tree with median splits on the widest axis of each tight bounding box.

    Node i has children 2i and 2i + 1.
    """

    def __init__(
        self, ids: np.ndarray, points: np.ndarray, settings: KdSearchSettings
    ) -> None:
        self._settings = settings
        self._ids = ids.copy()
        self._points = points.copy()
        self._leaves = 1 << (math.ceil(len(ids) / settings.leaf_rows) - 1).bit_length()
        self._low, self._high = np.zeros(
            (2, 2 * self._leaves, points.shape[1]), points.dtype
        )
        self._rows = {1: slice(0, len(ids))}
        for node in range(1, 2 * self._leaves):
            rows = self._rows[node]
            node_points = self._points[rows]
            self._low[node], self._high[node] = node_points.min(
                axis=0
            ), node_points.max(axis=0)
            if node < self._leaves:
                axis = np.argmax(self._high[node] - self._low[node])
                mid = len(node_points) // 2
                order = np.argpartition(node_points[:, axis], mid)
                self._points[rows], self._ids[rows] = (
                    node_points[order],
                    self._ids[rows][order],
                )
                self._rows[2 * node] = slice(rows.start, rows.start + mid)
                self._rows[2 * node + 1] = slice(rows.start + mid, rows.stop)

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, min_scores: np.ndarray
    ) -> pa.Table:
        """Return each query's top k rows that reach its minimum score, excluding its own id.

        Runs a best-first search vectorized across queries. A query's minimum score is raised to its k-th
        best score, and the query finishes when no bounding box can reach it. Boxes that tie are still
        visited because they may contain smaller ids.
        """
        min_scores = min_scores.astype(queries.dtype)
        scores = np.full(
            (len(queries), self._settings.k), SCORE_SENTINEL, queries.dtype
        )
        ids = np.zeros(scores.shape, np.int64)
        frontier = np.full(
            (len(queries), 2 * self._leaves), SCORE_SENTINEL, queries.dtype
        )
        frontier[:, 1] = self._bound(queries, 1)
        active = np.arange(len(queries))
        while len(active):
            nodes = frontier[active].argmax(axis=1)
            bounds = frontier[active, nodes]
            is_active = (bounds > SCORE_SENTINEL) & (bounds >= min_scores[active])
            active = active[is_active]
            nodes = nodes[is_active]
            frontier[active, nodes] = SCORE_SENTINEL

            is_leaf = nodes >= self._leaves
            descending = active[~is_leaf]
            parents = nodes[~is_leaf]
            for children in (2 * parents, 2 * parents + 1):
                frontier[descending, children] = self._bound(
                    queries[descending], children
                )
            for leaf in np.unique(nodes[is_leaf]):
                batch = active[nodes == leaf]
                rows = self._rows[leaf]
                new_scores = self._scores(queries[batch], self._points[rows])
                is_hit = (new_scores >= min_scores[batch, None]) & (
                    self._ids[rows] != query_ids[batch, None]
                )
                has_hit = is_hit.any(axis=1)
                if has_hit.any():
                    batch = batch[has_hit]
                    new_scores = np.where(
                        is_hit[has_hit], new_scores[has_hit], SCORE_SENTINEL
                    )
                    all_ids = np.hstack(
                        [ids[batch], np.broadcast_to(self._ids[rows], new_scores.shape)]
                    )
                    all_scores = np.hstack([scores[batch], new_scores])
                    top_idx = np.lexsort([~all_ids, all_scores])[
                        :, : -self._settings.k - 1 : -1
                    ]
                    ids[batch] = np.take_along_axis(all_ids, top_idx, axis=1)
                    scores[batch] = np.take_along_axis(all_scores, top_idx, axis=1)
                    min_scores[batch] = np.maximum(min_scores[batch], scores[batch, -1])

        query_idx, rank_idx = np.nonzero(scores > SCORE_SENTINEL)
        hits = {
            "vec_id": ids[query_idx, rank_idx],
            "score": scores[query_idx, rank_idx].astype(np.int64),
        }
        return pa.table({"query_id": query_ids[query_idx], **hits})

    def _bound(self, queries: np.ndarray, nodes: np.ndarray | int) -> np.ndarray:
        """Return each query's upper bound on the score of any point in its node's bounding box."""
        low, high = self._low[nodes], self._high[nodes]
        if self._settings.metric == INNER_PRODUCT:
            return (queries * np.where(queries > 0, high, low)).sum(axis=1)
        return -np.square(queries - queries.clip(low, high)).sum(axis=1)

    def _scores(self, queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        dot_products = queries @ points.T
        if self._settings.metric == INNER_PRODUCT:
            return dot_products
        return (
            2 * dot_products
            - np.square(queries).sum(axis=1)[:, None]
            - np.square(points).sum(axis=1)
        )


def quantize(vector: Column, scale: int = 256) -> Column:
    """Quantize each component x to floor(scale * x).

    Components that are null, non-finite or above 2^30 in magnitude after scaling become null.
    """

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) <= math.sqrt(MAX_SQUARED_LENGTH), F.floor(scaled))

    return F.transform(vector, quantize_component)


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    settings: KdSearchSettings = KdSearchSettings(),
) -> DataFrame:
    """Return up to k best candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``. A query never matches its own id, and ties go to
    the smaller id. Shorter vectors are zero-padded. A row is dropped if its id, its vector or any
    component is null, or if its norm is large enough to overflow a score. Rows with the same id are
    deduplicated by keeping the lexicographically greatest vector.
    """
    prepare_workers(candidates.sparkSession)
    queries, candidates = _prepare_vectors(queries), _prepare_vectors(candidates)
    n_shards = max(math.ceil(candidates.count() / settings.shard_rows), 1)
    n_blocks = max(math.ceil(queries.count() / settings.block_queries), 1)

    def explode_range(count: int) -> Column:
        return F.explode(
            F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))
        )

    def search_cogroup(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(query_block, shard, settings)

    def run_search_pass(query_df: DataFrame, is_first_pass: bool) -> DataFrame:
        in_pass = (F.col("block") % n_shards == F.col("shard")) == is_first_pass
        query_df = query_df.withColumn(
            "block", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(n_blocks))
        )
        sharded = candidates.withColumn(
            "shard", F.pmod(F.xxhash64("vec_id"), F.lit(n_shards))
        )
        query_df = (
            query_df.withColumn("shard", explode_range(n_shards))
            .where(in_pass)
            .groupBy("shard", "block")
        )
        sharded = (
            sharded.withColumn("block", explode_range(n_blocks))
            .where(in_pass)
            .groupBy("shard", "block")
        )
        return query_df.cogroup(sharded).applyInArrow(search_cogroup, HITS_SCHEMA)

    first_hits = checkpoint(
        run_search_pass(
            queries.withColumn("floor", F.lit(SCORE_SENTINEL)), is_first_pass=True
        )
    )
    kth_score = F.when(F.count("*") == settings.k, F.min("score")).alias("floor")
    min_scores = first_hits.groupBy(F.col("query_id").alias("vec_id")).agg(kth_score)
    hits = first_hits.union(
        run_search_pass(queries.join(min_scores, "vec_id", "left"), is_first_pass=False)
    )
    # Spark also applies the rank limit within each task before the shuffle.
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= settings.k
    )


def _prepare_vectors(df: DataFrame) -> DataFrame:
    df = df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    df = df.where(F.col("vec_id").isNotNull() & (squared_norm <= MAX_SQUARED_LENGTH))
    return checkpoint(df.groupBy("vec_id").agg(F.max("vector").alias("vector")))


def _search_shard(
    queries: pa.Table, shard: pa.Table, settings: KdSearchSettings
) -> pa.Table:
    if not (len(queries) and len(shard)):
        return pa.table(
            dict.fromkeys(["query_id", "vec_id", "score"], np.empty(0, np.int64))
        )
    list_array = pa.concat_arrays(
        [
            *queries["vector"].chunks,
            *shard["vector"].cast(queries["vector"].type).chunks,
        ]
    )
    lengths = pc.list_value_length(list_array).to_numpy()
    vectors = np.zeros((len(list_array), max(lengths.max(), 1)), np.int64)
    vectors[segment_indices(lengths)] = list_array.flatten().to_numpy()
    if np.square(vectors).sum(axis=1).max() <= MAX_FOR_DOUBLES:
        vectors = vectors.astype(float)
    tree = KdTree(shard["vec_id"].to_numpy(), vectors[len(queries) :], settings)
    min_scores = queries["floor"].fill_null(SCORE_SENTINEL).to_numpy()
    return tree.search(
        queries["vec_id"].to_numpy(), vectors[: len(queries)], min_scores
    )
