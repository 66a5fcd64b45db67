from math import inf, nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.llm.jobs import nearest_embeddings
from shelfcast.llm.jobs_sql import NEAREST_EMBEDDINGS
from shelfcast.llm.kd_search import (
    EUCLIDEAN,
    INNER_PRODUCT,
    SCORE_SENTINEL,
    KdSearchSettings,
    KdTree,
    quantize,
    top_k,
)
from tests.llm.corpus import documents
from tests.support import assert_same_rows, run_sql, to_sorted_tuples

SCHEMA = "vec_id BIGINT, vector ARRAY<BIGINT>"


def brute_force_knn(ids, points, query_indices, k, metric):
    for query in query_indices:
        distances = np.square(points - points[query]).sum(axis=1)
        scores = points @ points[query] if metric == INNER_PRODUCT else -distances
        neighbors = [row for row in np.lexsort([ids, -scores]) if row != query][:k]
        yield from (
            (ids[query], rank, ids[row], scores[row])
            for rank, row in enumerate(neighbors, 1)
        )


@pytest.mark.parametrize(
    ("metric", "spread"), [(INNER_PRODUCT, 3), (EUCLIDEAN, 3), (INNER_PRODUCT, 2**28)]
)
def test_sharded_top_k_matches_brute_force_with_ties(spark, metric, spread):
    rng = np.random.default_rng(1)
    ids = rng.permutation(900) - 100
    points = rng.integers(-spread, spread, (900, 4))
    points[:300] = points[0]
    vectors_df = documents(spark, list(zip(ids.tolist(), points.tolist())), SCHEMA)
    settings = KdSearchSettings(
        4, metric, shard_rows=200, block_queries=40, leaf_rows=5
    )
    result = top_k(vectors_df.where("vec_id % 10 = 0"), vectors_df, settings)
    assert to_sorted_tuples(result) == sorted(
        brute_force_knn(ids, points, np.flatnonzero(ids % 10 == 0), 4, metric)
    )


def test_bounding_boxes_and_score_lower_bound_prune_most_leaves(monkeypatch):
    points = np.random.default_rng(2).integers(0, 10**6, (8192, 2))
    leaf_scans = []
    score_fn = KdTree._scores
    monkeypatch.setattr(
        KdTree, "_scores", lambda *args: leaf_scans.append(1) or score_fn(*args)
    )
    tree = KdTree(
        np.arange(8192), points, KdSearchSettings(metric=EUCLIDEAN, leaf_rows=16)
    )
    assert (
        len(tree.search(np.array([-1]), points[:1] - 10**7, np.array([-5]))) == 0
        and not leaf_scans
    )
    assert (
        len(tree.search(np.array([0]), points[:1], np.array([SCORE_SENTINEL]))) == 5
        and len(leaf_scans) < 10
    )


def test_top_k_handles_edge_case_vectors(spark):
    rows = [
        (0, [1.0, -0.001]),
        (1, [0.5]),
        (1, [0.5]),
        (1, [0.25, 1.0]),
        (2, []),
        (3, [0.0, 1.0, 9.0]),
        (None, [1.0]),
    ]
    rows += list(
        enumerate([None, [1.0, None], [nan, 1.0], [inf, 1.0], [-inf], [1e30]], 4)
    )
    vectors_df = documents(spark, rows, "vec_id BIGINT, vector ARRAY<FLOAT>")
    vectors_df = vectors_df.withColumn("vector", quantize(F.col("vector")))
    result = top_k(
        vectors_df.where("vec_id NOT IN (1, 2, 3)"),
        vectors_df,
        KdSearchSettings(shard_rows=1),
    )
    assert to_sorted_tuples(result) == [
        (0, 1, 1, 256 * 128),
        (0, 2, 2, 0),
        (0, 3, 3, -256),
    ]


def test_top_k_returns_no_rows_if_either_input_is_empty(spark):
    empty_df = documents(spark, [], SCHEMA)
    single_row_df = documents(spark, [(1, [1])], SCHEMA)
    assert (
        top_k(empty_df, single_row_df).collect()
        == top_k(single_row_df, empty_df).collect()
        == []
    )


def test_nearest_embeddings_matches_reference_sql(spark, medium_dir):
    result = nearest_embeddings(
        spark, medium_dir, KdSearchSettings(shard_rows=150, leaf_rows=16)
    )
    assert_same_rows(result, run_sql(medium_dir, NEAREST_EMBEDDINGS))
