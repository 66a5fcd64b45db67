import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.llm import linking, minhash
from shelfcast.llm.arrays import mix_hash
from shelfcast.llm.minhash import (
    WeightedMinHash,
    drop_near_duplicates,
    cluster_near_duplicates,
    weighted_minhash_samples,
)
from tests.llm.brute_force import (
    assign_cluster_ids,
    count_shingles,
    tf_idf_shingles,
    weighted_jaccard,
)
from tests.llm.corpus import (
    count_combinations,
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)
from tests.support import to_sorted_tuples


@pytest.mark.parametrize("factor", [1.0, 1.25, 3.0])
def test_minhash_collision_rate_matches_weighted_jaccard(factor):
    rng = np.random.default_rng(0)
    seeds = mix_hash(np.arange(20_000) + 10**6)
    shingles = mix_hash(np.arange(300))
    weights = rng.uniform(0.5, 20, 300)
    sets = [(shingles[:280], weights[:280]), (shingles[20:], factor * weights[20:])]
    collision_rate = np.mean(
        weighted_minhash_samples(*sets[0], seeds)
        == weighted_minhash_samples(*sets[1], seeds)
    )
    assert collision_rate == pytest.approx(
        weighted_jaccard(*(dict(zip(*weighted_set)) for weighted_set in sets)),
        abs=0.012,
    )


def test_clusters_match_brute_force_on_edge_cases_and_transitive_chain(spark):
    rng = random.Random(2)
    chain = [generate_text(rng, 200)]
    for _ in range(12):
        chain.append(replace_random_words(rng, chain[-1], 2))
    variants = [
        replace_random_words(rng, chain[0], rng.randint(1, 6)) for _ in range(60)
    ]
    rows = make_edge_case_rows() + list(
        zip(rng.sample(range(1000, 2000), 73), chain + variants)
    )
    weights = tf_idf_shingles([text for _, text in rows])
    expected = assign_cluster_ids(
        rows, weights, count_shingles([text for _, text in rows])
    )

    result = cluster_near_duplicates(
        documents(spark, rows), WeightedMinHash(task_records=5000)
    )
    assert count_combinations(result, "doc_id", "class_id") == Counter(
        zip((doc_id for doc_id, _ in rows), expected)
    )
    assert (
        len(set(expected[-73:-60])) == 1
        and weighted_jaccard(weights[chain[0]], weights[chain[-1]]) < 0.5
    )
    assert 10 < len(set(expected[-60:])) < 50


def test_finds_near_duplicates_in_large_cluster(spark):
    rng = random.Random(6)
    original = generate_text(rng, 200)
    rows = list(
        enumerate(
            [
                original,
                *(replace_random_words(rng, original, 4) for _ in range(300)),
                generate_text(rng, 200),
            ]
        )
    )
    assert count_combinations(
        cluster_near_duplicates(documents(spark, rows)), "class_id"
    ) == {(0,): 301, (301,): 1}


def test_jaccard_bound_prunes_dissimilar_pairs_in_large_group(spark, monkeypatch):
    comparisons = spark.sparkContext.accumulator(0)
    original_jaccard = minhash._weighted_jaccard

    def counting_jaccard(left, right):
        comparisons.add(len(left))
        return original_jaccard(left, right)

    monkeypatch.setattr(minhash, "_weighted_jaccard", counting_jaccard)
    rng = random.Random(7)
    words = generate_text(rng, 200).split()
    # Every edit also appears in other variants, so no text can be pruned by its unique shingles.
    masks = [
        rng.sample(range(4, 196, 5), num_edits) for num_edits in [0] + [1, 10] * 200
    ]
    texts = [
        " ".join("x" if n in mask else word for n, word in enumerate(words))
        for mask in masks
    ]
    rows = list(enumerate(texts))
    expected = assign_cluster_ids(rows, tf_idf_shingles(texts), count_shingles(texts))

    def count_comparisons():
        before = comparisons.value
        result = cluster_near_duplicates(documents(spark, rows))
        assert to_sorted_tuples(result, "doc_id", "class_id") == list(
            enumerate(expected)
        )
        return comparisons.value - before

    count_with_bound = count_comparisons()
    monkeypatch.setattr(minhash, "_jaccard_bound", None)
    assert count_with_bound < count_comparisons() / 2


def test_deduplication_keeps_one_row_per_cluster_with_all_columns(spark):
    rng = random.Random(4)
    text_a, text_b, text_c = (generate_text(rng, 200) for _ in range(3))
    expected = [
        (1, replace_random_words(rng, text_a, 1)),
        (3, text_b),
        (3, text_c),
        (4, None),
        (None, "alone"),
    ]
    docs = documents(
        spark,
        [
            *expected,
            *expected,
            (2, text_a),
            (None, text_a),
            (9, text_b.upper()),
            (7, ""),
        ],
    )
    result = drop_near_duplicates(docs)
    assert result.columns == docs.columns and count_combinations(
        result, "doc_id", "text"
    ) == Counter(expected)


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


def test_connected_components_collapses_shuffled_path_to_one_root(spark, tmp_path):
    path = random.Random(1).sample(range(40), 40)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [(101, 100)] * 2
    roots = linking.connected_components(
        spark.createDataFrame(edges, "node INT, root INT"), str(tmp_path)
    )
    assert to_sorted_tuples(roots) == [
        *((node, 0) for node in range(1, 40)),
        (101, 100),
    ]


def test_skewed_bucket_finds_all_matches_without_all_pairs_comparison(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(linking, "PROBE_GROWTH", 8)
    comparisons = spark.sparkContext.accumulator(0)
    bucket_size = 3000

    @F.udf("double")
    def similarity(left, right):
        comparisons.add(1)
        return float(left == right)

    # The first pivot has no match, and two nodes match only each other among thousands of duplicates.
    content = (
        F.when(F.col("id") == 0, "outlier")
        .when(F.col("id").isin(700, 2900), "pair")
        .otherwise("copy")
    )
    nodes = spark.range(bucket_size).select(
        F.col("id").alias("node"), content.alias("content")
    )
    members = nodes.drop("content").withColumns(
        dict.fromkeys(("bucket", "size", "reach", "centrality"), F.lit(1))
    )
    roots = linking.cluster_candidates(members, nodes, similarity, 0.8, str(tmp_path))
    assert (
        count_combinations(roots, "root") == {(1,): bucket_size - 4, (700,): 1}
        and comparisons.value < 30 * bucket_size
    )
