import random
from collections import Counter
from itertools import islice

import pytest
import regex
from pyspark.sql import functions as F

from shelfcast.llm.spotsigs import (
    SpotSigs,
    format_fingerprint,
    likeness,
    spot_signatures,
    cluster_similar_documents,
)
from tests.llm.brute_force import assign_cluster_ids
from tests.llm.corpus import (
    PYTHON_NODES,
    count_combinations,
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)
from tests.support import to_sorted_tuples


def reference_signatures(text, settings=SpotSigs()):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    anchor_positions = [
        n for n, word in enumerate(words) if word in settings.anchors
    ] or range(len(words))
    signatures = set()
    for position in anchor_positions:
        content_words = (
            words[n]
            for n in range(position + 1, len(words))
            if words[n] not in settings.anchors
        )
        step = settings.distance
        signatures.add(
            (
                words[position],
                *islice(content_words, step - 1, settings.chain * step, step),
            )
        )
    return signatures or {text or ""}


@pytest.mark.parametrize(
    "settings", [SpotSigs(), SpotSigs(("the", "is"), chain=2, distance=2)]
)
def test_similarity_matches_jaccard_of_reference_signatures(spark, settings):
    texts = sorted(
        {text and text[:4000] for _, text in make_edge_case_rows()},
        key=lambda text: (text or "").lower()[-40:],
    )
    pairs_df = spark.createDataFrame(
        list(zip(range(len(texts)), texts, texts[1:])),
        "n INT, one STRING, other STRING",
    )
    left, right = (spot_signatures(F.col(name), settings) for name in ("one", "other"))
    result = pairs_df.select("n", F.size(left), likeness(left, right))

    signature_sets = [reference_signatures(text, settings) for text in texts]
    assert to_sorted_tuples(result) == [
        (n, len(a), len(a & b) / len(a | b))
        for n, (a, b) in enumerate(zip(signature_sets, signature_sets[1:]))
    ]
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not [node for node in ("Exchange", *PYTHON_NODES) if node in plan]


def test_fingerprint_ignores_boilerplate_and_length_filter_prunes_pairs(spark):
    article = "The mayor opened a new bridge across town. It is very long indeed"
    texts = (
        article,
        f"Home | News | Login {article} | Contact | Jobs",
        f"{article} and so narrow, for carts of hay",
    )
    original, with_boilerplate, extended = (
        spot_signatures(F.lit(text)) for text in texts
    )
    columns = (
        format_fingerprint(original) == format_fingerprint(with_boilerplate),
        likeness(original, extended),
        likeness(original, extended, 0.8),
    )
    assert to_sorted_tuples(spark.range(1).select(*columns)) == [(True, 4 / 7, 0.0)]


def test_pruned_clustering_matches_brute_force(spark):
    rng = random.Random(6)
    text = generate_text(rng, 160)
    variants = [
        replace_random_words(rng, text, rng.randint(1, 8))[
            : rng.choice([900, 1000, None])
        ]
        for _ in range(80)
    ]
    rows = make_edge_case_rows() + list(enumerate(variants, 1000))
    expected = assign_cluster_ids(
        rows,
        {text or "": dict.fromkeys(reference_signatures(text), 1) for _, text in rows},
    )

    result = cluster_similar_documents(documents(spark, rows))
    assert count_combinations(result, "doc_id", "class_id") == Counter(
        zip((doc_id for doc_id, _ in rows), expected)
    )
    assert 5 < len(set(expected[-80:])) < 70


def test_empty_input_returns_no_clusters(spark):
    assert cluster_similar_documents(documents(spark, [])).collect() == []
