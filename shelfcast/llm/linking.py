"""Cluster near duplicates from candidate buckets without comparing all pairs in each bucket.

A *node* is one distinct text, identified by the key of its first document. This module uses only DataFrame
operations. Aggregations run partially before each shuffle, and joins can be split on skewed keys.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.cluster import store
from shelfcast.llm.texts import (
    DOC_KEY_COLUMNS,
    MAX_DOC_ID,
    address,
    digest,
    unused_column_name,
    text_or_empty,
)
from shelfcast.operators.joins import lookup_join
from shelfcast.sources.folders import checkpoint

# Ratio between the upper and lower bound of each size partition.
SIZE_STEP = 1.01
# Factor by which the number of probes per bucket grows each round.
PROBE_GROWTH = 128
# Prevents rounding errors from dropping a pair that lies exactly on the threshold.
TOLERANCE = 1e-9


def distinct_texts(docs: DataFrame) -> DataFrame:
    """Return each distinct text with its ``digest`` and the key of its first document."""
    grouped = docs.select(address()[0], text_or_empty().alias("text")).groupBy("text")
    first_docs = grouped.agg(F.min("id").alias("doc_id"))
    return first_docs.select(
        *address(), digest(text_or_empty()).alias("digest"), "text"
    )


def reach(size: Column, max_overlap: Column, threshold: float) -> Column:
    """Return the largest size a similar set can have, given this set's size and maximum overlap."""
    return (max_overlap * (1 + threshold) / threshold - size) * (1 + TOLERANCE)


def size_partition(size: Column) -> Column:
    """Return the index of the log-scale partition that contains a positive size."""
    return F.floor(F.log(size) / math.log(SIZE_STEP))


def cluster_candidates(
    members: DataFrame,
    sets: DataFrame,
    similarity: Callable[[Column, Column], Column],
    threshold: float,
    folder: str,
    upper_bound: Callable[[Column, Column], Column] | None = None,
) -> DataFrame:
    """Return the ``connected_components`` of all similar pairs that share a bucket and pass its size filter.

    ``members`` has ``bucket``, ``node``, ``size``, ``reach`` (the maximum size of a match) and
    ``centrality``, a heuristic that only affects performance. ``sets`` has each node's ``content``, from
    which ``similarity`` computes a Jaccard similarity.

    Each bucket's most central set is first compared with the rest. After that, only members outside their
    bucket's largest cluster probe for matches, and only against other clusters in compatible size
    partitions. Each round uses more probes and then removes them from the bucket, until every bucket has
    one cluster left. No link is lost, and large groups of near duplicates need few comparisons per member.

    If ``upper_bound`` is given, ``sets`` also needs ``outline``, a compact summary used to bound the
    similarity. In the probe rounds, pairs bounded below the threshold are pruned as they are generated,
    before any content is shuffled.
    """

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        pairs = pairs.where(
            (F.col("size") <= F.col("probe.reach"))
            & (F.col("probe.size") <= F.col("reach"))
        )
        pairs = _orient_edges(pairs, "node", "probe.node").distinct()
        for endpoint in ("node", "root"):
            contents = sets.select(
                F.col("node").alias(endpoint),
                F.col("content").alias(f"{endpoint}_content"),
            )
            pairs = lookup_join(pairs, contents, [endpoint], "inner")
        is_similar = (
            similarity(F.col("node_content"), F.col("root_content"))
            >= threshold - TOLERANCE
        )
        return pairs.where(is_similar).select("node", "root")

    probe_struct = F.struct("size", "node", "reach")
    pivot = F.min(F.struct(-F.col("centrality"), probe_struct.alias("probe")))["probe"]
    pivots = members.groupBy("bucket").agg(
        pivot.alias("probe"), F.count("*").alias("n")
    )
    members = lookup_join(members, pivots.where(F.col("n") > 1), ["bucket"], "inner")
    members = store(members.where(F.col("node") != F.col("probe.node")), folder)
    roots = connected_components(verify_pairs(members), folder)
    members = members.where(F.col("n") > 2)
    n_probes = 1

    while True:
        n_probes *= PROBE_GROWTH
        members = store(_unresolved_members(members, roots), folder)
        max_outsiders = members.agg(
            F.max(F.when(F.col("is_outsider"), F.col("outsiders")))
        ).first()[0]
        if max_outsiders is None:
            return roots
        hash_slot = F.pmod(F.xxhash64("node", F.lit(n_probes)), F.col("outsiders"))
        is_probe = F.col("is_outsider") & (hash_slot < n_probes)
        min_size = F.greatest("smallest", F.col("size") * threshold)
        max_size = F.least("largest", "reach")
        partitions = F.sequence(
            size_partition(min_size * (1 - TOLERANCE)), size_partition(max_size)
        )
        candidates, probe = members, probe_struct
        if upper_bound:
            candidates = lookup_join(
                members, sets.select("node", "outline"), ["node"], "inner"
            )
            probe = probe_struct.withField("outline", F.col("outline"))
        probes = candidates.where(is_probe).select(
            "bucket",
            F.explode(partitions).alias("partition"),
            probe.alias("probe"),
            F.col("root").alias("own"),
        )
        candidates = candidates.withColumn("partition", size_partition(F.col("size")))
        pairs = candidates.join(probes, ["bucket", "partition"]).where(
            F.col("root") != F.col("own")
        )
        if upper_bound:
            max_similarity = upper_bound(F.col("outline"), F.col("probe.outline"))
            pairs = pairs.where(max_similarity >= threshold - TOLERANCE)
        roots = connected_components(verify_pairs(pairs).union(roots), folder)
        if max_outsiders <= n_probes:
            return roots
        members = members.where(~is_probe)


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    Each input edge points from a ``node`` to a smaller ``root``. Large-star and small-star steps (Kiveris
    et al., 2014) alternate until the edges form a star forest, which takes a logarithmic number of rounds.
    """

    def with_min_neighbor(edges: DataFrame, endpoint: str) -> DataFrame:
        min_neighbors = edges.groupBy("node").agg(F.min("root").alias("lowest"))
        return lookup_join(
            edges, min_neighbors.withColumnRenamed("node", endpoint), [endpoint]
        )

    edges = store(edges, folder)
    while not _is_star_forest(edges):
        large_star = with_min_neighbor(edges, "root").select(
            "node", F.coalesce("lowest", "root").alias("root")
        )
        relinked_node = F.when(
            F.col("root") == F.col("lowest"), F.col("node")
        ).otherwise(F.col("root"))
        small_star = with_min_neighbor(store(large_star, folder), "node").select(
            relinked_node, "lowest"
        )
        edges = store(small_star.toDF("node", "root").distinct(), folder)
    return edges


def assign_text_clusters(texts: DataFrame, roots: DataFrame) -> DataFrame:
    """Return ``digest``, ``node`` and ``root`` per distinct text, checkpointed to outlive the scratch folder."""
    nodes = texts.select("digest", F.struct(*DOC_KEY_COLUMNS).alias("node"))
    return checkpoint(
        nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    )


def assign_document_clusters(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the smallest id in the cluster) and ``is_first`` for each row."""
    keyed_docs = docs.select(
        "doc_id",
        F.struct(*address()).alias("own"),
        digest(text_or_empty()).alias("digest"),
    )
    return lookup_join(keyed_docs, clusters, ["digest"], "inner").select(
        "doc_id",
        F.nullif(F.col("root.id"), F.lit(MAX_DOC_ID)).alias("class_id"),
        (F.col("own") == F.col("root")).alias("is_first"),
    )


def keep_first_per_cluster(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Keep the row with the smallest id in each cluster, preserving all columns."""
    key_col = unused_column_name(docs, "address")
    root_keys = clusters.where(F.col("node") == F.col("root")).select(
        F.col("node").alias(key_col)
    )
    keyed_docs = docs.withColumn(key_col, F.struct(*address())).dropDuplicates(
        [key_col]
    )
    return keyed_docs.join(root_keys, key_col).drop(key_col)


def _orient_edges(pairs: DataFrame, left_col: str, right_col: str) -> DataFrame:
    return pairs.select(
        F.greatest(left_col, right_col).alias("node"),
        F.least(left_col, right_col).alias("root"),
    )


def _unresolved_members(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the members that may still have a match in a multi-cluster bucket, with bucket statistics."""
    members = members.select("bucket", "node", "size", "reach").join(
        roots, "node", "left"
    )
    members = members.withColumn("root", F.coalesce("root", "node"))
    cluster_stats = members.groupBy("bucket", "root").agg(
        F.count("*").alias("n"),
        F.min("size").alias("smallest"),
        F.max("size").alias("largest"),
    )
    bucket_stats = cluster_stats.groupBy("bucket").agg(
        F.max(F.struct("n", "root"))["root"].alias("main"),
        (F.sum("n") - F.max("n")).alias("outsiders"),
        F.min("smallest").alias("smallest"),
        F.max("largest").alias("largest"),
    )
    return (
        lookup_join(
            members, bucket_stats.where(F.col("outsiders") > 0), ["bucket"], "inner"
        )
        .where(F.col("reach") >= F.col("smallest"))
        .withColumn("is_outsider", F.col("root") != F.col("main"))
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("has_root", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("has_root").alias("has_root"), F.count("*").alias("n")
    )
    return degrees.where((F.col("has_root") == 1) & (F.col("n") > 1)).count() == 0
