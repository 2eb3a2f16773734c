"""Graph algorithms on the collaboration network, where shared titles connect people.

A title with n people implies O(n^2) edges, so the person-to-person edge list is never materialized.
Every job here works on the bipartite graph of distinct title-person pairs instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemill.operators.components import connected_components
from tablemill.operators.joins import skew_aware_join
from tablemill.operators.overlap import find_overlapping_pairs
from tablemill.operators.pagerank import group_pagerank
from tablemill.operators.traversal import compute_hop_distances
from tablemill.sources.scratch import materialize


def get_title_person_pairs(named_credits: DataFrame) -> DataFrame:
    """Return the distinct (`title_id`, `person_id`) pairs in the credits, materialized for reuse."""
    return materialize(named_credits.select("title_id", "person_id").distinct())


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Return each person's `component_id` (its smallest `person_id`) and `component_size`."""
    hubs_df = pairs.groupBy("title_id").agg(F.min("person_id").alias("target"))
    edges_df = skew_aware_join(pairs, hubs_df, "title_id").withColumnRenamed(
        "person_id", "source"
    )
    nodes_df = pairs.select(F.col("person_id").alias("node")).distinct()
    labeled_df = materialize(connected_components(nodes_df, edges_df))
    components_df = labeled_df.groupBy("leader").agg(
        F.min("node").alias("component_id"), F.count("*").alias("component_size")
    )
    return (
        skew_aware_join(labeled_df, components_df, "leader")
        .drop("leader")
        .withColumnRenamed("node", "person_id")
    )


def compute_degrees_of_separation(pairs: DataFrame) -> DataFrame:
    """Return each person's `distance` from the most credited person and their lowest-id predecessor."""
    # Encode people as even node ids and titles as odd ones. The extra bit can overflow a bigint.
    overflow_check = F.expr("try_multiply(person_id, 2) | try_multiply(title_id, 2)")
    node_id_type = (
        "bigint" if pairs.filter(overflow_check.isNull()).isEmpty() else "decimal(21,0)"
    )
    id_cols = F.col("person_id"), F.col("title_id")
    person_node, title_node = (
        id_col.cast(node_id_type) * 2 + parity for parity, id_col in enumerate(id_cols)
    )
    root_df = (
        pairs.groupBy("person_id")
        .count()
        .orderBy(F.desc("count"), "person_id")
        .limit(1)
    )
    edges_df = pairs.select(
        F.stack(F.lit(2), person_node, title_node, title_node, person_node).alias(
            "source", "target"
        )
    )
    distances_df = (
        compute_hop_distances(root_df.select(person_node.alias("node")), edges_df)
        .filter("node % 2 = 0")
        .selectExpr("node DIV 2 AS person_id", "distance DIV 2 AS distance")
    )
    pair_distances_df = skew_aware_join(pairs, distances_df, "person_id")
    # A title's people are either all reachable or all unreachable, so a null never masks the minimum.
    nearest_df = pair_distances_df.groupBy("title_id").agg(
        F.min(F.struct("distance", "person_id")).alias("via")
    )
    return (
        skew_aware_join(pair_distances_df, nearest_df, "title_id")
        .groupBy("person_id", "distance")
        .agg(
            F.when(F.col("distance") > 0, F.min("via")["person_id"]).alias(
                "via_person_id"
            )
        )
    )


def find_similar_filmographies(
    pairs: DataFrame, min_titles: int = 5, min_similarity: float = 0.5
) -> DataFrame:
    """Find pairs of people with at least `min_titles` titles each and a high Jaccard similarity."""
    eligible_df = (
        pairs.groupBy("person_id").count().filter(F.col("count") >= min_titles)
    )
    filmographies_df = skew_aware_join(
        pairs, eligible_df, "person_id", "left_semi"
    ).select("person_id", "title_id")
    union_size = F.col("left_items") + F.col("right_items") - F.col("shared")
    return (
        find_overlapping_pairs(
            filmographies_df.toDF("owner", "item"), jaccard=min_similarity
        )
        .select("left_owner", "right_owner", "shared", F.col("shared") / union_size)
        .toDF("person_a", "person_b", "shared_titles", "similarity")
    )


def compute_pagerank(
    pairs: DataFrame, updates: int = 20, damping: float = 0.85, crowd: int = 64
) -> DataFrame:
    """Run PageRank over distinct collaborators and return `person_id`, `collaborators` and `score`.

    Titles with more than `crowd` people are never expanded into pairwise edges.
    """
    memberships_df = pairs.select("title_id", "person_id").toDF("group", "node")
    ranks_df = group_pagerank(memberships_df, updates, damping, crowd)
    return ranks_df.toDF("person_id", "collaborators", "score")
