"""Traverse directed graphs to any depth. Edges have the columns `source` and `target`.

Following one edge per Spark job would take n jobs for a chain of n edges. Both traversals
self-join the edges to span exponentially longer paths (pointer jumping), which takes about log n.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemill.operators.joins import skew_aware_join
from tablemill.operators.reshape import union_all
from tablemill.sources.scratch import Rolling, materialize

# Hops taken in a single query, between materializations.
_CHAIN_HOPS_PER_ITERATION = 4
_SEARCH_HOPS_PER_ITERATION = 8

# Nodes whose in-degree times out-degree exceeds this are hubs; no shortcut passes through them.
_MAX_SHORTCUT_PAIRS = 16


def traverse_chains(starts_df: DataFrame, links: DataFrame) -> DataFrame:
    """Follow `links` from each `start` node. Each node must have at most one outgoing edge.

    Returns `start`, `node` and the 0-based `steps`. A traversal stops at a node with no outgoing
    edge, or before it would revisit a node in a cycle.
    """
    steps = F.col("steps")
    visited_df = starts_df.select(
        "start", F.col("start").alias("node"), F.lit(0).alias("steps")
    )
    stride = 1
    with Rolling() as visited_checkpoint, Rolling() as links_checkpoint:
        while True:
            # Invariant: `visited_df` covers the first `stride` steps; each link spans `stride` edges.
            expanded_df = _join_next_hops(
                visited_df.withColumnRenamed("node", "node_0"),
                links,
                _CHAIN_HOPS_PER_ITERATION - 1,
            )
            hop_nodes = F.array(
                *(f"node_{n}" for n in range(_CHAIN_HOPS_PER_ITERATION))
            )
            visited_df = visited_checkpoint.replace(
                expanded_df.select(
                    "start", "steps", F.posexplode(hop_nodes).alias("strides", "node")
                )
                .filter(F.col("node").isNotNull())
                .groupBy("start", "node")
                .agg(
                    F.min(steps + F.col("strides").cast("bigint") * stride).alias(
                        "steps"
                    )
                )
            )
            stride *= _CHAIN_HOPS_PER_ITERATION
            if visited_df.filter(steps == stride - 1).isEmpty():
                return materialize(visited_df)
            paths_df = _join_next_hops(
                links.withColumnRenamed("target", "node_0"),
                links,
                _CHAIN_HOPS_PER_ITERATION - 1,
            )
            links = links_checkpoint.replace(
                paths_df.select(
                    "source",
                    F.col(f"node_{_CHAIN_HOPS_PER_ITERATION - 1}").alias("target"),
                ).dropna()
            )


def _join_next_hops(rows: DataFrame, links: DataFrame, count: int) -> DataFrame:
    """Add columns `node_1` to `node_<count>`, where `node_<n>` is n hops from `node_0`."""
    for n in range(count):
        next_hop_df = links.select("source", "target").toDF(
            f"node_{n}", f"node_{n + 1}"
        )
        rows = skew_aware_join(rows, next_hop_df, f"node_{n}")
    return rows


def compute_hop_distances(origins_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Return each reachable `node` and its shortest `distance`, in edges, from any origin.

    Weighted edges are relaxed until the distances converge, and settled nodes are pruned from the
    graph. Once the dense core is settled, mostly chains remain. Each iteration adds shortcut edges
    twice as long as the previous ones, decided per node, so a hub only slows paths through it.
    """
    distance = F.col("distance")
    initial_df = origins_df.selectExpr("node", "0L AS distance", "true AS is_fresh")
    reached = materialize(initial_df.distinct())
    settled_dfs, max_edge_length = [reached], 1
    with Rolling() as graph_checkpoint:
        hops = edges_df.selectExpr("source", "target", "1L AS length")
        hops = graph_checkpoint.replace(_exclude_edges_into(hops, reached))
        while True:
            reached = materialize(_advance(reached, hops))
            min_frontier_distance = (
                reached.filter("is_fresh").agg(F.min(distance)).first()[0]
            )
            if min_frontier_distance is None:
                return union_all([*settled_dfs, reached]).drop("is_fresh")
            # No undiscovered path can be shorter than the minimum distance on the frontier.
            settled_dfs.append(reached.filter(distance < min_frontier_distance))
            reached = reached.filter(distance >= min_frontier_distance)
            settled_sources_df = settled_dfs[-1].select(F.col("node").alias("source"))
            hops = graph_checkpoint.replace(
                skew_aware_join(
                    _exclude_edges_into(hops, settled_dfs[-1]),
                    settled_sources_df,
                    "source",
                    "anti",
                )
            )
            hops = graph_checkpoint.replace(
                hops.unionByName(_build_shortcut_edges(hops, max_edge_length))
            )
            max_edge_length = min(2 * max_edge_length, 2**61)


def _exclude_edges_into(hops: DataFrame, nodes_df: DataFrame) -> DataFrame:
    return skew_aware_join(
        hops, nodes_df.select(F.col("node").alias("target")), "target", "anti"
    )


def _advance(reached: DataFrame, hops: DataFrame) -> DataFrame:
    """Run a fixed number of edge relaxation rounds.

    `is_fresh` marks the frontier: nodes whose latest distance has not been propagated yet.
    """
    # Zero-length self-loops keep already reached nodes in the result for the remaining rounds.
    nodes_df = (
        hops.select("target")
        .union(reached.filter("distance > 0").select("node"))
        .distinct()
    )
    edges_df = hops.unionByName(
        nodes_df.selectExpr("target AS source", "target", "0L AS length")
    )
    distance = F.col("distance")
    has_length = F.col("length") > 0
    min_distance = F.min(distance + F.col("length"))
    is_improved = ~min_distance.eqNullSafe(F.min(F.when(~has_length, distance)))
    for _ in range(_SEARCH_HOPS_PER_ITERATION):
        reached = (
            skew_aware_join(
                edges_df, reached.withColumnRenamed("node", "source"), "source", "inner"
            )
            .filter(F.col("is_fresh") | ~has_length)
            .groupBy(F.col("target").alias("node"))
            .agg(min_distance.alias("distance"), is_improved.alias("is_fresh"))
        )
    return reached


def _build_shortcut_edges(hops: DataFrame, length: int) -> DataFrame:
    """Combine two consecutive edges of the given length into one, unless they meet at a hub."""
    candidates_df = hops.filter(F.col("length") == length).select("source", "target")
    # Skip edges into sink nodes: they shorten no path, and any node with many leaves would be a hub.
    non_terminal_df = skew_aware_join(
        candidates_df,
        candidates_df.select(F.col("source").alias("target")),
        "target",
        "semi",
    )
    incoming_df = non_terminal_df.select("source", F.col("target").alias("via"))
    outgoing_df = non_terminal_df.select(F.col("source").alias("via"), "target")
    non_hubs_df = (
        incoming_df.unionByName(outgoing_df, allowMissingColumns=True)
        .groupBy("via")
        .agg((F.count("source").cast("double") * F.count("target")).alias("pairs"))
        .filter(F.col("pairs") <= _MAX_SHORTCUT_PAIRS)
    )
    return (
        skew_aware_join(
            skew_aware_join(incoming_df, non_hubs_df, "via", "semi"),
            outgoing_df,
            "via",
            "inner",
        )
        .filter("source != target")
        .select("source", "target", F.lit(2 * length).cast("bigint").alias("length"))
        .distinct()
    )
