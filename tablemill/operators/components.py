"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node is merged into the locally reachable node with the lowest hash, using
a new seed each time. This shrinks even a long chain by a constant factor, so the iteration count
grows with the logarithm of the graph size rather than with its diameter. A node is locally
reachable if it is connected through the edges in the same task, which always covers direct
neighbours.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pandas.util import hash_array
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemill.operators.joins import skew_aware_join
from tablemill.sources.scratch import Rolling, materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Bounds task memory regardless of partition size and Arrow batch size.
_EDGES_PER_CHUNK = 2**18


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each bigint `node` with the `leader` of its connected component.

    `edges` is undirected, with columns `source` and `target`. The leader is an arbitrary member.
    """
    leader_mappings = []
    with Rolling() as edge_checkpoint:
        while not (
            edges := edge_checkpoint.replace(_deduplicate_edges(edges))
        ).isEmpty():
            leaders = _choose_leaders(edges, seed=len(leader_mappings))
            leader_mappings.append(leaders)
            edges = _replace_with_leader(
                _replace_with_leader(edges, leaders, "source"), leaders, "target"
            )
    identity_mapping = nodes.select("node", F.col("node").alias("leader"))
    # Compose the mappings from the last, smallest one, so that each is joined only once.
    return reduce(
        lambda acc, mapping: _replace_with_leader(mapping, acc, "leader"),
        [*reversed(leader_mappings), identity_mapping],
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = {
        "source": F.least("source", "target"),
        "target": F.greatest("source", "target"),
    }
    return (
        edges.where("source != target")
        .withColumns(endpoints)
        .select(*endpoints)
        .distinct()
    )


def _replace_with_leader(df: DataFrame, leaders: DataFrame, column: str) -> DataFrame:
    """Replace each node in `column` with its leader, if it has one."""
    joined = skew_aware_join(
        df, leaders.select("node", "leader").toDF(column, "_next"), column
    )
    return joined.withColumn(column, F.coalesce("_next", column)).select(*df.columns)


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    symmetric_edges = edges.select(
        F.stack(F.lit(2), "source", "target", "target", "source").alias(
            "source", "target"
        )
    )
    # Rebalancing co-locates a node's edges, but splits high-degree nodes across several tasks.
    sorted_edges = symmetric_edges.hint("rebalance", "source").sortWithinPartitions(
        "source"
    )
    local_leaders = sorted_edges.mapInArrow(
        partial(_find_local_leaders, seed=seed),
        "node bigint, leader bigint, luck bigint",
    )
    return materialize(
        local_leaders.groupBy("node").agg(F.min_by("leader", "luck").alias("leader"))
    )


def _iter_edge_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield edges in bounded chunks, each a flat array of all sources followed by all targets."""
    buffer = np.empty((2, _EDGES_PER_CHUNK), np.int64)
    offset = 0
    for batch in batches:
        while num_rows := min(len(batch), _EDGES_PER_CHUNK - offset):
            buffer[:, offset : offset + num_rows] = [
                column.to_numpy() for column in batch[:num_rows].columns
            ]
            batch, offset = batch[num_rows:], (offset + num_rows) % _EDGES_PER_CHUNK
            if not offset:
                yield buffer.flatten()
    if offset:
        yield buffer[:, :offset].flatten()


def _find_local_leaders(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    for endpoints in _iter_edge_chunks(batches):
        # The hash is a bijection on 64-bit integers, so distinct nodes never collide.
        hashes = hash_array(hash_array(endpoints) + np.uint64(seed)).view(np.int64)
        unique_hashes, first_indices, inverse = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        roots = label_components_by_min_node(
            len(unique_hashes), *inverse.reshape(2, -1)
        )
        nodes = endpoints[first_indices]
        yield pa.record_batch(
            {"node": nodes, "leader": nodes[roots], "luck": unique_hashes[roots]}
        )


def label_components_by_min_node(
    count: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node from 0 to count - 1 with the smallest node in its connected component."""
    parents = np.arange(count)
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        is_unmerged = parents[left] != parents[right]
        left = parents[left[is_unmerged]]
        right = parents[right[is_unmerged]]
    return parents
