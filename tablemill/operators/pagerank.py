"""PageRank over nodes that are linked by shared group membership, without materializing edges.

A node's sum over its neighbours is the sum over the other members of each of its groups, minus
the overcount from neighbours that share several groups with it. For large groups the overcount is
the same for all nodes in an equivalence class (those with the same large groups), so it is
corrected per pair of classes. The remaining overcount comes from node pairs that share a small
group. Both kinds of correction are applied in the block of one of the shared groups.

Groups and nodes are each hash-partitioned into blocks, which are indexed once and cached. An
iteration shuffles only arrays of values: one in each direction per pair of connected blocks.
"""

from __future__ import annotations

import math
import pickle
import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pandas.util import hash_array
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemill.operators.joins import skew_aware_join
from tablemill.operators.overlap import SetSimilarityJoin
from tablemill.operators.reshape import union_all
from tablemill.sources.scratch import Rolling, materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of iterations that run as a single query between checkpoints.
_ITERATIONS_PER_QUERY = 5

# Use one block per core, as long as the number of members per block stays within these bounds.
_LEAST_PER_BLOCK, _MOST_PER_BLOCK = 2**14, 2**21

_PAIR_KEY = ["left_owner", "right_owner"]
_SIZE_COLUMNS = ["left_items", "right_items"]
_INDEX_SCHEMA = "block int, data binary"
_MESSAGE_SCHEMA = "block int, sender int, data binary"
_RANKS_SCHEMA = "node bigint, neighbours bigint, score double"


def group_pagerank(
    members: DataFrame, updates: int, damping: float, crowd: int
) -> DataFrame:
    """Return each `node` that shares a group, with its distinct `neighbours` count and `score`.

    `members` holds distinct rows of a bigint `group` and `node`. Scores start at 1. Groups with
    more than `crowd` members count as large and are never expanded into node pairs.
    """
    num_members = members.count()
    num_cores = members.sparkSession.sparkContext.defaultParallelism
    blocks = max(
        math.ceil(num_members / _MOST_PER_BLOCK),
        min(num_cores, num_members // _LEAST_PER_BLOCK),
        1,
    )
    block = F.pmod(F.xxhash64("group"), F.lit(blocks)).cast("int")
    blocked_dfs = (
        df.withColumn("block", block) for df in _find_overcounted_pairs(members, crowd)
    )
    index_df = _cogroup_by_block(
        *blocked_dfs,
        lambda block_members, overcounts: _build_group_index(
            block_members, overcounts, blocks
        ),
        _INDEX_SCHEMA,
    )
    with _persist_by_block(index_df) as group_indexes:
        routing_messages = group_indexes.mapInArrow(
            _build_routing_messages, _MESSAGE_SCHEMA
        ).groupBy("block")
        with _persist_by_block(
            routing_messages.applyInArrow(_build_node_index, _INDEX_SCHEMA)
        ) as node_indexes, Rolling() as checkpoint:
            sums = node_indexes.selectExpr("block", "block AS sender", "data").limit(0)
            for iteration in range(1, updates + 1):
                contributions = _cogroup_by_block(
                    node_indexes,
                    sums,
                    lambda index, messages: _send_contributions(
                        index, messages, damping
                    ),
                    _MESSAGE_SCHEMA,
                )
                sums = _cogroup_by_block(
                    group_indexes, contributions, _send_neighbour_sums, _MESSAGE_SCHEMA
                )
                if iteration % _ITERATIONS_PER_QUERY == 0 and iteration < updates:
                    sums = checkpoint.replace(sums)
            ranks = _cogroup_by_block(
                node_indexes,
                sums,
                lambda index, messages: _build_rank_table(index, messages, damping),
                _RANKS_SCHEMA,
            )
            return materialize(ranks.where("neighbours > 0"))


def _find_overcounted_pairs(
    members: DataFrame, crowd: int
) -> tuple[DataFrame, DataFrame]:
    """Return the members and the overcounted pairs, each pair with its overcount in `excess`.

    Members of large groups also get their class representative in `captain`.
    """
    large_groups = members.groupBy("group").count().where(F.col("count") > crowd)
    large_groups = materialize(large_groups.select("group"))
    small_group_members = skew_aware_join(members, large_groups, "group", "left_anti")
    large_group_members = materialize(
        skew_aware_join(members, large_groups, "group", "left_semi")
    )
    small_group_pairs = materialize(
        _find_small_group_pairs(small_group_members, large_group_members)
    )

    def select_overcount(
        pairs: DataFrame, overcount_expr: str, is_class_pair: bool = False
    ) -> DataFrame:
        overcount_df = pairs.selectExpr(
            *_PAIR_KEY, "group", f"{overcount_expr} AS excess"
        )
        return overcount_df.withColumn("of_classes", F.lit(is_class_pair))

    overcounts = [select_overcount(small_group_pairs.where("shared > 1"), "shared - 1")]
    if large_groups.isEmpty():
        return members.withColumn("captain", F.lit(None).cast("bigint")), overcounts[0]
    similarity_join = SetSimilarityJoin(
        large_group_members.select("node", "group").toDF("owner", "item"), crowd=crowd
    )
    overcounts += [
        select_overcount(
            _find_pairs_in_large_groups(
                small_group_pairs.where(F.least(*_SIZE_COLUMNS) > 0),
                large_group_members,
            ),
            "1L",
        ),
        select_overcount(
            _find_pairs_in_large_groups(
                similarity_join.class_pairs(), large_group_members
            ),
            "shared - 1",
            is_class_pair=True,
        ),
    ]
    class_members = skew_aware_join(
        large_group_members,
        similarity_join.classes.selectExpr("owner AS node", "captain"),
        "node",
    )
    return class_members.unionByName(
        small_group_members, allowMissingColumns=True
    ), union_all(overcounts)


def _find_small_group_pairs(
    small_group_members: DataFrame, large_group_members: DataFrame
) -> DataFrame:
    """Return the node pairs in a small `group` that may also share another group.

    `shared` is the number of small groups that the pair has in common.
    """
    members_with_counts = skew_aware_join(
        small_group_members, large_group_members.groupBy("node").count(), "node"
    )
    sorted_nodes = F.sort_array(F.collect_list(F.struct("node", F.zeroifnull("count"))))
    following_nodes = F.slice("listed", F.col("index") + 2, F.size("listed"))
    # Few pairs repeat within a task, so repartition first instead of aggregating map-side.
    return (
        members_with_counts.repartition("group")
        .groupBy("group")
        .agg(sorted_nodes.alias("listed"))
        .select("*", F.posexplode("listed").alias("index", "left"))
        .select("group", "left.*", F.inline(following_nodes))
        .toDF("group", "left_owner", "left_items", "right_owner", "right_items")
        .repartition(*_PAIR_KEY)
        .groupBy(*_PAIR_KEY, *_SIZE_COLUMNS)
        .agg(F.min("group").alias("group"), F.count("*").alias("shared"))
        .where((F.col("shared") > 1) | (F.least(*_SIZE_COLUMNS) > 0))
    )


def _find_pairs_in_large_groups(
    pairs: DataFrame, large_group_members: DataFrame
) -> DataFrame:
    """Return the pairs that share a large `group`, probing from the node with fewer of them."""
    probe_order = F.when(F.expr("left_items <= right_items"), F.array(*_PAIR_KEY))
    ordered_pairs = pairs.select(
        *_PAIR_KEY,
        "shared",
        probe_order.otherwise(F.array(*_PAIR_KEY[::-1])).alias("ends"),
    )
    candidates = skew_aware_join(
        ordered_pairs.withColumn("node", F.get("ends", 0)),
        large_group_members,
        "node",
        "inner",
    )
    matched_df = skew_aware_join(
        candidates.withColumn("node", F.get("ends", 1)),
        large_group_members,
        ["node", "group"],
        "semi",
    )
    return matched_df.groupBy(*_PAIR_KEY, "shared").agg(F.min("group").alias("group"))


@contextmanager
def _persist_by_block(indexes: DataFrame) -> Iterator[DataFrame]:
    """Cache the indexes partitioned by block, so that a cogroup shuffles only the other side."""
    num_partitions = int(indexes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cached_df = indexes.repartition(num_partitions, "block").persist()
    try:
        cached_df.count()
        yield cached_df
    finally:
        cached_df.unpersist()


def _cogroup_by_block(
    left: DataFrame, right: DataFrame, func: Callable, schema: str
) -> DataFrame:
    left_grouped, right_grouped = (
        df.toDF(*df.columns).groupBy("block") for df in (left, right)
    )
    return left_grouped.cogroup(right_grouped).applyInArrow(func, schema)


# Per-block executor functions. `routes` maps each peer block to the nodes shared with it.


def _serialize_index(block: pa.Table, **index: object) -> pa.Table:
    return pa.table({"block": block["block"][:1], "data": [pickle.dumps(index)]})


def _deserialize_index(block: pa.Table) -> dict:
    return pickle.loads(block["data"][0].as_buffer())


def _build_messages(
    block: pa.Table, routes: dict[int, np.ndarray], values: np.ndarray
) -> pa.Table:
    return pa.table(
        {
            "block": pa.array(list(routes), pa.int32()),
            "sender": pa.repeat(block["block"][0], len(routes)),
            "data": [values[route].tobytes() for route in routes.values()],
        }
    )


def _aggregate_messages(index: dict, mail: pa.Table) -> np.ndarray:
    totals = np.zeros(len(index["ids"]))
    mail = mail.sort_by("sender")
    for sender, data in zip(mail["sender"].to_pylist(), mail["data"].to_pylist()):
        totals[index["routes"][sender]] += np.frombuffer(data)
    return totals


def _factorize_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    unique_ids, codes = np.unique(ids, return_inverse=True)
    return unique_ids, codes.astype(np.int32)


def _build_group_index(
    members: pa.Table, overcounts: pa.Table, blocks: int
) -> pa.Table:
    ids, node_idx = _factorize_ids(members["node"].to_numpy())

    def to_local_indices(table: pa.Table, column: str) -> np.ndarray:
        return np.searchsorted(ids, table[column].to_numpy()).astype(np.int32)

    class_members = members.drop_null()
    class_member_idx, first_occurrence = np.unique(
        to_local_indices(class_members, "node"), return_index=True
    )
    links = np.int32(
        [
            *(to_local_indices(overcounts, column) for column in _PAIR_KEY),
            overcounts["excess"].to_numpy(),
        ]
    )
    is_class_pair = overcounts["of_classes"].to_numpy()
    node_block = hash_array(ids) % np.uint64(blocks)
    block_order = np.argsort(node_block, kind="stable").astype(np.int32)
    target_blocks, starts = np.unique(node_block[block_order], return_index=True)
    return _serialize_index(
        members,
        ids=ids,
        members=(_factorize_ids(members["group"].to_numpy())[1], node_idx),
        classes=(
            class_member_idx,
            to_local_indices(class_members, "captain")[first_occurrence],
        ),
        node_links=links[:, ~is_class_pair],
        class_links=links[:, is_class_pair],
        routes=dict(zip(target_blocks.tolist(), np.split(block_order, starts[1:]))),
    )


def _compute_neighbour_sums(index: dict, values: np.ndarray) -> np.ndarray:
    """Compute one group block's partial sum of `values` over each node's distinct neighbours."""
    num_nodes = len(values)

    def compute_overcount(links: np.ndarray, endpoint_values: np.ndarray) -> np.ndarray:
        left, right, multiplicity = links
        left_overcount = np.bincount(
            left, multiplicity * endpoint_values[right], num_nodes
        )
        return left_overcount + np.bincount(
            right, multiplicity * (left != right) * endpoint_values[left], num_nodes
        )

    (group_idx, node_idx), (class_member_idx, representative_idx) = (
        index["members"],
        index["classes"],
    )
    member_values = values[node_idx]
    sums = np.bincount(
        node_idx,
        np.bincount(group_idx, member_values)[group_idx] - member_values,
        num_nodes,
    )
    sums -= compute_overcount(index["node_links"], values)
    class_totals = np.bincount(representative_idx, values[class_member_idx], num_nodes)
    # Exclude a node's own value from the correction for a class that is paired with itself.
    left, right, multiplicity = index["class_links"]
    self_overcount = (
        np.bincount(left, multiplicity * (left == right), num_nodes)[representative_idx]
        * values[class_member_idx]
    )
    sums[class_member_idx] -= (
        compute_overcount(index["class_links"], class_totals)[representative_idx]
        - self_overcount
    )
    return sums


def _build_routing_messages(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Send each group block's node IDs and partial neighbour counts to the owning node blocks."""
    for block in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        index = _deserialize_index(block)
        neighbour_counts = _compute_neighbour_sums(
            index, np.ones(len(index["ids"]))
        ).astype(np.int64)
        yield from _build_messages(
            block, index["routes"], np.c_[index["ids"], neighbour_counts]
        ).to_batches()


def _build_node_index(mail: pa.Table) -> pa.Table:
    payloads = [
        np.frombuffer(data, np.int64).reshape(-1, 2)
        for data in mail["data"].to_pylist()
    ]
    received_ids, neighbour_counts = np.concatenate(payloads).T
    ids, node_idx = _factorize_ids(received_ids)
    routes = np.split(node_idx, np.cumsum([len(payload) for payload in payloads])[:-1])
    return _serialize_index(
        mail,
        ids=ids,
        neighbours=np.bincount(node_idx, neighbour_counts).astype(np.int64),
        routes=dict(zip(mail["sender"].to_pylist(), routes)),
    )


def _compute_scores(index: dict, sums: pa.Table, damping: float) -> np.ndarray:
    if not len(sums):
        return np.ones(len(index["ids"]))
    return 1 - damping + damping * _aggregate_messages(index, sums)


def _send_contributions(block: pa.Table, sums: pa.Table, damping: float) -> pa.Table:
    index = _deserialize_index(block)
    contributions = _compute_scores(index, sums, damping) / np.maximum(
        index["neighbours"], 1
    )
    return _build_messages(block, index["routes"], contributions)


def _send_neighbour_sums(block: pa.Table, shares: pa.Table) -> pa.Table:
    index = _deserialize_index(block)
    return _build_messages(
        block,
        index["routes"],
        _compute_neighbour_sums(index, _aggregate_messages(index, shares)),
    )


def _build_rank_table(block: pa.Table, sums: pa.Table, damping: float) -> pa.Table:
    index = _deserialize_index(block)
    scores = _compute_scores(index, sums, damping)
    return pa.table(
        {"node": index["ids"], "neighbours": index["neighbours"], "score": scores}
    )
