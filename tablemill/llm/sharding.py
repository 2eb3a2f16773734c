"""Sharding by hierarchical weighted rendezvous hashing, based on CRUSH (Weil et al., SC 2006).

Each row is assigned a region, then a rack, then a shard. At each level, every child is scored with
an exponential variate derived from a hash of the row key and the child's name, divided by the
child's weight, and the lowest score is selected. Children are therefore selected in proportion to
their weights, and reweighting only moves rows into or out of the subtrees whose weights changed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablemill.llm.frames import (
    left_join_results,
    materialize_and_cleanup,
    get_shuffle_partitions,
    unused_column_name,
    hash_to_uniform,
)
from tablemill.operators.ordering import with_row_numbers

_LEVELS = ("region", "rack", "shard")

# Target number of row-numbering groups per shuffle partition, to balance load across tasks.
_GROUPS_PER_PARTITION = 16


class Shard(NamedTuple):
    """A leaf of the shard tree. A rack's or region's weight is the sum of its shards' weights."""

    region: str
    rack: str
    shard: int
    weight: float = 1.0


def build_uniform_tree(
    count: int, shards_per_rack: int = 2, racks_per_region: int = 2
) -> list[Shard]:
    """Build equally weighted shards 0 to `count` - 1, filling racks and regions sequentially.

    Adding a shard in a new region moves rows only to that shard. Adding one to an existing region
    also moves some rows to the other shards in that region.
    """
    racks = [shard // shards_per_rack for shard in range(count)]
    return [
        Shard(f"region-{rack // racks_per_region}", f"rack-{rack}", shard)
        for shard, rack in enumerate(racks)
    ]


def shard_for_key(key: Column, tree: Sequence[Shard], seed: int = 0) -> Column:
    """Return the shard for `key` as an int column. Null is a valid key; weight 0 drains a shard."""
    leaves = sorted(leaf for leaf in tree if leaf.weight > 0)
    if not leaves or not all(0 <= leaf.weight < math.inf for leaf in tree):
        raise ValueError(
            "weights must be finite and not negative, and one must be positive"
        )
    if len({leaf.shard for leaf in tree}) < len(tree):
        raise ValueError("shard numbers must be unique")

    def select_child(children: Column, level: str) -> Column:
        def score_child(child: Column, index: Column) -> Column:
            uniform = hash_to_uniform(F.lit(seed), key, F.lit(level), child["name"])
            return F.struct(-F.log(uniform) / child["weight"], index.alias("index"))

        return children[F.array_min(F.transform(children, score_child))["index"]]

    # Chaining transforms binds each selected node to a lambda variable, so it is evaluated once.
    regions = F.array(select_child(_build_subtree_literal(leaves, _LEVELS), "region"))
    racks = F.transform(
        regions, lambda region: select_child(region["children"], "rack")
    )
    return F.transform(racks, lambda rack: select_child(rack["children"], "shard"))[0][
        "name"
    ]


def assign_shards(
    df: DataFrame,
    tree: Sequence[Shard],
    key: str = "doc_id",
    tie_break: Sequence[str] = (),
    seed: int = 0,
    crowd_rows: int = 100_000,
) -> DataFrame:
    """Add `shard` and `slot`, a gapless zero-based index in deterministic pseudorandom order.

    Rows with the same key, including null, share a shard but get distinct slots. The `tie_break`
    columns determine their order and distribute them within the shard. No other columns are read.
    Slots are numbered within hash ranges, so even a large shard is processed by many tasks.
    If remaining ties make a range larger than both `crowd_rows` and the mean partition size, this
    falls back to a global sort, which also splits tied rows and produces the same slots.
    """
    num_partitions = get_shuffle_partitions(df)
    range_bits = (num_partitions * _GROUPS_PER_PARTITION // len(tree) + 1).bit_length()
    sort_keys = [
        F.xxhash64(F.lit(seed + seed_offset), key, *tie_break)
        for seed_offset in range(2)
    ]
    group_keys = {
        "shard": F.col("shard"),
        "range": F.shiftright(sort_keys[0], 64 - range_bits),
    }

    sharded_df = df.withColumn("shard", shard_for_key(F.col(key), tree, seed))
    group_sizes = materialize_and_cleanup(
        sharded_df.groupBy(
            *(expr.alias(name) for name, expr in group_keys.items())
        ).count()
    )
    max_group_size, total_rows = group_sizes.agg(F.max("count"), F.sum("count")).first()
    if total_rows and max_group_size > max(crowd_rows, total_rows / num_partitions):
        return _assign_slots_by_sort(sharded_df, sort_keys)

    offset_col = unused_column_name(sharded_df)
    preceding_rows = F.sum("count").over(
        Window.partitionBy("shard").orderBy("range")
    ) - F.col("count")
    # Safe to broadcast: one row per group, so the size is bounded by the config and the tree.
    group_offsets = F.broadcast(
        group_sizes.select(*group_keys, preceding_rows.alias(offset_col))
    )
    group_window = Window.partitionBy(*group_keys.values()).orderBy(*sort_keys)
    slot = F.col(offset_col) + F.row_number().over(group_window) - 1
    return (
        left_join_results(sharded_df, group_offsets, group_keys)
        .withColumn("slot", slot)
        .drop(offset_col)
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard, with slots consecutive in filename order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _assign_slots_by_sort(sharded_df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Assign slots with a global sort, breaking ties with a generated row id.

    The id is materialized so it stays stable across task retries.
    """
    materialized_df = materialize_and_cleanup(
        sharded_df.select(
            F.struct("*").alias("row"),
            F.struct("shard", *order).alias("rank"),
            F.monotonically_increasing_id().alias("serial"),
        )
    )
    row_number_col = unused_column_name(sharded_df)
    numbered_df = with_row_numbers(
        materialized_df, ["rank", "serial"], row_number_col
    ).select("row.*", row_number_col)
    offset_col = unused_column_name(numbered_df)
    # Safe to broadcast: one row per shard.
    shard_offsets = F.broadcast(
        numbered_df.groupBy("shard").agg(F.min(row_number_col).alias(offset_col))
    )
    joined_df = left_join_results(numbered_df, shard_offsets, {"shard": F.col("shard")})
    return joined_df.withColumn("slot", F.col(row_number_col) - F.col(offset_col)).drop(
        row_number_col, offset_col
    )


def _build_subtree_literal(leaves: Sequence[Shard], levels: Sequence[str]) -> Column:
    """Build a literal array of (name, weight, children) structs for the nodes at `levels[0]`."""
    nodes = []
    for name, group in groupby(leaves, attrgetter(levels[0])):
        subtree_leaves = list(group)
        weight = math.fsum(leaf.weight for leaf in subtree_leaves)
        children = (
            [_build_subtree_literal(subtree_leaves, levels[1:]).alias("children")]
            if levels[1:]
            else []
        )
        nodes.append(
            F.struct(
                F.lit(name).alias("name"), F.lit(weight).alias("weight"), *children
            )
        )
    return F.array(*nodes)
