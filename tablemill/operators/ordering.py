"""Row numbers, running totals and lag/lead without moving a table or group into one partition.

Rows are range-partitioned, sorted and counted within each partition. Each partition is then
offset by the total of the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablemill.sources.scratch import materialize

# `monotonically_increasing_id` stores the row index in its low 33 bits and the partition ID above.
_INDEX_BITS = 33

# Lag and lead are computed in blocks of 2**14 consecutive rows.
_BLOCK_BITS = 14


def index_in_partition(monotonic_id: Column) -> Column:
    """Extract a row's 0-based index within its partition from `monotonically_increasing_id`."""
    return monotonic_id.bitwiseAND(2**_INDEX_BITS - 1)


def with_row_numbers(
    df: DataFrame, order: Sequence[Column | str], position_col: str = "position"
) -> DataFrame:
    """Add consecutive row numbers starting at 1. `order` should have no ties."""
    sorted_df = _range_partition_and_sort(df, order)
    row_number = (
        _compute_partition_offset(sorted_df, F.lit(1))
        + index_in_partition(F.col("_serial"))
        + 1
    )
    return sorted_df.withColumn(position_col, row_number).drop("_serial", "_range")


def with_offsets(
    df: DataFrame, order: Sequence[Column | str], size: str, offset_col: str
) -> DataFrame:
    """Add `offset_col`, the running total of the integer column `size` over all preceding rows."""
    sorted_df = _range_partition_and_sort(df, order)
    local_offset = F.sum(size).over(
        Window.partitionBy("_range").orderBy("_serial")
    ) - F.col(size)
    global_offset = _compute_partition_offset(sorted_df, F.col(size)) + local_offset
    return sorted_df.withColumn(offset_col, global_offset).drop("_serial", "_range")


def _range_partition_and_sort(
    df: DataFrame, order: Sequence[Column | str]
) -> DataFrame:
    """Range-partition and sort the rows, materializing the result since the bounds are sampled."""
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    materialized_df = materialize(
        sorted_df.withColumn("_serial", F.monotonically_increasing_id())
    )
    return materialized_df.withColumn(
        "_range", F.shiftright("_serial", _INDEX_BITS).cast("int")
    )


def _compute_partition_offset(sorted_df: DataFrame, size: Column) -> Column:
    """Return the sum of `size` over all preceding partitions.

    Collects only one value per shuffle partition to the driver, regardless of the row count.
    """
    if len(sorted_df.inputFiles()) <= 1:
        return F.lit(0)
    totals = dict(sorted_df.groupBy("_range").agg(F.sum(size)).collect())
    offsets = accumulate(
        (totals.get(n, 0) for n in range(max(totals, default=0))), initial=0
    )
    offset_lookup = F.split(F.lit(",".join(map(str, offsets))), ",").cast(
        "array<bigint>"
    )
    return F.get(offset_lookup, "_range")


def with_lag_and_lead(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    columns: Sequence[str],
    block_bits: int = _BLOCK_BITS,
) -> DataFrame:
    """Compute `lag` and `lead` for groups of any size.

    Adds `previous` and `following`, structs with the `columns` of the adjacent rows of the same
    key (null at group boundaries), and the row's global `position` by keys and order. The window
    is partitioned by blocks of positions, with boundary rows replicated into the adjacent blocks.
    """
    position = F.col("position")
    prev_block, own_block, next_block = (
        F.shiftright(position + step, block_bits) for step in (-1, 0, 1)
    )
    window = Window.partitionBy("_block", *keys).orderBy(position)
    values = F.struct(*columns)
    return (
        with_row_numbers(df, [*keys, *order])
        .withColumn("_block", F.explode(F.sequence(prev_block, next_block)))
        .withColumns(
            {
                "previous": F.lag(values).over(window),
                "following": F.lead(values).over(window),
            }
        )
        .filter(F.col("_block") == own_block)
        .drop("_block")
    )
