"""Diff and merge full table snapshots, using null-safe comparisons for values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Number of hash buckets used to compare snapshots, regardless of their size.
_NUM_BUCKETS = 1024


def _pack_into_struct(
    df: DataFrame, value_cols: Sequence[str], struct_col: str
) -> DataFrame:
    return df.withColumn(struct_col, F.struct(*value_cols)).drop(*value_cols)


def diff_snapshots(
    before_df: DataFrame, after_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the added, removed and changed keys, with the names of any changed columns."""
    value_cols = [column for column in after_df.columns if column not in keys]
    old, new = F.col("_old"), F.col("_new")
    joined_df = _pack_into_struct(before_df, value_cols, "_old").join(
        _pack_into_struct(after_df, value_cols, "_new"), list(keys), "full"
    )
    change_type = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    changed_cols = [
        F.when(~old[column].eqNullSafe(new[column]), column) for column in value_cols
    ]
    return joined_df.filter(~old.eqNullSafe(new)).select(
        *keys,
        change_type.alias("change_type"),
        F.when(change_type == "changed", F.concat_ws(",", *changed_cols)).alias(
            "changed_columns"
        ),
    )


def merge_snapshot(
    target_df: DataFrame | None, snapshot_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert a full snapshot into the target table, or initialize the table if there is none.

    The result has the snapshot's columns plus `revision` and `is_deleted`. Rows missing from the
    snapshot are soft-deleted and keep their values. Each update, deletion or reinsertion
    increments the row's revision, so merging the same snapshot again is idempotent.
    """
    if target_df is None:
        return snapshot_df.withColumns(
            {"revision": F.lit(1).cast("bigint"), "is_deleted": F.lit(False)}
        )
    value_cols = [column for column in snapshot_df.columns if column not in keys]
    old, new = F.col("_old"), F.col("_new")
    is_changed = ~F.when(~F.col("is_deleted"), old).eqNullSafe(new)
    joined_df = _pack_into_struct(target_df, value_cols, "_old").join(
        _pack_into_struct(snapshot_df, value_cols, "_new"), list(keys), "full"
    )
    return joined_df.select(
        *keys,
        *(F.coalesce(new, old)[column].alias(column) for column in value_cols),
        (F.zeroifnull("revision") + is_changed.cast("bigint")).alias("revision"),
        new.isNull().alias("is_deleted"),
    )


def count_changes(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return one row with each snapshot's row count and the number of rows added and removed.

    Rows are compared on all columns and bucketed by hash. Only buckets whose row counts or 96-bit
    checksums differ between the snapshots have their rows shuffled and compared.
    """
    # xxhash64 skips nulls, so include a null flag for each column.
    hash_args = ", ".join(f"`{name}` IS NULL, `{name}`" for name in before_df.columns)
    hashed_df = (
        before_df.selectExpr("*", "-1 AS _sign")
        .unionByName(after_df.selectExpr("*", "1 AS _sign"))
        .selectExpr(
            "*",
            f"xxhash64(1, {hash_args}) AS _first",
            f"xxhash64(2, {hash_args}) AS _second",
        )
        .selectExpr("*", f"pmod(_first, {_NUM_BUCKETS}) AS _bucket")
    )
    checksum_terms = ["1", "_first >> 32", "_second >> 32", "(_second << 32) >> 32"]
    mismatch_expr = " OR ".join(
        f"sum(_sign * ({term})) != 0" for term in checksum_terms
    )
    changed_buckets_df = (
        hashed_df.groupBy("_bucket")
        .agg(F.expr(mismatch_expr).alias("_differs"))
        .filter("_differs")
    )
    deltas_df = (
        hashed_df.join(
            F.broadcast(changed_buckets_df.select("_bucket")), "_bucket", "left_semi"
        )
        .groupBy(*before_df.columns)
        .agg(F.sum("_sign").alias("_gain"))
        .selectExpr("0 AS _sign", "_gain")
    )
    metric_exprs = {
        "rows_before": "-_sign",
        "rows_after": "_sign",
        "rows_added": "_gain",
        "rows_removed": "-_gain",
    }
    return deltas_df.union(hashed_df.selectExpr("_sign", "0L")).selectExpr(
        *(
            f"zeroifnull(sum(greatest({expr}, 0))) AS {name}"
            for name, expr in metric_exprs.items()
        )
    )
