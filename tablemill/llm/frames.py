"""Helpers for processing narrow projections of documents and joining the results back."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemill.sources.scratch import materialize

IDENTITY_COLUMNS = ["id", "variant"]

_MATERIALIZE_CONF = {
    # Without this, shuffle files accumulate on executor disks until the next JVM GC.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep batches small: a task holds several copies of each, in JVM buffers and in Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def identity_exprs() -> dict[str, Column]:
    """Return two non-null bigint keys that identify a document even with duplicate or null ids."""
    return {
        "id": F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0)),
        "variant": F.xxhash64(F.isnull("doc_id"), "text"),
    }


def select_with_identity(documents: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the `IDENTITY_COLUMNS` and the given columns."""
    return documents.select(
        *(expr.alias(name) for name, expr in identity_exprs().items()), *columns
    )


def unused_column_name(*dfs: DataFrame) -> str:
    """Return a temporary column name that is not used by any of the DataFrames."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    return next(
        name for suffix in count() if (name := f"_work{suffix}") not in existing_names
    )


def with_struct_fields(
    df: DataFrame, struct: Column, fields: Iterable[str]
) -> DataFrame:
    """Evaluate `struct` once per row and add its fields as columns."""
    temp_col = unused_column_name(df)
    field_columns = {field: F.col(temp_col)[field] for field in fields}
    return df.withColumn(temp_col, struct).withColumns(field_columns).drop(temp_col)


def left_join_results(
    df: DataFrame, results: DataFrame, join_keys: Mapping[str, Column] | None = None
) -> DataFrame:
    """Left join the non-key columns of `results`, which must have at most one row per key.

    `join_keys` maps each key column of `results` to an expression on `df`, and defaults to
    `identity_exprs()`. The join is null-safe. The results are packed into a single struct to avoid
    column name collisions and to let adaptive query execution split skewed keys.
    """
    join_keys = join_keys or identity_exprs()
    temp_col = unused_column_name(df, results)
    result_struct = F.col(temp_col)
    join_conditions = [
        expr.eqNullSafe(result_struct[key]) for key, expr in join_keys.items()
    ]
    joined = df.join(
        results.select(F.struct("*").alias(temp_col)), join_conditions, "left"
    )
    result_columns = {
        column: result_struct[column]
        for column in results.columns
        if column not in join_keys
    }
    return joined.withColumns(result_columns).drop(temp_col)


def materialize_and_cleanup(df: DataFrame) -> DataFrame:
    """Materialize `df` to scratch storage using small Arrow batches, and delete its shuffle files."""
    conf = df.sparkSession.conf
    original_conf = {key: conf.get(key) for key in _MATERIALIZE_CONF}
    for key, value in _MATERIALIZE_CONF.items():
        conf.set(key, value)
    try:
        return materialize(df)
    finally:
        for key, value in original_conf.items():
            conf.set(key, value)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def broadcast_if_small(materialized_df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast a materialized DataFrame of fixed-width columns if it has at most `max_rows` rows."""
    return (
        F.broadcast(materialized_df)
        if materialized_df.count() <= max_rows
        else materialized_df
    )


def hash_to_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic, uniformly distributed value strictly between 0 and 1."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12) + 0.5) / float(2**52)
