"""Helpers for adding computed columns, exploding arrays and unioning DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemill.functions.lists import empty_if_null


def with_computed_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns under new names, evaluating each exactly once per row.

    With `withColumn`, Spark inlines the expression into every filter on the column, and even
    into lambdas that run once per array element. Wrapping it in a generator prevents this.
    """
    fields = (column.alias(name) for name, column in columns.items())
    return rows.select("*", F.inline(F.array(F.struct(*fields))))


def explode_with_position(
    rows: DataFrame,
    keys: Sequence[str],
    array_col: Column,
    value_col: str,
    position_col: str,
) -> DataFrame:
    """Explode an array into one row per element, with its 1-based position."""
    exploded_df = rows.select(
        *keys, F.posexplode(empty_if_null(array_col)).alias(position_col, value_col)
    )
    return exploded_df.withColumn(
        position_col, (F.col(position_col) + 1).cast("bigint")
    )


def explode_with_labels(
    rows: DataFrame,
    keys: Sequence[str],
    arrays: Mapping[str, Column],
    value_col: str,
    label_col: str,
) -> DataFrame:
    """Explode several arrays in a single scan, labelling each element with its array's name."""
    arrays_by_label = F.map_from_arrays(F.lit(list(arrays)), F.array(*arrays.values()))
    labelled_df = rows.select(
        *keys, F.explode(arrays_by_label).alias(label_col, "_elements")
    )
    return labelled_df.select(*keys, label_col, F.explode("_elements").alias(value_col))


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(lambda left, right: left.unionByName(right), tables)


def union_with_labels(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union the tables, prepending a `label_col` column with each row's source table name."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in tables.items()
    )


def count_rows(
    tables: Mapping[str, DataFrame], label_col: str, count: str
) -> DataFrame:
    """Return the name and row count of each table, including empty tables."""
    spark = next(iter(tables.values())).sparkSession
    zero_counts_df = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(tables))).alias(label_col), F.lit(0).alias(count)
    )
    ones_df = union_with_labels(
        {name: df.select(F.lit(1).alias(count)) for name, df in tables.items()},
        label_col,
    )
    return (
        ones_df.unionByName(zero_counts_df)
        .groupBy(label_col)
        .agg(F.sum(count).alias(count))
    )
