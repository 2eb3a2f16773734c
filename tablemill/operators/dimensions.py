"""Dimension tables with surrogate keys. Each has the columns `id` and `name`.

Dimensions are not assumed to be small: a free-text column can have as many distinct values as rows.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemill.operators.joins import skew_aware_join
from tablemill.operators.ordering import with_row_numbers


def _select_non_null_names(df: DataFrame, name: Column) -> DataFrame:
    return df.select(name.alias("name")).filter(F.col("name").isNotNull())


def build_dimension_by_name(df: DataFrame, name: Column) -> DataFrame:
    """Assign ids to non-null values of `name`, which may be an `explode`, in UTF-8 byte order."""
    return with_row_numbers(
        _select_non_null_names(df, name).distinct(), ["name"], "id"
    ).select("id", "name")


def build_dimension_by_frequency(df: DataFrame, name: Column) -> DataFrame:
    """Assign ids from 1 to non-null values of `name`, by descending frequency and then by name."""
    counts = _select_non_null_names(df, name).groupBy("name").count()
    return with_row_numbers(counts, [F.desc("count"), "name"], "id").select(
        "id", "name"
    )


def build_dimensions(
    occurrences: DataFrame,
    dimensions: Sequence[str],
    by_frequency: Collection[str] = (),
) -> dict[str, DataFrame]:
    """Build several dimension tables in one pass over `occurrences` (`dimension`, `name`).

    Dimensions in `by_frequency` are ordered as in `build_dimension_by_frequency`, the rest by name.
    """
    dimension = F.col("dimension")
    counts = occurrences.dropna(subset="name").groupBy(dimension, "name").count()
    frequency = F.when(dimension.isin(list(by_frequency)), F.col("count"))
    numbered = with_row_numbers(counts, [dimension, frequency.desc(), "name"])
    start_positions = dict(numbered.groupBy(dimension).min("position").collect())
    return {
        name: numbered.filter(dimension == name).select(
            (F.col("position") - start_positions.get(name, 1) + 1).alias("id"), "name"
        )
        for name in dimensions
    }


def build_new_dimension_rows(dimension: DataFrame, names: DataFrame) -> DataFrame:
    """Assign ids to the distinct `names` missing from `dimension`, in name order after its max id."""
    max_id = dimension.agg(F.max("id")).first()[0] or 0
    new_rows = with_row_numbers(
        names.join(dimension, "name", "left_anti"), ["name"], "id"
    )
    return new_rows.select((F.col("id") + max_id).alias("id"), "name")


def with_surrogate_key(
    df: DataFrame, dimension: DataFrame, name: Column, key: str
) -> DataFrame:
    """Add the dimension id of `name` as the column `key`, or null for a null or unmatched name.

    No rows are added or dropped. To look up only some rows, pass `F.when(condition, name)`.
    """
    lookup = dimension.select(F.col("name").alias("_name"), F.col("id").alias(key))
    return skew_aware_join(df.withColumn("_name", name), lookup, "_name").drop("_name")
