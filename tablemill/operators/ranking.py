"""Select the top N rows per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    count: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first `count` rows per key in the given order, ranked from 1 in `rank_col`.

    Spark applies the window group limit on both sides of the shuffle (for a `count` of up to
    1,000), so a hot key shuffles at most `count` rows from each input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    top_df = df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= count)
    return top_df.withColumn(rank_col, F.col(rank_col).cast("bigint"))


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given order."""
    return top_n_per_key(df, keys, order, 1, "_place").drop("_place")
