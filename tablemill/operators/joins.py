"""Joins that tolerate skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def skew_aware_join(
    left_df: DataFrame, right_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `left_df`, whose join keys may be arbitrarily skewed, to `right_df`.

    Spark broadcasts `right_df` if it is small enough. Otherwise adaptive query execution splits a
    hot key across tasks, but only if both sides come directly from a shuffle and the next step
    does not rely on the join's partitioning. Neither holds next to an aggregation on the same
    key, so the keys are wrapped in a no-op expression that hides their partitioning from Spark.
    """
    keys = [on] if isinstance(on, str) else list(on)
    opaque_keys = {key: F.greatest(key, key) for key in keys}
    return (
        left_df.withColumns(opaque_keys)
        .join(right_df.withColumns(opaque_keys), keys, how)
        .withColumns(opaque_keys)
    )
