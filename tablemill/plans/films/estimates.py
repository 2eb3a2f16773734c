"""Approximate aggregations that shuffle small mergeable sketches instead of rows."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemill.functions.dates import decade
from tablemill.functions.lists import explode_without_recompute
from tablemill.operators.joins import skew_aware_join
from tablemill.plans.films.views import Films

# 2**14 registers give distinct counts a standard error of 0.8%.
_HLL_PRECISION = 14
# A KLL sketch of this size has a rank error below 0.04%.
_QUANTILE_SKETCH_SIZE = 8192
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_MERGE_GROUPS = 512


def estimate_people_per_genre(films: Films) -> DataFrame:
    """Estimate the distinct people credited in each genre, per decade and overall (null decade)."""
    dated_titles_df = films.titles.dropna(subset="start_year").select(
        "title_id", "genres", decade(F.col("start_year")).alias("decade")
    )
    return (
        skew_aware_join(films.named_credits, dated_titles_df, "title_id", "inner")
        .withColumn("genre", explode_without_recompute("genres"))
        .groupBy("genre", "decade")
        .agg(F.hll_sketch_agg("person_id", _HLL_PRECISION).alias("sketch"))
        .groupingSets([["genre", "decade"], ["genre"]], "genre", "decade")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("people"))
    )


def estimate_title_quantiles(films: Films) -> DataFrame:
    """Estimate the median and upper percentiles of running time and votes per title type.

    The KLL sketch preserves bigint values, whereas `percentile_approx` converts them to doubles.
    """
    sketch = F.kll_sketch_agg_bigint("value", _QUANTILE_SKETCH_SIZE)
    quantiles = F.kll_sketch_get_quantile_bigint(
        sketch, F.lit(list(_QUANTILES.values()))
    )
    return (
        films.titles.join(films.ratings, "title_id", "left")
        .unpivot(
            "title_type", ["run_time_minutes", "number_of_votes"], "measure", "value"
        )
        .dropna()
        .groupBy("title_type", "measure")
        .agg(
            F.count("*").alias("value_count"),
            *(
                F.get(quantiles, index).alias(name)
                for index, name in enumerate(_QUANTILES)
            ),
        )
    )


def estimate_frequent_characters(
    characters_df: DataFrame, min_support: float = 0.0015
) -> DataFrame:
    """Estimate `appearances` for names found in at least a `min_support` fraction of the rows.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the rows; it is
    sized to keep this under a sixth of `min_support`. Per-partition sketches are merged in two
    stages so that no single task has to receive all of them.
    """
    max_items = ceil(1 / min_support)
    num_counters = 24 * max_items
    sketch = F.expr(f"approx_top_k_accumulate(character_name, {num_counters})")
    top_k = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {max_items})"
    )
    return (
        characters_df.withColumn("branch", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("branch")
        .agg(sketch.alias("sketch"), F.count("*").alias("rows"))
        # Group by a constant: a global aggregate fails on empty partitions with no sketch to combine.
        .groupBy(F.lit("all"))
        .agg(top_k.alias("top"), F.sum("rows").alias("total"))
        .select(F.inline("top"), "total")
        .filter(F.col("count") >= min_support * F.col("total"))
        .select(
            F.col("item").alias("character_name"), F.col("count").alias("appearances")
        )
    )
