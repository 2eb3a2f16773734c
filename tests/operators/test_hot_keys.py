"""Tests that query plans mitigate data skew when one hot key holds a third of all rows."""

from pyspark.sql import functions as F

from tablemill.operators.joins import skew_aware_join
from tablemill.operators.ranking import first_per_key
from tablemill.operators.reshape import with_computed_columns
from tests.support import LARGE_DATA_CONFIG, get_final_plan, settings

SKEW_JOIN_CONFIG = LARGE_DATA_CONFIG | {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


def skewed(spark):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    return spark.range(60_000, numPartitions=8).select(
        key.alias("key"), F.xxhash64("id").alias("v")
    )


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark, capsys):
    with settings(spark, SKEW_JOIN_CONFIG):
        key_counts_df = skewed(spark).groupBy("key").count()

        def get_aggregation_plan(joined_df):
            return get_final_plan(
                joined_df.groupBy("key").agg(F.max("v"), F.max("count")), capsys
            )

        assert "skew=true" not in get_aggregation_plan(
            skewed(spark).join(key_counts_df, "key", "left")
        )
        assert "skew=true" in get_aggregation_plan(
            skew_aware_join(skewed(spark), key_counts_df, "key")
        )


def test_first_per_key_applies_partial_limit_before_shuffle(spark, capsys):
    plan = get_final_plan(first_per_key(skewed(spark), ["key"], ["v"]), capsys)
    assert "row_number(), 1, Partial" in plan.split("Exchange")[1]


def test_computed_column_is_not_inlined_into_filters(spark, capsys):
    computed_df = with_computed_columns(
        spark.range(10), costly=F.sha2(F.col("id").cast("string"), 256)
    )
    assert (
        get_final_plan(computed_df.filter(F.col("costly") > "8"), capsys).count("sha2")
        == 1
    )
