"""Process the daily rating feed, which may contain late, duplicate or corrected records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.functions.numbers import (
    prefixed_id,
    real_number,
    rounded_number,
    whole_number,
)
from tablemill.operators.ordering import with_lag_and_lead
from tablemill.sources.tables import read_table

FEED_SCHEMA = (
    "feed_id bigint, title_id string, average_rating string, number_of_votes string, "
    "dumped_at timestamp, landed_at timestamp"
)

# A surge is a gain of at least SURGE_MIN_VOTES and at least previous votes / SURGE_GROWTH_DIVISOR.
SURGE_MIN_VOTES = 50
SURGE_GROWTH_DIVISOR = 4


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rating_feed", FEED_SCHEMA)


def _parse_feed_columns() -> dict[str, Column]:
    return {
        "title_id": prefixed_id(F.col("title_id")),
        "average_rating": real_number(F.col("average_rating")),
        "number_of_votes": whole_number(F.col("number_of_votes")),
    }


def get_valid_lines(feed_df: DataFrame) -> DataFrame:
    """Parse the id, rating and votes, add `rounded_rating`, and drop rows that fail to parse."""
    parsed_cols = _parse_feed_columns()
    rounded_cols = {"rounded_rating": rounded_number(F.col("average_rating"))}
    return feed_df.withColumns(parsed_cols | rounded_cols).dropna(
        subset=list(parsed_cols)
    )


def get_invalid_lines(feed_df: DataFrame) -> DataFrame:
    """Return the raw rows that fail to parse, listing the invalid fields in `unreadable`."""
    invalid_fields = F.concat_ws(
        ",",
        *(
            F.when(F.isnull(value), name)
            for name, value in _parse_feed_columns().items()
        ),
    )
    return feed_df.withColumn("unreadable", invalid_fields).filter(
        F.col("unreadable") != ""
    )


def deduplicate_readings(valid_df: DataFrame) -> DataFrame:
    """Return the latest record by `feed_id` for each title and dump. This is idempotent."""
    return valid_df.groupBy("title_id", "dumped_at").agg(
        F.max("feed_id").alias("feed_id"),
        F.max_by("average_rating", "feed_id").alias("average_rating"),
        F.max_by("number_of_votes", "feed_id").alias("number_of_votes"),
    )


def build_rating_history(readings_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one validity period per run of equal ratings.

    Only the first and last reading of each run are needed. After filtering to those, a run's last
    reading either is also its first reading or directly follows it.
    """
    rating = F.col("average_rating")
    boundaries_df = (
        with_lag_and_lead(
            readings_df, ["title_id"], ["dumped_at"], ["average_rating", "dumped_at"]
        )
        .select(
            "title_id",
            "dumped_at",
            "average_rating",
            "number_of_votes",
            F.col("position").alias("reading_no"),
            F.col("following.dumped_at").alias("valid_to"),
            (~rating.eqNullSafe(F.col("previous.average_rating"))).alias("opens"),
            (~rating.eqNullSafe(F.col("following.average_rating"))).alias("closes"),
        )
        .filter("opens OR closes")
    )
    start_cols = ["dumped_at", "reading_no"]
    period_start = F.when(F.col("opens"), F.struct(*start_cols)).otherwise(
        F.col("previous")
    )
    return (
        with_lag_and_lead(boundaries_df, ["title_id"], ["reading_no"], start_cols)
        .filter("closes")
        .select(
            "title_id",
            period_start["dumped_at"].alias("valid_from"),
            "valid_to",
            "average_rating",
            (F.col("reading_no") - period_start["reading_no"] + 1).alias("readings"),
            F.col("number_of_votes").alias("last_votes"),
        )
    )


def compute_vote_deltas(readings_df: DataFrame) -> DataFrame:
    """Return each reading with its title's previous values, if any, and an `is_surge` flag."""
    value_cols = ["dumped_at", "number_of_votes", "average_rating"]
    previous_votes = F.col("previous.number_of_votes")
    vote_delta = F.col("number_of_votes").cast("decimal(20,0)") - previous_votes
    return with_lag_and_lead(
        readings_df, ["title_id"], ["dumped_at"], value_cols
    ).select(
        "title_id",
        *value_cols,
        F.col("previous.dumped_at").alias("previous_dumped_at"),
        previous_votes.alias("previous_votes"),
        F.col("previous.average_rating").alias("previous_rating"),
        (
            (vote_delta >= SURGE_MIN_VOTES)
            & (vote_delta * SURGE_GROWTH_DIVISOR >= previous_votes)
        ).alias("is_surge"),
        "feed_id",
    )
