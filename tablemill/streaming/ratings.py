"""Streaming jobs over the rating feed. None uses a watermark, as late data must not be dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablemill.concurrency import in_parallel
from tablemill.functions.dates import MICROS_PER_HOUR, utc_date
from tablemill.operators.joins import skew_aware_join
from tablemill.operators.ranking import first_per_key
from tablemill.operators.reshape import union_all
from tablemill.plans.films import feed
from tablemill.sources.keyed import KeyedTable
from tablemill.sources.scratch import materialize
from tablemill.sources.store import Draft, Release, TableStore
from tablemill.streaming.runner import Arrivals

INVALID_LINES_TABLE = "unusable_lines"
LATE_AFTER_HOURS = 48

_READING_KEY = ["title_id", "dumped_at"]
_TOTAL_COLUMNS = ["timely_lines", "late_lines", "rating_total"]


def _merge_latest_ratings(rows: DataFrame) -> DataFrame:
    return first_per_key(rows, ["title_id"], [F.desc("as_of"), F.desc("feed_id")])


def _merge_daily_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("dump_date", "genre").agg(
        *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS)
    )


def _merge_latest_vote_deltas(rows: DataFrame) -> DataFrame:
    return first_per_key(rows, _READING_KEY, [F.desc("release")])


def _merge_latest_readings(rows: DataFrame) -> DataFrame:
    return first_per_key(rows, ["title_id"], [F.desc("dumped_at"), F.desc("feed_id")])


CURRENT_RATINGS = KeyedTable("current_ratings", _merge_latest_ratings)
GENRE_DAYS = KeyedTable("genre_days", _merge_daily_totals)
LAST_READINGS = KeyedTable("last_readings", _merge_latest_readings)
VOTE_STEPS = KeyedTable(
    "vote_steps", _merge_latest_vote_deltas, order=("dumped_at", "title_id")
)


def upsert_ratings(
    arrivals: Arrivals, store: TableStore, ratings: DataFrame
) -> StreamingQuery:
    """Upsert each title's latest rating, seeding the table from `ratings` if it does not exist.

    A late or duplicate line never overwrites a newer value. Invalid lines are quarantined.
    """
    if CURRENT_RATINGS.name not in store.release():
        null_version_columns = {
            "as_of": F.lit(None).cast("timestamp"),
            "feed_id": F.lit(None).cast("bigint"),
        }
        store.replace({CURRENT_RATINGS.name: ratings.withColumns(null_version_columns)})

    def process_batch(draft: Draft, lines: DataFrame) -> None:
        updates = feed.get_valid_lines(lines).select(
            "title_id",
            F.col("rounded_rating").alias("average_rating"),
            "number_of_votes",
            F.col("dumped_at").alias("as_of"),
            "feed_id",
        )
        writes = {
            CURRENT_RATINGS.name: lambda: CURRENT_RATINGS.upsert(draft, updates),
            INVALID_LINES_TABLE: lambda: draft.append(
                INVALID_LINES_TABLE, feed.get_invalid_lines(lines)
            ),
        }
        in_parallel(store.spark, writes)

    return arrivals.publish(
        "ratings", arrivals.read(store.spark, feed.FEED_SCHEMA), store, process_batch
    )


def track_genre_days(
    arrivals: Arrivals, store: TableStore, titles: DataFrame
) -> StreamingQuery:
    """Aggregate feed lines per genre and dump date, deduplicated by `feed_id`; see `genre_days`."""
    genres = materialize(titles.select("title_id", "genres"))
    delay_micros = F.unix_micros("landed_at") - F.unix_micros("dumped_at")
    is_late = delay_micros > LATE_AFTER_HOURS * MICROS_PER_HOUR

    def process_batch(draft: Draft, lines: DataFrame) -> None:
        per_title = lines.groupBy(
            "title_id", utc_date(F.col("dumped_at")).alias("dump_date")
        ).agg(
            F.count_if(~is_late).alias("timely_lines"),
            F.count_if(is_late).alias("late_lines"),
            F.sum(F.when(~is_late, F.col("average_rating"))).alias("rating_total"),
        )
        with_genres = skew_aware_join(per_title, genres, "title_id", "inner")
        per_genre = with_genres.select(
            "dump_date", F.explode("genres").alias("genre"), *_TOTAL_COLUMNS
        )
        GENRE_DAYS.upsert(draft, per_genre)

    valid_lines = feed.get_valid_lines(arrivals.read(store.spark, feed.FEED_SCHEMA))
    return arrivals.publish(
        "genre_days", valid_lines.dropDuplicates(["feed_id"]), store, process_batch
    )


def genre_days(release: Release) -> DataFrame:
    """Return on-time and late line counts and the mean on-time rating per dump date and genre."""
    mean_rating = F.try_divide("rating_total", "timely_lines")
    return (
        GENRE_DAYS.read(release)
        .withColumn("mean_rating", mean_rating)
        .drop("rating_total")
    )


def flag_vote_surges(arrivals: Arrivals, store: TableStore) -> StreamingQuery:
    """Maintain the surge flag on each vote delta between consecutive readings; see `vote_surges`.

    A late or corrected reading affects two deltas: from the previous reading and to the next one.
    Only those are rewritten, which may set or clear a flag.
    """

    def process_batch(draft: Draft, lines: DataFrame) -> None:
        new_readings = materialize(
            feed.deduplicate_readings(feed.get_valid_lines(lines))
        )
        adjacent_readings = (
            _read_adjacent_readings(draft, new_readings)
            if VOTE_STEPS.name in draft
            else []
        )
        deltas = feed.compute_vote_deltas(
            feed.deduplicate_readings(union_all([new_readings, *adjacent_readings]))
        )
        endpoints = deltas.withColumn(
            "end", F.explode(F.array("dumped_at", "previous_dumped_at"))
        )
        new_endpoints = new_readings.withColumnRenamed("dumped_at", "end")
        changed_deltas = endpoints.join(
            new_endpoints, ["title_id", "end"], "left_semi"
        ).drop("end")
        VOTE_STEPS.upsert(
            draft, changed_deltas.withColumn("release", F.lit(draft.number))
        )
        LAST_READINGS.upsert(draft, new_readings)

    return arrivals.publish(
        "surges", arrivals.read(store.spark, feed.FEED_SCHEMA), store, process_batch
    )


def _read_adjacent_readings(
    release: Release, new_readings: DataFrame
) -> list[DataFrame]:
    """Return a superset of the stored readings immediately before and after each new reading.

    History is scanned only from the earliest `dumped_at` in `new_readings` onward. A predecessor
    before that cutoff is either referenced by the first delta in the scanned range, or is its
    title's latest reading.
    """
    cutoff = F.timestamp_micros(
        F.lit(new_readings.agg(F.min(F.unix_micros("dumped_at"))).first()[0])
    )
    recent_deltas = VOTE_STEPS.read(release).filter(F.col("dumped_at") >= cutoff)
    deltas = materialize(
        skew_aware_join(recent_deltas, new_readings, "title_id", "left_semi")
    )
    predecessors = deltas.filter(F.col("previous_dumped_at") < cutoff).select(
        "title_id", "previous_dumped_at", "feed_id", "previous_rating", "previous_votes"
    )
    last_readings = skew_aware_join(
        release.read(LAST_READINGS.name), new_readings, "title_id", "left_semi"
    )
    return [
        deltas.select(new_readings.columns),
        predecessors.toDF(*new_readings.columns),
        _merge_latest_readings(last_readings),
    ]


def vote_surges(release: Release) -> DataFrame:
    """Return the readings whose vote count surged since the title's previous reading."""
    return (
        VOTE_STEPS.read(release)
        .filter("is_surge")
        .drop("is_surge", "feed_id", "release")
    )
