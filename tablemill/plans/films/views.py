"""Typed views of the staged dumps, used to build the data model and the reports."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.functions.lists import distinct_ids, split_literal
from tablemill.functions.numbers import prefixed_id, whole_number
from tablemill.functions.text import null_if_missing, clean_text
from tablemill.plans.films import staging
from tablemill.plans.films.readers import Readers
from tablemill.plans.films.staging import DumpSpec
from tablemill.sources.store import Release

# A person's known-for titles are ranked, and the model keeps only this many top positions.
MAX_KNOWN_FOR_TITLES = 4

PERFORMER_CATEGORIES = ("actor", "actress")


def _key_column(field: str, alias: str | None = None) -> Column:
    return F.col(f"{field}_key").alias(alias or field)


def _integer_column(field: str) -> Column:
    return whole_number(F.col(field)).alias(field)


class Films:
    """The staged dumps with numeric ids, lists parsed into arrays and missing values as nulls.

    `staged` returns a dump's staged lines, and is called only for the dumps that are accessed.
    """

    def __init__(
        self, staged: Callable[[DumpSpec], DataFrame], readers: Readers | None = None
    ):
        self.staged = staged
        self.readers = readers or Readers()

    @classmethod
    def from_tables(cls, spark: SparkSession, folder: str) -> Films:
        """Stage the input tables of a data folder on the fly, for a job that reads each once."""
        return cls(
            lambda dump: staging.stage_lines(
                staging.read_lines(spark, folder, dump), dump
            )
        )

    @classmethod
    def from_settled(
        cls,
        get_validated: Callable[[DumpSpec], DataFrame],
        readers: Readers | None = None,
    ) -> Films:
        """Build the views from the output of `staging.materialize_validated` for each dump."""
        return cls(
            lambda dump: staging.get_accepted_lines(get_validated(dump), dump), readers
        )

    @classmethod
    def from_staging(cls, release: Release) -> Films:
        """Build the views from the tables published by `stage_dumps`, so reports can skip staging."""
        return cls(lambda dump: release.read(dump.staging_table))

    @cached_property
    def titles(self) -> DataFrame:
        """One row per `title_id`. `genres` is deduplicated, with the primary genre first."""
        return self.staged(staging.TITLE_BASICS).select(
            _key_column("title_id"),
            "title_type",
            "primary_title",
            "original_title",
            _integer_column("is_adult"),
            self.readers.year(F.col("start_year")).alias("start_year"),
            _integer_column("end_year"),
            _integer_column("run_time_minutes"),
            self.readers.genres(F.col("genres")).alias("genres"),
        )

    @cached_property
    def people(self) -> DataFrame:
        """One row per `person_id`. Skipped positions in `professions` are null."""
        known_for = F.slice(
            split_literal(F.col("known_for_titles")), 1, MAX_KNOWN_FOR_TITLES
        )
        return self.staged(staging.NAME_BASICS).select(
            _key_column("person_id"),
            F.col("primary_name").alias("person_name"),
            _integer_column("birth_year"),
            _integer_column("death_year"),
            self.readers.professions(F.col("primary_profession")).alias("professions"),
            distinct_ids(known_for).alias("known_for"),
        )

    @cached_property
    def credits(self) -> DataFrame:
        """One row per `title_id` and `ordering`. `person_id` is null if it cannot be parsed."""
        return self.staged(staging.TITLE_PRINCIPALS).select(
            _key_column("title_id"),
            _key_column("ordering"),
            prefixed_id(F.col("person_id")).alias("person_id"),
            "category",
            null_if_missing(F.col("job")).alias("job"),
            self.readers.characters(F.col("characters")).alias("characters"),
        )

    @cached_property
    def named_credits(self) -> DataFrame:
        """The credits with a non-null `person_id`."""
        return self.credits.filter(F.col("person_id").isNotNull())

    @cached_property
    def crew(self) -> DataFrame:
        """One row per `title_id`, with the distinct person ids of `directors` and `writers`."""
        directors, writers = self.readers.crew(F.col("directors"), F.col("writers"))
        return self.staged(staging.TITLE_CREW).select(
            _key_column("title_id"),
            directors.alias("directors"),
            writers.alias("writers"),
        )

    @cached_property
    def episodes(self) -> DataFrame:
        """One row per `title_episode_id`, with its `series_id`, season and episode number."""
        return self.staged(staging.TITLE_EPISODE).select(
            _key_column("episode_id", "title_episode_id"),
            prefixed_id(F.col("parent_title_id")).alias("series_id"),
            _integer_column("season_number"),
            _integer_column("episode_number"),
        )

    @cached_property
    def ratings(self) -> DataFrame:
        """One row per `title_id`, with the rating to one decimal place."""
        return self.staged(staging.TITLE_RATINGS).select(
            _key_column("title_id"),
            self.readers.rating(F.col("average_rating")).alias("average_rating"),
            self.readers.votes(F.col("number_of_votes")).alias("number_of_votes"),
        )

    @cached_property
    def akas(self) -> DataFrame:
        """Alternative titles, including duplicates. `type_2` holds all types after the first."""
        types = split_literal(clean_text(F.col("types")), " ", limit=2)
        single_type = null_if_missing(F.col("types"))
        return self.staged(staging.TITLE_AKAS).select(
            _key_column("title_id"),
            "title",
            null_if_missing(F.col("region")).alias("region"),
            null_if_missing(F.col("language")).alias("language"),
            F.when(F.size(types) == 2, F.get(types, 0))
            .otherwise(single_type)
            .alias("type_1"),
            F.get(types, 1).alias("type_2"),
            clean_text(F.col("attributes")).alias("attribute"),
            _integer_column("is_original_title"),
        )
