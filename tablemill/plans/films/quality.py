"""Data quality reports on invalid, duplicate and inconsistent records in the dumps."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemill.functions.lists import explode_without_recompute, empty_if_null
from tablemill.functions.text import NULL_MARKER
from tablemill.operators.joins import skew_aware_join
from tablemill.operators.ordering import with_lag_and_lead
from tablemill.operators.reshape import (
    explode_with_labels,
    union_with_labels,
    union_all,
    with_computed_columns,
)
from tablemill.plans.films.model import explode_crew_roles
from tablemill.plans.films.readers import LegacyReaders, Readers
from tablemill.plans.films.views import Films

# Named SQL predicates that flag implausible rows, keyed by model table.
IMPLAUSIBLE_VALUE_RULES = {
    "title": {
        "ends_before_start": "end_year < start_year",
        "starts_before_film": "start_year < 1870",
        "no_running_time": "run_time_minutes <= 0",
        "runs_for_days": "run_time_minutes > 48 * 60",
    },
    "person": {
        "dies_before_birth": "death_year < birth_year",
        "lives_too_long": "DOUBLE(death_year) - birth_year > 125",
    },
    "title_rating": {
        "rating_off_scale": "average_rating NOT BETWEEN 1 AND 10",
        "rated_without_votes": "average_rating IS NOT NULL AND number_of_votes <= 0",
    },
    "title_episode": {
        "starts_before_series": "start_year < series_start_year",
        "is_own_series": "title_episode_id = series_id",
    },
}


def profile_columns(raw_dumps: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each raw column for missing values, control characters, cardinality and max length.

    Rows are pre-aggregated by value, so each check runs only once per distinct value.
    """
    value, frequency = F.col("value"), F.col("copies")
    count_conditions = {
        "null_count": value.isNull(),
        "marker_count": value == NULL_MARKER,
        "empty_count": value == "",
        "control_count": value.rlike(r"[\x00-\x1f]"),
    }
    return (
        union_with_labels(
            {
                name: _unpivot_cells(df.drop("line_no"))
                for name, df in raw_dumps.items()
            },
            "dump_name",
        )
        .groupBy("dump_name", "column_name", "value")
        .agg(F.sum(frequency).alias("copies"))
        .groupBy("dump_name", "column_name")
        .agg(
            F.sum(frequency).alias("line_count"),
            *(
                F.sum(F.when(condition, frequency).otherwise(0)).alias(name)
                for name, condition in count_conditions.items()
            ),
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).cast("bigint").alias("max_length"),
        )
    )


def _unpivot_cells(df: DataFrame) -> DataFrame:
    """Unpivot to one row per cell, adding a zero-count null per column so empty dumps are reported."""
    placeholders_df = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(df.columns)).alias("column_name"), F.lit(0).alias("copies")
    )
    cells_df = df.unpivot([], df.columns, "column_name", "value").withColumn(
        "copies", F.lit(1)
    )
    return cells_df.unionByName(placeholders_df, allowMissingColumns=True)


def deduplicate_credits(credits: DataFrame) -> DataFrame:
    """Deduplicate credits, keeping the lowest `ordering` and counting occurrences in `copies`."""
    return (
        credits.groupBy("title_id", "person_id", "category", "job")
        .agg(F.min("ordering").alias("ordering"), F.count("*").alias("copies"))
        .select("title_id", "ordering", "person_id", "category", "job", "copies")
    )


def merge_crew_sources(crew: DataFrame, named_credits: DataFrame) -> DataFrame:
    """Merge directors and writers from the crew and principals dumps, with a flag per source."""
    principals_df = named_credits.filter(
        F.col("category").isin("director", "writer")
    ).select("title_id", F.col("category").alias("crew_role"), "person_id")
    sources = {"in_crew": explode_crew_roles(crew), "in_principals": principals_df}
    return (
        union_with_labels(sources, "source")
        .groupBy("title_id", "person_id", "crew_role")
        .agg(*(F.bool_or(F.col("source") == name).alias(name) for name in sources))
    )


def diff_legacy_values(
    basics: DataFrame, ratings: DataFrame, crew: DataFrame
) -> DataFrame:
    """Return the staged values that the legacy and current readers parse differently."""
    readers = LegacyReaders(), Readers()
    crew_arrays = [
        reader.crew(F.col("directors"), F.col("writers")) for reader in readers
    ]

    def unpivot_fields(df: DataFrame, **fields: list[Column]) -> DataFrame:
        stack_args = [
            arg for name, values in fields.items() for arg in (F.lit(name), *values)
        ]
        return df.select(
            F.col("title_id_key").alias("title_id"),
            F.stack(F.lit(len(fields)), *stack_args).alias(
                "field", "legacy_value", "model_value"
            ),
        )

    comparison_dfs = [
        unpivot_fields(
            basics, start_year=[reader.year(F.col("start_year")) for reader in readers]
        ),
        unpivot_fields(
            ratings,
            number_of_votes=[
                reader.votes(F.col("number_of_votes")) for reader in readers
            ],
        ),
        unpivot_fields(
            crew,
            directors=[F.size(directors) for directors, _ in crew_arrays],
            writers=[F.size(writers) for _, writers in crew_arrays],
        ),
    ]
    return union_all(comparison_dfs).filter(
        ~F.col("legacy_value").eqNullSafe(F.col("model_value"))
    )


def diff_legacy_lists(
    basics: DataFrame, names: DataFrame, credits: DataFrame
) -> DataFrame:
    """Return each staged line's genres, professions or characters that only one reader produces."""
    readers = LegacyReaders(), Readers()
    set_diffs = {
        "legacy": F.array_except("legacy", "model"),
        "model": F.array_except("model", "legacy"),
    }

    def diff_field(df: DataFrame, field: str, parsers: list[Callable]) -> DataFrame:
        legacy, model = (
            empty_if_null(F.array_compact(parse(F.col(field)))) for parse in parsers
        )
        parsed_df = with_computed_columns(df, legacy=legacy, model=model).withColumn(
            "field", F.lit(field)
        )
        return explode_with_labels(
            parsed_df, ["field", "line_no"], set_diffs, "element", "found_by"
        )

    diff_dfs = [
        diff_field(basics, "genres", [reader.genres for reader in readers]),
        diff_field(
            names, "primary_profession", [reader.professions for reader in readers]
        ),
        diff_field(credits, "characters", [reader.characters for reader in readers]),
    ]
    return union_all(diff_dfs)


def find_implausible_values(films: Films) -> DataFrame:
    """Find values that parse but are implausible. The model has no range checks, so it keeps them."""
    start_years_df = films.titles.select("title_id", "start_year")
    episodes_df = skew_aware_join(
        films.episodes.join(
            start_years_df.toDF("title_episode_id", "start_year"), "title_episode_id"
        ),
        start_years_df.toDF("series_id", "series_start_year"),
        "series_id",
    )
    sources = {
        "title": (films.titles, "title_id"),
        "person": (films.people, "person_id"),
        "title_rating": (films.ratings, "title_id"),
        "title_episode": (episodes_df, "title_episode_id"),
    }

    def find_violations(table: str, df: DataFrame, key_col: str) -> DataFrame:
        violations = (
            F.when(F.expr(condition), rule)
            for rule, condition in IMPLAUSIBLE_VALUE_RULES[table].items()
        )
        return df.select(
            key_col, F.explode(F.array_compact(F.array(*violations)))
        ).toDF("id", "rule")

    return union_with_labels(
        {table: find_violations(table, *source) for table, source in sources.items()},
        "table_name",
    )


def find_uncredited_known_for(films: Films) -> DataFrame:
    """Find each person's known-for titles that have no matching credit or crew record."""
    join_keys = ["person_id", "title_id"]
    known_for_df = films.people.select(
        "person_id", explode_without_recompute("known_for").alias("title_id")
    )
    credited_df = films.named_credits.select(*join_keys).unionByName(
        explode_crew_roles(films.crew).select(*join_keys)
    )
    titles_df = films.titles.select("title_id", F.lit(True).alias("is_known_title"))
    uncredited_df = skew_aware_join(
        known_for_df.join(credited_df, join_keys, "left_anti"), titles_df, "title_id"
    )
    return uncredited_df.select(*join_keys, "is_known_title").fillna(False)


def find_episode_numbering_errors(episodes: DataFrame) -> DataFrame:
    """Find duplicates and gaps in each season's episode numbers."""
    season_keys = ["series_id", "season_number"]
    counts_df = episodes.dropna().groupBy(*season_keys, "episode_number").count()
    number = F.col("episode_number")
    occurrences = F.col("count")
    expected_number = F.col("previous.episode_number") + 1

    def build_error(
        error_type: str, from_number: Column, to_number: Column, count: Column
    ) -> Column:
        return F.struct(
            from_number.alias("from_number"),
            to_number.alias("to_number"),
            F.lit(error_type).alias("fault"),
            count.cast("bigint").alias("episodes"),
        )

    errors = F.array(
        F.when(occurrences > 1, build_error("repeat", number, number, occurrences)),
        F.when(
            expected_number < number,
            build_error("gap", expected_number, number - 1, F.lit(0)),
        ),
    )
    return with_lag_and_lead(
        counts_df, season_keys, ["episode_number"], ["episode_number"]
    ).select(*season_keys, F.inline(F.array_compact(errors)))
