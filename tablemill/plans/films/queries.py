"""Entry points for the film jobs, each of which reads a folder of input tables.

Jobs that write tables take a `target` folder. If it is omitted, they publish to a scratch folder,
which is useful for trial runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from tablemill.operators import integrity
from tablemill.operators.reshape import union_with_labels
from tablemill.plans.films import (
    build,
    changes,
    estimates,
    feed,
    job_names,
    network,
    predictions,
    quality,
    related,
    reports,
    staging,
)
from tablemill.plans.films.model import LOOKUPS, TABLE_CONSTRAINTS, Model
from tablemill.plans.films.staging import (
    NAME_BASICS,
    TITLE_BASICS,
    TITLE_CREW,
    TITLE_PRINCIPALS,
    TITLE_RATINGS,
)
from tablemill.plans.films.views import Films


def _load_next_day_films(spark: SparkSession, folder: str) -> Films:
    """Load the dumps, replacing the current titles with the next day's snapshot."""
    table_overrides = {TITLE_BASICS: "title_basics_next"}
    return Films(
        lambda dump: staging.stage_lines(
            staging.read_lines(spark, folder, dump, table_overrides.get(dump)), dump
        )
    )


def _load_title_person_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return network.get_title_person_pairs(
        Films.from_tables(spark, folder).named_credits
    )


# Staging


def dump_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return each line rejected in staging, with the reason and the line retained for its key."""
    return staging.explain_rejects(
        staging.validate_all_dumps(staging.read_all_lines(spark, folder))
    )


def dump_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every raw dump column for review before a load."""
    return quality.profile_columns(staging.read_all_lines(spark, folder))


# Model tables


def akas_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned, deduplicated alternative titles with consecutive ids."""
    return Model(Films.from_tables(spark, folder)).numbered_akas()


# Data quality


def credit_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct credit with its lowest `ordering` and its occurrence count."""
    return quality.deduplicate_credits(Films.from_tables(spark, folder).credits)


def legacy_mode_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Report where the legacy loader's lenient casts and truncated crew lists differ from the model."""
    get_staged = Films.from_tables(spark, folder).staged
    return quality.diff_legacy_values(
        *map(get_staged, (TITLE_BASICS, TITLE_RATINGS, TITLE_CREW))
    )


def legacy_list_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Report genres, professions and characters that the legacy loader and model split differently."""
    get_staged = Films.from_tables(spark, folder).staged
    dumps = TITLE_BASICS, NAME_BASICS, TITLE_PRINCIPALS
    return quality.diff_legacy_lists(*map(get_staged, dumps))


def implausible_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find years, runtimes and ratings that load without error but fail plausibility checks."""
    return quality.find_implausible_values(Films.from_tables(spark, folder))


def known_for_without_credit(spark: SparkSession, folder: str) -> DataFrame:
    """Find each person's known-for titles that have no matching credit in any dump."""
    return quality.find_uncredited_known_for(Films.from_tables(spark, folder))


def crew_credit_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge directors and writers from the crew and principals dumps, flagging mismatches."""
    films = Films.from_tables(spark, folder)
    return quality.merge_crew_sources(films.crew, films.named_credits)


def job_variant_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group spelling variants of job names and pick a canonical spelling for each group."""
    return job_names.group_job_variants(Films.from_tables(spark, folder).credits)


def job_synonym_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Map free-text job names to canonical labels, handling typos, synonyms and translations."""
    labels = job_names.read_labels(spark, folder)
    return job_names.canonicalize_jobs(Films.from_tables(spark, folder).credits, labels)


def episode_numbering_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps and duplicates in each season's episode numbers."""
    return quality.find_episode_numbering_errors(
        Films.from_tables(spark, folder).episodes
    )


# Change tracking


def title_snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the titles inserted, deleted or updated in the next snapshot."""
    snapshots = Films.from_tables(spark, folder), _load_next_day_films(spark, folder)
    return changes.diff_titles(*(films.staged(TITLE_BASICS) for films in snapshots))


def rating_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each title's rating history, with a validity interval per rating."""
    return feed.build_rating_history(
        feed.deduplicate_readings(feed.get_valid_lines(feed.read_feed(spark, folder)))
    )


# Reports


def title_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Return one denormalized row per title, combining all seven dumps."""
    return reports.title_overview(Films.from_tables(spark, folder))


def top_titles_per_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten highest-rated titles with at least 100 votes per genre and title type."""
    return reports.get_top_titles_per_genre(Films.from_tables(spark, folder))


def genre_decade_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate title count, runtime and rating by genre and decade; subtotals count each title once."""
    return reports.build_genre_decade_cube(Films.from_tables(spark, folder))


def series_season_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each season's episode count, runtime, mean rating and best episode."""
    return reports.summarize_seasons(Films.from_tables(spark, folder))


def episode_running_order(spark: SparkSession, folder: str) -> DataFrame:
    """Return each episode's position and predecessor in the running order."""
    return reports.compute_episode_order(Films.from_tables(spark, folder).episodes)


def series_cast_tenure(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize appearances, seasons, characters and tenure for each series' cast members."""
    return reports.summarize_series_cast(Films.from_tables(spark, folder))


def person_careers(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each credited person's titles, active years, mean rating and main category."""
    return reports.summarize_careers(Films.from_tables(spark, folder))


def director_cast_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find director-performer pairs with at least three titles in common."""
    return reports.director_cast_pairs(Films.from_tables(spark, folder))


def localized_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each title's display name per region."""
    return reports.get_localized_titles(Films.from_tables(spark, folder))


# Collaboration network


def collaboration_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of people linked by shared titles."""
    return network.find_connected_components(_load_title_person_pairs(spark, folder))


def collaboration_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each person's degrees of separation from the most credited person."""
    return network.compute_degrees_of_separation(
        _load_title_person_pairs(spark, folder)
    )


def person_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each person's PageRank in the collaboration network."""
    return network.compute_pagerank(_load_title_person_pairs(spark, folder))


def similar_filmographies(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of people with similar filmographies: regular teams or duplicate person records."""
    return network.find_similar_filmographies(_load_title_person_pairs(spark, folder))


# Estimates and predictions


def approx_people_per_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct people in each genre, per decade and overall."""
    return estimates.estimate_people_per_genre(Films.from_tables(spark, folder))


def approx_title_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate percentiles of runtime and votes for each title type."""
    return estimates.estimate_title_quantiles(Films.from_tables(spark, folder))


def approx_frequent_characters(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most frequent character names with approximate counts."""
    characters_df = Model(Films.from_tables(spark, folder)).principal_character()
    return estimates.estimate_frequent_characters(characters_df)


def rating_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Predict ratings for unrated and held-out titles, including the actual rating where known."""
    return predictions.predict_ratings(Films.from_tables(spark, folder))


def genre_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the main genre of unlabeled and held-out titles, including the actual genre where known."""
    return predictions.predict_genres(Films.from_tables(spark, folder).titles)


def career_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster people into eight career types by title count and role shares."""
    return predictions.career_clusters(Films.from_tables(spark, folder).named_credits)


def related_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend ten related titles per title, based on shared people, genres and ratings."""
    return related.recommend_related_titles(Films.from_tables(spark, folder))
