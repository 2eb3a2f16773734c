"""Query-ready summaries of titles, series and people."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablemill.functions.dates import decade
from tablemill.functions.lists import explode_without_recompute
from tablemill.operators.joins import skew_aware_join
from tablemill.operators.ordering import with_lag_and_lead, with_row_numbers
from tablemill.operators.overlap import find_overlapping_pairs
from tablemill.operators.ranking import top_n_per_key
from tablemill.plans.films.views import PERFORMER_CATEGORIES, Films
from tablemill.sources.scratch import materialize

_CAST_MEMBER_KEY = ["series_id", "person_id"]
_SEASON_AGGREGATES = {"first_season": F.min, "last_season": F.max}


def title_overview(films: Films) -> DataFrame:
    """Return one denormalized row per title, reducing each dump to that grain before joining."""
    billing_order = F.when(
        F.col("category").isin(*PERFORMER_CATEGORIES), F.col("ordering")
    )
    cast = films.credits.groupBy("title_id").agg(
        F.count_distinct("person_id").alias("people"),
        F.min_by("person_id", billing_order).alias("person_id"),
    )
    names = films.people.select("person_id", F.col("person_name").alias("lead_name"))
    regions = films.akas.groupBy("title_id").agg(
        F.count_distinct("region").alias("regions")
    )
    series = films.episodes.select(
        F.col("title_episode_id").alias("title_id"), "series_id"
    )
    directors = films.crew.select("title_id", F.size("directors").alias("directors"))
    overview = films.titles
    for facts in (
        films.ratings,
        series,
        directors,
        regions,
        skew_aware_join(cast, names, "person_id"),
    ):
        overview = overview.join(facts, "title_id", "left")
    return overview.select(
        "title_id",
        "primary_title",
        "title_type",
        F.array_join(F.sort_array("genres"), ",").alias("genres"),
        "average_rating",
        "number_of_votes",
        "series_id",
        *(
            F.zeroifnull(n).cast("bigint").alias(n)
            for n in ("directors", "people", "regions")
        ),
        "lead_name",
    )


def get_top_titles_per_genre(
    films: Films, count: int = 10, min_votes: int = 100
) -> DataFrame:
    """Return the top-rated titles with at least `min_votes` votes per genre and title type."""
    eligible_ratings = films.ratings.dropna().filter(
        F.col("number_of_votes") >= min_votes
    )
    candidates = (
        films.titles.dropna(subset="title_type")
        .join(eligible_ratings, "title_id")
        .withColumn("genre", explode_without_recompute("genres"))
    )
    order = [F.desc("average_rating"), F.desc("number_of_votes"), "title_id"]
    return top_n_per_key(candidates, ["genre", "title_type"], order, count).select(
        "genre",
        "title_type",
        "place",
        "title_id",
        "primary_title",
        "average_rating",
        "number_of_votes",
    )


def build_genre_decade_cube(films: Films) -> DataFrame:
    """Aggregate title count, runtime and vote-weighted rating by genre and decade, with subtotals.

    A plain cube over the genres would count a title once per genre in the totals, so each title
    instead gets one extra row with a null genre, from which the totals are computed.
    """
    rating = F.col("average_rating")
    votes = F.col("number_of_votes")
    weight = F.when(rating.isNotNull() & (votes > 0), votes.cast("double"))
    return (
        films.titles.filter(F.col("start_year").isNotNull() & (F.size("genres") > 0))
        .join(films.ratings, "title_id", "left")
        .withColumn("decade", decade(F.col("start_year")))
        .withColumn(
            "genre", F.explode(F.array_append("genres", F.lit(None).cast("string")))
        )
        .groupingSets([["genre", "decade"], ["genre"]], "genre", "decade")
        .agg(
            F.count("*").alias("titles"),
            F.avg("run_time_minutes").alias("mean_minutes"),
            (F.sum(rating * weight) / F.sum(weight)).alias("weighted_rating"),
        )
    )


def summarize_seasons(films: Films) -> DataFrame:
    """Return the episode count, mean runtime, mean rating and best episode per series and season."""
    rating = F.col("average_rating")
    # Bitwise NOT reverses the sort order of an id and, unlike negation, cannot overflow.
    sort_key = F.struct(rating, "number_of_votes", F.bitwise_not("title_id"))
    seasons = (
        films.episodes.dropna(subset="series_id")
        .withColumnRenamed("title_episode_id", "title_id")
        .join(films.titles.select("title_id", "run_time_minutes"), "title_id", "left")
        .join(films.ratings, "title_id", "left")
        .groupBy("series_id", "season_number")
        .agg(
            F.count("*").alias("episodes"),
            F.avg("run_time_minutes").alias("mean_minutes"),
            F.count(rating).alias("rated_episodes"),
            F.avg(rating).alias("mean_rating"),
            F.max_by("title_id", F.when(rating.isNotNull(), sort_key)).alias(
                "best_episode_id"
            ),
        )
    )
    series_titles = films.titles.select("title_id", "primary_title").toDF(
        "series_id", "series_title"
    )
    return skew_aware_join(seasons, series_titles, "series_id").select(
        *seasons.columns[:2], "series_title", *seasons.columns[2:]
    )


def compute_episode_order(episodes: DataFrame) -> DataFrame:
    """Add each episode's overall position, position in its series, and previous episode id."""
    order = ["season_number", "episode_number", "title_episode_id"]
    ordered = materialize(
        with_lag_and_lead(episodes, ["series_id"], order, ["title_episode_id"])
    )
    first_episodes = ordered.filter(F.col("previous").isNull()).select(
        "series_id", F.col("position").alias("opening_position")
    )
    previous_id = F.when(
        F.col("series_id").isNotNull(), F.col("previous.title_episode_id")
    )
    return skew_aware_join(ordered, first_episodes, "series_id").select(
        *episodes.columns,
        F.col("position").alias("overall_position"),
        (F.col("position") - F.col("opening_position") + 1).alias("series_position"),
        previous_id.alias("previous_episode_id"),
    )


def summarize_series_cast(films: Films, crowd: int = 100_000) -> DataFrame:
    """Summarize each series' performers: episodes, seasons, longest streak and main character.

    A person's roles in a series are aggregated in a single task unless the series is skewed: it has
    more than `crowd` roles, or more than the average shuffle partition. These thresholds affect
    only the query plan.
    """
    episodes = with_row_numbers(
        films.episodes.dropna(subset="series_id").withColumnRenamed(
            "title_episode_id", "title_id"
        ),
        ["series_id", "season_number", "episode_number", "title_id"],
        "episode_no",
    )
    roles = materialize(
        skew_aware_join(
            _explode_characters(films.named_credits), episodes, "title_id", "inner"
        ).select(*_CAST_MEMBER_KEY, "episode_no", "season_number", "on_screen", "name")
    )
    num_partitions = int(roles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    skew_threshold = min(crowd, roles.count() // num_partitions)
    skewed_series = materialize(
        roles.groupBy("series_id").count().filter(F.col("count") > skew_threshold)
    )
    cast = _cast_in_place(
        skew_aware_join(roles, skewed_series, "series_id", "left_anti")
    ).unionByName(
        _summarize_cast_distributed(
            skew_aware_join(roles, skewed_series, "series_id", "left_semi")
        )
    )
    episode_share = (F.col("episodes") / F.col("count")).alias("episode_share")
    return skew_aware_join(
        cast, episodes.groupBy("series_id").count(), "series_id"
    ).select(
        *_CAST_MEMBER_KEY,
        "episodes",
        episode_share,
        *_SEASON_AGGREGATES,
        "longest_run",
        "main_character",
    )


def _explode_characters(credits: DataFrame) -> DataFrame:
    """Return one row per credited character; `on_screen` credits without one get a null `name`."""
    on_screen = F.col("category").isin(*PERFORMER_CATEGORIES, "self")
    characters = F.col("characters")
    null_placeholder = F.array(F.lit(None))
    names = F.when(F.size(characters) > 0, characters).when(on_screen, null_placeholder)
    return credits.select(
        "title_id",
        "person_id",
        on_screen.alias("on_screen"),
        explode_without_recompute(names).alias("name"),
    )


def _cast_in_place(roles: DataFrame) -> DataFrame:
    """Aggregate each cast member's roles with one shuffle, reused by all windows and groupings."""
    episode, name = F.col("episode_no"), F.col("name")
    episode_window = Window.partitionBy(*_CAST_MEMBER_KEY).orderBy(episode)
    appears = F.bool_or("on_screen").over(
        Window.partitionBy(*_CAST_MEMBER_KEY, episode)
    )
    is_consecutive = episode - F.lag(episode).over(episode_window) <= 1
    run_start = F.max(F.when(is_consecutive, None).otherwise(episode)).over(
        episode_window
    )
    episodes_played = F.dense_rank().over(
        Window.partitionBy(*_CAST_MEMBER_KEY, name).orderBy(episode)
    )
    sort_key = F.when(name.isNotNull(), F.struct(-F.col("played"), name))
    return (
        roles.repartition(*_CAST_MEMBER_KEY)
        .withColumn("appears", appears)
        .filter("appears")
        .withColumns(
            {
                "so_far": F.dense_rank().over(episode_window),
                "run": episode - run_start + 1,
            }
        )
        .withColumn("played", episodes_played)
        .groupBy(*_CAST_MEMBER_KEY)
        .agg(
            F.max("so_far").cast("bigint").alias("episodes"),
            *(
                agg_fn("season_number").alias(alias)
                for alias, agg_fn in _SEASON_AGGREGATES.items()
            ),
            F.max("run").alias("longest_run"),
            F.min(sort_key)["name"].alias("main_character"),
        )
    )


def _summarize_cast_distributed(roles: DataFrame) -> DataFrame:
    """Skew-tolerant version of `_cast_in_place`, where one cast member may have any share of rows.

    Uses gaps and islands: episodes and appearances are both numbered in episode order, and their
    difference is constant within a consecutive run, so no per-series or per-person window is needed.
    """
    appearance_key = [*_CAST_MEMBER_KEY, "episode_no"]
    appearances = with_row_numbers(
        roles.filter("on_screen").select(*appearance_key, "season_number").distinct(),
        appearance_key,
    )
    appearance_stats = (
        appearances.groupBy(*_CAST_MEMBER_KEY, F.col("episode_no") - F.col("position"))
        .agg(
            F.count("*").alias("run"),
            *(
                agg_fn("season_number").alias(name)
                for name, agg_fn in _SEASON_AGGREGATES.items()
            ),
        )
        .groupBy(*_CAST_MEMBER_KEY)
        .agg(
            F.sum("run").alias("episodes"),
            *(agg_fn(name).alias(name) for name, agg_fn in _SEASON_AGGREGATES.items()),
            F.max("run").alias("longest_run"),
        )
    )
    main_characters = (
        skew_aware_join(
            roles.dropna(subset="name"), appearances, appearance_key, "left_semi"
        )
        .groupBy(*_CAST_MEMBER_KEY, "name")
        .agg(F.count_distinct("episode_no").alias("played"))
        .groupBy(*_CAST_MEMBER_KEY)
        .agg(F.min(F.struct(-F.col("played"), "name"))["name"].alias("main_character"))
    )
    return appearance_stats.join(main_characters, _CAST_MEMBER_KEY, "left")


def summarize_careers(films: Films) -> DataFrame:
    """Return the title count, active years, mean rating and main category per credited person."""
    roles = materialize(
        films.named_credits.select("person_id", "title_id", "category").distinct()
    )
    years = films.titles.select("title_id", "start_year")
    title_facts = years.join(films.ratings.drop("number_of_votes"), "title_id", "full")
    career_stats = (
        skew_aware_join(roles.drop("category").distinct(), title_facts, "title_id")
        .groupBy("person_id")
        .agg(
            F.count("*").alias("titles"),
            F.min("start_year").alias("first_year"),
            F.max("start_year").alias("last_year"),
            F.avg("average_rating").alias("mean_rating"),
        )
    )
    main_categories = (
        roles.dropna()
        .groupBy("person_id", "category")
        .count()
        .groupBy("person_id")
        .agg(
            F.min_by("category", F.struct(-F.col("count"), "category")).alias(
                "main_category"
            )
        )
    )
    return (
        career_stats.join(main_categories, "person_id", "left")
        .join(films.people, "person_id", "left")
        .select("person_id", "person_name", *career_stats.columns[1:], "main_category")
    )


def director_cast_pairs(films: Films, min_titles: int = 3) -> DataFrame:
    """Return director-performer pairs sharing at least `min_titles` titles, with the mean rating."""
    ratings = films.ratings.select("title_id", "average_rating").toDF("item", "value")
    directors = films.crew.select(
        explode_without_recompute("directors"), "title_id"
    ).toDF("owner", "item")
    performers = (
        films.named_credits.filter(F.col("category").isin(*PERFORMER_CATEGORIES))
        .select(F.col("person_id").alias("owner"), F.col("title_id").alias("item"))
        .distinct()
    )
    pairs = find_overlapping_pairs(
        skew_aware_join(directors, ratings, "item"),
        skew_aware_join(performers, ratings, "item"),
        at_least=min_titles,
    )
    return (
        pairs.filter(F.col("left_owner") != F.col("right_owner"))
        .select("left_owner", "right_owner", "shared", "mean_value")
        .toDF("director_id", "performer_id", "shared_titles", "mean_rating")
    )


def get_localized_titles(films: Films) -> DataFrame:
    """Return the preferred localized name for each title and region.

    Display names take priority, then the lowest `akas_id`. Within a title and region that id is
    ordered by the text columns, so comparing them directly avoids having to generate it.
    """
    is_display = F.col("type_1").eqNullSafe("display") | F.col("type_2").eqNullSafe(
        "display"
    )
    sort_key = F.struct(
        ~is_display, "title", "language", "type_1", "type_2", "attribute"
    )
    return (
        films.akas.filter(F.col("is_original_title") == 0)
        .dropna(subset=["region", "title"])
        .distinct()
        .groupBy("title_id", "region")
        .agg(F.min(sort_key).alias("chosen"), F.count("*").alias("candidates"))
        .join(films.titles, "title_id", "left")
        .select(
            "title_id",
            "region",
            F.col("chosen.title").alias("local_title"),
            "chosen.language",
            "candidates",
            (F.col("chosen.title") != F.col("primary_title")).alias("is_renamed"),
        )
    )
