"""ML models that predict missing ratings and genres and cluster people by career."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemill.functions.dates import decade
from tablemill.functions.text import words
from tablemill.operators.learning import classify_naive_bayes, regress_ridge
from tablemill.plans.films.views import PERFORMER_CATEGORIES, Films
from tablemill.sources.scratch import materialize

# Titles whose id is a multiple of this are held out of training, so that accuracy can be measured.
HOLDOUT_MODULUS = 5

ROLE_SHARE_CATEGORIES = {
    "acting_share": PERFORMER_CATEGORIES,
    "directing_share": ("director",),
    "writing_share": ("writer",),
}


def _build_examples(titles: DataFrame, label: Column, tokens: Column) -> DataFrame:
    is_training = label.isNotNull() & (F.col("title_id") % HOLDOUT_MODULUS != 0)
    return titles.select(
        "title_id",
        label.alias("actual"),
        tokens.alias("tokens"),
        is_training.alias("is_training"),
    )


def _feature_token(name: str, value: Column) -> Column:
    """Encode a categorical feature as a `:name=value` token. Null gets its own token, `:name`."""
    return F.concat_ws("=", F.lit(f":{name}"), value.cast("string"))


def predict_ratings(films: Films) -> DataFrame:
    """Predict ratings of held-out and unrated titles from type, genres, decade, runtime and adult flag."""
    feature_tokens = F.array(
        _feature_token("type", F.col("title_type")),
        _feature_token("main genre", F.get("genres", 0)),
        _feature_token("decade", decade(F.col("start_year"))),
        _feature_token("length", F.floor(F.log2("run_time_minutes"))),
        _feature_token("adult", F.col("is_adult")),
    )
    title_ratings_df = films.titles.join(films.ratings, "title_id", "left")
    examples_df = _build_examples(
        title_ratings_df, F.col("average_rating"), F.concat(feature_tokens, "genres")
    )
    return (
        regress_ridge(examples_df, low=1.0, high=10.0)
        .select("title_id", "actual", "predicted")
        .toDF("title_id", "actual_rating", "predicted_rating")
    )


def predict_genres(titles: DataFrame) -> DataFrame:
    """Predict the main genre of held-out and unlabeled titles from their names and type."""
    name_tokens = words(F.concat_ws(" ", "primary_title", "original_title"))
    tokens = F.array_append(name_tokens, _feature_token("type", F.col("title_type")))
    return (
        classify_naive_bayes(_build_examples(titles, F.get("genres", 0), tokens))
        .select("title_id", "actual", "predicted")
        .toDF("title_id", "actual_genre", "predicted_genre")
    )


def build_career_features(named_credits: DataFrame) -> DataFrame:
    """Compute each person's log10 title count (`log_titles`) and share of titles in each role."""
    role_flags = [
        F.bool_or(F.col("category").isin(*categories)).alias(name)
        for name, categories in ROLE_SHARE_CATEGORIES.items()
    ]
    role_shares = [
        (F.count_if(name) / F.count("*")).alias(name) for name in ROLE_SHARE_CATEGORIES
    ]
    return (
        named_credits.groupBy("person_id", "title_id")
        .agg(*role_flags)
        .groupBy("person_id")
        .agg(F.log10(F.count("*")).alias("log_titles"), *role_shares)
    )


def career_clusters(
    named_credits: DataFrame, num_clusters: int = 8, seed: int = 7
) -> DataFrame:
    """Return the output of `build_career_features` with a k-means `cluster_id` added.

    Most feature vectors are shared by many people, so the model is fitted on the distinct
    vectors, weighted by frequency.
    """
    features_df = materialize(build_career_features(named_credits))
    if features_df.isEmpty():
        return features_df.withColumn("cluster_id", F.lit(0).cast("bigint"))
    feature_cols = ["log_titles", *ROLE_SHARE_CATEGORIES]
    assemble = VectorAssembler(inputCols=feature_cols, outputCol="features").transform
    weighted_points_df = materialize(features_df.groupBy(*feature_cols).count())
    model = KMeans(k=num_clusters, seed=seed, weightCol="count").fit(
        assemble(weighted_points_df)
    )
    return model.transform(assemble(features_df)).select(
        *features_df.columns, F.col("prediction").cast("bigint").alias("cluster_id")
    )
