"""Evaluate the models on held-out titles."""

from collections import Counter
from itertools import permutations, product

import numpy as np
from pyspark.sql import functions as F

from tablemill.operators.learning import classify_naive_bayes, regress_ridge
from tablemill.plans.films import queries, related
from tablemill.plans.films.views import Films
from tests.support import assert_rows_equal, collect_sorted_rows


def test_rating_prediction_beats_mean_baseline(spark, sample_folder):
    predictions = collect_sorted_rows(queries.rating_prediction(spark, sample_folder))
    assert all(1 <= predicted <= 10 for *_, predicted in predictions)
    assert all(
        actual is None or title_id % 5 == 0 for title_id, actual, _ in predictions
    )
    actual, predicted = np.array(
        [row[1:] for row in predictions if row[1] is not None]
    ).T
    assert np.sqrt(np.mean((actual - predicted) ** 2)) <= 0.92 * actual.std()


def test_genre_prediction_beats_majority_class_baseline(spark, sample_folder):
    held_out = [
        row[1:]
        for row in collect_sorted_rows(queries.genre_prediction(spark, sample_folder))
        if row[1]
    ]
    majority_count = max(Counter(actual for actual, _ in held_out).values())
    assert sum(a == b for a, b in held_out) >= majority_count + 0.15 * len(held_out)


def test_predicts_titles_with_missing_values(spark, odd_folder):
    for job in (queries.rating_prediction, queries.genre_prediction):
        predicted_ids = [
            title_id
            for title_id, _, prediction in collect_sorted_rows(job(spark, odd_folder))
            if prediction
        ]
        assert predicted_ids == [2, 4, 8, 10]


def test_held_out_labels_do_not_leak_into_training(spark):
    examples_df = spark.createDataFrame(
        [([], "seen", True), (["x"], "secret", False)],
        "tokens array<string>, actual string, is_training boolean",
    )
    assert_rows_equal(
        classify_naive_bayes(examples_df).select("predicted"), [("seen",)]
    )
    held_out_df = examples_df.filter("NOT is_training")
    assert_rows_equal(classify_naive_bayes(held_out_df).select("predicted"), [(None,)])
    assert_rows_equal(
        regress_ridge(held_out_df.withColumn("actual", F.lit(9.0)), 1, 10).select(
            "predicted"
        ),
        [(5.5,)],
    )


def test_naive_bayes_supports_high_cardinality_labels(spark):
    examples_df = spark.range(10_000).selectExpr(
        "array(string(id DIV 2)) tokens",
        "string(id DIV 2) actual",
        "id % 2 = 0 is_training",
    )
    assert (
        classify_naive_bayes(examples_df).filter("predicted = actual").count() == 5000
    )


def test_ridge_regression_supports_large_vocabularies(spark):
    examples_df = spark.range(10_000).selectExpr(
        "array(string(id DIV 2)) tokens",
        "2D + 7 * (id DIV 2 % 2) actual",
        "id % 2 = 0 is_training",
    )
    assert (
        regress_ridge(examples_df, 1, 10).filter("abs(predicted - actual) < 1").count()
        > 4500
    )


def test_career_clusters_have_low_within_cluster_variance(spark, folder):
    people = np.array(collect_sorted_rows(queries.career_clusters(spark, folder)))
    features, clusters = people[:, 1:5], people[:, 5]

    def compute_inertia(points):
        return ((points - points.mean(axis=0)) ** 2).sum()

    assert set(clusters) <= set(range(8))
    assert len(np.unique(people[:, 1:], axis=0)) == len(np.unique(features, axis=0))
    assert sum(
        compute_inertia(features[clusters == n]) for n in set(clusters)
    ) <= 0.25 * compute_inertia(features)


def test_career_features_count_each_title_once(spark, odd_folder):
    features_df = queries.career_clusters(spark, odd_folder).drop("cluster_id")
    expected = [(1, float(np.log10(3)), 1.0, 1 / 3, 1 / 3), (99, 0.0, 0.0, 0.0, 0.0)]
    assert_rows_equal(features_df.filter("person_id IN (1, 99)"), expected)


def test_recommends_all_other_titles_when_fewer_than_ten(spark, odd_folder):
    recommendations = collect_sorted_rows(queries.related_titles(spark, odd_folder))
    title_ids = [1, 2, 3, 4, 6, 7, 8, 10]
    assert [row[:2] for row in recommendations] == [
        (title_id, rank) for title_id in title_ids for rank in range(1, 8)
    ]
    assert {(row[0], row[2]) for row in recommendations} == set(
        permutations(title_ids, 2)
    )
    assert {
        related_id
        for title_id, rank, related_id, *_ in recommendations
        if title_id == 1 and rank <= 2
    } == {2, 3}


def test_recommendations_are_invariant_to_person_id_remapping(spark, data_dir):
    films, remapped_films = (
        Films.from_tables(spark, str(data_dir / "sf0.001")) for _ in range(2)
    )
    remapped_films.named_credits = films.named_credits.withColumn(
        "person_id", F.xxhash64("person_id")
    )
    remapped_films.crew = films.crew.withColumns(
        {
            name: F.expr(f"transform({name}, n -> xxhash64(n))")
            for name in ("directors", "writers")
        }
    )
    assert_rows_equal(
        related.recommend_related_titles(remapped_films),
        collect_sorted_rows(related.recommend_related_titles(films)),
    )


def test_same_series_hit_rate_beats_popularity_baseline(spark, sample_folder):
    """The series is not a feature, and title IDs divisible by five are held out of training."""
    films = Films.from_tables(spark, sample_folder)
    series_by_episode = dict(
        collect_sorted_rows(
            films.episodes.select("title_episode_id", "series_id").dropna()
        )
    )
    recommendations = [
        (row[0], row[2])
        for row in collect_sorted_rows(related.recommend_related_titles(films))
    ]
    recommendations = [
        (title_id, related_id)
        for title_id, related_id in recommendations
        if title_id in series_by_episode and title_id % 5 == 0
    ]
    popular_ids = [
        row.title_id for row in films.ratings.sort(F.desc("number_of_votes")).take(10)
    ]

    def hit_rate(pairs):
        return np.mean(
            [
                series_by_episode[title_id] == series_by_episode.get(related_id)
                for title_id, related_id in pairs
            ]
        )

    baseline_hit_rate = hit_rate(product(dict(recommendations), popular_ids))
    assert hit_rate(recommendations) > max(0.5, 5 * baseline_hit_rate), (
        hit_rate(recommendations),
        baseline_hit_rate,
    )
