"""Compare recommendations with brute-force scoring of all title pairs, using synthetic titles."""

import math
import random
from collections import Counter
from types import SimpleNamespace

import pytest

from tablemill.plans.films import related
from tests.support import assert_rows_equal, settings

WEIGHTS = [0.05, 0.02, 0.03, 0.04, 0.01]


def build_title_catalog():
    """Return (type, genres, people, rating) by title ID for a long series and assorted titles."""
    rng = random.Random(1)
    genres = [f"genre {n}" for n in range(40)]
    titles = {n: ("episode", genres[:1], [0, 1, 2], 9.0) for n in range(15)}
    titles |= {n: ("episode", genres[:1], [3, 4, 5], 8.0) for n in range(15, 30)}
    # These two titles share the most people but are the lowest rated for each of those people.
    titles |= {n: ("episode", genres[:1], [0, 1, 2, 3, 4, 5], 1.0) for n in (30, 31)}
    titles |= {32: ("movie", genres, [], 1.0), 33: ("short", genres[1:], [], 1.0)}
    for n in range(34, 200):
        people = rng.sample(range(4, 10), rng.randint(0, 4))
        people += rng.sample(range(10, 60), rng.randint(0, 2))
        title_genres = rng.sample(genres[:5], rng.randint(0, 3))
        titles[n] = (
            rng.choice(["movie", "short", None]),
            title_genres,
            people,
            rng.randint(4, 20) / 2,
        )
    return titles


def build_films(spark, titles):
    titles_df = spark.createDataFrame(
        [(title_id, *attributes) for title_id, attributes in titles.items()],
        "title_id bigint, title_type string, genres array<string>, people array<bigint>, "
        "average_rating double",
    )
    return SimpleNamespace(
        titles=titles_df.select("title_id", "title_type", "genres"),
        ratings=titles_df.selectExpr(
            "title_id", "average_rating", "100L number_of_votes"
        ),
        named_credits=titles_df.selectExpr("title_id", "explode(people) person_id"),
        crew=titles_df.selectExpr(
            "title_id", "slice(people, 1, 1) directors", "people writers"
        ),
    )


def brute_force_related_titles(titles):
    features = {}
    for title_id, (title_type, genres, people, _) in titles.items():
        type_genre_key = title_type, frozenset(genres)
        features[title_id] = {(0, person) for person in people} | {
            (1, n, type_genre_key) for n in people
        }
        features[title_id] |= {(2, type_genre_key)} | {(3, genre) for genre in genres}
    feature_counts = Counter(
        feature for title_features in features.values() for feature in title_features
    )
    mean_rating = round(
        sum(attributes[-1] for attributes in titles.values()) / len(titles), 6
    )

    def score_pair(title_id, candidate_id):
        total = (
            (titles[candidate_id][-1] - mean_rating)
            * 100
            / (100 + related.PRIOR_VOTES)
            * WEIGHTS[-1]
        )
        for feature_type, weight in enumerate(WEIGHTS[:-1]):
            shared_counts = [
                feature_counts[feature]
                for feature in features[title_id] & features[candidate_id]
                if feature[0] == feature_type
            ]
            total += (
                sum(round(1000 * math.log(len(titles) / n)) for n in shared_counts)
                / 1000
                * weight
            )
        return total

    for title_id in titles:
        ranked = sorted(
            (-score_pair(title_id, candidate_id), candidate_id)
            for candidate_id in titles
            if candidate_id != title_id
        )
        for rank, (negated_score, candidate_id) in enumerate(ranked[:10], 1):
            yield title_id, rank, candidate_id, -negated_score


@pytest.mark.parametrize(
    "options", [{}, {"crowd": 8}], ids=["rare people", "common people"]
)
def test_recommendations_match_brute_force(spark, monkeypatch, options):
    monkeypatch.setattr(related, "_fit_weights", lambda *_: WEIGHTS)
    recommendations_df = related.recommend_related_titles(
        build_films(spark, build_title_catalog()), **options
    )
    assert_rows_equal(
        recommendations_df.drop("reason"),
        list(brute_force_related_titles(build_title_catalog())),
    )


def test_recommendations_match_brute_force_with_large_casts(spark, monkeypatch):
    monkeypatch.setattr(related, "_fit_weights", lambda *_: WEIGHTS)
    monkeypatch.setattr(related, "_WIDEST_CAST", 3)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        recommendations_df = related.recommend_related_titles(
            build_films(spark, build_title_catalog()), crowd=60
        )
        assert_rows_equal(
            recommendations_df.drop("reason"),
            list(brute_force_related_titles(build_title_catalog())),
        )


def test_does_not_materialize_all_title_pairs_per_person(spark, monkeypatch):
    candidate_counts = []

    def spy_candidates(*args, original_fn=related._candidates):
        candidate_counts.append((candidates_df := original_fn(*args)).count())
        return candidates_df

    monkeypatch.setattr(related, "_fit_weights", lambda *_: WEIGHTS)
    monkeypatch.setattr(related, "_candidates", spy_candidates)
    titles = {n: ("movie", ["drama"], [n % 2], 1.0 + n % 9) for n in range(200)}
    recommendations_df = related.recommend_related_titles(build_films(spark, titles))
    assert_rows_equal(
        recommendations_df.drop("reason"), list(brute_force_related_titles(titles))
    )
    assert sum(candidate_counts) < len(titles)
