import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from tablemill import twins
from tablemill.operators import pagerank
from tablemill.plans.films import network
from tests.brute_force import groups
from tests.support import (
    LARGE_DATA_CONFIG,
    assert_rows_equal,
    count_jobs,
    run_sql,
    settings,
)

CREDITS_SCHEMA = "title_id bigint, person_id bigint"


class CollaborationGraph:
    """An in-memory collaboration graph with every edge materialized."""

    def __init__(self, credit_pairs):
        cast_by_title = defaultdict(list)
        for title, person in credit_pairs:
            cast_by_title[title].append(person)
        self.titles = Counter(person for _, person in credit_pairs)
        self.links = {
            edge for cast in cast_by_title.values() for edge in permutations(cast, 2)
        }
        self.partners = defaultdict(list)
        for person, collaborator in self.links:
            self.partners[person].append(collaborator)


@pytest.fixture(scope="module")
def graph(folder):
    credits_sql = twins.statement("typed_credits")
    pairs_sql = f"SELECT DISTINCT title_id, person_id FROM ({credits_sql}) WHERE person_id IS NOT NULL"
    return CollaborationGraph(run_sql(folder, pairs_sql)[1])


def compute_expected_influence(graph, updates=20):
    adjacency = graph.partners
    scores = dict.fromkeys(adjacency, 1.0)
    for _ in range(updates):
        scores = {
            p: 0.15 + 0.85 * sum(scores[q] / len(adjacency[q]) for q in adjacency[p])
            for p in scores
        }
    return [(person, len(adjacency[person]), scores[person]) for person in scores]


def test_pagerank_with_overlapping_large_and_small_casts(spark):
    rng = random.Random(1)
    credit_pairs = {
        (int(60 * rng.random() ** 3), rng.randrange(90)) for _ in range(400)
    }
    scores_df = network.compute_pagerank(
        spark.createDataFrame(list(credit_pairs), CREDITS_SCHEMA), updates=2, crowd=8
    )
    assert_rows_equal(
        scores_df,
        compute_expected_influence(CollaborationGraph(credit_pairs), updates=2),
    )


def test_multi_block_pagerank_uses_at_most_two_shuffles_per_iteration(
    spark, monkeypatch
):
    monkeypatch.setattr(pagerank, "_MOST_PER_BLOCK", 60)
    rng = random.Random(2)
    credit_pairs = {
        (int(60 * rng.random() ** 3), rng.randrange(90)) for _ in range(400)
    }
    credits_df = spark.createDataFrame(list(credit_pairs), CREDITS_SCHEMA)

    def check_pagerank(updates):
        scores_df = network.compute_pagerank(credits_df, updates=updates, crowd=8)
        assert_rows_equal(
            scores_df,
            compute_expected_influence(
                CollaborationGraph(credit_pairs), updates=updates
            ),
        )

    with settings(spark, LARGE_DATA_CONFIG):
        extra_jobs = count_jobs(spark, lambda: check_pagerank(5)) - count_jobs(
            spark, lambda: check_pagerank(1)
        )
    assert extra_jobs // 4 <= 2


def test_pagerank_avoids_pair_explosion_for_large_casts_with_solo_titles(spark):
    # Materializing every pair of people would produce 2.5 billion edges.
    title_expr = "explode(array(-1, -2, id)) AS title_id"
    scores_df = network.compute_pagerank(
        spark.range(50_000).selectExpr(title_expr, "id AS person_id"), updates=2
    )
    counts_df = scores_df.groupBy("collaborators", F.round("score", 9)).count()
    assert_rows_equal(counts_df, [(49_999, 1.0, 50_000)])


def test_degrees_of_separation_supports_extreme_64_bit_ids(spark):
    max_id = 2**63 - 1
    credits_df = spark.createDataFrame(
        [(max_id, 1), (max_id, max_id), (1, 1), (1, -max_id)], CREDITS_SCHEMA
    )
    assert_rows_equal(
        network.compute_degrees_of_separation(credits_df),
        [(1, 0, None), (max_id, 1, 1), (-max_id, 1, 1)],
    )
