import random
import tracemalloc
from collections import defaultdict
from functools import partial
from itertools import combinations, product
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest

from tablemill.operators import components, overlap, traversal
from tablemill.operators.components import connected_components
from tests.brute_force import shortest_distances, groups
from tests.support import (
    LARGE_DATA_CONFIG,
    assert_rows_equal,
    count_jobs,
    collect_sorted_rows,
    settings,
)

EDGES_SCHEMA = "source bigint, target bigint"


def generate_random_sets(seed):
    """Generate sets of 1 to 12 items, skewed towards low item IDs. Every set contains item 0."""
    rng = random.Random(seed)
    return {
        owner: {0, *(int(30 * rng.random() ** 2) for _ in range(rng.randrange(12)))}
        for owner in range(80)
    }


def value(item):
    return None if item % 3 == 0 else item / 2


def members(spark, sets):
    rows = [
        (owner, item, value(item)) for owner, items in sets.items() for item in items
    ]
    return spark.createDataFrame(rows, "owner bigint, item bigint, value double")


def compute_expected_overlaps(pairs, min_overlap, min_jaccard):
    for (a, left), (b, right) in pairs:
        shared = left & right
        if len(shared) >= max(min_overlap, min_jaccard * len(left | right)):
            values = [value(item) for item in shared if value(item) is not None]
            yield a, b, len(left), len(right), len(shared), (
                fmean(values) if values else None
            )


@pytest.mark.parametrize(
    ("at_least", "jaccard", "crowd"),
    [(2, 0.0, 14), (2, 0.5, 14), (4, 0.3, 0), (2, 0.3, 99)],
)
def test_overlap_self_join_matches_brute_force(
    spark, monkeypatch, at_least, jaccard, crowd
):
    monkeypatch.setattr(overlap, "_OWNERS_PER_BLOCK", 7)
    sets = generate_random_sets(1)
    thresholds = {"at_least": at_least, "jaccard": jaccard, "crowd": crowd}
    pairs_df = overlap.find_overlapping_pairs(members(spark, sets), **thresholds)
    assert_rows_equal(
        pairs_df,
        compute_expected_overlaps(combinations(sets.items(), 2), at_least, jaccard),
    )


def test_overlap_join_of_two_tables_matches_brute_force(spark):
    left = generate_random_sets(2)
    right = generate_random_sets(3)
    with settings(spark, LARGE_DATA_CONFIG):
        input_dfs = members(spark, left), members(spark, right)
        pairs_df = overlap.find_overlapping_pairs(*input_dfs, at_least=3, crowd=25)
        assert_rows_equal(
            pairs_df,
            compute_expected_overlaps(product(left.items(), right.items()), 3, 0.0),
        )


def test_item_in_every_set_generates_no_candidate_pairs(spark):
    # A self-join on item -1 would produce five billion pairs.
    members_df = spark.range(100_000).selectExpr(
        "id AS owner", "explode(array(-1, id DIV 2)) AS item"
    )
    assert overlap.find_overlapping_pairs(members_df).count() == 50_000


def test_hot_item_candidates_below_overlap_threshold_are_pruned(spark):
    # Joining on any of these hot items would produce over a billion pairs.
    def build_members(*item_exprs):
        explode_expr = f"explode(array({', '.join(item_exprs)})) AS item"
        return spark.range(50_000).selectExpr("id AS owner", explode_expr)

    low_jaccard_df = build_members("-1", "-2", "-3", "2 * id", "2 * id + 1")
    assert overlap.find_overlapping_pairs(low_jaccard_df, jaccard=0.5).isEmpty()
    low_overlap_dfs = build_members("1L", "2L", "3L"), build_members("1L", "4L", "5L")
    assert overlap.find_overlapping_pairs(*low_overlap_dfs, at_least=3).isEmpty()


def test_connected_components_of_chains_hubs_and_isolated_nodes(spark):
    rng = random.Random(4)
    edges = [
        *((n, n + 1) for n in range(1500)),
        *((-(2**63), n) for n in range(2000, 2500)),
        *((rng.randrange(3000, 3600), rng.randrange(3000, 3600)) for _ in range(350)),
        (2**63 - 1, 2**63 - 1),
    ]
    nodes = {9999, *(node for edge in edges for node in edge)}
    with settings(spark, LARGE_DATA_CONFIG | {"spark.sql.shuffle.partitions": "3"}):
        nodes_df = spark.createDataFrame(zip(nodes), "node bigint")
        assignments = collect_sorted_rows(
            connected_components(nodes_df, spark.createDataFrame(edges, EDGES_SCHEMA))
        )
    nodes_by_component = defaultdict(set)
    for node, component_id in assignments:
        nodes_by_component[component_id].add(node)
    assert len(assignments) == len(nodes)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, groups(nodes, edges))
    )


@pytest.mark.parametrize("batch_rows", [10_000, 2_000_000])
def test_local_edge_contraction_uses_bounded_memory(batch_rows):
    sources = np.arange(0, 4_000_000, 2)
    edge_batches = pa.table({"source": sources, "target": sources + 1}).to_batches(
        batch_rows
    )
    tracemalloc.start()
    try:
        num_correct_assignments = sum(
            np.count_nonzero(
                batch["node"].to_numpy() // 2 == batch["leader"].to_numpy() // 2
            )
            for batch in components._find_local_leaders(iter(edge_batches), seed=0)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert num_correct_assignments == 4_000_000
    assert peak_bytes < 100 * 2**20


def test_chain_traversal_stops_at_sink_or_before_revisiting_a_node(spark):
    successors = {n: n + 1 for n in range(300)} | {
        500: 501,
        501: 502,
        502: 501,
        600: 600,
    }
    start_nodes = [0, 285, 500, 502, 600, 700]
    chains_df = traversal.traverse_chains(
        spark.createDataFrame(zip(start_nodes), "start bigint"),
        spark.createDataFrame(successors.items(), EDGES_SCHEMA),
    )
    assert_rows_equal(
        chains_df,
        [
            (s, *hop)
            for s in start_nodes
            for hop in shortest_distances([s], successors.items()).items()
        ],
    )


@pytest.mark.parametrize("two_way", [False, True])
def test_hop_distances_across_dense_subgraph_and_long_chain(
    spark, monkeypatch, two_way
):
    rng = random.Random(6)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(3000)]
    chain = [
        (5, 1000),
        *((n, n + 1) for n in range(1000, 1150)),
        (1020, 1031),
        (2000, 1100),
    ]
    edges += chain + [(b, a) for a, b in chain if two_way]
    advance_calls = []
    original_advance = traversal._advance
    monkeypatch.setattr(
        traversal,
        "_advance",
        lambda *args: advance_calls.append(1) or original_advance(*args),
    )
    origins_df = spark.createDataFrame([(0,), (0,), (7777,)], "node bigint")
    distances_df = traversal.compute_hop_distances(
        origins_df, spark.createDataFrame(edges, EDGES_SCHEMA)
    )
    assert_rows_equal(distances_df, shortest_distances([0, 7777], edges).items())
    assert len(advance_calls) <= 7


def test_disconnected_hub_does_not_slow_chain_traversal(spark):
    chain = [edge for n in range(500) for edge in ((n, n + 1), (n + 1, n))]
    hub = [edge for n in range(1000, 1100) for edge in ((999, n), (n, 999))]

    def check_distances(edges):
        origins_df = spark.range(1).toDF("node")
        distances_df = traversal.compute_hop_distances(
            origins_df, spark.createDataFrame(edges, EDGES_SCHEMA)
        )
        assert_rows_equal(distances_df, shortest_distances([0], edges).items())

    baseline_jobs, jobs_with_hub = (
        count_jobs(spark, partial(check_distances, edges))
        for edges in (chain, chain + hub)
    )
    assert jobs_with_hub <= 1.1 * baseline_jobs < 500
