import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tablemill.llm import queries
from tablemill.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_tree,
    shard_for_key,
    write_shards,
)
from tests.llm.corpus import (
    check_and_collect_columns,
    create_input_df,
    edge_case_documents,
    load_sample_documents,
)
from tests.support import LARGE_DATA_CONFIG, collect_sorted_rows, settings

NUM_KEYS = 40_000


def count_shard_transitions(spark, old_tree, new_tree):
    transitions_df = spark.range(NUM_KEYS).select(
        *(shard_for_key(F.col("id"), tree) for tree in (old_tree, new_tree))
    )
    return Counter(collect_sorted_rows(transitions_df.toDF("before", "after")))


def assert_contiguous_slots(assignments):
    counts = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot) for shard in sorted(counts) for slot in range(counts[shard])
    ]


def test_shard_sizes_are_proportional_to_weights(spark):
    tree = list(map(Shard, "aaab", "rrsr", range(4), [1, 4, 2, 3]))
    transitions = count_shard_transitions(
        spark, tree, [*reversed(tree), Shard("c", "r", 4, 0)]
    )
    assert {
        pair: count / NUM_KEYS for pair, count in transitions.items()
    } == pytest.approx({(0, 0): 0.1, (1, 1): 0.4, (2, 2): 0.2, (3, 3): 0.3}, abs=0.01)


def test_rows_move_only_to_subtrees_with_increased_weight(spark):
    tree = build_uniform_tree(12)
    reweighted_tree = [
        leaf._replace(weight=3) if leaf.shard == 5 else leaf for leaf in tree
    ]
    reassignments = [
        (tree[old], tree[new])
        for old, new in count_shard_transitions(spark, tree, reweighted_tree)
        if old != new
    ]
    assert reassignments
    for old, new in reassignments:
        divergence_level = next(level for level in range(3) if old[level] != new[level])
        assert new[: divergence_level + 1] == tree[5][: divergence_level + 1]


def test_adding_shard_in_new_region_moves_only_its_share_of_keys(spark):
    transitions = count_shard_transitions(
        spark, build_uniform_tree(8), build_uniform_tree(9)
    )
    reassignments = {
        (old, new): count for (old, new), count in transitions.items() if old != new
    }
    assert {new for _, new in reassignments} == {8}
    assert sum(reassignments.values()) / NUM_KEYS == pytest.approx(1 / 9, abs=0.01)


@pytest.mark.parametrize(
    "tree", [[], [Shard("a", "r", 0, -1)], build_uniform_tree(2) * 2]
)
def test_rejects_invalid_trees(spark, tree):
    with pytest.raises(ValueError):
        shard_for_key(F.col("id"), tree)


def test_edge_case_rows_get_contiguous_slots_independent_of_partitioning(spark):
    documents_df = create_input_df(spark, edge_case_documents()).withColumns(
        {"shard": F.lit("x"), "slot": F.lit("y")}
    )
    results = []
    for num_partitions in ("1", "13"):
        with settings(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            assigned_df = assign_shards(
                documents_df, build_uniform_tree(3), tie_break=["text"]
            )
            results.append(
                check_and_collect_columns(
                    assigned_df, "doc_id", "text", "shard", "slot"
                )
            )
    assert Counter(results[0]) == Counter(results[1])
    assert Counter(row[:2] for row in results[0]) == Counter(
        row[:2] for row in edge_case_documents()
    )
    assert len({(row[0], row[2]) for row in results[0]}) == len(
        {row[0] for row in results[0]}
    )
    assert_contiguous_slots([row[2:] for row in results[0]])


def test_splits_hot_key_across_tasks_without_changing_slots(spark):
    documents_df = create_input_df(
        spark, [*edge_case_documents(), *[(None, "the same")] * 3000]
    )
    documents_df = documents_df.withColumns(
        dict.fromkeys(["slot", "rank", "_serial"], F.lit("x"))
    )
    columns = ["doc_id", "text", "shard", "slot", "rank", "_serial"]
    with settings(spark, LARGE_DATA_CONFIG):
        baseline_df = assign_shards(
            documents_df, build_uniform_tree(3), tie_break=["text"]
        )
        split_df = assign_shards(
            documents_df, build_uniform_tree(3), tie_break=["text"], crowd_rows=100
        )
        assert Counter(check_and_collect_columns(split_df, *columns)) == Counter(
            check_and_collect_columns(baseline_df, *columns)
        )
    rows_per_task = [pq.read_metadata(file).num_rows for file in split_df.inputFiles()]
    assert sum(rows_per_task) == documents_df.count() and max(rows_per_task) < 1200


def test_handles_empty_input(spark):
    assert assign_shards(create_input_df(spark, []), build_uniform_tree(8)).isEmpty()


def test_written_shards_read_back_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(500), build_uniform_tree(2), key="id"),
        str(tmp_path / "out"),
    )
    files_by_shard = [
        sorted((tmp_path / f"out/shard={shard}").glob("*.parquet")) for shard in (0, 1)
    ]
    slots = [
        pq.read_table(files, partitioning=None)["slot"].to_pylist()
        for files in files_by_shard
    ]
    assert slots == [list(range(len(slots[0]))), list(range(500 - len(slots[0])))]


def test_job_assigns_stable_shards_and_contiguous_slots(spark, sample_folder):
    actual = collect_sorted_rows(queries.shard_assignment(spark, sample_folder))
    encoded_documents = [
        (doc_id, (text or "").encode())
        for doc_id, text, *_ in load_sample_documents(sample_folder)
    ]
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data), "key")
        for doc_id, data in encoded_documents
    ]
    assert [row[:4] for row in actual] == sorted(expected)
    assert_contiguous_slots([row[4:6] for row in actual])
    assert {row[4] for row in actual} == set(range(8))
    assert {
        rebalanced_shard
        for *_, shard, _, rebalanced_shard in actual
        if rebalanced_shard != shard
    } == {8}
