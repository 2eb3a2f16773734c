from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from tablemill.llm import queries
from tablemill.llm.mixing import assign_round_robin_weights, mix_documents, plan_mix
from tests.llm.corpus import (
    check_and_collect_columns,
    create_input_df,
    edge_case_documents,
    load_sample_documents,
    split_words,
)
from tests.support import (
    LARGE_DATA_CONFIG,
    get_final_plan,
    collect_sorted_rows,
    settings,
)

WEIGHTS_SCHEMA = "source string, weight double"


def compute_expected_targets(source_sizes):
    """Compute targets in exact arithmetic, capping one source at a time and redistributing its excess."""
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle([5, 2, 1])))
    capped_targets = {}
    while True:
        budget_per_weight = Fraction(
            sum(source_sizes.values()) - sum(capped_targets.values()),
            sum(weights.values()),
        )
        sources_over_cap = [
            source
            for source, weight in weights.items()
            if weight * budget_per_weight > 3 * source_sizes[source]
        ]
        if not sources_over_cap:
            return capped_targets | {
                source: weight * budget_per_weight for source, weight in weights.items()
            }
        capped_targets[sources_over_cap[0]] = 3 * source_sizes[sources_over_cap[0]]
        del weights[sources_over_cap[0]]


def assert_valid_mixing_plan(plan_rows):
    """Validate a mixing plan given as (text, source, size, source_size, target, copies) rows."""
    rows_by_source = defaultdict(list)
    for text, source, size, *rest in plan_rows:
        assert size == len(split_words(text))
        rows_by_source[source].append((size, *rest))
    source_sizes = {
        source: sum(row[0] for row in rows) for source, rows in rows_by_source.items()
    }
    for source, target in compute_expected_targets(source_sizes).items():
        size, source_size, actual_targets, copies = zip(*rows_by_source[source])
        assert set(source_size) == {source_sizes[source]}
        assert actual_targets == pytest.approx([float(target)] * len(actual_targets))
        assert max(copies) <= min(3, min(copies) + 1)
        assert abs(sum(a * b for a, b in zip(size, copies)) - target) <= max(size)


def test_handles_edge_case_rows(spark):
    documents_df = create_input_df(spark, edge_case_documents()).withColumn(
        "size", F.lit("replaced")
    )
    weights_df = assign_round_robin_weights(documents_df, (5, 2, 1))
    columns = ["text", "source", "size", "source_size", "target", "copies"]
    plan_rows = check_and_collect_columns(plan_mix(documents_df, weights_df), *columns)
    assert len(plan_rows) == len(edge_case_documents())
    assert_valid_mixing_plan(plan_rows)
    mixed_df = mix_documents(documents_df, weights_df)
    assert mixed_df.columns == documents_df.columns
    expected_counts = Counter(row[:2] for row in plan_rows for _ in range(row[-1]))
    assert (
        Counter(check_and_collect_columns(mixed_df, "text", "source"))
        == expected_counts
    )


def test_fractional_sampling_is_quality_weighted_and_independent_of_partitioning(spark):
    documents_df = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.lit("web").alias("source")
    )
    quality = F.get(F.lit([1.0, 4.0, float("nan")]), (F.col("doc_id") % 3).cast("int"))
    weights_df = create_input_df(spark, [("web", 1.0)], WEIGHTS_SCHEMA)

    def collect_copy_counts():
        plan_df = plan_mix(
            documents_df, weights_df, F.lit(10), quality, budget_share=1.05
        )
        return collect_sorted_rows(plan_df.select("doc_id", "copies"))

    baseline = collect_copy_counts()
    assert Counter(count for _, count in baseline) == {1: 5700, 2: 300}
    upsampled_counts = Counter(doc_id % 3 for doc_id, count in baseline if count == 2)
    assert (
        upsampled_counts[2] == 0
        and 2.8 < upsampled_counts[1] / upsampled_counts[0] < 5.2
    )
    with settings(spark, {**LARGE_DATA_CONFIG, "spark.sql.shuffle.partitions": "7"}):
        assert collect_copy_counts() == baseline


def test_excludes_unweighted_sources_and_caps_weighted_sources(spark):
    documents_df = create_input_df(
        spark, [(1, "a b", None, "small"), (2, "c " * 50, None, "unweighted")]
    )
    plan_df = plan_mix(
        documents_df,
        create_input_df(spark, [("small", 1.0), ("absent", 9.0)], WEIGHTS_SCHEMA),
    )
    assert sorted(check_and_collect_columns(plan_df, "doc_id", "target", "copies")) == [
        (1, 6.0, 3),
        (2, 0.0, 0),
    ]


def test_handles_empty_input(spark):
    empty_df = create_input_df(spark, [])
    assert plan_mix(empty_df, assign_round_robin_weights(empty_df, (5, 2, 1))).isEmpty()


def test_job_meets_targets_without_python_udfs(spark, sample_folder, capsys):
    documents_by_id = {
        doc_id: (text, source)
        for doc_id, text, _, source in load_sample_documents(sample_folder)
    }
    result_df = queries.source_mix(spark, sample_folder)
    actual = collect_sorted_rows(result_df)
    assert [row[0] for row in actual] == sorted(documents_by_id)
    assert all(
        sampled_size == size * copies for _, size, _, _, sampled_size, copies in actual
    )
    assert_valid_mixing_plan(
        [
            (*documents_by_id[doc_id], *metrics, copies)
            for doc_id, *metrics, _, copies in actual
        ]
    )
    assert "Python" not in get_final_plan(result_df, capsys)
