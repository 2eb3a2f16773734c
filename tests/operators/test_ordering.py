import random

import pytest
from pyspark.sql import functions as F

from tablemill.operators import dimensions
from tablemill.operators.ordering import (
    with_lag_and_lead,
    with_offsets,
    with_row_numbers,
)
from tests.support import LARGE_DATA_CONFIG, assert_rows_equal, settings


@pytest.mark.parametrize("partitions", [1, 4, 32])
def test_row_numbers_do_not_depend_on_partitioning(spark, partitions):
    values = random.Random(1).sample(range(10_000), 3000)
    with settings(
        spark, LARGE_DATA_CONFIG | {"spark.sql.shuffle.partitions": str(partitions)}
    ):
        numbered_df = with_row_numbers(
            spark.createDataFrame(zip(values), "v int"), [F.desc("v")]
        )
        assert_rows_equal(
            numbered_df.select("position", "v"),
            enumerate(sorted(values, reverse=True), 1),
        )


def test_offsets_accumulate_across_range_partitions(spark):
    with settings(spark, LARGE_DATA_CONFIG):
        offsets_df = with_offsets(spark.range(100), ["id"], "id", "offset")
        assert_rows_equal(offsets_df, [(n, sum(range(n))) for n in range(100)])


def test_row_numbers_handle_empty_input(spark):
    with settings(spark, LARGE_DATA_CONFIG):
        assert with_row_numbers(spark.range(5).filter("id < 0"), ["id"]).isEmpty()


@pytest.mark.parametrize("block_bits", [0, 3, 14])
def test_lag_and_lead_cross_blocks_but_not_keys(spark, block_bits):
    rows_per_key = {None: 3, "hot": 200, "lone": 1, "pair": 2}
    rows = [(key, n) for key, size in rows_per_key.items() for n in range(size)]
    with settings(spark, LARGE_DATA_CONFIG):
        df = spark.createDataFrame(rows, "key string, n int")
        result_df = with_lag_and_lead(df, ["key"], ["n"], ["n"], block_bits)
        assert_rows_equal(
            result_df.select("key", "n", "previous.n", "following.n"),
            [
                (k, n, n - 1 if n else None, n + 1 if n + 1 < rows_per_key[k] else None)
                for k, n in rows
            ],
        )


def test_dimension_build_append_and_surrogate_key_lookup(spark):
    name_col = F.col("name")
    facts_df = spark.createDataFrame(
        zip(["b", "b", "c", "c", "a", "B", None]), "name string"
    )
    dimension_df = dimensions.build_dimension_by_name(facts_df, name_col)
    assert_rows_equal(dimension_df, enumerate("Babc", 1))
    assert_rows_equal(
        dimensions.build_dimension_by_frequency(facts_df, name_col),
        enumerate("bcBa", 1),
    )

    new_facts_df = spark.createDataFrame(zip(["z", "a", "A"]), "name string")
    assert_rows_equal(
        dimensions.build_new_dimension_rows(dimension_df, new_facts_df),
        [(5, "A"), (6, "z")],
    )
    assert_rows_equal(
        dimensions.build_new_dimension_rows(dimension_df.limit(0), new_facts_df),
        enumerate("Aaz", 1),
    )
    keyed_df = dimensions.with_surrogate_key(new_facts_df, dimension_df, name_col, "id")
    assert_rows_equal(keyed_df, [("z", None), ("a", 2), ("A", None)])
