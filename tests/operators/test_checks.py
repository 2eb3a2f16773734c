from tablemill.operators import integrity, snapshots
from tablemill.operators.integrity import TableConstraints
from tablemill.operators.reshape import count_rows
from tests.support import assert_rows_equal, get_final_plan


def test_reports_each_constraint_violation_with_its_key(spark):
    df = spark.createDataFrame(
        [
            (1, "a", "sound", 1),
            (2, "a", None, None),
            (2, "a", "twice", 2),
            (None, "b", "x", 0),
            (None, "b", "y", 0),
        ],
        "k bigint, j string, name string, flag bigint",
    )
    violations_df = integrity.violations(
        {"t": df}, {"t": TableConstraints(("k", "j"), ("name",), ("flag",))}
    )
    assert_rows_equal(
        violations_df,
        [
            ("t", "repeated_key", "2|a", 2),
            ("t", "null_name", "2|a", 1),
            ("t", "bad_flag", "2|a", 1),
            ("t", "null_key", "|b", 2),
        ],
    )


def test_foreign_key_must_exist_in_referenced_table(spark):
    tables = {
        "a": spark.createDataFrame([(1,)], "a_id bigint"),
        "b": spark.createDataFrame([(2,)], "b_id bigint"),
        "ab": spark.createDataFrame(
            [(1, 2), (2, None), (2, 1)], "a_id bigint, b_id bigint"
        ),
    }
    constraints = {
        "a": TableConstraints(("a_id",)),
        "b": TableConstraints(("b_id",)),
        "ab": TableConstraints(("a_id", "b_id"), parents={"a_id": "a", "b_id": "b"}),
    }
    assert_rows_equal(
        integrity.orphans(tables, constraints),
        [("ab", "a_id", 2, 2), ("ab", "b_id", 1, 1)],
    )


def test_soft_delete_and_reinsert_each_increment_revision(spark):
    def merge_rows(target_df, *snapshot_rows):
        return snapshots.merge_snapshot(
            target_df, spark.createDataFrame(snapshot_rows, "k int, v string"), ["k"]
        )

    initial_df = merge_rows(None, (1, None), (2, "b"))
    after_delete_df = merge_rows(merge_rows(initial_df, (2, "b")), (2, "b"))
    assert_rows_equal(after_delete_df, [(1, None, 2, True), (2, "b", 1, False)])
    assert_rows_equal(
        merge_rows(after_delete_df, (1, None), (2, None)),
        [(1, None, 3, False), (2, None, 2, False)],
    )


def test_count_changes_uses_null_safe_equality(spark):
    before_df = spark.createDataFrame([(1, None), (2, "x")], "k int, v string")
    after_df = spark.createDataFrame(
        [(1, None), (2, "y"), (3, None)], "k int, v string"
    )
    assert_rows_equal(snapshots.count_changes(before_df, after_df), [(2, 3, 2, 1)])
    assert_rows_equal(
        snapshots.count_changes(before_df.limit(0), after_df.limit(0)), [(0, 0, 0, 0)]
    )


def test_count_changes_detects_swapped_nulls_and_added_duplicates(spark):
    before_df = spark.createDataFrame([(1, None), (2, 2)], "a int, b int")
    after_df = spark.createDataFrame([(None, 1), *[(2, 2)] * 3], "a int, b int")
    assert_rows_equal(snapshots.count_changes(before_df, after_df), [(2, 4, 3, 1)])


def test_count_changes_does_not_shuffle_rows_of_equal_snapshots(spark, capsys):
    counts_df = snapshots.count_changes(spark.range(5000), spark.range(4999, -1, -1))
    assert "hashpartitioning(id" not in get_final_plan(counts_df, capsys)
    assert_rows_equal(counts_df, [(5000, 5000, 0, 0)])


def test_count_rows_includes_empty_tables(spark):
    counts_df = count_rows(
        {"some": spark.range(3), "none": spark.range(0)}, "name", "rows"
    )
    assert_rows_equal(counts_df, [("some", 3), ("none", 0)])
