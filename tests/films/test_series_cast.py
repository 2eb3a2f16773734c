import re

import pytest
from tablemill.plans.films import reports
from tablemill.plans.films.staging import TITLE_EPISODE, TITLE_PRINCIPALS
from tablemill.plans.films.views import Films
from tests.support import assert_rows_equal, get_final_plan, settings, write_parquet

# Synthetic data with null, malformed and duplicate IDs.
EPISODES = [
    *((f"tt{10 + n}", "tt1", str(1 + n // 3), str(n)) for n in range(6)),
    ("tt10", "tt2", "9", "9"),
    ("tt16", "tt1"),
    ("tt20", "tt2"),
    ("tt30", None, "1", "1"),
    (None, "tt1", "1", "1"),
]
CREDITS = [
    ("tt16", "1", "nm1", "actor"),
    ("tt10", "1", "nm1", "actor", None, '["Al","Al"]'),
    ("tt10", "2", "nm1", "self", None, '["Al"]'),
    ("tt11", "1", "nm1", "writer", None, '["Al"]'),
    ("tt12", "1", "nm1", "actor", None, "[]"),
    ("tt12", "2", "nm1", None, None, '["Zed"]'),
    ("tt13", "1", "nm1", "actor", None, '["Zed"]'),
    ("tt13", "1", "nm9", "actor", None, '["Loses its key"]'),
    ("tt14", "1", "nm1", "actor", None, "\\N"),
    ("tt15", "1", "nm2", "actress", None, '["b","B"]'),
    ("tt20", "1", "nm2", "actress"),
    ("tt15", "2", "nm3", None, None, '["Unseen"]'),
    ("tt15", "3", None, "actor", None, '["Nobody"]'),
    ("tt30", "1", "nm1", "actor"),
    ("ttx", "1", "nm1", "actor"),
]


def build_films(spark, folder, episodes=EPISODES, credits=CREDITS):
    for dump, rows in ((TITLE_EPISODE, episodes), (TITLE_PRINCIPALS, credits)):
        numbered_rows = [(line_no, *row) for line_no, row in enumerate(rows, 1)]
        write_parquet(folder / f"{dump.name}.parquet", dump.schema, numbered_rows)
    return Films.from_tables(spark, str(folder))


def with_shuffle_partitions(spark, count):
    return settings(spark, {"spark.sql.shuffle.partitions": str(count)})


@pytest.mark.parametrize("crowd", [0, 1, 100])
def test_null_and_duplicate_handling_is_independent_of_skew_threshold(
    spark, tmp_path, crowd
):
    expected = [
        (1, 1, 5, 5 / 7, 1, 2, 3, "Zed"),
        (1, 2, 1, 1 / 7, 2, 2, 1, "B"),
        (2, 2, 1, 1.0, None, None, 1, None),
    ]
    with with_shuffle_partitions(spark, 1):
        assert_rows_equal(
            reports.summarize_series_cast(build_films(spark, tmp_path), crowd), expected
        )


@pytest.mark.parametrize("empty", ["episodes", "credits"])
def test_empty_dump_returns_no_rows(spark, tmp_path, empty):
    assert_rows_equal(
        reports.summarize_series_cast(build_films(spark, tmp_path, **{empty: []})), []
    )


def test_roles_are_shuffled_by_person_only_once(spark, tmp_path, capsys):
    episodes = [(f"tt{n}", f"tt{100 + n // 2}") for n in range(40)]
    credits = [(f"tt{n}", "1", "nm1", "actor", None, '["Al"]') for n in range(40)]
    plan = get_final_plan(
        reports.summarize_series_cast(build_films(spark, tmp_path, episodes, credits)),
        capsys,
    )
    assert len(re.findall(r"Exchange \w+\(.*person_id", plan)) == 1


@pytest.mark.parametrize(("crowd", "tasks"), [(1, 1), (100, 4)])
def test_skewed_series_bypasses_window_aggregation(
    spark, tmp_path, monkeypatch, crowd, tasks
):
    windowed_series_ids = []

    def spy_cast_in_place(roles_df, original_fn=reports._cast_in_place):
        windowed_series_ids.extend(row.series_id for row in roles_df.collect())
        return original_fn(roles_df)

    monkeypatch.setattr(reports, "_cast_in_place", spy_cast_in_place)
    with with_shuffle_partitions(spark, tasks):
        reports.summarize_series_cast(build_films(spark, tmp_path), crowd)
    assert windowed_series_ids == [2]
