"""Helpers shared by the tests."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# Disable partition coalescing and auto-broadcast so small test data is distributed like large data.
LARGE_DATA_CONFIG = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def utc_timestamp(days: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from 2025-01-01 00:00 UTC."""
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(days, **timedelta_kwargs)


def write_parquet(path: Path, schema: str, rows: Iterable[tuple]) -> None:
    """Write rows to Parquet using a flat Spark DDL schema. Short rows are padded with nulls."""
    fields = [
        (name, _ARROW_TYPES[data_type])
        for name, data_type in map(str.split, schema.split(","))
    ]
    column_names = [name for name, _ in fields]
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(column_names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, pa.schema(fields)), path)


def read_parquet(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order, with timezone-aware timestamps."""
    return _sort_rows(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        floats_last = sorted(
            enumerate(row), key=lambda cell: isinstance(cell[1], float)
        )
        return [(index, value is not None, value) for index, value in floats_last]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows_equal(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that `df` has exactly the expected rows, ignoring order and floating-point error."""

    def is_close(a: object, b: object) -> bool:
        both_floats = isinstance(a, float) and isinstance(b, float)
        return math.isclose(a, b, abs_tol=1e-12) if both_floats else a == b

    actual_rows = collect_sorted_rows(df)
    expected_rows = _sort_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(is_close, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def run_sql(folder: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the folder's Parquet tables and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        result = connection.sql(query)
        return list(result.columns), result.fetchall()


def assert_matches_sql(df: DataFrame, folder: str, query: str) -> None:
    columns, expected = run_sql(folder, query)
    assert df.columns == columns, f"{df.columns} is not {columns}"
    assert_rows_equal(df, expected)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session config, restoring the previous values on exit."""
    previous_config = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_config.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_checks_concurrently(
    request, check: Callable[[str], None]
) -> Iterator[dict[str, Future]]:
    """Run `check` concurrently for each selected `name` in the module, as small jobs mostly wait."""
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    with ThreadPoolExecutor(5) as pool:
        yield {name: pool.submit(check, name) for name in names}
        pool.shutdown(cancel_futures=True)


def count_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the number of Spark jobs it triggers."""
    sc, job_group_id = spark.sparkContext, uuid4().hex
    sc.setJobGroup(job_group_id, "counted")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group_id))


def get_final_plan(df: DataFrame, capsys) -> str:
    """Execute `df` and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]
