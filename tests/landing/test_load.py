import gzip
import os
from datetime import date

import pyarrow.parquet as pq
import pytest

from tablemill import twins
from tablemill.plans.landing import delivery, queries
from tablemill.plans.landing.delivery import Delivery
from tests.support import assert_rows_equal, utc_timestamp, collect_sorted_rows, run_sql

# Synthetic price data with deliberately malformed values.
FUND_CSV = """"Date","Adj Close","Volume"
"2024-01-01",43.5,3000000000
"2024-02-01","44,1",200
"2024-03-01",45,Clerk's gap
"2024-04-01",null,12.0
"""
DAY = date(2025, 1, 1)


def write_landing_file(folder, name, text, day=0, encoding="utf-8"):
    folder.mkdir(exist_ok=True)
    data = text.encode(encoding)
    (folder / name).write_bytes(gzip.compress(data) if name.endswith(".gz") else data)
    os.utime(folder / name, (utc_timestamp(day, hours=20).timestamp(),) * 2)
    return str(folder)


def tables(spark, *files):
    """Build the files and lines DataFrames from (target, landing day, text) tuples."""
    file_rows = [
        (n, f"{n}.csv", target, utc_timestamp(day))
        for n, (target, day, _) in enumerate(files)
    ]
    line_rows = [
        (n, *line)
        for n, file in enumerate(files)
        for line in enumerate(file[2].split("\n"))
    ]
    return (
        spark.createDataFrame(file_rows, delivery.FILES_SCHEMA),
        spark.createDataFrame(line_rows, delivery.LINES_SCHEMA),
    )


def test_unclosed_quote_at_end_of_file_preserves_inferred_types_and_earlier_records(
    spark,
):
    profiled_delivery = Delivery.profile(
        *tables(spark, ("t", 0, '1,"a\nb"\n' * 3000 + '2,"never closed'))
    )
    assert_rows_equal(profiled_delivery.files.select("types"), [(["INTEGER", "TEXT"],)])
    assert profiled_delivery.records.count() == 3001


def test_approximate_cardinalities_are_within_tolerance(spark, folder):
    cells_sql, names_sql, files_sql = map(
        twins.statement, ("csv_records", "csv_column_names", "routed_files")
    )
    _, exact_rows = run_sql(
        folder,
        f"""SELECT table_name, column_name, count(*), count(*) FILTER (cell = ''),
            max(length(cell)), count(DISTINCT nullif(cell, ''))
        FROM ({cells_sql}) JOIN ({names_sql}) USING (file_id, column_no) JOIN ({files_sql}) USING (file_id)
        GROUP BY ALL""",
    )
    estimates = collect_sorted_rows(queries.approx_csv_column_profile(spark, folder))
    for estimate, exact in zip(estimates, sorted(exact_rows), strict=True):
        assert estimate[:-1] == exact[:-1]
        assert abs(estimate[-1] - exact[-1]) <= max(3, 0.05 * exact[-1])
