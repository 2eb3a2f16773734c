import csv
import gzip
import io

import pytest

from tablemill.sources.csv_sink import write_csv

EDGE_CASE_STRINGS = [
    '"open',
    "'",
    "\\N",
    "a\\",
    " x ",
    "a\rb",
    "\x00\x02",
    "é😀 ",
    "#",
    ",",
    '""',
    "",
]


def test_write_csv_matches_stdlib_csv_writer(spark, tmp_path):
    rows = [(text, text, 1) for text in [*EDGE_CASE_STRINGS, "two\nlines", None]]
    write_csv(
        spark.createDataFrame(rows, "a string, b string, n int").coalesce(1),
        f"{tmp_path}/out",
    )
    expected = io.StringIO()
    csv.writer(expected).writerows([("a", "b", "n"), *rows])
    (part_file,) = tmp_path.glob("out/*.csv")
    assert part_file.read_bytes().decode() == expected.getvalue().replace("\r\n", "\n")
