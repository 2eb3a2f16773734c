import csv
import io
import random
from itertools import product

import pytest

from tablemill.plans.landing.delivery import LINES_SCHEMA
from tablemill.plans.landing.records import _compute_quote_transitions, split_records
from tests.support import LARGE_DATA_CONFIG, assert_rows_equal, settings


def split(spark, files, **options):
    """Parse (delimiter, quote character, text) tuples into `file_id`, `record_no` and `cells`."""
    lines = [
        (file_id, 10**9 * index - 5, line)
        for file_id, (*_, text) in enumerate(files)
        for index, line in enumerate(text.split("\n"))
    ]
    dialects_df = spark.createDataFrame(
        [(file_id, *file[:2]) for file_id, file in enumerate(files)],
        "file_id bigint, field_delimiter string, quote_mark string",
    )
    records_df = split_records(
        spark.createDataFrame(lines[::-1], LINES_SCHEMA), dialects_df, **options
    )
    return records_df.select("file_id", "record_no", "cells")


@pytest.mark.parametrize("chunk_bits", [0, 3, 14])
def test_round_trips_csv_writer_output_for_any_chunk_size(spark, chunk_bits):
    rng = random.Random(chunk_bits)
    files, expected = [], []
    for delimiter, quote, quoting in product(
        ",\t;|^", "\"'", (csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
    ):
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            delimiter=delimiter,
            quotechar=quote,
            quoting=quoting,
            lineterminator="\n",
        )
        for record_no in range(1, 60):
            cells = [
                "".join(rng.choices("ab é,;|^\t\n\n\"'\\", k=n % 5))
                for n in rng.sample(range(9), 3)
            ]
            writer.writerow(cells)
            buffer.write("\n" * (record_no % 7 == 0))
            expected.append((len(files), record_no, cells))
        files.append((delimiter, quote, buffer.getvalue()))
    with settings(spark, LARGE_DATA_CONFIG):
        assert_rows_equal(split(spark, files, chunk_bits=chunk_bits), expected)


def test_long_cells_and_records_are_not_truncated(spark):
    long_cell = 'a""b,' * 50_000
    many_cells = ['"x"'] * 20_000
    expected = [(0, 1, [long_cell.replace('""', '"')]), (0, 2, ["x"] * len(many_cells))]
    assert_rows_equal(
        split(spark, [(",", '"', f'"{long_cell}"\n{",".join(many_cells)}')]), expected
    )


@pytest.mark.parametrize("chunk_bits", [0, 1, 14])
def test_unbalanced_quote_affects_only_its_own_record(spark, chunk_bits):
    # Synthetic, deliberately malformed CSV files.
    csv_texts = [
        '1,5" nail\n2,"two\nlines"\n3,6"\n4,x',
        '1,x\n2,"two\nlines"\n3,"never closed\n\n4,""',
        '1,"closed by the next opening quote\n2,"two\nlines"\n3,x\n4,x',
        '1,x\n2,"two\nlines","then stray\n3,x\n4,"x"',
    ]
    records_df = split(
        spark, [(",", '"', text) for text in csv_texts], chunk_bits=chunk_bits
    )
    expected = [
        (file_id, n, str(n), n == 2) for file_id in range(4) for n in range(1, 5)
    ]
    is_multiline = r"cells[1] = 'two\nlines'"
    assert_rows_equal(
        records_df.selectExpr("file_id", "record_no", "cells[0]", is_multiline),
        expected,
    )


def test_record_can_span_many_chunks(spark):
    cell = "line\n" * 5000
    records_df = split(
        spark, [(",", '"', f'1,"a\nb"\n2,"{cell}"\n3,"c\nd"')], chunk_bits=4
    )
    assert_rows_equal(
        records_df, [(0, 1, ["1", "a\nb"]), (0, 2, ["2", cell]), (0, 3, ["3", "c\nd"])]
    )


def test_sparse_line_numbers_do_not_increase_chunk_count(spark):
    lines_df = spark.range(50_000).selectExpr(
        "0 AS file_id",
        "id * 1000000 AS line_no",
        "'a' AS line_text",
        "',' AS field_delimiter",
        "'`' AS quote_mark",
    )
    assert (
        _compute_quote_transitions(lines_df, 14).select("chunk").distinct().count() <= 8
    )
