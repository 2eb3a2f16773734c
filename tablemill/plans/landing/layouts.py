"""Infer each file's header, column names and column types from a sample of its records.

The sample is limited to about 200 records per file, so it can be collected into a single row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemill.functions.lists import empty_if_null
from tablemill.functions.numbers import real_number, whole_number
from tablemill.functions.text import title_case
from tablemill.operators.reshape import with_computed_columns
from tablemill.plans.landing.dialects import SAMPLE_LINES, override_or_detected

INTEGER, REAL, TEXT = "INTEGER", "REAL", "TEXT"

# Type inference samples every tenth data record among the first thousand.
SAMPLE_INTERVAL = 10
SAMPLE_ROW_LIMIT = 1000


def is_sampled(source_row_id: Column) -> Column:
    """Return whether a data record is in the type inference sample (rows 1, 11, 21, ..., 991)."""
    return source_row_id.between(1, SAMPLE_ROW_LIMIT) & (
        (source_row_id - 1) % SAMPLE_INTERVAL == 0
    )


def infer_cell_type(cell: Column, zero_is_text: bool = False) -> Column:
    """Classify a cell as INTEGER, REAL or TEXT.

    `zero_is_text` reproduces the legacy loader, which classified zero as TEXT.
    """
    number = real_number(cell)
    numeric_type = F.when(whole_number(cell).isNotNull(), INTEGER).when(
        number.isNotNull(), REAL
    )
    return F.coalesce(
        F.when(number != 0, numeric_type) if zero_is_text else numeric_type, F.lit(TEXT)
    )


def detect_layouts(
    files: DataFrame, records: DataFrame, zero_is_text: bool = False
) -> DataFrame:
    """Add the inferred layout to `files`, which must already have the dialect columns.

    The layout is `has_header`, `sample_size`, and four arrays with one element per column:
    `raw_names`, `names`, `types` and `votes`. A file without records has no columns.
    """
    rows = files.join(_collect_head_records(records), "file_id", "left").withColumn(
        "head", empty_if_null("head")
    )
    rows = with_computed_columns(rows, first=empty_if_null(F.get("head.cells", 0)))

    rows = with_computed_columns(
        rows, witnesses=F.filter("head", _is_header_comparison_record)["cells"]
    )
    header_score = F.aggregate(
        F.transform("first", _header_vote), F.lit(0), lambda acc, x: acc + x
    )
    has_header = override_or_detected(files, "has_header", header_score > 0)
    rows = with_computed_columns(rows, header_rows=has_header.cast("int"))

    header_rows = F.col("header_rows")
    raw_names = F.transform("first", lambda cell: F.when(header_rows == 1, cell))
    sampled_cells = F.filter(
        "head", lambda record: is_sampled(record["record_no"] - header_rows)
    )["cells"]
    rows = with_computed_columns(
        rows,
        plain_names=F.transform(raw_names, _sanitize_column_name),
        voters=sampled_cells,
    )

    def infer_sample_types(_: Column, index: Column) -> Column:
        return F.transform(
            "voters", lambda cells: infer_cell_type(F.get(cells, index), zero_is_text)
        )

    rows = with_computed_columns(
        rows,
        elected=F.transform(
            F.transform("first", infer_sample_types), _most_common_type
        ),
    )
    return rows.select(
        *files.drop("has_header", "sample_end").columns,
        (header_rows == 1).alias("has_header"),
        raw_names.alias("raw_names"),
        F.transform("plain_names", _deduplicate_column_name).alias("names"),
        F.col("elected.type").alias("types"),
        F.col("elected.votes").alias("votes"),
        F.size("voters").cast("bigint").alias("sample_size"),
    )


def _collect_head_records(records: DataFrame) -> DataFrame:
    """Collect each file's first records and type inference sample into `head`.

    The header has not been detected yet, so this samples both with and without a header offset.
    """
    record_no = F.col("record_no")
    is_candidate = (
        (record_no <= SAMPLE_LINES) | is_sampled(record_no) | is_sampled(record_no - 1)
    )
    head = F.sort_array(F.collect_list(F.struct("record_no", "first_line_no", "cells")))
    return records.filter(is_candidate).groupBy("file_id").agg(head.alias("head"))


def _is_header_comparison_record(record: Column) -> Column:
    """Match later records that start in the sampled lines and have as many cells as the first."""
    return (
        (record["record_no"] > 1)
        & (record["first_line_no"] <= F.col("sample_end"))
        & (F.size(record["cells"]) == F.size("first"))
    )


def _header_vote(first_cell: Column, index: Column) -> Column:
    """Return +1 if the first cell differs from uniform cells below it, or -1 if it matches them."""
    cells_below = F.transform("witnesses", lambda cells: F.get(cells, index))
    numeric_count = F.size(
        F.filter(cells_below, lambda cell: real_number(cell).isNotNull())
    )
    lengths = F.array_distinct(F.transform(cells_below, F.length))

    def to_vote(is_similar: Column) -> Column:
        return F.when(is_similar, -1).otherwise(1)

    return (
        F.when(F.size(cells_below) == 0, 1)
        .when(
            numeric_count == F.size(cells_below),
            to_vote(real_number(first_cell).isNotNull()),
        )
        .when(
            (numeric_count == 0) & (F.size(lengths) == 1),
            to_vote(F.length(first_cell) == lengths[0]),
        )
        .otherwise(0)
    )


def _sanitize_column_name(raw_name: Column, index: Column) -> Column:
    name = F.regexp_replace(
        title_case(F.replace(raw_name, F.col("quote_mark"))), "[.-]| +", "_"
    )
    return F.when(name != "", name).otherwise(F.format_string("Column_%d", index + 1))


def _deduplicate_column_name(name: Column, index: Column) -> Column:
    occurrences = F.size(
        F.filter(F.slice("plain_names", 1, index + 1), lambda other: other == name)
    )
    return F.when(occurrences == 1, name).otherwise(
        F.format_string("%s_%d", name, occurrences)
    )


def _most_common_type(ballots: Column) -> Column:
    """Pick the most frequent type, breaking ties by first occurrence. Types are never widened."""

    def count_votes(cell_type: Column, position: Column) -> Column:
        votes = F.size(
            F.filter(ballots, lambda sampled_type: sampled_type == cell_type)
        ).cast("bigint")
        return F.struct(
            votes.alias("votes"),
            (-position).alias("seniority"),
            cell_type.alias("type"),
        )

    # Append TEXT as a fallback: with no votes, it is chosen only when the sample is empty.
    return F.array_max(F.transform(F.array_union(ballots, F.lit([TEXT])), count_votes))
