"""A batch of landed files, profiled once and then read as records, cells or validated rows."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.functions.dates import utc_date
from tablemill.functions.numbers import integral_number, real_number
from tablemill.functions.text import map_values
from tablemill.operators.joins import skew_aware_join
from tablemill.operators.reshape import explode_with_position, with_computed_columns
from tablemill.plans.landing.dialects import detect_dialects
from tablemill.plans.landing.layouts import INTEGER, REAL, TEXT, detect_layouts
from tablemill.plans.landing.records import split_records
from tablemill.sources.scratch import materialize
from tablemill.sources.store import Draft
from tablemill.sources.tables import read_table

FILES_SCHEMA = (
    "file_id bigint, file_path string, target_name string, landed_at timestamp"
)
LINES_SCHEMA = "file_id bigint, line_no bigint, line_text string"

DEFAULT_TABLE = "MY_DATA"

FILES = "loaded_files"
TYPED_ROWS = "typed_rows"
ERROR_ROWS = "error_rows"

# Lineage columns come first in every stored row. The error message comes last in rejected rows.
LINEAGE_COLUMNS = ["Source_Row_ID", "Date_Loaded"]
ERROR_MESSAGE_COLUMN = "Error_Message"

# Maps each column type to the struct field that stores values of that type.
VALUE_FIELDS = {INTEGER: "integer_value", REAL: "real_value", TEXT: "text_value"}


def read_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read the `csv_files` and `csv_lines` input tables from a data folder."""
    return (
        read_table(spark, folder, "csv_files", FILES_SCHEMA),
        read_table(spark, folder, "csv_lines", LINES_SCHEMA),
    )


def table_name(target_name: Column) -> Column:
    """Normalize a sender-supplied table name, using `DEFAULT_TABLE` if it is null or empty."""
    normalized = F.upper(F.translate(target_name, "- ", "__"))
    return F.when(target_name != "", normalized).otherwise(DEFAULT_TABLE)


@dataclass(frozen=True)
class Delivery:
    """Per-file metadata (table, dialect and layout) in `files`, plus the parsed `records`."""

    files: DataFrame
    records: DataFrame

    @classmethod
    def profile(
        cls, files: DataFrame, lines: DataFrame, zero_is_text: bool = False
    ) -> Delivery:
        """Detect each file's dialect and layout, using a constant number of Spark jobs.

        Set `field_delimiter`, `quote_mark` or `has_header` in `files` to override detection.
        """
        dialects = materialize(detect_dialects(files, lines))
        records = split_records(lines, dialects)
        file_metadata = files.drop("field_delimiter", "quote_mark").withColumns(
            {
                "table_name": table_name(F.col("target_name")),
                "date_loaded": utc_date(F.col("landed_at")),
            }
        )
        layouts = detect_layouts(
            file_metadata.join(dialects, "file_id"), records, zero_is_text
        )
        return cls(materialize(layouts), records)

    def only(self, files: DataFrame) -> Delivery:
        """Return a copy of this delivery restricted to the given `files`."""
        return replace(self, files=files)

    def with_types(self, declared_types: Mapping[str, str]) -> Delivery:
        """Return this delivery with inferred types overridden by column name."""
        if unknown_types := set(declared_types.values()) - set(VALUE_FIELDS):
            raise ValueError(
                f"unknown column types: {', '.join(sorted(unknown_types))}"
            )
        if not declared_types:
            return self
        types = F.zip_with(
            "names",
            "types",
            lambda name, inferred: F.coalesce(
                map_values(name, declared_types), inferred
            ),
        )
        return self.only(self.files.withColumn("types", types))

    def columns(self) -> DataFrame:
        """Return one row per file and `column_no`, with the column's names, type and vote count."""
        layout = F.arrays_zip("raw_names", "names", "types", "votes")
        return (
            explode_with_position(
                self.files, ["file_id", "sample_size"], layout, "column", "column_no"
            )
            .select("file_id", "column_no", "column.*", "sample_size")
            .withColumnsRenamed(
                {
                    "raw_names": "raw_name",
                    "names": "column_name",
                    "types": "column_type",
                }
            )
        )

    def data_records(self) -> DataFrame:
        """Return the non-header records with a 1-based `source_row_id` and their file's metadata.

        `cells` is padded with empty strings or truncated to match the file's column count.
        `written_cells` holds the original cells.
        """
        padded = F.zip_with(
            "cells", "names", lambda cell, _: F.coalesce(cell, F.lit(""))
        )
        derived_columns = {
            "source_row_id": F.col("record_no") - F.col("has_header").cast("int"),
            "cells": F.slice(padded, 1, F.size("names")),
            "written_cells": F.col("cells"),
        }
        records = skew_aware_join(self.records, self.files, "file_id", "inner")
        return records.withColumns(derived_columns).filter(F.col("source_row_id") > 0)

    def cells(self) -> DataFrame:
        """Return one row per data record and `column_no`, with the `cell` and its `column_name`."""
        id_columns = ["file_id", "table_name", "names", "source_row_id"]
        cells = explode_with_position(
            self.data_records(), id_columns, F.col("cells"), "cell", "column_no"
        )
        name = F.element_at("names", F.col("column_no").cast("int"))
        return cells.withColumn("column_name", name).drop("names")

    def checked_records(self) -> DataFrame:
        """Return the data records with typed `values` and invalid column numbers in `faults`."""
        return validate_cells(self.data_records())


def validate_cells(records: DataFrame, cells: str = "cells") -> DataFrame:
    """Add `values` (the cells cast to `types`) and `faults` (1-based positions of failed casts)."""
    rows = with_computed_columns(
        records, values=F.zip_with(cells, "types", typed_value)
    )
    invalid_positions = F.transform(
        "values", lambda value, index: F.when(value.isNull(), index + 1)
    )
    return with_computed_columns(rows, faults=F.array_compact(invalid_positions))


def typed_value(cell: Column, kind: Column) -> Column:
    """Cast a cell to `kind` and store it in the matching struct field. Return null if invalid."""
    spark_types = {INTEGER: "bigint", REAL: "double", TEXT: "string"}

    def build_struct(
        value: Column | None = None, value_type: str | None = None
    ) -> Column:
        return F.struct(
            *(
                (
                    value
                    if field_type == value_type
                    else F.lit(None).cast(spark_types[field_type])
                ).alias(field)
                for field_type, field in VALUE_FIELDS.items()
            )
        )

    def wrap_if_parsed(number: Column, value_type: str) -> Column:
        """Wrap a non-null number in a struct. The array avoids parsing the cell twice."""
        return F.transform(
            F.array(number),
            lambda n: F.when(n.isNotNull(), build_struct(n, value_type)),
        )[0]

    typed = (
        F.when(kind == TEXT, build_struct(cell, TEXT))
        .when(kind == REAL, wrap_if_parsed(real_number(cell), REAL))
        .otherwise(wrap_if_parsed(integral_number(cell), INTEGER))
    )
    return F.coalesce(typed, F.when(cell.rlike(r"(?i)\A *null *\z"), build_struct()))


def is_valid_record() -> Column:
    """Return whether every cell of a validated record matches its column's type."""
    return F.size("faults") == 0


def error_columns() -> dict[str, Column]:
    """Return the raw `cells`, detailed `faults` and error message, all null for valid records."""

    def describe_fault(column_no: Column) -> Column:
        return F.struct(
            column_no.cast("bigint").alias("column_no"),
            F.element_at("names", column_no).alias("column_name"),
            F.element_at("cells", column_no).alias("bad_value"),
            F.element_at("types", column_no).alias("expected_type"),
        )

    def format_message(fault: Column) -> Column:
        parts = fault["column_name"], fault["bad_value"], fault["expected_type"]
        return F.format_string("%s: '%s' is not %s", *parts)

    faults = F.transform("faults", describe_fault)
    message = F.array_join(F.transform(faults, format_message), "; ")
    columns = {"cells": F.col("cells"), "faults": faults, ERROR_MESSAGE_COLUMN: message}
    return {name: F.when(~is_valid_record(), value) for name, value in columns.items()}


def write_rows(draft: Draft, delivery: Delivery, append: bool = False) -> None:
    """Write the rows of all files to shared tables with lineage, regardless of their schemas.

    Valid records are stored as typed `values` and invalid ones as `error_columns`. The `FILES`
    table holds each file's column names and types.
    """
    errors = error_columns()
    lineage = [*LINEAGE_COLUMNS, "table_name", "file_id"]
    rows = (
        delivery.checked_records()
        .withColumns({"values": F.when(is_valid_record(), F.col("values")), **errors})
        .select(
            *(F.col(name.lower()).alias(name) for name in lineage), "values", *errors
        )
    )
    draft.route(
        rows,
        F.when(F.isnull(ERROR_MESSAGE_COLUMN), TYPED_ROWS).otherwise(ERROR_ROWS),
        {TYPED_ROWS: [*lineage, "values"], ERROR_ROWS: [*lineage, *errors]},
        order=["file_id", "Source_Row_ID"],
        append=append,
    )
    draft.replace(FILES, delivery.files, keep=draft.parts(FILES) if append else ())
