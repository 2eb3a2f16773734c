"""Reprocess records rejected only for commas in numbers or a column type that is too narrow.

Operates on the rows stored by `delivery.write_rows`, without re-reading the source files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemill.concurrency import in_parallel
from tablemill.operators.joins import skew_aware_join
from tablemill.operators.reshape import with_computed_columns
from tablemill.plans.landing import delivery
from tablemill.plans.landing.delivery import (
    ERROR_ROWS,
    FILES,
    ERROR_MESSAGE_COLUMN,
    TYPED_ROWS,
    typed_value,
)
from tablemill.plans.landing.layouts import INTEGER, REAL
from tablemill.sources import scratch
from tablemill.sources.store import Release, TableStore

_THOUSANDS_SEPARATOR_PATTERN = r"\A *[+-]?[1-9][0-9]{0,2}(?:,[0-9]{3})++ *\z"
_DECIMAL_COMMA_PATTERN = r"\A *[+-]?[0-9]+,[0-9]+ *\z"


def replay_errors(store: TableStore) -> Release:
    """Repair error rows and move those that then pass validation to the typed rows table.

    An invalid `4,096` is parsed as 4096 and an invalid `4,5` as 4.5. If a cell in an INTEGER column
    then parses only as REAL, the column is widened to REAL, including in rows already loaded. All
    changes are committed in one release, and the replay is idempotent.
    """
    with scratch.scope(store.spark), store.change() as draft:
        files, typed_rows, error_rows = map(draft.read, (FILES, TYPED_ROWS, ERROR_ROWS))
        schemas = files.select("file_id", "names", "types")
        repaired = with_computed_columns(
            skew_aware_join(
                error_rows.drop("faults", ERROR_MESSAGE_COLUMN), schemas, "file_id"
            ),
            repaired=F.zip_with("cells", "types", _repair_cell),
        )
        columns_to_widen = scratch.materialize(_find_columns_to_widen(repaired))
        widened_types = F.transform(
            "types",
            lambda kind, index: F.when(_is_widened(index), REAL).otherwise(kind),
        )
        retyped = skew_aware_join(repaired, columns_to_widen, "file_id").withColumn(
            "types", widened_types
        )
        validated = delivery.validate_cells(retyped, "repaired")
        recovered = validated.filter(delivery.is_valid_record()).select(
            typed_rows.columns
        )
        remaining_errors = validated.filter(~delivery.is_valid_record()).withColumns(
            delivery.error_columns()
        )

        def write_typed_rows() -> None:
            if columns_to_widen.isEmpty():
                draft.append(TYPED_ROWS, recovered)
            else:
                existing_rows = skew_aware_join(typed_rows, columns_to_widen, "file_id")
                widened_rows = existing_rows.withColumn(
                    "values", F.transform("values", _widen_value)
                )
                draft.replace(
                    TYPED_ROWS, widened_rows.select(typed_rows.columns).union(recovered)
                )

        updated_files = files.join(columns_to_widen, "file_id", "left").withColumn(
            "types", widened_types
        )
        writes = {
            TYPED_ROWS: write_typed_rows,
            ERROR_ROWS: lambda: draft.replace(
                ERROR_ROWS, remaining_errors.select(error_rows.columns)
            ),
            FILES: lambda: draft.replace(FILES, updated_files.select(files.columns)),
        }
        in_parallel(store.spark, writes)
    return draft


def build_replay_report(before: Release, after: Release) -> DataFrame:
    """Return each cell that was invalid before a replay, with its column type and value after it."""
    record_key = ["file_id", "source_row_id"]
    invalid_cells = before.read(ERROR_ROWS).select(*record_key, F.inline("faults"))
    joined = invalid_cells.join(
        after.read(TYPED_ROWS).select(*record_key, "values"), record_key, "left"
    )
    index = (F.col("column_no") - 1).cast("int")
    value = F.get("values", index)
    return skew_aware_join(
        joined, after.read(FILES).select("file_id", "types"), "file_id"
    ).select(
        *record_key,
        "column_no",
        "bad_value",
        F.get("types", index).alias("column_type"),
        F.isnotnull("values").alias("recovered"),
        F.coalesce(value["real_value"], value["integer_value"]).alias("stored_value"),
    )


def _repair_cell(cell: Column, kind: Column) -> Column:
    """Normalize commas in numeric cells. Valid numbers have no commas, so they are unaffected."""
    is_numeric = kind.isin(INTEGER, REAL)
    return (
        F.when(
            is_numeric & cell.rlike(_THOUSANDS_SEPARATOR_PATTERN),
            F.replace(cell, F.lit(",")),
        )
        .when(
            is_numeric & cell.rlike(_DECIMAL_COMMA_PATTERN), F.translate(cell, ",", ".")
        )
        .otherwise(cell)
    )


def _find_columns_to_widen(repaired: DataFrame) -> DataFrame:
    """Return the indexes of the columns to widen, as `widened`, for each file that has any."""

    def needs_real(cell: Column, kind: Column) -> Column:
        return (
            typed_value(cell, kind).isNull()
            & typed_value(cell, F.lit(REAL)).isNotNull()
        )

    widen_flags = F.posexplode(F.zip_with("repaired", "types", needs_real)).alias(
        "index", "needs_real"
    )
    flagged_columns = repaired.select("file_id", widen_flags).filter("needs_real")
    return flagged_columns.groupBy("file_id").agg(
        F.collect_set("index").alias("widened")
    )


def _is_widened(index: Column) -> Column:
    return F.array_contains("widened", index)


def _widen_value(value: Column, index: Column) -> Column:
    with_real = value.withField("real_value", value["integer_value"].cast("double"))
    widened = with_real.withField("integer_value", F.lit(None).cast("bigint"))
    return F.when(_is_widened(index), widened).otherwise(value)
