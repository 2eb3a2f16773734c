"""Data profiling reports for landed files."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablemill.functions.dates import DATE_FORMATS, parse_date
from tablemill.operators.ordering import with_lag_and_lead
from tablemill.operators.reshape import union_all, with_computed_columns
from tablemill.plans.landing.delivery import LINEAGE_COLUMNS
from tablemill.plans.landing.layouts import infer_cell_type, is_sampled
from tablemill.plans.landing.load import CATALOG, STORED_NAMES
from tablemill.sources.store import Release
from tablemill.sources.tables import create_local_table

_COLUMN_KEY = ["file_id", "column_no"]

_DECLARED_TABLES_SCHEMA = (
    "table_name string, typed string, twin string, data_types array<string>"
)
_STORED_VALUES_SCHEMA = "stored string, date_loaded date, index int, value string"

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_HLL_PRECISION = 14


def build_type_histogram(cells: DataFrame) -> DataFrame:
    """Count each column's cells by type, both overall and within the type inference sample."""
    return cells.groupBy(
        *_COLUMN_KEY, infer_cell_type(F.col("cell")).alias("cell_type")
    ).agg(
        F.count("*").alias("cells"),
        F.count_if(is_sampled(F.col("source_row_id"))).alias("sampled_cells"),
        F.min("source_row_id").alias("first_row"),
    )


def find_ragged_records(records: DataFrame) -> DataFrame:
    """Return the data records with too few or too many cells, and any text dropped on load."""
    actual_count = F.size("written_cells")
    expected_count = F.size("names")
    extra_cells = F.slice("written_cells", expected_count + 1, actual_count)
    return records.filter(actual_count != expected_count).select(
        "file_id",
        "source_row_id",
        "first_line_no",
        actual_count.cast("bigint").alias("cell_count"),
        expected_count.cast("bigint").alias("column_count"),
        F.call_function("array_join", extra_cells, F.col("field_delimiter")).alias(
            "dropped_text"
        ),
    )


def detect_date_columns(cells: DataFrame) -> DataFrame:
    """Return the columns in which most cells match a single date format, with their date range."""
    cell = F.col("cell")
    date_count = F.col("date_cells")
    parsed_dates = F.array(*(parse_date(cell, fmt) for fmt in DATE_FORMATS))
    has_date_length = F.octet_length(cell).isin(*{len(fmt) for fmt in DATE_FORMATS})
    matched_formats = (
        F.when(F.get("days", index).isNotNull(), fmt)
        for index, fmt in enumerate(DATE_FORMATS)
    )
    parsed_date = F.array_max("days")
    return (
        with_computed_columns(cells, days=F.when(has_date_length, parsed_dates))
        .groupBy(*_COLUMN_KEY, F.coalesce(*matched_formats).alias("date_form"))
        .agg(
            F.count("*").alias("date_cells"),
            F.min(parsed_date).alias("first_date"),
            F.max(parsed_date).alias("last_date"),
        )
        .withColumn(
            "other_cells",
            F.sum(date_count).over(Window.partitionBy(*_COLUMN_KEY)) - date_count,
        )
        .filter(F.col("date_form").isNotNull() & (date_count > F.col("other_cells")))
        .select(
            *_COLUMN_KEY,
            "date_form",
            "date_cells",
            "other_cells",
            "first_date",
            "last_date",
        )
    )


def estimate_column_cardinalities(cells: DataFrame) -> DataFrame:
    """Return size statistics and approximate distinct counts per column, across all deliveries."""
    cell = F.col("cell")
    sketch = F.hll_sketch_agg(F.when(cell != "", cell), _HLL_PRECISION)
    return cells.groupBy("table_name", "column_name").agg(
        F.count("*").alias("cells"),
        F.count_if(cell == "").alias("empty_cells"),
        F.max(F.length(cell)).cast("bigint").alias("max_length"),
        F.hll_sketch_estimate(sketch).alias("distinct_values"),
    )


def detect_schema_drift(files: DataFrame) -> DataFrame:
    """Return the columns added, dropped or retyped between a table's successive files with data."""
    files_with_data = files.filter(F.col("sample_size") > 0).select(
        "table_name", "landed_at", "file_id", "names", "types"
    )
    name = F.col("column_name")
    old_type, new_type = (
        F.get(
            f"{prefix}types", F.array_position(f"{prefix}names", name).cast("int") - 1
        )
        for prefix in ("previous.", "")
    )
    drift = (
        F.when(old_type.isNull(), "added")
        .when(new_type.isNull(), "dropped")
        .otherwise("retyped")
    )
    return (
        with_lag_and_lead(
            files_with_data,
            ["table_name"],
            ["landed_at", "file_id"],
            ["file_id", "names", "types"],
        )
        .withColumn("column_name", F.explode(F.array_union("previous.names", "names")))
        .filter(~old_type.eqNullSafe(new_type))
        .select(
            "table_name",
            "file_id",
            F.col("previous.file_id").alias("previous_file_id"),
            "column_name",
            drift.alias("drift"),
            old_type.alias("old_type"),
            new_type.alias("new_type"),
        )
    )


def profile_loaded_columns(release: Release) -> DataFrame:
    """Return each loaded column's stored type and exact row, error, null and distinct counts."""
    spark = release.root.spark
    stored_names = release.notes.get(STORED_NAMES, {})
    declared_tables = [
        (
            table,
            typed_table,
            error_table,
            [field.dataType.simpleString() for field in release.schema(typed_table)],
        )
        for table, (typed_table, error_table) in stored_names.items()
    ]
    layout = F.arrays_zip(
        F.concat(F.lit(LINEAGE_COLUMNS), "names").alias("names"), "data_types"
    )
    columns = (
        create_local_table(spark, declared_tables, _DECLARED_TABLES_SCHEMA)
        .join(release.read(CATALOG), "table_name")
        .select("*", F.posexplode(layout).alias("index", "column"))
    )
    column_stats = (
        _read_stored_values(
            release, [typed_table for typed_table, _ in stored_names.values()]
        )
        .groupBy(F.col("stored").alias("typed"), "index")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.isnull("value")).alias("null_count"),
            F.count_distinct("value").alias("distinct_count"),
            F.max("date_loaded").alias("date_loaded"),
        )
    )
    error_batches = _read_table_batches(
        release, [error_table for _, error_table in stored_names.values()]
    )
    error_dfs = [
        create_local_table(spark, [], "_table string"),
        *(rows.select("_table") for rows in error_batches),
    ]
    error_counts = (
        union_all(error_dfs).groupBy("_table").count().toDF("twin", "error_rows")
    )
    count_columns = ["row_count", "error_rows", "null_count", "distinct_count"]
    return (
        columns.join(column_stats, ["typed", "index"], "left")
        .join(error_counts, "twin", "left")
        .select(
            "table_name",
            (F.col("index") + 1).cast("bigint").alias("column_no"),
            F.col("column.names").alias("column_name"),
            F.col("column.data_types").alias("data_type"),
            "file_id",
            *(F.zeroifnull(name).alias(name) for name in count_columns),
            "date_loaded",
        )
    )


def _read_stored_values(release: Release, table_names: list[str]) -> DataFrame:
    """Unpivot the tables into one string `value` per cell, using one scan per shared schema."""
    dfs = [create_local_table(release.root.spark, [], _STORED_VALUES_SCHEMA)]
    for rows in _read_table_batches(release, table_names):
        rows = rows.toDF(
            *(f"c{index}" for index in range(len(rows.columns) - 1)), "stored"
        )
        # Adding zero normalizes -0.0 to 0.0.
        string_casts = ", ".join(
            f"STRING({name} + 0D)" if data_type == "double" else f"STRING({name})"
            for name, data_type in rows.dtypes[:-1]
        )
        explode_expr = f"posexplode(array({string_casts})) AS (index, value)"
        dfs.append(rows.selectExpr("stored", "c1 AS date_loaded", explode_expr))
    return union_all(dfs)


def _read_table_batches(
    release: Release, table_names: list[str]
) -> Iterator[DataFrame]:
    """Read loaded tables with a `_table` column, sharing one scan among tables written together."""
    tables_by_scan = defaultdict(list)
    for name in table_names:
        tables_by_scan[release.shared_scan(name)].append(f"'{name}'")
    return (
        rows.filter(f"_table IN ({', '.join(quoted_names)})")
        for rows, quoted_names in tables_by_scan.items()
    )
