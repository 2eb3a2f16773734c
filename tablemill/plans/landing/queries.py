"""CSV jobs that run on a folder containing the input tables `csv_files` and `csv_lines`.

Jobs that write tables take a `target` folder. If it is omitted, they publish to a scratch folder,
which is useful for trial runs.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.operators.joins import skew_aware_join
from tablemill.operators.ranking import first_per_key
from tablemill.operators.reshape import explode_with_position
from tablemill.plans.landing import delivery, prices, profiles, replay
from tablemill.plans.landing.delivery import Delivery
from tablemill.plans.landing.dialects import detect_dialects
from tablemill.plans.landing.layouts import is_sampled


def _load_delivery(spark: SparkSession, folder: str) -> Delivery:
    return Delivery.profile(*delivery.read_tables(spark, folder))


def _load_price_files(spark: SparkSession, folder: str) -> Delivery:
    return prices.select_price_files(*delivery.read_tables(spark, folder))


def _load_daily_prices(spark: SparkSession, folder: str) -> DataFrame:
    return prices.get_daily_prices(
        prices.extract_price_rows(_load_price_files(spark, folder))
    )


# Dialect detection and schema inference


def csv_dialects(spark: SparkSession, folder: str) -> DataFrame:
    """Detect each file's delimiter and quote character from its first ten lines."""
    return detect_dialects(*delivery.read_tables(spark, folder)).drop("sample_end")


def csv_header_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each file has a header, along with its column count."""
    column_count = F.size("names").cast("bigint").alias("column_count")
    return _load_delivery(spark, folder).files.select(
        "file_id", "has_header", column_count
    )


def csv_column_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return a sanitized name for every column, derived from the header or its position."""
    columns = _load_delivery(spark, folder).columns()
    return columns.select("file_id", "column_no", "raw_name", "column_name")


def csv_systematic_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw text of the records sampled for each file's type inference."""
    sampled = (
        _load_delivery(spark, folder)
        .data_records()
        .filter(is_sampled(F.col("source_row_id")))
    )
    return sampled.select("file_id", "source_row_id", "first_line_no", "record_text")


def csv_inferred_types(spark: SparkSession, folder: str) -> DataFrame:
    """Return each column's most frequent type in the sample, with its vote count."""
    return _load_delivery(spark, folder).columns().drop("raw_name")


# Loading


def csv_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return every cell of every file, with its record number and column number."""
    return (
        _load_delivery(spark, folder)
        .cells()
        .select("file_id", "source_row_id", "column_no", "cell")
    )


def csv_typed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return every cell of the valid records, cast to its column's type."""
    valid_records = (
        _load_delivery(spark, folder)
        .checked_records()
        .filter(delivery.is_valid_record())
    )
    typed_cells = F.arrays_zip("names", "types", "values")
    return explode_with_position(
        valid_records, ["file_id", "source_row_id"], typed_cells, "cell", "column_no"
    ).select(
        "file_id",
        "source_row_id",
        "column_no",
        F.col("cell.names").alias("column_name"),
        F.col("cell.types").alias("column_type"),
        "cell.values.*",
    )


# Profiling


def csv_type_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Count all cells by column and type, revealing types that the sample misses."""
    return profiles.build_type_histogram(_load_delivery(spark, folder).cells())


def csv_ragged_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return records that are padded or truncated on load to match their file's first record."""
    return profiles.find_ragged_records(_load_delivery(spark, folder).data_records())


def csv_date_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return each file's date columns, with their format and date range."""
    return profiles.detect_date_columns(_load_delivery(spark, folder).cells())


def csv_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return the columns added, dropped or retyped between successive deliveries of a table."""
    return profiles.detect_schema_drift(_load_delivery(spark, folder).files)


def approx_csv_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each table's column cardinalities to help identify key and lookup candidates."""
    return profiles.estimate_column_cardinalities(_load_delivery(spark, folder).cells())


# Prices


def price_monthly_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each series' daily prices into monthly bars."""
    return prices.aggregate_monthly_bars(_load_daily_prices(spark, folder))


def price_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each series' daily growth, 20-day moving average and ratio to its running maximum."""
    return prices.compute_indicators(_load_daily_prices(spark, folder))
