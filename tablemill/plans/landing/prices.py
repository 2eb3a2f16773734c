"""Load price files with a declared schema, deduplicate by series and day, and compute metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablemill.concurrency import in_parallel
from tablemill.functions.dates import parse_date
from tablemill.functions.numbers import exact_sum
from tablemill.operators.joins import skew_aware_join
from tablemill.plans.landing import delivery
from tablemill.plans.landing.delivery import VALUE_FIELDS, Delivery
from tablemill.plans.landing.layouts import INTEGER, REAL, TEXT
from tablemill.sources.keyed import KeyedTable
from tablemill.sources.scratch import materialize
from tablemill.sources.store import Release, TableStore

# The columns a price file must have, in order, mapped to their types and output names.
PRICE_COLUMNS = {
    "Date": (TEXT, "date_text"),
    "Open": (REAL, "open_price"),
    "High": (REAL, "high_price"),
    "Low": (REAL, "low_price"),
    "Close": (REAL, "close_price"),
    "Adj_Close": (REAL, "adj_close"),
    "Volume": (INTEGER, "volume"),
}
MEASURES = [name for column_type, name in PRICE_COLUMNS.values() if column_type != TEXT]

PRICES, PRICE_ERRORS = "prices", "prices_error"
UNDATED = "undated_prices"
APPLIED_FILES = "applied_files"

_LINEAGE_COLUMNS = ["file_id", "source_row_id", "date_loaded"]

# Prefilter: only parse files with a line containing "volume", possibly split by quote characters.
_VOLUME_PATTERN = "(?i)" + r"\W*+".join("volume")


def select_price_files(files: DataFrame, lines: DataFrame) -> Delivery:
    """Select the files that match the price schema, and override their inferred types."""
    candidate_ids = (
        lines.filter(F.col("line_text").rlike(_VOLUME_PATTERN))
        .select("file_id")
        .distinct()
    )
    candidates = Delivery.profile(
        materialize(files.join(candidate_ids, "file_id")), lines
    )
    price_files = candidates.only(
        candidates.files.filter(F.col("names") == F.lit(list(PRICE_COLUMNS)))
    )
    return price_files.with_types(
        {column: column_type for column, (column_type, _) in PRICE_COLUMNS.items()}
    )


def _typed_columns() -> dict[str, Column]:
    return {
        name: F.when(
            delivery.is_valid_record(),
            F.get("values", index)[VALUE_FIELDS[column_type]],
        )
        for index, (column_type, name) in enumerate(PRICE_COLUMNS.values())
    }


def extract_price_rows(price_files: Delivery) -> DataFrame:
    """Return valid, typed rows from `select_price_files`, with lineage, series and landing time."""
    typed_columns = _typed_columns()
    valid_records = (
        price_files.checked_records()
        .filter(delivery.is_valid_record())
        .withColumns(typed_columns)
    )
    return valid_records.select(
        *_LINEAGE_COLUMNS, *typed_columns, "table_name", "landed_at"
    )


def load_prices(price_files: Delivery, store: TableStore) -> Release:
    """Overwrite the price table and its error table with the records from `select_price_files`."""
    typed = _typed_columns()
    errors = delivery.error_columns()
    with store.change() as draft:
        draft.route(
            price_files.checked_records()
            .withColumns(typed | errors)
            .select(*_LINEAGE_COLUMNS, *typed, *errors),
            F.when(F.isnull(delivery.ERROR_MESSAGE_COLUMN), PRICES).otherwise(
                PRICE_ERRORS
            ),
            {
                PRICES: [*_LINEAGE_COLUMNS, *typed],
                PRICE_ERRORS: [*_LINEAGE_COLUMNS, *errors],
            },
        )
    return draft


def _merge_latest_per_day(rows: DataFrame) -> DataFrame:
    latest = F.max(F.struct("landed_at", "file_id", "source_row_id", *MEASURES))
    value_columns = [*MEASURES, "file_id", "source_row_id", "landed_at"]
    return rows.groupBy("table_name", "price_date").agg(
        *(latest[name].alias(name) for name in value_columns),
        F.sum("versions").alias("versions"),
    )


DAILY_PRICES = KeyedTable("daily_prices", _merge_latest_per_day)


def _parse_price_dates(prices: DataFrame) -> DataFrame:
    return (
        prices.withColumns(
            {"price_date": parse_date(F.col("date_text")), "versions": F.lit(1)}
        )
        .dropna(subset="price_date")
        .drop("date_text", "date_loaded")
    )


def get_daily_prices(prices: DataFrame) -> DataFrame:
    """Return the latest `extract_price_rows` row per series and day, with a count of versions."""
    return _merge_latest_per_day(_parse_price_dates(prices))


def upsert_prices(prices: DataFrame, store: TableStore) -> Release:
    """Upsert `extract_price_rows` output into the daily table, and quarantine undated rows.

    `prices` must contain whole files. The store tracks which files have been applied, so the
    upsert is idempotent and files may arrive in any order.
    """
    with store.change() as draft:
        if APPLIED_FILES in draft:
            prices = skew_aware_join(
                prices, draft.read(APPLIED_FILES), "file_id", "left_anti"
            )
        undated = prices.filter(parse_date(F.col("date_text")).isNull())
        writes = {
            DAILY_PRICES.name: lambda: DAILY_PRICES.upsert(
                draft, _parse_price_dates(prices)
            ),
            UNDATED: lambda: draft.append(UNDATED, undated),
            APPLIED_FILES: lambda: draft.append(
                APPLIED_FILES, prices.select("file_id").distinct()
            ),
        }
        in_parallel(store.spark, writes)
    return draft


def aggregate_monthly_bars(daily_prices: DataFrame) -> DataFrame:
    """Aggregate daily prices into one OHLCV bar per series and calendar month, ignoring nulls."""

    def date_if_not_null(price_column: str) -> Column:
        return F.when(F.col(price_column).isNotNull(), F.col("price_date"))

    return daily_prices.groupBy(
        "table_name", F.trunc("price_date", "month").alias("month_start")
    ).agg(
        F.count("*").alias("day_count"),
        F.min_by("open_price", date_if_not_null("open_price")).alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("close_price", date_if_not_null("close_price")).alias("close_price"),
        F.max_by("adj_close", date_if_not_null("adj_close")).alias("adj_close"),
        exact_sum(F.col("volume")).alias("volume"),
    )


def compute_indicators(daily_prices: DataFrame, days: int = 20) -> DataFrame:
    """Compute growth, a moving average over `days` rows, and the ratio to the running maximum.

    A series has at most one row per calendar day, which bounds the size of its window partition
    regardless of how many records were delivered.
    """
    price = F.col("adj_close")
    series_window = Window.partitionBy("table_name").orderBy("price_date")
    moving_average = F.avg(price).over(
        series_window.rowsBetween(1 - days, Window.currentRow)
    )
    return daily_prices.filter(price > 0).select(
        "table_name",
        "price_date",
        price,
        (price / F.lag(price).over(series_window)).alias("growth"),
        F.when(F.row_number().over(series_window) >= days, moving_average).alias(
            f"mean_{days}"
        ),
        (price / F.max(price).over(series_window)).alias("share_of_peak"),
    )
