"""Build the book catalogue by joining listed items to their detail pages, and export it as CSV."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.functions.text import truncate_text
from tablemill.operators.joins import skew_aware_join
from tablemill.plans.landing.records import split_records
from tablemill.plans.shops import books, listings
from tablemill.plans.shops.pages import get_latest_pages
from tablemill.sources import scratch
from tablemill.sources.csv_sink import write_csv
from tablemill.sources.lines import read_lines
from tablemill.sources.store import Release, TableStore

CATALOGUE_COLUMNS = [
    "title",
    "image_url",
    "rating",
    "upc",
    "price",
    "inventory",
    "category",
    "url",
    "description",
]
DESCRIPTION_LENGTH = 200

CATALOGUE = "catalogue"
CATALOGUE_CSV = "catalogue_csv"


@dataclass(frozen=True)
class Shops:
    """Parsed shop data: `items` from category listings and `books` from all detail pages."""

    items: DataFrame
    books: DataFrame

    @classmethod
    def read(cls, fetches: DataFrame) -> Shops:
        """Parse the latest version of each page, extracting links and book fields in one pass."""
        book = F.when(books.is_detail_page(), F.struct(*books.book_columns()))
        elements = listings.select_navigation_elements(
            get_latest_pages(fetches), **books.DETAIL_SELECTORS
        )
        parsed = scratch.materialize(
            elements.select("url", *listings.navigation_columns(), book.alias("book"))
        )
        details = parsed.dropna(subset="book").select("url", "book.*")
        return cls(listings.collect_listed_items(parsed), details)


def join_items_to_books(shops: Shops) -> DataFrame:
    """Left join items to books, one row per item link.

    Items without a detail page get null book fields and an empty description.
    """
    listed_items = shops.items.select("category", F.col("item_url").alias("url"))
    description = truncate_text(F.col("description"), DESCRIPTION_LENGTH)
    joined = skew_aware_join(
        listed_items, shops.books.withColumn("description", description), "url"
    )
    return joined.fillna({"description": ""}).select(*CATALOGUE_COLUMNS)


def build_catalogue(fetches: DataFrame, output: str) -> Release:
    """Overwrite the catalogue at `output`, both as a typed table and as a directory of CSV files.

    Use `paths(CATALOGUE_CSV)` on the returned release to locate the CSV directory.
    """
    store = TableStore(fetches.sparkSession, output)
    with scratch.scope(store.spark), store.change() as draft:
        draft.replace(CATALOGUE, join_items_to_books(Shops.read(fetches)))
        draft.replace(CATALOGUE_CSV, draft.read(CATALOGUE), writer=write_csv)
    return draft


def read_exported_records(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read a CSV export and return each record's `url`, `category` and raw text."""
    lines = read_lines(spark, paths, line_end="\n", skip_header=True)
    lines = lines.withColumnRenamed("path", "file_id")
    csv_dialect = {"field_delimiter": F.lit(","), "quote_mark": F.lit('"')}
    records = split_records(
        lines, lines.select("file_id").distinct().withColumns(csv_dialect)
    )
    fields = (
        F.get("cells", CATALOGUE_COLUMNS.index(name)).alias(name)
        for name in ("url", "category")
    )
    return records.select(*fields, "record_text")
