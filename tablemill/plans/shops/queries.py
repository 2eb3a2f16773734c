"""Entry points for the page jobs, which run on a folder containing the `site_pages` input table.

Jobs that write tables take a `target` folder. If it is omitted, they publish to a scratch folder,
which is useful for trial runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tablemill.plans.films.staging import DUMPS
from tablemill.plans.shops import catalogue, listings, reports
from tablemill.plans.shops.books import read_books
from tablemill.plans.shops.catalogue import Shops
from tablemill.plans.shops.pages import get_latest_pages, read_fetches
from tablemill.sources.tables import read_table


def _load_pages(spark: SparkSession, folder: str) -> DataFrame:
    return get_latest_pages(read_fetches(spark, folder))


# Links


def listing_links(spark: SparkSession, folder: str) -> DataFrame:
    """Return the item links and next-page link of every listing page."""
    pages = _load_pages(spark, folder).filter(
        F.col("url").contains(listings.LISTING_PATH)
    )
    return listings.extract_listing_links(listings.read_navigation(pages))


# Books


def book_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Return the title, description, cover image URL and star rating of every book page."""
    fields = "title", "description", "image_url", "rating_word", "rating"
    return read_books(_load_pages(spark, folder)).select("url", *fields)


def book_labeled_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Return the UPC, price and stock from the HTML table on every book page."""
    fields = "upc", "price", "availability", "inventory"
    return read_books(_load_pages(spark, folder)).select("url", *fields)


# Reports


def category_stock_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize book counts, ratings, prices and stock value per shop and category."""
    return reports.summarize_stock(Shops.read(read_fetches(spark, folder)))


def catalogue_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing pages and fields per shop, which indicate a failed crawl or changed markup."""
    return reports.count_catalogue_gaps(Shops.read(read_fetches(spark, folder)))


def book_offer_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cheapest offer for each book sold by multiple shops."""
    return reports.compare_offers(read_books(_load_pages(spark, folder)))


def book_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each book's price and stock changes between consecutive crawls."""
    return reports.detect_price_changes(read_fetches(spark, folder))


def book_category_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Predict categories for books without a unique one, and for holdout books beside the actual."""
    return reports.predict_categories(Shops.read(read_fetches(spark, folder)))
