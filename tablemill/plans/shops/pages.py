"""Read the table of crawled pages. Jobs join to it by URL instead of making HTTP requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.operators.ranking import first_per_key
from tablemill.sources.tables import read_table

FETCH_SCHEMA = (
    "fetch_id bigint, url string, fetched_at timestamp, http_status int, html string"
)


def read_fetches(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "site_pages", FETCH_SCHEMA)


def is_successful_fetch() -> Column:
    """Return whether a fetch has HTTP status 200 and non-null HTML. The result is never null."""
    return F.col("http_status").eqNullSafe(200) & F.col("html").isNotNull()


def get_latest_pages(fetches: DataFrame) -> DataFrame:
    """Return `url` and `html` of the latest successful fetch per URL. Only these need parsing."""
    newest_first = [F.desc("fetched_at"), F.desc("fetch_id")]
    return first_per_key(
        fetches.filter(is_successful_fetch()), ["url"], newest_first
    ).select("url", "html")
