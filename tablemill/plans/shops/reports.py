"""Reports on stock, prices and categories across shops and crawls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemill.functions.numbers import exact_sum
from tablemill.functions.text import words
from tablemill.functions.urls import host
from tablemill.operators.joins import skew_aware_join
from tablemill.operators.learning import classify_naive_bayes
from tablemill.operators.ordering import with_lag_and_lead
from tablemill.plans.shops.books import parse_prices, read_books
from tablemill.plans.shops.catalogue import CATALOGUE_COLUMNS, Shops
from tablemill.plans.shops.pages import is_successful_fetch

# Catalogue columns extracted from a book's detail page.
BOOK_FIELDS = [name for name in CATALOGUE_COLUMNS if name not in ("category", "url")]

# Longer digit sequences in the availability text are not treated as inventory counts.
MAX_INVENTORY_DIGITS = 6

# Books whose UPC matches this pattern are held out of training, consistently across shops.
_HOLDOUT_UPC_PATTERN = r"[012]\z"


def summarize_stock(shops: Shops) -> DataFrame:
    """Aggregate books, units, ratings, prices and stock value per shop, category and currency."""
    listed_items = shops.items.select(
        "home_url", "category", F.col("item_url").alias("url")
    ).distinct()
    is_valid_inventory = F.length("inventory") <= MAX_INVENTORY_DIGITS
    units = F.when(is_valid_inventory, F.col("inventory").try_cast("bigint")).otherwise(
        0
    )
    return (
        skew_aware_join(listed_items, parse_prices(shops.books), "url", "inner")
        .groupBy("home_url", "category", "currency")
        .agg(
            F.count("*").alias("books"),
            F.sum(units).alias("units"),
            F.avg("rating").alias("mean_rating"),
            F.avg("cents").alias("mean_price_cents"),
            exact_sum(F.col("cents") * units).alias("stock_value_cents"),
        )
    )


def count_catalogue_gaps(shops: Shops) -> DataFrame:
    """Count, per shop, the listed books with no detail page and the pages missing each field."""
    listed_items = shops.items.select(
        "home_url", F.col("item_url").alias("url")
    ).distinct()
    has_page = F.isnotnull("has_page")
    return (
        skew_aware_join(
            listed_items, shops.books.withColumn("has_page", F.lit(True)), "url"
        )
        .groupBy("home_url")
        .agg(
            F.count("*").alias("books"),
            F.count_if(~has_page).alias("no_page"),
            *(
                F.count_if(has_page & F.isnull(name)).alias(f"no_{name}")
                for name in BOOK_FIELDS
            ),
        )
    )


def compare_offers(books: DataFrame) -> DataFrame:
    """Return the price range and cheapest offer for each product sold by multiple shops."""
    return (
        parse_prices(books.filter(F.col("upc") != ""))
        .groupBy("upc", "currency")
        .agg(
            F.count_distinct(host(F.col("url"))).alias("shops"),
            F.min("cents").alias("lowest_cents"),
            F.max("cents").alias("highest_cents"),
            F.min_by("url", F.struct("cents", "url")).alias("cheapest_url"),
        )
        .filter(F.col("shops") > 1)
    )


def detect_price_changes(fetches: DataFrame) -> DataFrame:
    """Return the fetches in which a book's price or inventory differs from its previous fetch."""
    offer_columns = ["price", "inventory"]
    snapshots = read_books(fetches.filter(is_successful_fetch())).select(
        "fetch_id", "url", "fetched_at", *offer_columns
    )
    return (
        with_lag_and_lead(
            snapshots.distinct(), ["url"], ["fetched_at", "fetch_id"], offer_columns
        )
        .filter(F.col("previous") != F.struct(*offer_columns))
        .select(
            "fetch_id",
            "url",
            "fetched_at",
            F.col("previous.price").alias("old_price"),
            F.col("price").alias("new_price"),
            F.col("previous.inventory").alias("old_inventory"),
            F.col("inventory").alias("new_inventory"),
        )
    )


def predict_categories(shops: Shops) -> DataFrame:
    """Classify holdout books and books without a unique category by title and description."""
    unambiguous_labels = (
        shops.items.groupBy(F.col("item_url").alias("url"))
        .agg(F.min("category").alias("actual"), F.max("category").alias("other"))
        .filter(F.col("actual") == F.col("other"))
    )
    upc = F.col("upc")
    is_training = (
        F.col("actual").isNotNull() & upc.isNotNull() & ~upc.rlike(_HOLDOUT_UPC_PATTERN)
    )
    examples = shops.books.join(unambiguous_labels, "url", "left").select(
        "url",
        "actual",
        F.array_distinct(words(F.concat_ws(" ", "title", "description"))).alias(
            "tokens"
        ),
        is_training.alias("is_training"),
    )
    return (
        classify_naive_bayes(examples)
        .select("url", "actual", "predicted")
        .toDF("url", "actual_category", "predicted_category")
    )
