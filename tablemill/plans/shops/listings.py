"""Traverse a shop's links from its home page through paginated category listings to the items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemill.functions.text import strip_whitespace
from tablemill.functions.urls import is_home_page
from tablemill.operators.joins import skew_aware_join
from tablemill.operators.markup import ElementSelector, ExtractionRule, extract_elements
from tablemill.operators.reshape import explode_with_position
from tablemill.operators.traversal import traverse_chains
from tablemill.sources.scratch import materialize

LISTING_PATH = "/category/books/"

NAVIGATION_SELECTORS = {
    "links": ExtractionRule(
        ElementSelector(having="href"), text=True, link="href", where="is_home"
    ),
    "item_links": ExtractionRule(
        ElementSelector(("a",), having="href", inside=ElementSelector(("h3",))),
        link="href",
    ),
    "next_links": ExtractionRule(
        ElementSelector(
            ("a",), having="href", inside=ElementSelector(("li",), css_class="next")
        ),
        link="href",
    ),
}


def select_navigation_elements(
    pages: DataFrame, **extra_rules: ExtractionRule
) -> DataFrame:
    """Extract the matches for `NAVIGATION_SELECTORS` and `extra_rules` in one pass over the HTML."""
    flagged_pages = pages.withColumn("is_home", is_home_page(F.col("url")))
    return extract_elements(flagged_pages, NAVIGATION_SELECTORS | extra_rules)


def navigation_columns() -> list[Column]:
    """Derive `categories` (home pages only), `items` and `next` from `NAVIGATION_SELECTORS` matches."""
    categories = F.filter(
        "links", lambda element: element["link"].contains(LISTING_PATH)
    )
    return [
        F.when(F.col("is_home"), categories).alias("categories"),
        F.col("item_links.target").alias("items"),
        F.get("next_links.target", 0).alias("next"),
    ]


def read_navigation(pages: DataFrame) -> DataFrame:
    """Return `url` and `navigation_columns`, skipping pages that cannot match before tokenizing."""
    may_have_navigation = is_home_page(F.col("url")) | F.col("html").rlike(
        r"(?i)<(?:h3|li)\b"
    )
    return select_navigation_elements(pages.filter(may_have_navigation)).select(
        "url", *navigation_columns()
    )


def extract_category_links(navigation: DataFrame) -> DataFrame:
    """Return `home_url`, `category` and the `url` of the category's first listing page.

    If a home page has several links with the same label, the last one is used.
    """
    home_pages = navigation.withColumnRenamed("url", "home_url")
    return (
        explode_with_position(
            home_pages, ["home_url"], F.col("categories"), "element", "link_no"
        )
        .groupBy("home_url", strip_whitespace(F.col("element.text")).alias("category"))
        .agg(F.max_by("element.target", "link_no").alias("url"))
    )


def extract_listing_links(navigation: DataFrame) -> DataFrame:
    """Return each listing's outgoing links: `url`, `kind` (item or next), `link_no` and `target`."""
    targets_by_kind = F.create_map(
        F.lit("item"), "items", F.lit("next"), F.array_compact(F.array("next"))
    )
    exploded = navigation.select(
        "url", F.explode(targets_by_kind).alias("kind", "targets")
    )
    return explode_with_position(
        exploded, ["url", "kind"], F.col("targets"), "target", "link_no"
    )


def collect_listed_items(navigation: DataFrame) -> DataFrame:
    """Return `home_url`, `category`, `page_no`, `link_no` and `item_url` across all listing pages.

    Only the narrow table of next-page links is traversed, for all categories at once; items are
    joined afterwards. `navigation` is read several times, so it should be materialized.
    """
    categories = materialize(extract_category_links(navigation)).withColumnRenamed(
        "url", "start"
    )
    next_links = navigation.select("url", "next").toDF("source", "target").dropna()
    page_chains = traverse_chains(categories.select("start").distinct(), next_links)
    pages = skew_aware_join(page_chains, categories, "start", "inner").withColumn(
        "page_no", F.col("steps") + 1
    )
    items = navigation.select(F.col("url").alias("node"), "items")
    return explode_with_position(
        skew_aware_join(pages, items, "node", "inner"),
        ["home_url", "category", "page_no"],
        F.col("items"),
        "item_url",
        "link_no",
    )
