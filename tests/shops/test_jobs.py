import csv
import io
from collections import Counter, defaultdict
from itertools import pairwise
from statistics import fmean

import pytest

from tablemill.plans.shops import queries, reports
from tests.shops.crawler import Crawler, parse_price
from tests.support import assert_rows_equal, collect_sorted_rows


@pytest.fixture(scope="module")
def crawl(folder):
    return Crawler(folder)


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def test_listing_links(spark, folder, crawl):
    listings = [page for url, page in crawl.pages.items() if "/category/books/" in url]
    item_links = [
        (page.url, "item", *link)
        for page in listings
        for link in enumerate(page.items(), 1)
    ]
    next_page_links = [
        (page.url, "next", 1, page.next()) for page in listings if page.next()
    ]
    assert_rows_equal(
        queries.listing_links(spark, folder), item_links + next_page_links
    )


@pytest.mark.parametrize("job", [queries.book_fields, queries.book_labeled_cells])
def test_book_pages(spark, folder, crawl, job):
    result_df = job(spark, folder)
    assert_rows_equal(
        result_df,
        [
            (url, *map(book.get, result_df.columns[1:]))
            for url, book in crawl.books.items()
        ],
    )


def test_category_stock_summary(spark, folder, crawl):
    listed_books = {
        (home_url, category, url)
        for home_url, category, *_, url in crawl.items()
        if url in crawl.books
    }
    grouped_books = group_by_key(
        ((home_url, category, parse_price(book)[0]), book)
        for home_url, category, url in listed_books
        if parse_price(book := crawl.books[url])
    )
    expected = []
    for group_key, books in grouped_books.items():
        units = [
            int(b["inventory"]) if 0 < len(b["inventory"] or "") <= 6 else 0
            for b in books
        ]
        ratings = [book["rating"] for book in books if book["rating"]]
        prices_cents = [parse_price(book)[1] for book in books]
        stock_value = sum(
            price * quantity for price, quantity in zip(prices_cents, units)
        )
        means = fmean(ratings) if ratings else None, fmean(prices_cents)
        expected.append((*group_key, len(books), sum(units), *means, stock_value))
    assert_rows_equal(queries.category_stock_summary(spark, folder), expected)


def test_catalogue_gaps(spark, folder, crawl):
    expected = []
    for home_url, urls in group_by_key(
        {(home_url, url) for home_url, *_, url in crawl.items()}
    ).items():
        books = [crawl.books[url] for url in urls if url in crawl.books]
        null_counts = (
            sum(book[field] is None for book in books) for field in reports.BOOK_FIELDS
        )
        expected.append((home_url, len(urls), len(urls) - len(books), *null_counts))
    assert_rows_equal(queries.catalogue_gaps(spark, folder), expected)


def test_book_offer_comparison(spark, folder, crawl):
    offers_by_product = group_by_key(
        ((book["upc"], parse_price(book)[0]), (parse_price(book)[1], url))
        for url, book in crawl.books.items()
        if book["upc"] and parse_price(book)
    )
    expected = [
        (*product_key, num_shops, min(offers)[0], max(offers)[0], min(offers)[1])
        for product_key, offers in offers_by_product.items()
        if (num_shops := len({url.split("/")[2] for _, url in offers})) > 1
    ]
    assert_rows_equal(queries.book_offer_comparison(spark, folder), expected)


def test_book_price_changes(spark, folder, crawl):
    expected = [
        (
            current["fetch_id"],
            url,
            current["fetched_at"],
            previous["price"],
            current["price"],
            previous["inventory"],
            current["inventory"],
        )
        for url, fetches in group_by_key(
            (book["url"], book) for book in crawl.book_fetches
        ).items()
        for previous, current in pairwise(fetches)
        if (previous["price"], previous["inventory"])
        != (current["price"], current["inventory"])
    ]
    assert_rows_equal(queries.book_price_changes(spark, folder), expected)


def test_category_prediction_beats_majority_baseline_on_holdout(spark, data_dir):
    large_data_dir = str(data_dir / "sf0.1")
    crawler = Crawler(large_data_dir)
    categories_by_url = group_by_key(
        {(url, category) for _, category, *_, url in crawler.items()}
    )
    labels = {
        url: categories_by_url[url][0] if len(categories_by_url[url]) == 1 else None
        for url in crawler.books
    }
    training_urls = {
        url
        for url, book in crawler.books.items()
        if labels[url] and (book["upc"] or "0")[-1] not in "012"
    }
    predictions = collect_sorted_rows(
        queries.book_category_prediction(spark, large_data_dir)
    )
    assert [row[:2] for row in predictions] == sorted(
        item for item in labels.items() if item[0] not in training_urls
    )

    (majority_class, _), *_ = Counter(
        labels[url] for url in training_urls
    ).most_common()
    accuracy_gains = [
        (predicted == actual) - (majority_class == actual)
        for _, actual, predicted in predictions
        if actual
    ]
    assert fmean(accuracy_gains) >= 0.25
