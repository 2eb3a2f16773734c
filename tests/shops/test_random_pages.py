"""Compare the Spark jobs with the reference crawler on randomly generated shop pages."""

import random

import pytest

from tablemill.plans.shops import queries
from tablemill.plans.shops.pages import FETCH_SCHEMA
from tests.shops.crawler import Crawler
from tests.support import assert_rows_equal, utc_timestamp, write_parquet

CONTAINERS = [
    "div",
    'div class="a product_main"',
    "div class=Product_Main",
    "section id=product_gallery",
    "div id='product_description'",
    "section class=product_main",
]
LEAVES = [
    "<h1>{text}</h1>",
    "<P>{text}</P>",
    '<p class="star-rating {word}"></p>',
    '<p class=" {word}\tstar-rating"></p>',
    "<img>",
    '<img src="../{word}.jpg"/>',
    "<th>UPC</th>",
    "<th><b>Avail</b>ability</th>",
    "<th>upc</th>",
    "<td>{text}</td>",
    "<!-- <td>no</td> -->",
    "{text}",
    '<h3><span><a href="{page}.html">x</a></span><a>y</a></h3>',
    '<ul><li class="next"><a href="{page}.html">x</a></li></ul>',
    '<ul><li class="nextpage"><a href="{page}.html">x</a></li></ul>',
]
TEXTS = ["", " a ", "12 &lt; 345", "<i>é</i>&#x1F600;", "line\r\nbreak"]
NUM_PAGES = 300


def generate_random_html(rng, max_depth):
    if max_depth and rng.random() < 0.4:
        start_tag = rng.choice(CONTAINERS)
        inner_html = "".join(
            generate_random_html(rng, max_depth - 1) for _ in range(rng.randrange(7))
        )
        return f"<{start_tag}>{inner_html}</{start_tag.split()[0]}>"
    rating_word = rng.choice(["One", "Five", "two", ""])
    return rng.choice(LEAVES).format(
        text=rng.choice(TEXTS), word=rating_word, page=rng.randrange(NUM_PAGES + 9)
    )


@pytest.fixture(scope="module")
def site(tmp_path_factory):
    rng = random.Random(3)
    home_url = "https://shop.example/"
    pages = {
        f"{home_url}category/books/{n}.html": "".join(
            generate_random_html(rng, 3) for _ in range(12)
        )
        for n in range(NUM_PAGES)
    }
    pages[home_url] = "".join(
        f'<a href="/category/books/{n}.html">{n}</a>' for n in range(20)
    )
    folder = tmp_path_factory.mktemp("site")
    fetches = [
        (n, url, utc_timestamp(), 200, html)
        for n, (url, html) in enumerate(pages.items())
    ]
    write_parquet(folder / "site_pages.parquet", FETCH_SCHEMA, fetches)
    return str(folder)


@pytest.mark.parametrize("job", [queries.book_fields, queries.book_labeled_cells])
def test_book_extraction_matches_reference_crawler(spark, site, job):
    result_df = job(spark, site)
    books = Crawler(site).books
    assert len(books) > NUM_PAGES / 2
    assert_rows_equal(
        result_df,
        [(url, *map(book.get, result_df.columns[1:])) for url, book in books.items()],
    )
