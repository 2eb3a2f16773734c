"""Small edge-case input tables. All data, including the malformed records, is synthetic."""

from __future__ import annotations

import random
from pathlib import Path

from tablemill.plans.films.feed import FEED_SCHEMA
from tablemill.plans.films.staging import DUMPS, TITLE_BASICS
from tablemill.plans.landing.delivery import FILES_SCHEMA, LINES_SCHEMA
from tablemill.plans.shops.pages import FETCH_SCHEMA
from tests.support import utc_timestamp, write_parquet

NULL_MARKER = "\\N"

BASICS = [
    (
        "tt0000001",
        "movie",
        '"Open quote',
        NULL_MARKER,
        "0",
        "1999",
        NULL_MARKER,
        "90",
        "Drama,Drama,Crime",
    ),
    ("tt2", "movie", "Flagged", "x", NULL_MARKER, "2001", NULL_MARKER, "80", "Lost"),
    (
        "tt02",
        "tvSeries",
        "Second try",
        "x",
        "1",
        NULL_MARKER,
        "2004",
        "90 min",
        NULL_MARKER,
    ),
    ("tt1", "short", "Repeated key", "x", "0", "1950", NULL_MARKER, "5", "Lost"),
    (
        "tt0000001",
        "movie",
        '"Open quote',
        NULL_MARKER,
        "0",
        "1999",
        NULL_MARKER,
        "90",
        "Drama,Drama,Crime",
    ),
    ("tt10 ", NULL_MARKER, "Émile 🎬", "", "0", "19??", "", " 45 ", "A,B,,C,\\N,D, D"),
    ("xx3", "", "Any prefix", "x", None, "-5", NULL_MARKER, "7", "Drama"),
    ("tt4",),
    ("tt5x", "movie", "Bad key", "x", "2"),
    ("", "movie"),
    ("tt99999999999999999999", "movie", "Too large", "x", "0"),
    ("tt6", "movie", "Tie", "x", "0", "1990", NULL_MARKER, NULL_MARKER, "Crime,😀,～"),
    ("tt7", "tvEpisode", "Pilot", "x", "0", "+2000", NULL_MARKER, "30", "drama"),
    ("tt8", "tvEpisode", "Next", "x", "0", "2000.0", NULL_MARKER, "50", ""),
]
NEXT_BASICS = [
    (
        "tt1",
        "movie",
        '"Open quote',
        NULL_MARKER,
        "0",
        "01999",
        NULL_MARKER,
        "90",
        "Drama,Drama,Crime",
    ),
    (
        "tt2",
        "tvSeries",
        "Second try",
        "x",
        "1",
        NULL_MARKER,
        "2004",
        "90 min",
        NULL_MARKER,
    ),
    (
        "tt3",
        "podcast",
        "Any prefix",
        "x",
        None,
        "-5",
        NULL_MARKER,
        None,
        "Drama,Ballet",
    ),
    ("tt4",),
    ("tt9", "movie", "New", "x", "0", "2024", NULL_MARKER, "100", "Zoo,Crime"),
]
NAMES = [
    (
        "nm1",
        "Ann",
        "1950",
        NULL_MARKER,
        "director,writer,director,editor",
        "tt1,tt2,tt1,tt4,tt5",
    ),
    ("nm2", NULL_MARKER, NULL_MARKER, "19x", ",writer,\\N,actor", "\\N,,ttx,tt77,tt6"),
    ("nm3",),
    ("nm4", "", "", "", NULL_MARKER, NULL_MARKER),
    ("nm04", "Loses its key", "1900", NULL_MARKER, "stunts", "tt1"),
    ("nm5", "Ann", "1980", "1970", "actor", ""),
    ("nm", "No number"),
]
PRINCIPALS = [
    ("tt1", "10", "nm5", "actor", NULL_MARKER, '["Ann, the Pilot","Bo"]'),
    (
        "tt1",
        "2",
        "nm5",
        "actor",
        NULL_MARKER,
        '["The \\"Kid\\"","a|b","","\\u00e9\\ud83d\\ude00"]',
    ),
    ("tt1", "02", "nm4", "actor", NULL_MARKER, '["Loses its key"]'),
    ("tt1", "3", "nm1", "writer", "script", NULL_MARKER),
    ("tt1", "4", "nm1", "writer", "The Script by", "[]"),
    ("tt1", "5", "nm1", "director", "", ""),
    ("tt2", "1", NULL_MARKER, "actress", NULL_MARKER, '["Nobody"]'),
    ("tt2", "2", "nm5", "actor", NULL_MARKER, '["Cut off'),
    ("tt2", "3", "nm2", "self", "by", "[1,2]"),
    ("tt2", "4", "nm2", "self", "Scénario", "['single']"),
    ("tt2", "5", "nm2", "self", "scenario", '["a"] and more'),
    ("tt2", "6", "nm2", "self", "story, script", ' [ "spaced" , "out" ] '),
    ("tt2", "7", "nm2", "self", "script & story", '["a",null]'),
    ("tt3", "1", "nm5", "actress", NULL_MARKER, '["Bo"]'),
    ("tt3", "2", "nm99"),
    ("tt2", "9", "nm2", "self", NULL_MARKER, '[","]'),
    *(
        (f"tt{title}", "1", "nm50", "actor", NULL_MARKER, '["Bo"]')
        for title in (7, 8, 30)
    ),
    *(
        (f"tt{title}", "2", "nm50", "writer", NULL_MARKER, '["Al"]')
        for title in (6, 7, 8, 30, 31)
    ),
    ("tt31", "1", "nm51", "self", NULL_MARKER, NULL_MARKER),
    ("tt3", "x", "nm5", "actor", NULL_MARKER, NULL_MARKER),
    ("tt3",),
    ("tt77", "1", "nm6", NULL_MARKER, NULL_MARKER, NULL_MARKER),
    *(
        (f"tt{title}", "8", "nm1", "actor", NULL_MARKER, NULL_MARKER)
        for title in (1, 2, 3)
    ),
    *(
        (f"tt{title}", f"{n}", f"nm{n}", "actor", NULL_MARKER, NULL_MARKER)
        for title in range(20, 25)
        for n in (7, 8)
    ),
    *(
        (f"tt{title}", "9", "nm9", "actor", NULL_MARKER, NULL_MARKER)
        for title in range(21, 28)
    ),
]
CREW = [
    ("tt1", "nm1", "nm2,nm3,nm2"),
    ("tt2", "nm1,nm2,nm01", NULL_MARKER),
    ("tt3", "nm1,,bad,nm98", ""),
    ("tt4",),
    ("tt78", "nm3", "nm3"),
]
EPISODES = [
    ("tt7", "tt2", "1", "1"),
    ("tt8", "tt2", "1", "1"),
    ("tt6", "tt2", "1", "5"),
    ("tt30", "tt2", "1", "6"),
    ("tt31", "tt2", NULL_MARKER, NULL_MARKER),
    ("tt32", "tt2", "0", "2b"),
    ("tt33", NULL_MARKER, "1", "1"),
    ("tt34",),
    ("tt35", "tt79", "2", "-1"),
    ("tt36", "tt79", "2", "1"),
]
RATINGS = [
    ("tt1", "6.449", "100"),
    ("tt2", "6,4", "1,204"),
    ("tt3", "7", "0"),
    ("tt6", "6.35", "100"),
    ("tt7", ".64e1", NULL_MARKER),
    ("tt8", "nan", "99999999999999999999"),
    ("tt10", "-0.25", "150"),
    ("tt80", "8.0", "500"),
]
AKAS = [
    ("tt1", "1", '"Open quote', "US", NULL_MARKER, "original", NULL_MARKER, "1"),
    ("tt1", "2", "Zitat", "DE", "de", "display", " short\x02title ", "0"),
    ("tt1", "3", "Zitat", "DE", "de", "display", "short title", "0"),
    ("tt1", "4", "Anfang", "DE", NULL_MARKER, "dvd\x02tv\x02video", NULL_MARKER, "0"),
    ("tt1", "5", '"Open quote', "GB", "", "dvd ", "", "0"),
    ("tt1", "6", "Flagged", "FR", "fr", NULL_MARKER, NULL_MARKER, NULL_MARKER),
    ("tt1", "7", "Twice", "FR", "fr", "tv\x02tv", NULL_MARKER, "0"),
    ("tt10", "1", "😀", "JP", "ja", "\x02tv", NULL_MARKER, "0"),
    ("tt10", "2", "～", "JP", "ja", "tv\x02", NULL_MARKER, "0"),
    ("tt2", "1", "Cut off", "US"),
    ("tt2", "2"),
    ("tt81", "1", "Unknown", "US", NULL_MARKER, "tv\x02display", NULL_MARKER, "0"),
]
FEED = [
    (1, "tt1", "6.4", "100", utc_timestamp(1), utc_timestamp(1, hours=1)),
    (2, "tt1", "6.40", "150", utc_timestamp(2), utc_timestamp(4)),
    (2, "tt1", "6.40", "150", utc_timestamp(2), utc_timestamp(4)),
    (3, "tt01", "6.45", "400", utc_timestamp(3), utc_timestamp(5, microseconds=1)),
    (4, "tt1", "6.4", "499", utc_timestamp(5), utc_timestamp(5)),
    (5, "tt1", "6.55", "190", utc_timestamp(3), utc_timestamp(6)),
    (6, "tt1", NULL_MARKER, "999", utc_timestamp(5), utc_timestamp(6)),
    (7, "tt6", "5", "400", utc_timestamp(1, hours=23), utc_timestamp(2)),
    (8, "tt6", "5", "499", utc_timestamp(2, hours=23), utc_timestamp(3)),
    (9, "tt6", "5.25", "10", utc_timestamp(3, hours=23), utc_timestamp(4)),
    (10, "tt82", "9", "1", utc_timestamp(1), utc_timestamp(1)),
    (11, None, "9", "1", utc_timestamp(1), utc_timestamp(1)),
]

PRICES_HEADER = "Date,Open,High,Low,Close,Adj Close,Volume\n"
CSV_FILES = [
    ("empty", 1, ""),
    ("empty", 0, "a,b\n1,2"),
    (
        "header only",
        0,
        '"adj. close";"unit-price";"NOTE";"note";"";"2nd  größe";"Note_2"',
    ),
    (None, 0, "1\t2.5\tx\n2\t3\ty\n3\n4\t5\tz\textra"),
    ("", 0, "\n\n'id'|'say'\n1|'it''s|here'\n\n2|'two\n\nlines'\n3|''\n"),
    ("names", 0, "member,town\nAnn,Ulm\nBernadette,Oslo"),
    ("codes", 0, "code\nAB\nCD"),
    (
        "whole-numbers",
        0,
        "n,m\n0,1\n12.0,1\n12.5,1\n NuLL ,1\n1+1,x\n,1\n2e3,007\nnan,1\n9223372036854775808,1\n"
        '9223372036854775807.0,1\n1.5,"1,234"\n1d,1',
    ),
    (
        "Whole Numbers",
        1,
        "m,k\n1.5,31.12.2024\n2,30.02.2024\n1e999,01.01.1600\n.5,01.01.2000",
    ),
    (
        "fund daily",
        0,
        PRICES_HEADER + "2024-01-30,1,2,0.5,1.5,1.5,310.0\n"
        "2024-01-31,null,2,1,NULL,0,9223372036854775807\n"
        '2024-02-01,1,"127,26",1,1,1,5\n2024-02-30,1,1,1,1,1,1\n2024-02-02,1,1,1,1,3,Low Volume\n'
        "2024-02-05,1,1,1,1,2,1\n2024-02-05,2,2,2,2,4,2",
    ),
    (
        "FUND-DAILY",
        0,
        PRICES_HEADER
        + "2024-01-30,x,1,1,1,1,1\n"
        + "".join(
            f"2024-02-{day:02d},1,{day},1,1,{day % 7 + 1},null\n"
            for day in range(5, 29)
        ),
    ),
]

SHOP_URL = "https://shop.example/"
CATEGORY_URL = f"{SHOP_URL}c/category/books/"


def build_listing_html(*items: str, more: str | None = None) -> str:
    links = "".join(
        f'<li><H3><A HREF="../../../{item}.html">{item}</A></H3>' for item in items
    )
    pager = f'<li class="wide next"><a name=top></a><a href="{more}">on</a><a href=x>no</a></li>'
    return f"<ol>{links}</ol><a href='/#top'>home</a><ul>{pager if more else ''}</ul>"


def book(
    title: str, upc: str, price: str, stock: str = "In stock (3)", stars: str = "Two"
) -> str:
    return (
        '<script>"<h1>no</h1>"</script><!-- <h1>no</h1> --><p class="star-rating Five"></p>'
        '<img src=logo.png><div id="product_gallery">'
        '<div><img src="../m/1.jpg?a=1&amp;b"></div></div>'
        f'<div class="half product_main"><h1>{title}</h1><p class="star-rating {stars}"></p></div>'
        f'<div id="product_description"><h2>About</h2></div> text <p> {title}, {"long é " * 40}</p>'
        f"<table><tr><td>before</td><th>UPC</th><th>x</th><td><b>{upc}</b></td></tr>"
        f"<tr><th>Price (excl. tax) </th><td>£0.01</td></tr>"
        f"<tr><th>Price (excl. tax)</th><td>{price}</td></tr>"
        f"<tr><th>Availability</th><td>{stock}</td></tr></table>"
    )


HOME_HTML = (
    '<a href="c/category/books/old/1.html">Loop</a>'
    '<a href="c/category/books/loop/1.html">&nbsp; <b>Lo</b>op\n</a>'
    '<a href="//shop.example/c/category/books/loop/2.html">Arts &amp; "Crafts"</a>'
    '<area href="/c/category/books/absent/1.html"><a href="/c/Category/Books/x">case</a>'
    '<a href="mailto:shop@shop.example">mail</a>'
)
MIRROR_HTML = (
    '<a href="d/title.akas.tsv.gz?v=1/2#x">a</a><link href="/name%20x.tsv.gz">'
    '<a href="./name%20x.tsv.gz">again</a><a href="a-tsv-gz">no</a><a href="A.TSV.GZ">no</a>'
)
FETCHES = [
    (SHOP_URL, 0, 200, HOME_HTML),
    (SHOP_URL, 1, 503, "Sorry"),
    (
        f"{CATEGORY_URL}loop/1.html",
        0,
        200,
        build_listing_html("one", "two", "one", more="2.html"),
    ),
    (
        f"{CATEGORY_URL}loop/2.html",
        0,
        200,
        build_listing_html("gone", "bare", more="/c/x/y/z/3.html"),
    ),
    (
        f"{SHOP_URL}c/x/y/z/3.html",
        0,
        200,
        build_listing_html("two", "failed", more=f"{CATEGORY_URL}loop/1.html"),
    ),
    (f"{SHOP_URL}c/one.html", 2, 200, book('#1 "A\\B",\r\nC', "u3", "&pound;1,020.50")),
    (f"{SHOP_URL}c/one.html", 0, 200, book("First print", "u3", "£9.00")),
    (f"{SHOP_URL}c/one.html", 1, 200, book("Same offer", "u3", "£9.00")),
    (f"{SHOP_URL}c/two.html", 0, 200, book("Tie", "u1", "£5.00")),
    (
        f"{SHOP_URL}c/two.html",
        0,
        200,
        book(" Two <i>2</i> ", "u1", "€7.25", "1234567 left", "Six"),
    ),
    (
        f"{SHOP_URL}c/bare.html",
        0,
        200,
        "<div class=product_main><table><tr><th>UPC</th></tr><td>x</td>",
    ),
    (f"{SHOP_URL}c/failed.html", 0, 404, "Not found"),
    (f"{SHOP_URL}c/failed.html", 1 / 48, None, None),
    (
        "http://other.example/unlinked.html",
        0,
        200,
        book("Copy", "u3", "£3.00", "Sold out"),
    ),
    ("https://mirror.example/", 0, 200, MIRROR_HTML),
    ("https://mirror.example/?page=2", 0.5, 200, MIRROR_HTML),
]
PAGES = [
    (
        1,
        "http://a.example/x/y?q#f",
        '<p><A Href=" s p ">a<br>&lt;</A><link href><a href="?">b</a>',
    ),
    (2, None, '<a href="http://b.example/">no base</a>'),
    (3, "no-scheme/page", "<a href='x'>x</a>"),
    (4, "http://a.example", None),
    (5, "http://a.example", '<a href="../é/./b/..">up</a><style><a href=no></style>'),
]


def write(folder: Path) -> str:
    """Write all tables to the folder as Parquet in random row order and return the folder path."""
    dump_rows = [PRINCIPALS, AKAS, NAMES, BASICS, CREW, EPISODES, RATINGS]
    tables = {
        dump.name: (dump.schema, _add_line_numbers(rows))
        for dump, rows in zip(DUMPS, dump_rows)
    }
    files = [
        (n, f"landing/{n}.csv", target, utc_timestamp(day, hours=23))
        for n, (target, day, _) in enumerate(CSV_FILES)
    ]
    lines_per_file = [text.split("\n") if text else [] for *_, text in CSV_FILES] + [
        ["not announced"]
    ]
    file_lines = [
        (n, *line)
        for n, lines in enumerate(lines_per_file)
        for line in _add_line_numbers(zip(lines))
    ]
    fetches = [
        (n, url, utc_timestamp(day), *response)
        for n, (url, day, *response) in enumerate(FETCHES)
    ]
    tables |= {
        "title_basics_next": (TITLE_BASICS.schema, _add_line_numbers(NEXT_BASICS)),
        "rating_feed": (FEED_SCHEMA, FEED),
        "csv_files": (FILES_SCHEMA, files),
        "csv_lines": (LINES_SCHEMA, file_lines),
        "site_pages": (FETCH_SCHEMA, fetches + fetches[::5]),
        "pages": ("page_id bigint, url string, html string", PAGES),
    }
    for name, (schema, rows) in tables.items():
        write_parquet(
            folder / f"{name}.parquet", schema, random.Random(1).sample(rows, len(rows))
        )
    return str(folder)


def _add_line_numbers(rows) -> list[tuple]:
    """Prepend increasing, non-consecutive line numbers to the rows."""
    return [(3 * index + 1, *row) for index, row in enumerate(rows)]
