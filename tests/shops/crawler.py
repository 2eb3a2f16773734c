"""Sequential reference crawler over stored fetches, used to validate the Spark jobs."""

import re
from html.parser import HTMLParser
from urllib.parse import urldefrag, urljoin
from xml.etree.ElementTree import Element, SubElement

from tests.support import read_parquet

RATINGS = ["One", "Two", "Three", "Four", "Five"]


class ParsedPage(HTMLParser):
    """An HTML page parsed into a complete element tree."""

    def __init__(self, url, html):
        super().__init__()
        self.url = url
        self.root = Element("page")
        self.path = [self.root]
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        element = SubElement(
            self.path[-1], tag, {name: value or "" for name, value in attrs}
        )
        if tag not in ("area", "br", "img", "link", "meta"):
            self.path.append(element)

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.path) if element.tag == tag
        ]
        self.path = self.path[: depths[-1]] if depths else self.path

    def handle_data(self, data):
        SubElement(self.path[-1], "#text").text = data

    def links(self):
        """Return the raw `href`, text and resolved URL of every element that has an `href`."""
        return [
            (e.get("href"), text(e), self.target(e))
            for e in self.root.findall(".//*[@href]")
        ]

    def target(self, element, attribute="href"):
        link = element.get(attribute)
        return None if link is None else urljoin(self.url, link)

    def anchors(self):
        urls = {urldefrag(self.target(e)).url for e in self.root.findall(".//a[@href]")}
        return {url for url in urls if re.match("https?://", url)}

    def items(self):
        return [
            self.target(element) for element in self.root.findall(".//h3//a[@href]")
        ]

    def next(self):
        pagers = find_by_class(self.root, "li", "next")
        return first(
            self.target(a) for pager in pagers for a in pager.findall(".//a[@href]")
        )

    def later_siblings(self, element):
        parent = first(parent for parent in self.root.iter() if element in list(parent))
        children = [child for child in parent if child.tag != "#text"]
        return children[children.index(element) + 1 :]

    def cell(self, label):
        header_cells = [th for th in self.root.iter("th") if text(th) == label][:1]
        return first(
            text(e)
            for th in header_cells
            for e in self.later_siblings(th)
            if e.tag == "td"
        )

    def book(self):
        products = find_by_class(self.root, "div", "product_main")
        if not products:
            return None
        description_headers = self.root.findall(".//*[@id='product_description']")
        cover_images = self.root.findall(".//*[@id='product_gallery']//img")
        rating_elements = [
            p
            for product in products
            for p in find_by_class(product, "p", "star-rating")
        ]
        rating_word = (
            first(rating_elements[0].get("class").split()[1:])
            if rating_elements
            else None
        )
        return {
            "title": first(map(text, self.root.iter("h1"))),
            "description": first(
                text(e)
                for header in description_headers
                for e in self.later_siblings(header)[:1]
                if e.tag == "p"
            ),
            "image_url": first(self.target(image, "src") for image in cover_images),
            "rating_word": rating_word,
            "rating": (
                RATINGS.index(rating_word) + 1 if rating_word in RATINGS else None
            ),
            "upc": self.cell("UPC"),
            "price": self.cell("Price (excl. tax)"),
            "availability": self.cell("Availability"),
            "inventory": first(re.findall("[0-9]+", self.cell("Availability") or "")),
        }


def first(values):
    return next(iter(values), None)


def text(element):
    return "".join(element.itertext())


def find_by_class(root, tag, class_name):
    return [
        element
        for element in root.iter(tag)
        if class_name in element.get("class", "").split()
    ]


def parse_price(book):
    """Return a book's currency symbol and price in cents, or None if the price cannot be parsed."""
    match = re.fullmatch(
        r"([£€$])([0-9]{1,9})\.([0-9]{2})", (book["price"] or "").replace(",", "")
    )
    return (match[1], int(match[2] + match[3])) if match else None


class Crawler:
    def __init__(self, folder):
        fetches_by_id = {
            fetch["fetch_id"]: fetch for fetch in read_parquet(folder, "site_pages")
        }
        self.fetches = sorted(
            fetches_by_id.values(), key=lambda f: (f["fetched_at"], f["fetch_id"])
        )
        successful_fetches = [
            f for f in self.fetches if f["http_status"] == 200 and f["html"] is not None
        ]
        parsed = [
            (fetch, ParsedPage(fetch["url"], fetch["html"]))
            for fetch in successful_fetches
        ]
        self.pages = {page.url: page for _, page in parsed}
        self.book_fetches = [
            fetch | book for fetch, page in parsed if (book := page.book())
        ]
        self.books = {
            url: book for url, page in self.pages.items() if (book := page.book())
        }
        self.homes = [
            url for url in self.pages if re.fullmatch("https?://[^/?#]*/", url)
        ]

    def categories(self):
        for home_url in self.homes:
            links = [
                link
                for link in self.pages[home_url].links()
                if "/category/books/" in link[0]
            ]
            for category in {label.strip(): url for _, label, url in links}.items():
                yield home_url, *category

    def items(self):
        for home_url, category, url in self.categories():
            visited = []
            while url in self.pages and url not in visited:
                visited.append(url)
                for link in enumerate(self.pages[url].items(), 1):
                    yield home_url, category, len(visited), *link
                url = self.pages[url].next()

    def catalogue(self):
        for _, category, _, _, url in self.items():
            book = self.books.get(url, {})
            fields = map(
                book.get, ("title", "image_url", "rating", "upc", "price", "inventory")
            )
            yield *fields, category, url, (book.get("description") or "")[:200]

    def offers(self):
        """Yield the latest fetch for each book URL, with first-seen and last-seen timestamps."""
        first_seen = {
            book["url"]: book["fetched_at"] for book in reversed(self.book_fetches)
        }
        for url, book in {book["url"]: book for book in self.book_fetches}.items():
            fields = map(
                book.get, ("fetch_id", "title", "rating", "upc", "price", "inventory")
            )
            yield url, *fields, first_seen[url], book["fetched_at"]
