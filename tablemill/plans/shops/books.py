"""Extract book fields from detail pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemill.functions.text import extract_first_digits, map_values
from tablemill.operators.markup import ElementSelector, ExtractionRule, extract_elements

_PRODUCT_MATCH = ElementSelector(("div",), css_class="product_main")

# Detail page markup: field selectors, table row labels and the word-to-rating mapping.
DETAIL_SELECTORS = {
    "products": ExtractionRule(_PRODUCT_MATCH),
    "headings": ExtractionRule(ElementSelector(("h1",)), text=True),
    "descriptions": ExtractionRule(
        ElementSelector(("p",), right_after=ElementSelector(id="product_description")),
        text=True,
    ),
    "covers": ExtractionRule(
        ElementSelector(("img",), inside=ElementSelector(id="product_gallery")),
        link="src",
    ),
    "stars": ExtractionRule(
        ElementSelector(("p",), css_class="star-rating", inside=_PRODUCT_MATCH)
    ),
    "table_cells": ExtractionRule(ElementSelector(("th", "td")), text=True),
}
FIELD_LABELS = {
    "upc": "UPC",
    "price": "Price (excl. tax)",
    "availability": "Availability",
}
RATING_WORDS = {"One": 1, "Two": 2, "Three": 3, "Four": 4, "Five": 5}

_PRICE_PATTERN = r"\A[£€$][0-9]{1,9}\.[0-9]{2}\z"


def is_detail_page() -> Column:
    """Return whether the page is a book detail page, based on the `DETAIL_SELECTORS` matches."""
    return F.size("products") > 0


def book_columns() -> list[Column]:
    """Return each book field from its first `DETAIL_SELECTORS` match, or null if there is none."""
    css_classes = F.regexp_extract_all(F.get("stars.classes", 0), F.lit(r"\S+"), 0)
    fields = {
        "title": F.get("headings.text", 0),
        "description": F.get("descriptions.text", 0),
        "image_url": F.get("covers.target", 0),
        "rating_word": F.get(css_classes, 1),
        "rating": map_values(F.get(css_classes, 1), RATING_WORDS).cast("bigint"),
        **{name: _get_cell_by_label(label) for name, label in FIELD_LABELS.items()},
    }
    fields["inventory"] = extract_first_digits(fields["availability"])
    return [value.alias(name) for name, value in fields.items()]


def _get_cell_by_label(label: str) -> Column:
    """Return the text of the first `td` sibling after the first `th` whose text is `label`."""
    is_label = F.transform(
        "table_cells", lambda c: (c["tag"] == "th") & (c["text"] == label)
    )
    label_position = F.nullifzero(F.array_position(is_label, True)).cast("int")
    cells_from_label = F.slice("table_cells", label_position, F.size("table_cells"))

    def get_first_data_cell(cells: Column) -> Column:
        parent_row = F.get(cells, 0)["parent"]
        return F.get(
            F.filter(cells, lambda c: (c["tag"] == "td") & (c["parent"] == parent_row)),
            0,
        )

    # Wrap the slice in an array so the label lookup is evaluated once rather than once per cell.
    return F.transform(F.array(cells_from_label), get_first_data_cell)[0]["text"]


def read_books(pages: DataFrame) -> DataFrame:
    """Return the detail pages, with `html` replaced by the parsed `book_columns`."""
    detail_pages = extract_elements(pages, DETAIL_SELECTORS).filter(is_detail_page())
    return detail_pages.select(*pages.drop("html").columns, *book_columns())


def parse_prices(books: DataFrame) -> DataFrame:
    """Parse `price` into `currency` and `cents`, dropping books without a valid price."""
    normalized_price = F.replace("price", F.lit(","))
    cents = F.replace(F.substr(normalized_price, F.lit(2)), F.lit(".")).try_cast(
        "bigint"
    )
    return books.filter(normalized_price.rlike(_PRICE_PATTERN)).withColumns(
        {"currency": F.substring(normalized_price, 1, 1), "cents": cents}
    )
