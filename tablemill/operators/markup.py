"""Extract elements from stored HTML pages.

Spark's XPath functions reject malformed real-world HTML, so each page is parsed once on the
executors with the standard library's lenient parser. The output is arrays of raw elements, which
are interpreted downstream in Spark expressions.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField, StructType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TEXT_FIELDS = ("tag", "classes", "text", "link", "target")
_ELEMENTS_TYPE = (
    f"array<struct<parent int, {', '.join(f'{name} string' for name in _TEXT_FIELDS)}>>"
)
_ELEMENTS_ARROW_TYPE = pa.list_(
    pa.struct([("parent", pa.int32()), *((name, pa.string()) for name in _TEXT_FIELDS)])
)

# From the HTML standard: void elements, and the open elements each start tag implicitly closes.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IMPLIED_END_TAGS = {
    "a": {"a"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys("div h1 h2 h3 h4 h5 h6 ol p table ul".split(), {"p"}),
}

# The parser would raise on a numeric character reference with thousands of digits.
_OVERSIZED_ENTITY_PATTERN = re.compile("&#[0-9]{600,};?")

# Scheme, authority, path, query and fragment, each with its delimiter (RFC 3986, appendix B).
_URL_PATTERN = re.compile(
    r"([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?", re.S
)


@dataclass(frozen=True)
class ElementSelector:
    """Criteria for selecting elements. An element must meet every condition that is set."""

    tags: tuple[str, ...] = ()
    id: str | None = None
    css_class: str | None = None
    having: str | None = None
    inside: ElementSelector | None = None
    right_after: ElementSelector | None = None

    def describes(self, tag: str, attributes: Mapping[str, str]) -> bool:
        """Return whether the tag and attributes match, ignoring ancestor and sibling conditions."""
        return (
            (not self.tags or tag in self.tags)
            and (self.id is None or attributes.get("id") == self.id)
            and (self.having is None or self.having in attributes)
            and (
                self.css_class is None
                or self.css_class in attributes.get("class", "").split()
            )
        )


@dataclass(frozen=True)
class ExtractionRule:
    """What to extract from matching elements: their text, and the attribute that holds a link.

    `where` names a boolean column; the rule is skipped for pages where it is false or null.
    """

    match: ElementSelector
    text: bool = False
    link: str | None = None
    where: str | None = None


def extract_elements(
    pages_df: DataFrame, picks: Mapping[str, ExtractionRule]
) -> DataFrame:
    """Replace the `html` column with one array of elements per rule, in document order.

    Each element has the numeric ID of its `parent`, its `tag`, its raw `classes` and, if
    requested, its inner `text` and its `link`, both with entities decoded. `target` is the link
    resolved against the page's `url`. Markup inside comments and scripts yields no elements.
    """
    elements_type = DataType.fromDDL(_ELEMENTS_TYPE)
    passthrough_fields = pages_df.drop("html").schema.fields
    schema = StructType(
        [*passthrough_fields, *(StructField(name, elements_type) for name in picks)]
    )
    return pages_df.mapInArrow(
        partial(_extract_from_batches, picks=dict(picks)), schema
    )


def resolve_url(base: str | None, link: str) -> str | None:
    """Resolve `link` against `base` per RFC 3986; return None if `base` lacks a scheme or host.

    `urljoin` is avoided because it drops empty segments, queries and fragments, and raises on
    malformed hosts.
    """
    base_scheme, base_host, base_path, base_query, _ = _URL_PATTERN.match(
        base or ""
    ).groups("")
    if not base_scheme or base_host in ("", "//"):
        return None
    scheme, host, path, query, fragment = _URL_PATTERN.match(link).groups("")
    if scheme or host:
        return (
            (scheme or base_scheme)
            + host
            + _remove_dot_segments(path)
            + query
            + fragment
        )
    if not path:
        return base_scheme + base_host + base_path + (query or base_query) + fragment
    if not path.startswith("/"):
        path = f"{base_path.rpartition('/')[0]}/{path}"
    return base_scheme + base_host + _remove_dot_segments(path) + query + fragment


def _remove_dot_segments(path: str) -> str:
    if "/." not in path:
        return path
    root, *segments = path.split("/")
    normalized: list[str] = []
    for segment in segments:
        if segment == "..":
            del normalized[-1:]
        elif segment != ".":
            normalized.append(segment)
    if segments[-1] in (".", ".."):
        normalized.append("")
    return "/".join([root, *normalized])


def _extract_from_batches(
    batches: Iterator[pa.RecordBatch], picks: dict[str, ExtractionRule]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        filter_columns = {rule.where for rule in picks.values() if rule.where}
        extracted = []
        for page in batch.select(["url", "html", *filter_columns]).to_pylist():
            active_rules = {
                name: rule for name, rule in picks.items() if page.get(rule.where, True)
            }
            extracted.append(
                _ElementExtractor(active_rules).pick(page["url"], page["html"] or "")
            )
        result = batch.drop_columns("html")
        for name in picks:
            elements = pa.array(
                [page.get(name, []) for page in extracted], _ELEMENTS_ARROW_TYPE
            )
            result = result.append_column(name, elements)
        yield result


@dataclass
class _Element:
    tag: str
    attributes: dict[str, str]
    number: int = 0
    parent: int = 0
    # Names of the rules whose `inside` condition holds for this element's children.
    encloses: frozenset[str] = frozenset()
    text_from: int = 0
    text_to: int | None = None
    last_child: tuple[str, dict[str, str]] | None = None


class _ElementExtractor(HTMLParser):
    """Parser that tracks one page's open elements. An end tag also closes open descendants."""

    def __init__(self, picks: dict[str, ExtractionRule]):
        super().__init__()
        self.picks = picks
        self.enclosures = {
            name: rule.match.inside for name, rule in picks.items() if rule.match.inside
        }
        self.found: dict[str, list[_Element]] = {name: [] for name in picks}
        self.texts: list[str] = []
        self.open = [_Element("", {})]
        self.open_tags: Counter[str] = Counter()
        self.started = 0

    def pick(self, url: str | None, html: str) -> dict[str, list[tuple]]:
        self.feed(_OVERSIZED_ENTITY_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html))
        self.close()
        return {
            name: [self._describe(element, rule, url) for element in self.found[name]]
            for name, rule in self.picks.items()
        }

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        while self.open[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._end_innermost()
        parent = self.open[-1]
        attributes = {name: value or "" for name, value in reversed(attrs)}
        ancestor_matches = [
            name
            for name, selector in self.enclosures.items()
            if selector.describes(tag, attributes)
        ]
        self.started += 1
        element = _Element(
            tag,
            attributes,
            self.started,
            parent.number,
            parent.encloses.union(ancestor_matches),
            len(self.texts),
        )
        for name, rule in self.picks.items():
            if rule.match.describes(tag, attributes) and self._is_in_place(
                name, parent
            ):
                self.found[name].append(element)
        parent.last_child = tag, attributes
        self.open.append(element)
        self.open_tags[tag] += 1
        if tag in _VOID_TAGS:
            self._end_innermost()

    def handle_endtag(self, tag: str) -> None:
        while self.open_tags[tag] and self._end_innermost() != tag:
            pass

    def handle_data(self, data: str) -> None:
        self.texts.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip `<![...>` as browsers do; the base class would raise."""
        return self.parse_bogus_comment(i, report)

    def _is_in_place(self, rule_name: str, parent: _Element) -> bool:
        selector = self.picks[rule_name].match
        if selector.inside and rule_name not in parent.encloses:
            return False
        sibling_selector = selector.right_after
        return sibling_selector is None or bool(
            parent.last_child and sibling_selector.describes(*parent.last_child)
        )

    def _end_innermost(self) -> str:
        element = self.open.pop()
        element.text_to = len(self.texts)
        self.open_tags[element.tag] -= 1
        return element.tag

    def _describe(
        self, element: _Element, rule: ExtractionRule, url: str | None
    ) -> tuple:
        text = (
            "".join(self.texts[element.text_from : element.text_to])
            if rule.text
            else None
        )
        link = element.attributes.get(rule.link)
        target = None if link is None else resolve_url(url, link)
        return (
            element.parent,
            element.tag,
            element.attributes.get("class"),
            text,
            link,
            target,
        )
