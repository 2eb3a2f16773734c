"""Parsing of lists serialized in a string column."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablemill.functions.numbers import prefixed_id
from tablemill.functions.text import NULL_MARKER

# Possessive quantifiers keep matching iterative, so long lists cannot overflow the stack.
_JSON_SPACE = r"[ \t\r\n]*+"
_JSON_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_JSON_ITEM = _JSON_SPACE + _JSON_STRING + _JSON_SPACE
_JSON_ITEMS = f"(?:{_JSON_ITEM}(?:,{_JSON_ITEM})*+|{_JSON_SPACE})"
_JSON_STRING_ARRAY = rf"\A{_JSON_SPACE}\[{_JSON_ITEMS}\]{_JSON_SPACE}\z"
_JSON_SINGLE_UNESCAPED_STRING = r'\A\["[^"\\\x00-\x1f]*+"\]\z'


def split_literal(text: Column, separator: str = ",", limit: int = -1) -> Column:
    """Split on a literal separator. With a limit, the last element holds the unsplit remainder."""
    return F.split(text, re.escape(separator), limit)


def empty_if_null(elements: Column | str) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(elements, F.array())


def is_present(element: Column) -> Column:
    """Check that a list element is neither an empty string nor the null marker."""
    return ~element.isin("", NULL_MARKER)


def distinct_elements(elements: Column) -> Column:
    """Deduplicate in order, dropping empty strings and null markers. A null array becomes empty."""
    return empty_if_null(F.array_except(elements, F.lit(["", NULL_MARKER])))


def distinct_ids(elements: Column) -> Column:
    """Parse prefixed ids to distinct numbers, skipping invalid ones. A null array becomes empty."""
    ids = F.transform(elements, lambda element: prefixed_id(element))
    return empty_if_null(F.array_distinct(F.array_compact(ids)))


def parse_json_string_array(text: Column) -> Column:
    """Parse a JSON array of strings, returning null for any other input.

    `from_json` alone would also accept numbers, nulls, single quotes and trailing text. The common
    case, a single string without escapes, skips the JSON parser.
    """
    fast_path = F.array(F.substring_index(F.substr(text, F.lit(3)), '"', 1))
    parsed = F.from_json(text, "array<string>")
    return F.when(text.rlike(_JSON_SINGLE_UNESCAPED_STRING), fast_path).when(
        text.rlike(_JSON_STRING_ARRAY), parsed
    )


def explode_without_recompute(elements: Column | str) -> Column:
    """Explode an expensive array expression without re-evaluating it.

    For a bare column, Spark infers size and not-null filters, evaluating the array three times.
    """
    return F.explode(empty_if_null(elements))
