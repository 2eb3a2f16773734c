"""Cleaning and decoding text values."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# The null marker used in dump files, and the control character that delimits their nested lists.
NULL_MARKER = "\\N"
INNER_SEPARATOR = "\x02"


def null_if_missing(text: Column) -> Column:
    """Convert the null marker to null. Empty strings are preserved."""
    return F.when(text != NULL_MARKER, text)


def clean_text(text: Column) -> Column:
    """Trim surrounding spaces, then replace each nested-list separator with a space."""
    return F.replace(F.trim(text), F.lit(INNER_SEPARATOR), F.lit(" "))


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; `trim` only removes spaces."""
    whitespace = r"\p{IsWhite_Space}"
    return F.regexp_replace(
        text, rf"\A{whitespace}+|(?<!{whitespace}){whitespace}++\z", ""
    )


def truncate_text(text: Column, length: int) -> Column:
    """Return the first `length` characters, or an empty string for null."""
    return F.substring(F.coalesce(text, F.lit("")), 1, length)


def extract_first_digits(text: Column) -> Column:
    """Extract the first run of ASCII digits as a string, or null if there is none."""
    return F.regexp_substr(text, F.lit("[0-9]+"))


def map_values(text: Column, mapping: Mapping[str, object]) -> Column:
    """Look up each value in a fixed mapping, returning null for unknown keys."""
    lookup_map = F.create_map(*map(F.lit, chain.from_iterable(mapping.items())))
    return F.try_element_at(lookup_map, text)


def words(text: Column) -> Column:
    """Tokenize text into lowercase runs of Unicode letters and decimal digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{Nd}]+"), 0)


def title_case(text: Column) -> Column:
    """Uppercase the first letter in each run of letters and lowercase the rest.

    `initcap` only starts a word after a space, so it turns `unit-price` into `Unit-price`.
    """

    def capitalize(token: Column) -> Column:
        letters = F.regexp_extract_all(token, F.lit(r"\p{L}"), 0)
        cased = F.transform(
            letters, lambda c, i: F.when(i == 0, F.upper(c)).otherwise(F.lower(c))
        )
        return F.when(token.rlike(r"\A\p{L}"), F.array_join(cased, "")).otherwise(token)

    tokens = F.regexp_extract_all(text, F.lit(r"\p{L}+|\P{L}+"), 0)
    return F.array_join(F.transform(tokens, capitalize), "")
