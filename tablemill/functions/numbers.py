"""Numeric parsing of strings. Invalid input returns null, with or without ANSI mode.

Spark's casts are too lenient for data files (they accept `1d`, `nan` and surrounding tabs), so
each cast is guarded by a regex. The patterns allow only spaces around a value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
# Capture groups: integer digits, fractional digits, exponent.
_NUMBER_PATTERN = (
    r"\A *[+-]?(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]+))? *\z"
)
_FINITE_DECIMAL_PATTERN = r"\A-?[0-9]{1,300}+(?:\.[0-9]*+)?\z"
_LEADING_INTEGER_PATTERN = r"\A *([+-]?[0-9]+)"
_LEADING_NUMBER_PATTERN = r"\A *([+-]?(?=\.?[0-9])[0-9]*\.?[0-9]*(?:[eE][+-]?[0-9]+)?)"


def whole_number(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a bigint, returning null on overflow."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def real_number(text: Column) -> Column:
    """Parse a finite number in decimal or scientific notation (`7.`, `.5`, `2e3`) as a double."""
    value = text.try_cast("double")
    is_finite = text.rlike(_NUMBER_PATTERN) & (F.abs(value) < float("inf"))
    return F.when(text.rlike(_FINITE_DECIMAL_PATTERN) | is_finite, value)


def integral_number(text: Column) -> Column:
    """Parse a number in any notation that is exactly a bigint: `12.0` and `2e3`, but not `12.5`.

    The check uses the digits, since a double cannot distinguish 2**53 + 0.5 from 2**53.
    """
    digits = F.rtrim(F.regexp_replace(text, _NUMBER_PATTERN, "$1$2"), F.lit("0"))
    scale = F.length(digits) - F.length(F.regexp_extract(text, _NUMBER_PATTERN, 1))
    exponent = F.nullif(F.regexp_extract(text, _NUMBER_PATTERN, 3), F.lit("")).try_cast(
        "double"
    )
    is_integral = (scale <= F.zeroifnull(exponent)) & (
        F.abs(text.try_cast("double")) < 1e19
    )
    return (
        F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))
        .when(~text.rlike(_NUMBER_PATTERN), None)
        .when(digits == "", 0)
        .when(is_integral, text.try_cast("decimal(20,0)").try_cast("bigint"))
    )


def rounded_number(text: Column, places: int = 1) -> Column:
    """Parse a number as a double, rounding its exact decimal value half away from zero."""
    value = text.try_cast("double")
    fits_decimal = F.abs(value).between(10.0 ** -(places + 1), 1e18)
    return (
        F.when(~text.rlike(_NUMBER_PATTERN), None)
        .when(fits_decimal, text.try_cast(f"decimal(38,{places})").cast("double"))
        .when(F.abs(value) < float("inf"), F.round(value, places))
    )


def prefixed_id(text: Column, prefix_length: int = 2) -> Column:
    """Parse the numeric part of an id such as `tt0000123`. The prefix is not validated."""
    return whole_number(F.substr(text, F.lit(prefix_length + 1)))


def parse_leading_integer(text: Column) -> Column:
    """Cast leniently like legacy loaders: `19??` is 19, no digits gives 0, and overflow clamps."""
    digits = F.regexp_extract(text, _LEADING_INTEGER_PATTERN, 1)
    clamped = F.when(digits.startswith("-"), LONG_MIN).otherwise(LONG_MAX)
    return F.when(digits == "", 0).when(
        text.isNotNull(), F.coalesce(digits.try_cast("bigint"), clamped)
    )


def parse_leading_double(text: Column) -> Column:
    """Cast leniently like legacy loaders: `6,4` is 6.0, and text without digits is 0.0."""
    digits = F.regexp_extract(text, _LEADING_NUMBER_PATTERN, 1)
    return F.when(digits == "", 0.0).otherwise(digits.try_cast("double"))


def exact_sum(column: Column) -> Column:
    """Sum bigints exactly, regardless of row order. Return null if the total overflows 64 bits."""
    return F.sum(column.cast("decimal(28,0)")).try_cast("bigint")
