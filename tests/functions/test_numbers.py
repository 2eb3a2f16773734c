import math
import random
import re
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from pyspark.sql import functions as F

from tablemill.functions import numbers
from tests.support import assert_rows_equal, collect_sorted_rows, settings

EDGE_CASE_STRINGS = [
    *"0 -0 +7 007 12.0 12.5 7. .5 2e3 2E-3 120e-1 . e3 1e 1d 1f 0x1F 1_000 1,204 nan inf".split(),
    *"9223372036854775807 9223372036854775808 -9223372036854775808 -9223372036854775809".split(),
    *"9223372036854775807.0 9007199254740992.5 9.223372036854775807e18 1e19 1e308 1e309".split(),
    *"1e-400 0e999 6.45 -6.45 6.449 0.05 6.4499999999999999999999 0.00000000001e11 ١٢".split(),
    *[
        "",
        " ",
        " 12 ",
        "\t12",
        "12\n",
        "1 2",
        "\\N",
        "90 min",
        "19??",
        "1." + "0" * 60 + "1",
    ],
    *["0" * 50 + "12", "12." + "0" * 50, "1" + "0" * 50 + "e-50"],
]
_random = random.Random(5)
TEXTS = sorted(
    {
        *EDGE_CASE_STRINGS,
        *("".join(_random.choices("00159.e+- ", k=n % 7)) for n in range(4000)),
    }
)


def parse_exact_decimal(text):
    is_number = re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text, re.ASCII
    )
    return Decimal(text) if is_number and math.isfinite(float(text)) else None


def integral(text):
    value = parse_exact_decimal(text)
    is_int64 = (
        value is not None
        and value == value.to_integral_value()
        and -(2**63) <= value < 2**63
    )
    return int(value) if is_int64 else None


def whole(text):
    return None if re.search("[.eE]", text) else integral(text)


def real(text):
    return None if parse_exact_decimal(text) is None else float(text)


def rounded(text):
    value = parse_exact_decimal(text)
    high_precision = Context(prec=400, rounding=ROUND_HALF_UP)
    return (
        None
        if value is None
        else float(value.quantize(Decimal("0.1"), context=high_precision))
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("reader", "model"),
    [
        (numbers.whole_number, whole),
        (numbers.real_number, real),
        (numbers.integral_number, integral),
        (numbers.rounded_number, rounded),
    ],
)
def test_parsers_match_exact_decimal_arithmetic(spark, reader, model, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        input_df = spark.createDataFrame(zip([*TEXTS, None]), "text string")
        parsed = dict(input_df.select("text", reader(F.col("text"))).collect())
    assert parsed == {text: model(text) for text in TEXTS} | {None: None}


def test_parsers_handle_extreme_exponents(spark):
    input_df = spark.createDataFrame(
        [("1e-999999999",), ("1e99999999999999999999",)], "text string"
    )
    parsers = numbers.integral_number, numbers.rounded_number
    assert_rows_equal(
        input_df.select(*(parse(F.col("text")) for parse in parsers)),
        [(None, 0.0), (None, None)],
    )


def test_lenient_casts_parse_numeric_prefix(spark):
    expected = [
        ("19??", 19, 19.0),
        (" -6.5e1x", -6, -65.0),
        ("6,4", 6, 6.0),
        ("\\N", 0, 0.0),
        ("-99999999999999999999", numbers.LONG_MIN, -1e20),
        (None, None, None),
    ]
    text = F.col("text")
    input_df = spark.createDataFrame([row[:1] for row in expected], "text string")
    parsed_df = input_df.select(
        text, numbers.parse_leading_integer(text), numbers.parse_leading_double(text)
    )
    assert_rows_equal(parsed_df, expected)


def test_exact_sum_is_null_on_final_but_not_intermediate_overflow(spark):
    long_max = numbers.LONG_MAX
    input_df = spark.createDataFrame(
        [(1, long_max), (1, 1), (2, long_max), (2, 5), (2, -6)], "k int, v bigint"
    )
    assert collect_sorted_rows(
        input_df.groupBy("k").agg(numbers.exact_sum(F.col("v")))
    ) == [(1, None), (2, long_max - 1)]
