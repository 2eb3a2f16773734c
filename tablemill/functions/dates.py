"""Date parsing and bucketing, independent of the session time zone and time parser policy."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60 * 1_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Reject years before 1600, where tools disagree on the calendar (Julian or proleptic Gregorian).
_YEAR = "((?:1[6-9]|[2-9][0-9])[0-9]{2})"
_TWO_DIGITS = "([0-9]{2})"

# Date format -> (regex, replacement that puts the capture groups in ISO order).
DATE_FORMATS = {
    "YYYY-MM-DD": (rf"\A{_YEAR}-{_TWO_DIGITS}-{_TWO_DIGITS}\z", "$1-$2-$3"),
    "DD.MM.YYYY": (rf"\A{_TWO_DIGITS}\.{_TWO_DIGITS}\.{_YEAR}\z", "$3-$2-$1"),
    "MM/DD/YYYY": (rf"\A{_TWO_DIGITS}/{_TWO_DIGITS}/{_YEAR}\z", "$3-$1-$2"),
}


def parse_date(text: Column, date_format: str = "YYYY-MM-DD") -> Column:
    """Parse `text` strictly in the given format, returning null if it is not a valid date."""
    pattern, iso_replacement = DATE_FORMATS[date_format]
    return F.when(
        text.rlike(pattern),
        F.regexp_replace(text, pattern, iso_replacement).try_cast("date"),
    )


def periods_since_epoch(timestamp: Column, period_micros: int) -> Column:
    """Return the number of periods from the Unix epoch to `timestamp`, rounded down."""
    epoch_micros = F.unix_micros(timestamp)
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, period_micros), F.lit(period_micros)
    )


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        periods_since_epoch(timestamp, MICROS_PER_DAY).cast("int")
    )


def decade(year: Column) -> Column:
    """Round `year` down to a multiple of ten."""
    return F.try_subtract(year, F.pmod(year, 10))
