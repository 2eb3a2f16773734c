"""Write DataFrames as standard CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Spark's defaults would trim values, escape with backslashes and write "" for empty strings.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # Spark quotes a first field that starts with the comment character. Using a comma avoids
    # extra quoting, since fields containing one are quoted anyway.
    "comment": ",",
}


def write_csv(rows: DataFrame, path: str) -> None:
    """Write `rows` to a new directory of UTF-8 CSV files, each with a header.

    A field is quoted only if it contains a comma, a double quote or a line break, and embedded
    quotes are doubled. Nulls and empty strings are written as empty fields.
    """
    rows.write.options(**_CSV_OPTIONS).csv(path)
