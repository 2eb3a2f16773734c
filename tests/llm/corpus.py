"""Small synthetic corpora and helpers for the tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from tests.support import read_parquet

SCHEMA = "doc_id bigint, text string, lang string, source string"

# Names that collide with the operators' internal columns, plus one that requires quoting.
CONFLICTING_COLUMNS = [
    "id",
    "variant",
    "_work0",
    "_WORK1",
    "key",
    "count",
    "hash",
    "start",
    "row",
    "a.b",
]

_SYLLABLES = "ka lo mi ne ru sa tü vé zo ßi Pa Qu".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").encode().lower().decode())


def generate_text(
    seed: int, num_words: int, syllables: Iterable[str] = tuple(_SYLLABLES)
) -> str:
    rng, syllables = random.Random(seed), list(syllables)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def mutate_text(text: str, seed: int, changes: int = 1) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def edge_case_documents() -> list[tuple]:
    """Return edge-case document rows.

    Covers nulls in every column, empty and very long texts, ties, and duplicate IDs and rows.
    """
    return [
        (1, generate_text(1, 120), "aa", "web"),
        (1, generate_text(1, 120), "aa", "web"),
        (2, generate_text(1, 120), "aa", "books"),
        (3, generate_text(3, 90), "aa", "web"),
        (3, generate_text(4, 70), None, None),
        (0, generate_text(5, 80), "aa", "Web"),
        (None, generate_text(5, 80), "aa", None),
        (None, generate_text(6, 60), "aa", "web"),
        (None, None, None, None),
        (4, None, "aa", "web"),
        (5, "", "aa", "empty"),
        (6, " \t\r\n\x0b\x0c ", "aa", "empty"),
        (7, "One", "aa", "web"),
        (8, " ÄB c \x1c  😀\n", "aa", "ünï"),
        (-9, generate_text(9, 150_000), "aa", "books"),
        (2**62, "again " * 3000, "aa", "web"),
    ]


def load_sample_documents(folder: str) -> list[tuple]:
    return [tuple(row.values())[:4] for row in read_parquet(folder, "documents")]


def create_input_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = SCHEMA
) -> DataFrame:
    """Create a DataFrame from `rows`, padding with nulls and adding `CONFLICTING_COLUMNS`."""
    struct = DataType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
    return df.repartition(3).withColumns(
        {name: F.lit("mine") for name in CONFLICTING_COLUMNS}
    )


def check_and_collect_columns(result_df: DataFrame, *columns: str) -> list[tuple]:
    """Assert that `CONFLICTING_COLUMNS` passed through unchanged, then collect `columns`."""
    rows = result_df.toArrow().to_pylist()
    assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)
    return [tuple(row[name] for name in columns) for row in rows]
