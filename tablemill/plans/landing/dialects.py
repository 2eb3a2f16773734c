"""Detect each file's delimiter and quote character from its first lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemill.operators.ranking import top_n_per_key
from tablemill.operators.reshape import with_computed_columns

SAMPLE_LINES = 10

# Candidate delimiters, in order of preference.
DELIMITERS = [",", "\t", ";", "|"]


def override_or_detected(files: DataFrame, name: str, detected: Column) -> Column:
    """Return column `name` of `files` where present and non-null, otherwise `detected`.

    Detection is heuristic, so explicit values take precedence.
    """
    return F.coalesce(name, detected) if name in files.columns else detected


def detect_dialects(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return `file_id`, `field_delimiter`, `quote_mark` and `sample_end` (last sampled line)."""
    samples = (
        top_n_per_key(lines, ["file_id"], ["line_no"], SAMPLE_LINES)
        .groupBy("file_id")
        .agg(
            F.collect_list("line_text").alias("sample"),
            F.max("line_no").alias("sample_end"),
        )
    )
    quote = F.when(_count_quoted_lines("'") > _count_quoted_lines('"'), "'").otherwise(
        '"'
    )
    rows = with_computed_columns(
        files.join(samples, "file_id", "left"),
        quote=override_or_detected(files, "quote_mark", quote),
    )
    rows = with_computed_columns(
        rows, unquoted=F.transform("sample", _strip_quoted_text)
    )
    scores = F.transform(
        F.transform(F.lit(DELIMITERS), _count_delimiter_per_line), _consistency_score
    )
    best_delimiter = F.get(
        F.lit(DELIMITERS), F.array_position(scores, F.array_max(scores)).cast("int") - 1
    )
    delimiter = override_or_detected(
        files, "field_delimiter", F.coalesce(best_delimiter, F.lit(DELIMITERS[0]))
    )
    return rows.select(
        "file_id",
        delimiter.alias("field_delimiter"),
        F.col("quote").alias("quote_mark"),
        "sample_end",
    )


def _count_quoted_lines(quote: str) -> Column:
    return F.size(
        F.filter("sample", lambda line: line.startswith(quote) | line.endswith(quote))
    )


def _strip_quoted_text(line: Column) -> Column:
    segments = F.split(line, F.concat(F.lit(r"\Q"), "quote", F.lit(r"\E")))
    return F.array_join(F.filter(segments, lambda _, index: index % 2 == 0), "")


def _count_delimiter_per_line(candidate: Column) -> Column:
    return F.transform(
        "unquoted", lambda line: F.length(line) - F.length(F.replace(line, candidate))
    )


def _consistency_score(counts: Column) -> Column:
    """Score a candidate delimiter, favoring a high per-line count shared by many lines."""
    return F.array_max(
        F.transform(counts, lambda n: n * F.size(F.filter(counts, lambda m: m == n)))
    )
