"""Track changes between daily title dumps."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemill.concurrency import in_parallel
from tablemill.functions.numbers import whole_number
from tablemill.operators.dimensions import (
    build_new_dimension_rows,
    build_dimension_by_name,
)
from tablemill.operators.reshape import explode_with_labels, union_with_labels
from tablemill.operators.snapshots import diff_snapshots, merge_snapshot
from tablemill.plans.films.staging import TITLE_BASICS
from tablemill.sources import scratch
from tablemill.sources.store import Draft, Release, TableStore

MERGED_TITLES_TABLE = "merged_titles"
STABLE_LOOKUPS = ("genre", "title_type")

_NUMERIC_FIELDS = ("is_adult", "start_year", "end_year", "run_time_minutes")


def _key_by_title_id(staged_df: DataFrame) -> DataFrame:
    return staged_df.select(
        F.col("title_id_key").alias("title_id"), *TITLE_BASICS.fields[1:]
    )


def diff_titles(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the titles added, removed or changed between two staged dumps, comparing raw text."""
    return diff_snapshots(
        _key_by_title_id(before_df), _key_by_title_id(after_df), ["title_id"]
    )


def merge_titles(staged_df: DataFrame, store: TableStore) -> DataFrame:
    """Atomically merge a staged title dump into the stored table and return the result.

    A dump is a full snapshot, so every stored row must be compared and the table is rewritten.
    """
    snapshot_df = _key_by_title_id(staged_df).withColumns(
        {field: whole_number(F.col(field)) for field in _NUMERIC_FIELDS}
    )
    with store.change() as draft:
        target_df = (
            draft.read(MERGED_TITLES_TABLE) if MERGED_TITLES_TABLE in draft else None
        )
        draft.replace(
            MERGED_TITLES_TABLE, merge_snapshot(target_df, snapshot_df, ["title_id"])
        )
    return draft.read(MERGED_TITLES_TABLE)


def extract_lookup_names(titles_df: DataFrame) -> DataFrame:
    """Return distinct genres and title types as `dimension` and `name`, materialized for reuse."""
    arrays_by_dimension = {
        "genre": F.col("genres"),
        "title_type": F.array("title_type"),
    }
    names_df = explode_with_labels(
        titles_df, [], arrays_by_dimension, "name", "dimension"
    )
    return scratch.materialize(names_df.dropna().distinct())


def extend_lookups(names_df: DataFrame, store: TableStore) -> Release:
    """Append new names from `extract_lookup_names` to the lookup tables, keeping ids stable."""

    def extend_lookup(draft: Draft, dimension: str) -> None:
        dimension_names_df = names_df.filter(F.col("dimension") == dimension).select(
            "name"
        )
        if dimension not in draft:
            draft.replace(
                dimension, build_dimension_by_name(dimension_names_df, F.col("name"))
            )
        elif not (
            new_rows_df := build_new_dimension_rows(
                draft.read(dimension), dimension_names_df
            )
        ).isEmpty():
            draft.append(dimension, new_rows_df)

    with scratch.scope(store.spark), store.change() as draft:
        in_parallel(
            store.spark,
            {name: partial(extend_lookup, draft, name) for name in STABLE_LOOKUPS},
        )
    return draft


def classify_lookup_entries(
    release: Release, before_df: DataFrame, after_df: DataFrame
) -> DataFrame:
    """Classify the stored lookup entries used by two dumps as `kept`, `new` or `retired`.

    `before_df` and `after_df` are the output of `extract_lookup_names` for each dump.
    """
    join_keys = ["dimension", "name"]
    presence = F.when(F.count("*") == 2, "kept").otherwise(F.max("presence"))
    names_df = union_with_labels({"retired": before_df, "new": after_df}, "presence")
    return (
        union_with_labels(
            {name: release.read(name) for name in STABLE_LOOKUPS}, "dimension"
        )
        .join(names_df.groupBy(join_keys).agg(presence.alias("presence")), join_keys)
        .select("dimension", "id", "name", "presence")
    )
