"""Continuously ingest CSV files from a stream of file arrival notifications."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablemill.operators.joins import skew_aware_join
from tablemill.operators.ranking import first_per_key
from tablemill.operators.reshape import union_with_labels
from tablemill.plans.landing import delivery
from tablemill.plans.landing.delivery import ERROR_ROWS, FILES, TYPED_ROWS, Delivery
from tablemill.sources.scratch import materialize
from tablemill.sources.store import Draft, Release, TableStore
from tablemill.streaming.runner import Arrivals

_MAX_PUSHDOWN_IDS = 1000


def append_files(
    arrivals: Arrivals, store: TableStore, read_lines: Callable[[], DataFrame]
) -> StreamingQuery:
    """Append each new file's typed and error rows exactly once, using its own inferred schema.

    `read_lines` is called for every micro-batch to pick up lines added since the previous one.
    The files table records each file's schema, which gives the names and types of its row values.
    """

    def process_batch(draft: Draft, new_files: DataFrame) -> None:
        if FILES in draft:
            new_files = new_files.join(draft.read(FILES), "file_id", "left_anti")
        files = materialize(first_per_key(new_files, ["file_id"], ["landed_at"]))
        lines = materialize(_filter_lines_by_files(files, read_lines()))
        delivery.write_rows(draft, Delivery.profile(files, lines), append=True)

    notifications = arrivals.read(store.spark, delivery.FILES_SCHEMA)
    return arrivals.publish("append_files", notifications, store, process_batch)


def _filter_lines_by_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Filter `lines` to `files`, using predicate pushdown for a few IDs and a semi join for many."""
    file_ids = [
        row.file_id for row in files.select("file_id").take(_MAX_PUSHDOWN_IDS + 1)
    ]
    if len(file_ids) <= _MAX_PUSHDOWN_IDS:
        return lines.filter(F.col("file_id").isin(file_ids))
    return skew_aware_join(lines, files, "file_id", "left_semi")


def summarize_daily_loads(release: Release) -> DataFrame:
    """Count the stored files, typed rows and error rows per table and load date."""
    tables_by_metric = {
        "files": FILES,
        "loaded_rows": TYPED_ROWS,
        "rejected_rows": ERROR_ROWS,
    }
    keys_by_metric = {
        metric: release.read(table)
        .withColumnRenamed("Date_Loaded", "date_loaded")
        .select("table_name", "date_loaded")
        for metric, table in tables_by_metric.items()
    }
    return (
        union_with_labels(keys_by_metric, "kind")
        .groupBy("table_name", "date_loaded")
        .agg(
            *(
                F.count_if(F.col("kind") == metric).alias(metric)
                for metric in tables_by_metric
            )
        )
    )
