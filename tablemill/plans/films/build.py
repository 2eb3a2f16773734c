"""Build, validate and publish the full film model."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tablemill.concurrency import in_parallel, once
from tablemill.operators import integrity
from tablemill.operators.reshape import count_rows, union_with_labels
from tablemill.operators.snapshots import count_changes
from tablemill.plans.films import staging
from tablemill.plans.films.model import TABLE_CONSTRAINTS, Model
from tablemill.plans.films.readers import Readers
from tablemill.plans.films.views import Films
from tablemill.sources import scratch
from tablemill.sources.store import Draft, Release, TableStore

VIOLATIONS_TABLE = "constraint_violations"
ORPHANS_TABLE = "orphans"

ProgressCallback = Callable[[str], None]


def build_model(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    readers: Readers | None = None,
    on_written: ProgressCallback | None = None,
) -> DataFrame:
    """Build the model at `target_path` from the seven dumps in `source_path`; return row counts."""
    with scratch.scope(spark):
        raw_dumps = staging.read_all_files(spark, source_path)
        return get_row_counts(
            publish_model(
                raw_dumps, TableStore(spark, target_path), readers, on_written
            )
        )


def publish_model(
    raw_dumps: Mapping[str, DataFrame],
    store: TableStore,
    readers: Readers | None = None,
    on_written: ProgressCallback | None = None,
) -> Release:
    """Stage the raw dump lines, build the model from them and publish it atomically.

    The release contains the 21 model tables, the rejected lines, and the constraint violation and
    orphan reports. The previous release stays current until all of them are written, so a failed
    run is safe to retry. `on_written` is called with each model table's name once it is written.
    """
    with scratch.scope(store.spark), store.change() as draft:
        validated_dumps = staging.validate_all_dumps(raw_dumps)
        materialize_dump = once(
            lambda dump: staging.materialize_validated(validated_dumps[dump.name], dump)
        )
        write_tables(
            Model(Films.from_settled(materialize_dump, readers)),
            TABLE_CONSTRAINTS,
            draft,
            on_written,
        )
        materialized_dumps = {
            dump.name: materialize_dump(dump) for dump in staging.DUMPS
        }
        model_tables = {name: draft.read(name) for name in TABLE_CONSTRAINTS}
        report_builders = {
            staging.REJECTS_TABLE: partial(staging.rejected, materialized_dumps),
            VIOLATIONS_TABLE: partial(
                integrity.violations, model_tables, TABLE_CONSTRAINTS
            ),
            ORPHANS_TABLE: partial(integrity.orphans, model_tables, TABLE_CONSTRAINTS),
        }
        _write_all(report_builders, draft)
    return draft


def write_tables(
    model: Model,
    table_names: Iterable[str],
    draft: Draft,
    on_written: ProgressCallback | None = None,
) -> None:
    """Build the given model tables in parallel and write them to the draft.

    Each file is sorted by its table's key to enable data skipping on key filters.
    """

    def build_sorted_table(name: str) -> DataFrame:
        return model.table(name).sortWithinPartitions(*TABLE_CONSTRAINTS[name].key)

    _write_all(
        {name: partial(build_sorted_table, name) for name in table_names},
        draft,
        on_written,
    )


def _write_all(
    builders: Mapping[str, Callable[[], DataFrame]],
    draft: Draft,
    on_written: ProgressCallback | None = None,
) -> None:
    def write_table(name: str) -> None:
        draft.replace(name, builders[name]())
        if on_written:
            on_written(name)

    in_parallel(
        draft.root.spark, {name: partial(write_table, name) for name in builders}
    )


def get_row_counts(release: Release) -> DataFrame:
    """Return the `table_name` and `row_count` of each model table, read back from a release."""
    return count_rows(
        {name: release.read(name) for name in TABLE_CONSTRAINTS},
        "table_name",
        "row_count",
    )


def compare_releases(before: Release, after: Release) -> DataFrame:
    """Return each model table's row count in both releases and its added and removed row counts."""
    change_counts = {
        name: count_changes(before.read(name), after.read(name))
        for name in TABLE_CONSTRAINTS
    }
    return union_with_labels(change_counts, "table_name")
