"""Incrementally stage the credits dump, the largest of the seven dumps, as its chunks arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablemill.concurrency import in_parallel
from tablemill.plans.films.staging import TITLE_PRINCIPALS, check_lines
from tablemill.sources.keyed import KeyedTable
from tablemill.sources.store import Draft, TableStore
from tablemill.streaming.runner import Arrivals

REJECTED_CREDITS_TABLE = "rejected_credits"

_KEY_FIELDS = TITLE_PRINCIPALS.key_fields
_VALUE_FIELDS = [field for field in TITLE_PRINCIPALS.fields if field not in _KEY_FIELDS]


def _merge_first_lines(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_KEY_FIELDS).agg(
        F.min("line_no").alias("line_no"),
        *(F.min_by(field, "line_no").alias(field) for field in _VALUE_FIELDS),
        F.sum("lines_seen").alias("lines_seen"),
    )


STAGED_CREDITS = KeyedTable("staged_credits", _merge_first_lines)


def stage_credits(arrivals: Arrivals, store: TableStore) -> StreamingQuery:
    """Deduplicate credits by key and quarantine lines with an invalid key.

    The line with the lowest `line_no` is kept, regardless of arrival order.
    """

    def process_batch(draft: Draft, lines: DataFrame) -> None:
        validated = check_lines(lines, TITLE_PRINCIPALS)
        key_columns = (
            F.col(key).alias(field)
            for key, field in zip(TITLE_PRINCIPALS.key, _KEY_FIELDS)
        )
        valid = validated.filter(F.isnull("reason")).select(
            *key_columns, "line_no", *_VALUE_FIELDS, F.lit(1).alias("lines_seen")
        )
        rejected = validated.filter(F.isnotnull("reason")).select(
            *lines.columns, "reason"
        )
        writes = {
            STAGED_CREDITS.name: lambda: STAGED_CREDITS.upsert(draft, valid),
            REJECTED_CREDITS_TABLE: lambda: draft.append(
                REJECTED_CREDITS_TABLE, rejected
            ),
        }
        in_parallel(store.spark, writes)

    chunks = arrivals.read(store.spark, TITLE_PRINCIPALS.schema)
    return arrivals.publish("stage_credits", chunks, store, process_batch)
