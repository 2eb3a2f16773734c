"""Streaming jobs over crawl fetches. Late-arriving fetches are never dropped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablemill.functions.dates import MICROS_PER_MINUTE, periods_since_epoch
from tablemill.functions.urls import host
from tablemill.plans.shops.books import read_books
from tablemill.plans.shops.pages import FETCH_SCHEMA, is_successful_fetch
from tablemill.sources.keyed import KeyedTable
from tablemill.sources.store import TableStore
from tablemill.streaming.runner import Arrivals

SESSION_GAP = 30 * MICROS_PER_MINUTE

_OFFER_COLUMNS = ["fetch_id", "title", "rating", "upc", "price", "inventory"]


def _merge_latest_offers(rows: DataFrame) -> DataFrame:
    latest = F.max(F.struct("last_seen", *_OFFER_COLUMNS))
    return rows.groupBy("url").agg(
        *(latest[name].alias(name) for name in _OFFER_COLUMNS),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def _merge_intervals(spans: DataFrame, group_key: Column) -> DataFrame:
    return (
        spans.withColumn("group", group_key)
        .groupBy("host", "group")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("fetches").alias("fetches"),
            F.sum("failures").alias("failures"),
        )
        .drop("group")
    )


def _sessionize(spans: DataFrame) -> DataFrame:
    """Merge each host's time intervals that are at most `SESSION_GAP` apart into sessions.

    Intervals that start in the same `SESSION_GAP`-wide bucket always share a session. They are
    pre-aggregated, so the window processes at most 48 rows per host and day, regardless of volume.
    """
    buckets = _merge_intervals(
        spans, periods_since_epoch(F.col("started_at"), SESSION_GAP)
    )
    host_window = Window.partitionBy("host").orderBy("started_at")
    previous_max_end = F.max("ended_at").over(
        host_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = (
        F.unix_micros("started_at") - F.unix_micros(previous_max_end) > SESSION_GAP
    )
    flagged = buckets.withColumn("follows_pause", is_new_session)
    return _merge_intervals(flagged, F.count_if("follows_pause").over(host_window))


OFFERS = KeyedTable("offers", _merge_latest_offers)
SESSIONS = KeyedTable("crawl_sessions", _sessionize)


def upsert_offers(arrivals: Arrivals, store: TableStore) -> StreamingQuery:
    """Upsert the latest offer for each book. A failed fetch never deletes a book."""
    fetched_at = F.col("fetched_at")
    offers = read_books(
        arrivals.read(store.spark, FETCH_SCHEMA).filter(is_successful_fetch())
    ).select(
        "url",
        *_OFFER_COLUMNS,
        fetched_at.alias("first_seen"),
        fetched_at.alias("last_seen"),
    )
    return arrivals.publish("offers", offers, store, OFFERS.upsert)


def track_sessions(arrivals: Arrivals, store: TableStore) -> StreamingQuery:
    """Maintain crawl sessions per host from deduplicated fetches. A late fetch may merge two sessions."""
    fetches = arrivals.read(store.spark, FETCH_SCHEMA).select(
        "fetch_id",
        host(F.col("url")).alias("host"),
        F.col("fetched_at").alias("started_at"),
        F.col("fetched_at").alias("ended_at"),
        F.lit(1).alias("fetches"),
        (~is_successful_fetch()).cast("int").alias("failures"),
    )
    spans = fetches.dropDuplicates(["fetch_id"]).drop("fetch_id")
    return arrivals.publish("sessions", spans, store, SESSIONS.upsert)
