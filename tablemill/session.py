"""Create a Spark session with the recommended configuration for these jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings only improve performance or readability; they do not affect results.
RECOMMENDED_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def get_session(
    app_name: str = "tablemill", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `settings` override `RECOMMENDED_CONFIG`."""
    config = {**RECOMMENDED_CONFIG, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()
