"""Write a stream to a `TableStore` with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tablemill.sources import scratch
from tablemill.sources.store import Draft, TableStore


@dataclass(frozen=True)
class Arrivals:
    """A streaming source that reads Parquet files from a directory.

    With an `interval` such as "1 minute", the job runs continuously on that trigger interval.
    Without one, it processes all available files and stops; the next run resumes from the
    checkpoint.
    """

    folder: str
    files_per_batch: int | None = None
    interval: str | None = None

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        reader = spark.readStream.schema(schema)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.folder)

    def publish(
        self,
        job_name: str,
        stream_df: DataFrame,
        store: TableStore,
        apply_batch: Callable[[Draft, DataFrame], None],
    ) -> StreamingQuery:
        """Start `stream_df`, writing each micro-batch to a new release with `apply_batch`.

        Spark replays a batch if it stops before committing it to the checkpoint. To keep writes
        idempotent, the batch ID is also recorded in the release, atomically with its tables.
        """
        checkpoint = store.root / f"checkpoints/{job_name}"
        if job_name in store.release().notes and not checkpoint.exists():
            raise RuntimeError(
                f"{checkpoint.path} is gone; it said which files were taken"
            )

        def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id <= store.release().notes.get(job_name, -1):
                # Already published, but stateful operators only commit state if the batch runs.
                batch_df.write.format("noop").mode("append").save()
                return
            with scratch.scope(store.spark), store.change() as draft:
                apply_batch(draft, batch_df)
                draft.notes[job_name] = batch_id

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.foreachBatch(publish_batch)
            .option("checkpointLocation", checkpoint.path)
            .trigger(**trigger)
            .start()
        )
