"""Shared streaming infrastructure: table and checkpoint locations, and idempotent sinks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tracelake import schemas
from tracelake.session import clone_session, task_slots
from tracelake.sources.storage import join, to_uri
from tracelake.sources.upserts import BatchTable, UpsertTable

_POLL_SECONDS = 1
_STREAM_CONFIG = {
    # Store state on executor disks instead of the heap, and upload only changelogs.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the number of state rows would cost a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # No job buffers rows until a watermark passes, so a no-data micro-batch would emit nothing.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


class StreamJob:
    """One run of a streaming job. Later runs on the same ``folder`` resume from its checkpoints.

    With an ``interval`` such as ``"1 minute"``, the job runs until it is stopped. Without one, it
    processes the available input and terminates, which suits scheduled runs. ``state_partitions``
    is fixed by the first run and defaults to one per core.

    Read input streams from ``stream_session``, which has the streaming configuration applied.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        interval: str | None = None,
        state_partitions: int | None = None,
    ):
        shuffle_conf = {
            "spark.sql.shuffle.partitions": str(state_partitions or task_slots(spark))
        }
        self.spark, self.interval = spark, interval
        self.stream_session = clone_session(spark, _STREAM_CONFIG | shuffle_conf)
        self.queries: list[StreamingQuery] = []
        self._folder = to_uri(folder)
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )

    def watch_stage(
        self,
        folder: str,
        schema: StructType = schemas.STAGED_REPORT_SCHEMA,
        files_per_batch: int | None = None,
    ) -> DataFrame:
        """Read a Parquet folder as a stream. By default, each batch includes all new files."""
        reader = self.stream_session.readStream.schema(schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(to_uri(folder), recursiveFileLookup=True)

    def location(self, name: str) -> str:
        """Return the URI of the table ``name`` in this job's folder."""
        return join(self._folder, name)

    def batch_table(self, name: str, schema: StructType | str) -> BatchTable:
        """Return an append-only table in this job's folder."""
        return BatchTable(self.spark, self.location(name), schema)

    def upsert_table(
        self, name: str, schema: StructType | str, keys: Sequence[str]
    ) -> UpsertTable:
        """Return an upsert table in this job's folder, keyed by ``keys``."""
        return UpsertTable(self.spark, self.location(name), schema, keys)

    def append(self, name: str, stream: DataFrame) -> BatchTable:
        """Start appending a stream to the table ``name``."""
        table = self.batch_table(name, stream.schema)
        self.start(name, stream, table.write)
        return table

    def upsert(
        self, name: str, aggregates: DataFrame, keys: Sequence[str]
    ) -> UpsertTable:
        """Start upserting a streaming aggregation's updated rows into the table ``name``."""
        table = self.upsert_table(name, aggregates.schema, keys)

        def upsert_batch(updates: DataFrame, batch_id: int) -> None:
            if table.history.has_source(batch_name(batch_id)):
                # A replayed batch must still be computed, or Spark's state would not advance.
                updates.write.format("noop").mode("append").save()
            else:
                table.upsert(updates, batch_name(batch_id))

        self.start(name, aggregates, upsert_batch, "update")
        return table

    def start(
        self,
        name: str,
        stream: DataFrame,
        batch_handler: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> None:
        """Start a query that passes each micro-batch to ``batch_handler`` at least once."""
        self.queries.append(
            stream.writeStream.foreachBatch(batch_handler)
            .outputMode(output_mode)
            .option("checkpointLocation", self.location(f"{name}.progress"))
            .trigger(**self._trigger)
            .start()
        )

    def at_every_trigger(self, name: str, action: Callable[[], None]) -> None:
        """Run ``action`` immediately and, if the job has an interval, again on every trigger."""
        action()
        if self.interval:
            ticks = self.stream_session.readStream.load(
                format="rate-micro-batch", rowsPerBatch=1
            )
            self.start(name, ticks, lambda *_: action())

    def wait(self) -> None:
        """Block until the job ends. If one query fails, stop the others and raise its error."""
        try:
            running = self.queries
            while running:
                running = [
                    query
                    for query in running
                    if not query.awaitTermination(_POLL_SECONDS)
                ]
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop all queries, preserving their checkpoints."""
        for query in self.queries:
            query.stop()


def batch_name(batch_id: int) -> str:
    """Return the source name that identifies a micro-batch in a table's history."""
    return f"batch {batch_id}"


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` within the context. Its lineage is preserved, so it can be recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()
