"""Shared utilities for streaming jobs. Each job has a folder, a checkpoint and a readable result.

No job sets a watermark, because an export may revise arbitrarily old data. On restart, Spark
replays any unfinished batch from the checkpoint. All sinks are idempotent, so a replay does not
duplicate rows.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from panelspark.session import TABLE_DEFAULTS, apply_defaults
from panelspark.sources.tables import SCHEMAS
from panelspark.sources.upserts import UpsertTable


@dataclass(frozen=True)
class Poller:
    """Polls for a job's new input, for sources that do not provide notifications."""

    spark: SparkSession
    folder: str
    poll: Callable[[], None]

    def writer(self) -> DataStreamWriter:
        """Return a stream writer that calls `poll` once per trigger."""
        rate_stream = (
            self.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        return create_checkpointed_writer(rate_stream, self.folder).foreachBatch(
            lambda *_: self.poll()
        )


@dataclass(frozen=True)
class StreamJob:
    """Streaming queries that are ready to start. `result()` reads the output written so far."""

    writers: Sequence[DataStreamWriter]
    result: Callable[[], DataFrame]
    poller: Poller | None = None

    def start(self, interval: str = "1 minute") -> list[StreamingQuery]:
        """Start the queries in the background with the given trigger interval."""
        writers = [*self.writers, self.poller.writer()] if self.poller else self.writers
        return [writer.trigger(processingTime=interval).start() for writer in writers]

    def catch_up(self) -> None:
        """Process all input that has arrived since the last run, then stop."""
        if self.poller:
            self.poller.poll()
        for query in [
            writer.trigger(availableNow=True).start() for writer in self.writers
        ]:
            query.awaitTermination()


def stream_table(
    spark: SparkSession,
    landing_folder: str,
    table_name: str,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stream the named staged table from Parquet files arriving anywhere under `landing_folder`."""
    apply_defaults(spark, TABLE_DEFAULTS)
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(landing_folder, recursiveFileLookup=True)


def create_checkpointed_writer(stream: DataFrame, folder: str) -> DataStreamWriter:
    """Create a stream writer that checkpoints its offsets and state in the job's folder."""
    return stream.writeStream.option("checkpointLocation", f"{folder}/checkpoint")


def create_upsert_job(
    updates: DataFrame,
    folder: str,
    keys: Sequence[str],
    deleted: Column | bool = False,
) -> StreamJob:
    """Create a job that syncs a streaming aggregate to `<folder>/table` by upserting changed rows."""
    table = UpsertTable.create(
        updates.sparkSession, f"{folder}/table", updates.schema, keys
    )
    writer = create_checkpointed_writer(updates, folder).outputMode("update")
    return StreamJob(
        [writer.foreachBatch(lambda batch_df, _: table.upsert(batch_df, deleted))],
        table.read,
    )
