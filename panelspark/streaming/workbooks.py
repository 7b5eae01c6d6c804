"""Incrementally update a dataset as workbooks arrive."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from panelspark.layouts import DEFAULT_RULES, ExportRules
from panelspark.plans.incremental import IncrementalDataset
from panelspark.sources.paths import locate
from panelspark.sources.workbooks import FILE_LISTING_SCHEMA, scan_workbooks
from panelspark.streaming.jobs import Poller, StreamJob, create_checkpointed_writer
from panelspark.workspace import materialize

# The product of these two limits is the maximum number of workbooks per micro-batch.
ARRIVALS_PER_LOG_FILE = 1000
LOG_FILES_PER_BATCH = 100


def watch_workbooks(
    spark: SparkSession, root: str, folder: str, rules: ExportRules = DEFAULT_RULES
) -> StreamJob:
    """Ingest workbooks as they arrive under `root`. Files must be moved into place atomically.

    The executors list files exactly as in a batch build, and new paths are appended to the log at
    `<folder>/arrivals`. That log is the streaming source, so workbooks are opened only where they
    are decoded, and their bytes are never shuffled.
    """
    log_folder = f"{folder}/arrivals"
    filesystem, path = locate(spark, log_folder)
    filesystem.mkdirs(path)

    def log_new_files() -> None:
        logged_files = spark.read.schema(FILE_LISTING_SCHEMA).parquet(log_folder)
        new_files = materialize(
            scan_workbooks(spark, root).join(logged_files, "path", "left_anti")
        )
        if not new_files.isEmpty():
            new_files.write.option("maxRecordsPerFile", ARRIVALS_PER_LOG_FILE).parquet(
                log_folder, mode="append"
            )

    reader = spark.readStream.schema(FILE_LISTING_SCHEMA).option(
        "maxFilesPerTrigger", LOG_FILES_PER_BATCH
    )
    job = ingest_workbooks(reader.parquet(log_folder), folder, rules)
    return replace(job, poller=Poller(spark, f"{folder}/poller", log_new_files))


def ingest_workbooks(
    files: DataFrame, folder: str, rules: ExportRules = DEFAULT_RULES
) -> StreamJob:
    """Validate each file in a stream, and upsert the valid ones into one saved table per grain.

    Invalid files go to the quarantine table and do not stop the stream. The result matches a
    single batch build over the same files.
    """
    dataset = IncrementalDataset(files.sparkSession, folder, rules)
    writer = create_checkpointed_writer(files, folder).foreachBatch(
        lambda batch_df, _: dataset.add(batch_df)
    )
    return StreamJob([writer], dataset.cells)
