"""Materialize intermediate results in the cluster's shared folder, so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from panelspark.session import temporary_conf
from panelspark.sources.paths import locate

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# A task that writes to more table partitions than this falls back to sorting its remaining rows.
MAX_OPEN_FILES = 16

_stage_folder: ContextVar[str | None] = ContextVar("stage_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="panelspark-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def make_unique_name(prefix: str) -> str:
    """Return a folder name that is unique across runs."""
    return f"{prefix}-{uuid.uuid4().hex}"


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the shared folder."""
    return f"{get_shared_folder(spark)}/{make_unique_name(prefix)}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a uniquely named temporary folder in the shared folder, and delete it on exit."""
    folder = new_folder(spark, "scratch")
    filesystem, path = locate(spark, folder)
    filesystem.mkdirs(path)
    try:
        yield folder
    finally:
        filesystem.delete(path, True)


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that `materialize_table` wrote within this context.

    Intended for jobs that save their results elsewhere. DataFrames derived from these tables must
    not be used after the context exits.
    """
    with scratch_folder(spark) as folder:
        token = _stage_folder.set(folder)
        try:
            yield
        finally:
            _stage_folder.reset(token)


def new_stage_path(spark: SparkSession) -> str:
    """Return a new intermediate table path, scoped to the active `temporary_stages`, if any."""
    return (
        f"{_stage_folder.get() or get_shared_folder(spark)}/{make_unique_name('stage')}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and truncate its lineage with a reliable checkpoint."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_table(df: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize `df` as a Parquet table.

    The fixed cost is higher than for `materialize`, but pays off when readers need only a few
    columns or rows, and in loops, where the size estimates that a checkpoint inherits would
    multiply with every iteration.
    """
    return save_table(df, new_stage_path(df.sparkSession), *partition_by)


def materialize_partitions(df: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize `df` as a Parquet table with a few partitions that can be read independently.

    Each task keeps one file open per partition, so Spark need not sort its rows by partition first.
    """
    with temporary_conf(
        df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", str(MAX_OPEN_FILES)
    ):
        return materialize_table(df, *partition_by)


def materialize_with_metrics(
    df: DataFrame,
    *metrics: Column,
    store: Callable[[DataFrame], DataFrame] = materialize,
) -> tuple[DataFrame, list]:
    """Materialize `df` and collect count or sum metrics over its rows in the same job."""
    observation = Observation()
    named_metrics = {f"total_{i}": metric for i, metric in enumerate(metrics)}
    materialized = store(
        df.observe(
            observation, *[metric.alias(name) for name, metric in named_metrics.items()]
        )
    )
    return materialized, [observation.get[name] or 0 for name in named_metrics]


def save_table(df: DataFrame, folder: str, *partition_by: str) -> DataFrame:
    """Write `df` as Parquet and read it back. `folder` must not already exist."""
    df.write.parquet(folder, partitionBy=list(partition_by) or None)
    saved_df = df.sparkSession.read.schema(df.schema).parquet(folder)
    return saved_df.select(*df.columns) if partition_by else saved_df
