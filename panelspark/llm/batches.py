"""Transfer text and large binary values between Spark and its Python workers."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from panelspark.session import temporary_conf

BATCH_BYTES = 4 << 20

# Rows are megabytes in size and already compressed, so flush row groups early and skip re-encoding.
_BLOB_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

T = TypeVar("T")


def encode_utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def map_texts(
    text: Column | str,
    function: Callable[[Iterator[bytes]], Iterable],
    result_type: str,
) -> Column:
    """Apply `function` as an Arrow UDF that maps a batch of UTF-8 texts to one value per text."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.array(list(function(text.as_py() for text in texts)), arrow_type)

    return F.arrow_udf(process_batch, spark_type)(encode_utf8(text))


def map_rows(
    df: DataFrame, function: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply `function` to each partition's rows via `mapInArrow`, for expensive per-row work."""
    arrow_schema = spark_to_arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in chunk_by_size(
            function(iter_rows(batches)), _estimate_row_bytes, BATCH_BYTES
        ):
            yield to_record_batch(rows, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def with_memory_release(
    function: Callable[[Iterator[tuple]], Iterable[tuple]],
) -> Callable[[Iterator[tuple]], Iterator[tuple]]:
    """Wrap a `map_rows` function so that freed memory is released to the operating system.

    Python workers are reused across tasks and would otherwise stay at their peak memory usage.
    """

    def process_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        original_pool = pa.default_memory_pool()
        system_pool = pa.system_memory_pool()
        original_pool.release_unused()
        pa.set_memory_pool(system_pool)
        try:
            yield from function(rows)
        finally:
            # `release_unused` acts on the current default pool, whichever pool it is called on.
            system_pool.release_unused()
            pa.set_memory_pool(original_pool)
            original_pool.release_unused()

    return process_partition


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches sent to Python to `BATCH_BYTES` for actions run in this context."""
    return temporary_conf(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES)
    )


def iter_rows(batches: Iterable[pa.RecordBatch | pa.Table]) -> Iterator[tuple]:
    """Yield rows as tuples, converting about `BATCH_BYTES` at a time."""
    for batch in batches:
        step = max(1, len(batch) * BATCH_BYTES // max(batch.nbytes, 1))
        for start in range(0, len(batch), step):
            yield from zip(
                *[column.to_pylist() for column in batch.slice(start, step).columns]
            )


def spark_to_arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(rows: Sequence[tuple], arrow_schema: pa.Schema) -> pa.RecordBatch:
    """Convert tuples to an Arrow record batch."""
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(arrow_schema)))


def chunk_by_size(
    items: Iterable[T], size_fn: Callable[[T], int], limit: int
) -> Iterator[list[T]]:
    """Yield chunks of consecutive items, ending each once its total size reaches `limit`."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += size_fn(item)
        if chunk_size >= limit:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def save_blobs(df: DataFrame, folder: str) -> DataFrame:
    """Write large binary values to Parquet and read them back, cleaning up the shuffle files."""
    with temporary_conf(df.sparkSession, _SHUFFLE_CLEANUP, "true"):
        df.write.options(**_BLOB_OPTIONS).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _estimate_row_bytes(row: tuple) -> int:
    return sum(
        64 + len(value) if isinstance(value, bytes | str) else 64 for value in row
    ) + sum(getattr(value, "nbytes", 0) for value in row)
