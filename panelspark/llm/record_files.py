"""Append-only record files, written by tasks and read by byte range using an index.

Each task attempt writes to unique file names, and only the attempt that Spark commits adds rows to
the index. Orphaned files from lost executors are therefore never read.
"""

import posixpath
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter
from uuid import uuid4

from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.session import get_task_count

LOCATION_SCHEMA = "file string, offset long, length long"
MAX_FILE_BYTES = 1 << 30
MAX_READ_BYTES = 4 << 20
MAX_GAP_BYTES = 64 << 10


def append_records(
    uri: str,
    prefix: str,
    suffix: str,
    records: Iterable[tuple],
    target_file_bytes: int = MAX_FILE_BYTES,
) -> Iterator[tuple]:
    """Write the bytes of each (data, *metadata) record; yield (file, offset, length, *metadata)."""
    filesystem, directory = fs.FileSystem.from_uri(uri)
    records, attempt_id = iter(records), uuid4().hex
    for file_index, first_record in enumerate(records):
        filesystem.create_dir(directory)
        filename = f"{prefix}-{attempt_id}-{file_index:05d}{suffix}"
        offset = 0
        with filesystem.open_output_stream(
            posixpath.join(directory, filename), None, 1 << 20
        ) as file:
            for data, *metadata in chain([first_record], records):
                file.write(data)
                yield filename, offset, len(data), *metadata
                offset += len(data)
                if offset >= target_file_bytes:
                    break


def repartition_by_file_range(index_df: DataFrame) -> DataFrame:
    """Repartition index rows by file and byte range, sorting each partition by file and offset."""
    range_id = F.expr(f"`offset` div {MAX_READ_BYTES}")
    partitioned_df = index_df.repartition(
        get_task_count(index_df.sparkSession), "file", range_id
    )
    return partitioned_df.sortWithinPartitions("file", "offset")


def fetch_records(
    uri: str, rows: Iterable[tuple], gap_bytes: int = MAX_GAP_BYTES
) -> Iterator[tuple]:
    """Read the bytes for sorted (file, offset, length, *metadata) rows; yield (data, *metadata)."""
    filesystem, directory = fs.FileSystem.from_uri(uri)
    for filename, file_rows in groupby(rows, itemgetter(0)):
        with filesystem.open_input_file(posixpath.join(directory, filename)) as file:
            for start, end, range_rows in coalesce_ranges(file_rows, gap_bytes):
                data = file.read_at(end - start, start)
                for _, offset, length, *metadata in range_rows:
                    yield data[offset - start : offset - start + length], *metadata


def coalesce_ranges(
    rows: Iterable[tuple], gap_bytes: int
) -> Iterator[tuple[int, int, list]]:
    """Merge one file's sorted byte ranges into bounded reads, allowing gaps up to `gap_bytes`."""
    start = 0
    end = 0
    requested_bytes = 0
    range_rows = []
    for row in rows:
        _, offset, length, *_ = row
        if range_rows and (
            offset - end > gap_bytes
            or max(end - start, requested_bytes) >= MAX_READ_BYTES
        ):
            yield start, end, range_rows
            range_rows = []
        if not range_rows:
            start, end, requested_bytes = offset, offset, 0
        range_rows.append(row)
        end = max(end, offset + length)
        requested_bytes = requested_bytes + length
    if range_rows:
        yield start, end, range_rows
