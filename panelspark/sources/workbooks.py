"""List files recursively and decode workbooks into sheet rows. Both steps run on the executors."""

import io
import posixpath
from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cache, partial
from itertools import accumulate
from typing import BinaryIO, NamedTuple, Self

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from panelspark.functions.cells import CELL_TYPE, flatten_cell, is_present
from panelspark.functions.constants import create_literal_df
from panelspark.grains import SOURCE_ORDER, SOURCE_ROW_KEY
from panelspark.operators.joins import (
    Lookup,
    join_lookup,
    size_in_bytes,
    repartition_across_cores,
)
from panelspark.sources.listing import list_files_recursive
from panelspark.sources.paths import to_arrow_uri, locate
from panelspark.sources.ranges import open_sparse_file, open_ranged
from panelspark.sources.slices import SheetSlice
from panelspark.sources.xlsx import (
    UNREADABLE_FILE_ERRORS,
    Directory,
    CellValue,
    split_tab,
    read_directory,
    read_rows,
)
from panelspark.workspace import materialize_table, materialize_with_metrics, save_table

FILE_LISTING_SCHEMA = "path string, n_bytes long, root string"
BYTES_PER_TASK = 4 * 1024 * 1024
MAX_TAB_BYTES = 2 * BYTES_PER_TASK
CELLS_PER_BATCH = 100_000

_DECODED_SCHEMA = (
    f"path string, sheet_no int, row_no int, cells array<{CELL_TYPE}>, error string"
)
_ARROW_SPLIT_TYPE = pa.struct(
    {
        "path": pa.string(),
        "n_bytes": pa.int64(),
        "root": pa.string(),
        "content": pa.binary(),
        "tabs": pa.list_(pa.int32()),
        "pieces": pa.map_(pa.int64(), pa.binary()),
        "rows_before": pa.int64(),
        "xml": pa.binary(),
        "error": pa.string(),
    }
)
_ARROW_CELL_FIELDS = {
    "num": (float, pa.float64()),
    "text": (str, pa.string()),
    "ts": (datetime, pa.timestamp("us")),
    "flag": (bool, pa.bool_()),
}


class FileSplit(NamedTuple):
    """An input split for one task: a whole file, a subset of its `tabs`, or a slice of one tab.

    The data is either read from under `root` or embedded in the split: as the full `content`, or
    as `pieces`, the `(offset, bytes)` pairs that the tabs need. A slice embeds its own `xml`, with
    `rows_before` as its row offset. A file found to be unreadable during split planning gets a
    split with `error` set.
    """

    path: str
    n_bytes: int
    root: str | None = None
    content: bytes | None = None
    tabs: list[int] | None = None
    pieces: list[tuple[int, bytes]] | None = None
    rows_before: int = 0
    xml: bytes | None = None
    error: str | None = None

    @property
    def n_carried(self) -> int:
        """The size in bytes of the file data embedded in this split."""
        payloads = [self.content, self.xml, *dict(self.pieces or ()).values()]
        return sum(map(len, filter(None, payloads)))


class _DecodedRow(NamedTuple):
    path: str
    sheet_no: int | None = None
    row_no: int | None = None
    values: Sequence[CellValue] = ()
    error: str | None = None


@dataclass(frozen=True)
class DecodedWorkbooks:
    """Decoded sheet `rows` and their source `files`, with an `error` for each unreadable file."""

    rows: DataFrame
    files: DataFrame

    def unreadable(self) -> DataFrame:
        """Return the files that could not be decoded, with their error messages."""
        return self.files.where(F.isnotnull("error"))

    def save(self, folder: str) -> Self:
        """Write the tables `sheet_rows.parquet` and `quarantine.parquet` into a new folder."""
        self.unreadable().write.parquet(f"{folder}/quarantine.parquet")
        return replace(self, rows=save_table(self.rows, f"{folder}/sheet_rows.parquet"))

    def cells(self) -> DataFrame:
        """Return one row per non-missing cell: its position, and its value in one of four columns."""
        cells = self.rows.select(
            *SOURCE_ROW_KEY, F.posexplode("cells").alias("col_no", "cell")
        )
        return cells.where(is_present(F.col("cell"))).select(
            *SOURCE_ORDER, *flatten_cell()
        )


def scan_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """List all files under `root` without opening them, as relative `path`, `n_bytes` and `root` URI.

    Folders are listed in parallel, and their files are distributed across all tasks. If `root` is
    a file, only that file is listed.

    Spark's `binaryFile` source is unsuitable here. It holds the whole listing in one process, and
    it silently skips empty files and names that start with `_` or `.`, all of which have to be
    loaded, reported or quarantined.
    """
    filesystem, path = locate(spark, root)
    if filesystem.isFile(path):
        size = filesystem.getFileStatus(path).getLen()
        parent = filesystem.makeQualified(path).getParent()
        entry = (path.getName(), size, to_arrow_uri(spark, parent.toString()))
        return create_literal_df(spark, [entry], FILE_LISTING_SCHEMA)
    uri = to_arrow_uri(spark, root)
    return list_files_recursive(spark, uri).withColumn("root", F.lit(uri))


def plan_splits(
    files: DataFrame,
    bytes_per_task: int = BYTES_PER_TASK,
    max_tab_bytes: int = MAX_TAB_BYTES,
) -> DataFrame:
    """Divide files into `FileSplit`s of about `bytes_per_task` of sheet data each.

    Only files above that size are opened, to read their directory. A sheet larger than
    `max_tab_bytes` is fetched once, here, and split into row slices. Splits are sized to exceed the
    shared strings and styles that each one needs, so they total at most about twice the file size.
    """
    if "content" in files.columns:
        files = files.selectExpr("path", "length(content) as n_bytes", "content")
    else:
        files = files.select("path", "n_bytes", "root")
    plan_partition = partial(_plan_partition_splits, bytes_per_task, max_tab_bytes)
    return files.mapInArrow(plan_partition, from_arrow_type(_ARROW_SPLIT_TYPE))


def read_sheets(
    files: DataFrame,
    bytes_per_task: int = BYTES_PER_TASK,
    max_tab_bytes: int = MAX_TAB_BYTES,
) -> DecodedWorkbooks:
    """Decode every sheet of every file once. An unreadable file yields no rows at all.

    `files` has a `path` and either the bytes in `content`, or `n_bytes` and the `root` to open it
    from. Large files are split across tasks by sheet, and large sheets by row. Each task reads only
    the archive members that it needs, and streams its output rows.
    """
    planned_splits = plan_splits(files, bytes_per_task, max_tab_bytes)
    splits = repartition_across_cores(planned_splits, "path", "tabs", "rows_before")
    decoded = splits.mapInArrow(_decode_batches, _DECODED_SCHEMA)
    is_data_row = F.isnotnull("row_no")
    has_error = F.isnotnull("error")
    failed_path_bytes = size_in_bytes(decoded.select("path"), among=has_error)
    decoded, (n_bytes,) = materialize_with_metrics(
        decoded, failed_path_bytes, store=materialize_table
    )
    failed_paths = Lookup.sized(decoded.where(has_error).select("path"), n_bytes)
    rows = decoded.where(is_data_row).drop("error")
    return DecodedWorkbooks(
        rows=join_lookup(rows, failed_paths, ["path"], SOURCE_ROW_KEY, "left_anti"),
        files=decoded.where(~is_data_row)
        .groupBy("path")
        .agg(F.min("error").alias("error")),
    )


def group_tabs(directory: Directory, bytes_per_task: int) -> list[list[int]]:
    """Group consecutive tabs, targeting a size no smaller than the members every group reads."""
    target_bytes = _target_split_bytes(directory, bytes_per_task)
    groups, n_bytes = [[]], 0
    for tab, byte_range in enumerate(directory.tabs):
        if n_bytes >= target_bytes:
            groups.append([])
            n_bytes = 0
        groups[-1].append(tab)
        n_bytes += len(byte_range)
    return groups


def _target_split_bytes(directory: Directory, bytes_per_task: int) -> int:
    return max(bytes_per_task, sum(map(len, directory.common)))


class _SplitOpener:
    """Opens a task's splits, reusing one connection per filesystem."""

    def __init__(self):
        self._connect = cache(fs.FileSystem.from_uri)

    def open(self, split: FileSplit, whole: bool) -> AbstractContextManager[BinaryIO]:
        if split.pieces is not None:
            return open_sparse_file(dict(split.pieces), split.n_bytes)
        if split.root is None:
            return io.BytesIO(split.content)
        filesystem, base_path = self._connect(split.root)
        full_path = posixpath.join(base_path, split.path)
        if not whole:
            return open_ranged(filesystem, full_path)
        with filesystem.open_input_file(full_path) as file:
            return io.BytesIO(file.read())


def _plan_partition_splits(
    bytes_per_task: int, max_tab_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    opener = _SplitOpener()

    def split_file(file: FileSplit) -> Iterator[FileSplit]:
        if (file.n_bytes or 0) <= bytes_per_task:
            yield file
            return
        with opener.open(file, whole=False) as stream:
            try:
                yield from _split_workbook(file, stream, bytes_per_task, max_tab_bytes)
            except UNREADABLE_FILE_ERRORS as exc:
                yield FileSplit(file.path, file.n_bytes, error=_format_error(exc))

    for batch in batches:
        splits, n_bytes = [], 0
        for split in (
            split
            for file in batch.to_pylist()
            for split in split_file(FileSplit(**file))
        ):
            if n_bytes >= BYTES_PER_TASK:
                yield pa.RecordBatch.from_struct_array(
                    pa.array(splits, _ARROW_SPLIT_TYPE)
                )
                splits, n_bytes = [], 0
            splits.append(split)
            n_bytes += split.n_carried
        yield pa.RecordBatch.from_struct_array(pa.array(splits, _ARROW_SPLIT_TYPE))


def _split_workbook(
    file: FileSplit, stream: BinaryIO, bytes_per_task: int, max_tab_bytes: int
) -> Iterator[FileSplit]:
    directory = read_directory(stream)
    target_bytes = _target_split_bytes(directory, bytes_per_task)
    for group in group_tabs(directory, bytes_per_task):
        sliced_tabs = set()
        for tab in group:
            if len(directory.tabs[tab]) > max(max_tab_bytes, 2 * target_bytes):
                for sheet_slice in split_tab(stream, tab, target_bytes):
                    sliced_tabs.add(tab)
                    yield _build_split(file, [tab], set(directory.common))._replace(
                        **sheet_slice._asdict()
                    )
        unsliced_tabs = [tab for tab in group if tab not in sliced_tabs]
        if unsliced_tabs or not sliced_tabs:
            yield _build_split(
                file,
                unsliced_tabs,
                {*directory.common, *[directory.tabs[i] for i in unsliced_tabs]},
            )


def _build_split(
    file: FileSplit, tabs: list[int], byte_ranges: set[range]
) -> FileSplit:
    if file.content is None:
        return file._replace(tabs=tabs)
    chunks = [
        (byte_range.start, file.content[byte_range.start : byte_range.stop])
        for byte_range in byte_ranges
    ]
    return FileSplit(file.path, file.n_bytes, tabs=tabs, pieces=chunks)


def _decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, n_cells = [], 0
    for row in _iter_decoded_rows(batches):
        rows.append(row)
        n_cells += 1 + len(row.values)
        if n_cells >= CELLS_PER_BATCH:
            yield _to_arrow(rows)
            rows, n_cells = [], 0
    if rows:
        yield _to_arrow(rows)


def _iter_decoded_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[_DecodedRow]:
    """Yield each split's data rows, then a status row that has no position and holds any error."""
    opener = _SplitOpener()
    for split in (FileSplit(**row) for batch in batches for row in batch.to_pylist()):
        error = split.error
        sheet_slice = split.xml and SheetSlice(split.rows_before, split.xml)
        if error is None:
            # A storage error should fail the task so that Spark retries it, not quarantine the file.
            with opener.open(split, whole=split.tabs is None) as file:
                try:
                    for row in read_rows(file, split.tabs, sheet_slice):
                        yield _DecodedRow(split.path, *row)
                except UNREADABLE_FILE_ERRORS as exc:
                    error = _format_error(exc)
        yield _DecodedRow(split.path, error=error)


def _format_error(exc: Exception) -> str:
    return f"{type(exc).__name__}: {exc}"


def _to_arrow(rows: Sequence[_DecodedRow]) -> pa.RecordBatch:
    paths, sheet_nos, row_nos, row_values, errors = zip(*rows)
    values = [value for row in row_values for value in row]
    fields = [
        pa.array(
            [value if type(value) is python_type else None for value in values],
            arrow_type,
        )
        for python_type, arrow_type in _ARROW_CELL_FIELDS.values()
    ]
    null_mask = pa.array([value is None for value in values], pa.bool_())
    cells = pa.StructArray.from_arrays(fields, list(_ARROW_CELL_FIELDS), mask=null_mask)
    offsets = pa.array(accumulate(map(len, row_values), initial=0), pa.int32())
    return pa.record_batch(
        {
            "path": pa.array(paths, pa.string()),
            "sheet_no": pa.array(sheet_nos, pa.int32()),
            "row_no": pa.array(row_nos, pa.int32()),
            "cells": pa.ListArray.from_arrays(offsets, cells),
            "error": pa.array(errors, pa.string()),
        }
    )
