"""Distributed recursive file listing for folder trees of any shape.

In each round, a task traverses a limited number of subfolders and defers the rest, which are
repartitioned across all tasks for the next round. A small tree is listed in a single round, and a
wide one quickly scales out to every core.
"""

import os
import posixpath
from collections import deque
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import islice
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.operators.joins import repartition_across_cores
from panelspark.workspace import materialize_with_metrics

ENTRIES_PER_BATCH = 10_000
FOLDERS_PER_ROUND = 32

_ENTRY_SCHEMA = "path string, n_bytes long, is_folder boolean"
_ARROW_ENTRY_TYPE = pa.struct(
    {"path": pa.string(), "n_bytes": pa.int64(), "is_folder": pa.bool_()}
)


class ListingEntry(NamedTuple):
    """A file or folder. File sizes may not be known yet, and folder paths end in a slash."""

    path: str
    n_bytes: int | None = None
    is_folder: bool = False


def list_files_recursive(spark: SparkSession, root: str) -> DataFrame:
    """List the relative `path` and `n_bytes` of each file under a URI, partitioned across all tasks."""
    folders_df = spark.range(1, numPartitions=1).select(F.lit("").alias("path"))
    file_dfs, n_folders = [], 1
    while n_folders:
        listed_df = repartition_across_cores(
            folders_df.mapInArrow(partial(_walk_folders, root), _ENTRY_SCHEMA), "path"
        )
        sized_df = listed_df.mapInArrow(partial(_add_file_sizes, root), _ENTRY_SCHEMA)
        entries_df, (n_folders,) = materialize_with_metrics(
            sized_df, F.count_if("is_folder")
        )
        file_dfs.append(entries_df.where("not is_folder"))
        folders_df = entries_df.where("is_folder").select("path")
    return reduce(DataFrame.union, file_dfs).select("path", "n_bytes")


def walk(
    filesystem: fs.FileSystem, base_path: str, folder: str
) -> Iterator[ListingEntry]:
    """Walk a folder and up to `FOLDERS_PER_ROUND` subfolders, yielding files and unvisited folders."""
    queue = deque([folder])
    folder_budget = FOLDERS_PER_ROUND
    while queue:
        for entry in _list_entries(filesystem, base_path, queue.popleft()):
            if entry.is_folder and folder_budget:
                queue.append(entry.path)
                folder_budget -= 1
            else:
                yield entry


def _list_entries(
    filesystem: fs.FileSystem, base_path: str, folder: str
) -> Iterator[ListingEntry]:
    """Yield the immediate children of a folder.

    On a mounted file system, names are streamed and size lookups, which cost one request each, are
    deferred to parallel tasks. On other file systems, `pyarrow.fs` returns names and sizes in one
    call. Symlinks are followed unless they point to an ancestor, whose files are already listed.
    """
    folder_path = posixpath.join(base_path, folder)
    if isinstance(filesystem, fs.LocalFileSystem):
        with os.scandir(folder_path) as entries:
            for entry in entries:
                if entry.is_file():
                    yield ListingEntry(folder + entry.name)
                elif entry.is_dir() and not _is_symlink_cycle(entry):
                    yield ListingEntry(f"{folder}{entry.name}/", is_folder=True)
        return
    for info in filesystem.get_file_info(fs.FileSelector(folder_path)):
        if info.is_file:
            yield ListingEntry(folder + info.base_name, info.size)
        elif info.type == fs.FileType.Directory:
            yield ListingEntry(f"{folder}{info.base_name}/", is_folder=True)


def _is_symlink_cycle(entry: os.DirEntry) -> bool:
    path = Path(entry.path)
    return entry.is_symlink() and any(map(path.samefile, path.parents))


def _walk_folders(
    root: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = fs.FileSystem.from_uri(root)
    folders = (folder for batch in batches for folder in batch["path"].to_pylist())
    return _to_record_batches(
        entry for folder in folders for entry in walk(filesystem, base_path, folder)
    )


def _add_file_sizes(
    root: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Look up missing file sizes, skipping files deleted since they were listed."""
    filesystem, base_path = fs.FileSystem.from_uri(root)

    def fill_missing_sizes(entries: Iterable[ListingEntry]) -> Iterator[ListingEntry]:
        for entry in entries:
            if entry.is_folder or entry.n_bytes is not None:
                yield entry
            elif (
                info := filesystem.get_file_info(posixpath.join(base_path, entry.path))
            ).is_file:
                yield ListingEntry(entry.path, info.size)

    return _to_record_batches(
        fill_missing_sizes(
            ListingEntry(**row) for batch in batches for row in batch.to_pylist()
        )
    )


def _to_record_batches(entries: Iterator[ListingEntry]) -> Iterator[pa.RecordBatch]:
    while batch := list(islice(entries, ENTRIES_PER_BATCH)):
        yield pa.RecordBatch.from_struct_array(pa.array(batch, _ARROW_ENTRY_TYPE))
