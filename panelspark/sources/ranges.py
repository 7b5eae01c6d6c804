"""Seekable file objects backed by in-memory byte ranges or on-demand range requests."""

import io
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from typing import BinaryIO

from pyarrow import fs

MIN_REQUEST_BYTES = 4 * 1024
MAX_REQUEST_BYTES = 4 * 1024 * 1024


class StorageError(Exception):
    """A storage read failed. This does not imply a corrupt file, so the task is retried."""


@contextmanager
def open_ranged(store: fs.FileSystem, path: str) -> Iterator[BinaryIO]:
    """Open a file in `store` for byte-range reads."""
    with store.open_input_file(path) as file:

        def read_range(offset: int, length: int) -> bytes:
            try:
                return file.read_at(length, offset)
            except OSError as exc:
                raise StorageError(f"cannot read {path}") from exc

        yield _RangedFile(read_range, file.size())


def open_sparse_file(chunks: Mapping[int, bytes], n_bytes: int) -> BinaryIO:
    """Open a sparse file backed by chunks keyed by offset. Missing ranges read as zeros."""

    def read_range(offset: int, length: int) -> bytes:
        buffer = bytearray(length)
        for chunk_start, chunk in chunks.items():
            start = max(chunk_start, offset)
            end = min(chunk_start + len(chunk), offset + length)
            if start < end:
                buffer[start - offset : end - offset] = chunk[
                    start - chunk_start : end - chunk_start
                ]
        return bytes(buffer)

    return _RangedFile(read_range, n_bytes)


class _RangedFile(io.RawIOBase):
    """A seekable reader whose read-ahead grows by a quarter of the bytes read sequentially, up to a cap."""

    def __init__(self, read_range: Callable[[int, int], bytes], n_bytes: int):
        self._fetch, self._n_bytes = read_range, n_bytes
        self._position = self._stretch_start = self._buffer_start = 0
        self._buffer = b""

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        origins = {
            io.SEEK_SET: 0,
            io.SEEK_CUR: self._position,
            io.SEEK_END: self._n_bytes,
        }
        if origins[whence] + offset < 0:
            raise OSError("position before the start of the file")
        self._position = origins[whence] + offset
        return self._position

    def readinto(self, target: bytearray) -> int:
        start = self._position
        end = min(self._position + len(target), self._n_bytes)
        if end <= start:
            return 0
        if not self._buffer_start <= start <= self._buffer_start + len(self._buffer):
            self._buffer, self._buffer_start, self._stretch_start = b"", start, start
        if end > (buffer_end := self._buffer_start + len(self._buffer)):
            read_ahead = min(
                MIN_REQUEST_BYTES + (start - self._stretch_start) // 4,
                MAX_REQUEST_BYTES,
            )
            length = min(max(end - buffer_end, read_ahead), self._n_bytes - buffer_end)
            unread = self._buffer[start - self._buffer_start :]
            self._buffer, self._buffer_start = (
                unread + self._fetch(buffer_end, length),
                start,
            )
        data = self._buffer[start - self._buffer_start : end - self._buffer_start]
        target[: len(data)] = data
        self._position += len(data)
        return len(data)
