"""A JSON commit log for publishing data atomically on any Hadoop file system.

Writers write data to a new folder and then append a record that points to it. Readers only follow
the latest record, so they never see partial writes and nothing is ever overwritten.
"""

import json
from bisect import bisect_left

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from panelspark.sources.paths import locate
from panelspark.workspace import make_unique_name


class Journal:
    """An append-only log of sequentially numbered records. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self._files, self._folder = locate(spark, folder)

    def latest(self) -> dict | None:
        """Return the latest record, or None if the journal is empty."""
        sequence_number = self._last_number()
        if sequence_number == 0:
            return None
        stream = self._files.open(self._record(sequence_number))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def append(self, record: dict) -> None:
        """Append a record atomically by writing a temporary file and renaming it."""
        temp_path = self._folder.suffix(f"/{make_unique_name('draft')}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(record, ensure_ascii=False, indent=1).encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._record(self._last_number() + 1)):
            raise OSError(f"another writer has appended to {self._folder.toString()}")

    def _record(self, sequence_number: int) -> JavaObject:
        return self._folder.suffix(f"/{sequence_number:08d}.json")

    def _last_number(self) -> int:
        def is_unused(sequence_number: int) -> bool:
            return not self._files.exists(self._record(sequence_number))

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_unused
        )
