"""A keyed, merge-on-read Parquet table whose upsert cost scales with batch size, not table size.

Each upsert is written as a new segment, and reads keep the highest-priority row per key. When enough
segments accumulate at one level, they are compacted into one, so a table has about log n segments
after n upserts. Upserts are idempotent, which makes batch retries safe. The journal records each
segment's size, so reads and compactions do not need a scan to count rows.
"""

import posixpath
from collections.abc import Sequence
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelspark.operators.blocks import BLOCK, BlockedRows, block_size_aggregates
from panelspark.operators.merge import first_by
from panelspark.sources.journal import Journal
from panelspark.sources.paths import list_folders
from panelspark.workspace import materialize_with_metrics, save_table, make_unique_name

SEGMENTS_PER_FOLD = 6


class UpsertTable:
    """A keyed table in `folder`, initialized by `create`. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._journal = Journal(spark, f"{folder}/_versions")

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        keys: Sequence[str],
        priority: Sequence[str] = (),
    ) -> Self:
        """Open the table, creating an empty one if it does not exist.

        Rows with the same key are deduplicated by keeping the first in ascending order of the SQL
        expressions in `priority`. Ties are resolved in favor of the latest write.
        """
        table = cls(spark, folder)
        if table._journal.latest() is None:
            schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
            table._journal.append(
                {
                    "version": 0,
                    "schema": schema.toNullable().jsonValue(),
                    "keys": list(keys),
                    "priority": list(priority),
                    "segments": [],
                }
            )
        return table

    def read(self) -> DataFrame:
        """Read the current table version. Later upserts do not change the returned DataFrame."""
        state = self._state()
        df = self._resolve(state, state["segments"])
        return df.where("not _deleted").select(*_parse_schema(state).names)

    def upsert(self, rows: DataFrame, deleted: Column | bool = False) -> None:
        """Atomically upsert rows with unique keys. Rows where `deleted` is true become tombstones."""
        state = self._state()
        version = state["version"] + 1
        versioned_df = rows.select(
            *_parse_schema(state).names,
            F.lit(version).cast("long").alias("_version"),
            F.lit(deleted).alias("_deleted"),
        )
        segments = [*state["segments"], self._write(state, versioned_df, level=0)]
        while (to_compact := _select_segments_to_compact(segments)) is not None:
            compacted = self._write(
                state,
                self._resolve(state, to_compact),
                level=to_compact[0]["level"] + 1,
            )
            segments = [*segments[: -len(to_compact)], compacted]
        self._journal.append({**state, "version": version, "segments": segments})

    def unreferenced_folders(self) -> list[str]:
        """List superseded or uncommitted segments, safe to delete while no job is using the table."""
        active_names = {segment["name"] for segment in self._state()["segments"]}
        names = {
            path: posixpath.basename(path)
            for path in list_folders(self.spark, self.folder)
        }
        return [
            p
            for p, name in names.items()
            if name.startswith("segment-") and name not in active_names
        ]

    def _state(self) -> dict:
        state = self._journal.latest()
        if state is None:
            raise FileNotFoundError(f"no table in {self.folder}")
        return state

    def _write(self, state: dict, rows: DataFrame, level: int) -> dict:
        name = make_unique_name("segment")
        save_segment = partial(save_table, folder=f"{self.folder}/{name}")
        _, (n_rows, max_block_rows) = materialize_with_metrics(
            rows, *block_size_aggregates(rows, state["keys"]), store=save_segment
        )
        return {
            "name": name,
            "level": level,
            "n_rows": n_rows,
            "most_in_block": max_block_rows,
        }

    def _resolve(self, state: dict, segments: Sequence[dict]) -> DataFrame:
        schema = _parse_schema(state).add("_version", "long").add("_deleted", "boolean")
        paths = [f"{self.folder}/{segment['name']}" for segment in segments]
        df = self.spark.read.schema(schema).parquet(*paths)
        if len(segments) <= 1:
            return df
        sort_exprs = [*state["priority"], "-_version"]
        order_by = [
            expr if expr in schema.names else F.expr(expr) for expr in sort_exprs
        ]
        blocks = BlockedRows.of(
            df, state["keys"], bounds=_combine_size_bounds(segments)
        )
        return first_by(blocks.rows, [BLOCK, *state["keys"]], order_by).drop(BLOCK)


def _parse_schema(state: dict) -> StructType:
    return StructType.fromJson(state["schema"])


def _combine_size_bounds(segments: Sequence[dict]) -> list[int]:
    """Sum the segments' `block_size_aggregates` metrics, or return an empty list if any are missing."""
    if not all("n_rows" in segment for segment in segments):
        return []
    return [
        sum(segment[metric] for segment in segments)
        for metric in ("n_rows", "most_in_block")
    ]


def _select_segments_to_compact(segments: Sequence[dict]) -> Sequence[dict] | None:
    """Return the latest `SEGMENTS_PER_FOLD` segments if that many share a level, otherwise None."""
    candidates = segments[-SEGMENTS_PER_FOLD:]
    should_compact = (
        len(candidates) == SEGMENTS_PER_FOLD
        and candidates[0]["level"] == candidates[-1]["level"]
    )
    return candidates if should_compact else None
