"""Dataset snapshots: one wide Parquet table per grain, published by a commit marker written last.

    <snapshot folder>/
        data-<unique>/<grain>/          a wide table of primitive types, sorted by key
        data-<unique>/<grain>_recast/   original values of cells coerced to their column's type
        data-<unique>/<report>/         a report, such as the list of quarantined files
        _finished/00000001.json         commit marker: write time, tables, each column's indicator

Writing to the same folder again replaces the snapshot for all readers by adding a newer commit
marker. Old files are retained so that in-flight reads are unaffected; `unreferenced_folders` lists
them.
"""

import logging
import posixpath
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.cells import CELL_TYPE
from panelspark.grains import GRAINS, KEY_TYPES
from panelspark.operators.columns import exact_column, other_columns
from panelspark.operators.merge import union_by_grain, union_sheets
from panelspark.operators.panels import (
    PanelColumn,
    pivot_cells,
    plan_columns,
    find_coerced_cells,
)
from panelspark.operators.reshape import unpivot_indicators
from panelspark.session import run_concurrently
from panelspark.sources.journal import Journal
from panelspark.sources.paths import list_folders, qualify_path
from panelspark.workspace import make_unique_name

log = logging.getLogger(__name__)

COMMIT_MARKER_FOLDER = "_finished"


class NoSnapshotError(LookupError):
    """No committed snapshot exists at the requested location."""


@dataclass(frozen=True)
class SavedTable:
    """Metadata for one grain's wide table. Paths are absolute or relative to the snapshot folder."""

    path: str
    keys: Sequence[str]
    columns: Sequence[PanelColumn]

    @property
    def recast_path(self) -> str | None:
        """The path to the original values of type-coerced cells, or None if there are none."""
        return (
            None
            if all(column.is_exact for column in self.columns)
            else f"{self.path}_recast"
        )


@dataclass(frozen=True)
class Snapshot:
    """A committed snapshot, as described by its commit marker."""

    spark: SparkSession
    folder: str
    snapshot_id: int
    written_at: datetime
    tables: Mapping[str, SavedTable]
    reports: Mapping[str, str]

    def panel(self, grain: str) -> DataFrame:
        """Read a grain's wide table as stored, with one primitive type per indicator."""
        return self.spark.read.parquet(self.locate(self.tables[grain].path))

    def cells(self, grains: Sequence[str] = tuple(GRAINS)) -> DataFrame:
        """Read the given grains (all by default) in long format with their original cell values."""
        grain_dfs = [
            (GRAINS[grain], self._unpivot(grain))
            for grain in grains
            if grain in self.tables
        ]
        return union_by_grain(grain_dfs) if grain_dfs else empty_dataset(self.spark)

    def sizes(self) -> DataFrame:
        """Compute `n_rows`, `n_indicators` and `n_cells` for each grain from the stored data."""
        return union_sheets(self._size(grain) for grain in GRAINS)

    def report(self, name: str) -> DataFrame:
        """Read a report saved with the snapshot."""
        return self.spark.read.parquet(self.locate(self.reports[name]))

    def locate(self, path: str) -> str:
        """Resolve a path from this snapshot's commit marker to a fully qualified path."""
        return qualify_path(self.spark, self.folder, path)

    def _size(self, grain: str) -> DataFrame:
        panel_df, indicators = self.spark.range(0), []
        if grain in self.tables:
            panel_df = self.panel(grain)
            indicators = other_columns(panel_df, self.tables[grain].keys)
        non_null_counts = F.array(
            *[F.count(exact_column(name)) for name in indicators]
        ).cast("array<long>")
        return panel_df.agg(
            F.lit(grain).alias("grain"),
            F.count("*").alias("n_rows"),
            F.lit(len(indicators)).cast("long").alias("n_indicators"),
            F.aggregate(
                non_null_counts, F.lit(0).cast("long"), lambda acc, x: acc + x
            ).alias("n_cells"),
        )

    def _unpivot(self, grain: str) -> DataFrame:
        table = self.tables[grain]
        panel_df = self.panel(grain)

        def unpivot_columns(is_exact: bool) -> DataFrame:
            indicators = {
                c.name: c.indicator for c in table.columns if c.is_exact == is_exact
            }
            return unpivot_indicators(panel_df, table.keys, indicators)

        if table.recast_path is None:
            return unpivot_columns(is_exact=True)
        coerced_df = unpivot_columns(is_exact=False)
        join_key = F.struct(*table.keys, "indicator").alias("place")
        recast_df = self.spark.read.schema(coerced_df.schema).parquet(
            self.locate(table.recast_path)
        )
        originals_df = recast_df.select(join_key, F.col("cell").alias("original"))
        joined_df = coerced_df.select("*", join_key).join(originals_df, "place", "left")
        restored_df = joined_df.select(
            *table.keys, "indicator", F.coalesce("original", "cell")
        )
        return unpivot_columns(is_exact=True).union(restored_df)


def empty_dataset(spark: SparkSession) -> DataFrame:
    """Return an empty DataFrame with the long-format dataset schema."""
    types = {"grain": "string", **KEY_TYPES, "indicator": "string", "cell": CELL_TYPE}
    return spark.range(0).select(
        *[F.lit(None).cast(t).alias(name) for name, t in types.items()]
    )


def timestamped_folder() -> str:
    """Return the default snapshot folder name. It omits colons, which Hadoop paths reject."""
    return f"output_{datetime.now():%Y%m%dT%H%M%S}"


def snapshot_folder(store: str, snapshot_id: int) -> str:
    """Return the folder path for a snapshot ID in a store."""
    return f"{store}/snapshot_{snapshot_id}"


def write_snapshot(
    cells_df: DataFrame,
    folder: str,
    *,
    reports: Mapping[str, DataFrame] | None = None,
    extra_keys: Sequence[str] = (),
    base: Snapshot | None = None,
    snapshot_id: int = 0,
    written_at: datetime | None = None,
    finish: bool = True,
) -> Snapshot:
    """Write a long-format dataset as one wide table per non-empty grain.

    `cells_df` is scanned several times, so it should be stored or materialized. `extra_keys` are
    appended to every grain's key, e.g. `path` for unmerged observations. Empty grains are inherited
    from `base` by referencing its files. If `finish` is False, no commit marker is written and the
    snapshot is not visible to readers.
    """
    spark = cells_df.sparkSession
    data_folder = make_unique_name("data")
    reports = reports or {}
    tables = {
        grain: SavedTable(
            f"{data_folder}/{grain}", [*GRAINS[grain].keys, *extra_keys], columns
        )
        for grain, columns in plan_columns(cells_df).items()
    }

    def write_panel(grain: str, table: SavedTable) -> None:
        panel_df = pivot_cells(
            cells_df.where(F.col("grain") == grain), table.keys, table.columns
        )
        panel_df.write.parquet(f"{folder}/{table.path}")

    def write_recast(grain: str, table: SavedTable) -> None:
        grain_df = cells_df.where(F.col("grain") == grain).select(
            *table.keys, "indicator", "cell"
        )
        find_coerced_cells(grain_df, table.columns).write.parquet(
            f"{folder}/{table.recast_path}"
        )

    writes = [partial(write_panel, grain, table) for grain, table in tables.items()]
    writes += [
        partial(write_recast, g, table)
        for g, table in tables.items()
        if table.recast_path
    ]
    writes += [
        partial(df.write.parquet, f"{folder}/{data_folder}/{name}")
        for name, df in reports.items()
    ]
    run_concurrently(spark, writes)

    if base is not None:
        base_tables = {
            g: replace(t, path=base.locate(t.path)) for g, t in base.tables.items()
        }
        tables = base_tables | tables
    snapshot = Snapshot(
        spark,
        folder,
        snapshot_id,
        written_at or _utc_now(),
        tables,
        {name: f"{data_folder}/{name}" for name in reports},
    )
    if finish:
        _write_commit_marker(snapshot)
    return snapshot


def add_snapshot(
    cells_df: DataFrame, store: str, base: Snapshot | None = None
) -> Snapshot:
    """Write a dataset as a store's latest snapshot, with an ID not used by any existing folder."""
    spark = cells_df.sparkSession
    existing_snapshots = list_snapshots(spark, store)
    existing_names = {
        posixpath.basename(folder) for folder in list_folders(spark, store)
    }
    snapshot_id = (
        max((snapshot.snapshot_id for snapshot in existing_snapshots), default=0) + 1
    )
    while (
        posixpath.basename(folder := snapshot_folder(store, snapshot_id))
        in existing_names
    ):
        snapshot_id += 1
    # Keep write times monotonic despite clock skew between machines.
    written_at = max(
        [_utc_now(), *[snapshot.written_at for snapshot in existing_snapshots]]
    )
    return write_snapshot(
        cells_df, folder, base=base, snapshot_id=snapshot_id, written_at=written_at
    )


def open_snapshot(spark: SparkSession, folder: str) -> Snapshot | None:
    """Return the snapshot in a folder, or None if none has been committed there."""
    marker = Journal(spark, f"{folder}/{COMMIT_MARKER_FOLDER}").latest()
    if marker is None:
        return None
    tables = {
        grain: SavedTable(
            t["path"], t["keys"], [PanelColumn(**c) for c in t["columns"]]
        )
        for grain, t in marker["tables"].items()
    }
    written_at = datetime.fromisoformat(marker["written_at"])
    return Snapshot(
        spark, folder, marker["snapshot_id"], written_at, tables, marker["reports"]
    )


def list_snapshots(spark: SparkSession, root: str) -> list[Snapshot]:
    """List the committed snapshots directly under `root`, oldest first by write time and then ID."""
    snapshots = (open_snapshot(spark, folder) for folder in list_folders(spark, root))
    return sorted(filter(None, snapshots), key=lambda s: (s.written_at, s.snapshot_id))


def read_latest_snapshot(spark: SparkSession, root: str) -> Snapshot:
    """Return the latest committed snapshot under `root` by write time."""
    snapshots = list_snapshots(spark, root)
    if not snapshots:
        raise NoSnapshotError(f"no finished snapshot in {root}")
    log.info(
        "newest snapshot: %s, written at %s",
        snapshots[-1].folder,
        snapshots[-1].written_at,
    )
    return snapshots[-1]


def unreferenced_folders(spark: SparkSession, store: str) -> list[str]:
    """List a store's table folders that neither their own snapshot nor a later one references.

    These are superseded or uncommitted, and are safe to delete while no job is using the store.
    """
    referenced_paths = {
        snapshot.locate(path)
        for snapshot in list_snapshots(spark, store)
        for path in (
            *snapshot.reports.values(),
            *[table.path for table in snapshot.tables.values()],
            *[
                table.recast_path
                for table in snapshot.tables.values()
                if table.recast_path
            ],
        )
    }
    return [
        table_folder
        for folder in list_folders(spark, store)
        for data_folder in list_folders(spark, folder)
        if posixpath.basename(data_folder).startswith("data-")
        for table_folder in list_folders(spark, data_folder)
        if table_folder not in referenced_paths
    ]


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def _write_commit_marker(snapshot: Snapshot) -> None:
    Journal(snapshot.spark, f"{snapshot.folder}/{COMMIT_MARKER_FOLDER}").append(
        {
            "snapshot_id": snapshot.snapshot_id,
            "written_at": snapshot.written_at.isoformat(),
            "tables": {
                grain: asdict(table) for grain, table in snapshot.tables.items()
            },
            "reports": snapshot.reports,
        }
    )
