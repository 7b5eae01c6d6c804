"""Incremental builds that load files in batches and can resume after an interruption."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.cells import CELL_TYPE
from panelspark.grains import GRAINS, KEY_TYPES, Grain
from panelspark.layouts import DEFAULT_RULES, ExportRules
from panelspark.operators.merge import consolidate, union_by_grain
from panelspark.operators.ranking import number_rows
from panelspark.operators.routing import keep_routed, skipped_files
from panelspark.plans.loading import LoadResult, load_workbooks
from panelspark.session import run_concurrently
from panelspark.sources.snapshots import Snapshot, write_snapshot
from panelspark.sources.upserts import UpsertTable
from panelspark.workspace import materialize_table, temporary_stages

FILES_PER_STEP = 100_000
PROGRESS_FOLDER = "progress"

_LEDGER_SCHEMA = (
    "path string, loader string, status string, n_observations long, attempt int"
)
_QUARANTINE_SCHEMA = (
    "path string, fault string, n_cases long, sheet_no int, row_no int, detail string"
)


class IncrementalDataset:
    """One persisted table per grain, plus a quarantine table and a ledger of processed files.

    Cell conflicts resolve to the smallest path regardless of load order, so the tables do not
    depend on batch boundaries or batch order.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: ExportRules = DEFAULT_RULES
    ):
        self.rules = rules
        self.tables = {
            grain: UpsertTable.create(
                spark,
                f"{folder}/{grain.name}",
                _grain_schema(grain),
                grain.cell_key,
                ["path"],
            )
            for grain in GRAINS.values()
        }
        self.quarantine = UpsertTable.create(
            spark, f"{folder}/quarantine", _QUARANTINE_SCHEMA, ["path", "fault"]
        )
        self.ledger = UpsertTable.create(
            spark, f"{folder}/ledger", _LEDGER_SCHEMA, ["path"]
        )

    def pending(self, files: DataFrame) -> DataFrame:
        """Return the routed files that are not yet in the ledger."""
        return keep_routed(files, self.rules).join(
            self.ledger.read(), "path", "left_anti"
        )

    def add(self, files: DataFrame, attempt: int = 1) -> None:
        """Validate and upsert any of `files` that are still pending.

        The ledger is written last and the upserts are idempotent, so a call that fails before
        the ledger write is safe to retry. Intermediate tables are cleaned up when the call ends.
        """
        with temporary_stages(files.sparkSession):
            self._apply(load_workbooks(self.pending(files), self.rules), attempt)

    def _apply(self, load_result: LoadResult, attempt: int) -> None:
        cells = materialize_table(consolidate([load_result.observations()]), "grain")
        upserts = [
            partial(table.upsert, cells.where(F.col("grain") == grain.name))
            for grain, table in self.tables.items()
        ]
        run_concurrently(
            cells.sparkSession,
            [*upserts, partial(self.quarantine.upsert, load_result.faults)],
        )

        is_valid = F.size("faults") == 0
        ledger_cols = {
            "status": F.when(is_valid, "loaded").otherwise("quarantined"),
            "n_observations": F.when(is_valid, F.col("n_observations")).otherwise(0),
            "attempt": F.lit(attempt),
        }
        self.ledger.upsert(load_result.verdicts().withColumns(ledger_cols))

    def cells(self) -> DataFrame:
        """Return the current dataset in long format, with each cell's source `path`."""
        return union_by_grain(
            (grain, table.read()) for grain, table in self.tables.items()
        )

    def contributions(self) -> DataFrame:
        """Return the ledger with the number of cells each file contributes after merging."""
        cell_counts = self.cells().groupBy("path").agg(F.count("*").alias("n_won"))
        ledger = (
            self.ledger.read().join(cell_counts, "path", "left").fillna({"n_won": 0})
        )
        return ledger.select(
            "path", "loader", "status", "n_observations", "n_won", "attempt"
        )


class ResumableBuild:
    """A build that writes to `output_folder` and checkpoints progress there after each batch."""

    def __init__(
        self, files: DataFrame, output_folder: str, rules: ExportRules = DEFAULT_RULES
    ):
        self.files = files
        self.output_folder = output_folder
        progress_folder = f"{output_folder}/{PROGRESS_FOLDER}"
        self.dataset = IncrementalDataset(files.sparkSession, progress_folder, rules)

    def run(
        self, files_per_step: int = FILES_PER_STEP, max_steps: int | None = None
    ) -> Snapshot | None:
        """Load the pending files in batches, then write the snapshot.

        Returns None if files are still pending after `max_steps` batches. In that case, as with
        a killed run, no snapshot is published to readers.
        """
        attempt = (self.dataset.ledger.read().agg(F.max("attempt")).first()[0] or 0) + 1
        path_ranges = self._path_ranges(files_per_step)
        for first_path, last_path in path_ranges[:max_steps]:
            self.dataset.add(
                self.files.where(F.col("path").between(first_path, last_path)), attempt
            )
        if max_steps is not None and len(path_ranges) > max_steps:
            return None
        reports = {
            "quarantine": self.dataset.quarantine.read(),
            "skipped": skipped_files(self.files, self.dataset.rules),
        }
        with temporary_stages(self.files.sparkSession):
            cells = materialize_table(self.dataset.cells(), "grain")
            return write_snapshot(cells, self.output_folder, reports=reports)

    def _path_ranges(self, files_per_step: int) -> list[tuple[str, str]]:
        """Return the first and last path of each pending batch."""
        numbered = number_rows(
            self.dataset.pending(self.files).select("path"), ["path"]
        )
        batches = numbered.groupBy(F.ceil(F.col("row_index") / files_per_step))
        ranges = batches.agg(F.min("path"), F.max("path")).collect()
        return sorted((first_path, last_path) for _, first_path, last_path in ranges)


def _grain_schema(grain: Grain) -> str:
    key_fields = ", ".join(f"{key} {KEY_TYPES[key]}" for key in grain.keys)
    return f"{key_fields}, indicator string, cell {CELL_TYPE}, path string"
