"""Full builds that turn export files into a snapshot. All files are validated before it is written.

Invalid files are excluded and listed with their errors in the snapshot's `quarantine` report. With
`strict`, an invalid file fails the job instead and the output folder is left untouched.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.layouts import DEFAULT_RULES, ExportRules
from panelspark.operators.joins import Lookup
from panelspark.operators.merge import consolidate, union_sheets
from panelspark.operators.routing import route_files, skipped_files
from panelspark.plans.loading import (
    FaultyExportsError,
    LoadResult,
    load_sheet_rows,
    load_workbooks,
)
from panelspark.sources.snapshots import Snapshot, timestamped_folder, write_snapshot
from panelspark.sources.workbooks import scan_workbooks
from panelspark.workspace import save_table, new_stage_path, temporary_stages

log = logging.getLogger(__name__)

DEFAULT_INPUT_FOLDER = "raw_data"


@dataclass(frozen=True)
class BuildResult:
    """A finished snapshot and its long-format `cells`, each with its source `path`."""

    snapshot: Snapshot
    cells: DataFrame


def build_dataset(
    spark: SparkSession,
    input_folder: str = DEFAULT_INPUT_FOLDER,
    output_folder: str | None = None,
    *,
    strict: bool = False,
    rules: ExportRules = DEFAULT_RULES,
) -> BuildResult:
    """Build a dataset from a folder tree of workbooks, saved to a timestamped folder by default."""
    files_df = scan_workbooks(spark, input_folder)
    return build_from_files(
        files_df, output_folder or timestamped_folder(), strict, rules
    )


def build_from_files(
    files_df: DataFrame,
    output_folder: str,
    strict: bool = False,
    rules: ExportRules = DEFAULT_RULES,
) -> BuildResult:
    """Build from a listing or table of files. On conflict, the path that sorts first is used."""
    load_fn = partial(load_workbooks, files_df, rules)
    skipped_df = skipped_files(files_df, rules)
    return _merge_and_save(
        load_fn, files_df.sparkSession, output_folder, strict, skipped=skipped_df
    )


def build_from_sheets(
    sheet_rows_df: DataFrame,
    output_folder: str,
    strict: bool = False,
    rules: ExportRules = DEFAULT_RULES,
) -> BuildResult:
    """Build from sheet rows that are already decoded."""
    load_fn = partial(load_sheet_rows, sheet_rows_df, rules=rules)
    return _merge_and_save(load_fn, sheet_rows_df.sparkSession, output_folder, strict)


def run_loader(
    sheet_rows_df: DataFrame,
    loader: str,
    output_folder: str,
    strict: bool = False,
    rules: ExportRules = DEFAULT_RULES,
) -> BuildResult:
    """Run a single loader without merging, writing wide tables with one row per key and file."""
    return _save_unmerged(
        load_sheet_rows(sheet_rows_df, [loader], rules), output_folder, strict
    )


def load_as(
    spark: SparkSession,
    path: str,
    loader: str,
    output_folder: str,
    strict: bool = False,
    rules: ExportRules = DEFAULT_RULES,
) -> BuildResult:
    """Like `run_loader`, but for a workbook or a folder of workbooks, regardless of file name."""
    load_result = load_workbooks(
        scan_workbooks(spark, path), replace(rules, forced_loader=loader)
    )
    return _save_unmerged(load_result, output_folder, strict)


def build_strictly_with_retry(
    files_df: DataFrame, output_folder: str, rules: ExportRules = DEFAULT_RULES
) -> DataFrame:
    """Run a strict build, rerun it without any rejected files, and return one row per `attempt`."""
    first_report_df, faults_df = _try_strict_build(files_df, output_folder, rules)
    if faults_df is not None:
        rejected_paths = Lookup.of_stored(faults_df.select("path"))
        files_df = files_df.join(rejected_paths.hinted(), "path", "left_anti")
    retry_report_df, _ = _try_strict_build(files_df, output_folder, rules)
    return union_sheets(
        report_df.select(F.lit(attempt).alias("attempt"), "*")
        for attempt, report_df in enumerate([first_report_df, retry_report_df], start=1)
    )


def _merge_and_save(
    load_fn: Callable[[], LoadResult],
    spark: SparkSession,
    folder: str,
    strict: bool,
    **reports: DataFrame,
) -> BuildResult:
    """Load and merge the observations, then write a snapshot.

    Decoded rows and unmerged values are released as soon as the merged cells are stored.
    """
    merged_path = new_stage_path(spark)
    with temporary_stages(spark):
        load_result = load_fn()
        if strict:
            load_result.require_sound()
        cells_df = save_table(
            consolidate([load_result.observations()]), merged_path, "grain"
        )
    reports = {"quarantine": load_result.faults, **reports}
    return BuildResult(write_snapshot(cells_df, folder, reports=reports), cells_df)


def _save_unmerged(load_result: LoadResult, folder: str, strict: bool) -> BuildResult:
    if strict:
        load_result.require_sound()
    cells_df = load_result.observations()
    reports = {"quarantine": load_result.faults}
    return BuildResult(
        write_snapshot(cells_df, folder, reports=reports, extra_keys=["path"]), cells_df
    )


def _try_strict_build(
    files_df: DataFrame, output_folder: str, rules: ExportRules
) -> tuple[DataFrame, DataFrame | None]:
    """Attempt a strict build and return a one-row report and the validation errors, if any."""
    faults_df = None
    n_faulty = 0
    first_faulty_path = None
    n_grains = 0
    n_cells = 0
    try:
        snapshot = build_from_files(
            files_df, output_folder, strict=True, rules=rules
        ).snapshot
        n_grains, n_cells = (
            len(snapshot.tables),
            snapshot.sizes().agg(F.sum("n_cells")).first()[0],
        )
    except FaultyExportsError as error:
        log.warning("nothing saved: %s", error)
        faults_df = error.faults
        n_faulty, first_faulty_path = faults_df.agg(
            F.count_distinct("path"), F.min("path")
        ).first()
    report_df = route_files(files_df, rules).agg(
        F.count("loader").alias("n_routed"),
        F.count_if(F.isnull("loader")).alias("n_skipped"),
        F.lit(n_faulty).cast("long").alias("n_faulty"),
        F.lit(first_faulty_path).cast("string").alias("first_faulty"),
        F.lit(faults_df is None).alias("saved"),
        F.lit(n_grains).alias("n_grains"),
        F.lit(n_cells).cast("long").alias("n_cells"),
    )
    return report_df, faults_df
