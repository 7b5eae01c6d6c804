"""Queries that ingest workbooks and decoded sheets into validated observations and saved datasets."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.cells import flatten_cell
from panelspark.grains import CELL_KEY, FUND_HOLDINGS, FUND_SERIES, STOCK_SERIES
from panelspark.operators.checks import check_layout
from panelspark.operators.headers import describe_sheets, header_catalog
from panelspark.operators.resample import align_dataset
from panelspark.operators.routing import is_export, keep_routed
from panelspark.plans import build, loading, models, recovery
from panelspark.plans.incremental import ResumableBuild
from panelspark.sources.tables import read_table
from panelspark.sources.workbooks import read_sheets
from panelspark.workspace import new_folder


def decode_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all non-missing workbook cells, saving the decoded sheets and unreadable file list."""
    exports = read_table(spark, data_dir, "workbooks").where(is_export(F.col("path")))
    return read_sheets(exports).save(new_folder(spark, "decoded")).cells()


def build_dataset_all_or_nothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a strict build that fails on any invalid file, then retry without the invalid files."""
    files = read_table(spark, data_dir, "workbooks")
    return build.build_strictly_with_retry(files, new_folder(spark, "dataset"))


def resume_interrupted_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a build after half of its files, resume it, and return its ledger."""
    files = read_table(spark, data_dir, "workbooks")
    folder = new_folder(spark, "dataset")
    batch_size = max(1, ceil(keep_routed(files).count() / 2))
    ResumableBuild(files, folder).run(files_per_step=batch_size, max_steps=1)
    resumed_build = ResumableBuild(files, folder)
    resumed_build.run(files_per_step=batch_size)
    return resumed_build.dataset.contributions()


def build_and_align_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, merge and save all decoded sheets, then align them to month and quarter ends."""
    sheet_rows = read_table(spark, data_dir, "sheet_rows")
    cells = build.build_from_sheets(sheet_rows, new_folder(spark, "dataset")).cells
    return align_dataset(cells).select(
        *CELL_KEY, *flatten_cell(), "source_date", "path"
    )


def load_stock_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load observations from valid stock exports with one column per date."""
    return _run_loader(spark, data_dir, "stock_series", *STOCK_SERIES.keys)


def load_stock_tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load dated and static observations from valid stock exports with one column per heading."""
    return _run_loader(spark, data_dir, "stock_tagged", "grain", *STOCK_SERIES.keys)


def load_fund_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load observations from valid fund exports with one column per date."""
    return _run_loader(spark, data_dir, "fund_series", *FUND_SERIES.keys)


def load_fund_tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load dated and static observations from valid fund exports with one column per heading."""
    return _run_loader(spark, data_dir, "fund_tagged", "grain", *FUND_SERIES.keys)


def load_fund_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load observations from valid performance summaries, converting peer ranks to ratios."""
    return _run_loader(spark, data_dir, "fund_summary", *FUND_SERIES.keys)


def load_fund_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load observations from valid fund holdings exports."""
    return _run_loader(spark, data_dir, "fund_holdings", *FUND_HOLDINGS.keys)


def validate_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each routed file, with a flag per error type."""
    return loading.validate_exports(read_table(spark, data_dir, "sheet_rows"))


def check_sheet_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sheets whose shape or header does not match the loader selected by their file name."""
    return check_layout(
        describe_sheets(keep_routed(read_table(spark, data_dir, "sheet_rows")))
    )


def sheet_header_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each sheet's value columns to their date and indicator."""
    return header_catalog(
        describe_sheets(keep_routed(read_table(spark, data_dir, "sheet_rows")))
    )


def sheet_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sheet's retained data rows, and its dropped rows by reason."""
    return loading.reconcile_row_counts(read_table(spark, data_dir, "sheet_rows"))


def predict_export_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's layout from its name and from its cells, to help recover misnamed files."""
    sheet_rows = read_table(spark, data_dir, "sheet_rows")
    return models.predict_export_layout(sheet_rows, new_folder(spark, "accuracy"))


def recover_misnamed_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load skipped files with matching loaders, saving the cells and the unmatched file list."""
    recovered = recovery.recover_misnamed_exports(
        read_table(spark, data_dir, "workbooks")
    )
    recovered.save(new_folder(spark, "recovered"))
    return recovered.cells.select(
        "path", "loader", *CELL_KEY, *flatten_cell(), "is_new"
    )


def _run_loader(
    spark: SparkSession, data_dir: str, loader: str, *keys: str
) -> DataFrame:
    sheet_rows = read_table(spark, data_dir, "sheet_rows")
    cells = build.run_loader(sheet_rows, loader, new_folder(spark, loader)).cells
    return cells.select("path", *keys, "indicator", *flatten_cell())
