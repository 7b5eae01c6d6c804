"""Parse each sheet's header once, validate its layout, and join it to the sheet's data rows."""

from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.functions.cells import nullify_missing_cells
from panelspark.functions.constants import complex_literal
from panelspark.functions.headings import parse_heading
from panelspark.functions.periods import report_period_end
from panelspark.grains import SHEET_KEY
from panelspark.layouts import (
    DEFAULT_RULES,
    SERIES,
    SUMMARY,
    TAGGED,
    ExportRules,
    Layout,
    Loader,
)
from panelspark.operators.columns import with_columns_no_pushdown
from panelspark.operators.joins import Lookup

# Headers are joined per block of rows, so that a very long sheet is spread over many tasks.
BLOCK_ROWS = 4096
_ROW_BLOCK_SQL = f"row_no div {BLOCK_ROWS}"

_LOADER_SETTINGS_TYPE = """map<string, struct<
    entity string, layout string, unlabelled int, code_header string,
    last_header_row int, data_from int, key_columns int, filler_columns int,
    drops_footer boolean, needs_complete_rows boolean
>>"""


def describe_sheets(rows: DataFrame, rules: ExportRules = DEFAULT_RULES) -> DataFrame:
    """Build one metadata row per sheet from sheet rows that have been routed to a loader.

    Each row contains the loader settings, the sheet's `width`, and any layout validation error
    (`problem` and `problem_col`, null for valid sheets).
    `labels` has one struct per value column: its `obs_date` and `indicator` if the header provides
    them, and the `fault` to report for values under an invalid header.
    """
    cells = nullify_missing_cells(F.col("cells"), rules.missing_texts)
    sheets = (
        rows.select(
            *SHEET_KEY,
            "loader",
            "row_no",
            F.size("cells").alias("width"),
            F.when(F.expr("row_no = 1"), cells).alias("upper"),
            F.when(F.expr("row_no = 2"), cells).alias("lower"),
        )
        .groupBy(*SHEET_KEY, "loader")
        .agg(
            F.max("width").alias("width"),
            F.max("row_no").alias("last_row"),
            F.any_value("upper", True).alias("upper"),
            F.any_value("lower", True).alias("lower"),
            F.collect_set(F.expr(_ROW_BLOCK_SQL)).alias("blocks"),
        )
    )
    settings = complex_literal(
        {loader.name: _loader_settings(loader) for loader in rules.loaders},
        _LOADER_SETTINGS_TYPE,
    )
    sheets = sheets.select("*", F.inline(F.array(settings[F.col("loader")])))
    return _label_columns(_validate_layout(sheets), rules).drop("upper", "lower")


def bind_header(rows: DataFrame, sheets: Lookup) -> DataFrame:
    """Join data rows to their sheet metadata, keeping only sheets with a valid layout.

    `sheets` holds the result of `describe_sheets`. Title, header and spacer rows are dropped.
    """
    rows = rows.select(*SHEET_KEY, "row_no", "cells")
    valid_sheets = sheets.where(F.isnull("problem"))
    if sheets.small:
        joined_df = rows.join(valid_sheets.hinted(), list(SHEET_KEY))
    else:
        sheet_blocks = valid_sheets.table.withColumn("block", F.explode("blocks")).hint(
            "merge"
        )
        joined_df = rows.withColumn("block", F.expr(_ROW_BLOCK_SQL)).join(
            sheet_blocks, [*SHEET_KEY, "block"]
        )
    return joined_df.where("row_no >= data_from").drop("block", "blocks")


def header_catalog(sheets: DataFrame) -> DataFrame:
    """Explode sheet metadata into one row per value column, with its parsed header."""
    columns = sheets.select(*SHEET_KEY, "layout", "key_columns", F.posexplode("labels"))
    label = F.col("col")
    has_indicator_or_is_series = label["indicator"].isNotNull() | (
        F.col("layout") == SERIES.name
    )
    is_parsed = label["fault"].isNull() & has_indicator_or_is_series
    return columns.select(
        *SHEET_KEY,
        F.expr("key_columns + pos").alias("col_no"),
        "layout",
        F.when(is_parsed, label["obs_date"]).alias("obs_date"),
        F.when(is_parsed, label["indicator"]).alias("indicator"),
        is_parsed.alias("understood"),
    )


def _loader_settings(loader: Loader) -> dict:
    return {**asdict(loader), **asdict(loader.layout), "layout": loader.layout.name}


def _validate_layout(sheets: DataFrame) -> DataFrame:
    key_headers = F.slice("upper", 1, F.col("unlabelled"))
    labelled_key_index = (
        F.array_position(F.transform(key_headers, F.isnotnull), True) - 1
    )
    code_header = F.col("code_header")
    is_code_header_missing = code_header.isNotNull() & ~code_header.eqNullSafe(
        F.get("upper", 0)["text"]
    )
    problem = (
        F.when(F.expr("last_row < last_header_row"), "no_header")
        .when(F.expr("width < key_columns + filler_columns"), "too_narrow")
        .when(labelled_key_index >= 0, "labelled_key")
        .when(is_code_header_missing, "no_code_header")
    )
    problem_col = F.when(problem == "labelled_key", labelled_key_index).when(
        problem == "no_code_header", 0
    )
    return with_columns_no_pushdown(
        sheets, problem=problem, problem_col=problem_col.cast("int")
    )


def _label_columns(sheets: DataFrame, rules: ExportRules) -> DataFrame:
    layouts = dict.fromkeys(loader.layout for loader in rules.loaders)
    labels = F.coalesce(
        *[
            F.when(F.col("layout") == layout.name, _layout_labels(layout, rules))
            for layout in layouts
        ]
    )
    n_value_columns = F.expr("width - key_columns - filler_columns")
    value_labels = F.slice(labels, F.col("key_columns") + 1, n_value_columns)
    return with_columns_no_pushdown(
        sheets, labels=F.when(F.isnull("problem"), value_labels)
    )


def _layout_labels(layout: Layout, rules: ExportRules) -> Column:
    """Return a label for every column of a sheet with this layout."""
    positions = F.expr("sequence(0, width - 1)")
    if layout.name == SUMMARY.name:
        return _two_level_labels(positions, rules)
    header_cells = F.transform(positions, lambda col_no: F.get("upper", col_no))
    if layout.name == SERIES.name:
        return F.transform(header_cells, _date_label)
    if layout.name == TAGGED.name:
        return _heading_labels(header_cells)
    return F.transform(header_cells, lambda cell: _label_struct(indicator=cell["text"]))


def _label_struct(
    obs_date: Column | None = None,
    indicator: Column | None = None,
    fault: Column | None = None,
) -> Column:
    fields = F.struct(F.lit(obs_date), F.lit(indicator), F.lit(fault))
    return fields.cast("struct<obs_date:date,indicator:string,fault:string>")


def _date_label(cell: Column) -> Column:
    return _label_struct(
        obs_date=F.to_date(cell["ts"]), fault=F.when(cell["ts"].isNull(), "bad_date")
    )


def _heading_labels(header_cells: Column) -> Column:
    def build_label(cell: Column, parsed: Column) -> Column:
        fault = F.when(cell["text"].isNotNull() & parsed.isNull(), "bad_tag")
        return _label_struct(parsed["obs_date"], parsed["indicator"], fault)

    return F.zip_with(
        header_cells,
        F.transform(header_cells, lambda cell: parse_heading(cell["text"])),
        build_label,
    )


def _two_level_labels(positions: Column, rules: ExportRules) -> Column:
    """Build labels from a two-row header, with report periods above indicators.

    Both rows are forward-filled left to right, but indicators do not cross period boundaries.
    """

    def is_period_start(col_no: Column) -> Column:
        return (col_no == 0) | F.get("upper", col_no).isNotNull()

    def is_indicator_start(col_no: Column) -> Column:
        return is_period_start(col_no) | F.get("lower", col_no).isNotNull()

    periods = _forward_fill_header("upper", F.filter(positions, is_period_start))
    return F.zip_with(
        F.transform(
            periods, lambda period: report_period_end(period, rules.period_months)
        ),
        _forward_fill_header("lower", F.filter(positions, is_indicator_start)),
        lambda date, indicator: _label_struct(
            date, indicator, F.when(date.isNull(), "bad_period")
        ),
    )


def _forward_fill_header(header_col: str, start_positions: Column) -> Column:
    """Forward-fill header text from each start position to the next, or to the sheet's width."""

    def fill_span(start: Column, end: Column) -> Column:
        return F.array_repeat(
            F.get(header_col, start)["text"], F.coalesce(end, "width") - start
        )

    return F.flatten(
        F.zip_with(
            start_positions, F.slice(start_positions, 2, F.col("width")), fill_span
        )
    )
