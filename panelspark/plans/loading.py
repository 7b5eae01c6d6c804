"""Transform sheet rows into validated observations for all loaders in a single pass.

Each sheet's header is parsed once and joined to its data rows. The rows are cleaned and unpivoted
into values, which are then validated. Only files that pass validation produce observations.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.functions.cells import nullify_missing_cells
from panelspark.functions.periods import report_period_end
from panelspark.functions.ranks import normalize_rank_cell
from panelspark.grains import (
    CELL_KEY,
    FUND_HOLDINGS,
    KEY_TYPES,
    SHEET_KEY,
    SOURCE_ORDER,
    SOURCE_ROW_KEY,
)
from panelspark.layouts import DEFAULT_RULES, HOLDINGS, SERIES, SUMMARY, ExportRules
from panelspark.operators import cleaning
from panelspark.operators.checks import (
    check_layout,
    evaluate_key_checks,
    find_key_faults,
    summarize_faults,
)
from panelspark.operators.columns import all_not_null, with_columns_no_pushdown
from panelspark.operators.headers import bind_header, describe_sheets
from panelspark.operators.joins import Lookup, join_lookup
from panelspark.operators.merge import union_sheets
from panelspark.operators.normalize import assign_grain, transform_indicator
from panelspark.operators.reshape import unpivot_cells
from panelspark.operators.routing import keep_routed
from panelspark.sources.workbooks import read_sheets
from panelspark.workspace import materialize_table

SHEET_FAULTS = (
    "layout",
    "bad_date",
    "bad_tag",
    "bad_period",
    "bad_rank",
    "duplicate_cell",
    "split_key",
)
MAX_FAULTS_IN_MESSAGE = 10

# Leading key cells of a data row. The third is the indicator (series) or the period (holdings).
_KEY_CELLS = ("entity_id", "entity_name", "row_label", "held_id", "held_name")
_IS_CONVERTED_SQL = "date_fault is null and cell is not null"


class FaultyExportsError(ValueError):
    """Raised when files fail validation in a strict job.

    The message lists the first few faults, and `faults` contains all of them.
    """

    def __init__(self, faults: DataFrame):
        self.faults = faults
        first_faults = faults.orderBy("path", "fault").take(MAX_FAULTS_IN_MESSAGE)
        super().__init__(
            "faulty exports: " + "; ".join(f"{r.path}: {r.fault}" for r in first_faults)
        )


@dataclass(frozen=True)
class LoadResult:
    """The result of loading a set of files, before any output is written."""

    files: DataFrame
    sheets: DataFrame
    values: DataFrame
    faulty: Lookup

    @property
    def faults(self) -> DataFrame:
        """One row per `path` and `fault`, with the location of its first occurrence."""
        return self.faulty.table

    def require_sound(self) -> None:
        """Raise `FaultyExportsError` if any file failed validation."""
        if not self.faulty.empty:
            raise FaultyExportsError(self.faults)

    def observations(self) -> DataFrame:
        """Return the unmerged observations from valid files: `path`, the cell key and `cell`."""
        rejected_paths = self.faulty.select("path")
        valid_values = join_lookup(
            self.values, rejected_paths, ["path"], SOURCE_ORDER, "left_anti"
        )
        return valid_values.select("path", *CELL_KEY, "cell")

    def verdicts(self) -> DataFrame:
        """Return one row per file with its `loader`, `n_sheets`, `n_observations` and `faults`."""
        file_details = union_sheets(
            [
                self.files,
                self.sheets.select(*SHEET_KEY),
                self.values.where(_IS_CONVERTED_SQL).groupBy("path").count(),
                self.faults.select("path", "fault"),
            ]
        )
        return file_details.groupBy("path").agg(
            F.max("loader").alias("loader"),
            F.count("sheet_no").alias("n_sheets"),
            F.coalesce(F.sum("count"), F.lit(0)).alias("n_observations"),
            F.sort_array(F.collect_set("fault")).alias("faults"),
        )


def load_sheet_rows(
    sheet_rows: DataFrame,
    loaders: Sequence[str] = (),
    rules: ExportRules = DEFAULT_RULES,
) -> LoadResult:
    """Deduplicate and load decoded sheet rows using the given loaders (all by default)."""
    rows, sheets = route_sheets(sheet_rows, loaders, rules)
    return load_described_sheets(rows, sheets, rules)


def load_workbooks(files: DataFrame, rules: ExportRules = DEFAULT_RULES) -> LoadResult:
    """Decode and load the workbooks that match a loader. Unmatched files are never opened."""
    decoded = read_sheets(keep_routed(files, rules))
    sheets = Lookup.of(describe_sheets(keep_routed(decoded.rows, rules), rules))
    unreadable = decoded.unreadable().selectExpr(
        "path", "'unreadable' as fault", "error as detail"
    )
    result = load_described_sheets(decoded.rows, sheets, rules, [unreadable])
    return replace(result, files=keep_routed(decoded.files.select("path"), rules))


def load_described_sheets(
    rows: DataFrame,
    sheets: Lookup,
    rules: ExportRules = DEFAULT_RULES,
    known_faults: Sequence[DataFrame] = (),
) -> LoadResult:
    """Load deduplicated sheet rows using the loaders specified in the `sheets` metadata."""
    values = materialize_table(
        extract_values(prepare_data_rows(rows, sheets, rules), rules)
    )
    fault_cases = union_sheets(
        [_collect_fault_cases(sheets.table, values), *known_faults]
    )
    faults = Lookup.of(summarize_faults(fault_cases))
    return LoadResult(
        sheets.table.select("path", "loader"), sheets.table, values, faults
    )


def route_sheets(
    sheet_rows: DataFrame,
    loaders: Sequence[str] = (),
    rules: ExportRules = DEFAULT_RULES,
) -> tuple[DataFrame, Lookup]:
    """Return deduplicated rows and sheet metadata for the given loaders (all by default)."""
    if unknown := set(loaders) - {loader.name for loader in rules.loaders}:
        raise ValueError(f"unknown loaders: {sorted(unknown)}")
    rows = keep_routed(sheet_rows, rules)
    if loaders:
        rows = rows.where(F.col("loader").isin(*loaders))
        rules = replace(
            rules,
            loaders=tuple(loader for loader in rules.loaders if loader.name in loaders),
        )
    return cleaning.deduplicate_by_source_position(rows), Lookup.of(
        describe_sheets(rows, rules)
    )


def prepare_data_rows(
    rows: DataFrame, sheets: Lookup, rules: ExportRules = DEFAULT_RULES
) -> DataFrame:
    """Join rows to headers, drop filler columns, nullify missing cells and name the key columns."""
    with_headers = cleaning.drop_trailing_columns(
        bind_header(rows, sheets), F.col("filler_columns")
    )
    cleaned = with_columns_no_pushdown(
        with_headers, cells=nullify_missing_cells(F.col("cells"), rules.missing_texts)
    )
    return cleaning.name_key_columns(cleaned, _KEY_CELLS)


def extract_values(rows: DataFrame, rules: ExportRules = DEFAULT_RULES) -> DataFrame:
    """Return one row per value from `prepare_data_rows`, with its source position and cell key.

    An unparseable date or period sets `date_fault`. An invalid rank results in a null `cell`.
    """
    values = unpivot_values(rows, rules).where(F.isnotnull("indicator"))
    is_summary = F.col("layout") == SUMMARY.name
    converted = transform_indicator(
        values, rules.rank_indicator, normalize_rank_cell, among=is_summary
    )
    return converted.drop("layout")


def unpivot_values(rows: DataFrame, rules: ExportRules = DEFAULT_RULES) -> DataFrame:
    """Unpivot data rows to one row per value, keeping the raw `cell` and the sheet's `layout`.

    Values under an invalid date tag are kept, with a `bad_tag` date fault and a null indicator.
    """
    rows = cleaning.drop_blank_rows(rows).where(_has_valid_keys())
    rows = cleaning.drop_footer_rows(
        rows, rules.footer_mark, among=F.col("drops_footer")
    )
    rows = cleaning.keep_complete_rows(rows, among=F.col("needs_complete_rows"))

    layout, label = F.col("layout"), F.col("label")
    is_holdings = layout == HOLDINGS.name

    def when_holdings(value: Column, otherwise: Column) -> Column:
        return F.when(is_holdings, value).otherwise(otherwise)

    row_date = report_period_end(F.col("row_label"), rules.period_months)
    rows = rows.withColumn("row_date", F.when(is_holdings, row_date))
    values = unpivot_cells(
        rows, [*SOURCE_ROW_KEY, "entity", "layout", *_KEY_CELLS, "row_date"]
    )
    row_indicator = F.when(layout == SERIES.name, F.col("row_label"))
    values = values.withColumns(
        {
            "indicator": F.coalesce(row_indicator, label["indicator"]),
            "obs_date": F.coalesce("row_date", label["obs_date"]),
            "date_fault": when_holdings(
                F.when(F.isnull("row_date"), "bad_period"), label["fault"]
            ),
        }
    ).where("indicator is not null or date_fault = 'bad_tag'")
    values = assign_grain(values, "entity").withColumns(
        {
            "grain": when_holdings(F.lit(FUND_HOLDINGS.name), F.col("grain")),
            "stock_id": when_holdings(F.col("held_id"), F.col("stock_id")),
            "stock_name": when_holdings(F.col("held_name"), F.col("stock_name")),
        }
    )
    return values.select(*SOURCE_ORDER, *CELL_KEY, "cell", "date_fault", "layout")


def validate_exports(
    sheet_rows: DataFrame, rules: ExportRules = DEFAULT_RULES
) -> DataFrame:
    """Validate every routed file and return a flag per fault type instead of failing fast.

    The values are aggregated in a single pass and never materialized.
    """
    rows, sheets = route_sheets(sheet_rows, rules=rules)
    values = extract_values(prepare_data_rows(rows, sheets, rules), rules)
    flagged = values.selectExpr("*", "if(cell is null, 'bad_rank', null) as rank_fault")
    is_converted = "date_fault is null and rank_fault is null"
    value_checks = evaluate_key_checks(
        flagged, [*KEY_TYPES, "date_fault", "rank_fault"]
    ).selectExpr(
        "path",
        f"if({is_converted}, n_values, 0) as n",
        f"array(date_fault, rank_fault, if({is_converted}, fault, null)) as faults",
    )
    sheet_checks = sheets.table.selectExpr(
        *SHEET_KEY,
        "loader",
        "0L as n",
        "array(nvl2(problem, 'layout', null), "
        "if(array_contains(labels.fault, 'bad_tag'), 'bad_tag', null)) as faults",
    )
    flags = [
        (F.count_if(F.array_contains("faults", fault)) > 0).alias(fault)
        for fault in SHEET_FAULTS
    ]
    return (
        union_sheets([value_checks, sheet_checks])
        .groupBy("path")
        .agg(
            F.max("loader").alias("loader"),
            F.count("sheet_no").alias("n_sheets"),
            F.sum("n").alias("n_observations"),
            *flags,
        )
        .withColumn("sound", ~F.expr(" or ".join(SHEET_FAULTS)))
        .withColumnRenamed("layout", "bad_layout")
    )


def reconcile_row_counts(
    sheet_rows: DataFrame, rules: ExportRules = DEFAULT_RULES
) -> DataFrame:
    """Count kept rows, and dropped rows by reason, for each sheet with a valid layout."""
    rows, sheets = route_sheets(sheet_rows, rules=rules)
    is_footer = cleaning.is_footer_row(rules.footer_mark)
    has_bad_key = ~_has_valid_keys()
    is_incomplete = F.col("needs_complete_rows") & ~cleaning.is_complete_row()
    status = (
        F.when(
            ~(has_bad_key | is_incomplete | (is_footer & F.col("drops_footer"))), "kept"
        )
        .when(cleaning.is_blank_row(), "blank")
        .when(is_footer, "footer")
        .when(has_bad_key, "bad_key")
        .otherwise("incomplete")
    )
    row_statuses = prepare_data_rows(rows, sheets, rules).select(
        *SHEET_KEY, "loader", status.alias("fate")
    )
    valid_sheets = sheets.table.where(F.isnull("problem")).select(*SHEET_KEY, "loader")
    counts = [
        F.count_if(F.col("fate") == name).alias(f"n_{name}")
        for name in ("kept", "blank", "footer", "bad_key", "incomplete")
    ]
    return (
        union_sheets(
            [row_statuses, valid_sheets]
        )  # Include sheets that have no data rows.
        .groupBy(*SHEET_KEY, "loader")
        .agg(F.count("fate").alias("n_rows"), *counts)
    )


def _has_valid_keys() -> Column:
    """Check that ids, names and indicators are text, and periods are non-null (parsed later)."""
    layout = F.col("layout")
    has_holding_keys = F.get("cells", 2).isNotNull() & all_not_null(
        ["held_id", "held_name"]
    )
    return all_not_null(["entity_id", "entity_name"]) & (
        F.when(layout == SERIES.name, F.isnotnull("row_label"))
        .when(layout == HOLDINGS.name, has_holding_keys)
        .otherwise(True)
    )


def _collect_fault_cases(sheets: DataFrame, values: DataFrame) -> DataFrame:
    layout_faults = check_layout(sheets).selectExpr(
        *SHEET_KEY, "'layout' as fault", "problem as detail"
    )
    tag_faults = sheets.where(F.array_contains("labels.fault", "bad_tag")).selectExpr(
        *SHEET_KEY,
        "'bad_tag' as fault",
        "concat('column ', key_columns + array_position(labels.fault, 'bad_tag') - 1) as detail",
    )
    conversion_faults = values.where(f"not ({_IS_CONVERTED_SQL})").selectExpr(
        *SOURCE_ROW_KEY,
        "explode(array_compact(array(date_fault, if(cell is null, 'bad_rank', null)))) as fault",
        "concat('column ', col_no) as detail",
    )
    key_faults = find_key_faults(values.where(_IS_CONVERTED_SQL), list(KEY_TYPES))
    return union_sheets([conversion_faults, layout_faults, tag_faults, key_faults])
