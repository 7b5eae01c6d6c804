"""Queries that run a single build step over a whole table, to inspect its output in isolation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.cells import flatten_cell
from panelspark.functions.ranks import PEER_RANK, normalize_rank_cell
from panelspark.grains import (
    CELL_KEY,
    FUND_HOLDINGS,
    FUND_SERIES,
    KEY_TYPES,
    SOURCE_ORDER,
    SOURCE_ROW_KEY,
    STOCK_SERIES,
)
from panelspark.operators import (
    checks,
    cleaning,
    merge,
    normalize,
    resample,
    reshape,
    routing,
)
from panelspark.operators.blocks import BLOCK
from panelspark.operators.columns import other_columns
from panelspark.operators.headers import describe_sheets
from panelspark.operators.ranking import number_rows
from panelspark.plans import consolidation, loading, staged
from panelspark.sources import workbooks
from panelspark.sources.tables import STAGED_TABLES, read_table, read_tables

_SERIES_LOADERS = ("stock_series", "fund_series")
_TAGGED_LOADERS = ("stock_tagged", "fund_tagged")


def route_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loader or skip reason for each file that has decoded sheets."""
    return routing.route_files(
        read_table(spark, data_dir, "sheet_rows").select("path").distinct()
    )


def read_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the non-missing cells of workbooks that are routed to a loader."""
    files = routing.keep_routed(read_table(spark, data_dir, "workbooks"))
    return workbooks.read_sheets(files).cells()


def check_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sheets in the raw workbooks that do not match their loader's layout."""
    decoded = workbooks.read_sheets(
        routing.keep_routed(read_table(spark, data_dir, "workbooks"))
    )
    return checks.check_layout(describe_sheets(routing.keep_routed(decoded.rows)))


def bind_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the value cells of sheets that have one header row with their date and indicator."""
    loaders = (*_SERIES_LOADERS, *_TAGGED_LOADERS, "fund_holdings")
    return _extract_labelled_cells(_read_data_rows(spark, data_dir, *loaders))


def bind_two_level_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the value cells of summary sheets with the period and indicator from their header."""
    return _extract_labelled_cells(_read_data_rows(spark, data_dir, "fund_summary"))


def name_key_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the leading cells of each data row to its loader's key columns."""
    return _read_data_rows(spark, data_dir).selectExpr(
        *SOURCE_ROW_KEY,
        "if(entity = 'fund', entity_id, null) as fund_id",
        "if(entity = 'fund', entity_name, null) as fund_name",
        "if(entity = 'stock', entity_id, if(layout = 'holdings', held_id, null)) as stock_id",
        "if(entity = 'stock', entity_name, if(layout = 'holdings', held_name, null)) as stock_name",
        "if(layout = 'series', row_label, null) as indicator",
        "if(layout = 'holdings', row_label, null) as period_label",
    )


def drop_trailing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the data rows of summary and holdings sheets after dropping trailing filler columns."""
    return _summarize_rows(
        _read_data_rows(spark, data_dir, "fund_summary", "fund_holdings")
    )


def drop_blank_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop blank data rows and summarize the remaining rows."""
    return _summarize_rows(cleaning.drop_blank_rows(_read_data_rows(spark, data_dir)))


def drop_footer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the data rows that start with text other than an attribution footer."""
    return _summarize_rows(cleaning.drop_footer_rows(_read_data_rows(spark, data_dir)))


def keep_complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the summary rows that have no missing cells."""
    return _summarize_rows(
        cleaning.keep_complete_rows(_read_data_rows(spark, data_dir, "fund_summary"))
    )


def unpivot_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot sheets with one column per date, flagging invalid dates in `date_fault`."""
    return _extract_values(_read_data_rows(spark, data_dir, *_SERIES_LOADERS))


def unpivot_two_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the raw values of columns labelled with an indicator and a date, valid or not."""
    values = _extract_values(
        _read_data_rows(spark, data_dir, *_TAGGED_LOADERS, "fund_summary")
    )
    return values.where("obs_date is not null or date_fault is not null")


def unpivot_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the holdings rows to one row per finite metric value."""
    wide_df = read_table(spark, data_dir, "holding_rows").select(
        *SOURCE_ROW_KEY, *staged.HOLDING_METRICS
    )
    return reshape.unpivot_indicators(wide_df, SOURCE_ROW_KEY).select(
        *SOURCE_ROW_KEY, "indicator", "cell.num"
    )


def pivot_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the merged fund series to one column per distinct indicator."""
    return reshape.pivot_indicators(
        _merge_fund_series(spark, data_dir), FUND_SERIES.keys
    )


def drop_null_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop fund rows with an incomplete key, a missing indicator or a missing value."""
    fund_obs = read_table(spark, data_dir, "fund_obs")
    return cleaning.drop_null_observations(fund_obs, FUND_SERIES.cell_key, "num")


def split_timed_static(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each tagged cell with a valid heading as timed or static in the `side` column."""
    labelled_cells = normalize.split_tagged_labels(
        read_table(spark, data_dir, "tagged_cells")
    )
    valid_cells = labelled_cells.where(F.isnotnull("indicator")).select(
        *SOURCE_ORDER, "indicator", "obs_date"
    )
    splits = zip(("timed", "static"), normalize.split_timed_static(valid_cells))
    return merge.union_sheets(
        rows.withColumn("side", F.lit(split_name)) for split_name, rows in splits
    )


def prune_empty_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the holdings metric columns that have no values."""
    wide_df = read_table(spark, data_dir, "holding_rows")
    return reshape.prune_empty_columns(
        wide_df, other_columns(wide_df, staged.HOLDING_METRICS)
    )


def sort_indicator_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the holdings metric columns by name, in code point order."""
    wide_df = read_table(spark, data_dir, "holding_rows")
    return reshape.sort_indicator_columns(
        wide_df, other_columns(wide_df, staged.HOLDING_METRICS)
    )


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the merged fund series by key and add each row's position as `row_index`."""
    return number_rows(_merge_fund_series(spark, data_dir), FUND_SERIES.cell_key)


def resample_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the merged fund series to quarter ends, keeping each indicator's latest value."""
    return resample.resample_last(
        _merge_fund_series(spark, data_dir), FUND_SERIES.keys, "quarter"
    )


def resample_last_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the merged fund series to quarter ends, keeping one cell per fund and quarter."""
    return resample.resample_last_cell(
        _merge_fund_series(spark, data_dir), FUND_SERIES.keys, "quarter"
    )


def union_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the fund series and holdings rows by column name, allowing missing columns."""
    return merge.union_sheets(
        read_tables(spark, data_dir, "fund_obs", "holding_rows").values()
    )


def union_by_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the unmerged fund series and holdings cells into one long-format dataset."""
    tables = read_tables(spark, data_dir, "fund_obs", "holding_rows")
    fund_obs, holding_rows = map(
        cleaning.deduplicate_by_source_position, tables.values()
    )
    series = staged.filter_valid_observations(fund_obs, FUND_SERIES)
    holdings = staged.unpivot_holding_rows(holding_rows).withColumn(
        "num", F.col("cell.num")
    )
    dataset = merge.union_by_grain([(FUND_SERIES, series), (FUND_HOLDINGS, holdings)])
    return dataset.select(*CELL_KEY, "num", "path")


def consolidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the observations from all six loaders by cell key, without saving them."""
    load_result = loading.load_sheet_rows(read_table(spark, data_dir, "sheet_rows"))
    return merge.consolidate([load_result.observations()]).select(
        *CELL_KEY, *flatten_cell(), "path"
    )


def align_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all staged tables, then align them to month and quarter ends."""
    tables = read_tables(spark, data_dir, *STAGED_TABLES)
    merged = consolidation.merge_staged(tables, keep_blocks=True)
    aligned = resample.align_dataset(merged, within=[BLOCK])
    return aligned.select(*CELL_KEY, *flatten_cell(), "source_date", "path")


def resolve_report_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each holdings row's period label to its end date, or null if the label is unknown."""
    dated_rows = normalize.resolve_report_periods(
        read_table(spark, data_dir, "holding_rows")
    )
    return dated_rows.select(*SOURCE_ROW_KEY, "period_label", "obs_date")


def rank_text_to_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert peer ranks stored as text to ratios."""
    return normalize.rank_text_to_ratio(
        _read_peer_ranks(spark, data_dir, "text"), "text"
    )


def rank_date_to_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert peer ranks stored as dates to ratios."""
    return normalize.rank_date_to_ratio(_read_peer_ranks(spark, data_dir, "ts"), "ts")


def transform_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each peer rank in the summary cells with its ratio, or null if conversion fails."""
    cells = read_table(spark, data_dir, "summary_cells")
    converted = normalize.transform_indicator(cells, PEER_RANK, normalize_rank_cell)
    return converted.select(*SOURCE_ORDER, "indicator", *flatten_cell())


def truncate_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each fund cell's export timestamp to a date."""
    rows = read_table(spark, data_dir, "fund_obs").select(*SOURCE_ORDER, "exported_at")
    return normalize.truncate_to_date(rows, "exported_at", into="export_day")


def snap_to_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each fund cell's observation date to its month end."""
    rows = read_table(spark, data_dir, "fund_obs").select(*SOURCE_ORDER, "obs_date")
    return normalize.snap_to_month_end(rows, into="month_end")


def snap_to_quarter_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each fund cell's observation date to its quarter end."""
    rows = read_table(spark, data_dir, "fund_obs").select(*SOURCE_ORDER, "obs_date")
    return normalize.snap_to_quarter_end(rows, into="quarter_end")


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fund keys that appear in more than one sheet of the same file."""
    rows = staged.filter_valid_observations(
        read_table(spark, data_dir, "fund_obs"), FUND_SERIES
    )
    return checks.check_unique_keys(rows, FUND_SERIES.keys)


def check_unique_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stock cells that appear at more than one position in the same sheet."""
    rows = staged.filter_valid_observations(
        read_table(spark, data_dir, "stock_obs"), STOCK_SERIES
    )
    return checks.check_unique_cells(rows, STOCK_SERIES.keys)


def _read_data_rows(spark: SparkSession, data_dir: str, *loaders: str) -> DataFrame:
    sheet_rows = read_table(spark, data_dir, "sheet_rows")
    return loading.prepare_data_rows(*loading.route_sheets(sheet_rows, loaders))


def _summarize_rows(rows: DataFrame) -> DataFrame:
    return rows.select(
        *SOURCE_ROW_KEY,
        "width",
        F.size(F.array_compact("cells")).alias("n_filled"),
        F.get("cells", 0)["text"].alias("first_text"),
    )


def _extract_labelled_cells(rows: DataFrame) -> DataFrame:
    cells = reshape.unpivot_cells(rows, SOURCE_ROW_KEY)
    return cells.select(
        *SOURCE_ORDER, "label.obs_date", "label.indicator", *flatten_cell()
    )


def _extract_values(rows: DataFrame) -> DataFrame:
    values = loading.unpivot_values(rows)
    return values.select(
        *SOURCE_ORDER, *KEY_TYPES, "indicator", *flatten_cell(), "date_fault"
    )


def _merge_fund_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge.merge_first_non_null(
        read_table(spark, data_dir, "fund_obs"), FUND_SERIES.keys
    )


def _read_peer_ranks(spark: SparkSession, data_dir: str, field: str) -> DataFrame:
    cells = read_table(spark, data_dir, "summary_cells").where(
        F.col("indicator") == PEER_RANK
    )
    return cells.select(*SOURCE_ORDER, f"cell.{field}").where(F.isnotnull(field))
