"""Cleaned views of the staged tables, which hold unvalidated exports with headers attached.

The merge key includes the security's name. Analyses track securities across renames, so readings,
positions and attributes are keyed by id alone. Duplicates are always resolved by source order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.functions.cells import is_valid_number, get_cell_text
from panelspark.functions.periods import period_end
from panelspark.functions.ranks import parse_rank_ratio
from panelspark.grains import FUND_HOLDINGS, SOURCE_ORDER, SOURCE_ROW_KEY, Grain, Period
from panelspark.layouts import DEFAULT_RULES, ExportRules
from panelspark.operators.cleaning import deduplicate_by_keys, drop_null_observations
from panelspark.operators.columns import all_not_null, with_columns_no_pushdown
from panelspark.operators.merge import first_by, merge_first_non_null
from panelspark.operators.normalize import resolve_report_periods
from panelspark.operators.resample import resample_last
from panelspark.operators.reshape import unpivot_indicators

HOLDING_METRICS = ("shares", "market_value", "weight", "locked_shares")
MAIN_INDICATORS = ("close", "mkt_cap", "pb", "pe", "turnover", "volume")


def filter_valid_observations(obs: DataFrame, grain: Grain) -> DataFrame:
    """Keep series rows with non-null keys, an indicator and a finite value."""
    return drop_null_observations(obs, grain.cell_key, "num")


def filter_indicators(obs: DataFrame, indicators: Sequence[str]) -> DataFrame:
    """Keep rows for the given indicators, or all rows if `indicators` is empty."""
    return obs.where(F.col("indicator").isin(*indicators)) if indicators else obs


def get_readings(
    obs: DataFrame,
    id_col: str,
    indicators: Sequence[str] = (),
    whole_series: bool = False,
) -> DataFrame:
    """Return the first finite `num` per `id_col`, date and indicator.

    `whole_series` keeps each id's readings in one partition for windows over its dates. Otherwise
    Spark sizes the window's tasks by compressed bytes, which puts millions of rows in each.
    """
    rows = filter_indicators(obs, indicators)
    series_key = [id_col] if whole_series else []
    return merge_first_non_null(rows, [id_col, "obs_date"], series=series_key)


def get_positive_readings(
    obs: DataFrame,
    id_col: str,
    indicators: Sequence[str] = (),
    whole_series: bool = False,
) -> DataFrame:
    """Return positive readings. A placeholder zero kept by the merge still masks later files."""
    return get_readings(obs, id_col, indicators, whole_series).where("num > 0")


def get_period_end_values(
    obs: DataFrame, id_col: str, period: Period, indicators: Sequence[str] = ()
) -> DataFrame:
    """Return each indicator's latest reading and `source_date` per `month_end` or `quarter_end`.

    Ordering by date and then by source needs only one aggregation and no prior merge.
    """
    keys = [id_col, "obs_date"]
    rows = drop_null_observations(
        filter_indicators(obs, indicators), [*keys, "indicator"], "num"
    )
    latest = resample_last(rows, keys, period, ties=SOURCE_ORDER, keep=["num"])
    return latest.withColumnRenamed("obs_date", f"{period}_end")


def build_positive_panel(
    obs: DataFrame, id_col: str, period: Period, indicators: Sequence[str]
) -> DataFrame:
    """Pivot each indicator's latest positive reading to a column, with a row per id and period."""
    latest_values = [
        F.max_by("num", F.when(F.col("indicator") == name, F.col("obs_date"))).alias(
            name
        )
        for name in indicators
    ]
    end_date = period_end("obs_date", period).alias(f"{period}_end")
    return (
        get_positive_readings(obs, id_col, indicators)
        .groupBy(id_col, end_date)
        .agg(*latest_values)
    )


def get_positions(
    holding_rows: DataFrame,
    metrics: Sequence[str] = (),
    rules: ExportRules = DEFAULT_RULES,
) -> DataFrame:
    """Deduplicate by fund, quarter and stock, keeping each metric's first finite value."""
    keys = ["fund_id", "quarter_end", "stock_id"]
    dated_rows = resolve_report_periods(holding_rows, into="quarter_end", rules=rules)
    rows = dated_rows.where(all_not_null(keys))
    if not metrics:
        return deduplicate_by_keys(rows.select(*keys), keys)
    first_values = [
        F.min_by(
            metric, F.when(is_valid_number(F.col(metric)), F.struct(*SOURCE_ROW_KEY))
        ).alias(metric)
        for metric in metrics
    ]
    return rows.groupBy(*keys).agg(*first_values)


def unpivot_holding_rows(
    holding_rows: DataFrame, rules: ExportRules = DEFAULT_RULES
) -> DataFrame:
    """Unpivot holdings with non-null keys and a valid period to an unmerged row per finite metric."""
    rows = resolve_report_periods(holding_rows, rules=rules).where(
        all_not_null(FUND_HOLDINGS.keys)
    )
    keys = [*SOURCE_ROW_KEY, *FUND_HOLDINGS.keys, "period_label"]
    return unpivot_indicators(rows.select(*keys, *HOLDING_METRICS), keys).withColumn(
        "col_no", F.lit(0)
    )


def get_entity_attribute(
    tagged_cells: DataFrame,
    entity_type: str,
    heading: str,
    rules: ExportRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the first text under `heading` per `stock_id` or `fund_id`, in a column of that name."""
    id_col = f"{entity_type}_id"
    rows = tagged_cells.where(
        (F.col("entity_type") == entity_type) & (F.col("heading") == heading)
    )
    text = get_cell_text(F.col("cell"), rules.missing_texts)
    rows = rows.withColumns({id_col: F.col("entity_id"), heading: text})
    valid_rows = rows.where(all_not_null([id_col, heading]))
    return first_by(valid_rows, [id_col], SOURCE_ORDER, [heading])


def get_all_reported_returns(
    summary_cells: DataFrame, rules: ExportRules = DEFAULT_RULES
) -> DataFrame:
    """Return every finite `fund_return` in the summaries, with its `fund_id` and `quarter_end`."""
    rows = summary_cells.where(F.col("indicator") == "return")
    return _get_quarterly_values(
        rows.withColumn("fund_return", F.col("cell.num")), "fund_return", rules
    )


def get_first_reported_returns(
    summary_cells: DataFrame, rules: ExportRules = DEFAULT_RULES
) -> DataFrame:
    """Return the first reported `fund_return` per `fund_id` and `quarter_end`."""
    reports = get_all_reported_returns(summary_cells, rules)
    return first_by(reports, ["fund_id", "quarter_end"], SOURCE_ORDER, ["fund_return"])


def get_peer_ranks(
    summary_cells: DataFrame, rules: ExportRules = DEFAULT_RULES
) -> DataFrame:
    """Return the first valid `peer_rank`, as a ratio, per `fund_id` and `quarter_end`."""
    rows = summary_cells.where(F.col("indicator") == rules.rank_indicator)
    ranks = _get_quarterly_values(
        with_columns_no_pushdown(rows, peer_rank=parse_rank_ratio(F.col("cell"))),
        "peer_rank",
        rules,
    )
    return first_by(ranks, ["fund_id", "quarter_end"], SOURCE_ORDER, ["peer_rank"])


def _get_quarterly_values(
    summary_rows: DataFrame, value_col: str, rules: ExportRules
) -> DataFrame:
    dated_rows = resolve_report_periods(summary_rows, into="quarter_end", rules=rules)
    keys = ["fund_id", "quarter_end"]
    return drop_null_observations(dated_rows, keys, value_col).select(
        *SOURCE_ORDER, *keys, value_col
    )
