"""Merge a second vendor's exports into the dataset, mapped to the known indicator names and units.

The indicator mapping is inferred from the values: two indicators match if their ratio is nearly
constant, and that ratio is used as the unit conversion factor.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from math import log

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions.cells import is_valid_number
from panelspark.grains import (
    FUND_SERIES,
    FUND_STATIC,
    SOURCE_ORDER,
    STOCK_SERIES,
    STOCK_STATIC,
)
from panelspark.operators.blocks import BLOCK, BlockedRows
from panelspark.operators.columns import all_not_null
from panelspark.operators.joins import Lookup, join_lookup
from panelspark.operators.merge import first_by, union_sheets
from panelspark.operators.normalize import split_tagged_labels
from panelspark.operators.ranking import value_distribution
from panelspark.plans.consolidation import STAGED_PRIORITY
from panelspark.session import run_concurrently
from panelspark.workspace import materialize, materialize_partitions, save_table

VENDOR_TABLE = "vendor_cells"
MEASURED_GRAINS = (STOCK_STATIC, STOCK_SERIES, FUND_STATIC, FUND_SERIES)

_INDICATOR_KEYS = ["grain", "indicator"]
_ENTITY_DATE_KEYS = ["entity_id", "obs_date"]
_CELL_KEYS = ["grain", *_ENTITY_DATE_KEYS, "indicator"]
_PAIR_KEYS = [*_INDICATOR_KEYS, "known_indicator"]


@dataclass(frozen=True)
class MatchRules:
    """Thresholds for matching two indicators.

    A match needs at least `min_ratios` ratios, with at least `min_share` of them within the
    relative `tolerance` of their median.
    """

    min_ratios: int = 20
    min_share: Fraction = Fraction(9, 10)
    tolerance: float = 0.01

    def __post_init__(self):
        if not 0 < self.tolerance < 1:
            raise ValueError(
                "the tolerance is a share of the factor, above 0 and below 1"
            )


DEFAULT_MATCH_RULES = MatchRules()


@dataclass(frozen=True)
class VendorMergeResult:
    """The saved merge output: the merged `cells` and the indicator mappings in `translations`."""

    cells: DataFrame
    translations: DataFrame


def merge_second_vendor(
    tables: Mapping[str, DataFrame],
    output_folder: str,
    rules: MatchRules = DEFAULT_MATCH_RULES,
) -> VendorMergeResult:
    """Merge `vendor_cells` with the other tables, and save a table per grain and `translations`.

    Existing values of a known indicator take precedence, including zeros. Missing values are filled
    from the matching vendor indicators, in ascending name order. Each cell records its lineage in
    `source_indicator` and `path`.
    """
    # All other entity types share one partition. They are included in the report, but not saved.
    saved_grain = F.when(
        F.col("grain").isin([grain.name for grain in MEASURED_GRAINS]), F.col("grain")
    )
    measurements = materialize_partitions(
        get_measurements(tables).withColumn("part", saved_grain), "part"
    )
    indicator_dates = materialize(_get_vendor_only_indicators(measurements))
    vendor_indicators = Lookup.of(
        indicator_dates.select(*_INDICATOR_KEYS, "is_foreign").distinct()
    )
    matches = match_indicators(
        _filter_to_indicator_dates(measurements, indicator_dates),
        vendor_indicators,
        rules,
    )
    report = vendor_indicators.table.select(*_INDICATOR_KEYS).join(
        matches, _INDICATOR_KEYS, "left"
    )
    status = F.expr("nvl2(factor, 'matched', 'unmatched')")
    translations = save_table(
        report.withColumn("status", status), f"{output_folder}/translations"
    )

    # Use the partition column as the grain so that partition pruning limits each save to its own files.
    merged = translate(
        measurements.withColumn("grain", F.col("part")), translations, indicator_dates
    )
    save_jobs = [
        partial(
            save_table,
            merged.where(F.col("grain") == grain.name),
            f"{output_folder}/{grain.name}",
        )
        for grain in MEASURED_GRAINS
    ]
    return VendorMergeResult(
        union_sheets(run_concurrently(measurements.sparkSession, save_jobs)),
        translations,
    )


def get_measurements(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the first finite `num` per grain, ID, date and indicator in series and tagged tables.

    Entity names and non-numeric cells are ignored, including numbers stored as text.
    """
    rows = union_sheets(
        _numbers(table).withColumn("source_table", F.lit(name))
        for name, table in tables.items()
    )
    valid_rows = rows.where(
        all_not_null(["entity_id", "indicator"]) & is_valid_number(F.col("num"))
    )
    blocks = BlockedRows.of(valid_rows, ["grain", *_ENTITY_DATE_KEYS])
    value_columns = ["num", "path", "source_table"]
    return first_by(
        blocks.rows, [BLOCK, *_CELL_KEYS], STAGED_PRIORITY, value_columns
    ).drop(BLOCK)


def match_indicators(
    measurements: DataFrame,
    vendor_indicators: Lookup,
    rules: MatchRules = DEFAULT_MATCH_RULES,
) -> DataFrame:
    """Return the best matching `known_indicator` and its `factor` for each vendor-only indicator.

    The factor is the exact median of known value / vendor value (the lower median for an even
    count), over the entities and dates where both are present and non-zero. `n_ratios` counts these
    ratios and `n_agreeing` counts those within tolerance of the factor. The match with the most
    ratios is selected, with ties broken by ascending name.

    `vendor_indicators` has one row, with `is_foreign` set, per grain and vendor-only indicator. All
    other indicators in `measurements` are treated as known.
    """
    ratios = _compute_pairwise_ratios(measurements, vendor_indicators)
    candidate_ratios = join_lookup(
        ratios, _find_candidate_pairs(ratios, rules), _PAIR_KEYS, ["ratio"], "left_semi"
    )
    distribution = materialize(
        value_distribution(materialize(candidate_ratios), _PAIR_KEYS, "ratio")
    )
    medians = distribution.where(
        "(n_total + 1) div 2 between n_before + 1 and n_before + n"
    )
    factors = medians.selectExpr(*_PAIR_KEYS, "ratio as factor")
    within_tolerance = F.abs(
        F.col("ratio") - F.col("factor")
    ) <= rules.tolerance * F.abs("factor")
    min_share = rules.min_share
    matches = (
        join_lookup(distribution, factors, _PAIR_KEYS, ["ratio"])
        .groupBy(*_PAIR_KEYS, "factor")
        .agg(
            F.sum("n").alias("n_ratios"),
            F.sum(F.when(within_tolerance, F.col("n"))).alias("n_agreeing"),
        )
        .where(
            F.col("n_agreeing") * min_share.denominator
            >= F.col("n_ratios") * min_share.numerator
        )
    )
    return first_by(matches, _INDICATOR_KEYS, [-F.col("n_ratios"), "known_indicator"])


def translate(
    measurements: DataFrame,
    translations: DataFrame,
    indicator_dates: DataFrame | None = None,
) -> DataFrame:
    """Rename and rescale matched vendor indicators to fill missing values of the known indicators.

    `translations` may be a saved report that was manually reviewed and corrected. `measurements` has
    one row per cell, so only the indicators and dates that receive a converted value are
    deduplicated again. Finding those requires a scan of `measurements`, unless `indicator_dates`
    lists every `grain`, `indicator` and `obs_date` for which a matched indicator has a value.
    """
    mappings = Lookup.of(
        translations.where("factor is not null").select(*_PAIR_KEYS, "factor")
    )
    target_key_expr = (
        "struct(grain, coalesce(known_indicator, indicator), obs_date) as heading"
    )
    renamed = join_lookup(
        measurements, mappings, _INDICATOR_KEYS, _ENTITY_DATE_KEYS, "left"
    ).selectExpr(
        "grain",
        *_ENTITY_DATE_KEYS,
        "coalesce(known_indicator, indicator) as indicator",
        "coalesce(num * factor, num) as num",
        "indicator as source_indicator",
        "path",
        "factor is not null as is_converted",
        target_key_expr,
    )
    indicator_dates = measurements if indicator_dates is None else indicator_dates
    matched_dates = join_lookup(
        indicator_dates, mappings, _INDICATOR_KEYS, ["obs_date"]
    )
    target_keys = Lookup.of(matched_dates.selectExpr(target_key_expr).distinct())
    affected_rows, unaffected_rows = (
        join_lookup(renamed, target_keys, ["heading"], _ENTITY_DATE_KEYS, how)
        for how in ("left_semi", "left_anti")
    )
    value_columns = ["num", "source_indicator", "path"]
    deduplicated = first_by(
        affected_rows, _CELL_KEYS, ["is_converted", "source_indicator"], value_columns
    )
    return deduplicated.union(unaffected_rows.select(*deduplicated.columns))


def _numbers(table: DataFrame) -> DataFrame:
    if "heading" in table.columns:
        return split_tagged_labels(table.where("cell.num is not null")).selectExpr(
            *SOURCE_ORDER,
            "entity_type || nvl2(obs_date, '_series', '_static') as grain",
            *_ENTITY_DATE_KEYS,
            "indicator",
            "cell.num",
        )
    grain = STOCK_SERIES if "stock_id" in table.columns else FUND_SERIES
    return table.where("obs_date is not null").selectExpr(
        *SOURCE_ORDER,
        f"'{grain.name}' as grain",
        f"{grain.keys[0]} as entity_id",
        "obs_date",
        "indicator",
        "num",
    )


def _get_vendor_only_indicators(measurements: DataFrame) -> DataFrame:
    """Return one row per indicator and date for indicators whose values all come from the vendor."""
    from_vendor = F.col("source_table") == VENDOR_TABLE
    vendor_date = F.when(from_vendor, F.col("obs_date")).alias("obs_date")
    sources = measurements.select(
        *_INDICATOR_KEYS, vendor_date, from_vendor.alias("from_vendor")
    ).distinct()
    is_vendor_only = F.every("from_vendor").over(Window.partitionBy(*_INDICATOR_KEYS))
    return sources.select(
        *_INDICATOR_KEYS, "obs_date", is_vendor_only.alias("is_foreign")
    ).where("is_foreign")


def _filter_to_indicator_dates(
    measurements: DataFrame, indicator_dates: DataFrame
) -> DataFrame:
    # Static grains have a null date, so wrap the join key in a struct to make the join null-safe.
    join_key = F.struct("grain", "obs_date").alias("day")
    date_keys = indicator_dates.select(join_key).distinct()
    return join_lookup(
        measurements.select("*", join_key),
        date_keys,
        ["day"],
        ["entity_id"],
        "left_semi",
    )


def _compute_pairwise_ratios(
    measurements: DataFrame, vendor_indicators: Lookup
) -> DataFrame:
    """Compute known value / vendor value for every indicator pair per grain, entity and date.

    The pairs are exploded from one materialized row per group. A group has one measurement per
    indicator, so its arrays are no larger than a row of the wide table.
    """
    value = F.struct("indicator", "num")
    is_vendor_only = F.col("is_foreign").eqNullSafe(True)
    values_by_source = {
        "ours": F.when(~is_vendor_only, value),
        "theirs": F.when(is_vendor_only, value),
    }
    grouped = materialize(
        join_lookup(
            measurements.where("num != 0"),
            vendor_indicators,
            _INDICATOR_KEYS,
            _ENTITY_DATE_KEYS,
            "left",
        )
        .groupBy(*_ENTITY_DATE_KEYS, "grain")
        .agg(
            *[
                F.collect_list(values).alias(source)
                for source, values in values_by_source.items()
            ]
        )
        .where("size(ours) > 0 and size(theirs) > 0")
        .select("grain", "ours", "theirs")
    )
    pairs = grouped.withColumn("ours", F.explode("ours")).withColumn(
        "theirs", F.explode("theirs")
    )
    return pairs.selectExpr(
        "grain",
        "theirs.indicator",
        "ours.indicator as known_indicator",
        "ours.num / theirs.num as ratio",
    )


def _find_candidate_pairs(ratios: DataFrame, rules: MatchRules) -> DataFrame:
    """Prefilter indicator pairs using ratio histograms, which allow map-side aggregation.

    All ratios within tolerance of a factor fall into two adjacent bins, so one bin holds at least
    half of them. Most pairs are unrelated and fail this check, which avoids sorting their ratios to
    compute a median.
    """
    bin_width = 1.01 * log((1 + rules.tolerance) / (1 - rules.tolerance))
    bin_index = F.floor(F.log(F.abs("ratio")) / bin_width)
    min_bin_share = rules.min_share / 2
    return (
        ratios.groupBy(*_PAIR_KEYS, bin_index)
        .count()
        .groupBy(*_PAIR_KEYS)
        .agg(F.sum("count").alias("n_ratios"), F.max("count").alias("n_fullest"))
        .where(F.col("n_ratios") >= rules.min_ratios)
        .where(
            F.col("n_fullest") * min_bin_share.denominator
            >= F.col("n_ratios") * min_bin_share.numerator
        )
        .select(*_PAIR_KEYS)
    )
