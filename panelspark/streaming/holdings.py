"""Streaming jobs for fund holdings and performance reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.functions.cells import nan_to_null
from panelspark.grains import SOURCE_ORDER, SOURCE_ROW_KEY
from panelspark.layouts import DEFAULT_RULES, ExportRules
from panelspark.operators.cleaning import deduplicate_by_source_position
from panelspark.operators.columns import all_not_null
from panelspark.operators.merge import union_sheets
from panelspark.operators.normalize import resolve_report_periods
from panelspark.plans.staged import (
    HOLDING_METRICS,
    get_positions,
    get_all_reported_returns,
)
from panelspark.streaming.jobs import (
    StreamJob,
    create_checkpointed_writer,
    create_upsert_job,
)

_REQUIRED_COLUMNS = ("fund_id", "fund_name", "period_label", "stock_id", "stock_name")


def validate_holdings(
    holding_rows: DataFrame, folder: str, rules: ExportRules = DEFAULT_RULES
) -> StreamJob:
    """Validate and deduplicate rows, appending to `accepted/table` or `quarantine/table` by `status`."""
    status = (
        F.when(~all_not_null(_REQUIRED_COLUMNS), "missing_key")
        .when(F.isnull("obs_date"), "bad_period")
        .when(
            F.coalesce(
                *[nan_to_null(F.col(metric)) for metric in HOLDING_METRICS]
            ).isNull(),
            "no_values",
        )
        .otherwise("accepted")
    )
    validated = resolve_report_periods(holding_rows, rules=rules).withColumn(
        "status", status
    )
    outputs = {
        f"{folder}/accepted": validated.where("status = 'accepted'"),
        f"{folder}/quarantine": validated.where("status != 'accepted'"),
    }
    writers = [
        create_checkpointed_writer(deduplicate_by_source_position(df), output_folder)
        .format("parquet")
        .option("path", f"{output_folder}/table")
        for output_folder, df in outputs.items()
    ]

    def read_outputs() -> DataFrame:
        reader = holding_rows.sparkSession.read.schema(validated.schema)
        saved_df = union_sheets(
            reader.parquet(f"{output_folder}/table") for output_folder in outputs
        )
        return saved_df.select(
            *SOURCE_ROW_KEY, "fund_id", "stock_id", "obs_date", "status"
        )

    return StreamJob(writers, read_outputs)


def holdings_with_returns(
    holding_rows: DataFrame,
    summary_cells: DataFrame,
    folder: str,
    rules: ExportRules = DEFAULT_RULES,
) -> StreamJob:
    """Match holdings with returns by fund and quarter, and flag which side is still missing.

    Aggregates the union of both streams, because a full outer join would require a watermark.
    """
    keys = ["fund_id", "quarter_end"]
    report_order = F.when(F.isnotnull("fund_return"), F.struct(*SOURCE_ORDER))
    status = (
        F.when(F.isnull("fund_return"), "awaiting_return")
        .when(F.col("n_positions") == 0, "awaiting_holdings")
        .otherwise("complete")
    )
    reports = (
        union_sheets(
            [
                get_positions(holding_rows, rules=rules),
                get_all_reported_returns(summary_cells, rules),
            ]
        )
        .groupBy(*keys)
        .agg(
            F.count("stock_id").alias("n_positions"),
            F.min_by("fund_return", report_order).alias("fund_return"),
        )
    )
    return create_upsert_job(reports.withColumn("status", status), folder, keys)
