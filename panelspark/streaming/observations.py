"""Streaming jobs for stock and fund time series observations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.functions.cells import is_valid_number
from panelspark.grains import SOURCE_ORDER, STOCK_SERIES, Grain
from panelspark.operators.blocks import BLOCK, BlockedRows
from panelspark.operators.cleaning import (
    drop_null_observations,
    deduplicate_by_source_position,
)
from panelspark.operators.merge import merge_first_non_null
from panelspark.operators.normalize import truncate_to_date
from panelspark.operators.resample import LATEST_FIRST, resample_last
from panelspark.operators.statistics import has_multiple_values
from panelspark.plans.provenance import LATEST_EXPORT_FIRST
from panelspark.plans.staged import filter_valid_observations
from panelspark.sources.upserts import UpsertTable
from panelspark.streaming.jobs import (
    StreamJob,
    create_checkpointed_writer,
    create_upsert_job,
)

BACKDATED_AFTER_DAYS = 120


def merge_observations(
    obs: DataFrame, folder: str, grain: Grain = STOCK_SERIES
) -> StreamJob:
    """Upsert observations into the merged series, keeping the first row per key in source order.

    The result is as large as the input, so the saved table is the only state.
    """
    table = UpsertTable.create(
        obs.sparkSession, f"{folder}/table", obs.schema, grain.cell_key, SOURCE_ORDER
    )

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.upsert(
            merge_first_non_null(
                batch_df, grain.keys, keep=[*SOURCE_ORDER, "exported_at"]
            )
        )

    return StreamJob(
        [create_checkpointed_writer(obs, folder).foreachBatch(upsert_batch)],
        lambda: table.read().select(*grain.cell_key, "num", "path", "exported_at"),
    )


def month_end_values(stock_obs: DataFrame, folder: str) -> StreamJob:
    """Maintain the latest value per stock, indicator and month.

    Each saved row includes its date and source position, so the saved table is the only state.
    """
    upsert_keys = ["stock_id", "stock_name", "indicator", "month_end"]

    def resample_to_month_end(obs: DataFrame) -> DataFrame:
        rows = BlockedRows.of(
            filter_valid_observations(obs, STOCK_SERIES), STOCK_SERIES.cell_key
        ).rows
        group_keys = [BLOCK, *STOCK_SERIES.keys]
        keep_columns = ["num", *SOURCE_ORDER]
        resampled = resample_last(
            rows, group_keys, "month", ties=SOURCE_ORDER, keep=keep_columns
        )
        return resampled.drop(BLOCK).withColumnRenamed("obs_date", "month_end")

    schema = resample_to_month_end(stock_obs).schema
    priority = [LATEST_FIRST, *SOURCE_ORDER]
    table = UpsertTable.create(
        stock_obs.sparkSession, f"{folder}/table", schema, upsert_keys, priority
    )
    return StreamJob(
        [
            create_checkpointed_writer(stock_obs, folder).foreachBatch(
                lambda obs, _: table.upsert(resample_to_month_end(obs))
            )
        ],
        lambda: table.read().select(*upsert_keys, "num", "source_date"),
    )


def export_activity(obs: DataFrame, folder: str) -> StreamJob:
    """Count total, missing and backdated cells per export day and indicator."""
    keys = ["export_day", "indicator"]
    rows = truncate_to_date(
        deduplicate_by_source_position(obs), "exported_at", into="export_day"
    )
    is_backdated = F.datediff("export_day", "obs_date") > BACKDATED_AFTER_DAYS
    activity = rows.groupBy(*keys).agg(
        F.count("*").alias("n_cells"),
        F.count_if(~is_valid_number(F.col("num"))).alias("n_missing"),
        F.count_if(is_backdated).alias("n_backdated"),
        F.min("obs_date").alias("oldest"),
        F.max("obs_date").alias("newest"),
    )
    return create_upsert_job(activity, folder, keys)


def restatement_alerts(fund_obs: DataFrame, folder: str) -> StreamJob:
    """Maintain an alert for each cell whose latest exported value differs from its first.

    An alert is deleted when a later export restores the first value.
    """
    keys = ["fund_id", "obs_date", "indicator"]
    report = F.struct("num", "exported_at")
    conflicting_cells = (
        drop_null_observations(fund_obs, keys, "num")
        .groupBy(*keys)
        .agg(
            F.min_by(report, F.struct("exported_at", *SOURCE_ORDER)).alias("first"),
            F.min_by(
                report, F.struct(F.expr(LATEST_EXPORT_FIRST), *SOURCE_ORDER)
            ).alias("latest"),
            has_multiple_values("num").alias("disputed"),
        )
        .where("disputed")
        .selectExpr(
            *keys,
            "first.num as first_num",
            "first.exported_at as first_at",
            "latest.num as latest_num",
            "latest.exported_at as latest_at",
        )
    )
    return create_upsert_job(
        conflicting_cells, folder, keys, deleted=F.expr("first_num = latest_num")
    )
