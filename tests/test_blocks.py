"""Test that long tables are partitioned by block to limit shuffles and bound sort task size."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.grains import SOURCE_ORDER, STOCK_SERIES
from panelspark.operators.blocks import BLOCK, BlockedRows
from panelspark.operators.joins import (
    BROADCAST_BYTES_SETTING,
    ROWS_PER_TASK_SETTING,
    Lookup,
)
from panelspark.operators.merge import merge_first_non_null
from panelspark.operators.resample import align_dataset
from panelspark.plans import (
    aggregates,
    consolidation,
    maintenance,
    provenance,
    quality,
    vendors,
)
from panelspark.plans.funds import fund_drawdowns
from panelspark.plans.identities import stitch_histories
from panelspark.plans.market import MarketData, PagedSeries
from panelspark.plans.stocks import rolling_volatility
from panelspark.queries import steps
from panelspark.session import temporary_conf
from panelspark.sources.tables import read_table
from panelspark.sources.upserts import UpsertTable
from panelspark.streaming.jobs import stream_table
from panelspark.streaming.observations import month_end_values
from panelspark.workspace import materialize_table
from tests.support.by_hand import tagged_row
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.tables import make_staged_df
from tests.support.traffic import track_shuffle_metrics

N_ROWS = 44_800
CELL_KEY = STOCK_SERIES.cell_key


@pytest.fixture(scope="module")
def obs(spark) -> DataFrame:
    """Generate 28 closes for each of 1,400 stocks. 200 are re-exported, 20 with different values."""
    df = spark.range(N_ROWS, numPartitions=2).selectExpr(
        "id div 28 as line", "id % 28 as day"
    )
    return materialize_table(
        df.selectExpr(
            "'exports/stock.prices.' || md5(string(line div 20)) || '.xlsx' as path",
            "0 as sheet_no",
            "int(line % 20) as row_no",
            "int(day) as col_no",
            "timestamp_ntz'2024-02-01' + make_dt_interval(int(line div 20)) as exported_at",
            "'S' || line % 1400 as stock_id",
            "md5(string(line % 1400)) as stock_name",
            "date'2024-01-01' + int(day) as obs_date",
            "'close' as indicator",
            "double(10 + day % 3 + line div 1580) as num",
        )
    )


@pytest.fixture(scope="module")
def with_yardstick(obs) -> DataFrame:
    """Skew `obs` by assigning every fourth sheet row to one benchmark stock, with differing closes."""
    benchmark_df = obs.where("row_no % 4 = 0").withColumns(
        {
            "stock_id": F.lit("Y"),
            "stock_name": F.lit("Y"),
            "num": F.crc32("stock_id") + obs.num,
        }
    )
    return materialize_table(obs.where("row_no % 4 > 0").union(benchmark_df))


@pytest.fixture
def few_broadcasts(spark):
    with temporary_conf(spark, BROADCAST_BYTES_SETTING, "10000"):
        with temporary_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
            yield


def test_partition_count_scales_with_rows_without_splitting_blocks(obs, monkeypatch):
    monkeypatch.setattr("panelspark.operators.blocks.MOST_ROWS_PER_TASK", N_ROWS // 10)
    df = BlockedRows.of(obs, CELL_KEY).rows.select(
        BLOCK, F.spark_partition_id().alias("task")
    )
    assignments = set(to_tuples(df))
    assert (
        len(assignments) == 1400
        and len({partition_id for _, partition_id in assignments}) == 10
    )
    assert BlockedRows.of(obs.limit(0), CELL_KEY).rows.isEmpty()


def test_hot_keys_skip_colocation_without_changing_aggregates(spark, obs):
    skewed_df = obs.where("col_no < 2").withColumns(
        {"stock_id": F.lit("S"), "stock_name": F.lit("")}
    )
    results = []
    for limit, expect_colocated in (("100", False), ("10000", True)):
        with temporary_conf(spark, ROWS_PER_TASK_SETTING, limit):
            blocks = BlockedRows.of(skewed_df, CELL_KEY)
        assert blocks.gathered == expect_colocated
        totals_df = blocks.with_totals(
            CELL_KEY, SOURCE_ORDER, "low = 10", low=F.min("num")
        )
        results.append(to_tuples(totals_df, [*SOURCE_ORDER, "low"]))
    assert len(results[0]) == 1600
    assert_same_rows(*results)


def test_export_contribution_shuffles_cells_once(spark, obs, few_broadcasts):
    with track_shuffle_metrics(spark) as metrics:
        contributions_df = provenance.export_contribution(obs, STOCK_SERIES)
        counts = to_tuples(contributions_df, ["n_won", "n_agreed", "n_overruled"])
    assert list(map(sum, zip(*counts))) == [1400 * 28, 180 * 28, 20 * 28]
    assert metrics.n_rows < 1.2 * N_ROWS


def add_split_file(obs: DataFrame) -> DataFrame:
    """Append a second indicator on a separate sheet for one file's 20 stocks."""
    file_df = obs.where("exported_at = timestamp_ntz'2024-03-01'")
    return obs.union(
        file_df.withColumns({"sheet_no": F.lit(1), "indicator": F.lit("volume")})
    )


def test_retraction_shuffles_all_cells_only_for_validation(
    spark, obs, few_broadcasts, tmp_path
):
    exports_df = add_split_file(obs)
    table = maintenance.save_merged_series(exports_df, str(tmp_path / "table"))
    with track_shuffle_metrics(spark) as metrics:
        repairs = to_tuples(
            maintenance.retract_faulty_exports(table, exports_df, str(tmp_path / "why"))
        )
    assert len(repairs) == 2 * 20 * 28 and metrics.n_rows < 1.3 * N_ROWS


def test_conflict_detection_shuffles_cells_once(spark, obs, few_broadcasts):
    with track_shuffle_metrics(spark) as metrics:
        conflicts = to_tuples(provenance.find_merge_conflicts(obs, STOCK_SERIES))
    assert len(conflicts) == 20 * 28 and metrics.n_rows < 1.2 * N_ROWS


def test_vendor_merge_reshuffles_only_second_vendor_dates(
    spark, obs, few_broadcasts, tmp_path
):
    vendor_cells_df = obs.where(
        "col_no = 27 and exported_at < timestamp_ntz'2024-03-01'"
    ).selectExpr(
        *SOURCE_ORDER,
        "'stock' as entity_type",
        "stock_id as entity_id",
        "'cents [date]2024-01-28' as heading",
        "named_struct('num', 100 * num) as cell",
    )
    tables = {"stock_obs": obs, "vendor_cells": vendor_cells_df}
    with track_shuffle_metrics(spark) as metrics:
        merged = vendors.merge_second_vendor(tables, str(tmp_path))
    assert to_tuples(merged.translations, ["known_indicator", "factor"]) == [
        ("close", 0.01)
    ]
    assert merged.cells.count() == 1400 * 28 and metrics.n_rows < 1.3 * N_ROWS


def test_vendor_merge_scans_measurements_four_times(spark, obs, tmp_path):
    vendor_rows = [
        tagged_row("stock", f"S{n}", "cents [d]2024-01-01", 1000)
        for n in range(1380, 1410)
    ]
    tables = {
        "stock_obs": obs,
        "vendor_cells": make_staged_df(spark, "vendor_cells", vendor_rows),
    }
    with track_shuffle_metrics(spark) as metrics:
        merged = vendors.merge_second_vendor(tables, str(tmp_path))
    assert merged.cells.where("indicator = 'close'").count() == 1400 * 28 + 10
    assert metrics.n_scanned < 2 * N_ROWS + 4.1 * 1400 * 28


def test_portfolio_weighted_sums_do_not_shuffle_daily_rows(spark, few_broadcasts):
    pages_df = spark.range(80).selectExpr(
        "string(id div 4) as stock_id",
        "id % 4 as page",
        "id % 4 * 64 as page_start",
        "array_repeat(0.5D, 64) as daily",
    )
    holdings_df = spark.range(400).selectExpr(
        "id div 40 as fund_id",
        "id % 8 as period",
        "string(id div 8 % 20) as stock_id",
        "1 + id % 8 as first_day",
        "200 + id % 8 as last_day",
        "2D as weight",
    )
    series = PagedSeries(Lookup.of(pages_df), 0.0)
    with track_shuffle_metrics(spark) as metrics:
        totals = to_tuples(
            series.weighted_sums(holdings_df, ["fund_id", "period"]), ["total"]
        )
    assert totals == [(5.0,)] * (80 * 200) and metrics.n_rows < 400 * 4


def test_merge_shuffle_compresses_well_with_many_partitions(spark, obs):
    with temporary_conf(
        spark, "spark.sql.shuffle.partitions", "100"
    ), track_shuffle_metrics(spark) as metrics:
        cells = to_tuples(consolidation.merge_staged({"stock_obs": obs}))
    assert len(cells) == 1400 * 28 and metrics.n_bytes < 25 * N_ROWS


def test_alignment_reshuffles_only_period_ends(spark, obs):
    with temporary_conf(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        with temporary_conf(
            spark, "spark.sql.shuffle.partitions", "30"
        ), track_shuffle_metrics(spark) as metrics:
            period_ends = to_tuples(
                align_dataset(consolidation.merge_staged({"stock_obs": obs}))
            )
    assert len(period_ends) == 1400 and metrics.n_rows < 1.2 * N_ROWS


def test_alignment_reuses_merge_partitioning(spark, obs):
    fund_obs = obs.withColumnsRenamed(
        {"stock_id": "fund_id", "stock_name": "fund_name"}
    )
    weekly_df = fund_obs.withColumn("obs_date", F.expr("obs_date + 6 * col_no"))
    merged_df = consolidation.merge_staged(
        {"stock_obs": obs, "fund_obs": weekly_df}, keep_blocks=True
    )
    for mode in ("per_indicator", "last_cell"):
        with track_shuffle_metrics(spark) as metrics:
            period_ends = to_tuples(align_dataset(merged_df, mode, within=[BLOCK]))
        assert len(period_ends) == 1400 * (1 + 3) and metrics.n_rows == 2 * N_ROWS
        assert_same_rows(align_dataset(merged_df.drop(BLOCK), mode), period_ends)


def test_merge_bounds_task_size_under_key_skew(spark, with_yardstick, monkeypatch):
    expected = to_tuples(consolidation.merge_staged({"stock_obs": with_yardstick}))
    monkeypatch.setattr("panelspark.operators.blocks.MOST_ROWS_PER_TASK", N_ROWS // 10)
    with track_shuffle_metrics(spark) as metrics:
        assert_same_rows(
            consolidation.merge_staged({"stock_obs": with_yardstick}), expected
        )
    assert 0 < metrics.largest_task < 1.5 * N_ROWS / 10


def test_skew_pruning_preserves_aligned_cells(spark, odd_dir, monkeypatch):
    expected = to_tuples(steps.align_dataset(spark, odd_dir))
    monkeypatch.setattr("panelspark.operators.blocks.MOST_ROWS_PER_TASK", 1000)
    monkeypatch.setattr("panelspark.operators.blocks.CROWDED_SHARE", 0.003)
    assert_same_rows(steps.align_dataset(spark, odd_dir), expected)


def test_upsert_table_merges_segments_by_block(spark, obs, tmp_path):
    table = UpsertTable.create(
        spark, str(tmp_path / "table"), obs.schema, CELL_KEY, SOURCE_ORDER
    )
    before_cutoff = F.expr("exported_at < timestamp_ntz'2024-03-01'")
    table.upsert(obs.where(before_cutoff))
    table.upsert(obs.where(~before_cutoff))
    with temporary_conf(
        spark, "spark.sql.shuffle.partitions", "100"
    ), track_shuffle_metrics(spark) as metrics:
        cells = to_tuples(table.read())
    assert len(cells) == 1400 * 28 and metrics.n_bytes < 25 * N_ROWS


def test_cross_sheet_key_check_reshuffles_only_affected_blocks(
    spark, obs, few_broadcasts
):
    with track_shuffle_metrics(spark) as metrics:
        split_keys = to_tuples(
            quality.find_keys_across_sheets(add_split_file(obs), STOCK_SERIES)
        )
    assert len(split_keys) == 20 * 28 and metrics.n_rows < 1.3 * N_ROWS


def test_read_table_lowers_max_partition_bytes_unless_configured(spark, odd_dir):
    key = "spark.sql.files.maxPartitionBytes"
    with temporary_conf(spark, key, "123456789"):
        read_table(spark, odd_dir, "stock_obs")
        assert spark.conf.get(key) == "123456789"
        spark.conf.unset(key)
        read_table(spark, odd_dir, "stock_obs")
        assert spark.conf.get(key) == str(8 << 20)


def test_stitch_histories_merges_unlinked_ids_once(spark, obs, tmp_path):
    with track_shuffle_metrics(spark) as metrics:
        series = to_tuples(stitch_histories(obs, "stock", str(tmp_path)))
    assert len(series) == 1400 * 28 and metrics.n_rows < 1.4 * N_ROWS


def test_revision_history_shuffles_cells_once_with_many_export_timestamps(spark, obs):
    with temporary_conf(spark, ROWS_PER_TASK_SETTING, "60"), track_shuffle_metrics(
        spark
    ) as metrics:
        versions = to_tuples(provenance.value_revision_history(obs, "stock_id"))
    assert len(versions) == 1420 * 28 and metrics.n_rows < 1.2 * N_ROWS


def test_merge_counts_sources_without_extra_shuffle(spark, obs):
    with track_shuffle_metrics(spark) as metrics:
        counts = to_tuples(
            provenance.merge_with_sources(obs, STOCK_SERIES), ["n_files"]
        )
    assert sorted(counts) == [(1,)] * (1200 * 28) + [(2,)] * (200 * 28)
    assert metrics.n_rows < 1.2 * N_ROWS


def test_audit_sample_deduplicates_redeliveries_per_sheet(spark, obs):
    with temporary_conf(
        spark, "spark.sql.shuffle.partitions", "100"
    ), track_shuffle_metrics(spark) as metrics:
        sample = to_tuples(quality.sample_cells_for_audit(obs))
    assert len(sample) == 80 * 5 and metrics.n_bytes < 25 * N_ROWS


def sorts_in_scan_stage(df: DataFrame, capsys) -> bool:
    """Return whether a single-table plan sorts in its scan stage, where task size is unbounded."""
    df.explain()
    return "Sort" in capsys.readouterr().out.rpartition("Exchange")[2]


def test_rolling_volatility_does_not_sort_in_scan_stage(obs, capsys):
    assert not sorts_in_scan_stage(rolling_volatility(obs), capsys)


def assert_runs_in_bounded_tasks(transform, df: DataFrame, monkeypatch) -> None:
    """Assert that `transform` respects a per-task limit of 10% of the rows with unchanged output."""
    expected = to_tuples(transform(df))
    monkeypatch.setattr("panelspark.operators.blocks.MOST_ROWS_PER_TASK", N_ROWS // 10)
    with track_shuffle_metrics(df.sparkSession) as metrics:
        assert_same_rows(transform(df), expected)
    assert expected and 0 < metrics.largest_task < 1.5 * N_ROWS / 10
    assert metrics.n_rows < 1.2 * N_ROWS


def compute_close_drawdowns(stock_obs: DataFrame) -> DataFrame:
    fund_columns = {"fund_id": F.col("stock_id"), "indicator": F.lit("nav")}
    return fund_drawdowns(stock_obs.withColumns(fund_columns))


def compute_daily_moves(stock_obs: DataFrame) -> DataFrame:
    return MarketData.of(stock_obs).moves


@pytest.mark.parametrize(
    "plan", [rolling_volatility, compute_close_drawdowns, compute_daily_moves]
)
def test_time_series_windows_reuse_merge_partitioning(
    plan, with_yardstick, monkeypatch
):
    assert_runs_in_bounded_tasks(plan, with_yardstick, monkeypatch)


def test_skew_pruning_respects_computed_priority_and_ties(with_yardstick, monkeypatch):
    def merge_preferring_last_row(df: DataFrame) -> DataFrame:
        nested_df = df.withColumn("sheet", F.struct("sheet_no"))
        priority = [-F.col("row_no"), "sheet.sheet_no"]
        return merge_first_non_null(
            nested_df, STOCK_SERIES.keys, priority=priority, keep=["path"]
        )

    assert_runs_in_bounded_tasks(merge_preferring_last_row, with_yardstick, monkeypatch)


def test_month_end_micro_batch_does_not_sort_in_scan_stage(
    spark, obs, tmp_path, monkeypatch, capsys
):
    scan_sort_flags = []
    monkeypatch.setattr(
        UpsertTable,
        "upsert",
        lambda _, df: scan_sort_flags.append(sorts_in_scan_stage(df, capsys)),
    )
    obs.write.parquet(landing_dir := str(tmp_path / "landing"))
    month_end_values(
        stream_table(spark, landing_dir, "stock_obs"), str(tmp_path / "job")
    ).catch_up()
    assert scan_sort_flags == [False]


def test_index_constituents_are_not_sorted_in_scan_stage(
    spark, obs, monkeypatch, capsys
):
    materialized_dfs = []
    monkeypatch.setattr(
        aggregates, "materialize", lambda df: materialized_dfs.append(df) or df
    )
    aggregates.build_sector_indices(obs, make_staged_df(spark, "tagged_cells", []))
    assert [sorts_in_scan_stage(df, capsys) for df in materialized_dfs] == [False]


def test_index_constituent_selection_reuses_merge_partitioning(
    spark, with_yardstick, monkeypatch
):
    def build_indices(df: DataFrame) -> DataFrame:
        weighted_df = df.withColumn(
            "indicator", F.expr("if(col_no % 7 = 0, 'mkt_cap', indicator)")
        )
        return aggregates.build_sector_indices(
            weighted_df, make_staged_df(spark, "tagged_cells", [])
        )

    assert_runs_in_bounded_tasks(build_indices, with_yardstick, monkeypatch)


def test_indicator_profile_deduplicates_redeliveries_per_sheet(spark, obs):
    with temporary_conf(
        spark, "spark.sql.shuffle.partitions", "100"
    ), track_shuffle_metrics(spark) as metrics:
        counts = to_tuples(
            quality.indicator_profile({STOCK_SERIES: obs}), ["n_cells", "n_securities"]
        )
    assert counts == [(N_ROWS, 1400)] and metrics.n_bytes < 25 * N_ROWS
