"""Tests for query plan properties and workspace behaviour that affect cluster execution."""

import re
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelspark import workspace
from panelspark.grains import STOCK_SERIES
from panelspark.operators.checks import find_key_faults
from panelspark.operators.joins import BROADCAST_BYTES_SETTING, Lookup
from panelspark.plans.build import build_dataset
from panelspark.plans.indicators import indicator_correlations
from panelspark.queries import funds, merging, quality, snapshots, steps
from panelspark.session import (
    RUNTIME_DEFAULTS,
    apply_defaults,
    run_concurrently,
    temporary_conf,
)
from panelspark.sources.tables import read_table
from tests.support.by_hand import JAN, price_row
from tests.support.compare import assert_same_rows
from tests.support.sheets import SAMPLE_EXPORTS
from tests.support.tables import make_staged_df
from tests.support.workbooks import write_workbooks


@pytest.fixture
def plan(spark, odd_dir, capsys):
    def explain(query) -> str:
        query(spark, odd_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_month_end_panel_pushes_down_filters_and_prunes_columns(plan):
    plan_text = plan(merging.month_end_stock_panel)
    assert re.search(r"PushedFilters: .*In\(indicator", plan_text)
    assert "exported_at" not in plan_text
    assert len(re.findall(r"^\(\d+\) Exchange", plan_text, re.MULTILINE)) == 2
    assert "partial_min(" in plan_text


@pytest.mark.parametrize("query", [steps.unpivot_two_level, steps.align_dataset])
def test_cleaning_converting_and_merging_stay_in_the_jvm(plan, query):
    forbidden_pattern = "Python|InArrow|InPandas|Cartesian|NestedLoop|SinglePartition"
    assert not re.search(forbidden_pattern, plan(query))


@pytest.mark.parametrize(
    "query", [funds.top_funds_by_type, quality.sample_cells_for_audit]
)
def test_top_n_applies_partial_limit_before_shuffle(plan, query):
    assert re.search(r"row_number\(\), \d+, Partial", plan(query))


def count_plan_operators(plan_text: str, *names: str) -> list[int]:
    return [
        len(re.findall(rf"^\(\d+\) {name}", plan_text, re.MULTILINE)) for name in names
    ]


def test_align_dataset_scans_each_table_once(plan):
    assert count_plan_operators(
        plan(steps.align_dataset), "Scan parquet", "Exchange"
    ) == [5, 1]


def test_key_checks_share_one_scan_and_shuffle(plan):
    plan_text = plan(
        lambda *args: find_key_faults(read_table(*args, "stock_obs"), STOCK_SERIES.keys)
    )
    assert count_plan_operators(plan_text, "Scan parquet", "Exchange") == [1, 1]


def test_pivot_shuffles_and_sorts_once(plan):
    assert count_plan_operators(
        plan(snapshots.pivot_all_indicators), "Exchange", "Sort$"
    ) == [1, 1]


def test_grain_filter_prunes_consolidated_dataset_partitions(plan):
    plan_text = plan(
        lambda *args: merging.consolidate_dataset(*args).where("grain = 'fund_static'")
    )
    assert re.search(r"PartitionFilters: .*fund_static", plan_text)


def test_correlations_match_pandas_with_constant_plan_size(spark, plan):
    rng = np.random.default_rng(1)
    values = pd.DataFrame(
        rng.integers(6, size=(30, 300)), columns=[f"i{n:03}" for n in range(300)]
    )
    values = values.mask((rng.random((30, 7)) < 0.2)[:, np.arange(300) % 7])
    plan_sizes = []
    for panel in (values.iloc[:, :10], values):
        rows = [
            price_row(str(stock_id), JAN, num, name)
            for (stock_id, name), num in panel.stack().items()
        ]
        result_df = indicator_correlations(make_staged_df(spark, "stock_obs", rows))
        plan_sizes.append(len(re.findall(r"#\d+", plan(lambda *_, df=result_df: df))))
        pearson, spearman = [
            panel.corr(method).stack() for method in ("pearson", "spearman")
        ]
        pairs = zip(pearson.index, pearson, spearman)
        assert_same_rows(
            result_df.drop("n_pairs"), [(a, b, p, s) for (a, b), p, s in pairs if a < b]
        )
    assert plan_sizes[0] == plan_sizes[1]


def test_build_dataset_job_count_is_bounded(spark, tmp_path):
    input_dir = write_workbooks(
        tmp_path / "in",
        {f"a/b/c/{name}": grids for name, grids in SAMPLE_EXPORTS.items()},
    )
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "build")
    try:
        build_dataset(spark, input_dir, str(tmp_path / "out"))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup("build")) <= 40


def test_lookup_size_is_measured_during_materialization(spark):
    df = spark.range(100).selectExpr("id", "if(id < 50, repeat('x', 76), null) as text")
    for limit, is_small in ((6200, False), (6201, True)):
        with temporary_conf(spark, BROADCAST_BYTES_SETTING, str(limit)):
            assert Lookup.of(df).small == Lookup.of_stored(df).small == is_small
    empty_dfs = [
        df.limit(0),
        df.where("id < 0").groupBy("text").count(),
        df.where("false"),
    ]
    assert (
        all(Lookup.of(empty_df).empty for empty_df in empty_dfs)
        and not Lookup.of(df).empty
    )


@pytest.mark.parametrize("limit", ["1000", "100000"])
def test_aggregated_lookup_can_be_broadcast_even_if_source_is_too_large(spark, limit):
    with temporary_conf(spark, BROADCAST_BYTES_SETTING, limit):
        lookup = Lookup.of(spark.range(100).selectExpr("id % 2 as key", "id"))
        summary = lookup.summarized("key", F.max("id").alias("last"))
    assert summary.small and lookup.small == (limit == "100000")
    assert_same_rows(summary.table, [(0, 98), (1, 99)])


def test_temporary_stages_are_deleted_on_context_exit(spark):
    with workspace.temporary_stages(spark):
        outer_df = workspace.materialize_table(spark.range(3))
        with workspace.temporary_stages(spark):
            (inner_df,) = run_concurrently(
                spark, [lambda: workspace.materialize_table(spark.range(1))]
            )
            inner_file = Path(urlparse(inner_df.inputFiles()[0]).path)
            assert inner_file.exists()
        assert not inner_file.exists() and outer_df.count() == 3


def test_defaults_do_not_override_session_config(spark):
    key = "spark.sql.files.openCostInBytes"
    spark.conf.set(key, "123")
    apply_defaults(spark)
    assert spark.conf.get(key) == "123"
    spark.conf.unset(key)
    apply_defaults(spark)
    assert spark.conf.get(key) == RUNTIME_DEFAULTS[key]


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    files = workspace.materialize_table(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(session)
