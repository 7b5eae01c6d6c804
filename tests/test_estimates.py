"""Validate sketches, samples and models against exact results or held-out values."""

from datetime import date, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelspark.operators.classify import classify_leave_one_out
from panelspark.operators.statistics import LinearModel
from panelspark.plans import indicators, models, quality
from panelspark.plans.staged import MAIN_INDICATORS
from panelspark.queries import ingest, stocks
from panelspark.queries import quality as quality_queries
from panelspark.queries.sql import SQL_DIR, load_sql
from panelspark.sources.tables import read_table, read_tables
from tests.support.by_hand import price_row, tagged_row
from tests.support.compare import assert_same_rows, run_sql, to_tuples
from tests.support.sheets import HOLDINGS_SHEET, SAMPLE_EXPORTS, SUMMARY_SHEET
from tests.support.tables import (
    make_cell,
    make_staged_df,
    grids_to_sheet_rows,
    write_table,
)


def run_reference_sql(sql_name: str, folder: str) -> pd.DataFrame:
    return run_sql(load_sql(sql_name, SQL_DIR / "shared"), folder).to_pandas()


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def load_month_end_panel(folder: str) -> pd.DataFrame:
    values = run_reference_sql("positive_month_end_values", folder)
    return values.pivot(
        index=["stock_id", "month_end"], columns="indicator", values="num"
    )


@pytest.fixture(scope="module")
def odd_obs(spark, odd_dir):
    return read_table(spark, odd_dir, "stock_obs")


@pytest.fixture(scope="module")
def sample_obs(spark, data_dir):
    return read_table(spark, data_dir, "stock_obs")


def test_approx_quantiles_are_observed_values_within_rank_error(spark, odd_dir):
    monthly_groups = (
        run_reference_sql("stock_readings", odd_dir)
        .groupby(["indicator", "month_end"])
        .num
    )
    rows = quality_queries.approx_indicator_quantiles(spark, odd_dir).collect()
    assert len(rows) == monthly_groups.ngroups
    for row in rows:
        values = monthly_groups.get_group((row.indicator, row.month_end)).to_numpy()
        assert row.n_readings == len(values)
        for name, q in quality.QUANTILES.items():
            assert row[name] in values
            assert (values < row[name]).sum() <= (q + 0.001) * len(values) + 1
            assert (values <= row[name]).sum() >= (q - 0.001) * len(values) - 1


@pytest.mark.parametrize("tables", ["odd_dir", "data_dir"])
def test_approx_distinct_counts_are_within_five_percent(spark, request, tables):
    folder = request.getfixturevalue(tables)
    exact_counts_sql = """
        SELECT indicator, last_day(obs_date) AS month_end, count(*) AS n,
               count(DISTINCT stock_id) AS stocks, count(DISTINCT (stock_id, obs_date)) AS days
        FROM stock_obs
        WHERE (stock_id || obs_date || indicator) IS NOT NULL AND NOT isnan(num)
        GROUP BY ROLLUP (indicator, month_end)
    """
    expected = {
        row[:2]: row[2:] for row in to_tuples(run_sql(exact_counts_sql, folder))
    }
    estimates_df = quality_queries.approx_distinct_coverage(spark, folder)
    result = {row[:2]: row[2:] for row in to_tuples(estimates_df)}
    assert result.keys() == expected.keys()
    for key, (n_rows, *distinct_counts) in result.items():
        assert n_rows == expected[key][0]
        assert distinct_counts == pytest.approx(expected[key][1:], rel=0.05, abs=2)


def test_coverage_of_empty_input_has_no_total_row(odd_obs):
    assert quality.approx_distinct_coverage(odd_obs.where("row_no < 0")).isEmpty()


def test_audit_sample_draws_source_cells_uniformly_and_deterministically(
    spark, odd_obs, odd_dir
):
    population = run_reference_sql("usable_stock_rows", odd_dir).sort_values(
        ["sheet_no", "row_no", "col_no"]
    )
    population["n_cells"] = population.groupby("path").path.transform("size")
    population["depth"] = (
        population.groupby("path").cumcount() + 0.5
    ) / population.n_cells
    sample_df = quality_queries.sample_cells_for_audit(spark, odd_dir)
    sampled_cells = to_pandas(sample_df).merge(population, validate="one_to_one")

    expected_sizes = population.groupby("path").size().clip(upper=5)
    draw_numbers = sampled_cells.groupby("path").draw_no.apply(sorted)
    assert draw_numbers.to_dict() == {
        path: list(range(1, n + 1)) for path, n in expected_sizes.items()
    }
    assert sampled_cells.depth.mean() == pytest.approx(0.5, abs=0.04)
    assert_same_rows(
        quality.sample_cells_for_audit(odd_obs.repartition(7)), to_tuples(sample_df)
    )


def test_correlated_stocks_match_exact_neighbours_on_small_input(spark, odd_dir):
    prices = run_reference_sql("stock_readings", odd_dir).query(
        "indicator == 'close' and num > 0"
    )
    prices = prices.sort_values("obs_date")
    prices["move"] = np.log(prices.num / prices.groupby("stock_id").num.shift())
    log_returns = prices[prices.move.abs().between(1e-300, 0.25)]
    vectors = log_returns.pivot(
        index="stock_id", columns="obs_date", values="move"
    ).fillna(0)
    unit_vectors = vectors.div(np.linalg.norm(vectors, axis=1), axis=0)
    cosine = (unit_vectors @ unit_vectors.T).round(12)
    expected = [
        (stock_id, rank, peer_id, float(cosine.at[stock_id, peer_id]))
        for stock_id in cosine
        for rank, peer_id in enumerate(
            cosine[stock_id].drop(stock_id).nlargest(5).index, start=1
        )
    ]
    assert_same_rows(stocks.approx_correlated_stocks(spark, odd_dir), expected)


def test_principal_components_match_numpy_svd(spark, odd_obs, odd_dir):
    log_values = np.log(load_month_end_panel(odd_dir)[list(MAIN_INDICATORS)].dropna())
    _, eigenvalues, components = np.linalg.svd(log_values.corr())
    expected = [
        (
            component_no,
            name,
            loading * np.sign(max(component, key=abs)),
            eigenvalue / 6,
            len(log_values),
        )
        for component_no, (eigenvalue, component) in enumerate(
            zip(eigenvalues, components), start=1
        )
        for name, loading in zip(MAIN_INDICATORS, component)
    ]
    assert_same_rows(stocks.indicator_principal_components(spark, odd_dir), expected)
    constant_pb_df = odd_obs.withColumn(
        "num", F.expr("if(indicator = 'pb', 0.3D, num)")
    )
    assert indicators.principal_components(constant_pb_df).isEmpty()


def test_return_model_matches_ridge_regression_and_is_saved(
    spark, odd_obs, odd_dir, tmp_path
):
    panel = load_month_end_panel(odd_dir)
    next_month_keys = [
        (stock_id, (end + pd.offsets.MonthEnd(1)).date())
        for stock_id, end in panel.index
    ]
    panel["actual"] = (
        panel.close.reindex(next_month_keys).to_numpy() / panel.close
    ).clip(0.5, 1.5)
    examples = panel.dropna(subset=["close", *models.VALUATION_FEATURES])
    design_matrix = np.c_[
        np.ones(len(examples)), np.log(examples[list(models.VALUATION_FEATURES)])
    ]
    is_test = examples.index.get_level_values("month_end") >= date(2024, 7, 1)
    is_train = ~is_test & examples.actual.notna()
    ridge_system = (
        np.r_[design_matrix[is_train], np.eye(4)[1:]],
        np.r_[examples.actual[is_train], np.zeros(3)],
    )
    weights = np.linalg.lstsq(*ridge_system)[0]

    scored_df = models.fit_return_model(odd_obs, date(2024, 7, 1), str(tmp_path))

    actuals = examples.actual[is_test].replace({np.nan: None})
    expected = zip(actuals.index, actuals, design_matrix[is_test] @ weights)
    assert_same_rows(
        scored_df, [(*key, actual, predicted) for key, actual, predicted in expected]
    )
    assert LinearModel.load(spark, str(tmp_path)).intercept == pytest.approx(weights[0])


def test_return_model_predicts_null_without_training_data(odd_obs, tmp_path):
    scored_df = models.fit_return_model(odd_obs, date(2000, 1, 1), str(tmp_path))
    assert set(to_tuples(scored_df, ["predicted"])) == {(None,)}


def test_clusters_are_compact_converged_and_independent_of_partitioning(
    spark, sample_obs, data_dir
):
    readings = run_reference_sql("stock_readings", data_dir).query("num > 0")
    features = readings.assign(num=np.log(readings.num)).pivot_table(
        "num", "stock_id", "indicator"
    )
    features = features[list(models.CLUSTER_FEATURES)].dropna()
    result = (
        to_pandas(stocks.cluster_stocks(spark, data_dir))
        .set_index("stock_id")
        .sort_index()
    )
    points = result.drop(columns="cluster_no").to_numpy()
    assert points == pytest.approx(
        ((features - features.mean()) / features.std(ddof=0)).to_numpy()
    )

    centroids = result.groupby("cluster_no").mean()
    squared_distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == list(range(6))
    assert (squared_distances.argmin(axis=1) == result.cluster_no).mean() >= 0.95
    assert squared_distances.min(axis=1).sum() <= (points**2).sum() / 4
    rerun_df = models.cluster_stocks(sample_obs.repartition(7))
    assert (
        dict(to_tuples(rerun_df, ["stock_id", "cluster_no"]))
        == result.cluster_no.to_dict()
    )


def test_identical_stocks_form_one_cluster_at_origin(odd_obs):
    result_df = models.cluster_stocks(odd_obs.withColumn("num", F.lit(0.3)))
    assert set(to_tuples(result_df.drop("stock_id"))) == {(0.0, 0.0, 0.0, 0)}


def test_sector_classifier_meets_threshold_and_reports_accuracy(
    spark, data_dir, tmp_path
):
    tables = read_tables(spark, data_dir, "stock_obs", "tagged_cells")
    result = to_pandas(
        models.predict_stock_sector(**tables, report_folder=str(tmp_path / "report"))
    )
    assert sorted(result.stock_id) == sorted(
        set(run_reference_sql("stock_readings", data_dir).stock_id)
    )
    assert set(result.predicted_sector) <= set(result.known_sector.dropna())
    labelled = result.dropna()
    accuracy = (labelled.known_sector == labelled.predicted_sector).mean()
    assert accuracy >= 0.9
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "report")), [(len(labelled), accuracy)]
    )


def test_layout_classifier_meets_accuracy_threshold(spark, data_dir, tmp_path):
    sheet_rows_df = read_table(spark, data_dir, "sheet_rows")
    result = to_pandas(
        models.predict_export_layout(sheet_rows_df, str(tmp_path / "report"))
    )
    assert len(result) == sheet_rows_df.select("path").distinct().count()
    assert result.predicted_layout.notna().all() and result.known_layout.isna().any()
    labelled = result.dropna()
    assert (labelled.known_layout == labelled.predicted_layout).mean() >= 0.97


def test_sector_classifier_handles_missing_and_incorrect_labels(spark, tmp_path):
    sectors = ["Banks"] * 4 + ["N/A", "Chips"] + ["Chips"] * 6
    key = {"obs_date": date(2024, 1, 5), "indicator": "pe"}
    readings = [
        key | {"stock_id": f"S{i}", "num": (5 if i < 6 else 60) + i / 9}
        for i in range(12)
    ]
    write_table(
        tmp_path, "stock_obs", [*readings, key | {"stock_id": "zero", "num": 0.0}, key]
    )
    base_label = {"entity_type": "stock", "heading": "sector"}
    labels = [
        base_label | {"entity_id": f"S{i}", "cell": make_cell(text)}
        for i, text in enumerate(sectors)
    ]
    folder = write_table(tmp_path, "tagged_cells", labels * 2)

    result = {
        row[0]: row[1:] for row in to_tuples(stocks.predict_stock_sector(spark, folder))
    }

    assert [result[f"S{i}"][1] for i in range(12)] == ["Banks"] * 6 + ["Chips"] * 6
    assert (result["S4"][0], result["S5"][0], result["zero"]) == (
        None,
        "Chips",
        (None, "Chips"),
    )


def test_misnamed_files_are_classified_by_content(spark, tmp_path):
    files = {
        f"{subdir}/{name}": grids
        for subdir in "abcd"
        for name, grids in SAMPLE_EXPORTS.items()
    }
    files |= {
        "copy of it.xlsx": [SUMMARY_SHEET],
        "stock.mistake.xlsx": [HOLDINGS_SHEET],
        "bare": [[[]]],
    }
    folder = write_table(tmp_path, "sheet_rows", grids_to_sheet_rows(files) * 2)
    result_df = ingest.predict_export_layout(spark, folder)
    assert result_df.where("predicted_layout is not null").count() == len(files)
    assert_same_rows(
        result_df.where("not (known_layout <=> predicted_layout) and path != 'bare'"),
        [
            ("copy of it.xlsx", None, "summary"),
            ("stock.mistake.xlsx", "series", "holdings"),
        ],
    )


@pytest.mark.parametrize(
    ("items", "expected"),
    [
        (
            "('a', 0, 'x'), ('b', 9, NULL), ('c', NULL, NULL)",
            {"a": None, "b": "x", "c": "x"},
        ),
        ("('a', 0, 'x'), ('b', 9, 'y')", {"a": "y", "b": "x"}),
    ],
)
def test_leave_one_out_has_no_label_leakage(spark, items, expected):
    items_df = spark.sql(f"SELECT * FROM VALUES {items} AS t(item, x, label)")
    features_df = items_df.selectExpr("item", "'f' as feature", "double(x) as x")
    result_df = classify_leave_one_out(
        features_df, items_df.select("item", "label").dropna()
    )
    assert dict(to_tuples(result_df, ["item", "predicted"])) == expected


def test_imputation_is_accurate_without_target_leakage(spark, sample_obs, data_dir):
    key_cols = ["stock_id", "month_end"]
    result = (
        to_pandas(stocks.impute_month_end_values(spark, data_dir))
        .set_index(key_cols)
        .sort_index()
    )
    assert result.actual.equals(
        load_month_end_panel(data_dir).dropna(subset="close").pb
    )
    assert (result.estimate > 0).all() and result.filled.equals(
        result.actual.fillna(result.estimate)
    )
    observed = result.dropna()
    assert ((observed.estimate / observed.actual - 1).abs() <= 0.15).mean() >= 0.8

    stock_id, month_end = target_key = observed.index[len(observed) // 2]
    is_target = F.expr(
        f"stock_id = '{stock_id}' and last_day(obs_date) = '{month_end}' and indicator = 'pb'"
    )
    perturbed_df = sample_obs.withColumn(
        "num", F.when(is_target, 777.0).otherwise(F.col("num"))
    )
    perturbed_result = to_pandas(
        models.impute_month_end_values(perturbed_df)
    ).set_index(key_cols)
    assert perturbed_result.actual[target_key] == 777
    assert perturbed_result.estimate[target_key] == pytest.approx(
        result.estimate[target_key], rel=1e-12
    )


def test_imputation_falls_back_to_other_stocks_then_null(spark):
    readings = [
        ("S1", "close", 5.0),
        ("S1", "pb", 2.0),
        ("S2", "close", 9.0),
        ("S2", "pb", 0.0),
    ]
    rows = [
        {
            "stock_id": stock_id,
            "obs_date": date(2024, 1, 5),
            "indicator": name,
            "num": num,
        }
        for stock_id, name, num in readings
    ]
    result_df = models.impute_month_end_values(
        make_staged_df(spark, "stock_obs", rows)
    ).drop("month_end")
    assert_same_rows(result_df, [("S1", 2.0, None, 2.0), ("S2", None, 2.0, 2.0)])


def test_aliases_are_matched_by_value_despite_outliers(spark):
    rng, stock_rows, tagged_rows = Random(4), [], []
    for i in range(60):
        stock_id = f"S{i % 6}"
        obs_date = date(2023, 1, 10) + timedelta(days=31 * (i // 6))
        value = rng.uniform(1, 50)
        outlier_factor = 100 if i % 15 == 0 else 1
        values = {
            "pe": value,
            "市盈率": value * outlier_factor,
            "PE": rng.uniform(1, 50),
            "one": 1,
            "two": 2,
        }
        key = {"stock_id": stock_id, "obs_date": obs_date}
        stock_rows += [
            key | {"indicator": name, "num": num} for name, num in values.items()
        ]
        entity = {"entity_type": "stock", "entity_id": stock_id}
        tagged_rows.append(
            entity
            | {"heading": f"pe% [d]{obs_date}", "cell": make_cell(str(value * 100))}
        )
    result_df = indicators.match_indicator_aliases(
        make_staged_df(spark, "stock_obs", [*stock_rows, {"indicator": "pe"}]),
        make_staged_df(spark, "fund_obs", [{}]),
        make_staged_df(spark, "tagged_cells", tagged_rows),
    )
    assert_same_rows(
        result_df.select("indicator_a", "indicator_b", "scale", "relation"),
        [
            ("pe", "市盈率", 1.0, "same_units"),
            ("pe", "pe%", 100.0, "other_units"),
            ("pe%", "市盈率", 0.01, "other_units"),
        ],
    )


def test_aliases_are_matched_for_undated_cells_and_within_one_month(spark):
    scale_factors = {"employees": 1000, "staff (k)": 1}
    undated_rows = [
        tagged_row("stock", f"S{n}", name, n * scale_factors[name])
        for name in scale_factors
        for n in range(1, 13)
    ]
    daily_rows = [
        price_row("S", date(2023, 1, n), n, name)
        for name in ("close", "last")
        for n in range(1, 21)
    ]
    result_df = indicators.match_indicator_aliases(
        make_staged_df(spark, "stock_obs", daily_rows),
        make_staged_df(spark, "fund_obs", [{}]),
        make_staged_df(spark, "tagged_cells", undated_rows),
    )
    assert_same_rows(
        result_df.select("indicator_a", "indicator_b", "n_shared", "scale"),
        [("employees", "staff (k)", 12, 0.001), ("close", "last", 20, 1.0)],
    )
