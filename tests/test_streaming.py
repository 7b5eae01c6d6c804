"""Streaming job tests. Each batch runs in a new job, so every step also exercises a restart."""

import time
from datetime import date, datetime
from pathlib import Path

import pytest

from panelspark import cli
from panelspark.plans.build import build_dataset
from panelspark.plans.incremental import IncrementalDataset
from panelspark.sources.upserts import UpsertTable
from panelspark.streaming import holdings, observations
from panelspark.streaming.jobs import stream_table
from panelspark.streaming.workbooks import watch_workbooks
from panelspark.workspace import get_shared_folder
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.sheets import JAN_28, JAN_29, JUN_30, SERIES_SHEET, replace_cell
from tests.support.tables import make_cell, write_table
from tests.support.workbooks import write_workbooks

PRICE_ROW = {
    "stock_id": "S1",
    "stock_name": "A",
    "obs_date": JAN_28,
    "indicator": "close",
}
NAV_ROW = {"fund_id": "F1", "obs_date": JAN_28, "indicator": "nav"}
HOLDING_ROW = {
    "fund_id": "F1",
    "fund_name": "G",
    "period_label": "2021年中报",
    "stock_name": "A",
}


@pytest.fixture
def deliver(spark, tmp_path):
    """Append rows to source tables, run a job on the new data, and return its cumulative result."""
    file_ids = iter(range(100))

    def run_batch(make_job, **rows_by_table):
        for name, rows in rows_by_table.items():
            write_table(tmp_path / name, name, rows, file=str(next(file_ids)))
        streams = [
            stream_table(spark, str(tmp_path / name), name) for name in rows_by_table
        ]
        job = make_job(*streams, str(tmp_path / "job"))
        job.catch_up()
        return job.result()

    return run_batch


def test_source_order_takes_precedence_over_arrival_order(deliver):
    def merge_batch(*records):
        rows = [PRICE_ROW | {"path": path, "num": num} for path, num in records]
        return to_tuples(
            deliver(observations.merge_observations, stock_obs=rows), ["path", "num"]
        )

    assert merge_batch(("m", 1.0)) == [("m", 1.0)]
    assert merge_batch(("z", 2.0), ("a", None)) == [("m", 1.0)]
    assert merge_batch(("b", 3.0), ("m", 1.0)) == [("b", 3.0)]


def test_late_arriving_row_updates_month_end_value(deliver):
    make_job = observations.month_end_values
    later_row = PRICE_ROW | {"obs_date": date(2024, 5, 1), "num": 9.0}
    deliver(make_job, stock_obs=[PRICE_ROW | {"num": 1.0}, later_row])
    result_df = deliver(
        make_job, stock_obs=[PRICE_ROW | {"path": "z", "obs_date": JAN_29, "num": 2.0}]
    )
    assert_same_rows(
        result_df.select("source_date", "num"), [(JAN_29, 2.0), (date(2024, 5, 1), 9.0)]
    )


def test_batch_retry_after_write_is_idempotent(deliver, monkeypatch):
    original_upsert = UpsertTable.upsert

    def upsert_then_fail(*args):
        original_upsert(*args)
        raise RuntimeError("made-up crash")

    rows = [NAV_ROW | {"num": 1.0}, NAV_ROW | {"obs_date": date(2023, 12, 1)}, {}]
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up crash"
    ):
        patch.setattr(UpsertTable, "upsert", upsert_then_fail)
        deliver(observations.export_activity, fund_obs=rows[:2])
    assert_same_rows(
        deliver(observations.export_activity, fund_obs=rows).drop("export_day"),
        [("nav", 2, 1, 1, JAN_28, date(2023, 12, 1)), (None, 1, 1, 0, None, None)],
    )


def test_rows_are_deduplicated_before_state_store(spark, tmp_path):
    write_table(tmp_path / "in", "fund_obs", [NAV_ROW | {"row_no": 1}] * 5000)
    stream = stream_table(spark, str(tmp_path / "in"), "fund_obs")
    job = observations.export_activity(stream, str(tmp_path / "job"))
    query = job.writers[0].trigger(availableNow=True).start()
    query.awaitTermination()
    operators = {
        state.operatorName: state for state in query.recentProgress[0].stateOperators
    }
    assert operators["dedupe"].customMetrics["numDroppedDuplicateRows"] == 0
    assert to_tuples(job.result(), ["n_cells"]) == [(1,)]


def test_restatement_alert_is_raised_and_retracted(deliver):
    def run_alerts(*reports):
        rows = [
            NAV_ROW
            | {"path": str(year), "exported_at": datetime(year, 1, 1), "num": num}
            for year, num in reports
        ]
        result_df = deliver(observations.restatement_alerts, fund_obs=rows)
        return to_tuples(result_df, ["first_num", "latest_num"])

    assert run_alerts((2023, 2.0)) == []
    assert run_alerts((2022, 1.0), (2025, None)) == [(1.0, 2.0)]
    assert run_alerts((2024, 1.0)) == []


def test_holdings_are_accepted_or_quarantined_once(spark, deliver, tmp_path):
    rows = [
        HOLDING_ROW | {"stock_id": "S1", "weight": 0.0},
        HOLDING_ROW | {"stock_id": None, "weight": 1.0},
        HOLDING_ROW | {"stock_id": "S1", "period_label": "2021Q2"},
        HOLDING_ROW | {"stock_id": "S1", "shares": float("nan")},
    ]
    deliver(holdings.validate_holdings, holding_rows=rows[:2])
    result_df = deliver(holdings.validate_holdings, holding_rows=rows)
    expected = {
        "accepted": JUN_30,
        "missing_key": JUN_30,
        "bad_period": None,
        "no_values": JUN_30,
    }
    assert_same_rows(result_df.select("status", "obs_date"), expected.items())
    assert to_tuples(
        spark.read.parquet(str(tmp_path / "job/accepted/table")), ["weight"]
    ) == [(0.0,)]


def test_holdings_and_returns_join_in_either_arrival_order(deliver):
    def join_batch(holding_fund_id, return_fund_id):
        summary = {
            "period_label": "2021年二季",
            "indicator": "return",
            "cell": make_cell(1.5),
        }
        result_df = deliver(
            holdings.holdings_with_returns,
            holding_rows=[
                HOLDING_ROW
                | {
                    "path": holding_fund_id,
                    "fund_id": holding_fund_id,
                    "stock_id": "S1",
                }
            ]
            * 2,
            summary_cells=[
                summary | {"path": return_fund_id, "fund_id": return_fund_id}
            ],
        )
        return sorted(to_tuples(result_df.drop("quarter_end")))

    unmatched_rows = [
        ("F1", 1, None, "awaiting_return"),
        ("F2", 0, 1.5, "awaiting_holdings"),
    ]
    assert join_batch("F1", "F2") == unmatched_rows
    assert join_batch("F2", "F1") == [
        ("F1", 1, 1.5, "complete"),
        ("F2", 1, 1.5, "complete"),
    ]


def test_watch_updates_dataset_incrementally(spark, tmp_path):
    def ingest_files(files):
        input_dir = write_workbooks(tmp_path / "导 入", files)
        output_dir = str(tmp_path / "job")
        assert (
            cli.main(["watch", "--once", "--input", input_dir, "--output", output_dir])
            == 0
        )
        return IncrementalDataset(spark, output_dir).cells()

    # The second file is intentionally not a valid workbook.
    ingest_files({"stock.xlsx": [SERIES_SHEET[:3]], "stock.broken.xlsx": b"broken"})
    cells_df = ingest_files(
        {
            "a b/补/stock.xlsx": [
                replace_cell(replace_cell(SERIES_SHEET[:3], 2, 3, 99), 2, 4, None)
            ]
        }
    )
    expected = [
        ("a b/补/stock.xlsx", 99.0),
        ("stock.xlsx", 11.0),
        ("a b/补/stock.xlsx", 12.0),
    ]
    assert_same_rows(cells_df.select("path", "cell.num"), expected)
    quarantine_df = UpsertTable(spark, str(tmp_path / "job/quarantine")).read()
    assert to_tuples(quarantine_df, ["path", "fault"]) == [
        ("stock.broken.xlsx", "unreadable")
    ]


def test_watch_matches_batch_build_and_cleans_up_staging_tables(spark, tmp_path):
    def list_staging_tables() -> set[Path]:
        return set(Path(get_shared_folder(spark)).glob("s[tc]*"))

    initial_tables = list_staging_tables()
    output_dir = str(tmp_path / "job")
    for files in (
        {"stock.xlsx": [SERIES_SHEET], "stock.empty.xlsx": b""},
        {
            "_2023/stock.xlsx": [replace_cell(SERIES_SHEET, 3, 4, 600)],
            ".old/stock.xlsx": [SERIES_SHEET],
        },
        {},
    ):
        input_dir = write_workbooks(tmp_path / "in", files)
        watch_workbooks(spark, input_dir, output_dir).catch_up()
        assert list_staging_tables() == initial_tables

    incremental = IncrementalDataset(spark, output_dir)
    batch = build_dataset(spark, input_dir, str(tmp_path / "out"))
    assert_same_rows(incremental.cells(), to_tuples(batch.cells))
    assert_same_rows(
        incremental.quarantine.read(), to_tuples(batch.snapshot.report("quarantine"))
    )
    assert set(to_tuples(incremental.cells(), ["path"])) == {("_2023/stock.xlsx",)}
    assert to_tuples(incremental.quarantine.read(), ["path"]) == [("stock.empty.xlsx",)]
    arrivals_df = spark.read.parquet(f"{output_dir}/arrivals")
    assert arrivals_df.count() == 4 and "content" not in arrivals_df.columns


def test_running_watcher_discovers_new_files(spark, tmp_path):
    output_dir = str(tmp_path / "job")
    deadline = time.monotonic() + 120
    job = watch_workbooks(
        spark, write_workbooks(tmp_path / "in", {"notes.txt": b"x"}), output_dir
    )
    queries = job.start("1 second")
    try:
        write_workbooks(tmp_path / "elsewhere", {"stock.xlsx": [SERIES_SHEET]})
        (tmp_path / "elsewhere").rename(tmp_path / "in/new")
        while UpsertTable(spark, f"{output_dir}/ledger").read().isEmpty():
            assert time.monotonic() < deadline and all(
                query.isActive for query in queries
            )
            time.sleep(0.5)
    finally:
        for query in queries:
            query.stop()
    assert job.result().count() == 6
