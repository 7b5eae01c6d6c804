import tracemalloc
from collections import Counter
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyarrow import fs

from panelspark.grains import CELL_KEY
from panelspark.layouts import LOADERS
from panelspark.operators.routing import route_files
from panelspark.queries import ingest, steps
from panelspark.queries.sql import SQL_DIR, load_sql
from panelspark.sources import slices
from panelspark.sources.listing import FOLDERS_PER_ROUND, walk
from panelspark.sources.ranges import StorageError, open_ranged
from panelspark.sources.tables import read_table
from panelspark.sources.workbooks import plan_splits, read_sheets, scan_workbooks
from panelspark.sources.xlsx import split_tab, read_directory, read_rows
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    run_sql,
    to_tuples,
)
from tests.support.tables import make_staged_df
from tests.support.workbooks import (
    decode_sample_workbooks,
    build_workbook,
    build_workbook_from_xml,
    write_workbooks,
)

CELLS_SQL = f"SELECT * EXCLUDE cell, cell.* FROM ({load_sql('sheet_cells', SQL_DIR / 'shared')})"
LOADER_SQL = load_sql("loader", SQL_DIR / "shared")


@pytest.fixture(scope="module")
def decoded_dir(data_dir, tmp_path_factory):
    return decode_sample_workbooks(data_dir, tmp_path_factory.mktemp("decoded"))


def test_listing_finds_all_files_recursively(spark, tmp_path):
    files = {
        "a.xlsx": b"abc",
        "_old/b c/补导/d%20[1].xlsx": b"x",
        ".trash/.e": b"xy",
        "empty": b"",
    }
    listing_df = scan_workbooks(spark, write_workbooks(tmp_path / "导 入", files))
    assert_same_rows(
        listing_df.drop("root"), [(path, len(data)) for path, data in files.items()]
    )


def test_sibling_folders_are_listed_in_parallel(spark, tmp_path):
    files = {
        f"exports/{folder}/{name}.xlsx": b"" for folder in range(50) for name in "ab"
    }
    partition_ids = to_tuples(
        scan_workbooks(spark, write_workbooks(tmp_path, files)).selectExpr(
            "spark_partition_id()"
        )
    )
    assert len(partition_ids) == 100 and max(Counter(partition_ids).values()) <= 50


def test_flat_folder_listing_is_streamed_and_evenly_partitioned(spark, tmp_path):
    for i in range(5000):
        (tmp_path / f"stock.{i}.xlsx").write_bytes(b"x" * (i % 3))

    tracemalloc.start()
    n_files = sum(1 for _ in walk(fs.LocalFileSystem(), str(tmp_path), ""))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_files == 5000 and peak < 20_000

    listing_df = scan_workbooks(spark, str(tmp_path))
    partition_ids, sizes = zip(
        *to_tuples(listing_df.selectExpr("spark_partition_id()", "n_bytes"))
    )
    assert max(Counter(partition_ids).values()) < 1500 and Counter(sizes) == {
        0: 1667,
        1: 1667,
        2: 1666,
    }


def test_walk_defers_folders_over_round_limit_on_generic_filesystem(tmp_path):
    write_workbooks(tmp_path / "in", {f"{i}/a.xlsx": b"xy" for i in range(40)})
    store = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    entry_counts = Counter(
        (entry.is_folder, entry.n_bytes) for entry in walk(store, "in", "")
    )
    assert entry_counts == {
        (False, 2): FOLDERS_PER_ROUND,
        (True, None): 40 - FOLDERS_PER_ROUND,
    }


def test_walk_follows_symlinks_and_skips_cycles(tmp_path):
    write_workbooks(tmp_path, {"in/a/x.xlsx": b"", "elsewhere/y.xlsx": b""})
    for link, target in {
        "in/a/up": "in",
        "in/b": "elsewhere",
        "elsewhere/back": "in",
    }.items():
        (tmp_path / link).symlink_to(tmp_path / target)
    entries = walk(fs.LocalFileSystem(), str(tmp_path / "in"), "")
    assert sorted(entry.path for entry in entries) == ["a/x.xlsx", "b/y.xlsx"]


def make_random_sheet(seed: int) -> list[list]:
    """Generate a sheet of random values that is about 50 KB after compression."""
    rng = Random(seed)
    return [[rng.randbytes(200).hex(), rng.random()] for _ in range(200)]


class CountingStore:
    """Fake filesystem that serves a single file and counts the bytes requested."""

    def __init__(self, content: bytes, fails_after: float = float("inf")):
        self.content = content
        self.fails_after = fails_after
        self.n_fetched = 0

    def open_input_file(self, path: str) -> pa.BufferReader:
        store = self

        class CountingReader(pa.BufferReader):
            def read_at(self, length: int, offset: int) -> bytes:
                store.n_fetched += length
                if store.n_fetched > store.fails_after:
                    raise OSError("connection lost")
                return super().read_at(length, offset)

        return CountingReader(self.content)


def test_fetches_only_zip_members_for_requested_tabs():
    store = CountingStore(
        build_workbook([make_random_sheet(seed) for seed in range(10)])
    )
    with open_ranged(store, "a.xlsx") as file:
        directory = read_directory(file)
    planning_bytes, store.n_fetched = store.n_fetched, 0
    with open_ranged(store, "a.xlsx") as file:
        rows = list(read_rows(file, [3]))

    assert rows == [(3, *row) for row in enumerate(make_random_sheet(3))]
    assert planning_bytes < len(store.content) / 30
    assert len(directory.tabs[3]) < store.n_fetched < 1.7 * len(directory.tabs[3])


def test_storage_failure_is_not_reported_as_unreadable_file():
    store = CountingStore(build_workbook([make_random_sheet(0)]), fails_after=30_000)
    with open_ranged(store, "a.xlsx") as file, pytest.raises(StorageError):
        list(read_rows(file))


@pytest.mark.parametrize("inline", [False, True], ids=["listed", "inline"])
def test_large_files_are_split_by_sheet(spark, tmp_path, inline):
    padding = f"<!--{Random(0).randbytes(9000).hex()}-->"
    shared_strings_workbook = build_workbook_from_xml(
        [f'<row><c t="s"><v>{i}</v></c></row>{padding}' for i in (0, 1)],
        strings="<si><t>一</t></si><si><t>two</t></si>",
    )
    files = {
        "one.xlsx": build_workbook([make_random_sheet(0)]),
        "many.xlsx": build_workbook(
            [
                make_random_sheet(1),
                [[1]],
                [["a"]],
                make_random_sheet(2),
                make_random_sheet(3),
            ]
        ),
        "strings.xlsx": shared_strings_workbook,
    }
    expected = [
        (path, *row[:2], len(row[2]))
        for path in files
        for row in read_rows(files[path])
    ]
    # This file is intentionally truncated.
    files["cut.xlsx"] = files["one.xlsx"][:-100]
    inline_df = make_staged_df(
        spark, "workbooks", [{"path": p, "content": c} for p, c in files.items()]
    )
    source_df = (
        inline_df if inline else scan_workbooks(spark, write_workbooks(tmp_path, files))
    )

    splits = plan_splits(source_df, bytes_per_task=5000).collect()
    assert sorted((split.path, split.tabs) for split in splits if not split.error) == [
        *[("many.xlsx", tabs) for tabs in ([0], [1, 2, 3], [4])],
        ("one.xlsx", [0]),
        *[("strings.xlsx", tabs) for tabs in ([0], [1])],
    ]
    payload_bytes = sum(
        len(chunk) for split in splits for chunk in (split.pieces or {}).values()
    )
    assert payload_bytes < sum(map(len, files.values()))

    decoded = read_sheets(source_df, bytes_per_task=5000)
    assert to_tuples(decoded.unreadable(), ["path"]) == [("cut.xlsx",)]
    assert_same_rows(
        decoded.rows.selectExpr("* except (cells)", "size(cells)"), expected
    )
    assert_same_rows(decoded.cells(), to_tuples(read_sheets(inline_df).cells()))


@pytest.mark.parametrize("inline", [False, True], ids=["listed", "inline"])
def test_oversized_sheet_is_split_by_row_range(spark, tmp_path, inline):
    rng = Random(0)
    cells_template = (
        '<c t="s"><v>{}</v></c><c s="1"><v>{}</v></c><c t="str"><v>{}</v></c>'
    )
    rows = [
        cells_template.format(n % 2, 40_000 + n, rng.randbytes(500).hex())
        for n in range(8000)
    ]
    long_sheet = "".join(f"<row>{row}</row>" for row in rows)
    short_sheet = "<row><c><v>1</v></c></row>"
    strings = "<si><t>一</t></si><si><t>two</t></si>"
    files = {
        "long.xlsx": build_workbook_from_xml(
            [short_sheet, long_sheet, short_sheet], strings=strings
        ),
        # The last <row> tag in this file is intentionally unclosed.
        "broken.xlsx": build_workbook_from_xml([long_sheet + "<row>"], strings=strings),
    }
    inline_df = make_staged_df(
        spark, "workbooks", [{"path": p, "content": c} for p, c in files.items()]
    )
    source_df = (
        inline_df if inline else scan_workbooks(spark, write_workbooks(tmp_path, files))
    )
    split_options = {"bytes_per_task": 100_000, "max_tab_bytes": 200_000}

    splits = (
        plan_splits(source_df, **split_options).where("path = 'long.xlsx'").collect()
    )
    assert sorted(split.tabs for split in splits if not split.xml) == [[0], [2]]
    payload_sizes = [
        len(split.xml or b"") + sum(map(len, (split.pieces or {}).values()))
        for split in splits
    ]
    assert max(payload_sizes) < sum(payload_sizes) / 3 and sum(
        payload_sizes
    ) < 1.2 * len(files["long.xlsx"])

    decoded = read_sheets(source_df, **split_options)
    unsplit = read_sheets(inline_df, bytes_per_task=1 << 30)
    assert to_tuples(decoded.unreadable(), ["path"]) == [("broken.xlsx",)]
    assert decoded.rows.count() == 8002
    assert_same_rows(decoded.cells(), to_tuples(unsplit.cells()))


def test_sliced_sheet_is_fetched_once(monkeypatch):
    monkeypatch.setattr(slices, "XML_BYTES_AT_ONCE", 50_000)
    sheet = [row for seed in range(40) for row in make_random_sheet(seed)]
    store = CountingStore(build_workbook([sheet]))
    rows = []
    with open_ranged(store, "a.xlsx") as file:
        parts = list(split_tab(file, 0, 200_000))
    for part in parts:
        with open_ranged(store, "a.xlsx") as file:
            rows += read_rows(file, [0], part)

    assert rows == [(0, *row) for row in enumerate(sheet)]
    assert len(parts) > 5 and store.n_fetched < 1.1 * len(store.content)


def test_routes_files_by_first_matching_basename_prefix(spark):
    expected = [
        ("stock.avg_value.2021.xlsx", "routed", "stock_tagged"),
        ("nested/deep/stocks.xlsx", "routed", "stock_series"),
        ("stock/funds.perf_summary.xlsx", "routed", "fund_summary"),
        ("stock/funds.other.xlsx", "unmatched", None),
        ("Stock.a.xlsx", "unmatched", None),
        ("~$stock.a.xlsx", "unmatched", None),
        ("stock.a.XLSX", "ignored", None),
        (".old/stock.a.xlsx", "ignored", None),
        ("a/.old/stock.a.xlsx", "ignored", None),
    ]
    routed_df = route_files(
        make_staged_df(spark, "workbooks", [{"path": path} for path, _, _ in expected])
    )
    assert to_tuples(routed_df, ["path", "status", "loader"]) == expected


@pytest.mark.parametrize(
    "bytes_per_task", [500, 1_000_000], ids=["shared out", "whole"]
)
def test_partially_corrupt_file_yields_no_rows(spark, tmp_path, bytes_per_task):
    # The second sheet is intentionally truncated.
    corrupt_workbook = build_workbook_from_xml(
        ["<row><c><v>1</v></c></row>", "<row><c>"]
    )
    files = {"bad.xlsx": corrupt_workbook, "good.xlsx": [[[1]]] * 20, "bare.xlsx": []}
    listing_df = scan_workbooks(spark, write_workbooks(tmp_path / "in", files))
    decoded = read_sheets(listing_df, bytes_per_task).save(str(tmp_path / "out"))

    assert decoded.files.count() == 3
    saved_df = read_table(spark, str(tmp_path / "out"), "sheet_rows")
    assert_same_rows(
        saved_df.select("path", "sheet_no"), [("good.xlsx", i) for i in range(20)]
    )
    (quarantined,) = spark.read.parquet(
        str(tmp_path / "out/quarantine.parquet")
    ).collect()
    assert quarantined.path == "bad.xlsx" and quarantined.error.startswith("ParseError")


def test_decoded_cells_match_reference(spark, data_dir, decoded_dir):
    exports_sql = f"{CELLS_SQL} WHERE path LIKE '%.xlsx' AND path NOT LIKE '%/.%'"
    assert assert_matches_sql(
        ingest.decode_workbooks(spark, data_dir), exports_sql, decoded_dir
    )
    routed_sql = f"{CELLS_SQL} WHERE ({LOADER_SQL}) IS NOT NULL"
    assert assert_matches_sql(
        steps.read_sheets(spark, data_dir), routed_sql, decoded_dir
    )


def test_workbook_layout_check_matches_reference(spark, data_dir, decoded_dir):
    violations_df = steps.check_layout(spark, data_dir)
    assert assert_matches_sql(
        violations_df, load_sql("check_sheet_layouts"), decoded_dir
    )


def expected_ledger(data_dir: str, decoded_dir: str) -> list[tuple]:
    files = to_tuples(
        run_sql(f"SELECT path, ({LOADER_SQL}) AS loader FROM workbooks", data_dir)
    )
    valid_files_sql = (
        f"SELECT path, n_observations FROM ({load_sql('validate_exports')}) WHERE sound"
    )
    valid_counts = dict(to_tuples(run_sql(valid_files_sql, decoded_dir)))
    retained_sql = (
        f"SELECT path, count(*) FROM ({load_sql('consolidate')}) GROUP BY path"
    )
    retained_counts = dict(to_tuples(run_sql(retained_sql, decoded_dir)))
    return [
        (
            (path, loader, "loaded", valid_counts[path], retained_counts.get(path, 0))
            if path in valid_counts
            else (path, loader, "quarantined", 0, 0)
        )
        for path, loader in files
        if loader
    ]


def test_resumed_build_matches_reference(spark, data_dir, decoded_dir):
    ledger = to_tuples(ingest.resume_interrupted_build(spark, data_dir))
    assert_same_rows(
        [row[:-1] for row in ledger], expected_ledger(data_dir, decoded_dir)
    )
    assert {row[-1] for row in ledger} == {1, 2}


def test_strict_build_and_rerun_match_reference(spark, data_dir, decoded_dir):
    ledger = expected_ledger(data_dir, decoded_dir)
    quarantined = [path for path, _, status, _, _ in ledger if status == "quarantined"]
    n_skipped = read_table(spark, data_dir, "workbooks").count() - len(ledger)
    n_cells = sum(n_retained for *_, n_retained in ledger)
    assert to_tuples(ingest.build_dataset_all_or_nothing(spark, data_dir)) == [
        (1, len(ledger), n_skipped, len(quarantined), min(quarantined), False, 0, 0),
        (2, len(ledger) - len(quarantined), n_skipped, 0, None, True, 5, n_cells),
    ]


def test_recovered_files_match_reference(spark, data_dir, decoded_dir, tmp_path):
    candidate_names = ", ".join(f"'{loader.prefixes[0]}.xlsx'" for loader in LOADERS)
    candidate_rows_sql = f"""
        FROM sheet_rows WHERE ({LOADER_SQL}) IS NOT NULL
        UNION ALL
        SELECT * REPLACE ('trial/' || path || '/' || unnest([{candidate_names}]) AS path)
        FROM sheet_rows WHERE ({LOADER_SQL}) IS NULL AND NOT contains('/' || path, '/.')"""
    pq.write_table(
        run_sql(candidate_rows_sql, decoded_dir), tmp_path / "sheet_rows.parquet"
    )
    expected_sql = f"""
        WITH cells AS MATERIALIZED (
            SELECT *, prefix(path, 'trial/') AS is_trial, ({", ".join(CELL_KEY)})::VARCHAR AS key
            FROM ({load_sql("sound_observations", SQL_DIR / "shared")})
        ),
        best AS (
            SELECT path AS trial, regexp_extract(path, '^trial/(.*)/', 1) AS file
            FROM cells SEMI JOIN (FROM cells WHERE NOT is_trial) USING (grain, indicator)
            WHERE is_trial
            GROUP BY path, loader
            QUALIFY row_number() OVER (PARTITION BY file ORDER BY count(*) DESC, loader) = 1
        )
        SELECT file AS path, loader, {", ".join(CELL_KEY)}, num, text, ts, flag,
               key NOT IN (SELECT key FROM cells WHERE NOT is_trial) AS is_new
        FROM cells JOIN best ON path = trial"""
    recovered_df = ingest.recover_misnamed_exports(spark, data_dir)
    assert assert_matches_sql(recovered_df, expected_sql, str(tmp_path))
