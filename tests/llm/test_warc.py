import gzip
import hashlib
import re
from datetime import UTC, datetime
from pathlib import Path
from random import Random

import pytest

from panelspark.llm.queries import warc_round_trip
from panelspark.llm.record_files import MAX_READ_BYTES, coalesce_ranges
from panelspark.llm.warc import Archive, write_archive
from tests.llm.corpus import pages, generate_text, run_reference_query
from tests.support.compare import assert_same_rows

RESPONSE = ("response", None)
COPIED, SMALL = "é" * 50, "x" * 99
# Synthetic pages, each with its expected record type and referenced page ID.
PAGES = [
    (5, "http://a.example/5", COPIED, "revisit", 2),
    (2, "http://a.example/2", COPIED, "response", None),
    (2, "http://a.example/2", COPIED, "response", None),
    (2, "http://z.example/2", COPIED, "revisit", 2),
    (None, None, COPIED, "revisit", 2),
    (6, "http://a.example/ü b\r\nWARC-Type: revisit", SMALL, "response", None),
    (7, "http://b.example/7", SMALL, "response", None),
    (8, "http://b.example/8", None, "response", None),
    (9, "", "", "response", None),
    (
        10,
        "http://b.example/10",
        "\r\n\r\nWARC/1.1\r\n" + generate_text(1, 100_000),
        "response",
        None,
    ),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("archives") / "导 入")
    warc_date = datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC)
    write_archive(
        pages(spark, [page[:3] for page in PAGES]).coalesce(2),
        folder,
        warc_date,
        100,
        900,
    )
    return Archive.open(spark, folder)


def summarize_page(page: tuple) -> tuple:
    page_id, _, html, record_type, refers_to = page
    payload = (html or "").encode()
    return (
        page_id,
        len(payload),
        hashlib.sha256(payload).hexdigest(),
        record_type,
        refers_to,
    )


def test_duplicates_become_revisits_of_smallest_page_id(archive):
    assert_same_rows(archive.records().drop("url"), map(summarize_page, PAGES))


def test_random_pages_follow_revisit_rule(spark, tmp_path):
    rng = Random(1)
    first_id_by_html = {}
    expected = []
    bodies = [
        None,
        *[letter * size for letter in "aé" for size in (49, 50, 99, 100, 101)],
    ]
    rows = [
        (n, f"u{n % 3}", rng.choice(bodies)) for n in rng.sample(range(-500, 500), 200)
    ]
    for page_id, url, html in sorted(rows):
        first_id = first_id_by_html.setdefault(html, page_id)
        is_revisit = first_id != page_id and len((html or "").encode()) >= 100
        expected.append(
            (page_id, url, html, *(("revisit", first_id) if is_revisit else RESPONSE))
        )
    result = write_archive(pages(spark, rows), str(tmp_path))
    assert_same_rows(result.records().drop("url"), map(summarize_page, expected))


def test_deduplicates_without_broadcast_join(spark, tmp_path, as_if_large):
    result = write_archive(pages(spark, [page[:3] for page in PAGES]), str(tmp_path))
    assert_same_rows(result.records().drop("url"), map(summarize_page, PAGES))


def test_payloads_round_trip_with_and_without_filter(archive):
    expected = [
        (page_id, url, (html or "").encode()) for page_id, url, html, *_ in PAGES
    ]
    assert_same_rows(archive.payloads(), expected)
    assert_same_rows(
        archive.where("page_id in (5, 7)").payloads(), [expected[0], expected[6]]
    )


def test_files_are_standard_warc_readable_without_index(archive):
    records = []
    files = list(Path(archive.folder).glob("records/*.warc.gz"))
    for file in files:
        buffer = gzip.decompress(file.read_bytes())
        while buffer:
            header, buffer = buffer.split(b"\r\n\r\n", 1)
            records.append(dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode())))
            length = int(records[-1]["Content-Length"])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and buffer[length : length + 4] == b"\r\n\r\n"
            )
            buffer = buffer[length + 4 :]
    assert len(files) > 2 and len(records) == len(PAGES)
    assert {record["WARC-Date"] for record in records} == {"2024-05-06T07:08:09Z"}
    (target_id,) = {
        record["WARC-Refers-To"]
        for record in records
        if record["WARC-Type"] == "revisit"
    }
    url_by_record_id = {
        record["WARC-Record-ID"]: record["WARC-Target-URI"] for record in records
    }
    assert url_by_record_id[target_id] == "http://a.example/2"


def test_coalesces_nearby_ranges_up_to_max_read_size():
    ranges = [
        (0, 10),
        (10, 5),
        (10, 5),
        (20, 5),
        (100, MAX_READ_BYTES),
        (100 + MAX_READ_BYTES, 1),
    ]
    reads = coalesce_ranges(
        [("file", *byte_range) for byte_range in ranges], gap_bytes=5
    )
    assert [(start, end, len(members)) for start, end, members in reads] == [
        (0, 25, 4),
        (100, 100 + MAX_READ_BYTES, 1),
        (100 + MAX_READ_BYTES, 101 + MAX_READ_BYTES, 1),
    ]


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert write_archive(pages(spark, []), str(tmp_path)).records().isEmpty()


def test_query_matches_reference_sql(spark, data_dir):
    assert_same_rows(
        warc_round_trip(spark, data_dir),
        run_reference_query("warc_round_trip", data_dir),
    )
