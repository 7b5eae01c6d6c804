"""Read and write indexed web archives in the WARC 1.1 format.

Each record is a separate gzip member. A Parquet index stores its file, offset, length, URL and
payload digest. Readers apply ordinary filters to the index and fetch only the matching byte ranges,
coalescing adjacent ranges into a single read.
"""

import hashlib
import uuid
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from string import punctuation
from typing import Self
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.batches import map_rows, encode_utf8
from panelspark.llm.record_files import (
    MAX_FILE_BYTES,
    LOCATION_SCHEMA,
    append_records,
    fetch_records,
    repartition_by_file_range,
)
from panelspark.operators.joins import join_lookup
from panelspark.sources.paths import to_arrow_uri

MIN_REVISIT_BYTES = 100
GZIP_LEVEL = 3
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD_SCHEMA = "page_id long, url string, payload_bytes long, payload_digest string, record_type string"
_INDEX_SCHEMA = f"{LOCATION_SCHEMA}, {_RECORD_SCHEMA}"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"


@dataclass(frozen=True)
class Archive:
    """A folder of WARC files and the index rows selected for reading."""

    folder: str
    index: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Self:
        """Open the archive written to `folder` by `write_archive`, selecting all records."""
        return cls(folder, spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index"))

    def where(self, condition: Column | str) -> Self:
        """Filter records by index columns, without opening any WARC file."""
        return replace(self, index=self.index.where(condition))

    def records(self) -> DataFrame:
        """Read the selected records' metadata from the files, including `refers_to` for revisits.

        Each response's size and digest are verified against its payload; a mismatch raises.
        """
        uri = self._uri()

        def read_metadata(rows: Iterator[tuple]) -> Iterator[tuple]:
            return (_parse(data)[0] for (data,) in fetch_records(uri, rows))

        locations = repartition_by_file_range(
            self.index.select("file", "offset", "length")
        )
        return map_rows(locations, read_metadata, f"{_RECORD_SCHEMA}, refers_to long")

    def payloads(self) -> DataFrame:
        """Return `page_id`, `url` and `payload` for each selected record.

        A revisit resolves to the payload of its original response.
        """
        uri = self._uri()
        location_cols = ["file", "offset", "length"]
        page_cols = ["page_id", "url"]

        def read_payloads(rows: Iterator[tuple]) -> Iterator[tuple]:
            return (
                (*page, _parse(data)[1]) for data, *page in fetch_records(uri, rows)
            )

        is_response = F.col("record_type") == "response"
        responses = Archive.open(self.index.sparkSession, self.folder).index.where(
            is_response
        )
        digest_locations = responses.groupBy("payload_digest").agg(
            F.min(F.struct(*location_cols)).alias("place")
        )
        revisits = join_lookup(
            self.index.where(~is_response),
            digest_locations,
            ["payload_digest"],
            location_cols,
        )
        locations = self.index.where(is_response).select(*location_cols, *page_cols)
        locations = repartition_by_file_range(
            locations.union(revisits.select("place.*", *page_cols))
        )
        return map_rows(
            locations, read_payloads, "page_id long, url string, payload binary"
        )

    def _uri(self) -> str:
        return to_arrow_uri(self.index.sparkSession, f"{self.folder}/records")


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    file_bytes: int = MAX_FILE_BYTES,
) -> Archive:
    """Write one record per page to a new folder, with the UTF-8 encoded `html` as its payload.

    Payloads of at least `min_revisit_bytes` are deduplicated: the first page by `page_id` and then
    `url` becomes a response, and the rest become revisits with no payload. Null ids sort last, and
    rows equal in all three columns produce identical records. Null html becomes an empty payload.
    The index stores each URL unchanged; the record stores it percent-encoded where needed, or
    `about:blank` if it is missing.

    Empty input produces an archive with no records. Each page is held fully in memory, both
    uncompressed and compressed.
    """
    uri = to_arrow_uri(pages.sparkSession, f"{folder}/records")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        records = (_record(date, *row) for row in rows)
        return append_records(uri, "pages", ".warc.gz", records, file_bytes)

    page_key = F.struct(F.isnull("page_id").alias("unnamed"), "page_id", "url")
    payloads = pages.select(
        page_key.alias("page"), encode_utf8("html").alias("payload")
    )
    hashed = payloads.withColumn("digest", F.sha2("payload", 256))
    originals = (
        hashed.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page").alias("original"), F.count("*").alias("n_pages"))
        .where("n_pages > 1")
    )
    deduplicated = join_lookup(
        hashed, originals, ["digest"], ["page"], "left"
    ).selectExpr(
        "page.page_id",
        "page.url",
        "length(payload) as payload_bytes",
        "digest",
        "if(page != original, original, null) as original",
        "if(page != original, X'', payload) as payload",
    )
    map_rows(deduplicated, write_partition, _INDEX_SCHEMA).write.parquet(
        f"{folder}/index"
    )
    return Archive.open(pages.sparkSession, folder)


def _record(
    date: str,
    page_id: int | None,
    url: str | None,
    n_bytes: int,
    digest: str,
    original: dict | None,
    payload: bytes,
) -> tuple:
    """Return a page's compressed WARC record, followed by its index column values."""
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": n_bytes,
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + payload
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page_id, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page_id,
    }
    if original:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(
            original["page_id"], original["url"], digest
        )
        fields["WARC-Refers-To-Target-URI"] = _target_uri(original["url"])
        fields["Refers-To-Page-ID"] = original["page_id"]
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    data = zlib.compress(
        _format_headers("WARC/1.1", fields) + block + _BLANK_LINE,
        GZIP_LEVEL,
        _GZIP_WBITS,
    )
    return data, page_id, url, n_bytes, digest, fields["WARC-Type"]


def _record_id(page_id: int | None, url: str | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {page_id} {digest}').urn}>"


def _target_uri(url: str | None) -> str:
    return quote(url, safe=punctuation) if url else "about:blank"


def _format_headers(start_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _parse_message(message: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = message.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:]), body


def _parse(data: bytes) -> tuple[tuple, bytes]:
    """Parse a compressed WARC record into its metadata and stored payload."""
    fields, body = _parse_message(zlib.decompress(data, _GZIP_WBITS))
    http_headers, payload = _parse_message(body[: int(fields["Content-Length"])])
    size_and_digest = int(http_headers["Content-Length"]), fields[
        "WARC-Payload-Digest"
    ].removeprefix("sha256:")
    record_type = fields["WARC-Type"]
    if (
        record_type == "response"
        and (len(payload), hashlib.sha256(payload).hexdigest()) != size_and_digest
    ):
        raise ValueError(f"the payload of record {fields['WARC-Record-ID']} is damaged")
    page_id, refers_to = [
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    ]
    return (
        page_id,
        fields["WARC-Target-URI"],
        *size_and_digest,
        record_type,
        refers_to,
    ), payload
