"""Split a very large sheet's XML at row boundaries so that it can be decoded in parallel.

A deflate-compressed sheet can only be read sequentially, but decompressing it and finding row
boundaries is much cheaper than decoding its cells. A single task does that pass and writes the rows
to standalone sheets that other tasks decode.
"""

import re
from collections.abc import Iterator
from itertools import chain, pairwise
from typing import BinaryIO, NamedTuple

import pyarrow as pa

XML_BYTES_AT_ONCE = 1024 * 1024

_CODEC = "zstd"
_SHEET_HEADER_PATTERN = re.compile(
    rb"(?:\xef\xbb\xbf)?(?:<\?xml[^>]*>)?\s*<(?P<prefix>(?:[\w.-]+:)?)worksheet\b[^<]*+"
    rb"(?:<(?![!?])[^<]*+)*?<(?P=prefix)sheetData>"
)
# Skip comments, CDATA sections and processing instructions, which may contain row-like markup.
_MARKUP_PATTERN = rb"""(?sx) <(?:
    %(prefix)brow (?: \s++ (?: r\s*=\s*["'](?P<number>[^"']*+)["']
                             | [^\s=<>]++\s*=\s*(?:"[^"]*+"|'[^']*+') ) )* \s*(?P<row>/?>)
    | (?P<end>/%(prefix)bsheetData\b)
    | !--.*?(?:-->|\Z) | !\[CDATA\[.*?(?:\]\]>|\Z) | \?.*?(?:\?>|\Z) )"""


class SheetSlice(NamedTuple):
    """Consecutive rows as a compressed sheet. Implicit row numbering resumes after `rows_before`."""

    rows_before: int
    xml: bytes

    def open(self) -> BinaryIO:
        """Open the slice as a stream of decompressed XML."""
        return pa.CompressedInputStream(pa.BufferReader(self.xml), _CODEC)


def split_sheet(sheet: BinaryIO, slice_bytes: int) -> Iterator[SheetSlice]:
    """Split a sheet into compressed slices of about `slice_bytes`, with each row in exactly one.

    Malformed XML produces at least one malformed slice. A sheet with an unrecognized header, such
    as one encoded in UTF-16, yields no slices and must be decoded without splitting.
    """
    first_chunk = sheet.read(XML_BYTES_AT_ONCE)
    if not (header := _SHEET_HEADER_PATTERN.match(first_chunk)):
        return
    prefix = header["prefix"]
    closing_tags = b"</%bsheetData></%bworksheet>" % (prefix, prefix)
    block_pairs = pairwise(
        chain(_iter_row_blocks(sheet, first_chunk[header.end() :], prefix), [None])
    )
    for (rows_before, xml), next_block in block_pairs:
        sink = pa.BufferOutputStream()
        with pa.CompressedOutputStream(sink, _CODEC) as compressor:
            compressor.write(header[0] + xml)
            compressor.flush()
            while next_block and sink.tell() < slice_bytes:
                (_, xml), next_block = next(block_pairs)
                compressor.write(xml)
                compressor.flush()
            compressor.write(closing_tags if next_block else b"")
        yield SheetSlice(rows_before, sink.getvalue().to_pybytes())


def _iter_row_blocks(
    sheet: BinaryIO, buffer: bytes, prefix: bytes
) -> Iterator[tuple[int, bytes]]:
    """Yield the remaining XML in blocks of complete rows, each with the preceding row's number."""
    pattern = re.compile(_MARKUP_PATTERN % {b"prefix": re.escape(prefix)})
    rows_before = 0
    # Read at least the current buffer size to keep scan time linear in the length of a long row.
    while chunk := sheet.read(max(XML_BYTES_AT_ONCE, len(buffer))):
        buffer += chunk
        boundary = 0
        rows_before_boundary = rows_before
        row_number = rows_before
        for match in pattern.finditer(buffer):
            if match["end"]:
                break
            if match["row"]:
                boundary = match.start()
                rows_before_boundary = row_number
                row_number = int(match["number"] or row_number + 1)
        if boundary:
            yield rows_before, buffer[:boundary]
            buffer = buffer[boundary:]
            rows_before = rows_before_boundary
    yield rows_before, buffer
