"""Store token ids in entropy-coded files whose blocks can be decoded in parallel.

A folder contains `blocks/*.rans`, whose names sort in token order, a Parquet `index` of the blocks,
and a `manifest` with the shared frequency table. The manifest is written last. Documents never span
blocks. Block layout, all little-endian:

    header      magic, token offset (u64), document/lane/word counts, CRC-32 of the ids (u32 each)
    documents   id (i64), non-null id flag (u8) and token count (u32), per document
    checkpoint  the coder state of each lane (u64)
    words       the lanes' interleaved output (u32)
    checksum    CRC-32 of all the above (u32)
"""

import os
import struct
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate, chain, groupby
from operator import itemgetter
from pathlib import Path
from typing import Self

import numpy as np
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.batches import (
    chunk_by_size,
    map_rows,
    with_memory_release,
    save_blobs,
    limit_arrow_batch_size,
    encode_utf8,
)
from panelspark.llm.rans import RansCoder, scale_counts
from panelspark.llm.record_files import (
    LOCATION_SCHEMA,
    append_records,
    fetch_records,
    repartition_by_file_range,
)
from panelspark.llm.tokenizing import BulkTokenizer
from panelspark.session import get_task_count
from panelspark.sources.journal import Journal
from panelspark.sources.paths import to_arrow_uri
from panelspark.workspace import scratch_folder

BLOCK_TOKENS = 1 << 20
TEXT_BYTES_PER_BATCH = 4 << 20

_MAGIC = b"rAN1"
_HEADER_FORMAT = "<4sQIIII"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
_INDEX_SCHEMA = (
    f"{LOCATION_SCHEMA}, start long, n_tokens long, first_doc_id long, last_doc_id long"
)
_STAGED_BLOCK_SCHEMA = (
    "part int, before long, n_tokens long, doc_ids array<long>, sizes array<int>, ids binary, "
    "symbols array<int>, counts array<long>"
)


@dataclass(frozen=True)
class TokenFiles:
    """A folder of token files and the block index rows selected for reading."""

    folder: str
    frequencies: Sequence[int]
    index: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Self:
        """Open the completed output of `write_token_files` in `folder`, selecting all blocks."""
        manifest = Journal(spark, f"{folder}/manifest").latest()
        if manifest is None:
            raise FileNotFoundError(f"{folder} holds no finished token files")
        index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")
        return cls(folder, manifest["frequencies"], index)

    def where(self, condition: Column | str) -> Self:
        """Filter blocks by `start`, `n_tokens`, `first_doc_id` or `last_doc_id`."""
        return replace(self, index=self.index.where(condition))

    def documents(self, with_ids: bool = True) -> DataFrame:
        """Decode the selected blocks into `doc_id`, `start`, `n_tokens`, `ids_crc32` and `ids`.

        `start` is the document's global token offset. The checksum is computed over the ids as
        little-endian unsigned 32-bit integers. A corrupt block raises an error.
        """
        uri = to_arrow_uri(self.index.sparkSession, f"{self.folder}/blocks")
        frequencies = self.frequencies

        @with_memory_release
        def decode_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
            coder = RansCoder(frequencies)
            for (block,) in fetch_records(uri, rows):
                for doc_id, start, ids in _decode_block(coder, block):
                    summary = (doc_id, start, len(ids), zlib.crc32(ids))
                    yield (*summary, ids.view(np.int32)) if with_ids else summary

        schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
        locations = repartition_by_file_range(
            self.index.select("file", "offset", "length")
        )
        return map_rows(
            locations,
            decode_partition,
            f"{schema}, ids array<int>" if with_ids else schema,
        )


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    block_tokens: int = BLOCK_TOKENS,
) -> TokenFiles:
    """Tokenize every row and write the ids to a new folder, in ascending order of `doc_id`.

    `tokenizer_path` points to a `tokenizers` file, which is only needed on the driver. The only
    special token added is `end_id` after each document, so a null or empty text has just that
    token. Null ids sort last, ties are broken by a hash of the text, and duplicate rows are all
    written. A block ends with the document that brings it to `block_tokens`.

    Empty input produces no blocks. Long texts are never split, so a text and all its ids must fit
    in one task's memory.
    """
    spark = docs.sparkSession
    texts = docs.select(
        F.col("doc_id").cast("long"),
        encode_utf8(F.make_valid_utf8("text")).alias("text"),
        F.spark_partition_id().alias("origin"),
    )
    # `origin` is only a tiebreaker, so that duplicate rows can be split across range partitions.
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text"), "origin"]
    partitioned = texts.repartitionByRange(get_task_count(spark), *sort_keys)
    sorted_texts = partitioned.sortWithinPartitions(*sort_keys).drop("origin")
    shared = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )
    stage = with_memory_release(partial(_stage_blocks, shared, end_id, block_tokens))

    with scratch_folder(spark) as scratch, limit_arrow_batch_size(spark):
        staged = save_blobs(
            map_rows(sorted_texts, stage, _STAGED_BLOCK_SCHEMA), f"{scratch}/drafts"
        )
        frequencies = scale_counts(_count_token_ids(staged))
        partition_sizes = dict(sorted(staged.groupBy("part").sum("n_tokens").collect()))
        starts = dict(
            zip(partition_sizes, accumulate(partition_sizes.values(), initial=0))
        )
        write = partial(
            _write_blocks, to_arrow_uri(spark, f"{folder}/blocks"), frequencies, starts
        )
        index = map_rows(
            staged.drop("symbols", "counts"), with_memory_release(write), _INDEX_SCHEMA
        )
        index.write.parquet(f"{folder}/index")
    Journal(spark, f"{folder}/manifest").append(
        {
            "tokenizer": Path(tokenizer_path).name,
            "end_id": end_id,
            "n_tokens": sum(partition_sizes.values()),
            "frequencies": frequencies,
        }
    )
    return TokenFiles.open(spark, folder)


def _get_worker_tokenizer(shared: Broadcast) -> BulkTokenizer:
    """Return the worker's tokenizer, stored on the broadcast so its cache persists across tasks."""
    if "tokenizer" not in shared.value:
        shared.value["tokenizer"] = BulkTokenizer(shared.value["definition"])
    return shared.value["tokenizer"]


def _stage_blocks(
    shared: Broadcast, end_id: int, block_tokens: int, rows: Iterator[tuple]
) -> Iterator[tuple]:
    """Tokenize one partition into blocks, staged until the shared frequency table is available."""
    partition_id = TaskContext.get().partitionId()
    token_offset = 0
    for chunk in chunk_by_size(
        rows, lambda row: 64 + len(row[1]), TEXT_BYTES_PER_BATCH
    ):
        all_doc_ids, texts = zip(*chunk)
        remaining_ids, all_sizes = _get_worker_tokenizer(shared).encode(texts, end_id)
        for block_docs in chunk_by_size(
            zip(all_doc_ids, all_sizes.tolist()), itemgetter(1), block_tokens
        ):
            doc_ids, sizes = zip(*block_docs)
            ids, remaining_ids = np.split(remaining_ids, [sum(sizes)])
            counts = np.bincount(ids)
            symbols = np.flatnonzero(counts).astype(np.int32)
            compressed = zstandard.compress(
                ids.astype(np.min_scalar_type(symbols[-1])), 1
            )
            yield partition_id, token_offset, len(
                ids
            ), doc_ids, sizes, compressed, symbols, counts[symbols]
            token_offset += len(ids)


def _count_token_ids(drafts: DataFrame) -> np.ndarray:
    """Count each token id across the corpus. The result is bounded by the vocabulary size."""
    per_block = drafts.select(F.inline(F.arrays_zip("symbols", "counts")))
    symbols, totals = map(
        np.array, per_block.groupBy("symbols").sum("counts").toArrow()
    )
    counts = np.zeros(symbols.max(initial=0) + 1, np.int64)
    counts[symbols] = totals
    return counts


def _write_blocks(
    uri: str,
    frequencies: Sequence[int],
    starts: dict[int, int],
    drafts: Iterator[tuple],
) -> Iterator[tuple]:
    """Write each run of consecutive blocks to files named after its starting token offset."""
    coder = RansCoder(frequencies)

    def encode_blocks() -> Iterator[tuple[int, tuple]]:
        run_start = run_end = None
        for partition_id, token_offset, n_tokens, doc_ids, sizes, compressed in drafts:
            start = starts[partition_id] + token_offset
            raw_ids = zstandard.decompress(compressed)
            ids = np.frombuffer(raw_ids, f"u{len(raw_ids) // n_tokens}").astype("<u4")
            run_start = run_start if start == run_end else start
            run_end = start + n_tokens
            block = _encode_block(coder, start, doc_ids, sizes, ids)
            yield run_start, (block, start, n_tokens, doc_ids[0], doc_ids[-1])

    return chain.from_iterable(
        append_records(uri, f"{run_start:016d}", ".rans", map(itemgetter(1), run))
        for run_start, run in groupby(encode_blocks(), itemgetter(0))
    )


def _encode_block(
    coder: RansCoder,
    start: int,
    doc_ids: Iterable[int | None],
    sizes: Iterable[int],
    ids: np.ndarray,
) -> bytes:
    entries = [
        (doc_id or 0, doc_id is not None, size) for doc_id, size in zip(doc_ids, sizes)
    ]
    states, words = coder.encode(ids)
    sections = [
        np.array(entries, _DOCUMENT_DTYPE),
        states.astype("<u8"),
        words.astype("<u4"),
    ]
    header = struct.pack(
        _HEADER_FORMAT, _MAGIC, start, *map(len, sections), zlib.crc32(ids)
    )
    body = header + b"".join(section.tobytes() for section in sections)
    return body + zlib.crc32(body).to_bytes(4, "little")


def _decode_block(
    coder: RansCoder, block: bytes
) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """Verify a block's checksums and yield each document's id, token offset and token ids."""
    if block[:4] != _MAGIC or zlib.crc32(block[:-4]) != int.from_bytes(
        block[-4:], "little"
    ):
        raise ValueError("a block of tokens is damaged: its checksum does not match")
    _, start, *lengths, checksum = struct.unpack_from(_HEADER_FORMAT, block)
    sections = []
    offset = struct.calcsize(_HEADER_FORMAT)
    for dtype, length in zip((_DOCUMENT_DTYPE, "<u8", "<u4"), lengths):
        sections.append(np.frombuffer(block, dtype, length, offset).copy())
        offset += sections[-1].nbytes
    documents, states, words = sections
    ids = coder.decode(states, words, int(documents["n_tokens"].sum())).astype(
        "<u4", copy=False
    )
    if zlib.crc32(ids) != checksum:
        raise ValueError(
            f"the block at token {start} was written with another frequency table"
        )
    for doc_id, has_id, size in documents.tolist():
        yield doc_id if has_id else None, start, ids[:size]
        start, ids = start + size, ids[size:]
