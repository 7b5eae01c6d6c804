"""Aggregations and joins for tables with very many small rows, such as n-gram counts.

A shuffled Spark row costs about 20 bytes, while these entries need only three. As in blocked matrix
factorisation, each task therefore packs all its entries for a shard into one compressed row, and
Spark shuffles and groups those rows. Shards are hash-partitioned on the full key, and each input
block contains a key at most once, so hot keys cannot cause skew.

As the shard count grows, each block has fewer keys per shard. All rows of a block or shard are
therefore packed and unpacked together to minimise per-row overhead. Each block also sends to at
most `MAX_FAN_OUT` addresses. Above that limit, an address covers a range of shards, and the keys
from many blocks for that range are merged and forwarded in an additional shuffle (hop).
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count, groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from panelspark.llm.batches import (
    spark_to_arrow_schema,
    chunk_by_size,
    map_rows,
    iter_rows,
    to_record_batch,
)
from panelspark.operators.joins import explode_salts, salt

SHARD_SCHEMA = "shard int, data binary"
PLANE_BYTES_PER_BATCH = 12 << 20
MAX_FAN_OUT = 1024

_KEY_BASE = np.uint64(0x9E3779B97F)
_HASH_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_MESSAGE_SCHEMA = "table int, shard int, block long, data binary"
_ROUTING_KEY = ("table", "shard", "salt")


@dataclass(frozen=True)
class PackedTable:
    """A table with one row per `shard`; `data` packs integer key columns, then value columns."""

    shards: DataFrame
    n_shards: int
    n_keys: int
    n_values: int


class LookupResult(NamedTuple):
    """A block's distinct `keys` and their `values`; `which` maps each position to its key index."""

    keys: np.ndarray
    which: np.ndarray
    values: np.ndarray


def pack(columns: Sequence[np.ndarray]) -> bytes:
    """Compress equal-length integer columns, storing only their significant byte planes."""
    (data,) = pack_parts(columns, [len(columns[0])])
    return data


def unpack(data: bytes) -> np.ndarray:
    """Decompress packed data into an array with one row per packed column."""
    return unpack_parts([data])[0]


def pack_parts(columns: Sequence[np.ndarray], sizes: Sequence[int]) -> list[bytes]:
    """Split the columns into consecutive parts of the given sizes and `pack` each part."""
    columns = [np.ascontiguousarray(column, "<i8").view("<u8") for column in columns]
    widths = [(int(column.max(initial=1)).bit_length() + 7) // 8 for column in columns]
    planes = np.vstack(list(_iter_byte_planes(columns, widths)))
    header = bytes([len(widths), *widths])
    compress = zstandard.ZstdCompressor(1).compress
    bounds = pairwise([0, *np.cumsum(sizes).tolist()])
    return [header + compress(planes[:, start:end].tobytes()) for start, end in bounds]


def unpack_parts(parts: Iterable[bytes]) -> tuple[np.ndarray, list[int]]:
    """Unpack one or more parts, returning the concatenated entries and each part's entry count."""
    decompress = zstandard.ZstdDecompressor().decompress
    segments = []
    sizes = []
    for widths, group in groupby(parts, lambda data: data[1 : 1 + data[0]]):
        shape, header_size = (sum(widths), -1), 1 + len(widths)
        payloads = [
            np.frombuffer(decompress(part[header_size:]), np.uint8).reshape(shape)
            for part in group
        ]
        sizes += [payload.shape[1] for payload in payloads]
        segments.append((widths, np.concatenate(payloads, axis=1)))
    columns = np.zeros((len(segments[0][0]), sum(sizes)), "<i8")
    end = 0
    for widths, planes in segments:
        start, end = end, end + planes.shape[1]
        for target, plane in zip(
            _iter_byte_planes(columns[:, start:end], widths), planes
        ):
            target[:] = plane
    return columns, sizes


def scatter(
    columns: np.ndarray, n_keys: int, n_shards: int, hop: int = 0
) -> Iterator[tuple]:
    """Partition entries by key and pack them for each non-empty shard or shard range."""
    order, addresses, sizes = _partition_keys(columns[:n_keys], n_shards, hop)
    return zip(addresses, pack_parts(columns.take(order, axis=1), sizes))


def map_shards(
    shards: DataFrame,
    func: Callable[[int, np.ndarray], Iterable[tuple]],
    schema: str = SHARD_SCHEMA,
) -> DataFrame:
    """Apply `func` to each shard's id and unpacked columns, and return the resulting rows."""

    def process_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (row for shard, data in rows for row in func(shard, unpack(data)))

    return map_rows(shards, process_partition, schema)


def sum_by_key(
    scattered_df: DataFrame,
    n_keys: int,
    n_shards: int,
    n_summed: int = 1,
    finish: Callable[
        [int, np.ndarray], Sequence[np.ndarray]
    ] = lambda _, columns: columns,
) -> DataFrame:
    """Sum the last `n_summed` columns by key, returning one row per shard.

    All other columns must be functionally dependent on the key.
    """
    arrow_schema = spark_to_arrow_schema(SHARD_SCHEMA)
    shards_per_address = _get_shards_per_address(n_shards)

    def aggregate_hop(df: DataFrame, hop: int) -> DataFrame:
        def merge_group(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            address, sums = key[0].as_py(), []
            parts = (data for _, data, _ in iter_rows(batches))
            for chunk in chunk_by_size(
                parts, _get_unpacked_size, PLANE_BYTES_PER_BATCH
            ):
                entries = np.hstack([*sums, unpack_parts(chunk)[0]])
                sums = [_sum_equal_keys(entries, n_keys, n_summed)]
            if shards_per_address[hop] == 1:
                yield to_record_batch(
                    [(address, pack(finish(address, sums[0])))], arrow_schema
                )
            else:
                yield to_record_batch(
                    list(scatter(sums[0], n_keys, n_shards, hop + 1)), arrow_schema
                )

        salted_df = df.withColumn(
            "salt", salt(["data"], F.lit(shards_per_address[hop]))
        )
        return salted_df.groupBy("shard", "salt").applyInArrow(
            merge_group, SHARD_SCHEMA
        )

    return reduce(aggregate_hop, range(len(shards_per_address)), scattered_df)


def lookup_block_keys(
    blocks: DataFrame,
    tables: Sequence[PackedTable],
    extract_keys: Callable[[tuple], Iterable[tuple[np.ndarray, np.ndarray]]],
    process_block: Callable[[tuple, list[LookupResult]], Iterable[tuple]],
    schema: str,
    ways: int = 1,
    hop: int = 0,
) -> DataFrame:
    """Look up each block's keys in `tables` and return the rows produced by `process_block`.

    The first column of `blocks` must be a unique `block` id. `extract_keys` returns a block's
    `keys` and `which` for each table. Missing keys get zero values. Only distinct keys are shuffled
    to the shards, and each shard's requests are salted across `ways` tasks. All tables must have
    the same number of shards.
    """
    n_shards = tables[0].n_shards
    shapes = [(table.n_keys, table.n_values) for table in tables]
    arrow_schema = spark_to_arrow_schema(schema)
    shards_per_address = _get_shards_per_address(n_shards)[hop]

    def build_requests(rows: Iterator[tuple]) -> Iterator[tuple]:
        for block in rows:
            for table, (keys, _) in enumerate(extract_keys(block)):
                for address, data in scatter(keys, len(keys), n_shards, hop):
                    yield table, address, block[0], data

    def gather_responses(block_table: pa.Table, responses: pa.Table) -> pa.Table:
        (block,) = iter_rows([block_table])
        payloads = {
            (table, address): data for table, address, _, data in iter_rows([responses])
        }
        results = []
        for table, (keys, inverse) in enumerate(extract_keys(block)):
            values = np.zeros((shapes[table][1], keys.shape[1]), np.int64)
            order, addresses, sizes = _partition_keys(keys, n_shards, hop)
            parts = [payloads.get((table, address)) for address in addresses]
            if any(parts):
                has_response = np.repeat([part is not None for part in parts], sizes)
                values[:, order[has_response]], _ = unpack_parts(filter(None, parts))
            results.append(LookupResult(keys, inverse, values))
        return pa.table(
            to_record_batch(list(process_block(block, results)), arrow_schema)
        )

    salt_col = salt(["block"], F.lit(shards_per_address * ways)).cast("int")
    grouped_requests = (
        map_rows(blocks, build_requests, _MESSAGE_SCHEMA)
        .withColumn("salt", salt_col)
        .groupBy(*_ROUTING_KEY)
    )
    if shards_per_address == 1:
        responses_df = _serve_lookup_requests(grouped_requests, tables, ways)
    else:
        merged_df = grouped_requests.agg(
            F.collect_list(F.struct("block", "data")).alias("requests")
        )
        relays_df = merged_df.select(
            F.xxhash64(*_ROUTING_KEY).alias("block"), "table", "shard", "requests"
        )
        extract_relay_keys = partial(_get_relay_keys, [n_keys for n_keys, _ in shapes])
        responses_df = lookup_block_keys(
            relays_df,
            tables,
            extract_relay_keys,
            _split_relay_responses,
            _MESSAGE_SCHEMA,
            ways,
            hop + 1,
        )
    return (
        blocks.groupBy("block")
        .cogroup(responses_df.groupBy("block"))
        .applyInArrow(gather_responses, schema)
    )


def _serve_lookup_requests(
    grouped_requests: GroupedData, tables: Sequence[PackedTable], ways: int
) -> DataFrame:
    arrow_schema = spark_to_arrow_schema(_MESSAGE_SCHEMA)
    key_widths = [table.n_keys for table in tables]

    def lookup_in_shard(requests: pa.Table, shard: pa.Table) -> pa.Table:
        if not (len(requests) and len(shard)):
            return arrow_schema.empty_table()
        n_keys = key_widths[shard["table"][0].as_py()]
        keys, values = np.split(unpack(shard["data"][0].as_py()), [n_keys])
        hashes, responses = _hash_keys(keys), []
        for chunk in chunk_by_size(
            requests["data"].to_pylist(), _get_unpacked_size, PLANE_BYTES_PER_BATCH
        ):
            requested, sizes = unpack_parts(chunk)
            requested = _hash_keys(requested)
            indices = np.searchsorted(hashes, requested).clip(max=len(hashes) - 1)
            responses += pack_parts(
                values.take(indices, axis=1) * (hashes[indices] == requested), sizes
            )
        return pa.table(
            [*requests.select(arrow_schema.names[:-1]).columns, responses],
            schema=arrow_schema,
        )

    tagged_dfs = [
        table.shards.withColumn("table", F.lit(i)) for i, table in enumerate(tables)
    ]
    replicated_df = reduce(DataFrame.union, tagged_dfs).withColumn(
        "salt", explode_salts(F.lit(ways))
    )
    return grouped_requests.cogroup(replicated_df.groupBy(*_ROUTING_KEY)).applyInArrow(
        lookup_in_shard, _MESSAGE_SCHEMA
    )


def _get_relay_keys(key_widths: Sequence[int], relay: tuple) -> list[tuple]:
    """Extract the distinct keys from many blocks' merged requests, which all target one table."""
    _, table, _, requests = relay
    keys, sizes = unpack_parts(request["data"] for request in requests)
    _, first_indices, inverse = np.unique(
        _hash_keys(keys), return_index=True, return_inverse=True
    )
    keys_by_table = [(np.empty((width, 0), np.int64), None) for width in key_widths]
    keys_by_table[table] = keys[:, first_indices], (inverse, sizes)
    return keys_by_table


def _split_relay_responses(relay: tuple, found: list[LookupResult]) -> Iterator[tuple]:
    _, table, address, requests = relay
    _, (inverse, sizes), values = found[table]
    for request, data in zip(requests, pack_parts(values.take(inverse, axis=1), sizes)):
        yield table, address, request["block"], data


def _iter_byte_planes(
    columns: Iterable[np.ndarray], widths: Iterable[int]
) -> Iterator[np.ndarray]:
    """Yield views of each column's significant byte planes, least significant first."""
    for column, width in zip(columns, widths):
        yield from (column.view(np.uint8)[byte::8] for byte in range(width))


def _get_unpacked_size(data: bytes) -> int:
    return zstandard.frame_content_size(memoryview(data)[1 + data[0] :])


def _get_shards_per_address(n_shards: int) -> list[int]:
    """Return the number of shards per address for each hop; this is always 1 on the last hop."""
    n_hops = next(hops for hops in count(1) if MAX_FAN_OUT**hops >= n_shards)
    fan_out = math.ceil(n_shards ** (1 / n_hops))
    return [fan_out**remaining for remaining in reversed(range(n_hops))]


def _hash_keys(keys: np.ndarray) -> np.ndarray:
    """Hash each key to 64 bits. Short keys keep their sort order, which improves compression."""
    return reduce(lambda acc, key: acc * _KEY_BASE + key, keys.astype(np.uint64))


def _partition_keys(
    keys: np.ndarray, n_shards: int, hop: int
) -> tuple[np.ndarray, list[int], np.ndarray]:
    """Return key indices stably sorted by address, the addresses used, and their key counts."""
    shards = (_hash_keys(keys) * _HASH_MULTIPLIER >> 32) * n_shards >> 32
    addresses = shards // _get_shards_per_address(n_shards)[hop]
    # Addresses within a shard range are consecutive, so use small offsets to sort in linear time.
    min_address = int(addresses.min(initial=n_shards))
    offsets = (addresses - min_address).astype(
        np.min_scalar_type(min(n_shards, MAX_FAN_OUT))
    )
    sizes = np.bincount(offsets)
    non_empty = np.flatnonzero(sizes)
    return (
        np.argsort(offsets, kind="stable"),
        (min_address + non_empty).tolist(),
        sizes[non_empty],
    )


def _sum_equal_keys(columns: np.ndarray, n_keys: int, n_summed: int) -> np.ndarray:
    hashes = _hash_keys(columns[:n_keys])
    order = np.argsort(hashes)
    starts = np.flatnonzero(np.append(True, np.diff(hashes[order]) != 0))
    sums = np.add.reduceat(columns[-n_summed:].take(order, axis=1), starts, axis=1)
    return np.vstack([columns[:-n_summed].take(order[starts], axis=1), sums])
