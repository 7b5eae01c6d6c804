"""Near-duplicate detection using SimHash and bit-sliced fingerprint comparison.

Identical fingerprints are deduplicated first. Fingerprints within Hamming distance r match on at
least one of r + 1 disjoint bands of bits, so they are bucketed by each band. Oversized buckets are
split again on bands of the remaining bits, which loses no matching pairs. Each task stores its
buckets as 64 bit planes, so one machine word compares a fingerprint against 64 others.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from panelspark.functions.constants import complex_literal
from panelspark.llm.batches import map_texts
from panelspark.llm.documents import doc_key, join_on_doc_key
from panelspark.operators.graph import connected_components
from panelspark.operators.joins import Lookup, join_lookup, repartition_across_cores
from panelspark.workspace import materialize_table

FINGERPRINT_BITS = 64
PLANES_PER_CHECK = 8
QUERIES_PER_PASS = 1024

_ALL_LANES_MASK = np.uint64(2**FINGERPRINT_BITS - 1)


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash settings. `max_bucket` limits the work per task without affecting the result."""

    shingle_words: int = 3
    radius: int = 2
    seed: int = 42
    max_bucket: int = 16_384


def find_near_duplicates(
    docs: DataFrame, method: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each document's 64-bit `fingerprint` and its group's `component_id` and `group_size`.

    A fingerprint bit is set if it is set in more than half of the shingles' XXH64 hashes, counting
    duplicates. Text is ASCII-lowercased and split on ASCII whitespace. A text shorter than a
    shingle forms a single shingle. Null and empty texts have fingerprint 0, which is matched like
    any other. Groups are the connected components of fingerprints linked at a Hamming distance of
    at most `radius`. A group's id is its smallest `doc_id`, or null if all its ids are null.
    Duplicate rows count towards the group size.

    Empty input returns no rows. Each text is held fully in memory, with one hash per shingle.
    """
    return _assign_duplicate_groups(docs, method).selectExpr(
        "doc_key.doc_id", "fingerprint", "leader.doc_id as component_id", "group_size"
    )


def drop_near_duplicates(
    docs: DataFrame, method: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Deduplicate to the one row with the smallest `doc_id` per group, preserving all columns.

    Null ids sort last. Ties are broken deterministically by row contents.
    """
    duplicates = Lookup.of(
        _assign_duplicate_groups(docs, method)
        .where("group_size > 1")
        .groupBy("doc_key", (F.col("doc_key") == F.col("leader")).alias("leads"))
        .count()
        .where("not leads or count > 1")
    )
    unique_df = join_on_doc_key(docs, duplicates, "left_anti").select("doc.*")
    tied_leaders = duplicates.where(F.col("leads"))
    if tied_leaders.table.isEmpty():
        return unique_df
    canonical_doc = F.min_by("doc", F.col("doc").cast("string")).alias("doc")
    resolved_ties_df = (
        join_on_doc_key(docs, tied_leaders, "left_semi")
        .groupBy("doc_key")
        .agg(canonical_doc)
    )
    return unique_df.union(resolved_ties_df.select("doc.*"))


def link_fingerprints(
    fingerprints: DataFrame, method: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return (`src`, `dst`) edges that connect distinct `fingerprint`s into near-duplicate groups.

    Each task reduces its matching pairs to a spanning forest, which preserves connectivity and
    produces no more edges than bucket entries.
    """
    buckets_df = repartition_across_cores(
        _assign_buckets(fingerprints, method), "mask", "bits"
    )
    sorted_df = buckets_df.sortWithinPartitions("mask", "bits")
    return sorted_df.mapInArrow(
        partial(_link_buckets, method.radius), "src long, dst long"
    )


def _assign_duplicate_groups(docs: DataFrame, method: SimHashConfig) -> DataFrame:
    """Return each row's `doc_key`, `fingerprint`, `group_size` and canonical key (`leader`)."""
    fingerprint = map_texts("text", partial(_compute_fingerprints, method), "long")
    hashed_df = materialize_table(
        docs.select(doc_key(), fingerprint.alias("fingerprint"))
    )
    sort_key = F.struct(F.isnull("doc_key.doc_id").alias("unnamed"), "doc_key")
    distinct_df = materialize_table(
        hashed_df.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("n")
        )
    )

    edges_df = link_fingerprints(distinct_df, method).selectExpr(
        "string(src) src", "string(dst) dst"
    )
    components_df = connected_components(edges_df).selectExpr(
        "bigint(node) as fingerprint", "component"
    )
    duplicates_df = materialize_table(
        distinct_df.join(components_df, "fingerprint", "left")
        .where("n > 1 or component is not null")
        .withColumn("component", F.expr("nvl(bigint(component), fingerprint)"))
    )
    groups_df = duplicates_df.groupBy("component").agg(
        F.min("first")["doc_key"].alias("leader"), F.sum("n").alias("group_size")
    )
    membership_df = join_lookup(
        duplicates_df.drop("first", "n"), groups_df, ["component"], ["fingerprint"]
    )
    return join_lookup(
        hashed_df, membership_df, ["fingerprint"], ["doc_key"], "left"
    ).selectExpr(
        "doc_key",
        "fingerprint",
        "nvl(leader, doc_key) leader",
        "nvl(group_size, 1) group_size",
    )


def _compute_fingerprints(
    method: SimHashConfig, texts: Iterable[bytes]
) -> Iterator[int]:
    seed = method.seed
    for text in texts:
        words = text.lower().split()
        shingles = zip(
            *[words[i:] for i in range(min(method.shingle_words, len(words)))]
        )
        hashes = b"".join(
            [xxh64_digest(shingle, seed) for shingle in map(b" ".join, shingles)]
        )
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(
            -1, FINGERPRINT_BITS
        )
        majority = bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2
        yield int.from_bytes(np.packbits(majority).tobytes(), signed=True)


def _assign_buckets(fingerprints: DataFrame, method: SimHashConfig) -> DataFrame:
    """Assign size-limited buckets, keyed by `mask` and `bits`, that cover every matching pair."""
    max_bucket_size = max(method.max_bucket, 2**method.radius)
    pending_df, masks, completed_dfs = (
        fingerprints.selectExpr("fingerprint", "0L as mask"),
        [0],
        [],
    )
    while True:
        refined_masks = {mask: _refine_mask(mask, method.radius + 1) for mask in masks}
        refined_masks_col = complex_literal(refined_masks, "map<string, array<long>>")[
            F.col("mask").cast("string")
        ]
        entries_df = pending_df.select(
            "fingerprint", F.explode(refined_masks_col).alias("mask")
        )
        if completed_dfs:
            entries_df = entries_df.distinct()
        entries_df = entries_df.withColumn("bits", F.expr("fingerprint & mask"))
        oversized = Lookup.of(
            entries_df.groupBy("mask", "bits")
            .count()
            .where(F.col("count") > max_bucket_size)
        )
        if oversized.table.isEmpty():
            return reduce(DataFrame.unionByName, completed_dfs, entries_df)
        masks = [
            mask for (mask,) in oversized.table.select("mask").distinct().collect()
        ]
        flagged_df = materialize_table(
            join_lookup(
                entries_df, oversized, ["mask", "bits"], ["fingerprint"], "left"
            )
        )
        completed_dfs.append(flagged_df.where("count is null").drop("count"))
        pending_df = flagged_df.where("count is not null")


def _refine_mask(mask: int, n_bands: int) -> list[int]:
    """Extend `mask` with each of `n_bands` disjoint bands of its unset bits, as signed integers."""
    unset_bits = [1 << bit for bit in range(FINGERPRINT_BITS) if not mask >> bit & 1]
    refined_masks = [
        (mask | sum(unset_bits[band::n_bands])) % 2**FINGERPRINT_BITS
        for band in range(n_bands)
    ]
    return np.array(refined_masks, np.uint64).view(np.int64).tolist()


def _link_buckets(
    radius: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges per bucket, buffering a batch's last bucket as it may continue in the next."""
    buffered = np.empty((3, 0), np.int64)
    for batch in batches:
        entries = np.hstack(
            [buffered, [batch[name] for name in ("mask", "bits", "fingerprint")]]
        )
        ends = np.flatnonzero((entries[:2, 1:] != entries[:2, :-1]).any(axis=0)) + 1
        complete, buffered = np.hsplit(entries, [ends.max(initial=0)])
        yield _build_spanning_forest(
            complete[2], np.repeat(ends, np.diff(ends, prepend=0)), radius
        )
    yield _build_spanning_forest(
        buffered[2], np.full(len(buffered[2]), len(buffered[2])), radius
    )


def _build_spanning_forest(
    fingerprints: np.ndarray, bucket_ends: np.ndarray, radius: int
) -> pa.RecordBatch:
    planes = _to_bit_planes(fingerprints)
    root = np.arange(len(fingerprints))
    queries = np.flatnonzero(root + 1 < bucket_ends)
    for start in range(0, len(queries), QUERIES_PER_PASS):
        query_batch = queries[start : start + QUERIES_PER_PASS]
        src, dst = _find_neighbor_pairs(
            planes, fingerprints, query_batch, bucket_ends[query_batch], radius
        )
        while (root[src] != root[dst]).any():
            np.minimum.at(
                root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
            )
            while (root != root[root]).any():
                root = root[root]
    has_edge = fingerprints != fingerprints[root]
    return pa.record_batch(
        {"src": fingerprints[has_edge], "dst": fingerprints[root][has_edge]}
    )


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Build bit planes: word [p, b] holds bit p of the 64 fingerprints in block b, one per lane."""
    bits = _unpack_lanes(
        np.pad(fingerprints, (0, -len(fingerprints) % FINGERPRINT_BITS))
    )
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(
        np.uint64
    )


def _unpack_lanes(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(
        -1, FINGERPRINT_BITS
    )


def _find_neighbor_pairs(
    planes: np.ndarray,
    fingerprints: np.ndarray,
    queries: np.ndarray,
    bucket_ends: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each query index with the later indices in its bucket within Hamming distance `radius`.

    Each query is compared with each block using a vertical counter, with one word per binary digit.
    Each plane's differing bits are added to it, with carries held in a separate word. Counters are
    initialised to overflow once the distance exceeds the radius, and a block is pruned when all
    its lanes have overflowed.
    """
    first_block = (queries + 1) // FINGERPRINT_BITS
    n_blocks = (bucket_ends - 1) // FINGERPRINT_BITS - first_block + 1
    query = np.repeat(queries, n_blocks)
    end = np.repeat(bucket_ends, n_blocks)
    block = np.arange(len(query)) + np.repeat(
        first_block - n_blocks.cumsum() + n_blocks, n_blocks
    )
    n_leading_lanes = np.maximum(query + 1 - block * FINGERPRINT_BITS, 0).astype(
        np.uint64
    )
    n_trailing_lanes = np.maximum((block + 1) * FINGERPRINT_BITS - end, 0).astype(
        np.uint64
    )
    overflow = ~(
        (_ALL_LANES_MASK << n_leading_lanes) & (_ALL_LANES_MASK >> n_trailing_lanes)
    )

    counter = np.zeros((radius.bit_length(), len(query)), np.uint64)
    counter[[digit for digit in range(len(counter)) if not radius >> digit & 1]] = (
        _ALL_LANES_MASK
    )
    for first_plane in range(0, FINGERPRINT_BITS, PLANES_PER_CHECK):
        query_fingerprints = fingerprints[query]
        for plane in range(first_plane, first_plane + PLANES_PER_CHECK):
            carry = planes[plane][block] ^ (-(query_fingerprints >> plane & 1)).view(
                np.uint64
            )
            for digit in counter:
                digit[:], carry = digit ^ carry, digit & carry
            overflow |= carry
        active = overflow != _ALL_LANES_MASK
        query, block, overflow, counter = (
            query[active],
            block[active],
            overflow[active],
            counter[:, active],
        )
    pair, lane = np.nonzero(_unpack_lanes(~overflow))
    return query[pair], block[pair] * FINGERPRINT_BITS + lane
