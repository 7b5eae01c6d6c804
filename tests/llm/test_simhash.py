import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from panelspark.llm.queries import simhash_dedup
from panelspark.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    link_fingerprints,
)
from panelspark.session import temporary_conf
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, table
from tests.support.compare import assert_same_rows, to_tuples


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def brute_force_edges(fingerprints, radius):
    pairs = combinations(fingerprints, 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= radius]


@pytest.fixture(scope="module")
def rows():
    originals = [generate_text(seed, 1500) for seed in range(3)]
    variants = [f"{originals[n % 3]} {generate_text(n, n // 3)}" for n in range(36)]
    return [
        *enumerate([*reversed(variants), originals[0].upper(), "a b", "A  b", "a"], 5),
        *EDGE_CASE_ROWS,
    ]


@pytest.fixture(scope="module")
def groups(rows):
    """Return the rows in each near-duplicate group, computed by brute force."""
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = set(
        reference_components(
            fingerprints, brute_force_edges(set(fingerprints), 2)
        ).values()
    )
    assert any(len(group) > 2 for group in components)
    return [
        [row for row, fingerprint in zip(rows, fingerprints) if fingerprint in group]
        for group in components
    ]


@pytest.mark.parametrize(
    ("radius", "max_bucket"), [(2, 10_000), (2, 100), (1, 10_000), (4, 10_000)]
)
def test_bucketing_and_bit_planes_preserve_connected_components(
    spark, radius, max_bucket
):
    rng = Random(radius)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), n % 6)) for n in range(900)
    ]
    unsigned = {rng.choice(centres) ^ mask for mask in flip_masks}
    unsigned |= {rng.getrandbits(64) for _ in range(100)}
    fingerprints = np.array(list(unsigned), np.uint64).view(np.int64).tolist()

    input_df = table(spark, "value long", zip(fingerprints)).selectExpr(
        "value as fingerprint"
    )
    with temporary_conf(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "90"):
        edges = to_tuples(
            link_fingerprints(
                input_df, SimHashConfig(radius=radius, max_bucket=max_bucket)
            )
        )
    expected = reference_components(
        fingerprints, brute_force_edges(fingerprints, radius)
    )
    assert reference_components(fingerprints, edges) == expected


def test_fingerprints_and_groups_match_brute_force(spark, rows, groups, tmp_path):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (doc_id, f"{reference_fingerprint(text):016x}", min(ids - {None}, default=None))
        for group in groups
        for ids in [{doc_id for doc_id, _ in group}]
        for doc_id, text in group
    ]
    assert_same_rows(simhash_dedup(spark, str(tmp_path)), expected)


def test_deduplication_keeps_one_row_per_group(spark, rows, groups, as_if_large):
    canonical_rows = [
        min(group, key=lambda row: (row[0] is None, row[0])) for group in groups
    ]
    assert_same_rows(
        drop_near_duplicates(documents(spark, rows)),
        to_tuples(documents(spark, canonical_rows)),
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
