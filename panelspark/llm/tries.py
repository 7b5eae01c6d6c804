"""Assign collision-free ids to the nodes of a vocabulary's trie without building it in memory.

In sorted order, a word's path follows the previous word's path up to their common prefix and then
continues with new nodes. Each range partition of the sorted vocabulary assigns ids this way in a
single pass. A node shared by two partitions lies on a boundary prefix, the common prefix of the
words on either side of a partition boundary. These few prefixes are numbered first.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import chain, count, groupby, islice, pairwise
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.llm.batches import (
    BATCH_BYTES,
    spark_to_arrow_schema,
    chunk_by_size,
    iter_rows,
    to_record_batch,
)
from panelspark.session import get_task_count
from panelspark.workspace import materialize

WORDS_PER_TASK = 200_000

_NODES_PER_RANGE = 1 << 40


class _TriePrefix(NamedTuple):
    text: str = ""
    path: Sequence[int] = (0,)


def assign_trie_node_ids(
    words: DataFrame, spelling: Column, into: str, n_words: int
) -> DataFrame:
    """Add column `into` with the trie path of each of `n_words` distinct spellings.

    A path lists node ids starting at the root. Two paths have the same id at index i if and only if
    the spellings share their first i code points. A path ends at the last node shared with another
    word. The result is sorted by spelling; if there is no `id` column, one is added that increases
    in that order.
    """
    n_partitions = max(get_task_count(words.sparkSession), n_words // WORDS_PER_TASK)
    keyed = words.select(spelling.alias("_spelling"), "*")
    ordered = keyed.repartitionByRange(n_partitions, "_spelling").sortWithinPartitions(
        "_spelling"
    )
    if "id" not in words.columns:
        ordered = ordered.withColumn("id", F.monotonically_increasing_id())
    partitioned = materialize(
        ordered.select(F.spark_partition_id().alias("_range"), "*")
    )

    # Only two words per partition are collected to the driver.
    bounds = sorted(
        partitioned.groupBy("_range")
        .agg(F.min("_spelling"), F.max("_spelling"))
        .collect()
    )
    prefix_texts = [
        last[: _common_prefix_length(last, first)]
        for (*_, last), (_, first, _) in pairwise(bounds)
    ]
    prefixes = [_TriePrefix(), *_number_boundary_prefixes(prefix_texts), _TriePrefix()]
    borders = {
        range_id: pair for (range_id, *_), pair in zip(bounds, pairwise(prefixes))
    }

    schema = f"{partitioned.drop('_range', '_spelling').schema.toNullable().toDDL()}, {into} array<long>"
    return partitioned.mapInArrow(
        partial(_number_partition, borders, spark_to_arrow_schema(schema)), schema
    )


def _number_boundary_prefixes(texts: Sequence[str]) -> list[_TriePrefix]:
    node_ids = count(1)
    previous = _TriePrefix()
    prefixes = {}
    for text in sorted(set(texts)):
        depth = _common_prefix_length(previous.text, text)
        path = [*previous.path[: depth + 1], *islice(node_ids, len(text) - depth)]
        previous = prefixes[text] = _TriePrefix(text, path)
    return [prefixes[text] for text in texts]


def _number_partition(
    borders: Mapping[int, tuple[_TriePrefix, _TriePrefix]],
    layout: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for range_id, rows in groupby(iter_rows(batches), itemgetter(0)):
        numbered = _number_range(
            rows, (range_id + 1) * _NODES_PER_RANGE, *borders[range_id]
        )
        for chunk in chunk_by_size(
            numbered, lambda row: 256 + 64 * len(row[-1]), BATCH_BYTES
        ):
            yield to_record_batch(chunk, layout)


def _number_range(
    rows: Iterable[tuple], next_id: int, lower: _TriePrefix, upper: _TriePrefix
) -> Iterator[tuple]:
    """Append each row's trie path, using boundary prefixes in place of adjacent ranges' words."""
    path, prev_lcp = list(lower.path), len(lower.text)
    for row, next_row in pairwise(chain(rows, [(None, upper.text)])):
        next_lcp = _common_prefix_length(row[1], next_row[1])
        path = path[: prev_lcp + 1]
        if next_lcp > prev_lcp:
            boundary_lcp = min(_common_prefix_length(row[1], upper.text), next_lcp)
            path += upper.path[prev_lcp + 1 : boundary_lcp + 1]
            n_new = next_lcp + 1 - len(path)
            path += range(next_id, next_id + n_new)
            next_id += n_new
        prev_lcp = next_lcp
        yield *row[2:], path


def _common_prefix_length(a: str, b: str) -> int:
    length = 0
    for char_a, char_b in zip(a, b):
        if char_a != char_b:
            break
        length += 1
    return length
