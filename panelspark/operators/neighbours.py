"""Exact and approximate nearest neighbour search by cosine similarity.

Exact search compares all pairs of vector blocks. Approximate search uses an inverted file (IVF)
index: each vector is assigned to the cell of its nearest centroid and probes its few nearest cells.
Centroids are trained on a bounded sample. The number of cells to probe is tuned up front against
the true neighbours of sample queries, found by a full scan, so the vectors are shuffled for only
one search.
"""

import logging
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import ceil, isqrt, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.operators.joins import (
    explode_salts,
    join_lookup,
    salt,
    repartition_across_cores,
)
from panelspark.operators.ranking import top_rows
from panelspark.session import get_task_count
from panelspark.workspace import materialize_with_metrics

log = logging.getLogger(__name__)

# Approximate number of vectors used to train up to `MAX_CELLS` centroids.
SAMPLE_SIZE = 4096
MAX_CELLS = 128
# The index is coarsened until each query needs to probe at most this many cells.
MAX_CELLS_PROBED = 8
KMEANS_ITERATIONS = 10
RECALL_SAMPLE_SIZE = 1024
# Sample recall must exceed the target by this many standard errors.
SAFETY_MARGIN = 3
# Maximum mean similarity lost to missed neighbours, since close neighbours matter most.
MAX_SIMILARITY_LOSS = 0.02
VECTORS_PER_TILE = 16_384
# Sized so that a batch of similarities fits in the CPU cache while it is scanned.
PAIRS_PER_BATCH = 1 << 19

_PEER_SCHEMA = "id string, peer_id string, similarity double"
_ROUNDING_DIGITS = 12


def nearest_by_cosine(
    entries: DataFrame, k: int, block_size: int = 512, recall: float = 0.9
) -> DataFrame:
    """Return approximate top-`k` neighbours per `id`: `place`, `peer_id` and exact `similarity`.

    `entries` holds the non-zero entries of sparse vectors: a string `id`, an integer `dimension`
    from a bounded range, and a `value`. Ties are broken by ID. Cells average at least `block_size`
    vectors and are enlarged until measured recall reaches `recall`. Falls back to exact search if
    that requires probing every cell. Set `recall` to 1 to force exact search.
    """
    if block_size < 2 * (k + 1):
        raise ValueError("a block must have room for twice the wanted peers")
    if not 0 < recall <= 1:
        raise ValueError("recall must be above 0 and at most 1")
    sorted_entries = F.sort_array(F.collect_list(F.struct("dimension", "value"))).alias(
        "entries"
    )
    vectors, (n_vectors,) = materialize_with_metrics(
        entries.groupBy("id")
        .agg(sorted_entries)
        .select("id", "entries.dimension", "entries.value"),
        F.count("*"),
    )
    index = (
        _fit_index(vectors, n_vectors, k, block_size, recall) if recall < 1 else None
    )
    if index is None:
        log.info("comparing all %d vectors exactly", n_vectors)
    assigned_df = (
        _assign_single_cell(vectors, n_vectors)
        if index is None
        else index.place(vectors)
    )
    return _search_tiles(assigned_df, k).select("id", "place", "peer_id", "similarity")


@dataclass(frozen=True)
class _IvfIndex:
    """IVF index with unit-length centroids over `dimensions`. Queries probe `n_asked` cells."""

    dimensions: list[int]
    centres: np.ndarray
    n_asked: int = 1

    def nearest(self, vectors: pa.Table) -> np.ndarray:
        """Rank all cells for each vector, nearest first."""
        dimensions, matrix = _to_normalized_matrix(vectors)
        _, vector_cols, centroid_cols = np.intersect1d(
            dimensions, self.dimensions, return_indices=True
        )
        return _rank_centres_by_similarity(
            matrix[:, vector_cols], self.centres[:, centroid_cols]
        )

    def place(self, vectors: DataFrame) -> DataFrame:
        """Emit each vector as a candidate in its own `cell` and a query (`asks`) per probed cell."""

        def assign_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                cells = self.nearest(pa.table(batch))[:, : self.n_asked]
                yield batch.append_column(
                    "cells", pa.array(cells.tolist(), pa.list_(pa.int32()))
                )

        schema = vectors.withColumn("cells", F.lit(None).cast("array<int>")).schema
        probes_sql = (
            "transform(cells, cell -> named_struct('cell', cell, 'asks', true))"
        )
        assigned_df = vectors.mapInArrow(assign_cells, schema).selectExpr(
            *vectors.columns,
            f"inline(array_append({probes_sql}, named_struct('cell', cells[0], 'asks', false)))",
        )
        tile_counts_df = assigned_df.groupBy("cell").agg(
            F.ceil(F.count_if("asks") / VECTORS_PER_TILE).alias("n_rows"),
            F.ceil(F.count_if(~F.col("asks")) / VECTORS_PER_TILE).alias("n_columns"),
        )
        return join_lookup(
            assigned_df, tile_counts_df.where("n_columns > 0"), ["cell"], ["id"]
        )


class _RecallSample:
    """A fixed sample of query vectors and their true neighbours, used to estimate recall."""

    def __init__(self, vectors: DataFrame, n_vectors: int, k: int):
        sample = _sample(vectors, n_vectors, RECALL_SAMPLE_SIZE, seed=0)

        def search_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _find_top_k_peers(sample, pa.table(batch), k).to_batches()

        pairs = (
            _keep_top_k(vectors.mapInArrow(search_batches, _PEER_SCHEMA), k)
            .toArrow()
            .sort_by("id")
        )
        peer_ids_df = vectors.sparkSession.createDataFrame(
            pa.table({"id": pairs["peer_id"]})
        )
        peers = vectors.join(F.broadcast(peer_ids_df), "id", "left_semi").toArrow()
        self._sample = sample
        self._peers = peers.take(pc.index_in(pairs["peer_id"], peers["id"]))
        self._similarities = np.abs(pairs["similarity"].to_numpy()).reshape(
            len(sample), -1, 1
        )

    def judge(self, index: _IvfIndex) -> tuple[np.ndarray, np.ndarray]:
        """Return a lower confidence bound on recall and the similarity loss per probe count."""
        probe_order = index.nearest(self._sample)
        peer_cells = index.nearest(self._peers)[:, 0].reshape(len(probe_order), -1, 1)
        hits = (peer_cells == probe_order[:, None]).cumsum(axis=2)
        recalls = hits.mean(axis=1)
        similarity_loss = (1 - hits) * self._similarities
        recall_bound = recalls.mean(axis=0) - SAFETY_MARGIN * recalls.std(
            axis=0
        ) / sqrt(len(recalls))
        return recall_bound, similarity_loss.mean(axis=(0, 1))


def _fit_index(
    vectors: DataFrame, n_vectors: int, k: int, block_size: int, recall: float
) -> _IvfIndex | None:
    """Fit the finest index that meets `recall` within the probe limit. None means exact search."""
    n_cells = min(n_vectors // block_size, MAX_CELLS)
    if n_cells < MAX_CELLS_PROBED:
        return None
    recall_sample = _RecallSample(vectors, n_vectors, k)
    dimensions, matrix = _to_normalized_matrix(
        _sample(vectors, n_vectors, SAMPLE_SIZE, seed=1)
    )
    for step in range(n_cells.bit_length() - 1):
        centres = _fit_centres(matrix, n_cells >> step, 2 * (k + 1))
        if len(centres) < 2:
            continue
        recall_bound, similarity_loss = recall_sample.judge(
            _IvfIndex(dimensions, centres)
        )
        meets_target = (
            (recall_bound >= recall) & (similarity_loss <= MAX_SIMILARITY_LOSS)
        )[:-1][:MAX_CELLS_PROBED]
        n_probes = (
            int(meets_target.argmax()) + 1 if meets_target.any() else len(meets_target)
        )
        message = "recall after step %d: at least %.3f in %d of %d cells"
        log.info(message, step + 1, recall_bound[n_probes - 1], n_probes, len(centres))
        if meets_target.any():
            return _IvfIndex(dimensions, centres, n_probes)
    return None


def _sample(vectors: DataFrame, n_vectors: int, size: int, seed: int) -> pa.Table:
    """Sample about `size` vectors, sorted by ID. The result is independent of partitioning."""
    is_sampled = salt([F.lit(seed), "id"], F.lit(n_vectors)) < size
    return vectors.where(is_sampled).toArrow().sort_by("id")


def _fit_centres(matrix: np.ndarray, n_cells: int, min_size: int) -> np.ndarray:
    """Run spherical k-means. Drop clusters below `min_size` so every cell has enough candidates."""
    centres = matrix[np.random.default_rng(0).permutation(len(matrix))[:n_cells]]
    for _ in range(KMEANS_ITERATIONS):
        sums = (
            np.eye(len(centres))[_rank_centres_by_similarity(matrix, centres)[:, 0]].T
            @ matrix
        )
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centres, where=norms > 0)
    sizes = np.bincount(
        _rank_centres_by_similarity(matrix, centres)[:, 0], minlength=len(centres)
    )
    return centres[sizes >= min_size]


def _rank_centres_by_similarity(matrix: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argsort(
        -np.round(matrix @ centres.T, _ROUNDING_DIGITS), axis=1, kind="stable"
    )


def _assign_single_cell(vectors: DataFrame, n_vectors: int) -> DataFrame:
    """Assign all vectors to one cell, as both queries and candidates, for exact search."""
    n_tasks = get_task_count(vectors.sparkSession)
    n_blocks = F.lit(max(ceil(n_vectors / VECTORS_PER_TILE), isqrt(n_tasks))).cast(
        "long"
    )
    assigned_df = vectors.selectExpr(
        "*", "0 as cell", "explode(array(true, false)) as asks"
    )
    return assigned_df.withColumns({"n_rows": n_blocks, "n_columns": n_blocks})


def _search_tiles(assigned_df: DataFrame, k: int) -> DataFrame:
    """Find the top `k` neighbours in the probed cells.

    Each cell is split into `n_rows` by `n_columns` tiles, each pairing a query block with a
    candidate block. This bounds tile size even when many similar vectors share a cell.
    """
    own_block = salt(["id"], F.expr("if(asks, n_rows, n_columns)"))
    other_block = explode_salts(F.expr("if(asks, n_columns, n_rows)"))
    row = F.expr("if(asks, own, other)")
    column = F.expr("if(asks, other, own)")
    replicated_df = assigned_df.withColumn("own", own_block).withColumn(
        "other", other_block
    )
    replicated_df = replicated_df.withColumns({"row": row, "column": column})

    def search_tile(tile: pa.Table) -> pa.Table:
        return _find_top_k_peers(
            tile.filter(tile["asks"]), tile.filter(pc.invert(tile["asks"])), k
        )

    tile_key = ["cell", "row", "column"]
    tiles_df = repartition_across_cores(
        replicated_df.select(*tile_key, "asks", "id", "dimension", "value"), *tile_key
    )
    return _keep_top_k(
        tiles_df.groupBy(*tile_key).applyInArrow(search_tile, _PEER_SCHEMA), k
    )


def _keep_top_k(candidates_df: DataFrame, k: int) -> DataFrame:
    return top_rows(candidates_df, ["id"], [F.desc("similarity"), "peer_id"], k)


def _find_top_k_peers(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Find the `k + 1` most similar candidates for each query, then drop self-matches."""
    candidates = candidates.sort_by("id")
    (query_dims, query_matrix), (dims, matrix) = _to_normalized_matrix(
        queries
    ), _to_normalized_matrix(candidates)
    _, query_cols, candidate_cols = np.intersect1d(
        query_dims, dims, return_indices=True
    )
    query_matrix = query_matrix[:, query_cols]
    candidates_t = matrix[:, candidate_cols].T
    results = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    batch_size = max(1, PAIRS_PER_BATCH // max(len(candidates), 1))
    for start in range(0, len(queries) if len(candidates) else 0, batch_size):
        query_idx, peer_idx, similarity = _top_n_per_row(
            query_matrix[start : start + batch_size] @ candidates_t, k + 1
        )
        results.append((start + query_idx, peer_idx, similarity))
    query_idx, peer_idx, similarity = map(np.concatenate, zip(*results))
    pairs = {
        "id": queries["id"].take(query_idx),
        "peer_id": candidates["id"].take(peer_idx),
    }
    return pa.table(pairs | {"similarity": similarity}).filter(
        pc.not_equal(*pairs.values())
    )


def _top_n_per_row(
    values: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, column and value of each row's `n` largest entries. Earlier columns win ties.

    Rounding makes equal vectors tie exactly. For small `n`, repeated argmax is far cheaper than
    a selection algorithm, and its cost does not depend on the number of ties.
    """
    remaining = np.round(values, _ROUNDING_DIGITS)
    rows = np.arange(len(values))
    columns, top_values = [], []
    for _ in range(min(n, values.shape[1])):
        columns.append(remaining.argmax(axis=1))
        top_values.append(remaining[rows, columns[-1]])
        remaining[rows, columns[-1]] = -np.inf
    return rows.repeat(len(columns)), np.ravel(columns, "F"), np.ravel(top_values, "F")


def _to_normalized_matrix(vectors: pa.Table) -> tuple[list[int], np.ndarray]:
    """Return the dimensions present and a dense matrix of L2-normalized vectors over them."""
    indices, values = (
        vectors[name].combine_chunks() for name in ("dimension", "value")
    )
    dimensions, column_idx = np.unique(
        indices.flatten().to_numpy(), return_inverse=True
    )
    matrix = np.zeros((len(vectors), len(dimensions)))
    matrix[indices.value_parent_indices().to_numpy(), column_idx] = (
        values.flatten().to_numpy()
    )
    return dimensions.tolist(), matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
