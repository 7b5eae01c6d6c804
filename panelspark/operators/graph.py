"""Connected components and PageRank using iterative joins, with salting for high-degree nodes."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.operators.joins import (
    Lookup,
    explode_salts,
    join_lookup,
    salt,
    get_rows_per_task,
)
from panelspark.workspace import materialize, materialize_table

EDGES_PER_CHUNK = 500_000
ITERATIONS_PER_CHECKPOINT = 5
# Number of packed arcs that fit in the memory of one row, used to scale the per-task row limit.
ARCS_PER_ROW = 10

# A node is identified by its shard and its slot within that shard.
_SLOTS_PER_SHARD = 1 << 16
_ARC_DTYPE = np.dtype([("slot", "<u2"), ("to_slot", "<u2"), ("share", "<f8")])
_CONTRIBUTION_DTYPE = np.dtype([("slot", "<u2"), ("amount", "<f8")])
_TILE_SCHEMA = "shard long, salt long, to_shard long, arcs binary"
_MESSAGE_SCHEMA = "shard long, ways long, gifts binary"


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a `component` label for every `node` that has an edge to another node.

    `edges` has the string columns `src` and `dst`. Each iteration merges every node into its
    neighbour with the lowest hash. This removes a constant fraction of the nodes regardless of
    topology, so even a long chain needs only O(log n) iterations (randomised contraction:
    Bögeholz, Brand and Todor, 2020).
    """
    merge_history: list[Lookup] = []
    labels = edges.selectExpr("src as node", "dst as component").limit(0)
    while not (
        star_edges := materialize_table(
            _find_local_components(edges, len(merge_history))
        )
    ).isEmpty():
        representatives = Lookup.of(
            _choose_representatives(star_edges, len(merge_history))
        )
        merge_history.append(representatives)
        edges = _contract_edges(star_edges, representatives)
    if merge_history:
        labels = merge_history.pop().table.withColumnRenamed("leader", "component")
    for representatives in reversed(merge_history):
        parent_labels = labels.withColumnRenamed("node", "leader")
        labels = join_lookup(
            representatives.table, parent_labels, ["leader"], ["node"], "left"
        ).select("node", F.coalesce("component", "leader").alias("component"))
    return labels


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank for multiple undirected graphs.

    `edges` has `graph`, `src`, `dst` and a positive `weight`. The result has `graph`, `node`,
    `n_edges` and `score`. Each graph's scores sum to 1.

    Nodes are partitioned into shards, and the arcs between two shards are packed into one row (a
    tile). Each iteration shuffles one message of summed contributions per tile. Shards with
    high-degree nodes are salted to split their arcs across tasks.
    """
    edges = materialize(edges)
    arcs = edges.unionByName(
        edges.selectExpr("graph", "dst as src", "src as dst", "weight")
    )
    nodes = Lookup.of(
        arcs.groupBy("graph", F.col("src").alias("node"))
        .agg(F.count("*").alias("n_edges"), F.sum("weight").alias("strength"))
        .withColumn("id", F.monotonically_increasing_id())
    )
    n_nodes, n_arcs = nodes.table.agg(F.count("*"), F.sum("n_edges")).first()
    arcs_per_task = ARCS_PER_ROW * get_rows_per_task(edges)
    # An average shard uses half the per-task limit, so only those with high-degree nodes exceed it.
    shard_size = min(
        _SLOTS_PER_SHARD, 1 + arcs_per_task * n_nodes // (2 * (n_arcs or 1))
    )
    tiles = _build_tiles(edges, nodes, shard_size, arcs_per_task).groupBy(
        "shard", "salt"
    )

    # Scores are scaled by their graph's node count, so the loop does not need that count.
    def initialize_messages(shard_tiles: pa.Table) -> pa.Table:
        return _compute_contributions(shard_tiles, np.ones(shard_size))

    def propagate_scores(shard_tiles: pa.Table, shard_messages: pa.Table) -> pa.Table:
        return _compute_contributions(
            shard_tiles,
            _aggregate_contributions(shard_messages, shard_size, damping)[1],
        )

    def finalize_scores(shard_messages: pa.Table) -> pa.Table:
        slots, shard_scores = _aggregate_contributions(
            shard_messages, shard_size, damping
        )
        return pa.table(
            {
                "id": shard_messages["shard"][0].as_py() * shard_size + slots,
                "score": shard_scores[slots],
            }
        )

    scores = nodes.table.select("id", F.lit(1.0).alias("score"))
    if iterations > 0:
        messages = tiles.applyInArrow(initialize_messages, _MESSAGE_SCHEMA)
        for iteration in range(1, iterations):
            if iteration % ITERATIONS_PER_CHECKPOINT == 0:
                messages = materialize(messages)
            salted_messages = messages.withColumn("salt", explode_salts(F.col("ways")))
            cogrouped = tiles.cogroup(salted_messages.groupBy("shard", "salt"))
            messages = cogrouped.applyInArrow(propagate_scores, _MESSAGE_SCHEMA)
        scores = messages.groupBy("shard").applyInArrow(
            finalize_scores, "id long, score double"
        )

    scored_nodes = nodes.table.join(scores, "id")
    return join_lookup(
        scored_nodes, nodes.table.groupBy("graph").count(), ["graph"], ["id"]
    ).select(
        "graph", "node", "n_edges", (F.col("score") / F.col("count")).alias("score")
    )


def _build_indexed_arcs(edges: DataFrame, nodes: Lookup) -> DataFrame:
    """Expand each edge into two arcs (`id`, `to_id`) with their `share` of the source's score."""
    for endpoint, other_endpoint in (("src", "dst"), ("dst", "src")):
        endpoint_lookup = nodes.select(
            "graph",
            **{endpoint: "node", f"{endpoint}_id": "id", f"{endpoint}_sum": "strength"},
        )
        edges = materialize(
            join_lookup(edges, endpoint_lookup, ["graph", endpoint], [other_endpoint])
        )
    stack_args = "src_id, dst_id, weight / src_sum, dst_id, src_id, weight / dst_sum"
    return edges.selectExpr(f"stack(2, {stack_args}) as (id, to_id, share)")


def _build_tiles(
    edges: DataFrame, nodes: Lookup, shard_size: int, arcs_per_task: int
) -> DataFrame:
    """Pack `arcs` by source shard, salt and target shard. `to_ways` is the target's salt count."""
    shard = F.expr(f"id div {shard_size} as shard")
    n_salts = F.ceil(F.sum("n_edges") / arcs_per_task).alias("ways")
    shards = Lookup.of(nodes.table.groupBy(shard).agg(n_salts))
    arcs = join_lookup(
        _build_indexed_arcs(edges, nodes).select("*", shard),
        shards,
        ["shard"],
        ["to_id"],
    )
    salted_arcs = arcs.select(
        "shard",
        salt(["id", "to_id"], F.col("ways")).alias("salt"),
        F.expr(f"to_id div {shard_size} as to_shard"),
        F.expr(f"int(id % {shard_size}) as slot"),
        F.expr(f"int(to_id % {shard_size}) as to_slot"),
        F.expr("double(share) as share"),
    )
    tiles = salted_arcs.groupBy("shard", "salt").applyInArrow(_pack_arcs, _TILE_SCHEMA)
    target_shards = shards.select(to_shard="shard", to_ways="ways")
    return materialize(
        join_lookup(tiles, target_shards, ["to_shard"], ["shard", "salt"])
    )


def _pack_arcs(arcs: pa.Table) -> pa.Table:
    arcs = arcs.take(
        np.lexsort([arcs[name].to_numpy() for name in ("to_slot", "to_shard")])
    )
    packed = np.rec.fromarrays(
        [arcs[name].to_numpy() for name in _ARC_DTYPE.names], dtype=_ARC_DTYPE
    )
    offsets = _run_starts(arcs["to_shard"].to_numpy())
    tiles = pa.array([tile.tobytes() for tile in np.split(packed, offsets[1:])])
    return (
        arcs.select(["shard", "salt", "to_shard"])
        .take(offsets)
        .append_column("arcs", tiles)
    )


def _compute_contributions(tiles: pa.Table, scores: np.ndarray) -> pa.Table:
    """Build one message per tile with the score contributions summed by target node."""
    messages = []
    for tile in tiles["arcs"].to_pylist():
        arcs = np.frombuffer(tile, _ARC_DTYPE)
        offsets = _run_starts(arcs["to_slot"])
        contributions = np.empty(len(offsets), _CONTRIBUTION_DTYPE)
        contributions["slot"] = arcs["to_slot"][offsets]
        contributions["amount"] = np.add.reduceat(
            arcs["share"] * scores[arcs["slot"]], offsets
        )
        messages.append(contributions.tobytes())
    packed = pa.array(messages, pa.binary())
    return pa.table(
        {"shard": tiles["to_shard"], "ways": tiles["to_ways"], "gifts": packed}
    )


def _aggregate_contributions(
    messages: pa.Table, shard_size: int, damping: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the slots that received contributions and the new scores of all the shard's slots."""
    contributions = np.frombuffer(
        b"".join(messages["gifts"].to_pylist()), _CONTRIBUTION_DTYPE
    )
    slot_totals = np.bincount(
        contributions["slot"], contributions["amount"], shard_size
    )
    return (
        np.flatnonzero(np.bincount(contributions["slot"])),
        1 - damping + damping * slot_totals,
    )


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))


def _choose_representatives(star_edges: DataFrame, seed: int) -> DataFrame:
    """For each node, choose the root with the lowest hash among its local components."""
    min_hash_root = F.min_by("dst", F.struct(F.xxhash64(F.lit(seed), "dst"), "dst"))
    return star_edges.groupBy(F.col("src").alias("node")).agg(
        min_hash_root.alias("leader")
    )


def _contract_edges(edges: DataFrame, representatives: Lookup) -> DataFrame:
    for endpoint, other_endpoint in (("src", "dst"), ("dst", "src")):
        endpoint_lookup = representatives.select(
            **{endpoint: "node", f"{endpoint}_leader": "leader"}
        )
        edges = join_lookup(edges, endpoint_lookup, [endpoint], [other_endpoint])
    endpoints = ("src_leader", "dst_leader")
    canonical_edges = edges.select(
        F.least(*endpoints).alias("src"), F.greatest(*endpoints).alias("dst")
    )
    return canonical_edges.where("src != dst").distinct()


def _find_local_components(edges: DataFrame, seed: int) -> DataFrame:
    """Link each node to the node with the lowest hash in its task-local component.

    Like a map-side combine, this preserves the components and avoids most later iterations.
    """
    hashes = [
        F.xxhash64(F.lit(seed), endpoint).alias(f"{endpoint}_hash")
        for endpoint in ("src", "dst")
    ]
    hashed_edges = edges.where("src != dst").select("src", "dst", *hashes)
    return hashed_edges.mapInArrow(_star_edges_by_chunk, "src string, dst string")


def _star_edges_by_chunk(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk = []
    for batch in batches:
        chunk.append(batch)
        if sum(map(len, chunk)) >= EDGES_PER_CHUNK:
            yield _to_star_edges(pa.Table.from_batches(chunk))
            chunk = []
    if chunk:
        yield _to_star_edges(pa.Table.from_batches(chunk))


def _to_star_edges(edges: pa.Table) -> pa.RecordBatch:
    endpoints = pa.concat_arrays(
        [*edges["src"].chunks, *edges["dst"].chunks]
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    hashes = np.empty(len(endpoints.dictionary), np.int64)
    hashes[codes] = np.concatenate([edges["src_hash"], edges["dst_hash"]])
    hash_order = np.argsort(hashes)
    src, dst = np.split(np.argsort(hash_order)[codes], 2)
    root = np.arange(len(hashes))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    nodes = endpoints.dictionary.take(hash_order)
    return pa.record_batch({"src": nodes, "dst": nodes.take(root)})
