from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from panelspark.operators.clustering import k_means
from panelspark.operators.graph import connected_components, page_rank
from panelspark.operators.neighbours import _top_n_per_row, nearest_by_cosine
from panelspark.operators.similarity import (
    _SetIndex,
    cluster_similar_sets,
    find_similar_pairs,
)
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.traffic import track_shuffle_metrics

JACCARD_THRESHOLD = Fraction(3, 5)


def table(spark, column_names: str, rows):
    return spark.createDataFrame(pa.table(dict(zip(column_names.split(), zip(*rows)))))


def group_nodes_by_label(labels) -> set[frozenset]:
    return {
        frozenset(node for node, node_label in labels if node_label == label)
        for _, label in labels
    }


def reference_components(edges) -> set[frozenset]:
    component_by_node = {}
    for a, b in edges:
        if b not in component_by_node.get(a, ()):
            merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
                b, frozenset([b])
            )
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def test_connected_components_of_long_chain_hub_and_disjoint_pairs(spark, as_if_large):
    edges = [(f"c{i:03}", f"c{i + 1:03}") for i in range(60)]
    edges += [("hub", f"leaf{i}") for i in range(60)]
    edges += [(f"x{i}", f"y{i}") for i in range(5)] * 2 + [("", "x0"), ("hub", "hub")]
    labels = to_tuples(
        connected_components(table(spark, "src dst", edges).repartition(4, "dst"))
    )
    assert len(labels) == len(dict(labels))
    assert group_nodes_by_label(labels) == reference_components(edges)


def test_page_rank_with_split_hubs_matches_power_iteration(spark, as_if_large):
    rng = Random(1)
    pairs = [(0, i) for i in range(1, 12)] + [(i, i + 1) for i in range(1, 15)]
    edges = [(1, str(a), str(b), rng.uniform(0.1, 5)) for a, b in pairs]
    weights = np.zeros((16, 16))
    for _, a, b, weight in edges:
        weights[int(a), int(b)] = weights[int(b), int(a)] = weight
    scores = np.full(16, 1 / 16)
    for _ in range(6):
        scores = 0.15 / 16 + 0.85 * (weights / weights.sum(axis=0)) @ scores

    result_df = page_rank(
        table(spark, "graph src dst weight", [*edges, (2, "0", "1", 3.0)]), 6
    )
    expected = [(1, str(node), score) for node, score in enumerate(scores.tolist())]
    assert_same_rows(
        result_df.drop("n_edges"), [*expected, (2, "0", 0.5), (2, "1", 0.5)]
    )


@pytest.fixture(scope="module")
def sets():
    """Return exact duplicates, near-duplicates, and variable-size random sets sharing one item."""
    rng = Random(2)
    item_sets = [set(range(10))] * 6 + [{0}] * 2
    item_sets += [
        {*rng.sample(range(10), 8), *rng.sample(range(40), 2)} for _ in range(30)
    ]
    item_sets += [{0, *rng.sample(range(12), rng.randint(1, 11))} for _ in range(50)]
    return {(i % 2, f"f{i}"): items for i, items in enumerate(item_sets)}


@pytest.fixture(scope="module")
def members(spark, sets):
    rows = [(*set_key, str(item)) for set_key, items in sets.items() for item in items]
    return table(spark, "scope owner item", rows)


def reference_similar_pairs(sets) -> list[tuple]:
    return [
        (a[0], a[1], b[1], len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
        if a[0] == b[0]
        and len(sets[a] & sets[b]) >= JACCARD_THRESHOLD * len(sets[a] | sets[b])
    ]


def test_similar_pairs_match_brute_force(sets, members, as_if_large):
    assert_same_rows(
        find_similar_pairs(members, JACCARD_THRESHOLD), reference_similar_pairs(sets)
    )


def test_set_clustering_is_exact_when_large_buckets_use_a_representative(sets, members):
    edges = [(a, b) for _, a, b, _, _ in reference_similar_pairs(sets)] + [
        (owner, owner) for _, owner in sets
    ]
    clusters_df = cluster_similar_sets(members, JACCARD_THRESHOLD, crowded=3)
    assert group_nodes_by_label(
        to_tuples(clusters_df, ["owner", "family"])
    ) == reference_components(edges)


def test_near_duplicate_edge_count_scales_roughly_linearly(spark):
    rng, edge_counts = Random(5), []
    holdings = [rng.sample(range(20), 10) for _ in range(2000)]
    for n_funds in (500, 2000):
        rows = [(0, f"f{i}", str(item)) for i in range(n_funds) for item in holdings[i]]
        index = _SetIndex(table(spark, "scope owner item", rows), JACCARD_THRESHOLD)
        edges = to_tuples(index.spanning_links(crowded=64), ["set_a", "set_b"])
        edge_counts.append(len(edges))
    (component,) = reference_components(edges)
    assert len(component) == len(set(map(frozenset, holdings)))
    assert edge_counts[1] < 6 * edge_counts[0]


def test_page_rank_does_not_shuffle_edges_every_iteration(spark):
    weights = np.random.default_rng(2).random((300, 300))
    weights = np.triu(weights * (weights > 0.9), 1)
    src, dst = np.nonzero(weights)
    edges = pa.table(
        {"graph": src * 0, "src": src, "dst": dst, "weight": weights[src, dst]}
    )
    transition_matrix = (weights + weights.T) / (weights + weights.T).sum(axis=0)
    expected = np.ones(300)
    for _ in range(12):
        expected = 0.15 + 0.85 * transition_matrix @ expected
    with track_shuffle_metrics(spark) as short_run_metrics:
        to_tuples(page_rank(spark.createDataFrame(edges), iterations=2))
    with track_shuffle_metrics(spark) as long_run_metrics:
        scores = to_tuples(
            page_rank(spark.createDataFrame(edges), iterations=12), ["node", "score"]
        )
    assert_same_rows(scores, enumerate((expected / 300).tolist()))
    assert long_run_metrics.n_rows - short_run_metrics.n_rows < len(edges)


def make_sparse_vector_df(spark, vectors):
    row_indices, dimensions = np.nonzero(vectors)
    ids = pa.array([f"v{i:03}" for i in range(len(vectors))]).take(row_indices)
    entries = {
        "id": ids,
        "dimension": dimensions,
        "value": vectors[row_indices, dimensions],
    }
    return spark.createDataFrame(pa.table(entries))


def compute_exact_peers(vectors: np.ndarray, k: int) -> set[tuple[int, int]]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    batches = np.array_split(unit_vectors, 1 + len(unit_vectors) // 500)
    top_indices = np.vstack(
        [np.argpartition(-(batch @ unit_vectors.T), k)[:, : k + 1] for batch in batches]
    )
    return {
        (i, peer)
        for i, peers in enumerate(top_indices.tolist())
        for peer in peers
        if peer != i
    }


def collect_peer_pairs(peers_df) -> set[tuple[int, int]]:
    return {
        (int(vector_id[1:]), int(peer_id[1:]))
        for vector_id, peer_id in to_tuples(peers_df, ["id", "peer_id"])
    }


def test_approx_search_meets_recall_with_poorly_separated_neighbours(spark):
    rng = np.random.default_rng(6)
    market = rng.normal(size=120)
    sectors = rng.normal(size=(10, 120))
    vectors = (
        market + sectors[rng.integers(10, size=12_000)] + rng.normal(size=(12_000, 120))
    )
    result = collect_peer_pairs(
        nearest_by_cosine(make_sparse_vector_df(spark, vectors), k=5)
    )
    assert (
        len(result) == 60_000
        and len(result & compute_exact_peers(vectors, 5)) >= 0.9 * 60_000
    )


def test_exact_search_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr("panelspark.operators.neighbours.VECTORS_PER_TILE", 100)
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(700, 40)) * (rng.random((700, 40)) > 0.5)
    result_df = nearest_by_cosine(make_sparse_vector_df(spark, vectors), k=5, recall=1)
    assert collect_peer_pairs(result_df) == compute_exact_peers(vectors, 5)


@pytest.mark.parametrize("width", [1, 5, 6, 97, 400])
@pytest.mark.parametrize("n_levels", [1, 4, 1000])
def test_top_n_per_row_matches_stable_sort(width, n_levels):
    rng = np.random.default_rng(width)
    scores = rng.integers(n_levels, size=(50, width)) / n_levels
    row_indices, col_indices, _ = _top_n_per_row(
        scores + rng.normal(size=scores.shape) * 1e-16, 6
    )
    expected = np.argsort(-scores, axis=1, kind="stable")[:, :6]
    assert list(zip(row_indices, col_indices)) == [
        (i, j) for i, top_cols in enumerate(expected) for j in top_cols
    ]


def test_approx_search_finds_small_clusters_in_large_input(spark, caplog):
    caplog.set_level("INFO", "panelspark")
    rng = np.random.default_rng(4)
    vectors = np.repeat(rng.normal(size=(3000, 120)), 6, axis=0)
    vectors += rng.normal(size=vectors.shape) * 0.7
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    top_similarities = [
        -np.partition(-(batch @ unit_vectors.T), 6)[:, :6]
        for batch in np.split(unit_vectors, 36)
    ]
    exact_mean = (np.vstack(top_similarities).sum(axis=1).mean() - 1) / 5

    result = nearest_by_cosine(make_sparse_vector_df(spark, vectors), k=5).toArrow()

    assert len(result) == 5 * len(unit_vectors)
    assert np.mean(result["similarity"]) > exact_mean - 0.02
    assert "recall after step" in caplog.text and "exactly" not in caplog.text


def test_approx_search_shuffle_bytes_are_bounded(spark):
    vectors = np.random.default_rng(8).normal(size=(2000, 300))
    with track_shuffle_metrics(spark) as shuffle_metrics:
        result = collect_peer_pairs(
            nearest_by_cosine(make_sparse_vector_df(spark, vectors), k=5, block_size=64)
        )
    assert len(result & compute_exact_peers(vectors, 5)) >= 0.9 * 10_000
    assert shuffle_metrics.n_bytes < 16 * vectors.nbytes


def test_search_handles_duplicate_vectors_spanning_multiple_tiles(spark, monkeypatch):
    monkeypatch.setattr("panelspark.operators.neighbours.VECTORS_PER_TILE", 100)
    vectors = (
        np.random.default_rng(9).normal(size=(10, 20)).repeat([320, *[20] * 9], axis=0)
    )
    result = to_tuples(
        nearest_by_cosine(make_sparse_vector_df(spark, vectors), k=5, block_size=12)
    )
    assert (
        len({(vector_id, peer_id) for vector_id, _, peer_id, _ in result})
        == len(result)
        == 2500
    )
    assert [similarity for *_, similarity in result] == pytest.approx([1.0] * 2500)


def test_blocked_search_approximates_exact_neighbours(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(12, 60))[rng.integers(12, size=900)]
    vectors = (vectors + rng.normal(size=vectors.shape)) * (
        rng.random(vectors.shape) > 0.1
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosine = unit_vectors @ unit_vectors.T - 2 * np.eye(len(unit_vectors))

    result = to_tuples(
        nearest_by_cosine(make_sparse_vector_df(spark, vectors), k=5, block_size=40)
    )

    assert (
        len({(vector_id, peer_id) for vector_id, _, peer_id, _ in result})
        == len(result)
        == 5 * len(unit_vectors)
    )
    similarities = [similarity for *_, similarity in result]
    assert similarities == pytest.approx(
        [cosine[int(a[1:]), int(b[1:])] for a, _, b, _ in result]
    )
    assert np.mean(similarities) > np.sort(cosine)[:, -5:].mean() - 0.02


def test_small_input_returns_all_other_vectors_with_ties_broken_by_id(spark):
    vectors = np.array([[1.0, 0], [3, 0], [2, 0], [0, -1]])
    result_df = nearest_by_cosine(make_sparse_vector_df(spark, vectors), k=5).where(
        "id = 'v001'"
    )
    assert to_tuples(result_df.drop("id")) == [
        (1, "v000", 1.0),
        (2, "v002", 1.0),
        (3, "v003", 0.0),
    ]
    assert nearest_by_cosine(make_sparse_vector_df(spark, vectors[:1]), k=5).isEmpty()


@pytest.fixture
def rare_groups(spark):
    """Return one dense cluster of 100,000 points and five distant clusters of two points each."""
    points_df = spark.range(100_010).selectExpr(
        "id", "if(id < 10, id % 5 + 1, 0) as truth"
    )
    return points_df.selectExpr(
        "*", "truth * 1000 + id % 7 / 10 as x", "id % 3 / 10 as y"
    )


def test_k_means_finds_small_distant_clusters_regardless_of_partitioning(rare_groups):
    baseline, coalesced = [
        set(
            to_tuples(
                k_means(points_df, "id", ["x", "y"], 6)
                .select("truth", "cluster_no")
                .distinct()
            )
        )
        for points_df in (rare_groups, rare_groups.coalesce(1))
    ]
    assert (
        baseline == coalesced
        and len(baseline) == len({cluster for _, cluster in baseline}) == 6
    )


def test_k_means_logs_non_convergence(rare_groups, caplog):
    k_means(rare_groups, "id", ["x", "y"], 2, max_iterations=1)
    assert "have not settled" in caplog.text
