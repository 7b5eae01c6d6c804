from collections import Counter
from random import Random

import pytest

from panelspark.functions.constants import create_literal_df
from panelspark.llm import mixing
from panelspark.llm.queries import plan_training_mix, source_mixing
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support.compare import assert_same_rows, to_tuples


@pytest.fixture(scope="module")
def rows():
    """Several small sources and one large enough that its boundary bucket needs refining."""
    rng = Random(1)
    sources = ["hot"] * 12_000 + ["B"] * 40 + ["a"] * 900 + ["é"] * 700 + [None] * 2500
    generated_rows = [
        (i, "w " * rng.randint(0, 20), None, source) for i, source in enumerate(sources)
    ]
    return [
        *generated_rows,
        *[(*row, None, "odd") for row in EDGE_CASE_ROWS],
        (-1, None, None, "wordless"),
    ]


def reference_targets(sizes: dict, budget: float) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights, targets = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        words_per_weight = (budget - sum(targets.values())) / sum(weights.values())
        capped = {
            s: 2.0 * sizes[s]
            for s, weight in weights.items()
            if words_per_weight * weight > 2 * sizes[s]
        }
        if not capped:
            return targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        targets |= capped
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def test_each_source_is_within_half_a_document_of_target(spark, rows, tmp_path):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = to_tuples(source_mixing(spark, str(tmp_path)))
    sizes = Counter()
    max_doc_sizes = Counter()
    sampled_words = Counter()
    for _, text, _, source in rows:
        sizes[source] += len((text or "").encode().split())
    targets = reference_targets(sizes, 1.5 * sizes.total())
    assert targets["B"] == 2 * sizes["B"] and targets["hot"] < 2 * sizes["hot"]

    expected = [
        (i, len((t or "").encode().split()), sizes[s], targets[s])
        for i, t, _, s in rows
    ]
    assert_same_rows([row[:4] for row in actual], expected)
    for _, size, source_size, _, n_words in actual:
        assert n_words in (0, size, 2 * size)
        sampled_words[source_size] += n_words
        max_doc_sizes[source_size] = max(max_doc_sizes[source_size], size)
    for source, size in sizes.items():
        assert (
            abs(sampled_words[size] - targets[source]) <= (max_doc_sizes[size] + 1) / 2
        )


def test_thresholds_match_full_sort_and_smaller_mixes_are_subsets(
    spark, rows, as_if_large
):
    doc_sizes_df = mixing.measure_documents(documents(spark, rows), seed=3)
    weights = create_literal_df(
        spark, [("hot", 3.0), (None, 1.0)], "source string, weight double"
    )
    plan = mixing.plan_mix(doc_sizes_df, weights, [0.1, 0.5, 50], max_epochs=3)
    copies = mixing.count_copies(doc_sizes_df, plan).toArrow().to_pandas()

    for budget in (0.1, 0.5):
        hot_docs = copies.query("source == 'hot' and budget == @budget").sort_values(
            "draw"
        )
        assert hot_docs.copies.is_monotonic_decreasing
        min_error = (hot_docs["size"].cumsum() - hot_docs.target.round()).abs().min()
        assert (
            abs(
                (hot_docs["size"] * hot_docs.copies).sum()
                - round(hot_docs.target.max())
            )
            == min_error
        )
    by_budget = copies.pivot_table("copies", "draw", "budget")
    assert (by_budget[0.1] <= by_budget[0.5]).all()
    capped_mix = copies.query("budget == 50").fillna({"source": "none"})
    assert set(capped_mix.query("source in ('hot', 'none')").copies) == {3}
    assert set(capped_mix.query("source not in ('hot', 'none')").copies) == {0}


def test_mix_replicates_full_rows_regardless_of_partitioning(spark, rows):
    docs = documents(
        spark, [row for n, row in enumerate(rows) if n % 20 == 0 or row[3] == "odd"]
    )
    doc_sizes_df = mixing.measure_documents(docs)
    copies_df = mixing.count_copies(doc_sizes_df, plan_training_mix(doc_sizes_df))
    copies = {
        row[:2]: row[2] for row in to_tuples(copies_df, ["doc_id", "size", "copies"])
    }
    plan = plan_training_mix(mixing.measure_documents(docs.repartition(7)))
    rows_with_size = [
        (row, len((row[1] or "").encode().split())) for row in to_tuples(docs)
    ]
    expected = [
        row for row, size in rows_with_size for _ in range(copies[row[0], size])
    ]
    assert_same_rows(mixing.apply_mix(docs, plan), expected)


def test_corpus_without_words_produces_empty_mix(spark):
    for docs in (documents(spark, []), documents(spark, EDGE_CASE_ROWS[:3])):
        assert mixing.apply_mix(
            docs, plan_training_mix(mixing.measure_documents(docs))
        ).isEmpty()
