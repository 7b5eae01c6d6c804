import re
from random import Random
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from panelspark.llm.decontamination import (
    BenchmarkIndex,
    drop_contaminated,
    find_contamination,
)
from panelspark.llm.queries import benchmark_decontamination
from panelspark.operators.joins import join_lookup
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    run_reference_query,
    table,
)
from tests.support.compare import assert_same_rows, to_tuples


def items(spark, rows):
    return table(spark, "item_id long, text string", rows)


def split_words(text: str | None) -> tuple[str, ...]:
    lowered = (text or "").encode().lower().decode()
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def brute_force_contamination(docs, benchmark, window):
    item_ids_by_ngram = {}
    for item_id, text in benchmark:
        words = split_words(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram.setdefault(words[start : start + window], set()).add(
                item_id
            )
    for doc_id, text in docs:
        words = split_words(text)
        hit_positions = set()
        matched_item_ids = set()
        for width in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - width + 1):
                if item_ids := item_ids_by_ngram.get(words[start : start + width]):
                    hit_positions.update(range(start, start + width))
                    matched_item_ids |= item_ids - {None}
        yield doc_id, len(words), len(hit_positions), sorted(matched_item_ids)


@pytest.fixture(scope="module")
def overlapping():
    """Documents and benchmark items whose tiny vocabulary causes hash ties and near matches."""
    rng = Random(1)

    def random_text(n_words: int, vocabulary: str = "a b") -> str:
        return " ".join(rng.choices(vocabulary.split(), k=n_words))

    benchmark = [(item_id, random_text(rng.randint(10, 25))) for item_id in range(6)]
    benchmark += [(10 + n, random_text(n, "a b c d e")) for n in (3, 4, 5, 7, 9)]
    benchmark += [(30, "a " * 15), (31, "One"), (32, None), (33, "...")]
    benchmark += [(None, "É ünï"), (0, "c c")]
    docs = [
        (doc_id, random_text(rng.randint(0, 60), "a b A, B.")) for doc_id in range(100)
    ]
    docs += [(doc_id, random_text(300, "a b c d e")) for doc_id in range(100, 120)]
    docs += [(200 + i, text) for i, (_, text) in enumerate(benchmark)]
    return [*docs, *EDGE_CASE_ROWS], [
        *benchmark,
        benchmark[0],
        (40, generate_text(904, 30)),
    ]


@pytest.mark.parametrize(
    ("window", "gram", "shortest"), [(10, 5, 10), (10, 5, 0), (6, 6, 5)]
)
def test_hits_match_brute_force(spark, overlapping, window, gram, shortest):
    docs, benchmark = overlapping
    benchmark = [item for item in benchmark if len(split_words(item[1])) >= shortest]
    result_df = find_contamination(
        documents(spark, docs), items(spark, benchmark), window, gram
    )
    assert_same_rows(
        result_df.drop("spans"), brute_force_contamination(docs, benchmark, window)
    )


def test_drop_contaminated_matches_brute_force_without_broadcast(
    spark, overlapping, as_if_large
):
    rows, benchmark = overlapping
    clean_rows = [
        row
        for row, result in zip(rows, brute_force_contamination(rows, benchmark, 10))
        if not result[2]
    ]
    clean_df = drop_contaminated(documents(spark, rows), items(spark, benchmark))
    assert_same_rows(clean_df, to_tuples(documents(spark, clean_rows)))


def test_large_benchmark_fingerprint_join_excludes_document_text(
    spark, overlapping, as_if_large
):
    rows, benchmark = overlapping
    with patch(
        "panelspark.llm.decontamination.join_lookup", wraps=join_lookup
    ) as join_spy:
        result_df = find_contamination(documents(spark, rows), items(spark, benchmark))
    assert_same_rows(
        result_df.drop("spans"), brute_force_contamination(rows, benchmark, 10)
    )
    (probe_df,) = [
        call.args[0]
        for call in join_spy.call_args_list
        if call.args[2] == ["fingerprint"]
    ]
    assert "string" not in probe_df.schema.simpleString()


def test_items_sharing_a_passage_do_not_cause_join_fan_out(spark):
    prompt = " ".join(f"w{i}" for i in range(30))
    docs = documents(
        spark, [(n, f"{prompt} {generate_text(n, 20)}") for n in range(50)]
    )
    benchmark = items(
        spark, [(n, f"{prompt} q{n} {generate_text(-n, 5)}") for n in range(100, 1100)]
    )
    small_index_hits, large_index_hits = (
        BenchmarkIndex.of(benchmark.where(f"item_id < {end}")).search(docs)
        for end in (110, 1100)
    )
    has_item_class = "item_class is not null"
    assert (
        small_index_hits.where(has_item_class).count()
        == large_index_hits.where(has_item_class).count()
        == 50 * 21
    )
    assert large_index_hits.count() <= 50 * (1 + 30 - 4)
    counts_df = find_contamination(
        docs, benchmark, about_items={"n": F.size("item_ids")}
    )
    assert set(to_tuples(counts_df, ["n_hit", "n"])) == {(30, 1000)}


def test_spans_cover_full_passages_without_python_udfs(spark, capsys):
    item_words = [f"w{i}" for i in range(40)]
    text = " ".join(
        ["x", *item_words[3:30], "y", *item_words[:9], "z", *item_words[30:]]
    )
    result_df = find_contamination(
        documents(spark, [(1, text)]), items(spark, [(7, " ".join(item_words))])
    )
    spans = [{"start": 1, "end": 28}, {"start": 39, "end": 49}]
    assert to_tuples(result_df) == [(1, 49, 37, [7], spans)]
    result_df.explain()
    assert not re.search(
        "Python|InArrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_handles_empty_documents_or_benchmark(spark):
    docs = documents(spark, EDGE_CASE_ROWS[:3])
    benchmark = items(spark, [(1, "a")])
    assert find_contamination(docs.limit(0), benchmark).isEmpty()
    assert_same_rows(drop_contaminated(docs, benchmark.limit(0)), to_tuples(docs))


def test_query_matches_reference_sql(spark, data_dir):
    expected = run_reference_query("benchmark_decontamination", data_dir)
    assert_same_rows(benchmark_decontamination(spark, data_dir), expected)
    assert any(contaminated for *_, contaminated in expected)
