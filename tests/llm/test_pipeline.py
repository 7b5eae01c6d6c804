from collections import Counter
from contextlib import nullcontext
from itertools import accumulate

import pytest

import corpus_pipeline
from panelspark.llm.queries import VECTORED_IO_KEY, prepare_session
from panelspark.session import temporary_conf
from panelspark.workspace import materialize_table
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, table
from tests.support.compare import to_tuples

PASSAGE = generate_text(77, 12)
CLEAN_ROWS = [
    (doc_id, generate_text(doc_id, 300), "en", f"source{doc_id % 3}")
    for doc_id in range(30)
]
DIRTY_ROWS = [
    (100, "buy now " * 100),
    (101, CLEAN_ROWS[1][1]),
    (102, CLEAN_ROWS[2][1].upper().replace(" ", "  ")),
    (103, f"{generate_text(103, 200)} {PASSAGE} {generate_text(104, 200)}"),
]
ROWS = [*CLEAN_ROWS, *DIRTY_ROWS, *EDGE_CASE_ROWS]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    documents(spark, ROWS).write.parquet(str(folder / "documents.parquet"))
    benchmark_df = table(spark, "item_id long, text string", [(1, PASSAGE)])
    benchmark_df.write.parquet(str(folder / "benchmark.parquet"))
    return str(folder)


def test_each_stage_consumes_previous_stage_output(spark, corpus_dir):
    docs_df, stage_id_counts = documents(spark, ROWS), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, materialize_table(
            stage(spark, docs_df, corpus_dir)
        )
        assert docs_df.dtypes == input_df.dtypes
        stage_id_counts.append(
            Counter(doc_id for (doc_id,) in to_tuples(docs_df, ["doc_id"]))
        )
    filtered, deduplicated, decontaminated, mixed = stage_id_counts
    assert filtered == Counter([*range(30), 101, 102, 103, 903, 904, 904, 904, None])
    assert deduplicated == filtered - Counter([101, 102, 904])
    assert decontaminated == deduplicated - Counter([103])
    assert (
        mixed < decontaminated + decontaminated
        and mixed.total() > 1.4 * decontaminated.total()
    )

    result = corpus_pipeline.run(spark, corpus_dir)
    output_rows = sorted(to_tuples(result, ["start", "n_tokens", "doc_id"]))
    starts, token_counts, doc_ids = zip(*output_rows)
    assert Counter(doc_ids) == mixed and list(starts) == [
        0,
        *accumulate(token_counts[:-1]),
    ]


def test_every_stage_handles_empty_input(spark, corpus_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents(spark, []), corpus_dir).isEmpty()


@pytest.mark.parametrize(
    ("chosen", "expected"),
    [
        (None, "false"),
        (VECTORED_IO_KEY, "true"),
        (f"spark.hadoop.{VECTORED_IO_KEY}", None),
    ],
)
def test_vectored_io_is_disabled_unless_configured(spark, chosen, expected):
    spark.conf.unset(VECTORED_IO_KEY)
    with temporary_conf(spark, chosen, "true") if chosen else nullcontext():
        prepare_session(spark)
        assert spark.conf.get(VECTORED_IO_KEY, None) == expected
