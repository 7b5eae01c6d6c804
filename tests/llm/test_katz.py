import zlib
from collections import Counter, defaultdict
from functools import cache
from math import ceil, log10

import numpy as np
import pytest

from panelspark.llm import katz, packed
from panelspark.llm.katz import KatzModel, score_documents, train_katz_model
from panelspark.llm.packed import pack, pack_parts, scatter, unpack, unpack_parts
from panelspark.llm.queries import lm_scoring
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support.compare import assert_same_rows, to_tuples

START, END = b"<start> ", b"<end> "


def tokenize(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), END]


def extract_ngrams(text: str | None, n: int) -> list[tuple]:
    padded = [START] * (n - 1) + tokenize(text)
    return list(zip(*[padded[i:] for i in range(n)]))


def build_reference_model(texts):
    """Return a function computing P(word | context) directly from the Katz backoff formulas."""

    @cache
    def discounted_probs(n: int) -> dict[tuple, dict[bytes, float]]:
        counts = Counter(ngram for text in texts for ngram in extract_ngrams(text, n))
        count_of_counts = Counter(counts.values())
        by_context = defaultdict(dict)

        def apply_discount(c: int) -> float:
            if c > 5 or count_of_counts[1] <= 6 * count_of_counts[6]:
                return c
            cutoff_ratio = 6 * count_of_counts[6] / count_of_counts[1]
            discount = (
                (c + 1) * count_of_counts[c + 1] / (c * count_of_counts[c])
                - cutoff_ratio
            ) / (1 - cutoff_ratio)
            return c * discount if 0 < discount < 1 else c

        for (*context, word), count in counts.items():
            by_context[tuple(context)][word] = count
        for context, word_counts in by_context.items():
            total = sum(word_counts.values()) + all(
                apply_discount(count) == count for count in word_counts.values()
            )
            by_context[context] = {
                word: apply_discount(count) / total
                for word, count in word_counts.items()
            }
        return by_context

    @cache
    def backoff_weight(context: tuple) -> float:
        seen_probs = discounted_probs(len(context) + 1)[context]
        if not context:
            return (1 - sum(seen_probs.values())) / (len(seen_probs) + 1)
        return (1 - sum(seen_probs.values())) / (
            1 - sum(probability((*context[1:], w)) for w in seen_probs)
        )

    def probability(ngram: tuple) -> float:
        if not ngram:
            return 1
        seen_probs = discounted_probs(len(ngram))[ngram[:-1]]
        return seen_probs.get(ngram[-1]) or backoff_weight(ngram[:-1]) * probability(
            ngram[1:]
        )

    return probability


@pytest.fixture(scope="module")
def rows():
    """Synthetic texts with a long tail of rare words, each word depending on the previous one."""
    rng = np.random.default_rng(1)
    samples = [rng.zipf(1.5, rng.integers(1, 80)) for _ in range(150)]
    texts = [
        " ".join(f"W{word}" for word in ranks + np.roll(ranks, 1) % 3)
        for ranks in samples
    ]
    return [*enumerate(texts), *[(200, "only ever this")] * 7, *EDGE_CASE_ROWS]


@pytest.mark.parametrize(("order", "fan_out"), [(1, 2), (2, 8), (3, 3), (3, 8)])
def test_scores_match_reference_model(
    spark, rows, tmp_path, monkeypatch, order, fan_out
):
    monkeypatch.setattr(packed, "MAX_FAN_OUT", fan_out)
    monkeypatch.setattr(katz, "TEXT_BYTES_PER_BLOCK", 2000)
    monkeypatch.setattr(katz, "TOKENS_PER_SHARD", 2000)
    train_katz_model(
        documents(spark, rows[30:]), str(tmp_path), order, tokens_per_shard=4000
    )
    scores_df = score_documents(
        documents(spark, rows), KatzModel.open(spark, str(tmp_path))
    )

    probability = build_reference_model([text for _, text in rows[30:]])
    expected = sorted(
        (
            str(doc_id),
            sum(log10(probability(ngram)) for ngram in extract_ngrams(text, order)),
        )
        for doc_id, text in rows
    )
    actual = sorted(
        (str(doc_id), score)
        for doc_id, score in to_tuples(scores_df, ["doc_id", "score"])
    )
    assert actual == [
        (doc_id, pytest.approx(score, rel=1e-4)) for doc_id, score in expected
    ]


def test_stored_weights_normalise_every_context(spark, rows, tmp_path):
    model = train_katz_model(documents(spark, rows), str(tmp_path))
    (ids, counts, totals, backoffs), (contexts, words, bigram_counts) = [
        np.hstack([unpack(data) for _, data in to_tuples(table.shards)])
        for table in model.ngrams()
    ]
    summary, size = model.summary, ids.max() + 1
    unigram_probs = np.bincount(ids, summary.discounted(1, counts) / summary.total)
    assert unigram_probs.sum() + 10 ** (summary.backoff / 2**32) == pytest.approx(
        1, abs=1e-9
    )
    seen_mass = (
        np.bincount(contexts, summary.discounted(2, bigram_counts), size)[ids] / totals
    )
    unseen_mass = 10 ** (backoffs / 2**32) * (
        1 - np.bincount(contexts, unigram_probs[words], size)[ids]
    )
    assert seen_mass + unseen_mass == pytest.approx(1, abs=1e-9)
    assert (unseen_mass > 0).all() and summary.discounted(2, np.array([1])) < 1


def test_query_excludes_held_out_fold_from_training(spark, rows, tmp_path):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    held_out = {
        i for i, _ in rows if i is not None and zlib.crc32(str(i).encode()) % 7 == 2
    }
    counts = Counter(
        token for i, text in rows if i not in held_out for token in tokenize(text)
    )
    total_tokens = counts.total()

    def unigram_baseline(tokens: list[bytes]) -> tuple:
        score = sum(
            log10((counts[token] + 1) / (total_tokens + len(counts) + 1))
            for token in tokens
        )
        return (
            len(tokens),
            sum(token in counts for token in tokens),
            total_tokens,
            score,
        )

    expected = [
        (i, i in held_out, *unigram_baseline(tokenize(text))) for i, text in rows
    ]
    assert_same_rows(lm_scoring(spark, str(tmp_path)).drop("score"), expected)


def test_handles_empty_training_or_scoring_corpus(spark, tmp_path):
    model = train_katz_model(documents(spark, []), str(tmp_path))
    assert to_tuples(score_documents(documents(spark, [(1, "a b")]), model)) == [
        (1, 3, 0, 0, 0, 1)
    ]
    assert score_documents(documents(spark, []), model).isEmpty()


def test_packing_is_lossless():
    columns = np.array([[0, 0, 0], [-1, 2**63 - 1, -(2**63)], [255, 256, 70_000]])
    assert (unpack(pack(columns)) == columns).all()


def test_unpack_parts_handles_mixed_sizes_and_integer_widths():
    narrow = np.arange(12).reshape(2, 6)
    wide = np.array([[2**40, -5], [300, 0]])
    parts = [*pack_parts(narrow, [2, 0, 4]), pack(wide), pack(narrow[:, ::2])]
    columns, sizes = unpack_parts(parts)
    assert sizes == [2, 0, 4, 2, 3]
    assert (columns == np.hstack([narrow, wide, narrow[:, ::2]])).all()


@pytest.mark.parametrize("n_shards", [8, 1000, 6500, 20_000_000])
def test_scatter_limits_fan_out_and_routes_keys_to_correct_shard(n_shards):
    keys, hops = np.arange(400_000)[None], packed._get_shards_per_address(n_shards)
    for hop in range(len(hops)):
        messages = dict(scatter(keys, 1, n_shards, hop))
        assert len(messages) <= packed.MAX_FAN_OUT
        assert sorted(unpack_parts(messages.values())[0][0]) == sorted(keys[0])
        address = max(messages)
        keys = unpack(messages[address])
    per_key_messages = [
        scatter(key[None, None], 1, n_shards, len(hops) - 1) for key in keys[0, :99]
    ]
    assert {shard for ((shard, _),) in per_key_messages} == {
        address
    } and address < n_shards


def test_shuffle_partitions_scale_with_corpus_size(spark, rows, tmp_path, monkeypatch):
    partition_counts = []
    original_save_blobs = katz.save_blobs

    def save_blobs_spy(df, folder: str):
        partition_counts.append(int(spark.conf.get("spark.sql.shuffle.partitions")))
        return original_save_blobs(df, folder)

    monkeypatch.setattr(katz, "save_blobs", save_blobs_spy)
    monkeypatch.setattr(katz, "TOKENS_PER_PARTITION", 500)
    model = train_katz_model(documents(spark, rows[:150]), str(tmp_path), order=1)
    assert (
        set(partition_counts[1:]) == {ceil(model.summary.n_tokens / 500)}
        and partition_counts[1] > partition_counts[0]
    )
    assert int(spark.conf.get("spark.sql.shuffle.partitions")) == partition_counts[0]
