"""Train a Katz backoff n-gram model (Katz, 1987) on a full corpus and score documents with it.

    P(word | context) = discount(c) * c / total(context)                if n-gram count c > 0
                      = backoff(context) * P(word | shorter context)    otherwise

Discounts are Good-Turing estimates, and backoff weights redistribute exactly the leftover
probability mass to unseen words. A context with no leftover mass has its total incremented by one.
Leftover unigram mass is spread uniformly over V + 1 unknown words, where V is the vocabulary size.

Nothing is pruned, and only a few counts of counts are collected or broadcast. The model consists of
a vocabulary keyed by 64-bit word hash and one table per order, all partitioned by key.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack
from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest

from panelspark.llm.batches import chunk_by_size, map_rows, save_blobs, encode_utf8
from panelspark.llm.packed import (
    SHARD_SCHEMA,
    LookupResult,
    PackedTable,
    lookup_block_keys,
    map_shards,
    pack,
    scatter,
    sum_by_key,
    unpack,
)
from panelspark.session import temporary_conf
from panelspark.sources.journal import Journal
from panelspark.workspace import materialize_table, scratch_folder

DEFAULT_ORDER = 2
MAX_DISCOUNTED_COUNT = 5
TOKENS_PER_SHARD = 1 << 20
TOKENS_PER_PARTITION = 1 << 22
TEXT_BYTES_PER_BLOCK = 8 << 20

# Fixed-point scales. Integer sums are order-independent, which keeps training deterministic.
_DISCOUNT_ONE = 1 << 16
_MASS_ONE = 1 << 60
_LOG_ONE = 1 << 32
# The start and end markers are whitespace, so they cannot collide with any word.
_START, _END = b" ", b"\n"
_BLOCK_SCHEMA = "doc_ids array<long>, n_tokens long, tokens binary, words binary"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class _ModelMetadata:
    """Model parameters other than the tables. `discounts` has one list per order, indexed by count."""

    n_shards: int
    n_tokens: int
    n_words: int
    total: int
    backoff: int
    discounts: list[list[int]]

    def discounted(self, order: int, counts: np.ndarray) -> np.ndarray:
        return (
            np.take(self.discounts[order - 1], counts, mode="clip")
            / _DISCOUNT_ONE
            * counts
        )


@dataclass(frozen=True)
class KatzModel:
    """A trained Katz backoff model stored in `folder`."""

    spark: SparkSession
    folder: str
    summary: _ModelMetadata

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Self:
        """Load the completed model that `train_katz_model` saved to `folder`."""
        manifest = Journal(spark, f"{folder}/manifest").latest()
        if manifest is None:
            raise FileNotFoundError(f"{folder} holds no finished model")
        return cls(spark, folder, _ModelMetadata(**manifest))

    def vocabulary(self) -> PackedTable:
        """Return the table of word hash to id and count. Ids start at 1; frequent words get low ids."""
        return self._table("vocabulary", 1, 2)

    def ngrams(self) -> list[PackedTable]:
        """Return one table per order, mapping word ids to count and, for contexts, total and log backoff."""
        max_order = len(self.summary.discounts)
        return [
            self._table(f"order-{n}", n, 1 if n == max_order else 3)
            for n in range(1, max_order + 1)
        ]

    def _table(self, name: str, n_keys: int, n_values: int) -> PackedTable:
        shards = self.spark.read.schema(SHARD_SCHEMA).parquet(f"{self.folder}/{name}")
        return PackedTable(shards, self.summary.n_shards, n_keys, n_values)


def train_katz_model(
    docs: DataFrame,
    folder: str,
    order: int = DEFAULT_ORDER,
    tokens_per_shard: int = TOKENS_PER_SHARD,
) -> KatzModel:
    """Count all n-grams up to `order` in the `text` column and save the model to a new folder.

    Text is ASCII-lowercased, split on ASCII whitespace and terminated with an end marker, which is
    the only token of a null or empty text. Initial contexts are padded with start markers. Duplicate
    rows are each counted. Empty input yields a model with an empty vocabulary that scores every
    text as 0.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    spark = docs.sparkSession
    with scratch_folder(spark) as scratch, ExitStack() as conf_stack:
        with scratch_folder(spark) as staging:
            hashed_blocks, n_tokens = _tokenize(docs, f"{staging}/hashed")
            n_shards = max(math.ceil(n_tokens / tokens_per_shard), 8)
            conf_stack.enter_context(_scale_shuffle_partitions(spark, n_tokens))
            vocabulary = _count_words(hashed_blocks, n_shards, f"{folder}/vocabulary")
            blocks = _assign_word_ids(
                hashed_blocks, vocabulary, f"{staging}/ids", f"{scratch}/blocks"
            )

        counts = _build_unigram_table(vocabulary, f"{scratch}/counts-1")
        summary, tables = (
            _build_unigram_metadata(
                _compute_counts_of_counts(counts), n_shards, n_tokens
            ),
            [],
        )
        for n in range(2, order + 1):
            next_order_counts = _count_ngrams(
                blocks, [*tables, counts], summary, f"{scratch}/counts-{n}"
            )
            discounts = _compute_katz_discounts(
                _compute_counts_of_counts(next_order_counts)
            )
            summary = replace(summary, discounts=[*summary.discounts, discounts])
            tables.append(
                _add_backoffs(
                    counts, next_order_counts, summary, f"{folder}/order-{n - 1}"
                )
            )
            counts = _project_counts(next_order_counts)
        save_blobs(counts.shards, f"{folder}/order-{order}")
    Journal(spark, f"{folder}/manifest").append(asdict(summary))
    return KatzModel(spark, folder, summary)


def score_documents(docs: DataFrame, model: KatzModel) -> DataFrame:
    """Compute each document's log10 probability (`score`) and `perplexity` over its `n_tokens`.

    `n_known` counts in-vocabulary tokens. `base_score` is a baseline for comparison: the log10
    probability under a unigram model of the training data with add-one smoothing.

    A null or empty text is scored on its end marker alone. Duplicate rows each get a result, and
    empty input yields no rows. Long texts are never split, so a single task holds one value for
    each token in the text.
    """
    spark, summary = docs.sparkSession, model.summary
    with scratch_folder(spark) as scratch, ExitStack() as conf_stack:
        with scratch_folder(spark) as staging:
            hashed_blocks, n_tokens = _tokenize(docs, f"{staging}/hashed")
            conf_stack.enter_context(
                _scale_shuffle_partitions(spark, max(n_tokens, summary.n_tokens))
            )
            ways = max(round(n_tokens / summary.n_shards / TOKENS_PER_SHARD), 1)
            folders = f"{staging}/ids", f"{scratch}/blocks"
            blocks = _assign_word_ids(hashed_blocks, model.vocabulary(), *folders, ways)
        tables = model.ngrams()
        schema = (
            "doc_id long, n_tokens long, n_known long, base_score double, score double"
        )
        key_fn = partial(_extract_ngrams, len(tables))
        score_fn = partial(_score_block, summary)
        scores = materialize_table(
            lookup_block_keys(blocks, tables, key_fn, score_fn, schema, ways)
        )
    return scores.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


def _scale_shuffle_partitions(
    spark: SparkSession, n_tokens: int
) -> AbstractContextManager[None]:
    """Temporarily raise the shuffle partition count to keep per-task input bounded as the corpus grows."""
    min_partitions = math.ceil(n_tokens / TOKENS_PER_PARTITION)
    return temporary_conf(
        spark,
        _SHUFFLE_PARTITIONS_KEY,
        str(max(min_partitions, int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)))),
    )


def _tokenize(docs: DataFrame, folder: str) -> tuple[DataFrame, int]:
    """Tokenize into blocks of whole documents, where `tokens` indexes the distinct hashes in `words`."""
    texts = docs.select(F.col("doc_id").cast("long"), encode_utf8("text").alias("text"))
    blocks = map_rows(texts, _hash_blocks, _BLOCK_SCHEMA)
    blocks = save_blobs(
        blocks.select(F.monotonically_increasing_id().alias("block"), "*"), folder
    )
    return blocks, blocks.agg(F.sum("n_tokens")).first()[0] or 0


def _hash_blocks(rows: Iterator[tuple]) -> Iterator[tuple]:
    for chunk in chunk_by_size(
        rows, lambda row: 16 + len(row[1]), TEXT_BYTES_PER_BLOCK
    ):
        doc_ids, texts = zip(*chunk)
        word_lists = pc.ascii_split_whitespace(
            pc.ascii_lower(pa.array(texts).view(pa.string()))
        )
        is_word = pc.not_equal(word_lists.values, "")
        encoded = (
            word_lists.values.filter(is_word).view(pa.binary()).dictionary_encode()
        )
        offsets = np.append(0, np.cumsum(np.array(is_word)))[
            word_lists.offsets.to_numpy()
        ]
        tokens = np.insert(
            np.array(encoded.indices) + 2, offsets.repeat(2)[1:-1], [0, 1] * len(texts)
        )
        hashes = b"".join(
            map(xxh3_64_digest, [_START, _END, *encoded.dictionary.to_pylist()])
        )
        words = pack([np.frombuffer(hashes, "<i8")])
        yield doc_ids, len(tokens) - len(texts), pack([tokens]), words


def _count_words(hashed_blocks: DataFrame, n_shards: int, folder: str) -> PackedTable:
    def count_block_words(rows: Iterator[tuple]) -> Iterator[tuple]:
        for tokens, words in rows:
            counts = np.bincount(unpack(tokens)[0])
            counts[0] = 0
            yield from scatter(np.vstack([unpack(words), counts]), 1, n_shards)

    def add_ids(shard: int, columns: np.ndarray) -> list[np.ndarray]:
        hashes, counts = columns
        rank = np.argsort(np.argsort(-counts, kind="stable"))
        return [hashes, rank * n_shards + shard + 1, counts]

    partial_counts = map_rows(
        hashed_blocks.select("tokens", "words"), count_block_words, SHARD_SCHEMA
    )
    summed = sum_by_key(partial_counts, 1, n_shards, finish=add_ids)
    return PackedTable(save_blobs(summed, folder), n_shards, 1, 2)


def _assign_word_ids(
    hashed_blocks: DataFrame,
    vocabulary: PackedTable,
    ids_folder: str,
    folder: str,
    ways: int = 1,
) -> DataFrame:
    """Replace each block's word hashes with vocabulary ids, which take a third of the space."""
    ids = lookup_block_keys(
        hashed_blocks.select("block", "words"),
        [vocabulary],
        lambda block: [(unpack(block[1]), None)],
        lambda block, found: [(block[0], pack(found[0].values[:1]))],
        "block long, words binary",
        ways,
    )
    ids = save_blobs(ids, ids_folder).hint("merge")
    return save_blobs(hashed_blocks.drop("words").join(ids, "block"), folder)


def _build_unigram_table(vocabulary: PackedTable, folder: str) -> PackedTable:
    n_shards = vocabulary.n_shards
    by_id = map_shards(
        vocabulary.shards, lambda _, columns: scatter(columns[1:], 1, n_shards)
    )
    return PackedTable(
        save_blobs(sum_by_key(by_id, 1, n_shards), folder), n_shards, 1, 1
    )


def _count_ngrams(
    blocks: DataFrame,
    lower_orders: Sequence[PackedTable],
    summary: _ModelMetadata,
    folder: str,
) -> PackedTable:
    """Count the next order's n-grams. Values are suffix count, suffix context total and n-gram count."""
    order = len(lower_orders) + 1

    def count_block_ngrams(block: tuple, found: list[LookupResult]) -> Iterator[tuple]:
        is_token, prev_positions = _get_token_positions(block)
        keys, inverse = _extend(found[-1][:2], found[0][:2], prev_positions)
        counts = np.bincount(inverse[is_token], minlength=keys.shape[1])
        sample_positions = np.empty(len(counts), np.intp)
        sample_positions[inverse] = np.arange(len(inverse))
        suffix_count = found[-1].values[0][found[-1].which[sample_positions]]
        suffix_total, _ = _get_context_stats(
            summary, found[:-1], prev_positions[sample_positions]
        )
        columns = np.vstack(
            [keys, suffix_count, np.broadcast_to(suffix_total, len(counts)), counts]
        )
        return scatter(columns.compress(counts > 0, axis=1), order, summary.n_shards)

    partial_counts = lookup_block_keys(
        blocks,
        lower_orders,
        partial(_extract_ngrams, order - 1),
        count_block_ngrams,
        SHARD_SCHEMA,
    )
    summed = save_blobs(sum_by_key(partial_counts, order, summary.n_shards), folder)
    return PackedTable(summed, summary.n_shards, order, 3)


def _project_counts(table: PackedTable) -> PackedTable:
    column_indices = [*range(table.n_keys), -1]
    shards = map_shards(
        table.shards, lambda shard, columns: [(shard, pack(columns[column_indices]))]
    )
    return replace(table, shards=shards, n_values=1)


def _compute_counts_of_counts(table: PackedTable) -> list[int]:
    """Count the n-grams that occur 0, 1, 2... times. The last bucket includes all higher counts."""
    last_bucket = MAX_DISCOUNTED_COUNT + 2

    def build_histogram(_: int, columns: np.ndarray) -> Iterator[tuple]:
        return enumerate(np.bincount(columns[-1].clip(max=last_bucket)).tolist())

    histogram_df = (
        map_shards(table.shards, build_histogram, "times int, n long")
        .groupBy("times")
        .sum("n")
    )
    histogram = dict(histogram_df.collect())
    return [histogram.get(count, 0) for count in range(last_bucket + 1)]


def _compute_katz_discounts(n: Sequence[int]) -> list[int]:
    """Compute the Katz discount for each count. Counts without a valid estimate are not discounted."""
    discounts = [_DISCOUNT_ONE] * (MAX_DISCOUNTED_COUNT + 2)
    cutoff_term = (MAX_DISCOUNTED_COUNT + 1) * n[MAX_DISCOUNTED_COUNT + 1]
    for count in range(1, MAX_DISCOUNTED_COUNT + 1):
        if n[count] and n[1] > cutoff_term:
            good_turing = (count + 1) * n[count + 1] / (count * n[count])
            discount = round(
                (good_turing * n[1] - cutoff_term)
                / (n[1] - cutoff_term)
                * _DISCOUNT_ONE
            )
            if 0 < discount < _DISCOUNT_ONE:
                discounts[count] = discount
    return discounts


def _build_unigram_metadata(
    n: Sequence[int], n_shards: int, n_tokens: int
) -> _ModelMetadata:
    discounts = _compute_katz_discounts(n)
    leftover_mass = sum(
        n[count] * count * (_DISCOUNT_ONE - d) for count, d in enumerate(discounts)
    )
    total, backoff = _compute_backoff(*np.array([n_tokens, leftover_mass, 0]))
    return _ModelMetadata(
        n_shards, n_tokens, sum(n[1:]), int(total), int(backoff), [discounts]
    )


def _add_backoffs(
    counts: PackedTable,
    next_order_counts: PackedTable,
    summary: _ModelMetadata,
    folder: str,
) -> PackedTable:
    """Add each n-gram's context total and log backoff, aggregated from the next order's counts."""
    order, n_shards = counts.n_keys, counts.n_shards

    def emit_counts(_: int, columns: np.ndarray) -> Iterator[tuple]:
        return scatter(np.pad(columns, ((0, 3), (0, 0))), order, n_shards)

    def emit_context_sums(_: int, columns: np.ndarray) -> Iterator[tuple]:
        contexts, (suffix_count, suffix_total, count) = columns[:order], columns[-3:]
        leftover_mass = count * (
            _DISCOUNT_ONE - np.take(summary.discounts[order], count, mode="clip")
        )
        lower_mass = (
            summary.discounted(order, suffix_count) / suffix_total * _MASS_ONE
        ).astype(np.int64)
        starts = np.flatnonzero(np.append(True, np.diff(contexts).any(axis=0)))
        sums = np.add.reduceat(
            [np.zeros_like(count), count, leftover_mass, lower_mass], starts, axis=1
        )
        return scatter(np.vstack([contexts[:, starts], sums]), order, n_shards)

    def finalize_shard(_: int, columns: np.ndarray) -> list[np.ndarray]:
        return [*columns[:-3], *_compute_backoff(*columns[-3:])]

    partial_sums = map_shards(counts.shards, emit_counts).union(
        map_shards(next_order_counts.shards, emit_context_sums)
    )
    summed = sum_by_key(
        partial_sums, order, n_shards, n_summed=4, finish=finalize_shard
    )
    return PackedTable(save_blobs(summed, folder), n_shards, order, 3)


def _compute_backoff(
    total: np.ndarray, leftover_mass: np.ndarray, lower_mass: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute a context's total and log backoff, given the lower-order mass of the words seen after it."""
    total = total + (leftover_mass == 0)
    leftover_mass = np.where(leftover_mass == 0, _DISCOUNT_ONE, leftover_mass)
    weight = (
        leftover_mass
        / _DISCOUNT_ONE
        / total
        / (np.maximum(_MASS_ONE - lower_mass, 1) / _MASS_ONE)
    )
    return total, np.rint(np.log10(weight) * _LOG_ONE).astype(np.int64)


def _get_token_positions(block: tuple) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask excluding start markers, and each position's predecessor (itself for a start marker)."""
    *_, tokens, _ = block
    is_token = unpack(tokens)[0] != 0
    return is_token, np.arange(len(is_token)) - is_token


def _extract_ngrams(order: int, block: tuple) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each n up to `order`, return the distinct n-grams and the index of the one ending at each position."""
    *_, tokens, words = block
    ids, inverse = np.unique(unpack(words)[0], return_inverse=True)
    ngrams = [(ids[None], inverse[unpack(tokens)[0]])]
    while len(ngrams) < order:
        ngrams.append(_extend(ngrams[-1], ngrams[0], _get_token_positions(block)[1]))
    return ngrams


def _extend(
    prefixes: tuple, words: tuple, prev_positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    (prefix_keys, prefix_inverse), ((ids,), word_inverse) = prefixes, words
    pairs, inverse = np.unique(
        prefix_inverse[prev_positions] * len(ids) + word_inverse, return_inverse=True
    )
    prefix_indices, word_indices = np.divmod(pairs, len(ids))
    return (
        np.vstack([prefix_keys.take(prefix_indices, axis=1), ids[word_indices]]),
        inverse,
    )


def _get_context_stats(
    summary: _ModelMetadata, found: Sequence[LookupResult], positions: np.ndarray
) -> Sequence:
    """Return the total and log backoff of the highest-order n-grams in `found` ending at `positions`."""
    if not found:
        return summary.total, summary.backoff
    return found[-1].values[1:].take(found[-1].which[positions], axis=1)


def _compute_log_probability(
    summary: _ModelMetadata, found: Sequence[LookupResult], positions: np.ndarray
) -> np.ndarray:
    """Compute the log10 probability of the tokens at `positions` using recursive Katz backoff."""
    if not found:
        return np.full(len(positions), -math.log10(summary.n_words + 1))
    count = found[-1].values[0][found[-1].which[positions]]
    total, backoff = (
        np.broadcast_to(v, len(positions))
        for v in _get_context_stats(summary, found[:-1], positions - 1)
    )
    seen, result = count > 0, backoff / _LOG_ONE
    result[seen] = np.log10(summary.discounted(len(found), count[seen]) / total[seen])
    result[~seen] += _compute_log_probability(summary, found[:-1], positions[~seen])
    return result


def _score_block(
    summary: _ModelMetadata, block: tuple, found: list[LookupResult]
) -> Iterator[tuple]:
    _, doc_ids, *_ = block
    is_token, _ = _get_token_positions(block)
    positions = np.flatnonzero(is_token)
    doc_starts = np.flatnonzero(~is_token) - np.arange(len(doc_ids))
    count = found[0].values[0][found[0].which[positions]]
    base_scores = np.log10((count + 1) / (summary.n_tokens + summary.n_words + 1))
    token_metrics = (
        count.clip(max=1),
        base_scores,
        _compute_log_probability(summary, found, positions),
    )
    sums = [np.add.reduceat(values, doc_starts).tolist() for values in token_metrics]
    return zip(doc_ids, np.diff(doc_starts, append=len(positions)).tolist(), *sums)
