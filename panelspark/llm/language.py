"""Language identification by sparse multinomial logistic regression on character n-grams.

N-grams are hashed to a fixed number of features and weighted by TF-IDF. Document frequencies cover
every labelled text. The weights are fitted on a bounded sample by follow-the-regularised-leader
(FTRL) with elastic-net penalties (McMahan et al., 2013): each task trains on one shard, and Spark
merges their accumulators. An additional holdout shard is used to calibrate the softmax temperature.
"""

import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions.constants import complex_literal
from panelspark.llm.batches import (
    chunk_by_size,
    map_rows,
    map_texts,
    iter_rows,
    encode_utf8,
)
from panelspark.workspace import materialize_table, temporary_stages

UNDETERMINED = "und"
CHUNK_BYTES = 1 << 17

_LETTER_TRANSLATION_TABLE = bytes(
    code if code > 127 or chr(code).isalpha() else ord(" ") for code in range(256)
)
_HASH_FACTOR = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageSettings:
    """Settings for feature extraction, training sample limits and the optimiser.

    The model has at most `2 ** feature_bits * max_languages` weights, and is fitted on at most
    `texts_per_language` distinct texts per language. Each text is used both in full and as
    excerpts of `excerpt_words` words, so that the model learns to classify short texts.
    """

    max_order: int = 3
    feature_bits: int = 18
    max_languages: int = 256
    texts_per_language: int = 1500
    excerpt_words: tuple[int, ...] = (1, 2, 4, 12)
    shards: int = 4
    epochs: int = 2
    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. `weights` has shape (features, languages) and is mostly zero."""

    settings: LanguageSettings
    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0


class _SparseVectors(NamedTuple):
    """Sparse vectors in CSR format. Text i spans `bounds[i]:bounds[i + 1]`, which is never empty."""

    bounds: np.ndarray
    features: np.ndarray
    values: np.ndarray


def train_language_model(
    docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Train a classifier on rows with a non-null `lang` and at least one letter in `text`.

    Sampling is based on text hashes, so it is independent of partitioning. Texts are deduplicated,
    so duplicates do not use up the sample quota. If no rows qualify, the model has no languages.
    """
    labelled = docs.where(F.isnotnull("lang") & _has_letter()).select("lang", "text")
    n_texts = F.approx_count_distinct("text").alias("n_texts")
    counts_df = labelled.groupBy("lang").agg(F.count("*").alias("n_rows"), n_texts)
    language_stats = counts_df.take(settings.max_languages + 1)
    text_counts = {row.lang: row.n_texts for row in language_stats}
    if len(text_counts) > settings.max_languages:
        raise ValueError(
            f"there are more labels than max_languages ({settings.max_languages})"
        )
    frequencies = _compute_document_frequencies(labelled, settings)
    n_rows = sum(row.n_rows for row in language_stats)
    idf = (np.log((1 + n_rows) / (1 + frequencies)) + 1).astype(np.float32)
    initial_weights = np.zeros((len(idf), len(text_counts)), np.float32)
    model = LanguageModel(settings, tuple(sorted(text_counts)), idf, initial_weights)
    if not text_counts:
        return model
    with temporary_stages(docs.sparkSession):
        sample = materialize_table(_sample(labelled, text_counts, settings))
        model = replace(
            model,
            weights=_fit_weights(sample.where(F.col("shard") < settings.shards), model),
        )
        holdout_df = sample.where(F.col("shard") == settings.shards)
        return replace(model, temperature=_calibrate_temperature(holdout_df, model))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each document's language (`lang_pred`) with a calibrated probability (`score`).

    The full text is the only input. Null texts and texts without letters get `und` with a score of
    0, as do all texts if the model has no languages. Ties go to the label that sorts first.

    Duplicate rows are preserved, and empty input returns no rows. Each text is held in memory in
    full, along with one number per n-gram.
    """
    undetermined = F.struct(
        F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
    )
    top_prediction = map_texts(
        "text", partial(_predict, model), "struct<lang_pred: string, score: double>"
    )
    prediction = F.when(_has_letter(), top_prediction).otherwise(undetermined)
    predictions_df = docs.select(
        "doc_id", (prediction if model.languages else undetermined).alias("verdict")
    )
    return predictions_df.select("doc_id", "verdict.*")


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _compute_document_frequencies(
    labelled: DataFrame, settings: LanguageSettings
) -> np.ndarray:
    n_features = 1 << settings.feature_bits

    def count_partition_features(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        n_texts = np.zeros(n_features, np.int64)
        for vectors in _count_terms((text for (text,) in iter_rows(batches)), settings):
            np.add.at(n_texts, vectors.features, 1)
        seen_features = np.flatnonzero(n_texts)
        yield pa.record_batch({"feature": seen_features, "n": n_texts[seen_features]})

    partial_counts = labelled.select(encode_utf8("text").alias("text")).mapInArrow(
        count_partition_features, "feature long, n long"
    )
    totals = partial_counts.groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    frequencies = np.zeros(n_features)
    frequencies[totals["feature"].to_numpy()] = totals["n"].to_numpy()
    return frequencies


def _sample(
    labelled: DataFrame, text_counts: dict[str, int], settings: LanguageSettings
) -> DataFrame:
    """Sample the texts with the lowest hashes per language and assign them to shards round-robin.

    The last shard is the holdout. `text_counts` holds approximate distinct counts, which are used
    to prefilter each language to about twice the sample limit before sorting.
    """
    limit = settings.texts_per_language
    n_texts = complex_literal(text_counts, "map<string, long>")[F.col("lang")]
    hashed = labelled.withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64("text"), 11) / 2.0**53
    )
    candidates = hashed.where(F.col("draw") * n_texts < 2 * limit).distinct()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text")) - 1
    label = (
        F.array_position(
            complex_literal(sorted(text_counts), "array<string>"), F.col("lang")
        )
        - 1
    )
    return (
        candidates.withColumn("place", rank)
        .where(F.col("place") < limit)
        .withColumn("shard", F.col("place") % (settings.shards + 1))
        .select(
            "shard", "place", label.alias("label"), encode_utf8("text").alias("text")
        )
    )


def _fit_weights(train_df: DataFrame, model: LanguageModel) -> np.ndarray:
    """Fit the weights that minimise the sum of the shards' regularised objectives."""

    def train_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, shard in groupby(rows, itemgetter(0)):
            yield from _train_ftrl_shard(
                *_build_training_examples(shard, model.settings), model
            )

    shards = train_df.repartitionById(model.settings.shards, "shard")
    accumulators = map_rows(
        shards.sortWithinPartitions("shard", "place", "label"),
        train_partition,
        "feature int, label int, z double, root_n double",
    )
    z, sqrt_n = [
        (F.sum(name) / model.settings.shards).alias(name) for name in ("z", "root_n")
    ]
    merged = accumulators.groupBy("feature", "label").agg(z, sqrt_n)
    active = merged.where(F.abs("z") > model.settings.l1)
    feature, label, z, sqrt_n = map(np.array, active.toArrow())
    weights = np.zeros_like(model.weights)
    weights[feature, label] = _compute_ftrl_weights(z, sqrt_n, model.settings)
    return weights


def _build_training_examples(
    rows: Iterable[tuple], settings: LanguageSettings
) -> tuple[list[int], list[bytes]]:
    """Return parallel lists of labels and texts, covering each sampled text and its excerpts."""
    labels, texts = [], []
    for *_, label, text in rows:
        words = text.split()
        starts = {n: zlib.crc32(text, n) % len(words) for n in settings.excerpt_words}
        texts += [
            text,
            *[b" ".join(words[start : start + n]) for n, start in starts.items()],
        ]
        labels += [label] * (1 + len(starts))
    return labels, texts


def _train_ftrl_shard(
    labels: Sequence[int], texts: Sequence[bytes], model: LanguageModel
) -> Iterator[tuple]:
    """Run FTRL-Proximal on one shard and return the accumulators of its nonzero weights."""
    settings = model.settings
    examples = [
        (vectors.features[start:end], vectors.values[start:end])
        for vectors in _compute_tf_idf(texts, model)
        for start, end in zip(vectors.bounds, vectors.bounds[1:])
    ]
    z, sqrt_n = np.zeros((2, *model.weights.shape), np.float32)
    for _ in range(settings.epochs):
        for label, (features, values) in zip(labels, examples):
            old_z, old_sqrt_n = z[features], sqrt_n[features]
            weights = _compute_ftrl_weights(old_z, old_sqrt_n, settings)
            error = np.exp(_log_softmax(values @ weights))
            error[label] -= 1
            gradient = np.outer(values, error)
            sqrt_n[features] = new_sqrt_n = np.sqrt(old_sqrt_n**2 + gradient**2)
            z[features] = (
                old_z + gradient - (new_sqrt_n - old_sqrt_n) / settings.alpha * weights
            )
    active = np.nonzero(np.abs(z) > settings.l1)
    return zip(*[column.tolist() for column in (*active, z[active], sqrt_n[active])])


def _compute_ftrl_weights(
    z: np.ndarray, sqrt_n: np.ndarray, settings: LanguageSettings
) -> np.ndarray:
    soft_thresholded = np.clip(z, -settings.l1, settings.l1) - z
    return soft_thresholded / ((settings.beta + sqrt_n) / settings.alpha + settings.l2)


def _calibrate_temperature(holdout_df: DataFrame, model: LanguageModel) -> float:
    """Grid-search for the temperature that minimises log loss on the holdout set.

    A weak prior around 1 keeps it from collapsing when every holdout text is classified correctly.
    """
    temperatures = np.geomspace(1 / 16, 16, 161)

    def compute_partition_losses(rows: Iterator[tuple]) -> Iterator[tuple]:
        labels, texts = _build_training_examples(rows, model.settings)
        if labels:
            logits = np.vstack(list(_compute_logits(texts, model)))
            label_indices = (range(len(labels)), labels)
            for step, temperature in enumerate(temperatures):
                yield step, -float(
                    _log_softmax(logits / temperature)[label_indices].sum()
                )

    losses = np.log(temperatures) ** 2
    step_losses = (
        map_rows(holdout_df, compute_partition_losses, "step int, loss double")
        .groupBy("step")
        .sum("loss")
    )
    for step, loss in step_losses.collect():
        losses[step] += loss
    return float(temperatures[losses.argmin()])


def _predict(
    model: LanguageModel, texts: Iterable[bytes]
) -> Iterator[tuple[str, float]]:
    for logits in _compute_logits(texts, model):
        probabilities = np.exp(
            _log_softmax(logits.astype(np.float64) / model.temperature)
        )
        for label, probability in zip(
            probabilities.argmax(axis=1), probabilities.max(axis=1)
        ):
            yield model.languages[label], probability


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


def _compute_logits(
    texts: Iterable[bytes], model: LanguageModel
) -> Iterator[np.ndarray]:
    for bounds, features, values in _compute_tf_idf(texts, model):
        yield np.add.reduceat(
            model.weights.take(features, axis=0) * values[:, None], bounds[:-1]
        )


def _compute_tf_idf(
    texts: Iterable[bytes], model: LanguageModel
) -> Iterator[_SparseVectors]:
    """Yield L2-normalised TF-IDF vectors with sublinear term frequency scaling."""
    for bounds, features, counts in _count_terms(texts, model.settings):
        values = (1 + np.log(counts, dtype=np.float32)) * model.idf[features]
        norms = np.sqrt(np.add.reduceat(values**2, bounds[:-1]))
        yield _SparseVectors(
            bounds, features, values / np.repeat(norms, np.diff(bounds))
        )


def _count_terms(
    texts: Iterable[bytes], settings: LanguageSettings
) -> Iterator[_SparseVectors]:
    """Count hashed n-grams one chunk of texts at a time by sorting packed (text, feature) keys."""
    bits = settings.feature_bits
    min_bytes = (CHUNK_BYTES >> (31 - bits)) + 1
    for chunk in chunk_by_size(
        texts, lambda text: max(len(text), min_bytes), CHUNK_BYTES
    ):
        cleaned_texts = (
            b" ".join(text.translate(_LETTER_TRANSLATION_TABLE).split())
            for text in chunk
        )
        padded_texts = [
            f" {cleaned.decode(errors='replace').lower()} " for cleaned in cleaned_texts
        ]
        code_points = np.frombuffer(
            "".join(padded_texts).encode("utf-32-le"), np.uint32
        )
        text_prefixes = np.arange(len(padded_texts) + 1, dtype=np.uint32) << bits
        char_prefixes = np.repeat(text_prefixes[:-1], list(map(len, padded_texts)))
        hashes = np.zeros(len(code_points) + 1, np.uint32)
        keys = []
        for offset in range(settings.max_order):
            hashes = (hashes[:-1] ^ code_points[offset:]) * _HASH_FACTOR
            end_prefixes = char_prefixes[offset:]
            keys.append(
                (end_prefixes | hashes >> (32 - bits))[
                    end_prefixes == char_prefixes[: len(hashes)]
                ]
            )
        unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        features = (unique_keys & ((1 << bits) - 1)).astype(np.intp)
        yield _SparseVectors(
            np.searchsorted(unique_keys, text_prefixes), features, counts
        )
