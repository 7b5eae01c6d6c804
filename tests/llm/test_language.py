import math
import re
from collections import Counter, defaultdict
from dataclasses import replace
from functools import reduce

import numpy as np
import pytest

from panelspark.llm import language
from panelspark.llm.language import (
    LanguageSettings,
    identify_languages,
    train_language_model,
)
from panelspark.llm.queries import language_id, read_corpus
from tests.llm.corpus import EDGE_CASE_ROWS, SYLLABLES, documents, generate_text
from tests.support.compare import assert_same_rows, to_tuples

# Synthetic languages. The first two share most of their syllables.
LANGUAGES = {
    "aa": SYLLABLES,
    "ab": [*SYLLABLES[4:], "sch", "ü", "ung", "ei"],
    "ru": "по ст но ов ра ли ко".split(),
}
SETTINGS = LanguageSettings(feature_bits=14, texts_per_language=100, shards=2)


def make_labelled_rows(ids: range, n_words: int) -> list[tuple]:
    labels = {i: list(LANGUAGES)[i % 3] for i in ids}
    return [
        (i, generate_text(i, n_words, LANGUAGES[label]), label)
        for i, label in labels.items()
    ]


@pytest.fixture(scope="module")
def training(spark):
    invalid_rows = [(1, None, "xx"), (2, "123 ...", "xx"), *EDGE_CASE_ROWS]
    return documents(
        spark,
        [
            *make_labelled_rows(range(450), 60),
            *make_labelled_rows(range(3), 60) * 5,
            *invalid_rows,
        ],
    )


@pytest.fixture(scope="module")
def model(training):
    return train_language_model(training, SETTINGS)


def evaluate_predictions(spark, model, rows) -> tuple[np.ndarray, np.ndarray]:
    """Return whether each row's predicted language is correct, and its confidence score."""
    predictions = to_tuples(
        identify_languages(documents(spark, rows).drop("lang"), model).sort("doc_id")
    )
    is_correct = [
        predicted == label
        for (_, predicted, _), (_, _, label) in zip(predictions, rows)
    ]
    return np.array(is_correct), np.array([score for *_, score in predictions])


def test_classifies_unseen_documents_using_full_text(spark, model):
    misleading_text = (
        generate_text(1, 400, LANGUAGES["ru"])
        + " "
        + generate_text(2, 20_000, LANGUAGES["ab"])
    )
    rows = [*make_labelled_rows(range(1000, 1150), 60), (2000, misleading_text, "ab")]
    assert model.languages == ("aa", "ab", "ru")
    assert evaluate_predictions(spark, model, rows)[0].all()


def test_scores_are_calibrated_on_ambiguous_texts(spark, model):
    rows = make_labelled_rows(range(1000, 2500), 2)
    is_correct, scores = evaluate_predictions(spark, model, rows)
    _, high_temp_scores = evaluate_predictions(
        spark, replace(model, temperature=4 * model.temperature), rows
    )
    assert 0.7 < is_correct.mean() < 0.98
    assert (
        abs(scores.mean() - is_correct.mean())
        < 0.04
        < abs(high_temp_scores.mean() - is_correct.mean())
    )


def test_l1_penalty_produces_sparse_model(spark, training, model):
    sparse_model = train_language_model(training, replace(SETTINGS, l1=1.0))
    assert (
        0 < np.count_nonzero(sparse_model.weights) < np.count_nonzero(model.weights) / 4
    )
    assert (
        evaluate_predictions(
            spark, sparse_model, make_labelled_rows(range(1000, 1150), 60)
        )[0].mean()
        > 0.95
    )


def reference_ngram_counts(text: str) -> Counter:
    """Count the hashed character n-grams in the text's words."""
    normalised = (
        " " + " ".join(re.findall("[A-Za-z\x80-\U0010ffff]+", text)).lower() + " "
    )
    ngrams = [
        normalised[i : i + n] for n in (1, 2, 3) for i in range(len(normalised) - n + 1)
    ]
    hashes = [
        reduce(lambda h, c: (h ^ ord(c)) * 0x9E3779B1 % 2**32, ngram, 0)
        for ngram in ngrams
    ]
    return Counter(hash_value >> (32 - SETTINGS.feature_bits) for hash_value in hashes)


def reference_tfidf_vector(text: str, idf: np.ndarray) -> dict[int, float]:
    tfidf = {
        feature: (1 + math.log(n)) * float(idf[feature])
        for feature, n in reference_ngram_counts(text).items()
    }
    l2_norm = math.hypot(*tfidf.values())
    return {feature: value / l2_norm for feature, value in tfidf.items()}


def softmax(logits: list[float]) -> list[float]:
    exp_logits = [math.exp(logit - max(logits)) for logit in logits]
    return [value / sum(exp_logits) for value in exp_logits]


def test_idf_and_scores_match_reference_tfidf(spark, training, model):
    texts = [
        text
        for text, lang in to_tuples(training, ["text", "lang"])
        if lang in LANGUAGES
    ]
    doc_freq = Counter(
        feature for text in texts for feature in reference_ngram_counts(text)
    )
    idf = [
        math.log((1 + len(texts)) / (1 + doc_freq[feature])) + 1
        for feature in range(len(model.idf))
    ]
    assert np.allclose(model.idf, idf)

    rows = make_labelled_rows(range(2000, 2030), 2)
    predictions = sorted(to_tuples(identify_languages(documents(spark, rows), model)))
    for (_, text, _), (_, lang, score) in zip(rows, predictions, strict=True):
        logits = sum(
            value * model.weights[feature]
            for feature, value in reference_tfidf_vector(text, idf).items()
        )
        expected = max(zip(softmax(list(logits / model.temperature)), model.languages))
        assert (score, lang) == (pytest.approx(expected[0], abs=1e-4), expected[1])


def test_optimiser_matches_published_ftrl_update(model):
    rows = make_labelled_rows(range(12), 6)
    settings = model.settings
    labels = [model.languages.index(lang) for *_, lang in rows]
    z, n = defaultdict(float), defaultdict(float)

    def compute_weight(key: tuple) -> float:
        thresholded = math.copysign(max(abs(z[key]) - settings.l1, 0), z[key])
        return -thresholded / (
            (settings.beta + math.sqrt(n[key])) / settings.alpha + settings.l2
        )

    for (_, text, _), label in list(zip(rows, labels)) * settings.epochs:
        x = reference_tfidf_vector(text, model.idf)
        probs = softmax(
            [
                sum(compute_weight((feature, k)) * x[feature] for feature in x)
                for k in range(3)
            ]
        )
        for key in [(feature, k) for feature in x for k in range(3)]:
            gradient = (probs[key[1]] - (key[1] == label)) * x[key[0]]
            sigma = (
                math.sqrt(n[key] + gradient**2) - math.sqrt(n[key])
            ) / settings.alpha
            z[key], n[key] = (
                z[key] + gradient - sigma * compute_weight(key),
                n[key] + gradient**2,
            )

    states = language._train_ftrl_shard(
        labels, [row[1].encode() for row in rows], model
    )
    actual = {(feature, k): value for feature, k, value, _ in states}
    assert actual == pytest.approx(
        {key: z[key] for key in z if abs(z[key]) > settings.l1}, abs=1e-4
    )


def test_ties_resolve_to_first_label(spark, model):
    zero_weight_model = replace(model, weights=np.zeros_like(model.weights))
    result_df = identify_languages(documents(spark, [(1, "по")]), zero_weight_model)
    assert_same_rows(result_df, [(1, "aa", 1 / 3)])


def test_training_is_independent_of_partitioning(training, model):
    retrained = train_language_model(training.repartition(5), SETTINGS)
    assert (
        retrained.weights == pytest.approx(model.weights)
        and retrained.temperature == model.temperature
    )


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [*EDGE_CASE_ROWS, (1, "12 + 3 = 15 😀")]
    predictions = to_tuples(identify_languages(documents(spark, rows), model))
    assert len(predictions) == len(rows) and all(
        0 <= score <= 1 for *_, score in predictions
    )
    undetermined = [
        (doc_id, score) for doc_id, label, score in predictions if label == "und"
    ]
    assert_same_rows(
        undetermined, [(doc_id, 0.0) for doc_id in (1, 900, 901, 902, None)]
    )


def test_handles_minimal_inputs_and_enforces_max_languages(spark, training):
    docs = documents(spark, [(1, "a")])
    empty_model = train_language_model(docs.limit(0), SETTINGS)
    assert to_tuples(identify_languages(docs, empty_model)) == [(1, "und", 0.0)]
    single_doc_model = train_language_model(
        documents(spark, make_labelled_rows(range(1), 5)), SETTINGS
    )
    assert to_tuples(identify_languages(docs, single_doc_model)) == [(1, "aa", 1.0)]
    assert identify_languages(docs.limit(0), single_doc_model).isEmpty()
    with pytest.raises(ValueError, match="max_languages"):
        train_language_model(training, replace(SETTINGS, max_languages=2))


def test_held_out_accuracy_on_sample_documents(spark, data_dir):
    result_df = language_id(spark, data_dir).join(
        read_corpus(spark, data_dir), "doc_id"
    )
    is_correct = to_tuples(result_df.where("held_out").selectExpr("lang = lang_pred"))
    assert len(is_correct) > 200 and np.mean(is_correct) > 0.98


def test_duplicates_do_not_skew_training_sample(spark):
    syllables_by_lang = {
        "flooded": "ka ku mi so".split(),
        "plain": "ver ung sch ein".split(),
    }
    rows = [
        (n, generate_text(n, 30, syllables), lang)
        for lang, syllables in syllables_by_lang.items()
        for n in range(20)
    ]
    duplicates = [(100 + n, *rows[0][1:]) for n in range(20_000)]
    settings = LanguageSettings(texts_per_language=20)
    model = train_language_model(documents(spark, rows + duplicates), settings)
    unseen_rows = [
        (n, generate_text(50 + n, 30, syllables))
        for n, syllables in enumerate(syllables_by_lang.values())
    ]
    predictions = sorted(
        to_tuples(identify_languages(documents(spark, unseen_rows), model))
    )
    assert [(lang, score > 0.9) for _, lang, score in predictions] == [
        ("flooded", True),
        ("plain", True),
    ]
