import base64
import math
import re
from itertools import pairwise
from random import Random
from string import ascii_lowercase

import zstandard

from panelspark.llm.quality import QualityRules, assess_quality, drop_low_quality
from panelspark.llm.queries import quality_rules, read_corpus
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support.compare import assert_same_rows, to_tuples

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigram_starts = {}
    for start in range(len(words) - 2):
        trigram_starts.setdefault(tuple(words[start : start + 3]), []).append(start)
    repeated = {
        s + i
        for starts in trigram_starts.values()
        if starts[1:]
        for s in starts
        for i in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(repeated),
        len(words) < 50 or 2 * len(repeated) > len(words),
    )


def generate_noise(seed: int, n_words: int) -> str:
    """Generate synthetic words by Base85-encoding random bytes."""
    rng = Random(seed)
    return " ".join(
        base64.b85encode(rng.randbytes(16)).decode() for _ in range(n_words)
    )


def generate_padded_sequence(n_words: int) -> str:
    """Generate highly repetitive text in which every word is unique."""
    return " ".join(f"{'item-' * 6}{i}" for i in range(n_words))


def is_compression_ratio_in_range(data: bytes) -> bool:
    bands = QualityRules().bands
    length = min(max(len(data), bands[0][0]), bands[-1][0])
    left, right = next(pair for pair in pairwise(bands) if length <= pair[1][0])
    weight = math.log(length / left[0]) / math.log(right[0] / left[0])
    min_ratio, max_ratio = (left[i] + weight * (right[i] - left[i]) for i in (1, 2))
    return min_ratio <= len(zstandard.compress(data, 3)) / len(data) <= max_ratio


def test_compression_band_filter_matches_reference(spark):
    rng, rows, expected = Random(1), [], []
    for doc_id in range(200):
        sizes = [rng.choice([0, 0, 30, 100, 600]) for _ in range(3)]
        text = f"{generate_text(doc_id, sizes[0])} {generate_noise(doc_id, sizes[1])} {generate_padded_sequence(sizes[2])}"
        data = text.encode()
        starts = [min(start, len(data) - 1024) for start in range(0, len(data), 1024)]
        chunk_results = [
            is_compression_ratio_in_range(data[start:][:1024])
            for start in starts
            if len(data) > 1024
        ]
        in_range = is_compression_ratio_in_range(data) and chunk_results.count(
            False
        ) <= 0.4 * len(chunk_results)
        rows.append((doc_id, text))
        expected.append((doc_id, in_range and not reference_counts(text)[-1]))
    result_df = assess_quality(documents(spark, rows), QualityRules(shuffled_limits=()))
    assert_same_rows(result_df.select("doc_id", "kept"), expected)
    assert 20 < sum(kept for _, kept in expected) < 150


def test_counts_match_brute_force(spark):
    half_repeated = "a b c d e " * 5 + " ".join(map(str, range(25)))
    texts = [
        "a a a a",
        "x y z\n\nx y z\n \n \nx y z \r\n#<b>",
        half_repeated,
        half_repeated + " a b c",
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    expected = [(doc_id, *reference_counts(text or "")) for doc_id, text in rows]
    assert_same_rows(
        assess_quality(documents(spark, rows)).select("doc_id", *COUNT_COLUMNS),
        expected,
    )
    assert [row[-1] for row in expected[2:4]] == [False, True]


def test_each_rule_reports_expected_rejection_reason(spark):
    cases = {
        None: generate_text(1, 900),
        "short": generate_text(2, 49),
        "repeated_words": generate_text(3, 40) * 3,
        "repetitive": generate_padded_sequence(200),
        "incompressible": generate_noise(4, 200),
        "repetitive_chunks": generate_padded_sequence(200)
        + " "
        + generate_noise(5, 250),
        "incompressible_chunks": generate_padded_sequence(150)
        + " "
        + generate_noise(6, 350),
    }
    result_df = assess_quality(documents(spark, enumerate(cases.values()))).sort(
        "doc_id"
    )
    assert to_tuples(result_df, ["reason", "kept"]) == [
        (reason, reason is None) for reason in cases
    ]


def test_rejects_random_letters_and_hex_as_incompressible(spark):
    # The noise is synthetic test data.
    rng, cases = Random(1), []
    for n_bytes in (2048, 4096, 16_384, 72_000):
        cases.append((generate_text(n_bytes, n_bytes)[:n_bytes], None))
        for alphabet in (ascii_lowercase, "0123456789abcdef"):
            words = [rng.choices(alphabet, k=rng.randint(3, 9)) for _ in range(n_bytes)]
            cases.append((" ".join(map("".join, words))[:n_bytes], "incompressible"))
    docs_df = documents(spark, enumerate(text for text, _ in cases))
    result_df = assess_quality(docs_df).sort("doc_id")
    assert to_tuples(result_df, ["reason"]) == [(reason,) for _, reason in cases]
    assert drop_low_quality(docs_df, QualityRules(shuffled_limits=())).count() > 4


def test_ratio_thresholds_depend_on_document_length(spark):
    docs_df = documents(
        spark, [(n, generate_text(n, n)) for n in (50, 200, 3000, 30_000)]
    )
    actual = to_tuples(assess_quality(docs_df).sort("doc_id"), ["ratio", "kept"])
    assert all(kept for _, kept in actual) and actual[0][0] > actual[-1][0] + 0.15
    single_band_rules = QualityRules(bands=((1, 0.12, 0.55),), max_bad_chunk_share=1)
    assert (50,) not in to_tuples(
        drop_low_quality(docs_df, single_band_rules), ["doc_id"]
    )


def test_filter_preserves_all_columns_and_duplicate_rows(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    assert_same_rows(
        drop_low_quality(docs_df), to_tuples(docs_df.where("length(text) > 100"))
    )
    assert (
        assess_quality(docs_df.limit(0)).isEmpty()
        and drop_low_quality(docs_df.limit(0)).isEmpty()
    )


def test_bands_accept_all_sample_documents_labelled_high_quality(spark, data_dir):
    high_quality_df = read_corpus(spark, data_dir, "labels").where("quality = 1")
    result_df = (
        quality_rules(spark, data_dir)
        .join(high_quality_df, "doc_id")
        .where("not base_failed")
    )
    assert set(to_tuples(result_df, ["kept"])) == {(True,)}
