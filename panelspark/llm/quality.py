"""Document quality filters based on word counts and zstandard compression ratios.

Prose compresses within a narrow band of ratios. Repetitive text falls below it, and noise such as
encoded data falls above it. Short texts compress less well, so the thresholds depend on length.
Fixed-size chunks are also checked, because repetitive and noisy parts can average to a normal ratio.

Noise over a small alphabet, such as hexadecimal, has nearly the same ratio as prose. However, it
compresses no better than its shuffled bytes, so the upper limit is also capped relative to their
ratio.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame

from panelspark.llm.batches import map_texts

SYMBOLS = b"#*$%&|<>"

# (length in bytes, min ratio, max ratio), where the ratio is compressed size / uncompressed size.
# Limits for intermediate lengths are interpolated on a logarithmic scale.
PROSE_BANDS = (
    (16, 0.80, 1.70),
    (128, 0.42, 1.05),
    (256, 0.35, 0.92),
    (512, 0.30, 0.82),
    (1024, 0.25, 0.75),
    (4096, 0.18, 0.63),
    (65536, 0.12, 0.58),
)

# (length in bytes, max ratio as a multiple of the shuffled text's ratio), for mostly ASCII texts.
# Below the first length, prose compresses too similarly to its shuffled bytes for this check.
SHUFFLED_LIMITS = ((1024, 1.02), (2048, 0.96), (4096, 0.94))

_REPORT_TYPE = """struct<
    n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, n_repeat_words: long,
    base_failed: boolean, kept: boolean, reason: string, ratio: double,
    n_chunks: long, n_repetitive_chunks: long, n_incompressible_chunks: long>"""
_WHITESPACE_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds. The bands are specific to the given compression level."""

    min_words: int = 50
    max_repeat_percent: int = 50
    bands: tuple[tuple[int, float, float], ...] = PROSE_BANDS
    level: int = 3
    chunk_bytes: int = 1024
    max_bad_chunk_share: float = 0.4
    shuffled_limits: tuple[tuple[int, float], ...] = SHUFFLED_LIMITS


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return each document's counts, compression metrics, `kept` flag and rejection `reason`.

    Words are split on ASCII whitespace. `n_repeat_words` counts words covered by a trigram that
    occurs more than once, and `n_dup_lines` counts non-blank lines that duplicate an earlier line.
    `base_failed` flags too few words or too many repeated words; only documents that pass those
    checks are tested against the bands. Null and empty texts have zero counts and a null ratio,
    and are rejected as `short`.

    Duplicate rows each get a result, and empty input returns no rows. Each text is held fully in
    memory, with one object per word and trigram.
    """
    return docs.select("doc_id", _build_report_column(rules).alias("report")).select(
        "doc_id", "report.*"
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Filter to rows that pass `assess_quality`, preserving all columns. Requires no shuffle."""
    return docs.where(_build_report_column(rules)["kept"])


def _build_report_column(rules: QualityRules) -> Column:
    return map_texts("text", partial(_assess_texts, rules), _REPORT_TYPE)


def _assess_texts(rules: QualityRules, texts: Iterable[bytes]) -> Iterator[tuple]:
    compress = zstandard.ZstdCompressor(level=rules.level).compress
    lengths, *limits = np.array(rules.bands).T
    log_lengths = np.log(lengths)
    shuffled_lengths, shuffled_factors = np.array(
        rules.shuffled_limits or [(math.inf, 1)]
    ).T

    def interpolate_band(length: int) -> list[float]:
        return [
            float(np.interp(math.log(length), log_lengths, limit)) for limit in limits
        ]

    def compute_shuffled_limit(text: bytes) -> float:
        byte_values = np.frombuffer(text, np.uint8)
        if len(text) < shuffled_lengths[0] or 2 * np.count_nonzero(
            byte_values < 0x80
        ) < len(text):
            return math.inf
        factor = np.interp(
            math.log(len(text)), np.log(shuffled_lengths), shuffled_factors
        )
        shuffled = np.random.default_rng(0).permutation(byte_values)
        return factor * len(compress(shuffled.tobytes())) / len(text)

    min_chunk_ratio, max_chunk_ratio = interpolate_band(rules.chunk_bytes)
    for text in texts:
        words = text.split()
        n_repeat_words = _count_repeat_words(words)
        ratio = len(compress(text)) / len(text) if text else None
        min_ratio, max_ratio = interpolate_band(max(len(text), 1))
        chunk_ratios = [
            len(compress(chunk)) / len(chunk)
            for chunk in _iter_chunks(text, rules.chunk_bytes)
        ]
        n_repetitive = sum(
            chunk_ratio < min_chunk_ratio for chunk_ratio in chunk_ratios
        )
        n_incompressible = sum(
            chunk_ratio > max_chunk_ratio for chunk_ratio in chunk_ratios
        )

        if not text or len(words) < rules.min_words:
            reason = "short"
        elif 100 * n_repeat_words > rules.max_repeat_percent * len(words):
            reason = "repeated_words"
        elif not min_ratio <= ratio <= max_ratio:
            reason = "repetitive" if ratio < min_ratio else "incompressible"
        elif n_repetitive + n_incompressible > rules.max_bad_chunk_share * len(
            chunk_ratios
        ):
            reason = (
                "repetitive_chunks"
                if n_repetitive >= n_incompressible
                else "incompressible_chunks"
            )
        elif ratio > compute_shuffled_limit(text):
            reason = "incompressible"
        else:
            reason = None

        lines = [line for line in text.split(b"\n") if line.strip()]
        yield (
            len(words),
            len(text.translate(None, _WHITESPACE_AND_CONTINUATION_BYTES)),
            len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)),
            n_repeat_words,
            reason in ("short", "repeated_words"),
            reason is None,
            reason,
            ratio,
            len(chunk_ratios),
            n_repetitive,
            n_incompressible,
        )


def _iter_chunks(text: bytes, size: int) -> Iterator[bytes]:
    """Yield `size`-byte chunks if the text exceeds `size`; the last two chunks may overlap."""
    if len(text) > size:
        for start in range(0, len(text) - size, size):
            yield text[start : start + size]
        yield text[-size:]


def _count_repeat_words(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    starts = [start for start, trigram in enumerate(trigrams) if counts[trigram] > 1]
    return 3 + sum(
        min(3, current - previous) for previous, current in zip(starts, starts[1:])
    )
