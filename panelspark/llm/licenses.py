"""Detect short license notices with fuzzy matching that tolerates misspellings.

A phrase that allows k edits is split into k + 1 seeds, so any match contains at least one exact
seed. An Aho-Corasick automaton finds the seeds of all phrases in a single pass. Only a small region
around each seed is then verified with the `regex` library's bounded-error matching.
"""

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import regex
from pyspark.sql import DataFrame

from panelspark.llm.batches import map_texts


class LicenseNotice(NamedTuple):
    """A phrase that identifies a license, and the maximum edit distance allowed for a match.

    The first `exact_words` words must match exactly, as one edit can turn an acronym into another.
    """

    label: str
    phrase: str
    max_edits: int
    exact_words: int = 0


# Names and standard wordings of common licenses.
LICENSE_NOTICES = (
    LicenseNotice("agpl", "affero general public license", 2),
    LicenseNotice("apache", "apache license", 1),
    LicenseNotice("bsd", "bsd license", 1, exact_words=1),
    LicenseNotice("bsd", "redistribution and use in source and binary forms", 4),
    LicenseNotice("cc-by", "cc by", 0),
    LicenseNotice("cc-by", "creative commons attribution", 3),
    LicenseNotice("cc-by-nc", "cc by nc", 0),
    LicenseNotice("cc-by-nd", "cc by nd", 0),
    LicenseNotice("cc-by-sa", "cc by sa", 0),
    LicenseNotice("cc0", "cc0 1.0", 0),
    LicenseNotice("gfdl", "free documentation license", 2),
    LicenseNotice("gpl", "general public license", 2),
    LicenseNotice("lgpl", "lesser general public license", 2),
    LicenseNotice("mit", "mit licence", 1, exact_words=1),
    LicenseNotice("mit", "mit license", 1, exact_words=1),
    LicenseNotice("mit", "permission is hereby granted, free of charge", 4),
    LicenseNotice("mpl", "mozilla public license", 2),
    LicenseNotice("public-domain", "into the public domain", 2),
    LicenseNotice("reserved", "all rights reserved", 2),
)

_SCAN_RESULT_TYPE = """struct<n_words: long, spans: array<struct<
    word: long, start: long, end: long,
    label: string, phrase: string, edits: int, found: string>>>"""
_WORD_RE = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
_NORMALIZATION_TABLE = bytes(
    code if _WORD_RE.match(chr(code)) else ord(" ") for code in range(256)
).lower()


def scan_licenses(
    docs: DataFrame, notices: Sequence[LicenseNotice] = LICENSE_NOTICES
) -> DataFrame:
    """Scan each document for license notices and return `n_words`, `spans`, `labels` and `score`.

    Texts and phrases are normalised to single-space-separated words with ASCII letters lowercased.
    Words consist of digits, letters and non-ASCII characters, and only whole words match. Each span
    holds the index of its first `word`, its `start` and `end` code point offsets in the original
    text (all zero-based), the matched text (`found`) and the edit distance (`edits`). Overlapping
    matches of one phrase are resolved by fewest edits, then earliest position. If a span matches
    several phrases with the same label, the closest match is kept. The score is the maximum of
    1 - edits / phrase length. Null, empty and unmatched texts have no spans and a score of 0.

    Duplicate rows are preserved, and empty input returns no rows. Each text is held in memory in
    full, in both its original and normalised forms.
    """
    normalized_notices = [
        notice._replace(phrase=_normalize_text(notice.phrase.encode()))
        for notice in notices
    ]
    if not normalized_notices or any(
        not 0 <= notice.max_edits < len(notice.phrase) for notice in normalized_notices
    ):
        raise ValueError(
            "give at least one notice, each with more characters than edits"
        )
    scan_result = map_texts(
        "text", partial(_scan_texts, normalized_notices), _SCAN_RESULT_TYPE
    )
    return docs.select("doc_id", scan_result.alias("found")).selectExpr(
        "doc_id",
        "found.*",
        "array_sort(array_distinct(found.spans.label)) as labels",
        "nvl(array_max(transform(found.spans, s -> 1 - s.edits / length(s.phrase))), 0D) as score",
    )


def _normalize_text(text: bytes) -> str:
    return b" ".join(text.translate(_NORMALIZATION_TABLE).split()).decode(
        errors="replace"
    )


def _scan_texts(
    notices: Sequence[LicenseNotice], texts: Iterable[bytes]
) -> Iterator[tuple]:
    automaton = _build_seed_automaton(notices)
    patterns = {notice: _compile_fuzzy_patterns(notice) for notice in notices}
    for text in texts:
        normalized = _normalize_text(text)
        padded_text = f" {normalized} "
        candidates = defaultdict(set)
        for end_index, seed_entries in automaton.iter(padded_text):
            for notice, seed_end in seed_entries:
                candidates[notice].add(end_index + 1 - seed_end)
        matches = [
            (*match, notice)
            for notice, starts in candidates.items()
            for start, end in _merge_candidate_regions(notice, sorted(starts))
            for match in _find_fuzzy_matches(patterns[notice], padded_text, start, end)
        ]
        yield normalized.count(" ") + bool(normalized), (
            _map_to_original_spans(text, padded_text, matches) if matches else []
        )


def _build_seed_automaton(notices: Sequence[LicenseNotice]) -> ahocorasick.Automaton:
    """Build an automaton that maps each seed to its (notice, end offset in the phrase) pairs."""
    automaton = ahocorasick.Automaton()
    for notice in notices:
        n_seeds = notice.max_edits + 1
        for start, end in pairwise(
            len(notice.phrase) * i // n_seeds for i in range(n_seeds + 1)
        ):
            seed = notice.phrase[start:end]
            automaton.add_word(seed, [*automaton.get(seed, []), (notice, end)])
    automaton.make_automaton()
    return automaton


def _compile_fuzzy_patterns(notice: LicenseNotice) -> list["regex.Pattern"]:
    """Compile one whole-word pattern for each allowed edit distance from the phrase."""
    *exact_words, fuzzy_suffix = map(
        regex.escape, notice.phrase.split(" ", notice.exact_words)
    )
    exact_prefix = "".join(f"{word} " for word in exact_words)
    max_edits = notice.max_edits if len(exact_words) == notice.exact_words else 0
    return [
        regex.compile(
            f"(?<= )(?=[^ ]){exact_prefix}(?:{fuzzy_suffix}){{e<={edits}}}(?<=[^ ])(?= )"
        )
        for edits in range(max_edits + 1)
    ]


def _merge_candidate_regions(
    notice: LicenseNotice, starts: Sequence[int]
) -> list[list[int]]:
    """Merge seed hits into disjoint regions that cover any match and its surrounding spaces."""
    margin, regions = notice.max_edits + 1, []
    for start in starts:
        end = start + len(notice.phrase) + margin
        if regions and start - margin < regions[-1][1]:
            regions[-1][1] = end
        else:
            regions.append([max(start - margin, 0), end])
    return regions


def _find_fuzzy_matches(
    patterns: Sequence["regex.Pattern"], text: str, start: int, end: int, edits: int = 0
) -> Iterator[tuple[int, int, int]]:
    """Yield matches at edit distance `edits`, recursively searching the gaps at higher distances."""
    if edits < len(patterns):
        for match in patterns[edits].finditer(text, start, end):
            yield from _find_fuzzy_matches(
                patterns, text, start, match.start(), edits + 1
            )
            yield *match.span(), edits
            start = match.end()
        yield from _find_fuzzy_matches(patterns, text, start, end, edits + 1)


def _map_to_original_spans(
    text: bytes, normalized_text: str, matches: Sequence[tuple]
) -> list[tuple]:
    """Map matches in the normalised text to spans in the original text."""
    original = text.decode(errors="replace")
    word_spans = [word.span() for word in _WORD_RE.finditer(original)]
    normalized_starts = [word.start() for word in _WORD_RE.finditer(normalized_text)]
    spans = {}
    for match_start, match_end, edits, notice in sorted(matches):
        word = bisect_left(normalized_starts, match_start)
        start = word_spans[word][0]
        end = word_spans[bisect_left(normalized_starts, match_end) - 1][1]
        span = (
            word,
            start,
            end,
            notice.label,
            notice.phrase,
            edits,
            original[start:end],
        )
        spans.setdefault((start, end, notice.label), span)
    return list(spans.values())
