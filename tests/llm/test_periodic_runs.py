import re
from itertools import groupby
from random import Random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from panelspark.llm import suffixes
from panelspark.llm.periodic_runs import find_periodic_runs, find_symbol_runs
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support.compare import assert_same_rows, to_tuples


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_runs(
    words: list, min_length: int = 6, min_repeats: int = 4
) -> list[tuple]:
    """Return (start, period, length) for every run, trying periods in ascending order."""
    codes = np.unique(words, return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        matches = np.concatenate([[False], codes[period:] == codes[:-period], [False]])
        starts, ends = np.flatnonzero(matches[1:] != matches[:-1]).reshape(-1, 2).T
        lengths = ends - starts + period
        is_run = lengths >= max(min_length, min_repeats * period)
        for span in zip(starts[is_run].tolist(), lengths[is_run].tolist()):
            periods.setdefault(span, period)
    return sorted(
        (start, period, length) for (start, length), period in periods.items()
    )


def collapse_runs(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped = {
        i
        for start, period, length in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def detect_runs(symbols: list[int], *thresholds: int) -> list[tuple]:
    return list(
        map(tuple, find_symbol_runs(np.array([*symbols, -1]), *thresholds).tolist())
    )


repetitive_sequences = st.recursive(
    st.lists(st.integers(0, 2), max_size=4),
    lambda inner: st.builds(
        lambda a, b, repeats: a * repeats + b, inner, inner, st.integers(1, 5)
    ),
    max_leaves=6,
)


@settings(deadline=None, max_examples=200)
@given(repetitive_sequences, st.sampled_from([(6, 4), (1, 2), (12, 3)]))
def test_nested_and_overlapping_runs_match_brute_force(symbols, thresholds):
    assert detect_runs(symbols, *thresholds) == brute_force_runs(symbols, *thresholds)


def test_run_with_recurring_suffix_reports_only_minimal_period():
    symbols = list(b"aaaaaaaab x aaaaaab y aaaaaab z aaaaaab")
    assert detect_runs(symbols, 6, 4) == [(0, 1, 8), (12, 1, 6), (22, 1, 6), (32, 1, 6)]


def test_multiple_runs_of_same_phrase_match_brute_force():
    for rng in map(Random, range(300)):
        phrase = rng.choices(range(3), k=rng.randint(1, 3))
        symbols = []
        for _ in range(rng.randint(2, 25)):
            symbols += (phrase * rng.randint(1, 14))[rng.randrange(len(phrase)) :]
            symbols += [3, rng.randrange(9)]
        for thresholds in [(6, 4), (1, 2)]:
            assert detect_runs(symbols, *thresholds) == brute_force_runs(
                symbols, *thresholds
            )


def test_runs_match_brute_force_when_classes_span_multiple_blocks(monkeypatch):
    monkeypatch.setattr(suffixes, "POSITIONS_PER_BLOCK", 2)
    previous, fibonacci = [0], [0, 1]
    while len(fibonacci) < 900:
        previous, fibonacci = fibonacci, fibonacci + previous
    for symbols in (fibonacci, Random(1).choices([0, 1], [5, 1], k=900)):
        assert detect_runs(symbols, 2, 2) == brute_force_runs(symbols, 2, 2)


def test_runs_match_brute_force_and_respect_document_boundaries(spark):
    rng = Random(2)
    rows = [
        (n, " ".join(rng.choices(["a", "a b", "é\n", "A\t"], k=n))) for n in range(150)
    ]
    rows += enumerate(["x x x", "x x x", " x x x x x ", "x\fx\vx\rx x  x"], 200)
    rows += EDGE_CASE_ROWS
    expected = []
    for doc_id, text in rows:
        runs = brute_force_runs(words := split_words(text))
        run_structs = [{"start": s, "length": n, "period": p} for s, p, n in runs]
        expected.append((doc_id, len(words), run_structs, collapse_runs(words, runs)))
    assert_same_rows(find_periodic_runs(documents(spark, rows)), expected)
    assert find_periodic_runs(documents(spark, [])).isEmpty()


def test_long_run_collapses_to_one_period(spark):
    text = "intro " + ("la " * 7 + "chorus ") * 20_000 + "end"
    ((_, n_words, runs, collapsed),) = to_tuples(
        find_periodic_runs(documents(spark, [(1, text)]))
    )
    assert (n_words, collapsed) == (160_002, "intro la chorus end")
    counts = [
        (length, len(list(group)))
        for length, group in groupby(runs, lambda run: run["length"])
    ]
    assert counts == [(7, 1), (160_000, 1), (7, 19_999)]
