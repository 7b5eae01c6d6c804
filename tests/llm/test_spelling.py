import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from panelspark.llm import tries
from panelspark.llm.spelling import group_spelling_variants, link_variants
from tests.llm.corpus import EDGE_CASE_ROWS, documents, table
from tests.support.compare import assert_same_rows, to_tuples


def split_words(text: str | None) -> list[str]:
    return re.findall("[a-zÀ-ÿ]+", (text or "").encode().lower().decode())


def brute_force_corrections(counts: dict[str, int]) -> list[tuple]:
    """Find spelling corrections by enumerating every single-character edit of each word."""
    alphabet = set("".join(counts))
    neighbours = {}
    corrections = {}
    for word, n in counts.items():
        splits = [
            (word[:i], word[i + skip :])
            for i in range(len(word) + 1)
            for skip in (0, 1)
        ]
        edits = {
            prefix + letter + suffix
            for prefix, suffix in splits
            for letter in ["", *alphabet]
        }
        neighbours[word] = [
            other for other in edits if other in counts and other != word
        ]
        best = min(
            neighbours[word], key=lambda other: (-counts[other], other), default=None
        )
        corrections[word] = best if best and counts[best] >= 10 * n else None

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if corrections[word] else word

    return [
        (
            word,
            correction,
            find_root(word),
            counts[word],
            len(neighbours[word]),
            counts.get(correction),
        )
        for word, correction in corrections.items()
    ]


def count_frequent_words(words: list[str]) -> dict[str, int]:
    return {word: n for word, n in Counter(words).items() if len(word) >= 7 and n >= 2}


@pytest.fixture
def crowded(monkeypatch) -> dict[str, int]:
    """Return word counts that span about a dozen range partitions.

    The words use a three-letter alphabet, and many share one long prefix.
    """
    monkeypatch.setattr(tries, "WORDS_PER_TASK", 80)
    rng = Random(1)
    words = ["".join(rng.choices("aé𠀀", k=rng.randint(1, 7))) for _ in range(1500)]
    return {rng.choice(["", "aaéaa"]) + word: 10 ** rng.randint(0, 7) for word in words}


def test_trie_node_ids_identify_shared_prefixes_across_partitions(spark, crowded):
    words_df = table(spark, "word string, n long", crowded.items()).select("word")
    rows = to_tuples(
        tries.assign_trie_node_ids(words_df, F.col("word"), "path", len(crowded))
    )
    nodes = {
        (word[:depth], node)
        for word, _, path in rows
        for depth, node in enumerate(path)
    }
    prefix_counts = Counter(
        word[:depth] for word in crowded for depth in range(len(word) + 1)
    )
    assert sorted(prefix for prefix, _ in nodes) == sorted(
        p for p, n in prefix_counts.items() if n > 1
    )
    assert len({node for _, node in nodes}) == len(nodes)
    assert sorted(rows) == sorted(rows, key=lambda row: row[1])


def test_ties_doubled_letters_and_long_chains_match_brute_force(
    spark, crowded, as_if_large
):
    counts = crowded | {"z" * length: 10**length for length in range(3, 12)}
    result_df = link_variants(table(spark, "word string, n long", counts.items()))
    assert_same_rows(result_df, brute_force_corrections(counts))


def test_counts_words_of_any_length_across_all_rows(spark):
    rows = [
        (1, "Général général, GÉNÉRAL; " * 10),
        (2, "généraal7généraal gènéral"),
        *EDGE_CASE_ROWS,
    ]
    expected = brute_force_corrections(
        count_frequent_words([word for _, text in rows for word in split_words(text)])
    )
    assert ("généraal", "général", "général", 2, 1, 20) in expected

    longer, shorter = "q" * 50_001, "q" * 50_000
    rows += [(3, f"{longer} " * 2), (4, f"{shorter} " * 20)]
    expected += [
        (longer, shorter, shorter, 2, 1, 20),
        (shorter, None, shorter, 20, 1, None),
    ]
    assert_same_rows(group_spelling_variants(documents(spark, rows)), expected)


def test_empty_input_returns_no_rows(spark):
    assert group_spelling_variants(documents(spark, [])).isEmpty()
