"""Finding where a text repeats itself word for word, as looping generators and spam do.

Suffixes are united into classes by decreasing length of their longest common prefix (LCP), as in
Kruskal's algorithm. If two positions become adjacent in a class and lie no further apart than that
length, the words from the first one on repeat with their distance as the smallest period: a smaller
one would have put a position between them earlier. Every run shows up so, at its first word.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.llm.batches import arrow_schema, utf8
from panelspark.llm.suffixes import new_neighbours, suffix_edges

MIN_LENGTH = 6
MIN_REPEATS = 4
# Short texts are sorted together, in amounts that fit the processor's cache.
BYTES_AT_ONCE = 256 << 10

_RESULT = """doc_id long, n_words long, runs array<struct<start long, length long, period long>>,
    collapsed string"""


def find_periodic_runs(
    docs: DataFrame, min_length: int = MIN_LENGTH, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Every document's `n_words`, its `runs`, and its text with the runs `collapsed`.

    Words lie between ASCII white space, are compared exactly, and count from 0. A run has a
    `start`, a `length` and its smallest `period`, and no neighbouring word continues it. It has
    `min_length` words and `min_repeats` periods at least. Runs may overlap and nest, and are sorted
    by start and then period. `collapsed` joins by single spaces the words that lie in no run's
    later periods.

    Null and empty texts have no runs and collapse to the empty text, every repeat of a row gets its
    own result, and an empty table gives none. Nothing is shuffled. A text of n words takes time in
    the order of n log² n, and about 100 bytes of memory a word, or 400 where it repeats.
    """
    if min_repeats < 2:
        raise ValueError("a run repeats its period at least twice")
    texts = docs.select(F.col("doc_id").cast("long"), utf8("text").alias("text"))
    per_task = partial(_per_task, min_length, min_repeats, arrow_schema(_RESULT))
    return texts.mapInArrow(per_task, _RESULT)


def runs_of(symbols: np.ndarray, min_length: int, min_repeats: int) -> np.ndarray:
    """Sorted rows of start, period and length, for symbols that end in one found nowhere else."""
    # A run's first two periods start suffixes that share all of it but one period.
    periods = range(1, max(min_length, 1) + 1)
    min_lcp = min(max(min_length, min_repeats * period) - period for period in periods)
    at = memoryview(symbols)
    runs = [
        (i, j - i, j - i + lcp)
        for lcp, i, j in new_neighbours(suffix_edges(symbols, min_lcp))
        if at[i - 1] != at[j - 1]
        and j - i + lcp >= max(min_length, min_repeats * (j - i))
    ]
    return np.array(sorted(runs), np.int64).reshape(-1, 3)


def _per_task(
    min_length: int,
    min_repeats: int,
    layout: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        amounts = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy() + 1) // BYTES_AT_ONCE
        )
        _, starts, sizes = np.unique(amounts, return_index=True, return_counts=True)
        for some in map(batch.slice, starts, sizes):
            columns = _analyse(some["text"], min_length, min_repeats)
            yield pa.record_batch([some["doc_id"], *columns], schema=layout)


def _analyse(texts: pa.Array, min_length: int, min_repeats: int) -> list[pa.Array]:
    pieces = pc.ascii_split_whitespace(texts.cast(pa.string(), safe=False))
    is_word = pc.not_equal(pieces.flatten(), "")
    words = pieces.flatten().filter(is_word)
    owner = pieces.value_parent_indices().filter(is_word).to_numpy().astype(np.int64)
    numbers = np.arange(len(texts) + 1)
    first_word = np.searchsorted(owner, numbers)

    # Each text has symbols of its own and a closing one, so nothing is shared between texts.
    first_symbol = first_word + numbers
    place = np.arange(len(words)) + owner
    symbols = np.repeat(numbers[:-1] << 32, np.diff(first_symbol))
    symbols[place] += words.dictionary_encode().indices.to_numpy() + 1
    start, period, length = runs_of(symbols, min_length, min_repeats).T

    opened, closed = (
        np.bincount(start + it, minlength=len(symbols)) for it in (period, length)
    )
    is_kept = (np.cumsum(opened - closed) == 0)[place]
    kept = pa.ListArray.from_arrays(
        np.searchsorted(owner[is_kept], numbers), words.filter(is_kept)
    )

    first_run = np.searchsorted(start, first_symbol)
    start = start - np.repeat(first_symbol[:-1], np.diff(first_run))
    runs = pa.StructArray.from_arrays(
        [start, length, period], ["start", "length", "period"]
    )
    by_text = pa.ListArray.from_arrays(first_run, runs)
    return [np.diff(first_word), by_text, pc.binary_join(kept, " ")]
