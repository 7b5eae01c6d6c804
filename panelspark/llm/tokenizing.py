"""Batch tokenization that encodes each distinct word only once."""

import re
from collections.abc import Sequence
from itertools import pairwise
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from panelspark.llm.batches import chunk_by_size

BYTES_PER_CALL = 2048
REMEMBERED_BYTES = 24 << 20

_ID_LIST_TYPE = pa.list_(pa.uint32())

# UTF-8 byte classes. A `_SOLID` byte starts a character that is guaranteed not to be whitespace.
_OTHER, _SPACE, _NEWLINE, _STOP, _SOLID, _LETTER = range(6)
_BYTE_CLASS_MEMBERS = {
    _SPACE: b" ",
    _NEWLINE: b"\n",
    _STOP: b".,",
    _SOLID: digits.encode() + bytes([*range(0xC3, 0xE1), *range(0xE4, 0xF5)]),
    _LETTER: ascii_letters.encode(),
}
_BYTE_CLASS_TABLE = bytes(
    next(
        (
            byte_class
            for byte_class, members in _BYTE_CLASS_MEMBERS.items()
            if byte in members
        ),
        _OTHER,
    )
    for byte in range(256)
)


class BulkTokenizer:
    """Produces the ids of `Tokenizer.encode(text, add_special_tokens=False)`, without truncation.

    A byte-level tokenizer never merges across the boundaries found by its split pattern, and some
    of those can be detected from two adjacent bytes. Texts are split there into pieces, most of
    which are duplicates, and words are kept in a bounded cache between calls. For any other kind
    of tokenizer, each text is a single piece.
    """

    def __init__(self, definition: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocabulary = tokenizer.get_vocab()
        added_tokens = tokenizer.get_added_tokens_decoder()
        self._may_cut = (
            tokenizer.normalizer is None
            and isinstance(tokenizer.pre_tokenizer, pre_tokenizers.ByteLevel)
            and tokenizer.pre_tokenizer.use_regex
            and not tokenizer.pre_tokenizer.add_prefix_space
            and vocabulary.keys() >= set(pre_tokenizers.ByteLevel.alphabet())
            and not any(
                token.lstrip
                or token.rstrip
                or token.single_word
                or re.search("[^!-~]|[.,]", token.content)
                for token in added_tokens.values()
            )
        )
        self._token_bytes = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        )
        self._words = pa.array([], "large_string")
        self._word_ids = pa.array([], _ID_LIST_TYPE)

    def encode(
        self, texts: Sequence[bytes], end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text.

        Texts must be valid UTF-8. `end_id` is appended to each text and included in its count.
        """
        data = b"".join(texts)
        text_bounds = np.cumsum([0, *map(len, texts)])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_bounds] = True
        is_word_start = (
            _mark_word_boundaries(data, is_boundary)
            if self._may_cut
            else np.zeros_like(is_boundary)
        )
        bounds = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
        pieces = pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, buffers)

        dict_encoded = pieces.dictionary_encode()
        distinct = dict_encoded.dictionary
        indices = dict_encoded.indices.to_numpy()
        is_word = np.zeros(len(distinct), bool)
        is_word[indices] = is_word_start[bounds[:-1]]
        word_ids = self._recall_words(distinct.filter(is_word))
        piece_ids = pa.concat_arrays(
            [word_ids, self._encode_each(distinct.filter(~is_word))]
        )
        positions = (
            np.where(is_word, is_word.cumsum(), len(word_ids) + (~is_word).cumsum()) - 1
        )

        ids = piece_ids.take(positions[indices])
        ends = ids.offsets.to_numpy()[np.searchsorted(bounds, text_bounds)]
        return np.insert(ids.values.to_numpy(), ends[1:], end_id), np.diff(ends) + 1

    def _recall_words(self, words: pa.LargeStringArray) -> pa.ListArray:
        """Look up the token ids of distinct words, encoding any cache misses.

        When the cache exceeds its size limit, all other words are evicted.
        """
        matches = pc.index_in(self._words, value_set=words)
        cache_indices = np.full(len(words), -1)
        cache_indices[np.array(matches.drop_null())] = np.flatnonzero(
            matches.is_valid()
        )
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        self._word_ids = pa.concat_arrays([self._word_ids, self._encode_words(misses)])
        self._words = pa.concat_arrays([self._words, misses])
        ids = self._word_ids.take(cache_indices)
        if self._words.nbytes > REMEMBERED_BYTES:
            self._words, self._word_ids = words, ids
        return ids

    def _encode_words(self, words: pa.LargeStringArray) -> pa.ListArray:
        """Encode space-prefixed words as concatenated text, which halves the cost."""
        _, offsets, data = words.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(words) + 1)
        chunk_starts = bounds[
            np.searchsorted(bounds, np.arange(0, bounds[-1], BYTES_PER_CALL))
        ]
        ids = [np.empty(0, np.uint32)]
        for start, end in pairwise([*chunk_starts, bounds[-1]]):
            text = str(data[start:end], "utf-8")
            (encoding,) = self._tokenizer.encode_batch_fast(
                [text], add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.uint32))
        ids = np.concatenate(ids)
        ends = np.searchsorted(self._token_bytes[ids].cumsum(), bounds, side="right")
        return pa.ListArray.from_arrays(ends.astype(np.int32), ids)

    def _encode_each(self, pieces: pa.LargeStringArray) -> pa.ListArray:
        ids, sizes = [np.empty(0, np.uint32)], [[0]]
        for chunk in chunk_by_size(pieces.to_pylist(), len, BYTES_PER_CALL):
            encoding = self._tokenizer.encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.uint32))
            sizes.append(
                np.bincount(np.array(encoding.word_ids, np.intp), minlength=len(chunk))
            )
        offsets = np.concatenate(sizes).cumsum().astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate(ids))


def _mark_word_boundaries(data: bytes, is_boundary: np.ndarray) -> np.ndarray:
    """Mark word boundaries in `is_boundary` in place and return a mask of the leading spaces.

    Boundaries are added before a word's leading space, on both sides of its leading newline, and
    before its trailing period or comma.
    """
    byte_classes = np.frombuffer(data.translate(_BYTE_CLASS_TABLE), np.uint8)
    current = byte_classes[:-1]
    following = byte_classes[1:]
    precedes_word = (following >= _SOLID) & ~is_boundary[1:-1]
    is_word_start = precedes_word & (current == _SPACE)
    is_line_break = precedes_word & (current == _NEWLINE)
    is_boundary[:-2] |= is_word_start | is_line_break
    is_boundary[1:-1] |= is_line_break | ((current == _LETTER) & (following == _STOP))
    return np.append(is_word_start, False)
