"""Static range asymmetric numeral systems (Duda, 2013), with interleaved states (Giesen, 2014).

Symbol i is assigned to lane i modulo the number of lanes. All lanes advance together in one
vectorised operation per step and share a single stream of 32-bit words.
"""

from collections.abc import Sequence

import numpy as np

MAX_LANES = 4096
SYMBOLS_PER_LANE = 256

_STATE_LOWER_BOUND = 1 << 32


def scale_counts(counts: np.ndarray) -> list[int]:
    """Scale `counts` to frequencies that sum to a power of two, keeping nonzero counts nonzero."""
    total = 1 << (len(counts).bit_length() + 4)
    is_nonzero = counts > 0
    frequencies = (counts / max(counts.sum(), 1) * (total - is_nonzero.sum())).astype(
        np.int64
    ) + is_nonzero
    frequencies[counts.argmax()] += total - frequencies.sum()
    return frequencies.tolist()


class RansCoder:
    """An rANS encoder and decoder with a fixed frequency table."""

    def __init__(self, frequencies: Sequence[int]):
        self._frequency = np.array(frequencies, np.uint64)
        self._below = self._frequency.cumsum() - self._frequency
        symbols = np.arange(
            len(frequencies), dtype=np.min_scalar_type(len(frequencies))
        )
        self._symbol_at = np.repeat(symbols, frequencies)
        self._bits = len(self._symbol_at).bit_length() - 1

    def encode(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode symbols into the final lane states, where decoding starts, and a word stream."""
        n_lanes = min(len(symbols) // SYMBOLS_PER_LANE + 1, MAX_LANES)
        states = np.full(n_lanes, _STATE_LOWER_BOUND, np.uint64)
        words = [np.empty(0, np.uint32)]
        for start in reversed(range(0, len(symbols), n_lanes)):
            lane_symbols = symbols[start : start + n_lanes].astype(np.intp)
            state = states[: len(lane_symbols)]
            frequency = self._frequency[lane_symbols]
            if not frequency.all():
                raise ValueError("the frequency table lacks a symbol")
            (renorm_lanes,) = np.nonzero(state >> (64 - self._bits) >= frequency)
            words.append(state[renorm_lanes].astype(np.uint32))
            state[renorm_lanes] >>= 32
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (quotient << self._bits) + remainder + self._below[lane_symbols]
        return states, np.concatenate(words[::-1])

    def decode(
        self, states: np.ndarray, words: np.ndarray, n_symbols: int
    ) -> np.ndarray:
        """Decode the original symbols from the states and words returned by `encode`."""
        states = states.copy()
        symbols = np.empty(n_symbols, np.uint32)
        word_offset = 0
        for start in range(0, n_symbols, len(states)):
            state = states[: n_symbols - start]
            slot = state & ((1 << self._bits) - 1)
            lane_symbols = self._symbol_at[slot.view(np.int64)].astype(np.intp)
            symbols[start : start + len(lane_symbols)] = lane_symbols
            state[:] = (
                self._frequency[lane_symbols] * (state >> self._bits)
                + slot
                - self._below[lane_symbols]
            )
            (renorm_lanes,) = np.nonzero(state < _STATE_LOWER_BOUND)
            state[renorm_lanes] = (
                state[renorm_lanes] << 32
                | words[word_offset : word_offset + len(renorm_lanes)]
            )
            word_offset += len(renorm_lanes)
        if word_offset != len(words) or (states != _STATE_LOWER_BOUND).any():
            raise ValueError("the words do not fit the states or the frequency table")
        return symbols
