"""An FM-index over integer symbols (Ferragina and Manzini, 2000) with batched pattern search."""

import numpy as np

from crashworks.llm.arrays import lengths_to_offsets
from crashworks.llm.difference_cover import suffix_array


class BitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        self._words = np.packbits(
            np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little"
        ).view("<i8")
        self._ones_before = lengths_to_offsets(
            np.bitwise_count(self._words.view(np.uint64))
        )
        self.zeros = len(bits) - self._ones_before[-1]

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return self._words[positions >> 6] >> (positions & 63) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        lower_bits = self._words[positions >> 6] & ~(-1 << (positions & 63))
        return self._ones_before[positions >> 6] + np.bitwise_count(
            lower_bits.view(np.uint64)
        )


class WaveletTree:
    """A wavelet tree stored level by level, with one bit vector for each bit of the symbols.

    Each level stably partitions zeros before ones, starting with the least significant bit. The leaves are
    therefore sorted, and a traversal ends at the number of smaller symbols plus the symbol's own rank.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_set = symbols & (1 << bit) != 0
            self._levels.append(BitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def descend(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the LF mapping: the total count of smaller symbols plus equal symbols before each position.

        ``symbols`` defaults to the symbols stored at ``positions``.
        """
        for bit, level in enumerate(self._levels):
            is_set = level[positions] if symbols is None else symbols & (1 << bit) != 0
            ones_before = level.rank(positions)
            positions = np.where(
                is_set, level.zeros + ones_before, positions - ones_before
            )
        return positions


class FMIndex:
    """A Burrows-Wheeler transform in a wavelet tree, with a suffix array sampled every ``sampling`` text positions."""

    def __init__(self, symbols: np.ndarray, sampling: int = 8):
        text = np.append(symbols + 1, 0).astype(np.int32)
        suffixes = suffix_array(text)
        is_sampled = suffixes % sampling == 0
        self._size, self._alphabet = len(text), text.max()
        self._transform = WaveletTree(text[suffixes - 1])
        self._sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a backward search for each pattern ``symbols[start : start + length]``.

        Returns each pattern's first row in the suffix array and its number of occurrences.
        Negative values represent symbols that do not occur in the indexed sequence.
        """
        bounds = np.stack(
            [np.zeros(len(starts), np.int64), np.full(len(starts), self._size)]
        )
        active = np.flatnonzero(lengths)
        matched_length = 0
        while len(active):
            matched_length += 1
            query_symbols = symbols[starts[active] + lengths[active] - matched_length]
            in_alphabet = (query_symbols >= 0) & (query_symbols < self._alphabet)
            bounds[:, active] = (
                self._transform.descend(bounds[:, active], query_symbols + 1)
                * in_alphabet
            )
            active = active[
                (bounds[0, active] < bounds[1, active])
                & (lengths[active] > matched_length)
            ]
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text positions of suffix array ``rows`` by following the LF mapping to a sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._sampled[rows]
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._transform.descend(rows[~is_sampled])
            steps = steps + 1
        return positions
