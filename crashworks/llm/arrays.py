"""Vectorised building blocks for the work inside tasks."""

import numpy as np
import pyarrow as pa

# An odd multiplier for polynomial hashes, and the two multipliers of the SplitMix64 finaliser.
HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where pieces of these lengths begin when laid end to end, followed by their total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For every element of pieces laid end to end, the number of its piece."""
    return np.repeat(np.arange(len(lengths)), lengths)


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges ``start .. start + length``, concatenated."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Whether each element differs from the one before it."""
    first = np.ones(len(values), bool)
    first[1:] = values[1:] != values[:-1]
    return first


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of half-open spans as maximal spans in order. Spans that touch become one."""
    starts, ends = np.sort(starts), np.sort(ends)
    apart = np.ones(len(starts) + 1, bool)
    apart[1:-1] = starts[1:] > ends[:-1]
    return starts[apart[:-1]], ends[apart[1:]]


def covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` positions lie in any of the half-open spans."""
    edges = np.column_stack(merge_spans(starts, ends)).ravel()
    lengths = np.diff(edges, prepend=0, append=size)
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)


def sort_with_order(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-negative integers in order, and the stable permutation that sorts them.

    Sorting values is several times faster than ``argsort``, so the index rides in the low bits if it fits.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    packed = keys.astype(np.int64) << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & ((1 << index_bits) - 1)


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in order; for large integer arrays much faster than ``np.unique``."""
    ordered = np.sort(values)
    return ordered[is_run_start(ordered)]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """The logistic function, without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, so that every bit depends on all input bits."""
    mixed = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    mixed = (mixed ^ (mixed >> 27)) * _MIX_MULTIPLIERS[1]
    return mixed ^ (mixed >> 31)


def hash_to_bucket(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map unsigned 64-bit hashes to ``2 ** bits`` buckets."""
    return ((hashes * _MIX_MULTIPLIERS[0]) >> (64 - bits)).view(np.int64)


class SubstringHashes:
    """Polynomial hashes of any substrings of a sequence. Equal substrings hash alike in every task."""

    def __init__(self, symbols: np.ndarray):
        self._powers = np.cumprod(np.full(len(symbols) + 1, HASH_BASE, np.uint64))
        terms = np.cumprod(np.full(len(symbols), pow(HASH_BASE, -1, 2**64), np.uint64))
        terms *= symbols
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(terms, out=self._sums[1:])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hashes of half-open spans."""
        return (self._sums[ends] - self._sums[starts]) * self._powers[ends]

    def sliding(self, width: int) -> np.ndarray:
        """The hash of every substring of ``width`` symbols."""
        return (self._sums[width:] - self._sums[:-width]) * self._powers[width:]


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Consecutive pieces of a contiguous array as Arrow binary values. Offsets count elements."""
    byte_offsets = np.asarray(offsets, np.int64) * data.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(data.reshape(-1).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(offsets: np.ndarray, **fields: np.ndarray | pa.Array) -> pa.Array:
    """Lists of structs, cut from the columns ``fields`` at ``offsets``."""
    items = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)


def value_ids(values: pa.Array) -> np.ndarray:
    """Small integers that are equal exactly where the values are."""
    return values.dictionary_encode().indices.to_numpy()
