"""DC3 suffix array construction with the difference cover {1, 2} modulo 3 (Kärkkäinen, Sanders and Burkhardt, 2006)."""

import numpy as np

from crashworks.llm.arrays import is_run_start, sort_with_order


def suffix_array(symbols: np.ndarray, depth: float = np.inf) -> np.ndarray:
    """Return the start positions of all suffixes of a non-negative integer sequence, in lexicographic order.

    Setting ``depth`` limits recursion, leaving suffixes that share a prefix of that length in arbitrary order.
    """
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    text = np.zeros(size + 3, np.int64)
    text[:size] = symbols
    text[:size] += 1

    # Sort the triples at the sampled positions, and recurse on their ranks if there are ties.
    # The empty suffix is also sampled when needed to end the first half with a unique sentinel triple.
    sample = np.concatenate([np.arange(1, size + 1, 3), np.arange(2, size, 3)])
    pair_keys = _pack_keys(
        text[:-1], text[1:], spare=2 * max(size, int(text.max())).bit_length()
    )
    triples, order = sort_with_order(_pack_keys(pair_keys[sample], text[sample + 2]))
    is_new_key = is_run_start(triples)
    if depth > 3 and not is_new_key.all():
        order = suffix_array(_dense_ranks(is_new_key, order), depth / 3)
    sorted_sample = sample[order][size % 3 == 1 :]
    ranks = np.zeros(size + 3, np.int64)
    ranks[sorted_sample] = np.arange(1, len(sorted_sample) + 1)

    # Any two suffixes reach sampled positions at a common offset of at most two, so these two keys
    # cover all remaining comparisons.
    offset1_keys = _pack_keys(text[:size], ranks[1 : size + 1])
    offset2_keys = _pack_keys(pair_keys[:size], ranks[2 : size + 2])
    keys, order = sort_with_order(offset1_keys[::3])
    sorted_nonsample = 3 * order
    is_mod1 = sorted_sample % 3 == 1
    insertion_points = np.searchsorted(offset1_keys[sorted_sample[is_mod1]], keys)
    insertion_points += np.searchsorted(
        offset2_keys[sorted_sample[~is_mod1]], offset2_keys[sorted_nonsample]
    )

    merged = np.full(size, -1)
    merged[
        np.maximum.accumulate(insertion_points) + np.arange(len(sorted_nonsample))
    ] = sorted_nonsample
    merged[merged < 0] = sorted_sample
    return merged


def _dense_ranks(is_new_key: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Assign dense ranks to sorted keys and return the ranks in the original key order."""
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(is_new_key)
    return ranks


def _pack_keys(major: np.ndarray, minor: np.ndarray, spare: int = 0) -> np.ndarray:
    """Pack pairs into order-preserving integer keys, using dense ranks if needed to leave ``spare`` bits free."""
    keys = major << int(minor.max()).bit_length() | minor
    if int(keys.max()).bit_length() + spare <= 63:
        return keys
    sorted_keys, order = sort_with_order(keys)
    return _dense_ranks(is_run_start(sorted_keys), order)
