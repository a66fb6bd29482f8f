"""The algorithms that run inside tasks, each against a brute-force version."""

import itertools

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crashworks.llm.arrays import (
    SubstringHashes,
    covered,
    expand_ranges,
    lengths_to_offsets,
    lengths_to_segment_ids,
    sort_with_order,
)
from crashworks.llm.byte_cnn import ByteCNN, Chunks
from crashworks.llm.difference_cover import suffix_array
from crashworks.llm.fm_index import FMIndex
from crashworks.llm.texts import Texts
from crashworks.llm.viterbi import viterbi_decode

deterministic_settings = settings(deadline=None, derandomize=True, database=None)
sequences = st.integers(0, 3).flatmap(
    lambda highest: st.lists(st.integers(0, highest), max_size=150)
)


@deterministic_settings
@given(sequences | st.lists(st.integers(0, 2**31 - 2), max_size=30))
def test_suffix_array_sorts_all_suffixes(symbols):
    assert suffix_array(np.array(symbols, int)).tolist() == sorted(
        range(len(symbols)), key=lambda i: symbols[i:]
    )


@pytest.mark.parametrize("depth", [1, 3, 4, 9, 10, 50])
def test_suffix_array_of_limited_depth_sorts_the_prefixes(depth):
    generator = np.random.default_rng(depth)
    for size in [*range(40), 499, 500, 501]:
        symbols = np.resize(
            generator.integers(0, 2, generator.integers(1, 70)), size
        ) ^ (generator.random(size) < 0.01)
        order = suffix_array(symbols, depth).tolist()
        prefixes = [symbols[start : start + depth].tolist() for start in order]
        assert sorted(order) == list(range(size))
        assert prefixes == sorted(prefixes)


@deterministic_settings
@given(
    sequences,
    st.lists(st.lists(st.integers(-1, 9), min_size=1, max_size=4), min_size=1),
    st.integers(1, 9),
)
def test_fm_index_locates_every_occurrence(symbols, patterns, sampling):
    patterns = [*patterns, *filter(None, [symbols[:3], symbols[-2:], symbols])]
    index = FMIndex(np.array(symbols, int), sampling)
    lengths = np.array(list(map(len, patterns)))
    rows, counts = index.search(
        np.concatenate(patterns), lengths_to_offsets(lengths)[:-1], lengths
    )
    for pattern, row, count in zip(patterns, rows, counts):
        expected = [
            start
            for start in range(len(symbols))
            if symbols[start : start + len(pattern)] == pattern
        ]
        assert sorted(index.locate(np.arange(row, row + count))) == expected


@pytest.mark.parametrize("penalty", [0, 3, 25, 10_000])
def test_viterbi_finds_a_best_path_through_every_sequence(penalty):
    bounds = lengths_to_offsets([0, 1, 31, 32, 0, 33, 700, 2, 0])
    scores = (
        np.random.default_rng(penalty).integers(-6, 7, (4, bounds[-1])).astype(np.int32)
    )
    states = viterbi_decode(scores, bounds, penalty)
    for start, end in itertools.pairwise(bounds):
        best = np.zeros(4)
        for step in range(start, end):
            best = np.maximum(best, best.max() - penalty) + scores[:, step]
        path = states[start:end]
        assert (
            scores[path, np.arange(start, end)].sum()
            - penalty * np.count_nonzero(np.diff(path))
            == best.max()
        )


def test_network_gradient_matches_finite_differences():
    generator = np.random.default_rng(1)
    model = ByteCNN(
        *[
            weights + generator.normal(0, 0.3, weights.shape)
            for weights in ByteCNN.untrained()
        ]
    )
    texts = Texts.from_arrow(
        pa.array([b"", b"short", generator.bytes(68), generator.bytes(300)])
    )
    labels = np.array([0, 1, 1, 0])

    def loss(name, change):
        chances = model._replace(**{name: getattr(model, name) + change}).probabilities(
            texts
        )
        return -np.log(np.where(labels, chances, 1 - chances)).mean()

    cover = Chunks(texts)
    owners = lengths_to_segment_ids(cover.counts)
    for name, gradient in (
        model.gradient(
            cover.take(owners, expand_ranges(0, cover.counts)), owners, labels
        )
        ._asdict()
        .items()
    ):
        step = 1e-3 * gradient / np.linalg.norm(gradient)
        assert loss(name, step) - loss(name, -step) == pytest.approx(
            2 * (gradient * step).sum(), rel=0.02
        )


@deterministic_settings
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 10))))
def test_covered_is_the_union_of_the_spans(spans):
    starts, lengths = np.array(spans, int).reshape(-1, 2).T
    assert set(np.flatnonzero(covered(40, starts, starts + lengths))) == set(
        expand_ranges(starts, lengths)
    )


@deterministic_settings
@given(st.lists(st.integers(0, 3) | st.integers(0, 2**63 - 1)))
def test_sort_is_stable_for_keys_of_any_size(keys):
    ordered, order = sort_with_order(np.array(keys, np.int64))
    assert list(zip(ordered, order)) == sorted(zip(keys, itertools.count()))


def test_substring_hashes_do_not_depend_on_the_surroundings():
    first, second = (
        SubstringHashes(np.frombuffer(text, np.uint8))
        for text in (b"abcabd", b"zzzzabc")
    )
    assert (
        first.sliding(3)[0]
        == second.between(np.array([4]), np.array([7]))[0]
        != first.sliding(3)[3]
    )
