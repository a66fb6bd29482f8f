"""Self-join of 64-bit fingerprints by Hamming distance, using a binary trie.

Nodes are traversed in pairs, and a pair is pruned once the Hamming distance between its prefixes exceeds the
budget. Spark joins expand the upper levels until both subtrees of a pair are small. Tasks then finish the
traversal on sorted arrays, where each node is an index range.

The budget grows with depth. Split a fingerprint into ``max_distance + 1`` blocks: for any matching pair there
is a starting block from which, read cyclically, the first j blocks contain fewer than j differing bits. The
trie is therefore built once per rotation, allowing one additional mismatch per block. This misses no matches
and prunes most candidate pairs near the root, where the trie is dense.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashworks.llm.arrays import lengths_to_offsets
from crashworks.llm.tasks import Columns, map_batches, slice_batch
from crashworks.operators.salted_joins import lookup
from crashworks.storage.scratch import ScratchTable

_BITS = 64
_LEVELS_PER_JOIN = 6
_LEAVES_PER_WALK = 1 << 15
_PAIRS_PER_STEP = 1 << 16


def hamming_links(
    fingerprints: DataFrame, max_distance: int, *, subtree_leaves: int = 1 << 15
) -> DataFrame:
    """Return ``node``, ``neighbor`` edges between the materialized, distinct values of the ``fingerprint`` column.

    Two values share a connected component if and only if they are linked by a chain of values that differ by at
    most ``max_distance`` bits per step. Tasks emit a spanning forest to avoid quadratic output for dense clusters.
    No task loads a subtree with more than ``subtree_leaves`` values; larger subtrees are split further.

    A retried task may produce a different forest, and mixing output from two attempts can break connectivity.
    Edges are therefore materialized in the shared directory, one complete attempt per task, before any shuffle.
    """
    if not 0 <= max_distance < _BITS:
        raise ValueError(f"max_distance must lie between 0 and {_BITS - 1}.")
    depth = _BITS // (max_distance + 1)
    rotations = [
        _rotate_fingerprint(F.col("fingerprint"), block * depth)
        for block in range(max_distance + 1)
    ]
    leaves = fingerprints.select(F.inline(F.array(*rotations)))
    # The first block must match exactly, so each node at this depth is paired only with itself.
    node = F.col("node")
    pairs = _subtree_sizes(leaves, depth).select(
        "turn", node.alias("left"), node.alias("right"), "size"
    )

    edge_dfs = []
    while True:
        frontier = ScratchTable(
            pairs, "node-pairs", crowded=F.count_if(F.col("size") > subtree_leaves)
        )
        if not frontier.metrics["crowded"]:
            edge_dfs.append(
                _link_small_subtrees(frontier.frame, leaves, depth, max_distance)
            )
            return ScratchTable(reduce(DataFrame.union, edge_dfs), "links").frame
        small_pairs = frontier.frame.filter(F.col("size") <= subtree_leaves)
        edge_dfs.append(
            _link_small_subtrees(
                small_pairs,
                _filter_subtree_leaves(small_pairs, leaves, depth),
                depth,
                max_distance,
            )
        )
        oversized_pairs = frontier.frame.filter(F.col("size") > subtree_leaves)
        leaves = ScratchTable(
            _filter_subtree_leaves(oversized_pairs, leaves, depth), "leaves"
        ).frame
        levels = min(_LEVELS_PER_JOIN, _BITS - depth)
        depth += levels
        pairs = _expand_node_pairs(
            oversized_pairs,
            _subtree_sizes(leaves, depth),
            levels,
            _distance_budget(depth, max_distance),
        )


def _distance_budget(depth: int, max_distance: int) -> int:
    """Return the maximum Hamming distance allowed in the first ``depth`` bits."""
    return min(max_distance, (depth - 1) // (_BITS // (max_distance + 1)))


def _rotate_fingerprint(fingerprint: Column, rotation: int) -> Column:
    path = F.shiftleft(fingerprint, rotation).bitwiseOR(
        F.shiftrightunsigned(fingerprint, -rotation % _BITS)
    )
    return F.struct(F.lit(rotation).alias("turn"), path.alias("path"))


def _node_at(depth: int) -> Column:
    return F.shiftrightunsigned("path", _BITS - depth).alias("node")


def _subtree_sizes(leaves: DataFrame, depth: int) -> DataFrame:
    return leaves.groupBy("turn", _node_at(depth)).agg(F.count("*").alias("size"))


def _filter_subtree_leaves(
    pairs: DataFrame, leaves: DataFrame, depth: int
) -> DataFrame:
    nodes = pairs.select(
        "turn", F.explode(F.array("left", "right")).alias("node")
    ).distinct()
    return lookup(
        leaves.select("*", _node_at(depth)), nodes, ["turn", "node"], "left_semi"
    ).drop("node")


def _expand_node_pairs(
    pairs: DataFrame, children: DataFrame, levels: int, budget: int
) -> DataFrame:
    """Return the descendant pairs ``levels`` deeper whose prefix distance is within ``budget``."""

    def select_children(side: str) -> DataFrame:
        parent = F.shiftrightunsigned("node", levels).alias(side)
        return children.select(
            "turn", parent, F.struct("node", "size").alias(f"{side}_child")
        )

    left = F.col("left_child.node")
    right = F.col("right_child.node")
    candidates = pairs.join(select_children("left"), ["turn", "left"]).join(
        select_children("right"), ["turn", "right"]
    )
    is_canonical = (F.col("left") != F.col("right")) | (left <= right)
    valid_pairs = candidates.filter(
        is_canonical & (F.bit_count(left.bitwiseXOR(right)) <= budget)
    )
    size = F.greatest("left_child.size", "right_child.size")
    return valid_pairs.select(
        "turn", left.alias("left"), right.alias("right"), size.alias("size")
    )


def _link_small_subtrees(
    pairs: DataFrame, leaves: DataFrame, depth: int, max_distance: int
) -> DataFrame:
    """Join each node pair to its subtrees and traverse them to find edges. All subtrees must fit in a task."""
    subtrees = leaves.groupBy("turn", _node_at(depth)).agg(
        F.sort_array(F.collect_list("path"))
    )
    joined_df = pairs.join(
        subtrees.toDF("turn", "right", "right_paths"), ["turn", "right"]
    )
    joined_df = joined_df.join(
        subtrees.toDF("turn", "left", "left_paths"), ["turn", "left"]
    )
    distance = F.bit_count(F.col("left").bitwiseXOR(F.col("right"))).alias("errors")
    subtree_pairs = joined_df.select("turn", distance, "left_paths", "right_paths")
    return map_batches(
        subtree_pairs,
        partial(_spanning_links, depth, max_distance),
        "node long, neighbor long",
    )


def _spanning_links(
    depth: int, max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    sides = ("left_paths", "right_paths")
    for batch in batches:
        for rows in slice_batch(
            batch,
            sum(batch[side].value_lengths().to_numpy() for side in sides),
            _LEAVES_PER_WALK,
        ):
            subtrees = pa.concat_arrays([rows[side] for side in sides])
            paths = subtrees.flatten().to_numpy().view(np.uint64)
            sizes = subtrees.value_lengths().to_numpy()
            offsets = lengths_to_offsets(sizes)
            distances = rows["errors"].to_numpy()
            left = np.arange(len(rows))
            right = np.where(distances == 0, left, left + len(rows))
            pairs = np.stack(
                [
                    offsets[left],
                    offsets[left + 1],
                    offsets[right],
                    offsets[right + 1],
                    distances,
                ]
            )

            rotations = np.repeat(np.tile(rows["turn"].to_numpy(), 2), sizes).astype(
                np.uint64
            )
            unrotated = (paths >> rotations | paths << (-rotations % _BITS)).view(
                np.int64
            )
            fingerprints, ids = np.unique(unrotated, return_inverse=True)
            roots = np.arange(len(fingerprints))
            for left_leaves, right_leaves in _find_close_leaves(
                paths, pairs, depth, max_distance
            ):
                roots = _union_roots(roots, ids[left_leaves], ids[right_leaves])
            non_roots = np.flatnonzero(roots != np.arange(len(fingerprints)))
            yield {
                "node": fingerprints[non_roots],
                "neighbor": fingerprints[roots[non_roots]],
            }


def _find_close_leaves(
    paths: np.ndarray, pairs: np.ndarray, depth: int, max_distance: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Traverse ``pairs`` and yield the indices of leaf pairs found within ``max_distance``.

    The rows of ``pairs`` are left start, left end, right start, right end and prefix distance.
    """
    stack = [(depth, pairs)]
    while stack:
        depth, pairs = stack.pop()
        if pairs.shape[1] > _PAIRS_PER_STEP:
            stack += [(depth, half) for half in np.array_split(pairs, 2, axis=1)]
            continue
        # When both subtrees contain a single leaf, compute the full Hamming distance directly.
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        left_leaves = pairs[0, is_leaf_pair]
        right_leaves = pairs[2, is_leaf_pair]
        is_match = (
            np.bitwise_count(paths[left_leaves] ^ paths[right_leaves]) <= max_distance
        )
        yield left_leaves[is_match], right_leaves[is_match]
        if is_leaf_pair.all():
            continue

        left, left_end, right, right_end, distances = pairs[:, ~is_leaf_pair]
        zeros_before = lengths_to_offsets(paths >> (_BITS - 1 - depth) & 1 == 0)
        left_bounds = (
            left,
            left + zeros_before[left_end] - zeros_before[left],
            left_end,
        )
        right_bounds = (
            right,
            right + zeros_before[right_end] - zeros_before[right],
            right_end,
        )
        children = np.hstack(
            [
                [*left_bounds[a : a + 2], *right_bounds[b : b + 2], distances + (a ^ b)]
                for a in (0, 1)
                for b in (0, 1)
            ]
        )
        is_nonempty = (children[0] < children[1]) & (children[2] < children[3])
        is_canonical = children[0] <= children[2]
        stack.append(
            (
                depth + 1,
                children[
                    :,
                    is_nonempty
                    & is_canonical
                    & (children[4] <= _distance_budget(depth + 1, max_distance)),
                ],
            )
        )


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the union-find sets of each pair, compressing paths so every element points to its set's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
