"""Route suffixes to shards so that all suffixes with the same prefix are sorted together.

A window's anchor is its minimizer: the minimum hash among its substrings of a fixed, shorter length. Equal
windows have equal anchors, and adjacent windows usually share one, so there are ten times fewer anchors than bytes.
Anchors are grouped across the cluster, and each gets a routing key (``home``): one of the segments containing it.

- All windows with the same anchor have the same routing key, so equal windows are always co-located.
- A duplicated passage has the same routing key throughout, so it is shuffled as one contiguous run.
- A window whose anchor occurs in no other segment cannot have a duplicate there, so it is skipped.

Hash collisions do not affect correctness: they can only cause more windows to be sorted, never fewer.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from crashworks.llm.arrays import (
    SubstringHashes,
    binary_array,
    expand_ranges,
    is_run_start,
    mix64,
    lengths_to_segment_ids,
    sort_with_order,
)
from crashworks.llm.tasks import Columns, map_batches, map_groups, text_slices
from crashworks.llm.texts import Texts
from crashworks.session import get_shuffle_partitions

# An entry encodes a run of windows in 63 bits. From high to low bits: the segment tag, the first window's offset
# in the segment, the number of additional windows, and two flags.
TAG_BITS = 43
SEGMENT_BITS = 13
_RUN_BITS = 5
_FLAG_BITS = 2
_TAG_SHIFT = SEGMENT_BITS + _RUN_BITS + _FLAG_BITS
_FIRST_IN_SEGMENT, _COMMON = 1, 2

_ANCHOR_CHOICES = 19
_ENTRIES_PER_DISPATCH = 1 << 20
_HOT_ANCHOR_ENTRIES = 16
_TEXT_BYTES_PER_BUCKET = 1 << 23
_SLICE_BYTES = 1 << 15
# Entries are packed with 32 bits of their anchor or routing key, as one row per entry would triple the shuffle size.
_PACKETS_SCHEMA = "bucket int, keys binary, entries binary"


def route_windows(segments: DataFrame, width: int, total_bytes: int) -> DataFrame:
    """Return the runs of windows that need sorting: ``tag``, ``start``, number of ``windows`` and ``home``.

    Each row of ``segments`` has a pseudo-random ``tag`` of ``TAG_BITS`` bits and the ``bytes`` of 1 to
    ``2 ** SEGMENT_BITS`` windows of ``width`` bytes. ``total_bytes`` sets the bucket count, with one task per bucket.
    """
    buckets = max(
        get_shuffle_partitions(segments.sparkSession),
        -(-total_bytes // _TEXT_BYTES_PER_BUCKET),
    )

    def map_buckets(
        packets: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
    ) -> DataFrame:
        return map_groups(
            packets.repartitionById(buckets, "bucket"), ["bucket"], func, schema
        )

    by_segment = map_buckets(
        anchor_packets(segments, width, buckets),
        partial(_assign_homes, buckets),
        _PACKETS_SCHEMA,
    )
    return map_buckets(
        by_segment, _merge_runs, "tag long, start int, windows int, home long"
    )


def anchor_packets(segments: DataFrame, width: int, buckets: int) -> DataFrame:
    """Compute the anchors of all windows and pack them by destination ``bucket``.

    An entry's destination depends on the neighbouring segments. After an executor is lost, some buckets have read a
    task's first attempt and the rest read its retry, so each partition is sorted to make the output deterministic.
    """
    sorted_segments = segments.select("tag", "bytes").sortWithinPartitions(
        "tag", "bytes"
    )
    return map_batches(
        sorted_segments, partial(_emit_anchor_packets, width, buckets), _PACKETS_SCHEMA
    )


def _emit_anchor_packets(
    width: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    buffer, n_buffered, n_segments = [], 0, 0
    for batch, segments in text_slices(batches, _SLICE_BYTES):
        anchors, entries, segment_ids = _select_anchors(
            segments, batch["tag"].to_numpy(), width
        )
        buffer.append((anchors, entries, segment_ids + n_segments))
        n_buffered = n_buffered + len(entries)
        n_segments = n_segments + len(segments)
        if n_buffered >= _ENTRIES_PER_DISPATCH:
            yield _route_entries(buckets, *map(np.concatenate, zip(*buffer)))
            buffer, n_buffered = [], 0
    if buffer:
        yield _route_entries(buckets, *map(np.concatenate, zip(*buffer)))


def _select_anchors(
    segments: Texts, tags: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the anchor, encoded entry and segment index of each run of windows that share an anchor."""
    n_candidates = min(_ANCHOR_CHOICES, 1 + width // 2)
    min_hashes = SubstringHashes(segments.data).sliding(width - n_candidates + 1)
    n_compared = 1
    while n_compared < n_candidates:
        step = min(n_compared, n_candidates - n_compared)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        n_compared = n_compared + step
    anchors = np.zeros(len(segments.data), np.uint64)
    np.multiply(
        min_hashes | 1,
        segments.fits(width)[: len(min_hashes)],
        out=anchors[: len(min_hashes)],
    )

    runs = segments.runs(anchors)
    entries_per_run = ((runs.lengths - 1) >> _RUN_BITS) + 1
    run_ids = lengths_to_segment_ids(entries_per_run)
    starts = runs.starts[run_ids] + (expand_ranges(0, entries_per_run) << _RUN_BITS)
    segment_ids = runs.owners[run_ids]
    extra_windows = np.minimum(runs.ends[run_ids] - starts, 1 << _RUN_BITS) - 1
    positions = tags[segment_ids] << SEGMENT_BITS | (
        starts - segments.offsets[segment_ids]
    )
    return (
        mix64(anchors[starts]),
        (positions << _RUN_BITS | extra_windows) << _FLAG_BITS,
        segment_ids,
    )


def _route_entries(
    buckets: int, anchors: np.ndarray, entries: np.ndarray, segment_ids: np.ndarray
) -> Columns:
    """Partition entries into buckets by anchor.

    A locally hot anchor needs no global count and is its own routing key. One flagged entry goes to its bucket,
    and the rest are spread over all buckets to avoid skew when a passage occurs in every document.
    """
    _, order = sort_with_order(anchors >> 24)
    anchors, entries = anchors[order], entries[order]
    is_group_start = is_run_start(anchors)
    group_sizes = np.diff(np.flatnonzero(is_group_start), append=len(anchors))
    is_hot = np.repeat(group_sizes > _HOT_ANCHOR_ENTRIES, group_sizes)
    should_spread = is_hot & ~is_group_start
    should_emit = ~should_spread | is_run_start(entries)

    bucket_ids = (
        np.where(should_spread, mix64(entries.view(np.uint64)), anchors >> 32) % buckets
    )
    entries |= _COMMON * is_hot | _FIRST_IN_SEGMENT * (
        is_group_start | is_run_start(segment_ids[order])
    )
    return _encode_packets(
        bucket_ids[should_emit], anchors[should_emit], entries[should_emit]
    )


def _assign_homes(buckets: int, packets: pa.RecordBatch) -> Columns:
    """Assign routing keys to the entries of shared anchors and bucket them by source segment."""
    anchors, entries = _decode_packets(packets)
    anchors, order = sort_with_order(anchors)
    entries = entries[order]
    group_starts = np.flatnonzero(is_run_start(anchors))
    group_sizes = np.diff(group_starts, append=len(entries))
    is_hot = np.bitwise_or.reduceat(entries, group_starts) & _COMMON > 0
    is_shared = is_hot | (
        np.add.reduceat(entries & _FIRST_IN_SEGMENT, group_starts) > 1
    )
    routing_keys = np.where(
        is_hot,
        anchors[group_starts],
        np.minimum.reduceat(entries, group_starts) >> _TAG_SHIFT,
    )
    entries = entries[np.repeat(is_shared, group_sizes)]
    return _encode_packets(
        (entries >> _TAG_SHIFT) % buckets,
        np.repeat(routing_keys[is_shared], group_sizes[is_shared]),
        entries,
    )


def _merge_runs(packets: pa.RecordBatch) -> Columns:
    routing_keys, entries = _decode_packets(packets)
    runs, order = sort_with_order(entries >> _FLAG_BITS)
    is_distinct = is_run_start(runs) | is_run_start(routing_keys[order])
    runs = runs[is_distinct]
    routing_keys = routing_keys[order][is_distinct]
    positions = runs >> _RUN_BITS
    n_windows = runs % (1 << _RUN_BITS) + 1
    is_boundary = is_run_start(routing_keys) | is_run_start(positions >> SEGMENT_BITS)
    is_boundary[1:] |= positions[1:] != (positions + n_windows)[:-1]
    tags, starts = np.divmod(positions[is_boundary], 1 << SEGMENT_BITS)
    total_windows = np.add.reduceat(n_windows, np.flatnonzero(is_boundary))
    return {
        "tag": tags,
        "start": starts,
        "windows": total_windows,
        "home": routing_keys[is_boundary],
    }


def _encode_packets(
    bucket_ids: np.ndarray, keys: np.ndarray, entries: np.ndarray
) -> Columns:
    bucket_ids, order = sort_with_order(bucket_ids)
    offsets = np.append(np.flatnonzero(is_run_start(bucket_ids)), len(bucket_ids))
    keys = binary_array(keys.astype("<u4")[order], offsets)
    return {
        "bucket": bucket_ids[offsets[:-1]],
        "keys": keys,
        "entries": binary_array(entries.astype("<i8")[order], offsets),
    }


def _decode_packets(packets: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return Texts.from_arrow(packets["keys"]).data.view("<u4"), Texts.from_arrow(
        packets["entries"]
    ).data.view("<i8")
