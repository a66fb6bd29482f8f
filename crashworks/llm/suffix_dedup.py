"""Exact substring deduplication with a distributed suffix array (Lee et al., 2022).

Suffixes are sharded so that those with the same prefix are co-located (``suffix_routing``). Each shard
is sorted with the difference-cover algorithm, and adjacent prefixes are then compared byte for byte. Only prefix
equality matters, so no ordering across shards is needed. A global suffix array would instead require several
shuffles per level, at about twenty bytes per byte of text.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashworks.llm.arrays import (
    binary_array,
    covered,
    expand_ranges,
    is_run_start,
    list_array,
    lengths_to_segment_ids,
)
from crashworks.llm.difference_cover import suffix_array
from crashworks.llm.suffix_routing import SEGMENT_BITS, TAG_BITS, route_windows
from crashworks.llm.tasks import (
    Columns,
    column,
    map_groups,
    map_texts,
    passthrough_columns,
    utf8,
)
from crashworks.llm.texts import Texts
from crashworks.operators.salted_joins import lookup
from crashworks.session import temporary_settings
from crashworks.storage.scratch import ScratchTable

_MAX_ID = 2**63 - 1
_RESULT_FIELDS = {
    "n_bytes": "long",
    "n_removed": "long",
    "spans": "array<struct<start: long, end: long>>",
    "kept": "binary",
}
# Every step is materialized to a table, so its shuffle files can be deleted immediately.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def remove_duplicate_substrings(
    docs: DataFrame,
    *,
    min_bytes: int = 50,
    whole_characters: bool = False,
    shard_bytes: int = 1 << 17,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that also occurs in a document with a smaller id.

    Returns each row's UTF-8 length ``n_bytes``, ``n_removed``, the maximal removed ``spans`` as byte offsets,
    and the ``kept`` bytes. Matches are found in the original input and never cross document boundaries. Repeats
    confined to one document are kept. With ``whole_characters``, spans are extended to character boundaries.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other, and a null id is
    treated as the maximum long. ``shard_bytes`` sets how much text a task sorts at once; it never affects the result.
    ``docs`` is evaluated several times and must be deterministic, apart from row order.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive.")
    with temporary_settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        repeats = _materialize_duplicate_spans(
            docs.select(*_row_key(text), utf8(text).alias("bytes")),
            min_bytes,
            shard_bytes,
        )
    passthrough = passthrough_columns(keep, _RESULT_FIELDS)
    aliases = [f"kept{i}" for i in range(len(passthrough))]
    keyed = docs.select(*_row_key(text), column(text), *map(column, passthrough)).toDF(
        "rank", "row", "text", *aliases
    )
    schema = ", ".join(map(" ".join, _RESULT_FIELDS.items()))
    joined = keyed.join(repeats, ["rank", "row"], "left")
    deduplicated = map_texts(
        joined,
        partial(_remove_spans, whole_characters),
        schema,
        "text",
        aliases,
        arguments=[F.col("repeats")],
    )
    return deduplicated.toDF(*passthrough, *_RESULT_FIELDS)


def _row_key(text: str) -> list[Column]:
    """Return ``rank`` (the lowest keeps a substring) and a ``row`` hash that distinguishes texts with the same id."""
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID))
    return [rank.alias("rank"), F.xxhash64(rank, utf8(text)).alias("row")]


def _materialize_duplicate_spans(
    texts: DataFrame, width: int, shard_bytes: int
) -> DataFrame:
    """Materialize possibly overlapping ``repeats`` per ``rank`` and ``row``. A row has fewer spans than bytes."""
    segments = _split_into_segments(texts, width)
    total_bytes = texts.agg(F.sum(F.length("bytes"))).first()[0] or 0
    run_bytes = F.col("windows") + (width - 1)
    with ScratchTable(
        route_windows(segments, width, total_bytes), "runs", size=F.sum(run_bytes)
    ) as runs:
        # Combine small `home` groups into shards, and split any that is too large for one task into numbered parts.
        part_counts = runs.frame.groupBy("home").agg(
            F.ceil(F.sum(run_bytes) / (4 * shard_bytes)).alias("parts")
        )
        runs_with_parts = lookup(
            runs.frame, part_counts.filter(F.col("parts") > 1), ["home"], "left"
        )
        combined_shard = F.col("home") % (
            1 + (runs.metrics["size"] or 0) // shard_bytes
        )
        sharded = segments.join(runs_with_parts, "tag").select(
            F.when(F.col("parts").isNull(), combined_shard)
            .otherwise(F.col("home"))
            .alias("shard"),
            F.pmod(F.xxhash64("tag", "start", F.spark_partition_id()), "parts").alias(
                "part"
            ),
            "rank",
            "row",
            (F.col("offset") + F.col("start")).alias("offset"),
            F.substring("bytes", F.col("start") + 1, run_bytes).alias("bytes"),
        )
        pieces = ScratchTable(
            sharded.filter(F.length("bytes") >= width),
            "pieces",
            divided=F.count("part"),
        )

    with pieces:
        shards = pieces.frame
        if pieces.metrics["divided"]:
            shards = shards.unionByName(
                _find_cross_part_duplicates(shards.dropna(subset="part"), width),
                allowMissingColumns=True,
            )
        schema = "rank long, row long, start long, end long"
        spans = map_groups(
            shards, ["shard", "part"], partial(_find_duplicate_spans, width), schema
        ).dropna(subset="row")
        repeats = spans.groupBy("rank", "row").agg(
            F.collect_set(F.struct("start", "end")).alias("repeats")
        )
        return ScratchTable(repeats, "repeats").frame


def _split_into_segments(texts: DataFrame, width: int) -> DataFrame:
    """Split texts into overlapping segments so that every window is contained in exactly one segment."""
    first_tag = F.shiftrightunsigned("row", 65 - TAG_BITS)
    tags = F.sequence(
        first_tag, first_tag + F.shiftright(F.length("bytes") - width, SEGMENT_BITS)
    )
    exploded = texts.select(
        "*",
        F.posexplode_outer(F.when(F.length("bytes") >= width, tags)).alias(
            "number", "tag"
        ),
    )
    offset = F.shiftleft("number", SEGMENT_BITS)
    content = F.substring("bytes", offset + 1, (1 << SEGMENT_BITS) + width - 1)
    return exploded.dropna(subset="tag").select(
        "rank", "row", "tag", offset.alias("offset"), content.alias("bytes")
    )


def _find_cross_part_duplicates(split_shards: DataFrame, width: int) -> DataFrame:
    """Find the windows in each part of a split shard that occur in another part with a lower rank.

    Each part emits only distinct windows, so even the most frequent window has at most one row per part.
    """
    schema = "shard long, part long, rank long, bytes binary"
    windows = map_groups(
        split_shards, ["shard", "part"], partial(_distinct_windows, width), schema
    )
    with_min_rank = windows.withColumn(
        "least", F.min("rank").over(Window.partitionBy("bytes"))
    )
    return with_min_rank.filter(F.col("least") < F.col("rank")).select(
        "shard", "part", F.col("least").alias("rank"), "bytes"
    )


class _SortedShard:
    """A shard's windows in suffix order. Identical pieces are deduplicated before sorting, keeping the minimum rank.

    ``earliest`` holds, for each position in ``pieces``, the minimum rank over all occurrences of the window starting
    there. ``different`` holds one start offset per distinct window, and ``copies`` maps each row to its piece.
    """

    def __init__(self, shard: pa.RecordBatch, width: int):
        encoded = shard["bytes"].dictionary_encode()
        self.pieces = Texts.from_arrow(encoded.dictionary)
        self.copies = encoded.indices.to_numpy()
        ranks = np.full(len(self.pieces), _MAX_ID)
        np.minimum.at(ranks, self.copies, shard["rank"].to_numpy())

        suffixes = suffix_array(self.pieces.data, depth=width)
        starts = suffixes[self.pieces.fits(width)[suffixes]]
        prefixes = (
            sliding_window_view(self.pieces.data, width)[starts]
            .view(f"S{width}")
            .ravel()
        )
        group_starts = np.flatnonzero(is_run_start(prefixes))
        min_ranks = np.minimum.reduceat(
            np.repeat(ranks, self.pieces.lengths)[starts], group_starts
        )
        self.different, self.earliest = starts[group_starts], np.full(
            len(self.pieces.data), _MAX_ID
        )
        self.earliest[starts] = np.repeat(
            min_ranks, np.diff(group_starts, append=len(starts))
        )


def _distinct_windows(width: int, shard: pa.RecordBatch) -> Columns:
    sorted_shard = _SortedShard(shard, width)
    windows = sliding_window_view(sorted_shard.pieces.data, width)[
        sorted_shard.different
    ]
    return {
        "shard": pa.repeat(shard["shard"][0], len(windows)),
        "part": pa.repeat(shard["part"][0], len(windows)),
        "rank": sorted_shard.earliest[sorted_shard.different],
        "bytes": binary_array(windows, np.arange(len(windows) + 1) * width),
    }


def _find_duplicate_spans(width: int, shard: pa.RecordBatch) -> Columns:
    sorted_shard = _SortedShard(shard, width)
    texts = Texts.from_arrow(shard["bytes"])
    min_ranks = sorted_shard.earliest[
        expand_ranges(sorted_shard.pieces.offsets[sorted_shard.copies], texts.lengths)
    ]
    runs = texts.runs(min_ranks < np.repeat(shard["rank"].to_numpy(), texts.lengths))
    shift = (shard["offset"].fill_null(0).to_numpy() - texts.offsets[:-1])[runs.owners]
    keys = {name: shard[name].take(runs.owners) for name in ("rank", "row")}
    return {
        **keys,
        "start": runs.starts + shift,
        "end": runs.ends + shift + (width - 1),
    }


def _remove_spans(whole_characters: bool, texts: Texts, repeats: pa.Array) -> Columns:
    text_offsets = texts.offsets[
        lengths_to_segment_ids(repeats.value_lengths().fill_null(0).to_numpy())
    ]
    starts, ends = (
        bound.to_numpy() + text_offsets for bound in repeats.flatten().flatten()
    )
    if whole_characters:
        is_continuation = np.append(texts.data >> 6 == 0b10, False)
        is_continuation[texts.offsets] = False
        for _ in range(3):
            starts = starts - is_continuation[starts]
            ends = ends + is_continuation[ends]
    is_removed = covered(len(texts.data), starts, ends)
    spans = texts.runs(is_removed)
    remaining = texts.without(is_removed)
    text_offsets = texts.offsets[spans.owners]
    return {
        "n_bytes": texts.lengths,
        "n_removed": texts.lengths - remaining.lengths,
        "spans": list_array(
            spans.bounds,
            start=spans.starts - text_offsets,
            end=spans.ends - text_offsets,
        ),
        "kept": remaining.to_arrow(),
    }
