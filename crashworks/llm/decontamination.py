"""Detect and remove benchmark contamination in training text.

A temporary word-level FM-index is built for each corpus shard. All benchmark phrases are searched in the
index, and their occurrences are located and merged into spans. Documents are never shuffled.
"""

from collections import defaultdict
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashworks.llm.arrays import (
    covered,
    distinct,
    expand_ranges,
    list_array,
    lengths_to_segment_ids,
)
from crashworks.llm.fm_index import FMIndex
from crashworks.llm.tasks import Columns, column, map_texts, passthrough_columns, utf8
from crashworks.llm.texts import Spans, Texts
from crashworks.storage.scratch import ScratchTable

_MATCH_FIELDS = {
    "spans": "array<struct<start: long, end: long>>",
    "item_ids": "array<string>",
}
_RESULT_FIELDS = {
    "n_words": "long",
    "n_hit": "long",
    **_MATCH_FIELDS,
    "remainder": "binary",
}
_ITEM_OVERHEAD_BYTES = 16


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 10,
    shard_bytes: int = 1 << 21,
    block_bytes: int = 1 << 23,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Search each document for word windows from ``benchmark``, which has ``item_id`` and ``text`` columns.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. Returns:

    - ``n_words`` and ``n_hit``: the total word count and the number of words covered by a matching window.
    - ``spans``: the maximal runs of matched words, as UTF-8 byte offsets.
    - ``item_ids``: the distinct ids of the matched items, as sorted strings.
    - ``remainder``: the text with the spans removed, or null if there are no matches.

    Null texts have no words, and items without words match nothing. Items with a null id still match but are
    omitted from ``item_ids``. Documents are processed independently, so null and duplicate ids pass through.

    The benchmark size is computed first. It is then broadcast in blocks of about ``block_bytes``, with one
    pass over the corpus per block.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive.")
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item_id"), utf8("text").alias("text")
    )
    item_bytes = (
        F.length("text")
        + F.coalesce(F.octet_length("item_id"), F.lit(0))
        + _ITEM_OVERHEAD_BYTES
    )
    num_blocks = 1 + (items.agg(F.sum(item_bytes)).first()[0] or 0) // block_bytes

    passthrough_cols = passthrough_columns(keep, _RESULT_FIELDS)
    aliases = [f"kept{i}" for i in range(len(passthrough_cols))]
    empty_matches = [F.array().cast(data_type) for data_type in _MATCH_FIELDS.values()]
    df = docs.select(column(text), *empty_matches, *map(column, passthrough_cols)).toDF(
        "text", *_MATCH_FIELDS, *aliases
    )
    schema = ", ".join(map(" ".join, _RESULT_FIELDS.items()))
    match_cols = list(map(F.col, _MATCH_FIELDS))

    def search_block(
        source_df: DataFrame, block: int, keep_cols: list[str]
    ) -> DataFrame:
        block_items = (
            items.filter(
                F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block
            )
            .distinct()
            .toArrow()
        )
        phrases = docs.sparkSession.sparkContext.broadcast(
            _build_benchmark_windows(block_items, window_words)
        )
        search_fn = partial(_search_shard, phrases)
        return map_texts(
            source_df,
            search_fn,
            schema,
            "text",
            keep_cols,
            arguments=match_cols,
            slice_bytes=shard_bytes,
        )

    scratch = None
    for block in range(1, num_blocks):
        previous = scratch
        scratch = ScratchTable(
            search_block(df, block, [*aliases, "text"]).drop("remainder"), "searched"
        )
        df = scratch.frame
        if previous:
            previous.discard()
    return (
        search_block(df, 0, aliases)
        .withColumn("remainder", F.col("remainder").cast("string"))
        .toDF(*passthrough_cols, *_RESULT_FIELDS)
    )


def _words(texts: Texts) -> tuple[Spans, pa.DictionaryArray]:
    lower = texts.ascii_lower()
    spans, tokens = lower.words(
        (lower.data - ord("a") < 26) | (lower.data - ord("0") < 10) | (lower.data > 127)
    )
    return spans, tokens.dictionary_encode()


def _build_benchmark_windows(
    items: pa.Table, window_words: int
) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray, pa.Array]:
    """Return the dictionary-encoded words of all items, and each window's start index, length and item id."""
    spans, words = _words(Texts.from_arrow(items["text"].combine_chunks()))
    widths = np.minimum(spans.per_text, window_words)
    window_counts = np.where(widths > 0, spans.per_text - widths + 1, 0)
    item_ids = pa.DictionaryArray.from_arrays(
        lengths_to_segment_ids(window_counts), items["item_id"].combine_chunks()
    )
    return (
        words,
        expand_ranges(spans.bounds[:-1], window_counts),
        np.repeat(widths, window_counts),
        item_ids,
    )


def _search_shard(
    phrases: Broadcast, texts: Texts, earlier_spans: pa.Array, earlier_items: pa.Array
) -> Columns:
    benchmark_tokens, starts, lengths, item_ids = phrases.value
    words, tokens = _words(texts)
    # Terminate each document with symbol 0 so that matches cannot cross document boundaries.
    shard = np.insert(tokens.indices.to_numpy() + 1, words.bounds[1:], 0)
    doc_indices = np.cumsum(shard == 0)
    index = FMIndex(shard)

    symbols = (
        pc.index_in(benchmark_tokens.dictionary, tokens.dictionary)
        .fill_null(-2)
        .to_numpy()
        + 1
    )
    rows, counts = index.search(
        symbols[benchmark_tokens.indices.to_numpy()], starts, lengths
    )
    matched_windows = np.flatnonzero(counts)
    # Deduplicate identical windows so that each phrase is located only once.
    _, first_indices, phrase_ids = np.unique(
        rows[matched_windows] << 32 | lengths[matched_windows], True, True
    )
    unique_windows = matched_windows[first_indices]
    positions = index.locate(
        expand_ranges(rows[unique_windows], counts[unique_windows])
    )
    match_phrase_ids = lengths_to_segment_ids(counts[unique_windows])

    items_by_phrase = defaultdict(set)
    items_by_doc = [set(ids) for ids in earlier_items.to_pylist()]
    for phrase_id, item_id in zip(
        phrase_ids.tolist(), item_ids.take(matched_windows).to_pylist()
    ):
        items_by_phrase[phrase_id].add(item_id)
    for doc_index, phrase_id in zip(
        *np.divmod(distinct(doc_indices[positions] << 32 | match_phrase_ids), 1 << 32)
    ):
        items_by_doc[doc_index] |= items_by_phrase[phrase_id]

    match_starts = positions - doc_indices[positions]
    match_mask = covered(
        len(words.starts),
        match_starts,
        match_starts + lengths[unique_windows][match_phrase_ids],
    )
    doc_offsets = texts.offsets[
        lengths_to_segment_ids(earlier_spans.value_lengths().to_numpy())
    ]
    bounds = (
        np.searchsorted(words.starts, bound.to_numpy() + doc_offsets)
        for bound in earlier_spans.flatten().flatten()
    )
    match_mask |= covered(len(match_mask), *bounds)
    return {
        "item_ids": [sorted(ids - {None}) for ids in items_by_doc],
        **_remove_matched_spans(texts, words, match_mask),
    }


def _remove_matched_spans(
    texts: Texts, words: Spans, match_mask: np.ndarray
) -> Columns:
    """Merge consecutive matched words into spans and remove those spans from the text."""
    word_flags = Texts(match_mask, words.bounds)
    runs = word_flags.runs(match_mask)
    starts = words.starts[runs.starts]
    ends = words.ends[runs.ends - 1]
    doc_offsets = texts.offsets[runs.owners]
    remainder = texts.without(covered(len(texts.data), starts, ends)).to_arrow()
    return {
        "n_words": words.per_text,
        "n_hit": word_flags.count(match_mask),
        "spans": list_array(
            runs.bounds, start=starts - doc_offsets, end=ends - doc_offsets
        ),
        "remainder": remainder.take(
            pa.array(np.arange(len(texts)), mask=runs.per_text == 0)
        ),
    }
