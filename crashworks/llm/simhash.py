"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002), matched by a trie self-join.

Texts are read once. Fingerprints are deduplicated before the join, so a group of exact
duplicates costs the same as one document, and only ids and fingerprints are shuffled.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from crashworks.llm.arrays import (
    expand_ranges,
    lengths_to_offsets,
    lengths_to_segment_ids,
)
from crashworks.llm.hamming_trie import hamming_links
from crashworks.llm.tasks import Columns, column, map_texts, passthrough_columns, utf8
from crashworks.llm.texts import Texts
from crashworks.operators.graphs import connected_components
from crashworks.operators.salted_joins import lookup
from crashworks.storage.scratch import ScratchTable

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def fingerprints(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Compute each row's SimHash ``fingerprint`` as a signed 64-bit integer.

    Words are split on ASCII whitespace and ASCII-lowercased. A shingle is ``shingle_words`` words joined
    by spaces, or all words of a shorter text. A bit is 1 if it is set in the XXH64 hash of more than
    half of the shingles, including duplicates. Null texts and texts without words have fingerprint 0.
    """
    return map_texts(
        docs,
        partial(_compute_fingerprints, shingle_words),
        "fingerprint long",
        text,
        keep,
    )


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    text: str = "text"
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Fingerprints match within a Hamming distance of ``max_distance``, and ``component_id`` is the smallest id in
    the connected component. Texts without words are matched like any others. Rows with a null or duplicate id are
    grouped by their own text; a group with only null ids has a null ``component_id``.
    """
    fingerprinted = _materialize_fingerprints(docs, shingle_words, text)
    grouped = lookup(
        fingerprinted,
        _group_representatives(fingerprinted, max_distance),
        ["fingerprint"],
    )
    return grouped.select(
        "row.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    text: str = "text"
) -> DataFrame:
    """Keep exactly one row per ``near_duplicate_groups`` group, preserving all columns.

    The row with the smallest id is kept, with nulls last. Ties are broken by row content.
    """
    representatives = _group_representatives(
        _materialize_fingerprints(docs, shingle_words, text), max_distance
    )
    tiebreaker = F.struct(*map(column, passthrough_columns(docs.columns, [text]))).cast(
        "string"
    )
    # Cast the key to its materialized type so the window and the join share one shuffle of the texts.
    join_key = _row_key(text).cast(representatives.schema["first"].dataType)
    keyed = docs.select(
        F.struct("*").alias("doc"), join_key.alias("first"), tiebreaker.alias("others")
    )
    ranked = keyed.withColumn(
        "copy", F.row_number().over(Window.partitionBy("first").orderBy("others"))
    )
    return (
        ranked.filter(F.col("copy") == 1)
        .join(representatives.select("first").distinct(), "first")
        .select("doc.*")
    )


def _row_key(text: str) -> Column:
    """Build a key that sorts by id with nulls last and distinguishes different texts with the same id."""
    doc_id = F.col("doc_id")
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        F.xxhash64(utf8(text)).alias("digest"),
    )


def _materialize_fingerprints(
    docs: DataFrame, shingle_words: int, text: str
) -> DataFrame:
    keyed = docs.select(_row_key(text).alias("row"), column(text).alias("text"))
    return ScratchTable(
        fingerprints(keyed, shingle_words=shingle_words, keep=["row"]), "fingerprints"
    ).frame


def _group_representatives(fingerprinted: DataFrame, max_distance: int) -> DataFrame:
    """Map each distinct ``fingerprint`` to the smallest row key in its group (``first``)."""
    nodes = ScratchTable(
        fingerprinted.groupBy("fingerprint").agg(F.min("row").alias("row")), "classes"
    ).frame
    components = connected_components(
        hamming_links(nodes, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    labelled = nodes.join(components, "fingerprint", "left")
    members = ScratchTable(
        labelled.withColumn("component", F.coalesce("component", "fingerprint")),
        "members",
    ).frame
    representatives = members.groupBy("component").agg(F.min("row").alias("first"))
    return lookup(members.drop("row"), representatives, ["component"]).select(
        "fingerprint", "first"
    )


def _compute_fingerprints(shingle_words: int, texts: Texts) -> Columns:
    word_mask = texts.visible()
    words = texts.runs(word_mask)
    normalized = np.insert(
        texts.ascii_lower().data[word_mask], np.cumsum(words.lengths), ord(" ")
    ).tobytes()
    word_offsets = lengths_to_offsets(words.lengths + 1)

    widths = np.minimum(words.per_text, shingle_words)
    n_shingles = np.where(widths > 0, words.per_text - widths + 1, 0)
    first_words = expand_ranges(words.bounds[:-1], n_shingles)
    spans = zip(
        word_offsets[first_words].tolist(),
        (word_offsets[first_words + np.repeat(widths, n_shingles)] - 1).tolist(),
    )
    hashes = np.array(
        [xxh64_intdigest(normalized[start:end], _SEED) for start, end in spans], "<u8"
    )

    # Building a histogram for each of the eight hash bytes is much cheaper than counting all 64 bits.
    bin_offsets = 256 * lengths_to_segment_ids(n_shingles)
    histograms = (
        np.bincount(bin_offsets + byte, minlength=256 * len(texts))
        for byte in hashes.view("u1").reshape(-1, 8).T
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ _BITS_OF_BYTE for histogram in histograms]
    )
    return {
        "fingerprint": np.packbits(
            2 * bit_counts > n_shingles[:, None], axis=1, bitorder="little"
        )
        .view("<i8")
        .ravel()
    }
