"""Sequence packing by power-of-two decomposition (Pouransari et al., "Dataset Decomposition", 2024).

Each document is split into as many maximum-length sequences as fit, followed by one sequence for each set
bit of the remaining length. Batches are drawn from buckets of equal-length sequences, so no padding is
needed and no sequence crosses a document boundary.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashworks.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
)
from crashworks.llm.tasks import (
    Columns,
    column,
    map_batches,
    text_slices,
    passthrough_columns,
    utf8,
)
from crashworks.llm.tokenizer import BatchTokenizer
from crashworks.storage.files import read_bytes
from crashworks.storage.scratch import ScratchTable

# Larger slices let the tokenizer reuse encodings across more repeated words.
_SLICE_BYTES = 1 << 22
_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


def pack_documents(docs: DataFrame, tokenizer_file: str, path: str, **options) -> None:
    """Pack ``docs`` into numbered sequences and write Parquet to the new directory ``path``, partitioned by length."""
    assign_sequence_ids(
        tokenize_and_split(docs, tokenizer_file, **options)
    ).write.partitionBy("length").parquet(path)


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    max_length: int = 1024,
    end_id: int = 0,
    text: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the token ids into chunks, longest first.

    Each chunk has ``doc_id``, ``start`` (token offset), ``length``, ``doc_tokens`` and its ``ids`` as
    little-endian unsigned 32-bit integers. A null or empty text produces one chunk containing ``end_id``.
    Rows are processed independently, so null ids pass through and duplicate rows produce duplicate chunks.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError(f"max_length must be a power of two, not {max_length}.")
    spark = docs.sparkSession
    tokenizer_config = spark.sparkContext.broadcast(
        read_bytes(spark, tokenizer_file).decode()
    )

    def tokenize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        tokenizer = None
        for rows, texts in text_slices(batches, _SLICE_BYTES):
            tokenizer = tokenizer or BatchTokenizer(tokenizer_config.value)
            tokens = tokenizer.encode(texts)
            token_ids = np.insert(tokens.data, tokens.offsets[1:], end_id)
            token_counts = tokens.lengths + 1
            doc_indices, lengths = _power_of_two_lengths(token_counts, max_length)
            chunk_offsets = lengths_to_offsets(lengths)
            yield {
                "doc_id": rows["doc_id"].take(doc_indices),
                "start": chunk_offsets[:-1]
                - lengths_to_offsets(token_counts)[doc_indices],
                "length": lengths,
                "doc_tokens": token_counts[doc_indices],
                "ids": binary_array(token_ids.astype("<u4", copy=False), chunk_offsets),
            }

    return map_batches(
        docs.select(F.col("doc_id").cast("long"), utf8(text)),
        tokenize_partition,
        _PIECES_SCHEMA,
    )


def assign_sequence_ids(chunks: DataFrame, *, num_shards: int = 4096) -> DataFrame:
    """Assign each chunk its own sequence by adding ``sequence_id``, ``offset`` (always 0) and ``bucket``.

    The bucket is log2 of the length. Ids are contiguous from 0 and ordered by bucket, so an id range within a
    bucket is a batch of equal-length sequences. Order within a bucket is pseudorandom, deterministic and
    independent of partitioning. Duplicate chunks get distinct ids. Other columns pass through.

    Each bucket is numbered in ``num_shards`` parallel shards. Only their offsets, ``num_shards`` per length,
    are broadcast.
    """
    passthrough_cols = passthrough_columns(
        chunks.columns, ["sequence_id", "offset", "bucket"]
    )
    materialized_df = ScratchTable(
        chunks.select(*map(column, passthrough_cols)), "pieces"
    ).frame
    shard_id = F.pmod(F.xxhash64("doc_id", "start", "doc_tokens"), F.lit(num_shards))
    sharded_df = materialized_df.select(
        F.struct("*").alias("piece"), "length", shard_id.alias("lane")
    )

    shard_sizes = sharded_df.groupBy("length", "lane").count()
    first_id = F.sum("count").over(Window.orderBy("length", "lane")) - F.col("count")
    shard_offsets = shard_sizes.select("length", "lane", first_id.alias("first_id"))
    row_index = (
        F.row_number().over(Window.partitionBy("length", "lane").orderBy("piece")) - 1
    )
    indexed_df = sharded_df.withColumn("place", row_index).join(
        F.broadcast(shard_offsets), ["length", "lane"]
    )
    return indexed_df.select(
        "piece.*",
        (F.col("first_id") + F.col("place")).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
        F.bit_count(F.col("length") - 1).alias("bucket"),
    )


def _power_of_two_lengths(
    token_counts: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and length of each chunk, in order."""
    powers = max_length >> np.arange(max_length.bit_length())
    counts = token_counts[:, None] // powers
    counts[:, 1:] &= 1
    return lengths_to_segment_ids(counts.sum(axis=1)), np.repeat(
        np.tile(powers, len(token_counts)), counts.ravel()
    )
