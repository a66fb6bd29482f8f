"""Helpers for running NumPy code on text in Spark: mapping over size-bounded slices and aggregating feature counts."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from crashworks.llm.arrays import binary_array, lengths_to_offsets
from crashworks.llm.texts import Texts

# Intermediate arrays are tens of times larger than a slice; this size keeps them close to the CPU cache size.
SLICE_BYTES = 1 << 18
_COUNTERS_PER_ROW = 1 << 10

Columns = Mapping[str, Any]


def column(name: str) -> Column:
    """Return the column with this literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def utf8(name: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(column(name).cast("string"), F.lit("")).cast("binary")


def passthrough_columns(
    keep: Iterable[str], output_columns: Iterable[str]
) -> list[str]:
    """Return the names in ``keep`` that are not replaced by ``output_columns``, ignoring case."""
    output_names = {name.lower() for name in output_columns}
    return [name for name in keep if name.lower() not in output_names]


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields columns by name, as NumPy arrays, Arrow arrays or lists."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for result in func(batches):
            yield _to_record_batch(result, arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group as a single record batch. The caller must bound the group size."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.table(
            _to_record_batch(func(pa.concat_batches(group.to_batches())), arrow_schema)
        )

    return df.groupBy(*keys).applyInArrow(process_group, spark_schema)


def slice_batch(
    batch: pa.RecordBatch, sizes: np.ndarray, max_size: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices whose ``sizes`` sum to at most ``max_size``. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < batch.num_rows:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield batch.slice(start, end - start)
        start = end


def text_slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Yield slices of about ``slice_bytes`` with their texts. Each batch's last column must come from ``utf8``."""
    for batch in batches:
        for batch_slice in slice_batch(
            batch, pc.binary_length(batch.columns[-1]).to_numpy(), slice_bytes
        ):
            yield batch_slice, Texts.from_arrow(batch_slice.columns[-1])


def map_texts(
    df: DataFrame,
    func: Callable[..., Columns],
    schema: str,
    text: str,
    keep: Sequence[str],
    *,
    arguments: Sequence[Column] = (),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Map each input row to the ``keep`` columns plus the computed ``schema`` columns, without a shuffle.

    ``func`` receives each slice as ``Texts``, followed by the ``arguments`` columns as Arrow arrays.
    """
    result_schema = StructType.fromDDL(schema)
    passthrough = passthrough_columns(keep, result_schema.names)
    inputs = [*map(column, passthrough), *arguments, utf8(text)]
    input_df = df.select(*[expr.alias(f"input{i}") for i, expr in enumerate(inputs)])
    passthrough_fields = [
        StructField(name, field.dataType)
        for name, field in zip(passthrough, input_df.schema)
    ]

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch_slice, texts in text_slices(batches, slice_bytes):
            yield {
                **dict(zip(passthrough, batch_slice.columns)),
                **func(texts, *batch_slice.columns[len(passthrough) : -1]),
            }

    return map_batches(
        input_df,
        process_partition,
        StructType(passthrough_fields + result_schema.fields),
    )


def count_features(
    df: DataFrame,
    extract_features: Callable[[Texts], np.ndarray],
    n_features: int,
    text: str,
    group: Column,
) -> dict[str, np.ndarray]:
    """Count the occurrences of each feature per non-null ``group``, keyed by the group cast to a string.

    Each task accumulates one count array per group. Blocks of counters are then summed across the cluster, so
    neither the shuffle nor the result is affected by group skew, and exactly ``n_features``
    counters per group are returned. The caller must bound the number of groups.
    """
    n_blocks = -(-n_features // _COUNTERS_PER_ROW)
    schema = "group string, block int, counters binary"

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals = defaultdict(lambda: np.zeros(n_blocks * _COUNTERS_PER_ROW, np.int64))
        for batch in batches:
            for name in batch["group"].unique().to_pylist():
                for _, texts in text_slices(
                    [batch.filter(pc.equal(batch["group"], name))]
                ):
                    np.add.at(totals[name], extract_features(texts), 1)
        for name, total in totals.items():
            counters = binary_array(total, np.arange(n_blocks + 1) * _COUNTERS_PER_ROW)
            yield {
                "group": [name] * n_blocks,
                "block": np.arange(n_blocks),
                "counters": counters,
            }

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sums = defaultdict(lambda: np.zeros(_COUNTERS_PER_ROW, np.int64))
        for batch in batches:
            for name, block, counters in zip(*batch.columns):
                sums[name.as_py(), block.as_py()] += np.frombuffer(
                    counters.as_buffer(), np.int64
                )
        if sums:
            names, block_ids = zip(*sums)
            yield {
                "group": names,
                "block": block_ids,
                "counters": [total.tobytes() for total in sums.values()],
            }

    input_df = df.select(
        group.cast("string").alias("group"), utf8(text).alias("text")
    ).dropna(subset="group")
    counts_df = map_batches(
        map_batches(input_df, count_partition, schema).repartition("group", "block"),
        merge_counts,
        schema,
    )
    result = defaultdict(lambda: np.zeros((n_blocks, _COUNTERS_PER_ROW), np.int64))
    for name, block, counters in counts_df.collect():
        result[name][block] = np.frombuffer(counters, np.int64)
    return {name: result[name].ravel()[:n_features] for name in sorted(result)}


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def to_arrow_array(values: Any, data_type: pa.DataType) -> pa.Array:
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return pa.record_batch(
        [to_arrow_array(columns[field.name], field.type) for field in schema], schema
    )
