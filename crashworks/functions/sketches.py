"""Bounded-size sketches for approximate aggregation that can be persisted and merged."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from crashworks.functions.labels import as_column

# 2**15 registers: at most 32 KiB per sketch and a standard error of 0.6%.
_REGISTER_BITS = 15
_TASKS_PER_MERGE = 1_000


def merge_group() -> Column:
    """Return an extra grouping key for a two-stage merge, so that no single task merges every partition's sketch."""
    return F.floor(F.spark_partition_id() / _TASKS_PER_MERGE).alias("merge_group")


def distinct_sketch(column: Column | str) -> Column:
    """Aggregate a group's non-null values into a HyperLogLog sketch."""
    value = as_column(column)
    # Hash the value first because the sketch ignores empty strings.
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), _REGISTER_BITS
    )


def distinct_estimate(sketch: Column | str) -> Column:
    """Estimate the distinct count from a sketch, independent of row order and partitioning."""
    # An unmerged sketch's estimate depends on insertion order. A self-union removes that dependency.
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
