"""Pre-aggregated joins that count matching rows instead of materializing them.

A crash with u units and p persons fans out to u * p joined rows, and one crash can account for a large
share of a table. Each input is therefore aggregated to distinct rows with counts before the join.
This happens map-side, so a key is shuffled once per distinct label rather than once per row.
Pass only the join key and the few columns that the result is grouped by.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashworks.functions.labels import all_not_null
from crashworks.operators.aggregates import count_by, union_by_name
from crashworks.operators.key_probes import hot_keys, is_nearly_unique
from crashworks.operators.salted_joins import lookup
from crashworks.schemas import UNIT_KEY

_MAX_COALESCE_PARTITIONS = 1 << 20


def collapse(rows: DataFrame, name: str = "n") -> DataFrame:
    """Return the distinct rows with their occurrence counts."""
    return count_by(rows, *rows.columns, name=name)


def weighted_join(keys: Sequence[str], *dfs: DataFrame, name: str = "n") -> DataFrame:
    """Inner join all inputs, returning each distinct row with the number of times a plain join would produce it.

    The inputs must not share column names other than ``keys``. Null keys never match.
    """
    weight_cols = [f"_copies_{i}" for i in range(len(dfs))]
    joined = reduce(
        lambda left, right: left.join(right, list(keys)),
        map(collapse, dfs, weight_cols),
    )
    return joined.withColumn(name, reduce(operator.mul, map(F.col, weight_cols))).drop(
        *weight_cols
    )


def weighted_unit_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Inner join on the unit key, returning rows whose weights ``n`` sum to the plain join's row count.

    Unit keys are usually nearly unique, in which case pre-aggregating costs a shuffle per side for no
    benefit. A probe checks this assumption; if it fails, both sides are pre-aggregated and salted.
    """
    keys = union_by_name(left.select(*UNIT_KEY), right.select(*UNIT_KEY)).filter(
        all_not_null(UNIT_KEY)
    )
    if is_nearly_unique(keys, UNIT_KEY):
        return left.join(right, UNIT_KEY).withColumn("n", F.lit(1).cast("long"))
    # A key that is hot on both sides still produces the cross product of their labels.
    joined = lookup(
        collapse(left),
        collapse(right, "_copies"),
        UNIT_KEY,
        hot=hot_keys(keys, UNIT_KEY),
    )
    return joined.withColumn("n", F.col("n") * F.col("_copies")).drop("_copies")


def join_aggregated(
    rows: DataFrame, aggregated: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large, unaggregated DataFrame to a selective one aggregated to one row per key.

    Spark splits skewed join partitions only if both sides come directly from a shuffle. The small side's
    output partitioning is therefore discarded, which is far cheaper than aggregating the large side.
    """
    return rows.join(aggregated.coalesce(_MAX_COALESCE_PARTITIONS), list(keys), how)


def weighted_semi_join(
    keys: Sequence[str], rows: DataFrame, other: DataFrame, name: str = "n"
) -> DataFrame:
    """Return the distinct ``rows`` whose key occurs in ``other``, with their occurrence counts."""
    return collapse(rows, name).join(
        other.select(*keys).distinct(), list(keys), "left_semi"
    )


def weighted_anti_join(
    keys: Sequence[str], rows: DataFrame, other: DataFrame, name: str = "n"
) -> DataFrame:
    """Return the distinct ``rows`` whose key is null or not in ``other``, with their occurrence counts."""
    return collapse(rows, name).join(
        other.select(*keys).distinct(), list(keys), "left_anti"
    )
