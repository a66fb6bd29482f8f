"""Count and sum helpers. All use partial aggregation before the shuffle and treat null keys as a regular group."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashworks.functions.labels import as_column


def count_by(df: DataFrame, *keys: Column | str, name: str = "n") -> DataFrame:
    """Count rows grouped by ``keys``. With no keys, return a single row, even for empty input."""
    return df.groupBy(*keys).agg(F.count("*").alias(name))


def sum_by(
    df: DataFrame, *keys: Column | str, measures: Sequence[str] = ("n",)
) -> DataFrame:
    """Sum each measure grouped by ``keys``, keeping its column name."""
    return df.groupBy(*keys).agg(
        *[F.sum(measure).alias(measure) for measure in measures]
    )


def distinct_count(df: DataFrame, column: str, name: str = "n") -> DataFrame:
    """One row with the exact number of different values. Unlike ``count_distinct``, it counts null as one."""
    return count_by(df.select(column).distinct(), name=name)


def sum_measures(
    df: DataFrame, key: Column | str, measures: Sequence[Column | str], name: str = "n"
) -> DataFrame:
    """Sum each measure per key, then add the sums. The total is null if any measure is all null for that key."""
    return df.groupBy(key).agg(reduce(operator.add, map(F.sum, measures)).alias(name))


def sum_where(condition: Column | str, weight: Column | str = "n") -> Column:
    """Sum ``weight`` over a group's rows that match ``condition``, or return 0 if none match."""
    return F.sum(F.when(as_column(condition), as_column(weight)).otherwise(0))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    Grouping the union by a shared key combines the tables in a single shuffle and avoids the
    row fan-out of a join.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
