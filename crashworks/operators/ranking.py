"""Deterministic rankings: measure descending, ties broken by code point, nulls last in both."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashworks.functions.labels import is_missing
from crashworks.operators.aggregates import count_by
from crashworks.storage.scratch import ScratchTable

# Maximum number of rows to sort in a single task.
MAX_SINGLE_TASK_ROWS = 200_000


def ranking_order(measure: str, tiebreaker: str) -> list[Column]:
    """Return the sort order shared by all rankings."""
    return [F.col(measure).desc_nulls_last(), F.col(tiebreaker).asc_nulls_last()]


def top_k(df: DataFrame, measure: str, k: int, tiebreaker: str) -> DataFrame:
    """Return the top ``k`` rows with a leading ``rank`` column. Each task keeps ``k`` rows, avoiding a full sort."""
    top_rows = df.orderBy(*ranking_order(measure, tiebreaker)).limit(k)
    # Express the same order as an ascending sort key, so the k rows can be numbered within an array.
    sort_key = F.struct(
        F.col(measure).isNull(), -F.col(measure), F.col(tiebreaker).isNull(), tiebreaker
    )
    collected = top_rows.agg(
        F.sort_array(
            F.collect_list(F.struct(sort_key, F.struct("*").alias("row")))
        ).alias("podium")
    )
    numbered = collected.select(F.posexplode("podium").alias("position", "entry"))
    return numbered.select(
        (F.col("position") + 1).cast("long").alias("rank"), "entry.row.*"
    )


def get_rank_range(
    df: DataFrame, measure: str, first: int, last: int, tiebreaker: str
) -> DataFrame:
    """Return any rows ranked ``first`` through ``last``, with a leading ``rank`` column."""
    return top_k(df, measure, last, tiebreaker).filter(F.col("rank") >= first)


def first_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    k: int = 1,
) -> DataFrame:
    """Return the first ``k`` rows per group. Spark drops the rest before the shuffle, so skewed groups are cheap."""
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number)
        .filter(F.col("_position") <= k)
        .drop("_position")
    )


def top_per_group(
    df: DataFrame, group_col: str, measure: str, tiebreaker: str
) -> DataFrame:
    """Return the single row with the largest measure per group. Nulls can form a group and can rank first."""
    return first_k_per_group(df, [group_col], ranking_order(measure, tiebreaker))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], timestamp_col: str = "received_ts"
) -> DataFrame:
    """Return the latest row per key, breaking ties by the remaining columns in descending order, nulls last."""
    other_cols = [name for name in df.columns if name not in (*keys, timestamp_col)]
    return first_k_per_group(
        df,
        keys,
        [F.col(name).desc_nulls_last() for name in (timestamp_col, *other_cols)],
    )


def top_k_frequent_values(
    population: DataFrame,
    column: str,
    k: int,
    excluded: Sequence[str] = (),
    weight_col: str | None = None,
) -> DataFrame:
    """Return ``rank``, the value and ``n`` for the ``k`` most frequent values, ignoring nulls and ``excluded``.

    Pass ``weight_col`` if the population holds pre-aggregated counts. No filter is pushed below that
    aggregation, so rankings of several of its columns share one scan.
    """
    row_weight = F.when(
        ~is_missing(column, excluded), F.col(weight_col) if weight_col else 1
    )
    counts = population.groupBy(column).agg(F.sum(row_weight).alias("n"))
    return top_k(counts.filter(F.col("n") > 0), "n", k, column)


def filter_most_frequent(
    df: DataFrame,
    column: str,
    k: int,
    population: DataFrame | None = None,
    excluded: Sequence[str] = (),
) -> DataFrame:
    """Keep rows whose value is among the ``k`` most frequent in ``population``, which defaults to ``df``.

    Only those ``k`` values are broadcast; ``df`` is not shuffled.
    """
    top_values = top_k_frequent_values(
        df if population is None else population, column, k, excluded
    )
    return df.join(F.broadcast(top_values.select(column)), column, "left_semi").select(
        *df.columns
    )


def with_frequency_rank(
    df: DataFrame,
    column: str,
    k: int,
    counts: DataFrame,
    name: str,
    excluded: Sequence[str] = (),
) -> DataFrame:
    """Add each value's rank by ``n`` in ``counts``. Only the top ``k`` values are broadcast; the rest get null."""
    ranks = top_k_frequent_values(counts, column, k, excluded, "n").select(
        column, F.col("rank").alias(name)
    )
    return df.join(F.broadcast(ranks), column, "left").select(*df.columns, name)


def with_global_ranks(
    df: DataFrame,
    ranks: dict[str, str],
    tiebreaker: str,
    one_task_rows: int = MAX_SINGLE_TASK_ROWS,
) -> DataFrame:
    """Add a 1-based global rank for each measure. ``ranks`` maps new column names to measures.

    The input is materialized once and counted. Up to ``one_task_rows`` rows are ranked with a
    single-partition window; larger inputs use a distributed sort.
    """
    materialized = ScratchTable(df, "ranking")
    ranked = materialized.frame
    for name, measure in ranks.items():
        order_by = ranking_order(measure, tiebreaker)
        if materialized.rows <= one_task_rows:
            ranked = ranked.withColumn(
                name, F.row_number().over(Window.orderBy(*order_by)).cast("long")
            )
        else:
            ranked = with_group_row_number(ranked, [], order_by, name)
    return ranked


def with_group_row_number(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], name: str
) -> DataFrame:
    """Add a 1-based row number per group using a distributed sort, so no group has to fit in one task."""
    # Range boundaries are nondeterministic, so materialize the partition IDs before using them twice.
    partitioned = df.repartitionByRange(*group_cols, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    materialized = ScratchTable(partitioned, "ranges").frame
    partition_cols = [*group_cols, "_range"]
    preceding_count = F.sum("_size").over(
        Window.partitionBy(*group_cols).orderBy("_range")
    ) - F.col("_size")
    offsets = count_by(materialized, *partition_cols, name="_size").select(
        *partition_cols, preceding_count.alias("_offset")
    )
    local_row_number = F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy(*order_by)
    )
    return materialized.join(offsets, partition_cols).select(
        *df.columns, (F.col("_offset") + local_row_number).alias(name)
    )
