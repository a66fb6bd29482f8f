"""Approximate aggregations that scan the data once and shuffle only fixed-size sketches."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashworks.functions.labels import nullify_placeholders
from crashworks.functions.names import plain
from crashworks.functions.sketches import (
    distinct_estimate,
    distinct_sketch,
    merge_group,
)
from crashworks.functions.text import normalize_text
from crashworks.functions.times import micros_between, utc_month, whole_seconds
from crashworks.sources.tables import Source, read_table

# A KLL sketch of this size takes 100 kB and has a rank error below 0.07% at 99% confidence.
_QUANTILE_SKETCH_SIZE = 4_096


def approx_distinct_by_make(spark: SparkSession, source: Source) -> DataFrame:
    """Return each make's exact row count and its distinct crash and vehicle counts, accurate to about 1%."""
    units = read_table(spark, source, "units").select(
        plain("make"), "crash_id", "vin", merge_group()
    )
    sketches = units.groupBy("make", "merge_group").agg(
        F.count("*").alias("unit_rows"),
        distinct_sketch("crash_id").alias("crashes"),
        distinct_sketch(nullify_placeholders("vin")).alias("vehicles"),
    )
    estimates = [
        distinct_estimate(F.hll_union_agg(name)).alias(name)
        for name in ("crashes", "vehicles")
    ]
    return sketches.groupBy("make").agg(
        F.sum("unit_rows").alias("unit_rows"), *estimates
    )


def approx_frequent_charges(
    spark: SparkSession, source: Source, *, min_share: float = 0.005
) -> DataFrame:
    """Find charge descriptions that make up at least ``min_share`` of all charges, using bounded memory.

    The count error is below 5% of ``min_share``. The threshold is set to 90% of ``min_share``, so there
    are no false negatives and no description below 80% of it is reported.
    """
    threshold = 0.9 * min_share
    # A sketch tracking m items has an error of at most 3.5 / m of the row count.
    max_items_tracked = F.lit(math.ceil(20 * 3.5 / min_share))
    charges = read_table(spark, source, "charges").filter(F.trim("charge") != "")
    sketches = (
        charges.select(normalize_text("charge").alias("wording"), merge_group())
        .groupBy("merge_group")
        .agg(
            _call_top_k_sketch("accumulate", F.col("wording"), max_items_tracked).alias(
                "sketch"
            ),
            F.count("*").alias("n"),
        )
    )
    # Group by a constant: Spark cannot combine zero sketches, as a global aggregate would on an empty partition.
    merged = sketches.groupBy(F.lit("all")).agg(
        _call_top_k_sketch("combine", F.col("sketch"), max_items_tracked).alias(
            "sketch"
        ),
        F.sum("n").alias("total_rows"),
    )
    top_items = merged.select(
        F.inline(
            _call_top_k_sketch(
                "estimate", F.col("sketch"), F.lit(math.ceil(2 / threshold))
            )
        ),
        "total_rows",
    )
    frequent_items = top_items.filter(F.col("count") >= threshold * F.col("total_rows"))
    return frequent_items.select(
        F.col("item").alias("wording"), F.col("count").alias("n"), "total_rows"
    )


def approx_reporting_delay(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the p50, p90 and p99 reporting delay of unit records, in seconds, for each crash month."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    units = read_table(spark, source, "units").filter(F.col("crash_ts").isNotNull())
    delays = units.select(
        utc_month("crash_ts").alias("month_start"),
        whole_seconds(micros_between("crash_ts", "received_ts")).alias("delay"),
        merge_group(),
    )
    sketches = delays.groupBy("month_start", "merge_group").agg(
        F.count("*").alias("n"),
        F.kll_sketch_agg_bigint("delay", _QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    merged = F.kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_SIZE)
    per_month = sketches.groupBy("month_start").agg(
        F.sum("n").alias("n"),
        F.kll_sketch_get_quantile_bigint(merged, F.lit([*quantiles.values()])).alias(
            "delays"
        ),
    )
    return per_month.select(
        "month_start",
        "n",
        *[F.col("delays")[i].alias(name) for i, name in enumerate(quantiles)],
    )


def _call_top_k_sketch(operation: str, *args: Column) -> Column:
    """Call one of Spark's ``approx_top_k_*`` frequent-items functions, which have no Python wrappers."""
    return F.call_function(f"approx_top_k_{operation}", *args)
