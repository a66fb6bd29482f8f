"""Time-series analyses: monthly crash trends and per-vehicle crash histories."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashworks.functions import conditions
from crashworks.functions.labels import all_not_null, is_true, is_known
from crashworks.functions.times import (
    MICROS_PER_DAY,
    micros_between,
    utc_date,
    utc_month,
    whole_seconds,
)
from crashworks.operators.aggregates import sum_by
from crashworks.operators.key_probes import hot_keys, is_hot
from crashworks.schemas import CRASH_KEY
from crashworks.sources.tables import Source, read_table


def monthly_crash_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Count total, fatal and alcohol crashes per month, with a three-month moving average and year-over-year change."""
    units = read_table(spark, source, "units").filter(all_not_null(CRASH_KEY))
    crashes = units.groupBy(*CRASH_KEY).agg(
        utc_month(F.min("crash_ts")).alias("month"),
        F.bool_or(conditions.fatal()).alias("fatal"),
        F.bool_or(conditions.alcohol_factor()).alias("alcohol"),
    )
    counts = {
        "crashes": F.count("*"),
        "fatal_crashes": F.count_if("fatal"),
        "alcohol_crashes": F.count_if("alcohol"),
    }
    dated_crashes = crashes.filter(F.col("month").isNotNull())
    monthly_counts = dated_crashes.groupBy("month").agg(
        *[count.alias(name) for name, count in counts.items()]
    )

    # From here on there is one row per calendar month, so unpartitioned windows are safe.
    fill_end_month = F.coalesce(
        F.add_months(F.lead("month").over(Window.orderBy("month")), -1), "month"
    )
    gap_filled_counts = (
        monthly_counts.withColumn(
            "covered", F.sequence("month", fill_end_month, F.expr("INTERVAL 1 MONTH"))
        )
        .withColumn("month_start", F.explode("covered"))
        .select(
            "month_start",
            *[
                F.when(F.col("month_start") == F.col("month"), F.col(name))
                .otherwise(0)
                .alias(name)
                for name in counts
            ],
        )
    )
    month_window = Window.orderBy("month_start")
    return gap_filled_counts.withColumns(
        {
            "moving_average": F.avg("crashes").over(month_window.rowsBetween(-2, 0)),
            "year_change": F.col("crashes") - F.lag("crashes", 12).over(month_window),
        }
    )


def repeat_crash_vehicles(
    spark: SparkSession, source: Source, *, quick_days: int = 90
) -> DataFrame:
    """Find vehicles with multiple crashes and summarise the time gaps between consecutive crashes.

    Computing gaps requires sorting each vehicle's crashes. To limit skew, a hot VIN, such as an
    unrecognised placeholder, is partitioned and sorted by day, and the daily spans are then merged.
    """
    units = read_table(spark, source, "units")
    valid_units = units.filter(is_known("vin") & all_not_null([*CRASH_KEY, "crash_ts"]))
    hot_vins = hot_keys(valid_units, ["vin"])
    crash_events = valid_units.groupBy("vin", *CRASH_KEY).agg(
        F.min("crash_ts").alias("time"),
        F.lit(1).alias("crashes"),
        is_true(F.bool_or(conditions.alcohol_factor()))
        .cast("int")
        .alias("alcohol_crashes"),
    )
    if hot_vins:
        spans = _to_spans(
            sum_by(crash_events, "vin", "time", measures=["crashes", "alcohol_crashes"])
        )
        day_bucket = F.when(is_hot(["vin"], hot_vins), utc_date("time"))
        partial_spans = _merge_spans(
            spans.withColumn("day", day_bucket), ["vin", "day"], quick_days
        )
        spans = partial_spans.filter(F.col("day").isNotNull() | (F.col("crashes") > 1))
    else:
        spans = _to_spans(crash_events)
    return _merge_spans(spans, ["vin"], quick_days).filter(F.col("crashes") > 1)


def _to_spans(crash_events: DataFrame) -> DataFrame:
    """Convert a vehicle's crashes at a single timestamp to a zero-length time span, in which all gaps are zero."""
    return crash_events.withColumns(
        {
            "first_ts": F.col("time"),
            "last_ts": F.col("time"),
            "shortest_gap_seconds": F.when(F.col("crashes") > 1, 0),
            "quick_repeats": F.col("crashes") - 1,
        }
    )


def _merge_spans(spans: DataFrame, keys: list[str], quick_days: int) -> DataFrame:
    """Merge each key's consecutive time spans, including the gaps between them in the gap statistics."""
    previous_end_ts = F.lag("last_ts").over(
        Window.partitionBy(*keys).orderBy("first_ts")
    )
    spans_by_key = spans.withColumn(
        "gap", micros_between(previous_end_ts, "first_ts")
    ).groupBy(*keys)
    return spans_by_key.agg(
        F.sum("crashes").alias("crashes"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.least(F.min("shortest_gap_seconds"), whole_seconds(F.min("gap"))).alias(
            "shortest_gap_seconds"
        ),
        (
            F.sum("quick_repeats")
            + F.count_if(F.col("gap") <= quick_days * MICROS_PER_DAY)
        ).alias("quick_repeats"),
        F.sum("alcohol_crashes").alias("alcohol_crashes"),
    )
