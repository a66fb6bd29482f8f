"""Approximate distinct counts of crashed vehicles per plate state, rolled up from small monthly summaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashworks.functions.labels import is_known
from crashworks.functions.names import plate_state
from crashworks.functions.sketches import (
    distinct_estimate,
    distinct_sketch,
    merge_group,
)
from crashworks.functions.times import utc_month
from crashworks.sources.tables import Source, read_table
from crashworks.storage.outputs import claim_output, get_overwrite_writer


def monthly_vehicle_summaries(units: DataFrame) -> DataFrame:
    """Compute the row count and HyperLogLog sketch of known VINs per known plate state and UTC month."""
    vehicles_df = units.select(
        plate_state(), utc_month("crash_ts").alias("month"), "vin"
    )
    valid_df = vehicles_df.filter(
        is_known("state") & is_known("vin") & F.col("month").isNotNull()
    )
    return (
        valid_df.select("*", merge_group())
        .groupBy("state", "month", "merge_group")
        .agg(F.count("*").alias("unit_rows"), distinct_sketch("vin").alias("sketch"))
        .groupBy("state", "month")
        .agg(
            F.sum("unit_rows").alias("unit_rows"),
            F.hll_union_agg("sketch").alias("sketch"),
        )
    )


def roll_up(summaries: DataFrame) -> DataFrame:
    """Roll up summaries by month, year and all time. Summaries from later loads can be appended to the input."""
    periods = F.array(
        F.date_format("month", "yyyy-MM"), F.date_format("month", "yyyy"), F.lit("all")
    )
    return (
        summaries.withColumn("period", F.explode(periods))
        .groupBy("state", "period")
        .agg(
            F.sum("unit_rows").alias("unit_rows"),
            distinct_estimate(F.hll_union_agg("sketch")).alias("vehicles"),
        )
    )


def approx_vehicle_rollup(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Replace the summaries in ``<output>/monthly_vehicles`` and answer every period from them alone."""
    path = claim_output(spark, output, "monthly_vehicles")
    summaries = monthly_vehicle_summaries(read_table(spark, source, "units"))
    get_overwrite_writer(summaries, path).parquet(path)
    return roll_up(spark.read.schema(summaries.schema).parquet(path))
