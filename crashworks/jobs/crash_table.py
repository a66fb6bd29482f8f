"""Materialize a crash-level table, which the source extracts do not provide."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashworks.functions.times import utc_date
from crashworks.plans.summaries import crash_records
from crashworks.sources.tables import Source
from crashworks.storage.outputs import claim_output, get_overwrite_writer


def crash_summary(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Overwrite ``<output>/crash_summary`` with one row per crash, partitioned by UTC month, and return it."""
    path = claim_output(spark, output, "crash_summary")
    month = F.coalesce(
        F.date_format(utc_date("first_crash_ts"), "yyyy-MM"), F.lit("undated")
    )
    crashes = crash_records(spark, source).withColumn("crash_month", month)
    # Rebalance to write a few large files per month while still splitting months that are too big for one task.
    get_overwrite_writer(crashes.hint("rebalance", "crash_month"), path).partitionBy(
        "crash_month"
    ).parquet(path)
    return spark.read.schema(crashes.schema).parquet(path).drop("crash_month")
