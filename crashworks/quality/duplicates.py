"""Detect duplicate crash reports filed under different ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashworks.functions.labels import all_not_null, nullify_placeholders, is_known
from crashworks.functions.times import MICROS_PER_SECOND, floor_divide, whole_seconds
from crashworks.operators.aggregates import count_by
from crashworks.operators.salted_joins import salted_join
from crashworks.operators.weighted_joins import join_aggregated
from crashworks.schemas import CRASH_KEY
from crashworks.sources.tables import Source, read_table
from crashworks.storage.scratch import ScratchTable


def duplicate_crash_reports(
    spark: SparkSession, source: Source, *, max_seconds: int = 3_600
) -> DataFrame:
    """Find likely duplicate reports: crashes with the same set of vehicles at most ``max_seconds`` apart.

    Timestamps are bucketed by the tolerance, and a crash is only joined to crashes with the same vehicle
    digest in its own bucket or the next. Candidate pairs are then confirmed by comparing their VINs,
    so the cost is proportional to the output size.
    """
    tolerance = max_seconds * MICROS_PER_SECOND
    units = read_table(spark, source, "units").filter(all_not_null(CRASH_KEY))
    vehicle_sets = ScratchTable(_vehicle_sets(units), "vehicle-sets")
    crashes = vehicle_sets.frame
    bucket = floor_divide(F.col("micros"), max(tolerance, 1))
    earlier = crashes.withColumn("slot", F.explode(F.array(bucket, bucket + 1)))
    later = crashes.withColumn("slot", bucket).withColumnsRenamed(
        {"crash_id": "later_id", "micros": "later_micros"}
    )
    gap_micros = F.col("later_micros") - F.col("micros")
    is_ordered = (gap_micros > 0) | (
        (gap_micros == 0) & (F.col("crash_id") < F.col("later_id"))
    )
    pairs = salted_join(earlier, later, ["digest", "vehicles", "slot"]).filter(
        is_ordered & (gap_micros <= tolerance)
    )
    candidates = pairs.select(
        F.least("crash_id", "later_id").alias("crash_id"),
        F.greatest("crash_id", "later_id").alias("other_crash_id"),
        "vehicles",
        whole_seconds(gap_micros).alias("seconds_apart"),
    )
    with vehicle_sets:
        return _confirm_duplicate_pairs(ScratchTable(candidates, "twins").frame, units)


def _confirm_duplicate_pairs(candidates: DataFrame, units: DataFrame) -> DataFrame:
    """Keep the candidate pairs whose crashes have identical sets of known VINs."""
    crash_ids = candidates.select(
        F.explode(F.array("crash_id", "other_crash_id")).alias("crash_id")
    ).distinct()
    vins = join_aggregated(
        units.filter(is_known("vin")).select(*CRASH_KEY, "vin"),
        crash_ids,
        CRASH_KEY,
        "left_semi",
    )
    crash_vins = ScratchTable(vins.distinct(), "twin-vehicles").frame
    other_vins = crash_vins.withColumnRenamed("crash_id", "other_crash_id")
    shared_vins = salted_join(candidates, crash_vins, CRASH_KEY).join(
        other_vins, ["other_crash_id", "vin"], "left_semi"
    )
    return (
        count_by(shared_vins, *candidates.columns)
        .filter(F.col("n") == F.col("vehicles"))
        .drop("n")
    )


def _vehicle_sets(units: DataFrame) -> DataFrame:
    """Return the time, vehicle count and VIN set digest of each crash with a timestamp and a known VIN.

    The digest is an order-independent XOR of hashes, so a crash's VINs never need to be collected.
    """
    crash_vins = units.groupBy(
        *CRASH_KEY, nullify_placeholders("vin").alias("vin")
    ).agg(F.min("crash_ts").alias("time"))
    has_vin = F.col("vin").isNotNull()
    crashes = crash_vins.groupBy(*CRASH_KEY).agg(
        F.unix_micros(F.min("time")).alias("micros"),
        F.count("vin").alias("vehicles"),
        F.bit_xor(F.when(has_vin, F.xxhash64("vin"))).alias("digest"),
    )
    return crashes.filter(F.col("micros").isNotNull() & (F.col("vehicles") > 0))
