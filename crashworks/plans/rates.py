"""Rates that normalise the counts of the analyses by their underlying populations."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashworks.functions import conditions
from crashworks.functions.labels import (
    all_not_null,
    any_contains,
    any_of,
    is_true,
    is_known,
)
from crashworks.functions.names import plain, plate_state
from crashworks.operators.aggregates import union_by_name, sum_where
from crashworks.operators.ranking import ranking_order
from crashworks.operators.salted_joins import lookup
from crashworks.operators.weighted_joins import weighted_unit_join
from crashworks.plans.documented import select_known_unit_labels
from crashworks.schemas import CRASH_KEY, UNIT_KEY
from crashworks.sources.tables import Source, read_tables


def airbag_fatality_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Count driver deaths per make with and without a deployed airbag, and compute the risk ratio."""
    units, persons = read_tables(spark, source, "units", "primary_person")
    drivers = persons.filter(
        conditions.airbag_deployed() | conditions.airbag_undeployed()
    ).select(
        *UNIT_KEY,
        conditions.airbag_deployed().alias("deployed"),
        conditions.fatal().alias("killed"),
    )
    is_deployed = F.col("deployed")
    is_fatal = F.col("killed")
    by_make = weighted_unit_join(
        select_known_unit_labels(units, "make"), drivers
    ).groupBy("make")
    totals = by_make.agg(
        sum_where(is_deployed).alias("deployed_n"),
        sum_where(~is_deployed).alias("undeployed_n"),
        sum_where(is_deployed & is_fatal).alias("deployed_deaths"),
        sum_where(~is_deployed & is_fatal).alias("undeployed_deaths"),
    )
    risk_ratio = F.try_divide(
        F.try_divide("undeployed_deaths", "undeployed_n"),
        F.try_divide("deployed_deaths", "deployed_n"),
    )
    return totals.withColumn("risk_ratio", risk_ratio)


def driver_profile_by_body_style(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each ethnic group's share, gender split and median age among the drivers of each body style."""
    units, persons = read_tables(spark, source, "units", "primary_person")
    drivers = persons.select(
        *UNIT_KEY,
        plain("ethnicity"),
        conditions.male().alias("male"),
        conditions.female().alias("female"),
        conditions.plausible_age().alias("age"),
    )
    pairs = weighted_unit_join(
        select_known_unit_labels(units, "body_style"),
        drivers.filter(is_known("ethnicity")),
    )
    profile = pairs.groupBy("body_style", "ethnicity").agg(
        F.sum("n").alias("n"),
        sum_where("male").alias("males"),
        sum_where("female").alias("females"),
        # The exact percentile keeps one counter per distinct value, and there are at most 121 ages.
        F.percentile("age", 0.5, F.col("n")).alias("median_age"),
    )
    share = F.col("n") / F.sum("n").over(Window.partitionBy("body_style"))
    return profile.select(
        "body_style",
        "ethnicity",
        "n",
        share.alias("share"),
        "males",
        "females",
        "median_age",
    )


def zip_alcohol_hotspots(
    spark: SparkSession, source: Source, *, prior_crashes: int = 50
) -> DataFrame:
    """Rank five-digit ZIP codes by their smoothed rate of alcohol-related crashes.

    Smoothing adds ``prior_crashes`` pseudo-observations at the overall rate to every ZIP code, so that
    one with a small sample does not rank first by chance.
    """
    units, persons = read_tables(spark, source, "units", "primary_person")
    persons_with_zip = persons.filter(
        all_not_null(UNIT_KEY) & F.col("drvr_zip").rlike(r"\A[0-9]{5}")
    )
    drivers = persons_with_zip.select(
        *UNIT_KEY, F.substring("drvr_zip", 1, 5).alias("zip")
    )
    alcohol_flags = _flags_per_unit(units, alcohol=conditions.alcohol_factor())
    drivers_with_flags = lookup(drivers, alcohol_flags, UNIT_KEY, "left")
    crashes = drivers_with_flags.groupBy("zip", *CRASH_KEY).agg(
        F.max("alcohol").alias("alcohol")
    )
    counts = crashes.groupBy("zip").agg(
        F.count("*").alias("crashes"), F.count_if("alcohol").alias("alcohol_crashes")
    )

    # There are at most 100,000 five-digit ZIP codes, so the unpartitioned windows below are safe.
    window = Window.partitionBy()
    overall_rate = F.col("overall_rate")
    smoothed_rate = (F.col("alcohol_crashes") + prior_crashes * overall_rate) / (
        F.col("crashes") + prior_crashes
    )
    return (
        counts.withColumn(
            "overall_rate",
            F.sum("alcohol_crashes").over(window) / F.sum("crashes").over(window),
        )
        .withColumns(
            {
                "smoothed_rate": smoothed_rate,
                "relative_rate": F.try_divide(smoothed_rate, overall_rate),
            }
        )
        .withColumn(
            "rank",
            F.row_number()
            .over(Window.orderBy(*ranking_order("smoothed_rate", "zip")))
            .cast("long"),
        )
        .drop("overall_rate")
    )


def hit_and_run_by_license_and_cover(spark: SparkSession, source: Source) -> DataFrame:
    """Compute hit-and-run rates by plate state, licence status and insurance."""
    units, persons = read_tables(spark, source, "units", "primary_person")
    license_status = F.when(
        F.bool_or(conditions.validly_licensed()), "valid"
    ).otherwise("other")
    drivers = persons.groupBy(*UNIT_KEY).agg(license_status.alias("license_status"))
    vehicles = units.select(
        *UNIT_KEY,
        plate_state(),
        is_true(conditions.insured()).alias("insured"),
        conditions.hit_and_run().alias("fled"),
    )
    return (
        lookup(vehicles, drivers, UNIT_KEY, "left")
        .fillna({"license_status": "no_person"})
        .groupBy("state", "license_status", "insured")
        .agg(F.count("*").alias("unit_rows"), F.count_if("fled").alias("hit_and_runs"))
        .withColumn("rate", F.col("hit_and_runs") / F.col("unit_rows"))
    )


def uncharged_factor_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute, by plate state, how often a recorded speed or alcohol factor has no matching charge."""
    units, charges = read_tables(spark, source, "units", "charges")
    factor_cols = [F.upper(name) for name in conditions.FACTOR_COLUMNS]
    charge_cols = [F.upper("charge")]
    factors = F.array(
        *[
            F.when(any_contains(factor_cols, factor.upper()), factor)
            for factor in ("speed", "alcohol")
        ]
    )
    unit_factors = units.select(
        *UNIT_KEY, plate_state(), F.explode(factors).alias("factor")
    )
    charge_flags = _flags_per_unit(
        charges,
        speed=any_contains(charge_cols, *conditions.CHARGE_KEYWORDS["speeding"]),
        alcohol=any_contains(charge_cols, *conditions.CHARGE_KEYWORDS["alcohol"]),
    )
    has_matching_charge = is_true(
        F.when(F.col("factor") == "speed", F.col("speed")).otherwise(F.col("alcohol"))
    )
    return (
        unit_factors.filter(all_not_null([*UNIT_KEY, "factor"]))
        .distinct()
        .join(charge_flags, UNIT_KEY, "left")
        .groupBy("state", "factor")
        .agg(
            F.count("*").alias("unit_count"),
            F.count_if(~has_matching_charge).alias("uncharged"),
        )
        .withColumn("uncharged_rate", F.col("uncharged") / F.col("unit_count"))
    )


def license_condition_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Count drivers with an alcohol factor, speeding charge or casualty per licence restriction and endorsement."""
    restrictions, endorsements = read_tables(
        spark, source, "restrictions", "endorsements"
    )
    units, persons, charges = read_tables(
        spark, source, "units", "primary_person", "charges"
    )
    license_conditions = union_by_name(
        restrictions.select(
            *UNIT_KEY,
            F.lit("restriction").alias("kind"),
            F.col("drvr_lic_restric_id").alias("label"),
        ),
        endorsements.select(
            *UNIT_KEY,
            F.lit("endorsement").alias("kind"),
            F.col("drvr_lic_endors_id").alias("label"),
        ),
    )
    outcomes = {
        "alcohol_drivers": (units, conditions.alcohol_factor()),
        "speeding_drivers": (charges, conditions.is_speeding_charge()),
        "casualties": (persons, conditions.casualty()),
    }
    drivers = license_conditions.filter(
        all_not_null(UNIT_KEY) & is_known("label")
    ).distinct()
    for name, (df, condition) in outcomes.items():
        drivers = drivers.join(
            _flags_per_unit(df, **{name: condition}), UNIT_KEY, "left"
        )
    return drivers.groupBy("kind", "label").agg(
        F.count("*").alias("drivers"),
        *[F.count_if(name).alias(name) for name in outcomes],
    )


def _flags_per_unit(rows: DataFrame, **flags: Column) -> DataFrame:
    """Aggregate boolean flags to one row per unit key, keeping only units where at least one flag is true."""
    flagged_by_unit = rows.filter(any_of(flags.values())).groupBy(*UNIT_KEY)
    return flagged_by_unit.agg(
        *[F.bool_or(condition).alias(name) for name, condition in flags.items()]
    )
