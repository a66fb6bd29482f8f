"""Row-level listings of the records underlying the analyses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashworks.functions import conditions
from crashworks.functions.labels import is_true, is_missing
from crashworks.functions.names import license_state, plain, plate_state
from crashworks.operators.salted_joins import salted_join
from crashworks.plans.published import filter_top_state_color_units
from crashworks.schemas import CRASH_KEY, UNIT_KEY
from crashworks.sources.tables import Source, read_table, read_tables


def unit_register(spark: SparkSession, source: Source) -> DataFrame:
    """Return all unit rows with readable column names and without the VIN, suitable for sharing."""
    return read_table(spark, source, "units").select(
        *UNIT_KEY,
        plain("make"),
        plain("body_style"),
        plain("color"),
        plate_state(),
        F.col("death_cnt").alias("deaths"),
        is_true(conditions.fatal()).alias("fatal"),
    )


def non_female_deaths_without_airbag(spark: SparkSession, source: Source) -> DataFrame:
    """Return persons not recorded as female who died with no airbag deployed."""
    persons = read_table(spark, source, "primary_person")
    fatalities = persons.filter(
        conditions.fatal() & conditions.airbag_undeployed() & ~conditions.female()
    )
    return fatalities.select(
        *UNIT_KEY, plain("gender"), F.col("death_cnt").alias("deaths")
    )


def validly_licensed_drivers(spark: SparkSession, source: Source) -> DataFrame:
    """Return persons who hold a driving licence, unless their licence class indicates otherwise."""
    drivers = read_table(spark, source, "primary_person").filter(
        conditions.validly_licensed()
    )
    return drivers.select(
        *UNIT_KEY, plain("license_type"), plain("license_class"), license_state()
    )


def units_without_color(spark: SparkSession, source: Source) -> DataFrame:
    """Return units that have a make but no colour, which excludes them from the speeding analysis."""
    units = read_table(spark, source, "units").select(
        *UNIT_KEY, plain("make"), plain("color")
    )
    return units.filter(~is_missing("make") & is_missing("color", ["NA"]))


def severely_damaged_units(
    spark: SparkSession, source: Source, *, level_above: int = 4
) -> DataFrame:
    """Return units with a damage label that sorts lexicographically after level 4, insured or not."""
    severe_units = read_table(spark, source, "units").filter(
        conditions.severe_as_text(level_above)
    )
    return severe_units.select(*UNIT_KEY, plain("scale_1"), plain("scale_2"))


def alcohol_units(spark: SparkSession, source: Source) -> DataFrame:
    """Return units with alcohol as a contributing factor."""
    impaired = read_table(spark, source, "units").filter(conditions.alcohol_factor())
    return impaired.select(*UNIT_KEY, plain("factor_1"), plain("factor_2"))


def severe_insured_units(
    spark: SparkSession, source: Source, *, level_above: int = 4
) -> DataFrame:
    """Return insured, severely damaged units, showing where string and numeric label comparisons disagree."""
    insured = read_table(spark, source, "units").filter(conditions.insured())
    flagged = insured.select(
        *UNIT_KEY,
        plain("make"),
        plain("scale_1"),
        plain("scale_2"),
        is_true(conditions.severe_as_text(level_above)).alias("severe_as_text"),
        is_true(conditions.severe_as_number(level_above)).alias("severe_as_number"),
    )
    return flagged.filter(F.col("severe_as_text") | F.col("severe_as_number"))


def common_state_and_color_units(
    spark: SparkSession, source: Source, *, states: int = 25, colors: int = 10
) -> DataFrame:
    """Return units whose plate state and colour are both among the most frequent, with both ranks."""
    filtered = filter_top_state_color_units(
        read_table(spark, source, "units"), states, colors
    )
    return filtered.select(
        *UNIT_KEY,
        plain("make"),
        plate_state(),
        plain("color"),
        "state_rank",
        "color_rank",
    )


def unit_person_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Join every person to every unit in the same crash, flagging the person's own unit.

    These are the rows that the published analyses count. The output must list each one, so large
    crashes are salted across tasks instead of being pre-aggregated.
    """
    units, persons = read_tables(spark, source, "units", "primary_person")
    pairs = salted_join(
        units.select(
            *UNIT_KEY,
            plain("make"),
            plain("body_style"),
            F.col("death_cnt").alias("unit_deaths"),
        ),
        persons.select(
            *CRASH_KEY,
            F.col("unit_nbr").alias("person_unit_nbr"),
            plain("gender"),
            F.col("death_cnt").alias("person_deaths"),
        ),
        CRASH_KEY,
    )
    return pairs.withColumn(
        "own_unit", is_true(F.col("unit_nbr") == F.col("person_unit_nbr"))
    )
