"""Compare unit outcomes in crashes that involve exactly two units."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashworks.functions import conditions
from crashworks.functions.labels import all_not_null, nullify_placeholders
from crashworks.schemas import CRASH_KEY, UNIT_KEY
from crashworks.sources.tables import Source, read_tables


def pair_opposing_units(units: DataFrame) -> DataFrame:
    """Return two rows per two-unit crash, with each unit as ``own`` and the opposing unit as ``other``.

    Expects one row per unit key. Units are selected with min and max, so larger crashes are never collected.
    """
    unit_struct = F.struct(
        "unit_nbr", *[name for name in units.columns if name not in UNIT_KEY]
    )
    crashes = units.groupBy(*CRASH_KEY).agg(
        F.count("*").alias("units"),
        F.min(unit_struct).alias("first"),
        F.max(unit_struct).alias("second"),
    )
    ordered_pairs = [
        F.struct(F.col(own).alias("own"), F.col(other).alias("other"))
        for own, other in (("first", "second"), ("second", "first"))
    ]
    return crashes.filter(F.col("units") == 2).select(
        *CRASH_KEY, F.inline(F.array(*ordered_pairs))
    )


def body_style_collision_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Compute driver casualties, deaths and the casualty rate for each pair of own and opposing body styles."""
    units, persons = read_tables(spark, source, "units", "primary_person")
    by_unit = units.filter(all_not_null(UNIT_KEY)).groupBy(*UNIT_KEY)
    styles = by_unit.agg(F.min(nullify_placeholders("veh_body_styl_id")).alias("style"))
    casualties_by_unit = persons.filter(conditions.casualty()).groupBy(*UNIT_KEY)
    outcomes = casualties_by_unit.agg(
        F.lit(True).alias("casualty"), F.bool_or(conditions.fatal()).alias("killed")
    )
    pairs = pair_opposing_units(styles.join(outcomes, UNIT_KEY, "left")).filter(
        all_not_null(["own.style", "other.style"])
    )
    matrix = pairs.groupBy(
        F.col("own.style").alias("body_style"),
        F.col("other.style").alias("other_body_style"),
    ).agg(
        F.count("*").alias("cases"),
        F.count_if("own.casualty").alias("casualties"),
        F.count_if("own.killed").alias("deaths"),
    )
    return matrix.withColumn("casualty_rate", F.col("casualties") / F.col("cases"))
