"""Denormalised summaries of the source tables, with one row per crash or per unit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashworks.functions import conditions
from crashworks.functions.labels import all_not_null, is_true
from crashworks.functions.names import plain
from crashworks.operators.aggregates import union_by_name
from crashworks.operators.ranking import latest_per_key
from crashworks.schemas import CRASH_KEY, MAIN_TABLES, UNIT_KEY
from crashworks.sources.tables import Source, read_tables


def crash_records(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per crash found in any main table, with row counts, casualty totals and analysis flags."""
    units, persons, charges, damages = read_tables(spark, source, *MAIN_TABLES)
    row_marker = F.lit(True)
    facts = union_by_name(
        units.select(
            *CRASH_KEY,
            row_marker.alias("unit_rows"),
            "crash_ts",
            conditions.alcohol_factor().alias("alcohol"),
            conditions.hit_and_run().alias("hit_and_run"),
        ),
        persons.select(
            *CRASH_KEY, row_marker.alias("person_rows"), "death_cnt", "tot_injry_cnt"
        ),
        charges.select(
            *CRASH_KEY,
            row_marker.alias("charge_rows"),
            conditions.is_speeding_charge().alias("speeding"),
        ),
        damages.select(
            *CRASH_KEY,
            row_marker.alias("damage_rows"),
            (~conditions.no_property_damage()).alias("property_damaged"),
        ),
    )
    count_cols = ("unit_rows", "person_rows", "charge_rows", "damage_rows")
    flag_cols = ("alcohol", "hit_and_run", "speeding", "property_damaged")
    by_crash = facts.filter(all_not_null(CRASH_KEY)).groupBy(*CRASH_KEY)
    return by_crash.agg(
        *[F.count(name).alias(name) for name in count_cols],
        F.min("crash_ts").alias("first_crash_ts"),
        F.zeroifnull(F.sum("death_cnt")).alias("deaths"),
        F.zeroifnull(F.sum("tot_injry_cnt")).alias("injuries"),
        *[is_true(F.bool_or(name)).alias(name) for name in flag_cols],
    )


def unit_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per unit, with its latest vehicle and driver details, charge count and licence conditions."""
    tables = read_tables(
        spark,
        source,
        "units",
        "primary_person",
        "charges",
        "restrictions",
        "endorsements",
    )
    units, persons, charges, restrictions, endorsements = (
        table.filter(all_not_null(UNIT_KEY)) for table in tables
    )

    def get_latest_labels(df: DataFrame, *labels: str) -> DataFrame:
        return latest_per_key(
            df.select(*UNIT_KEY, "received_ts", *map(plain, labels)), UNIT_KEY
        ).drop("received_ts")

    def concat_distinct_values(df: DataFrame, column: str, alias: str) -> DataFrame:
        by_unit = df.filter(F.col(column).isNotNull()).groupBy(*UNIT_KEY)
        return by_unit.agg(
            F.array_join(F.sort_array(F.collect_set(column)), "|").alias(alias)
        )

    # Every join input is already partitioned by the unit key, so the joins need no further shuffle.
    summary = get_latest_labels(units, "make", "body_style")
    for unit_attributes in (
        get_latest_labels(persons, "gender", "license_type", "zip"),
        charges.groupBy(*UNIT_KEY).agg(
            F.count_distinct("charge").alias("charge_count")
        ),
        concat_distinct_values(restrictions, "drvr_lic_restric_id", "restriction_list"),
        concat_distinct_values(endorsements, "drvr_lic_endors_id", "endorsement_list"),
    ):
        summary = summary.join(unit_attributes, UNIT_KEY, "left")
    return summary.fillna({"charge_count": 0})
