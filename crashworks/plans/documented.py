"""Queries that answer the ten analysis questions as documented.

Persons and charges are joined only to their own unit, crashes are counted once, and placeholders
are excluded from rankings. Question N corresponds to analysis N in ``published``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashworks.functions import conditions
from crashworks.functions.labels import all_not_null, is_known
from crashworks.functions.names import license_state, plain, plate_state
from crashworks.operators.aggregates import count_by, sum_measures, sum_by
from crashworks.operators.ranking import (
    filter_most_frequent,
    get_rank_range,
    top_k,
    top_per_group,
)
from crashworks.operators.weighted_joins import (
    join_aggregated,
    weighted_join,
    weighted_semi_join,
    weighted_anti_join,
)
from crashworks.schemas import CRASH_KEY, UNIT_KEY
from crashworks.sources.tables import Source, read_table, read_tables


def crashes_with_many_male_deaths(
    spark: SparkSession, source: Source, *, deaths_above: int = 2
) -> DataFrame:
    """Question 1: count the crashes in which more than two males were killed."""
    persons = read_table(spark, source, "primary_person")
    male_fatalities = persons.filter(
        all_not_null(CRASH_KEY) & conditions.male() & (F.col("death_cnt") != 0)
    )
    deaths_per_crash = sum_by(male_fatalities, *CRASH_KEY, measures=["death_cnt"])
    return count_by(
        deaths_per_crash.filter(F.col("death_cnt") > deaths_above), name="crash_count"
    )


def two_wheeler_count(spark: SparkSession, source: Source) -> DataFrame:
    """Question 2: count the two-wheelers involved in crashes."""
    return count_by(
        read_table(spark, source, "units").filter(conditions.two_wheeler()),
        name="unit_count",
    )


def top_makes_driver_killed_no_airbag(
    spark: SparkSession, source: Source, *, k: int = 5
) -> DataFrame:
    """Question 3: return the makes whose own driver most often died with no airbag deployed."""
    units, persons = read_tables(spark, source, "units", "primary_person")
    fatal_unit_keys = (
        persons.filter(conditions.fatal() & conditions.airbag_undeployed())
        .select(*UNIT_KEY)
        .distinct()
    )
    fatal_units = join_aggregated(
        select_known_unit_labels(units, "make"), fatal_unit_keys, UNIT_KEY, "left_semi"
    )
    return top_k(count_by(fatal_units, "make"), "n", k, "make")


def licensed_hit_and_run_count(spark: SparkSession, source: Source) -> DataFrame:
    """Question 4: count the hit-and-run vehicles whose own driver holds a valid licence."""
    units, persons = read_tables(spark, source, "units", "primary_person")
    hit_and_run_units = units.filter(conditions.hit_and_run()).select(*UNIT_KEY)
    matched = weighted_semi_join(
        UNIT_KEY, hit_and_run_units, persons.filter(conditions.validly_licensed())
    )
    return matched.agg(F.zeroifnull(F.sum("n")).alias("unit_count"))


def top_state_crashes_without_females(
    spark: SparkSession, source: Source, *, k: int = 1
) -> DataFrame:
    """Question 5: return the licence state with the most crashes involving no females."""
    persons = read_table(spark, source, "primary_person").filter(
        all_not_null(CRASH_KEY)
    )
    crash_states = persons.select(*CRASH_KEY, license_state()).filter(is_known("state"))
    without_females = weighted_anti_join(
        CRASH_KEY, crash_states, persons.filter(conditions.female())
    )
    return top_k(count_by(without_females, "state"), "n", k, "state")


def makes_by_driver_casualties(
    spark: SparkSession, source: Source, *, first: int = 3, last: int = 5
) -> DataFrame:
    """Question 6: return the makes ranked third to fifth by injuries and deaths of their own drivers."""
    units, persons = read_tables(spark, source, "units", "primary_person")
    casualties = persons.groupBy(*UNIT_KEY).agg(
        F.sum(conditions.casualty_count()).alias("casualties")
    )
    joined = count_by(select_known_unit_labels(units, "make"), *UNIT_KEY, "make").join(
        casualties, UNIT_KEY
    )
    return get_rank_range(
        sum_measures(joined, "make", [F.col("casualties") * F.col("n")]),
        "n",
        first,
        last,
        "make",
    )


def top_driver_ethnicity_per_body_style(
    spark: SparkSession, source: Source
) -> DataFrame:
    """Question 7: return the most frequent driver ethnicity for each body style."""
    units, persons = read_tables(spark, source, "units", "primary_person")
    pairs = weighted_join(
        UNIT_KEY,
        select_known_unit_labels(units, "body_style"),
        select_known_unit_labels(persons, "ethnicity"),
    )
    return top_per_group(
        sum_by(pairs, "body_style", "ethnicity"), "body_style", "n", "ethnicity"
    ).drop("n")


def top_zips_drivers_under_alcohol(
    spark: SparkSession, source: Source, *, k: int = 5
) -> DataFrame:
    """Question 8: return the driver ZIP codes with the most crashes where alcohol was a factor for the driver's unit."""
    units, persons = read_tables(spark, source, "units", "primary_person")
    alcohol_unit_keys = (
        units.filter(conditions.alcohol_factor()).select(*UNIT_KEY).distinct()
    )
    impaired_drivers = join_aggregated(
        select_known_unit_labels(persons, "zip"),
        alcohol_unit_keys,
        UNIT_KEY,
        "left_semi",
    )
    return top_k(
        impaired_drivers.groupBy("zip").agg(F.count_distinct("crash_id").alias("n")),
        "n",
        k,
        "zip",
    )


def severe_insured_property_spared(
    spark: SparkSession, source: Source, *, level_above: int = 4
) -> DataFrame:
    """Question 9: count the crashes with an insured unit damaged above level 4 and no property damage at all."""
    units, damages = read_tables(spark, source, "units", "damages")
    severe_units = units.filter(
        all_not_null(CRASH_KEY)
        & conditions.insured()
        & conditions.severe_as_number(level_above)
    )
    without_property_damage = weighted_anti_join(
        CRASH_KEY,
        severe_units.select(*CRASH_KEY),
        damages.filter(~conditions.no_property_damage()),
    )
    return count_by(without_property_damage, name="crash_count")


def top_makes_licensed_speeders(
    spark: SparkSession,
    source: Source,
    *,
    k: int = 5,
    states: int = 25,
    colors: int = 10
) -> DataFrame:
    """Question 10: return the top makes of licensed speeders, within the top colours and the states with most offences."""
    units, persons, charges = read_tables(
        spark, source, "units", "primary_person", "charges"
    )
    vehicles = units.select(*UNIT_KEY, plain("make"), plain("color"), plate_state())
    offences = join_aggregated(
        vehicles.filter(is_known("state")), count_by(charges, *UNIT_KEY), UNIT_KEY
    )
    top_states = top_k(sum_by(offences, "state"), "n", states, "state").select("state")
    top_color_vehicles = filter_most_frequent(
        vehicles.filter(is_known("make")),
        "color",
        colors,
        vehicles.filter(is_known("color")),
    )
    eligible = top_color_vehicles.join(F.broadcast(top_states), "state", "left_semi")
    speeding_charges = charges.filter(conditions.is_speeding_charge()).select(*UNIT_KEY)
    licensed_speeders = weighted_semi_join(
        UNIT_KEY, speeding_charges, persons.filter(conditions.licensed())
    )
    return top_k(
        sum_by(join_aggregated(eligible, licensed_speeders, UNIT_KEY), "make"),
        "n",
        k,
        "make",
    )


def select_known_unit_labels(rows: DataFrame, label: str) -> DataFrame:
    """Select the unit key and the column aliased as ``label``, keeping only rows where its value is known."""
    return rows.select(*UNIT_KEY, plain(label)).filter(is_known(label))
