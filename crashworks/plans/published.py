"""The ten analyses as defined in the published reports.

These definitions join tables on the crash key only, so every person is counted once per unit in the
crash. Rows are not deduplicated, and placeholders such as ``NA`` are treated as ordinary values. Use them
to continue an existing series of reports; ``documented`` answers the questions as they are worded.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashworks.functions import conditions
from crashworks.functions.labels import all_not_null
from crashworks.functions.names import license_state, plain
from crashworks.operators.aggregates import (
    count_by,
    distinct_count,
    sum_measures,
    sum_by,
)
from crashworks.operators.ranking import (
    get_rank_range,
    top_k,
    top_per_group,
    with_frequency_rank,
)
from crashworks.operators.weighted_joins import weighted_join, weighted_semi_join
from crashworks.schemas import CRASH_KEY
from crashworks.sources.tables import Source, read_table, read_tables

FREQUENCY_RANK_COLUMNS = ("state_rank", "color_rank")


def high_fatality_crashes_with_male(
    spark: SparkSession, source: Source, *, deaths_above: int = 2
) -> DataFrame:
    """Analysis 1: count the crashes that involve a male and have a unit with more than two deaths."""
    units, persons = read_tables(spark, source, "units", "primary_person")
    high_fatality = units.filter(F.col("death_cnt") > deaths_above).select(*CRASH_KEY)
    return count_by(
        weighted_semi_join(CRASH_KEY, high_fatality, persons.filter(conditions.male())),
        name="crash_count",
    )


def motor_vehicle_count(spark: SparkSession, source: Source) -> DataFrame:
    """Analysis 2: count the unit rows that describe a motor vehicle."""
    return count_by(
        read_table(spark, source, "units").filter(conditions.is_motor_vehicle()),
        name="unit_count",
    )


def top_makes_fatal_no_airbag(
    spark: SparkSession, source: Source, *, k: int = 5
) -> DataFrame:
    """Analysis 3: return the top makes in crashes where a person died with no airbag deployed."""
    pair_counts = count_fatal_no_airbag_pairs(
        *read_tables(spark, source, "units", "primary_person")
    )
    return top_k(sum_by(pair_counts, "make"), "n", k, "make")


def hit_and_run_licensed_makes(spark: SparkSession, source: Source) -> DataFrame:
    """Analysis 4: count the distinct makes of hit-and-run units in crashes with a validly licensed person."""
    units, persons = read_tables(spark, source, "units", "primary_person")
    hit_and_run_units = units.filter(conditions.hit_and_run()).select(
        *CRASH_KEY, plain("make")
    )
    matched_units = weighted_semi_join(
        CRASH_KEY, hit_and_run_units, persons.filter(conditions.validly_licensed())
    )
    return distinct_count(matched_units, "make", name="make_count")


def top_state_non_female(
    spark: SparkSession, source: Source, *, k: int = 1
) -> DataFrame:
    """Analysis 5: return the licence state with the most persons whose recorded gender is not female."""
    return top_k(
        non_female_counts(read_table(spark, source, "primary_person")), "n", k, "state"
    )


def makes_by_casualties(
    spark: SparkSession, source: Source, *, first: int = 3, last: int = 5
) -> DataFrame:
    """Analysis 6: return the makes ranked third to fifth by injuries and deaths of all persons in their crashes."""
    units, persons = read_tables(spark, source, "units", "primary_person")
    measures = ("tot_injry_cnt", "death_cnt")
    crash_casualties = sum_by(persons, *CRASH_KEY, measures=measures)
    make_casualties = count_by(units, *CRASH_KEY, plain("make")).join(
        crash_casualties, CRASH_KEY
    )
    totals = sum_measures(
        make_casualties, "make", [F.col(measure) * F.col("n") for measure in measures]
    )
    return get_rank_range(totals, "n", first, last, "make")


def top_ethnicity_per_body_style(spark: SparkSession, source: Source) -> DataFrame:
    """Analysis 7: for each body style, return the most frequent ethnic group among all persons in its crashes."""
    units, persons = read_tables(spark, source, "units", "primary_person")
    pair_counts = weighted_join(
        CRASH_KEY,
        units.select(*CRASH_KEY, plain("body_style")),
        persons.select(*CRASH_KEY, plain("ethnicity")),
    )
    return top_per_group(
        sum_by(pair_counts, "body_style", "ethnicity"), "body_style", "n", "ethnicity"
    ).drop("n")


def top_zips_alcohol(spark: SparkSession, source: Source, *, k: int = 5) -> DataFrame:
    """Analysis 8: return the top driver ZIP codes in crashes where a unit has alcohol as a contributing factor."""
    pair_counts = count_alcohol_pairs(
        *read_tables(spark, source, "units", "primary_person")
    )
    return top_k(sum_by(pair_counts, "zip"), "n", k, "zip")


def severe_insured_no_property(
    spark: SparkSession, source: Source, *, level_above: int = 4
) -> DataFrame:
    """Analysis 9: count the crashes with a severely damaged insured unit and a record stating no property damage."""
    units, damages = read_tables(spark, source, "units", "damages")
    severe_insured = units.filter(
        conditions.insured() & conditions.severe_as_text(level_above)
    ).select(*CRASH_KEY)
    return count_by(
        weighted_semi_join(
            CRASH_KEY, severe_insured, damages.filter(conditions.no_property_damage())
        ),
        name="crash_count",
    )


def top_makes_speeding(
    spark: SparkSession,
    source: Source,
    *,
    k: int = 5,
    states: int = 25,
    colors: int = 10
) -> DataFrame:
    """Analysis 10: return the top makes in crashes with speeding charges and licensed persons.

    Only units with the most frequent plate states and colours are included. A make is counted once per
    combination of such a unit, a speeding charge and a licensed person in the same crash.
    """
    units, persons, charges = read_tables(
        spark, source, "units", "primary_person", "charges"
    )
    return top_k(
        sum_by(
            count_speeding_combinations(units, persons, charges, states, colors), "make"
        ),
        "n",
        k,
        "make",
    )


def count_fatal_no_airbag_pairs(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Count the unit-person pairs of analysis 3 per crash and ``make``, as ``n``."""
    return weighted_join(
        CRASH_KEY,
        units.select(*CRASH_KEY, plain("make")).filter(F.col("make").isNotNull()),
        persons.filter(conditions.fatal() & conditions.airbag_undeployed()).select(
            *CRASH_KEY
        ),
    )


def count_alcohol_pairs(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Count the person-unit pairs of analysis 8 per crash and ``zip``, as ``n``."""
    return weighted_join(
        CRASH_KEY,
        persons.select(*CRASH_KEY, plain("zip")).filter(F.col("zip").isNotNull()),
        units.filter(conditions.alcohol_factor()).select(*CRASH_KEY),
    )


def count_speeding_combinations(
    units: DataFrame,
    persons: DataFrame,
    charges: DataFrame,
    states: int = 25,
    colors: int = 10,
) -> DataFrame:
    """Count the charge-person-unit combinations of analysis 10 per crash and ``make``, as ``n``."""
    return weighted_join(
        CRASH_KEY,
        charges.filter(conditions.is_speeding_charge()).select(*CRASH_KEY),
        persons.filter(conditions.licensed()).select(*CRASH_KEY),
        filter_top_state_color_units(units, states, colors).select(
            *CRASH_KEY, plain("make")
        ),
    )


def non_female_counts(persons: DataFrame) -> DataFrame:
    """Count persons per licence state whose gender is recorded and is not female. Also supports streaming input."""
    return count_by(persons.filter(~conditions.female()), license_state())


def filter_top_state_color_units(
    units: DataFrame, states: int = 25, colors: int = 10
) -> DataFrame:
    """The units of the commonest plate states and colours, with ``state_rank`` and ``color_rank``."""
    return with_state_color_ranks(units, states, colors).filter(
        all_not_null(FREQUENCY_RANK_COLUMNS)
    )


def with_state_color_ranks(
    units: DataFrame, states: int = 25, colors: int = 10
) -> DataFrame:
    """Add ``state_rank`` and ``color_rank`` to all units; each is null unless the label is among the most frequent."""
    counts = count_by(units, "veh_lic_state_id", "veh_color_id")
    state_ranked = with_frequency_rank(
        units, "veh_lic_state_id", states, counts, "state_rank"
    )
    return with_frequency_rank(
        state_ranked, "veh_color_id", colors, counts, "color_rank", ["NA"]
    )
