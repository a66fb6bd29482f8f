"""Compute five of the published analyses from a single join of units and persons.

Run separately, analyses 1, 3, 4, 6 and 10 each shuffle both tables by crash key. A run that needs several of them
shuffles once, in ``make_totals``, and derives their results from that small aggregate.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashworks.functions import conditions
from crashworks.functions.labels import all_not_null
from crashworks.functions.names import plain
from crashworks.operators.aggregates import (
    count_by,
    distinct_count,
    sum_measures,
    sum_where,
)
from crashworks.operators.ranking import get_rank_range, top_k
from crashworks.plans.published import FREQUENCY_RANK_COLUMNS, with_state_color_ranks
from crashworks.schemas import CRASH_KEY


def make_totals(
    units: DataFrame, persons: DataFrame, charges: DataFrame, deaths_above: int = 2
) -> DataFrame:
    """Aggregate the measures of the five analyses by ``make``, over crashes with at least one person.

    The rare crashes counted by analysis 1 stay on separate rows, with their id in ``deadly_crash``. Every table
    is pre-aggregated before the shuffle, so a crash of any size reaches the join as one row per make.
    """
    by_crash_and_make = with_state_color_ranks(units).groupBy(*CRASH_KEY, plain("make"))
    unit_totals = by_crash_and_make.agg(
        F.count("*").alias("units"),
        F.count_if(F.col("death_cnt") > deaths_above).alias("deadly"),
        F.count_if(conditions.hit_and_run()).alias("fled"),
        F.count_if(all_not_null(FREQUENCY_RANK_COLUMNS)).alias("commonplace"),
    )
    person_totals = persons.groupBy(*CRASH_KEY).agg(
        F.count_if(conditions.male()).alias("males"),
        F.count_if(conditions.fatal() & conditions.airbag_undeployed()).alias(
            "dead_without_airbag"
        ),
        F.count_if(conditions.validly_licensed()).alias("validly_licensed"),
        F.count_if(conditions.licensed()).alias("licensed"),
        F.sum("tot_injry_cnt").alias("injuries"),
        F.sum("death_cnt").alias("deaths"),
    )
    speeding_counts = count_by(
        charges.filter(conditions.is_speeding_charge()), *CRASH_KEY, name="speeding"
    )
    crashes = unit_totals.join(person_totals, CRASH_KEY).join(
        speeding_counts, CRASH_KEY, "left"
    )
    high_fatality_crash_id = F.when(
        (F.col("deadly") > 0) & (F.col("males") > 0), F.col("crash_id")
    )
    return crashes.groupBy("make", high_fatality_crash_id.alias("deadly_crash")).agg(
        *[
            F.sum(F.col(name) * F.col("units")).alias(name)
            for name in ("dead_without_airbag", "injuries", "deaths")
        ],
        sum_where(F.col("validly_licensed") > 0, "fled").alias("fled"),
        F.sum(F.col("commonplace") * F.col("licensed") * F.col("speeding")).alias(
            "speeding"
        ),
    )


def high_fatality_crashes_with_male(totals: DataFrame) -> DataFrame:
    """Analysis 1: count the high-fatality crashes that involve a male."""
    return totals.agg(F.count_distinct("deadly_crash").alias("crash_count"))


def top_makes_fatal_no_airbag(totals: DataFrame, k: int = 5) -> DataFrame:
    """Analysis 3: return the top makes in crashes where a person died with no airbag deployed."""
    return _top_makes(
        totals.filter(F.col("make").isNotNull()), "dead_without_airbag", k
    )


def hit_and_run_licensed_makes(totals: DataFrame) -> DataFrame:
    """Analysis 4: count the distinct makes of hit-and-run units in crashes with a validly licensed person."""
    return distinct_count(totals.filter(F.col("fled") > 0), "make", name="make_count")


def makes_by_casualties(totals: DataFrame, first: int = 3, last: int = 5) -> DataFrame:
    """Analysis 6: return the makes ranked ``first`` to ``last`` by total injuries and deaths."""
    return get_rank_range(
        sum_measures(totals, "make", ["injuries", "deaths"]), "n", first, last, "make"
    )


def top_makes_speeding(totals: DataFrame, k: int = 5) -> DataFrame:
    """Analysis 10: return the top makes in crashes with speeding charges and licensed persons."""
    return _top_makes(totals, "speeding", k)


def _top_makes(totals: DataFrame, measure: str, k: int) -> DataFrame:
    return top_k(
        sum_measures(totals.filter(F.col(measure) > 0), "make", [measure]),
        "n",
        k,
        "make",
    )
