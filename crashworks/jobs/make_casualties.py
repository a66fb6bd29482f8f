"""Incremental casualty totals per vehicle make. A crash's units and persons may arrive in different loads."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashworks.functions.labels import all_not_null
from crashworks.functions.names import plain
from crashworks.jobs.backfill import DEFAULT_CUTOFFS, arrival_periods
from crashworks.operators.aggregates import count_by, union_by_name, sum_by
from crashworks.operators.key_ranges import build_range_filter
from crashworks.schemas import CRASH_KEY
from crashworks.session import run_concurrently
from crashworks.sources.tables import Source, read_tables
from crashworks.storage.loads import TransactionalTables
from crashworks.storage.scratch import new_scratch_path

_MEASURES = ("persons", "injuries", "deaths")
_SCHEMAS = {
    "crash_makes": "crash_id bigint, make string, units bigint",
    "crash_persons": "crash_id bigint, persons bigint, injuries bigint, deaths bigint",
    "totals": "load_nbr int, make string, persons bigint, injuries bigint, deaths bigint",
}


class MakeCasualties:
    """Incrementally maintain the totals for analysis 6 without reprocessing earlier loads.

    Each load persists per-crash unit counts and person aggregates as state. The join delta is new
    units joined to all persons so far, plus existing units joined to new persons. The state is
    sorted by crash id, and each load reads only the key ranges it affects.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        self._spark = spark
        self._tables = TransactionalTables(
            spark,
            base_path,
            _SCHEMAS,
            {"crash_makes": CRASH_KEY, "crash_persons": CRASH_KEY},
        )

    def apply(self, load_id: str, units: DataFrame, persons: DataFrame) -> None:
        """Apply a load and write the updated totals. Loads that were already applied are skipped."""
        load = self._tables.begin(load_id)
        if load is None:
            return
        make_counts = count_by(
            units.filter(all_not_null(CRASH_KEY)),
            *CRASH_KEY,
            plain("make"),
            name="units"
        )
        person_totals = (
            persons.filter(all_not_null(CRASH_KEY))
            .groupBy(*CRASH_KEY)
            .agg(
                F.count("*").alias("persons"),
                F.sum("tot_injry_cnt").alias("injuries"),
                F.sum("death_cnt").alias("deaths"),
            )
        )

        def write_state(
            table: str, df: DataFrame, join_table: str
        ) -> tuple[DataFrame, DataFrame]:
            new_state = load.write(table, df.sortWithinPartitions(*CRASH_KEY))
            return new_state, previous_state[join_table].filter(
                build_range_filter(new_state, "crash_id")
            )

        previous_state = {
            table: self._tables.read(table)
            for table in ("crash_makes", "crash_persons")
        }
        write_args = [
            ("crash_makes", make_counts, "crash_persons"),
            ("crash_persons", person_totals, "crash_makes"),
        ]
        (new_makes, old_persons), (new_persons, old_makes) = run_concurrently(
            self._spark, [partial(write_state, *args) for args in write_args]
        )
        contributions = union_by_name(
            self._tables.read_latest("totals"),
            _join_weighted_measures(new_makes, union_by_name(old_persons, new_persons)),
            _join_weighted_measures(old_makes, new_persons),
        )
        totals = sum_by(contributions, "make", measures=_MEASURES)
        load.write("totals", totals.select(F.lit(load.number).alias("load_nbr"), "*"))
        load.commit()

    def history(self) -> DataFrame:
        """Return the cumulative unit-person pair count and casualties per make after each load."""
        return self._tables.read("totals").select(
            "load_nbr",
            "make",
            F.col("persons").alias("pair_count"),
            (F.col("injuries") + F.col("deaths")).alias("casualties"),
        )


def backfill_make_casualties(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    cutoffs: Sequence[datetime] = DEFAULT_CUTOFFS
) -> DataFrame:
    """Backfill the casualty totals at ``output`` and return the running totals after each arrival period."""
    units, persons = read_tables(spark, source, "units", "primary_person")
    casualties = MakeCasualties(spark, output or new_scratch_path(spark, "output"))
    for load_id, period_filter in arrival_periods(cutoffs).items():
        casualties.apply(
            load_id, units.filter(period_filter), persons.filter(period_filter)
        )
    return casualties.history()


def _join_weighted_measures(
    make_counts: DataFrame, person_totals: DataFrame
) -> DataFrame:
    weighted_measures = [
        (F.col(measure) * F.col("units")).alias(measure) for measure in _MEASURES
    ]
    return make_counts.join(person_totals, CRASH_KEY).select("make", *weighted_measures)
