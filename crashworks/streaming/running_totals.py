"""Running totals, written as a full snapshot after every micro-batch. Late rows are always counted."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crashworks.functions import conditions
from crashworks.functions.names import plain
from crashworks.functions.times import MICROS_PER_HOUR, micros_between, utc_date
from crashworks.operators.aggregates import count_by, union_by_name, sum_where, sum_by
from crashworks.operators.key_ranges import build_range_filter
from crashworks.operators.ranking import with_global_ranks
from crashworks.operators.weighted_joins import weighted_join
from crashworks.plans.published import filter_top_state_color_units, non_female_counts
from crashworks.schemas import CRASH_KEY, SCHEMAS
from crashworks.sources.tables import Source, read_tables
from crashworks.storage.loads import Load, TransactionalTables
from crashworks.storage.parquet import compact_partitions
from crashworks.storage.scratch import ScratchTable
from crashworks.streaming.feeds import (
    Feed,
    make_idempotent_batch_handler,
    computed_once,
)


class StateCounts:
    """Maintains Analysis 5's counts of non-female persons per licence state as person records arrive."""

    def __init__(self, spark: SparkSession, output: str):
        self._spark = spark
        self._output = output
        self._tables = TransactionalTables(
            spark, output, {"counts": "state string, n bigint"}
        )

    def start(self, feed: Feed) -> StreamingQuery:
        """Start streaming the feed's ``primary_person``."""
        counts_df = non_female_counts(feed.read(self._spark, "primary_person"))
        writer = counts_df.writeStream.outputMode("complete").foreachBatch(
            make_idempotent_batch_handler(self._tables, self._store)
        )
        return feed.start(self._spark, writer, self._output)

    def read(self) -> DataFrame:
        """Return the current count and rank of each state."""
        return with_global_ranks(
            self._tables.read_latest("counts"), {"rank": "n"}, "state"
        )

    @staticmethod
    def _store(counts_df: DataFrame, load: Load) -> None:
        load.write("counts", counts_df)


class SpeedingMakes:
    """Maintains Analysis 10's totals per make by joining streamed charges to the static units and persons."""

    def __init__(self, spark: SparkSession, output: str, stored: Source):
        self._spark = spark
        self._output = output
        self._stored = stored
        self._tables = TransactionalTables(
            spark, output, {"figures": "make string, n bigint"}
        )

    def start(self, feed: Feed) -> StreamingQuery:
        """Start streaming the feed's ``charges``.

        The weight of one speeding charge for each crash and make is computed once per start and materialized
        sorted by crash. Each micro-batch then needs a single join, pruned to the ``crash_id`` ranges it contains.
        """
        units_df, persons_df = read_tables(
            self._spark, self._stored, "units", "primary_person"
        )
        weights_df = weighted_join(
            CRASH_KEY,
            filter_top_state_color_units(units_df).select(*CRASH_KEY, plain("make")),
            persons_df.filter(conditions.licensed()).select(*CRASH_KEY),
            name="per_charge",
        )
        update_totals = partial(
            self._add,
            ScratchTable(
                weights_df.orderBy(*CRASH_KEY, "make"), "speeding-weights"
            ).frame,
        )
        speeding_df = (
            feed.read(self._spark, "charges")
            .filter(conditions.is_speeding_charge())
            .select(*CRASH_KEY)
        )
        return feed.start(
            self._spark,
            speeding_df.writeStream.foreachBatch(
                make_idempotent_batch_handler(self._tables, update_totals)
            ),
            self._output,
        )

    def read(self) -> DataFrame:
        """Return the current total and rank of each make."""
        return with_global_ranks(
            self._tables.read_latest("figures"), {"rank": "n"}, "make"
        )

    def _add(self, weights_df: DataFrame, charges_df: DataFrame, load: Load) -> None:
        with computed_once(count_by(charges_df, *CRASH_KEY)) as counts_df:
            joined_df = counts_df.join(
                weights_df.filter(build_range_filter(counts_df, "crash_id")), CRASH_KEY
            )
            increments_df = joined_df.select(
                "make", (F.col("n") * F.col("per_charge")).alias("n")
            )
            load.write(
                "figures",
                sum_by(
                    union_by_name(increments_df, self._tables.read_latest("figures")),
                    "make",
                ),
            )


class DailyUnits:
    """Maintains daily counts of vehicles, alcohol-related units and deaths by crash time.

    Lateness is determined from each row's ``crash_ts`` and ``received_ts`` instead of a watermark, so the
    totals do not depend on micro-batch boundaries, and late rows are quarantined instead of dropped.
    """

    _FIGURES = ("late_rows", "timely_rows", "motor_vehicles", "alcohol_units", "deaths")

    def __init__(self, spark: SparkSession, output: str, late_after_hours: int = 720):
        self._spark = spark
        self._output = output
        self._late = (
            micros_between("crash_ts", "received_ts")
            > late_after_hours * MICROS_PER_HOUR
        )
        daily_schema = ", ".join(
            ["crash_date date", *[f"{metric} bigint" for metric in self._FIGURES]]
        )
        self._tables = TransactionalTables(
            spark,
            output,
            {"days": daily_schema, "set_aside": SCHEMAS["units"]},
            {"set_aside": []},
        )

    def start(self, feed: Feed) -> StreamingQuery:
        """Start streaming the feed's ``units``."""
        units_df = feed.read(self._spark, "units")
        return feed.start(
            self._spark,
            units_df.writeStream.foreachBatch(
                make_idempotent_batch_handler(self._tables, self._add)
            ),
            self._output,
        )

    def read(self) -> DataFrame:
        """Return the current totals for each UTC day."""
        return self._tables.read_latest("days")

    def set_aside(self) -> DataFrame:
        """Return the full rows that were quarantined for arriving late or having a null ``crash_ts``."""
        return self._tables.read("set_aside")

    def _add(self, units_df: DataFrame, load: Load) -> None:
        is_undated = F.col("crash_ts").isNull()
        is_on_time = ~self._late
        load.write(
            "set_aside", compact_partitions(units_df.filter(is_undated | self._late))
        )
        grouped_by_day = units_df.filter(~is_undated).groupBy(
            utc_date("crash_ts").alias("crash_date")
        )
        increments_df = grouped_by_day.agg(
            F.count_if(self._late).alias("late_rows"),
            F.count_if(is_on_time).alias("timely_rows"),
            F.count_if(is_on_time & conditions.is_motor_vehicle()).alias(
                "motor_vehicles"
            ),
            F.count_if(is_on_time & conditions.alcohol_factor()).alias("alcohol_units"),
            sum_where(is_on_time, F.zeroifnull("death_cnt")).alias("deaths"),
        )
        load.write(
            "days",
            sum_by(
                union_by_name(increments_df, self.read()),
                "crash_date",
                measures=self._FIGURES,
            ),
        )
