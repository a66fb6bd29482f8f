"""Streaming alerts for crashes with more than two male fatalities."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crashworks.functions import conditions
from crashworks.functions.labels import all_not_null
from crashworks.operators.aggregates import union_by_name
from crashworks.operators.ranking import first_k_per_group
from crashworks.schemas import CRASH_KEY
from crashworks.storage.loads import Load, TransactionalTables
from crashworks.streaming.feeds import (
    Feed,
    make_idempotent_batch_handler,
    computed_once,
)

_ALERT_SCHEMA = "crash_id bigint, alert_ts timestamp, first_death_ts timestamp"


class MaleFatalityAlerts:
    """Appends one alert per crash, when its total of male deaths first exceeds ``deaths_above``.

    The state holds one running total per crash and never expires, as reports may be months apart. Totals
    only increase, so exactly one micro-batch crosses the threshold, and its rows determine the alert time.
    """

    def __init__(self, spark: SparkSession, output: str, deaths_above: int = 2):
        self._spark = spark
        self._output = output
        self._deaths_above = deaths_above
        self._tables = TransactionalTables(
            spark, output, {"alerts": _ALERT_SCHEMA}, growing={"alerts": []}
        )

    def start(self, feed: Feed) -> StreamingQuery:
        """Start streaming the feed's ``primary_person``, which must arrive in ``received_ts`` order."""
        persons_df = feed.read(self._spark, "primary_person")
        male_fatalities_df = persons_df.filter(
            all_not_null(CRASH_KEY) & conditions.male() & conditions.fatal()
        )
        deaths_df = male_fatalities_df.select(*CRASH_KEY, "received_ts", "death_cnt")
        totals_df = deaths_df.groupBy(*CRASH_KEY).agg(
            F.sum("death_cnt").alias("total"),
            F.min("received_ts").alias("first_death_ts"),
        )
        updates_df = union_by_name(deaths_df, totals_df)
        writer = updates_df.writeStream.outputMode("update").foreachBatch(
            make_idempotent_batch_handler(self._tables, self._alert)
        )
        return feed.start(self._spark, writer, self._output, large_state=True)

    def read(self) -> DataFrame:
        """Return all alerts emitted so far."""
        return self._tables.read("alerts")

    def _alert(self, batch_df: DataFrame, load: Load) -> None:
        with computed_once(batch_df) as deaths_and_totals_df:
            load.write("alerts", self._crossings(deaths_and_totals_df))

    def _crossings(self, batch_df: DataFrame) -> DataFrame:
        """Compute the alerts for a micro-batch containing death records and their crashes' updated totals."""
        crashes_df = batch_df.groupBy(*CRASH_KEY).agg(
            (F.max("total") - F.sum("death_cnt")).alias("before"),
            F.min("first_death_ts").alias("first_death_ts"),
        )
        # Every row adds at least one death, so only the first deaths_above + 1 rows per crash are needed.
        deaths_df = batch_df.filter(F.col("total").isNull()).select(
            *CRASH_KEY, "received_ts", "death_cnt"
        )
        earliest_df = first_k_per_group(
            deaths_df, CRASH_KEY, ["received_ts", "death_cnt"], self._deaths_above + 1
        )
        running_total = F.col("before") + F.sum("death_cnt").over(
            Window.partitionBy(*CRASH_KEY).orderBy("received_ts")
        )
        return (
            earliest_df.join(
                crashes_df.filter(F.col("before") <= self._deaths_above), CRASH_KEY
            )
            .withColumn("so_far", running_total)
            .filter(F.col("so_far") > self._deaths_above)
            .groupBy(*CRASH_KEY)
            .agg(
                F.min("received_ts").alias("alert_ts"),
                F.min("first_death_ts").alias("first_death_ts"),
            )
        )
