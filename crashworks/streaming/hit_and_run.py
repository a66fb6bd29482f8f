"""Stream-stream join of hit-and-run units with their licensed drivers."""

from collections.abc import Callable
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crashworks.functions import conditions
from crashworks.functions.labels import all_of, all_not_null, any_of
from crashworks.functions.names import plain
from crashworks.operators.aggregates import union_by_name
from crashworks.operators.salted_joins import SALT, Salting
from crashworks.schemas import UNIT_KEY
from crashworks.session import temporary_settings
from crashworks.storage.files import exists, write_json_atomic, read_json
from crashworks.storage.loads import Load, TransactionalTables
from crashworks.storage.parquet import compact_partitions
from crashworks.streaming.feeds import (
    Feed,
    make_idempotent_batch_handler,
    computed_once,
)

_TIMESTAMP_COLUMNS = ("unit_received_ts", "person_received_ts")
_LATEST_TIMESTAMPS_SCHEMA = ", ".join(
    f"{name} timestamp" for name in _TIMESTAMP_COLUMNS
)
_MATCH_SCHEMA = f"crash_id bigint, unit_nbr int, make string, zip string, {_LATEST_TIMESTAMPS_SCHEMA}"

# Number of salt buckets per join key for units and persons. Each bucket pair is hashed to a state partition
# independently. Each row is replicated once per bucket of the other side, and units are the smaller side.
# The state of a running stream depends on both values.
_UNIT_GROUPS, _PERSON_GROUPS = 2, 8


class HitAndRunMatches:
    """Appends each pair of a hit-and-run unit and its validly licensed driver received at most ``within_hours`` apart.

    Rows that can no longer match are evicted from the state. ``watermark_delay`` is how far a feed may be
    out of ``received_ts`` order; it also allows equal timestamps to span a micro-batch boundary.

    Every join key is salted across several state partitions, so any key can safely become hot. Keys that
    are already hot in the backlog at the first start get additional salting.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        within_hours: int = 168,
        watermark_delay: str = "1 hour",
    ):
        self._spark = spark
        self._output = output
        self._within_hours = within_hours
        self._disorder = watermark_delay
        schemas = {
            "matches": _MATCH_SCHEMA,
            "set_aside": _MATCH_SCHEMA,
            "newest": _LATEST_TIMESTAMPS_SCHEMA,
        }
        self._tables = TransactionalTables(
            spark, output, schemas, growing={"matches": [], "set_aside": []}
        )

    def start(self, feed: Feed) -> StreamingQuery:
        """Start streaming the feed's ``units`` and ``primary_person``."""
        # Use UTC so that daylight saving time does not affect interval arithmetic.
        with temporary_settings(self._spark, {"spark.sql.session.timeZone": "UTC"}):
            join_inputs = self._sides(feed.read)
            matches_df = self._match(*self._salting(feed).apply(*join_inputs, UNIT_KEY))
            writer = union_by_name(matches_df, *join_inputs).writeStream.foreachBatch(
                make_idempotent_batch_handler(self._tables, self._append)
            )
            return feed.start(self._spark, writer, self._output, large_state=True)

    def read(self) -> DataFrame:
        """Return all matches emitted so far."""
        return self._tables.read("matches")

    def set_aside(self) -> DataFrame:
        """Return the units and persons that arrived behind their feed's watermark and may have missed matches."""
        return self._tables.read("set_aside")

    def _append(self, batch_df: DataFrame, load: Load) -> None:
        """Process a micro-batch of matches (both timestamps set) and input rows (only their own timestamp set)."""
        previous_max_df = self._tables.read_latest("newest")
        watermark_delay = F.expr(f"INTERVAL {self._disorder}")
        watermarks = previous_max_df.agg(
            *[
                F.unix_micros(F.max(ts_col) - watermark_delay)
                for ts_col in _TIMESTAMP_COLUMNS
            ]
        ).first()
        is_late = any_of(
            F.unix_micros(ts_col) <= watermark
            for ts_col, watermark in zip(_TIMESTAMP_COLUMNS, watermarks)
        )
        with computed_once(batch_df) as cached_df:
            load.write("matches", cached_df.filter(all_not_null(_TIMESTAMP_COLUMNS)))
            load.write(
                "set_aside",
                compact_partitions(
                    cached_df.filter(~all_not_null(_TIMESTAMP_COLUMNS) & is_late)
                ),
            )
            load.write(
                "newest",
                union_by_name(cached_df, previous_max_df).agg(
                    *[F.max(ts_col).alias(ts_col) for ts_col in _TIMESTAMP_COLUMNS]
                ),
            )

    def _match(self, units_df: DataFrame, drivers_df: DataFrame) -> DataFrame:
        def salt_and_replicate(
            df: DataFrame,
            bucket_col: str,
            num_buckets: int,
            other_bucket_col: str,
            num_other_buckets: int,
        ) -> DataFrame:
            salted_df = df.withColumn(
                bucket_col,
                F.pmod(F.hash(*df.columns, F.spark_partition_id()), F.lit(num_buckets)),
            )
            return salted_df.withColumn(
                other_bucket_col, F.explode(F.lit(list(range(num_other_buckets))))
            )

        unit_buckets = ("unit_group", _UNIT_GROUPS)
        person_buckets = ("person_group", _PERSON_GROUPS)
        units_df = salt_and_replicate(
            units_df, *unit_buckets, *person_buckets
        ).withWatermark("unit_received_ts", self._disorder)
        drivers_df = salt_and_replicate(
            drivers_df, *person_buckets, *unit_buckets
        ).withWatermark("person_received_ts", self._disorder)
        max_gap = F.expr(f"INTERVAL {self._within_hours} HOURS")
        keys_match = all_of(
            units_df[key] == drivers_df[key]
            for key in (*UNIT_KEY, SALT, "unit_group", "person_group")
        )
        in_time_range = drivers_df.person_received_ts.between(
            units_df.unit_received_ts - max_gap, units_df.unit_received_ts + max_gap
        )
        return units_df.join(drivers_df, keys_match & in_time_range).select(
            *[units_df[key] for key in UNIT_KEY],
            "make",
            "zip",
            "unit_received_ts",
            "person_received_ts",
        )

    def _sides(
        self, read_table: Callable[[SparkSession, str], DataFrame]
    ) -> tuple[DataFrame, DataFrame]:
        def read_join_input(
            table: str, condition: Column, value_col: str, ts_col: str
        ) -> DataFrame:
            filtered_df = read_table(self._spark, table).filter(
                all_not_null(UNIT_KEY) & condition
            )
            return filtered_df.select(
                *UNIT_KEY, plain(value_col), F.col("received_ts").alias(ts_col)
            )

        return (
            read_join_input(
                "units", conditions.hit_and_run(), "make", "unit_received_ts"
            ),
            read_join_input(
                "primary_person",
                conditions.validly_licensed(),
                "zip",
                "person_received_ts",
            ),
        )

    def _salting(self, feed: Feed) -> Salting:
        """Return the hot-key salting, computed once from the backlog and persisted because the join state depends on it."""
        path = f"{self._output}/_salting.json"
        if not exists(self._spark, path):
            write_json_atomic(
                self._spark,
                path,
                asdict(Salting.for_inner_join(*self._sides(feed.backlog), UNIT_KEY)),
            )
        return Salting(**read_json(self._spark, path))
