"""SCD Type 2 history of person records, used to trace published figures to the data known at the time."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crashworks.functions.labels import all_not_null
from crashworks.functions.times import MICROS_PER_HOUR, floor_divide
from crashworks.jobs.backfill import DEFAULT_CUTOFFS, arrival_periods
from crashworks.operators.aggregates import union_by_name
from crashworks.operators.key_probes import hot_keys, is_hot
from crashworks.operators.key_ranges import build_range_filter
from crashworks.operators.ranking import first_k_per_group
from crashworks.operators.weighted_joins import join_aggregated
from crashworks.schemas import CRASH_KEY, SCHEMAS, UNIT_KEY
from crashworks.sources.tables import Source, read_table
from crashworks.storage.loads import TransactionalTables
from crashworks.storage.parquet import compact_partitions
from crashworks.storage.scratch import new_scratch_path

_PERSONS = SCHEMAS["primary_person"]
_VALUES = [name for name in _PERSONS.names if name not in (*UNIT_KEY, "received_ts")]
_VERSION = "crash_id bigint, unit_nbr int, version int, valid_from timestamp, valid_to timestamp"


class PersonHistory:
    """Version history of each unit's primary person, independent of how loads are split or ordered.

    Ties on ``received_ts`` go to the record that sorts highest. A record starts a version if it differs from the
    previous one, so a duplicate does not but a revert to earlier values does. Duplicates are still stored because a
    late-arriving correction can turn one into a revert. A load rebuilds versions only for the units it contains.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        version_schema = StructType(
            [*StructType.fromDDL(_VERSION), *(_PERSONS[name] for name in _VALUES)]
        )
        schemas = {
            "arrivals": _PERSONS,
            "quarantine": _PERSONS,
            "versions": version_schema.add("load_nbr", "integer"),
        }
        append_tables = {"arrivals": CRASH_KEY, "versions": CRASH_KEY, "quarantine": []}
        self._tables = TransactionalTables(spark, base_path, schemas, append_tables)

    def apply(self, load_id: str, persons: DataFrame) -> None:
        """Merge a load into the history, closing superseded versions. Loads that were already applied are skipped."""
        load = self._tables.begin(load_id)
        if load is None:
            return
        df = persons.select(*_PERSONS.names)
        load.write("quarantine", compact_partitions(df.filter(~all_not_null(UNIT_KEY))))
        incoming = load.write(
            "arrivals",
            df.filter(all_not_null(UNIT_KEY)).sortWithinPartitions(*CRASH_KEY),
        )
        candidates = self._tables.read("arrivals").filter(
            build_range_filter(incoming, "crash_id")
        )
        existing = join_aggregated(
            candidates, incoming.select(*UNIT_KEY).distinct(), UNIT_KEY, "left_semi"
        )
        versions = _build_versions(
            union_by_name(existing, incoming),
            hot_keys(union_by_name(candidates, incoming), UNIT_KEY),
        )
        load.write("versions", versions.withColumn("load_nbr", F.lit(load.number)))
        load.commit()

    def read(self) -> DataFrame:
        """Return all versions with their validity intervals. ``valid_to`` is null for current versions."""
        versions = self._tables.read("versions")
        latest_loads = versions.groupBy(*UNIT_KEY).agg(
            F.max("load_nbr").alias("load_nbr")
        )
        return join_aggregated(
            versions, latest_loads, [*UNIT_KEY, "load_nbr"], "left_semi"
        ).drop("load_nbr")

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return the version of each record that was valid at ``timestamp``."""
        not_expired = F.col("valid_to").isNull() | (F.col("valid_to") > timestamp)
        return self.read().filter((F.col("valid_from") <= timestamp) & not_expired)

    def quarantined(self) -> DataFrame:
        """Return the rows quarantined for having a null key column."""
        return self._tables.read("quarantine")


def backfill_person_history(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    cutoffs: Sequence[datetime] = DEFAULT_CUTOFFS
) -> DataFrame:
    """Backfill the person history at ``output``, one load per arrival period, and return all versions."""
    persons = read_table(spark, source, "primary_person")
    history = PersonHistory(spark, output or new_scratch_path(spark, "output"))
    for load_id, period_filter in arrival_periods(cutoffs).items():
        history.apply(load_id, persons.filter(period_filter))
    return history.read()


def _build_versions(arrivals: DataFrame, skewed_keys: dict[int, int]) -> DataFrame:
    """Build SCD Type 2 versions from all rows received for each unit.

    Skewed keys are split into hourly buckets, which are then linked through one summary row per bucket.
    """
    received_ts = F.col("received_ts")
    is_skewed = is_hot(UNIT_KEY, skewed_keys)
    bucket_key = [*UNIT_KEY, "hour"]
    hour = F.when(
        is_skewed, floor_divide(F.unix_micros(received_ts), MICROS_PER_HOUR)
    ).otherwise(0)
    bucketed = arrivals.select(
        *UNIT_KEY, hour.alias("hour"), received_ts, F.struct(*_VALUES).alias("record")
    )
    deduplicated = first_k_per_group(
        bucketed, [*bucket_key, "received_ts"], [F.desc("record")]
    )
    bucket_window = Window.partitionBy(*bucket_key).orderBy(received_ts)
    unit_window = Window.partitionBy(*UNIT_KEY).orderBy("hour")

    last_records = (
        bucketed.filter(is_skewed)
        .groupBy(*bucket_key)
        .agg(F.max(F.struct(received_ts, "record"))["record"].alias("last"))
    )
    carryover = last_records.select(
        *bucket_key, F.lag("last").over(unit_window).alias("handed_over")
    )
    previous_record = F.coalesce(F.lag("record").over(bucket_window), "handed_over")
    flagged = deduplicated.join(carryover, bucket_key, "left").withColumn(
        "opens", ~F.col("record").eqNullSafe(previous_record)
    )
    changes = flagged.filter("opens")

    bucket_stats = (
        changes.filter(is_skewed)
        .groupBy(*bucket_key)
        .agg(F.count("*").alias("n"), F.min(received_ts).alias("first"))
    )
    version_offset = F.sum("n").over(unit_window) - F.col("n")
    next_valid_from = F.lead("first").over(unit_window)
    bucket_boundaries = bucket_stats.select(
        *bucket_key, version_offset.alias("earlier"), next_valid_from.alias("following")
    )
    return changes.join(bucket_boundaries, bucket_key, "left").select(
        *UNIT_KEY,
        (F.zeroifnull("earlier") + F.row_number().over(bucket_window))
        .cast("int")
        .alias("version"),
        received_ts.alias("valid_from"),
        F.coalesce(F.lead(received_ts).over(bucket_window), "following").alias(
            "valid_to"
        ),
        "record.*",
    )
