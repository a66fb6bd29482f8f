"""Streaming ingestion and deduplication of the charge feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crashworks.schemas import SCHEMAS, UNIT_KEY
from crashworks.storage.loads import Load, TransactionalTables
from crashworks.storage.parquet import compact_partitions
from crashworks.streaming.feeds import (
    Feed,
    make_idempotent_batch_handler,
    computed_once,
)

_CHARGE_KEY = [*UNIT_KEY, "charge"]
_SCHEMAS = {
    "charges": "crash_id bigint, unit_nbr int, charge string, first_received_ts timestamp",
    "quarantine": SCHEMAS["charges"],
}


class ChargeIngest:
    """Appends each distinct charge once, with its earliest ``received_ts``.

    Duplicates can arrive arbitrarily late, so the state retains every charge and has no watermark.
    An aggregation is used because ``dropDuplicates`` would keep an arbitrary row instead of the earliest,
    and would send all duplicates of a charge to one task instead of combining them before the shuffle.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._spark = spark
        self._output = output
        self._tables = TransactionalTables(
            spark, output, _SCHEMAS, growing=dict.fromkeys(_SCHEMAS, [])
        )

    def start(self, feed: Feed) -> StreamingQuery:
        """Start streaming the feed's ``charges``, which must arrive in ``received_ts`` order."""
        # In a streaming query, current_timestamp() is the micro-batch timestamp and is stable across replays.
        charges_df = feed.read(self._spark, "charges").withColumn(
            "batch_ts", F.current_timestamp()
        )
        valid_df = charges_df.filter(F.col("crash_id").isNotNull())
        deduplicated_df = valid_df.groupBy(*_CHARGE_KEY).agg(
            F.min("received_ts").alias("received_ts"),
            (F.min("batch_ts") == F.max("batch_ts")).alias("is_new"),
        )
        null_key_df = charges_df.filter(F.col("crash_id").isNull()).drop("batch_ts")
        output_df = (
            deduplicated_df.filter("is_new").drop("is_new").unionByName(null_key_df)
        )
        writer = output_df.writeStream.outputMode("update").foreachBatch(
            make_idempotent_batch_handler(self._tables, self._append)
        )
        return feed.start(self._spark, writer, self._output, large_state=True)

    def read(self) -> DataFrame:
        """Return the deduplicated charges ingested so far."""
        return self._tables.read("charges")

    def quarantined(self) -> DataFrame:
        """Return all rows with a null ``crash_id``. They bypass the state store and are not deduplicated."""
        return self._tables.read("quarantine")

    @staticmethod
    def _append(batch_df: DataFrame, load: Load) -> None:
        has_null_key = F.col("crash_id").isNull()
        with computed_once(batch_df) as cached_df:
            load.write(
                "charges",
                cached_df.filter(~has_null_key).withColumnRenamed(
                    "received_ts", "first_received_ts"
                ),
            )
            load.write("quarantine", compact_partitions(cached_df.filter(has_null_key)))
