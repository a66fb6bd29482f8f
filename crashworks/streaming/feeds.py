"""Streaming file sources over landing directories, and helpers for running their queries."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from crashworks.schemas import SCHEMAS
from crashworks.session import temporary_settings
from crashworks.storage.loads import Load, TransactionalTables

_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Feed:
    """A source of Parquet files arriving in ``<landing>/<table>``, processed in modification time order.

    Without a trigger ``interval`` such as "5 minutes", a query processes the available files and then
    stops, which suits scheduled runs. In both modes it resumes from its checkpoint on restart.
    """

    landing: str
    files_per_batch: int = 1_000
    interval: str | None = None

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read ``table`` as a stream using its declared schema."""
        reader = spark.readStream.schema(SCHEMAS[table]).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        return reader.parquet(f"{self.landing}/{table}")

    def backlog(self, spark: SparkSession, table: str) -> DataFrame:
        """Read the files currently in the table's landing directory as a batch DataFrame."""
        return spark.read.schema(SCHEMAS[table]).parquet(f"{self.landing}/{table}")

    def start(
        self,
        spark: SparkSession,
        writer: DataStreamWriter,
        output: str,
        large_state: bool = False,
    ) -> StreamingQuery:
        """Start a query with its checkpoint under ``output``, so checkpoint and data are kept or lost together.

        ``large_state`` keeps state in RocksDB on executor disks. Existing session settings take precedence.
        """
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        settings = {
            name: spark.conf.get(name, value)
            for name, value in _ROCKSDB_STATE_STORE_CONF.items()
            if large_state
        }
        with temporary_settings(spark, settings):
            return (
                writer.option("checkpointLocation", f"{output}/_checkpoint")
                .trigger(**trigger)
                .start()
            )


@contextmanager
def computed_once(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch used by multiple actions, so upstream state is updated only once."""
    batch.persist()
    try:
        batch.count()
        yield batch
    finally:
        batch.unpersist()


def make_idempotent_batch_handler(
    tables: TransactionalTables, process_batch: Callable[[DataFrame, Load], None]
) -> Callable[[DataFrame, int], None]:
    """Return a ``foreachBatch`` handler that runs ``process_batch`` as one load, so replayed batches apply once."""

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        load = tables.begin(f"batch-{batch_id}")
        if load is None:
            # Spark only updates upstream state when the micro-batch is consumed.
            batch.write.format("noop").mode("append").save()
            return
        process_batch(batch, load)
        load.commit()

    return handle_batch
