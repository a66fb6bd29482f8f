"""Ingest CSV extracts into typed tables and track the outcome of every line."""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from crashworks.functions.labels import any_of
from crashworks.operators.aggregates import union_by_name
from crashworks.operators.salted_joins import lookup
from crashworks.schemas import MAIN_TABLES, SCHEMAS, get_extract_schema
from crashworks.session import run_concurrently
from crashworks.sources.deliveries import (
    Delivery,
    belongs_to,
    select_valid_records,
    select_rejected_records,
)
from crashworks.sources.tables import Source, read_table
from crashworks.sources.text_lines import read_lines
from crashworks.storage.files import uri_to_literal_path
from crashworks.storage.loads import TransactionalTables
from crashworks.storage.parquet import compact_partitions
from crashworks.storage.scratch import ScratchTable, new_scratch_path

_LINEAGE_FIELDS = [
    SCHEMAS["extract_lines"]["file_name"],
    SCHEMAS["extract_lines"]["line_nbr"],
]
_SCHEMAS = {
    **{
        table: StructType(
            [
                *_LINEAGE_FIELDS,
                *get_extract_schema(table),
                StructField("bad_numbers", IntegerType()),
            ]
        )
        for table in MAIN_TABLES
    },
    "quarantine": "file_name string, line_nbr bigint, line_text string, reason string",
    "files": "file_name string, accepted boolean, loaded bigint, quarantined bigint, bad_numbers bigint",
}


class ExtractWarehouse:
    """The four typed tables, a ``quarantine`` of malformed lines and a ``files`` audit table under one directory."""

    def __init__(self, spark: SparkSession, base_path: str):
        self._spark = spark
        self._tables = TransactionalTables(
            spark, base_path, _SCHEMAS, growing=dict.fromkeys(_SCHEMAS, [])
        )

    def ingest_folder(self, input_dir: str) -> int:
        """Load new extracts under ``input_dir`` and return the file count. Already ingested files are not opened."""
        listing = self._spark.read.load(
            input_dir, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.csv"
        )
        files = listing.select(F.col("_metadata.file_path").alias("file_name"))
        new_files = files.filter(any_of(map(belongs_to, MAIN_TABLES))).join(
            self.read("files"), "file_name", "left_anti"
        )
        paths = [uri_to_literal_path(row.file_name) for row in new_files.collect()]
        return self._load(read_lines(self._spark, paths)) if paths else 0

    def ingest(self, lines: DataFrame) -> int:
        """Load the files in ``lines`` and return the number loaded. Already ingested file names are skipped."""
        if not self._tables.sizes("files"):
            return self._load(lines)
        with ScratchTable(
            lookup(lines, self.read("files"), ["file_name"], "left_anti"), "new-lines"
        ) as new_lines:
            return self._load(new_lines.frame)

    def read(self, table: str) -> DataFrame:
        """Read a main table, ``quarantine`` or ``files`` across all loads."""
        return self._tables.read(table)

    def _load(self, lines: DataFrame) -> int:
        delivery = Delivery(lines)
        if not delivery.file_count:
            return 0
        load = self._tables.begin(uuid.uuid4().hex)
        with ScratchTable(delivery.outcomes(), "outcomes") as parsed:
            outputs = {
                table: select_valid_records(parsed.frame, table)
                for table in MAIN_TABLES
            }
            outputs["quarantine"] = compact_partitions(
                select_rejected_records(parsed.frame)
            )
            *loaded, rejected = run_concurrently(
                self._spark, [partial(load.write, *item) for item in outputs.items()]
            )
        # Compute audit counts from the persisted data so that they reflect what was actually written.
        outcomes = union_by_name(
            delivery.headers.select("file_name", "accepted"),
            rejected.select("file_name", "reason"),
            *[df.select("file_name", "bad_numbers") for df in loaded],
        )
        file_audit = outcomes.groupBy("file_name").agg(
            F.bool_or("accepted").alias("accepted"),
            F.count("bad_numbers").alias("loaded"),
            F.count("reason").alias("quarantined"),
            F.zeroifnull(F.sum("bad_numbers")).alias("bad_numbers"),
        )
        load.write("files", file_audit)
        load.commit()
        return delivery.file_count


def ingest_extracts(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Ingest the extracts into the warehouse at ``output`` and return the per-file audit table."""
    warehouse = ExtractWarehouse(spark, output or new_scratch_path(spark, "output"))
    warehouse.ingest(read_table(spark, source, "extract_lines"))
    return warehouse.read("files")
