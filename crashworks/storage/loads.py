"""Append-only tables in which each load is committed exactly once."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from crashworks.storage.ledger import CommitLog
from crashworks.storage.outputs import claim_output
from crashworks.storage.parquet import (
    compact_partitions,
    read_folders,
    write_with_metrics,
)

# Loads averaging more rows than this already produce large files and do not benefit from compaction.
_SMALL_LOAD_ROWS = 1_000_000


class TransactionalTables:
    """Parquet tables under ``folder``, laid out as ``<table>/load=<number>``.

    A load writes its directories and then commits by appending one commit log entry. Readers see only
    committed loads, so a failure leaves the previous state readable, and the next load reuses the
    uncommitted load's number and directories. Committed directories are immutable.

    ``growing`` maps each table that is read across all loads to its sort columns. Consecutive small loads
    of these tables are compacted into ``<table>/loads=<first>-<last>``, which readers then prefer.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schemas: Mapping[str, StructType | str],
        growing: Mapping[str, Sequence[str]] | None = None,
    ):
        self._spark = spark
        self._folder = folder
        self._schemas = schemas
        self._growing = growing or {}
        self.ledger = CommitLog(spark, f"{folder}/_loads")

    def begin(self, load_id: str) -> "Load | None":
        """Start a load, or return None if ``load_id`` is already committed."""
        entries = self.ledger.entries()
        if any(entry["load_id"] == load_id for entry in entries):
            return None
        return Load(self, len(entries) + 1, load_id)

    def sizes(self, table: str) -> dict[int, int]:
        """Return the number of rows each committed load wrote to ``table``, keyed by load number."""
        return {
            entry["number"]: entry["rows"][table]
            for entry in self.ledger.entries()
            if table in entry["rows"]
        }

    def read(self, table: str, after: int = 0) -> DataFrame:
        """Read the rows written to ``table`` by committed loads numbered above ``after``."""
        return read_folders(
            self._spark, self._schemas[table], self._folders(table, after)
        )

    def read_latest(self, table: str) -> DataFrame:
        """Read the rows from the latest committed load that wrote to ``table``."""
        return self.read(table, after=max(self.sizes(table), default=0) - 1)

    def path(self, table: str, number: int) -> str:
        """Return the directory that holds one load of ``table``."""
        return f"{self._folder}/{table}/load={number}"

    def claim(self, table: str, number: int) -> str:
        """Claim ownership of the table's location and return the directory to write the load to."""
        claim_output(self._spark, self._folder, table)
        return self.path(table, number)

    def merge_run(self, load: "Load") -> dict[str, int]:
        """Compact the span of loads ending at ``load``, if any, and return its length per compacted table."""
        span = max(self.ledger.spans_ending_at(load.number), default=0)
        compacted_spans = {}
        for table, sort_columns in self._growing.items() if span else ():
            after, load_row_count = load.number - span, load.rows.get(table, 0)
            total_rows = load_row_count + sum(
                count for number, count in self.sizes(table).items() if number > after
            )
            if 0 < total_rows <= span * _SMALL_LOAD_ROWS:
                paths = self._folders(table, after) + (
                    [self.path(table, load.number)] if load_row_count else []
                )
                compacted_df = compact_partitions(
                    read_folders(self._spark, self._schemas[table], paths)
                )
                sorted_df = (
                    compacted_df.sortWithinPartitions(*sort_columns)
                    if sort_columns
                    else compacted_df
                )
                sorted_df.write.mode("overwrite").parquet(
                    self._run_path(table, load.number, span)
                )
                compacted_spans[table] = span
        return compacted_spans

    def _folders(self, table: str, after: int) -> list[str]:
        entries, paths = self.ledger.entries(), []
        number = len(entries)
        while number > max(after, 0):
            entry = entries[number - 1]
            span = entry.get("merged", {}).get(table)
            if span and number - span >= after:
                paths.append(self._run_path(table, number, span))
                number -= span
            else:
                paths += [self.path(table, number)] if entry["rows"].get(table) else []
                number -= 1
        return paths

    def _run_path(self, table: str, last_number: int, span: int) -> str:
        return f"{self._folder}/{table}/loads={last_number - span + 1}-{last_number}"


class Load:
    """An in-progress load. Its writes are not visible to readers until ``commit``."""

    def __init__(self, tables: TransactionalTables, number: int, load_id: str):
        self._tables = tables
        self._load_id = load_id
        self.number = number
        self.rows: dict[str, int] = {}

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Write this load's rows for ``table`` and read them back for use in downstream steps."""
        path = self._tables.claim(table, self.number)
        self.rows[table] = write_with_metrics(df, path, mode="overwrite")["rows"]
        return read_folders(df.sparkSession, df.schema, [path])

    def commit(self) -> None:
        """Atomically make all of this load's writes visible."""
        compacted_spans = self._tables.merge_run(self)
        self._tables.ledger.record(
            self.number, load_id=self._load_id, rows=self.rows, merged=compacted_spans
        )
