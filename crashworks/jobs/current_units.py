"""Maintain each unit's current record by upserting late-arriving, duplicate and corrected rows."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from crashworks.functions.labels import all_not_null
from crashworks.jobs.backfill import DEFAULT_CUTOFFS, arrival_periods
from crashworks.operators.aggregates import union_by_name
from crashworks.operators.ranking import latest_per_key
from crashworks.operators.repeats import split_duplicate_candidates
from crashworks.schemas import SCHEMAS, UNIT_KEY
from crashworks.sources.tables import Source, read_table
from crashworks.storage.loads import TransactionalTables
from crashworks.storage.parquet import compact_partitions
from crashworks.storage.scratch import new_scratch_path


class CurrentUnits:
    """Merge-on-read table of the latest row per unit key, independent of how loads are split or ordered.

    To avoid rewriting a large table for a small load, the load is written as a patch and merged
    at read time. Once the patches reach ``compaction_ratio`` times the snapshot's row count, they
    are compacted into a new snapshot.
    """

    def __init__(
        self, spark: SparkSession, base_path: str, compaction_ratio: float = 0.2
    ):
        self._tables = TransactionalTables(
            spark,
            base_path,
            dict.fromkeys(("snapshot", "patch", "quarantine"), SCHEMAS["units"]),
        )
        self._rewrite_share = compaction_ratio

    def apply(self, load_id: str, units: DataFrame) -> None:
        """Upsert a load of units. Loads that were already applied are skipped."""
        load = self._tables.begin(load_id)
        if load is None:
            return
        incoming_rows = units.select(*SCHEMAS["units"].fieldNames())
        valid_rows = incoming_rows.filter(all_not_null(UNIT_KEY))
        load.write(
            "quarantine",
            compact_partitions(incoming_rows.filter(~all_not_null(UNIT_KEY))),
        )
        if self._rewrite_is_due(valid_rows):
            all_rows = union_by_name(
                self._tables.read_latest("snapshot"), self._patches(), valid_rows
            )
            unique_rows, duplicate_candidates = split_duplicate_candidates(
                all_rows, UNIT_KEY
            )
            load.write(
                "snapshot",
                union_by_name(
                    unique_rows, latest_per_key(duplicate_candidates, UNIT_KEY)
                ),
            )
        else:
            load.write("patch", latest_per_key(valid_rows, UNIT_KEY))
        load.commit()

    def read(self) -> DataFrame:
        """Return the current row for each unit as of the last committed load."""
        snapshot = self._tables.read_latest("snapshot")
        patches = self._patches()
        rows_to_merge = union_by_name(
            snapshot.join(patches, UNIT_KEY, "left_semi"), patches
        )
        return union_by_name(
            snapshot.join(patches, UNIT_KEY, "left_anti"),
            latest_per_key(rows_to_merge, UNIT_KEY),
        )

    def quarantined(self) -> DataFrame:
        """Return the rows quarantined for having a null key column."""
        return self._tables.read("quarantine")

    def _latest_snapshot(self) -> tuple[int, int]:
        """Return the load number and row count of the latest snapshot."""
        return max(self._tables.sizes("snapshot").items(), default=(0, 0))

    def _patches(self) -> DataFrame:
        return self._tables.read("patch", after=self._latest_snapshot()[0])

    def _rewrite_is_due(self, incoming_rows: DataFrame) -> bool:
        snapshot_number, snapshot_size = self._latest_snapshot()
        patch_size = sum(
            size
            for number, size in self._tables.sizes("patch").items()
            if number > snapshot_number
        )
        return (
            not snapshot_size
            or patch_size + incoming_rows.count() >= self._rewrite_share * snapshot_size
        )


def backfill_current_units(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    cutoffs: Sequence[datetime] = DEFAULT_CUTOFFS
) -> DataFrame:
    """Backfill the current units table at ``output``, one load per arrival period, and return it."""
    units = read_table(spark, source, "units")
    current_units = CurrentUnits(spark, output or new_scratch_path(spark, "output"))
    for load_id, period_filter in arrival_periods(cutoffs).items():
        current_units.apply(load_id, units.filter(period_filter))
    return current_units.read()
