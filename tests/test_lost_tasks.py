"""Tests that results stay exact when tasks fail partway through and are retried."""

import pytest

from crashworks.catalog import batch_queries
from crashworks.definitions import get_reference_sql
from crashworks.schemas import SCHEMAS
from crashworks.sources.tables import read_table
from crashworks.storage.scratch import ScratchTable
from tests.support import assert_results_equal, run_sql, with_task_failures


def test_scratch_table_counts_retried_rows_once(spark):
    with ScratchTable(
        with_task_failures(spark.range(100_000, numPartitions=2)), "numbers"
    ) as scratch_table:
        assert scratch_table.rows == scratch_table.frame.count() == 100_000


@pytest.mark.parametrize(
    "name",
    [
        "unit_person_pairs",
        "factor_pairs",
        "backfill_make_casualties",
        "ingest_extracts",
    ],
)
def test_query_matches_reference_sql_when_every_scan_fails_once(
    spark, larger_tables, name
):
    query = batch_queries()[name]
    tables = {
        table: with_task_failures(read_table(spark, larger_tables, table))
        for table in SCHEMAS
    }
    assert_results_equal(
        query(spark, tables), run_sql(larger_tables, get_reference_sql(query))
    )
