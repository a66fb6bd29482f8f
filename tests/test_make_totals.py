"""Tests that the join shared by five reports preserves their results and shuffles less than separate runs."""

import pytest

from crashworks.definitions import get_reference_sql
from crashworks.jobs.report_layouts import MAKE_TOTALS_QUERIES
from crashworks.plans.make_totals import make_totals
from crashworks.session import temporary_settings
from crashworks.sources.tables import read_tables
from crashworks.storage.scratch import ScratchTable
from tests.support import assert_results_equal, rows_scanned, rows_shuffled, run_sql

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}


def compute_make_totals(spark, folder):
    return make_totals(
        *read_tables(spark, folder, "units", "primary_person", "charges")
    )


@pytest.mark.parametrize("tables", ["larger_tables", "awkward", "empty"])
def test_shared_join_results_match_standalone_analyses(spark, request, tables):
    folder = request.getfixturevalue(tables)
    with ScratchTable(compute_make_totals(spark, folder), "totals") as totals:
        for analysis, derive_from_totals in MAKE_TOTALS_QUERIES.items():
            assert_results_equal(
                derive_from_totals(totals.frame),
                run_sql(folder, get_reference_sql(analysis)),
            )


@pytest.mark.parametrize("cost", [rows_scanned, rows_shuffled])
def test_shared_join_scans_and_shuffles_fewer_rows(spark, sample_tables, cost):
    with temporary_settings(spark, NO_BROADCAST_CONF):
        baseline = cost(
            spark,
            lambda: [
                analysis(spark, sample_tables).collect()
                for analysis in MAKE_TOTALS_QUERIES
            ],
        )
        assert cost(spark, compute_make_totals(spark, sample_tables).collect) < baseline
