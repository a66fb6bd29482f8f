"""Tests for the CLI and for queries that can be checked against reference SQL."""

import pytest

from crashworks.definitions import get_reference_sql
from crashworks.llm.__main__ import main
from crashworks.llm.queries import (
    archived_pages,
    benchmark_overlap,
    repeated_passages,
    url_verdicts,
)
from crashworks.llm.tables import read_table
from tests.support import assert_results_equal, run_sql, with_task_failures


@pytest.mark.parametrize(
    "query", [url_verdicts, repeated_passages, archived_pages, benchmark_overlap]
)
def test_query_matches_reference_sql(spark, sample_tables, query):
    assert_results_equal(
        query(spark, sample_tables), run_sql(sample_tables, get_reference_sql(query))
    )


@pytest.mark.parametrize("query", [repeated_passages, archived_pages])
def test_query_matches_reference_sql_after_task_retries(spark, sample_tables, query):
    tables = {
        name: with_task_failures(read_table(spark, sample_tables, name))
        for name in ("documents", "pages")
    }
    assert_results_equal(
        query(spark, tables), run_sql(sample_tables, get_reference_sql(query))
    )


def test_cli_writes_query_result(spark, sample_tables, tmp_path):
    main(["benchmark_overlap", "--tables", sample_tables, "--output", str(tmp_path)])
    result = spark.read.parquet(f"{tmp_path}/benchmark_overlap.parquet")
    assert (
        result.count()
        == spark.read.parquet(f"{sample_tables}/documents.parquet").count()
    )
