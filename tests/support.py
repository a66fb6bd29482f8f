"""Helpers for building small test tables and comparing results."""

import math
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crashworks.schemas import SCHEMAS
from crashworks.storage.loads import Load

BASE_TIMESTAMP = datetime(2024, 1, 1, tzinfo=timezone.utc)


def timestamp_at(**offset):
    """Return the timestamp at the given offset from 2024-01-01 UTC."""
    return BASE_TIMESTAMP + timedelta(**offset)


def make_arrow_table(table_name, records):
    """Build an Arrow table from dicts using the named table's schema. Missing columns are null, except ``received_ts``."""
    return pa.Table.from_pylist(
        [{"received_ts": BASE_TIMESTAMP, **row} for row in records],
        to_arrow_schema(SCHEMAS[table_name]),
    )


def write_tables(data_dir, **tables):
    """Write every table to ``data_dir`` as Parquet. Tables not provided are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            Path(data_dir) / f"{table_name}.parquet",
        )
    return str(data_dir)


def read_records(data_dir, table_name):
    """Read a Parquet table as a list of dicts."""
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def make_table_df(spark, table_name, records):
    """Create a DataFrame with the named table's schema."""
    return spark.createDataFrame(
        make_arrow_table(table_name, records), SCHEMAS[table_name]
    )


def frame(spark, ddl, data):
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in data]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_sql(data_dir, sql):
    """Run a DuckDB query over the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        return connection.sql(sql).to_arrow_table()


def sort_nulls_last(tuples):
    """Sort tuples deterministically, with nulls last."""

    def sort_key(value):
        return value is None, (
            float(f"{value:.9g}") if isinstance(value, float) else value
        )

    return sorted(tuples, key=lambda row: [sort_key(value) for value in row])


def rows(result):
    """Return the rows of a DataFrame or Arrow table as a sorted list of tuples."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return sort_nulls_last(zip(*[column.to_pylist() for column in table.columns]))


def assert_results_equal(df, expected):
    """Assert that column names, types and rows match, ignoring row order and small floating-point differences."""
    actual = df.toArrow()
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(rows(actual), rows(expected)):
        assert got == wanted or all(map(_is_close, got, wanted)), f"{got} != {wanted}"


def executed_plan(df):
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def final_plan(df):
    """Execute the query and return its final plan after AQE, with reused exchanges shown once."""
    df.collect()
    return executed_plan(df).partition("== Initial Plan ==")[0]


def rows_scanned(spark, action):
    """Run ``action`` and return the number of rows its jobs read from files."""
    return sum(stage.inputRecords() for stage in _collect_stages(spark, action))


def rows_shuffled(spark, action):
    """Run ``action`` and return the number of shuffle records its jobs write."""
    return sum(stage.shuffleWriteRecords() for stage in _collect_stages(spark, action))


def max_shuffle_rows_per_task(spark, action):
    """Run ``action`` and return the maximum number of shuffle records read by a single task."""
    store = spark.sparkContext._jsc.sc().statusStore()
    task_lists = [
        store.taskList(stage.stageId(), stage.attemptId(), 2**20)
        for stage in _collect_stages(spark, action)
    ]
    task_metrics = [
        tasks.apply(i).taskMetrics().get()
        for tasks in task_lists
        for i in range(tasks.size())
    ]
    return max(metrics.shuffleReadMetrics().recordsRead() for metrics in task_metrics)


def with_task_failures(df):
    """Wrap ``df`` so that each task fails on its first attempt, after emitting all of its rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    return df.mapInArrow(fail_first_attempt, df.schema)


@contextmanager
def stopped_before_commit():
    """Make the load inside the block fail after writing its data but before committing (the worst case)."""
    with mock.patch.object(
        Load, "commit", side_effect=OSError("stopped")
    ), pytest.raises(Exception, match="stopped"):
        yield


def _collect_stages(spark, action):
    sc = spark.sparkContext._jsc.sc()
    first_stage_id = sc.dagScheduler().nextStageId()
    action()
    sc.listenerBus().waitUntilEmpty()
    return map(
        sc.statusStore().lastStageAttempt,
        range(first_stage_id, sc.dagScheduler().nextStageId()),
    )


def _column_types(table):
    return [
        (field.name, "time" if pa.types.is_timestamp(field.type) else field.type)
        for field in table.schema
    ]


def _is_close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9)
    return got == wanted
