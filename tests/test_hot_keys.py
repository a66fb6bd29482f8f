"""Tests that queries which adapt their plan to hot keys match their reference SQL on skewed data."""

import random

import pytest

from crashworks.catalog import batch_queries
from crashworks.definitions import get_reference_sql
from crashworks.operators.ranking import MAX_SINGLE_TASK_ROWS
from crashworks.plans.breakdowns import casualty_cube
from crashworks.session import temporary_settings
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    assert_results_equal,
    timestamp_at,
    max_shuffle_rows_per_task,
    run_sql,
    write_tables,
)

ADAPTIVE_QUERIES = [
    "airbag_fatality_rates",
    "casualty_crash_patterns",
    "casualty_cube",
    "damaged_property_items",
    "driver_profile_by_body_style",
    "hit_and_run_by_license_and_cover",
    "make_casualty_comparison",
    "orphan_audit",
    "repeat_crash_vehicles",
    "speeding_triples",
    "top_make_per_zip",
    "unit_person_pairs",
    "validate_persons",
    "zip_alcohol_hotspots",
]


@pytest.fixture(scope="module")
def lopsided(tmp_path_factory):
    """Write skewed edge-case tables where a few hot keys, including nulls, account for most rows."""
    rng = random.Random(4)
    tables = generate_edge_case_tables(seed=11)

    def resample(table, make_overrides):
        return [
            {**rng.choice(tables[table]), **make_overrides(i)} for i in range(5_000)
        ]

    hot_key_rows = {
        "units": resample("units", lambda _: {"crash_id": 2**40, "unit_nbr": 1})
        + resample(
            "units",
            lambda i: {
                "crash_id": 1_000 + i,
                "vin": "V0",
                "crash_ts": timestamp_at(hours=7 * (i // 3)),
            },
        ),
        "primary_person": resample(
            "primary_person",
            lambda _: {"crash_id": 1_000, "unit_nbr": rng.choice([1, 2])},
        )
        + resample("primary_person", lambda _: {"crash_id": None, "unit_nbr": None}),
        "charges": resample("charges", lambda i: {"crash_id": 17, "unit_nbr": i}),
        "damages": resample(
            "damages",
            lambda i: {"crash_id": 2**40, "damaged_property": f"POST {i % 900}"},
        ),
    }
    skewed_tables = {
        table: records + hot_key_rows.get(table, [])
        for table, records in tables.items()
    }
    return write_tables(tmp_path_factory.mktemp("lopsided"), **skewed_tables)


@pytest.mark.parametrize("name", ADAPTIVE_QUERIES)
def test_query_matches_reference_sql_under_skew(spark, lopsided, name):
    query = batch_queries()[name]
    no_broadcast_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, no_broadcast_conf):
        assert_results_equal(
            query(spark, lopsided), run_sql(lopsided, get_reference_sql(query))
        )


def test_cube_bounds_shuffle_rows_per_task_on_large_skewed_input(spark):
    units_df = spark.range(6 * MAX_SINGLE_TASK_ROWS).selectExpr(
        "if(id % 3 = 0, -1, id div 3) AS crash_id",
        "string(id % 5) AS veh_make_id",
        "string(id % 2) AS veh_body_styl_id",
        "string(id % 7) AS veh_lic_state_id",
        "1 AS death_cnt",
    )
    cube = []
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        max_task_rows = max_shuffle_rows_per_task(
            spark,
            lambda: cube.extend(casualty_cube(spark, {"units": units_df}).collect()),
        )
    assert (
        7,
        None,
        None,
        None,
        6 * MAX_SINGLE_TASK_ROWS,
        2 * MAX_SINGLE_TASK_ROWS + 1,
        6 * MAX_SINGLE_TASK_ROWS,
    ) in cube
    assert max_task_rows < 1.1 * MAX_SINGLE_TASK_ROWS
