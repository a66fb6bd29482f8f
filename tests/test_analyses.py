"""Tests for the published and documented analyses: expected results, invariants and physical plans."""

import inspect
from functools import partial

import pytest
from pyspark.sql import functions as F

from crashworks.catalog import batch_queries
from crashworks.plans import documented, published
from crashworks.session import temporary_settings
from crashworks.sources.csv_tables import load_tables
from tests.support import executed_plan, final_plan, rows
from tests.worked_example import FILES, write_extracts

ANALYSES = {
    name: query
    for name, query in batch_queries().items()
    if inspect.getmodule(query) in (published, documented)
}
CAR = "PASSENGER CAR, 4-DOOR"
EXPECTED_RESULTS = {
    "high_fatality_crashes_with_male": [(2,)],
    "motor_vehicle_count": [(9,)],
    "top_makes_fatal_no_airbag": [
        (1, "FORD", 3),
        (2, "HONDA", 1),
        (3, "NA", 1),
        (4, "TOYOTA", 1),
    ],
    "hit_and_run_licensed_makes": [(2,)],
    "top_state_non_female": [(1, "Texas", 5)],
    "makes_by_casualties": [(3, "NA", 3), (4, "TOYOTA", 2), (5, None, 1)],
    "top_ethnicity_per_body_style": [
        ("MOTORCYCLE", "HISPANIC"),
        ("NA", "HISPANIC"),
        (CAR, "HISPANIC"),
        ("PICKUP", "HISPANIC"),
        ("VAN", "ASIAN"),
        (None, None),
    ],
    "top_zips_alcohol": [(1, "76010", 3), (2, "07030", 1), (3, "78521", 1)],
    "severe_insured_no_property": [(2,)],
    "top_makes_speeding": [
        (1, "FORD", 5),
        (2, "TOYOTA", 4),
        (3, "HONDA", 1),
        (4, None, 1),
    ],
    "crashes_with_many_male_deaths": [(1,)],
    "two_wheeler_count": [(2,)],
    "top_makes_driver_killed_no_airbag": [(1, "FORD", 3)],
    "licensed_hit_and_run_count": [(4,)],
    "top_state_crashes_without_females": [(1, "Texas", 4)],
    "makes_by_driver_casualties": [(3, "HONDA", 1), (4, "TOYOTA", 1), (5, "NISSAN", 0)],
    "top_driver_ethnicity_per_body_style": [
        ("MOTORCYCLE", "HISPANIC"),
        (CAR, "HISPANIC"),
        ("PICKUP", "WHITE"),
        ("VAN", "ASIAN"),
    ],
    "top_zips_drivers_under_alcohol": [(1, "76010", 2), (2, "07030", 1)],
    "severe_insured_property_spared": [(3,)],
    "top_makes_licensed_speeders": [(1, "FORD", 2)],
}


@pytest.fixture(scope="module")
def example(spark, tmp_path_factory):
    return load_tables(spark, write_extracts(tmp_path_factory.mktemp("example")), FILES)


@pytest.mark.parametrize("name", ANALYSES)
def test_returns_expected_results_regardless_of_row_order(spark, example, name):
    shuffled_tables = {
        table: df.orderBy(F.hash(*df.columns)).repartition(3)
        for table, df in example.items()
    }
    assert rows(ANALYSES[name](spark, example)) == EXPECTED_RESULTS[name]
    assert rows(ANALYSES[name](spark, shuffled_tables)) == EXPECTED_RESULTS[name]


def test_speeding_analyses_apply_state_and_color_limits(spark, example):
    limits = {"states": 2, "colors": 2}
    expected_without_honda = [(1, "FORD", 5), (2, "TOYOTA", 4), (3, None, 1)]
    assert (
        rows(published.top_makes_speeding(spark, example, **limits))
        == expected_without_honda
    )
    assert rows(documented.top_makes_licensed_speeders(spark, example, **limits)) == [
        (1, "FORD", 2)
    ]


def test_duplicate_persons_double_pair_counts_but_not_distinct_counts(spark, example):
    doubled = example | {
        "primary_person": example["primary_person"].union(example["primary_person"])
    }
    for name in ("high_fatality_crashes_with_male", "hit_and_run_licensed_makes"):
        assert rows(ANALYSES[name](spark, doubled)) == EXPECTED_RESULTS[name]
    for name in (
        "top_makes_fatal_no_airbag",
        "makes_by_casualties",
        "top_zips_alcohol",
        "top_makes_speeding",
    ):
        assert rows(ANALYSES[name](spark, doubled)) == [
            (rank, label, 2 * n) for rank, label, n in EXPECTED_RESULTS[name]
        ]


@pytest.mark.parametrize("name", ANALYSES)
def test_plan_is_lazy_prunes_columns_and_has_no_python_udfs(spark, sample_tables, name):
    get_job_ids = partial(spark.sparkContext.statusTracker().getJobIdsForGroup, name)
    spark.sparkContext.setJobGroup(name, "building a plan")
    try:
        plan = executed_plan(ANALYSES[name](spark, sample_tables))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert get_job_ids() == []
    for forbidden in (
        "Python",
        "CartesianProduct",
        "NestedLoopJoin",
        "rangepartitioning",
        "received_ts",
        "vin#",
    ):
        assert forbidden not in plan


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("top_makes_speeding", 4),
        ("common_state_and_color_units", 2),
        ("speeding_triples", 3),
    ],
)
def test_plan_has_no_redundant_file_scans(spark, sample_tables, name, scans):
    assert (
        final_plan(batch_queries()[name](spark, sample_tables)).count("FileScan")
        == scans
    )


def test_units_are_joined_without_preaggregation_and_aqe_splits_skewed_partition(spark):
    key_columns = {
        "crash_id": F.when(F.col("id") < 60_000, 0).otherwise(F.col("id")),
        "unit_nbr": F.lit(1),
    }
    units_df = spark.range(70_000, numPartitions=8).withColumns(
        {**key_columns, "veh_make_id": F.md5(F.hex("id"))}
    )
    fatality_columns = {"death_cnt": F.lit(1), "prsn_airbag_id": F.lit("NOT DEPLOYED")}
    tables = {
        "units": units_df,
        "primary_person": spark.range(10).withColumns(
            {**key_columns, **fatality_columns}
        ),
    }
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }
    with temporary_settings(spark, skew_join_conf):
        assert "skew=true" in final_plan(
            documented.top_makes_driver_killed_no_airbag(spark, tables)
        )
