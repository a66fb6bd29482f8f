"""Tests that compare the graph algorithms with pure Python reference implementations."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from crashworks.functions.labels import PLACEHOLDERS
from crashworks.operators import graphs
from crashworks.operators.graphs import connected_components, nearest_sources
from crashworks.operators.salted_joins import SaltedLookupTable
from crashworks.plans.vehicle_links import hit_and_run_contact_hops, linked_crash_groups
from crashworks.quality import duplicates
from crashworks.session import temporary_settings
from tests.support import (
    timestamp_at,
    frame,
    sort_nulls_last,
    read_records,
    rows,
    rows_shuffled,
    write_tables,
)


@pytest.fixture(scope="module")
def tangle(tmp_path_factory):
    """Write a graph with a long chain, a high-degree crash, a high-degree vehicle and sparse random edges."""
    rng = random.Random(1)
    chain_edges = [
        (crash_id, f"chain-{crash_id + offset}")
        for crash_id in range(25)
        for offset in (0, 1)
    ]
    hot_crash_edges = [(100, f"parked-{n}") for n in range(4_000)] + [
        (1_000 + n, f"parked-{n}") for n in range(4_000)
    ]
    hot_vin_edges = [(10_000 + n, "dummy") for n in range(4_000)] + [
        (10_000, "parked-7"),
        (10_001, "beyond"),
    ]
    random_edges = [
        (20_000 + rng.randrange(300), f"web-{rng.randrange(400)}") for _ in range(450)
    ]
    hit_and_run_vins = {
        "chain-0",
        "parked-30",
        "parked-200",
        *[f"web-{n}" for n in range(0, 400, 25)],
    }
    units = [
        {
            "crash_id": crash_id,
            "vin": vin,
            "veh_hnr_fl": "Y" if vin in hit_and_run_vins else None,
        }
        for crash_id, vin in [
            *chain_edges,
            *hot_crash_edges,
            *hot_vin_edges,
            *random_edges,
            (None, "chain-3"),
            (5, "na"),
            (100, "na"),
            (99, None),
        ]
    ]
    return write_tables(tmp_path_factory.mktemp("tangle"), units=units)


@pytest.fixture(scope="module")
def long_chain(tmp_path_factory):
    """Write a chain of 200 linked crashes with a hit-and-run vehicle in the first."""
    units = [
        {
            "crash_id": crash_id,
            "vin": f"chain-{crash_id + offset}",
            "veh_hnr_fl": "N" if crash_id + offset else "Y",
        }
        for crash_id in range(200)
        for offset in (0, 1)
    ]
    return write_tables(tmp_path_factory.mktemp("chain"), units=units)


def read_vehicle_graph(tables_dir):
    vins_by_crash = {}
    crashes_by_vin = defaultdict(set)
    hit_and_run_vins = set()
    for unit in read_records(tables_dir, "units"):
        crash_id, vin = unit["crash_id"], unit["vin"]
        if crash_id is not None:
            vins_by_crash.setdefault(crash_id, set())
            if vin is not None and vin.upper() not in PLACEHOLDERS:
                vins_by_crash[crash_id].add(vin)
                crashes_by_vin[vin].add(crash_id)
                if unit["veh_hnr_fl"] == "Y":
                    hit_and_run_vins.add(vin)
    return vins_by_crash, crashes_by_vin, hit_and_run_vins


@pytest.mark.parametrize("tables", ["tangle", "awkward", "sample_tables", "empty"])
def test_linked_crash_groups(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    vins_by_crash, crashes_by_vin, _ = read_vehicle_graph(tables_dir)
    expected = {}
    for root_id in sorted(vins_by_crash):
        component, visited_vins, stack = (
            set(),
            set(),
            [] if root_id in expected else [root_id],
        )
        while stack:
            crash_id = stack.pop()
            if crash_id not in component:
                component.add(crash_id)
                stack += [
                    neighbor
                    for vin in vins_by_crash[crash_id] - visited_vins
                    for neighbor in crashes_by_vin[vin]
                ]
                visited_vins |= vins_by_crash[crash_id]
        expected |= {
            crash_id: (crash_id, root_id, len(component), len(visited_vins))
            for crash_id in component
        }
    assert rows(linked_crash_groups(spark, tables_dir)) == sort_nulls_last(
        expected.values()
    )


@pytest.mark.parametrize(
    "tables", ["tangle", "long_chain", "awkward", "sample_tables", "empty"]
)
def test_hit_and_run_contact_hops(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    vins_by_crash, crashes_by_vin, hit_and_run_vins = read_vehicle_graph(tables_dir)
    expected, frontier, hops = {}, {vin: vin for vin in hit_and_run_vins}, 0
    while frontier:
        expected |= {vin: (vin, hops, source) for vin, source in frontier.items()}
        source_by_neighbor = {}
        for vin in sorted(frontier, key=frontier.get):
            for crash_id in crashes_by_vin[vin]:
                for neighbor in vins_by_crash.pop(crash_id, ()):
                    source_by_neighbor.setdefault(neighbor, frontier[vin])
        frontier, hops = {
            vin: source
            for vin, source in source_by_neighbor.items()
            if vin not in expected
        }, hops + 1
    assert rows(hit_and_run_contact_hops(spark, tables_dir)) == sort_nulls_last(
        expected.values()
    )


def test_components_exceeding_task_limit_fall_back_to_iterative_search(
    spark, monkeypatch
):
    monkeypatch.setattr(graphs, "_LONG_SEARCH", 3)
    monkeypatch.setattr(graphs, "_TASK_MEMBERSHIPS", 5)
    groups = [*range(4), *range(10, 15)]
    memberships_df = frame(
        spark,
        "group long, member long",
        [(group, group + offset) for group in groups for offset in (0, 1)],
    )
    result_df = nearest_sources(
        memberships_df, frame(spark, "group long, source long", [(0, 0), (10, 1)])
    )
    assert rows(result_df) == [(group, *divmod(group, 10)) for group in groups]


def test_each_long_chain_forms_one_connected_component(spark):
    nodes_df = spark.range(10_000).filter(F.col("id") % 5_000 != 4_999)
    components_df = connected_components(
        nodes_df.select(F.col("id").alias("node"), (F.col("id") + 1).alias("neighbor"))
    )
    stats_df = (
        components_df.groupBy("component")
        .agg(F.min("node"), F.max("node"), F.count("*"))
        .drop("component")
    )
    assert rows(stats_df) == [(0, 4_999, 5_000), (5_000, 9_999, 5_000)]


@pytest.mark.parametrize(
    "key", ["id % 5000", "if(id < 50000, 0, id % 5000)"], ids=["even", "hot"]
)
def test_salted_lookup_shuffles_only_lookup_keys(spark, key):
    edges_df = spark.range(100_000).withColumn("key", F.expr(key))
    frontier_df = spark.range(3).toDF("key")
    no_broadcast_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, no_broadcast_conf):
        lookup_table = SaltedLookupTable(edges_df, ["key"])
        assert rows_shuffled(spark, lookup_table.lookup(frontier_df).count) < 100
        assert rows(lookup_table.lookup(frontier_df)) == rows(
            edges_df.join(frontier_df, "key")
        )
        lookup_table.release()


def test_hash_collisions_do_not_produce_false_duplicates(spark, tmp_path, monkeypatch):
    vins_by_crash = {1: "AB", 2: "BA", 3: "AC", 4: "CD"}
    units = [
        {"crash_id": crash_id, "vin": vin, "crash_ts": timestamp_at()}
        for crash_id, vins in vins_by_crash.items()
        for vin in vins
    ]
    original_vehicle_sets = duplicates._vehicle_sets
    monkeypatch.setattr(
        duplicates,
        "_vehicle_sets",
        lambda units_df: original_vehicle_sets(units_df).withColumn("digest", F.lit(0)),
    )
    assert rows(
        duplicates.duplicate_crash_reports(spark, write_tables(tmp_path, units=units))
    ) == [(1, 2, 2, 0)]
