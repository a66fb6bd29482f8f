"""Graph analyses of crashes connected by shared vehicles, used as leads for investigators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashworks.functions import conditions
from crashworks.functions.labels import all_not_null, is_true, is_known
from crashworks.operators.aggregates import union_by_name
from crashworks.operators.graphs import connected_components, nearest_sources
from crashworks.operators.salted_joins import lookup
from crashworks.schemas import CRASH_KEY
from crashworks.sources.tables import Source, read_table
from crashworks.storage.scratch import ScratchTable


def linked_crash_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group crashes into connected components by shared vehicles, to help identify staged collisions.

    Each crash is labelled with its group's minimum crash id, crash count and vehicle count.
    """
    units = read_table(spark, source, "units").filter(all_not_null(CRASH_KEY))
    vehicles, links = _build_vehicle_graph(units)
    edges = links.select(
        F.col("crash_id").alias("node"), F.col("first_crash").alias("neighbor")
    )
    components = connected_components(edges).withColumnRenamed("node", "crash_id")

    # Count each vehicle at its first crash only, so a plain sum gives the group's distinct vehicle count.
    first_crashes = vehicles.select(
        F.col("first_crash").alias("crash_id"), F.lit(True).alias("debut")
    )
    crashes = (
        union_by_name(units.select(*CRASH_KEY), first_crashes)
        .groupBy(*CRASH_KEY)
        .agg(F.count("debut").alias("vehicles"))
    )
    nodes = ScratchTable(
        crashes.join(components, CRASH_KEY, "left"), "crash-components"
    ).frame
    linked = nodes.filter(F.col("component").isNotNull())
    isolated = nodes.filter(F.col("component").isNull())
    groups = linked.groupBy("component").agg(
        F.min("crash_id").alias("group_id"),
        F.count("*").alias("group_crashes"),
        F.sum("vehicles").alias("group_vehicles"),
    )
    return union_by_name(
        lookup(linked.select(*CRASH_KEY, "component"), groups, ["component"]).drop(
            "component"
        ),
        isolated.select(
            *CRASH_KEY,
            F.col("crash_id").alias("group_id"),
            F.lit(1).alias("group_crashes"),
            F.col("vehicles").alias("group_vehicles"),
        ),
    )


def hit_and_run_contact_hops(spark: SparkSession, source: Source) -> DataFrame:
    """Find each vehicle's nearest hit-and-run vehicle and the distance to it, counting one hop per shared crash."""
    vehicles, links = _build_vehicle_graph(
        read_table(spark, source, "units").filter(all_not_null(CRASH_KEY))
    )
    single_crash = vehicles.filter(~F.col("recurs")).select(
        F.col("first_crash").alias("group"), "vin", "fled"
    )
    multi_crash = links.select(F.col("crash_id").alias("group"), "vin", "fled")
    seeds = (
        union_by_name(single_crash, multi_crash)
        .filter("fled")
        .groupBy("group")
        .agg(F.min("vin").alias("source"))
    )
    distances = nearest_sources(
        multi_crash.select("group", F.col("vin").alias("member")), seeds
    )

    def get_paths(vehicle_crashes: DataFrame) -> DataFrame:
        path = F.struct(
            (F.col("distance") + 1).alias("hops"), F.col("source").alias("source_vin")
        )
        return lookup(
            vehicle_crashes.filter(~F.col("fled")), distances, ["group"]
        ).select("vin", path.alias("path"))

    shortest_paths = union_by_name(
        get_paths(single_crash),
        get_paths(multi_crash).groupBy("vin").agg(F.min("path").alias("path")),
    )
    source_vehicles = vehicles.filter("fled").select(
        "vin", F.lit(0).alias("hops"), F.col("vin").alias("source_vin")
    )
    return union_by_name(source_vehicles, shortest_paths.select("vin", "path.*"))


def _build_vehicle_graph(units: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the vehicles (one row per known VIN) and links (one row per crash of each multi-crash vehicle).

    Most vehicles appear in a single crash and add no edges, so graph traversals use the much smaller links table.
    """
    units_with_vin = units.filter(is_known("vin"))
    vehicle_summary = units_with_vin.groupBy("vin").agg(
        F.min("crash_id").alias("first_crash"),
        (F.min("crash_id") < F.max("crash_id")).alias("recurs"),
        is_true(F.bool_or(conditions.hit_and_run())).alias("fled"),
    )
    vehicles = ScratchTable(vehicle_summary, "vehicles").frame
    links = lookup(
        units_with_vin.select("vin", *CRASH_KEY),
        vehicles.filter("recurs").drop("recurs"),
        ["vin"],
    )
    return vehicles, ScratchTable(links.distinct(), "vehicle-links").frame
