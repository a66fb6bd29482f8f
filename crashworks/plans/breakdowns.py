"""Drill-down counts and rankings for the analyses."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashworks.functions import conditions
from crashworks.functions.labels import all_of, all_not_null
from crashworks.functions.names import license_state, plain, plate_state
from crashworks.operators.aggregates import (
    count_by,
    distinct_count,
    union_by_name,
    sum_measures,
    sum_by,
)
from crashworks.operators.key_probes import hot_keys, is_hot
from crashworks.operators.ranking import (
    MAX_SINGLE_TASK_ROWS,
    top_k_frequent_values,
    with_global_ranks,
    get_rank_range,
    top_per_group,
)
from crashworks.operators.salted_joins import lookup
from crashworks.operators.weighted_joins import join_aggregated, weighted_unit_join
from crashworks.plans.documented import select_known_unit_labels
from crashworks.schemas import CRASH_KEY, UNIT_KEY
from crashworks.sources.tables import Source, read_table, read_tables


def units_by_style_and_state(spark: SparkSession, source: Source) -> DataFrame:
    """Count unit rows by body style and plate state."""
    return count_by(
        read_table(spark, source, "units"), plain("body_style"), plate_state()
    )


def distinct_vehicle_numbers(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct VINs, treating null and each placeholder as one value."""
    return distinct_count(read_table(spark, source, "units"), "vin", name="vin_count")


def casualties_by_license_state(spark: SparkSession, source: Source) -> DataFrame:
    """Sum injuries and deaths by licence state. The total is null if either measure was never recorded."""
    persons = read_table(spark, source, "primary_person")
    return sum_measures(
        persons, license_state(), ["tot_injry_cnt", "death_cnt"], name="casualties"
    )


def top_color_per_make(spark: SparkSession, source: Source) -> DataFrame:
    """Return the most frequent colour for each make."""
    color_counts = count_by(
        read_table(spark, source, "units"), plain("make"), plain("color")
    )
    return top_per_group(color_counts, "make", "n", "color")


def top_plate_states(spark: SparkSession, source: Source, *, k: int = 25) -> DataFrame:
    """The commonest plate states, which are those that the speeding analysis admits."""
    return top_k_frequent_values(
        read_table(spark, source, "units").select(plate_state()), "state", k
    )


def runner_up_makes(
    spark: SparkSession, source: Source, *, first: int = 6, last: int = 20
) -> DataFrame:
    """Return the makes ranked ``first`` through ``last`` by unit row count, skipping the top five by default."""
    return get_rank_range(
        count_by(read_table(spark, source, "units"), plain("make")),
        "n",
        first,
        last,
        "make",
    )


def top_make_per_zip(spark: SparkSession, source: Source) -> DataFrame:
    """Return the make most often involved in crashes for each driver ZIP code, with that make's share."""
    units, persons = read_tables(spark, source, "units", "primary_person")
    pairs = weighted_unit_join(
        select_known_unit_labels(units, "make"),
        select_known_unit_labels(persons, "zip"),
    )
    share = F.col("n") / F.sum("n").over(Window.partitionBy("zip"))
    return top_per_group(
        sum_by(pairs, "zip", "make").withColumn("share", share), "zip", "n", "make"
    )


def make_casualty_comparison(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all makes by crash-level casualties and by their own drivers' casualties, with the rank difference."""
    units, persons = read_tables(spark, source, "units", "primary_person")
    vehicles = select_known_unit_labels(units, "make").filter(all_not_null(CRASH_KEY))
    casualties = persons.select(
        *UNIT_KEY, conditions.casualty_count().alias("casualties")
    )
    crash_casualties = lookup(
        vehicles,
        casualties.groupBy(*CRASH_KEY).agg(
            F.sum("casualties").alias("crash_casualties")
        ),
        CRASH_KEY,
    )
    vehicle_drivers = weighted_unit_join(
        vehicles, casualties.filter(F.col("casualties") != 0)
    )
    driver_casualties = vehicle_drivers.withColumn(
        "own_casualties", F.col("casualties") * F.col("n")
    )
    totals = sum_by(
        union_by_name(crash_casualties, driver_casualties),
        "make",
        measures=["crash_casualties", "own_casualties"],
    ).fillna(0)
    ranked = with_global_ranks(
        totals, {"crash_rank": "crash_casualties", "own_rank": "own_casualties"}, "make"
    )
    return ranked.withColumn("rank_shift", F.col("crash_rank") - F.col("own_rank"))


def speeding_triples(spark: SparkSession, source: Source) -> DataFrame:
    """Break down the speeding counts by crash and make.

    Count all (speeding charge, licensed person, unit) combinations, and the subset in which all
    three refer to the same unit, without materializing the combinations.
    """
    units, persons, charges = read_tables(
        spark, source, "units", "primary_person", "charges"
    )
    charges_and_persons = union_by_name(
        charges.filter(conditions.is_speeding_charge()).select(
            *UNIT_KEY, F.lit(1).alias("charges")
        ),
        persons.filter(conditions.licensed()).select(
            *UNIT_KEY, F.lit(1).alias("persons")
        ),
    )
    # Both measures derive from the same per-unit counts, so Spark reuses the shuffle.
    counts = sum_by(
        charges_and_persons.filter(all_not_null(CRASH_KEY)),
        *UNIT_KEY,
        measures=["charges", "persons"],
    )
    per_crash = counts.groupBy(*CRASH_KEY).agg(
        (F.sum("charges") * F.sum("persons")).alias("triples")
    )
    unit_pair_count = F.col("charges") * F.col("persons")
    matched_unit_nbr = F.when(unit_pair_count > 0, F.col("unit_nbr")).alias("unit_nbr")
    per_unit = counts.select(
        *CRASH_KEY, matched_unit_nbr, unit_pair_count.alias("own_triples")
    )

    vehicles = join_aggregated(
        units.select(*UNIT_KEY, plain("make")),
        per_crash.filter(F.col("triples") > 0),
        CRASH_KEY,
    )
    joined = join_aggregated(vehicles, per_unit, UNIT_KEY, "left")
    return sum_by(
        joined, *CRASH_KEY, "make", measures=["triples", "own_triples"]
    ).fillna(0, ["own_triples"])


def casualty_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Build a cube of units, crashes and deaths by make, body style and plate state, with all subtotals.

    The ``rolled_up`` bitmask distinguishes subtotals from real nulls: 4 for make, 2 for body style, 1 for state.

    Crashes with hot keys are partitioned by crash and dimensions, and all others by crash alone. The two
    sets of crashes are disjoint, so their cubes can be summed.
    """
    dimensions = ["make", "body_style", "state"]
    measures = {"unit_rows": F.lit(1), "deaths": F.zeroifnull("death_cnt")}
    units = read_table(spark, source, "units").withColumns(measures)
    units = units.select(
        *CRASH_KEY, plain("make"), plain("body_style"), plate_state(), *measures
    )
    is_hot_crash = is_hot(CRASH_KEY, hot_keys(units, CRASH_KEY))
    cell_key = [*CRASH_KEY, *dimensions]
    # Spark would size partitions by compressed bytes, which greatly underestimates their in-memory size.
    num_partitions = max(
        spark.sparkContext.defaultParallelism, units.count() // MAX_SINGLE_TASK_ROWS + 1
    )

    hot_cells = sum_by(
        units.filter(is_hot_crash), *cell_key, measures=list(measures)
    ).repartition(num_partitions, *cell_key)
    partial_cubes = union_by_name(
        _cube_partitioned_by_crash(
            units.filter(~is_hot_crash).repartition(num_partitions, *CRASH_KEY),
            dimensions,
        ),
        _cube(hot_cells, dimensions, F.count_distinct(*CRASH_KEY)),
    )
    return sum_by(
        partial_cubes,
        "rolled_up",
        *dimensions,
        measures=["unit_rows", "crashes", "deaths"],
    )


def _cube_partitioned_by_crash(units: DataFrame, dimensions: list[str]) -> DataFrame:
    """Build the cube from units already partitioned by crash.

    Distinct crash counts are not additive across cells, and computing them per grouping set would shuffle
    every row eight times. Instead, flag each crash's first row in each group of every grouping set.
    The flags are additive, and three sort orders cover all eight grouping sets.
    """
    first_row_flags = {}
    for rotation in range(len(dimensions)):
        order_by = dimensions[rotation:] + dimensions[:rotation]
        crash_window = Window.partitionBy(*CRASH_KEY).orderBy(*order_by)
        for prefix_len in range(len(order_by) + 1):
            grouping_id = sum(
                4 >> dimensions.index(name) for name in order_by[prefix_len:]
            )
            matches_previous = all_of(
                F.lag(name).over(crash_window).eqNullSafe(F.col(name))
                for name in CRASH_KEY + order_by[:prefix_len]
            )
            first_row_flags.setdefault(
                f"opens_{grouping_id}",
                (all_not_null(CRASH_KEY) & ~matches_previous).cast("int"),
            )

    base_cells = sum_by(
        units.withColumns(first_row_flags),
        *dimensions,
        measures=["unit_rows", "deaths", *first_row_flags],
    )
    return _cube(
        base_cells,
        dimensions,
        F.array(*[F.sum(flag) for flag in sorted(first_row_flags)])[F.grouping_id()],
    )


def _cube(cells: DataFrame, dimensions: list[str], crash_count: Column) -> DataFrame:
    return cells.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("unit_rows").alias("unit_rows"),
        crash_count.alias("crashes"),
        F.sum("deaths").alias("deaths"),
    )
