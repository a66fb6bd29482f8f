"""Data quality audits for join keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashworks.functions import conditions
from crashworks.functions.labels import all_not_null, matching_condition_names
from crashworks.operators.aggregates import count_by, union_by_name, sum_by
from crashworks.operators.repeats import split_duplicate_candidates
from crashworks.operators.salted_joins import lookup
from crashworks.operators.weighted_joins import collapse
from crashworks.schemas import CRASH_KEY, UNIT_KEY
from crashworks.sources.tables import Source, read_table, read_tables
from crashworks.storage.scratch import ScratchTable

# Child tables in which each row references one unit.
UNIT_DETAIL_TABLES = ("primary_person", "charges", "restrictions", "endorsements")


def repeated_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate unit and person keys, distinguishing exact duplicates and redeliveries from corrections."""
    audits = [
        _find_duplicate_keys(read_table(spark, source, table)).select(
            F.lit(table).alias("table_name"), "*"
        )
        for table in ("units", "primary_person")
    ]
    return union_by_name(*audits)


def orphan_audit(spark: SparkSession, source: Source) -> DataFrame:
    """List orphaned keys that an inner join to units would silently drop, with the reason for each."""
    units, damages = read_tables(spark, source, "units", "damages")
    tables = ("units", *UNIT_DETAIL_TABLES)
    keys = union_by_name(
        *[
            read_table(spark, source, table).select(
                *UNIT_KEY, F.lit(table_index).alias("origin")
            )
            for table_index, table in enumerate(tables)
        ]
    )
    key_counts = keys.groupBy(*UNIT_KEY).agg(
        *[
            F.count_if(F.col("origin") == table_index).alias(table)
            for table_index, table in enumerate(tables)
        ]
    )
    unmatched = key_counts.filter((F.col("units") == 0) | ~all_not_null(UNIT_KEY))
    orphans = unmatched.unpivot(
        UNIT_KEY, list(UNIT_DETAIL_TABLES), "table_name", "row_count"
    ).filter(F.col("row_count") > 0)
    damage_counts = count_by(damages, *CRASH_KEY, name="row_count").withColumn(
        "table_name", F.lit("damages")
    )
    candidates = ScratchTable(
        union_by_name(orphans, damage_counts), "suspect-keys"
    ).frame

    crashes = units.select(*CRASH_KEY).distinct().withColumn("has_units", F.lit(True))
    needs_unit = F.col("table_name") != "damages"
    problem = (
        F.when(
            F.col("crash_id").isNull() | (needs_unit & F.col("unit_nbr").isNull()),
            "null_key",
        )
        .when(F.col("has_units").isNull(), "no_crash")
        .when(needs_unit, "no_unit")
    )
    classified = lookup(candidates, crashes, CRASH_KEY, "left").withColumn(
        "problem", problem
    )
    return classified.filter(F.col("problem").isNotNull()).select(
        "table_name", *UNIT_KEY, "problem", "row_count"
    )


def death_count_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Find units with a fatally injured primary person and a death count that is null or below the person's."""
    units, persons = read_tables(spark, source, "units", "primary_person")
    unit_deaths = units.groupBy(*UNIT_KEY).agg(F.max("death_cnt").alias("unit_deaths"))
    person_deaths = (
        persons.filter(conditions.fatal())
        .groupBy(*UNIT_KEY)
        .agg(F.max("death_cnt").alias("person_deaths"))
    )
    missing = F.col("unit_deaths").isNull()
    mismatches = unit_deaths.join(person_deaths, UNIT_KEY).filter(
        missing | (F.col("unit_deaths") < F.col("person_deaths"))
    )
    return mismatches.withColumn(
        "problem", F.when(missing, "missing").otherwise("too_low")
    )


def join_fanout_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how much joining on the crash key alone inflates the published counts, by crash size."""
    count_columns = {
        "units": "unit_rows",
        "primary_person": "person_rows",
        "charges": "charge_rows",
    }
    keys = union_by_name(
        *[
            read_table(spark, source, table).select(*UNIT_KEY, F.lit(True).alias(name))
            for table, name in count_columns.items()
        ]
    )
    per_unit = keys.filter(all_not_null(CRASH_KEY)).groupBy(*UNIT_KEY)
    unit_counts = per_unit.agg(
        *[F.count(name).alias(name) for name in count_columns.values()]
    )
    pair_count = F.col("unit_rows") * F.col("person_rows")
    with_unit_pairs = unit_counts.withColumn(
        "own_pair_rows", F.when(all_not_null(UNIT_KEY), pair_count).otherwise(0)
    )
    per_crash = sum_by(
        with_unit_pairs, *CRASH_KEY, measures=[*count_columns.values(), "own_pair_rows"]
    )
    by_size = per_crash.filter(F.col("unit_rows") > 0).groupBy("unit_rows")
    return by_size.agg(
        F.count("*").alias("crashes"),
        F.sum("person_rows").alias("person_rows"),
        F.sum("charge_rows").alias("charge_rows"),
        F.sum(pair_count).alias("pair_rows"),
        F.sum(pair_count * F.col("charge_rows")).alias("triple_rows"),
        F.sum("own_pair_rows").alias("own_pair_rows"),
    )


def _find_duplicate_keys(df: DataFrame) -> DataFrame:
    value_columns = sorted(
        name for name in df.columns if name not in (*UNIT_KEY, "received_ts")
    )
    _, candidates = split_duplicate_candidates(
        df.filter(all_not_null(UNIT_KEY)), UNIT_KEY
    )
    deliveries = collapse(candidates)
    versions = deliveries.groupBy(*UNIT_KEY, *value_columns).agg(
        F.sum("n").alias("n"), F.count("*").alias("deliveries")
    )
    key_stats = versions.groupBy(*UNIT_KEY).agg(
        F.sum("n").alias("row_count"),
        F.sum("deliveries").alias("distinct_rows"),
        F.count("*").alias("versions"),
        matching_condition_names(
            {name: _has_multiple_values(name) for name in value_columns}
        ).alias("changed_columns"),
    )
    return key_stats.filter(F.col("row_count") > 1)


def _has_multiple_values(column: str) -> Column:
    """Check whether a group has more than one distinct value in ``column``, counting null as a value."""
    return (F.min(column) != F.max(column)) | F.count(column).between(
        1, F.count("*") - 1
    )
