"""Validate person rows and quarantine invalid ones before analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashworks.functions.conditions import MAX_VALID_AGE
from crashworks.functions.labels import all_not_null, is_known, matching_condition_names
from crashworks.operators.aggregates import union_by_name
from crashworks.operators.salted_joins import lookup
from crashworks.schemas import UNIT_KEY
from crashworks.sources.tables import Source, read_tables
from crashworks.storage.outputs import claim_output, get_overwrite_writer
from crashworks.storage.parquet import compact_partitions
from crashworks.storage.scratch import ScratchTable


def check_persons(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Add a ``reasons`` column listing each row's failed validation rules, or an empty string if it is valid."""
    # Find the few orphan keys using only the key columns, so full rows are joined only to that small table.
    keys_df = union_by_name(
        persons.select(*UNIT_KEY), units.select(*UNIT_KEY, F.lit(True).alias("unit"))
    )
    flagged_df = (
        keys_df.filter(all_not_null(UNIT_KEY))
        .groupBy(*UNIT_KEY)
        .agg((F.count("unit") == 0).alias("orphan"))
    )
    orphans = ScratchTable(flagged_df.filter("orphan"), "orphan-keys").frame
    violations = {
        "missing_key": ~all_not_null(UNIT_KEY),
        "no_unit": F.col("orphan"),
        "bad_count": (F.col("death_cnt") < 0) | (F.col("tot_injry_cnt") < 0),
        "bad_age": ~F.col("prsn_age").between(0, MAX_VALID_AGE),
        "bad_zip": is_known("drvr_zip")
        & ~F.col("drvr_zip").rlike(r"\A[0-9]{5}(-[0-9]{4})?\z"),
    }
    return lookup(persons, orphans, UNIT_KEY, "left").select(
        *persons.columns, matching_condition_names(violations).alias("reasons")
    )


def validate_persons(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Overwrite ``<output>/persons_accepted`` and ``<output>/persons_quarantined``, and return the quarantined rows."""
    valid_path, invalid_path = (
        claim_output(spark, output, name)
        for name in ("persons_accepted", "persons_quarantined")
    )
    checked_df = check_persons(*read_tables(spark, source, "primary_person", "units"))
    is_valid = F.col("reasons") == ""
    get_overwrite_writer(
        checked_df.filter(is_valid).drop("reasons"), valid_path
    ).parquet(valid_path)
    get_overwrite_writer(
        compact_partitions(checked_df.filter(~is_valid)), invalid_path
    ).parquet(invalid_path)
    quarantined_df = spark.read.schema(checked_df.schema).parquet(invalid_path)
    return quarantined_df.select(*UNIT_KEY, "drvr_zip", "received_ts", "reasons")
