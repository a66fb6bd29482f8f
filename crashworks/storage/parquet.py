"""Shared helpers for reading and writing Parquet tables."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_with_metrics(
    df: DataFrame, path: str, mode: str = "errorifexists", **metrics: Column
) -> dict[str, Any]:
    """Write Parquet and return the row count (``rows``) and the given metrics, computed in the same pass."""
    observation = Observation()
    aggregates = [
        column.alias(name) for name, column in {"rows": F.count("*"), **metrics}.items()
    ]
    df.observe(observation, *aggregates).write.mode(mode).parquet(path)
    return observation.get


def compact_partitions(df: DataFrame) -> DataFrame:
    """Rebalance rows filtered from a large scan to avoid writing one small file per task."""
    return df.hint("rebalance")


def read_folders(
    spark: SparkSession, schema: StructType | str, paths: Sequence[str]
) -> DataFrame:
    """Read the given Parquet directories, or return an empty DataFrame if ``paths`` is empty."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if paths:
        return spark.read.schema(struct_type).parquet(*paths)
    return (
        spark.range(1)
        .select(
            *[
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in struct_type
            ]
        )
        .limit(0)
    )
