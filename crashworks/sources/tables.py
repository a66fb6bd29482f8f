"""Readers for the stored collision tables."""

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from crashworks.schemas import SCHEMAS

# A folder containing ``<table>.parquet`` for each table, or a mapping of table names to DataFrames.
Source = str | os.PathLike | Mapping[str, DataFrame]


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read a table from ``source``. The explicit schema avoids triggering a schema inference job."""
    if isinstance(source, Mapping):
        return source[name]
    return spark.read.schema(SCHEMAS[name]).parquet(
        f"{os.fspath(source)}/{name}.parquet"
    )


def read_tables(spark: SparkSession, source: Source, *names: str) -> list[DataFrame]:
    """Read the named tables from ``source``, in the order given."""
    return [read_table(spark, source, name) for name in names]
