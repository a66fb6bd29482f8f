"""Reader for the text input tables."""

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from crashworks.sources.tables import Source
from crashworks.storage.files import total_bytes

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# A file of up to _ROW_GROUP_BYTES may be a single row group, which cannot be split across tasks.
_LEAST_TASK_BYTES = 2 << 20
_ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read a table from ``source``, either a directory of ``<table>.parquet`` or a mapping of DataFrames.

    Processing text costs far more than shuffling it, so a small table with fewer files than cores is repartitioned.
    """
    if isinstance(source, Mapping):
        return source[name]
    path = f"{os.fspath(source)}/{name}.parquet"
    n_cores = spark.sparkContext.defaultParallelism
    df = spark.read.parquet(path)
    n_files = len(df.inputFiles())
    if (
        n_files < n_cores
        and n_files * _LEAST_TASK_BYTES
        < total_bytes(spark, path)
        <= n_files * _ROW_GROUP_BYTES
    ):
        return df.repartition(n_cores)
    return df
