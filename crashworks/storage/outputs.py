"""Output locations that a rerun can safely overwrite."""

import posixpath

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from crashworks.storage.files import exists, write_json_atomic
from crashworks.storage.scratch import new_scratch_path


class OutputError(ValueError):
    """Raised when an output path holds data that this library did not write."""


def claim_output(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Claim and return the path for ``name`` in ``output_dir``, or in a new scratch directory if it is None.

    The first claim writes a marker file next to the output. An existing path without a marker was not
    written by this library and is rejected, so a mistyped directory cannot cause data loss.
    """
    if output_dir is None:
        return f"{new_scratch_path(spark, 'output')}/{name}"
    path = f"{output_dir}/{name}"
    marker_path = f"{output_dir}/_claims/{name}.json"
    if not exists(spark, marker_path):
        if exists(spark, path):
            raise OutputError(
                f"{path} exists and is not an earlier result. Choose another output folder."
            )
        write_json_atomic(
            spark, marker_path, {"application": spark.sparkContext.applicationId}
        )
    return path


def get_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Claim ownership of ``path`` and return a writer that fully overwrites any previous output there."""
    output_dir, name = posixpath.split(path.rstrip("/"))
    claim_output(df.sparkSession, output_dir or ".", name)
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")
