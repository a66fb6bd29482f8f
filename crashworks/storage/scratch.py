"""Intermediate tables in the folder that the cluster names in ``spark.checkpoint.dir``.

A written table cuts lineage, outlives any executor and gives the optimizer true sizes.
"""

import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from crashworks.session import is_local
from crashworks.storage.files import exists, locate, total_bytes
from crashworks.storage.parquet import write_with_metrics

_open_scopes: list[ExitStack] = []


def shared_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="crashworks-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{shared_root(spark)}/crashworks-{spark.sparkContext.applicationId}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, discard the scratch tables that this process created inside the block.

    DataFrames are lazy and may depend on scratch tables, so write or collect them inside the block.
    """
    with ExitStack() as scope:
        _open_scopes.append(scope)
        scope.callback(_open_scopes.remove, scope)
        yield


def reopen_scratch_table(
    spark: SparkSession, handle: Mapping[str, Any]
) -> DataFrame | None:
    """Read the scratch table identified by ``handle``, or return None if it is missing or its size has changed."""
    if (
        exists(spark, handle["path"])
        and total_bytes(spark, handle["path"]) == handle["bytes"]
    ):
        return spark.read.schema(handle["schema"]).parquet(handle["path"])
    return None


class ScratchTable:
    """A DataFrame materialized to a new scratch directory.

    ``frame`` reads the data back and ``rows`` is the row count. Aggregates passed as keyword arguments
    are computed during the write and exposed in ``metrics``. The table is deleted when the application
    exits, unless it was kept or already discarded.
    """

    def __init__(self, df: DataFrame, label: str, **metrics: Column):
        self._spark = df.sparkSession
        self._path = new_scratch_path(self._spark, label)
        self._file_system, self._location = locate(self._spark, self._path)
        self._kept = False
        if _open_scopes:
            _open_scopes[-1].callback(self.discard)
        self.metrics = write_with_metrics(df, self._path, **metrics)
        self._file_system.deleteOnExit(self._location)
        self.rows: int = self.metrics["rows"]
        self.frame = self._spark.read.schema(df.schema).parquet(self._path)

    @staticmethod
    def read_all(tables: Sequence["ScratchTable"]) -> DataFrame:
        """Read scratch tables that share a schema in a single scan."""
        first = tables[0]
        return first._spark.read.schema(first.frame.schema).parquet(
            *[table._path for table in tables]
        )

    def handle(self) -> dict[str, Any]:
        """Return a JSON-serializable handle for ``reopen_scratch_table``."""
        return {
            "path": self._path,
            "bytes": total_bytes(self._spark, self._path),
            "schema": self.frame.schema.toDDL(),
        }

    def keep(self) -> None:
        """Retain the directory for a later application. This library will not delete it afterwards."""
        self._kept = True
        self._file_system.cancelDeleteOnExit(self._location)

    def discard(self) -> None:
        """Delete the table's directory unless it is kept. Plans that read ``frame`` cannot run after deletion."""
        if not self._kept:
            self._file_system.cancelDeleteOnExit(self._location)
            self._file_system.delete(self._location, True)

    def __enter__(self) -> "ScratchTable":
        return self

    def __exit__(self, *_: object) -> None:
        self.discard()
