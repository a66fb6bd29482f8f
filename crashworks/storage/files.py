"""Helpers for small metadata files on any file system supported by the cluster's Hadoop configuration."""

import json
import re
import uuid
from typing import Any
from urllib.parse import unquote

from pyspark.sql import SparkSession


def locate(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or folder exists at ``path``."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.exists(hadoop_path)


def file_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return the size in bytes of each data file directly under ``folder``, sorted by name. For small folders only."""
    file_system, hadoop_path = locate(spark, folder)
    sizes = {
        status.getPath().getName(): status.getLen()
        for status in file_system.listStatus(hadoop_path)
    }
    return {
        name: sizes[name] for name in sorted(sizes) if not name.startswith(("_", "."))
    }


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or the recursive total for a folder."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def uri_to_literal_path(uri: str) -> str:
    """Decode a ``_metadata.file_path`` URI and escape glob characters so Spark reads exactly that file."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


def read_bytes(spark: SparkSession, path: str, max_bytes: int | None = None) -> bytes:
    """Read a small file in full, or the first ``max_bytes`` bytes of a file of any size."""
    file_system, hadoop_path = locate(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(
            stream.readAllBytes() if max_bytes is None else stream.readNBytes(max_bytes)
        )
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Parse a small JSON file, or return None if it does not exist."""
    return json.loads(read_bytes(spark, path)) if exists(spark, path) else None


def write_json_atomic(spark: SparkSession, path: str, content: Any) -> None:
    """Create a JSON file atomically using ``write_text_atomic``."""
    write_text_atomic(spark, path, json.dumps(content, indent=2))


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Create a file atomically, so readers never see a partial write. An existing file is never overwritten."""
    file_system, target_path = locate(spark, path)
    _, temp_path = locate(
        spark, f"{target_path.getParent().toString()}/_draft-{uuid.uuid4().hex}"
    )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if file_system.exists(target_path) or not file_system.rename(
        temp_path, target_path
    ):
        file_system.delete(temp_path, False)
        raise FileExistsError(f"{path} was written by another run")
