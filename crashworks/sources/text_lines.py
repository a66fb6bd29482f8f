"""Read text files with line numbers."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Each block's row holds two paths, so this limits the broadcast to tens of megabytes.
MAX_BROADCAST_BLOCKS = 100_000


def read_lines(
    spark: SparkSession,
    paths: Sequence[str],
    parse_path: Callable[[Column], tuple[Column, Column]] = lambda path: (path, path),
    **options: str,
) -> DataFrame:
    """Read text files into rows of ``file_name``, ``line_nbr`` (1-based) and ``line_text``.

    ``parse_path`` derives ``file_name`` and a sort key from a file's URI. Files that map to the same name are
    concatenated in sort key order. Lines are numbered within each task and then offset by the line count
    of the preceding blocks, so only one count per block is shuffled.
    """
    lines = spark.read.options(**options).text(list(paths))
    numbered = lines.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line_text"),
        F.monotonically_increasing_id().alias("in_task"),
    )
    block_key = ["path", "block"]
    block_stats = numbered.groupBy(*block_key).agg(
        F.count("*").alias("n"), F.max("in_task").alias("last")
    )
    file_name, sort_key = parse_path(F.col("path"))
    offset = F.sum("n").over(
        Window.partitionBy("file_name").orderBy(sort_key, *block_key)
    ) - F.col("last")
    offsets = block_stats.withColumn("file_name", file_name).select(
        *block_key, "file_name", offset.alias("shift")
    )
    # Upper bound on the block count: every block except a file's last fills a whole partition.
    max_blocks = len(lines.inputFiles()) + lines.rdd.getNumPartitions()
    joined = numbered.join(
        F.broadcast(offsets) if max_blocks <= MAX_BROADCAST_BLOCKS else offsets,
        block_key,
    )
    return joined.select(
        "file_name", (F.col("in_task") + F.col("shift")).alias("line_nbr"), "line_text"
    )
