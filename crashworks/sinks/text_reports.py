"""Read and write sorted UTF-8 text reports.

Each report is a folder. A short report has a single part file; a long one is sorted and written by
multiple tasks and must be read in part-number order. Every line ends in a newline.
"""

from collections.abc import Sequence
from contextlib import ExitStack
from string import Formatter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashworks.operators.aggregates import count_by, union_by_name
from crashworks.operators.ranking import MAX_SINGLE_TASK_ROWS, with_group_row_number
from crashworks.session import get_shuffle_partitions
from crashworks.sources.text_lines import read_lines
from crashworks.storage.outputs import get_overwrite_writer
from crashworks.storage.scratch import ScratchTable

_REPORT_FILE_PATTERN = r"([^/]+?)(?:\.([0-9]+))?/part-([0-9]+)[^/]*\z"


def render(template: str) -> Column:
    """Render a template such as ``"{make}: {n}"`` using each row's column values.

    Nulls render as ``None``. Embedded newlines are escaped as ``\\n`` so each row stays on one line.
    """
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if name:
            value = F.replace(F.col(name).cast("string"), F.lit("\n"), F.lit("\\n"))
            parts.append(F.coalesce(value, F.lit("None")))
    return F.concat(*parts)


def write_report(
    df: DataFrame,
    path: str,
    title: str,
    template: str,
    order: Sequence[Column],
    few_rows: bool = False,
) -> None:
    """Overwrite the report at ``path`` with a ``<title>:`` heading and one line per row, sorted by ``order``.

    Set ``few_rows`` only for small, bounded results, such as a top five, to sort in one task without a shuffle.
    """
    heading = df.sparkSession.range(1, numPartitions=1).select(
        F.lit(f"{title}:").alias("_heading")
    )
    lines = union_by_name(df, heading)
    line_order = [F.col("_heading").isNull(), *order]
    sorted_lines = (
        lines.coalesce(1).sortWithinPartitions(*line_order)
        if few_rows
        else lines.orderBy(*line_order)
    )
    get_overwrite_writer(
        sorted_lines.select(F.coalesce("_heading", render(template))), path
    ).text(path)


def write_single_line_report(
    df: DataFrame, path: str, title: str, template: str
) -> None:
    """Overwrite the report at ``path`` with one line: ``<title>: <row>``, or ``<title>:`` if ``df`` is empty."""
    line = df.agg(F.concat_ws(" ", F.lit(f"{title}:"), F.min(render(template))))
    get_overwrite_writer(line, path).text(path)


def write_report_set(
    df: DataFrame,
    path: str,
    subject: str,
    title: str,
    template: str,
    order: Sequence[Column],
    volume_rows: int = MAX_SINGLE_TASK_ROWS,
) -> None:
    """Overwrite the report set at ``path`` with one report per distinct value of the ``subject`` column.

    ``title`` is a template that can reference ``subject``. Each report is one file in the partition
    ``report=<name>``, and the ``_index`` table maps names to subjects. A report rolls over to a new volume
    (``report=<name>.2`` and so on) every ``volume_rows`` of its own rows, so its files never depend on other reports.
    """
    with ExitStack() as stack:
        staged = stack.enter_context(
            ScratchTable(
                df.withColumn("report", _safe_folder_name(subject)), "report-rows"
            )
        )
        row_counts = count_by(staged.frame, "report", subject, name="_rows")
        index = stack.enter_context(
            ScratchTable(row_counts, "report-index", longest=F.max("_rows"))
        )
        body = staged.frame
        # Row numbers are only needed to split a report into volumes.
        if (index.metrics["longest"] or 0) > volume_rows:
            volume = F.nullif(F.ceil(F.col("_row") / volume_rows), F.lit(1))
            numbered = with_group_row_number(body, ["report"], order, "_row")
            body = numbered.withColumn("report", F.concat_ws(".", "report", volume))
        lines = union_by_name(
            body, index.frame.select("report", render(f"{title}:").alias("_heading"))
        )
        partitioned = lines.repartition(
            get_shuffle_partitions(df.sparkSession), "report"
        )
        sorted_lines = partitioned.sortWithinPartitions(
            "report", F.col("_heading").isNull(), *order
        )
        rendered = sorted_lines.select(
            "report", F.coalesce("_heading", render(template)).alias("line")
        )
        get_overwrite_writer(rendered, path).partitionBy("report").text(path)
        index.frame.drop("_rows").write.parquet(f"{path}/_index/subjects")


def read_reports(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read reports as one row per line, with the ``folder`` name, ``line_nbr`` and ``line_text``."""
    lines = read_lines(spark, paths, _parse_report_path, lineSep="\n")
    return lines.withColumnRenamed("file_name", "folder")


def read_report_set(spark: SparkSession, path: str) -> DataFrame:
    """Read a report set as one row per line, with the subject column, ``line_nbr`` and ``line_text``."""
    index = spark.read.parquet(f"{path}/_index/subjects")
    folders = index.withColumn("folder", F.concat(F.lit("report="), "report")).drop(
        "report"
    )
    return folders.join(read_reports(spark, [path]), "folder").drop("folder")


def _parse_report_path(path: Column) -> tuple[Column, Column]:
    """Parse a part file path into the report's base folder name and a ``[volume, part]`` sort key."""
    folder, volume, part = (
        F.regexp_extract(path, _REPORT_FILE_PATTERN, group) for group in (1, 2, 3)
    )
    return folder, F.array(volume.try_cast("long"), part.try_cast("long"))


def _safe_folder_name(subject: str) -> Column:
    """Build a slug that is safe on any file system. A hash suffix prevents collisions between similar subjects."""
    text = F.col(subject).cast("string")
    slug = F.substring(F.regexp_replace(F.lower(text), "[^a-z0-9]+", "-"), 1, 40)
    return F.concat_ws("-", slug, F.coalesce(F.md5(text), F.lit("none")))
