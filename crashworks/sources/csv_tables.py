"""Read CSV extracts with header rows into typed DataFrames."""

import csv
import hashlib
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from crashworks.functions.csv_fields import ends_inside_quotes, starts_inside_quotes
from crashworks.functions.text import to_whole_number
from crashworks.operators.aggregates import union_by_name, sum_where
from crashworks.schemas import get_extract_schema
from crashworks.session import run_concurrently
from crashworks.storage.files import exists, uri_to_literal_path
from crashworks.storage.scratch import ScratchTable

MALFORMED_LINES = "malformed lines"
UNCLOSED_QUOTES = "unclosed quotes"

_CORRUPT_RECORD_COLUMN = "_malformed"
_FILE_METADATA_COLUMNS = ("file_path", "file_size", "file_modification_time")


class InputError(ValueError):
    """Raised when an input file is missing, lacks a required column or is too corrupt to load."""


def load_tables(
    spark: SparkSession, root: str, files: Mapping[str, str], **options
) -> dict[str, DataFrame]:
    """Load each extract under ``root`` as a DataFrame, keyed by table name. See ``Extract`` for the options."""
    return {
        table: extract.records()
        for table, extract in open_extracts(spark, root, files, **options).items()
    }


def open_extracts(
    spark: SparkSession, root: str, files: Mapping[str, str], **options
) -> dict[str, "Extract"]:
    """Open the extracts under ``root`` concurrently. ``files`` maps each table name to a file or folder."""
    actions = [
        partial(Extract, spark, f"{root}/{name}", table, **options)
        for table, name in files.items()
    ]
    return dict(zip(files, run_concurrently(spark, actions)))


def extract_version(spark: SparkSession, path: str, table: str) -> str:
    """Compute ``Extract.version`` for the files at ``path`` without inspecting their headers or quoting."""
    checksums = (
        _read_non_blank_lines(spark, path, table)
        .groupBy(*_FILE_METADATA_COLUMNS)
        .agg(_checksum())
    )
    return _compute_version_hash(_collect_file_stats(checksums))


class Extract:
    """Reader for one table's CSV extract: a file or folder of files, each with a header row.

    Columns are matched by name in each file, ignoring case and order, and only those in ``optional`` may be
    missing. Strings are preserved verbatim, including ``NA`` and leading zeros. Integer columns also accept
    values such as ``1.0``. Empty fields and unparseable numbers become null. Lines with the wrong field
    count and repeated headers are dropped.

    Extra columns are dropped unless ``infer`` is set, which infers their types in an additional pass.
    A file with newlines inside quoted fields must be read by a single task, so multiline mode is detected per
    file; ``multi_line`` overrides the detection. ``version`` changes whenever a file does.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        table: str,
        *,
        infer: bool = False,
        multi_line: bool | None = None,
        optional: Collection[str] = (),
    ):
        self._spark = spark
        self._schema = get_extract_schema(table)
        self._infer = infer
        self._optional = optional
        self._numbers = [
            field.name
            for field in self._schema
            if isinstance(field.dataType, IntegralType)
        ]

        files = _inspect_files(spark, path, table)
        paths_by_layout = defaultdict(list)
        self._unclosed = 0
        for file in files:
            # Open quotes indicate multiline fields if enough lines can close them; otherwise the lines are truncated.
            has_multi_line = file.opening > 0 and 2 <= file.uneven <= 2 * file.closing
            use_multi_line = has_multi_line if multi_line is None else multi_line
            self._unclosed += 0 if use_multi_line and has_multi_line else file.opening
            paths_by_layout[file.header or "", use_multi_line].append(
                uri_to_literal_path(file.uri)
            )
        self.version = _compute_version_hash(files)
        self._lines = union_by_name(
            *[
                self._read(paths, *layout)
                for layout, paths in (paths_by_layout or {("", False): [path]}).items()
            ]
        )

    def records(self) -> DataFrame:
        """Return the typed records. Each Spark action parses the files again."""
        return self._records_of(self._lines)

    def stage(self) -> tuple[ScratchTable, dict[str, int]]:
        """Parse the files once and return the staged records and error counts by type.

        The counts cover ``MALFORMED_LINES``, ``UNCLOSED_QUOTES`` and unparseable values in each integer column.
        """
        error_counts = {MALFORMED_LINES: F.count_if(_CORRUPT_RECORD_COLUMN)}
        for name in self._numbers:
            error_counts[f"unreadable {name}"] = F.count_if(
                F.col(_parse_error_column_name(name)) & ~F.col(_CORRUPT_RECORD_COLUMN)
            )
        observation = Observation()
        observed = self._lines.observe(
            observation,
            *[count.alias(error_type) for error_type, count in error_counts.items()],
        )
        return ScratchTable(self._records_of(observed), "extract"), {
            UNCLOSED_QUOTES: self._unclosed,
            **observation.get,
        }

    def _records_of(self, lines: DataFrame) -> DataFrame:
        return lines.filter(~F.col(_CORRUPT_RECORD_COLUMN)).drop(
            _CORRUPT_RECORD_COLUMN, *map(_parse_error_column_name, self._numbers)
        )

    def _read(self, paths: Sequence[str], header: str, multi_line: bool) -> DataFrame:
        """Read files that share a header into typed rows, flagging corrupt records and parse errors."""
        header_names = next(csv.reader([header.lstrip("\ufeff").lower()]))
        allowed_counts = {
            name: (0, 1) if name in self._optional else (1,)
            for name in self._schema.names
        }
        if invalid_columns := [
            name
            for name, counts in allowed_counts.items()
            if header_names.count(name) not in counts
        ]:
            raise InputError(
                f"{paths[0]} must name each of these columns exactly once: {', '.join(invalid_columns)}"
            )

        # Disable column pruning so the parser detects rows with the wrong field count.
        options = {
            "header": True,
            "escape": '"',
            "multiLine": multi_line,
            "columnPruning": False,
        }
        raw_schema = ", ".join(
            [
                *(f"field{index} string" for index in range(len(header_names))),
                "broken string",
            ]
        )
        lines = self._spark.read.options(**options).csv(
            list(paths), raw_schema, columnNameOfCorruptRecord="broken"
        )

        def get_raw_column(name: str) -> Column:
            return (
                F.col(f"field{header_names.index(name)}")
                if name in header_names
                else F.lit(None).cast("string")
            )

        columns = {name: get_raw_column(name) for name in self._schema.names}
        for name in self._numbers:
            columns[name] = to_whole_number(
                F.trim(get_raw_column(name)), self._schema[name].dataType
            )
            columns[_parse_error_column_name(name)] = (
                get_raw_column(name).isNotNull() & columns[name].isNull()
            )
        columns[_CORRUPT_RECORD_COLUMN] = F.col("broken").isNotNull() | F.lower(
            get_raw_column("crash_id")
        ).eqNullSafe("crash_id")
        if self._infer:
            inferred_schema = (
                self._spark.read.options(**options)
                .csv(list(paths), inferSchema=True)
                .schema
            )
            for name, field in zip(header_names, inferred_schema):
                columns.setdefault(name, get_raw_column(name).try_cast(field.dataType))
        return lines.select(
            *[value.alias(name) for name, value in columns.items() if name]
        )


def _inspect_files(spark: SparkSession, path: str, table: str) -> list[Row]:
    """Collect each non-blank file's header, fingerprint and unbalanced quote counts in a quick text scan."""
    line = F.col("value")
    line_order = F.when(
        F.col("_metadata.file_block_start") == 0, F.monotonically_increasing_id()
    )
    has_odd_quotes = (
        F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    ) % 2 == 1
    # Pre-aggregate on keys that are null for almost every line to avoid sorting the line text.
    grouped = _read_non_blank_lines(
        spark, path, table, line_order.alias("order")
    ).groupBy(
        *_FILE_METADATA_COLUMNS,
        F.when(line.contains("_") & F.lower(line).contains("crash_id"), line).alias(
            "naming"
        ),
        F.when(has_odd_quotes, ends_inside_quotes(line)).alias("opens"),
        F.when(has_odd_quotes, starts_inside_quotes(line)).alias("closes"),
    )
    partial_stats = grouped.agg(
        F.min("order").alias("first"), _checksum(), F.count("*").alias("n")
    )
    return _collect_file_stats(
        partial_stats,
        F.min_by("naming", "first").alias("header"),
        sum_where("opens").alias("opening"),
        sum_where("closes").alias("closing"),
        sum_where(F.col("opens") | F.col("closes")).alias("uneven"),
    )


def _read_non_blank_lines(
    spark: SparkSession, path: str, table: str, *extra_columns: Column
) -> DataFrame:
    """Read non-blank lines as ``value``, with the source file's path, size and modification time."""
    if not exists(spark, path):
        raise InputError(f"The file for table {table} is missing: {path}")
    lines = spark.read.text(path).select(
        "value",
        *extra_columns,
        *[f"_metadata.{name}" for name in _FILE_METADATA_COLUMNS],
    )
    return lines.filter(F.trim("value") != "")


def _checksum() -> Column:
    return F.sum(F.hash("value")).alias("checksum")


def _collect_file_stats(partial_stats: DataFrame, *extra_aggs: Column) -> list[Row]:
    """Collect each file's ``uri``, fingerprint (``stamp``) and any extra aggregates, sorted by URI."""
    fingerprint = F.array(
        F.max("file_size"),
        F.unix_micros(F.max("file_modification_time")),
        F.sum("checksum"),
    )
    return sorted(
        partial_stats.groupBy(F.col("file_path").alias("uri"))
        .agg(fingerprint.alias("stamp"), *extra_aggs)
        .collect()
    )


def _compute_version_hash(files: Sequence[Row]) -> str:
    return hashlib.sha256(
        repr([(file.uri, file.stamp) for file in files]).encode()
    ).hexdigest()


def _parse_error_column_name(name: str) -> str:
    return f"_unreadable_{name}"
