"""Parse delivered CSV files stored as rows of ``file_name``, ``line_nbr`` and ``line_text``.

Each file has its own header, and column order may differ between files of the same table. Headers
are kept in a DataFrame and joined to the lines, so there is no limit on file count or size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from crashworks.functions.csv_fields import field_value, is_well_formed, raw_fields
from crashworks.functions.labels import any_of
from crashworks.functions.text import to_integer
from crashworks.operators.salted_joins import lookup
from crashworks.schemas import MAIN_TABLES, get_extract_schema
from crashworks.sources.tables import Source, read_table
from crashworks.storage.scratch import ScratchTable

# Broadcast the headers only if their measured text size is within this limit.
MAX_BROADCAST_HEADER_BYTES = 16 * 1024 * 1024

_LINEAGE_COLUMNS = ("file_name", "line_nbr")


def belongs_to(table: str) -> Column:
    """Check whether a line's source file is an extract of ``table``."""
    return F.col("file_name").endswith(f"/{table}.csv")


class Delivery:
    """Parser for the files in ``lines`` that are extracts of ``tables``.

    ``headers`` has one row per file: the first line's ``header_nbr`` and ``header_text``, its column ``names``
    (if valid CSV), the ``required`` names, their 1-based ``positions``, the field count (``width``) and an
    ``accepted`` flag, which is true if every required column appears exactly once, ignoring case.
    """

    def __init__(
        self,
        lines: DataFrame,
        tables: Sequence[str] = MAIN_TABLES,
        broadcast_bytes: int = MAX_BROADCAST_HEADER_BYTES,
    ):
        self._tables = tables
        self._lines = lines.filter(any_of(belongs_to(table) for table in tables))
        text_bytes = F.sum(F.octet_length("file_name") + F.octet_length("header_text"))
        self._stored = ScratchTable(
            _read_headers(self._lines, tables), "headers", text_bytes=text_bytes
        )
        self._small = (self._stored.metrics["text_bytes"] or 0) <= broadcast_bytes
        self.headers = self._stored.frame
        self.file_count = self._stored.rows

    def body(self, table: str | None = None) -> DataFrame:
        """Return the lines after each header, with their file's header metadata and their raw ``fields``.

        ``fields`` is null for a line that repeats the header or is not valid CSV.
        """
        lines = self._lines if table is None else self._lines.filter(belongs_to(table))
        if self._small:
            joined = lines.join(F.broadcast(self.headers), "file_name")
        else:
            joined = lookup(lines, self.headers.hint("merge"), ["file_name"])
        text = F.col("line_text")
        fields = F.when(
            (text != F.col("header_text")) & is_well_formed(text), raw_fields(text)
        )
        # Use explode to block predicate pushdown. With a plain projection, filters on this column
        # would be pushed down and split each line again.
        return joined.filter(F.col("line_nbr") > F.col("header_nbr")).withColumn(
            "fields", F.explode(F.array(fields))
        )

    def outcomes(self) -> DataFrame:
        """Validate and parse all data lines in a single scan, splitting each line once.

        Each result has either a typed record, in a column named after its table, or a ``reason`` and the raw text.
        """
        validated = self.body().withColumn("reason", _rejection_reason())
        is_valid = F.col("reason").isNull()
        record_columns = [
            F.when(is_valid & belongs_to(table), _parse_row(table)).alias(table)
            for table in self._tables
        ]
        return validated.select(
            *_LINEAGE_COLUMNS,
            F.when(~is_valid, F.col("line_text")).alias("line_text"),
            "reason",
            *record_columns,
        )

    def records(self, table: str) -> DataFrame:
        """Return typed rows of ``table`` with lineage columns. ``bad_numbers`` counts invalid numbers set to null."""
        valid_lines = self.body(table).filter(_rejection_reason().isNull())
        return valid_lines.select(
            *_LINEAGE_COLUMNS, _parse_row(table).alias("row")
        ).select(*_LINEAGE_COLUMNS, "row.*")

    def rejects(self) -> DataFrame:
        """Return the rejected data lines, each with its ``reason``."""
        return select_rejected_records(self.outcomes())


def select_valid_records(outcomes: DataFrame, table: str) -> DataFrame:
    """Select the same rows as ``Delivery.records`` from materialized ``Delivery.outcomes`` output."""
    return outcomes.filter(F.col(table).isNotNull()).select(
        *_LINEAGE_COLUMNS, f"{table}.*"
    )


def select_rejected_records(outcomes: DataFrame) -> DataFrame:
    """Select the same rows as ``Delivery.rejects`` from materialized ``Delivery.outcomes`` output."""
    return outcomes.filter(F.col("reason").isNotNull()).select(
        *_LINEAGE_COLUMNS, "line_text", "reason"
    )


def delivered_persons(spark: SparkSession, source: Source) -> DataFrame:
    """Read the delivered person files into typed rows, keeping placeholders and leading zeros."""
    delivery = Delivery(read_table(spark, source, "extract_lines"), ["primary_person"])
    return delivery.records("primary_person").drop("bad_numbers")


def _read_headers(lines: DataFrame, tables: Sequence[str]) -> DataFrame:
    # Filter on the highest header line number first, so almost all line text is dropped before sorting.
    max_header_nbr = (
        lines.groupBy("file_name")
        .agg(F.min("line_nbr").alias("first"))
        .agg(F.max("first"))
        .scalar()
    )
    header_candidates = lines.filter(F.col("line_nbr") <= max_header_nbr)
    first_lines = header_candidates.groupBy("file_name").agg(
        F.min("line_nbr").alias("header_nbr"),
        F.min_by("line_text", "line_nbr").alias("header_text"),
    )
    text = F.lower("header_text")
    names = F.col("names")
    unquoted = F.transform(
        raw_fields(text), lambda raw: F.coalesce(field_value(raw), F.lit(""))
    )
    fields = F.when(is_well_formed(text), unquoted).otherwise(F.array())
    required = F.coalesce(
        *[
            F.when(belongs_to(table), F.lit(get_extract_schema(table).fieldNames()))
            for table in tables
        ]
    )

    def appears_once(name: Column) -> Column:
        return F.size(names) - F.size(F.array_remove(names, name)) == 1

    layout_columns = {
        "positions": F.transform(
            "required", lambda name: F.array_position(names, name).cast("int")
        ),
        "width": F.size(names),
        "accepted": F.forall("required", appears_once),
    }
    return first_lines.withColumns({"names": fields, "required": required}).withColumns(
        layout_columns
    )


def _parse_row(table: str) -> Column:
    """Parse a valid ``Delivery.body`` line into a struct of typed required fields, followed by ``bad_numbers``."""
    values, parse_error_flags = [], []
    for index, field in enumerate(get_extract_schema(table)):
        value = text = field_value(
            F.try_element_at("fields", F.get("positions", index))
        )
        if isinstance(field.dataType, IntegralType):
            value = to_integer(text, field.dataType)
            parse_error_flags.append((text.isNotNull() & value.isNull()).cast("int"))
        values.append(value.alias(field.name))
    return F.struct(*values, sum(parse_error_flags).alias("bad_numbers"))


def _rejection_reason() -> Column:
    """Return the rejection reason for a ``Delivery.body`` line, or null if the line is valid."""
    text = F.col("line_text")
    return (
        F.when(~F.col("accepted"), "bad_header")
        .when(text == F.col("header_text"), "repeated_header")
        .when(text == "", "empty_line")
        .when(F.col("fields").isNull(), "bad_quoting")
        .when(F.size("fields") != F.col("width"), "wrong_field_count")
    )
