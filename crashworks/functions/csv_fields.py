"""Strict RFC 4180 parsing of individual CSV lines.

Spark's CSV reader silently repairs stray and unclosed quotes. Ingestion must report these malformed
lines, so it validates and splits lines with these expressions instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|[^",\r\n]*+)'
_NEXT_FIELD_CONTENT = r'\G"?+((?<=")[^"]*+(?:""[^"]*+)*+|[^",]*+)"?+,'


def is_well_formed(line: Column) -> Column:
    """Check whether the line is a complete, valid CSV record."""
    no_special_chars = ~(line.contains('"') | line.contains("\r") | line.contains("\n"))
    return no_special_chars | line.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")


def ends_inside_quotes(line: Column) -> Column:
    """Check whether the line starts a valid record but ends in an unclosed quoted field."""
    return line.rlike(rf'\A(?:{_FIELD},)*+"{_QUOTED_TEXT}\z')


def starts_inside_quotes(line: Column) -> Column:
    """Check whether the line could complete a record whose quoted field began on an earlier line."""
    return line.rlike(rf'\A{_QUOTED_TEXT}"(?:,{_FIELD})*+\z')


def raw_fields(line: Column) -> Column:
    """Split a well-formed line into fields, stripping enclosing quotes but leaving inner quotes escaped."""
    extracted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_NEXT_FIELD_CONTENT), 1
    )
    return F.when(line.contains('"'), extracted_fields).otherwise(F.split(line, ","))


def field_value(raw_field: Column) -> Column:
    """Unescape the quotes in a raw field, or return null if it is empty."""
    return F.when(raw_field != "", F.replace(raw_field, F.lit('""'), F.lit('"')))
