"""Text normalization and numeric parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def normalize_text(text: Column | str) -> Column:
    """Uppercase the text, collapse repeated spaces and trim it."""
    return F.trim(F.regexp_replace(F.upper(text), " {2,}", " "))


def to_integer(text: Column, data_type: DataType | str) -> Column:
    """Parse ASCII digits with an optional leading minus sign. Return null for invalid or out-of-range input."""
    return F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast(data_type))


def to_whole_number(text: Column, data_type: DataType | str) -> Column:
    """Parse like ``to_integer``, but also accept integers exported as floats, such as ``3.0`` or ``1.25E7``."""
    decimal_value = text.try_cast("decimal(38, 18)")
    is_plain = text.rlike(r"\A-?[0-9]+(\.0*)?\z")
    is_scientific = text.rlike(r"\A-?[0-9](\.[0-9]{1,18})?[eE]\+?[0-9]{1,2}\z")
    parsed = F.when(is_plain, F.substring_index(text, ".", 1).try_cast(data_type))
    return parsed.when(
        is_scientific & (decimal_value % 1 == 0), decimal_value.try_cast(data_type)
    )
