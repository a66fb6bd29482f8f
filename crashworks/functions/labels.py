"""Predicates on string labels. Unless noted, they are case- and whitespace-sensitive and propagate nulls."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels that represent a missing value.
PLACEHOLDERS = ("NA", "UNKNOWN", "NOT REPORTED", "INVALID VALUE")


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. The result is true if any condition is true, even when others are null."""
    return reduce(operator.or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND."""
    return reduce(operator.and_, conditions)


def is_true(condition: Column | str) -> Column:
    """Convert a condition to a non-nullable boolean, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def all_not_null(columns: Sequence[str]) -> Column:
    """Check whether all of the columns are non-null."""
    return all_of(F.col(name).isNotNull() for name in columns)


def is_missing(column: Column | str, placeholders: Sequence[str] = ()) -> Column:
    """Check whether the value is null or exactly matches one of ``placeholders``. Never returns null."""
    value = as_column(column)
    return (
        value.isNull() | value.isin(*placeholders) if placeholders else value.isNull()
    )


def is_placeholder(column: Column | str) -> Column:
    """Check whether the value is a standard placeholder, ignoring case."""
    return F.upper(column).isin(*PLACEHOLDERS)


def is_known(column: Column | str) -> Column:
    """Check whether the value is neither null nor a placeholder. Never returns null."""
    return as_column(column).isNotNull() & ~is_placeholder(column)


def nullify_placeholders(column: Column | str) -> Column:
    """Replace placeholder values with null."""
    return F.when(is_known(column), as_column(column))


def any_contains(columns: Sequence[Column | str], *substrings: str) -> Column:
    """Check whether any column contains any of the substrings."""
    return any_of(
        as_column(column).contains(substring)
        for column in columns
        for substring in substrings
    )


def any_above(columns: Sequence[str], label: str, excluded: Sequence[str]) -> Column:
    """Check whether any column's value sorts after ``label`` by code point and is not in ``excluded``."""
    return any_of(
        (F.col(name) > label) & ~F.col(name).isin(*excluded) for name in columns
    )


def matching_condition_names(conditions: dict[str, Column]) -> Column:
    """Return the comma-separated names of the conditions that are true, in the given order."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )
