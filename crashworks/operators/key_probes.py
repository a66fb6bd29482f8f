"""Lightweight sampling jobs that estimate key distribution and detect skew.

A probe reads only the key columns and counts a 1% sample. It is used to choose between equivalent
plans, so a bad estimate can hurt performance but never changes a result. The chosen plan reads the
input again, so pass materialized tables or filtered views of them.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashworks.operators.aggregates import count_by

HOT_KEY_ROWS = 2_000
# Any key beyond this limit holds under 0.1% of the rows and is not treated as hot.
MAX_HOT_KEYS = 1_000

# Keys are nearly unique if a row shares its key with at most this many other rows on average.
_NEARLY_UNIQUE_THRESHOLD = 8
_SAMPLE_FRACTION = 0.01


def hot_keys(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Return estimated row counts by key hash for the most frequent keys, including null keys."""
    frequent_keys = _sample_key_counts(rows, keys).filter(
        F.col("n") >= HOT_KEY_ROWS * _SAMPLE_FRACTION
    )
    top_keys = frequent_keys.orderBy(F.desc("n"), "key").limit(MAX_HOT_KEYS).collect()
    return {row.key: int(row.n / _SAMPLE_FRACTION) for row in top_keys}


def is_hot(keys: Sequence[str], hot_hashes: Collection[int]) -> Column:
    """Build a predicate that matches rows whose key hash was returned by ``hot_keys``."""
    return F.xxhash64(*keys).isin(*hot_hashes) if hot_hashes else F.lit(False)


def is_nearly_unique(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether there are no hot keys and few duplicates, so pre-aggregating by key would gain little."""
    n = F.col("n")
    avg_duplicates = F.sum(n.cast("double") * (n - 1)) / F.sum(n) / _SAMPLE_FRACTION
    has_many_duplicates = (F.max(n) >= HOT_KEY_ROWS * _SAMPLE_FRACTION) | (
        avg_duplicates > _NEARLY_UNIQUE_THRESHOLD
    )
    return not _sample_key_counts(rows, keys).agg(has_many_duplicates).first()[0]


def _sample_key_counts(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return count_by(
        rows.select(*keys).sample(fraction=_SAMPLE_FRACTION, seed=0),
        F.xxhash64(*keys).alias("key"),
    )
