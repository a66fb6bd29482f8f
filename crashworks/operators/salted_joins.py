"""Salted joins that spread hot keys across tasks without aggregating rows.

A probe of the join keys first detects the hot keys. Their rows are salted to distribute them across
tasks, and the matching rows on the other side are replicated for every salt. The result equals that
of a plain join whichever keys are salted; the choice only affects load balancing.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashworks.operators.key_probes import hot_keys, is_hot
from crashworks.session import run_concurrently, get_shuffle_partitions

SALT = "_salt"

_ROWS_PER_SALT = 200
_SALTS_PER_PARTITION = 4

# (key hash, salt count) pairs, most frequent key first.
SaltCounts = Sequence[Sequence[int]]


@dataclass(frozen=True)
class Salting:
    """Salt counts for the keys salted on the left and right sides of a join."""

    left: SaltCounts
    right: SaltCounts = ()

    @classmethod
    def for_inner_join(
        cls, left: DataFrame, right: DataFrame, keys: Sequence[str]
    ) -> "Salting":
        """Probe both sides and salt each hot key on the side where it has more rows."""
        probes = [partial(hot_keys, side, keys) for side in (left, right)]
        left_counts, right_counts = run_concurrently(left.sparkSession, probes)
        left_hot_keys = {
            key: count
            for key, count in left_counts.items()
            if count >= right_counts.get(key, 0)
        }
        right_hot_keys = {
            key: count
            for key, count in right_counts.items()
            if key not in left_hot_keys
        }
        return cls(
            _compute_salt_counts(left.sparkSession, left_hot_keys),
            _compute_salt_counts(left.sparkSession, right_hot_keys),
        )

    def apply(
        self, left: DataFrame, right: DataFrame, keys: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Add the ``SALT`` column to both sides, ready for a join on ``keys`` and ``SALT``."""
        return _add_salt(left, keys, self.left, self.right), _add_salt(
            right, keys, self.right, self.left
        )


class SaltedLookupTable:
    """Materialized rows that are salted, partitioned and sorted once, so lookups shuffle only the other side.

    Partitions stay cached until ``release`` is called. Lost partitions are recomputed from the materialized rows.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        spark, self._keys = rows.sparkSession, keys
        self._salts = _compute_salt_counts(spark, hot_keys(rows, keys))
        self._join_keys = [*keys, SALT] if self._salts else list(keys)
        partitioned = _add_salt(rows, keys, self._salts, ()).repartition(
            get_shuffle_partitions(spark), *self._join_keys
        )
        self._rows = partitioned.sortWithinPartitions(*self._join_keys).persist()
        self._rows.count()

    def lookup(self, lookup_df: DataFrame) -> DataFrame:
        """Inner join the cached rows with a DataFrame that has one row per key."""
        return self._rows.join(
            _add_salt(lookup_df, self._keys, (), self._salts), self._join_keys
        ).drop(SALT)

    def release(self) -> None:
        """Unpersist the cached partitions."""
        self._rows.unpersist()


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: Mapping[int, int] | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table of any size that has one row, or a bounded number of rows, per key.

    Pass a precomputed ``hot_keys`` result as ``hot`` to skip the probe.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A lookup cannot keep unmatched rows of the table, as a {how} join does."
        )
    hot_key_counts = hot_keys(rows, keys) if hot is None else hot
    return _join_with_salt(
        rows,
        lookup_df,
        keys,
        how,
        Salting(_compute_salt_counts(rows.sparkSession, hot_key_counts)),
    )


def salted_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join two DataFrames that may both have hot keys."""
    return _join_with_salt(
        left, right, keys, "inner", Salting.for_inner_join(left, right, keys)
    )


def _join_with_salt(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, salting: Salting
) -> DataFrame:
    # Equal values of different types hash differently, so the sides would disagree on which keys are hot.
    if any(left.schema[key].dataType != right.schema[key].dataType for key in keys):
        raise TypeError(
            f"The key columns {list(keys)} must have the same types on both sides."
        )
    if not salting.left and not salting.right:
        return left.join(right, list(keys), how)
    salted_left, salted_right = salting.apply(left, right, keys)
    return salted_left.join(salted_right, [*keys, SALT], how).drop(SALT)


def _compute_salt_counts(spark: SparkSession, hot: Mapping[int, int]) -> SaltCounts:
    """Allocate salts in proportion to each key's row count, keeping replication cheap relative to the join."""
    max_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(spark)
    return [
        (key, min(max_salts, 1 + hot[key] // _ROWS_PER_SALT))
        for key in sorted(hot, key=hot.get, reverse=True)
    ]


def _add_salt(
    rows: DataFrame,
    keys: Sequence[str],
    split_keys: SaltCounts,
    replicated_keys: SaltCounts,
) -> DataFrame:
    salt = F.lit(0)
    if split_keys:
        # The partition ID spreads exact duplicates across salts. Unlike a random number or row position,
        # it is stable across task retries, so no row is lost or duplicated.
        salt = F.coalesce(
            F.pmod(
                F.hash(*rows.columns, F.spark_partition_id()),
                _salt_count_for_key(keys, split_keys),
            ),
            salt,
        )
    salted = rows.withColumn(SALT, salt)
    if not replicated_keys:
        return salted
    all_salts = F.sequence(F.lit(0), _salt_count_for_key(keys, replicated_keys) - 1)
    return salted.withColumn(SALT, F.explode(F.coalesce(all_salts, F.array(SALT))))


def _salt_count_for_key(keys: Sequence[str], salt_counts: SaltCounts) -> Column:
    """Return the salt count for each row's key, or null if the key is not in ``salt_counts``."""
    hashes, counts = map(list, zip(*salt_counts))
    counts_by_hash = F.map_from_arrays(F.lit(hashes).cast("array<long>"), F.lit(counts))
    return F.when(is_hot(keys, hashes), counts_by_hash[F.xxhash64(*keys)])
