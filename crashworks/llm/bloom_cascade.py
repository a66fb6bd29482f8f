"""A Bloom filter cascade: exact set membership in a few bits per member, for a known universe of keys.

The first level stores the members, the second the non-members that are false positives of the first, the third
the members that are false positives of the second, and so on until none remain (Larisch et al., "CRLite", 2017).
A key is a member if it matches an odd number of consecutive levels, starting from the first.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from crashworks.llm.arrays import HASH_BASE, distinct, mix64
from crashworks.llm.tasks import Columns, map_batches
from crashworks.storage.scratch import ScratchTable

# With n probes the false positive rate is 1 in 2 ** n. The first level is tested against the whole universe.
_FIRST_PROBES, _LATER_PROBES = 10, 4


class BloomFilter(NamedTuple):
    """One cascade level, stored as a bitmap of 64-bit words. Each level uses its own hash seed."""

    words: np.ndarray
    probes: int
    seed: int

    def contains(self, keys: pa.Array) -> np.ndarray:
        """Return a mask marking keys whose bits are all set."""
        positions = _bit_positions(keys, len(self.words), self.probes, self.seed)
        return (self.words[positions >> 6] >> (positions & 63) & 1).all(axis=1)


class BloomCascade(NamedTuple):
    """A filter that is exact for its members and the universe it was built on. Other keys may be false positives."""

    levels: tuple[BloomFilter, ...]

    def contains(self, keys: pa.Array) -> np.ndarray:
        """Return a mask marking keys that are members of the set."""
        encoded = keys.dictionary_encode()
        is_member = np.zeros(len(encoded.dictionary), bool)
        candidates = np.arange(len(is_member))
        for level in self.levels:
            candidates = candidates[level.contains(encoded.dictionary.take(candidates))]
            is_member[candidates] ^= True
        return is_member[encoded.indices.to_numpy()]


def build_cascade(
    member_keys: DataFrame, universe: DataFrame, *, max_bytes: int = 256 << 20
) -> BloomCascade:
    """Build a cascade from two DataFrames with a string column ``key``. Nulls and duplicates are ignored.

    The universe is scanned once, and only its keys that match the first level are shuffled. The levels
    are sent to every task, so their total size is checked against ``max_bytes`` before each is built.
    The default fits about 100 million keys.
    """
    levels: list[BloomFilter] = []

    def add_level(keys_df: DataFrame, num_keys: int, num_probes: int) -> BloomFilter:
        num_words = math.ceil(num_keys * num_probes / math.log(2) / 64) or 1
        if 8 * num_words + sum(level.words.nbytes for level in levels) > max_bytes:
            raise ValueError(
                f"The cascade outgrows {max_bytes} bytes. Raise max_bytes or divide the list."
            )
        levels.append(_build_filter(keys_df, num_words, num_probes, seed=len(levels)))
        return levels[-1]

    members = ScratchTable(member_keys.select("key").dropna().distinct(), "listed-keys")
    matches = _filter_matching_keys(
        universe.select("key").dropna(),
        add_level(members.frame, members.rows, _FIRST_PROBES),
    )
    flagged_df = matches.withColumn("listed", F.lit(False)).union(
        members.frame.withColumn("listed", F.lit(True))
    )
    non_members = (
        flagged_df.groupBy("key")
        .agg(F.max("listed").alias("listed"))
        .filter(~F.col("listed"))
    )
    false_positives = ScratchTable(non_members.select("key"), "false-positives")
    while false_positives.rows:
        level = add_level(false_positives.frame, false_positives.rows, _LATER_PROBES)
        with members:
            members, false_positives = false_positives, ScratchTable(
                _filter_matching_keys(members.frame, level), "false-positives"
            )
    members.discard()
    false_positives.discard()
    return BloomCascade(tuple(levels))


def _bit_positions(
    keys: pa.Array, num_words: int, num_probes: int, seed: int
) -> np.ndarray:
    hashes = np.array(
        [
            xxh64_intdigest(key, seed)
            for key in keys.cast(pa.large_binary()).to_pylist()
        ],
        np.uint64,
    )
    return (
        mix64(hashes[:, None] + np.arange(num_probes, dtype=np.uint64) * HASH_BASE)
        % (64 * num_words)
    ).view(np.int64)


def _build_filter(
    keys_df: DataFrame, num_words: int, num_probes: int, seed: int
) -> BloomFilter:
    """Set the bits on the executors and collect one row per bitmap word to the driver."""

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            positions = distinct(
                _bit_positions(batch["key"], num_words, num_probes, seed).ravel()
            )
            yield {"word": positions >> 6, "bits": 1 << (positions & 63)}

    merged = (
        map_batches(keys_df, set_bits, "word long, bits long")
        .groupBy("word")
        .agg(F.bit_or("bits"))
        .toArrow()
    )
    bitmap = np.zeros(num_words, np.int64)
    bitmap[merged[0].to_numpy()] = merged[1].to_numpy()
    return BloomFilter(bitmap, num_probes, seed)


def _filter_matching_keys(keys_df: DataFrame, level: BloomFilter) -> DataFrame:
    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            unique_keys = batch["key"].unique()
            yield {"key": unique_keys.filter(level.contains(unique_keys))}

    return map_batches(keys_df, filter_batches, "key string")
