"""Separate rows with potentially duplicate keys from the majority with unique keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashworks.operators.aggregates import count_by
from crashworks.storage.scratch import ScratchTable

# Maximum number of key hashes to broadcast: 16 MB of values, or about 100 MB as a hash table.
MAX_BROADCAST_KEYS = 2_000_000


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[str], limit: int = MAX_BROADCAST_KEYS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with guaranteed unique keys and duplicate candidates.

    Only key hashes are shuffled, so wide rows with unique keys avoid the shuffle entirely.
    If more than ``limit`` keys are duplicated, every row is returned as a candidate.
    """
    hashed = df.withColumn("_key", F.xxhash64(*keys))
    duplicate_hashes = ScratchTable(
        count_by(hashed, "_key").filter(F.col("n") > 1).select("_key"), "repeated-keys"
    )
    if duplicate_hashes.rows > limit:
        duplicate_hashes.discard()
        return df.limit(0), df
    unique, candidates = (
        hashed.join(F.broadcast(duplicate_hashes.frame), "_key", how)
        for how in ("left_anti", "left_semi")
    )
    return unique.drop("_key"), candidates.drop("_key")
