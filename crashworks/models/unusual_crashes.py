"""Anomaly scores for crash reports, used to flag outliers for manual review.

Each crash is described by a few bucketed features. A feature's surprisal measures, in bits, how much
rarer its bucket is than the mode among comparable crashes: a death is rare, but far rarer when no
vehicle was damaged. The score is the L2 norm of the surprisals, so one implausible feature outweighs
several that are merely uncommon. Counts use unbounded log2 buckets, and a bucket that no other
crash falls in scores higher the further it is from the mode.
"""

import json

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashworks.functions import conditions
from crashworks.models.features import rated_level, log_bucket
from crashworks.operators.aggregates import count_by
from crashworks.plans.summaries import crash_records
from crashworks.schemas import CRASH_KEY
from crashworks.sources.tables import Source, read_table
from crashworks.storage.scratch import ScratchTable

# Maps each feature to the features its distribution is conditioned on.
CONDITIONING_FEATURES = {
    "units": (),
    "persons": ("units",),
    "alcohol": ("units",),
    "hit_and_run": ("alcohol",),
    "charges": ("units", "alcohol"),
    "speeding": ("charges",),
    "vehicle_damage": ("units", "speeding"),
    "property_entries": ("vehicle_damage",),
    "injuries": ("units", "vehicle_damage"),
    "deaths": ("vehicle_damage",),
}


def unusual_crash_reports(
    spark: SparkSession, source: Source, *, review_share: float = 0.01
) -> DataFrame:
    """Return each crash with its anomaly ``score`` in bits, top feature (``reason``) and ``review`` flag."""
    level = F.greatest(*map(rated_level, conditions.DAMAGE_COLUMNS))
    damage = (
        read_table(spark, source, "units")
        .groupBy(*CRASH_KEY)
        .agg(F.max(level).alias("worst_damage"))
    )
    crashes = ScratchTable(
        crash_records(spark, source).join(damage, CRASH_KEY, "left"), "crash-traits"
    ).frame
    bucketed = crashes.withColumn("traits", _crash_features())

    surprisals = _feature_surprisals(bucketed)
    reason = F.greatest(
        *[
            F.struct(bits.alias("bits"), F.lit(name).alias("trait"))
            for name, bits in surprisals.items()
        ]
    )
    score = F.sqrt(sum(bits * bits for bits in surprisals.values()))
    scored = bucketed.select(
        *crashes.columns, score.alias("score"), reason["trait"].alias("reason")
    )
    # Bucketing limits the number of distinct scores, so the exact percentile needs little memory.
    threshold = scored.agg(F.percentile("score", 1 - review_share)).first()[0]
    return scored.withColumn("review", F.col("score") > F.lit(threshold).cast("double"))


def _crash_features() -> Column:
    counts = {
        "units": F.col("unit_rows"),
        "persons": F.col("person_rows") - F.col("unit_rows"),
        "charges": F.col("charge_rows"),
        "property_entries": F.col("damage_rows"),
        "injuries": F.coalesce("injuries", F.lit(-1)),
        "deaths": F.zeroifnull("deaths"),
    }
    return F.struct(
        *[log_bucket(count).alias(name) for name, count in counts.items()],
        F.coalesce("worst_damage", F.lit(-1)).alias("vehicle_damage"),
        *[
            F.col(flag).cast("int").alias(flag)
            for flag in ("alcohol", "hit_and_run", "speeding")
        ],
    )


def _feature_surprisals(crashes: DataFrame) -> dict[str, Column]:
    """Build a surprisal lookup expression per feature, indexed by its conditioning buckets and its own bucket.

    Buckets are logarithmic and each lookup table has at most three dimensions, so it stays small at any data volume.
    """
    axes = {
        feature: [F.col(f"traits.{name}") for name in (*parents, feature)]
        for feature, parents in CONDITIONING_FEATURES.items()
    }
    cells = crashes.select(
        F.posexplode(F.array(*map(F.array, axes.values()))).alias("trait", "bands")
    )
    count_rows = count_by(cells, "trait", "bands").collect()

    surprisals = {}
    for index, (feature, buckets) in enumerate(axes.items()):
        cell_counts = {
            tuple(row.bands): row.n for row in count_rows if row.trait == index
        } or {(0,) * len(buckets): 0}
        coordinates = np.array(list(cell_counts))
        min_buckets = coordinates.min(axis=0)
        counts = np.zeros(np.ptp(coordinates, axis=0) + 1)
        counts[tuple((coordinates - min_buckets).T)] = list(cell_counts.values())
        flat_index = F.lit(0)
        for bucket, min_bucket, size in zip(
            buckets, min_buckets.tolist(), counts.shape
        ):
            flat_index = flat_index * size + bucket - min_bucket
        surprisals[feature] = F.from_json(
            F.lit(json.dumps(_surprisal_bits(counts).ravel().tolist())), "array<double>"
        )[flat_index]
    return surprisals


def _surprisal_bits(counts: np.ndarray) -> np.ndarray:
    """Compute each bucket's surprisal relative to the mode along the last axis, using leave-one-out counts."""
    marginal = counts.reshape(-1, counts.shape[-1]).sum(axis=0)
    # Smooth with one pseudo-count distributed like the marginal, so rare buckets stay rare in sparse groups.
    prior = np.maximum(marginal - 1, 0) + 0.5 ** np.abs(
        np.arange(len(marginal)) - marginal.argmax()
    )
    smoothed_counts = np.maximum(counts - 1, 0) + prior / prior.sum()
    return np.log2(smoothed_counts.max(axis=-1, keepdims=True) / smoothed_counts)
