"""Estimate the stability of the published top-five rankings with a Poisson bootstrap over crashes.

Each resample gives every crash a Poisson(1) weight. Crashes with identical contributions to the same groups are
interchangeable, so m of them share a single Poisson(m) weight. Resampling cost therefore scales with the number
of distinct contribution patterns (``kind``) among the candidate groups, not with table size.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashworks.operators.aggregates import count_by, union_by_name, sum_by
from crashworks.operators.ranking import first_k_per_group, ranking_order
from crashworks.operators.weighted_joins import join_aggregated
from crashworks.plans.published import (
    count_alcohol_pairs,
    count_fatal_no_airbag_pairs,
    count_speeding_combinations,
)
from crashworks.sources.tables import Source, read_tables
from crashworks.storage.scratch import ScratchTable

TOP_N = 5

# Lower and upper margins, in standard errors, that contain a group's total in almost every resample.
_FALL, _RISE = 4, 10
_DRAWS_PER_BATCH = 2_000_000


def ranking_stability(
    spark: SparkSession, source: Source, *, resamples: int = 2_000
) -> DataFrame:
    """Estimate the bootstrap probability that each make or ZIP code in analyses 3, 8 and 10 ranks in the top five.

    ``n`` and ``std_error`` are exact. ``top_five_chance`` has a standard error of at most
    ``0.5 / sqrt(resamples)`` and is deterministic across runs.
    """
    units, persons, charges = read_tables(
        spark, source, "units", "primary_person", "charges"
    )
    analyses = {
        3: (count_fatal_no_airbag_pairs(units, persons), "make"),
        8: (count_alcohol_pairs(units, persons), "zip"),
        10: (count_speeding_combinations(units, persons, charges), "make"),
    }
    analysis_dfs = [
        counts.select(
            F.struct(
                F.lit(analysis_id).alias("analysis"), F.col(label).alias("label")
            ).alias("group"),
            "*",
        )
        for analysis_id, (counts, label) in analyses.items()
    ]
    contributions = ScratchTable(
        union_by_name(*analysis_dfs).select("group", "crash_id", "n"), "crash-shares"
    ).frame
    std_error = F.sqrt(F.sum(F.pow("n", 2))).alias("std_error")
    group_stats = ScratchTable(
        contributions.groupBy("group").agg(F.sum("n").alias("n"), std_error), "figures"
    ).frame

    candidates = join_aggregated(
        contributions, _filter_top_n_candidates(group_stats), ["group"], "left_semi"
    ).select("group.*", "crash_id", "n")
    totals = sum_by(
        _resample(_group_crashes_by_kind(candidates), resamples),
        "analysis",
        "resample",
        "label",
    )
    top_groups = first_k_per_group(
        totals, ["analysis", "resample"], ranking_order("n", "label"), TOP_N
    )
    top_counts = count_by(
        top_groups, F.struct("analysis", "label").alias("group"), name="listings"
    )
    probability = (F.zeroifnull("listings") / resamples).alias("top_five_chance")
    return group_stats.join(top_counts, "group", "left").select(
        "group.*", "n", "std_error", probability
    )


def _filter_top_n_candidates(group_stats: DataFrame) -> DataFrame:
    """Keep groups whose upper bound reaches the fifth-highest lower bound. Others almost never rank in the top five."""
    bounds = group_stats.select(
        "*", "group.analysis", (F.col("n") - _FALL * F.col("std_error")).alias("floor")
    )
    top_lower_bounds = first_k_per_group(bounds, ["analysis"], [F.desc("floor")], TOP_N)
    thresholds = top_lower_bounds.groupBy("analysis").agg(F.min("floor").alias("bar"))
    is_candidate = F.col("n") + _RISE * F.col("std_error") >= F.col("bar")
    return (
        bounds.join(F.broadcast(thresholds), "analysis")
        .where(is_candidate)
        .select("group")
    )


def _group_crashes_by_kind(contributions: DataFrame) -> DataFrame:
    """Return the contributions of one representative crash per ``kind``, with that kind's count in ``crashes``."""
    signatures = contributions.groupBy("analysis", "crash_id").agg(
        F.bit_xor(F.xxhash64("n", "label")).alias("kind")
    )
    kinds = signatures.groupBy("analysis", "kind").agg(
        F.min("crash_id").alias("crash_id"), F.count("*").alias("crashes")
    )
    return join_aggregated(contributions, kinds, ["analysis", "crash_id"]).drop(
        "crash_id"
    )


def _resample(kinds: DataFrame, resamples: int) -> DataFrame:
    """Return nonzero partial sums per group and resample. Seeding by ``kind`` gives all its groups the same weights."""
    chunk_size = max(1, _DRAWS_PER_BATCH // resamples)

    def resample_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sorted_batch = batch.sort_values(["analysis", "label"])
            for start in range(0, len(sorted_batch), chunk_size):
                chunk = sorted_batch[start : start + chunk_size]
                rngs = map(np.random.default_rng, chunk.kind.to_numpy().view(np.uint64))
                weights = np.array(
                    [
                        rng.poisson(mean, resamples)
                        for rng, mean in zip(rngs, chunk.crashes)
                    ]
                )
                offsets = np.flatnonzero(~chunk.duplicated(["analysis", "label"]))
                sums = np.add.reduceat(weights * chunk.n.to_numpy()[:, None], offsets)
                group, resample = sums.nonzero()
                yield chunk[["analysis", "label"]].iloc[offsets[group]].assign(
                    resample=resample, n=sums[group, resample]
                )

    return kinds.mapInPandas(
        resample_batches, "analysis int, label string, resample long, n long"
    )
