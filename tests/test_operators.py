"""Unit tests for the reusable operators, using synthetic data."""

import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from crashworks.operators.aggregates import (
    count_by,
    distinct_count,
    sum_measures,
    sum_by,
)
from crashworks.operators.key_probes import hot_keys, is_nearly_unique
from crashworks.operators.ranking import (
    filter_most_frequent,
    latest_per_key,
    with_global_ranks,
    get_rank_range,
    top_k,
    top_per_group,
)
from crashworks.operators.repeats import split_duplicate_candidates
from crashworks.operators.salted_joins import Salting, lookup, salted_join
from crashworks.operators.spelling import build_spelling_corrections
from crashworks.operators.weighted_joins import (
    collapse,
    weighted_unit_join,
    weighted_join,
)
from crashworks.session import temporary_settings
from tests.support import timestamp_at, executed_plan, frame, sort_nulls_last, rows

FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture
def scores(spark):
    return frame(
        spark,
        "label string, n bigint",
        [("b", 2), (None, 2), ("Z", 2), ("c", None), ("d", -1), ("e", 9)],
    )


def make_skewed_df(spark, num_rows, hot_rows, hot_key, value_column):
    """Build a DataFrame with ``hot_rows`` duplicate rows for ``hot_key``, then sequential keys with a few nulls."""
    row_id = F.col("id")
    key = F.when(row_id < hot_rows, F.lit(hot_key).cast("long")).when(
        row_id % 97 != 0, row_id - hot_rows
    )
    return spark.range(num_rows, numPartitions=48).select(
        key.alias("key"), F.when(row_id >= hot_rows, row_id).alias(value_column)
    )


def largest_partition_share(df):
    partition_sizes = [size for _, size in rows(count_by(df, F.spark_partition_id()))]
    return max(partition_sizes) / sum(partition_sizes)


def test_rankings_break_ties_by_code_point_with_nulls_last(scores):
    assert rows(top_k(scores, "n", 4, "label")) == [
        (1, "e", 9),
        (2, "Z", 2),
        (3, "b", 2),
        (4, None, 2),
    ]
    assert rows(get_rank_range(scores, "n", 5, 9, "label")) == [
        (5, "d", -1),
        (6, "c", None),
    ]
    assert rows(get_rank_range(scores, "n", 7, 9, "label")) == []


def test_parallel_ranking_matches_single_partition_window(spark):
    df = spark.range(5_000).withColumns(
        {"label": F.md5(F.col("id").cast("string")), "n": F.col("id") % 3}
    )
    ranks = {"by_n": "n", "by_id": "id"}
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert rows(with_global_ranks(df, ranks, "label", one_task_rows=10)) == rows(
            with_global_ranks(df, ranks, "label")
        )


def test_top_per_group_allows_null_group_keys_and_labels(spark):
    counts_df = frame(
        spark,
        "style string, label string, n int",
        [(None, "a", 1), ("van", None, 3), ("van", "a", 2)],
    )
    top_df = top_per_group(counts_df.repartition(3), "style", "n", "label")
    assert "Partial" in executed_plan(top_df)
    assert rows(top_df) == [("van", None, 3), (None, "a", 1)]


def test_latest_per_key_keeps_entire_row_and_breaks_ties_by_greatest_value(spark):
    versions = [
        (1, "old", timestamp_at()),
        (1, None, timestamp_at(days=1)),
        (2, None, timestamp_at()),
        (2, "a", timestamp_at()),
        (2, "B", timestamp_at()),
    ]
    latest_df = latest_per_key(
        frame(spark, "key int, make string, received_ts timestamp", versions), ["key"]
    )
    assert rows(latest_df) == [
        (1, None, timestamp_at(days=1)),
        (2, "a", timestamp_at()),
    ]


def test_filter_most_frequent_uses_population_frequencies(spark):
    population_df = frame(
        spark,
        "color string",
        [("NA",)] * 5 + [(None,)] * 5 + [("red",)] * 2 + [("blue",)],
    )
    cars_df = frame(
        spark,
        "id int, color string",
        [(1, "blue"), (2, "blue"), (3, "red"), (4, None), (5, "NA")],
    )
    assert rows(
        filter_most_frequent(cars_df, "color", 1, population_df, excluded=["NA"])
    ) == [(3, "red")]


def test_null_handling_of_aggregates(spark, scores):
    assert rows(distinct_count(scores, "n")) == [(4,)]
    measures_df = frame(
        spark,
        "key string, a int, b int",
        [("x", 1, None), ("x", None, 2), ("y", 1, None)],
    )
    assert rows(sum_measures(measures_df, "key", ["a", "b"])) == [("x", 3), ("y", None)]


def test_weighted_join_counts_a_quadrillion_combinations(spark):
    df = spark.range(100_000).select(F.lit(1).alias("key"))
    assert rows(weighted_join(["key"], df, df, df)) == [(1, 10**15)]


@pytest.mark.parametrize("hot_key", [5, -1, None], ids=["matched", "unmatched", "null"])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_unsalted_join_and_spreads_hot_key_across_partitions(
    spark, how, hot_key
):
    left_df = make_skewed_df(spark, 12_000, 9_000, hot_key, "a")
    right_df = make_skewed_df(spark, 2_000, 0, 0, "b")
    with temporary_settings(spark, FORCE_SHUFFLE_CONF):
        joined_df = lookup(left_df, right_df, ["key"], how)
        assert rows(collapse(joined_df)) == rows(
            collapse(left_df.join(right_df, "key", how))
        )
        assert largest_partition_share(joined_df) < 0.3


def test_salted_join_handles_hot_keys_on_either_or_both_sides(spark):
    left_df = make_skewed_df(spark, 4_000, 3_900, 1, "a").union(
        make_skewed_df(spark, 60_000, 60_000, 2, "a")
    )
    right_df = make_skewed_df(spark, 4_000, 3_800, 1, "b").union(
        make_skewed_df(spark, 60_000, 60_000, 3, "b")
    )
    assert len(hot_keys(left_df, ["key"])) == len(hot_keys(right_df, ["key"])) == 2
    with temporary_settings(spark, FORCE_SHUFFLE_CONF):
        joined_df = salted_join(left_df, right_df, ["key"])
        assert rows(collapse(joined_df)) == rows(
            weighted_join(["key"], left_df, right_df)
        )
        assert largest_partition_share(joined_df) < 0.3


def test_mild_skew_uses_few_salts_with_many_shuffle_partitions(spark):
    skewed_df = make_skewed_df(spark, 5_000, 5_000, 1, "a")
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "2000"}):
        [(_, num_salts)] = Salting.for_inner_join(skewed_df, skewed_df, ["key"]).left
    assert 10 <= num_salts <= 40


def test_lookup_rejects_mismatched_key_types_and_full_outer_join(spark):
    long_keys_df = spark.range(3)
    with pytest.raises(TypeError):
        lookup(long_keys_df, long_keys_df.select(F.col("id").cast("int")), ["id"])
    with pytest.raises(ValueError):
        lookup(long_keys_df, long_keys_df, ["id"], "full")


def test_probe_distinguishes_nearly_unique_keys_from_hot_or_heavily_duplicated_keys(
    spark,
):
    df = spark.range(1_000_000)
    assert is_nearly_unique(df.select((F.col("id") % 500_000).alias("key")), ["key"])
    assert not is_nearly_unique(df.select((F.col("id") % 10_000).alias("key")), ["key"])
    assert not is_nearly_unique(
        df.select(F.greatest("id", F.lit(5_000)).alias("key")), ["key"]
    )


@pytest.mark.parametrize(
    "copies", [2, 300_000], ids=["nearly unique", "hot on both sides"]
)
def test_weighted_unit_join_totals_match_inner_join_counts(spark, copies):
    def make_join_input(label_column):
        crash_id = F.greatest(F.col("id") - copies + 1, F.lit(0))
        return spark.range(copies + 1_000).select(
            crash_id.alias("crash_id"),
            F.lit(1).alias("unit_nbr"),
            (F.col("id") % 2).alias(label_column),
        )

    pair_count = (copies // 2) ** 2
    totals_df = sum_by(
        weighted_unit_join(make_join_input("a"), make_join_input("b")), "a", "b"
    )
    assert rows(totals_df) == [
        (0, 0, pair_count + 500),
        (0, 1, pair_count),
        (1, 0, pair_count),
        (1, 1, pair_count + 500),
    ]


def test_duplicate_candidates_are_split_unless_broadcast_limit_is_exceeded(spark):
    df = frame(
        spark,
        "key int, value string",
        [(1, "a"), (2, "b"), (2, "c"), (None, "d"), (None, "e")],
    )
    assert [rows(split_df) for split_df in split_duplicate_candidates(df, ["key"])] == [
        rows(df)[:1],
        rows(df)[1:],
    ]
    assert [
        rows(split_df) for split_df in split_duplicate_candidates(df, ["key"], limit=1)
    ] == [[], rows(df)]


def is_one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted((a, b), key=len)
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def test_spelling_corrections_match_brute_force_comparison(spark):
    rng = random.Random(3)
    forms = [
        "".join(chars)
        for length in range(1, 6)
        for chars in product("AØ😀", repeat=length)
    ]
    weights = Counter(
        {
            form: rng.choice([1, 1, 1, 19, 20, 20, 400])
            for form in rng.sample(forms, 200)
        }
    )
    weights["A" * 200_000] = 1

    def get_expected_spelling(form):
        candidates = [
            other
            for other in weights
            if weights[other] >= 20 * weights[form] and is_one_edit_apart(form, other)
        ]
        return min(
            candidates,
            key=lambda candidate: (-weights[candidate], candidate),
            default=form,
        )

    corrections_df = build_spelling_corrections(
        frame(spark, "form string, weight bigint", weights.items()), 20
    )
    assert rows(corrections_df) == sort_nulls_last(
        (form, get_expected_spelling(form)) for form in weights
    )
