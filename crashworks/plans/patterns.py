"""Co-occurrence analysis and frequent itemset mining of crash attributes."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashworks.functions import conditions
from crashworks.functions.labels import all_not_null, is_known
from crashworks.operators.aggregates import sum_by
from crashworks.operators.salted_joins import lookup
from crashworks.schemas import CRASH_KEY
from crashworks.sources.tables import Source, read_table, read_tables
from crashworks.storage.scratch import ScratchTable

# Maps each crash attribute column to the prefix of its FP-growth items.
ITEM_KINDS = {
    "contrib_factr_1_id": "factor",
    "contrib_factr_2_id": "factor",
    "veh_body_styl_id": "style",
    "fin_resp_type_id": "cover",
}


def factor_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the crash count, fatal crash count and lift for each pair of co-occurring contributing factors.

    Factors come from a code list, so the factor set stays small for a crash of any size. Crashes are
    grouped by factor set, and pairs are generated once per distinct set.
    """
    units = read_table(spark, source, "units").filter(all_not_null(CRASH_KEY))
    factors_1, factors_2 = (
        F.collect_set(_informative_label_or_null(column))
        for column in conditions.FACTOR_COLUMNS
    )
    crashes = units.groupBy(*CRASH_KEY).agg(
        F.sort_array(F.array_union(factors_1, factors_2)).alias("factors"),
        F.bool_or(conditions.fatal()).alias("fatal"),
    )
    counts = crashes.groupBy("factors").agg(
        F.count("*").alias("crashes"), F.count_if("fatal").alias("fatal_crashes")
    )
    factor_sets = ScratchTable(counts, "factor-sets", crashes=F.sum("crashes"))

    exploded_factors = factor_sets.frame.select(
        "*", F.posexplode("factors").alias("position", "factor_a")
    )
    remaining_factors = F.slice("factors", F.col("position") + 2, F.size("factors"))
    combinations = exploded_factors.withColumn("factor_b", F.explode(remaining_factors))
    pair_counts = sum_by(
        combinations, "factor_a", "factor_b", measures=["crashes", "fatal_crashes"]
    )
    factor_counts = sum_by(exploded_factors, "factor_a", measures=["crashes"])
    expected_count = (
        F.col("with_a").cast("double")
        * F.col("with_b")
        / F.lit(factor_sets.metrics["crashes"])
    )
    return (
        pair_counts.join(factor_counts.toDF("factor_a", "with_a"), "factor_a")
        .join(factor_counts.toDF("factor_b", "with_b"), "factor_b")
        .select(
            "factor_a",
            "factor_b",
            "crashes",
            "fatal_crashes",
            (F.col("crashes") / expected_count).alias("lift"),
        )
    )


def casualty_crash_patterns(
    spark: SparkSession, source: Source, *, min_crashes: int = 10, min_percent: int = 1
) -> DataFrame:
    """Mine frequent itemsets of factors, body styles and insurance types in crashes with casualties."""
    units, persons = read_tables(spark, source, "units", "primary_person")
    casualty_crash_keys = (
        persons.filter(all_not_null(CRASH_KEY) & conditions.casualty())
        .select(*CRASH_KEY)
        .distinct()
    )
    with ScratchTable(casualty_crash_keys, "casualty-crashes") as crashes:
        matched_units = lookup(
            units.select(*CRASH_KEY, *ITEM_KINDS), crashes.frame, CRASH_KEY, "left_semi"
        )
        # Items come from code lists, so set sizes are bounded regardless of how many units a crash has.
        item_sets = [
            F.collect_set(F.concat(F.lit(f"{kind}="), _informative_label_or_null(name)))
            for name, kind in ITEM_KINDS.items()
        ]
        crash_items = matched_units.groupBy(*CRASH_KEY).agg(
            F.array_distinct(F.concat(*item_sets)).alias("items")
        )
        baskets = ScratchTable(crash_items.select("items"), "baskets")

    min_support_count = max(min_crashes, -(-crashes.rows * min_percent // 100), 1)
    if baskets.rows < min_support_count:
        frequent_itemsets = baskets.frame.limit(0).withColumn(
            "freq", F.lit(0).cast("long")
        )
    else:
        # FP-growth rounds up when converting minSupport to a count, so subtract 0.5 to get the exact threshold.
        frequent_itemsets = (
            FPGrowth(minSupport=(min_support_count - 0.5) / baskets.rows)
            .fit(baskets.frame)
            .freqItemsets
        )
    return frequent_itemsets.select(
        F.array_join(F.sort_array("items"), "|").alias("pattern"),
        F.size("items").alias("item_count"),
        F.col("freq").alias("crashes"),
        F.try_divide("freq", F.lit(crashes.rows)).alias("support"),
    )


def _informative_label_or_null(column: str) -> Column:
    """Return the label, or null if it is unknown or ``NONE``."""
    return F.when(is_known(column) & (F.col(column) != "NONE"), F.col(column))
