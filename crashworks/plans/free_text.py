"""Metrics derived from the two free-text columns: charges and damaged property."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashworks.functions import conditions
from crashworks.functions.conditions import CHARGE_KEYWORDS
from crashworks.functions.labels import any_contains, any_of
from crashworks.functions.text import normalize_text
from crashworks.operators.aggregates import count_by, union_by_name, sum_where, sum_by
from crashworks.operators.salted_joins import lookup
from crashworks.schemas import CRASH_KEY
from crashworks.sources.tables import Source, read_table, read_tables


def charge_categories(spark: SparkSession, source: Source) -> DataFrame:
    """Classify charges into offence categories by keyword, and count those a case-sensitive search misses."""
    charges = read_table(spark, source, "charges")
    is_case_mismatch = any_of(
        (F.col("category") == category) & ~any_contains(["charge"], *keywords)
        for category, keywords in CHARGE_KEYWORDS.items()
    )
    # Aggregate descriptions and crashes separately, so long strings are shuffled only once per distinct value.
    grouped_descriptions = _categorize(count_by(charges, "charge")).groupBy("category")
    description_counts = grouped_descriptions.agg(
        F.sum("n").alias("charge_rows"),
        F.count("charge").alias("wordings"),
        sum_where(is_case_mismatch).alias("case_misses"),
    )
    crash_counts = (
        _categorize(charges)
        .groupBy("category")
        .agg(F.count_distinct("crash_id").alias("crashes"))
    )
    measures = ["charge_rows", "crashes", "wordings", "case_misses"]
    return sum_by(
        union_by_name(description_counts, crash_counts), "category", measures=measures
    )


def damaged_property_items(spark: SparkSession, source: Source) -> DataFrame:
    """Split damaged-property text into items and count mentions, crashes and alcohol-related crashes per item."""
    damages, units = read_tables(spark, source, "damages", "units")
    alcohol_crashes = (
        units.filter(conditions.alcohol_factor()).select(*CRASH_KEY).distinct()
    )
    flagged_damages = lookup(
        damages.filter(~conditions.no_property_damage()).select(
            *CRASH_KEY, "damaged_property"
        ),
        alcohol_crashes.withColumn("alcohol", F.lit(True)),
        CRASH_KEY,
        "left",
    )
    raw_items = flagged_damages.select(
        *CRASH_KEY,
        "alcohol",
        F.explode(F.split("damaged_property", "[,;]")).alias("piece")
    )
    items = raw_items.withColumn("item", _extract_item_name("piece")).filter(
        ~F.col("item").isin("", "NONE", "NA")
    )
    per_crash = count_by(items, "item", *CRASH_KEY, "alcohol")
    return per_crash.groupBy("item").agg(
        F.sum("n").alias("mentions"),
        F.count("crash_id").alias("crashes"),
        F.count_if("alcohol").alias("alcohol_crashes"),
    )


def _categorize(charges: DataFrame) -> DataFrame:
    """Explode each charge into one row per matching ``category``."""
    matches = {
        category: any_contains(["upper_charge"], *keywords)
        for category, keywords in CHARGE_KEYWORDS.items()
    }
    matches |= {"other": ~any_of(matches.values()), "missing": F.col("charge").isNull()}
    categories = F.array(
        *[F.when(condition, category) for category, condition in matches.items()]
    )
    return (
        charges.withColumn("upper_charge", F.upper("charge"))
        .withColumn("category", F.explode(categories))
        .filter(F.col("category").isNotNull())
    )


def _extract_item_name(column: str) -> Column:
    """Normalize a property item and strip any length prefix such as "12 FT OF"."""
    return F.regexp_replace(normalize_text(column), r"\A[0-9]+ FT OF ", "")
