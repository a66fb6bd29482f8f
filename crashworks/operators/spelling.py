"""Detect likely misspellings in frequency-weighted strings without pairwise comparison."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def build_spelling_corrections(forms: DataFrame, ratio: float) -> DataFrame:
    """Map each ``form`` to the most frequent form at edit distance 1 with at least ``ratio`` times its ``weight``.

    An edit inserts, deletes or substitutes one code point. Forms must be distinct and weights are counts.
    The result has ``form`` and its canonical spelling ``usual``, which is the form itself if no candidate
    qualifies. Ties are broken in ascending code point order.

    Each form is expanded into all patterns with one wildcard, either replacing a character or inserted.
    Two forms are at edit distance 1 exactly when they share a pattern, so only the most frequent form
    per pattern is needed. A pattern matches at most one form per character, which bounds the group size.
    """
    if ratio <= 1:
        raise ValueError(
            "A usual spelling has to be more frequent than its misspelling."
        )
    form, wildcard_pos = F.col("form"), F.col("gap")
    deletion_variant = F.when(
        wildcard_pos <= F.length(form),
        F.overlay(form, F.lit(""), wildcard_pos, F.lit(1)),
    )
    # Long outliers would generate many long patterns and cannot be within one edit of any canonical form.
    max_canonical_length = (
        forms.filter(F.col("weight") >= ratio).agg(F.max(F.length(form))).scalar()
    )
    patterns = (
        forms.withColumn(
            "gaps",
            F.when(
                F.length(form) <= max_canonical_length + 1, F.length(form) + 1
            ).otherwise(1),
        )
        .withColumn("gap", F.explode(F.sequence(F.lit(1), "gaps")))
        .withColumn("rest", F.explode(F.array(form, deletion_variant)))
        .filter(F.col("rest").isNotNull())
    )
    sort_key = F.struct((-F.col("weight")).alias("lightness"), form)
    candidates = patterns.withColumn(
        "rival", F.min(sort_key).over(Window.partitionBy("gap", "rest"))
    )
    best_candidates = candidates.groupBy("form", "weight").agg(
        F.min("rival").alias("rival")
    )
    is_misspelling = -F.col("rival.lightness") >= ratio * F.col("weight")
    return best_candidates.select(
        "form",
        F.when(is_misspelling, F.col("rival.form")).otherwise(form).alias("usual"),
    )
