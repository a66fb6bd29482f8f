"""Join labels to documents and draw bounded training samples."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashworks.llm.tasks import Columns, column
from crashworks.operators.salted_joins import lookup

# Each id and label pair takes about 50 bytes in a broadcast hash table.
BROADCAST_LABELS = 1_000_000
SCORES_SCHEMA = "score double, predicted int"


def binary_labels(labels: DataFrame, name: str, key: str = "doc_id") -> DataFrame:
    """Return one ``doc_id``, ``label`` row per labelled document.

    Rows with null ids or labels other than 0 and 1 are dropped. Conflicting labels resolve to 1.
    """
    valid_df = labels.filter(
        column(key).isNotNull() & column(name).cast("double").isin(0, 1)
    )
    return valid_df.groupBy(column(key).cast("long").alias("doc_id")).agg(
        F.max(column(name).cast("int")).alias("label")
    )


def sample_labels(labels: DataFrame, max_rows: int) -> DataFrame:
    """Draw a stratified sample of ``binary_labels`` output by id hash, with at most ``max_rows // 2`` rows per class."""
    negative_df, positive_df = (
        labels.filter(F.col("label") == label)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows // 2)
        for label in (0, 1)
    )
    return negative_df.unionByName(positive_df)


def with_labels(
    docs: DataFrame, labels: DataFrame, text: str = "text", how: str = "inner"
) -> DataFrame:
    """Join documents to ``binary_labels`` output and return ``doc_id``, ``text`` and ``label``.

    Labels are counted first. Small label tables are broadcast to avoid shuffling text; larger ones use a shuffle join.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), column(text).alias("text")
    )
    if labels.count() <= BROADCAST_LABELS:
        return texts.join(F.broadcast(labels), "doc_id", how)
    return lookup(texts, labels, ["doc_id"], how)


def to_prediction_columns(probabilities: np.ndarray) -> Columns:
    """Convert binary classifier probabilities to the columns in ``SCORES_SCHEMA``."""
    return {
        "score": probabilities,
        "predicted": (probabilities >= 0.5).astype(np.int32),
    }
