"""A byte-level CNN quality classifier, trained on a bounded sample and applied to every row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashworks.llm.byte_cnn import ByteCNN, train
from crashworks.llm.labels import (
    SCORES_SCHEMA,
    sample_labels,
    to_prediction_columns,
    with_labels,
)
from crashworks.llm.tasks import map_texts, utf8
from crashworks.llm.texts import Texts


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 4096,
    max_bytes: int = 32 << 20,
    steps: int = 400,
    text: str = "text",
) -> ByteCNN:
    """Train the CNN on the full text of a document sample, using labels from ``binary_labels``.

    The sample is limited to ``max_rows`` documents and ``max_bytes`` of text. It is selected by id hash, so
    the model does not depend on partitioning. Rows are deduplicated, and null texts are treated as empty.
    If there are no labelled documents, the model scores every text 0.5.
    """
    labelled_df = with_labels(docs, sample_labels(labels, max_rows), text).withColumn(
        "text", utf8("text")
    )
    sort_keys = [F.xxhash64("doc_id", "label"), F.col("text")]
    candidates = (
        labelled_df.filter(F.length("text") <= max_bytes)
        .distinct()
        .orderBy(*sort_keys)
        .limit(max_rows)
    )
    cumulative_bytes = F.sum(F.length("text")).over(
        Window.orderBy(*sort_keys).rowsBetween(Window.unboundedPreceding, 0)
    )
    sample = (
        candidates.withColumn("so_far", cumulative_bytes)
        .filter(F.col("so_far") <= max_bytes)
        .toArrow()
    )
    return train(
        Texts.from_arrow(sample["text"].combine_chunks()),
        sample["label"].to_numpy(),
        steps,
    )


def score_quality(
    docs: DataFrame,
    model: ByteCNN,
    *,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's probability of being high quality (``score``) and class (``predicted``, 1 if score >= 0.5).

    Scores depend only on the text, which is never truncated. A null or empty text is scored as one blank chunk.
    Null and duplicate ids pass through.
    """
    return map_texts(
        docs,
        lambda texts: to_prediction_columns(model.probabilities(texts)),
        SCORES_SCHEMA,
        text,
        keep,
    )
