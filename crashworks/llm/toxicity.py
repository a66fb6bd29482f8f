"""A toxicity classifier: a linear model on character n-grams scaled by naive Bayes log-count ratios.

Follows Wang and Manning, "Baselines and Bigrams" (2012), with logistic loss. The ratios are computed over all
labelled documents. Each is shrunk towards zero by a multiple of its standard error, so n-grams that correlate
with a class by chance do not distort the fit, and the feature vectors stay sparse.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crashworks.llm.alphabets import unicode_alphabet
from crashworks.llm.arrays import (
    HASH_BASE,
    hash_to_bucket,
    distinct,
    is_run_start,
    sigmoid,
)
from crashworks.llm.labels import (
    SCORES_SCHEMA,
    sample_labels,
    to_prediction_columns,
    with_labels,
)
from crashworks.llm.tasks import (
    Columns,
    count_features,
    map_batches,
    map_texts,
    text_slices,
    utf8,
)
from crashworks.llm.texts import Texts
from crashworks.storage.scratch import ScratchTable

SHORTEST, LONGEST = 3, 7

_BUCKET_BITS = 21
_BUCKETS = 1 << _BUCKET_BITS
# Each task returns a dense gradient per iteration, so its partition should be much larger than that gradient.
_VALUES_PER_TASK = 8_000_000
_VARIANCE_PADDING_VALUE = 1e6
# Treated as word characters because they replace letters in obfuscated insults.
_LEETSPEAK_CHARS = "0123456789*@$"


class ToxicityModel(NamedTuple):
    """A fitted model. ``weights`` is coefficient times log-count ratio per bucket; ``spelling`` normalises code points."""

    weights: np.ndarray
    intercept: float
    spelling: np.ndarray


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 20_000,
    significance: float = 2.1,
    regularisation: float = 1e-5,
    text: str = "text",
) -> ToxicityModel:
    """Fit the model to the documents that have ``binary_labels``.

    The ratios use every labelled row, including duplicates, and are shrunk by ``significance`` standard errors.
    The coefficients are fitted on the cluster to at most ``max_rows`` labelled ids, sampled by hash.
    Class weights are balanced, so the meaning of a score does not depend on how rare toxic labels are.
    Null text is treated as empty. Without both classes and an informative feature, the model gives a constant score.
    """
    spelling = unicode_alphabet().lower.copy()
    spelling[list(map(ord, _LEETSPEAK_CHARS))] = list(map(ord, _LEETSPEAK_CHARS))
    labelled = with_labels(docs, labels, text)
    counts = count_features(
        labelled,
        partial(_distinct_buckets_per_text, spelling),
        _BUCKETS,
        "text",
        F.col("label"),
    )
    ratios = log_count_ratios(
        *(counts.get(label, np.zeros(_BUCKETS)) for label in "10"), significance
    )
    active_buckets = np.flatnonzero(ratios)

    sample = with_labels(docs, sample_labels(labels, max_rows), text).select(
        "label", utf8("text")
    )
    schema = (
        StructType()
        .add("label", "integer")
        .add("size", "long")
        .add("features", VectorUDT())
    )
    vectors = map_batches(sample, partial(_to_sparse_vectors, spelling, ratios), schema)
    with ScratchTable(
        vectors, "vectors", toxic=F.count_if(F.col("label") == 1), values=F.sum("size")
    ) as training:
        num_toxic = training.metrics["toxic"]
        num_non_toxic = training.rows - training.metrics["toxic"]
        if not (num_toxic and num_non_toxic and len(active_buckets)):
            return ToxicityModel(
                np.zeros_like(ratios),
                float(np.log((num_toxic + 1) / (num_non_toxic + 2))),
                spelling,
            )
        weight = (
            F.when(F.col("label") == 1, 0.5 / num_toxic)
            .otherwise(0.5 / num_non_toxic)
            .alias("weight")
        )
        rows = training.frame.select("label", "features", weight).union(
            _variance_padding_row(docs.sparkSession, len(active_buckets))
        )
        regression = LogisticRegression(
            regParam=regularisation,
            standardization=False,
            maxIter=30,
            weightCol="weight",
        )
        lr_model = regression.fit(
            rows.coalesce(1 + training.metrics["values"] // _VALUES_PER_TASK)
        )
    ratios[active_buckets] *= lr_model.coefficients.toArray()
    return ToxicityModel(ratios, lr_model.intercept, spelling)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's toxicity probability as ``score``, and ``predicted``, which is 1 if the score is at least 0.5.

    The score depends only on the text, which is never truncated. Null or empty text is scored from the intercept
    alone, and rows with null or duplicate ids are preserved.
    """
    feature_mask = model.weights != 0

    def score_batch(texts: Texts) -> Columns:
        text_indices, buckets, values = _extract_features(
            model.spelling, feature_mask, texts
        )
        logits = (
            np.bincount(text_indices, values * model.weights[buckets], len(texts))
            + model.intercept
        )
        return to_prediction_columns(sigmoid(logits))

    return map_texts(docs, score_batch, SCORES_SCHEMA, text, keep)


def log_count_ratios(
    positive: np.ndarray, negative: np.ndarray, significance: float
) -> np.ndarray:
    """Compute the log ratio of each feature's relative frequency in the positive class to that in the negative class.

    Two pseudo-counts are split in proportion to the class totals, so an unseen feature gets zero.
    Each ratio is then soft-thresholded at ``significance`` standard errors.
    """
    if not (positive.any() and negative.any()):
        return np.zeros(len(positive), np.float32)
    share = float(positive.sum() / (positive.sum() + negative.sum()))
    positive = positive.astype(np.float32) + 2 * share
    negative = negative.astype(np.float32) + 2 * (1 - share)
    ratios = np.log(positive / negative * ((1 - share) / share))
    thresholds = significance * np.sqrt(1 / positive + 1 / negative)
    return ratios - np.clip(ratios, -thresholds, thresholds)


def _variance_padding_row(spark: SparkSession, num_features: int) -> DataFrame:
    """Build a row that adds one to the variance of every feature, with a weight that is negligible in the loss.

    MLlib always scales features by their standard deviation internally. For a rare or heavily shrunk feature that is
    so small that the penalty becomes ill-conditioned and the optimiser stalls far from the optimum.
    """
    features = array_to_vector(
        F.array_repeat(F.lit(_VARIANCE_PADDING_VALUE), num_features)
    )
    return spark.range(1, numPartitions=1).select(
        F.lit(1), features, F.lit(_VARIANCE_PADDING_VALUE**-2)
    )


def _hashed_ngrams(
    spelling: np.ndarray, texts: Texts
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text indices and hash buckets of the n-grams of each length, from words padded at both ends."""
    characters = texts.code_points()
    symbols = np.insert(
        spelling.take(characters.data, mode="clip"), characters.offsets, 0
    )
    text_indices = np.repeat(np.arange(len(texts)), characters.lengths + 1)
    is_word_char = symbols != 0
    hashes = (symbols[:-1] + np.uint64(1)) * HASH_BASE + symbols[1:]
    within_word = np.ones(len(symbols) - 1, bool)
    for length in range(3, LONGEST + 1):
        hashes = hashes[:-1] * HASH_BASE + symbols[length - 1 :]
        within_word = within_word[:-1] & is_word_char[length - 2 : -1]
        if length >= SHORTEST:
            starts = np.flatnonzero(within_word)
            yield text_indices[starts], hash_to_bucket(hashes[starts], _BUCKET_BITS)


def _distinct_buckets_per_text(spelling: np.ndarray, texts: Texts) -> np.ndarray:
    """Return the n-gram buckets, deduplicated within each text."""
    packed_keys = [
        text_indices << _BUCKET_BITS | buckets
        for text_indices, buckets in _hashed_ngrams(spelling, texts)
    ]
    return distinct(np.concatenate(packed_keys)) % _BUCKETS


def _extract_features(
    spelling: np.ndarray, feature_mask: np.ndarray, texts: Texts
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, bucket and value (square root of the count per 100 n-grams) of features in ``feature_mask``."""
    packed_keys = []
    ngram_counts = np.zeros(len(texts))
    for text_indices, buckets in _hashed_ngrams(spelling, texts):
        selected = np.flatnonzero(feature_mask[buckets])
        packed_keys.append(text_indices[selected] << _BUCKET_BITS | buckets[selected])
        ngram_counts += np.diff(
            np.searchsorted(text_indices, np.arange(len(texts) + 1))
        )
    sorted_keys = np.sort(np.concatenate(packed_keys))
    run_starts = np.flatnonzero(is_run_start(sorted_keys))
    text_indices, buckets = np.divmod(sorted_keys[run_starts], _BUCKETS)
    return (
        text_indices,
        buckets,
        np.sqrt(
            100
            * np.diff(run_starts, append=len(sorted_keys))
            / ngram_counts[text_indices]
        ),
    )


def _to_sparse_vectors(
    spelling: np.ndarray, ratios: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield sparse MLlib vectors of the scaled features, with one dimension per non-zero ratio."""
    feature_mask = ratios != 0
    active_buckets = np.flatnonzero(ratios)
    for rows, texts in text_slices(batches):
        text_indices, buckets, values = _extract_features(spelling, feature_mask, texts)
        offsets = pa.array(
            np.searchsorted(text_indices, np.arange(len(texts) + 1)), pa.int32()
        )
        vector_fields = {
            "type": np.zeros(len(texts), np.int8),
            "size": np.full(len(texts), len(active_buckets)),
            "indices": pa.ListArray.from_arrays(
                offsets, np.searchsorted(active_buckets, buckets)
            ),
            "values": pa.ListArray.from_arrays(offsets, values * ratios[buckets]),
        }
        features = pa.StructArray.from_arrays(
            list(vector_fields.values()), list(vector_fields)
        )
        yield {"label": rows["label"], "size": np.diff(offsets), "features": features}
