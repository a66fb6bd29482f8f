"""Tests for the quality and toxicity classifiers: held-out accuracy and edge cases. Texts with marker words are synthetic."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashworks.llm import labels as labelling
from crashworks.llm.labels import binary_labels, sample_labels, with_labels
from crashworks.llm.quality_classifier import fit_quality_model, score_quality
from crashworks.llm.queries import quality_scores, toxicity_scores
from crashworks.llm.tables import read_table
from crashworks.llm.toxicity import fit_toxicity_model, log_count_ratios, score_toxicity
from tests.llm.support import (
    to_multiset,
    documents,
    edge_case_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import frame

LABELS_SCHEMA = "doc_id long, label int"
CLASSIFIERS = [(fit_quality_model, score_quality), (fit_toxicity_model, score_toxicity)]


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold", "least_recall"),
    [(quality_scores, "quality", 3, 1, 0.85), (toxicity_scores, "toxic", 5, 0, 0.6)],
)
def test_held_out_recall_without_label_leakage(
    spark, larger_tables, query, label, folds, fold, least_recall
):
    docs, labels = (
        read_table(spark, larger_tables, name) for name in ("documents", "labels")
    )
    scores = {row.doc_id: row for row in query(spark, larger_tables).collect()}
    held_out_ids = [
        doc_id for doc_id in scores if zlib.crc32(str(doc_id).encode()) % folds == fold
    ]
    assert held_out_ids == [doc_id for doc_id, row in scores.items() if row.held_out]
    true_labels = dict(labels.select("doc_id", label).collect())
    for value in (0, 1):
        is_correct = [
            scores[doc_id].predicted == value
            for doc_id in held_out_ids
            if true_labels.get(doc_id) == value
        ]
        assert np.mean(is_correct) >= least_recall

    flipped_labels = labels.withColumn(
        label,
        F.when(F.col("doc_id").isin(held_out_ids), 1 - F.col(label)).otherwise(
            F.col(label)
        ),
    )
    rescored = query(
        spark, {"documents": docs.drop("lang", "source"), "labels": flipped_labels}
    ).collect()
    assert [row.score for row in rescored] == pytest.approx(
        [scores[row.doc_id].score for row in rescored], abs=1e-6
    )


@pytest.mark.parametrize(("fit", "score"), CLASSIFIERS)
def test_scoring_handles_edge_cases_and_does_not_truncate_text(spark, fit, score):
    train_records = [
        (100 + i, random_text(i, 15) + " zyzzyva" * 12 * (i % 2)) for i in range(80)
    ]
    neutral_text = random_text("plain", 300)
    test_records = [
        (90, neutral_text + " " + random_text("end", 300)),
        (91, neutral_text + " zyzzyva" * 300),
    ]
    records = [*edge_case_documents(), *train_records, *test_records]
    labels = [
        (1, 0),
        (2, 0),
        (6, 0),
        (None, 1),
        (7, None),
        *[(doc_id, doc_id % 2) for doc_id, _ in train_records],
    ]
    docs = with_conflicting_columns(
        documents(spark, records), "label", "score", "predicted", "features"
    )
    result = score(
        docs, fit(docs, binary_labels(frame(spark, LABELS_SCHEMA, labels), "label"))
    ).collect()

    assert to_multiset([row[:1] for row in result]) == to_multiset(
        [row[:1] for row in records]
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in result
    )
    scores = {row.doc_id: row.score for row in result}
    assert scores[1] == pytest.approx(scores[2])
    assert scores[90] < 0.5 < scores[91]


@pytest.mark.parametrize(("fit", "score"), CLASSIFIERS)
def test_empty_tables(spark, fit, score):
    model = fit(documents(spark, []), frame(spark, LABELS_SCHEMA, []))
    assert score(documents(spark, []), model).collect() == []
    assert (
        len(
            {
                row.score
                for row in score(
                    documents(spark, [(1, None), (2, "a text")]), model
                ).collect()
            }
        )
        == 1
    )


def test_detects_single_marker_word_despite_class_imbalance(spark):
    records = [
        (doc_id, random_text(doc_id, 120) + " zyzzyva" * (doc_id % 40 == 0))
        for doc_id in range(1_200)
    ]
    labels = frame(
        spark, LABELS_SCHEMA, [(doc_id, int(doc_id % 40 == 0)) for doc_id in range(800)]
    )
    model = fit_toxicity_model(documents(spark, records), labels)
    flagged = score_toxicity(documents(spark, records[800:]), model).filter(
        "predicted = 1"
    )
    assert sorted(row.doc_id for row in flagged.collect()) == list(
        range(800, 1_200, 40)
    )


def test_log_count_ratios_are_zero_when_not_significant():
    ratios = log_count_ratios(
        np.array([399, 2, 0, 599]), np.array([99, 0, 0, 901]), significance=2.5
    )
    pos_ratio = np.log(4) - 2.5 * np.sqrt(1 / 400 + 1 / 100)
    neg_ratio = np.log(600 / 902) + 2.5 * np.sqrt(1 / 600 + 1 / 902)
    assert ratios == pytest.approx([pos_ratio, 0, 0, neg_ratio])


@pytest.mark.parametrize("broadcast_labels", [0, 100])
def test_labels_are_cleaned_and_joined(spark, monkeypatch, broadcast_labels):
    monkeypatch.setattr(labelling, "BROADCAST_LABELS", broadcast_labels)
    labels = frame(
        spark,
        LABELS_SCHEMA,
        [(1, 0), (1, 1), (2, 0), (2, 0), (3, 5), (4, None), (None, 1)],
    )
    docs = documents(spark, [(1, "a"), (2, "b"), (3, "c"), (None, "d")])
    assert to_multiset(
        with_labels(docs, binary_labels(labels, "label"))
    ) == to_multiset([(1, "a", 1), (2, "b", 0)])


def test_training_sample_is_bounded_and_keeps_minority_class(spark):
    labels = frame(
        spark, LABELS_SCHEMA, [(doc_id, int(doc_id < 3)) for doc_id in range(500)]
    )
    assert dict(sample_labels(labels, 20).groupBy("label").count().collect()) == {
        0: 10,
        1: 3,
    }
