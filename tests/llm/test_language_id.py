"""Tests for language identification. The toy languages are synthetic, with disjoint alphabets."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashworks.llm.language_id import (
    MAX_LANGUAGES,
    fit_language_model,
    identify_languages,
)
from crashworks.llm.queries import languages
from crashworks.llm.tables import read_table
from tests.llm.support import (
    to_multiset,
    documents,
    edge_case_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import frame

ALPHABETS = {"front": "abcdefgh", "back": "stuvwxyz", "cyrillic": "абвгдежз"}


@pytest.fixture(scope="module")
def model(spark):
    train_records = [
        (random_text(name, 2_000, letters), name) for name, letters in ALPHABETS.items()
    ]
    edge_cases = [(None, "front"), ("123", "wordless"), ("unlabelled", None)]
    return fit_language_model(
        with_conflicting_columns(
            frame(spark, "text string, lang string", train_records + edge_cases),
            "group",
        )
    )


def test_held_out_accuracy_without_label_leakage(spark, larger_tables):
    docs = read_table(spark, larger_tables, "documents")
    result = languages(spark, larger_tables).collect()
    true_labels = dict(docs.select("doc_id", "lang").collect())
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in result if row.held_out]
        )
        > 0.99
    )
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    mislabelled_docs = docs.withColumn(
        "lang", F.when(is_held_out, "other").otherwise(F.col("lang"))
    )
    assert to_multiset(
        languages(spark, {"documents": mislabelled_docs})
    ) == to_multiset(result)


def test_splits_mixed_language_text_into_spans(spark, model):
    front, back, cyrillic = (
        random_text(1, n_words, letters)
        for n_words, letters in zip((30, 10, 1), ALPHABETS.values())
    )
    mixed_text = f"«{front.upper()}», {cyrillic}: {back}!"
    loanword_text = f"{front} st {front}"
    mixed_row, loanword_row = sorted(
        identify_languages(
            documents(spark, [(1, mixed_text), (2, loanword_text)]), model
        ).collect()
    )
    spans = [(mixed_text[span.start : span.end], span.lang) for span in mixed_row.spans]
    assert spans == [(front.upper(), "front"), (cyrillic, "cyrillic"), (back, "back")]
    assert mixed_row.lang_pred == "front"
    assert mixed_row.score == pytest.approx(
        sum(map(str.isalpha, front)) / sum(map(str.isalpha, mixed_text))
    )
    assert loanword_row.spans == [(0, len(loanword_text), "front")]


def test_falls_back_to_script_for_unseen_letters(spark, model):
    result = (
        identify_languages(documents(spark, [(1, "эюя"), (2, "数据")]), model)
        .orderBy("doc_id")
        .collect()
    )
    assert result[0][1:3] == ("cyrillic", 1.0)
    assert result[1].lang_pred in ALPHABETS and result[1][2:] == (0.0, [])


def test_edge_cases(spark, model):
    records = [*edge_case_documents(), (20, "12 + 3 = 15 🙂"), (21, "\u0301")]
    result = identify_languages(
        with_conflicting_columns(documents(spark, records), "score", "spans"), model
    ).collect()
    has_letters = [
        (doc_id, any(map(str.isalpha, text or ""))) for doc_id, text in records
    ]
    assert to_multiset(
        [(row.doc_id, row.lang_pred in ALPHABETS) for row in result]
    ) == to_multiset(has_letters)
    assert all(
        0 <= row.score <= 1 if row.lang_pred in ALPHABETS else row[1:3] == ("und", 0)
        for row in result
    )


def test_empty_table_and_too_many_languages(spark):
    model = fit_language_model(frame(spark, "text string, lang string", []))
    assert identify_languages(documents(spark, []), model).collect() == []
    assert identify_languages(documents(spark, [(1, "word")]), model).collect() == [
        (1, "und", 0.0, [])
    ]
    with pytest.raises(ValueError, match="different values"):
        fit_language_model(spark.range(MAX_LANGUAGES + 1), text="id", lang="id")
