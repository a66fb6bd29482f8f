"""Tests for the quality rules: exact text statistics and the log-likelihood ratio."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashworks.llm.quality_rules import apply_quality_rules, fit_log_ratios
from crashworks.llm.queries import quality_verdicts
from crashworks.llm.tables import read_table
from tests.llm.support import (
    to_multiset,
    documents,
    edge_case_documents,
    random_text,
    with_conflicting_columns,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_statistics(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_statistics_match_reference_on_edge_cases(spark):
    records = [
        *edge_case_documents(),
        (10, "a b\n \na b\n \na b\r\n\n\na b"),
        (11, "x " * 6 + "<#> 100% $5 | & *"),
        (12, "a b c d e " * 2 + random_text(12, 40)),
        (13, "a b c d e " * 2 + random_text(13, 39)),
        (14, random_text(14, 9)),
        (15, random_text(14, 10)),
    ]
    docs = with_conflicting_columns(
        documents(spark, records), "n_words", "KEPT", "group"
    )
    result = apply_quality_rules(
        docs, fit_log_ratios(docs, F.lit(None).cast("boolean")), keep=["doc_id", "KEPT"]
    )
    expected_stats = [
        (doc_id, *reference_statistics(text or "")) for doc_id, text in records
    ]
    assert to_multiset(result) == to_multiset(
        [(*row, not row[-1], 0.0) for row in expected_stats]
    )


def test_log_ratio_matches_multinomial_log_likelihood_ratio(spark):
    docs = documents(
        spark,
        [(1, "good " * 40_000), (2, "junk " * 120_000), (3, "good"), (4, "good " * 50)],
    )
    ratios = fit_log_ratios(docs, F.col("doc_id") == 1, bucket_bits=8)
    scores = dict(
        apply_quality_rules(docs, ratios).select("doc_id", "log_ratio").collect()
    )
    assert [scores[1], scores[3], scores[4]] == pytest.approx([np.log(4)] * 3, abs=0.01)
    assert scores[2] < -5
    assert np.array_equal(
        ratios, fit_log_ratios(docs.repartition(3), F.col("doc_id") == 1, bucket_bits=8)
    )


def test_drops_junk_and_keeps_clean_unlabelled_documents(spark, larger_tables):
    docs, labels = (
        read_table(spark, larger_tables, name) for name in ("documents", "labels")
    )
    unlabelled = docs.join(labels, "doc_id", "left_anti").withColumn(
        "junk", F.col("text").rlike(r"\$\$\$|!!| \| ")
    )
    verdicts = (
        quality_verdicts(spark, larger_tables)
        .filter(~F.col("base_failed"))
        .join(unlabelled, "doc_id")
    )
    keep_rates = dict(
        verdicts.groupBy("junk").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rates[False] > 0.99 and keep_rates[True] < 0.05


def test_empty_table(spark):
    docs = documents(spark, [])
    assert apply_quality_rules(docs, fit_log_ratios(docs, F.lit(True))).collect() == []
