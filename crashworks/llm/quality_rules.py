"""Quality rules based on exact text statistics and a likelihood ratio between trusted text and the raw corpus.

Unigrams and bigrams are hashed into buckets. One multinomial is fitted to the trusted documents and another
to all documents (Xie et al., "Data Selection for Language Models via Importance Resampling", 2023).
A document's score is its mean log-likelihood ratio per n-gram. A fixed threshold keeps filtering deterministic.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashworks.llm.arrays import (
    SubstringHashes,
    binary_array,
    hash_to_bucket,
    covered,
    distinct,
    mix64,
    value_ids,
)
from crashworks.llm.tasks import Columns, count_features, map_texts
from crashworks.llm.texts import Spans, Texts

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
# Tokens are runs of letters and digits (1) or of punctuation (2). Non-ASCII bytes count as letters.
_TOKEN_KIND = np.array(
    [
        (
            0
            if bytes([byte]).isspace()
            else 1 if byte > 127 or bytes([byte]).isalnum() else 2
        )
        for byte in range(256)
    ],
    np.uint8,
)
_RESULT_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, log_ratio double"""


def fit_log_ratios(
    corpus: DataFrame, trusted: Column, *, text: str = "text", bucket_bits: int = 13
) -> np.ndarray:
    """Return the log ratio of each bucket's probability in the ``trusted`` rows to that in the whole corpus.

    Both multinomials are fitted in one pass over all rows, including duplicates; a null condition counts as false.
    The trusted distribution is smoothed towards the raw one, so all log ratios are zero without trusted rows.
    Using many more buckets overfits a small trusted set, causing other high-quality text to score poorly.
    """
    num_buckets = 1 << bucket_bits
    group = F.when(trusted, "trusted").otherwise("other")
    counts = count_features(
        corpus,
        lambda texts: _hashed_ngrams(texts, bucket_bits)[0],
        num_buckets,
        text,
        group,
    )
    trusted_counts = counts.get("trusted", np.zeros(num_buckets))
    raw_counts = trusted_counts + counts.get("other", 0) + 1
    raw_probs = raw_counts / raw_counts.sum()
    return np.log(
        (trusted_counts / raw_probs + num_buckets)
        / (trusted_counts.sum() + num_buckets)
    )


def apply_quality_rules(
    docs: DataFrame,
    log_ratios: np.ndarray,
    *,
    threshold: float = -0.2,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Compute quality metrics and pass/fail flags for each row. Words are separated by ASCII whitespace.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters in ``SYMBOLS``).
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by any five-word window that occurs more than once in the text.
    - ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat_percent`` of them repeated.
    - ``log_ratio``: the mean of ``log_ratios`` over the text's n-grams. Text similar to the trusted rows scores
      around or above zero; the default threshold allows for noise in short texts.
    - ``kept``: the base rules pass and ``log_ratio`` is at least ``threshold``.

    Null or empty texts get zero for all metrics and fail the base rules. Rows are processed independently,
    so null and duplicate ids pass through.
    """
    evaluate_fn = partial(
        _evaluate_quality, log_ratios, threshold, min_words, max_repeat_percent
    )
    return map_texts(docs, evaluate_fn, _RESULT_SCHEMA, text, keep)


def _evaluate_quality(
    log_ratios: np.ndarray,
    threshold: float,
    min_words: int,
    max_repeat_percent: int,
    texts: Texts,
) -> Columns:
    non_whitespace = texts.visible()
    words, word_values = texts.words(non_whitespace)
    n_words = words.per_text
    n_repeat_words = _count_repeated_words(Texts(value_ids(word_values), words.bounds))
    base_failed = (n_words < min_words) | (
        100 * n_repeat_words > max_repeat_percent * n_words
    )

    buckets, doc_indices = _hashed_ngrams(texts, len(log_ratios).bit_length() - 1)
    ngram_counts = np.bincount(doc_indices, minlength=len(texts))
    log_ratio = np.bincount(doc_indices, log_ratios[buckets], len(texts)) / np.maximum(
        ngram_counts, 1
    )
    return {
        "n_words": n_words,
        "word_chars": texts.lengths
        - texts.count(~non_whitespace | (texts.data >> 6 == 0b10)),
        "n_symbols": texts.count(_IS_SYMBOL[texts.data]),
        "n_dup_lines": _count_duplicate_lines(texts, words),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & (log_ratio >= threshold),
        "log_ratio": log_ratio,
    }


def _hashed_ngrams(texts: Texts, bucket_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and document index of each unigram and bigram."""
    tokens = texts.runs(_TOKEN_KIND[texts.data])
    hashes = mix64(SubstringHashes(texts.data).between(tokens.starts, tokens.ends))
    doc_indices = tokens.owners
    same_doc = doc_indices[1:] == doc_indices[:-1]
    bigrams = (mix64(hashes[:-1]) + hashes[1:])[same_doc]
    return hash_to_bucket(
        np.concatenate([hashes, bigrams]), bucket_bits
    ), np.concatenate([doc_indices, doc_indices[1:][same_doc]])


def _count_duplicate_lines(texts: Texts, words: Spans) -> np.ndarray:
    lines, line_values = texts.words(texts.data != ord("\n"))
    has_words = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    doc_indices = lines.owners[has_words]
    unique_line_docs = (
        distinct(doc_indices << 32 | value_ids(line_values)[has_words]) >> 32
    )
    return np.bincount(doc_indices, minlength=len(texts)) - np.bincount(
        unique_line_docs, minlength=len(texts)
    )


def _count_repeated_words(word_ids: Texts) -> np.ndarray:
    starts = np.flatnonzero(word_ids.fits(REPEAT_WINDOW))
    key_parts = [
        word_ids.text_at(starts),
        *(word_ids.data[starts + offset] for offset in range(REPEAT_WINDOW)),
    ]
    window_keys = np.stack(key_parts, axis=1, dtype=np.int32)
    window_ids = value_ids(
        binary_array(window_keys, np.arange(len(window_keys) + 1) * len(key_parts))
    )
    repeat_starts = starts[np.bincount(window_ids)[window_ids] > 1]
    return word_ids.count(
        covered(len(word_ids.data), repeat_starts, repeat_starts + REPEAT_WINDOW)
    )
