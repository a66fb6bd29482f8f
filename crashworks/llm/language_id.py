"""Span-level language identification for multilingual text.

Candidate languages for a word are limited to those that use its script. Each candidate is scored with naive
Bayes over character bigrams, character trigrams and the whole word. Viterbi decoding then labels the words
with a penalty for each language switch, so a quoted sentence starts a new span but a loanword does not.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from crashworks.llm.alphabets import NUM_SCRIPTS, Alphabet, unicode_alphabet
from crashworks.llm.arrays import (
    SubstringHashes,
    hash_to_bucket,
    list_array,
    mix64,
    lengths_to_offsets,
)
from crashworks.llm.tasks import Columns, column, count_features, map_texts
from crashworks.llm.texts import Spans, Texts
from crashworks.llm.viterbi import viterbi_decode

UNDETERMINED = "und"
# Each language takes half a megabyte in a feature-counting task, and a quarter of that in the model.
MAX_LANGUAGES = 256

_BUCKET_BITS = 16
_BUCKETS = 1 << _BUCKET_BITS
# Minimum fraction of a language's words that must be in a script for the language to count as using it.
_SCRIPT_SHARE = 0.02
# Smooth each language towards the average of all languages to bound the penalty for an unseen feature.
_BACKGROUND_SHARE = 0.02
# Fixed-point units per nat. Integer scores make decoding exact.
_SCORE_SCALE = 64
_EXCLUDED_SCORE = -(1 << 24)
_RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<start: long, end: long, lang: string>>"


class LanguageModel(NamedTuple):
    """Per-language feature bucket weights and a mask of the scripts each language uses."""

    languages: list[str]
    weights: np.ndarray
    writes: np.ndarray
    alphabet: Alphabet


def fit_language_model(
    docs: DataFrame, *, text: str = "text", lang: str = "lang"
) -> LanguageModel:
    """Fit a model from the feature and script counts of all labelled rows, including duplicates.

    Languages with no words are skipped. Raises ``ValueError`` for more than ``MAX_LANGUAGES`` distinct labels.
    """
    if (
        docs.select(column(lang)).dropna().distinct().limit(MAX_LANGUAGES + 1).count()
        > MAX_LANGUAGES
    ):
        raise ValueError(
            f"The column {lang} has more than {MAX_LANGUAGES} different values."
        )
    alphabet = unicode_alphabet()

    def extract_features(texts: Texts) -> np.ndarray:
        _, scripts, buckets = _words(texts.code_points(), alphabet)
        return np.concatenate([*buckets, scripts.astype(np.int64) + _BUCKETS])

    counts_by_lang = count_features(
        docs, extract_features, _BUCKETS + NUM_SCRIPTS, text, column(lang)
    )
    languages = [name for name, counts in counts_by_lang.items() if counts.any()]
    count_matrix = np.array([counts_by_lang[name] for name in languages]).reshape(
        -1, _BUCKETS + NUM_SCRIPTS
    )
    counts = count_matrix[:, :_BUCKETS]
    script_counts = count_matrix[:, _BUCKETS:]
    probs = counts / counts.sum(axis=1, keepdims=True)
    lift = np.divide(
        len(languages) * probs,
        probs.sum(axis=0),
        out=np.ones_like(probs),
        where=counts.any(axis=0),
    )
    # Each letter contributes both a bigram and a trigram, so halve the weights to avoid double counting.
    weights = (
        np.log(_BACKGROUND_SHARE + (1 - _BACKGROUND_SHARE) * lift) * _SCORE_SCALE / 2
    )
    uses_script = script_counts >= _SCRIPT_SHARE * script_counts.sum(
        axis=1, keepdims=True
    )
    return LanguageModel(
        languages, weights.round().astype(np.int16), uses_script, alphabet
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    switch_penalty: float = 15.0,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Predict each row's language from its text alone. ``switch_penalty`` is the cost of a language switch, in nats.

    - ``spans``: single-language spans, from first to last word, as code point offsets.
    - ``lang_pred``: the language with the most letters, with ties broken alphabetically.
    - ``score``: that language's fraction of all letters, times the probability that its spans are in that language.

    Null texts and texts without letters return ``und`` with score 0, as do all texts if the model has no languages.
    Words in unsupported scripts are not assigned a language; a text with only such words gets score 0.
    Rows are processed independently, so null and duplicate ids pass through.
    """
    if not model.languages:
        empty_params = np.zeros((1, _BUCKETS), np.int16), np.zeros(
            (1, NUM_SCRIPTS), bool
        )
        model = LanguageModel([UNDETERMINED], *empty_params, model.alphabet)
    return map_texts(
        docs,
        partial(_identify_batch, model, round(switch_penalty * _SCORE_SCALE)),
        _RESULT_SCHEMA,
        text,
        keep,
    )


def _words(
    characters: Texts, alphabet: Alphabet
) -> tuple[Spans, np.ndarray, list[np.ndarray]]:
    """Return single-script word spans, their scripts, and the hash buckets of all bigrams, trigrams and words."""
    script = alphabet.script.take(characters.data, mode="clip")
    words = characters.runs(script)
    letters = alphabet.lower.take(characters.data.compress(script)).astype(np.uint64)
    offsets = lengths_to_offsets(words.lengths)
    prev_letters = np.roll(letters, 1)
    next_letters = np.roll(letters, -1)
    prev_letters[offsets[:-1]] = next_letters[offsets[1:] - 1] = ord(" ")
    bigrams = prev_letters << 21 | letters
    word_hashes = mix64(SubstringHashes(letters).between(offsets[:-1], offsets[1:]))
    buckets = [
        hash_to_bucket(hashes, _BUCKET_BITS)
        for hashes in (bigrams, bigrams << 21 | next_letters, word_hashes)
    ]
    return words, script[words.starts], buckets


def _word_scores(
    model: LanguageModel, words: Spans, scripts: np.ndarray, buckets: list[np.ndarray]
) -> np.ndarray:
    """Return scores by language and word, with ``_EXCLUDED_SCORE`` where a language does not use the word's script."""
    bigrams, trigrams, word_buckets = buckets
    offsets = lengths_to_offsets(words.lengths)
    scores = [
        np.diff(lengths_to_offsets(row[bigrams] + row[trigrams])[offsets])
        + row[word_buckets]
        for row in model.weights
    ]
    clipped_scores = np.clip(
        scores, _EXCLUDED_SCORE // 2, -_EXCLUDED_SCORE // 2
    ).astype(np.int32)
    return np.where(model.writes[:, scripts], clipped_scores, _EXCLUDED_SCORE)


def _identify_batch(model: LanguageModel, penalty: int, texts: Texts) -> Columns:
    characters = texts.code_points()
    num_langs = len(model.languages)
    all_words, scripts, buckets = _words(characters, model.alphabet)
    supported = np.flatnonzero(model.writes.any(axis=0)[scripts])
    scores = _word_scores(model, all_words, scripts, buckets)[:, supported]
    words = Spans(
        all_words.starts[supported],
        all_words.ends[supported],
        np.searchsorted(supported, all_words.bounds),
    )
    labels = viterbi_decode(scores, words.bounds, penalty)
    doc_indices = words.owners

    letter_counts = np.bincount(
        doc_indices * num_langs + labels, words.lengths, len(texts) * num_langs
    ).reshape(-1, num_langs)
    predictions = letter_counts.argmax(axis=1)
    letter_fraction = letter_counts.max(axis=1) / np.maximum(
        np.bincount(all_words.owners, all_words.lengths, len(texts)), 1
    )
    logits = (
        np.array(
            [
                np.bincount(doc_indices, row, len(texts))
                for row in scores * (labels == predictions[doc_indices])
            ]
        )
        / _SCORE_SCALE
    )
    confidence = np.exp(
        logits[predictions, np.arange(len(texts))] - np.logaddexp.reduce(logits, axis=0)
    )
    has_letters = (
        characters.count(model.alphabet.is_letter.take(characters.data, mode="clip"))
        > 0
    )

    lang_names = pa.array([*model.languages, UNDETERMINED])
    runs = Texts(labels, words.bounds).runs(labels + 1)
    doc_offsets = characters.offsets[runs.owners]
    starts = words.starts[runs.starts] - doc_offsets
    ends = words.ends[runs.ends - 1] - doc_offsets
    return {
        "lang_pred": lang_names.take(np.where(has_letters, predictions, num_langs)),
        "score": letter_fraction * confidence * has_letters,
        "spans": list_array(
            runs.bounds,
            start=starts,
            end=ends,
            lang=lang_names.take(labels[runs.starts]),
        ),
    }
