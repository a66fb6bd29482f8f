"""Build training sequences from raw documents: filter by language, deduplicate, decontaminate, then pack.

Each stage takes the session, the previous stage's output and the table directory. All stages but the last return
the ``documents`` columns and drop any others. The first stage filters out null or empty text, and the second
removes duplicate rows. Nulls in other columns pass through, and empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashworks.llm.decontamination import find_contamination
from crashworks.llm.language_id import (
    UNDETERMINED,
    fit_language_model,
    identify_languages,
)
from crashworks.llm.packing import tokenize_and_split, assign_sequence_ids
from crashworks.llm.queries import tokenizer_file
from crashworks.llm.simhash import drop_near_duplicates
from crashworks.llm.suffix_dedup import remove_duplicate_substrings
from crashworks.llm.tables import DOCUMENT_COLUMNS, read_table
from crashworks.storage.scratch import ScratchTable

# Low enough to accept a document that is split evenly between two languages.
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labeled rows and drop documents that match none of its languages.

    If no row has a language label, classification is skipped and only documents with no letters are dropped.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}")).select(*DOCUMENT_COLUMNS)
    predictions = identify_languages(docs, model, keep=DOCUMENT_COLUMNS)
    is_known_language = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return predictions.filter(is_known_language).select(*DOCUMENT_COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also appear in a document with a smaller id."""
    deduplicated = remove_duplicate_substrings(
        docs, whole_characters=True, keep=DOCUMENT_COLUMNS
    )
    return _apply_trimmed_text(
        deduplicated, F.when(F.col("n_removed") > 0, F.col("kept").cast("string"))
    )


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that overlap with the ``benchmark`` table."""
    contamination = find_contamination(
        docs, read_table(spark, sf_dir, "benchmark"), keep=DOCUMENT_COLUMNS
    )
    return _apply_trimmed_text(contamination, F.col("remainder"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into sequences of power-of-two lengths, each with its token ids and a checksum."""
    return assign_sequence_ids(tokenize_and_split(docs, tokenizer_file())).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", cut_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in shared storage for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    current_table = None
    for name, stage in STAGES:
        previous_table = current_table
        current_table = ScratchTable(stage(spark, docs, sf_dir), name)
        docs = current_table.frame
        if previous_table:
            previous_table.discard()
    return docs


def _apply_trimmed_text(docs: DataFrame, trimmed_text: Column) -> DataFrame:
    """Replace the text where ``trimmed_text`` is not null, dropping documents that trimming left blank."""
    updates = {
        "text": F.coalesce(trimmed_text, "text"),
        "n_chars": F.coalesce(F.length(trimmed_text), "n_chars"),
    }
    non_blank_docs = docs.filter(trimmed_text.isNull() | trimmed_text.rlike(r"\S"))
    return non_blank_docs.withColumns(updates).select(*DOCUMENT_COLUMNS)
