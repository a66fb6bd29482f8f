"""Queries that run each operator on its full input table with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashworks.llm.decontamination import find_contamination
from crashworks.llm.labels import binary_labels, with_labels
from crashworks.llm.language_id import fit_language_model, identify_languages
from crashworks.llm.packing import tokenize_and_split, assign_sequence_ids
from crashworks.llm.quality_classifier import fit_quality_model, score_quality
from crashworks.llm.quality_rules import apply_quality_rules, fit_log_ratios
from crashworks.llm.simhash import near_duplicate_groups
from crashworks.llm.suffix_dedup import remove_duplicate_substrings
from crashworks.llm.tables import read_table
from crashworks.llm.toxicity import fit_toxicity_model, score_toxicity
from crashworks.llm.url_filter import ALLOW, BLOCK, filter_urls
from crashworks.llm.warc import (
    normalise_archives,
    read_records,
    resolve_revisits,
    write_pages,
)
from crashworks.llm.warc_files import CorruptArchiveError
from crashworks.sources.tables import Source
from crashworks.storage.scratch import new_scratch_path

TOKENIZER = "byte_bpe_50k.json"
# URL filter rules for the crawl, as (host, path, verdict).
URL_RULES = [
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
]


def quality_verdicts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's quality statistics and verdict, using positive labels as the target distribution."""
    docs = read_table(spark, source, "documents")
    labels = binary_labels(read_table(spark, source, "labels"), "quality")
    return apply_quality_rules(
        docs, fit_log_ratios(with_labels(docs, labels, how="left"), F.col("label") == 1)
    )


def packed_sequences(
    spark: SparkSession, source: Source, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    chunks = tokenize_and_split(
        read_table(spark, source, "documents"), tokenizer_file(tokenizer_dir)
    )
    return assign_sequence_ids(
        chunks.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def url_verdicts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the allow/block verdict and the matching rule for each page's URL."""
    rules = spark.range(0, 1, 1, 1).select(
        F.inline(F.array(*[F.struct(*map(F.lit, rule)) for rule in URL_RULES]))
    )
    return filter_urls(
        read_table(spark, source, "pages"), rules.toDF("host", "path", "verdict")
    )


def near_duplicates(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, source, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_passages(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's substring deduplication statistics and a SHA-256 digest of the remaining text."""
    deduplicated = remove_duplicate_substrings(read_table(spark, source, "documents"))
    n_spans = F.size("spans").cast("long")
    digest = F.sha2("kept", 256)
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans.alias("n_spans"),
        digest.alias("kept_sha256"),
    )


def archived_pages(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Write all pages as WARC files under ``output``, then read each page's record back from the indexed files."""
    output_dir = output or new_scratch_path(spark, "warc")
    write_pages(read_table(spark, source, "pages"), f"{output_dir}/streams")
    if (
        corrupt := normalise_archives(
            spark, f"{output_dir}/streams", f"{output_dir}/indexed"
        )
        .dropna(subset="error")
        .first()
    ):
        raise CorruptArchiveError(f"{corrupt.source}: {corrupt.error}")
    payload_columns = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha2("payload", 256),
    }
    records = read_records(spark, f"{output_dir}/indexed").withColumns(payload_columns)
    metadata = records.select(
        "page_id", "record_type", "record_id", "original_id", *payload_columns
    )
    return resolve_revisits(metadata, list(payload_columns)).select(
        "page_id", *payload_columns, "record_type", "refers_to"
    )


def benchmark_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's count of words that overlap benchmark passages and a digest of the matched item ids."""
    contamination = find_contamination(
        read_table(spark, source, "documents"), read_table(spark, source, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score each document's quality, holding out the labels of a third of the documents from training."""
    docs, labels = _split_holdout(spark, source, "quality", _in_fold(3, 1))
    return score_quality(
        docs, fit_quality_model(docs, labels), keep=["doc_id", "held_out"]
    )


def languages(spark: SparkSession, source: Source) -> DataFrame:
    """Identify each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, source, "documents").select(
        "doc_id", "text", "lang", _in_fold(4, 2).alias("held_out")
    )
    predictions = identify_languages(
        docs,
        fit_language_model(docs.filter(~F.col("held_out"))),
        keep=["doc_id", "held_out"],
    )
    return predictions.withColumn("n_spans", F.size("spans").cast("long")).drop("spans")


def toxicity_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score each document's toxicity, holding out the labels of a fifth of the documents from training."""
    docs, labels = _split_holdout(spark, source, "toxic", _in_fold(5, 0))
    return score_toxicity(
        docs, fit_toxicity_model(docs, labels), keep=["doc_id", "held_out"]
    )


def tokenizer_file(directory: str | None = None) -> str:
    """Return the production tokenizer's path in ``directory`` (any file system; default: local ``TOKENIZER_DIR``)."""
    return f"{directory or 'file://' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{TOKENIZER}"


def _split_holdout(
    spark: SparkSession, source: Source, label: str, held_out: Column
) -> tuple[DataFrame, DataFrame]:
    """Return all documents with a ``held_out`` flag, and the labels of the training split."""
    docs = read_table(spark, source, "documents").select(
        "doc_id", "text", held_out.alias("held_out")
    )
    return docs, binary_labels(
        read_table(spark, source, "labels").filter(~held_out), label
    )


def _in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns the row to ``fold``. Null ids belong to no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)
