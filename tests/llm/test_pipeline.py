"""Tests for the corpus pipeline, using synthetic documents that exercise every stage."""

from pyspark.sql import functions as F

import corpus_pipeline
from crashworks.llm.tables import DOCUMENT_COLUMNS
from tests.llm.support import to_multiset, random_text, with_conflicting_columns
from tests.support import frame

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEMS_SCHEMA = "item_id long, text string"


def make_document(doc_id, text, lang="aa", source="web"):
    return doc_id, text, lang, source, None if text is None else len(text)


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    original = random_text("original", 3_000)
    passage = random_text("passage", 60)
    question = random_text("question", 12)
    frame(spark, ITEMS_SCHEMA, [(1, question)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    clean = [
        make_document(1, original),
        make_document(2, f"{random_text(2, 200)}({passage})"),
        make_document(3, random_text(3, 50_000), None, None),
        make_document(None, random_text(4, 50)),
    ]
    unknown_lang = [
        make_document(10, None),
        make_document(11, ""),
        make_document(12, "1 2 3"),
        make_document(13, "数据 处理", None),
    ]
    duplicates = [
        clean[0],
        make_document(20, original),
        make_document(21, original + " appended"),
    ]
    substring_duplicates = [
        make_document(30, f"{random_text(30, 200)}[{passage}]"),
        make_document(31, original[:400]),
    ]
    contaminated = [
        make_document(40, f"{random_text(40, 80)}: {question}?"),
        make_document(41, question.replace(" ", "\n")),
    ]
    deduplicated = make_document(30, f"{random_text(30, 200)}[]")
    decontaminated = make_document(40, f"{random_text(40, 80)}: ?")
    snapshots = [
        clean + unknown_lang + duplicates + substring_duplicates + contaminated,
        clean + duplicates + substring_duplicates + contaminated,
        clean + substring_duplicates + contaminated,
        [*clean, deduplicated, *contaminated],
        [*clean, deduplicated, decontaminated],
    ]

    def run_stage(stage, records):
        docs = with_conflicting_columns(
            frame(spark, DOCS_SCHEMA, records),
            "score",
            "kept",
            "remainder",
            "first",
            "length",
        )
        return stage(spark, docs, str(tmp_path))

    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for (name, stage), before, after in zip(filter_stages, snapshots, snapshots[1:]):
        result = run_stage(stage, before)
        assert tuple(result.columns) == DOCUMENT_COLUMNS
        assert result.dtypes == frame(spark, DOCS_SCHEMA, []).dtypes
        assert to_multiset(result) == to_multiset(after), name
    packed = (
        run_stage(pack_stage, snapshots[-1])
        .groupBy("doc_id")
        .agg(F.sum("length") == F.max("doc_tokens"))
    )
    assert to_multiset(packed) == to_multiset([(row[0], True) for row in snapshots[-1]])


def test_corpus_without_language_labels_keeps_alphabetic_text(spark):
    docs = frame(
        spark,
        DOCS_SCHEMA,
        [
            make_document(1, "text", None),
            make_document(2, "1 2", None),
            make_document(3, None, None),
        ],
    )
    assert corpus_pipeline.keep_known_languages(spark, docs, "").collect() == [
        make_document(1, "text", None)
    ]


def test_empty_tables_produce_no_sequences(spark, tmp_path):
    frame(spark, DOCS_SCHEMA, []).write.parquet(str(tmp_path / "documents.parquet"))
    frame(spark, ITEMS_SCHEMA, []).write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
