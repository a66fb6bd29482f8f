"""Tests for benchmark decontamination, compared with a brute-force n-gram lookup. Benchmark items are synthetic."""

import re
from collections import defaultdict

import pytest

from crashworks.llm.decontamination import find_contamination
from tests.llm.support import (
    to_multiset,
    documents,
    edge_case_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import executed_plan, frame

ITEMS_SCHEMA = "item_id long, text string"
WORD_PATTERN = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def reference_search(records, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = WORD_PATTERN.findall((text or "").encode().lower())
        for start in range(max(len(words) - 9, 1) if words else 0):
            ngram_index[tuple(words[start : start + 10])].add(item_id)
    result = []
    for doc_id, text in records:
        content = (text or "").encode()
        matches = list(WORD_PATTERN.finditer(content.lower()))
        words, overlap_mask, matched_ids = (
            [match[0] for match in matches],
            bytearray(len(matches)),
            set(),
        )
        for width in set(map(len, ngram_index)):
            for start in range(len(words) - width + 1):
                if ids := ngram_index.get(tuple(words[start : start + width])):
                    overlap_mask[start : start + width] = b"\1" * width
                    matched_ids |= ids
        spans = [
            (matches[run.start()].start(), matches[run.end() - 1].end())
            for run in re.finditer(b"\1+", overlap_mask)
        ]
        for start, end in reversed(spans):
            content = content[:start] + content[end:]
        item_ids = sorted(map(str, matched_ids - {None}))
        result.append(
            (
                doc_id,
                len(words),
                sum(overlap_mask),
                spans,
                item_ids,
                content.decode() if spans else None,
            )
        )
    return result


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 300, "block_bytes": 400}])
def test_search_matches_reference_on_edge_cases(spark, sizes):
    question = random_text("question", 25, "abcdef").split()
    items = [
        (9, " ".join(question)),
        (10, " ".join(question[5:20])),
        (10, " ".join(question[5:20])),
        (11, "Two words"),
        (12, random_text("least", 30)),
        (None, "数据 AND"),
        (13, None),
        (14, "?!"),
    ]
    records = [
        *edge_case_documents(),
        (20, "Before. " + ",\n".join(question).upper() + " after"),
        (21, " ".join(question[:9])),
        (22, " ".join(question[9:19])),
        (23, "two words, two-words and two wordsmiths; two"),
        (24, "words " + " ".join([*question[:12], "changed", *question[13:]])),
    ]
    docs = with_conflicting_columns(
        documents(spark, records), "spans", "item_ids", "n_words", "item_id"
    )
    result = find_contamination(
        docs,
        with_conflicting_columns(frame(spark, ITEMS_SCHEMA, items), "doc_id"),
        **sizes,
    )
    assert to_multiset(result) == to_multiset(reference_search(records, items))
    assert "Exchange" not in executed_plan(result)


@pytest.mark.parametrize(
    ("records", "items"),
    [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])],
)
def test_empty_tables(spark, records, items):
    result = find_contamination(
        documents(spark, records), frame(spark, ITEMS_SCHEMA, items)
    )
    assert to_multiset(result) == to_multiset(reference_search(records, items))
