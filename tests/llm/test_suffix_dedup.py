"""Tests for substring deduplication, compared with a brute-force index of all sliding windows."""

import random
import re

import pytest

from crashworks.llm.suffix_dedup import remove_duplicate_substrings
from crashworks.llm.suffix_routing import anchor_packets
from tests.llm.support import (
    to_multiset,
    documents,
    edge_case_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import frame


def reference_dedup(records, width):
    texts = [
        (2**63 - 1 if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in records
    ]
    min_rank_by_window = {}
    for rank, text in sorted(texts, reverse=True):
        min_rank_by_window.update(
            {
                text[start : start + width]: rank
                for start in range(len(text) - width + 1)
            }
        )
    result = []
    for (doc_id, _), (rank, text) in zip(records, texts):
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - width + 1):
            if min_rank_by_window[text[start : start + width]] < rank:
                duplicate_mask[start : start + width] = b"\1" * width
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        result.append(
            (
                doc_id,
                len(text),
                sum(duplicate_mask),
                spans,
                bytes(
                    b
                    for b, is_duplicate in zip(text, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return result


def test_dedup_matches_reference_on_edge_cases(spark):
    passage = random_text("passage", 40, "abcdefgh")
    long_text = random_text("long", 3_000)
    records = [
        *edge_case_documents(),
        *[
            (20 + length, f"<{length}<{passage[:length]}>{length}>")
            for length in (48, 49, 50, 51, 120)
        ],
        # These two would match the passage if concatenated, but matches do not cross document boundaries.
        (200, passage[:40]),
        (201, passage[40:80]),
        (202, random_text("itself", 20) * 3),
        (203, "a" * 20_000),
        (204, "b" + "a" * 50),
        (205, long_text[7_700:7_900]),
    ]
    docs = with_conflicting_columns(
        documents(spark, records), "rank", "row", "bytes", "kept", "repeats"
    )
    assert to_multiset(
        remove_duplicate_substrings(docs, keep=["doc_id", "kept"])
    ) == to_multiset(reference_dedup(records, 50))


@pytest.mark.parametrize("width", [3, 50])
def test_shared_boilerplate_is_deduplicated_across_shards(spark, width):
    rng = random.Random(width)
    passage = random_text("boilerplate", 25)

    def make_noise():
        return "".join(rng.choices("xy", k=rng.randint(0, 30)))

    records = [
        (doc_id, make_noise() + passage[: rng.randint(35, 150)] + make_noise())
        for doc_id in range(300, 0, -1)
    ]
    result = remove_duplicate_substrings(
        documents(spark, records).repartition(3), min_bytes=width, shard_bytes=500
    )
    assert to_multiset(result) == to_multiset(reference_dedup(records, width))


def test_anchor_packets_are_independent_of_row_order(spark):
    segments = [
        (i // 2, (random_text(i, 5) + random_text("boilerplate", 30)).encode())
        for i in range(40)
    ]
    forward_packets, reverse_packets = (
        anchor_packets(
            frame(spark, "tag long, bytes binary", rows).coalesce(1),
            width=50,
            buckets=8,
        )
        for rows in (segments, segments[::-1])
    )
    assert to_multiset(forward_packets) == to_multiset(reverse_packets)


def test_whole_characters_option_removes_partially_matched_characters(spark):
    passage = random_text("passage", 20, "abc")
    docs = documents(spark, [(1, f"é{passage}é"), (2, f"before ũ{passage}è after")])
    result = remove_duplicate_substrings(docs, whole_characters=True).select(
        "doc_id", "kept"
    )
    assert dict(result.collect()) == {1: f"é{passage}é".encode(), 2: b"before  after"}


@pytest.mark.parametrize(
    "records", [[], [(1, random_text(1, 30)), (2, random_text(2, 30))]]
)
def test_tables_without_duplicates(spark, records):
    assert to_multiset(
        remove_duplicate_substrings(documents(spark, records))
    ) == to_multiset(reference_dedup(records, 50))
