"""Tests for SimHash fingerprints and near-duplicate groups, compared with an all-pairs reference."""

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from crashworks.llm.hamming_trie import hamming_links
from crashworks.llm.queries import near_duplicates
from crashworks.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.support import (
    to_multiset,
    documents,
    edge_case_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import executed_plan, frame


def reference_simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - 3, 1)) if words else []
    hashes = np.array(
        [xxh64_intdigest(b" ".join(words[start : start + 4]), 42) for start in starts],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components


def find_pairs_within_distance(values, max_distance):
    return [
        (a, b)
        for a in values
        for b in values
        if a < b and ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


@pytest.mark.parametrize(
    ("distance", "subtree_leaves"), [(0, 100), (4, 10_000), (4, 25), (7, 10_000)]
)
def test_trie_join_components_match_brute_force(spark, distance, subtree_leaves):
    rng, values = random.Random(distance), {0, 2**64 - 1, 2**63}
    for _ in range(300):
        value = rng.getrandbits(64)
        flipped_bits = rng.sample(range(64), distance + rng.randint(0, 1))
        values |= {value, value ^ sum(1 << bit for bit in flipped_bits)}
    # These values share a 20-bit prefix, which skews the data towards one subtree.
    for _ in range(150):
        value = rng.getrandbits(44)
        values |= {
            value,
            value ^ sum(1 << bit for bit in rng.sample(range(52), distance)),
        }
    signed = [value - 2**63 for value in values]
    fingerprints = frame(spark, "fingerprint long", [(value,) for value in signed])
    edges = hamming_links(
        fingerprints, distance, subtree_leaves=subtree_leaves
    ).collect()
    assert find_connected_components(signed, edges) == find_connected_components(
        signed, find_pairs_within_distance(signed, distance)
    )


def test_dense_cluster_produces_few_edges(spark):
    edges = hamming_links(spark.range(2_048).toDF("fingerprint"), 4).collect()
    assert len(find_connected_components(range(2_048), set(edges))[0]) == 2_048
    assert len(edges) < 5 * 2_048


def test_edges_are_read_from_storage_without_recomputation(spark):
    plan = executed_plan(hamming_links(spark.range(64).toDF("fingerprint"), 4))
    assert "FileScan" in plan and "MapInArrow" not in plan


def test_groups_match_brute_force_on_edge_cases(spark):
    original = random_text("original", 600)
    variants = [
        (100 + step, random_text("original", 600 - 6 * step)) for step in range(25)
    ]
    records = [
        *edge_case_documents(),
        *variants,
        (50, original.upper().replace("É", "é").replace(" ", "\n ")),
    ]
    fingerprints = [reference_simhash(text) for _, text in records]
    groups = find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, 4)
    )

    def get_min_doc_id(value):
        ids = [
            doc_id
            for (doc_id, _), other in zip(records, fingerprints)
            if other in groups[value] and doc_id is not None
        ]
        return min(ids, default=None)

    docs = with_conflicting_columns(
        documents(spark, records), "fingerprint", "component_id", "row", "first"
    )
    expected = [
        (doc_id, f"{value:016x}", get_min_doc_id(value))
        for (doc_id, _), value in zip(records, fingerprints)
    ]
    assert len(groups[fingerprints[-1]]) > 3
    assert to_multiset(near_duplicates(spark, {"documents": docs})) == to_multiset(
        expected
    )


def test_dedup_keeps_one_row_per_group(spark):
    docs = with_conflicting_columns(
        documents(spark, edge_case_documents()), "first", "doc", "copy"
    )
    deduplicated = drop_near_duplicates(docs)
    assert "cast(first" not in executed_plan(deduplicated)
    assert deduplicated.columns == docs.columns
    assert to_multiset(deduplicated.select("doc_id", "text")) == to_multiset(
        [edge_case_documents()[i] for i in (0, 3, 4, 5, 7, 8, 10, 12, 13)]
    )


def test_empty_table(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
