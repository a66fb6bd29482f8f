"""Tests for sequence packing: the chunks must reproduce the tokenizer's token IDs exactly."""

import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from crashworks.llm.packing import (
    tokenize_and_split,
    assign_sequence_ids,
    pack_documents,
)
from crashworks.llm.queries import TOKENIZER, packed_sequences
from crashworks.llm.texts import Texts
from crashworks.llm.tokenizer import BatchTokenizer
from tests.llm.support import (
    to_multiset,
    documents,
    edge_case_documents,
    random_text,
    with_conflicting_columns,
)

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\x85",
    "\x1c",
    "'s",
    "'ll",
    " the",
    "é",
    "7",
    "!",
    "数",
    "<|endoftext|>",
]


def tokenizer_file(name=TOKENIZER):
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


@pytest.mark.parametrize("name", [TOKENIZER, "word_bpe_49k.json"])
def test_batch_tokenizer_matches_reference_tokenizer(name):
    reference = Tokenizer.from_file(tokenizer_file(name))
    batched = BatchTokenizer(Path(tokenizer_file(name)).read_text())

    @settings(deadline=None, derandomize=True, database=None, max_examples=200)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
            min_size=1,
        )
    )
    def assert_token_ids_match(texts):
        ids = batched.encode(Texts.from_arrow(pa.array(texts)))
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            part.tolist() for part in np.split(ids.data, ids.offsets[1:-1])
        ] == expected

    assert_token_ids_match()


def test_each_token_is_in_exactly_one_power_of_two_chunk(spark):
    records = [
        *edge_case_documents(),
        (20, " a" * 1023),
        (21, " a" * 1024),
        (22, " a" * 1022),
        (23, "x" * 5_000),
    ]
    tokenizer = Tokenizer.from_file(tokenizer_file())
    expected = []
    for doc_id, text in records:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        start = 0
        while start < len(ids):
            length = min(1024, 1 << (len(ids) - start).bit_length() - 1)
            expected.append(
                (
                    doc_id,
                    start,
                    length,
                    zlib.crc32(ids[start : start + length].tobytes()),
                    len(ids),
                )
            )
            start += length

    docs = with_conflicting_columns(
        documents(spark, records), "start", "length", "ids", "sequence_id"
    )
    chunks = sorted(
        packed_sequences(spark, {"documents": docs}).collect(),
        key=lambda chunk: chunk.sequence_id,
    )
    assert to_multiset([chunk[:5] for chunk in chunks]) == to_multiset(expected)
    assert [(chunk.sequence_id, chunk.offset) for chunk in chunks] == [
        (i, 0) for i in range(len(chunks))
    ]
    assert [2**chunk.bucket for chunk in chunks] == sorted(
        chunk.length for chunk in chunks
    )
    assert to_multiset(
        packed_sequences(spark, {"documents": docs.repartition(5)})
    ) == to_multiset(chunks)


def test_written_buckets_decode_to_original_text(spark, tmp_path):
    text = random_text("round trip", 100)
    pack_documents(
        documents(spark, [(1, text)]),
        tokenizer_file(),
        str(tmp_path / "packed"),
        max_length=64,
        end_id=50256,
    )
    chunks = spark.read.parquet(str(tmp_path / "packed")).orderBy("start").collect()
    *ids, eos_id = np.frombuffer(
        b"".join(chunk.ids for chunk in chunks), "<u4"
    ).tolist()
    assert (Tokenizer.from_file(tokenizer_file()).decode(ids), eos_id) == (text, 50256)
    assert (tmp_path / "packed" / "length=64").is_dir()


def test_empty_table_and_invalid_max_length(spark):
    assert (
        assign_sequence_ids(
            tokenize_and_split(documents(spark, []), tokenizer_file())
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="power of two"):
        tokenize_and_split(documents(spark, []), tokenizer_file(), max_length=1000)
