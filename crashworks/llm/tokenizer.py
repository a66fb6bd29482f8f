"""Batch tokenization from a ``tokenizers`` file, with a several-fold speedup for plain byte-level BPE."""

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from crashworks.llm.arrays import binary_array, lengths_to_offsets
from crashworks.llm.texts import Texts

# The split pattern of the byte-level pre-tokenizer.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Matches words that tokenize the same at any position and use only characters classified identically in all
# Unicode versions: Latin, Cyrillic, common punctuation, kana, Han and Hangul.
_ORDINARY_WORD = (
    r"\A [\x{0}-\x{24F}\x{400}-\x{45F}\x{2010}-\x{2027}\x{3041}-\x{3094}\x{30A1}-\x{30FA}"
    r"\x{4E00}-\x{9FA5}\x{AC00}-\x{D7A3}]*[!-~]\z"
)
_ORDINARY_WORD_BYTES = 256
_TOKEN_IDS_TYPE = pa.large_list(pa.uint32())


class BatchTokenizer:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    In plain byte-level BPE, no token spans a non-whitespace character and the space after it. Texts are
    therefore split into words at these boundaries, and each distinct word in a batch is encoded once. Ordinary
    words take a fast path through ``tiktoken`` with the file's own merges. All other words, and all other
    tokenizer types, fall back to ``tokenizers``.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._added = [token["content"] for token in config["added_tokens"]]
        self._merger = None
        if _is_plain_byte_bpe(config):
            ranks = _byte_ranks(config["model"]["vocab"], self._added)
            self._merger = tiktoken.Encoding(
                "merges",
                pat_str=_PRETOKENIZE_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
            self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
            self._token_bytes[list(ranks.values())] = [len(token) for token in ranks]

    def encode(self, texts: Texts) -> Texts:
        """Encode each text as unsigned 32-bit token ids."""
        if self._merger is None:
            ids = self._encode_each(texts.to_arrow())
            return Texts(ids.values.to_numpy(), ids.offsets.to_numpy())
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        is_boundary[1:-1] = (texts.data[1:] == ord(" ")) & (
            texts.data[:-1] - ord("!") <= ord("~") - ord("!")
        )
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = binary_array(texts.data, boundaries).dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        return Texts(
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(boundaries, texts.offsets)],
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        use_fast_path = np.array(
            pc.match_substring_regex(words.view(pa.large_string()), _ORDINARY_WORD)
        )
        use_fast_path &= pc.binary_length(words).to_numpy() <= _ORDINARY_WORD_BYTES
        for token in self._added:
            use_fast_path &= ~np.array(pc.match_substring(words, token))
        encoded = [
            self._encode_joined(words.filter(use_fast_path)),
            self._encode_each(words.filter(~use_fast_path)),
        ]
        indices = (
            np.where(
                use_fast_path,
                np.cumsum(use_fast_path),
                use_fast_path.sum() + np.cumsum(~use_fast_path),
            )
            - 1
        )
        return pa.concat_arrays(encoded).take(indices)

    def _encode_joined(self, words: pa.Array) -> pa.Array:
        joined = Texts.from_arrow(words)
        ids = self._merger.encode_to_numpy(
            joined.data.tobytes().decode(), disallowed_special=()
        )
        return pa.LargeListArray.from_arrays(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), joined.offsets),
            ids,
        )

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        decoded = (text.decode(errors="replace") for text in texts.to_pylist())
        return pa.array(
            [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in decoded
            ],
            _TOKEN_IDS_TYPE,
        )


def _is_plain_byte_bpe(config: dict) -> bool:
    """Return whether the config is byte-level BPE with only standard pre-tokenization and merges in token id order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        model.get("type") != "BPE"
        or config["normalizer"]
        or any(model.get(option) for option in unsupported_options)
    ):
        return False
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
    ):
        return False
    if any(
        token["lstrip"] or token["rstrip"] or " " in token["content"]
        for token in config["added_tokens"]
    ):
        return False
    merge_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    return merge_ids == sorted(set(merge_ids))


def _byte_ranks(
    vocabulary: dict[str, int], added_tokens: list[str]
) -> dict[bytes, int]:
    """Map raw token bytes to ranks, reversing the byte-level mapping of space and non-printable bytes to U+0100 and up."""
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    unicode_to_byte = {256 + i: byte for i, byte in enumerate(remapped_bytes)}
    return {
        token.translate(unicode_to_byte).encode("latin-1"): rank
        for token, rank in vocabulary.items()
        if token not in added_tokens
    }
