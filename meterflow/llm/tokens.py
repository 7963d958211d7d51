"""Byte-level BPE encoding and decoding of a corpus, without a shuffle.

A tokenizer file is compiled once into a :class:`TokenAutomaton`, whose size depends only on the
vocabulary. Each task splits its texts into words and encodes every distinct word once.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from meterflow.llm.arrays import lengths_to_offsets, concat_ranges
from meterflow.llm.batches import (
    binary_array,
    flatten_bytes,
    list_array,
    flatten_lists,
    iter_run_slices,
    chunked_arrow_udf,
    struct_array,
)
from meterflow.llm.bpe_automaton import TokenAutomaton
from meterflow.llm.frames import text_or_empty

# Vocabulary files map these bytes to their own code points, and all others to U+0100 and up.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
UNICODE_TO_BYTE = {byte: byte for byte in PRINTABLE_BYTES} | dict(
    enumerate(NON_PRINTABLE_BYTES, 256)
)

# Normalizers and pre-tokenizer pattern required for vocabularies with an end-of-word suffix.
WORD_NORMALIZERS = ["NFC", "Replace", "Lowercase"]
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
LATIN_LEAD_BYTE = 0xC3
ID_BATCH_SIZE = 1 << 20


class Vocabulary:
    """A tokenizer compiled from a definition in the JSON format of the ``tokenizers`` library.

    Supports whitespace-preserving byte-level BPE and lowercased byte-level BPE with an end-of-word
    suffix. Special token strings in the input are encoded as the corresponding special tokens.
    """

    def __init__(self, definition: dict):
        _validate_tokenizer(definition)
        model = definition["model"]
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self._has_word_ends = bool(suffix)
        self._special = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        empty_model = {
            "model": {**model, "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self._splitting = json.dumps(definition | empty_model)

        # A symbol is 2 * byte, plus 1 for a word's last byte if there is an end-of-word suffix.
        alphabet = {
            2 * byte + bool(ending): vocab[chr(code_point) + ending]
            for ending in sorted({"", suffix})
            for code_point, byte in UNICODE_TO_BYTE.items()
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._automaton = TokenAutomaton(
            alphabet, [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        )

        id_to_bytes = {
            n: _token_to_bytes(t.replace(suffix, " ") if suffix else t)
            for t, n in vocab.items()
        }
        id_to_bytes |= {
            token_id: content.encode() for content, token_id in self._special.items()
        }
        self._labels = pa.array(
            [id_to_bytes.get(n, b"") for n in range(max(id_to_bytes) + 2)], pa.binary()
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token IDs."""
        data, offsets = flatten_bytes(texts)
        chunk_offsets = self._safe_cuts(data, offsets)
        chunks = binary_array(data, chunk_offsets).view(pa.string()).dictionary_encode()
        ids, starts, counts = self._encode_chunks(chunks.dictionary)
        chunk_indices = chunks.indices.to_numpy()
        starts = starts[chunk_indices]
        counts = counts[chunk_indices]
        token_offsets = lengths_to_offsets(counts)[
            np.searchsorted(chunk_offsets, offsets)
        ]
        return list_array(ids[concat_ranges(starts, counts)], token_offsets)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token IDs to text by concatenating the tokens' bytes."""
        flat_ids, offsets = flatten_lists(id_lists)
        ids = flat_ids.fill_null(-1).to_numpy()
        unknown_id = len(self._labels) - 1
        ids = np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        data, byte_offsets = flatten_bytes(self._labels.take(ids))
        text_bytes = binary_array(data, byte_offsets[offsets])
        try:
            return text_bytes.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in text_bytes.to_pylist()]
            )

    def _safe_cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return offsets that split texts into short chunks at context-independent word boundaries."""
        is_letter = (data | 0x20) - ord("a") < 26
        is_visible = data - 0x21 < 0x5E
        is_visible_start = is_visible | (data == LATIN_LEAD_BYTE)
        is_newline = data == ord("\n")
        split_mask = np.zeros(len(data) + 1, bool)
        split_mask[:-2] = (is_newline | (data == ord(" ")))[:-1] & is_visible_start[1:]
        split_mask[1:-1] |= is_newline[:-1] & is_visible_start[1:]
        split_mask[1:-1] |= is_letter[:-1] & is_visible[1:] & ~is_letter[1:]
        boundaries = offsets.tolist()
        if self._special:
            longest_first = sorted(self._special, key=len, reverse=True)
            special_pattern = re.compile(
                "|".join(map(re.escape, longest_first)).encode()
            )
            for start, end in pairwise(offsets.tolist()):
                for match in special_pattern.finditer(data, start, end):
                    split_mask[match.start() : match.end()] = False
                    boundaries += match.span()
        boundaries = np.array(boundaries)
        # Bytes after a text or special token boundary must not affect how preceding whitespace is split.
        split_mask[boundaries - 1] = False
        split_mask[boundaries] = True
        return np.flatnonzero(split_mask)

    def _encode_chunks(
        self, chunks: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode distinct chunks, returning flat token IDs and each chunk's start and token count."""
        is_plain = pc.match_substring_regex(chunks, PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        plain_words = chunks.filter(is_plain)
        split_chunks = self._split(chunks.filter(~is_plain).to_pylist())
        if self._has_word_ends:
            plain_words = pc.utf8_lower(pc.ascii_ltrim_whitespace(plain_words))
        other_words = pa.array(
            [word for words in split_chunks for word in words], pa.binary()
        )
        data, offsets = flatten_bytes(
            pa.concat_arrays([plain_words.cast(pa.binary()), other_words])
        )
        symbols = data.astype(np.int16) * 2
        symbols[offsets[1:] - 1] += self._has_word_ends
        ids, word_offsets = self._automaton.encode(symbols, offsets)

        word_counts = np.ones(len(chunks), np.int64)
        word_counts[len(plain_words) :] = [len(words) for words in split_chunks]
        chunk_offsets = word_offsets[lengths_to_offsets(word_counts)]
        starts, counts = np.empty((2, len(chunks)), np.int64)
        chunk_order = np.argsort(~is_plain, kind="stable")
        starts[chunk_order], counts[chunk_order] = chunk_offsets[:-1], np.diff(
            chunk_offsets
        )
        for content, token_id in self._special.items():
            if (chunk_index := pc.index(chunks, content).as_py()) >= 0:
                starts[chunk_index], counts[chunk_index] = len(ids), 1
                ids = np.append(ids, np.int32(token_id))
        return ids, starts, counts

    def _split(self, chunks: list[str]) -> list[list[bytes]]:
        """Split chunks that are not a plain word using the configured normalizer and pre-tokenizer."""
        tokenizer = tokenizers.Tokenizer.from_str(self._splitting)
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        normalized = (
            map(tokenizer.normalizer.normalize_str, chunks)
            if tokenizer.normalizer
            else chunks
        )
        return [
            [_token_to_bytes(word) for word, _ in pre_tokenize(chunk)]
            for chunk in normalized
        ]


def _token_to_bytes(token: str) -> bytes:
    return token.translate(UNICODE_TO_BYTE).encode("latin-1")


def _validate_tokenizer(definition: dict) -> None:
    model = definition["model"]
    normalizer = definition["normalizer"] or {}
    pre_tokenizer = definition["pre_tokenizer"] or {}
    *leading_steps, last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    if model.get("end_of_word_suffix"):
        normalizers = [step["type"] for step in normalizer.get("normalizers", [])]
        patterns = [step.get("pattern") for step in leading_steps]
        is_supported_split = normalizers == WORD_NORMALIZERS and patterns == [
            {"Regex": WORD_PATTERN}
        ]
    else:
        is_supported_split = (
            not normalizer and not leading_steps and last_step.get("use_regex", True)
        )
    unsupported_options = [last_step.get("add_prefix_space")]
    unsupported_options += map(
        model.get, ["dropout", "continuing_subword_prefix", "ignore_merges"]
    )
    for token in definition["added_tokens"]:
        unsupported_options += map(token.get, ["single_word", "lstrip", "rstrip"])
        unsupported_options.append(normalizer and token.get("normalized"))
    is_byte_bpe = model.get("type") == "BPE" and last_step.get("type") == "ByteLevel"
    if not is_byte_bpe or not is_supported_split or any(unsupported_options):
        raise ValueError(
            "Only plain byte-level BPE, with or without word ends, is supported."
        )


def load_vocabulary(filename: str, folder: str | None = None) -> Vocabulary:
    """Load and compile a tokenizer file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return _compile(
        Path(folder or os.environ["TOKENIZER_DIR"], filename).read_text("utf-8")
    )


@lru_cache(maxsize=2)
def _compile(definition: str) -> Vocabulary:
    return Vocabulary(json.loads(definition))


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode the full text as an ``array<int>`` of token IDs, empty for null or empty text."""
    return chunked_arrow_udf(vocabulary.encode, "array<int>")(text_or_empty(text))


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token IDs to text, including special tokens.

    End-of-word suffixes become spaces. Null IDs, unknown IDs and null arrays decode to an empty
    string. Invalid UTF-8 is replaced with U+FFFD.
    """

    def decode_in_batches(id_lists: pa.Array) -> pa.Array:
        batch_slices = list(
            iter_run_slices(flatten_lists(id_lists)[1][:-1] // ID_BATCH_SIZE)
        ) or [slice(0, 0)]
        return pa.concat_arrays(
            [vocabulary.decode(id_lists[batch_slice]) for batch_slice in batch_slices]
        )

    return arrow_udf(decode_in_batches, "string")(ids)


def round_trip(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode and decode text in one pass, returning a struct of ``ids`` and ``decoded`` text."""

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = vocabulary.encode(texts)
        return struct_array(ids=ids, decoded=vocabulary.decode(ids))

    return chunked_arrow_udf(encode_and_decode, "ids array<int>, decoded string")(
        text_or_empty(text)
    )
