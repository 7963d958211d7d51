"""Test the token automaton against naive BPE merging and the tokenizers library."""

import json
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from meterflow.llm.arrays import lengths_to_offsets
from meterflow.llm.bpe_automaton import TokenAutomaton
from meterflow.llm.tokens import Vocabulary, decode, encode, load_vocabulary
from tests.llm.corpora import EDGE_CASE_TEXTS

FRAGMENTS = [
    *"abTé×É'1!.<|>ΣİßǅЖ中😀̸́\x00\x1c\x85\xa0 \t\r",
    *[
        " ",
        " ",
        "  ",
        "\n",
        "\n\n",
        "'s",
        "'LL",
        "the",
        "<|endoftext|>",
        "<|startoftext|>",
        "</w>",
    ],
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both(request):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    )
    return load_vocabulary(request.param), tokenizer


def encode_with_library(tokenizer, texts):
    encoded = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encoded]


def apply_merges_naively(word, merges):
    for left, right, merged in merges:
        index = 0
        while index < len(word) - 1:
            if word[index : index + 2] == [left, right]:
                word = [*word[:index], merged, *word[index + 2 :]]
            index += 1
    return word


@pytest.mark.parametrize("seed", range(25))
def test_automaton_matches_naive_bpe_for_random_merges(seed):
    rng = random.Random(seed)
    merges = [
        (rng.randrange(n // 2 + 1), rng.randrange(n // 2 + 1), n) for n in range(2, 30)
    ]
    words = [rng.choices([0, 1], k=rng.randint(0, 30)) for _ in range(200)]
    symbols = np.array([symbol for word in words for symbol in word])
    automaton = TokenAutomaton({0: 0, 1: 1}, merges)
    ids, offsets = automaton.encode(
        symbols, lengths_to_offsets(np.array([len(word) for word in words]))
    )
    encoded = [part.tolist() for part in np.split(ids, offsets[1:-1])]
    assert encoded == [apply_merges_naively(word, merges) for word in words]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), max_size=20)
)
def test_edge_case_encoding_matches_reference_tokenizer(both, texts):
    vocabulary, tokenizer = both
    encoded = vocabulary.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == encode_with_library(tokenizer, texts)


def test_dataframe_encoding_matches_reference_tokenizer(
    spark, documents, sample_folder, both
):
    vocabulary, tokenizer = both
    texts = [
        row.text
        for row in spark.read.parquet(f"{sample_folder}/documents.parquet").collect()
    ]
    texts += [*EDGE_CASE_TEXTS, "ab" * 40_000, "=" * 9_001]
    rows = (
        documents(enumerate(texts))
        .select("doc_id", encode("text", vocabulary))
        .collect()
    )
    assert [ids for _, ids in sorted(rows)] == encode_with_library(tokenizer, texts)


def test_decode_round_trips_and_handles_invalid_ids(table):
    vocabulary = load_vocabulary("byte_bpe_50k.json")
    texts_df = table(
        "text string", *((text,) for text in [*EDGE_CASE_TEXTS, "".join(FRAGMENTS)])
    )
    round_trip = decode(encode("text", vocabulary), vocabulary)
    for text, decoded in texts_df.select("text", round_trip).collect():
        assert decoded == (text or "")
    ids_df = table("ids array<int>", (None,), ([64, None, -5, 99_999, 127, 65],))
    assert sorted(ids_df.select(decode("ids", vocabulary)).collect()) == [
        ("",),
        ("a�b",),
    ]


def test_rejects_unsupported_pre_tokenizer():
    config = json.loads(
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    with pytest.raises(ValueError, match="supported"):
        Vocabulary(config)
