"""Test substring and suffix-array deduplication against plain Python reference implementations."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterflow.llm.substring_dedup import remove_repeated_words
from meterflow.llm.suffix_array import build_lcp_array, build_suffix_array
from meterflow.llm.suffix_dedup import remove_repeated_bytes
from meterflow.llm.tally import SizingConfig
from tests.llm.corpora import (
    SMALL_SIZING,
    normalize_rows,
    generate_words,
    generate_corpus_with_duplicates,
    without_repeated_bytes,
    without_repeated_words,
)


def assert_words_match(documents, rows, window=35, sizing=SizingConfig()):
    result_df = remove_repeated_words(documents(rows), window, sizing).drop("text")
    assert normalize_rows(result_df.collect()) == normalize_rows(
        without_repeated_words(rows, window)
    )


def assert_bytes_match(documents, rows, window=50, sizing=SizingConfig()):
    result_df = remove_repeated_bytes(documents(rows), window, sizing=sizing).drop(
        "text"
    )
    assert normalize_rows(result_df.collect()) == normalize_rows(
        without_repeated_bytes(rows, window)
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from([0, 1, 2, 255]), max_size=90),
    st.sampled_from([3, 8, 20, 100]),
)
def test_suffix_and_lcp_arrays_are_correct_up_to_depth(values, depth):
    text = bytes(values)
    data = np.array(values, np.uint8)
    suffix_array = build_suffix_array(data, depth)
    prefixes = [text[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(text)))
    padded = [prefix.ljust(depth, b"\0") for prefix in prefixes]
    assert padded == sorted(padded)
    expected_lcp = [
        next((n for n, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        for a, b in zip([b"", *prefixes], prefixes)
    ]
    assert build_lcp_array(data, suffix_array, depth).tolist() == expected_lcp


@pytest.mark.parametrize(
    "window, sizing", [(35, SizingConfig()), (35, SMALL_SIZING), (4, SMALL_SIZING)]
)
def test_word_dedup_matches_brute_force(documents, window, sizing):
    assert_words_match(
        documents, generate_corpus_with_duplicates(window), window, sizing
    )


@pytest.mark.parametrize(
    "window, sizing", [(50, SizingConfig()), (50, SMALL_SIZING), (9, SizingConfig())]
)
def test_byte_dedup_matches_brute_force(documents, window, sizing):
    assert_bytes_match(
        documents, generate_corpus_with_duplicates(window), window, sizing
    )


@pytest.mark.parametrize("check", [assert_words_match, assert_bytes_match])
def test_dedup_handles_frequent_passages_and_long_documents(documents, check):
    rng = random.Random(1)
    passage = generate_words(rng, 45)
    long_text = generate_words(rng, 60_000)
    rows = [
        (n, " ".join(generate_words(rng, n % 23) + passage + generate_words(rng, 5)))
        for n in range(400)
    ]
    rows += [(1000, " ".join(long_text)), (999, " ".join(long_text[7:30_000]))]
    check(documents, [*rows, (7000, "z" * 30_000), (7001, "z" * 20_000)])


def test_whole_characters_option_preserves_valid_utf8(documents):
    shared_text = "x" * 60
    rows = [(1, f"é{shared_text}é"), (2, f"©{shared_text}è")]
    for whole_characters, expected in [(False, b"\xc2\xa8"), (True, "©è".encode())]:
        result_df = remove_repeated_bytes(
            documents(rows), whole_characters=whole_characters
        )
        assert result_df.filter("doc_id = 2").first().kept == expected
