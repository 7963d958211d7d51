"""Tests that packing places every token exactly once, contiguously, in few sequences."""

import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from meterflow.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from meterflow.llm.packing_plan import plan_packing
from meterflow.llm.tokens import load_vocabulary
from tests.llm.corpora import normalize_rows, generate_corpus_with_duplicates


def count_packed_sequences(length_counts, capacity):
    return sum(
        pattern.sequences for pattern in plan_packing(length_counts, capacity, 64)
    )


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 10**9)), st.integers(1, 8))
def test_plan_packs_every_piece_exactly_once(length_counts, num_groups):
    packed_counts = Counter()
    for padding, contents, num_sequences in plan_packing(length_counts, 40, num_groups):
        assert (
            num_sequences > 0
            and 0 <= padding == 40 - sum(n * count for n, count in contents) < 40
        )
        for length, count in contents:
            packed_counts[length] += count * num_sequences
    assert packed_counts == length_counts


def test_plan_outperforms_best_fit_decreasing():
    # Best-fit decreasing needs 11 sequences where the optimum is 9 (Johnson, 1973).
    assert (
        count_packed_sequences({510: 600, 270: 600, 260: 600, 230: 1200}, 1000) <= 920
    )


def test_packing_is_near_optimal_for_typical_lengths():
    rng = random.Random(0)
    length_counts = Counter(
        int(rng.lognormvariate(6.4, 0.9)) % 2048 + 1 for _ in range(50_000)
    )
    lower_bound = math.ceil(
        sum(length * count for length, count in length_counts.items()) / 2048
    )
    assert count_packed_sequences(length_counts, 2048) <= 1.002 * lower_bound


def test_packed_sequences_match_reference_tokenization(documents):
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    rows = [*generate_corpus_with_duplicates(7), (1, "a " * 127), (2, "a " * 128)]
    expected = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 0],
            "<u4",
        )
        for start in range(0, len(token_ids), 128):
            chunk = token_ids[start : start + 128]
            expected.append((doc_id, start // 128, start, len(chunk), chunk.tobytes()))

    packed = pack_pieces(
        tokenize_and_split(
            documents(rows), load_vocabulary("word_bpe_49k.json"), 128, 0
        ),
        128,
    )
    pieces = packed.orderBy("offset").collect()
    sequences = defaultdict(bytes)
    assert normalize_rows(piece[:5] for piece in pieces) == normalize_rows(expected)
    for piece in pieces:
        assert (
            piece.offset * 4
            == len(sequences[piece.sequence_id])
            <= (128 - piece.length) * 4
        )
        sequences[piece.sequence_id] += piece.ids
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    } == sequences


def test_leaves_null_and_zero_lengths_unassigned_and_rejects_oversized_pieces(table):
    packed = pack_pieces(
        table("length long, offset string", (None, "a"), (0, "b"), (3, "c")), 8
    )
    assert normalize_rows(packed.collect()) == normalize_rows(
        [(None,) * 3, (0, None, None), (3, 0, 0)]
    )
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_pieces(table("length long", (9,)), 8)
