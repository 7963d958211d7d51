"""Build frequency-ordered word shingle sets and verify the overlap of candidate pairs.

A *token* is a shingle hash with its frequency bucket in the most significant byte, so tokens sort
from rarest to most frequent. Shingles unique to one text come first in this order; they count
towards the set size but are not stored.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meterflow.llm.arrays import (
    group_start_mask,
    lengths_to_offsets,
    concat_ranges,
    rolling_hashes,
    sliding_window_starts,
)
from meterflow.llm.batches import (
    binary_array,
    hash_words,
    list_array,
    iter_run_slices,
    split_words,
)
from meterflow.llm.tally import SharedKeys

SHINGLE_SETS_SCHEMA = """text_id long, digest binary, first_id long, copies long, size long,
    tokens binary, prefix array<long>"""
RARITY_STEPS_PER_DOUBLING = 6
SUFFIX_FILTER_DEPTH = 2


def hash_shingles(
    texts: pa.Array | pa.ChunkedArray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's distinct shingles and the text index of each hash."""
    words, offsets = split_words(pc.ascii_lower(texts))
    word_counts = np.diff(offsets)
    # Pad short texts with a sentinel that matches no real word, so each yields one shingle.
    pad_lengths = np.where(
        word_counts > 0, np.maximum(shingle_size - word_counts, 0), 0
    )
    padded_hashes = np.insert(hash_words(words), np.repeat(offsets[1:], pad_lengths), 0)
    starts, text_indices = sliding_window_starts(
        lengths_to_offsets(word_counts + pad_lengths), shingle_size
    )
    hashes = _sort_within_groups(
        rolling_hashes(padded_hashes, shingle_size)[starts], text_indices
    )
    is_first = group_start_mask(hashes, text_indices)
    return hashes[is_first], text_indices[is_first]


def build_ordered_sets(
    batch: pa.Table, shared_keys: SharedKeys, shingle_size: int, threshold: Fraction
) -> pa.Table:
    """Build one ``SHINGLE_SETS_SCHEMA`` row per text.

    Texts with too few shared shingles to reach ``threshold`` get no tokens.
    """
    hashes, text_indices = hash_shingles(batch["text"], shingle_size)
    frequencies, _ = shared_keys.look_up(hashes)
    set_sizes = np.bincount(text_indices, minlength=len(batch))
    token_counts = np.bincount(text_indices[frequencies > 0], minlength=len(batch))
    min_overlap = -(-set_sizes * threshold.numerator // threshold.denominator)
    token_counts[token_counts < min_overlap] = 0
    selected = np.flatnonzero((frequencies > 0) & (token_counts[text_indices] > 0))
    frequency_buckets = np.minimum(
        np.log2(frequencies[selected]) * RARITY_STEPS_PER_DOUBLING, 255
    ).astype(np.uint64)
    tokens = _sort_within_groups(
        frequency_buckets << 56 | hashes[selected] >> 8, text_indices[selected]
    )
    offsets = lengths_to_offsets(token_counts)
    prefix_sizes = np.where(token_counts > 0, token_counts - min_overlap + 1, 0)
    prefixes = tokens[concat_ranges(offsets[:-1], prefix_sizes)].view(np.int64)
    return pa.table(
        {
            **{
                name: batch[name]
                for name in ("text_id", "digest", "first_id", "copies")
            },
            "size": set_sizes,
            "tokens": binary_array(tokens, offsets * tokens.itemsize),
            "prefix": list_array(prefixes, lengths_to_offsets(prefix_sizes)),
        }
    )


def overlaps(left: pa.Array, right: pa.Array, needed: pa.Array) -> pa.Array:
    """Return the intersection size of each pair of token sets, or null if below ``needed``."""
    results = []
    for left_set, right_set, min_overlap in zip(left, right, needed.to_pylist()):
        a, b = (
            np.frombuffer(token_set.as_py(), np.uint64)
            for token_set in (left_set, right_set)
        )
        max_distance = len(a) + len(b) - 2 * min_overlap
        is_candidate = hamming_lower_bound(a, b, SUFFIX_FILTER_DEPTH) <= max_distance
        overlap = len(np.intersect1d(a, b, assume_unique=True)) if is_candidate else 0
        results.append(overlap if overlap >= min_overlap else None)
    return pa.array(results, pa.int64())


def hamming_lower_bound(a: np.ndarray, b: np.ndarray, depth: int) -> int:
    """Return a lower bound on the Hamming distance between two sorted sets (the suffix filter).

    Both sets are partitioned at the median token of ``b``; tokens on opposite sides cannot match.
    """
    if not depth or not len(a) or not len(b):
        return abs(len(a) - len(b))
    middle = len(b) // 2
    split_index = int(a.searchsorted(b[middle]))
    is_shared = int(split_index < len(a) and a[split_index] == b[middle])
    left_bound = hamming_lower_bound(a[:split_index], b[:middle], depth - 1)
    right_bound = hamming_lower_bound(
        a[split_index + is_shared :], b[middle + 1 :], depth - 1
    )
    return left_bound + right_bound + 1 - is_shared


def _sort_within_groups(values: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    for group_slice in iter_run_slices(group_ids):
        values[group_slice].sort()
    return values
