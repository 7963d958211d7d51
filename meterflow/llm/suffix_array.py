"""Depth-limited suffix array construction using two-stage sorting (Itoh and Tanaka, 1999)."""

from __future__ import annotations

import numpy as np

from meterflow.llm.arrays import (
    group_start_mask,
    sliding_uint64_keys,
    lengths_to_offsets,
    concat_ranges,
)


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the offsets of all suffixes of ``data``, sorted by at least the first ``depth`` bytes.

    Only *S-type* suffixes (those smaller than the next suffix) are sorted directly. Within each
    first-byte bucket they follow the *L-type* suffixes, whose order is induced in one bucket scan.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    is_s_type = _s_type_mask(data)
    bucket_starts = lengths_to_offsets(np.bincount(data, minlength=256))
    s_suffixes = _radix_sort(
        sliding_uint64_keys(data, depth), np.flatnonzero(is_s_type), depth
    )
    s_counts = np.bincount(data[s_suffixes], minlength=256)
    s_starts = bucket_starts[1:] - s_counts
    suffixes = np.empty(len(data), np.int64)
    suffixes[concat_ranges(s_starts, s_counts)] = s_suffixes
    bucket_heads = bucket_starts[:-1].copy()

    def induce(scanned: np.ndarray) -> None:
        """Append the L-type predecessors of the scanned suffixes to their buckets, in order."""
        predecessors = scanned[scanned > 0] - 1
        predecessors = predecessors[~is_s_type[predecessors]]
        first_bytes = data[predecessors]
        counts = np.bincount(first_bytes, minlength=256)
        suffixes[concat_ranges(bucket_heads, counts)] = predecessors[
            np.argsort(first_bytes, kind="stable")
        ]
        np.add(bucket_heads, counts, out=bucket_heads)

    induce(np.array([len(data)]))
    for byte in np.flatnonzero(np.diff(bucket_starts)):
        cursor = bucket_starts[byte]
        while cursor < bucket_heads[byte]:
            scanned, cursor = suffixes[cursor : bucket_heads[byte]], bucket_heads[byte]
            induce(scanned)
        induce(suffixes[s_starts[byte] : bucket_starts[byte + 1]])
    return suffixes


def build_lcp_array(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's longest common prefix length with the previous entry, up to ``depth``."""
    chunks = sliding_uint64_keys(data, depth)
    lcp = np.zeros(len(suffixes), np.int64)
    match_lengths = lcp[1:]
    mismatch_bits = np.zeros(len(lcp[1:]), np.uint64)
    for offset in range(0, depth, 8):
        values = chunks[offset:].take(suffixes)
        mismatch_bits |= (values[1:] ^ values[:-1]) * (mismatch_bits == 0)
        match_lengths += mismatch_bits == 0
    match_lengths *= 8
    for byte in range(1, 8):
        match_lengths += mismatch_bits < 1 << 8 * byte
    min_suffix_lengths = len(data) - np.maximum(suffixes[1:], suffixes[:-1])
    np.minimum(match_lengths, np.minimum(min_suffix_lengths, depth), out=match_lengths)
    return lcp


def _s_type_mask(data: np.ndarray) -> np.ndarray:
    """Flag the S-type suffixes, for which the next distinct byte is greater than the first byte."""
    run_starts = np.flatnonzero(group_start_mask(data))
    values = data[run_starts]
    return np.repeat(
        np.append(values[:-1] < values[1:], False),
        np.diff(run_starts, append=len(data)),
    )


def _radix_sort(chunks: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Radix sort suffixes eight bytes at a time, skipping groups that are already sorted."""
    suffixes = suffixes[np.argsort(chunks[suffixes])]
    is_group_start = group_start_mask(chunks[suffixes])
    for offset in range(8, depth, 8):
        keys = chunks[offset:].take(suffixes)
        group_ids = np.cumsum(is_group_start)
        is_unsorted = np.zeros(len(suffixes) + 1, bool)
        is_unsorted[group_ids[1:][(keys[1:] < keys[:-1]) & ~is_group_start[1:]]] = True
        indices = np.flatnonzero(is_unsorted[group_ids])
        order = indices[np.lexsort((keys[indices], group_ids[indices]))]
        suffixes[indices], keys[indices] = suffixes[order], keys[order]
        is_group_start |= group_start_mask(keys)
    return suffixes
