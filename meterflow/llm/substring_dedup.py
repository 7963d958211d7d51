"""Remove all occurrences of long duplicate word sequences using fixed-block anchors.

Each text is split into non-overlapping *anchors* of half a window, so every window contains a full
anchor. The anchors are indexed and probed with the n-gram at every position in the corpus. The text
around each hit is then shuffled into shards, where hits are extended word by word to exact matches.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from meterflow.llm.arrays import (
    group_start_mask,
    find,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    rolling_hashes,
    sliding_max,
    sliding_window_starts,
)
from meterflow.llm.batches import (
    hash_words,
    list_array,
    chunked_arrow_udf,
    split_words,
    struct_array,
)
from meterflow.llm.frames import (
    materialize_with_cleanup,
    text_or_empty,
    unnest_columns,
    join_results_by_digest,
)
from meterflow.llm.repeats import (
    PIECES_SCHEMA,
    SPANS_SCHEMA,
    WindowRuns,
    compare_pieces,
    build_pieces,
    maximal_spans,
    mask_outside_spans,
    assign_routes,
    build_span_lists,
    spans_by_text,
    make_chunk_ids,
)
from meterflow.llm.tally import (
    SharedKeys,
    SizingConfig,
    deduplicate_texts,
    map_blocks_with_shared_keys,
)

CHUNK_WORDS = 512
RESULT_SCHEMA = f"n_words long, n_removed long, removed {SPANS_SCHEMA}, kept string"


def remove_repeated_words(
    docs: DataFrame, window: int = 35, sizing: SizingConfig = SizingConfig()
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared exactly. Adds ``n_words``, ``n_removed``,
    ``removed`` (maximal spans as zero-based, end-exclusive word offsets) and ``kept`` (the
    remaining words, joined by single spaces).

    Null text is treated as empty. IDs are ignored, so duplicate rows match each other and words are
    removed from both. All rows are preserved, and other columns pass through unless their name
    collides with an output column.
    """
    if window < 1:
        raise ValueError("A window must have at least one word.")

    def find_spans() -> DataFrame:
        texts_df = deduplicate_texts(docs, sizing)
        pieces_df = map_blocks_with_shared_keys(
            texts_df,
            lambda batch: _build_index_and_probes(batch, window),
            lambda block, shared_keys: _build_pieces_around_hits(
                block, shared_keys, window
            ),
            PIECES_SCHEMA,
            sizing,
        )
        windows_expr = expr(
            f"""flatten(transform(array(split(string(piece), ' ')), words ->
                transform(sequence(1, size(words) - {window - 1}),
                          first -> binary(array_join(slice(words, first, {window}), ' ')))))"""
        )
        spans_df = compare_pieces(
            pieces_df,
            windows_expr,
            F.sum,
            lambda *shard: _find_exact_repeats(*shard, window),
            sizing,
        )
        return spans_by_text(texts_df, spans_df)

    joined_df = join_results_by_digest(
        docs, materialize_with_cleanup(docs.sparkSession, find_spans)
    )
    return unnest_columns(
        joined_df,
        chunked_arrow_udf(_remove_spans, RESULT_SCHEMA)(
            text_or_empty("row.text"), "spans"
        ),
    )


def _build_probes(
    word_hashes: np.ndarray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, text index, hash and is-anchor flag of every anchor-length n-gram."""
    anchor_length = (window + 1) // 2
    starts, text_indices = sliding_window_starts(offsets, anchor_length)
    hashes = rolling_hashes(word_hashes, anchor_length)[starts]
    return (
        starts,
        text_indices,
        hashes,
        (starts - offsets[text_indices]) % anchor_length == 0,
    )


def _build_index_and_probes(
    batch: pa.RecordBatch, window: int
) -> tuple[np.ndarray, ...]:
    """Return the hash, count and owner of each probe.

    Only anchors have a nonzero owner, so totals are reported only for probes that match an anchor.
    """
    words, offsets = split_words(batch["text"])
    starts, text_indices, hashes, is_anchor = _build_probes(
        hash_words(words), offsets, window
    )
    chunk_indices = (starts - offsets[text_indices]) // CHUNK_WORDS
    owners = make_chunk_ids(batch["text_id"].to_numpy()[text_indices], chunk_indices)
    return hashes, batch["copies"].to_numpy()[text_indices], owners * is_anchor


def _build_pieces_around_hits(
    block: pa.Table, shared_keys: SharedKeys, window: int
) -> pa.Table:
    """Build the candidate text pieces around a block's anchor hits.

    Each window uses the maximum routing key among its hits, so duplicate windows are co-located.
    """
    words, offsets = split_words(block["text"])
    starts, _, hashes, _ = _build_probes(hash_words(words), offsets, window)
    routes = np.zeros(len(words), np.uint64)
    routes[starts] = assign_routes(hashes, shared_keys)
    window_starts, _ = sliding_window_starts(offsets, window)
    routed_runs = WindowRuns(
        window_starts,
        window_starts + 1,
        sliding_max(routes, window // 2 + 1)[window_starts],
    )

    def extract_pieces(starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        lengths = ends - starts + window - 1
        return _join_words(
            words.take(concat_ranges(starts, lengths)), lengths_to_offsets(lengths)
        ).cast(pa.binary())

    return build_pieces(
        block, offsets, routed_runs, extract_pieces, block["copies"].to_numpy()
    )


def _find_exact_repeats(
    pieces: pa.Array, piece_counts: np.ndarray, window: int
) -> pa.Array:
    """Extend a shard's anchor hits and return the duplicate spans of at least ``window`` words.

    All hits of an anchor are extended as a group to avoid pairwise comparison. Two hits share a
    window if they match for some steps to the left and for the remaining steps to the right.
    """
    words, offsets = split_words(pieces.cast(pa.string()))
    word_ids = words.dictionary_encode().indices.to_numpy()
    starts, piece_indices, hashes, is_anchor = _build_probes(
        mix64(word_ids.astype(np.uint64) + 1), offsets, window
    )
    hits, anchor_ids = find(np.unique(hashes[is_anchor]), hashes)
    has_duplicate = (
        np.bincount(anchor_ids, piece_counts[piece_indices[hits]])[anchor_ids] > 1
    )
    hits = hits[has_duplicate]
    anchor_ids = anchor_ids[has_duplicate]
    starts = starts[hits]
    piece_indices = piece_indices[hits]

    anchor_length = (window + 1) // 2
    steps = window // 2
    left_groups = _extend_hits(anchor_ids, word_ids, starts - 1, -1, steps)
    right_groups = _extend_hits(anchor_ids, word_ids, starts + anchor_length, 1, steps)
    is_repeated = np.zeros(len(word_ids), bool)
    for left_steps in range(steps + 1):
        window_starts = starts - left_steps
        in_bounds = np.flatnonzero(
            (window_starts >= offsets[piece_indices])
            & (window_starts + window <= offsets[piece_indices + 1])
        )
        group_ids = _refine_groups(
            left_groups[left_steps][in_bounds],
            right_groups[steps - left_steps][in_bounds],
        )
        is_repeated[
            window_starts[in_bounds][
                np.bincount(group_ids, piece_counts[piece_indices[in_bounds]])[
                    group_ids
                ]
                > 1
            ]
        ] = True
    window_starts = np.flatnonzero(is_repeated)
    return build_span_lists(
        window_starts,
        window_starts + window,
        offsets,
        mark=np.zeros_like(window_starts),
    )


def _extend_hits(
    anchor_ids: np.ndarray,
    word_ids: np.ndarray,
    positions: np.ndarray,
    direction: int,
    steps: int,
) -> list[np.ndarray]:
    """Return group IDs for each extension of 0 to ``steps`` words; matching hits share an ID."""
    groups = [anchor_ids]
    for step in range(steps):
        groups.append(
            _refine_groups(
                groups[-1], word_ids.take(positions + direction * step, mode="clip")
            )
        )
    return groups


def _refine_groups(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Assign a dense, zero-based ID to each distinct (group, value) pair."""
    pairs = group_ids.astype(np.int64) << 32 | values
    order = np.argsort(pairs)
    subgroup_ids = np.empty(len(pairs), np.int32)
    subgroup_ids[order] = np.cumsum(group_start_mask(pairs[order])) - 1
    return subgroup_ids


def _join_words(words: pa.Array, offsets: np.ndarray) -> pa.Array:
    return pc.binary_join(list_array(words.cast(pa.string()), offsets), " ")


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words, offsets = split_words(texts)
    starts, ends = maximal_spans(spans, offsets)
    keep_mask, kept_offsets = mask_outside_spans(starts, ends, offsets)
    return struct_array(
        n_words=np.diff(offsets),
        n_removed=np.diff(offsets - kept_offsets),
        removed=build_span_lists(starts, ends, offsets),
        kept=_join_words(words.filter(keep_mask), kept_offsets),
    )
