"""Remove byte sequences that already occur in an earlier document, using suffix arrays.

A single suffix array would be many times the size of the corpus. Instead, each byte window is
represented by its *marker*: the substring of about half its length with the maximum hash. Equal
windows have equal markers, so only windows whose marker occurs in at least two texts are duplicate
candidates. These are shuffled into shards, where duplicates are adjacent in the suffix array.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from meterflow.llm.arrays import (
    GOLDEN_GAMMA,
    group_start_mask,
    sliding_uint64_keys,
    mix64,
    find_segment_indices,
    sliding_max,
    sliding_window_starts,
)
from meterflow.llm.batches import (
    binary_array,
    flatten_bytes,
    chunked_arrow_udf,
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
from meterflow.llm.suffix_array import build_lcp_array, build_suffix_array
from meterflow.llm.tally import (
    SharedKeys,
    SizingConfig,
    deduplicate_texts,
    map_blocks_with_shared_keys,
)

CHUNK_BYTES = 4096
HASH_BATCH_SIZE = 1 << 15
MAX_DOC_ID = 2**63 - 1
RESULT_SCHEMA = f"n_bytes long, n_removed long, removed {SPANS_SCHEMA}, kept binary"


def remove_repeated_bytes(
    docs: DataFrame,
    window: int = 50,
    whole_characters: bool = False,
    sizing: SizingConfig = SizingConfig(),
) -> DataFrame:
    """Remove every sequence of ``window`` bytes that also occurs in a row with a lower ``doc_id``.

    Adds ``n_bytes``, ``n_removed``, ``removed`` (maximal spans as end-exclusive byte offsets into
    the UTF-8 text) and ``kept`` (the remaining bytes). With ``whole_characters``, characters only
    partly covered by a span are retained so that ``kept`` is valid UTF-8.

    Null text is treated as empty, and null IDs sort last. Rows with the same ID are not
    deduplicated against each other. All rows are preserved, and other columns pass through unless
    their name collides with an output column.
    """
    if window < 8:
        raise ValueError("A window must have at least eight bytes.")

    def find_spans() -> DataFrame:
        texts_df = deduplicate_texts(docs, sizing)
        pieces_df = map_blocks_with_shared_keys(
            texts_df,
            lambda batch: _markers_per_text(batch, window),
            lambda block, shared_keys: _build_pieces_around_markers(
                block, shared_keys, window
            ),
            PIECES_SCHEMA,
            sizing,
        )
        windows_expr = expr(f"""transform(sequence(1, length(piece) - {window - 1}),
                          first -> substring(piece, first, {window}))""")
        spans_df = compare_pieces(
            pieces_df,
            windows_expr,
            F.min,
            lambda *shard: _min_doc_id_per_window(*shard, window),
            sizing,
        )
        return spans_by_text(texts_df, spans_df.filter("mark < weight"))

    joined_df = join_results_by_digest(
        docs, materialize_with_cleanup(docs.sparkSession, find_spans)
    )
    # Spans apply to the first document with a given text. In later copies, every window is a duplicate.
    is_later_copy = expr("NOT (bigint(row.doc_id) <=> first_id)")
    remove_spans_udf = chunked_arrow_udf(
        lambda *columns: _remove_spans(*columns, window, whole_characters),
        RESULT_SCHEMA,
    )
    return unnest_columns(
        joined_df, remove_spans_udf(text_or_empty("row.text"), "spans", is_later_copy)
    )


def _find_marker_runs(data: np.ndarray, offsets: np.ndarray, window: int) -> WindowRuns:
    """Return runs of consecutive windows in a text that share a marker, labelled with its hash."""
    marker_length = max(window // 16, 1) * 8
    starts, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for batch_start in range(0, len(data), HASH_BATCH_SIZE):
        batch = data[batch_start : batch_start + HASH_BATCH_SIZE + window]
        chunks = sliding_uint64_keys(batch, marker_length)
        ngram_hashes = np.zeros(len(batch), np.uint64)
        for offset in range(0, marker_length, 8):
            ngram_hashes ^= ngram_hashes >> 29
            ngram_hashes += chunks[offset : offset + len(batch)]
            ngram_hashes *= GOLDEN_GAMMA
        max_hashes = sliding_max(ngram_hashes, window - marker_length + 1)[
            :HASH_BATCH_SIZE
        ]
        is_run_start = group_start_mask(max_hashes)
        low, high = np.searchsorted(
            offsets, [batch_start, batch_start + len(max_hashes)]
        )
        is_run_start[offsets[low:high] - batch_start] = True
        run_starts = np.flatnonzero(is_run_start)
        starts.append(batch_start + run_starts)
        hashes.append(max_hashes[run_starts])
    starts, hashes = np.concatenate(starts), mix64(np.concatenate(hashes))
    max_ends = offsets[find_segment_indices(starts, offsets) + 1] - window + 1
    ends = np.minimum(np.append(starts, len(data))[1:], max_ends)
    return WindowRuns(*(column[starts < ends] for column in (starts, ends, hashes)))


def _markers_per_text(
    batch: pa.RecordBatch, window: int
) -> tuple[np.ndarray, int, np.ndarray]:
    data, offsets = flatten_bytes(batch["text"])
    starts, _, hashes = _find_marker_runs(data, offsets, window)
    text_indices = find_segment_indices(starts, offsets)
    order = np.argsort(hashes + text_indices.astype(np.uint64))
    unique_indices = order[group_start_mask(hashes[order], text_indices[order])]
    chunk_indices = (starts - offsets[text_indices]) // CHUNK_BYTES
    return (
        hashes[unique_indices],
        1,
        make_chunk_ids(batch["text_id"].to_numpy()[text_indices], chunk_indices)[
            unique_indices
        ],
    )


def _build_pieces_around_markers(
    block: pa.Table, shared_keys: SharedKeys, window: int
) -> pa.Table:
    data, offsets = flatten_bytes(block["text"])
    marker_runs = _find_marker_runs(data, offsets, window)

    def extract_pieces(starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        text = data.tobytes()
        spans = zip(starts.tolist(), (ends + window - 1).tolist())
        return pa.array([text[start:end] for start, end in spans], pa.binary())

    routed_runs = marker_runs._replace(
        labels=assign_routes(marker_runs.labels, shared_keys)
    )
    doc_ids = block["first_id"].fill_null(MAX_DOC_ID).to_numpy()
    return build_pieces(block, offsets, routed_runs, extract_pieces, doc_ids)


def _min_doc_id_per_window(
    pieces: pa.Array, doc_ids: np.ndarray, window: int
) -> pa.Array:
    """Label each window in a shard with the lowest ID of any document that contains it."""
    data, offsets = flatten_bytes(pieces)
    starts, piece_indices = sliding_window_starts(offsets, window)
    is_window_start = np.zeros(len(data), bool)
    window_doc_ids = np.zeros(len(data), np.int64)
    is_window_start[starts], window_doc_ids[starts] = True, doc_ids[piece_indices]
    suffixes = build_suffix_array(data, window)
    suffixes = suffixes[is_window_start[suffixes]]
    group_starts = np.flatnonzero(build_lcp_array(data, suffixes, window) < window)
    min_doc_ids = np.minimum.reduceat(window_doc_ids[suffixes], group_starts)
    window_doc_ids[suffixes] = np.repeat(
        min_doc_ids, np.diff(group_starts, append=len(suffixes))
    )
    return build_span_lists(
        starts, starts + window, offsets, mark=window_doc_ids[starts]
    )


def _remove_spans(
    texts: pa.Array,
    spans: pa.Array,
    is_later_copy: pa.Array,
    window: int,
    whole_characters: bool,
) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    starts, ends = maximal_spans(spans, offsets)
    is_fully_removed = is_later_copy.to_numpy(zero_copy_only=False) & (
        np.diff(offsets) >= window
    )
    span_mask = ~is_fully_removed[find_segment_indices(starts, offsets)]
    starts = np.sort(np.append(starts[span_mask], offsets[:-1][is_fully_removed]))
    ends = np.sort(np.append(ends[span_mask], offsets[1:][is_fully_removed]))
    if whole_characters:
        is_continuation_byte = np.append(data >> 6 == 0b10, False)
        for _ in range(3):
            starts = starts + is_continuation_byte[starts]
            ends = ends - is_continuation_byte[ends]
    keep_mask, kept_offsets = mask_outside_spans(starts, ends, offsets)
    return struct_array(
        n_bytes=np.diff(offsets),
        n_removed=np.diff(offsets - kept_offsets),
        removed=build_span_lists(starts, ends, offsets),
        kept=binary_array(data[keep_mask], kept_offsets),
    )
