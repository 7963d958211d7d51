"""Partition candidate duplicate substrings of a corpus into shards of bounded size.

A *window* is a run of bytes or words of the minimum duplicate length. Each candidate window is
assigned a *route*, a partition key that depends only on its content, so identical windows are
co-located in one shard. Adjacent windows with the same route are shuffled as one *piece* of text.

Most passages are routed by the id of one text chunk that contains them, so a duplicate is shuffled
as a few long pieces. Frequent passages are routed by their own hash, which splits all copies at the
same boundaries, so identical pieces are compared only once. Routes that are still too large are
split into individual windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    inline,
    length,
    lit,
    posexplode,
    struct,
    when,
)

from meterflow.llm.arrays import (
    group_start_mask,
    merge_intervals,
    mix64,
    lengths_to_offsets,
    find_segment_indices,
    concat_ranges,
)
from meterflow.llm.batches import (
    list_array,
    flatten_lists,
    iter_run_slices,
    struct_array,
)
from meterflow.llm.frames import digest, store
from meterflow.llm.tally import SharedKeys, SizingConfig

PIECES_SCHEMA = "text_id long, at long, route long, piece binary, weight long"
SPANS_SCHEMA = "array<struct<start long, end long>>"
MATCHES_SCHEMA = (
    "digest binary, route long, found array<struct<start long, end long, mark long>>"
)
HOT_KEY_THRESHOLD = 128
# Maximum number of windows per piece. Only periodic text produces long runs on a hot-key route,
# and a low limit makes nearly all of its pieces identical.
LONGEST_PIECE, LONGEST_FREQUENT_PIECE = 4096, 48


class WindowRuns(NamedTuple):
    """Runs of consecutive windows, as ranges of window start offsets in the concatenated texts."""

    starts: np.ndarray
    ends: np.ndarray
    labels: np.ndarray


def make_chunk_ids(text_ids: np.ndarray, chunk_indices: np.ndarray) -> np.ndarray:
    """Return a nonzero id for each text chunk, used to identify the owner of a key."""
    return (text_ids.astype(np.uint64) + 1) | (chunk_indices.astype(np.uint64) << 56)


def assign_routes(hashes: np.ndarray, shared_keys: SharedKeys) -> np.ndarray:
    """Return the route for the windows containing each key, or 0 if the key occurs only once.

    Hot keys get odd routes; all other routes are even.
    """
    counts, owners = shared_keys.look_up(hashes)
    return np.where(
        counts > HOT_KEY_THRESHOLD, hashes | 1, (mix64(owners) << 2 | 2) * (owners > 0)
    )


def build_pieces(
    batch: pa.Table,
    offsets: np.ndarray,
    routed_runs: WindowRuns,
    extract_text: Callable[[np.ndarray, np.ndarray], pa.Array],
    weights: np.ndarray,
) -> pa.Table:
    """Convert routed windows to ``PIECES_SCHEMA`` rows.

    ``extract_text`` returns the text covered by each run of windows.
    """
    starts, ends, routes = (column[routed_runs.labels != 0] for column in routed_runs)
    starts, ends, routes, text_indices = merge_intervals(
        starts, ends, routes, find_segment_indices(starts, offsets)
    )
    max_windows = np.where(routes & 1, LONGEST_FREQUENT_PIECE, LONGEST_PIECE)
    piece_counts = -((starts - ends) // max_windows)
    columns = starts, ends, routes, text_indices, max_windows
    starts, ends, routes, text_indices, max_windows = (
        np.repeat(column, piece_counts) for column in columns
    )
    starts = starts + concat_ranges(0, piece_counts) * max_windows
    return pa.table(
        {
            "text_id": batch["text_id"].to_numpy()[text_indices],
            "at": starts - offsets[text_indices],
            "route": routes.view(np.int64),
            "piece": extract_text(starts, np.minimum(ends, starts + max_windows)),
            "weight": weights[text_indices],
        }
    )


def compare_pieces(
    pieces: DataFrame,
    piece_windows: Column,
    aggregate_weights: Callable[[str], Column],
    compare: Callable[[pa.Array, np.ndarray], pa.Array],
    sizing: SizingConfig,
) -> DataFrame:
    """Run ``compare`` on each shard and return ``text_id, weight, start, end, mark`` per match.

    ``compare`` takes a shard's distinct pieces and their weights, and returns the output of
    :func:`build_span_lists`. ``aggregate_weights`` combines the weights of identical pieces.
    ``piece_windows`` is an array expression listing every window of ``piece``.
    """
    metadata_columns = {"digest": digest(col("piece")), "size": length("piece")}
    pieces = store(pieces.withColumns(metadata_columns))
    route_sizes = (
        pieces.select("route", "digest", "size").distinct().groupBy("route").sum("size")
    )
    skewed_routes = store(
        route_sizes.filter(col("sum(size)") > sizing.shard_bytes).select("route")
    )
    if not skewed_routes.isEmpty():
        pieces = store(_split_skewed_routes(pieces, skewed_routes, piece_windows))

    def compare_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_shards(batches, sizing.shard_bytes // 4):
            span_lists = compare(shard["piece"], shard["weight"].to_numpy())
            matches = shard.select(["digest", "route"]).append_column(
                "found", span_lists
            )
            yield matches.filter(pc.greater(span_lists.value_lengths(), 0))

    matches = (
        pieces.groupBy("route", "piece")
        .agg(aggregate_weights("weight").alias("weight"))
        .repartition("route")
        .sortWithinPartitions("route")
        .withColumn("digest", digest(col("piece")))
        .mapInArrow(compare_shards, MATCHES_SCHEMA)
    )
    return (
        pieces.join(matches, ["digest", "route"])
        .select("text_id", "weight", "at", inline("found"))
        .selectExpr(
            "text_id", "weight", "at + start AS start", "at + end AS end", "mark"
        )
    )


def _split_skewed_routes(
    pieces: DataFrame, skewed_routes: DataFrame, piece_windows: Column
) -> DataFrame:
    """Explode the pieces of skewed routes into individual windows, each routed by its own hash."""
    exploded = posexplode(
        when(col("is_crowded"), piece_windows).otherwise(array("piece"))
    )
    return (
        pieces.join(skewed_routes.withColumn("is_crowded", lit(True)), "route", "left")
        .select("text_id", "at", "route", "weight", "is_crowded", exploded)
        .select(
            "text_id",
            "weight",
            expr("at + pos AS at"),
            expr("if(is_crowded, xxhash64(col), route) AS route"),
            col("col").alias("piece"),
            digest(col("col")).alias("digest"),
        )
    )


def _iter_shards(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch route-sorted pieces into shards of about ``target_bytes``, keeping routes intact."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        byte_offsets = lengths_to_offsets(pc.binary_length(batch["piece"]).to_numpy())[
            :-1
        ]
        route_starts = np.maximum.accumulate(
            byte_offsets * group_start_mask(batch["route"].to_numpy())
        )
        *complete, last = (
            batch[rows]
            for rows in iter_run_slices(route_starts // max(target_bytes, 1))
        )
        yield from complete
        pending = [last]
    yield from pending


def build_span_lists(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray, **labels: np.ndarray
) -> pa.Array:
    """Merge sorted spans of the concatenated texts into per-text lists with relative offsets."""
    starts, ends, text_indices, *label_values = merge_intervals(
        starts, ends, find_segment_indices(starts, offsets), *labels.values()
    )
    base_offsets = offsets[text_indices]
    spans = struct_array(
        start=starts - base_offsets,
        end=ends - base_offsets,
        **dict(zip(labels, label_values)),
    )
    return list_array(spans, np.searchsorted(text_indices, np.arange(len(offsets))))


def spans_by_text(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Return ``digest, first_id, spans`` per text. A text has at most as many spans as windows."""
    span_lists = spans.groupBy("text_id").agg(
        collect_list(struct("start", "end")).alias("spans")
    )
    return texts.join(span_lists, "text_id", "left").select(
        "digest", "first_id", "spans"
    )


def maximal_spans(
    span_lists: pa.Array, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge each text's spans into maximal intervals, as offsets into the concatenated texts."""
    spans, list_offsets = flatten_lists(span_lists)
    base_offsets = np.repeat(offsets[:-1], np.diff(list_offsets))
    starts, ends = (
        base_offsets + spans.field(name).to_numpy() for name in ("start", "end")
    )
    order = np.argsort(starts)
    return merge_intervals(starts[order], ends[order], base_offsets[order])[:2]


def mask_outside_spans(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the items outside the sorted spans, and the text offsets after filtering."""
    boundaries = np.concatenate(
        [[0], np.stack([starts, ends], axis=1).ravel(), offsets[-1:]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    return (
        keep_mask,
        offsets - lengths_to_offsets(ends - starts)[np.searchsorted(starts, offsets)],
    )
