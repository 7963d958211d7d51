"""Pack tokenized documents into training sequences, splitting only those that exceed the capacity.

A single packing plan is computed for the corpus from the histogram of piece lengths, which has at
most ``capacity`` rows. Each piece is then assigned a slot by its rank among pieces of equal length.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from meterflow.llm.batches import binary_array, flatten_lists, chunked_arrow_udf
from meterflow.llm.frames import nest_columns, store, text_or_empty, unnest_columns
from meterflow.llm.packing_plan import PackingPattern, plan_packing
from meterflow.llm.tokens import Vocabulary
from meterflow.operators.sequences import with_sums_before

ID_BYTES = 4
RANK_BATCH_SIZE = 1 << 20
SLOT_FIELDS = [
    "length",
    "first_rank",
    "end_rank",
    "times",
    "first_sequence",
    "first_offset",
]


def tokenize_and_split(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize ``text``, append ``eos_id`` and split into pieces of at most ``capacity`` tokens.

    Returns ``doc_id, piece, start, length`` and ``ids``, encoded as little-endian 32-bit integers
    for training loaders to memory-map. Null or empty text yields one piece containing only
    ``eos_id``. Rows are split independently, even with null or duplicate ids. Other columns are
    ignored.
    """

    def encode_token_ids(texts: pa.Array) -> pa.Array:
        ids, offsets = flatten_lists(vocabulary.encode(texts))
        ids_with_eos = np.insert(ids.to_numpy().astype("<u4"), offsets[1:], eos_id)
        return binary_array(
            ids_with_eos, (offsets + np.arange(len(offsets))) * ID_BYTES
        )

    ids = chunked_arrow_udf(encode_token_ids, "binary")(text_or_empty())
    piece_bytes = capacity * ID_BYTES
    return (
        docs.select("doc_id", ids.alias("ids"))
        .withColumn(
            "piece",
            expr(f"explode(sequence(0, int((length(ids) - 1) DIV {piece_bytes})))"),
        )
        .withColumn(
            "ids", expr(f"substring(ids, piece * {piece_bytes} + 1, {piece_bytes})")
        )
        .selectExpr(
            "doc_id",
            "piece",
            f"piece * {capacity}L AS start",
            f"length(ids) DIV {ID_BYTES} AS length",
            "ids",
        )
    )


def pack_pieces(pieces: DataFrame, capacity: int, num_groups: int = 64) -> DataFrame:
    """Bin-pack pieces contiguously into sequences, adding ``sequence_id`` and ``offset``.

    ``length`` must not exceed ``capacity``; rows with a null or non-positive length get nulls.
    Other columns pass through unless their names collide with an output column. Duplicate rows each
    get their own slot. Pieces of equal length are assigned slots in input order.
    """
    length = when(col("length") > 0, col("length").cast("long")).otherwise(0)
    pieces = store(
        nest_columns(pieces, length=length, serial=monotonically_increasing_id())
    )
    capped_length = least("length", lit(capacity + 1))
    histogram = dict(
        pieces.filter("length > 0").groupBy(capped_length).count().collect()
    )
    plan = plan_packing(histogram, capacity, num_groups)
    # Safe to broadcast: each length and group adds at most a few patterns, regardless of row count.
    slots = broadcast(
        pieces.sparkSession.createDataFrame(_build_slot_table(plan)).alias("slot")
    )

    batch_id = expr(f"serial DIV {RANK_BATCH_SIZE}")
    ranked = with_sums_before(
        pieces, ["length"], batch_id, ["serial"], {"pieces": lit(1)}
    )
    join_condition = "piece.length = slot.length AND pieces_before >= first_rank AND pieces_before < end_rank"
    placement_expr = """named_struct(
        'sequence_id', first_sequence + (pieces_before - first_rank) DIV times,
        'offset', first_offset + (pieces_before - first_rank) % times * slot.length)"""
    return unnest_columns(
        ranked.alias("piece").join(slots, expr(join_condition), "left"),
        expr(placement_expr),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into ``sequence_id, ids`` and the pieces' start ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (whole, part) -> concat(whole, part)) AS ids",
            "pieces.offset AS offsets",
        )
    )


def _build_slot_table(plan: list[PackingPattern]) -> pa.Table:
    """Assign each ``(length, times)`` run in the plan a rank range among pieces of that length."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for pattern in plan:
        offset = 0
        for length, times in pattern.contents:
            first_rank = next_rank[length]
            next_rank[length] += times * pattern.sequences
            slots.append(
                (length, first_rank, next_rank[length], times, sequence_id, offset)
            )
            offset += length * times
        sequence_id += pattern.sequences
    schema = pa.schema([(name, pa.int64()) for name in SLOT_FIELDS])
    return pa.Table.from_pylist(
        [dict(zip(SLOT_FIELDS, slot)) for slot in slots], schema
    )
