"""Count hashed keys, such as shingles, across a corpus and look up each text's shared keys.

A corpus has about as many keys as words, so one Spark row per key would be several times its
size. Instead, the distinct texts are stored in *blocks*, and each block's keys are shuffled as
sorted, compressed tables of about four bytes per key.

The tables are merged in a butterfly network: at each hop, a node partitions its table into at most
``fan_out`` key ranges and merges as many incoming parts. No node holds much more than one block's
keys, regardless of key skew. Totals for keys that occur more than once return along the same path.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    arrow_udf,
    col,
    monotonically_increasing_id,
    octet_length,
    shiftleft,
    spark_partition_id,
)

from meterflow.llm.arrays import group_start_mask, find, mix64, lengths_to_offsets
from meterflow.llm.batches import iter_run_slices
from meterflow.llm.frames import digest, store, text_or_empty

# Row indices of a key table, which is a matrix with one column per key.
KEY, COUNT, OWNER = range(3)
MESSAGE_SCHEMA = "node long, sender long, entries binary"
# Keys are truncated to the bit length of the corpus size in bytes plus this many bits.
SPARE_KEY_BITS = 9

KeyExtractor = Callable[
    [pa.RecordBatch], tuple[np.ndarray, np.ndarray | int, np.ndarray | int]
]


@dataclass(frozen=True)
class SizingConfig:
    """Tuning options for how much data a task holds in memory. They do not affect results.

    A block contains about ``block_bytes`` of text, or a single longer text. A shard, in which
    duplicate candidates are compared, contains one to two times ``shard_bytes``.
    """

    block_bytes: int = 4 << 20
    shard_bytes: int = 2 << 20
    fan_out: int = 1024


def deduplicate_texts(docs: DataFrame, sizing: SizingConfig) -> DataFrame:
    """Materialize each distinct text with its ``digest``, ``copies``, lowest doc_id and ``block``.

    Duplicates are combined before the shuffle, so a large group costs no more than a small one.
    ``text_id`` uniquely identifies each stored row.
    """

    def assign_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        base_offset = 0
        for sizes in batches:
            offsets = base_offset + lengths_to_offsets(sizes.to_numpy() + 1)
            base_offset = offsets[-1]
            yield pa.array(offsets[:-1] // sizing.block_bytes)

    local_block_id = arrow_udf(assign_blocks, "long").asNondeterministic()(
        octet_length("text")
    )
    partition_prefix = shiftleft(spark_partition_id().cast("long"), 24)
    return store(
        docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
        .groupBy(digest(col("text")).alias("digest"))
        .agg(
            any_value("text").alias("text"),
            F.count("*").alias("copies"),
            F.min("doc_id").alias("first_id"),
        )
        .withColumn("block", partition_prefix + local_block_id)
        .withColumn("text_id", monotonically_increasing_id())
    )


class SharedKeys:
    """Lookup table of corpus-wide totals for a block's keys that occur more than once."""

    def __init__(self, entries: np.ndarray, shift: int):
        self._entries, self._shift = entries, shift

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the count and owner of each hash, or 0 for both if it is not shared."""
        order = np.argsort(hashes)
        hits, entry_indices = find(self._entries[KEY], hashes[order] >> self._shift)
        totals = np.zeros((2, len(hashes)), np.uint64)
        totals[:, order[hits]] = self._entries[COUNT:, entry_indices]
        return totals[0], totals[1]


def map_blocks_with_shared_keys(
    texts_df: DataFrame,
    extract_keys: KeyExtractor,
    block_fn: Callable[[pa.Table, SharedKeys], pa.Table],
    schema: str,
    sizing: SizingConfig,
) -> DataFrame:
    """Count keys across all texts, then call ``block_fn`` on each block with its key totals.

    ``texts_df`` is the output of :func:`deduplicate_texts`. ``extract_keys`` returns 64-bit hashes,
    counts and owners for a batch of rows from one block. Each key is aggregated to its total count
    and maximum owner; keys whose owner is still 0 are omitted. Hashes are truncated for the
    shuffle, so about one key in a thousand collides with another and shares its totals.
    """
    num_blocks = max(texts_df.select("block").distinct().count(), 1)
    num_hops = next(n for n in count(1) if sizing.fan_out**n >= num_blocks)
    fan_out = next(n for n in count(1) if n**num_hops >= num_blocks)
    key_bits = min((num_blocks * sizing.block_bytes).bit_length() + SPARE_KEY_BITS, 63)

    def partition_entries(
        entries: np.ndarray, sender: int, node: int, hop: int
    ) -> pa.Table:
        """Range-partition a key table into messages addressed to the nodes of the given hop."""
        range_size = (2**key_bits // fan_out**num_hops + 1) * fan_out ** (
            num_hops - hop
        )
        nodes = (
            node - node % fan_out**hop + (entries[KEY] // range_size).astype(np.int64)
        )
        return _parts(
            [
                (nodes[part.start], sender, entries[:, part])
                for part in iter_run_slices(nodes)
            ]
        )

    def emit_block_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block_ids = batch["block"].to_numpy()
            nodes = mix64(block_ids.astype(np.uint64)) % fan_out**num_hops
            for block_slice in iter_run_slices(block_ids):
                hashes, counts, owners = extract_keys(batch[block_slice])
                entries = np.empty((3, len(hashes)), np.uint64)
                entries[KEY], entries[COUNT], entries[OWNER] = (
                    hashes >> (64 - key_bits),
                    counts,
                    owners,
                )
                block_id = int(block_ids[block_slice.start])
                node = int(nodes[block_slice.start])
                yield from partition_entries(
                    _merge_counts([entries]), block_id, node, 1
                ).to_batches()

    def compute_responses(messages_df: DataFrame, hop: int) -> DataFrame:
        def merge_and_forward(key: tuple, received: pa.Table) -> pa.Table:
            return partition_entries(
                _merge_counts(_tables(received)),
                key[0].as_py(),
                key[0].as_py(),
                hop + 1,
            )

        by_node = messages_df.groupBy("node")
        if hop == num_hops:
            return by_node.applyInArrow(_resolve_totals, MESSAGE_SCHEMA)
        responses_df = compute_responses(
            by_node.applyInArrow(lambda k, t: merge_and_forward(k, t), MESSAGE_SCHEMA),
            hop + 1,
        )
        return by_node.cogroup(responses_df.groupBy("node")).applyInArrow(
            _propagate_totals, MESSAGE_SCHEMA
        )

    def process_block(block: pa.Table, answers: pa.Table) -> pa.Table:
        return block_fn(block, SharedKeys(_merge_responses(answers), 64 - key_bits))

    messages_df = texts_df.select("text", "copies", "block", "text_id").mapInArrow(
        emit_block_counts, MESSAGE_SCHEMA
    )
    responses_df = store(compute_responses(messages_df, 1))
    return (
        texts_df.groupBy("block")
        .cogroup(responses_df.groupBy("node"))
        .applyInArrow(process_block, schema)
    )


def _merge_counts(tables: list[np.ndarray]) -> np.ndarray:
    entries = np.concatenate(tables, axis=1)
    order = np.argsort(entries[KEY])
    keys = entries[KEY][order]
    group_starts = np.flatnonzero(group_start_mask(keys))
    counts = np.add.reduceat(entries[COUNT][order], group_starts)
    return np.stack(
        [
            keys[group_starts],
            counts,
            np.maximum.reduceat(entries[OWNER][order], group_starts),
        ]
    )


def _merge_responses(answers: pa.Table) -> np.ndarray:
    """Merge response messages into one table of totals, deduplicated by key."""
    entries = np.concatenate([np.zeros((3, 0), np.uint64), *_tables(answers)], axis=1)
    return entries.take(np.unique(entries[KEY], return_index=True)[1], axis=1)


def _resolve_totals(received: pa.Table) -> pa.Table:
    tables = _tables(received)
    totals = _merge_counts(tables)
    shared_totals = totals.compress((totals[COUNT] > 1) & (totals[OWNER] > 0), axis=1)
    return _build_responses(received, tables, shared_totals)


def _propagate_totals(received: pa.Table, answers: pa.Table) -> pa.Table:
    return _build_responses(received, _tables(received), _merge_responses(answers))


def _build_responses(
    received: pa.Table, tables: list[np.ndarray], shared_totals: np.ndarray
) -> pa.Table:
    """Build a response for each sender with the totals of the shared keys it sent."""
    match_indices = (find(shared_totals[KEY], table[KEY])[1] for table in tables)
    senders = received["sender"].to_pylist()
    return _parts(
        [
            (node, 0, shared_totals.take(idx, axis=1))
            for node, idx in zip(senders, match_indices)
            if len(idx)
        ]
    )


def _parts(messages: list[tuple[int, int, np.ndarray]]) -> pa.Table:
    """Serialize key tables into compressed messages.

    Keys are delta-encoded and bytes are grouped by significance, so the payload is mostly zeros.
    """
    compressor = zstandard.ZstdCompressor(level=1)
    payloads = []
    for _, _, entries in messages:
        delta_encoded = entries.astype("<u8", order="C")
        delta_encoded[KEY, 1:] -= entries[KEY, :-1]
        byte_planes = delta_encoded.view(np.uint8).reshape(3, -1, 8).transpose(0, 2, 1)
        payloads.append(compressor.compress(np.ascontiguousarray(byte_planes).ravel()))
    return pa.table(
        {
            "node": pa.array([node for node, _, _ in messages], pa.int64()),
            "sender": pa.array([sender for _, sender, _ in messages], pa.int64()),
            "entries": pa.array(payloads, pa.binary()),
        }
    )


def _tables(messages: pa.Table) -> list[np.ndarray]:
    decompressor = zstandard.ZstdDecompressor()
    tables = []
    for payload in messages["entries"].to_pylist():
        byte_planes = np.frombuffer(decompressor.decompress(payload), np.uint8).reshape(
            3, 8, -1
        )
        entries = np.zeros((3, byte_planes.shape[2]), "<u8")
        entry_bytes = entries.view(np.uint8).reshape(3, -1, 8)
        for row, plane in zip(*np.nonzero(byte_planes.max(axis=2))):
            entry_bytes[row, :, plane] = byte_planes[row, plane]
        np.cumsum(entries[KEY], out=entries[KEY])
        tables.append(entries)
    return tables
