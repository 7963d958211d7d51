"""An exact similarity self-join for strings within an edit distance of two.

Two edits affect at most two positions, so two similar strings become equal once the right two
positions are deleted from both. Candidate pairs must share the hash of such a remainder, their
*deletion signature*; sharing only a block or a prefix is not enough.

In a short string, a position is one character. That would generate too many signatures for a long
string, so it is split into six segments, and a position is one segment.
"""

from __future__ import annotations

from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql.functions import levenshtein

from meterflow.execution import get_shuffle_partitions
from meterflow.functions.evaluation import evaluate_once

MAX_EDITS = 2
MAX_SHORT_TEXT_LENGTH = 32
NUM_SEGMENTS = 6

# Possible length changes, in characters, of the two edited segments in the longer string.
LENGTH_DELTAS = [
    (first, second)
    for first, second in product(range(-MAX_EDITS, MAX_EDITS + 1), repeat=2)
    if abs(first) + abs(second) <= MAX_EDITS and first + second >= 0
]


def edit_distance_self_join(texts: DataFrame) -> DataFrame:
    """Return each unique pair of different strings in a block with an edit distance of at most two.

    Takes distinct ``block, text`` rows and returns ``block, text_a, text_b, edit_distance``.
    """
    # Each string explodes into many rows, so partitions must not be sized by input bytes.
    texts = texts.repartition(
        get_shuffle_partitions(texts.sparkSession), "text", "block"
    )
    short_signatures = _character_deletion_signatures(
        texts.filter(f"length(text) <= {MAX_SHORT_TEXT_LENGTH}")
    )
    long_texts = texts.filter(f"length(text) > {MAX_SHORT_TEXT_LENGTH - MAX_EDITS}")
    long_pairs = _join_on_signatures(
        _segment_deletion_signatures(long_texts, [(0, 0)]),
        _segment_deletion_signatures(long_texts, LENGTH_DELTAS),
    )
    distance = evaluate_once(levenshtein("text_a", "text_b", MAX_EDITS))
    pairs = (
        _join_on_signatures(short_signatures, short_signatures)
        .union(long_pairs)
        .distinct()
    )
    return pairs.withColumn("edit_distance", distance).filter("edit_distance > 0")


def _join_on_signatures(shorter: DataFrame, longer: DataFrame) -> DataFrame:
    # Force a sort-merge join: Spark's size estimate ignores the many signatures per string and
    # could trigger a broadcast.
    return (
        shorter.withColumnRenamed("text", "text_a")
        .hint("merge")
        .join(longer.withColumnRenamed("text", "text_b"), ["remainder", "block"])
        .filter("(length(text_a), text_a) < (length(text_b), text_b)")
        .drop("remainder")
    )


def _character_deletion_signatures(texts: DataFrame) -> DataFrame:
    """Hash each string with characters ``i`` and ``j`` deleted. Positions past the end are no-ops.

    Signatures are deduplicated without a shuffle, since the input is already partitioned by text.
    """
    remainder = "left(text, i - 1) || substring(text, i + 1, j - i - 1) || substring(text, j + 1)"
    return (
        texts.selectExpr("*", "explode(sequence(1, length(text) + 1)) AS i")
        .selectExpr("*", "explode(sequence(i + 1, greatest(length(text), i) + 1)) AS j")
        .selectExpr("block", "text", f"xxhash64({remainder}) AS remainder")
        .distinct()
    )


def _segment_deletion_signatures(
    texts: DataFrame, deltas: list[tuple[int, int]]
) -> DataFrame:
    """Hash each string with segments ``i`` and ``j`` deleted, for every pair and length delta.

    Segment boundaries are based on ``size``, the length of the string before the edits.
    """
    deletions = ", ".join(
        f"({i}, {j}, {delta_i}, {delta_j})"
        for (i, j), (delta_i, delta_j) in product(
            combinations(range(NUM_SEGMENTS), 2), deltas
        )
    )

    def slice_segments(first: str, end: str, offset: str) -> str:
        start, stop = (f"({index}) * size DIV {NUM_SEGMENTS}" for index in (first, end))
        return f"substring(text, {start} + {offset} + 1, {stop} - {start})"

    substrings = [
        slice_segments("0", "i", "0"),
        slice_segments("i + 1", "j", "grown_i"),
        slice_segments("j + 1", str(NUM_SEGMENTS), "grown_i + grown_j"),
    ]
    return (
        texts.selectExpr(
            "block", "text", f"inline(array({deletions})) AS (i, j, grown_i, grown_j)"
        )
        .selectExpr("*", "length(text) - grown_i - grown_j AS size")
        .selectExpr(
            "block",
            "text",
            f"xxhash64(size, i, j, {', '.join(substrings)}) AS remainder",
        )
    )
