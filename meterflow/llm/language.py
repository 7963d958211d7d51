"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily split into the longest phrases that occur in a language's training sample. The
phrase count times the log of the sample length estimates the cross-entropy, and the language with
the lowest estimate is chosen. One suffix automaton per language finds phrases in one step per byte.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    expr,
    lit,
    min_by,
    pmod,
    sort_array,
    xxhash64,
)

from meterflow.llm.arrays import concat_ranges
from meterflow.llm.batches import flatten_bytes, chunked_arrow_udf, struct_array
from meterflow.llm.frames import text_or_empty, with_struct_fields

UNDETERMINED = "und"
EXCERPT_CHARS = 256
CHUNK_BYTES = 512
MAX_LANGUAGES = 256
SPACE = ord(" ")


class SuffixAutomaton:
    """The minimal automaton that accepts every substring of a sample."""

    def __init__(self, sample: bytes):
        alphabet = sorted(set(sample))
        self.bits_per_phrase = math.log2(len(sample))
        # Column 0 is reserved for bytes that do not occur in the sample.
        self._columns = np.zeros(256, np.uint8)
        self._columns[alphabet] = np.arange(1, len(alphabet) + 1)
        states = _build_suffix_states(sample.translate(self._columns.tobytes()))
        self._shape = len(states) + 1, len(alphabet) + 1
        width = self._shape[1]
        cells = (
            state * width + column
            for state, arcs in enumerate(states)
            for column in arcs
        )
        self._cells = np.fromiter(cells, np.int32)
        self._targets = np.fromiter(
            (t * width for arcs in states for t in arcs.values()), np.int32
        )

    def count_phrases(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Count phrases per chunk of ``data``, vectorized. Chunks must be sorted longest first."""
        table, dead_state_row = self._parsing_table()
        columns = np.frombuffer(
            data.tobytes().translate(self._columns.tobytes()), np.uint8
        )
        rows = np.full(len(starts), dead_state_row)
        phrase_counts = np.zeros(len(starts), np.int32)
        active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        for step, n_active in enumerate(active_counts.tolist()):
            cells = table.take(rows[:n_active] + columns[step:].take(starts[:n_active]))
            phrase_counts[:n_active] += cells & 1
            rows = cells >> 1
        return phrase_counts

    def _parsing_table(self) -> tuple[np.ndarray, int]:
        """Build the flattened transition table, indexed by state and byte.

        Each entry is twice the next state's row offset, plus one if a new phrase starts. Also
        returns the row offset of a state with no transitions, from which any byte starts a phrase.
        """
        n_states, width = self._shape
        dead_state_row = (n_states - 1) * width
        restart_rows = np.full(width, dead_state_row, np.int32)
        restart_rows[self._cells[: width - 1]] = self._targets[: width - 1]
        table = np.tile(2 * restart_rows + 1, n_states)
        table[self._cells] = 2 * self._targets
        return table, dead_state_row


def _build_suffix_states(sample: bytes) -> list[dict[int, int]]:
    """Build each state's transitions using the online construction of Blumer et al. (1985)."""
    transitions = [{}]
    suffix_links = [-1]
    depths = [0]
    last = 0
    for symbol in sample:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        depths.append(depths[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = target = transitions[state][symbol]
        if depths[target] > depths[state] + 1:
            clone = len(transitions)
            transitions.append(transitions[target].copy())
            suffix_links.append(suffix_links[target])
            depths.append(depths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = suffix_links[state]
    return transitions


def train_language_models(
    labelled_df: DataFrame, max_excerpts: int = 512
) -> dict[str, SuffixAutomaton]:
    """Build an automaton for each value of ``lang`` from a bounded sample of ``text``.

    An excerpt is ``EXCERPT_CHARS`` characters from the middle of a text. Each language's excerpts
    are hashed into ``max_excerpts`` buckets, and the one with the lowest hash in each is sampled.
    Rows with no label or no letters are ignored. To bound the model size, more than
    ``MAX_LANGUAGES`` labels raise a ``ValueError``.
    """
    start_sql = f"greatest((length(text) - {EXCERPT_CHARS}) DIV 2, 1)"
    excerpt_sql = f"substring(text, int({start_sql}), {EXCERPT_CHARS})"
    fallback_sql = rf"regexp_substr(text, r'(?s)\p{{L}}.{{0,{EXCERPT_CHARS - 1}}}')"
    samples = (
        labelled_df.select(col("lang").cast("string"), text_or_empty().alias("text"))
        .filter(r"lang IS NOT NULL AND text RLIKE r'\p{L}'")
        .withColumn("excerpt", expr(excerpt_sql))
        .selectExpr(
            "lang", rf"if(excerpt RLIKE r'\p{{L}}', excerpt, {fallback_sql}) AS excerpt"
        )
        .withColumn("hash", xxhash64("excerpt"))
        .groupBy("lang", pmod("hash", lit(max_excerpts)))
        .agg(min_by("excerpt", "hash").alias("excerpt"))
        .groupBy("lang")
        .agg(array_join(sort_array(collect_list("excerpt")), " "))
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(samples) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} language labels.")
    normalized_samples = {
        lang: _normalize_texts(pa.array([text]))[0] for lang, text in samples
    }
    return {
        lang: SuffixAutomaton(data.tobytes())
        for lang, data in normalized_samples.items()
    }


def identify_language(
    docs: DataFrame, language_models: Mapping[str, SuffixAutomaton]
) -> DataFrame:
    """Add ``lang_pred`` and ``score``, predicted from the full ``text`` and no other column.

    The score is the predicted language's probability times the fraction of bytes that extend a
    phrase, so it is near 0 for a script unseen in training. Ties are broken alphabetically by label.
    The result is ``und`` and 0 if the text is null or has no letters, or if there are no models.
    Rows are scored independently. Other columns pass through unless an output has the same name.
    """
    models = sorted(language_models.items())
    predict_udf = chunked_arrow_udf(
        lambda texts: _predict(texts, models), "lang_pred string, score double"
    )
    return with_struct_fields(docs, predict_udf(text_or_empty()))


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased texts as a flat byte array with offsets.

    Each text is padded with a space on both sides, and runs of ASCII non-letters collapse to a
    single space.
    """
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    data = np.where((data - ord("a") < 26) | (data >= 0x80), data, np.uint8(SPACE))
    data = np.insert(data, np.repeat(offsets, 2)[1:-1], SPACE)
    offsets = offsets + 2 * np.arange(len(offsets))
    is_extra_space = np.zeros(len(data), bool)
    is_extra_space[1:] = (data[1:] == SPACE) & (data[:-1] == SPACE)
    is_extra_space[offsets[:-1]] = False
    return data[~is_extra_space], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )


def _predict(texts: pa.Array, models: list[tuple[str, SuffixAutomaton]]) -> pa.Array:
    labels = pa.array([*(label for label, _ in models), UNDETERMINED])
    if not models:
        return struct_array(
            lang_pred=pa.repeat(labels[0], len(texts)), score=np.zeros(len(texts))
        )
    # Split long texts into chunks for vectorized parsing; phrases cannot span chunk boundaries.
    data, offsets = _normalize_texts(texts)
    sizes = np.diff(offsets)
    chunk_counts = -(-sizes // CHUNK_BYTES)
    text_indices = np.repeat(np.arange(len(sizes)), chunk_counts)
    starts = offsets[text_indices] + concat_ranges(0, chunk_counts) * CHUNK_BYTES
    lengths = np.minimum(offsets[text_indices + 1] - starts, CHUNK_BYTES)
    order = np.argsort(-lengths, kind="stable")
    text_indices, starts, lengths = text_indices[order], starts[order], lengths[order]
    counts = (automaton.count_phrases(data, starts, lengths) for _, automaton in models)
    phrase_counts = np.stack(
        [np.bincount(text_indices, count, len(sizes)) for count in counts]
    )

    bits = phrase_counts * np.array(
        [[automaton.bits_per_phrase] for _, automaton in models]
    )
    best_indices = bits.argmin(axis=0)
    probability = 1 / np.exp2(bits.min(axis=0) - bits).sum(axis=0)
    continuation_ratio = 1 - phrase_counts[best_indices, np.arange(len(sizes))] / sizes
    has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    return struct_array(
        lang_pred=labels.take(np.where(has_letter, best_indices, len(models))),
        score=probability * continuation_ratio * has_letter,
    )
