"""Vectorised building blocks for the work inside a task."""

from __future__ import annotations

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, so that every bit depends on all."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` values from each position on. Past the end, values count as 0."""
    hashes = values.copy()
    for step in range(1, width):
        hashes *= GOLDEN_GAMMA
        hashes[:-step] += values[step:]
    return mix64(hashes)


def sliding_max(values: np.ndarray, width: int) -> np.ndarray:
    """The greatest of the ``width`` values from each position on, or of those that are left."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        wider = np.empty_like(values)
        np.maximum(values[:-step], values[step:], out=wider[:-step])
        wider[-step:] = values[-step:]
        values, reach = wider, reach + step
    return values


def sliding_uint64_keys(data: np.ndarray, spare: int) -> np.ndarray:
    """The eight bytes from each position on as one number that sorts as they do.

    Zeros follow the data, and the result has ``spare`` more positions than it.
    """
    padded = np.concatenate([data, np.zeros(spare + 8, np.uint8)])
    return np.ndarray(len(data) + spare, ">u8", padded, strides=(1,)).astype(np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive parts of these lengths begin, followed by where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges ``[start, start + length)``, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sliding_window_starts(
    offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """The start and the part of every run of ``width`` items that lies within one part."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return concat_ranges(offsets[:-1], counts), np.repeat(
        np.arange(len(counts)), counts
    )


def find_segment_indices(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The part that each position lies in."""
    return np.searchsorted(offsets, positions, side="right") - 1


def group_start_mask(*columns: np.ndarray) -> np.ndarray:
    """True at the first row and wherever a column differs from the row before."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray, *labels: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Join neighbouring intervals that touch or overlap and have equal labels.

    The intervals come in order of their starts. Returns starts, ends and labels.
    """
    opens = group_start_mask(*labels)
    opens[1:] |= starts[1:] > np.maximum.accumulate(ends)[:-1]
    first = np.flatnonzero(opens)
    return (
        starts[first],
        np.maximum.reduceat(ends, first),
        *(label[first] for label in labels),
    )


def find(ordered: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``wanted`` occur in an ascending array, and where: indices into each."""
    if not len(ordered):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    places = np.minimum(np.searchsorted(ordered, wanted), len(ordered) - 1)
    found = np.flatnonzero(ordered[places] == wanted)
    return found, places[found]
