"""Byte-pair encoding (BPE) as a deterministic finite automaton (DFA) over tokens.

The automaton accepts exactly the token sequences that applying the merges in order can produce
(Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA", 2024). Each word
therefore has one accepting path, and finding that path encodes it without applying any merges.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

import numpy as np

from meterflow.llm.arrays import lengths_to_offsets, concat_ranges
from meterflow.llm.batches import iter_run_slices

Merge = tuple[int, int, int]

SEPARATOR = 512
PAGE_BITS = 1024
POSITION_BATCH_SIZE = 1 << 16


class TokenAutomaton:
    """Tokenization DFA built from a list of ``(left, right, merged)`` token id merges.

    ``alphabet`` maps each input symbol, an integer below ``SEPARATOR``, to its base token. All
    transitions with the same label share a target state, so that token's id is also the state id.
    """

    def __init__(self, alphabet: Mapping[int, int], merges: Sequence[Merge]):
        vocab = {token: chr(symbol) for symbol, token in alphabet.items()}
        for left, right, merged in merges:
            if merged in vocab or left not in vocab or right not in vocab:
                raise ValueError(
                    "Each merge must make a new token out of two earlier ones."
                )
            vocab[merged] = vocab[left] + vocab[right]
        self._start = max(vocab) + 1
        self._dead = max(vocab) + 2
        self._lengths = np.array(
            [len(vocab.get(token, "")) for token in range(self._start)]
        )
        unreachable = self._add_gadgets(list(alphabet.values()), merges)
        self._index_labels(
            {t: text for t, text in vocab.items() if t not in unreachable}
        )

    def _add_gadgets(
        self, base_tokens: Sequence[int], merges: Sequence[Merge]
    ) -> set[int]:
        """Build the transition table by applying each merge to a DFA that accepts all base tokens.

        Each merge replaces every path ``left, right`` with a ``merged`` transition, and redirects
        ``left`` transitions to a copy of their target state that forbids ``right``. Each state is
        stored as a bitset of forbidden labels, split into pages that are shared between copies.
        Returns the unreachable tokens, which have no transition.
        """
        columns, range_widths = _label_columns(base_tokens, merges, self._start)
        page_ids = {0: 0, (1 << PAGE_BITS) - 1: 1}
        pages = list(page_ids)
        page_table = np.zeros((self._dead + 1, self._start // PAGE_BITS + 1), np.int32)
        page_table[self._dead] = 1
        unreachable = set()
        for (left, right, merged), width in zip(merges, range_widths):
            start = columns[right]
            end = columns[right] + width
            is_right_forbidden = (
                pages[page_table[left, start // PAGE_BITS]] >> (start % PAGE_BITS) & 1
            )
            if is_right_forbidden or left in unreachable or right in unreachable:
                unreachable.add(merged)
                continue
            page_table[merged] = page_table[right]
            for page in range(start // PAGE_BITS, (end - 1) // PAGE_BITS + 1):
                low = max(start - page * PAGE_BITS, 0)
                high = min(end - page * PAGE_BITS, PAGE_BITS)
                bits = pages[page_table[left, page]] | ((1 << high) - (1 << low))
                page_table[left, page] = page_ids.setdefault(bits, len(pages))
                if len(page_ids) > len(pages):
                    pages.append(bits)
        packed = b"".join(bits.to_bytes(PAGE_BITS // 8, "little") for bits in pages)
        self._pages = np.frombuffer(packed, np.uint8).reshape(len(pages), -1)
        self._rows, self._columns = page_table, np.array(columns, np.int32)
        return unreachable

    def _index_labels(self, vocab: Mapping[int, str]) -> None:
        """Build a double-array trie of the labels, where a node's child is at ``base + symbol``."""
        children = defaultdict(set)
        for text in vocab.values():
            for end, symbol in enumerate(text):
                children[text[:end]].add(ord(symbol))
        slots, bases, size = {"": 0}, {}, SEPARATOR
        for prefix, symbols in children.items():
            bases[prefix] = size - min(symbols)
            size = bases[prefix] + max(symbols) + 1
            slots.update(
                (prefix + chr(symbol), bases[prefix] + symbol) for symbol in symbols
            )
        self._bases = np.zeros(size + SEPARATOR + 1, np.int32)
        self._parents, self._labels = np.full((2, len(self._bases)), -1, np.int32)
        self._bases[[slots[prefix] for prefix in bases]] = list(bases.values())
        self._labels[[slots[text] for text in vocab.values()]] = list(vocab)
        nonempty_prefixes = [prefix for prefix in slots if prefix]
        self._parents[[slots[p] for p in nonempty_prefixes]] = [
            slots[p[:-1]] for p in nonempty_prefixes
        ]

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode a batch of words and return the flattened token ids and per-word offsets.

        All words are processed in lockstep. Each prefix of a word has exactly one accepting path,
        so one state per position is enough, and it identifies that path's last transition.
        """
        lengths = np.diff(offsets)
        sequence = np.insert(symbols.astype(np.int16), offsets[1:], SEPARATOR)
        word_starts = offsets[:-1] + np.arange(len(lengths))
        states = np.full(len(sequence), self._dead, np.int32)
        states[word_starts] = self._start
        depths = concat_ranges(0, lengths).astype(
            np.min_scalar_type(lengths.max(initial=0))
        )
        order = np.argsort(depths, kind="stable")
        positions = concat_ranges(word_starts, lengths)[order]
        depths = depths[order]
        for batch_start in range(0, len(positions), POSITION_BATCH_SIZE):
            batch = slice(batch_start, batch_start + POSITION_BATCH_SIZE)
            start_indices, labels = self._labels_at(sequence, positions[batch])
            starts = positions[batch][start_indices]
            ends = starts + self._lengths[labels]
            page, bit = np.divmod(self._columns[labels], PAGE_BITS)
            byte = bit >> 3
            mask = (1 << (bit & 7)).astype(np.uint8)
            for step in iter_run_slices(depths[batch][start_indices]):
                forbidden_bits = self._pages[
                    self._rows[states[starts[step]], page[step]], byte[step]
                ]
                valid_indices = np.flatnonzero(forbidden_bits & mask[step] == 0)
                states[ends[step][valid_indices]] = labels[step][valid_indices]

        is_token_end = np.zeros(len(sequence), bool)
        cursors = word_starts + lengths
        while len(cursors := cursors[states[cursors] != self._start]):
            is_token_end[cursors] = True
            cursors = cursors - self._lengths[states[cursors]]
        return (
            states[is_token_end],
            lengths_to_offsets(is_token_end)[np.append(word_starts, len(sequence))],
        )

    def _labels_at(
        self, sequence: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find all tokens matching at each start. Returns indices into ``starts`` and labels."""
        start_indices = np.arange(len(starts)).astype(np.uint16)
        nodes = np.zeros(len(starts), np.int64)
        matches = []
        while len(start_indices):
            slots = (self._bases[nodes] + sequence[starts]).astype(np.int64)
            active = np.flatnonzero(self._parents[slots] == nodes)
            start_indices = start_indices[active]
            starts = starts[active] + 1
            nodes = slots[active]
            labels = self._labels[nodes]
            terminal = np.flatnonzero(labels >= 0)
            matches.append((start_indices[terminal], labels[terminal]))
        start_indices, labels = map(np.concatenate, zip(*matches))
        order = np.argsort(start_indices, kind="stable")
        return start_indices[order].astype(np.int64), labels[order].astype(np.int64)


def _label_columns(
    base_tokens: Sequence[int], merges: Sequence[Merge], num_tokens: int
) -> tuple[list[int], list[int]]:
    """Assign labels to bitset columns so that each merge forbids one contiguous range.

    A state that forbids a label also forbids its descendants: the tokens that later merges form by
    extending it to the right. Returns each token's column and, for each merge, the width of the
    range covering ``right`` and its descendants.
    """
    subtree_sizes = [1] * num_tokens
    relative_offsets = {}
    range_widths = []
    for left, right, merged in reversed(merges):
        relative_offsets[merged] = subtree_sizes[left]
        subtree_sizes[left] += subtree_sizes[merged]
        range_widths.append(subtree_sizes[right])
    columns, next_column = [0] * num_tokens, 0
    for token in base_tokens:
        columns[token], next_column = next_column, next_column + subtree_sizes[token]
    for left, _, merged in merges:
        columns[merged] = columns[left] + relative_offsets[merged]
    return columns, range_widths[::-1]
