"""Small synthetic corpora with varied duplicates, and pure-Python reference implementations."""

import random
import re
from collections import Counter
from itertools import combinations, groupby

from meterflow.llm.tally import SizingConfig

# Limits low enough that a small corpus exercises multi-hop routing, many shards and skewed routes.
SMALL_SIZING = SizingConfig(block_bytes=3000, shard_bytes=600, fan_out=4)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "é" * 70,
    "\x00" * 90,
    "a " * 120,
    "😀  ß\x0bİ " * 30,
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(rng, count):
    return ["".join(rng.choices("abcdeéAB", k=rng.randint(1, 6))) for _ in range(count)]


def generate_corpus_with_duplicates(seed, size=120):
    """Generate ``(doc_id, text)`` rows with exact and near duplicates.

    Also includes passages repeated within and across documents, and edge-case IDs and texts.
    """
    rng = random.Random(seed)
    passages = [
        generate_words(rng, rng.choice([8, 17, 34, 35, 36, 60])) for _ in range(12)
    ]
    word_lists = []
    for _ in range(size):
        if word_lists and rng.random() < 0.4:
            words = list(rng.choice(word_lists))
            for _ in range(rng.choice([0, 1, 2, 4])):
                index = rng.randrange(len(words))
                words[index : index + rng.randint(0, 2)] = generate_words(rng, 1)
        else:
            words = generate_words(rng, rng.randint(1, 40))
            for _ in range(rng.randint(0, 3)):
                words += rng.choice(passages)[rng.randint(0, 2) :] + generate_words(
                    rng, rng.randint(0, 20)
                )
        word_lists.append(words)
    texts = [
        rng.choice([" ", " ", " ", "\n", "  "]).join(words) for words in word_lists
    ]
    rows = list(
        zip(rng.sample(range(-50, 10**6), size + 16), texts + EDGE_CASE_TEXTS * 2)
    )
    return rows + [
        rows[0],
        (rows[1][0], texts[2]),
        (None, texts[3]),
        (None, "only here " * 9),
    ]


def positions_to_spans(positions):
    runs = groupby(enumerate(sorted(positions)), lambda pair: pair[1] - pair[0])
    return [(run[0][1], run[-1][1] + 1) for run in (list(group) for _, group in runs)]


def without_repeated_words(rows, window_size):
    def sliding_windows(words):
        return [
            tuple(words[i : i + window_size])
            for i in range(len(words) - window_size + 1)
        ]

    counts = Counter(w for _, text in rows for w in sliding_windows(split_words(text)))
    for doc_id, text in rows:
        words = split_words(text)
        duplicate_starts = [
            i for i, w in enumerate(sliding_windows(words)) if counts[w] > 1
        ]
        removed_positions = {
            i + j for i in duplicate_starts for j in range(window_size)
        }
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), positions_to_spans(
            removed_positions
        ), deduped_text


def without_repeated_bytes(rows, window_size):
    def sliding_windows(data):
        return [data[i : i + window_size] for i in range(len(data) - window_size + 1)]

    ranked_docs = [
        (float("inf") if i is None else i, i, (text or "").encode()) for i, text in rows
    ]
    min_rank = {}
    for rank, _, data in ranked_docs:
        for w in sliding_windows(data):
            min_rank[w] = min(rank, min_rank.get(w, rank))
    for rank, doc_id, data in ranked_docs:
        duplicate_starts = [
            i for i, w in enumerate(sliding_windows(data)) if min_rank[w] < rank
        ]
        removed_positions = {
            i + j for i in duplicate_starts for j in range(window_size)
        }
        deduped_bytes = bytes(
            byte for i, byte in enumerate(data) if i not in removed_positions
        )
        yield doc_id, len(data), len(removed_positions), positions_to_spans(
            removed_positions
        ), deduped_bytes


def shingle_set(text, width):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(words) - width + 1, 1)) if words else []
    return {tuple(words[i : i + width]) for i in starts}


def find_similar_pairs(rows, width, threshold):
    """Yield the row indices and Jaccard similarity of each pair that meets ``threshold``."""
    shingle_sets = [shingle_set(text, width) for _, text in rows]
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        overlap = len(a & b)
        if a and 100 * overlap >= round(100 * threshold) * (len(a) + len(b) - overlap):
            yield i, j, overlap / len(a | b)


def find_duplicate_clusters(rows, width, threshold):
    """Return each row's near-duplicate cluster as a set of row indices."""
    clusters = [{index} for index in range(len(rows))]
    for i, j, _ in find_similar_pairs(rows, width, threshold):
        if clusters[i] is not clusters[j]:
            merged = clusters[i] | clusters[j]
            for member in merged:
                clusters[member] = merged
    return clusters


def normalize_rows(rows):
    """Convert rows to a multiset of hashable values for null-safe, order-independent comparison."""

    def to_hashable(value):
        if isinstance(value, (list, tuple)):
            return tuple(map(to_hashable, value))
        return bytes(value) if isinstance(value, bytearray) else value

    return Counter(map(to_hashable, rows))
