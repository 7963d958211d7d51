"""Tests the Jaccard similarity join against a brute-force all-pairs comparison."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from meterflow.llm.jaccard_join import (
    count_links,
    drop_near_duplicates,
    similar_pairs,
    similarity_classes,
)
from meterflow.llm.shingle_sets import hamming_lower_bound
from meterflow.llm.tally import SizingConfig
from tests.llm.corpora import (
    SMALL_SIZING,
    find_similar_pairs,
    find_duplicate_clusters,
    normalize_rows,
    generate_words,
    shingle_set,
    generate_corpus_with_duplicates,
)


def min_doc_id(rows, members):
    return min(
        (rows[index][0] for index in members if rows[index][0] is not None),
        default=None,
    )


def assert_clusters_match(
    documents, rows, width=5, threshold=0.75, sizing=SizingConfig()
):
    expected = [
        (doc_id, len(shingle_set(text, width)), min_doc_id(rows, members))
        for (doc_id, text), members in zip(
            rows, find_duplicate_clusters(rows, width, threshold)
        )
    ]
    result = similarity_classes(documents(rows), width, threshold, sizing).drop("text")
    assert normalize_rows(result.collect()) == normalize_rows(expected)


@pytest.mark.parametrize(
    "width, threshold, sizing", [(5, 0.75, SizingConfig()), (2, 0.5, SMALL_SIZING)]
)
def test_clusters_match_brute_force(documents, width, threshold, sizing):
    assert_clusters_match(
        documents, generate_corpus_with_duplicates(width, 250), width, threshold, sizing
    )


def test_clustering_handles_transitive_chains_exact_threshold_and_large_cluster(
    documents,
):
    rng = random.Random(5)
    words = [f"w{n}" for n in range(400)]
    base_words = generate_words(rng, 90)
    # Adjacent texts share 24 of 32 shingles, exactly the threshold; one more word of shift fails it.
    chain = [" ".join(words[start : start + 32]) for start in [*range(0, 200, 4), 201]]
    near_duplicates = []
    for _ in range(300):
        edited = list(base_words)
        for index in rng.sample(range(90), rng.randint(1, 4)):
            edited[index] = generate_words(rng, 1)[0]
        near_duplicates.append(" ".join(edited))
    texts = [*chain, *near_duplicates, "Short Text", "short\ttext", "short", "É", "é"]
    assert_clusters_match(
        documents, list(zip(rng.sample(range(9999), len(texts)), texts))
    )


def test_similar_pairs_match_brute_force_for_distinct_texts(documents):
    rows = list(
        enumerate({text or "" for _, text in generate_corpus_with_duplicates(3)})
    )
    expected = find_similar_pairs(rows, 5, 0.75)
    assert normalize_rows(similar_pairs(documents(rows)).collect()) == normalize_rows(
        expected
    )


@pytest.mark.parametrize(
    "rows", [generate_corpus_with_duplicates(6), []], ids=["tangled", "empty"]
)
def test_link_counts_match_brute_force(documents, rows):
    shingle_sets = [shingle_set(text, 5) for _, text in rows]
    expected = [
        (
            (
                doc_id,
                sum(
                    4 * len(shingles & other) >= 3 * len(shingles | other)
                    for other in shingle_sets
                )
                - 1,
            )
            if shingles
            else (doc_id, 0)
        )
        for (doc_id, _), shingles in zip(rows, shingle_sets)
    ]
    link_counts = count_links(
        documents(rows).selectExpr("*", "'clash' AS n_links")
    ).drop("text")
    assert normalize_rows(link_counts.collect()) == normalize_rows(expected)


def test_deduplication_keeps_one_row_per_cluster(documents):
    rows = generate_corpus_with_duplicates(4)
    clusters = {
        frozenset(members) for members in find_duplicate_clusters(rows, 5, 0.75)
    }
    deduped_rows = drop_near_duplicates(documents(rows)).collect()
    assert set(map(tuple, deduped_rows)) <= set(rows)
    assert normalize_rows(r.doc_id for r in deduped_rows) == normalize_rows(
        min_doc_id(rows, c) for c in clusters
    )


@given(st.sets(st.integers(0, 40)), st.sets(st.integers(0, 40)), st.integers(0, 7))
def test_suffix_filter_never_overestimates_hamming_distance(a, b, depth):
    bound = hamming_lower_bound(np.array(sorted(a)), np.array(sorted(b)), depth)
    assert abs(len(a) - len(b)) <= bound <= len(a ^ b)
    assert depth < 7 or bound == len(a ^ b)
