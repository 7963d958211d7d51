"""Tests that fingerprint match rates approximate the weighted Jaccard similarity."""

import random
from collections import Counter
from statistics import mean

import pytest

from meterflow.llm.fingerprints import fingerprint, estimate_similarity


def multiset_jaccard(a, b):
    return (a & b).total() / (a | b).total()


@pytest.mark.parametrize("weights", [(0, 1), (1, 2), (0, 1, 3, 9), (5, 40)])
def test_estimated_similarity_approximates_weighted_jaccard(table, weights):
    rng = random.Random(1)
    bags = [
        [
            Counter({f"w{pair}-{n}": rng.choice(weights) for n in range(20)})
            for _ in range(2)
        ]
        for pair in range(200)
    ]
    rows = [
        (n, side, " ".join(bags[n][side].elements()))
        for n in range(200)
        for side in (0, 1)
    ]
    fingerprints = fingerprint(
        table("pair int, side int, text string", *rows), ["pair", "side"]
    )
    pivoted = (
        fingerprints.groupBy("pair").pivot("side", [0, 1]).agg({"fingerprint": "max"})
    )
    estimates = pivoted.select("pair", estimate_similarity("0", "1")).collect()
    errors = [estimate - multiset_jaccard(*bags[pair]) for pair, estimate in estimates]
    assert (
        abs(mean(errors)) < 0.015 and mean(error**2 for error in errors) ** 0.5 < 0.075
    )


def test_equal_bags_of_words_have_equal_fingerprints_without_python_udfs(documents):
    rows = [
        (1, "a b b"),
        (2, " B\ta\nb "),
        (2, " B\ta\nb "),
        (3, "a b"),
        (4, None),
        (None, " "),
    ]
    result = fingerprint(documents([*rows, (5, "long " * 300_000)]))
    fingerprints = dict(result.collect())
    assert (
        fingerprints[1]
        == fingerprints[2]
        != fingerprints[3]
        != fingerprints[4]
        == fingerprints[None]
    )
    assert len(fingerprints) == result.count() and set(
        map(len, fingerprints.values())
    ) == {64 * 6}
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()
