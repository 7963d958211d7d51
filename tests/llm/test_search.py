"""Test top-k vector search against a brute-force sort of all scores."""

import math
import random

import pytest

from meterflow.llm.search import quantize, top_k
from tests.llm.corpora import normalize_rows

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, candidates, k):
    def filter_valid_rows(rows):
        return [
            (i, tuple(v))
            for i, v in rows
            if i is not None and v is not None and None not in v
        ]

    for query_id, query in set(filter_valid_rows(queries)):
        scored = [
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in filter_valid_rows(candidates)
            if vec_id != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scored)[:k], 1):
            yield query_id, rank, vec_id, -negated_score


@pytest.mark.parametrize("k, tile_rows", [(5, 8192), (5, 9), (500, 40)])
def test_top_k_matches_brute_force_with_ties_and_edge_cases(table, k, tile_rows):
    rng = random.Random(k)
    rows = [(n, [rng.randint(-2, 2) for _ in range(3)]) for n in range(-20, 120)]
    rows += [
        rows[0],
        rows[1],
        (None, [9, 9, 9]),
        (200, None),
        (205, [1, None, 1]),
        (210, []),
    ]
    rows += [(215, [5]), (220, [1, 1, 1, 7]), (0, [2, 2, -2]), (225, [2**30 + 1] * 3)]
    rows += [(230, [2**30 + 3] * 3)]
    queries = [row for row in rows if row[0] is None or row[0] % 5 == 0]
    result_df = top_k(
        table(VECTOR_SCHEMA, *queries),
        table(VECTOR_SCHEMA, *rows),
        k,
        tile_rows,
        fan_in=3,
    )
    assert normalize_rows(result_df.collect()) == normalize_rows(
        brute_force_top_k(queries, rows, k)
    )


def test_scores_saturate_on_overflow_and_empty_inputs_return_no_rows(table):
    vectors_df = table(VECTOR_SCHEMA, (1, [2**40]), (2, [2**40]), (3, [-(2**40)]))
    actual = (
        top_k(vectors_df.filter("vec_id = 1"), vectors_df, 5).orderBy("rank").collect()
    )
    assert [row.score for row in actual] == [2**63 - 1, 1 - 2**63]
    assert (
        top_k(vectors_df, table(VECTOR_SCHEMA), 5).count()
        == top_k(table(VECTOR_SCHEMA), vectors_df, 5).count()
        == 0
    )


def test_quantize_floors_values_and_nulls_non_finite_components(table):
    df = table("v array<float>", ([0.5, -0.001, math.nan, -math.inf, None],))
    assert df.select(quantize("v", 64)).first()[0] == [32, -1, None, None, None]
