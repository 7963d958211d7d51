"""Tests that compare the DataFrame operators with pure Python reference implementations."""

import itertools
import random
from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from meterflow.operators import merge, sequences
from meterflow.operators.graphs import connected_components, find_roots
from meterflow.operators.joins import as_of_join, lookup_join
from meterflow.operators.regression import fit_two_slopes
from meterflow.operators.similarity import (
    MAX_SHORT_TEXT_LENGTH,
    edit_distance_self_join,
)
from tests.comparison import assert_same_rows, collect_sorted_rows

few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)
keyed_values = st.dictionaries(st.integers(0, 5), st.none() | st.integers(0, 3))
CHUNK_EXPRESSIONS = ["t", "t DIV 7", "t DIV 1000"]


@pytest.fixture(scope="module")
def series():
    """Return sorted ``(t, value)`` pairs for a hot key, two small keys and a single-row key."""
    rng = random.Random(1)
    return {
        key: [
            (t, rng.randrange(-2, 3)) for t in sorted(rng.sample(range(2 * size), size))
        ]
        for key, size in {"hot": 200, "a": 30, "b": 2, "": 1}.items()
    }


@pytest.fixture(scope="module")
def series_table(table, series):
    rows = [(key, t, value) for key, points in series.items() for t, value in points]
    return table("k string, t int, v int", *rows).repartition(5)


def test_first_and_last_per_key_prefer_non_null_values(table):
    df = table(
        "k int, t int", (1, None), (1, 5), (1, 2), (None, 3), (None, 4), (2, None)
    )
    assert collect_sorted_rows(merge.first_per_key(df, ["k"], ["t"])) == [
        (1, 2),
        (2, None),
        (None, 3),
    ]
    assert collect_sorted_rows(merge.last_per_key(df, ["k"], ["t"])) == [
        (1, 5),
        (2, None),
        (None, 4),
    ]


@few_examples
@given(stored=keyed_values, batch=keyed_values)
@example(stored={1: 1, 2: 2}, batch={1: None, 3: None})
def test_merges_behave_like_dictionary_updates(table, stored, batch):
    target_df, source_df = (
        table("k int, v int", *values.items()) for values in (stored, batch)
    )
    upserted_df = merge.upsert(target_df, source_df, ["k"])
    assert_same_rows(upserted_df.collect(), {**stored, **batch}.items())
    assert collect_sorted_rows(
        merge.upsert(upserted_df, source_df, ["k"])
    ) == collect_sorted_rows(upserted_df)
    updated_values = {key: batch.get(key, value) for key, value in stored.items()}
    assert_same_rows(
        merge.update_matched(target_df, source_df, ["k"]).collect(),
        updated_values.items(),
    )
    inserted_df = target_df.union(merge.find_new_rows(source_df, target_df, ["k"]))
    assert_same_rows(inserted_df.collect(), {**batch, **stored}.items())


def test_upsert_preserves_target_only_columns_and_newer_rows(table):
    target_df = table("k int, version int, own string", (1, 5, "x"), (2, 5, "y"))
    source_df = table("k int, version int", (1, 4), (2, 6), (3, 1))
    merged_df = merge.upsert(target_df, source_df, ["k"], "version")
    assert collect_sorted_rows(merged_df) == [(1, 5, "x"), (2, 6, "y"), (3, 1, None)]


def test_high_water_mark_is_exclusive_and_per_key(table):
    source_df = table("k int, t int", (1, 5), (1, 6), (1, 7), (2, 1))
    newer_df = merge.filter_after_high_water_mark(
        source_df, table("k int, t int", (1, 6)), ["k"], ["t"]
    )
    assert collect_sorted_rows(newer_df) == [(1, 7), (2, 1)]


def test_lookup_join_matches_null_keys(table):
    joined_df = lookup_join(
        table("k int", (None,), (0,)), table("k int, v int", (None, 9)), ["k"]
    )
    assert collect_sorted_rows(joined_df) == [(0, None), (None, 9)]


@pytest.mark.parametrize("chunk", CHUNK_EXPRESSIONS)
def test_with_neighbours_spans_chunk_boundaries(series, series_table, chunk):
    neighbours_df = sequences.with_neighbours(
        series_table, ["k"], expr(chunk), ["t"], ["t"]
    )
    expected = []
    for key, points in series.items():
        times = [t for t, _ in points]
        expected += [
            (key, *window) for window in zip([None, *times], times, [*times[1:], None])
        ]
    assert_same_rows(
        collect_sorted_rows(neighbours_df, "k", "previous.t", "t", "next.t"), expected
    )


@pytest.mark.parametrize("chunk", CHUNK_EXPRESSIONS)
def test_runs_span_chunk_boundaries_and_split_when_predicate_fails(
    series, series_table, chunk
):
    runs_df = sequences.collapse_runs(
        series_table.selectExpr("*", "v >= 0 AS high"),
        ["k"],
        expr(chunk),
        ["t", "high"],
        lambda previous, current: previous["high"] == current["high"],
        {"v": F.sum},
    )
    expected = []
    for key, points in series.items():
        for _, run in itertools.groupby(points, lambda point: point[1] >= 0):
            times, values = zip(*run)
            is_final = times[-1] == points[-1][0]
            expected.append(
                (key, times[0], times[-1], len(times), sum(values), is_final)
            )
    assert_same_rows(
        collect_sorted_rows(
            runs_df, "k", "first.t", "last.t", "length", "v", "is_final"
        ),
        expected,
    )


@pytest.mark.parametrize("chunk", CHUNK_EXPRESSIONS)
def test_running_aggregates_span_chunk_boundaries(series, series_table, chunk):
    for operator, aggregate in [
        (sequences.with_sums_before, sum),
        (sequences.with_max_before, lambda values: max(values, default=None)),
    ]:
        result_df = operator(series_table, ["k"], expr(chunk), ["t"], {"v": col("v")})
        expected = [
            (
                key,
                t,
                aggregate(v for _, v in points[:index]),
                aggregate(v for _, v in points),
            )
            for key, points in series.items()
            for index, (t, _) in enumerate(points)
        ]
        assert_same_rows(
            collect_sorted_rows(result_df, "k", "t", "v_before", "v_overall"), expected
        )


def test_global_rank_spans_range_partitions_with_nulls_last(table, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    values = random.Random(2).choices([*range(40), *[7] * 20, None], k=300)
    ranked_df = sequences.with_global_rank(table("v int", *zip(values)), ["v"], "rank")
    non_null_values = [v for v in values if v is not None]
    expected = [
        (v, 1 + sum(v is None or other < v for other in non_null_values))
        for v in values
    ]
    assert_same_rows(ranked_df.collect(), expected)


@pytest.mark.parametrize("hours", [6, 60])
def test_as_of_join_matches_latest_row_within_tolerance(table, hours):
    rng = random.Random(hours)
    tolerance = timedelta(hours=hours)
    times = [datetime(2016, 3, 10) + timedelta(hours=hour) for hour in range(200)]
    history = [(key, time) for key in "ab" for time in rng.sample(times[:120], 15)]
    rows = [(key, time) for key in ("a", "b", "c", None) for time in times]
    joined_df = as_of_join(
        table("k string, at timestamp_ntz", *rows),
        table("k string, seen timestamp_ntz", *history),
        ["k"],
        "at",
        "seen",
        tolerance,
    )

    def find_latest_match(key, ts):
        return max(
            (t for k, t in history if k == key and ts - tolerance <= t <= ts),
            default=None,
        )

    assert_same_rows(
        joined_df.collect(), [(key, ts, find_latest_match(key, ts)) for key, ts in rows]
    )


def test_find_roots_resolves_long_parent_chain(table):
    nodes = random.Random(3).sample(range(1000), 300)
    parents_df = table(
        "node bigint, parent bigint", *zip(nodes[1:], nodes), (-1, -2), (-3, -2)
    )
    expected = [(node, nodes[0], hops) for hops, node in enumerate(nodes) if hops]
    assert_same_rows(
        find_roots(parents_df).collect(), [*expected, (-1, -2, 1), (-3, -2, 1)]
    )


def test_connected_components_on_path_star_and_random_graphs(table):
    rng = random.Random(4)
    path = rng.sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((leaf, 299) for leaf in range(200, 299)),
        (7, 7),
        (500, 500),
    ]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        components.update(
            dict.fromkeys(components[a] | components[b], components[a] | components[b])
        )
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert_same_rows(
        connected_components(table("a bigint, b bigint", *edges)).collect(), expected
    )


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[j] + (left_char != right_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def test_edit_distance_self_join_finds_every_pair_within_two_edits(table):
    rng, texts = random.Random(5), set()
    for length in (
        3,
        6,
        7,
        11,
        25,
        MAX_SHORT_TEXT_LENGTH,
        MAX_SHORT_TEXT_LENGTH + 1,
        45,
    ):
        base = rng.choices("abé😀", k=length)
        for _ in range(60):
            chars = list(base)
            for _ in range(rng.randrange(4)):
                index = rng.randrange(len(chars) + 1)
                chars[index : index + rng.randrange(2)] = rng.choices(
                    "abé😀", k=rng.randrange(2)
                )
            texts.add("".join(chars))
    pairs = itertools.combinations(sorted(texts), 2)
    distances = {
        (a, b): edit_distance(a, b) for a, b in pairs if abs(len(a) - len(b)) <= 2
    }
    rows = [("here", text) for text in texts] + [("elsewhere", max(texts) + "a")]
    matches = edit_distance_self_join(
        table("block string, text string", *rows)
    ).collect()
    assert Counter(
        (*sorted([r.text_a, r.text_b]), r.edit_distance) for r in matches
    ) == Counter(
        (*pair, distance) for pair, distance in distances.items() if distance <= 2
    )


def test_fit_two_slopes_matches_numpy_least_squares(table):
    points = np.random.default_rng(6).normal(size=(30, 3))
    rows = [(1, *point) for point in points.tolist()] + [(2, 1.0, 1.0, 1.0)]
    coefficients_df = fit_two_slopes(
        table("k int, y double, x1 double, x2 double", *rows), ["k"]
    )
    fitted, underdetermined = collect_sorted_rows(
        coefficients_df, "intercept", "slope1", "slope2"
    )
    expected = np.linalg.lstsq(np.c_[np.ones(30), points[:, 1:]], points[:, 0])[0]
    assert fitted == pytest.approx(tuple(expected)) and underdetermined == (
        None,
        None,
        None,
    )
