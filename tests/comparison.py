"""Helpers for comparing Spark results with DuckDB query results."""

import math

import duckdb

from meterflow.sources.tables import SCHEMAS


def connect_duckdb(folder):
    """Return a DuckDB connection with a view for each source table in ``folder``."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'"
        )
    return connection


def _sort_key(row):
    exact_values = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return exact_values, [value is None for value in row]


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, including duplicates, with a tolerance for doubles."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df, folder, sql):
    expected = connect_duckdb(folder).sql(sql)
    assert df.columns == expected.columns
    assert_same_rows(df.collect(), expected.fetchall())


def collect_sorted_rows(df, *columns):
    """Collect rows as tuples sorted ascending, nulls last, selecting ``columns`` if given."""
    rows = (df.selectExpr(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def text_of(folder):
    """Concatenate a folder's part files in filename order, preserving line endings."""
    return b"".join(
        part.read_bytes() for part in sorted(folder.glob("part-*"))
    ).decode()
