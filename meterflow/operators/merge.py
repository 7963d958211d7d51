"""Deduplication and merge rules for the loads, as functions of a target table and a source batch.

When several rows share a key, the caller specifies the ordering that picks between them, so the
result never depends on partitioning or arrival order.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last, expr, row_number

from meterflow.operators.joins import lookup_join


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Iterable[Column | str],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``rank_column``.

    For limits up to 1,000, Spark plans this as a window group limit: each task keeps only its own
    top rows per key before the shuffle, so a hot key is never sent in full to a single task.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_column, row_number().over(window)).filter(
        f"{rank_column} <= {limit}"
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest ``order`` values. Nulls sort last."""
    return top_per_key(df, keys, map(asc_nulls_last, order), 1, "_place").drop("_place")


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order`` values. Nulls sort last."""
    return top_per_key(df, keys, map(desc_nulls_last, order), 1, "_place").drop(
        "_place"
    )


def find_new_rows(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the source rows whose key is not in the target, using a null-safe anti join."""
    return lookup_join(source, target.select(*keys), keys, "left_anti")


def update_matched(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Update every target row that matches a source key with the source's values, including nulls.

    The source must have one row per key. No rows are inserted or deleted.
    """
    return _apply_updates(target, source, keys, "left", "_new IS NOT NULL")


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    version: str | None = None,
) -> DataFrame:
    """Insert rows for new keys and update existing ones with the source's values, including nulls.

    The source must have one row per key. Target columns missing from the source keep their values.
    If a ``version`` column is given, target rows with a higher version are left unchanged.
    """
    is_stale = f"({version} > _new.{version}) IS TRUE" if version else "false"
    return _apply_updates(
        target, source, keys, "full", f"_new IS NOT NULL AND NOT {is_stale}"
    )


def _apply_updates(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    how: str,
    update_condition: str,
) -> DataFrame:
    update_columns = [f"`{column}`" for column in source.columns if column not in keys]
    updates = source.select(*keys, expr(f"struct({', '.join(update_columns)}) AS _new"))
    select_exprs = [
        (
            f"IF({update_condition}, _new.{name}, {name}) AS {name}"
            if name in update_columns
            else name
        )
        for name in (f"`{column}`" for column in target.columns)
    ]
    return target.join(updates, list(keys), how).selectExpr(select_exprs)


def filter_after_high_water_mark(
    source: DataFrame, target: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the source rows strictly after their key's high-water mark in the target.

    All rows are kept for keys that are not in the target.
    """
    sort_key = f"struct({', '.join(order)})"
    high_water_marks = target.groupBy(*keys).agg(expr(f"max({sort_key}) AS _mark"))
    joined = lookup_join(source, high_water_marks, keys)
    return joined.filter(f"_mark IS NULL OR {sort_key} > _mark").drop("_mark")
