"""Skew-tolerant joins that stay distributed when one key holds much of the data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    expr,
    floor,
    isnull,
    last,
    lit,
    log2,
    sequence,
    signum,
    struct,
    to_date,
    unix_date,
)

from meterflow.paths import SharedPath, input_paths

BROADCAST_MAX_FILES = 16
BROADCAST_MAX_BYTES = 4 * 1024 * 1024


def broadcast_if_small(
    lookup: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES
) -> DataFrame:
    """Add a broadcast hint to a lookup table if its input files are small.

    ``lookup`` must not have more rows than those files. If they are large, or the DataFrame is not
    file-backed, Spark chooses the join strategy.
    """
    files = input_paths(lookup)
    if not 0 < len(files) <= BROADCAST_MAX_FILES:
        return lookup
    total_bytes = sum(SharedPath(lookup.sparkSession, file).size() for file in files)
    return broadcast(lookup) if total_bytes <= max_bytes else lookup


def get_column_bounds(df: DataFrame, column: str) -> tuple[Column, Column]:
    """Return a column's minimum and maximum as literals; both are null if it has no values.

    A range filter on these bounds, on the other side of a join, is pushed down to the scan. IDs and
    timestamps increase over time, so a small batch skips most of a large table before any shuffle.
    """
    data_type = df.schema[column].dataType
    bounds = df.selectExpr(f"string(min({column}))", f"string(max({column}))").first()
    return lit(bounds[0]).cast(data_type), lit(bounds[1]).cast(data_type)


def compute_id_ranges(
    df: DataFrame,
    column: str,
    max_ranges: int = 8,
    counts: Sequence[Column] = (),
    top: int | None = None,
) -> tuple[list[tuple[int, int]], list[int]]:
    """Return up to ``max_ranges`` ranges covering an ID column, and the totals of ``counts``.

    The ranges exclude the widest gaps. Recent IDs cluster near the maximum, so IDs are grouped into
    buckets that double in width with their distance from it. An old outlier then gets its own range
    instead of forcing a scan of the history in between. The aggregates in ``counts`` are computed
    per bucket in the same pass, then summed.

    Passing an ID near the maximum as ``top`` avoids the extra pass that computes it. The ranges
    cover every ID regardless of its distance from ``top``.
    """
    origin = df.agg(F.max(column)).scalar() if top is None else lit(top)
    offset = (origin.cast("decimal(20)") - col(column)).cast("double")
    bucket = signum(offset) * floor(log2(F.abs(offset) + 1))
    by_bucket = df.withColumn("_cell", bucket).groupBy("_cell")
    buckets = by_bucket.agg(F.min(column), F.max(column), array(*counts)).collect()
    ranges = sorted((low, high) for _, low, high, _ in buckets if low is not None)
    while len(ranges) > max_ranges:
        left = min(
            range(len(ranges) - 1), key=lambda i: ranges[i + 1][0] - ranges[i][1]
        )
        ranges[left : left + 2] = [(ranges[left][0], ranges[left + 1][1])]
    return ranges, [
        sum(subtotals[i] for *_, subtotals in buckets) for i in range(len(counts))
    ]


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with one row per join key.

    Null keys match each other. A lookup usually comes directly from an aggregation on the same
    keys, and Spark cannot split a skewed partition in a join that reuses that aggregation's
    shuffle. The null-safe condition forces a separate shuffle, which adaptive query execution can
    split, or replace with a broadcast if the lookup turns out to be small.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    condition = " AND ".join(
        f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items()
    )
    joined = df.join(lookup.withColumnsRenamed(key_aliases), expr(condition), how)
    return joined.drop(*key_aliases.values())


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    row_time: str,
    history_time: str,
    tolerance: timedelta,
) -> DataFrame:
    """Join each row to the latest history row for its key at or before the row's timestamp.

    The history columns are null if there is no match within ``tolerance``. ``history`` must be
    unique by key and timestamp.

    The distinct timestamps of ``df`` are sorted together with the history per key and day, which
    avoids a range join and partitions a hot key by day. Each history row is replicated to every
    day within its tolerance. ``df`` is evaluated twice.
    """
    value_columns = [column for column in history.columns if column not in keys]
    max_age = lit(tolerance)
    first_day = to_date(history_time)
    last_day = to_date(col(history_time) + max_age)
    candidates = history.select(
        *keys,
        col(history_time).alias(row_time),
        explode(sequence(unix_date(first_day), unix_date(last_day))).alias("_day"),
        struct(*value_columns).alias("_offer"),
    )
    probes = df.select(*keys, row_time, unix_date(to_date(row_time)).alias("_day"))
    running_window = (
        Window.partitionBy("_day", *keys)
        .orderBy(row_time, isnull("_offer"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    within_tolerance = col(f"_latest.{history_time}") + max_age >= col(row_time)
    matches = (
        candidates.unionByName(probes.distinct(), allowMissingColumns=True)
        .withColumn("_latest", last("_offer", ignorenulls=True).over(running_window))
        .filter(isnull("_offer") & within_tolerance)
        .select(*keys, row_time, "_latest.*")
    )
    return lookup_join(df, matches, [*keys, row_time])
