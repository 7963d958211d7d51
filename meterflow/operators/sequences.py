"""Skew-tolerant window operations that never send all rows of a key to one task.

A plain window sorts all rows of a key in one task, and one station, meter or route may hold a
third of a table. These operators split each key's rows into *chunks*, process each chunk
separately, and then reconcile chunk boundaries using one or two rows per chunk.

A chunk is any expression that is non-decreasing in the sort order: :func:`time_chunks`, or the
column that :func:`range_chunks` adds when there is no time column to partition by. The sort order
must be unique within a key.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    expr,
    greatest,
    isnull,
    lit,
    spark_partition_id,
    struct,
    when,
)

from meterflow.execution import materialize, get_shuffle_partitions
from meterflow.operators.joins import lookup_join

Aggregate = Callable[[Column | str], Column]


def time_chunks(
    rows: DataFrame, time_column: str, period: timedelta = timedelta(days=365)
) -> Column:
    """Bucket timestamps so that each ``period`` has one chunk per shuffle partition.

    A key with rows throughout such a period then uses all tasks on a cluster of any size, with no
    more chunks or boundaries than necessary. Rows with the same key and timestamp stay in the same
    chunk.
    """
    seconds = max(
        int(period.total_seconds()) // get_shuffle_partitions(rows.sparkSession), 1
    )
    return expr(
        f"({time_column} - TIMESTAMP_NTZ '1970-01-01') DIV INTERVAL {seconds} SECONDS"
    )


def range_chunks(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition by ``order`` into roughly equal chunks and add their IDs as ``chunk``.

    Spark determines the ranges by sampling, so the result is materialized: every downstream step
    and every retry must see the same boundaries.
    """
    return materialize(
        rows.repartitionByRange(*order).withColumn("chunk", spark_partition_id())
    )


def with_neighbours(
    rows: DataFrame,
    keys: Sequence[str],
    chunk: Column,
    order: Sequence[Column | str],
    columns: Sequence[str],
) -> DataFrame:
    """Add ``previous`` and ``next`` structs with the adjacent rows' ``columns``, null if absent."""
    within_chunk = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    across_chunks = Window.partitionBy(*keys).orderBy(*order)
    lag = F.lag(struct(*columns))
    lead = F.lead(struct(*columns))
    windowed = (
        rows.withColumn("_chunk", chunk)
        .withColumns(
            {"previous": lag.over(within_chunk), "next": lead.over(within_chunk)}
        )
        .drop("_chunk")
    )
    boundary_rows = windowed.filter("previous IS NULL OR next IS NULL").withColumns(
        {
            "previous": coalesce("previous", lag.over(across_chunks)),
            "next": coalesce("next", lead.over(across_chunks)),
        }
    )
    return windowed.filter("previous IS NOT NULL AND next IS NOT NULL").unionByName(
        boundary_rows
    )


def collapse_runs(
    rows: DataFrame,
    keys: Sequence[str],
    chunk: Column,
    point_columns: Sequence[str],
    is_same_run: Callable[[Column, Column], Column],
    measures: Mapping[str, Aggregate] | None = None,
) -> DataFrame:
    """Collapse each maximal run of consecutive rows per key into one row (gaps and islands).

    ``point_columns`` lists the sort columns, followed by any others that
    ``is_same_run(earlier, later)`` needs to decide whether two adjacent rows belong to the same
    run. ``measures`` maps columns to ``F.sum``, ``F.min`` or ``F.max``.

    Each output row has the keys, the measures, the run's ``length``, its ``first`` and ``last``
    point as structs, and ``is_final``, which is true for the key's last run.
    """
    agg_exprs = [
        aggregate(name).alias(name)
        for name, aggregate in {
            "first": F.min,
            "last": F.max,
            "length": F.sum,
            "_is_initial": F.max,
            "is_final": F.max,
            **(measures or {}),
        }.items()
    ]

    def merge_runs(
        runs: DataFrame, group_keys: Sequence[str], is_adjacent: Column
    ) -> DataFrame:
        window = Window.partitionBy(*group_keys).orderBy(
            *(f"first.{name}" for name in point_columns)
        )
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        extends_run = is_adjacent & is_same_run(col("_before"), col("first"))
        neighbour_columns = {
            "_before": F.lag("last").over(window),
            "is_final": isnull(F.lead("length").over(window)),
        }
        return (
            runs.withColumns(neighbour_columns)
            .withColumn(
                "_run", F.sum(when(extends_run, 0).otherwise(1)).over(running_window)
            )
            .withColumn("_is_initial", isnull("_before"))
            .groupBy(*group_keys, "_run")
            .agg(*agg_exprs)
            .drop("_run", "_chunk")
        )

    single_row_runs = rows.withColumns(
        {
            "_chunk": chunk,
            "first": struct(*point_columns),
            "last": struct(*point_columns),
            "length": lit(1),
        }
    )
    chunk_runs = merge_runs(single_row_runs, [*keys, "_chunk"], is_adjacent=lit(True))
    at_boundary = expr("_is_initial OR is_final")
    # Other runs may lie between a chunk's first and last run, so only the first can extend a run.
    merged_runs = merge_runs(
        chunk_runs.filter(at_boundary), keys, is_adjacent=col("_is_initial")
    )
    return chunk_runs.filter(~at_boundary).unionByName(merged_runs).drop("_is_initial")


def with_sums_before(
    rows: DataFrame,
    keys: Sequence[str],
    chunk: Column,
    order: Sequence[Column | str],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add an exclusive running sum and an overall sum per key for each named value.

    The columns are ``<name>_before``, which is 0 in a key's first row, and ``<name>_overall``. Keys
    and chunks must not be null.
    """

    def null_safe_add(left: str, right: str) -> Column:
        return expr(f"coalesce({left}, 0) + coalesce({right}, 0)")

    return _with_preceding_totals(
        rows, keys, chunk, order, values, F.sum, null_safe_add
    )


def with_max_before(
    rows: DataFrame,
    keys: Sequence[str],
    chunk: Column,
    order: Sequence[Column | str],
    values: Mapping[str, Column],
) -> DataFrame:
    """Like :func:`with_sums_before`, but with a running maximum, null in a key's first row."""
    return _with_preceding_totals(rows, keys, chunk, order, values, F.max, greatest)


def _with_preceding_totals(
    rows: DataFrame,
    keys: Sequence[str],
    chunk: Column,
    order: Sequence[Column | str],
    values: Mapping[str, Column],
    aggregate: Aggregate,
    combine: Callable[[str, str], Column],
) -> DataFrame:
    preceding_frame = Window.rowsBetween(Window.unboundedPreceding, -1)
    prior_rows = preceding_frame.partitionBy(*keys, "_chunk").orderBy(*order)
    prior_chunks = preceding_frame.partitionBy(*keys).orderBy("_chunk")
    all_chunks = prior_chunks.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    chunked = rows.withColumn("_chunk", chunk)
    chunk_totals = (
        chunked.groupBy(*keys, "_chunk")
        .agg(*(aggregate(value).alias(name) for name, value in values.items()))
        .select(
            *keys,
            "_chunk",
            *(
                aggregate(name).over(prior_chunks).alias(f"_carried_{name}")
                for name in values
            ),
            *(
                aggregate(name).over(all_chunks).alias(f"{name}_overall")
                for name in values
            ),
        )
    )
    local_aggs = {
        f"_own_{name}": aggregate(value).over(prior_rows)
        for name, value in values.items()
    }
    return (
        chunked.withColumns(local_aggs)
        .join(chunk_totals, [*keys, "_chunk"])
        .select(
            *rows.columns,
            *(
                combine(f"_own_{n}", f"_carried_{n}").alias(f"{n}_before")
                for n in values
            ),
            *(f"{name}_overall" for name in values),
        )
    )


def with_global_rank(rows: DataFrame, columns: Sequence[str], name: str) -> DataFrame:
    """Add a table-wide SQL ``RANK`` as column ``name``, ordered by ``columns`` with nulls last.

    Duplicate values are counted first, so a frequent value is ranked as a single row. Only one
    total per range is collected to the driver.
    """
    order = [asc_nulls_last(column) for column in columns]
    counts = range_chunks(rows.groupBy(*columns).count(), order)
    sizes = dict(counts.groupBy("chunk").sum("count").collect())
    start_ranks = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    chunk_start = expr(
        f"array({', '.join(f'{start}L' for start in start_ranks)})[chunk]"
    )
    running_count = F.sum("count").over(Window.partitionBy("chunk").orderBy(*order))
    ranks = counts.select(
        *columns, (chunk_start + running_count - col("count")).alias(name)
    )
    return lookup_join(rows, ranks, columns)
