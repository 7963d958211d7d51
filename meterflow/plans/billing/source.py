"""Source tables for the billing extract."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, count
from pyspark.sql.types import DecimalType

from meterflow.execution import materialize
from meterflow.functions.times import time_literal
from meterflow.operators.joins import compute_id_ranges
from meterflow.sources.tables import get_source_id_column, read_table

# Up to this many bills, related rows are cheap to semi-join by id and materialize.
FEW_BILLS = 100_000
# Above that, only semi-join if the ratio of in-range ids to requested ids exceeds this threshold.
MAX_ID_RANGE_RATIO = 4


@dataclass(frozen=True)
class BillingSource:
    """The billing tables, from any reader, using the schemas in :mod:`meterflow.sources.tables`."""

    billing_summary: DataFrame
    invoice_master: DataFrame
    meter_reading: DataFrame
    meters_to_bill: DataFrame
    account_usage: DataFrame
    code_lists: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> BillingSource:
        return cls(
            **{name: read_table(spark, folder, name) for name in cls.__annotations__}
        )

    def with_bills(self, condition: Column | str) -> BillingSource:
        """Return a copy with bills filtered by ``condition`` and all other tables unchanged."""
        return replace(self, billing_summary=self.billing_summary.filter(condition))

    def since(self, start: date, wanted: Column | str = "true") -> BillingSource:
        """Prune the source to the rows needed for bills since ``start`` that match ``wanted``."""
        recent = self.with_bills(col("dts") >= time_literal(start)).with_bills(wanted)
        is_full_history = self.billing_summary.filter(
            col("dts") < time_literal(start)
        ).isEmpty()
        return recent if is_full_history else recent.narrowed()

    def narrowed(self) -> BillingSource:
        """Prune the related tables, keeping every row that can join to the selected bills.

        Pruning does not change the extracted bills. When ids increase over time, a few id range
        predicates let Parquet or a database skip most of the history. Small extracts are then
        semi-joined by id, and rows that supply join keys for the next table are materialized in
        scratch space so they are read only once.

        For bulk extracts, that would shuffle and copy rows that the extract shuffles anyway.
        Tables are instead filtered by range only and the extract's joins drop the extra rows,
        unless the requested ids are sparse within those ranges.
        """
        bills = _materialize_filtered(self.billing_summary, "bill_id", count("*"))
        is_bulk = bills.id_count > FEW_BILLS
        prune = partial(_filter_by_ids, is_bulk=is_bulk)
        lines = prune(self.invoice_master, "bill_key", bills, onward="invoiceno")
        readings = prune(self.meter_reading, "bill_id", lines, onward="reading_id")
        links = prune(
            self.meters_to_bill,
            "tometerreadingid",
            readings,
            onward="frommeterreadingid",
        )
        usage = _filter_by_ranges(self.account_usage, links.spans, "reading_id")
        if not is_bulk or _has_sparse_ranges(usage, "reading_id", links):
            usage = links.pick_from(usage, "reading_id")
        return BillingSource(
            bills.rows, lines.rows, readings.rows, links.rows, usage, self.code_lists
        )


@dataclass(frozen=True)
class _FilteredTable:
    """A filtered table with the id ranges and count of ``onward``, its key for the next join."""

    rows: DataFrame
    onward: str
    spans: list[tuple[int, int]]
    id_count: int

    @property
    def width(self) -> int:
        return sum(high - low + 1 for low, high in self.spans)

    def pick_from(self, rows: DataFrame, column: str) -> DataFrame:
        return rows.join(
            self.rows.selectExpr(f"{self.onward} AS {column}"), column, "left_semi"
        )


def _filter_by_ids(
    rows: DataFrame, column: str, wanted: _FilteredTable, onward: str, is_bulk: bool
) -> _FilteredTable:
    """Prune a table using the ids in ``wanted``.

    In bulk mode, one scan measures the range filter's selectivity and computes the next id ranges.
    """
    candidates = _filter_by_ranges(rows, wanted.spans, column)
    if not is_bulk:
        return _materialize_filtered(
            wanted.pick_from(candidates, column), onward, count("*")
        )
    id_ranges, (candidate_id_count, id_count) = compute_id_ranges(
        candidates,
        onward,
        counts=[_approx_id_count(column), _approx_id_count(onward)],
        top=_find_recent_id(candidates, column, wanted, onward),
    )
    if candidate_id_count <= MAX_ID_RANGE_RATIO * wanted.id_count:
        return _FilteredTable(candidates, onward, id_ranges, id_count)
    return _materialize_filtered(
        wanted.pick_from(candidates, column), onward, _approx_id_count(onward)
    )


def _materialize_filtered(
    rows: DataFrame, onward: str, count_expr: Column
) -> _FilteredTable:
    materialized = materialize(rows)
    id_ranges, (id_count,) = compute_id_ranges(
        materialized, onward, counts=[count_expr]
    )
    return _FilteredTable(materialized, onward, id_ranges, id_count)


def _find_recent_id(
    candidates: DataFrame, column: str, wanted: _FilteredTable, onward: str
) -> int | None:
    """Return the maximum ``onward`` id among rows in the top 1% of the requested ranges, if any."""
    top_range = [(high - wanted.width // 100, high) for _, high in wanted.spans[-1:]]
    return (
        _filter_by_ranges(candidates, top_range, column).agg(F.max(onward)).first()[0]
    )


def _has_sparse_ranges(
    candidates: DataFrame, column: str, wanted: _FilteredTable
) -> bool:
    """Check whether the ranges contain too many unrelated ids. Narrow ranges skip the count."""
    max_id_count = MAX_ID_RANGE_RATIO * wanted.id_count
    return (
        wanted.width > max_id_count
        and candidates.agg(_approx_id_count(column)).first()[0] > max_id_count
    )


def _approx_id_count(column: str) -> Column:
    """Estimate the number of distinct ids without shuffling the input rows."""
    return approx_count_distinct(column)


def _filter_by_ranges(
    rows: DataFrame, id_ranges: list[tuple[int, int]], column: str
) -> DataFrame:
    source_col = get_source_id_column(rows, column)
    data_type = rows.schema[source_col].dataType
    limit = (
        10 ** (data_type.precision - data_type.scale) - 1
        if isinstance(data_type, DecimalType)
        else 2**63
    )

    def to_sql_literal(value: int) -> str:
        return f"CAST({max(-limit, min(value, limit))} AS {data_type.simpleString()})"

    predicates = (
        f"{source_col} BETWEEN {to_sql_literal(low)} AND {to_sql_literal(high)}"
        for low, high in id_ranges
    )
    return rows.filter(" OR ".join(predicates) or "false")
