"""Builds route sheets for meter readers and finds conflicting route assignments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, expr, lit, when

from meterflow.operators.joins import lookup_join
from meterflow.operators.sequences import (
    range_chunks,
    with_neighbours,
    with_sums_before,
)
from meterflow.plans.services.sync import meter_routes


def assign_visit_order(accounts: DataFrame) -> DataFrame:
    """Number each route book's current accounts in route order and flag duplicate sequence numbers.

    Accounts with a non-numeric sequence sort last.
    """
    is_numeric = col("route_seq").rlike(r"\A[0-9]{1,9}\z")
    stops = accounts.filter("NOT is_absent AND route_book <> ''").select(
        "accountno",
        "meterno",
        "route_book",
        "route_seq",
        when(is_numeric, col("route_seq").try_cast("int")).alias("seq_no"),
    )
    partition_by = ["route_book"]
    order_by = [asc_nulls_last("seq_no"), "accountno"]
    chunked = range_chunks(stops, [*partition_by, *order_by])
    chunk = col("chunk")
    numbered = with_sums_before(
        chunked, partition_by, chunk, order_by, {"stops": lit(1)}
    )
    return with_neighbours(
        numbered, partition_by, chunk, order_by, ["accountno", "seq_no"]
    ).selectExpr(
        *stops.columns,
        "int(stops_before + 1) AS stop_no",
        "next.accountno AS next_accountno",
        "(seq_no = previous.seq_no OR seq_no = next.seq_no) IS TRUE AS seq_clash",
    )


def find_route_conflicts(meters: DataFrame) -> DataFrame:
    """Return each meter's route assignments that are overridden by a later row."""
    candidate_routes = (
        meters.dropna(subset=["meterno", "meter_book", "book_sequence"])
        .groupBy(
            "meterno",
            expr("meter_book AS lost_book"),
            expr("book_sequence AS lost_seq"),
        )
        .agg(expr("count(*) AS lost_rows"))
    )
    with_assigned_route = lookup_join(
        candidate_routes, meter_routes(meters), ["meterno"]
    )
    return with_assigned_route.filter(
        "lost_book <> route_book OR lost_seq <> route_seq"
    )
