"""Data quality checks for meter readings: billing period continuity and dial consistency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from meterflow.operators.graphs import find_roots
from meterflow.operators.joins import lookup_join
from meterflow.operators.merge import top_per_key
from meterflow.operators.sequences import range_chunks, with_max_before
from meterflow.plans.billing.extract import IS_BILLED, register_types

DIAL_ROLLOVER = 100_000
READING_PAIR = ["frommeterreadingid", "tometerreadingid"]


def _with_reading_times(links: DataFrame, meter_reading: DataFrame) -> DataFrame:
    """Add ``opened_at`` and ``closed_at``, dropping links where either reading is missing."""
    reading_times = meter_reading.select("reading_id", "reading_date")
    return links.join(
        reading_times.toDF("frommeterreadingid", "opened_at"), "frommeterreadingid"
    ).join(reading_times.toDF("tometerreadingid", "closed_at"), "tometerreadingid")


def find_period_gaps(meters_to_bill: DataFrame, meter_reading: DataFrame) -> DataFrame:
    """Find gaps and overlaps between each billing period and the meter's earlier periods."""
    links = meters_to_bill.filter(f"{IS_BILLED} AND meterno IS NOT NULL")
    periods = (
        _with_reading_times(
            links.select("meterno", *READING_PAIR).distinct(), meter_reading
        )
        .selectExpr(
            "meterno",
            *READING_PAIR,
            "to_date(opened_at) AS period_start",
            "to_date(closed_at) AS period_end",
        )
        .filter("period_start < period_end")
    )
    order_cols = [
        "period_start",
        "period_end",
        "tometerreadingid",
        "frommeterreadingid",
    ]
    with_coverage = with_max_before(
        range_chunks(periods, ["meterno", *order_cols]),
        ["meterno"],
        col("chunk"),
        order_cols,
        {"end": col("period_end")},
    ).withColumnRenamed("end_before", "covered_until")
    return with_coverage.filter("period_start <> covered_until").selectExpr(
        *periods.columns,
        "covered_until",
        "datediff(period_start, covered_until) AS offset_days",
        "IF(period_start > covered_until, 'gap', 'overlap') AS finding",
    )


def find_dial_mismatches(
    meters_to_bill: DataFrame,
    meter_reading: DataFrame,
    code_lists: DataFrame,
    rollover: int = DIAL_ROLLOVER,
) -> DataFrame:
    """Find billed usage that differs from the change in dial reading, modulo ``rollover``."""
    detail_usage_expr = """aggregate(usages, CAST(NULL AS decimal(28,3)),
        (total, usage) -> CAST(coalesce(total + usage, total, usage) AS decimal(28,3)))"""
    registers = (
        meter_reading.selectExpr("reading_id", "inline(details)")
        .join(
            register_types(code_lists, "description = 'KWH'"),
            "rate_item_type_id",
            "left_semi",
        )
        .selectExpr("*", f"{detail_usage_expr} AS usage")
        .groupBy("reading_id", "rate_item_type_id")
        .agg(expr("max(reading_value) AS dial"), expr("sum(usage) AS usage"))
        .filter("dial IS NOT NULL")
    )
    closing = registers.toDF(
        "tometerreadingid", "rate_item_type_id", "closing_dial", "usage"
    )
    opening = registers.selectExpr(
        "reading_id AS frommeterreadingid", "rate_item_type_id", "dial AS opening_dial"
    )
    pairs = meters_to_bill.filter(IS_BILLED).select(READING_PAIR).distinct()
    with_closing = pairs.join(closing, "tometerreadingid")
    return (
        lookup_join(
            with_closing, opening, ["frommeterreadingid", "rate_item_type_id"], "inner"
        )
        .selectExpr(
            *READING_PAIR,
            "rate_item_type_id",
            "opening_dial",
            "closing_dial",
            "CAST(usage AS decimal(28,3)) AS billed_usage",
            "CAST(usage - (closing_dial - opening_dial) AS decimal(28,3)) AS difference",
        )
        .filter(f"difference % {rollover} <> 0")
    )


def find_chain_starts(meters_to_bill: DataFrame, meter_reading: DataFrame) -> DataFrame:
    """For each reading, find the first reading in its chain and the number of hops to it."""
    links = _with_reading_times(meters_to_bill.select(READING_PAIR), meter_reading)
    predecessors = top_per_key(
        links.filter("opened_at < closed_at"),
        ["tometerreadingid"],
        [desc("opened_at"), "frommeterreadingid"],
        1,
        "place",
    )
    roots = find_roots(
        predecessors.selectExpr(
            "tometerreadingid AS node", "frommeterreadingid AS parent"
        )
    )
    reading_times = meter_reading.selectExpr(
        "reading_id AS first_reading_id", "reading_date"
    )
    return (
        meter_reading.selectExpr("reading_id AS node")
        .join(roots, "node", "left")
        .selectExpr(
            "node AS reading_id", "coalesce(root, node) AS first_reading_id", "hops"
        )
        .join(reading_times, "first_reading_id")
        .selectExpr(
            "reading_id",
            "first_reading_id",
            "reading_date AS first_read_at",
            "CAST(coalesce(hops, 0) AS int) AS hops",
        )
    )
