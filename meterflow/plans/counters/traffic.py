"""Derive per-interval traffic and top sources from cumulative counters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, to_date, try_divide

from meterflow.execution import materialize
from meterflow.functions.times import hour_start, seconds_between
from meterflow.operators.merge import top_per_key
from meterflow.operators.sequences import range_chunks, with_neighbours

PAIR_KEY = ["origin", "source_ip", "destination_ip"]
CAPTURE_ORDER = ["captured_at", "file_id"]
HOURLY_MEASURES = ["total_packets", "total_bytes", "deltas", "resets"]


def deltas(counters: DataFrame) -> DataFrame:
    """Compute each address pair's packet and byte deltas since the last listing containing it.

    A decrease in either counter indicates a reset, so the current values are used as the deltas.
    """
    with_previous = with_neighbours(
        range_chunks(counters, [*PAIR_KEY, *CAPTURE_ORDER]),
        PAIR_KEY,
        col("chunk"),
        CAPTURE_ORDER,
        ["captured_at", "packet_count", "byte_count"],
    )
    was_reset = (
        "packet_count < previous.packet_count OR byte_count < previous.byte_count"
    )
    elapsed_seconds = seconds_between("previous_at", "captured_at")
    return (
        with_previous.filter("previous IS NOT NULL")
        .selectExpr(
            "file_id",
            "source_ip",
            "destination_ip",
            "origin",
            "captured_at",
            "previous.captured_at AS previous_at",
            f"packet_count - IF({was_reset}, 0, previous.packet_count) AS packet_delta",
            f"byte_count - IF({was_reset}, 0, previous.byte_count) AS byte_delta",
            f"{was_reset} AS was_reset",
        )
        .withColumn("bytes_per_second", try_divide("byte_delta", elapsed_seconds))
    )


def hourly_traffic(
    traffic: DataFrame, previous_totals: DataFrame | None = None
) -> DataFrame:
    """Aggregate deltas by firewall and clock hour, adding ``previous_totals`` if provided."""
    measures = traffic.withColumn("hour_at", hour_start("captured_at")).selectExpr(
        "origin",
        "hour_at",
        "packet_delta AS total_packets",
        "byte_delta AS total_bytes",
        "1L AS deltas",
        "bigint(was_reset) AS resets",
    )
    if previous_totals is not None:
        measures = measures.union(previous_totals.select(measures.columns))
    return measures.groupBy("origin", "hour_at").agg(
        *(F.sum(m).alias(m) for m in HOURLY_MEASURES)
    )


def get_top_talkers(traffic: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top source IPs by bytes per firewall and day, with their share of the total."""
    day_key = ["origin", "traffic_date"]
    source_totals = materialize(
        traffic.filter("byte_delta > 0")
        .groupBy("origin", to_date("captured_at").alias("traffic_date"), "source_ip")
        .agg(
            expr("sum(byte_delta) AS total_bytes"),
            expr("count(DISTINCT destination_ip) AS destinations"),
        )
    )
    daily_totals = source_totals.groupBy(day_key).agg(
        expr("sum(double(total_bytes)) AS day_bytes")
    )
    return (
        top_per_key(
            source_totals, day_key, [desc("total_bytes"), "source_ip"], top_n, "rank_no"
        )
        .join(daily_totals, day_key)
        .selectExpr(
            *day_key,
            "rank_no",
            "source_ip",
            "total_bytes",
            "destinations",
            "total_bytes / day_bytes AS byte_share",
        )
    )


def find_heavy_hitters(traffic: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return the source IPs with at least ``min_percent`` of total bytes across all firewalls.

    Per-source sums are partially aggregated before the shuffle, giving exact results at a cost
    comparable to an approximate sketch.
    """
    source_totals = materialize(
        traffic.groupBy("source_ip").agg(F.sum("byte_delta").alias("bytes"))
    )
    return (
        source_totals.withColumn(
            "all_bytes", source_totals.agg(F.sum("bytes")).scalar()
        )
        .filter(f"bytes > 0 AND bytes * 100BD >= all_bytes * {min_percent}BD")
        .withColumnRenamed("bytes", "estimated_bytes")
    )
