"""Time-series analysis of polls: outage episodes, reliability indices, alerts and weather.

A county's outage count is assumed constant between consecutive accepted polls of its cooperative.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from meterflow.execution import materialize
from meterflow.functions.times import month_start, seconds_between
from meterflow.operators.joins import as_of_join
from meterflow.operators.merge import filter_after_high_water_mark, last_per_key
from meterflow.operators.sequences import collapse_runs, range_chunks, with_neighbours
from meterflow.plans.outages.polls import (
    filter_accepted,
    county_rows,
    get_county_stations,
    sum_over_counties,
)

# Hysteresis thresholds in percent of meters out: raise at the upper, clear only below the lower.
ALERT_RAISE_PERCENT = 5
ALERT_CLEAR_PERCENT = 1
ALERT_COLUMNS = [
    "file_id",
    "county_id",
    "origin",
    "polled_at",
    "alert",
    "meters_out",
    "meters_served",
]


def _build_poll_timeline(polls: DataFrame) -> DataFrame:
    """Deduplicate accepted polls by cooperative and time, and add ``previous`` and ``next``."""
    counts = filter_accepted(polls).select(
        "file_id",
        "origin",
        "polled_at",
        col("counties.county_id").alias("county_ids"),
        col("counties.meters_out").alias("counts"),
        sum_over_counties("meters_served").alias("meters_served"),
    )
    seconds_to_next_poll = coalesce(
        seconds_between("polled_at", "next.polled_at"), lit(0)
    )
    poll_keys = ["origin", "polled_at"]
    return with_neighbours(
        range_chunks(last_per_key(counts, poll_keys, ["file_id"]), poll_keys),
        ["origin"],
        col("chunk"),
        ["polled_at"],
        ["polled_at", "counts"],
    ).withColumn("seconds_held", seconds_to_next_poll)


def find_outage_episodes(polls: DataFrame) -> DataFrame:
    """Group each county's consecutive polls with meters out into episodes.

    Each episode has a start time, restoration time, peak count and total meter-hours.
    """
    outages = (
        _build_poll_timeline(polls)
        .selectExpr(
            "*", "inline(arrays_zip(county_ids, counts)) AS (county_id, meters_out)"
        )
        .filter("meters_out > 0")
        .selectExpr(
            "county_id",
            "origin",
            "chunk",
            "polled_at",
            "next.polled_at AS held_until",
            "struct(-meters_out AS negated, polled_at) AS peak",
            "meters_out * seconds_held AS meter_seconds",
        )
    )
    episodes = collapse_runs(
        outages,
        ["county_id", "origin"],
        col("chunk"),
        ["polled_at", "held_until"],
        lambda prev, curr: prev["held_until"] == curr["polled_at"],
        {"peak": F.min, "meter_seconds": F.sum},
    )
    return episodes.selectExpr(
        "county_id",
        "first.polled_at AS started_at",
        "origin",
        "last.held_until AS restored_at",
        "length AS polls",
        "-peak.negated AS peak_out",
        "peak.polled_at AS peak_at",
        "meter_seconds / 3600 AS meter_hours",
    )


def compute_reliability_indices(polls: DataFrame) -> DataFrame:
    """Compute SAIDI, SAIFI and CAIDI per cooperative and month.

    Interruptions are the sum of the increases in each county's outage count between polls.
    """
    array_sum_sql = "aggregate({}, 0L, (total, value) -> total + value)".format
    increases_sql = "transform(counts, (now, i) -> greatest(now - coalesce(get(previous.counts, i), 0), 0))"
    return (
        _build_poll_timeline(polls)
        .groupBy(
            "origin", month_start("polled_at").alias("outage_month"), "meters_served"
        )
        .agg(
            expr(
                f"sum({array_sum_sql('counts')} * seconds_held) / 60 AS meter_minutes"
            ),
            expr(f"sum({array_sum_sql(increases_sql)}) AS interruptions"),
        )
        .selectExpr(
            "*",
            "try_divide(meter_minutes, meters_served) AS saidi",
            "try_divide(interruptions, meters_served) AS saifi",
            "try_divide(meter_minutes, interruptions) AS caidi",
        )
    )


def detect_new_alerts(polls: DataFrame, existing_alerts: DataFrame) -> DataFrame:
    """Return the alert state transitions in ``polls``, continuing from ``existing_alerts``.

    Polls between the two thresholds cannot change state and are dropped. Every other poll fully
    determines its county's state and emits an alert if that differs from the previous state. Polls
    from before a county's latest alert are duplicates or stale, and are ignored.
    """
    alert_sql = f"""CASE
        WHEN meters_out * 100BD >= meters_served * {ALERT_RAISE_PERCENT}BD THEN 'raised'
        WHEN meters_out * 100BD < meters_served * {ALERT_CLEAR_PERCENT}BD THEN 'cleared' END"""
    order_by = ["polled_at", "file_id"]
    poll_states = (
        county_rows(polls)
        .withColumn("alert", expr(alert_sql))
        .filter("meters_served > 0 AND alert IS NOT NULL")
        .selectExpr(*ALERT_COLUMNS, "true AS is_new")
    )
    prior_states = last_per_key(existing_alerts, ["county_id"], order_by).selectExpr(
        *ALERT_COLUMNS, "false AS is_new"
    )
    new_states = filter_after_high_water_mark(
        poll_states, existing_alerts, ["county_id"], order_by
    )
    chunked = range_chunks(new_states.union(prior_states), ["county_id", *order_by])
    timeline = with_neighbours(
        chunked, ["county_id"], col("chunk"), order_by, ["alert"]
    )
    transitions = timeline.filter(
        "is_new AND alert <> coalesce(previous.alert, 'cleared')"
    )
    return transitions.selectExpr(*ALERT_COLUMNS)


def with_weather(
    polls: DataFrame,
    code_lists: DataFrame,
    observations: DataFrame,
    max_age: timedelta = timedelta(hours=6),
) -> DataFrame:
    """Join each nonzero county count to its station's latest observation within ``max_age``."""
    outages = materialize(
        county_rows(polls)
        .filter("meters_out > 0")
        .join(get_county_stations(code_lists), "county_id")
        .select("file_id", "county_id", "polled_at", "meters_out", "station")
    )
    weather = observations.selectExpr(
        "station",
        "measurement_time AS observed_at",
        "temperature",
        "wind_speed",
        "gust_speed",
        "conditions",
    )
    return as_of_join(
        outages, weather, ["station"], "polled_at", "observed_at", max_age
    )
