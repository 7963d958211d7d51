"""Registration export and turnout metrics for the annual members' meeting."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    lag,
    lit,
    try_divide,
)

from meterflow.functions.times import format_iso_time
from meterflow.sources.text_files import write_sorted_lines

# Placeholder written to the export for a null registration timestamp.
NULL_TIME_TEXT = "None"


def export_registrations(registrations: DataFrame, year: int, path: str) -> DataFrame:
    """Write a year's registrations to a new folder as lines sorted by time, and return them."""
    formatted_time = coalesce(format_iso_time("dts"), lit(NULL_TIME_TEXT))
    lines = registrations.filter(col("meetingyear") == year).select(
        "memberno",
        col("dts").alias("registered_at"),
        concat_ws(",", "memberno", formatted_time).alias("line"),
    )
    write_sorted_lines(lines, path, ["registered_at"])
    return lines


def turnout(registrations: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute turnout per meeting, counting first-time, repeat and unknown (no account) members."""
    known_members = accounts.selectExpr("memberno", "true AS known").dropna().distinct()
    member_count = known_members.agg(count("*")).scalar()
    prev_attended = lag("meetingyear").over(
        Window.partitionBy("memberno").orderBy("meetingyear")
    )
    return (
        registrations.filter("meetingyear IS NOT NULL")
        .groupBy("memberno", "meetingyear")
        .count()
        .withColumn("last_time", prev_attended)
        .join(known_members, "memberno", "left")
        .groupBy("meetingyear")
        .agg(
            expr("sum(count) AS registrations"),
            expr("count(*) AS members"),
            expr("count_if(last_time IS NULL) AS first_timers"),
            expr("count_if(last_time + 1 = meetingyear) AS repeaters"),
            expr("count_if(known IS NULL) AS unknown_members"),
        )
        .withColumn(
            "turnout", try_divide(expr("members - unknown_members"), member_count)
        )
    )
