"""Daily and hourly weather reports, and gap detection for backfills."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    explode,
    expr,
    lag,
    lit,
    month,
    row_number,
    to_date,
    try_divide,
    upper,
    when,
)

from meterflow.functions.times import hour_start, seconds_between, station_day_path
from meterflow.operators.joins import get_column_bounds
from meterflow.operators.sequences import collapse_runs, time_chunks, with_neighbours
from meterflow.plans.weather.parse import parse_valid_lines

# The weather service reports missing measurements as this value.
MISSING_VALUE_SENTINEL = -9999
DEGREE_DAY_BASE_F = 65
FREEZING_F = 32
MAX_GAP = timedelta(hours=6)


def _null_if_missing(measure: str) -> str:
    return f"IF({measure} > {MISSING_VALUE_SENTINEL}, {measure}, NULL)"


def _filter_known_temperatures(observations: DataFrame) -> DataFrame:
    non_missing = observations.filter(f"temperature > {MISSING_VALUE_SENTINEL}")
    return non_missing.select("station", "measurement_time", "temperature")


def build_daily_summary(
    observations: DataFrame, base_f: float = DEGREE_DAY_BASE_F
) -> DataFrame:
    """Summarize observations per station and UTC day.

    Includes temperatures, degree days, precipitation, peak wind and the most frequent condition.
    """
    obs_date = to_date("measurement_time").alias("obs_date")
    return (
        observations.groupBy("station", obs_date, "conditions")
        .agg(
            expr("count(*) AS seen"),
            expr(f"min({_null_if_missing('temperature')}) AS low"),
            expr(f"max({_null_if_missing('temperature')}) AS high"),
            expr(f"sum({_null_if_missing('precipitation')}) AS rain"),
            expr(
                f"max({_null_if_missing('greatest(wind_speed, gust_speed)')}) AS wind"
            ),
        )
        .groupBy("station", "obs_date")
        .agg(
            expr("sum(seen) AS observations"),
            expr("min(low) AS min_temp"),
            expr("max(high) AS max_temp"),
            expr("(min(low) + max(high)) / 2 AS mean_temp"),
            expr("sum(rain) AS precipitation"),
            expr("max(wind) AS peak_wind"),
            expr("min_by(conditions, struct(-seen, conditions)) AS main_conditions"),
        )
        .selectExpr(
            "station",
            "obs_date",
            "observations",
            "min_temp",
            "max_temp",
            "mean_temp",
            f"IF(mean_temp >= {base_f}, 0, {base_f} - mean_temp) AS heating_dd",
            f"IF(mean_temp <= {base_f}, 0, mean_temp - {base_f}) AS cooling_dd",
            "precipitation",
            "peak_wind",
            "main_conditions",
        )
    )


def compute_annual_normals(daily_weather: DataFrame) -> DataFrame:
    """Compute average annual degree days for each station with data in all 12 calendar months.

    Each calendar month is averaged separately, so gaps in one season do not bias the result.
    """
    days_in_month_sql = "day(last_day(make_date(2001, month, 1)))"
    degree_day_cols = ("heating_dd", "cooling_dd")
    return (
        daily_weather.filter("mean_temp IS NOT NULL")
        .groupBy("station", month("obs_date").alias("month"))
        .agg(*(avg(name).alias(name) for name in degree_day_cols))
        .groupBy("station")
        .agg(
            expr("count(*) AS months"),
            *(
                expr(f"sum({name} * {days_in_month_sql}) AS {name}")
                for name in degree_day_cols
            ),
        )
        .filter("months = 12")
        .drop("months")
    )


def resample_hourly_temperatures(
    observations: DataFrame, max_gap: timedelta = MAX_GAP
) -> DataFrame:
    """Resample each station's temperatures hourly, linearly interpolating gaps up to ``max_gap``.

    Each observation yields a row per whole hour from its timestamp (inclusive) to the next
    observation's timestamp (exclusive).
    """
    intervals = with_neighbours(
        _filter_known_temperatures(observations).withColumnRenamed(
            "measurement_time", "at"
        ),
        ["station"],
        time_chunks(observations, "at"),
        ["at"],
        ["at", "temperature"],
    ).withColumn("base_hour", hour_start("at"))
    max_hour_offset_sql = "coalesce((next.at - base_hour) DIV INTERVAL 1 HOUR, 0)"
    elapsed_fraction = try_divide(
        seconds_between("at", "hour_at"), seconds_between("at", "next.at")
    )
    is_observed = expr("hour_at = at")
    can_interpolate = expr("next.at - at") <= lit(max_gap)
    interpolated_temp = (
        col("temperature") + expr("next.temperature - temperature") * elapsed_fraction
    )
    return (
        intervals.selectExpr(
            "*", f"explode(sequence(0L, {max_hour_offset_sql})) AS hours"
        )
        .selectExpr("*", "base_hour + hours * INTERVAL 1 HOUR AS hour_at")
        .filter("hour_at = at OR hour_at > at AND hour_at < next.at")
        .select(
            "station",
            "hour_at",
            when(is_observed, col("temperature"))
            .when(can_interpolate, interpolated_temp)
            .alias("temp_f"),
            when(is_observed, "observed")
            .when(can_interpolate, "interpolated")
            .otherwise("missing")
            .alias("basis"),
        )
    )


def find_freeze_spells(
    observations: DataFrame, max_gap: timedelta = MAX_GAP
) -> DataFrame:
    """Find runs of consecutive freezing observations per station, split at gaps over ``max_gap``."""

    def is_same_spell(prev: Column, curr: Column) -> Column:
        gap = curr["measurement_time"] - prev["measurement_time"]
        return (prev["freezing"] == curr["freezing"]) & (gap <= lit(max_gap))

    is_freezing = col("temperature") <= FREEZING_F
    spells = collapse_runs(
        _filter_known_temperatures(observations).withColumn("freezing", is_freezing),
        ["station"],
        time_chunks(observations, "measurement_time"),
        ["measurement_time", "freezing"],
        is_same_spell,
        {"temperature": F.min},
    )
    return spells.filter("first.freezing").selectExpr(
        "station",
        "first.measurement_time AS started_at",
        "last.measurement_time AS ended_at",
        "length AS observations",
        "temperature AS min_temp",
    )


def find_missing_day_ranges(lines: DataFrame) -> DataFrame:
    """Find each station's date ranges with no valid line, within the overall ``page_date`` range.

    Lines are first aggregated to one row per station and day, so the size of each window
    partition is bounded by the number of days.
    """
    min_page_date, max_page_date = get_column_bounds(lines, "page_date")
    # Add a covered sentinel day after the last page date, so trailing gaps are detected.
    attempted_days = lines.select(
        upper("station").alias("station"),
        explode(array("page_date", max_page_date + 1)).alias("day"),
    ).withColumn("covered", col("day") > max_page_date)
    station_window = Window.partitionBy("station").orderBy("day")
    return (
        attempted_days.union(
            parse_valid_lines(lines).selectExpr("station", "page_date", "true")
        )
        .groupBy("station", "day")
        .agg(F.max("covered").alias("covered"))
        .withColumn("day_no", row_number().over(station_window))
        .filter("covered")
        .select(
            "station",
            coalesce(lag("day").over(station_window) + 1, min_page_date).alias(
                "first_day"
            ),
            expr("day - 1 AS last_day"),
            (col("day_no") - lag("day_no", default=0).over(station_window) - 1).alias(
                "tried_days"
            ),
        )
        .filter("first_day <= last_day")
        .select(
            "station",
            "first_day",
            "last_day",
            expr("datediff(last_day, first_day) + 1 AS missing_days"),
            "tried_days",
            station_day_path("station", "first_day").alias("first_path"),
        )
    )
