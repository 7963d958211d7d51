"""Arithmetic and formatting for timezone-naive timestamps.

Spark's ``date_format``, ``date_trunc`` and ``timestampdiff`` convert a ``timestamp_ntz`` via the
session time zone, which shifts times that fall in a daylight-saving gap. These functions do not.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    format_string,
    hour,
    lit,
    minute,
    month,
    rpad,
    sequence,
    to_date,
    translate,
    trunc,
    upper,
    when,
    year,
)


def time_literal(value: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. A date is treated as midnight at the start of the day."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the elapsed time from ``start_col`` to ``end_col`` in fractional seconds."""
    return expr(f"CAST(CAST({end_col} - {start_col} AS decimal(18,6)) AS double)")


def hour_start(time_col: str) -> Column:
    return expr(
        f"CAST(to_date({time_col}) AS timestamp_ntz) + make_dt_interval(0, hour({time_col}))"
    )


def month_start(time_col: str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_date(time_col), "month")


def year_and_month(time_col: str) -> dict[str, Column]:
    """Return the ``year`` and ``month`` partition columns used by large tables."""
    return {"year": year(time_col), "month": month(time_col)}


def month_number(time_col: str) -> Column:
    """Return a sequential calendar month index for month-based window frames."""
    return expr(f"year({time_col}) * 12 + month({time_col})")


def months_spanned(start_col: str, end_col: str) -> Column:
    """Return the first day of each month that overlaps an inclusive date range."""
    return sequence(
        month_start(start_col), month_start(end_col), expr("INTERVAL 1 MONTH")
    )


def utc_time(unix_micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a ``timestamp_ntz`` in UTC."""
    return time_literal(date(1970, 1, 1)) + unix_micros * lit(timedelta(microseconds=1))


def as_utc_instant(time_col: str) -> Column:
    """Convert a ``timestamp_ntz`` to a ``timestamp``, interpreting it as UTC."""
    return expr(
        f"timestamp_micros(({time_col} - TIMESTAMP_NTZ '1970-01-01') DIV INTERVAL 1 MICROSECOND)"
    )


def format_iso_time(time_col: str) -> Column:
    """Format as ``2016-04-09T08:05:00``, adding six-digit microseconds only if they are nonzero."""
    text = translate(col(time_col).cast("string"), " ", "T")
    return when(text.contains("."), rpad(text, 26, "0")).otherwise(text)


def format_log_timestamp(time_col: str) -> Column:
    """Format as ``2016/04/09 8:5``, zero-padding the date but not the hour or minute."""
    day = to_date(time_col)
    parts = year(day), month(day), F.day(day), hour(time_col), minute(time_col)
    return format_string("%04d/%02d/%02d %d:%d", *parts)


def station_day_path(station_col: str, date_col: str) -> Column:
    """Build the weather service's page path for a station and date, e.g. ``KABC/2016/4/9``."""
    return concat_ws(
        "/", upper(station_col), year(date_col), month(date_col), F.day(date_col)
    )
