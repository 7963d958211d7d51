"""Parses the lines of fetched weather pages into observations and rejected records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    left,
    length,
    size,
    split,
    upper,
    when,
)

from meterflow.execution import ensure_parallelism
from meterflow.functions.evaluation import evaluate_once
from meterflow.functions.text import strip
from meterflow.operators.merge import first_per_key

# The fields of a data line, in order.
FIELDS = [
    "local_time",
    "temperature",
    "dew_point",
    "humidity",
    "sea_level_pressure",
    "visibility",
    "wind_label",
    "wind_speed",
    "gust_speed",
    "precipitation",
    "weather_events",
    "conditions",
    "wind_direction",
    "measurement_time",
]
LABEL_FIELDS = ["wind_label", "weather_events", "conditions"]
VALUE_FIELDS = FIELDS[1:-1]
MEASURE_FIELDS = [name for name in VALUE_FIELDS if name not in LABEL_FIELDS]

# Placeholders that the weather service reports instead of 0, by measure.
ZERO_PLACEHOLDERS = {
    "humidity": "N/A",
    "wind_speed": "Calm",
    "gust_speed": "-",
    "precipitation": "N/A",
}
# Expected suffix of a data line. It is stripped by length, without checking its content.
LINE_ENDING = "<br />"

OBSERVATION_KEY = ["station", "measurement_time"]
# The same key with the high-cardinality column first, which makes sorts and joins cheaper.
TIME_FIRST_KEY = ["measurement_time", "station"]
OBSERVATION_COLUMNS = [*OBSERVATION_KEY, *VALUE_FIELDS, "fetched_at"]
LINE_KEY = ["fetch_id", "line_no"]
ARRIVAL_ORDER = ["fetched_at", *LINE_KEY]

_NUMBER_PATTERN = r"-?\d++(?:\.\d++)?+"
_FIELD_PATTERNS = {
    **dict.fromkeys(FIELDS, "[^,]*+"),
    **dict.fromkeys(MEASURE_FIELDS, _NUMBER_PATTERN),
    **{
        name: f"(?:{_NUMBER_PATTERN}|{placeholder})"
        for name, placeholder in ZERO_PLACEHOLDERS.items()
    },
    "measurement_time": r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
}
_LINE_ENDING_PATTERN = (
    rf"(?s:.{{{len(LINE_ENDING) - 1}}})\P{{IsWhite_Space}}\p{{IsWhite_Space}}*+"
)
_VALID_LINE_PATTERN = rf"\A{','.join(_FIELD_PATTERNS.values())}{_LINE_ENDING_PATTERN}\z"


def _get_field(name: str) -> str:
    return f"get(fields, {FIELDS.index(name)})"


def _cast_field(name: str) -> str:
    field_sql = _get_field(name)
    if name in ZERO_PLACEHOLDERS:
        field_sql = f"IF({field_sql} = '{ZERO_PLACEHOLDERS[name]}', '0', {field_sql})"
    return (
        f"try_cast({field_sql} AS double) AS {name}"
        if name in MEASURE_FIELDS
        else f"{field_sql} AS {name}"
    )


def _extract_data_lines(lines: DataFrame) -> DataFrame:
    """Drop headers, blanks and comments, and populate ``fields`` and ``measurement_time`` on valid lines.

    Each line is validated with a single regex match. Only rejects are later checked field by field.
    """
    fields = when(
        col("line").rlike(_VALID_LINE_PATTERN), split("line", ",", len(FIELDS))
    )
    timestamp = expr(
        f"try_cast(left({_get_field('measurement_time')}, 19) AS timestamp_ntz)"
    )
    return (
        ensure_parallelism(lines.filter("contains(line, ':') AND contains(line, ',')"))
        .select("*", evaluate_once(fields).alias("fields"))
        .withColumns({"station": upper("station"), "measurement_time": timestamp})
    )


def parse_valid_lines(lines: DataFrame) -> DataFrame:
    """Parse valid data lines into typed columns, with the station in upper case."""
    valid_lines = _extract_data_lines(lines).filter("measurement_time IS NOT NULL")
    return valid_lines.selectExpr(
        *OBSERVATION_KEY, *map(_cast_field, VALUE_FIELDS), *ARRIVAL_ORDER, "page_date"
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return distinct invalid data lines with their rejection ``reason`` and first ``bad_field``."""

    def matches_pattern(name: str) -> Column:
        return expr(_get_field(name)).rlike(rf"\A{_FIELD_PATTERNS[name]}\z")

    record = left(strip("line"), length(strip("line")) - len(LINE_ENDING))
    is_valid_timestamp = expr(
        f"try_cast({_get_field('measurement_time')} AS timestamp_ntz) IS NOT NULL"
    )
    reason = (
        when(size("fields") != len(FIELDS), "field_count")
        .when(~(matches_pattern("measurement_time") & is_valid_timestamp), "bad_time")
        .otherwise("bad_number")
    )
    bad_field = coalesce(
        *(when(~matches_pattern(name), name) for name in MEASURE_FIELDS)
    )
    return (
        _extract_data_lines(lines)
        .filter("measurement_time IS NULL")
        .select(*LINE_KEY, "station", "page_date", "line")
        .distinct()
        .withColumn("fields", split(record, ","))
        .withColumn("reason", reason)
        .withColumn("bad_field", when(expr("reason = 'bad_number'"), bad_field))
        .drop("fields")
    )


def observations(lines: DataFrame) -> DataFrame:
    """Parse valid lines and deduplicate by station and time, keeping the first arrival."""
    return first_per_key(parse_valid_lines(lines), TIME_FIRST_KEY, ARRIVAL_ORDER)
