"""Loads the observation table and its three dimensions, and quarantines invalid lines."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, to_date

from meterflow.execution import materialize, run_concurrently
from meterflow.functions.times import year_and_month
from meterflow.operators import dimensions
from meterflow.operators.joins import lookup_join, get_column_bounds
from meterflow.operators.merge import first_per_key
from meterflow.plans.weather.parse import (
    ARRIVAL_ORDER,
    LABEL_FIELDS,
    LINE_KEY,
    MEASURE_FIELDS,
    OBSERVATION_COLUMNS,
    OBSERVATION_KEY,
    TIME_FIRST_KEY,
    VALUE_FIELDS,
    observations,
    parse_valid_lines,
    get_rejected_lines,
)
from meterflow.sources.landing import read_weather_pages
from meterflow.sources.warehouse import TableSpec, Warehouse

OBSERVATIONS = TableSpec(
    "weather_observations",
    ", ".join(
        [
            "station string, measurement_time timestamp_ntz",
            *(f"{name} double" for name in MEASURE_FIELDS),
            *(f"{name}_id bigint" for name in LABEL_FIELDS),
            "fetched_at timestamp_ntz, run_no int, year int, month int",
        ]
    ),
    partition_by=("year", "month"),
)
WEATHER_DIMENSIONS = TableSpec(
    "weather_dimensions",
    "dim_name string, dim_value string, dim_id bigint, first_seen date",
)
LINE_QUARANTINE = TableSpec(
    "weather_quarantine",
    """fetch_id bigint, line_no int, station string, page_date date, line string, reason string,
    bad_field string""",
)
RUN_LOG = TableSpec(
    "weather_run_log",
    """run_no int, fetch_id bigint, line_no int, station string, measurement_time timestamp_ntz,
    temperature double, outcome string, stored_temperature double, stored_by_run int""",
    month_of="measurement_time",
)


def quarantine_lines(lines: DataFrame, warehouse: Warehouse) -> None:
    """Append rejected lines to the quarantine table, skipping any that are already recorded."""
    table = warehouse.table(LINE_QUARANTINE)
    rejects = get_rejected_lines(lines)
    table.append_absent(
        materialize(rejects) if table.exists() else rejects, LINE_KEY, "page_date"
    )


def load_weather(
    lines: DataFrame, warehouse: Warehouse, log: bool = False
) -> DataFrame:
    """Insert new observations parsed from ``weather_lines`` rows, and return them.

    Existing observations are never updated, so pages can be reloaded or backfilled at any time.
    Runs are numbered from 0. If ``log`` is true, each valid line is recorded in ``RUN_LOG``.
    """
    run_no = warehouse.table(OBSERVATIONS).last_batch() + 1
    _, new_rows = run_concurrently(
        warehouse.spark,
        partial(quarantine_lines, lines, warehouse),
        partial(_append_new_observations, lines, warehouse, run_no),
    )
    if log:
        _log_lines(lines, new_rows, warehouse, run_no)
    return new_rows.drop(*LINE_KEY)


def _append_new_observations(
    lines: DataFrame, warehouse: Warehouse, run_no: int
) -> DataFrame:
    fact_table = warehouse.table(OBSERVATIONS)
    dim_table = warehouse.table(WEATHER_DIMENSIONS)
    new_rows = fact_table.unseen(
        materialize(observations(lines)), TIME_FIRST_KEY, "measurement_time"
    )
    # Write dimensions before facts, so a failure between the writes never leaves orphaned ids.
    # A retry reuses the dimension members already written.
    labels = dimensions.values_seen(
        new_rows.withColumn("day", to_date("fetched_at")), LABEL_FIELDS, "day"
    )
    dim_table.append(dimensions.new_members(dim_table.read(), labels))
    encoded = dimensions.encode(new_rows, dim_table.read(), LABEL_FIELDS).withColumn(
        "run_no", lit(run_no)
    )
    fact_table.append(encoded.withColumns(year_and_month("measurement_time")), run_no)
    return new_rows


def _log_lines(
    lines: DataFrame, new_rows: DataFrame, warehouse: Warehouse, run_no: int
) -> None:
    valid_lines = parse_valid_lines(lines).select(
        *LINE_KEY, *TIME_FIRST_KEY, "temperature"
    )
    valid_lines = materialize(valid_lines.distinct())
    time_bounds = get_column_bounds(valid_lines, "measurement_time")
    stored = warehouse.table(OBSERVATIONS).read_between(
        "measurement_time", *time_bounds
    )
    stored_values = stored.selectExpr(
        *TIME_FIRST_KEY, "temperature AS stored_temperature", "run_no AS stored_by_run"
    )
    warehouse.table(RUN_LOG).append(
        valid_lines.join(stored_values, TIME_FIRST_KEY)
        .join(new_rows.selectExpr(*LINE_KEY, "'Adding' AS outcome"), LINE_KEY, "left")
        .fillna("Exists", "outcome")
        .withColumn("run_no", lit(run_no))
    )


def load_weather_day(
    pages_root: str,
    warehouse: Warehouse,
    stations: Sequence[str] | None = None,
    day: date | None = None,
    today: date | None = None,
) -> DataFrame:
    """Load and log one day's pages, and return the new observations.

    ``day`` defaults to the day before ``today``.
    """
    day = day or (today or date.today()) - timedelta(days=1)
    lines = read_weather_pages(warehouse.spark, pages_root, day, stations)
    return load_weather(lines, warehouse, log=True)


def stored_observations(warehouse: Warehouse) -> DataFrame:
    """Read the observation table and resolve its dimension ids to labels."""
    fact_table = warehouse.table(OBSERVATIONS)
    dim_table = warehouse.table(WEATHER_DIMENSIONS)
    return dimensions.decode(
        fact_table.read(), dim_table.read(), LABEL_FIELDS
    ).selectExpr(*OBSERVATION_COLUMNS)


def audit_lines(lines: DataFrame) -> DataFrame:
    """Label each valid line ``Adding`` or ``Exists``, and flag conflicting duplicates.

    ``differs`` is true when a line's values differ from the first arrival for its station and time.
    """
    parsed = materialize(
        parse_valid_lines(lines)
        .select(
            *OBSERVATION_KEY, *ARRIVAL_ORDER, struct(*VALUE_FIELDS).alias("reading")
        )
        .distinct()
    )
    first_arrivals = first_per_key(parsed, TIME_FIRST_KEY, ARRIVAL_ORDER).select(
        *OBSERVATION_KEY,
        struct(*LINE_KEY).alias("winner"),
        col("reading").alias("stored"),
    )
    return lookup_join(parsed, first_arrivals, TIME_FIRST_KEY).selectExpr(
        *LINE_KEY,
        *OBSERVATION_KEY,
        "reading.temperature",
        "IF(struct(fetch_id, line_no) = winner, 'Adding', 'Exists') AS outcome",
        "reading <> stored AS differs",
    )
