"""Tests for parsing and loading weather pages."""

import os
from datetime import date, datetime

import pytest

from meterflow.plans.weather import load, queries
from meterflow.plans.weather.parse import (
    FIELDS,
    LABEL_FIELDS,
    parse_valid_lines,
    get_rejected_lines,
)
from meterflow.plans.weather.sql import WEATHER_LOAD
from tests.comparison import collect_sorted_rows
from tests.samples import write_weather_page, weather_line, write_file

DAY = date(2024, 1, 2)


def page(table, *lines, fetch_id=1):
    fetched_at = datetime(2024, 1, 3, fetch_id)
    rows = [
        (fetch_id, n, "kabc", DAY, fetched_at, line)
        for n, line in enumerate(lines, start=1)
    ]
    return table("weather_lines", *rows)


def test_parser_replaces_only_text_placeholders_with_zero(table):
    parsed_df = parse_valid_lines(
        page(table, "Time,Temp", None, "", weather_line(temperature="-9999"))
    )
    expected_values = (-9999, 37.4, 0, 30.1, 10, "Calm", 0, 0, 0, "", "Clear", 0)
    measured_at = datetime(2024, 1, 2, 5, 55)
    assert collect_sorted_rows(parsed_df, "station", *FIELDS[1:]) == [
        ("KABC", *expected_values, measured_at)
    ]


def test_rejected_lines_report_first_validation_error(table):
    # These malformed lines are synthetic.
    lines_df = page(
        table,
        weather_line(conditions="Rain,Fog"),
        weather_line(measurement_time="2024-02-30 05:55:00", temperature="x"),
        weather_line().removesuffix("<br />"),
        weather_line(temperature="N/A", visibility=""),
        weather_line(wind_speed="calm"),
    )
    assert collect_sorted_rows(
        get_rejected_lines(lines_df.union(lines_df)), "line_no", "reason", "bad_field"
    ) == [
        (1, "field_count", None),
        (2, "bad_time", None),
        (3, "bad_time", None),
        (4, "bad_number", "temperature"),
        (5, "bad_number", "wind_speed"),
    ]
    assert parse_valid_lines(lines_df).isEmpty()


@pytest.mark.parametrize("stopped", [load.WEATHER_DIMENSIONS, load.OBSERVATIONS])
def test_restarted_load_stores_only_deduplicated_observations_and_their_dimensions(
    table, warehouse, stop_once_at, stopped
):
    lines_df = page(
        table,
        weather_line(),
        weather_line(conditions="Fog"),
        weather_line(humidity="?"),
    )
    stop_once_at(stopped)
    with pytest.raises(InterruptedError):
        load.load_weather(lines_df, warehouse)
    assert load.load_weather(lines_df, warehouse).count() == 1
    refetched_df = page(table, weather_line(conditions="Haze"), fetch_id=2)
    assert load.load_weather(refetched_df, warehouse).isEmpty()
    assert collect_sorted_rows(load.stored_observations(warehouse), *LABEL_FIELDS) == [
        ("Calm", "", "Clear")
    ]
    dimensions_df = warehouse.table(load.WEATHER_DIMENSIONS).read()
    assert collect_sorted_rows(dimensions_df, "dim_value", "dim_id") == [
        ("", 1),
        ("Calm", 1),
        ("Clear", 1),
    ]
    assert warehouse.table(load.LINE_QUARANTINE).read().count() == 1


def test_daily_load_reads_previous_day_for_requested_stations(warehouse, tmp_path):
    pages_dir = tmp_path / "pages"
    write_weather_page(pages_dir, DAY, "kAbc", 2, weather_line(temperature="3"))
    write_weather_page(
        pages_dir,
        DAY,
        "KABC",
        1,
        weather_line(temperature="1"),
        weather_line(temperature="2"),
    )
    write_weather_page(pages_dir, DAY, "KXYZ", 3, weather_line())
    older_line = weather_line(measurement_time="2024-01-01 05:55:00")
    write_weather_page(pages_dir, date(2024, 1, 1), "KABC", 4, older_line)
    inserted_df = load.load_weather_day(
        str(pages_dir), warehouse, ["kabc"], today=date(2024, 1, 3)
    )
    assert collect_sorted_rows(inserted_df, "station", "page_date", "temperature") == [
        ("KABC", DAY, 1)
    ]
    assert collect_sorted_rows(
        load.load_weather_day(str(pages_dir), warehouse, day=DAY), "station"
    ) == [("KXYZ",)]
    assert load.load_weather_day(
        str(pages_dir), warehouse, day=date(2024, 5, 5)
    ).isEmpty()


def test_plain_page_files_are_ordered_by_modification_time(warehouse, tmp_path):
    partition_dir = tmp_path / f"pages/page_date={DAY}/station=007"
    partition_dir.mkdir(parents=True)
    assert load.load_weather_day(str(tmp_path / "pages"), warehouse, day=DAY).isEmpty()
    for name, mtime in {"1": 120, "2": 60}.items():
        os.utime(
            write_file(partition_dir / name, weather_line(temperature=name)),
            (mtime, mtime),
        )
    inserted_df = load.load_weather_day(str(tmp_path / "pages"), warehouse, day=DAY)
    fetched_at = datetime(1970, 1, 1, 0, 1)
    assert collect_sorted_rows(inserted_df, "station", "temperature", "fetched_at") == [
        ("007", 2, fetched_at)
    ]
