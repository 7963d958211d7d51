"""Tests for streaming jobs with mid-batch failures, duplicate deliveries and late data."""

from dataclasses import replace
from datetime import date, datetime, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from meterflow.plans.billing.load import BILL_QUARANTINE, USAGE_DATA
from meterflow.plans.billing.source import BillingSource
from meterflow.plans.billing.sql import BILLS_BY_POSTING_DAY
from meterflow.plans.outages.publish import OUTAGE_SUMMARY, POLL_QUARANTINE
from meterflow.plans.weather.load import (
    LINE_QUARANTINE,
    OBSERVATIONS,
    stored_observations,
)
from meterflow.streaming import billing, counters, outages, overdue, weather
from meterflow.streaming.inbox import write_delivery
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.samples import COUNTIES, weather_line

NOON = datetime(2024, 1, 2, 12)


class Inbox:
    def __init__(self, folder):
        folder.mkdir()
        self.path, self.deliveries = str(folder), 0

    def put(self, *deliveries):
        for df in deliveries:
            self.deliveries += 1
            write_delivery(df.coalesce(1), self.path, f"delivery-{self.deliveries}")


@pytest.fixture
def inbox(tmp_path):
    return Inbox(tmp_path / "inbox")


@pytest.fixture
def crash_and_resume(stop_once_at):
    """Return a function that fails a job just before it writes a given table, then restarts it."""

    def run(start_query, failing_spec):
        stop_once_at(failing_spec)
        with pytest.raises(StreamingQueryException, match=failing_spec.name):
            start_query().awaitTermination()
        start_query().awaitTermination()

    return run


def polls(table, *counts, first_id=0):
    format_body = '{{"Areas": [{{"County": "A & <B>", "Count": {}}}]}}'.format
    return table(
        "landed_files",
        *(
            (
                n,
                "outage",
                "co'op",
                "poll",
                NOON + timedelta(minutes=n),
                format_body(count),
            )
            for n, count in enumerate(counts, start=first_id)
        ),
    )


def test_bill_load_is_idempotent_across_redelivery_and_restart(
    spark, data_root, warehouse, inbox, crash_and_resume
):
    source = BillingSource.read(spark, str(data_root / "sf0.001"))
    inbox.put(source.billing_summary, source.billing_summary)
    start_query = partial(billing.start_bill_load, inbox.path, source, warehouse)
    crash_and_resume(start_query, BILL_QUARANTINE)
    usage_df = (
        warehouse.table(USAGE_DATA).read().withColumnRenamed("loaded_on", "posted_on")
    )
    assert_matches_sql(
        usage_df.drop("billed_demand"), data_root / "sf0.001", BILLS_BY_POSTING_DAY
    )


def test_deduplicates_overlapping_extracts_and_keeps_late_bills(
    table, warehouse, inbox
):
    for day_offsets in ([0, 1, 2, 3], [1, 2, 3, 4, 4, 30], [-30_000, 2, 23]):
        inbox.put(
            table(
                "billing_summary",
                *((d, None, 1, NOON + timedelta(d)) for d in day_offsets),
            )
        )
        billing.start_bill_dedup(inbox.path, warehouse).awaitTermination()
    feed_df = warehouse.table(billing.BILL_FEED).read()
    assert [bill_id for (bill_id,) in collect_sorted_rows(feed_df, "bill_id")] == [
        -30_000,
        0,
        1,
        2,
        3,
        4,
        23,
        30,
    ]


def test_bill_stream_reads_invoices_added_after_start(
    spark, data_root, warehouse, inbox, tmp_path
):
    source = BillingSource.read(spark, str(data_root / "sf0.001"))
    invoices_path = str(tmp_path / "invoices")
    source.invoice_master.limit(0).write.parquet(invoices_path)

    def reload_source():
        return replace(source, invoice_master=spark.read.parquet(invoices_path))

    query = billing.start_bill_load(
        inbox.path, reload_source, warehouse, every="100 milliseconds"
    )
    try:
        source.invoice_master.write.parquet(invoices_path, mode="append")
        inbox.put(source.billing_summary)
        query.processAllAvailable()
    finally:
        query.stop()
    usage_df = (
        warehouse.table(USAGE_DATA).read().withColumnRenamed("loaded_on", "posted_on")
    )
    assert_matches_sql(
        usage_df.drop("billed_demand"), data_root / "sf0.001", BILLS_BY_POSTING_DAY
    )


def test_demand_accumulates_across_deliveries_and_replay_is_idempotent(
    table, warehouse, inbox, tmp_path
):
    def build_usage_df(hour, kw):
        read_at = NOON.replace(hour=hour)
        return table("account_usage", (0, 1, "", "", "kW - Demand", read_at, "Y", kw))

    start_query = partial(billing.start_demand_update, inbox.path, warehouse)
    for delivery_df in (
        build_usage_df(17, 1),
        build_usage_df(8, 50),
        build_usage_df(17, 2),
    ):
        inbox.put(delivery_df)
        start_query().awaitTermination()
    # Simulate a crash between writing the last batch and committing its checkpoint.
    for commit_file in (tmp_path / "warehouse/_progress/demand_update/commits").glob(
        "*2*"
    ):
        commit_file.unlink()
    restarted_query = start_query()
    restarted_query.awaitTermination()
    assert restarted_query.lastProgress.batchId == 2
    assert collect_sorted_rows(
        warehouse.table(billing.DAILY_DEMAND).read(), "demand"
    ) == [(3,)]


def test_overdue_watch_matches_readings_and_bills_in_either_arrival_order(
    table, warehouse, inbox, tmp_path, crash_and_resume
):
    bill_inbox = Inbox(tmp_path / "bills")
    week = timedelta(days=7)
    microsecond = timedelta(microseconds=1)
    invoices_df = table("invoice_master", *((n, n) for n in (1, 1, 2, 3, 4)))
    start_query = partial(
        overdue.start_overdue_watch, inbox.path, bill_inbox.path, invoices_df, warehouse
    )

    def build_readings_df(*rows):
        return table(
            "meter_reading",
            *(
                (n, invoice_id, "M", read_at, "R", "Y")
                for n, invoice_id, read_at in rows
            ),
        )

    def collect_overdue_ids():
        return collect_sorted_rows(
            warehouse.table(overdue.OVERDUE_READINGS).read(), "reading_id"
        )

    bill_inbox.put(
        table("billing_summary", (1, None, 1, NOON - microsecond), (2, None, 1, NOON))
    )
    start_query().awaitTermination()
    inbox.put(
        build_readings_df(*((n, n, NOON) for n in (1, 2, 3, 4)), (5, None, NOON + week))
    )
    start_query().awaitTermination()
    assert collect_overdue_ids() == []
    bill_inbox.put(
        table(
            "billing_summary",
            (3, None, 1, NOON + week),
            (4, None, 1, NOON + week + microsecond),
        )
    )
    crash_and_resume(start_query, overdue.PENDING_READINGS)
    assert collect_overdue_ids() == [(1,), (4,)]
    inbox.put(
        build_readings_df(
            *((n, n, NOON) for n in (1, 2, 3, 4)), (6, 2, NOON - microsecond)
        )
    )
    start_query().awaitTermination()
    assert collect_overdue_ids() == [(1,), (4,)]
    overdue.flush_pending_readings(warehouse)
    overdue.flush_pending_readings(warehouse)
    assert collect_overdue_ids() == [(1,), (4,), (5,)]


def test_weather_ingest_loads_backfilled_pages_and_skips_duplicates(
    table, warehouse, inbox, crash_and_resume
):
    def build_page_df(fetch_id, day):
        lines = [
            weather_line(measurement_time=f"{day} 05:55:00"),
            weather_line(temperature="?"),
        ]
        rows = [
            (fetch_id, line_no, "K", day, NOON, line)
            for line_no, line in enumerate(lines)
        ]
        return table("weather_lines", *rows)

    start_query = partial(weather.start_weather_ingest, inbox.path, warehouse)
    inbox.put(build_page_df(1, date(2024, 1, 1)))
    crash_and_resume(start_query, OBSERVATIONS)
    inbox.put(build_page_df(1, date(2024, 1, 1)), build_page_df(2, date(2020, 1, 1)))
    start_query().awaitTermination()
    assert collect_sorted_rows(
        stored_observations(warehouse), "year(measurement_time)"
    ) == [(2020,), (2024,)]
    assert collect_sorted_rows(warehouse.table(LINE_QUARANTINE).read(), "fetch_id") == [
        (1,),
        (2,),
    ]


def test_poll_is_stored_and_published_exactly_once(
    table, warehouse, inbox, tmp_path, crash_and_resume
):
    counties_df = table("code_lists", *COUNTIES)
    xml_dir = tmp_path / "xml"
    inbox.put(polls(table, 3, "null"), polls(table, 3))
    start_query = partial(
        outages.start_outage_publishing,
        inbox.path,
        counties_df,
        warehouse,
        str(xml_dir),
    )
    crash_and_resume(start_query, OUTAGE_SUMMARY)
    inbox.put(polls(table, 3, "null"))
    start_query().awaitTermination()
    assert collect_sorted_rows(
        warehouse.table(OUTAGE_SUMMARY).read(), "meters_out"
    ) == [(0,), (3,), (3,)]
    assert collect_sorted_rows(warehouse.table(POLL_QUARANTINE).read(), "reason") == [
        ("bad_count",)
    ]
    assert (
        sum(
            part.read_text().count("<?xml") for part in xml_dir.glob("batch=*/*/part-*")
        )
        == 1
    )


def test_alerts_alternate_across_deliveries_and_restart(
    table, warehouse, inbox, crash_and_resume
):
    counties_df = table("code_lists", *COUNTIES)
    start_query = partial(
        outages.start_outage_alerts, inbox.path, counties_df, warehouse
    )
    inbox.put(polls(table, 0, 4, 5, 1))
    start_query().awaitTermination()
    inbox.put(polls(table, 9, 0, 0, 50, first_id=4))
    crash_and_resume(start_query, outages.OUTAGE_ALERTS)
    inbox.put(polls(table, 9, 0, 0, 50, first_id=4))
    start_query().awaitTermination()
    alerts = collect_sorted_rows(
        warehouse.table(outages.OUTAGE_ALERTS).read(), "file_id", "alert"
    )
    assert alerts == [(2, "raised"), (5, "cleared"), (7, "raised")]


def test_counter_state_and_open_hourly_windows_survive_restart(
    table, warehouse, inbox, crash_and_resume
):
    def build_listings_df(*minutes_and_bytes):
        format_rule = "1 {} ACCEPT all -- * * 192.0.2.1 192.0.2.2".format
        rows = [
            (
                minute,
                "counters",
                "fw",
                "",
                NOON.replace(minute=minute),
                format_rule(byte_count),
            )
            for minute, byte_count in minutes_and_bytes
        ]
        return table("landed_files", *rows)

    start_query = partial(counters.start_hourly_traffic, inbox.path, warehouse)
    inbox.put(build_listings_df((0, 100), (10, 150)))
    start_query().awaitTermination()
    inbox.put(build_listings_df((20, 170), (30, 5)), build_listings_df((30, 5)))
    crash_and_resume(start_query, counters.LAST_COUNTERS)
    inbox.put(build_listings_df((20, 170), (30, 5)))
    start_query().awaitTermination()
    hourly_df = warehouse.table(counters.HOURLY_TRAFFIC).read()
    assert collect_sorted_rows(
        hourly_df, "hour_at", "total_bytes", "deltas", "resets"
    ) == [(NOON, 75, 3, 1)]


def test_late_and_duplicate_polls_are_counted_once(
    table, warehouse, inbox, crash_and_resume
):
    counties_df = table("code_lists", *COUNTIES)
    five_days_in_minutes = 5 * 24 * 60
    start_query = partial(outages.start_feed_health, inbox.path, counties_df, warehouse)
    inbox.put(polls(table, 1, first_id=five_days_in_minutes))
    start_query().awaitTermination()
    inbox.put(
        polls(table, "null"),
        polls(table, "null"),
        polls(table, 1, first_id=five_days_in_minutes),
    )
    crash_and_resume(start_query, outages.COUNTED_POLLS)
    health_df = warehouse.table(outages.FEED_HEALTH).read()
    assert collect_sorted_rows(
        health_df, "day(poll_date)", "polls", "rejected_polls"
    ) == [(2, 1, 1), (7, 1, 0)]


def test_outage_map_shows_latest_valid_poll(table, warehouse, inbox, tmp_path):
    counties_df = table("code_lists", *COUNTIES)
    xml_dir = tmp_path / "xml"
    for minute, count, expected_count in [
        (5, 7, 7),
        (1, 3, 7),
        (9, "null", 7),
        (6, 8, 8),
    ]:
        inbox.put(polls(table, count, first_id=minute))
        query = outages.start_outage_publishing(
            inbox.path, counties_df, warehouse, str(xml_dir)
        )
        query.awaitTermination()
        (xml_file,) = (xml_dir / "current").iterdir()
        assert f"<totals><nbrOut>{expected_count}</nbrOut>" in xml_file.read_text()


def test_query_with_trigger_interval_keeps_running(table, warehouse, inbox):
    counties_df = table("code_lists", *COUNTIES)
    query = outages.start_feed_health(
        inbox.path, counties_df, warehouse, every="100 milliseconds"
    )
    try:
        for first_id in (2, 0):
            inbox.put(polls(table, 1, "null", first_id=first_id))
            query.processAllAvailable()
    finally:
        query.stop()
    health_rows = collect_sorted_rows(warehouse.table(outages.FEED_HEALTH).read())
    assert health_rows == [("co'op", NOON.date(), 4, 2, NOON.replace(minute=2))]
