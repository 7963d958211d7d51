"""Tests for parsing firewall listings, using synthetic data with documentation IP addresses."""

import os
from datetime import UTC, datetime

from meterflow.plans.counters import listings
from tests.comparison import collect_sorted_rows, text_of
from tests.samples import LISTING, write_file

CAPTURED_AT = datetime(2024, 1, 2, 3, 4)


def test_export_log_writes_one_log_per_host(spark, tmp_path):
    for offset_seconds, (name, body) in enumerate(
        {"a/1": LISTING, "a/2": "", "b/1": "junk"}.items()
    ):
        mtime = CAPTURED_AT.replace(tzinfo=UTC).timestamp() + offset_seconds
        os.utime(write_file(tmp_path / "in" / name, body), (mtime, mtime))
    listings.export_log(spark, str(tmp_path / "in"), str(tmp_path / "log"))
    assert text_of(tmp_path / "log" / "origin=a").splitlines() == [
        "2024/01/02 3:4,12,3400,192.0.2.10,0.0.0.0/0,2,200,192.0.2.9,0.0.0.0/0,7,700",
        "2024/01/02 3:4,0,0",
    ]
    assert text_of(tmp_path / "log" / "origin=b") == "2024/01/02 3:4,0,0\n"


def test_build_log_lines_uses_requested_chain(table):
    body = "Chain INPUT (policy ACCEPT 1 packets, 2 bytes)\n" + LISTING
    files_df = table("landed_files", (1, "counters", "fw", "a", CAPTURED_AT, body))
    assert collect_sorted_rows(
        listings.build_log_lines(files_df, "INPUT"), "chain_packets", "chain_bytes"
    ) == [(1, 2)]


def test_load_listings_is_idempotent_and_quarantines_invalid_rules(table, warehouse):
    files_df = table("landed_files", (1, "counters", "fw", "a", CAPTURED_AT, LISTING))
    for _ in range(2):
        listings.load_listings(files_df, warehouse)
    counters = collect_sorted_rows(
        warehouse.table(listings.PAIR_COUNTERS).read(), "source_ip", "byte_count"
    )
    assert counters == [("192.0.2.10", 200), ("192.0.2.9", 700)]
    rejects = collect_sorted_rows(
        warehouse.table(listings.RULE_QUARANTINE).read(), "line_no", "reason"
    )
    assert rejects == [(6, "bad_counter"), (8, "cut_off")]
