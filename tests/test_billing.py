"""Test the billing rules on small inputs with hand-computed expected results."""

from collections import defaultdict
from datetime import date, datetime
from decimal import Decimal

import pytest

from meterflow.plans.billing.extract import HISTORY_START, extract_bills
from meterflow.plans.billing.load import (
    BILL_QUARANTINE,
    USAGE_DATA,
    BillingRun,
    restate_month,
    sync_billing,
)
from meterflow.plans.billing.source import BillingSource
from meterflow.sources.warehouse import Warehouse
from tests.comparison import collect_sorted_rows

FULL_LOAD = BillingRun(start=HISTORY_START)
BILLED_AT = datetime(2024, 3, 8, 8)
OPENED_AT = datetime(2024, 2, 6, 23, 59)
READ_AT = datetime(2024, 3, 7, 0, 1)


class BillingTablesBuilder:
    """Build billing source tables for account 1 from the bills and demand readings a test adds."""

    def __init__(self, table):
        self.table, self.rows = table, defaultdict(list)
        for code, reading_class in {
            "energy": "KWH",
            "demand": "KW",
            "unclassed": None,
        }.items():
            self.rows["code_lists"] += [
                (code, "rate_item_type", "T", f"{code} class"),
                (f"{code} class", "reading_class", reading_class),
            ]

    def bill(
        self, at=BILLED_AT, read=READ_AT, lines=(100,), usages=("950.7",), **overrides
    ):
        bill_id = len(self.rows["billing_summary"]) + 1
        invoice_no = 100 + bill_id
        opening_id = 200 + bill_id
        closing_id = 300 + bill_id
        details = [
            {
                "rate_item_type_id": overrides.get("register", "energy"),
                "usages": [Decimal(usage)],
            }
            for usage in usages
        ]
        opening_reading = (
            opening_id,
            1,
            overrides.get("opening_rate", "R"),
            "T",
            "kWh",
            OPENED_AT,
        )
        self.rows["billing_summary"].append(
            (bill_id, at, 4, overrides.get("posted", at))
        )
        self.rows["invoice_master"] += [
            (invoice_no, bill_id, 1, Decimal(amount)) for amount in lines
        ]
        self.rows["meter_reading"].append(
            (closing_id, invoice_no, "M", read, "R", "Y", details)
        )
        self.rows["meters_to_bill"] += [
            (1, "M", opening_id, closing_id, "Y")
        ] * overrides.get("copies", 1)
        self.rows["account_usage"] += [opening_reading] * overrides.get("copies", 1)
        return self

    def demand(self, at, *quantities):
        for quantity in quantities:
            self.rows["account_usage"].append(
                (0, 1, "R", "D", "kW - Demand", at, "Y", quantity)
            )
        return self

    def source(self):
        table_names = BillingSource.__annotations__
        return BillingSource(
            **{name: self.table(name, *self.rows[name]) for name in table_names}
        )


@pytest.fixture
def books(table):
    return BillingTablesBuilder(table)


def stored(warehouse, *columns):
    return collect_sorted_rows(warehouse.table(USAGE_DATA).read(), *columns)


@pytest.mark.parametrize(
    "bill, expected",
    [
        ({"lines": (80, 20)}, [(100, 950)]),
        ({"usages": ("950.7", "950.2")}, [(100, 950), (100, 950)]),
        ({"usages": ("950.7", "950.7")}, [(200, 950)]),
        ({"usages": ("-1.5",)}, [(100, -2)]),
        ({"copies": 3}, [(900, 950)]),
        ({"register": "demand"}, []),
        ({"register": "unclassed"}, []),
        ({"opening_rate": "other"}, []),
    ],
)
def test_extract_has_expected_grain(books, bill, expected):
    bills_df = extract_bills(books.bill(**bill).source())
    actual = collect_sorted_rows(
        bills_df, "billed_amount", "billed_usage", "billed_reading", "billing_days"
    )
    assert actual == [(*row, 0, 30) for row in expected]


def test_keeps_earliest_bill_and_overwrites_only_on_restatement(books, warehouse):
    books.bill(BILLED_AT.replace(hour=17), lines=[17]).bill(BILLED_AT, lines=[8])
    sync_billing(books.source(), warehouse, FULL_LOAD)
    sync_billing(
        books.bill(BILLED_AT.replace(hour=1), lines=[1]).source(), warehouse, FULL_LOAD
    )
    assert stored(warehouse, "billed_amount", "billing_year", "billing_month") == [
        (8, 2024, 3)
    ]
    restate_month(books.source(), warehouse, 2024, 3)
    assert stored(warehouse, "billed_amount") == [(1,)]


def test_lookback_window_includes_start_and_excludes_run_date(books, warehouse):
    books.bill(datetime(2024, 3, 6, 23, 59, 59)).bill(datetime(2024, 3, 7))
    books.bill(datetime(2024, 3, 9), posted=datetime(2024, 3, 10))
    sync_billing(books.source(), warehouse, BillingRun(date(2024, 3, 10)))
    assert stored(warehouse, "billing_date", "loaded_on") == [
        (date(2024, 3, 7), date(2024, 3, 10))
    ]


def test_latest_daily_demand_overwrites_even_when_null(books, warehouse):
    books.bill().bill(datetime(2024, 4, 2)).demand(READ_AT, 4, 5).demand(
        datetime(2024, 5, 1), 7
    )
    sync_billing(
        books.demand(READ_AT.replace(hour=17), 1, 2).source(), warehouse, FULL_LOAD
    )
    assert stored(warehouse, "billed_demand") == [(3,), (3,)]
    backfill_run = BillingRun(start=READ_AT.date(), bills=False)
    sync_billing(
        books.demand(READ_AT.replace(hour=18), None).source(), warehouse, backfill_run
    )
    assert stored(warehouse, "billed_demand") == [(None,), (None,)]


@pytest.mark.parametrize(
    "stopped", [USAGE_DATA, BILL_QUARANTINE], ids=lambda spec: spec.name
)
def test_retry_after_interrupted_run_is_idempotent(
    books, warehouse, stop_once_at, stopped
):
    source = (
        books.bill().bill(datetime(2024, 3, 9), read=None).demand(READ_AT, 4).source()
    )
    stop_once_at(stopped)
    with pytest.raises(InterruptedError):
        sync_billing(source, warehouse, FULL_LOAD)
    sync_billing(source, warehouse, FULL_LOAD)
    assert stored(warehouse, "billing_date", "billed_demand") == [(date(2024, 3, 8), 4)]
    rejects = collect_sorted_rows(
        warehouse.table(BILL_QUARANTINE).read(), "billing_date", "reason"
    )
    assert rejects == [(date(2024, 3, 9), "missing_reading_date")]


def test_batched_runs_match_sequential_runs(spark, books, warehouse, tmp_path):
    books.bill(lines=[1]).bill(lines=[20], posted=datetime(2024, 3, 9, 12))
    books.bill(
        datetime(2024, 3, 6), lines=[3], posted=datetime(2024, 3, 9, 12), copies=2
    )
    books.bill(datetime(2024, 3, 9), read=None).bill(None, posted=BILLED_AT)
    books.bill(datetime(2024, 3, 7), posted=None).demand(READ_AT, 4).demand(None, 5)
    books.bill(datetime(2024, 3, 9), read=datetime(2024, 3, 6)).demand(
        datetime(2024, 3, 6), 6
    )
    runs = [
        BillingRun(date(2024, 3, 9)),
        BillingRun(date(2024, 3, 10)),
        BillingRun(date(2024, 3, 11), bills=False),
        BillingRun(date(2024, 4, 1), 32, demand=False),
        BillingRun(date(2024, 6, 1)),
        BillingRun(date(2024, 6, 1)),
    ]
    source = books.source()
    sequential_warehouse = Warehouse(spark, str(tmp_path / "singly"))
    sync_billing(source, warehouse, *runs)
    for run in runs:
        sync_billing(source, sequential_warehouse, run)
    for spec in (USAGE_DATA, BILL_QUARANTINE):
        assert (
            collect_sorted_rows(warehouse.table(spec).read())
            == collect_sorted_rows(sequential_warehouse.table(spec).read())
            != []
        )
    actual = stored(
        warehouse, "day(billing_date)", "billed_amount", "billed_demand", "loaded_on"
    )
    assert actual == [
        (6, 12, None, date(2024, 4, 1)),
        (8, 1, 4, date(2024, 3, 9)),
        (9, 100, None, date(2024, 3, 10)),
    ]


def test_billing_run_requires_start_and_phase():
    with pytest.raises(ValueError, match="day or a fixed start"):
        BillingRun()
    with pytest.raises(ValueError, match="phase"):
        BillingRun(date(2024, 3, 10), bills=False, demand=False)


@pytest.mark.parametrize("bills", ["dts >= '2016-12-10'", "false"])
def test_pruning_reduces_input_rows_without_dropping_bills(spark, folders, bills):
    source = BillingSource.read(spark, folders["sample"]).with_bills(bills)
    pruned_source = source.narrowed()
    assert collect_sorted_rows(extract_bills(pruned_source)) == collect_sorted_rows(
        extract_bills(source)
    )
    assert pruned_source.invoice_master.count() < source.invoice_master.count() / 2
