"""Tests for audits and reports using small synthetic tables and hand-calculated results."""

from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterflow.cli import discover_queries
from meterflow.sources.tables import SCHEMAS
from tests.samples import weather_line

REGISTERS = [("kwh", "reading_class", "KWH"), ("T", "rate_item_type", "energy", "kwh")]
Q1 = date(2016, 3, 31)
Q2 = date(2016, 6, 30)
Q3 = date(2016, 9, 30)


def at(month, day=1, hour=0, minute=0, year=2016):
    return datetime(year, month, day, hour, minute)


def shown(value):
    if isinstance(value, float | Decimal):
        return f"{float(value):.6g}"
    return (
        "-"
        if value is None
        else str(value).removesuffix(":00").removesuffix(" 00:00") or "''"
    )


@pytest.fixture
def given(spark, tmp_path):
    """Provide a function that writes the given tables (others empty) and returns a query runner.

    The runner returns rows as sorted strings, with ``-`` for null and midnight times omitted.
    """

    def run_query(name):
        rows = discover_queries()[name](spark, str(tmp_path)).collect()
        return sorted(" ".join(map(shown, row)) for row in rows)

    def write_tables(**tables):
        for name, ddl in SCHEMAS.items():
            schema = to_arrow_schema(StructType.fromDDL(ddl))
            input_rows = tables.get(name, [])
            rows = [
                r if isinstance(r, dict) else dict(zip(schema.names, r))
                for r in input_rows
            ]
            pq.write_table(
                pa.Table.from_pylist(rows, schema), tmp_path / f"{name}.parquet"
            )
        return run_query

    return write_tables


def reading(
    reading_id,
    read_at,
    reading_value=0,
    usages=(0,),
    meter="M",
    billed="Y",
    register="T",
):
    details = [
        {
            "rate_item_type_id": register,
            "reading_value": reading_value,
            "usages": list(usages),
        }
    ]
    return reading_id, reading_id, meter, read_at, "R", billed, details


def usage(reading_id, read_at, quantity, account=7, kind="kWh", rate="R"):
    return (
        reading_id,
        account,
        rate,
        "energy" if kind == "kWh" else "kW",
        kind,
        read_at,
        "Y",
        quantity,
    )


def demand(read_at, quantity):
    return usage(0, read_at, quantity, kind="kW - Demand")


def observed(*readings):
    """Build weather lines for station K from (time, temperature[, field overrides]) tuples."""
    lines = []
    for fetch_id, (measured_at, temperature, *overrides) in enumerate(readings):
        fields = dict(
            *overrides, temperature=str(temperature), measurement_time=str(measured_at)
        )
        lines.append(
            (fetch_id, 1, "k", measured_at.date(), measured_at, weather_line(**fields))
        )
    return lines


def build_export_rows(*rows):
    return [
        {"row_no": n, "export_date": day, "accountno": account, **fields}
        for n, (day, account, fields) in enumerate(rows)
    ]


def test_late_postings_revenue_rollup_and_referential_integrity(given):
    run_query = given(
        billing_summary=[
            (1, at(1, 1, 23), 5, at(1, 3, 23)),
            (2, at(1, 1, 23), None, at(1, 4)),
            (3, at(1, 28), 5, at(2, 1)),
            (4, None, 5, at(2, 1)),
        ],
        invoice_master=[
            (1, 1, 7, 10),
            (2, 2, 7, 4),
            (2, 2, 7, 4),
            (2, 2, None, -1),
            (9, 99, 7, 1),
        ],
        account_master=[(7,)],
    )
    assert run_query("billing_lookback_misses") == [
        "2 2016-01-01 2016-01-04 3 2016-02-01 7",
        "3 2016-01-28 2016-02-01 4 - 0",
    ]
    assert run_query("revenue_rollup") == [
        "all - - - 4 2 1 17 -1",
        "cycle 2016 1 - 3 1 1 7 -1",
        "cycle 2016 1 5 1 1 1 10 0",
        "month 2016 1 - 4 2 1 17 -1",
        "year 2016 - - 4 2 1 17 -1",
    ]
    assert [
        line
        for line in run_query("billing_source_integrity")
        if not line.endswith(" 0 0 0 0")
    ] == [
        "invoice_master.accountno 5 1 0 0",
        "invoice_master.bill_key 5 0 1 1",
    ]


def test_drop_reasons_identify_join_that_dropped_each_bill(given):
    readings = [
        reading(3, at(2), billed="y"),
        reading(4, at(2)),
        reading(5, at(2), register="?"),
    ]
    readings += [
        reading(6, at(2), usages=()),
        reading(7, at(2)),
        reading(8, at(2), usages=[None]),
    ]
    run_query = given(
        code_lists=REGISTERS,
        billing_summary=[
            (1, None, 1, at(3)),
            *((n, at(3, n), 1, at(4)) for n in range(2, 9)),
        ],
        invoice_master=[(n, n, 7, 10) for n in range(3, 9)],
        meter_reading=readings,
        meters_to_bill=[(7, "M", 100 + n, n, "Y") for n in (5, 6, 7, 8, 8)],
        account_usage=[usage(108, at(1), 1)],
    )
    reasons = "out_of_range no_invoice no_reading no_meter_link no_register no_usage no_opening"
    assert [
        line.split()[-1] for line in run_query("billing_drop_reasons")
    ] == reasons.split()
    assert run_query("billing_amount_reconciliation") == [
        *(f"7 2016-03-0{day} 1 10 0 -10 not_loaded" for day in range(3, 8)),
        "7 2016-03-08 1 10 20 10 overstated",
    ]


def test_proration_load_factor_and_degree_days_for_ten_day_bill(given):
    run_query = given(
        code_lists=REGISTERS,
        billing_summary=[(1, at(2, 5), 1, at(2, 5))],
        invoice_master=[(1, 1, 7, 50)],
        meter_reading=[reading(1, at(2, 3), usages=[Decimal("120.9")])],
        meters_to_bill=[(7, "M", 100, 1, "Y")],
        account_usage=[
            usage(100, at(1, 24), 1),
            demand(at(2, 3, 8), 9),
            demand(at(2, 3, 17), 2),
        ],
        account_master=[{"accountno": 7, "station": "K"}],
        weather_lines=observed(
            (at(1, 24), 0), (at(1, 25), 60), (at(2, 3), 67), (at(2, 4), 0)
        ),
    )
    assert run_query("usage_calendar_months") == [
        "7 2016-01-01 7 84 35",
        "7 2016-02-01 3 36 15",
    ]
    assert run_query("account_load_factor") == ["7 2016 1 120 2 0.25 0.25"]
    assert run_query("bill_degree_days") == ["7 2016-02-05 K 120 10 2 5 2"]


def test_billing_period_gaps_register_continuity_and_reading_chains(given):
    register_readings = [(99_990, 0), (5, 15), (30, 20), (40, 10), (50, 10), (60, 10)]
    links = [(1, 2), (1, 2), (2, 3), (2, 4), (3, 4), (5, 6), (6, 6)]
    run_query = given(
        code_lists=REGISTERS,
        meter_reading=[
            reading(n, at(n), value, [kwh])
            for n, (value, kwh) in enumerate(register_readings, 1)
        ],
        meters_to_bill=[
            (7, "M", opening_id, closing_id, "Y") for opening_id, closing_id in links
        ],
    )
    assert run_query("billing_period_gaps") == [
        "M 2 4 2016-02-01 2016-04-01 2016-03-01 -29 overlap",
        "M 3 4 2016-03-01 2016-04-01 2016-04-01 -31 overlap",
        "M 5 6 2016-05-01 2016-06-01 2016-04-01 30 gap",
    ]
    expected_mismatches = ["2 3 T 5 30 20 -5", "2 4 T 5 40 10 -25", "6 6 T 60 60 10 10"]
    assert run_query("register_continuity") == expected_mismatches
    assert run_query("reading_chains") == [
        *(f"{n} 1 2016-01-01 {n - 1}" for n in (1, 2, 3, 4)),
        *(f"{n} 5 2016-05-01 {n - 5}" for n in (5, 6)),
    ]


def test_rolling_peak_uses_twelve_month_window(given):
    peaks = [
        demand(at(1, 5, year=2015), 9),
        demand(at(12, 5, year=2015), 4),
        demand(at(1, 5), 4),
    ]
    run_query = given(
        account_usage=[*peaks, demand(at(2, 5, 8), 99), demand(at(2, 5, 9), None)]
    )
    assert run_query("demand_rolling_peak") == [
        "7 2015-01-01 9 9 2015-01-05",
        "7 2015-12-01 4 9 2015-01-05",
        "7 2016-01-01 4 4 2016-01-05",
    ]


def test_high_usage_requires_six_month_history_and_over_three_times_median(given):
    monthly_kwh = {7: [0, 10, 10, 20, 20, 99, 46], 8: [0, 10, 10, 20, 20, 99, 45]}
    rows = [
        usage(0, at(n), kwh, account)
        for account, values in monthly_kwh.items()
        for n, kwh in enumerate(values, 1)
    ]
    assert given(account_usage=rows)("high_usage_exceptions") == [
        "7 2016-07-01 46 6 15"
    ]


def test_zero_usage_streaks_skip_nulls_and_flag_ongoing_streaks(given):
    monthly_kwh = [0, None, 0, 0, 1, 0, 0, 2, 0, 0, 0]
    run_query = given(
        meter_reading=[reading(n, at(n)) for n in range(1, 12)],
        account_usage=[usage(n, at(n), kwh) for n, kwh in enumerate(monthly_kwh, 1)],
    )
    expected_streaks = [
        "1 M 2016-01-01 2016-04-01 3 False",
        "9 M 2016-09-01 2016-11-01 3 True",
    ]
    assert run_query("zero_usage_streaks") == expected_streaks


def test_usage_reports_by_year_rank_block_and_service_status(given):
    rows = [
        usage(1, at(4, year=2015), 200),
        usage(2, at(4), 250),
        usage(3, at(3, 31), 250, 8),
    ]
    run_query = given(
        account_usage=[*rows, usage(4, at(4), -100, 9)],
        service_export=build_export_rows(
            (Q1, 7, {"acct_status": "Active"}), (Q1, 7, {}), (Q2, 8, {})
        ),
    )
    assert run_query("usage_year_over_year")[:2] == [
        "7 2015-04-01 200 - - 200 1",
        "7 2016-04-01 250 200 0.25 250 1",
    ]
    assert run_query("top_accounts_by_rate") == [
        "R 2015 1 7 200 1",
        "R 2016 1 7 250 0.625",
        "R 2016 2 8 250 0.625",
        "R 2016 3 9 -100 -0.25",
    ]
    assert run_query("usage_block_frequency") == [
        "R 0 1 200 1 200 700",
        "R 250 2 500 3 700 700",
    ]
    assert run_query("usage_by_service_status") == [
        "2015-04-01 no_export '' 1 200",
        "2016-03-01 absent '' 1 250",
        "2016-04-01 absent '' 1 -100",
        "2016-04-01 listed '' 1 250",
    ]


def test_weather_daily_summary_hourly_series_and_freeze_spells(given):
    rain = {"conditions": "Rain", "precipitation": "0.5", "gust_speed": "20"}
    readings = [
        (at(1, 1, 0), 30, rain),
        (at(1, 1, 1), -9999, rain),
        (at(1, 1, 1, 30), 33),
    ]
    run_query = given(
        weather_lines=observed(*readings, (at(1, 1, 2), 32), (at(1, 1, 8, 1), 20, rain))
    )
    assert run_query("weather_daily_summary") == [
        "K 2016-01-01 5 20 33 26.5 38.5 0 1.5 20 Rain"
    ]
    assert run_query("weather_hourly_series") == [
        "K 2016-01-01 01:00 32 interpolated",
        "K 2016-01-01 02:00 32 observed",
        *(f"K 2016-01-01 0{hour}:00 - missing" for hour in range(3, 9)),
        "K 2016-01-01 30 observed",
    ]
    assert run_query("weather_freeze_spells") == [
        "K 2016-01-01 02:00 2016-01-01 02:00 1 32",
        "K 2016-01-01 08:01 2016-01-01 08:01 1 20",
        "K 2016-01-01 2016-01-01 1 30",
    ]


def test_backfill_plan_covers_days_without_valid_page(given):
    run_query = given(
        weather_lines=observed((at(1, 8), 1), (at(1, 10), "?"), (at(1, 12), 1))
    )
    assert run_query("weather_backfill_plan") == [
        "K 2016-01-09 2016-01-11 3 1 K/2016/1/9"
    ]


def test_run_log_distinguishes_existing_and_new_observations(given):
    original, refetched, new = observed((at(11, 5), 1), (at(11, 5), 2), (at(12, 20), 3))
    run_query = given(
        weather_lines=[original, (*refetched[:4], at(12, 2), refetched[5]), new, new]
    )
    assert run_query("weather_run_log") == [
        "1 0 1 K 2016-11-05 1 Exists 1 0",
        "1 1 1 K 2016-11-05 2 Exists 1 0",
        "2 0 1 K 2016-11-05 1 Exists 1 0",
        "2 1 1 K 2016-11-05 2 Exists 1 0",
        "2 2 1 K 2016-12-20 3 Adding 3 2",
    ]


def test_service_change_feed_and_history(given):
    updated_rows = [(Q1, 1, {"meterno": "m"}), (Q2, 1, {"meterno": "m", "phone": ""})]
    readded_rows = [(Q1, 2, {}), (Q3, 2, {})]
    run_query = given(
        service_export=build_export_rows(
            *updated_rows, *readded_rows, (Q3, 1, {"meterno": "M"})
        )
    )
    assert run_query("service_change_feed") == [
        "2016-06-30 2 * removed - -",
        "2016-09-30 1 meterno changed m M",
        "2016-09-30 2 * added - -",
    ]
    assert run_query("service_history") == [
        "1 2016-03-31 2016-09-30 - m '' ''",
        "1 2016-09-30 - - M '' ''",
        "2 2016-03-31 2016-06-30 - '' '' ''",
        "2 2016-09-30 - - '' '' ''",
    ]


def test_outage_episodes_reliability_indices_and_weather(given):
    polls = [(0, 99), (0, 4), (1, "null"), (2, 10), (3, 0), (7, 6)]
    format_body = '{{"Areas": [{{"County": "Ash", "Count": {}}}]}}'.format
    run_query = given(
        code_lists=[("1", "county", "Ash", "coop", 1, 100, "K")],
        landed_files=[
            (n, "outage", "coop", "", at(1, 1, hour), format_body(count))
            for n, (hour, count) in enumerate(polls)
        ],
        weather_lines=observed((at(1, 1, 0, 30), 28)),
    )
    assert run_query("outage_episodes") == [
        "1 2016-01-01 07:00 coop - 1 6 2016-01-01 07:00 0",
        "1 2016-01-01 coop 2016-01-01 03:00 2 10 2016-01-01 02:00 18",
    ]
    assert run_query("outage_reliability") == [
        "coop 2016-01-01 100 1080 16 10.8 0.16 67.5"
    ]
    assert [line.split()[-4] for line in run_query("outage_weather")] == [
        "-",
        "-",
        "28",
        "-",
    ]


def test_counter_deltas_handle_tied_timestamps_and_reset(given):
    format_rule = "1 {} ACCEPT all -- * * a b".format
    listings = [(0, 100), (1, 160), (1, 170), (2, 30)]
    run_query = given(
        landed_files=[
            (n, "counters", "fw", "", at(1, 1, 5, minute), format_rule(byte_count))
            for n, (minute, byte_count) in enumerate(listings)
        ]
    )
    delta_metrics = [
        " ".join(line.split()[-4:]) for line in run_query("counter_deltas")
    ]
    assert delta_metrics == ["0 60 False 1", "0 10 False -", "1 30 True 0.5"]
    assert run_query("counter_top_talkers") == ["fw 2016-01-01 1 a 100 1 1"]


def test_meeting_turnout_customer_groups_and_capital_credit_rounding(given):
    # The phone numbers are fictitious.
    phones = [
        (2, "(202) 555-0100"),
        (3, "2025550100"),
        (4, "0000000000"),
        (1, "0000000000"),
    ]
    run_query = given(
        account_master=[(1, 10), (2, 10), (3, 20), (4, 30), (5, 40)],
        service_export=build_export_rows(
            *((Q1, account, {"phone": phone}) for account, phone in phones)
        ),
        member_annual_meeting=[
            (10, None, 2014),
            *((member, None, 2016) for member in (10, 10, 9)),
        ],
        billing_summary=[(1, at(1, year=2015), 1, at(2)), (2, at(1), 1, at(2))],
        invoice_master=[(1, 1, 4, 100)]
        + [
            (2, 2, n, Decimal(amount))
            for n, amount in enumerate("0.6 0.5 1.1 1.1 -5".split(), 1)
        ],
    )
    assert run_query("meeting_turnout") == [
        "2014 1 1 1 0 0 0.25",
        "2016 3 2 1 0 1 0.25",
    ]
    assert run_query("customer_groups") == ["1 1 3", "2 1 3", "3 1 3", "4 4 1", "5 5 1"]
    assert run_query("capital_credit_allocation") == [
        "10 2016 2 1.1 0.05 0.05",
        "20 2016 1 1.1 0.04 0.04",
        "30 2015 1 100 4 4",
        "30 2016 1 1.1 0.04 4.04",
    ]
