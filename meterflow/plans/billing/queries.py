"""Billing jobs and reports that run on a folder of source tables.

Jobs that load ``usage_data`` simulate a schedule of runs in a scratch warehouse and return the
resulting table, which shows the records that the schedule captures or misses.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from meterflow.execution import materialize
from meterflow.plans.billing import audits, load, readings, reports
from meterflow.plans.billing.extract import (
    BILL_COLUMNS,
    BILL_KEY,
    HISTORY_START,
    daily_demand,
    extract_bills,
    extract_demand,
)
from meterflow.plans.billing.load import (
    MONTHLY_LOOKBACK_DAYS,
    USAGE_COLUMNS,
    USAGE_DATA,
    BillingRun,
)
from meterflow.plans.billing.source import BillingSource
from meterflow.plans.weather.queries import weather_daily_summary
from meterflow.plans.weather.reports import compute_annual_normals
from meterflow.sources.tables import read_table, read_tables
from meterflow.sources.warehouse import Warehouse

NIGHTLY_SCHEDULE = (
    BillingRun(date(2016, 12, 12), start=HISTORY_START),
    BillingRun(date(2016, 12, 13)),
    BillingRun(date(2016, 12, 14)),
    BillingRun(date(2016, 12, 15)),
)
MONTHLY_SCHEDULE = (
    BillingRun(date(2016, 10, 1), start=HISTORY_START),
    BillingRun(date(2016, 10, 20)),
    BillingRun(date(2016, 11, 1), MONTHLY_LOOKBACK_DAYS),
    BillingRun(date(2016, 12, 1), MONTHLY_LOOKBACK_DAYS),
)
BILLS_ONLY_SCHEDULE = (
    BillingRun(date(2016, 12, 12), start=HISTORY_START),
    BillingRun(date(2016, 12, 14), demand=False),
)
DEMAND_ONLY_SCHEDULE = (
    BillingRun(start=HISTORY_START, demand=False),
    BillingRun(date(2016, 12, 15), bills=False),
)


def _simulate_runs(source: BillingSource, runs: Sequence[BillingRun]) -> Warehouse:
    warehouse = Warehouse.scratch(source.billing_summary.sparkSession)
    load.sync_billing(source, warehouse, *runs)
    return warehouse


def _build_usage_data(
    spark: SparkSession, folder: str, runs: Sequence[BillingRun]
) -> DataFrame:
    """Build ``usage_data`` by applying a schedule of runs to an empty warehouse."""
    return (
        _simulate_runs(BillingSource.read(spark, folder), runs).table(USAGE_DATA).read()
    )


def billing_extract(
    spark: SparkSession, folder: str, start: date = HISTORY_START
) -> DataFrame:
    """Extract the amount, usage, dial reading, cycle and days of each bill since ``start``."""
    source = BillingSource.read(spark, folder).since(start)
    return extract_bills(source, start).selectExpr(*BILL_COLUMNS)


def demand_extract(
    spark: SparkSession, folder: str, start: date = HISTORY_START
) -> DataFrame:
    """Extract billed kW demand per account and reading time since ``start``."""
    return extract_demand(read_table(spark, folder, "account_usage"), start)


def billing_full_load(
    spark: SparkSession, folder: str, start: date = HISTORY_START
) -> DataFrame:
    """Return ``usage_data`` after loading the full history in one run."""
    return _build_usage_data(spark, folder, [BillingRun(start=start)]).drop("loaded_on")


def billing_sync_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``usage_data`` after an initial load and three nightly runs."""
    return _build_usage_data(spark, folder, NIGHTLY_SCHEDULE)


def billing_sync_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``usage_data`` after two monthly runs backfill records missed by nightly runs."""
    return _build_usage_data(spark, folder, MONTHLY_SCHEDULE)


def billing_load_bills_only(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``usage_data`` after an initial load and a bills-only nightly run."""
    return _build_usage_data(spark, folder, BILLS_ONLY_SCHEDULE)


def demand_load_recent(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``usage_data`` after a bills-only load and a demand-only nightly run."""
    return _build_usage_data(spark, folder, DEMAND_ONLY_SCHEDULE).drop("loaded_on")


def demand_backfill(
    spark: SparkSession, folder: str, start: date = date(2016, 9, 1)
) -> DataFrame:
    """Backfill demand since ``start`` in nightly ``usage_data``, returning old and new values."""
    source = BillingSource.read(spark, folder)
    warehouse = _simulate_runs(source, NIGHTLY_SCHEDULE)
    table = warehouse.table(USAGE_DATA)
    before = table.read().selectExpr(*BILL_KEY, "billed_demand AS previous_demand")
    load.sync_billing(source, warehouse, BillingRun(start=start, bills=False))
    return (
        table.read()
        .join(before, BILL_KEY)
        .join(
            daily_demand(extract_demand(source.account_usage, start)),
            load.DEMAND_KEY,
            "left",
        )
        .selectExpr(
            *USAGE_COLUMNS, "previous_demand", "reading_time IS NOT NULL AS was_matched"
        )
    )


def billing_month_restate(
    spark: SparkSession, folder: str, year: int = 2016, month: int = 11
) -> DataFrame:
    """Return monthly ``usage_data`` after restating one month, with each row's change status."""
    source = BillingSource.read(spark, folder)
    warehouse = _simulate_runs(source, MONTHLY_SCHEDULE)
    table = warehouse.table(USAGE_DATA)
    row_struct = f"struct({', '.join(USAGE_COLUMNS)})"
    before = table.read([(year, month)]).selectExpr(*BILL_KEY, f"{row_struct} AS old")
    load.restate_month(source, warehouse, year, month)
    outcome_expr = f"""CASE WHEN billing_year <> {year} OR billing_month <> {month} THEN 'untouched'
                       WHEN old IS NULL THEN 'added'
                       WHEN old = {row_struct} THEN 'same'
                       ELSE 'changed' END AS outcome"""
    return (
        table.read()
        .join(before, BILL_KEY, "left")
        .selectExpr(*USAGE_COLUMNS, outcome_expr)
    )


def billing_key_probe(
    spark: SparkSession,
    folder: str,
    loaded_on: date = date(2016, 12, 1),
    start: date = date(2016, 11, 13),
) -> DataFrame:
    """Dry-run a catch-up sync and report which incoming bills already exist.

    Bills since ``start`` are checked against the ``usage_data`` table produced by a bills-only
    full load on ``loaded_on``.
    """
    source = BillingSource.read(spark, folder)
    warehouse = _simulate_runs(
        source, [BillingRun(loaded_on, start=HISTORY_START, demand=False)]
    )
    incoming = extract_bills(source.since(start), start)
    existing = warehouse.table(USAGE_DATA).read_between(
        "billing_date", lit(start), lit(date.max)
    )
    return load.check_keys_exist(existing, incoming)


def billing_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return quarantined bills and whether a valid bill exists for the same key."""
    warehouse = Warehouse.scratch(spark)
    bills = materialize(extract_bills(BillingSource.read(spark, folder)))
    load.quarantine_bills(warehouse, bills)
    return audits.summarize_rejects(warehouse.table(load.BILL_QUARANTINE).read(), bills)


def billing_lookback_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Find bills posted too late for the nightly run and flag whether a monthly run covers them."""
    return audits.find_lookback_misses(
        *read_tables(spark, folder, "billing_summary", "invoice_master")
    )


def billing_drop_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Find bills silently dropped by the extract's joins and the step that drops each one."""
    return audits.diagnose_dropped_bills(BillingSource.read(spark, folder))


def billing_amount_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Find mismatches between full-load amounts and invoiced amounts."""
    source = BillingSource.read(spark, folder)
    return audits.reconcile_amounts(
        source, load.deduplicate_bills(extract_bills(source))
    )


def billing_source_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Check the billing tables for null and orphaned foreign keys."""
    tables = vars(BillingSource.read(spark, folder))
    accounts = read_table(spark, folder, "account_master")
    return audits.check_referential_integrity({**tables, "account_master": accounts})


def billing_period_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps and overlaps in each meter's billing periods."""
    return readings.find_period_gaps(
        *read_tables(spark, folder, "meters_to_bill", "meter_reading")
    )


def register_continuity(spark: SparkSession, folder: str) -> DataFrame:
    """Find billed usage that does not match the change in the meter's dial reading."""
    return readings.find_dial_mismatches(
        *read_tables(spark, folder, "meters_to_bill", "meter_reading", "code_lists")
    )


def reading_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Find the start of each reading's continuous billing history."""
    return readings.find_chain_starts(
        *read_tables(spark, folder, "meters_to_bill", "meter_reading")
    )


def revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up revenue, bill counts and account counts by billing year, month and cycle."""
    return reports.revenue_by_period(
        *read_tables(spark, folder, "billing_summary", "invoice_master")
    )


def _read_valid_bills(spark: SparkSession, folder: str) -> DataFrame:
    return load.deduplicate_bills(extract_bills(BillingSource.read(spark, folder)))


def demand_without_bill(spark: SparkSession, folder: str) -> DataFrame:
    """Find billed demand missing from ``usage_data``, along with its most likely bill."""
    demand = daily_demand(demand_extract(spark, folder))
    return audits.find_unmatched_demand(demand, _read_valid_bills(spark, folder))


def usage_calendar_months(spark: SparkSession, folder: str) -> DataFrame:
    """Prorate billed usage and amounts across the calendar months each bill covers."""
    return reports.prorate_by_month(_read_valid_bills(spark, folder))


def account_load_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the annual load factor for each account with billed demand."""
    return reports.load_factors(
        load.build_usage_rows(BillingSource.read(spark, folder))
    )


def demand_rolling_peak(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each account's monthly and rolling 12-month peak demand for demand ratchets."""
    return reports.rolling_peaks(daily_demand(demand_extract(spark, folder)))


def bill_degree_days(spark: SparkSession, folder: str) -> DataFrame:
    """Compute heating and cooling degree days for each bill's period."""
    return reports.degree_days_per_bill(
        _read_valid_bills(spark, folder),
        read_table(spark, folder, "account_master"),
        weather_daily_summary(spark, folder),
    )


def weather_response_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit each account's base load and its heating and cooling slopes."""
    return reports.fit_weather_responses(bill_degree_days(spark, folder))


def weather_normalised_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each account's weather-normalised annual usage."""
    accounts = read_table(spark, folder, "account_master")
    weather = materialize(weather_daily_summary(spark, folder))
    bills = reports.degree_days_per_bill(
        _read_valid_bills(spark, folder), accounts, weather
    )
    coefficients = reports.fit_weather_responses(bills)
    return reports.estimate_normal_year_usage(
        coefficients, accounts, compute_annual_normals(weather)
    )
