"""Test each deterministic query against its reference SQL on the sample tables and a dirty copy."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from meterflow.plans.billing import queries as billing
from meterflow.plans.billing import sql as billing_sql
from meterflow.plans.counters import queries as counters
from meterflow.plans.counters import sql as counters_sql
from meterflow.plans.documents import queries as documents
from meterflow.plans.documents import sql as documents_sql
from meterflow.plans.members import queries as members
from meterflow.plans.members import sql as members_sql
from meterflow.plans.outages import queries as outages
from meterflow.plans.outages import sql as outages_sql
from meterflow.plans.services import queries as services
from meterflow.plans.services import sql as services_sql
from meterflow.plans.usage import queries as usage
from meterflow.plans.usage import sql as usage_sql
from meterflow.plans.weather import queries as weather
from meterflow.plans.weather import sql as weather_sql
from meterflow.streaming import queries as streaming
from meterflow.streaming import sql as streaming_sql
from tests.comparison import assert_matches_sql

SQL_BY_QUERY = {
    billing.billing_extract: billing_sql.BILLING_EXTRACT,
    billing.demand_extract: billing_sql.DEMAND_EXTRACT,
    billing.billing_full_load: billing_sql.BILLING_FULL_LOAD,
    billing.billing_sync_daily: billing_sql.BILLING_SYNC_DAILY,
    billing.billing_sync_month: billing_sql.BILLING_SYNC_MONTH,
    billing.billing_load_bills_only: billing_sql.BILLING_LOAD_BILLS_ONLY,
    billing.demand_load_recent: billing_sql.DEMAND_LOAD_RECENT,
    billing.demand_backfill: billing_sql.DEMAND_BACKFILL,
    billing.billing_month_restate: billing_sql.BILLING_MONTH_RESTATE,
    billing.billing_key_probe: billing_sql.BILLING_KEY_PROBE,
    billing.billing_rejects: billing_sql.BILLING_REJECTS,
    billing.billing_lookback_misses: billing_sql.BILLING_LOOKBACK_MISSES,
    billing.billing_drop_reasons: billing_sql.BILLING_DROP_REASONS,
    billing.billing_amount_reconciliation: billing_sql.BILLING_AMOUNT_RECONCILIATION,
    billing.billing_source_integrity: billing_sql.BILLING_SOURCE_INTEGRITY,
    billing.billing_period_gaps: billing_sql.BILLING_PERIOD_GAPS,
    billing.register_continuity: billing_sql.REGISTER_CONTINUITY,
    billing.reading_chains: billing_sql.READING_CHAINS,
    billing.revenue_rollup: billing_sql.REVENUE_ROLLUP,
    billing.demand_without_bill: billing_sql.DEMAND_WITHOUT_BILL,
    billing.usage_calendar_months: billing_sql.USAGE_CALENDAR_MONTHS,
    billing.account_load_factor: billing_sql.ACCOUNT_LOAD_FACTOR,
    billing.demand_rolling_peak: billing_sql.DEMAND_ROLLING_PEAK,
    billing.bill_degree_days: billing_sql.BILL_DEGREE_DAYS,
    billing.weather_response_fit: billing_sql.WEATHER_RESPONSE_FIT,
    billing.weather_normalised_usage: billing_sql.WEATHER_NORMALISED_USAGE,
    counters.counter_pair_rows: counters_sql.COUNTER_PAIR_ROWS,
    counters.counter_rule_rejects: counters_sql.COUNTER_RULE_REJECTS,
    counters.counter_log_lines: counters_sql.COUNTER_LOG_LINES,
    counters.counter_deltas: counters_sql.COUNTER_DELTAS,
    counters.counter_top_talkers: counters_sql.COUNTER_TOP_TALKERS,
    counters.approx_heavy_sources: counters_sql.HEAVY_SOURCES,
    documents.bill_document_inventory: documents_sql.BILL_DOCUMENT_INVENTORY,
    documents.bill_document_mirror: documents_sql.BILL_DOCUMENT_MIRROR,
    documents.bill_document_duplicates: documents_sql.BILL_DOCUMENT_DUPLICATES,
    documents.bill_document_silent_changes: documents_sql.BILL_DOCUMENT_SILENT_CHANGES,
    members.mailing_list_export: members_sql.MAILING_LIST_EXPORT,
    members.mailing_households: members_sql.MAILING_HOUSEHOLDS,
    members.meeting_registration_dump: members_sql.MEETING_REGISTRATION_DUMP,
    members.meeting_turnout: members_sql.MEETING_TURNOUT,
    members.customer_groups: members_sql.CUSTOMER_GROUPS,
    members.contact_near_duplicates: members_sql.CONTACT_NEAR_DUPLICATES,
    outages.outage_summary: outages_sql.OUTAGE_SUMMARY,
    outages.outage_xml_publish: outages_sql.OUTAGE_XML_PUBLISH,
    outages.outage_poll_rejects: outages_sql.OUTAGE_POLL_REJECTS,
    outages.outage_unknown_counties: outages_sql.OUTAGE_UNKNOWN_COUNTIES,
    outages.outage_episodes: outages_sql.OUTAGE_EPISODES,
    outages.outage_reliability: outages_sql.OUTAGE_RELIABILITY,
    outages.outage_weather: outages_sql.OUTAGE_WEATHER,
    services.route_conflicts: services_sql.ROUTE_CONFLICTS,
    services.service_change_feed: services_sql.SERVICE_CHANGE_FEED,
    services.service_history: services_sql.SERVICE_HISTORY,
    usage.high_usage_exceptions: usage_sql.HIGH_USAGE_EXCEPTIONS,
    usage.zero_usage_streaks: usage_sql.ZERO_USAGE_STREAKS,
    usage.usage_by_service_status: usage_sql.USAGE_BY_SERVICE_STATUS,
    usage.usage_year_over_year: usage_sql.USAGE_YEAR_OVER_YEAR,
    usage.top_accounts_by_rate: usage_sql.TOP_ACCOUNTS_BY_RATE,
    usage.usage_block_frequency: usage_sql.USAGE_BLOCK_FREQUENCY,
    weather.weather_load: weather_sql.WEATHER_LOAD,
    weather.weather_load_audit: weather_sql.WEATHER_LOAD_AUDIT,
    weather.weather_rejects: weather_sql.WEATHER_REJECTS,
    weather.weather_backfill_plan: weather_sql.WEATHER_BACKFILL_PLAN,
    weather.weather_daily_summary: weather_sql.WEATHER_DAILY_SUMMARY,
    weather.weather_hourly_series: weather_sql.WEATHER_HOURLY_SERIES,
    weather.weather_freeze_spells: weather_sql.WEATHER_FREEZE_SPELLS,
    members.capital_credit_allocation: members_sql.CAPITAL_CREDITS,
    weather.weather_run_log: weather_sql.WEATHER_RUN_LOG,
    streaming.stream_outage_current: outages_sql.CURRENT_DOCUMENTS,
    streaming.stream_weather_ingest: weather_sql.WEATHER_LOAD,
    streaming.stream_billing_load: billing_sql.BILLS_BY_POSTING_DAY,
    streaming.stream_demand_update: billing_sql.DEMAND_BY_DAY,
    streaming.stream_overdue_readings: streaming_sql.OVERDUE_READINGS,
    streaming.stream_outage_summary: outages_sql.OUTAGE_SUMMARY,
    streaming.stream_outage_alerts: outages_sql.OUTAGE_ALERTS,
    streaming.stream_outage_feed_health: outages_sql.FEED_HEALTH,
    streaming.stream_counter_hours: counters_sql.HOURLY_TRAFFIC,
}

UNSCALABLE_OPERATORS = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
]


def check(spark, query, folder, plans_run):
    plans = plans_run(
        lambda: assert_matches_sql(query(spark, folder), folder, SQL_BY_QUERY[query])
    )
    unscalable = re.findall(f"(?:{'|'.join(UNSCALABLE_OPERATORS)}).*", plans)
    assert (
        "Scan" in plans and not unscalable
    ), f"in this query or one beside it: {unscalable}"


@pytest.fixture(scope="module")
def checks(request, spark, folders, plans_run):
    """Run the selected cases in a thread pool, since small jobs spend most of their time waiting."""
    items = [item for item in request.session.items if item.module is request.module]
    cases = [
        (item.callspec.params["query"], item.callspec.params["tables"])
        for item in items
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (query, tables): pool.submit(
                check, spark, query, folders[tables], plans_run
            )
            for query, tables in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
@pytest.mark.parametrize("tables", ["sample", "rough"])
def test_query_matches_reference_sql(checks, query, tables):
    checks[query, tables].result()
