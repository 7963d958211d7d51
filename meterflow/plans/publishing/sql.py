"""DuckDB reference queries that produce the published tables' expected control totals for tests."""

from meterflow.plans.billing.sql import BILLING_FIRST_LOAD, BILLING_SYNC_DAILY
from meterflow.plans.weather.sql import WEATHER_LOAD


def _build_edition_totals_sql(edition: int, billing_sql: str, cutoff_date: str) -> str:
    services_sql = " UNION ALL ".join(
        f"""
        SELECT '{table_name}', max(export_date), {key}::DECIMAL(38,3) FROM service_export
        WHERE {key} IS NOT NULL AND export_date < DATE '{cutoff_date}' GROUP BY {key}"""
        for table_name, key in [("accounts", "accountno"), ("locations", "location_id")]
    )
    return f"""
    SELECT {edition} AS edition, table_name, date_trunc('month', day)::DATE AS row_month,
           count(*) AS row_count, coalesce(sum(amount), 0)::DECIMAL(38,3) AS control_total
    FROM (
        SELECT 'usage_data' AS table_name, billing_date AS day,
               coalesce(billed_amount, 0)::DECIMAL(38,3) + coalesce(billed_demand, 0) AS amount
        FROM ({billing_sql})
        UNION ALL
        SELECT 'observations', measurement_time::DATE,
               try_cast(temperature::VARCHAR AS DECIMAL(38,3))
        FROM ({WEATHER_LOAD}) WHERE fetched_at < DATE '{cutoff_date}'
        UNION ALL {services_sql})
    GROUP BY ALL"""


CONTROL_TOTALS = (
    f"{_build_edition_totals_sql(1, BILLING_FIRST_LOAD, '2016-12-12')}"
    f" UNION ALL {_build_edition_totals_sql(2, BILLING_SYNC_DAILY, 'infinity')}"
)
