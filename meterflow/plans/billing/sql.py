"""Reference DuckDB SQL that produces the expected billing results for tests."""

from __future__ import annotations

from meterflow.plans.weather.sql import WEATHER_DAILY_SUMMARY

_BILL_COLUMNS = """account_number, billing_date, reading_date, billed_amount, billed_usage, billed_reading,
    billing_cycle, billing_days"""
_TIEBREAK_COLUMNS = "reading_date, billed_usage, billed_reading, billing_cycle, billing_days, billed_amount"
_CALENDAR_COLUMNS = (
    "year(billing_date)::INT AS billing_year, month(billing_date)::INT AS billing_month"
)

_STAGING_CTES = """
in_range AS (SELECT * FROM billing_summary WHERE dts >= TIMESTAMP '2015-01-01'),
invoiced AS MATERIALIZED (
    SELECT b.*, i.invoiceno, i.accountno, i.amount
    FROM in_range b JOIN invoice_master i ON i.bill_key = b.bill_id),
with_reading AS MATERIALIZED (
    SELECT b.*, r.reading_id, r.meterno, r.reading_date, r.rate_code, r.details
    FROM invoiced b JOIN meter_reading r ON r.bill_id = b.invoiceno AND r.billed = 'Y'),
linked AS MATERIALIZED (
    SELECT b.*, m.frommeterreadingid
    FROM with_reading b JOIN meters_to_bill m
      ON m.accountno = b.accountno AND m.meterno = b.meterno
     AND m.tometerreadingid = b.reading_id AND m.billed = 'Y'),
with_register AS MATERIALIZED (
    SELECT b.*, t.description AS usage_type
    FROM (SELECT * EXCLUDE (details), unnest(details) AS detail FROM linked) b
    JOIN code_lists t ON t.list_name = 'rate_item_type' AND t.code = b.detail.rate_item_type_id
    JOIN code_lists c ON c.list_name = 'reading_class' AND c.code = t.parent_code
    WHERE c.description <> 'KW'),
with_usage AS MATERIALIZED (
    SELECT * EXCLUDE (detail), detail.reading_value, unnest(detail.usages) AS used
    FROM with_register),
opened AS MATERIALIZED (
    SELECT b.*, (b.reading_date::DATE - u.reading_date::DATE)::INT AS billing_days
    FROM with_usage b JOIN account_usage u
      ON u.reading_id = b.frommeterreadingid AND u.rate_code = b.rate_code
     AND u.usage_type = b.usage_type)"""

DEMAND_EXTRACT = """
SELECT accountno AS account_number, reading_date AS reading_time,
       sum(usage_qty)::DECIMAL(18,3) AS demand
FROM account_usage
WHERE billed = 'Y' AND type_name = 'kW - Demand' AND reading_date >= TIMESTAMP '2015-01-01'
GROUP BY ALL"""

_DAILY_DEMAND_CTE = f"""
daily_demand AS (
    SELECT account_number, reading_time::DATE AS reading_date, reading_time, demand
    FROM ({DEMAND_EXTRACT}) WHERE account_number IS NOT NULL
    QUALIFY reading_time = max(reading_time) OVER (PARTITION BY account_number, reading_time::DATE))
"""


def _build_extract_sql(condition: str = "true", posted_on: str = "NULL") -> str:
    return f"""
    SELECT accountno AS account_number, dts::DATE AS billing_date,
           o.reading_date::DATE AS reading_date, sum(amount)::DECIMAL(18,2) AS billed_amount,
           floor(used)::BIGINT AS billed_usage,
           coalesce(reading_value, 0)::DECIMAL(18,3) AS billed_reading,
           cycle_no AS billing_cycle, billing_days, dts, {posted_on}::DATE AS posted_on
    FROM opened o WHERE {condition}
    GROUP BY accountno, dts, o.reading_date, used, billed_reading, cycle_no, billing_days,
             posted_on"""


def _build_run_ctes(*runs: tuple[str | None, str, str]) -> str:
    """Build chained CTEs for (day, start, phases) runs; ``run_N`` is the table after run N."""
    ctes = [
        _STAGING_CTES,
        _DAILY_DEMAND_CTE,
        f"""run_0 AS (
            SELECT {_BILL_COLUMNS}, {_CALENDAR_COLUMNS}, NULL::DECIMAL(18,3) AS billed_demand,
                   NULL::DATE AS loaded_on
            FROM ({_build_extract_sql("false")}))""",
    ]
    for number, (day, start, phases) in enumerate(runs, start=1):
        run_day = f"DATE '{day}'" if day else "NULL::DATE"
        extract_filter = (
            f"dts >= DATE '{start}' AND (posted_at >= {run_day}) IS NOT TRUE"
        )
        ctes.append(f"""
        run_{number} AS MATERIALIZED (
            SELECT s.* REPLACE (
                CASE WHEN d.reading_time IS NULL THEN billed_demand ELSE demand END
                AS billed_demand)
            FROM (
                SELECT * FROM run_{number - 1}
                UNION ALL
                SELECT {_BILL_COLUMNS}, {_CALENDAR_COLUMNS}, NULL, {run_day}
                FROM ({_build_extract_sql(extract_filter)}) e
                ANTI JOIN run_{number - 1} USING (account_number, billing_date)
                WHERE reading_date IS NOT NULL AND {"bills" in phases}
                QUALIFY row_number() OVER (
                    PARTITION BY account_number, billing_date ORDER BY dts, {_TIEBREAK_COLUMNS}) = 1
            ) s LEFT JOIN (
                SELECT * FROM daily_demand
                WHERE reading_time >= DATE '{start}' AND {"demand" in phases}
            ) d USING (account_number, reading_date))""")
    return "WITH " + ",".join(ctes)


_FULL_LOAD_RUN = (None, "2015-01-01", "bills demand")
_NIGHTLY_RUNS = [
    ("2016-12-12", "2015-01-01", "bills demand"),
    ("2016-12-13", "2016-12-10", "bills demand"),
    ("2016-12-14", "2016-12-11", "bills demand"),
    ("2016-12-15", "2016-12-12", "bills demand"),
]
_MONTHLY_RUNS = [
    ("2016-10-01", "2015-01-01", "bills demand"),
    ("2016-10-20", "2016-10-17", "bills demand"),
    ("2016-11-01", "2016-09-30", "bills demand"),
    ("2016-12-01", "2016-10-30", "bills demand"),
]

BILLING_EXTRACT = (
    f"WITH {_STAGING_CTES} SELECT {_BILL_COLUMNS} FROM ({_build_extract_sql()})"
)

BILLING_FULL_LOAD = (
    f"{_build_run_ctes(_FULL_LOAD_RUN)} SELECT * EXCLUDE (loaded_on) FROM run_1"
)

BILLING_FIRST_LOAD = f"{_build_run_ctes(_NIGHTLY_RUNS[0])} SELECT * FROM run_1"
BILLING_SYNC_DAILY = f"{_build_run_ctes(*_NIGHTLY_RUNS)} SELECT * FROM run_4"

BILLING_SYNC_MONTH = f"{_build_run_ctes(*_MONTHLY_RUNS)} SELECT * FROM run_4"

BILLING_LOAD_BILLS_ONLY = f"""
{_build_run_ctes(_NIGHTLY_RUNS[0], ("2016-12-14", "2016-12-11", "bills"))}
SELECT * FROM run_2"""

DEMAND_LOAD_RECENT = f"""
{_build_run_ctes((None, "2015-01-01", "bills"), ("2016-12-15", "2016-12-12", "demand"))}
SELECT * EXCLUDE (loaded_on) FROM run_2"""

DEMAND_BACKFILL = f"""
{_build_run_ctes(*_NIGHTLY_RUNS, (None, "2016-09-01", "demand"))}
SELECT n.* EXCLUDE (loaded_on), o.billed_demand AS previous_demand,
       coalesce(d.reading_time >= DATE '2016-09-01', false) AS was_matched
FROM run_5 n JOIN run_4 o USING (account_number, billing_date)
LEFT JOIN daily_demand d
  ON d.account_number = n.account_number AND d.reading_date = n.reading_date"""

BILLING_MONTH_RESTATE = f"""
WITH old AS (SELECT * EXCLUDE (loaded_on) FROM ({BILLING_SYNC_MONTH})),
fresh AS (SELECT * FROM ({BILLING_FULL_LOAD}) WHERE billing_year = 2016 AND billing_month = 11),
different AS (SELECT * FROM fresh EXCEPT SELECT * FROM old)
SELECT *, 'untouched' AS outcome FROM old WHERE billing_year <> 2016 OR billing_month <> 11
UNION ALL SELECT *, 'same' FROM (SELECT * FROM fresh INTERSECT SELECT * FROM old)
UNION ALL SELECT *, 'changed' FROM different SEMI JOIN old USING (account_number, billing_date)
UNION ALL SELECT *, 'added' FROM different ANTI JOIN old USING (account_number, billing_date)"""

BILLING_KEY_PROBE = f"""
{_build_run_ctes(("2016-12-01", "2015-01-01", "bills"))}
SELECT account_number, billing_date, count(*) AS incoming_rows,
       s.billing_year IS NOT NULL AS is_stored, s.billed_amount AS stored_amount
FROM ({_build_extract_sql("dts >= DATE '2016-11-13' AND reading_date IS NOT NULL")}) e
LEFT JOIN run_1 s USING (account_number, billing_date)
GROUP BY ALL"""

BILLS_BY_POSTING_DAY = f"""
WITH {_STAGING_CTES}
SELECT {_BILL_COLUMNS}, {_CALENDAR_COLUMNS}, posted_on
FROM ({_build_extract_sql("posted_at::DATE - dts::DATE <= 2 AND reading_date IS NOT NULL", "posted_at")})
QUALIFY row_number() OVER (
    PARTITION BY account_number, billing_date ORDER BY posted_on, dts, {_TIEBREAK_COLUMNS}) = 1"""

DEMAND_BY_DAY = f"""
WITH {_DAILY_DEMAND_CTE}
SELECT account_number, reading_date AS reading_day, reading_time, demand AS billed_demand
FROM daily_demand"""

BILLING_REJECTS = f"""
SELECT account_number, billing_date,
       count(*) FILTER (reading_date IS NULL) AS rejected_rows,
       (sum(billed_amount) FILTER (reading_date IS NULL))::DECIMAL(28,2) AS rejected_amount,
       'missing_reading_date' AS reason, count(reading_date) > 0 AS key_loaded
FROM ({BILLING_EXTRACT})
GROUP BY account_number, billing_date HAVING rejected_rows > 0"""

BILLING_LOOKBACK_MISSES = """
SELECT bill_id, dts::DATE AS billing_date, posted_at::DATE AS posted_on,
       (posted_on - billing_date)::INT AS delay_days,
       CASE WHEN last_day(posted_on) + 1 - billing_date <= 32 THEN last_day(posted_on) + 1 END
           AS caught_on,
       (SELECT coalesce(sum(amount), 0) FROM invoice_master WHERE bill_key = bill_id)::DECIMAL(28,2)
           AS amount
FROM billing_summary WHERE posted_at::DATE - dts::DATE >= 3"""

BILLING_DROP_REASONS = f"""
WITH {_STAGING_CTES}
SELECT bill_id, dts::DATE AS billing_date,
       CASE WHEN bill_id NOT IN (SELECT bill_id FROM in_range) THEN 'out_of_range'
            WHEN bill_id NOT IN (SELECT bill_id FROM invoiced) THEN 'no_invoice'
            WHEN bill_id NOT IN (SELECT bill_id FROM with_reading) THEN 'no_reading'
            WHEN bill_id NOT IN (SELECT bill_id FROM linked) THEN 'no_meter_link'
            WHEN bill_id NOT IN (SELECT bill_id FROM with_register) THEN 'no_register'
            WHEN bill_id NOT IN (SELECT bill_id FROM with_usage) THEN 'no_usage'
            ELSE 'no_opening' END AS reason
FROM billing_summary WHERE bill_id NOT IN (SELECT bill_id FROM opened)"""

BILLING_AMOUNT_RECONCILIATION = f"""
WITH charged AS (
    SELECT accountno AS account_number, dts::DATE AS billing_date,
           count(DISTINCT bill_key) AS bills,
           sum(coalesce(amount, 0))::DECIMAL(28,2) AS invoiced_amount
    FROM invoice_master JOIN billing_summary ON bill_key = bill_id
    WHERE accountno IS NOT NULL AND dts >= DATE '2015-01-01' GROUP BY ALL)
SELECT c.*, coalesce(billed_amount, 0)::DECIMAL(28,2) AS stored_amount,
       (stored_amount - invoiced_amount)::DECIMAL(28,2) AS difference,
       CASE WHEN billing_year IS NULL THEN 'not_loaded'
            WHEN difference > 0 THEN 'overstated' ELSE 'understated' END AS finding
FROM charged c LEFT JOIN ({BILLING_FULL_LOAD}) s USING (account_number, billing_date)
WHERE billing_year IS NULL OR difference <> 0"""

DEMAND_WITHOUT_BILL = f"""
{_build_run_ctes(_FULL_LOAD_RUN)}
SELECT d.account_number, d.reading_date, demand, b.reading_date AS nearest_reading_date
FROM (SELECT * FROM daily_demand ANTI JOIN run_1 USING (account_number, reading_date)) d
LEFT JOIN run_1 b USING (account_number)
QUALIFY row_number() OVER (
    PARTITION BY d.account_number, d.reading_date
    ORDER BY abs(b.reading_date - d.reading_date), b.reading_date) = 1"""

BILLING_SOURCE_INTEGRITY = " UNION ALL ".join(
    f"""
    SELECT '{table}.{column}' AS ref_column, count(*) AS total_rows,
           count(*) - count({column}) AS null_rows,
           count({column}) FILTER (known IS NULL) AS orphan_rows,
           count(DISTINCT {column}) FILTER (known IS NULL) AS orphan_values
    FROM {table} LEFT JOIN (SELECT DISTINCT {parent_key} AS known FROM {parent_table}) ON known = {column}"""
    for table, column, parent_table, parent_key in [
        ("invoice_master", "bill_key", "billing_summary", "bill_id"),
        ("meter_reading", "bill_id", "invoice_master", "invoiceno"),
        ("meters_to_bill", "frommeterreadingid", "meter_reading", "reading_id"),
        ("meters_to_bill", "tometerreadingid", "meter_reading", "reading_id"),
        ("account_usage", "reading_id", "meter_reading", "reading_id"),
        ("invoice_master", "accountno", "account_master", "accountno"),
        ("meters_to_bill", "accountno", "account_master", "accountno"),
        ("account_usage", "accountno", "account_master", "accountno"),
    ]
)

BILLING_PERIOD_GAPS = """
WITH periods AS (
    SELECT DISTINCT m.meterno, frommeterreadingid, tometerreadingid,
           o.reading_date::DATE AS period_start, c.reading_date::DATE AS period_end
    FROM meters_to_bill m
    JOIN meter_reading o ON o.reading_id = frommeterreadingid
    JOIN meter_reading c ON c.reading_id = tometerreadingid
    WHERE m.billed = 'Y' AND m.meterno IS NOT NULL AND period_start < period_end),
covered AS (
    SELECT *, max(period_end) OVER (
        PARTITION BY meterno
        ORDER BY period_start, period_end, tometerreadingid, frommeterreadingid
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered_until
    FROM periods)
SELECT *, (period_start - covered_until)::INT AS offset_days,
       CASE WHEN offset_days > 0 THEN 'gap' ELSE 'overlap' END AS finding
FROM covered WHERE period_start <> covered_until"""

REGISTER_CONTINUITY = """
WITH registers AS (
    SELECT reading_id, t.code AS rate_item_type_id, max(d.reading_value) AS dial,
           sum(list_sum(d.usages)) AS used
    FROM (SELECT reading_id, unnest(details) AS d FROM meter_reading)
    JOIN code_lists t ON t.list_name = 'rate_item_type' AND t.code = d.rate_item_type_id
    JOIN code_lists c ON c.list_name = 'reading_class' AND c.code = t.parent_code
    WHERE c.description = 'KWH' GROUP BY ALL)
SELECT DISTINCT frommeterreadingid, tometerreadingid, c.rate_item_type_id, o.dial AS opening_dial,
       c.dial AS closing_dial, c.used::DECIMAL(28,3) AS billed_usage,
       (c.used - c.dial + o.dial)::DECIMAL(28,3) AS difference
FROM meters_to_bill
JOIN registers o ON o.reading_id = frommeterreadingid
JOIN registers c ON c.reading_id = tometerreadingid AND c.rate_item_type_id = o.rate_item_type_id
WHERE billed = 'Y' AND (difference * 1000)::HUGEINT % 100000000 <> 0"""

READING_CHAINS = """
WITH RECURSIVE predecessors AS (
    SELECT c.reading_id, o.reading_id AS predecessor
    FROM meters_to_bill
    JOIN meter_reading o ON o.reading_id = frommeterreadingid
    JOIN meter_reading c ON c.reading_id = tometerreadingid
    WHERE o.reading_date < c.reading_date
    QUALIFY row_number() OVER (
        PARTITION BY c.reading_id ORDER BY o.reading_date DESC, o.reading_id) = 1),
chains AS (
    SELECT reading_id, reading_id AS first_reading_id, reading_date AS first_read_at, 0 AS hops
    FROM meter_reading ANTI JOIN predecessors USING (reading_id)
    UNION ALL
    SELECT p.reading_id, first_reading_id, first_read_at, hops + 1
    FROM chains c JOIN predecessors p ON p.predecessor = c.reading_id)
SELECT * FROM chains"""

REVENUE_ROLLUP = """
SELECT CASE grouping(billing_year, billing_month, billing_cycle)
           WHEN 0 THEN 'cycle' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'all' END AS grain,
       billing_year, billing_month, billing_cycle, count(*) AS line_count,
       count(DISTINCT bill_key) AS bills, count(DISTINCT accountno) AS accounts,
       coalesce(sum(amount), 0)::DECIMAL(28,2) AS revenue,
       coalesce(sum(amount) FILTER (amount < 0), 0)::DECIMAL(28,2) AS credits
FROM (
    SELECT *, year(dts)::INT AS billing_year, month(dts)::INT AS billing_month,
           cycle_no AS billing_cycle
    FROM invoice_master JOIN billing_summary ON bill_key = bill_id WHERE dts IS NOT NULL)
GROUP BY ROLLUP (billing_year, billing_month, billing_cycle) HAVING count(*) > 0"""

USAGE_CALENDAR_MONTHS = f"""
SELECT account_number, date_trunc('month', reading_date - days_back::INT)::DATE AS usage_month,
       count(*) AS bill_days, fsum(billed_usage::DOUBLE / billing_days) AS usage_share,
       fsum(coalesce(billed_amount, 0)::DOUBLE / billing_days) AS amount_share
FROM (SELECT *, unnest(range(billing_days)) AS days_back FROM ({BILLING_FULL_LOAD})
      WHERE billed_usage IS NOT NULL AND billing_days >= 1)
GROUP BY ALL"""

ACCOUNT_LOAD_FACTOR = f"""
SELECT account_number, billing_year, count(*) AS bills, sum(billed_usage)::BIGINT AS total_usage,
       max(billed_demand) AS peak_demand,
       sum(billed_usage) / sum(billed_demand::DOUBLE * 24 * billing_days) AS load_factor,
       min(billed_usage / (billed_demand::DOUBLE * 24 * billing_days)) AS lowest_factor
FROM ({BILLING_FULL_LOAD})
WHERE billed_usage >= 0 AND billed_demand > 0 AND billing_days > 0 GROUP BY ALL"""

DEMAND_ROLLING_PEAK = f"""
WITH {_DAILY_DEMAND_CTE},
months AS (
    SELECT account_number, date_trunc('month', reading_date)::DATE AS demand_month,
           max(demand) AS month_peak
    FROM daily_demand WHERE demand IS NOT NULL GROUP BY ALL)
SELECT m.*, demand AS rolling_peak, reading_date AS peak_date
FROM months m JOIN daily_demand d
  ON d.account_number = m.account_number
 AND date_diff('month', date_trunc('month', reading_date), demand_month) BETWEEN 0 AND 11
QUALIFY row_number() OVER (
    PARTITION BY m.account_number, demand_month ORDER BY demand DESC, reading_date DESC) = 1"""

BILL_DEGREE_DAYS = f"""
SELECT account_number, billing_date, b.station, billed_usage, billing_days,
       count(mean_temp)::INT AS known_days, sum(heating_dd) AS heating_dd,
       sum(cooling_dd) AS cooling_dd
FROM (SELECT *, unnest(range(billing_days))::INT AS days_back
      FROM ({BILLING_FULL_LOAD})
      LEFT JOIN (SELECT accountno, station FROM account_master) ON accountno = account_number
      WHERE billing_days >= 1) b
LEFT JOIN ({WEATHER_DAILY_SUMMARY}) w
  ON w.station = b.station AND obs_date = reading_date - days_back
GROUP BY ALL"""

WEATHER_RESPONSE_FIT = f"""
WITH points AS (
    SELECT account_number, billed_usage / billing_days AS y, heating_dd / known_days AS h,
           cooling_dd / known_days AS c
    FROM ({BILL_DEGREE_DAYS}) WHERE billed_usage > 0 AND known_days > 0),
fits AS (
    SELECT account_number, count(*) AS bills,
           var_pop(h) * var_pop(c) - covar_pop(h, c) ^ 2 AS det,
           (covar_pop(h, y) * var_pop(c) - covar_pop(c, y) * covar_pop(h, c)) / det AS by_h,
           (covar_pop(c, y) * var_pop(h) - covar_pop(h, y) * covar_pop(h, c)) / det AS by_c,
           avg(y) - by_h * avg(h) - by_c * avg(c) AS base
    FROM points GROUP BY account_number
    HAVING bills >= 12 AND var_pop(h) > 0.01 AND var_pop(c) > 0.01 AND abs(corr(h, c)) < 0.99),
results AS (
    SELECT account_number, bills, base, by_h, by_c,
           sqrt(avg((y - base - by_h * h - by_c * c) ^ 2)) AS error
    FROM fits JOIN points USING (account_number) GROUP BY ALL)
SELECT account_number, bills, if(abs(base) < 1e-9, 0, base) AS base_load,
       if(abs(by_h) < 1e-9, 0, by_h) AS heating_slope,
       if(abs(by_c) < 1e-9, 0, by_c) AS cooling_slope, if(error < 1e-9, 0, error) AS rmse
FROM results"""

WEATHER_NORMALISED_USAGE = f"""
WITH months AS (
    SELECT station, month(obs_date) AS month_no, avg(heating_dd) AS h, avg(cooling_dd) AS c
    FROM ({WEATHER_DAILY_SUMMARY}) GROUP BY ALL),
normals AS (
    SELECT station, sum(h) AS h, sum(c) AS c
    FROM months JOIN range(DATE '2015-01-01', DATE '2016-01-01', INTERVAL 1 DAY) calendar(d)
      ON month(d) = month_no
    GROUP BY station HAVING count(months.h) = 365)
SELECT account_number, station, base_load * 365 AS base_kwh, heating_slope * h AS heating_kwh,
       cooling_slope * c AS cooling_kwh, base_kwh + heating_kwh + cooling_kwh AS normal_kwh
FROM ({WEATHER_RESPONSE_FIT}) JOIN account_master ON accountno = account_number
JOIN normals USING (station)"""
