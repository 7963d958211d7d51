"""DuckDB reference queries used to test the exact usage reports."""

_ENERGY_CTE = """
energy AS (
    SELECT *, date_trunc('month', reading_date)::DATE AS usage_month FROM account_usage
    WHERE billed = 'Y' AND type_name = 'kWh' AND usage_qty IS NOT NULL)"""

MONTHLY_ENERGY = f"""
WITH {_ENERGY_CTE}
SELECT accountno, usage_month, sum(usage_qty)::DECIMAL(28,3) AS kwh FROM energy
WHERE accountno IS NOT NULL AND usage_month IS NOT NULL GROUP BY ALL"""

_MONTH_PAIRS_CTES = f"""
months AS ({MONTHLY_ENERGY}),
pairs AS (
    SELECT m.*, o.kwh AS other_kwh, date_diff('month', o.usage_month, m.usage_month) AS age
    FROM months m JOIN months o USING (accountno))"""

HIGH_USAGE_EXCEPTIONS = f"""
WITH {_MONTH_PAIRS_CTES}
SELECT accountno, usage_month, kwh, count(*)::INT AS history_months,
       median(other_kwh::DECIMAL(30,4))::DOUBLE AS median_kwh
FROM pairs WHERE age BETWEEN 1 AND 12 GROUP BY accountno, usage_month, kwh
HAVING history_months >= 6 AND median_kwh > 0 AND kwh > 3 * median(other_kwh::DECIMAL(30,4))"""

USAGE_YEAR_OVER_YEAR = f"""
WITH {_MONTH_PAIRS_CTES}
SELECT accountno, usage_month, kwh, max(other_kwh) FILTER (age = 12) AS prior_kwh,
       CASE WHEN prior_kwh > 0 THEN (kwh - prior_kwh)::DOUBLE / prior_kwh::DOUBLE END
           AS change_ratio,
       (sum(other_kwh) FILTER (age < 12))::DECIMAL(28,3) AS trailing_kwh,
       (count(*) FILTER (age < 12))::INT AS trailing_months
FROM pairs WHERE age BETWEEN 0 AND 12 GROUP BY accountno, usage_month, kwh"""

ZERO_USAGE_STREAKS = f"""
WITH {_ENERGY_CTE},
readings AS (
    SELECT reading_id, meterno, reading_date, used,
           count(*) FILTER (used <> 0) OVER visits AS run,
           lead(reading_id) OVER visits IS NULL AS is_last
    FROM (SELECT reading_id, sum(usage_qty) AS used FROM energy GROUP BY ALL)
    JOIN meter_reading USING (reading_id) WHERE meterno IS NOT NULL AND reading_date IS NOT NULL
    WINDOW visits AS (PARTITION BY meterno ORDER BY reading_date, reading_id))
SELECT first(reading_id ORDER BY reading_date, reading_id) AS first_reading_id, meterno,
       min(reading_date) AS first_read_at, max(reading_date) AS last_read_at,
       count(*) AS readings, bool_or(is_last) AS is_open
FROM readings WHERE used = 0 GROUP BY meterno, run HAVING count(*) >= 3"""

USAGE_BY_SERVICE_STATUS = f"""
WITH {_ENERGY_CTE},
dated AS (
    SELECT * FROM energy ASOF LEFT JOIN (SELECT DISTINCT export_date FROM service_export)
      ON export_date <= reading_date::DATE
    WHERE accountno IS NOT NULL AND reading_date IS NOT NULL),
statuses AS (
    SELECT accountno, export_date, row_no, acct_status FROM service_export
    QUALIFY row_no = max(row_no) OVER (PARTITION BY accountno, export_date))
SELECT usage_month,
       CASE WHEN export_date IS NULL THEN 'no_export' WHEN row_no IS NULL THEN 'absent'
            ELSE 'listed' END AS listing,
       coalesce(acct_status, '') AS status, count(DISTINCT accountno) AS accounts,
       sum(usage_qty)::DECIMAL(28,3) AS kwh
FROM dated LEFT JOIN statuses USING (accountno, export_date) GROUP BY ALL"""

TOP_ACCOUNTS_BY_RATE = f"""
WITH {_ENERGY_CTE},
accounts AS (
    SELECT rate_code, year(reading_date)::INT AS usage_year, accountno,
           sum(usage_qty)::DECIMAL(28,3) AS kwh
    FROM energy WHERE accountno IS NOT NULL AND rate_code IS NOT NULL AND reading_date IS NOT NULL
    GROUP BY ALL)
SELECT rate_code, usage_year,
       (row_number() OVER (peers ORDER BY kwh DESC, accountno))::INT AS rank_no, accountno, kwh,
       CASE WHEN sum(kwh) OVER peers > 0 THEN kwh::DOUBLE / (sum(kwh) OVER peers)::DOUBLE END
           AS kwh_share
FROM accounts WINDOW peers AS (PARTITION BY rate_code, usage_year) QUALIFY rank_no <= 10"""

USAGE_BLOCK_FREQUENCY = f"""
WITH {_ENERGY_CTE},
blocks AS (
    SELECT rate_code, floor(used)::BIGINT // 250 * 250 AS block_from, count(*) AS readings,
           sum(used)::DECIMAL(28,3) AS kwh
    FROM (SELECT rate_code, reading_id, sum(usage_qty) AS used FROM energy GROUP BY ALL)
    WHERE rate_code IS NOT NULL AND used >= 0 GROUP BY ALL)
SELECT *, (sum(readings) OVER so_far)::BIGINT AS cumulative_readings,
       (sum(kwh) OVER so_far)::DECIMAL(28,3) AS cumulative_kwh,
       (cumulative_kwh + (block_from + 250) * (
           sum(readings) OVER (PARTITION BY rate_code) - cumulative_readings)::BIGINT
       )::DECIMAL(28,3) AS consolidated_kwh
FROM blocks WINDOW so_far AS (PARTITION BY rate_code ORDER BY block_from)"""
