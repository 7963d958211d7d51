"""DuckDB reference queries that produce the expected service results for tests."""


def _coalesce_text(columns: str) -> str:
    return ", ".join(
        f"coalesce({column}, '') AS {column}" for column in columns.split()
    )


_LATEST_EXPORT_DATE = "(SELECT max(export_date) FROM service_export)"

_VERSIONS_CTES = f"""
exports AS (
    SELECT export_date, row_number() OVER (ORDER BY export_date) AS export_no
    FROM service_export GROUP BY export_date),
versions AS (
    SELECT accountno, export_date, export_no, location_id,
           {_coalesce_text("meterno customer_name phone acct_status service_type rate_code")}
    FROM service_export JOIN exports USING (export_date) WHERE accountno IS NOT NULL
    QUALIFY row_no = max(row_no) OVER (PARTITION BY accountno, export_date))"""

SERVICE_SYNC_ACCOUNTS = f"""
SELECT accountno, location_id, {_coalesce_text("mapno loctype_id line_and_pole meterno phase")},
       {_coalesce_text("disconnect_date reading_date customer_name phone phone_ext")},
       CASE WHEN export_date = {_LATEST_EXPORT_DATE} THEN coalesce(acct_status, '') END AS status,
       {_coalesce_text("carrier_code service_type rate_code")},
       export_date < {_LATEST_EXPORT_DATE} AS is_absent, export_date AS last_export
FROM service_export WHERE accountno IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY accountno ORDER BY export_date DESC, row_no DESC) = 1"""

SERVICE_SYNC_LOCATIONS = f"""
SELECT location_id, {_coalesce_text("street_no unit street_name street_type city state")},
       coalesce(if(length(s.zip) >= 9, s.zip[1:5], s.zip), '') AS zip,
       coalesce(if(length(s.zip) >= 9, s.zip[6:9], s.zip_4), '') AS zip_4,
       export_date AS last_export
FROM service_export s WHERE location_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY export_date DESC, row_no DESC) = 1"""

ROUTE_ASSIGN = f"""
WITH {_VERSIONS_CTES},
routes AS (
    SELECT accountno, meter_book AS route_book, book_sequence AS route_seq
    FROM versions JOIN service_meters USING (meterno)
    WHERE meter_book IS NOT NULL AND book_sequence IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY accountno ORDER BY export_date DESC, row_no DESC) = 1)
SELECT accountno, meterno, route_book, route_seq
FROM ({SERVICE_SYNC_ACCOUNTS}) a LEFT JOIN routes USING (accountno)"""

ROUTED_ACCOUNTS = f"""
SELECT accountno, location_id, a.meterno, status, rate_code, is_absent, last_export, route_book,
       route_seq
FROM ({SERVICE_SYNC_ACCOUNTS}) a JOIN ({ROUTE_ASSIGN}) r USING (accountno)"""

ROUTE_SHEETS = f"""
WITH stops AS (
    SELECT accountno, meterno, route_book, route_seq,
           if(regexp_full_match(route_seq, '[0-9]{{1,9}}'), try_cast(route_seq AS INT), NULL)
               AS seq_no
    FROM ({ROUTED_ACCOUNTS}) WHERE NOT is_absent AND route_book <> '')
SELECT *, (row_number() OVER walk)::INT AS stop_no, lead(accountno) OVER walk AS next_accountno,
       count(seq_no) OVER (PARTITION BY route_book, seq_no) > 1 AS seq_clash
FROM stops WINDOW walk AS (PARTITION BY route_book ORDER BY seq_no NULLS LAST, accountno)"""

ROUTE_CONFLICTS = """
WITH complete AS (
    SELECT * FROM service_meters WHERE meterno || meter_book || book_sequence IS NOT NULL),
winners AS (SELECT * FROM complete QUALIFY row_no = max(row_no) OVER (PARTITION BY meterno))
SELECT meterno, c.meter_book AS lost_book, c.book_sequence AS lost_seq, count(*) AS lost_rows,
       w.meter_book AS route_book, w.book_sequence AS route_seq
FROM complete c JOIN winners w USING (meterno)
WHERE c.meter_book <> w.meter_book OR c.book_sequence <> w.book_sequence GROUP BY ALL"""

SERVICE_EXPORT_REJECTS = " UNION ALL ".join(f"""
    SELECT export_date, row_no, 'missing_{key}' AS reason, accountno, location_id, meterno,
           customer_name
    FROM service_export WHERE {key} IS NULL""" for key in ("accountno", "location_id"))

SERVICE_TRIAL_LOAD = f"""
SELECT accountno, row_no, location_id, {_coalesce_text("meterno customer_name")},
       coalesce(acct_status, '') AS status, {_coalesce_text("rate_code")},
       count(*) OVER (PARTITION BY accountno) AS source_rows
FROM (SELECT * FROM service_export WHERE export_date = {_LATEST_EXPORT_DATE} ORDER BY row_no LIMIT 1000)
WHERE accountno IS NOT NULL QUALIFY row_no = max(row_no) OVER (PARTITION BY accountno)"""

SERVICE_CSV_HANDOFF = "SELECT * FROM service_export"

SERVICE_CHANGE_FEED = f"""
WITH {_VERSIONS_CTES},
pairs AS (
    SELECT e.export_date, accountno, o, n, o.meterno IS NULL AS added, n.meterno IS NULL AS removed
    FROM (SELECT * REPLACE (export_no + 1 AS export_no) FROM versions) o
    FULL JOIN versions n USING (accountno, export_no)
    JOIN exports e USING (export_no) WHERE export_no > 1)
SELECT export_date, accountno, '*' AS field_name, if(added, 'added', 'removed') AS change_kind,
       NULL::VARCHAR AS old_value, NULL::VARCHAR AS new_value
FROM pairs WHERE added OR removed""" + "".join(
    f"""
    UNION ALL SELECT export_date, accountno, '{field}', 'changed', o.{field}, n.{field}
    FROM pairs WHERE o.{field} <> n.{field}"""
    for field in (
        "meterno",
        "customer_name",
        "phone",
        "acct_status",
        "service_type",
        "rate_code",
    )
)

SERVICE_HISTORY = f"""
WITH {_VERSIONS_CTES},
numbered AS (
    SELECT *, export_no - row_number() OVER (
        PARTITION BY accountno, location_id, meterno, acct_status, rate_code
        ORDER BY export_no) AS run
    FROM versions),
runs AS (
    SELECT accountno, location_id, meterno, acct_status, rate_code, run,
           min(export_date) AS valid_from, max(export_no) + 1 AS export_no
    FROM numbered GROUP BY ALL)
SELECT accountno, valid_from, export_date AS valid_to, location_id, meterno, acct_status, rate_code
FROM runs LEFT JOIN exports USING (export_no)"""
