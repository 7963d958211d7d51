"""DuckDB reference queries that tests compare the member query results against."""

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]+"
_TEXT_COLUMNS = "last_name first_name middle_name attn address city state zip_code rate_code attention"
_TRIMMED_COLUMNS = ", ".join(
    f"regexp_replace({name}, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g') AS {name}"
    for name in _TEXT_COLUMNS.split()
)
_QUOTED_COLUMNS = ", ".join(
    f"""concat('"', replace({name}, '"', '""'), '"')"""
    for name in _TEXT_COLUMNS.split()
)

_PRIMARY_CONTACTS_CTE = """
primary_contacts AS (
    SELECT * FROM (SELECT *, unnest(contacts) AS c FROM account_master)
    WHERE c.contact_code_id IN (
        SELECT code FROM code_lists
        WHERE list_name = 'contact_code' AND description = 'Primary Contact'))"""

MAILING_LIST_EXPORT = f"""
WITH {_PRIMARY_CONTACTS_CTE},
listed AS (
    SELECT accountno, c.last_name, c.first_name, c.middle_name, c.attn,
           concat(c.street_no, ' ', c.street_name, ' ', c.street_type, ' ', c.unit) AS address,
           c.city, c.state,
           if(regexp_full_match(c.zip, '[0-9]{{9}}'), c.zip[1:5] || '-' || c.zip[6:9], c.zip)
               AS zip_code,
           rate_code,
           list_max([a.attr_value FOR a IN attrs IF a.attr_name = 'Account Attention Line'])
               AS attention,
           rank() OVER (ORDER BY c.last_name, c.first_name, c.middle_name) AS name_rank
    FROM primary_contacts LEFT JOIN service_meters USING (location_id)
    WHERE account_status_id IN (
        SELECT code FROM code_lists WHERE list_name = 'account_status'
        AND description IN ('Active', 'Active Not Billed', 'Not Final')))
SELECT *, concat_ws(',', accountno, {_QUOTED_COLUMNS}) AS csv_line
FROM (SELECT accountno, {_TRIMMED_COLUMNS}, name_rank FROM listed)"""

MAILING_HOUSEHOLDS = f"""
SELECT regexp_replace(upper(address), '{_WHITESPACE_PATTERN}', ' ', 'g') AS address_key, zip_code[1:5] AS zip5,
       count(*) AS list_rows, count(DISTINCT accountno) AS accounts,
       min(accountno) AS lead_accountno,
       first(last_name ORDER BY accountno, last_name NULLS LAST) AS addressee
FROM ({MAILING_LIST_EXPORT}) WHERE address_key <> '' AND zip5 <> '' GROUP BY address_key, zip5"""

MEETING_REGISTRATION_DUMP = """
SELECT memberno, dts AS registered_at, rank() OVER (ORDER BY dts NULLS LAST) AS time_rank,
       memberno || ',' ||
           coalesce(replace(strftime(dts, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', ''), 'None') AS line
FROM member_annual_meeting WHERE meetingyear = 2016"""

MEETING_TURNOUT = """
WITH marked AS (
    SELECT *,
           NOT EXISTS (SELECT 1 FROM member_annual_meeting o
                       WHERE o.memberno = m.memberno AND o.meetingyear < m.meetingyear) AS is_first,
           EXISTS (SELECT 1 FROM member_annual_meeting o
                   WHERE o.memberno = m.memberno AND o.meetingyear = m.meetingyear - 1) AS is_back,
           NOT EXISTS (SELECT 1 FROM account_master a WHERE a.memberno = m.memberno) AS is_unknown
    FROM member_annual_meeting m WHERE meetingyear IS NOT NULL)
SELECT meetingyear, count(*) AS registrations, count(DISTINCT memberno) AS members,
       count(DISTINCT memberno) FILTER (is_first) AS first_timers,
       count(DISTINCT memberno) FILTER (is_back) AS repeaters,
       count(DISTINCT memberno) FILTER (is_unknown) AS unknown_members,
       count(DISTINCT memberno) FILTER (NOT is_unknown)
           / (SELECT nullif(count(DISTINCT memberno), 0) FROM account_master) AS turnout
FROM marked GROUP BY meetingyear"""

CUSTOMER_GROUPS = """
WITH RECURSIVE phones AS (
    SELECT DISTINCT accountno, regexp_replace(phone, '[^0-9]', '', 'g') AS shared
    FROM service_export SEMI JOIN account_master USING (accountno)
    WHERE length(shared) = 10 AND shared <> repeat(shared[1], 10)),
links AS (
    SELECT accountno AS a, min(accountno) OVER (PARTITION BY shared) AS b FROM phones
    UNION SELECT accountno, min(accountno) OVER (PARTITION BY memberno)
    FROM account_master WHERE memberno IS NOT NULL),
reached AS (
    SELECT accountno, accountno AS origin FROM account_master
    WHERE accountno NOT IN (SELECT a FROM links WHERE b < a)
    UNION
    SELECT b, origin FROM reached
    JOIN (SELECT a, b FROM links UNION SELECT b, a FROM links) ON a = accountno WHERE origin < b)
SELECT accountno, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY accountno"""

# DuckDB computes edit distance in bytes, so each pair's characters are first mapped to single bytes.
CONTACT_NEAR_DUPLICATES = f"""
WITH {_PRIMARY_CONTACTS_CTE},
people AS (
    SELECT accountno, memberno, regexp_replace(c.zip, '[^0-9]', '', 'g')[1:5] AS area,
           regexp_replace(lower(concat(c.last_name, c.first_name)), '{_WHITESPACE_PATTERN}', '', 'g') AS name
    FROM primary_contacts WHERE length(area) = 5 AND length(name) >= 6),
pairs AS (
    SELECT a.accountno AS accountno_a, b.accountno AS accountno_b, length(a.name) AS cut,
           array_to_string([chr(instr(a.name || b.name, letter)::INT)
                            FOR letter IN string_split(a.name || b.name, '')], '') AS renamed
    FROM people a JOIN people b ON a.area = b.area AND a.accountno < b.accountno
    WHERE (a.memberno = b.memberno) IS NOT TRUE AND levenshtein(a.name, b.name) <= 8)
SELECT accountno_a, accountno_b,
       min(levenshtein(renamed[:cut], renamed[cut + 1:]))::INT AS edit_distance
FROM pairs GROUP BY ALL HAVING edit_distance <= 2"""

CAPITAL_CREDITS = """
WITH invoiced AS (
    SELECT memberno, year(dts)::INT AS billing_year, count(DISTINCT accountno) AS accounts,
           (sum(amount) * 100)::HUGEINT AS cents
    FROM invoice_master JOIN billing_summary ON bill_key = bill_id
    JOIN account_master USING (accountno)
    WHERE dts IS NOT NULL AND memberno IS NOT NULL GROUP BY ALL HAVING sum(amount) > 0),
shares AS (
    SELECT *, total * 4 // 100 AS margin, margin * cents // total AS share
    FROM (SELECT *, sum(cents) OVER (PARTITION BY billing_year) AS total FROM invoiced)),
rounded AS (
    SELECT *, share + (
        row_number() OVER (PARTITION BY billing_year ORDER BY margin * cents % total DESC, memberno)
        <= margin - sum(share) OVER (PARTITION BY billing_year))::INT AS given
    FROM shares)
SELECT memberno, billing_year, accounts, (cents::DECIMAL(30) * 0.01)::DECIMAL(28,2) AS patronage,
       (given::DECIMAL(30) * 0.01)::DECIMAL(28,2) AS allocated,
       (sum(allocated) OVER (PARTITION BY memberno ORDER BY billing_year))::DECIMAL(28,2) AS balance
FROM rounded"""
