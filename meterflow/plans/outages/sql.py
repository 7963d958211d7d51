"""DuckDB reference queries that produce the expected outage results for tests."""

from meterflow.plans.weather.sql import WEATHER_LOAD

_POLLS_CTES = """
counties AS (
    SELECT parent_code AS origin, code AS county_id, description AS county, sort_no, station,
           coalesce(served, 0) AS meters_served
    FROM code_lists WHERE list_name = 'county'),
polls AS (
    SELECT file_id, origin, modified_at AS polled_at,
           CASE WHEN json_valid(body) THEN body END AS document,
           json_extract(document, '$.Areas[*]') AS areas
    FROM landed_files WHERE feed = 'outage'),
entries AS (
    SELECT file_id, origin, place, json_type(area) AS kind,
           CASE WHEN json_type(area, '$.County') = 'VARCHAR' THEN area ->> '$.County' END AS county,
           area ->> '$.Count' AS count_text
    FROM (SELECT *, unnest(areas) AS area, generate_subscripts(areas, 1) AS place FROM polls)),
winners AS (
    SELECT file_id, county_id,
           if(regexp_full_match(count_text, '[0-9]{1,9}'), try_cast(count_text AS BIGINT), NULL)
               AS reported
    FROM entries JOIN counties USING (origin, county)
    QUALIFY place = max(place) OVER (PARTITION BY file_id, county_id)),
judged AS (
    SELECT file_id, origin, polled_at, CASE
        WHEN NOT EXISTS (SELECT 1 FROM counties c WHERE c.origin = p.origin) THEN 'unknown_origin'
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
        WHEN json_type(document, '$.Areas') NOT IN ('NULL', 'ARRAY')
          OR file_id IN (SELECT file_id FROM entries WHERE kind IS DISTINCT FROM 'OBJECT')
            THEN 'bad_areas'
        WHEN file_id IN (SELECT file_id FROM winners WHERE reported IS NULL) THEN 'bad_count'
        END AS reason
    FROM polls p),
county_rows AS (
    SELECT file_id, polled_at, c.*, coalesce(reported, 0) AS meters_out
    FROM judged JOIN counties c USING (origin) LEFT JOIN winners USING (file_id, county_id)
    WHERE reason IS NULL)"""

_POLL_INTERVAL_CTES = f"""
{_POLLS_CTES},
kept AS (
    SELECT * FROM county_rows QUALIFY file_id = max(file_id) OVER (PARTITION BY origin, polled_at)),
held AS (
    SELECT *, lead(polled_at) OVER polling AS next_at,
           coalesce(epoch(lead(polled_at) OVER polling - polled_at), 0) AS seconds,
           meters_out - lag(meters_out, 1, 0) OVER polling AS rise,
           count(*) FILTER (meters_out = 0) OVER polling AS calm_polls
    FROM kept WINDOW polling AS (PARTITION BY county_id ORDER BY polled_at))"""


def _escape_xml(sql_expr: str) -> str:
    return (
        f"replace(replace(replace({sql_expr}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')"
    )


OUTAGE_SUMMARY = f"""
WITH {_POLLS_CTES}
SELECT file_id, origin, polled_at, county_id, county, meters_out, meters_served FROM county_rows
UNION ALL
SELECT file_id, origin, polled_at, 'TOTAL', NULL, sum(meters_out)::BIGINT,
       sum(meters_served)::BIGINT
FROM county_rows GROUP BY file_id, origin, polled_at"""

OUTAGE_POLL_REJECTS = (
    f"WITH {_POLLS_CTES} SELECT * FROM judged WHERE reason IS NOT NULL"
)

FEED_HEALTH = f"""
WITH {_POLLS_CTES}
SELECT origin, polled_at::DATE AS poll_date, count(*) AS polls, count(reason) AS rejected_polls,
       max(polled_at) FILTER (reason IS NULL) AS last_accepted_at
FROM judged GROUP BY ALL"""

OUTAGE_XML_PUBLISH = f"""
WITH {_POLLS_CTES}
SELECT file_id, origin, polled_at,
       concat(
           '<?xml version=''1.0''?><outageSummary',
           ' xmlns:xsi=''http://www.w3.org/2001/XMLSchema-instance''',
           ' xmlns:xsd=''http://www.w3.org/2001/XMLSchema'' coopID=''',
           replace({_escape_xml("origin")}, '''', '&apos;'), '''><totals><nbrOut>', sum(meters_out),
           '</nbrOut><nbrServed>', sum(meters_served),
           '</nbrServed></totals><regions type=''County''>',
           string_agg(concat(
               '<region><id>', {_escape_xml("county_id")}, '</id><name>', {_escape_xml("county")},
               '</name><nbrOut>', meters_out, '</nbrOut><nbrServed>', meters_served,
               '</nbrServed></region>'), '' ORDER BY sort_no NULLS LAST, county_id),
           '</regions></outageSummary>') AS xml_text,
       row_number() OVER (PARTITION BY origin ORDER BY polled_at DESC, file_id DESC) = 1
           AS is_current
FROM county_rows GROUP BY file_id, origin, polled_at"""

OUTAGE_UNKNOWN_COUNTIES = f"""
WITH {_POLLS_CTES},
strangers AS (
    SELECT origin, county, count(DISTINCT file_id) AS polls, min(polled_at) AS first_seen,
           max(polled_at) AS last_seen
    FROM entries JOIN judged USING (file_id, origin) ANTI JOIN counties USING (origin, county)
    WHERE reason IS NULL AND county IS NOT NULL GROUP BY ALL)
SELECT *, (SELECT min(county_id) FROM counties c
           WHERE c.origin = s.origin AND trim(lower(c.county), ' ') = trim(lower(s.county), ' '))
          AS likely_county_id
FROM strangers s"""

OUTAGE_EPISODES = f"""
WITH {_POLL_INTERVAL_CTES}
SELECT county_id, min(polled_at) AS started_at, origin,
       CASE WHEN count(next_at) = count(*) THEN max(next_at) END AS restored_at, count(*) AS polls,
       max(meters_out) AS peak_out, first(polled_at ORDER BY meters_out DESC, polled_at) AS peak_at,
       sum(meters_out * seconds) / 3600 AS meter_hours
FROM held WHERE meters_out > 0 GROUP BY county_id, origin, calm_polls"""

OUTAGE_RELIABILITY = f"""
WITH {_POLL_INTERVAL_CTES},
months AS (
    SELECT origin, date_trunc('month', polled_at)::DATE AS outage_month,
           (sum(meters_served) // count(DISTINCT file_id))::BIGINT AS meters_served,
           sum(meters_out * seconds) / 60 AS meter_minutes,
           sum(greatest(rise, 0))::BIGINT AS interruptions
    FROM held GROUP BY ALL)
SELECT *, meter_minutes / nullif(meters_served, 0) AS saidi,
       interruptions / nullif(meters_served, 0) AS saifi,
       meter_minutes / nullif(interruptions, 0) AS caidi
FROM months"""

OUTAGE_WEATHER = f"""
WITH {_POLLS_CTES},
matched AS (
    SELECT c.*, CASE WHEN polled_at - measurement_time <= INTERVAL 6 HOUR THEN w END AS seen
    FROM county_rows c ASOF LEFT JOIN ({WEATHER_LOAD}) w
      ON w.station = c.station AND measurement_time <= polled_at)
SELECT file_id, county_id, polled_at, meters_out, station, seen.measurement_time AS observed_at,
       seen.temperature, seen.wind_speed, seen.gust_speed, seen.conditions
FROM matched WHERE meters_out > 0"""

OUTAGE_ALERTS = f"""
WITH {_POLLS_CTES}
SELECT file_id, county_id, origin, polled_at,
       if(meters_out * 20 >= meters_served, 'raised', 'cleared') AS alert, meters_out, meters_served
FROM county_rows
WHERE meters_served > 0 AND (meters_out * 20 >= meters_served OR meters_out * 100 < meters_served)
QUALIFY alert <> lag(alert, 1, 'cleared') OVER (PARTITION BY county_id ORDER BY polled_at, file_id)
"""

CURRENT_DOCUMENTS = f"""
SELECT origin, file_id, polled_at, xml_text FROM ({OUTAGE_XML_PUBLISH}) WHERE is_current"""
