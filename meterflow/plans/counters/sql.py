"""Reference DuckDB SQL that produces the expected firewall counter results for tests."""

_LINES_CTES = r"""
listings AS (
    SELECT file_id, origin, modified_at AS captured_at, string_split(body, chr(10)) AS all_lines
    FROM landed_files WHERE feed = 'counters'),
lines AS (
    SELECT *, regexp_extract_all(line, '[^\t-\r ]+') AS t,
           starts_with(line, 'Chain FORWARD') AS is_header
    FROM (SELECT file_id, origin, captured_at, unnest(all_lines) AS line,
                 generate_subscripts(all_lines, 1) AS place
          FROM listings))"""

COUNTER_PAIR_ROWS = f"""
WITH {_LINES_CTES}
SELECT file_id, origin, captured_at, t[8] AS source_ip, t[9] AS destination_ip,
       t[1]::BIGINT AS packet_count, t[2]::BIGINT AS byte_count
FROM lines
WHERE NOT is_header AND contains(line, 'ACCEPT') AND len(t) >= 9
  AND regexp_full_match(t[1] || ' ' || t[2], '[0-9]{{1,18}} [0-9]{{1,18}}')
QUALIFY place = max(place) OVER (PARTITION BY file_id, t[8], t[9])"""

COUNTER_RULE_REJECTS = f"""
WITH {_LINES_CTES}
SELECT file_id, origin, captured_at, place::INT AS line_no, line,
       if(len(t) < 9, 'cut_off', 'bad_counter') AS reason
FROM lines
WHERE NOT is_header AND contains(line, 'ACCEPT')
  AND (len(t) < 9 OR NOT regexp_full_match(t[1] || ' ' || t[2], '[0-9]{{1,18}} [0-9]{{1,18}}'))"""

COUNTER_LOG_LINES = f"""
WITH {_LINES_CTES},
headers AS (
    SELECT file_id, t[5]::BIGINT AS packets, t[7]::BIGINT AS bytes FROM lines
    WHERE is_header AND regexp_full_match(t[5] || ' ' || t[7], '[0-9]{{1,18}} [0-9]{{1,18}}')
    QUALIFY place = max(place) OVER (PARTITION BY file_id)),
cells AS (
    SELECT file_id, count(*) AS n, string_agg(
        concat_ws(',', source_ip, destination_ip, packet_count, byte_count), ','
        ORDER BY source_ip || ',' || destination_ip, source_ip) AS text
    FROM ({COUNTER_PAIR_ROWS}) GROUP BY file_id)
SELECT file_id, origin, captured_at, coalesce(packets, 0) AS chain_packets,
       coalesce(bytes, 0) AS chain_bytes, coalesce(n, 0)::INT AS pairs,
       concat_ws(',', strftime(captured_at, '%Y/%m/%d %-H:%-M'), chain_packets, chain_bytes, text)
           AS line
FROM listings LEFT JOIN headers USING (file_id) LEFT JOIN cells USING (file_id)"""

COUNTER_DELTAS = f"""
WITH steps AS (
    SELECT *, lag(captured_at) OVER pair AS previous_at,
           packet_count - lag(packet_count) OVER pair AS packets,
           byte_count - lag(byte_count) OVER pair AS bytes
    FROM ({COUNTER_PAIR_ROWS})
    WINDOW pair AS (PARTITION BY origin, source_ip, destination_ip ORDER BY captured_at, file_id))
SELECT file_id, source_ip, destination_ip, origin, captured_at, previous_at,
       if(least(packets, bytes) < 0, packet_count, packets) AS packet_delta,
       if(least(packets, bytes) < 0, byte_count, bytes) AS byte_delta,
       least(packets, bytes) < 0 AS was_reset,
       byte_delta / nullif(epoch(captured_at - previous_at), 0) AS bytes_per_second
FROM steps WHERE previous_at IS NOT NULL"""

COUNTER_TOP_TALKERS = f"""
WITH sources AS (
    SELECT origin, captured_at::DATE AS traffic_date, source_ip,
           sum(byte_delta)::BIGINT AS total_bytes, count(DISTINCT destination_ip) AS destinations
    FROM ({COUNTER_DELTAS}) WHERE byte_delta > 0 GROUP BY ALL)
SELECT origin, traffic_date,
       (row_number() OVER (PARTITION BY origin, traffic_date
                           ORDER BY total_bytes DESC, source_ip))::INT AS rank_no,
       source_ip, total_bytes, destinations,
       total_bytes / sum(total_bytes) OVER (PARTITION BY origin, traffic_date) AS byte_share
FROM sources QUALIFY rank_no <= 5"""

HEAVY_SOURCES = f"""
SELECT source_ip, sum(byte_delta)::BIGINT AS estimated_bytes,
       (sum(sum(byte_delta)) OVER ())::BIGINT AS all_bytes
FROM ({COUNTER_DELTAS}) GROUP BY source_ip
QUALIFY all_bytes > 0 AND sum(byte_delta) * 100 >= all_bytes"""

HOURLY_TRAFFIC = f"""
SELECT origin, date_trunc('hour', captured_at) AS hour_at,
       sum(packet_delta)::BIGINT AS total_packets, sum(byte_delta)::BIGINT AS total_bytes,
       count(*) AS deltas, count(*) FILTER (was_reset) AS resets
FROM ({COUNTER_DELTAS}) GROUP BY ALL"""
