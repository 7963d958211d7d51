"""DuckDB reference queries used to test the weather jobs and reports."""

_VALUE_COLUMNS = """temperature, dew_point, humidity, sea_level_pressure, visibility, wind_label,
    wind_speed, gust_speed, precipitation, weather_events, conditions, wind_direction"""

_LINES_CTES = r"""
split AS (
    SELECT * REPLACE (upper(station) AS station),
           string_split(left(regexp_replace(
               line, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'), -6), ',') AS f
    FROM (SELECT DISTINCT * FROM weather_lines) WHERE line LIKE '%:%' AND line LIKE '%,%'),
measured AS (
    SELECT *, list_transform(
        [f[2], f[3], if(f[4] = 'N/A', '0', f[4]), f[5], f[6], if(f[8] = 'Calm', '0', f[8]),
         if(f[9] = '-', '0', f[9]), if(f[10] = 'N/A', '0', f[10]), f[13]],
        lambda v: if(regexp_full_match(v, '-?\d+(\.\d+)?'), try_cast(v AS DOUBLE), NULL)) AS m,
        try_strptime(f[14], '%Y-%m-%d %H:%M:%S') AS measurement_time
    FROM split),
judged AS (
    SELECT *, CASE
        WHEN len(f) <> 14 THEN 'field_count'
        WHEN measurement_time::VARCHAR IS DISTINCT FROM f[14] OR length(f[14]) <> 19
            THEN 'bad_time'
        WHEN list_count(m) < 9 THEN 'bad_number' END AS reason
    FROM measured),
valid AS (
    SELECT fetch_id, line_no, page_date, station, measurement_time, m[1] AS temperature,
           m[2] AS dew_point, m[3] AS humidity, m[4] AS sea_level_pressure, m[5] AS visibility,
           f[7] AS wind_label, m[6] AS wind_speed, m[7] AS gust_speed, m[8] AS precipitation,
           f[11] AS weather_events, f[12] AS conditions, m[9] AS wind_direction, fetched_at
    FROM judged WHERE reason IS NULL)"""

_ARRIVAL_WINDOW = (
    "(PARTITION BY station, measurement_time ORDER BY fetched_at, fetch_id, line_no)"
)

VALID_WEATHER_LINES = f"WITH {_LINES_CTES} SELECT * FROM valid"

WEATHER_LOAD = f"""
SELECT station, measurement_time, {_VALUE_COLUMNS}, fetched_at
FROM ({VALID_WEATHER_LINES}) QUALIFY row_number() OVER {_ARRIVAL_WINDOW} = 1"""

WEATHER_LOAD_AUDIT = f"""
SELECT fetch_id, line_no, station, measurement_time, temperature,
       if(row_number() OVER {_ARRIVAL_WINDOW} = 1, 'Adding', 'Exists') AS outcome,
       ({_VALUE_COLUMNS}) <> first_value(({_VALUE_COLUMNS})) OVER {_ARRIVAL_WINDOW} AS differs
FROM ({VALID_WEATHER_LINES})"""

WEATHER_REJECTS = f"""
WITH {_LINES_CTES}
SELECT fetch_id, line_no, station, page_date, line, reason,
       CASE WHEN reason = 'bad_number' THEN
           ['temperature', 'dew_point', 'humidity', 'sea_level_pressure', 'visibility',
            'wind_speed', 'gust_speed', 'precipitation', 'wind_direction'][list_position(m, NULL)]
       END AS bad_field
FROM judged WHERE reason IS NOT NULL"""


def _build_watermark_sql(run_sql: str) -> str:
    """Build SQL that adds each observation's watermark: its station's latest timestamp in prior runs."""
    return f"""
    WITH seen AS (
        SELECT station, measurement_time, temperature AS temp_f, fetched_at, {run_sql} AS run
        FROM ({WEATHER_LOAD})),
    runs AS (SELECT station, run, max(measurement_time) AS newest FROM seen GROUP BY ALL),
    marks AS (
        SELECT r.station, r.run, max(e.newest) AS mark
        FROM runs r JOIN runs e ON e.station = r.station AND e.run < r.run GROUP BY ALL)
    SELECT * FROM seen LEFT JOIN marks USING (station, run)"""


def _build_replication_sql(*run_dates: str) -> str:
    """Build SQL for the observations replicated by a run at the start of each date, plus a final run."""
    run_no_sql = " + ".join(
        ["1", *(f"(fetched_at >= DATE '{run_date}')::INT" for run_date in run_dates)]
    )
    return f"""
    SELECT station, measurement_time, temp_f, fetched_at, run AS run_no
    FROM ({_build_watermark_sql(run_no_sql)}) WHERE mark IS NULL OR measurement_time > mark"""


TEMPERATURE_REPLICATE = f"""
SELECT * EXCLUDE (fetched_at) FROM ({_build_replication_sql("2016-01-01", "2016-07-01", "2016-12-01")})"""

TEMPERATURES_BY_DELIVERY = f"""
SELECT * EXCLUDE (run_no)
FROM ({_build_replication_sql("2015-07-01", "2016-01-01", "2016-07-01", "2016-12-01")})"""

TEMPERATURE_REPLICA_GAPS = f"""
SELECT station, measurement_time, temp_f, run AS fetched_on, mark
FROM ({_build_watermark_sql("fetched_at::DATE")}) WHERE measurement_time < mark"""

WEATHER_BACKFILL_PLAN = f"""
WITH tried AS (SELECT DISTINCT upper(station) AS station, page_date, 1 AS n FROM weather_lines),
expected AS (
    SELECT station, unnest(generate_series(
        (SELECT min(page_date) FROM tried), (SELECT max(page_date) FROM tried),
        INTERVAL 1 DAY))::DATE AS page_date
    FROM (SELECT DISTINCT station FROM tried)),
uncovered AS (
    SELECT *, page_date - (row_number() OVER (PARTITION BY station ORDER BY page_date))::INT AS run
    FROM expected ANTI JOIN ({VALID_WEATHER_LINES}) v USING (station, page_date))
SELECT station, min(page_date) AS first_day, max(page_date) AS last_day,
       count(*)::INT AS missing_days, count(n)::INT AS tried_days,
       station || strftime(first_day, '/%Y/%-m/%-d') AS first_path
FROM uncovered LEFT JOIN tried USING (station, page_date) GROUP BY station, run"""

WEATHER_DAILY_SUMMARY = f"""
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY station, measurement_time::DATE, conditions) AS seen
    FROM ({WEATHER_LOAD}))
SELECT station, measurement_time::DATE AS obs_date, count(*) AS observations,
       min(temperature) FILTER (temperature > -9999) AS min_temp,
       max(temperature) FILTER (temperature > -9999) AS max_temp,
       (min_temp + max_temp) / 2 AS mean_temp,
       CASE WHEN mean_temp IS NOT NULL THEN greatest(65 - mean_temp, 0) END AS heating_dd,
       CASE WHEN mean_temp IS NOT NULL THEN greatest(mean_temp - 65, 0) END AS cooling_dd,
       sum(precipitation) FILTER (precipitation > -9999) AS precipitation,
       greatest(max(wind_speed) FILTER (wind_speed > -9999),
                max(gust_speed) FILTER (gust_speed > -9999)) AS peak_wind,
       first(conditions ORDER BY seen DESC, conditions) AS main_conditions
FROM counted GROUP BY station, obs_date"""

WEATHER_HOURLY_SERIES = f"""
WITH known AS (
    SELECT station, measurement_time AS t, temperature
    FROM ({WEATHER_LOAD}) WHERE temperature > -9999),
hours AS (
    SELECT station,
           unnest(generate_series(date_trunc('hour', min(t)), max(t), INTERVAL 1 HOUR)) AS hour_at
    FROM known GROUP BY station)
SELECT h.station, hour_at,
       CASE WHEN a.t = hour_at THEN a.temperature
            WHEN b.t - a.t <= INTERVAL 6 HOUR THEN a.temperature + (b.temperature - a.temperature)
                * (epoch(hour_at - a.t) / epoch(b.t - a.t)) END AS temp_f,
       CASE WHEN a.t = hour_at THEN 'observed'
            WHEN b.t - a.t <= INTERVAL 6 HOUR THEN 'interpolated' ELSE 'missing' END AS basis
FROM hours h
ASOF JOIN known a ON a.station = h.station AND a.t <= hour_at
ASOF JOIN known b ON b.station = h.station AND b.t >= hour_at"""

WEATHER_FREEZE_SPELLS = f"""
WITH known AS (
    SELECT station, measurement_time AS t, temperature,
           lag(t) OVER (PARTITION BY station ORDER BY t) AS t_before
    FROM ({WEATHER_LOAD}) WHERE temperature > -9999),
numbered AS (
    SELECT *, count(*) FILTER (temperature > 32 OR t - t_before > INTERVAL 6 HOUR)
              OVER (PARTITION BY station ORDER BY t) AS breaks
    FROM known)
SELECT station, min(t) AS started_at, max(t) AS ended_at, count(*) AS observations,
       min(temperature) AS min_temp
FROM numbered WHERE temperature <= 32 GROUP BY station, breaks"""

WEATHER_RUN_LOG = f"""
WITH offered AS (
    SELECT * FROM (SELECT *, unnest([0, 1, 2]) AS run_no FROM ({VALID_WEATHER_LINES}))
    WHERE CASE run_no WHEN 0 THEN fetched_at < DATE '2016-12-01'
                      WHEN 1 THEN page_date BETWEEN DATE '2016-11-01' AND DATE '2016-12-14'
                      ELSE true END)
SELECT run_no, fetch_id, line_no, station, measurement_time, temperature,
       if(row_number() OVER turns = 1, 'Adding', 'Exists') AS outcome,
       first_value(temperature) OVER turns AS stored_temperature,
       first_value(run_no) OVER turns AS stored_by_run
FROM offered
WINDOW turns AS (
    PARTITION BY station, measurement_time ORDER BY run_no, fetched_at, fetch_id, line_no)
QUALIFY run_no > 0"""
