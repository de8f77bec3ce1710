"""DuckDB reference queries that compute the weather jobs' expected output from the input tables."""

from freshet.plans.sql import (
    day,
    containing_states_query,
    distance_km_expr,
    parse_timestamp_expr,
)

_PARSED_POLLS = """
WITH answers AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload END AS body FROM weather_polls
), measured AS (
    SELECT *,
        try_cast(json_extract(body, '$.main.temp')::VARCHAR AS DOUBLE) AS temperature,
        try_cast(json_extract(body, '$.main.humidity')::VARCHAR AS DOUBLE) AS humidity,
        coalesce(try_cast(json_extract(body, '$.rain.1h')::VARCHAR AS DOUBLE), 0) AS precipitation
    FROM answers
)
SELECT *, CASE
    WHEN api_name IS NULL THEN 'no_name'
    WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
    WHEN body IS NULL THEN 'malformed'
    WHEN temperature IS NULL OR humidity IS NULL THEN 'no_measures'
    ELSE 'good' END AS status
FROM measured
"""

SNAPSHOT = f"""
SELECT split_part(api_name, ',', 1) AS city, fetched_at AS obs_time,
    temperature, humidity, precipitation
FROM ({_PARSED_POLLS}) WHERE status = 'good'
QUALIFY row_number() OVER (PARTITION BY city ORDER BY fetched_at DESC, poll_id DESC) = 1
"""

POLL_LOG = f"""
SELECT DISTINCT poll_id, state_name AS city, date_trunc('second', fetched_at) AS obs_time,
    temperature, humidity, precipitation
FROM ({_PARSED_POLLS}) JOIN states ON api_name = capital || ',NG'
WHERE monitored AND status = 'good'
"""

POLL_OUTCOMES = f"""
SELECT fetched_at::DATE AS fetch_date,
    if(status = 'good' AND state_name IS NULL, 'unmonitored', status) AS status,
    count(DISTINCT poll_id) AS poll_count, count(*) AS delivery_count
FROM ({_PARSED_POLLS}) LEFT JOIN states ON api_name = capital || ',NG' AND monitored
GROUP BY 1, 2
"""


def _nearest_grid_line_query(axis: str, coord_col: str) -> str:
    return f"""(SELECT line FROM (SELECT DISTINCT {axis} AS line FROM weather_grid)
        ORDER BY abs(line - {coord_col}), line DESC LIMIT 1)"""


GRID_SERIES = f"""
WITH grid AS (SELECT DISTINCT * FROM weather_grid),
nodes AS (
    SELECT state_name AS city, {_nearest_grid_line_query("latitude", "capital_lat")} AS latitude,
        {_nearest_grid_line_query("longitude", "capital_lon")} AS longitude
    FROM states WHERE monitored
), instant AS (
    SELECT valid_time, latitude, longitude, t2m - 273.15 AS t, d2m - 273.15 AS d,
        100 * pow(10, 7.5 * d / (237.3 + d)) / pow(10, 7.5 * t / (237.3 + t)) AS percent
    FROM grid WHERE step_type = 'instant'
), accum AS (SELECT valid_time, latitude, longitude, tp FROM grid WHERE step_type = 'accum')
SELECT city, valid_time AS obs_time, t AS temperature,
    if(percent > 100, 100, percent) AS humidity, 1000 * tp AS precipitation
FROM nodes JOIN instant USING (latitude, longitude)
LEFT JOIN accum USING (valid_time, latitude, longitude)
"""

PLACE_GRID_NODES = f"""
WITH places AS (
    SELECT place_id, {_nearest_grid_line_query("latitude", "g.latitude")} AS node_lat,
        {_nearest_grid_line_query("longitude", "g.longitude")} AS node_lon
    FROM gazetteer g WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), climate AS (
    SELECT latitude AS node_lat, longitude AS node_lon,
        avg(t2m - 273.15) FILTER (step_type = 'instant') AS mean_temperature,
        avg(1000 * tp) FILTER (step_type = 'accum') AS mean_precipitation
    FROM (SELECT DISTINCT * FROM weather_grid) GROUP BY ALL
)
SELECT * FROM places LEFT JOIN climate USING (node_lat, node_lon)
"""

STATE_RAINFALL = f"""
SELECT state_name, valid_time::DATE AS obs_date, count(DISTINCT (x, y)) AS node_count,
    count(*) AS value_count, avg(1000 * tp) AS avg_precipitation,
    max(1000 * tp) AS max_precipitation
FROM (SELECT DISTINCT * FROM weather_grid WHERE step_type = 'accum' AND tp IS NOT NULL)
JOIN ({containing_states_query("weather_grid", "longitude", "latitude")}) ON x = longitude AND y = latitude
GROUP BY ALL
"""

_STATION_DAYS = """
SELECT * FROM (SELECT station_id, unnest(daily, recursive := true) FROM stations)
WHERE year(obs_date) BETWEEN 2014 AND 2023
"""

NEAREST_STATIONS_BY_STATE = f"""
WITH pairs AS (
    SELECT state_name, station_id,
        {distance_km_expr("capital_lat", "capital_lon", "latitude", "longitude")} AS distance_km
    FROM states, stations WHERE monitored
), days AS (SELECT station_id, count(*) AS n FROM ({_STATION_DAYS}) GROUP BY ALL)
SELECT state_name,
    row_number() OVER (PARTITION BY state_name ORDER BY distance_km, station_id)::INT AS position,
    station_id, distance_km, coalesce(n, 0)::INT AS day_count
FROM pairs LEFT JOIN days USING (station_id) WHERE distance_km <= 50
QUALIFY position <= 10
"""

STATE_STATIONS = f"""
WITH RECURSIVE near AS MATERIALIZED ({NEAREST_STATIONS_BY_STATE}),
turns AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY list_pos) AS turn, state_name,
        list(station_id ORDER BY position) FILTER (day_count > 0) AS wishes
    FROM states LEFT JOIN near USING (state_name) WHERE monitored GROUP BY state_name, list_pos
), picks(turn, state_name, station_id, taken_before) AS (
    SELECT 0::BIGINT, NULL::VARCHAR, NULL::VARCHAR, []::VARCHAR[]
    UNION ALL
    SELECT t.turn, t.state_name,
        list_filter(wishes, lambda w: NOT list_contains(taken_before || [p.station_id], w))[1],
        taken_before || [p.station_id]
    FROM picks p JOIN turns t ON t.turn = p.turn + 1
)
SELECT state_name, station_id, position, distance_km
FROM picks LEFT JOIN near USING (state_name, station_id) WHERE turn > 0
"""

STATION_HISTORY = f"""
SELECT state_name AS city, station_id, obs_date,
    tavg AS temperature, rhum AS humidity, prcp AS precipitation
FROM ({STATE_STATIONS}) JOIN ({_STATION_DAYS}) USING (station_id)
"""

PLACE_STATIONS = f"""
WITH nearest AS (
    SELECT place_id, station_id,
        {distance_km_expr("g.latitude", "g.longitude", "s.latitude", "s.longitude")} AS distance_km
    FROM gazetteer g, stations s
    WHERE distance_km <= 50 AND station_id IN (SELECT station_id FROM ({_STATION_DAYS}))
    QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY distance_km, station_id) = 1
)
SELECT place_id, station_id, distance_km FROM gazetteer LEFT JOIN nearest USING (place_id)
"""

OBSERVATIONS = f"""
SELECT 'snapshot' AS source, *, NULL::VARCHAR AS station_id FROM ({SNAPSHOT})
UNION ALL SELECT 'realtime', * EXCLUDE (poll_id), NULL FROM ({POLL_LOG})
UNION ALL SELECT 'grid', *, NULL FROM ({GRID_SERIES})
UNION ALL
SELECT 'station', city, obs_date::TIMESTAMP, temperature, humidity, precipitation, station_id
FROM ({STATION_HISTORY})
"""

READINGS_WITH_DATE = f"SELECT *, {day('obs_time')} AS obs_date FROM weather"

READINGS_WITH_PLACE = f"""
SELECT r.*, coalesce(state_name, city) AS place
FROM ({READINGS_WITH_DATE}) r LEFT JOIN states ON monitored AND capital = city
WHERE city IS NOT NULL AND obs_date IS NOT NULL
"""

DAILY_WEATHER = f"""
SELECT place, obs_date, count(*) AS reading_count, avg(temperature) AS temperature,
    avg(humidity) AS humidity, avg(precipitation) AS precipitation
FROM ({READINGS_WITH_PLACE}) GROUP BY ALL
"""

GRID_BIAS = f"""
WITH modelled AS (
    SELECT city AS state_name, obs_time::DATE AS obs_date, measure, avg(amount) AS grid
    FROM ({GRID_SERIES}) UNPIVOT (amount FOR measure IN (temperature, humidity, precipitation))
    GROUP BY ALL
), seen AS (
    SELECT place AS state_name, obs_date, measure, observed
    FROM ({DAILY_WEATHER}) UNPIVOT (observed FOR measure IN (temperature, humidity, precipitation))
), expected AS (
    SELECT state_name, unnest(['temperature', 'humidity', 'precipitation']) AS measure
    FROM states WHERE monitored
)
SELECT state_name, measure, count(grid) AS day_count, avg(grid) AS grid_mean,
    avg(observed) AS observed_mean, sqrt(avg((grid - observed) ** 2)) AS rmse
FROM expected LEFT JOIN (modelled JOIN seen USING (state_name, obs_date, measure))
    USING (state_name, measure)
GROUP BY ALL
"""

FIRST_READINGS = f"""
SELECT city, observed_at, obs_id, temperature, humidity, precipitation,
    count(*) OVER (PARTITION BY city, observed_at) AS copy_count
FROM (SELECT *, {parse_timestamp_expr("obs_time")} AS observed_at FROM weather) WHERE observed_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city, observed_at ORDER BY obs_id) = 1
"""


def min_max_scale(value: str) -> str:
    """Return a SQL expression that min-max scales ``value`` to [0, 1] over all rows."""
    min_expr = f"min({value}) OVER ()"
    max_expr = f"max({value}) OVER ()"
    return f"coalesce(({value} - {min_expr}) / nullif({max_expr} - {min_expr}, 0), 0)"


IMPUTED_SCALED_MEASURES = f"""
    {min_max_scale("coalesce(temperature, 25)")} AS temperature,
    {min_max_scale("coalesce(humidity, 80)")} AS humidity,
    {min_max_scale("coalesce(precipitation, 0)")} AS precipitation
"""

SCALED_READINGS = f"""
SELECT obs_id, {IMPUTED_SCALED_MEASURES},
    (3 - list_count([w.temperature, w.humidity, w.precipitation]))::INT AS filled_count
FROM weather w
"""

_WINDOW_STARTS = f"""
SELECT city,
    unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 7 DAY))::DATE AS window_start_date
FROM ({READINGS_WITH_DATE}) WHERE city IS NOT NULL GROUP BY city
"""

WINDOW_FEATURES = f"""
WITH members AS (
    SELECT w.*, temperature, humidity, precipitation, obs_date < window_start_date + 7 AS in_week
    FROM ({_WINDOW_STARTS}) w JOIN ({READINGS_WITH_DATE}) r
        ON w.city = r.city AND obs_date >= window_start_date AND obs_date < window_start_date + 30
)
SELECT city, window_start_date,
    avg(coalesce(precipitation, 0)) FILTER (in_week) AS avg_precipitation_7d,
    avg(coalesce(temperature, 0)) FILTER (in_week) AS avg_temperature_7d,
    trunc(avg(coalesce(humidity, 0)) FILTER (in_week))::INT AS avg_humidity_7d,
    avg(coalesce(precipitation, 0)) AS avg_precipitation_30d,
    DATE '2025-07-01' AS feature_date
FROM members GROUP BY city, window_start_date HAVING bool_or(in_week)
"""

COLLECTED_WINDOW_FEATURES = f"""
WITH weather AS MATERIALIZED (
    SELECT * REPLACE (obs_time::VARCHAR AS obs_time) FROM ({OBSERVATIONS})
)
SELECT * FROM ({WINDOW_FEATURES})
"""

REFRESHED_WINDOW_FEATURES = f"""
SELECT * REPLACE (
    if(window_start_date >= DATE '2021-12-03', feature_date, DATE '2022-01-01') AS feature_date)
FROM ({WINDOW_FEATURES})
"""

CITY_MEANS = f"""
SELECT lower(city) AS city, count(*) AS window_count, avg(COLUMNS('^avg_'))
FROM ({WINDOW_FEATURES}) GROUP BY 1
"""

WINDOW_RECONCILIATION = f"""
WITH readings AS (
    SELECT city, count(*) AS reading_count, count(*) - count(obs_date) AS unreadable_count
    FROM ({READINGS_WITH_DATE}) GROUP BY city
)
SELECT city, reading_count, unreadable_count, count(window_start_date) AS window_count,
    min(window_start_date) AS first_window, max(window_start_date) AS last_window
FROM readings LEFT JOIN ({WINDOW_FEATURES}) USING (city) GROUP BY ALL
"""

WINDOW_GAPS = f"""
WITH next_readings AS (
    SELECT w.city, window_start_date, min(obs_date) AS resumed_on
    FROM ({_WINDOW_STARTS}) w JOIN ({READINGS_WITH_DATE}) r
        ON w.city = r.city AND obs_date >= window_start_date
    GROUP BY ALL
)
SELECT city, min(window_start_date) AS gap_start, count(*)::INT AS window_count, resumed_on
FROM next_readings WHERE resumed_on >= window_start_date + 7 GROUP BY ALL
"""

MISSING_VALUES = f"""
SELECT 'city' AS column_name, count(*) AS row_count, count(*) - count(city) AS null_count,
    0::BIGINT AS invalid_count FROM weather
UNION ALL SELECT 'obs_time', count(*), count(*) - count(obs_time), count(obs_time) - count(obs_date)
    FROM ({READINGS_WITH_DATE})
UNION ALL SELECT 'temperature', count(*), count(*) - count(temperature), 0 FROM weather
UNION ALL SELECT 'humidity', count(*), count(*) - count(humidity), 0 FROM weather
UNION ALL SELECT 'precipitation', count(*), count(*) - count(precipitation), 0 FROM weather
"""
