"""DuckDB reference queries that compute the flood jobs' expected output from the input tables."""

from freshet.plans.imagery.sql import COVERING_SCENES
from freshet.plans.sql import day, containing_states_query, parse_timestamp_expr
from freshet.plans.weather.sql import (
    DAILY_WEATHER,
    READINGS_WITH_DATE,
    READINGS_WITH_PLACE,
)

PLACE_STATES = f"""
SELECT place_id, state_name, (count(state_name) OVER (PARTITION BY place_id))::INT AS match_count
FROM gazetteer LEFT JOIN ({containing_states_query("gazetteer", "longitude", "latitude")})
    ON x = longitude AND y = latitude
"""

ADMIN_CODE_AUDIT = f"""
WITH held AS (
    SELECT place_id, list(state_name) AS holders, max(match_count) AS n
    FROM ({PLACE_STATES}) GROUP BY place_id
), places AS (
    SELECT admin1_code, state_name, n, latitude + longitude IS NULL AS unplaced,
        coalesce(list_contains(holders, state_name), false) AS agrees
    FROM gazetteer JOIN held USING (place_id) LEFT JOIN states USING (admin1_code)
)
SELECT admin1_code, state_name, count(*) AS place_count,
    count(*) FILTER (unplaced) AS no_coordinates, count(*) FILTER (agrees) AS agree_count,
    count(*) FILTER (n > 0 AND NOT agrees) AS elsewhere_count,
    count(*) FILTER (n = 0 AND NOT unplaced) AS outside_count
FROM places GROUP BY ALL
"""

GEOCODED_ARCHIVE = rf"""
SELECT archive_id, {day("began")} AS event_date, country,
    coalesce(state_name, 'Unknown') AS location,
    coalesce(array_to_string(list_transform(regexp_extract_all(severity, '\pL+|\PL+'),
        lambda run: upper(run[1]) || lower(run[2:])), ''), 'Unknown') AS severity,
    lon, lat
FROM flood_archive LEFT JOIN ({containing_states_query("flood_archive", "lon", "lat")})
    ON x = lon AND y = lat
WHERE country ILIKE '%nigeria%'
"""

ALL_STATE_FLOODS = f"""
SELECT * EXCLUDE (lon, lat) FROM ({GEOCODED_ARCHIVE}) WHERE lon IS NOT NULL AND lat IS NOT NULL
"""

_IS_MONITORED = "location IN (SELECT state_name FROM states WHERE monitored)"

CLEANED_FLOODS = (
    f"SELECT * FROM ({ALL_STATE_FLOODS}) WHERE location = 'Unknown' OR {_IS_MONITORED}"
)

ARCHIVE_FLOODS = f"""
SELECT * REPLACE (
    CASE severity WHEN '1.0' THEN 'Low' WHEN '1.5' THEN 'Medium' WHEN '2.0' THEN 'High'
    ELSE severity END AS severity)
FROM ({ALL_STATE_FLOODS}) WHERE {_IS_MONITORED}
"""

ARCHIVE_FILTER_COUNTS = f"""
SELECT * FROM (SELECT count(*) AS all_records FROM flood_archive), (
    SELECT count(DISTINCT archive_id) AS country_records,
        count(DISTINCT archive_id) FILTER (lon + lat IS NOT NULL) AS with_coordinates,
        count(DISTINCT archive_id) FILTER (location != 'Unknown') AS in_a_state
    FROM ({GEOCODED_ARCHIVE})
), (
    SELECT count(*) AS kept_rows, coalesce(bool_or(year(event_date) = 2012), false) AS has_2012
    FROM ({ARCHIVE_FLOODS})
)
"""

_PARSED_REPORTS = f"""
SELECT DISTINCT report_id, replace(location_id, 'g-', '') AS named_place,
    {parse_timestamp_expr("start_time")} AS started, {parse_timestamp_expr("end_time")} AS ended
FROM flood_reports
"""

GEOCODED_REPORTS = f"""
WITH places AS (
    SELECT place_id, s.state_name AS by_code, min(held.state_name) AS by_border
    FROM gazetteer g JOIN ({PLACE_STATES}) held USING (place_id)
    LEFT JOIN states s ON monitored AND s.admin1_code = g.admin1_code
    GROUP BY ALL
)
SELECT report_id, place_id, coalesce(by_code, by_border, 'Unknown') AS location,
    CASE WHEN by_code IS NOT NULL THEN 'code' WHEN by_border IS NOT NULL THEN 'border'
    ELSE 'none' END AS method,
    started::DATE AS event_date,
    floor((epoch_us(ended) - epoch_us(started)) / 86400e6)::INT AS duration_days
FROM ({_PARSED_REPORTS}) LEFT JOIN places ON named_place = place_id
"""

REPORT_FLOODS = f"""
SELECT report_id, event_date, location,
    CASE WHEN duration_days IS NULL THEN 'Unknown' WHEN duration_days > 5 THEN 'High'
    ELSE 'Moderate' END AS severity,
    'Nigeria' AS country
FROM ({GEOCODED_REPORTS}) WHERE year(event_date) BETWEEN 2014 AND 2023 AND {_IS_MONITORED}
"""

REPORT_FILTER_COUNTS = f"""
SELECT * FROM (SELECT count(*) AS raw_rows FROM flood_reports), (
    SELECT count(*) AS reports, count(*) - count(event_date) AS bad_start,
        count(*) FILTER (timely) AS in_years,
        count(*) FILTER (timely AND place_id IS NULL) AS no_place,
        count(*) FILTER (timely AND method != 'code') AS unmapped
    FROM (SELECT *, year(event_date) BETWEEN 2014 AND 2023 AS timely FROM ({GEOCODED_REPORTS}))
), (
    SELECT count(*) AS kept, count(*) FILTER (severity = 'High') AS high_count,
        count(*) FILTER (severity = 'Moderate') AS moderate_count,
        count(*) FILTER (severity = 'Unknown') AS unknown_count,
        min(event_date) AS first_date, max(event_date) AS last_date
    FROM ({REPORT_FLOODS})
)
"""

EPISODES = f"""
WITH spans AS (
    SELECT named_place AS place_id, started, greatest(started, ended) AS ended
    FROM ({_PARSED_REPORTS}) WHERE named_place IS NOT NULL AND started IS NOT NULL
), openings AS (
    SELECT DISTINCT place_id, started AS episode_start FROM spans s
    WHERE NOT EXISTS (SELECT 1 FROM spans earlier WHERE earlier.place_id = s.place_id
        AND earlier.started < s.started AND earlier.ended >= s.started)
)
SELECT s.place_id, episode_start, max(ended) AS episode_end, count(*) AS report_count,
    if(episode_end >= episode_start + INTERVAL 144 HOUR, 'High', 'Moderate') AS severity
FROM spans s ASOF JOIN openings o ON s.place_id = o.place_id AND started >= episode_start
GROUP BY 1, 2
"""

EVENT_CANDIDATES = f"""
SELECT event_date, location, country,
    CASE WHEN severity IN ('Low', 'Medium', 'High') THEN severity
    WHEN severity = 'Moderate' THEN 'Medium' ELSE 'Unknown' END AS severity,
    if(archive_id IS NULL, 'reports', 'archive') AS source,
    coalesce(archive_id, report_id) AS source_id
FROM (({ARCHIVE_FLOODS}) UNION ALL BY NAME ({REPORT_FLOODS}))
"""

DEDUPLICATED_EVENTS = f"""
SELECT * FROM ({EVENT_CANDIDATES})
QUALIFY row_number() OVER (PARTITION BY event_date, location ORDER BY source, source_id) = 1
"""

EVENTS = f"SELECT event_date, location, country, severity FROM ({DEDUPLICATED_EVENTS})"

EVENT_COUNTS = f"""
WITH floods AS ({EVENTS})
SELECT 'year' AS dimension, strftime(event_date, '%Y') AS label, count(*) AS event_count,
    row_number() OVER (ORDER BY label)::INT AS position
FROM floods WHERE event_date IS NOT NULL GROUP BY label
UNION ALL
SELECT 'location', location, count(*), row_number() OVER (ORDER BY count(*) DESC, location)::INT
FROM floods GROUP BY location
UNION ALL
SELECT 'severity', severity, count(*), row_number() OVER (ORDER BY count(*) DESC, severity)::INT
FROM floods GROUP BY severity
"""

CATALOGUE_MATCHES = f"""
WITH floods AS ({EVENT_CANDIDATES})
SELECT a.source_id AS archive_id, a.location, a.event_date, r.source_id AS report_id,
    (r.event_date - a.event_date)::INT AS gap_days, a.severity = r.severity AS same_severity
FROM floods a LEFT JOIN floods r ON r.source = 'reports' AND r.location = a.location
WHERE a.source = 'archive' AND year(a.event_date) BETWEEN 2014 AND 2023
QUALIFY row_number() OVER (
    PARTITION BY archive_id, a.location ORDER BY abs(gap_days), gap_days, report_id) = 1
"""

EVENT_WEATHER = f"""
SELECT event_date, location, severity, coalesce(reading_count, 0) AS reading_count,
    coalesce(temperature, 25) AS temperature, coalesce(humidity, 80) AS humidity,
    coalesce(precipitation, 0) AS precipitation
FROM ({EVENTS}) LEFT JOIN ({DAILY_WEATHER}) ON place = location AND obs_date = event_date
WHERE event_date >= '2014-01-01'
"""

ANTECEDENT_RAIN = f"""
SELECT event_date, location, severity,
    count(precipitation) FILTER (obs_date >= event_date - 7) AS readings_7d,
    avg(precipitation) FILTER (obs_date >= event_date - 7) AS avg_precipitation_7d,
    count(precipitation) AS readings_30d, avg(precipitation) AS avg_precipitation_30d,
    max(precipitation) AS max_precipitation_30d
FROM ({EVENTS}) LEFT JOIN ({READINGS_WITH_PLACE})
    ON place = location AND obs_date BETWEEN event_date - 30 AND event_date - 1
WHERE event_date IS NOT NULL GROUP BY ALL
"""

EVENT_IMAGERY = f"""
SELECT event_date, location, count(image_id) AS scene_count,
    first(image_id ORDER BY time_start, image_id) AS first_image_id,
    (min(time_start) - epoch_ms(event_date)) / 3600000 AS delay_hours
FROM ({EVENTS}) LEFT JOIN ({COVERING_SCENES})
    ON state_name = location AND taken >= event_date AND taken < event_date + 7
WHERE event_date IS NOT NULL GROUP BY 1, 2
"""

STATE_MONTHS = f"""
WITH facts AS (
    SELECT location AS state_name, event_date AS dated, severity FROM ({EVENTS})
    UNION ALL BY NAME
    SELECT place AS state_name, obs_date AS dated, obs_id, precipitation FROM ({READINGS_WITH_PLACE})
    UNION ALL BY NAME
    SELECT state_name, taken::DATE AS dated, image_id FROM ({COVERING_SCENES})
    UNION ALL BY NAME
    SELECT state_name,
        unnest(range(DATE '2014-01-01', DATE '2024-01-01', INTERVAL 1 MONTH))::DATE AS dated
    FROM states
)
SELECT state_name, date_trunc('month', dated)::DATE AS month_start, count(severity) AS flood_count,
    count(*) FILTER (severity = 'High') AS high_count, count(obs_id) AS reading_count,
    avg(precipitation) AS avg_precipitation, count(image_id) AS scene_count
FROM facts JOIN states USING (state_name)
WHERE monitored AND year(dated) BETWEEN 2014 AND 2023 GROUP BY 1, 2
"""

SOURCE_DATE_RANGES = f"""
SELECT source, place, count(*) AS row_count, count(DISTINCT dated) AS day_count,
    min(dated) AS first_date, max(dated) AS last_date
FROM (
    SELECT 'weather' AS source, city AS place, obs_date AS dated FROM ({READINGS_WITH_DATE})
    UNION ALL SELECT 'floods', location, event_date FROM ({EVENTS})
) GROUP BY ALL
"""
