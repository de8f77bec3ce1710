"""DuckDB reference queries for the expected output of the training jobs.

The train/test assignment depends on Spark's hash function, so every query omits ``split``.
"""

from freshet.plans.floods.sql import EVENT_WEATHER, EVENTS, GEOCODED_REPORTS
from freshet.plans.imagery.sql import IMAGE_METADATA, WEEKLY_FEATURES
from freshet.plans.landuse.sql import UPDATED_AREAS
from freshet.plans.weather.sql import (
    CITY_MEANS,
    DAILY_WEATHER,
    IMPUTED_SCALED_MEASURES,
    OBSERVATIONS,
    READINGS_WITH_PLACE,
    WINDOW_FEATURES,
)

STUDY_EVENTS = f"SELECT * FROM ({EVENTS}) WHERE event_date >= '2014-01-01'"

TRAINING_ROWS = f"""
SELECT event_date, location, obs_id, country, severity, {IMPUTED_SCALED_MEASURES},
    (severity != 'No Flood')::INT AS flood_risk
FROM ({STUDY_EVENTS}) LEFT JOIN ({READINGS_WITH_PLACE}) ON place = location AND obs_date = event_date
"""

STATE_IMAGE_COUNTS = f"""
SELECT state_name, week_start_date, sum(image_count)::BIGINT AS image_count
FROM ({WEEKLY_FEATURES}) JOIN states ON lower(region) IN (lower(state_name), lower(capital))
GROUP BY ALL
"""


def _nearest_windows_query(source_table: str) -> str:
    return f"""
    SELECT location, event_date, w.* EXCLUDE (city, feature_date)
    FROM (SELECT DISTINCT location, event_date FROM {source_table} WHERE event_date IS NOT NULL)
    JOIN ({WINDOW_FEATURES}) w ON lower(city) = lower(location)
    QUALIFY row_number() OVER (PARTITION BY location, event_date
        ORDER BY abs(window_start_date - event_date), window_start_date, city) = 1
    """


FEATURE_ROWS = f"""
WITH base AS MATERIALIZED ({TRAINING_ROWS}),
areas AS (
    SELECT lower(state_name) AS place,
        max(area_sqm) FILTER (lower(landuse_type) = 'residential') AS residential,
        max(area_sqm) FILTER (lower(landuse_type) = 'farmland') AS farmland
    FROM ({UPDATED_AREAS}) GROUP BY 1
)
SELECT base.* REPLACE (lower(base.location) AS location),
    coalesce(residential, 0) AS area_residential, coalesce(farmland, 0) AS area_farmland,
    coalesce(image_count, 0) AS images_2025_06_02, avg_precipitation_7d, avg_temperature_7d,
    avg_humidity_7d::DOUBLE AS avg_humidity_7d, avg_precipitation_30d
FROM base LEFT JOIN ({_nearest_windows_query("base")}) USING (location, event_date)
LEFT JOIN areas ON place = lower(base.location)
LEFT JOIN ({STATE_IMAGE_COUNTS}) ON state_name = base.location AND week_start_date = '2025-06-02'
"""

# ``obs_id`` is an arbitrary surrogate key here, so it is omitted too.
COLLECTED_FEATURE_ROWS = f"""
WITH weather AS MATERIALIZED (
    SELECT * REPLACE (obs_time::VARCHAR AS obs_time), row_number() OVER () AS obs_id
    FROM ({OBSERVATIONS})
)
SELECT event_date, location, source, obs_time::TIMESTAMP AS obs_time,
    f.* EXCLUDE (event_date, location, obs_id)
FROM ({FEATURE_ROWS}) f LEFT JOIN weather USING (obs_id)
"""

CLIMATE_FEATURE_ROWS = f"""
SELECT f.* EXCLUDE (
        avg_precipitation_7d, avg_temperature_7d, avg_humidity_7d, avg_precipitation_30d),
    m.* EXCLUDE (city, window_count)
FROM ({FEATURE_ROWS}) f LEFT JOIN ({CITY_MEANS}) m ON city = location
"""

REPORT_WINDOWS = f"""
WITH reports AS MATERIALIZED ({GEOCODED_REPORTS})
SELECT report_id, location, event_date,
    CASE WHEN window_start_date IS NOT NULL THEN 'nearest' WHEN window_count > 0 THEN 'mean'
    ELSE 'none' END AS method,
    window_start_date,
    coalesce(near.avg_precipitation_7d, mean.avg_precipitation_7d) AS avg_precipitation_7d,
    coalesce(near.avg_temperature_7d, mean.avg_temperature_7d) AS avg_temperature_7d,
    coalesce(near.avg_humidity_7d, mean.avg_humidity_7d) AS avg_humidity_7d,
    coalesce(near.avg_precipitation_30d, mean.avg_precipitation_30d) AS avg_precipitation_30d
FROM reports LEFT JOIN ({_nearest_windows_query("reports")}) near USING (location, event_date)
LEFT JOIN ({CITY_MEANS}) mean ON city = lower(location)
"""

FEATURE_PROFILE = f"""
WITH numbers AS (SELECT COLUMNS('^avg_|flood_risk')::DOUBLE FROM ({FEATURE_ROWS})),
cells AS (
    SELECT *, true AS seen FROM numbers UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(v) AS value_count, count(seen) - count(v) AS null_count,
    avg(v) AS mean_value, stddev_samp(v) AS std_value, min(v) AS min_value,
    quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
    max(v) AS max_value
FROM (DESCRIBE FROM numbers) LEFT JOIN cells USING (column_name) GROUP BY column_name
"""

SCHEMA_CHECK_RESULTS = f"""
WITH features AS ({FEATURE_ROWS}),
cells AS (
    SELECT *, true AS seen FROM (SELECT COLUMNS(*)::VARCHAR FROM features)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
), counted AS (
    SELECT column_name, count(seen) AS row_count, count(seen) - count(v) AS null_count,
        CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
        ELSE lower(column_type) END AS expected_type
    FROM (DESCRIBE FROM features) LEFT JOIN cells USING (column_name) GROUP BY ALL
), findings AS (
    SELECT *,
        table_name = 'features' OR NOT regexp_matches(column_name, '^(area|images|avg)_') AS ok
    FROM counted, (VALUES ('base'), ('features')) names(table_name)
)
SELECT table_name, column_name, expected_type, if(ok, expected_type, NULL) AS actual_type, ok,
    row_count, if(ok, null_count, NULL) AS null_count
FROM findings
"""

HOLDOUT_DAYS = f"""
SELECT state_name, obs_date, (location IS NOT NULL)::INT AS flood_risk
FROM ({DAILY_WEATHER}) JOIN states ON place = state_name AND monitored
LEFT JOIN ({EVENTS}) ON location = place AND event_date = obs_date
WHERE year(obs_date) IN (2022, 2023)
"""

HOLDOUT_FLOODS = f"""
SELECT event_date, location, (severity = 'High')::INT AS is_high FROM ({EVENT_WEATHER})
WHERE year(event_date) IN (2022, 2023) AND reading_count > 0 AND severity != 'Unknown'
"""

TABLE_SAMPLES = f"""
WITH stored(table_name, place, sample_id, sample_label) AS (
    SELECT 'land_use', feature_id, feature_id::VARCHAR, landuse FROM land_use
    UNION ALL SELECT 'image_metadata', line_no, image_id, region FROM ({IMAGE_METADATA})
)
SELECT table_name, (count(place) OVER (PARTITION BY table_name ORDER BY place))::INT AS sample_no,
    count(place) OVER (PARTITION BY table_name) AS row_count, sample_id, sample_label
FROM (VALUES ('land_use'), ('image_metadata')) names(table_name) LEFT JOIN stored USING (table_name)
QUALIFY sample_no <= 5
"""
