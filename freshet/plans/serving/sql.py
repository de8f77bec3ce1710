"""DuckDB reference queries for the expected output of the serving jobs."""

from freshet.plans.imagery.sql import WEEKLY_FEATURES
from freshet.plans.landuse.sql import UPDATED_AREAS
from freshet.plans.training.sql import FEATURE_ROWS, STATE_IMAGE_COUNTS
from freshet.plans.weather.sql import WINDOW_FEATURES

SERVING_MEASURES = f"""
WITH wide AS MATERIALIZED (
    SELECT DISTINCT location AS place, event_date::VARCHAR AS item, COLUMNS('^avg_')
    FROM ({FEATURE_ROWS})
), cells(table_name, place, item, measure, amount) AS MATERIALIZED (
    SELECT 'socioeconomic', lower(state_name), replace(lower(landuse_type), ' ', '_'),
        'area_sqm', area_sqm FROM ({UPDATED_AREAS})
    UNION ALL
    SELECT 'image_features', lower(state_name), week_start_date::VARCHAR, 'image_count', image_count
    FROM (SELECT DISTINCT week_start_date FROM ({WEEKLY_FEATURES}))
    LEFT JOIN ({STATE_IMAGE_COUNTS}) USING (week_start_date)
)
SELECT table_name, place, item, measure, coalesce(amount, 0) AS amount
FROM (
    SELECT DISTINCT table_name, w.place, item, measure
    FROM cells, (SELECT DISTINCT place FROM wide) w
)
LEFT JOIN cells USING (table_name, place, item, measure)
UNION ALL
SELECT 'weather_features', place, item, measure, amount
FROM wide UNPIVOT INCLUDE NULLS (amount FOR measure IN (COLUMNS('^avg_')))
"""

JSON_RECORDS = f"""
SELECT 'socioeconomic' AS dataset, state_name AS place, landuse_type AS item, area_sqm
FROM ({UPDATED_AREAS})
UNION ALL BY NAME
SELECT 'image_features' AS dataset, region AS place, week_start_date::VARCHAR AS item, image_count
FROM ({WEEKLY_FEATURES})
UNION ALL BY NAME
SELECT 'weather_features' AS dataset, city AS place, window_start_date::VARCHAR AS item,
    COLUMNS('^avg_')
FROM ({WINDOW_FEATURES})
"""

LAGOS_CHARTS = f"""
SELECT CASE dataset WHEN 'socioeconomic' THEN 'landuse' WHEN 'image_features' THEN 'images'
    ELSE 'precipitation' END AS chart,
    place, item AS label, coalesce(nullif(area_sqm, 0), image_count, avg_precipitation_7d) AS amount
FROM ({JSON_RECORDS}) WHERE lower(place) = 'lagos' AND amount IS NOT NULL
"""
