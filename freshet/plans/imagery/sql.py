"""DuckDB reference queries that compute the imagery jobs' expected output from the input tables."""

from datetime import date, timedelta

COVERING_SCENES = """
SELECT DISTINCT state_name, capital AS region, image_id, time_start, epoch_ms(time_start) AS taken
FROM image_catalogue c JOIN states s
    ON c.min_lon <= s.max_lon AND s.min_lon <= c.max_lon
    AND c.min_lat <= s.max_lat AND s.min_lat <= c.max_lat
WHERE monitored AND instrument_mode = 'IW'
"""

FIRST_SCENES = f"""
SELECT region, image_id, time_start FROM ({COVERING_SCENES})
WHERE taken >= '2025-06-02' AND taken < '2025-06-09'
QUALIFY row_number() OVER (PARTITION BY region ORDER BY time_start, image_id) = 1
"""

WEEKLY_SCENES = f"""
SELECT region, date_trunc('week', taken)::DATE AS week_start_date, count(*) AS scene_count,
    first(image_id ORDER BY time_start, image_id) AS image_id, min(time_start) AS time_start
FROM ({COVERING_SCENES}) GROUP BY 1, 2
"""

VALIDATED_LOG = """
WITH fields AS (
    SELECT line_no, csv_line, nullif(split_part(csv_line, ',', 1), '') AS image_id,
        try_cast(regexp_extract(split_part(csv_line, ',', 2), '^[0-9]{1,13}$') AS BIGINT)
            AS time_start,
        nullif(split_part(csv_line, ',', 3), '') AS region
    FROM image_log
)
SELECT line_no, image_id, time_start, region, CASE
    WHEN csv_line = '' THEN 'blank'
    WHEN csv_line = 'image_id,date,region' THEN 'header'
    WHEN image_id IS NULL THEN 'no_id'
    WHEN time_start IS NULL THEN 'bad_date'
    WHEN region IS NULL THEN 'no_region'
    ELSE 'good' END AS status
FROM fields
"""

IMAGE_METADATA = f"""
SELECT image_id, time_start, region, line_no FROM ({VALIDATED_LOG})
QUALIFY line_no = min(line_no) OVER (PARTITION BY image_id) AND status = 'good'
"""

WEEKLY_FEATURES = f"""
SELECT region, date_trunc('week', epoch_ms(time_start))::DATE AS week_start_date,
    count(*) AS image_count, DATE '2025-07-01' AS feature_date
FROM ({IMAGE_METADATA}) GROUP BY 1, 2
"""

SHARED_COVERAGE = f"""
WITH listings AS (
    SELECT image_id, region, arg_min(time_start, line_no) AS time_start,
        count(*) OVER (PARTITION BY image_id) AS regions
    FROM ({VALIDATED_LOG}) WHERE status = 'good' GROUP BY 1, 2
)
SELECT region, date_trunc('week', epoch_ms(time_start))::DATE AS week_start_date,
    count(*) AS image_count, count(*) FILTER (regions > 1) AS shared_count
FROM listings GROUP BY 1, 2
"""

_WEEK_PIVOT_COLUMNS = ", ".join(
    f"sum(if(week_start_date = '{week_start}', image_count, 0))::BIGINT AS images_{week_start:%Y_%m_%d}"
    for week_start in (date(2025, 3, 31) + timedelta(weeks=n) for n in range(13))
)

WIDE_COUNTS = f"SELECT lower(region) AS region, {_WEEK_PIVOT_COLUMNS} FROM ({WEEKLY_FEATURES}) GROUP BY 1"
