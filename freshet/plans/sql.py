"""DuckDB SQL fragments shared by the per-domain ``sql`` modules.

Those modules define each job's expected output as simply as possible. They use brute force where
the job is optimized and hard-code every constant, so they check the Spark code independently.
"""


def parse_timestamp_expr(text: str) -> str:
    """Build SQL that parses an ISO date or datetime string to a timestamp, or null if invalid."""
    pattern = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?"
    return f"if(regexp_full_match({text}, '{pattern}'), try_cast({text} AS TIMESTAMP), NULL)"


def day(text: str) -> str:
    """Build SQL that parses an ISO date or datetime string to a date, or null if invalid."""
    return f"{parse_timestamp_expr(text)}::DATE"


def distance_km_expr(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Build SQL for the haversine distance between two points, in kilometers."""
    return f"""2 * 6371 * asin(sqrt(
        pow(sin(radians({lat2} - {lat1}) / 2), 2)
        + cos(radians({lat1})) * cos(radians({lat2}))
        * pow(sin(radians({lon2} - {lon1}) / 2), 2)))"""


def containing_states_query(points_table: str, lon: str, lat: str) -> str:
    """Build a query pairing each distinct ``x``, ``y`` with every ``state_name`` containing it."""
    return f"""
    WITH rings AS (SELECT state_name, unnest(flatten(geom)) AS ring FROM states),
    edges AS (SELECT state_name, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b FROM rings),
    spots AS (SELECT DISTINCT {lon} AS x, {lat} AS y FROM {points_table})
    SELECT x, y, state_name
    FROM spots JOIN edges ON y BETWEEN least(a.y, b.y) AND greatest(a.y, b.y)
    GROUP BY ALL
    HAVING count(*) FILTER (
            (a.y > y) != (b.y > y) AND x < a.x + (y - a.y) * (b.x - a.x) / nullif(b.y - a.y, 0)
        ) % 2 = 1
        OR bool_or(x BETWEEN least(a.x, b.x) AND greatest(a.x, b.x)
                   AND (b.x - a.x) * (y - a.y) = (b.y - a.y) * (x - a.x))
    """
