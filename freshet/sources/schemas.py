"""Input table schemas. Types are always explicit, as inference would read the code '05' as 5."""

from freshet.functions.geometry import GEOMETRY, Box
from freshet.functions.times import parse_timestamp
from freshet.settings import MEASURE_COLUMNS

BOX_COLUMNS = dict.fromkeys(Box._fields, "double")

# A state's capital and its imagery bounding box. Borders-only files don't have these columns.
CAPITAL_COLUMNS = {
    "capital": "string",
    "capital_lat": "double",
    "capital_lon": "double",
    **BOX_COLUMNS,
}

INPUT_TABLES = {
    "states": {
        "state_name": "string",
        "admin1_code": "string",
        "monitored": "boolean",
        "list_pos": "int",
        **CAPITAL_COLUMNS,
        "geom": GEOMETRY,
    },
    "socioeconomic": {
        "state_name": "string",
        "landuse_type": "string",
        "area_sqm": "double",
    },
    "weather": {
        "obs_id": "bigint",
        "city": "string",
        "obs_time": "string",
        **MEASURE_COLUMNS,
    },
    "weather_polls": {
        "poll_id": "bigint",
        "api_name": "string",
        "fetched_at": "timestamp_ntz",
        "http_status": "int",
        "payload": "string",
    },
    "weather_grid": {
        "valid_time": "timestamp_ntz",
        "latitude": "double",
        "longitude": "double",
        "step_type": "string",
        "tp": "double",
        "t2m": "double",
        "d2m": "double",
    },
    "grid_files": {
        "file_id": "bigint",
        "file_name": "string",
        "step_type": "string",
        "content": "binary",
    },
    "stations": {
        "station_id": "string",
        "latitude": "double",
        "longitude": "double",
        "daily": "array<struct<obs_date:date,tavg:double,prcp:double,rhum:double>>",
    },
    "gazetteer": {
        "place_id": "string",
        "place_name": "string",
        "latitude": "double",
        "longitude": "double",
        "admin1_code": "string",
    },
    "flood_archive": {
        "archive_id": "bigint",
        "began": "string",
        "country": "string",
        "lon": "double",
        "lat": "double",
        "severity": "string",
        "notes": "string",
    },
    "flood_reports": {
        "report_id": "bigint",
        "location_id": "string",
        "start_time": "string",
        "end_time": "string",
    },
    "image_catalogue": {
        "image_id": "string",
        "time_start": "bigint",
        "instrument_mode": "string",
        **BOX_COLUMNS,
    },
    "image_log": {"line_no": "bigint", "csv_line": "string"},
    "land_use": {
        "feature_id": "bigint",
        "state_label": "string",
        "landuse": "string",
        "srid": "int",
        "geom": GEOMETRY,
    },
}

# Columns that may be absent from the input, in which case they are read as null.
OPTIONAL_COLUMNS = {
    "flood_archive": ("began", "severity", "notes"),
    "socioeconomic": ("area_sqm",),
    "states": ("admin1_code",),
}

# Conditions that reject a well-formed but unusable record, keyed by status in order of precedence.
VALIDATION_RULES = {
    "flood_archive": {"no_id": "archive_id IS NULL"},
    "flood_reports": {"no_id": "report_id IS NULL"},
    "weather": {
        "bad_time": f"{parse_timestamp('obs_time')} IS NULL",
        "no_city": "city IS NULL",
        "no_id": "obs_id IS NULL",
    },
}

# Maps internal column names to the names used in the providers' source files.
SOURCE_COLUMN_NAMES = {
    "obs_id": "id",
    "obs_time": "timestamp",
    "archive_id": "ID",
    "lon": "long",
    "start_time": "start",
    "end_time": "end",
    "state_name": "NAME_1",
    "feature_id": "id",
    "source_id": "id",
    "state_label": "state",
}

# Zero-based column positions in the headerless gazetteer dump.
GAZETTEER_FIELDS = {
    "place_id": 0,
    "place_name": 1,
    "latitude": 4,
    "longitude": 5,
    "admin1_code": 10,
}
