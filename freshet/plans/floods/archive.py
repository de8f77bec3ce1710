"""Extract the country's floods from a global archive that has coordinates but no state names."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from freshet.functions.expressions import map_codes
from freshet.functions.text import contains_ignoring_case, title_case
from freshet.functions.times import parse_date
from freshet.operators.sizing import spread
from freshet.plans.states import build_monitored_lookup, with_containing_states
from freshet.reporting import ObservedMetrics
from freshet.settings import COUNTRY
from freshet.sources.outputs import CsvFiles
from freshet.workspace import Workspace

log = logging.getLogger(__name__)

# The archive's severity classes.
SEVERITY_BY_CODE = {"1.0": "Low", "1.5": "Medium", "2.0": "High"}

# A year of nationwide floods. If it is missing from an extract, suspect a bad filter or download.
REFERENCE_YEAR = 2012

_FLOOD_COLUMNS = {
    "archive_id": "bigint",
    "event_date": "date",
    "country": "string",
    "location": "string",
    "severity": "string",
}
ARCHIVE_FLOODS = CsvFiles("floods/archive_extract", _FLOOD_COLUMNS)
ALL_STATE_FLOODS = CsvFiles("floods/archive_all_states", _FLOOD_COLUMNS)
CLEANED_FLOODS = CsvFiles("floods/archive_cleaned", _FLOOD_COLUMNS)
INSPECTION_EXPORT = CsvFiles(
    "floods/archive_inspection", {**_FLOOD_COLUMNS, "lon": "double", "lat": "double"}
)

IN_COUNTRY = contains_ignoring_case("country", COUNTRY)
HAS_COORDINATES = "lon IS NOT NULL AND lat IS NOT NULL"


def geocode_archive_records(archive: DataFrame, states: DataFrame) -> DataFrame:
    """Return the country's records, one row per containing state or a single 'Unknown' row."""
    records = spread(archive.filter(IN_COUNTRY))
    return with_containing_states(records, "lon", "lat", states).selectExpr(
        "archive_id",
        f"{parse_date('began')} AS event_date",
        "country",
        "explode(IF(size(holders) = 0, array('Unknown'), holders)) AS location",
        f"coalesce({title_case('severity')}, 'Unknown') AS severity",
        "lon",
        "lat",
    )


def filter_monitored_floods(geocoded: DataFrame, states: DataFrame) -> DataFrame:
    """Filter geocoded records to the monitored states and map severity codes to labels."""
    return (
        geocoded.join(
            build_monitored_lookup(states, "state_name AS location"),
            "location",
            "left_semi",
        )
        .withColumn(
            "severity",
            expr(map_codes("severity", SEVERITY_BY_CODE, otherwise="severity")),
        )
        .select(*_FLOOD_COLUMNS)
    )


def archive_floods(archive: DataFrame, states: DataFrame) -> DataFrame:
    """Return the archive's floods in the monitored states."""
    return filter_monitored_floods(geocode_archive_records(archive, states), states)


def inspect_archive(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all of the country's records, with coordinates and state, to debug dropped rows."""
    ws = Workspace(spark, input_dir, output_dir)
    return ws.write(
        INSPECTION_EXPORT,
        geocode_archive_records(ws.table("flood_archive"), ws.table("states")),
    )


def extract_archive_floods(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the archive's floods in the monitored states. A flood on a border counts for both."""
    ws = Workspace(spark, input_dir, output_dir)
    geocoded = ws.write(
        INSPECTION_EXPORT,
        geocode_archive_records(ws.table("flood_archive"), ws.table("states")),
    )
    observed = ObservedMetrics(
        filter_monitored_floods(geocoded, ws.table("states")),
        landmarks=f"count_if(year(event_date) = {REFERENCE_YEAR})",
    )
    floods = ws.write(ARCHIVE_FLOODS, observed.rows)
    if not observed.values()["landmarks"]:
        log.warning(
            "No extracted flood is dated %d; see %s",
            REFERENCE_YEAR,
            ws.path(INSPECTION_EXPORT),
        )
    return floods


def locate_archive_floods(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the country's floods that have coordinates, in any state, with raw severity codes."""
    ws = Workspace(spark, input_dir, output_dir)
    records = ws.table("flood_archive").filter(HAS_COORDINATES)
    return ws.write(
        ALL_STATE_FLOODS, geocode_archive_records(records, ws.table("states"))
    )


def clean_located_floods(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Filter the geocoded floods to those whose state is monitored or unknown."""
    ws = Workspace(spark, input_dir, output_dir)
    (geocoded,) = ws.need({ALL_STATE_FLOODS: locate_archive_floods})
    monitored_states = build_monitored_lookup(
        ws.table("states"), "state_name AS location", "monitored"
    )
    cleaned = (
        geocoded.withColumn(
            "location", expr("coalesce(nullif(location, ''), 'Unknown')")
        )
        .join(monitored_states, "location", "left")
        .filter("monitored OR location = 'Unknown'")
    )
    return ws.write(CLEANED_FLOODS, cleaned)


def trace_archive_filters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the archive's records after each filter, and check that the reference year remains."""
    ws = Workspace(spark, input_dir)
    states = ws.table("states")
    records = ws.table("flood_archive").selectExpr(
        "began",
        f"{IN_COUNTRY} AS in_country",
        f"IF({IN_COUNTRY}, lon, NULL) AS lon",
        "lat",
    )
    is_first_row = "coalesce(holder_no, 0) = 0"
    is_reference_flood = f"monitored AND year({parse_date('began')}) = {REFERENCE_YEAR}"
    return (
        with_containing_states(records, "lon", "lat", states)
        .selectExpr("*", "posexplode_outer(holders) AS (holder_no, state_name)")
        .join(
            build_monitored_lookup(states, "state_name", "monitored"),
            "state_name",
            "left",
        )
        .selectExpr(
            f"count_if({is_first_row}) AS all_records",
            f"count_if({is_first_row} AND in_country) AS country_records",
            f"count_if({is_first_row} AND {HAS_COORDINATES}) AS with_coordinates",
            "count_if(holder_no = 0) AS in_a_state",
            "count_if(monitored) AS kept_rows",
            f"count_if({is_reference_flood}) > 0 AS has_{REFERENCE_YEAR}",
        )
    )
