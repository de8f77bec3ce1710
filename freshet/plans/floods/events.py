"""Merge both catalogues into an event table with normalized severity, one row per state and day."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from freshet.functions.expressions import literal, map_codes
from freshet.functions.times import in_study_period
from freshet.operators.asof import NearestLookup
from freshet.operators.keys import keep_first
from freshet.plans.floods.archive import (
    ARCHIVE_FLOODS,
    archive_floods,
    extract_archive_floods,
)
from freshet.plans.floods.reports import (
    REPORT_FLOODS,
    extract_report_floods,
    load_geocoded_reports,
    report_floods,
)
from freshet.settings import STUDY_START
from freshet.sources.outputs import CsvFiles, ParquetTable
from freshet.workspace import Workspace

log = logging.getLogger(__name__)

# Maps both catalogues' severity labels to a common scale. Any other label becomes 'Unknown'.
SEVERITY_MAPPING = {
    "Low": "Low",
    "Medium": "Medium",
    "Moderate": "Medium",
    "High": "High",
}

EVENT_KEY = ("event_date", "location")
EVENT_COLUMNS = {
    "event_date": "date",
    "location": "string",
    "country": "string",
    "severity": "string",
}
EVENTS = ParquetTable("floods/events", EVENT_COLUMNS)
EVENTS_CSV = CsvFiles("floods/events_csv", EVENT_COLUMNS)
EVENT_COUNTS = CsvFiles(
    "floods/event_counts",
    {
        "dimension": "string",
        "label": "string",
        "event_count": "bigint",
        "position": "int",
    },
)


def _to_event_candidates(floods: DataFrame, source: str, id_col: str) -> DataFrame:
    return floods.selectExpr(
        *EVENT_KEY,
        "country",
        f"{map_codes('severity', SEVERITY_MAPPING, otherwise=literal('Unknown'))} AS severity",
        f"'{source}' AS source",
        f"{id_col} AS source_id",
    )


def build_archive_candidates(floods: DataFrame) -> DataFrame:
    """Convert archive floods to the event schema, adding ``source`` and ``source_id``."""
    return _to_event_candidates(floods, "archive", "archive_id")


def build_report_candidates(floods: DataFrame) -> DataFrame:
    """Convert reported floods to the event schema, adding ``source`` and ``source_id``."""
    return _to_event_candidates(floods, "reports", "report_id")


def deduplicate_events(candidates: DataFrame) -> DataFrame:
    """Deduplicate by state and day, preferring the archive over reports, then the lowest ID."""
    return keep_first(candidates, EVENT_KEY, ["source != 'archive'", "source_id"])


def merge_catalogues(
    archive_extract: DataFrame, report_extract: DataFrame
) -> DataFrame:
    """Union and deduplicate the two extracts into events. Either may contain duplicate rows."""
    candidates = build_archive_candidates(archive_extract).unionByName(
        build_report_candidates(report_extract)
    )
    return deduplicate_events(candidates).drop("source", "source_id")


def _load_extracts(ws: Workspace) -> tuple[DataFrame, DataFrame]:
    archive_extract = archive_floods(ws.table("flood_archive"), ws.table("states"))
    return archive_extract, report_floods(load_geocoded_reports(ws))


def load_flood_events(ws: Workspace) -> DataFrame:
    """Read the stored event table if it is up to date; otherwise compute it from the inputs."""
    return (
        ws.read(EVENTS)
        if ws.is_current(EVENTS)
        else merge_catalogues(*_load_extracts(ws))
    )


def load_study_events(ws: Workspace) -> DataFrame:
    """Load events on or after the study start date, which is when the weather data begins."""
    return load_flood_events(ws).filter(f"event_date >= {literal(STUDY_START)}")


def count_events_by_dimension(events: DataFrame) -> DataFrame:
    """Count events by year, location and severity, with a sort ``position`` in each dimension."""
    year = "date_format(event_date, 'yyyy')"
    labels = f"map('year', {year}, 'location', location, 'severity', severity)"
    window_spec = "PARTITION BY dimension ORDER BY IF(dimension = 'year', 0, event_count) DESC, label"
    return (
        events.selectExpr(f"explode({labels}) AS (dimension, label)")
        .filter("label IS NOT NULL")
        .groupBy("dimension", "label")
        .agg(expr("count(*) AS event_count"))
        .withColumn("position", expr(f"row_number() OVER ({window_spec})"))
    )


def merge_flood_events(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the two stored extracts into the event table, and export it with its counts as CSV."""
    ws = Workspace(spark, input_dir, output_dir)
    archive_extract, report_extract = ws.need(
        {ARCHIVE_FLOODS: extract_archive_floods, REPORT_FLOODS: extract_report_floods}
    )
    events = ws.write(EVENTS, merge_catalogues(archive_extract, report_extract))
    ws.write_all({EVENTS_CSV: events, EVENT_COUNTS: count_events_by_dimension(events)})
    log.info(
        "Event counts by year, state and severity are in %s", ws.path(EVENT_COUNTS)
    )
    return events


def count_events(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the flood events by year, by state and by severity."""
    return count_events_by_dimension(
        load_flood_events(Workspace(spark, input_dir, output_dir))
    )


def match_catalogues(spark: SparkSession, input_dir: str) -> DataFrame:
    """Match each archive flood to its state's nearest report by date, to detect duplicates."""
    archive_extract, report_extract = _load_extracts(Workspace(spark, input_dir))
    deduplicated_reports = deduplicate_events(
        build_report_candidates(report_extract)
    ).selectExpr(
        "location",
        "event_date AS report_date",
        "source_id AS report_id",
        "severity AS report_severity",
    )
    report_lookup = NearestLookup(
        deduplicated_reports, "location", "unix_date(report_date)"
    )
    archive_events = build_archive_candidates(archive_extract).filter(
        in_study_period("event_date")
    )
    return report_lookup.attach(
        archive_events, "location", "unix_date(event_date)"
    ).selectExpr(
        "source_id AS archive_id",
        "location",
        "event_date",
        "report_id",
        "datediff(report_date, event_date) AS gap_days",
        "severity = report_severity AS same_severity",
    )
