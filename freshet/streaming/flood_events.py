"""Incrementally update the flood events from the stream of reports.

The table has at most one row per state and day and records each row's source, so the stream needs
no other state.
"""

from pyspark.sql import DataFrame, SparkSession

from freshet.operators.sizing import is_broadcastable
from freshet.plans.floods.archive import archive_floods
from freshet.plans.floods.events import (
    EVENT_COLUMNS,
    EVENT_KEY,
    build_archive_candidates,
    deduplicate_events,
    build_report_candidates,
)
from freshet.plans.floods.reports import geocode, resolve_place_states, report_floods
from freshet.reporting import checkpoint_with_tally
from freshet.sources.keyed import KeyedTable
from freshet.sources.outputs import ParquetTable
from freshet.sources.tables import stream_table
from freshet.streaming.runner import run_stream
from freshet.workspace import Workspace

LIVE_EVENTS = KeyedTable(
    "floods/live_events",
    {**EVENT_COLUMNS, "source": "string", "source_id": "bigint"},
    keys=EVENT_KEY,
    period="coalesce(year(event_date), 0)",
)
LOCATED_PLACES = ParquetTable(
    "floods/located_places",
    {
        "place_id": "string",
        "location": "string",
        "method": "string",
        "monitored": "boolean",
    },
)


def select_events_to_upsert(
    stored_events: DataFrame, reported_events: DataFrame
) -> DataFrame:
    """Return reported events that are new or that replace a stored report with a higher id."""
    existing = stored_events.selectExpr(
        *EVENT_KEY, "source AS held_by", "source_id AS holder_id"
    )
    return (
        existing.join(reported_events, list(EVENT_KEY), "right")
        .filter("held_by IS NULL OR (held_by = source AND source_id < holder_id)")
        .drop("held_by", "holder_id")
    )


def follow_flood_reports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Geocode incoming reports and upsert them into an events table seeded from the archive.

    Archive floods are resolved to states on the first run. Gazetteer places are resolved again at
    startup whenever the gazetteer has changed.
    """
    ws = Workspace(spark, input_dir, output_dir)
    if not ws.has(LIVE_EVENTS):
        archived = archive_floods(ws.table("flood_archive"), ws.table("states"))
        ws.write(LIVE_EVENTS, deduplicate_events(build_archive_candidates(archived)))
    if not ws.is_current(LOCATED_PLACES):
        ws.write(
            LOCATED_PLACES,
            resolve_place_states(ws.table("gazetteer"), ws.table("states")),
        )
    places = ws.read(LOCATED_PLACES)

    def write_batch(reports: DataFrame, _batch_id: int) -> None:
        floods = report_floods(
            geocode(reports, places, few_places=is_broadcastable(places))
        )
        reported_events, metrics = checkpoint_with_tally(
            deduplicate_events(build_report_candidates(floods)),
            years=f"collect_set({LIVE_EVENTS.period})",
        )
        stored_events = ws.read_periods(LIVE_EVENTS, metrics["years"])
        ws.upsert(LIVE_EVENTS, select_events_to_upsert(stored_events, reported_events))

    report_stream = stream_table(spark, landing_dir or input_dir, "flood_reports")
    run_stream(ws, report_stream, LIVE_EVENTS, write_batch, interval)
    return ws.read(LIVE_EVENTS)
