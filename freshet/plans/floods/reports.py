"""Extract flood events from a feed of reports, each with a gazetteer place and a time interval."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from freshet.functions.expressions import literal, evaluate_once
from freshet.functions.times import elapsed_days, in_study_period, parse_timestamp
from freshet.operators.intervals import merge_overlapping_spans
from freshet.operators.sizing import find_hot_keys, is_broadcastable, salted_left_join
from freshet.plans.states import build_monitored_lookup, with_containing_states
from freshet.reporting import ObservedMetrics
from freshet.settings import COUNTRY
from freshet.sources.outputs import CsvFiles
from freshet.workspace import Workspace

log = logging.getLogger(__name__)

# Minimum duration, in whole days, for a flood to be classified as high severity.
HIGH_SEVERITY_DAYS = 6

# Theta sketches keep the 2**14 smallest hashes: standard error under 1%, regardless of row order.
SKETCH_BITS = 14

REPORT_FLOODS = CsvFiles(
    "floods/report_extract",
    {
        "report_id": "bigint",
        "event_date": "date",
        "location": "string",
        "severity": "string",
        "country": "string",
    },
)

_PLACE_ID_EXPR = "replace(location_id, 'g-', '') AS place_id"
_IN_STUDY_PERIOD = in_study_period("event_date")
_IN_SCOPE = f"{_IN_STUDY_PERIOD} AND monitored"
_IS_UNMAPPED = f"{_IN_STUDY_PERIOD} AND method != 'code'"


def _severity_expr(duration_days: str) -> str:
    return (
        f"CASE {duration_days} >= {HIGH_SEVERITY_DAYS} WHEN true THEN 'High'"
        " WHEN false THEN 'Moderate' ELSE 'Unknown' END"
    )


def parse_reports(reports: DataFrame) -> DataFrame:
    """Parse the raw string columns into ``place_id`` and ``started`` and ``ended`` timestamps."""
    return reports.selectExpr(
        "* EXCEPT (location_id, start_time, end_time)",
        _PLACE_ID_EXPR,
        f"{evaluate_once(parse_timestamp('start_time'))} AS started",
        f"{parse_timestamp('end_time')} AS ended",
    )


def resolve_place_states(gazetteer: DataFrame, states: DataFrame) -> DataFrame:
    """Resolve each place's state by admin code (monitored states only), falling back to boundaries.

    Each place is resolved once, regardless of how many reports reference it.
    """
    code_lookup = build_monitored_lookup(
        states, "admin1_code", "state_name AS coded_state"
    )
    places = gazetteer.join(code_lookup, "admin1_code", "left").selectExpr(
        "place_id",
        "coded_state",
        "IF(coded_state IS NULL, longitude, NULL) AS lon",
        "latitude",
    )
    return (
        with_containing_states(places, "lon", "latitude", states)
        .selectExpr(
            "place_id",
            "coalesce(coded_state, get(holders, 0)) AS location",
            "CASE WHEN coded_state IS NOT NULL THEN 'code'"
            " WHEN size(holders) > 0 THEN 'border' END AS method",
        )
        .join(
            build_monitored_lookup(states, "state_name AS location", "monitored"),
            "location",
            "left",
        )
    )


def geocode(raw_reports: DataFrame, places: DataFrame, few_places: bool) -> DataFrame:
    """Deduplicate reports and add their place, state, date, duration and ``deliveries`` count.

    Set ``few_places`` if ``places`` is small enough to broadcast; otherwise hot keys are salted.
    """
    reports = parse_reports(
        raw_reports.groupBy(*raw_reports.columns).agg(expr("count(*) AS deliveries"))
    )
    place_lookup = places.selectExpr("*", "true AS listed")
    if few_places:
        joined = reports.join(broadcast(place_lookup), "place_id", "left")
    else:
        hot_keys = find_hot_keys(raw_reports.selectExpr(_PLACE_ID_EXPR))
        joined = salted_left_join(reports, place_lookup, "place_id", hot_keys)
    return joined.selectExpr(
        "report_id",
        "IF(listed, place_id, NULL) AS place_id",
        "coalesce(location, 'Unknown') AS location",
        "coalesce(method, 'none') AS method",
        "CAST(started AS DATE) AS event_date",
        f"{elapsed_days('started', 'ended')} AS duration_days",
        "monitored",
        "deliveries",
    )


def report_floods(geocoded: DataFrame) -> DataFrame:
    """Filter reports to monitored states and the study period; derive severity from duration."""
    return geocoded.filter(_IN_SCOPE).selectExpr(
        "report_id",
        "event_date",
        "location",
        f"{_severity_expr('duration_days')} AS severity",
        f"{literal(COUNTRY)} AS country",
    )


def load_geocoded_reports(ws: Workspace) -> DataFrame:
    """Load the input tables and geocode the flood reports."""
    gazetteer = ws.table("gazetteer")
    places = resolve_place_states(gazetteer, ws.table("states"))
    return geocode(
        ws.table("flood_reports"), places, few_places=is_broadcastable(gazetteer)
    )


def geocode_reports(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resolve each report to a state and record whether it matched by admin code or boundary."""
    return load_geocoded_reports(Workspace(spark, input_dir)).drop(
        "monitored", "deliveries"
    )


def extract_report_floods(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the deduplicated reports as flood events with a date, location and severity."""
    ws = Workspace(spark, input_dir, output_dir)
    observed = ObservedMetrics(
        load_geocoded_reports(ws),
        unreadable_starts="count_if(event_date IS NULL)",
        unmapped_by_code=f"count_if({_IS_UNMAPPED})",
    )
    written = ws.write(REPORT_FLOODS, report_floods(observed.rows))
    log.info("Flood reports: %s", observed.values())
    return written


def trace_report_filters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the reports at each filter stage of the extract and summarise those that remain."""
    severity_expr = _severity_expr("duration_days")
    return load_geocoded_reports(Workspace(spark, input_dir)).selectExpr(
        "coalesce(sum(deliveries), 0) AS raw_rows",
        "count(*) AS reports",
        "count_if(event_date IS NULL) AS bad_start",
        f"count_if({_IN_STUDY_PERIOD}) AS in_years",
        f"count_if({_IN_STUDY_PERIOD} AND place_id IS NULL) AS no_place",
        f"count_if({_IS_UNMAPPED}) AS unmapped",
        f"count_if({_IN_SCOPE}) AS kept",
        *(
            f"count_if({_IN_SCOPE} AND {severity_expr} = '{level}') AS {level.lower()}_count"
            for level in ("High", "Moderate", "Unknown")
        ),
        f"min(event_date) FILTER (WHERE {_IN_SCOPE}) AS first_date",
        f"max(event_date) FILTER (WHERE {_IN_SCOPE}) AS last_date",
    )


def _load_valid_reports(ws: Workspace) -> DataFrame:
    parsed = parse_reports(ws.table("flood_reports"))
    return parsed.filter("place_id IS NOT NULL AND started IS NOT NULL")


def merge_reports_into_episodes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Merge each place's overlapping reports so that severity reflects a flood's full duration."""
    spans = (
        _load_valid_reports(Workspace(spark, input_dir))
        .groupBy("place_id", expr("started AS span_start"))
        .agg(
            expr("max(greatest(started, ended)) AS span_end"),
            expr("count(DISTINCT report_id) AS weight"),
        )
    )
    return merge_overlapping_spans(spans, "place_id").selectExpr(
        "place_id",
        "span_start AS episode_start",
        "span_end AS episode_end",
        "weight AS report_count",
        f"{_severity_expr(elapsed_days('span_start', 'span_end'))} AS severity",
    )


def estimate_flooded_places(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the distinct place count, per year and overall, using mergeable theta sketches."""
    return (
        _load_valid_reports(Workspace(spark, input_dir))
        .groupBy(expr("year(started) AS year"))
        .agg(
            expr("count(*) AS row_count"),
            expr(f"theta_sketch_agg(xxhash64(place_id), {SKETCH_BITS}) AS places"),
        )
        .withColumn("period", expr("explode(array(lpad(string(year), 4, '0'), 'all'))"))
        .groupBy("period")
        .agg(
            expr("sum(row_count) AS row_count"),
            expr(
                f"theta_sketch_estimate(theta_union_agg(places, {SKETCH_BITS})) AS place_count"
            ),
        )
    )
