"""Find nearby weather stations, assign them to states and collect their daily history."""

import logging

from pyspark.sql import DataFrame, SparkSession

from freshet.functions.times import in_study_period
from freshet.operators.assignment import assign_greedily
from freshet.operators.proximity import find_k_nearest_sites, find_nearest_site
from freshet.operators.sizing import broadcast_if_source_small
from freshet.plans.states import select_monitored_states
from freshet.reporting import checkpoint_with_tally
from freshet.settings import MEASURE_COLUMNS
from freshet.sources.outputs import CsvFiles
from freshet.workspace import Workspace

log = logging.getLogger(__name__)

# Candidate limit and search radius for the nearest-station search around each state capital.
MAX_CANDIDATE_STATIONS = 10
RADIUS_KM = 50.0

STATION_HISTORY = CsvFiles(
    "weather/station_history",
    {"city": "string", "station_id": "string", "obs_date": "date", **MEASURE_COLUMNS},
)

_DAY_COUNT = (
    f"coalesce(array_size(filter(daily.obs_date, day -> {in_study_period('day')})), 0)"
)


def find_stations_near_capitals(stations: DataFrame, states: DataFrame) -> DataFrame:
    """Rank each monitored state's candidate stations by distance and count their days of data."""
    capitals = select_monitored_states(
        states,
        "state_name",
        "list_pos",
        "capital_lat AS latitude",
        "capital_lon AS longitude",
    )
    sites = stations.selectExpr(
        "station_id", "latitude", "longitude", f"{_DAY_COUNT} AS day_count"
    )
    return find_k_nearest_sites(
        capitals, "state_name", sites, "station_id", MAX_CANDIDATE_STATIONS, RADIUS_KM
    )


def assign_state_stations(stations: DataFrame, states: DataFrame) -> DataFrame:
    """Greedily assign each monitored state the nearest unassigned station with data.

    States are processed in ``list_pos`` order. Returns one row per state, even if it is unassigned.
    """
    candidates = find_stations_near_capitals(stations, states).filter("day_count > 0")
    assignments = assign_greedily(
        candidates, turn="list_pos", item="station_id", preference="position"
    )
    return (
        select_monitored_states(states, "state_name")
        .join(assignments, "state_name", "left")
        .select("state_name", "station_id", "position", "distance_km")
    )


def list_nearest_stations(spark: SparkSession, input_dir: str) -> DataFrame:
    """List up to ten nearest stations within 50 km of each monitored capital."""
    ws = Workspace(spark, input_dir)
    return find_stations_near_capitals(ws.table("stations"), ws.table("states")).select(
        "state_name", "position", "station_id", "distance_km", "day_count"
    )


def assign_stations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each monitored state a distinct station, so no station history is double-counted."""
    ws = Workspace(spark, input_dir)
    return assign_state_stations(ws.table("stations"), ws.table("states"))


def collect_station_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the daily records of each state's assigned station for the study period.

    If no state has a station, the write is skipped and any existing history is preserved.
    """
    ws = Workspace(spark, input_dir, output_dir)
    stations = ws.table("stations")
    states = ws.table("states")
    assignments, metrics = checkpoint_with_tally(
        assign_state_stations(stations, states),
        served="count(station_id)",
        unserved="sort_array(collect_set(IF(station_id IS NULL, state_name, NULL)))",
    )
    history = (
        stations.join(broadcast_if_source_small(assignments, states), "station_id")
        .selectExpr("state_name AS city", "station_id", "inline(daily)")
        .filter(in_study_period("obs_date"))
        .withColumnsRenamed(
            {"tavg": "temperature", "rhum": "humidity", "prcp": "precipitation"}
        )
        .select(*STATION_HISTORY.columns)
    )
    if metrics["unserved"]:
        log.warning("States left without a station: %s", ", ".join(metrics["unserved"]))
    return ws.write(STATION_HISTORY, history) if metrics["served"] else history


def link_places_to_stations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Link every gazetteer place to the nearest station with data, if there is one within 50 km."""
    ws = Workspace(spark, input_dir)
    places = ws.table("gazetteer")
    stations_with_data = ws.table("stations").filter(f"{_DAY_COUNT} > 0")
    nearest = find_nearest_site(
        places, "place_id", stations_with_data, "station_id", RADIUS_KM
    )
    return places.join(nearest, "place_id", "left").select(
        "place_id", "station_id", "distance_km"
    )
