"""Parse readings from the raw responses of a current-conditions weather API."""

import logging
from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from freshet.functions.expressions import evaluate_once
from freshet.functions.times import truncate_to_second
from freshet.operators.keys import keep_last
from freshet.operators.sizing import spread
from freshet.plans.states import build_monitored_lookup
from freshet.reporting import ObservedMetrics
from freshet.settings import COUNTRY_CODE, MEASURE_COLUMNS, MEASURES
from freshet.sources.outputs import CsvFiles, CsvLog
from freshet.workspace import Workspace

log = logging.getLogger(__name__)

READING_COLUMNS = {"city": "string", "obs_time": "timestamp_ntz", **MEASURE_COLUMNS}
SNAPSHOT = CsvFiles("weather/snapshot", READING_COLUMNS)
POLL_LOG = CsvLog(
    "weather/poll_log", {"poll_id": "bigint", **READING_COLUMNS}, "obs_time"
)

# Spark's parser ignores trailing content after a JSON value, so each payload is parsed inside two
# envelopes. No trailing content is valid in both an object and an array, so if both envelopes are
# well-formed, the payload is exactly one JSON value.
_OBJECT_ENVELOPE_EXPR = """concat('{"answer":', answer, '}')"""
_ARRAY_ENVELOPE_EXPR = """concat('{"answer":[', answer, ']}')"""
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    " 'columnNameOfCorruptRecord', 'broken')"
)

# Rules are evaluated in order; the first match determines a rejected poll's status.
_REJECTION_RULES = {
    "no_name": "api_name IS NULL",
    "http_error": "NOT http_status <=> 200",
    "malformed": "NOT well_formed",
    "no_measures": "temperature IS NULL OR humidity IS NULL",
}


def _parse_envelope_expr(envelope: str, *fields: str) -> str:
    """Return SQL that parses ``fields``, setting ``broken`` on malformed JSON or a type mismatch."""
    return f"from_json({envelope}, '{', '.join([*fields, 'broken string'])}', {_STRICT_JSON_OPTIONS})"


def parse_polls(polls: DataFrame) -> DataFrame:
    """Parse the three measures from each payload and add ``status``, 'good' for valid polls."""
    air_expr = _parse_envelope_expr(
        _OBJECT_ENVELOPE_EXPR,
        "answer struct<main struct<temp double, humidity double>>",
    )
    rain_expr = _parse_envelope_expr(
        _ARRAY_ENVELOPE_EXPR, "answer array<struct<rain struct<`1h` double>>>"
    )
    # Reparse corrupt records without data fields to distinguish invalid JSON from a type mismatch.
    well_formed_expr = (
        f"answer IS NOT NULL AND (air.broken IS NULL OR {_parse_envelope_expr(_OBJECT_ENVELOPE_EXPR)}.broken IS NULL)"
        f" AND (rain.broken IS NULL OR {_parse_envelope_expr(_ARRAY_ENVELOPE_EXPR)}.broken IS NULL)"
    )
    rejection_cases = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in _REJECTION_RULES.items()
    )
    return (
        polls.selectExpr("*", "IF(http_status = 200, payload, NULL) AS answer")
        .selectExpr(
            "*", f"inline(array(struct({air_expr} AS air, {rain_expr} AS rain)))"
        )
        .selectExpr(
            "* EXCEPT (answer, air, rain)",
            f"{evaluate_once(well_formed_expr)} AS well_formed",
            "IF(air.broken IS NULL, air.answer.main.temp, NULL) AS temperature",
            "IF(air.broken IS NULL, air.answer.main.humidity, NULL) AS humidity",
            "nvl(IF(rain.broken IS NULL, get(rain.answer, 0).rain.`1h`, NULL), 0) AS precipitation",
        )
        .selectExpr(
            "* EXCEPT (well_formed)",
            f"CASE {rejection_cases} ELSE 'good' END AS status",
        )
    )


def parse_state_polls(polls: DataFrame, states: DataFrame) -> DataFrame:
    """Parse polls and add their state as ``city``, marking valid unmatched polls 'unmonitored'."""
    state_lookup = build_monitored_lookup(
        states, f"concat(capital, ',{COUNTRY_CODE}') AS api_name", "state_name AS city"
    )
    return (
        parse_polls(polls)
        .join(state_lookup, "api_name", "left")
        .selectExpr(
            "* EXCEPT (status)",
            f"{truncate_to_second('fetched_at')} AS obs_time",
            "IF(status = 'good' AND city IS NULL, 'unmonitored', status) AS status",
        )
    )


def get_latest_conditions(parsed_polls: DataFrame) -> DataFrame:
    """Return the latest valid poll for each city."""
    valid_polls = parsed_polls.filter("status = 'good'").selectExpr(
        "substring_index(api_name, ',', 1) AS city",
        "fetched_at AS obs_time",
        "poll_id",
        *MEASURES,
    )
    return keep_last(valid_polls, ["city"], ["obs_time", "poll_id"]).drop("poll_id")


def _count_skipped_polls(parsed_polls: DataFrame) -> ObservedMetrics:
    reasons = (*_REJECTION_RULES, "unmonitored")
    return ObservedMetrics(
        parsed_polls, **{reason: f"count_if(status = '{reason}')" for reason in reasons}
    )


def collect_snapshot(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the current-conditions snapshot with the latest reading for each polled city."""
    ws = Workspace(spark, input_dir, output_dir)
    skip_metrics = _count_skipped_polls(parse_polls(spread(ws.table("weather_polls"))))
    snapshot = ws.write(SNAPSHOT, get_latest_conditions(skip_metrics.rows))
    log.info("Polls left out of the snapshot: %s", skip_metrics.values())
    return snapshot


def append_polls(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    since: date = date.min,
    before: date = date.max,
) -> DataFrame:
    """Append monitored states' readings fetched in ``[since, before)`` to the poll log.

    Idempotent: polls already in the log are skipped, so date ranges can overlap or be rerun.
    """
    ws = Workspace(spark, input_dir, output_dir)
    polls = ws.table("weather_polls").filter(
        f"fetched_at >= TIMESTAMP_NTZ '{since}' AND fetched_at < TIMESTAMP_NTZ '{before}'"
    )
    skip_metrics = _count_skipped_polls(
        parse_state_polls(spread(polls), ws.table("states"))
    )
    readings = (
        skip_metrics.rows.filter("status = 'good'").select(*POLL_LOG.columns).distinct()
    )
    existing_polls = POLL_LOG.read_months(spark, ws.path(POLL_LOG), since, before)
    is_full_load = (since, before) == (date.min, date.max)
    ws.append(
        POLL_LOG,
        readings.join(existing_polls, "poll_id", "left_anti"),
        complete=is_full_load,
    )
    log.info("Polls left out of the log: %s", skip_metrics.values())
    return ws.read(POLL_LOG)


def backfill_poll_log(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    breaks: Sequence[date] = (date(2025, 6, 1),),
) -> DataFrame:
    """Backfill the poll log from all raw polls, in date-range batches split at ``breaks``."""
    ws = Workspace(spark, input_dir, output_dir)
    for since, before in pairwise([date.min, *sorted(breaks), date.max]):
        append_polls(spark, input_dir, ws.output_dir, since, before)
    return ws.read(POLL_LOG)


def report_poll_outcomes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count distinct polls by date and status, to distinguish service outages from bad requests."""
    ws = Workspace(spark, input_dir)
    return (
        parse_state_polls(spread(ws.table("weather_polls")), ws.table("states"))
        .groupBy(expr("CAST(fetched_at AS DATE) AS fetch_date"), "status")
        .agg(
            expr("count(DISTINCT poll_id) AS poll_count"),
            expr("count(*) AS delivery_count"),
        )
    )
