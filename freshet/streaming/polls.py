"""Streaming jobs that process each weather service poll exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from freshet.functions.times import truncate_to_hour
from freshet.plans.weather.polls import POLL_LOG, parse_state_polls
from freshet.reporting import checkpoint_with_tally
from freshet.settings import MEASURE_COLUMNS, MEASURES
from freshet.sources.keyed import KeyedTable
from freshet.sources.outputs import BatchedTable
from freshet.sources.schemas import INPUT_TABLES
from freshet.sources.tables import stream_table
from freshet.streaming.deliveries import StreamDeduplicator
from freshet.streaming.totals import merge_batch_totals
from freshet.workspace import Workspace

INGESTED_READINGS = BatchedTable("weather/ingested_readings", POLL_LOG.columns)
POLL_QUARANTINE = BatchedTable(
    "weather/poll_quarantine", {**INPUT_TABLES["weather_polls"], "status": "string"}
)
HOURLY_CONDITIONS = KeyedTable(
    "weather/hourly_conditions",
    {
        "city": "string",
        "hour_start": "timestamp_ntz",
        "poll_count": "bigint",
        **MEASURE_COLUMNS,
        "batch": "bigint",
    },
    keys=("city", "hour_start"),
    period="year(hour_start) * 100 + month(hour_start)",
)

INGESTION_DEDUPLICATOR = StreamDeduplicator(INGESTED_READINGS, "poll_id", "fetched_at")
HOURLY_DEDUPLICATOR = StreamDeduplicator(HOURLY_CONDITIONS, "poll_id", "fetched_at")


def ingest_polls(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Append each valid poll to the readings exactly once, and quarantine invalid polls."""
    ws = Workspace(spark, input_dir, output_dir)
    poll_stream = stream_table(spark, landing_dir or input_dir, "weather_polls")

    def parse(polls: DataFrame) -> DataFrame:
        # Only the quarantine needs the payload, so null it for valid polls to reduce shuffle size.
        payload = expr("IF(status = 'good', NULL, payload)")
        return parse_state_polls(polls, ws.table("states")).withColumn(
            "payload", payload
        )

    def write_batch(polls: DataFrame, batch_id: int) -> None:
        valid_df = polls.filter("status = 'good'")
        invalid_df = polls.filter("status != 'good'")
        ws.write_batch(
            batch_id, {INGESTED_READINGS: valid_df, POLL_QUARANTINE: invalid_df}
        )

    INGESTION_DEDUPLICATOR.follow(ws, poll_stream, parse, write_batch, interval)
    return ws.read(INGESTED_READINGS)


def follow_hourly_conditions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the mean weather conditions per monitored state and clock hour."""
    ws = Workspace(spark, input_dir, output_dir)
    poll_stream = stream_table(spark, landing_dir or input_dir, "weather_polls")

    def parse(polls: DataFrame) -> DataFrame:
        parsed = parse_state_polls(polls, ws.table("states"))
        return parsed.select("poll_id", "fetched_at", "status", "city", *MEASURES)

    def write_batch(polls: DataFrame, batch_id: int) -> None:
        batch_totals, metrics = checkpoint_with_tally(
            polls.filter("status = 'good'")
            .groupBy("city", expr(f"{truncate_to_hour('fetched_at')} AS hour_start"))
            .agg(
                expr("count(*) AS poll_count"),
                *(expr(f"sum({m}) AS {m}") for m in MEASURES),
            ),
            months=f"collect_set({HOURLY_CONDITIONS.period})",
        )
        stored_means = ws.read_periods(HOURLY_CONDITIONS, metrics["months"])
        stored_totals = stored_means.withColumns(
            {m: expr(f"{m} * poll_count") for m in MEASURES}
        )
        changed = merge_batch_totals(
            stored_totals, batch_totals, HOURLY_CONDITIONS.keys, batch_id
        ).filter("changed")
        means = changed.withColumns({m: expr(f"{m} / poll_count") for m in MEASURES})
        ws.upsert(HOURLY_CONDITIONS, means)

    HOURLY_DEDUPLICATOR.follow(ws, poll_stream, parse, write_batch, interval)
    return ws.read(HOURLY_CONDITIONS).drop("batch")
