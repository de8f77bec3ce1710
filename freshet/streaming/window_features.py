"""Incrementally update the weather features from a stream of readings.

The streaming query is stateless. Each batch is aggregated into totals per city and day, which are
added to the stored totals, so a late reading simply updates an earlier day. Only windows that
contain a changed day are recomputed, using the stored totals of the surrounding days.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from freshet.operators.sizing import materialize_lookup
from freshet.plans.weather.daily import filter_valid_readings, with_obs_date
from freshet.plans.weather.features import (
    MONTH_DAYS,
    WEEK_DAYS,
    WINDOW_FEATURES,
    compute_daily_totals,
    compute_window_means,
)
from freshet.reporting import checkpoint_with_tally
from freshet.session import run_concurrently
from freshet.settings import DEFAULT_RUN_DATE, MEASURE_COLUMNS
from freshet.sources.keyed import KeyedTable
from freshet.sources.tables import stream_table
from freshet.streaming.runner import run_stream
from freshet.streaming.totals import merge_batch_totals
from freshet.workspace import Workspace

DAILY_TOTALS = KeyedTable(
    "weather/daily_totals",
    {
        "city": "string",
        "obs_date": "date",
        "reading_count": "bigint",
        **MEASURE_COLUMNS,
        "batch": "bigint",
    },
    keys=("city", "obs_date"),
    period="year(obs_date)",
)

# ``aligned_in`` is the id of the batch that last set the weekday on which the city's windows start.
CITY_SPANS = KeyedTable(
    "weather/city_spans",
    {"city": "string", "first_day": "date", "last_day": "date", "aligned_in": "bigint"},
    keys=("city",),
)

# Width in days of the date buckets that a batch uses to look up stored rows.
_BUCKET_DAYS = 32


def _date_bucket(day: str) -> str:
    return f"int(floor(unix_date({day}) / {_BUCKET_DAYS}))"


def _aggregate_batch(readings: DataFrame) -> DataFrame:
    return compute_daily_totals(filter_valid_readings(with_obs_date(readings)))


def find_affected_buckets(
    added: DataFrame, spans: DataFrame, batch: int
) -> tuple[DataFrame, dict]:
    """Return one row per ``city`` and date bucket (``stretch``) to read, with the city's new span.

    These are the buckets around the added days, or the entire span if an earlier first day shifts
    all of the city's windows. Also returns metrics: the buckets' ``years``, and whether any city
    is ``realigned`` or has a ``grown`` span.
    """
    nearby_buckets = (
        _date_bucket(f"obs_date + {offset}")
        for offset in (1 - MONTH_DAYS, 0, MONTH_DAYS - 1)
    )
    all_buckets = f"sequence({_date_bucket('first_day')}, {_date_bucket('last_day')})"
    years = (
        f"year(date_from_unix_date(stretch * {_BUCKET_DAYS} + {n}))"
        for n in (0, _BUCKET_DAYS - 1)
    )
    return materialize_lookup(
        added.selectExpr(
            "city",
            "obs_date",
            f"explode(array({', '.join(nearby_buckets)})) AS stretch",
        )
        .groupBy("city")
        .agg(
            expr("min(obs_date) AS earliest"),
            expr("max(obs_date) AS latest"),
            expr("collect_set(stretch) AS near"),
        )
        .join(spans.toDF("city", "known_from", "known_to", "known_in"), "city", "left")
        .selectExpr(
            "city",
            "near",
            "least(earliest, known_from) AS first_day",
            "greatest(latest, known_to) AS last_day",
            f"IF(datediff(known_from, first_day) % {WEEK_DAYS} = 0, known_in, {batch}) AS aligned_in",
            "NOT (first_day <=> known_from AND last_day <=> known_to) AS grown",
        )
        .selectExpr(
            "* EXCEPT (near)",
            f"explode(IF(aligned_in = {batch}, {all_buckets}, near)) AS stretch",
        ),
        years=f"flatten(collect_set(array({', '.join(years)})))",
        realigned=f"any(aligned_in = {batch})",
        grown="any(grown)",
    )


def merge_batch(ws: Workspace, run_date: date, added: DataFrame, batch: int) -> None:
    """Merge a batch's daily totals into the stored totals and recompute the affected windows.

    The three tables are written concurrently. Totals and spans each record the batch id, so after
    a partial failure, replaying the batch completes the remaining writes without double counting.
    """
    buckets, bucket_metrics = find_affected_buckets(added, ws.read(CITY_SPANS), batch)

    def join_buckets(df: DataFrame, day: str) -> DataFrame:
        return df.withColumn("stretch", expr(_date_bucket(day))).join(
            buckets, ["city", "stretch"]
        )

    stored_totals = join_buckets(
        ws.read_periods(DAILY_TOTALS, bucket_metrics["years"]), "obs_date"
    )
    merged_totals, merge_metrics = checkpoint_with_tally(
        merge_batch_totals(
            stored_totals.select(*DAILY_TOTALS.columns), added, DAILY_TOTALS.keys, batch
        ),
        changed="any(changed)",
    )
    is_affected = f"{batch} IN (batch, aligned_in)"
    windows = compute_window_means(
        join_buckets(merged_totals, "obs_date"), run_date, "first_day", is_affected
    )
    if bucket_metrics["realigned"]:
        stale_keys = (
            join_buckets(
                ws.read_periods(WINDOW_FEATURES, bucket_metrics["years"]),
                "window_start_date",
            )
            .filter(f"datediff(window_start_date, first_day) % {WEEK_DAYS} != 0")
            .select(*WINDOW_FEATURES.keys)
        )
        windows = windows.unionByName(stale_keys, allowMissingColumns=True)

    writes = [
        partial(
            ws.upsert, WINDOW_FEATURES, windows, delete_where="feature_date IS NULL"
        )
    ]
    if merge_metrics["changed"]:
        writes.append(partial(ws.upsert, DAILY_TOTALS, merged_totals.filter("changed")))
    if bucket_metrics["grown"]:
        spans = buckets.filter("grown").select(*CITY_SPANS.columns).distinct()
        writes.append(partial(ws.upsert, CITY_SPANS, spans))
    run_concurrently(ws.spark, *writes)


def follow_readings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    interval: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Maintain the 7-day and 30-day means as readings arrive, in place of the batch job."""
    ws = Workspace(spark, input_dir, output_dir)
    readings = stream_table(spark, landing_dir or input_dir, "weather")
    write_batch = partial(merge_batch, ws, run_date)
    run_stream(
        ws,
        readings,
        WINDOW_FEATURES,
        write_batch,
        interval,
        _aggregate_batch,
        ledger=DAILY_TOTALS,
    )
    return ws.read(WINDOW_FEATURES)
