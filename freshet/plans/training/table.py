"""The training table: flood events joined to same-day readings, scaled, labeled and split."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from freshet.operators.keys import anti_join_null_safe
from freshet.operators.scaling import (
    compute_count_and_ranges,
    min_max_scale,
    scale_by_ranges,
)
from freshet.operators.sizing import broadcast_if_few_rows
from freshet.operators.splits import split_exact, split_stable
from freshet.plans.floods.events import EVENT_KEY, load_study_events
from freshet.plans.states import with_place
from freshet.plans.weather.daily import FILL_VALUES, with_obs_date
from freshet.reporting import ObservedMetrics, checkpoint_with_tally
from freshet.session import checkpoint
from freshet.settings import MEASURE_COLUMNS, MEASURES
from freshet.sources.outputs import (
    CsvFiles,
    Output,
    ParquetTable,
    PartitionedTable,
    WideCsvFiles,
)
from freshet.workspace import Workspace

log = logging.getLogger(__name__)

ROW_KEY = (*EVENT_KEY, "obs_id")
_ROW_COLUMNS = {
    "event_date": "date",
    "location": "string",
    "obs_id": "bigint",
    "country": "string",
    "severity": "string",
    **MEASURE_COLUMNS,
}
TRAINING_TABLE = PartitionedTable(
    "training/base",
    {**_ROW_COLUMNS, "flood_risk": "int", "split": "string"},
    partition="split",
)

_LABEL_EXPR = "int(severity != 'No Flood') AS flood_risk"
_RAW_MEASURES = [f"{measure} AS raw_{measure}" for measure in MEASURES]


def _with_null_readings(events: DataFrame) -> DataFrame:
    """Add null ``obs_id`` and measure columns to the events."""
    null_measures = (f"double(NULL) AS {measure}" for measure in MEASURES)
    return events.selectExpr("*", "bigint(NULL) AS obs_id", *null_measures)


def _extent(day: str) -> dict[str, str]:
    return {"size": "count(*)", "first": f"min({day})", "last": f"max({day})"}


def _build_imputed_rows(ws: Workspace, name: str) -> DataFrame:
    """Join events to readings on place and date, keep unmatched events, and impute null measures.

    An outer join would shuffle all readings. An inner join can broadcast the events or split a
    skewed date, so unmatched events are unioned in afterwards. The join result is materialized as
    ``<name>_readings``, because scaling and splitting each scan a few of its columns.
    """
    events, event_stats = checkpoint_with_tally(
        load_study_events(ws), **_extent("event_date")
    )
    log.info("Flood events: %(size)d from %(first)s to %(last)s", event_stats)
    if not ws.has_table("weather"):
        log.warning("There is no weather table; every event gets the fill values")
        return _with_null_readings(events).fillna(FILL_VALUES)
    weather = ObservedMetrics(with_obs_date(ws.table("weather")), **_extent("obs_date"))
    readings = with_place(weather.rows, ws.table("states"))
    join_condition = expr("place = location AND obs_date = event_date")
    lookup = broadcast_if_few_rows(events, event_stats["size"])
    staging_table = ParquetTable(f"{name}_readings", _ROW_COLUMNS)
    matched = ws.write(staging_table, readings.join(lookup, join_condition))
    log.info("Weather readings: %(size)d from %(first)s to %(last)s", weather.values())
    unmatched = anti_join_null_safe(
        events, matched.select(*EVENT_KEY).distinct(), EVENT_KEY
    )
    return matched.unionByName(_with_null_readings(checkpoint(unmatched))).fillna(
        FILL_VALUES
    )


def build_split_exports(
    name: str, rows: DataFrame, plain_texts: bool = False, **runs: Sequence[str]
) -> dict[Output, DataFrame]:
    """Map the CSV outputs ``<name>_train`` and ``<name>_test`` to their rows.

    Uses ``WideCsvFiles`` if ``runs`` (pre-serialized column groups) are given.
    """
    output_factory = (
        partial(WideCsvFiles, runs=runs, plain_texts=plain_texts) if runs else CsvFiles
    )
    columns = {
        column: dtype for column, dtype in rows.dtypes if column not in ("split", *runs)
    }
    return {
        output_factory(f"{name}_{split}", columns): rows.filter(
            f"split = '{split}'"
        ).drop("split")
        for split in ("train", "test")
    }


def build_training_table(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join events to same-day readings, then impute, scale, label and split 80/20."""
    ws = Workspace(spark, input_dir, output_dir)
    imputed = _build_imputed_rows(ws, TRAINING_TABLE.name)
    row_count, ranges = compute_count_and_ranges(imputed, MEASURES)
    rows = split_exact(scale_by_ranges(imputed, ranges), ROW_KEY, rows=row_count)
    training_df = ws.write(TRAINING_TABLE, rows.selectExpr("*", _LABEL_EXPR))
    ws.write_all(build_split_exports(TRAINING_TABLE.name, training_df))
    return training_df


def build_without_weather(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build train and test files from events only, as a fallback when no readings are available."""
    ws = Workspace(spark, input_dir, output_dir)
    log.warning(
        "Building the training table without weather; every event gets the fill values"
    )
    imputed = _with_null_readings(checkpoint(load_study_events(ws))).fillna(FILL_VALUES)
    labeled = split_exact(imputed, ROW_KEY).selectExpr(
        *EVENT_KEY,
        "country",
        "severity",
        *_RAW_MEASURES,
        *MEASURES,
        _LABEL_EXPR,
        "split",
    )
    rows = min_max_scale(labeled, MEASURES)
    ws.write_all(build_split_exports("training/events_only", rows))
    return rows


def scale_on_train_rows(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Min-max scale all rows using ranges fitted on the train split, to avoid test data leakage."""
    imputed = _build_imputed_rows(
        Workspace(spark, input_dir, output_dir), "training/train_scaled"
    )
    rows = split_exact(imputed, ROW_KEY).selectExpr(
        *ROW_KEY, "split", *_RAW_MEASURES, *MEASURES
    )
    return min_max_scale(rows, MEASURES, fit_on=rows.filter("split = 'train'"))


def split_events(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split events roughly 80/20, keeping assignments stable when new events are added."""
    events = load_study_events(Workspace(spark, input_dir, output_dir))
    return split_stable(events.select(*EVENT_KEY, "severity"), EVENT_KEY)
