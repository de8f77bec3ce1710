"""Compare each flood event's features before and after a refresh, e.g. for a weather backfill."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from freshet.plans.floods.events import EVENT_KEY
from freshet.plans.refresh.stages import refresh_all
from freshet.plans.training.features import FEATURE_TABLE
from freshet.plans.weather.features import WINDOW_FEATURES
from freshet.session import checkpoint
from freshet.settings import DEFAULT_RUN_DATE
from freshet.workspace import Workspace

_COUNT_METRICS = ("rows", "windows")
_MEAN_METRICS = ("avg_temperature_7d", "avg_precipitation_30d")


def _load_event_metrics(ws: Workspace, suffix: str) -> DataFrame:
    """Return each event's feature row count, shared weather means and its state's window count."""
    windows_by_location = ws.read(WINDOW_FEATURES).groupBy(
        expr("lower(city) AS location")
    )
    return (
        ws.read(FEATURE_TABLE)
        .groupBy(*EVENT_KEY)
        .agg(
            expr("count(*) AS rows"),
            *(expr(f"max({metric}) AS {metric}") for metric in _MEAN_METRICS),
        )
        .join(windows_by_location.agg(expr("count(*) AS windows")), "location", "left")
        .withColumnsRenamed(
            {name: f"{name}_{suffix}" for name in (*_COUNT_METRICS, *_MEAN_METRICS)}
        )
    )


def _get_before_after_columns(metrics: tuple[str, ...]) -> list[str]:
    return [f"{name}_{suffix}" for name in metrics for suffix in ("before", "after")]


def refresh_and_compare(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Refresh a populated output directory and return each event's before and after metrics."""
    ws = Workspace(spark, input_dir, output_dir)
    if not ws.has(FEATURE_TABLE):
        raise FileNotFoundError(f"{ws.output_dir} has no feature table to compare with")
    before = checkpoint(_load_event_metrics(ws, "before"))
    refresh_all(spark, input_dir, ws.output_dir, run_date)
    return (
        before.join(_load_event_metrics(ws, "after"), list(EVENT_KEY), "full")
        .select(
            *EVENT_KEY,
            *_get_before_after_columns(_COUNT_METRICS),
            *_get_before_after_columns(_MEAN_METRICS),
        )
        .fillna(0, _get_before_after_columns(_COUNT_METRICS))
    )
