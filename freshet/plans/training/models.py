"""Baseline models that measure how well the weather features predict floods.

Both are logistic regressions on a state's weather up to the prediction date. They are trained on
earlier years and evaluated on later ones, because a random split would leak days of the same flood
into both the train and test sets.
"""

import logging
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from freshet.functions.expressions import literal
from freshet.functions.times import in_study_period
from freshet.plans.floods.events import load_flood_events
from freshet.plans.weather.daily import (
    FILL_VALUES,
    aggregate_daily_weather,
    select_state_readings,
)
from freshet.reporting import checkpoint_with_tally
from freshet.workspace import Workspace

log = logging.getLogger(__name__)

HOLDOUT_START_DATE = date(2022, 1, 1)

# Trailing window lengths for mean precipitation, including the current day.
RAIN_WINDOW_DAYS = (1, 3, 7, 30)
REG_PARAM = 0.01


def _feature_array_expr() -> str:
    """Build the feature array: rolling rainfall, daily temperature and humidity, seasonality."""
    window_spec = "PARTITION BY place ORDER BY obs_date"
    rain_exprs = (
        f"log1p(greatest(avg(precipitation) OVER ({window_spec} RANGE {days - 1} PRECEDING), 0))"
        for days in RAIN_WINDOW_DAYS
    )
    imputed_exprs = (
        f"coalesce({name}, {FILL_VALUES[name]})" for name in ("temperature", "humidity")
    )
    season_exprs = (
        f"{trig_fn}(2 * pi() * dayofyear(obs_date) / 365.25D)"
        for trig_fn in ("sin", "cos")
    )
    return f"array({', '.join([*rain_exprs, *imputed_exprs, *season_exprs])})"


def build_daily_features(daily_weather: DataFrame, events: DataFrame) -> DataFrame:
    """Return model ``inputs`` and any flood's ``severity`` per place and study-period day."""
    return (
        daily_weather.selectExpr(
            "place", "obs_date", f"{_feature_array_expr()} AS inputs"
        )
        .filter(in_study_period("obs_date"))
        .join(events, expr("place = location AND obs_date = event_date"), "left")
        .select("place", "obs_date", "inputs", "severity")
    )


def _fit_probability_expr(train_df: DataFrame) -> str:
    """Fit a logistic regression and return it as a standalone SQL expression over ``inputs``."""
    vectors = train_df.select("label", array_to_vector(col("inputs")).alias("features"))
    model = LogisticRegression(regParam=REG_PARAM, tol=1e-4).fit(vectors)
    weights = model.coefficients.toArray().tolist()
    terms = (f"{literal(weight)} * inputs[{i}]" for i, weight in enumerate(weights))
    return f"1 / (1 + exp(-({literal(model.intercept)} + {' + '.join(terms)})))"


def score_holdout(
    daily_features: DataFrame, label_expr: str, held_out_from: date
) -> DataFrame:
    """Return the rows from ``held_out_from`` onward with ``label`` and predicted ``probability``.

    Only earlier rows are used for training. If they have a single class, it is the probability.
    """
    train_filter = f"obs_date < {literal(held_out_from)}"
    examples, positive_rates = checkpoint_with_tally(
        daily_features.selectExpr(
            "place", "obs_date", "inputs", f"int({label_expr}) AS label"
        ),
        train_rate=f"avg(IF({train_filter}, label, NULL))",
        held_out_rate=f"avg(IF({train_filter}, NULL, label))",
    )
    if positive_rates["train_rate"] in (None, 0, 1):
        log.warning(
            "Nothing to learn about %s: the earlier years don't show both outcomes",
            label_expr,
        )
        probability_expr = literal(positive_rates["train_rate"] or 0.0)
    else:
        probability_expr = _fit_probability_expr(examples.filter(train_filter))

    scored = examples.filter(f"NOT {train_filter}").withColumn(
        "probability", expr(probability_expr)
    )
    if positive_rates["held_out_rate"] in (None, 0, 1):
        log.warning(
            "Can't rate the model of %s: the later years don't show both outcomes",
            label_expr,
        )
    else:
        auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
            scored
        )
        log.info(
            "Model of %s: area under the ROC curve %.3f on the later years",
            label_expr,
            auc,
        )
    return scored


def _load_daily_features(ws: Workspace) -> DataFrame:
    daily_weather = aggregate_daily_weather(
        select_state_readings(ws.table("weather"), ws.table("states"))
    )
    return build_daily_features(daily_weather, load_flood_events(ws))


def predict_flood_risk(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    held_out_from: date = HOLDOUT_START_DATE,
) -> DataFrame:
    """Fit daily flood probability per state, including non-flood days, and score the holdout."""
    daily_features = _load_daily_features(Workspace(spark, input_dir, output_dir))
    return score_holdout(
        daily_features, "severity IS NOT NULL", held_out_from
    ).selectExpr(
        "place AS state_name", "obs_date", "label AS flood_risk", "probability"
    )


def predict_flood_severity(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    held_out_from: date = HOLDOUT_START_DATE,
) -> DataFrame:
    """Fit a high-severity classifier on floods with readings and known severity; score holdout."""
    floods = _load_daily_features(Workspace(spark, input_dir, output_dir)).filter(
        "severity != 'Unknown'"
    )
    return score_holdout(floods, "severity = 'High'", held_out_from).selectExpr(
        "obs_date AS event_date", "place AS location", "label AS is_high", "probability"
    )
