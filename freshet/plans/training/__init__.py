"""Training data: train and test tables, data quality checks, and baseline models."""

from freshet.plans.training.checks import (
    check_training_schema,
    profile_features,
    sample_stores,
)
from freshet.plans.training.features import (
    attach_windows_to_reports,
    merge_climate_features,
    merge_collected_features,
    merge_features,
)
from freshet.plans.training.models import predict_flood_risk, predict_flood_severity
from freshet.plans.training.table import (
    build_training_table,
    build_without_weather,
    scale_on_train_rows,
    split_events,
)

__all__ = [
    "attach_windows_to_reports",
    "build_training_table",
    "build_without_weather",
    "check_training_schema",
    "merge_climate_features",
    "merge_collected_features",
    "merge_features",
    "predict_flood_risk",
    "predict_flood_severity",
    "profile_features",
    "sample_stores",
    "scale_on_train_rows",
    "split_events",
]
