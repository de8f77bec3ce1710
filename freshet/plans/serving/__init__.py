"""Serving tables and file exports for the dashboard."""

from freshet.plans.serving.dashboard import (
    chart_state,
    export_json_records,
    publish_serving_tables,
)
from freshet.plans.serving.views import query_views, register_views

__all__ = [
    "chart_state",
    "export_json_records",
    "publish_serving_tables",
    "query_views",
    "register_views",
]
