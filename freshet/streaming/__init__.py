"""Structured Streaming jobs that incrementally update tables as new files arrive.

Each job reads the Parquet files in ``<landing_dir>/<table>.parquet``; the landing folder defaults
to the input folder. Without a trigger ``interval`` such as "1 minute", a job processes all
available files and returns its table. When restarted with the same output folder, it resumes from
its checkpoint. Late rows are never dropped, regardless of how late they arrive.
"""

from freshet.streaming.flood_events import follow_flood_reports
from freshet.streaming.image_counts import follow_image_log
from freshet.streaming.polls import follow_hourly_conditions, ingest_polls
from freshet.streaming.window_features import follow_readings

__all__ = [
    "follow_flood_reports",
    "follow_hourly_conditions",
    "follow_image_log",
    "follow_readings",
    "ingest_polls",
]
