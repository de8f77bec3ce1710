"""Tests for streaming jobs restarted between input batches with late and duplicate rows."""

import os
import random
import shutil
from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from freshet import streaming
from freshet.functions.expressions import ddl
from freshet.plans import weather
from freshet.plans.weather import sql
from freshet.plans.weather.daily import with_obs_date
from freshet.plans.weather.features import WINDOW_FEATURES, compute_daily_totals
from freshet.settings import DEFAULT_RUN_DATE
from freshet.sources.schemas import INPUT_TABLES
from freshet.streaming.polls import INGESTED_READINGS, POLL_QUARANTINE
from freshet.streaming.window_features import CITY_SPANS, DAILY_TOTALS, merge_batch
from freshet.workspace import Workspace
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    read_data_files,
    make_df,
    make_poll,
    populate_small_country,
    make_state,
)

EPOCH_WEEK = date(1969, 12, 29)


def crash_after(method_name, job, spark, inputs, output):
    """Run a streaming job and fail it mid-batch, right after the named ``Workspace`` method returns."""
    original_method = getattr(Workspace, method_name)

    def call_then_crash(*args, **kwargs):
        original_method(*args, **kwargs)
        raise OSError("power cut")

    with pytest.MonkeyPatch.context() as mp:
        mp.setattr(Workspace, method_name, call_then_crash)
        with pytest.raises(StreamingQueryException, match="power cut"):
            job(spark, inputs.dir, output)


def test_polls_are_ingested_exactly_once(spark, inputs, output):
    inputs.add("states", [make_state("Alpha", 1)])
    failed_poll = make_poll(2, http_status=500, payload="oops")
    inputs.add("weather_polls", [make_poll(1), make_poll(1), failed_poll])
    streaming.ingest_polls(spark, inputs.dir, output)
    late_poll = make_poll(3, fetched_at=datetime(2001, 1, 1))
    inputs.add(
        "weather_polls",
        [make_poll(1), failed_poll, late_poll, make_poll(4, api_name="Elsewhere,NG")],
    )
    crash_after("write_batch", streaming.ingest_polls, spark, inputs, output)
    assert_rows_equal(
        streaming.ingest_polls(spark, inputs.dir, output).select("poll_id"),
        [(1,), (3,)],
    )
    quarantine_df = Workspace(spark, inputs.dir, output).read(POLL_QUARANTINE)
    assert_rows_equal(
        quarantine_df.selectExpr("poll_id", "status", "payload IS NOT NULL"),
        [(2, "http_error", True), (4, "unmonitored", True)],
    )


def test_late_poll_updates_hourly_aggregate(spark, inputs, output):
    inputs.add("states", [make_state("Alpha", 1)])
    hour = datetime(2025, 5, 1, 9)
    later_hour = datetime(2025, 6, 30)
    first_poll = make_poll(1, fetched_at=hour, temperature=10)
    inputs.add(
        "weather_polls",
        [first_poll, make_poll(2, fetched_at=later_hour, temperature=5)],
    )
    streaming.follow_hourly_conditions(spark, inputs.dir, output)
    late_poll = make_poll(3, fetched_at=hour.replace(minute=59), temperature=20)
    inputs.add("weather_polls", [first_poll, late_poll])
    crash_after("upsert", streaming.follow_hourly_conditions, spark, inputs, output)
    assert_rows_equal(
        streaming.follow_hourly_conditions(spark, inputs.dir, output),
        [("Alpha", hour, 2, 15.0, 50.0, 0.0), ("Alpha", later_hour, 1, 5.0, 50.0, 0.0)],
    )


def test_earlier_start_date_realigns_city_windows(spark, inputs, output):
    inputs.add(
        "weather",
        [
            (1, "Moved", "2020-01-10", 10, 50, 1),
            (2, "Moved", "2020-01-20", 20, 60, 2),
            (3, "Added to", "2020-01-10", 30, 70, 3),
            (4, "Untouched", "2020-01-10", 30, 70, 3),
            (5, None, "2020-01-10", 1, 1, 1),
        ],
    )
    streaming.follow_readings(spark, inputs.dir, output)
    inputs.add(
        "weather",
        [(6, "Moved", "2020-01-01"), (7, "Added to", "2020-01-10"), (8, "Moved")],
    )
    crash_after("upsert", streaming.follow_readings, spark, inputs, output)
    result_df = streaming.follow_readings(spark, inputs.dir, output)
    assert_rows_equal(
        result_df, weather.update_window_features(spark, inputs.dir).collect()
    )
    start_days_df = result_df.filter("city = 'Moved'").selectExpr(
        "day(window_start_date)"
    )
    assert_rows_equal(start_days_df, [(1,), (8,), (15,)])


def test_new_file_with_old_modification_time_is_read(spark, inputs, output):
    inputs.add("weather", [(1, "Fresh", "2020-01-01", 1, 1, 1)])
    streaming.follow_readings(spark, inputs.dir, output)
    existing_files = set((inputs.folder / "weather.parquet").iterdir())
    inputs.add("weather", [(2, "Archived", "2015-01-01", 1, 1, 1)])
    for path in set((inputs.folder / "weather.parquet").iterdir()) - existing_files:
        os.utime(path, (datetime(2015, 1, 2).timestamp(),) * 2)
    result_df = streaming.follow_readings(spark, inputs.dir, output)
    assert_rows_equal(result_df.select("city"), [("Fresh",), ("Archived",)])


def test_windows_match_batch_result_for_out_of_order_readings(spark, inputs, output):
    rng = random.Random(12)
    for _ in range(3):
        days = (date(2020, 1, 1) + timedelta(rng.randrange(120)) for _ in range(600))
        inputs.add(
            "weather", [(0, str(rng.randrange(200)), str(d), 1, 2, d.day) for d in days]
        )
        result_df = streaming.follow_readings(spark, inputs.dir, output)
    assert_matches_sql(result_df, inputs.dir, sql.WINDOW_FEATURES)


def test_image_log_is_deduplicated_to_first_line_per_image(spark, inputs, output):
    inputs.add(
        "image_log", [(2, "A,1,South"), (1, "A,1,North"), (3, "B,pending,North")]
    )
    streaming.follow_image_log(spark, inputs.dir, output)
    inputs.add(
        "image_log",
        [(4, "A,1,South"), (5, "B,1,North"), (6, "C,1,North"), (7, "D,1,East")],
    )
    crash_after("upsert", streaming.follow_image_log, spark, inputs, output)
    counts_df = streaming.follow_image_log(spark, inputs.dir, output)
    assert_rows_equal(counts_df, [("North", EPOCH_WEEK, 2), ("East", EPOCH_WEEK, 1)])


def test_late_line_with_lower_line_number_reassigns_image_count(spark, inputs, output):
    inputs.add(
        "image_log",
        [(7, "A,1,North"), (8, "B,1,West"), (9, "C,1,West"), (6, "D,,North")],
    )
    streaming.follow_image_log(spark, inputs.dir, output)
    late_lines = ["A,1,South", "B,400000000,West", "C,pending,West", "D,1,South"]
    inputs.add("image_log", enumerate(late_lines))
    crash_after("read_periods", streaming.follow_image_log, spark, inputs, output)
    assert_rows_equal(
        streaming.follow_image_log(spark, inputs.dir, output),
        [("South", EPOCH_WEEK, 2), ("West", EPOCH_WEEK + timedelta(7), 1)],
    )


def test_micro_batch_reads_only_affected_partitions_and_writes_only_affected_windows(
    spark, inputs, output, monkeypatch
):
    days = (date(2018, 1, 1) + timedelta(n) for n in range(3 * 365))
    inputs.add("weather", [(0, "Town", str(day), 1, 1, 1) for day in days])
    streaming.follow_readings(spark, inputs.dir, output)
    existing_files = read_data_files(output)
    files_read = []
    read_periods = Workspace.read_periods

    def record_input_files(*args):
        df = read_periods(*args)
        files_read.extend(df.inputFiles())
        return df

    monkeypatch.setattr(Workspace, "read_periods", record_input_files)
    inputs.add(
        "weather", [(1, "Town", day, 3, 3, 3) for day in ("2018-06-04", "2020-06-01")]
    )
    result_df = streaming.follow_readings(spark, inputs.dir, output)
    assert_matches_sql(result_df, inputs.dir, sql.WINDOW_FEATURES)
    files_written = [
        name for name in read_data_files(output) if name not in existing_files
    ]
    assert (len(files_read), len(files_written)) == (2, 4)
    assert not any("/period=2019/" in name for name in files_read + files_written)
    assert (
        spark.read.parquet(f"{output}/{WINDOW_FEATURES.name}/000000001-changes").count()
        == 10
    )
    assert not Path(output, "_streams", WINDOW_FEATURES.name, "state").exists()


@pytest.mark.parametrize(
    "lost", [DAILY_TOTALS, CITY_SPANS, WINDOW_FEATURES], ids=lambda table: table.name
)
def test_replayed_batch_completes_missing_writes_and_is_idempotent(
    spark, inputs, output, lost
):
    ws = Workspace(spark, inputs.dir, output)
    original_upsert = Workspace.upsert

    def prepare_merge(batch_id, *city_days):
        inputs.add(
            "weather",
            rows := [(0, city, day, 10 + batch_id, 50, 1) for city, day in city_days],
        )
        totals_df = compute_daily_totals(
            with_obs_date(make_df(spark, ddl(INPUT_TABLES["weather"]), rows))
        )
        return partial(merge_batch, ws, DEFAULT_RUN_DATE, totals_df, batch_id)

    def upsert_except_lost_table(self, table, *args, **kwargs):
        if table is not lost:
            original_upsert(self, table, *args, **kwargs)

    prepare_merge(
        0, ("Moved", "2020-01-10"), ("Moved", "2021-03-01"), ("In step", "2020-01-15")
    )()
    merge_late_batch = prepare_merge(
        1, ("Moved", "2020-01-01"), ("Moved", "2020-01-10"), ("In step", "2020-01-01")
    )
    with patch.object(Workspace, "upsert", upsert_except_lost_table):
        merge_late_batch()
    merge_late_batch()
    totals_files = read_data_files(ws.path(DAILY_TOTALS))
    merge_late_batch()
    assert read_data_files(ws.path(DAILY_TOTALS)) == totals_files
    assert_matches_sql(ws.read(WINDOW_FEATURES), inputs.dir, sql.WINDOW_FEATURES)


@pytest.mark.parametrize("older", [False, True], ids=["lost", "restored from a backup"])
def test_stream_fails_when_checkpoint_is_behind_daily_totals(
    spark, inputs, tmp_path, older
):
    live_dir = tmp_path / "live"
    restored_dir = tmp_path / "restored"
    for batch_id in range(3 if older else 1):
        inputs.add("weather", [(batch_id, "Town", "2020-01-01", 1, 1, 1)])
        streaming.follow_readings(spark, inputs.dir, str(live_dir))
        if older and batch_id == 0:
            shutil.copytree(live_dir / "_streams", restored_dir / "_streams")
    shutil.copytree(live_dir / "weather", restored_dir / "weather")
    inputs.add("weather", [(9, "Town", "2020-01-01", 5, 5, 5)])
    with pytest.raises(StreamingQueryException, match="would lose or double rows"):
        streaming.follow_readings(spark, inputs.dir, str(restored_dir))
    assert read_data_files(restored_dir / "weather") == read_data_files(
        live_dir / "weather"
    )


def test_polls_are_not_reingested_after_checkpoint_loss(
    spark, inputs, output, tmp_path
):
    inputs.add("states", [make_state("Alpha", 1)])
    inputs.add("weather_polls", [make_poll(1)])
    streaming.ingest_polls(spark, inputs.dir, output)
    shutil.copytree(
        output, tmp_path / "moved", ignore=shutil.ignore_patterns("_streams")
    )
    with pytest.raises(StreamingQueryException, match="would lose or double rows"):
        streaming.ingest_polls(spark, inputs.dir, str(tmp_path / "moved"))


def test_state_stays_bounded_and_very_late_polls_are_ingested_once(
    spark, inputs, output
):
    def make_polls_for_year(year):
        days = (datetime(year, 1, 1) + timedelta(n // 10) for n in range(100))
        return [
            make_poll(1000 * year + n, fetched_at=day) for n, day in enumerate(days)
        ]

    inputs.add("states", [make_state("Alpha", 1)])
    state_row_counts = []
    checkpoint_dir = f"{output}/_streams/{INGESTED_READINGS.name}"
    unseen_polls = [
        make_poll(year, fetched_at=datetime(year, 1, 1)) for year in (1960, 2020)
    ]
    late_polls_by_year = {
        2020: [],
        2022: make_polls_for_year(2020) + unseen_polls,
        2025: make_polls_for_year(2020) + unseen_polls,
    }
    for year, late_polls in late_polls_by_year.items():
        inputs.add("weather_polls", make_polls_for_year(year) + late_polls * 2)
        readings_df = streaming.ingest_polls(spark, inputs.dir, output)
        state_row_counts.append(spark.read.load(checkpoint_dir, "statestore").count())
    assert len(set(state_row_counts)) == 1 and 0 < state_row_counts[0] <= 50
    expected_polls = sum(map(make_polls_for_year, late_polls_by_year), unseen_polls)
    assert_rows_equal(
        readings_df.select("poll_id"), [(poll["poll_id"],) for poll in expected_polls]
    )


def test_late_report_replaces_higher_id_report_but_not_archive_event(
    spark, inputs, output
):
    populate_small_country(inputs)
    inputs.add("gazetteer", [("2", "Alpha Town", None, None, "01")])
    streaming.follow_flood_reports(spark, inputs.dir, output)
    inputs.add(
        "flood_reports",
        [
            (0, "g-1", "2020-02-01", "2020-03-01"),
            (5, "g-1", "2020-02-01"),
            (-1, "g-2", "2020-01-01"),
        ],
    )
    crash_after("upsert", streaming.follow_flood_reports, spark, inputs, output)
    assert_rows_equal(
        streaming.follow_flood_reports(spark, inputs.dir, output),
        [
            (date(2020, 1, 1), "Alpha", "Nigeria", "Low", "archive", 1),
            (date(2020, 2, 1), "Beta", "Nigeria", "High", "reports", 0),
        ],
    )


def test_stream_over_full_table_matches_batch_result(spark, sample):
    assert_matches_sql(
        streaming.follow_readings(spark, sample), sample, sql.WINDOW_FEATURES
    )


def test_stream_without_input_files_returns_empty_table(spark, inputs):
    inputs.add("states", [make_state("Alpha", 1)])
    (inputs.folder / "weather_polls.parquet").mkdir()
    assert_rows_equal(streaming.ingest_polls(spark, inputs.dir), [])
