"""The full refresh, and the command line that starts it."""

import inspect
import logging
import os
import threading
from datetime import date

import pytest

from freshet import cli
from freshet.plans import refresh
from freshet.plans.floods.events import EVENTS
from freshet.plans.landuse import select_parcels_in_box
from freshet.plans.refresh import stages
from freshet.plans.training.features import FEATURE_SOURCES
from freshet.plans.weather.features import WINDOW_FEATURES
from freshet.workspace import Workspace
from tests.support import Inputs, assert_rows_equal, populate_small_country

ROW_COUNTS = {
    "flood_archive_extract": 1,
    "flood_reports_extract": 1,
    "flood_events_merge": 2,
    "landuse_clean_repair": 1,
    "image_metadata_init": 3,
    "image_weekly_features": 3,
    "weather_window_features": 2,
    "landuse_area_update": 2,
    "training_table_build": 3,
    "training_feature_merge": 3,
    "serving_tables_publish": 10,
}


@pytest.fixture
def stages_run(caplog):
    """A function that tells which stages have started since it was last called."""
    caplog.set_level(logging.INFO, refresh.__name__)

    def since_last_call():
        names = {
            record.args[0] for record in caplog.records if record.msg == "Running %s"
        }
        caplog.clear()
        return names

    return since_last_call


def test_a_planned_stop_runs_every_stage_once(spark, inputs, caplog):
    caplog.set_level(logging.INFO, refresh.__name__)
    populate_small_country(inputs)
    assert_rows_equal(refresh.rehearse_restart(spark, inputs.dir), ROW_COUNTS.items())
    assert sum(record.msg == "Running %s" for record in caplog.records) == len(
        ROW_COUNTS
    )


def test_a_failed_run_resumes_with_the_half_written_stage(
    spark, inputs, output, stages_run
):
    populate_small_country(inputs)
    merge_features = stages.merge_features

    def crash_after_writing(*arguments):
        merge_features(*arguments)
        raise OSError("disk full")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="disk full"
    ):
        patch.setattr(stages, "merge_features", crash_after_writing)
        refresh.refresh_all(spark, inputs.dir, output)
    assert "serving_tables_publish" not in stages_run()
    assert_rows_equal(
        refresh.refresh_all(spark, inputs.dir, output), ROW_COUNTS.items()
    )
    assert stages_run() == {"training_feature_merge", "serving_tables_publish"}


def test_a_stage_holds_up_only_those_that_wait_for_it(
    spark, inputs, output, stages_run, monkeypatch
):
    populate_small_country(inputs)
    build = stages.build_training_table
    built = threading.Event()

    def build_and_tell(*arguments):
        build(*arguments)
        built.set()

    def fail_late(*_):
        assert built.wait(120), "the training table waited for the parcels"
        raise OSError("disk full")

    monkeypatch.setattr(stages, "build_training_table", build_and_tell)
    monkeypatch.setattr(stages, "repair_land_use", fail_late)
    with pytest.raises(OSError, match="disk full"):
        refresh.refresh_all(spark, inputs.dir, output)
    held_up = {
        "landuse_area_update",
        "training_feature_merge",
        "serving_tables_publish",
    }
    assert stages_run() == ROW_COUNTS.keys() - held_up


def test_a_new_run_date_takes_in_new_rows(spark, inputs, output, stages_run):
    populate_small_country(inputs)
    refresh.refresh_all(spark, inputs.dir, output, stop_after="flood_events_merge")
    assert stages_run() == set(list(ROW_COUNTS)[:3])
    inputs.add("flood_reports", [(2, "g-1", "2021-01-01")])
    refresh.refresh_all(
        spark, inputs.dir, output, date(2025, 7, 2), "weather_window_features"
    )
    ws = Workspace(spark, inputs.dir, output)
    assert ws.read(EVENTS).count() == 3
    assert_rows_equal(
        ws.read(WINDOW_FEATURES).select("feature_date").distinct(),
        [(date(2025, 7, 2),)],
    )


def test_a_second_refresh_retires_windows_that_an_earlier_reading_moved(
    spark, inputs, output
):
    populate_small_country(inputs, leave_out="weather")
    first, second = (Inputs(inputs.folder / name) for name in ("first", "second"))
    reading = (1, "Alpha", "2020-01-01", 20)
    first.add("weather", [reading, (2, "Elsewhere", "2020-01-01", 5)])
    second.add(
        "weather",
        [reading, (3, "Alpha", "2019-12-29", 40), (4, "Alpha", "2020-01-01", 30)],
    )
    with pytest.raises(FileNotFoundError, match="no feature table"):
        refresh.refresh_and_compare(spark, f"{first.dir},{inputs.dir}", output)
    refresh.refresh_all(spark, f"{first.dir},{inputs.dir}", output, date(2025, 6, 30))
    assert_rows_equal(
        refresh.refresh_and_compare(spark, f"{second.dir},{inputs.dir}", output),
        [
            (date(2020, 1, 1), "alpha", 1, 2, 1, 1, 20.0, 30.0, 0.0, 0.0),
            (date(2020, 2, 1), "beta", 1, 1, 0, 0, None, None, None, None),
        ],
    )
    assert_rows_equal(
        Workspace(spark, inputs.dir, output)
        .read(WINDOW_FEATURES)
        .select(*WINDOW_FEATURES.keys),
        [("Alpha", date(2019, 12, 29)), ("Elsewhere", date(2020, 1, 1))],
    )
    assert_rows_equal(
        refresh.list_superseded_folders(spark, inputs.dir, output),
        [
            (table.name, f"{output}/{table.name}/000000000-full")
            for table in FEATURE_SOURCES
        ],
    )


def test_inputs_are_checked_before_anything_is_written(spark, inputs, output):
    populate_small_country(inputs, leave_out="image_log")
    inputs.add("image_log", [], without=["line_no"])
    with pytest.raises(ValueError, match="line_no is missing"):
        refresh.refresh_all(spark, inputs.dir, output)
    with pytest.raises(ValueError, match="no stage lunch"):
        refresh.refresh_all(spark, inputs.dir, output, stop_after="lunch")
    assert not os.path.exists(output)


def test_every_job_takes_a_session_and_an_input_folder():
    for subject in cli.JOB_MODULES:
        for name in subject.__all__:
            inspect.signature(getattr(subject, name)).bind(spark=None, input_dir="")


def test_options_follow_a_jobs_parameters():
    parser = cli.build_parser()
    options = parser.parse_args(
        "landuse select-parcels-in-box in --box 1 2 3 4.5".split()
    )
    assert (options.job, options.box) == (select_parcels_in_box, [1, 2, 3, 4.5])
    command = "refresh refresh-all in --output-dir out --run-date 2025-01-31"
    options = parser.parse_args(command.split())
    assert (options.output_dir, options.run_date) == ("out", date(2025, 1, 31))
    assert parser.parse_args("landuse update-areas in --rescue".split()).rescue


def test_the_command_line_shows_or_saves_a_result(spark, inputs, output, capsys):
    populate_small_country(inputs)
    cli.main(["weather", "summarise-days", inputs.dir])
    assert "Alpha|2020-01-01" in capsys.readouterr().out
    cli.main(["weather", "summarise-days", inputs.dir, "--save", output])
    assert_rows_equal(
        spark.read.parquet(output), [("Alpha", date(2020, 1, 1), 2, 25.0, 70.0, 1.0)]
    )
