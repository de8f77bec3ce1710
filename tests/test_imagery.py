"""Tests for the imagery jobs on small inputs with known results. Log lines are synthetic."""

from datetime import date

import pytest

from freshet.functions.expressions import ddl
from freshet.plans import imagery
from freshet.plans.imagery.counts import IMAGE_FEATURES
from freshet.plans.imagery.metadata import LOG_QUARANTINE
from freshet.plans.imagery.scenes import FIRST_SCENES
from freshet.workspace import Workspace
from tests.support import assert_rows_equal, read_data_files, make_df, make_state

MONDAY = date(2025, 6, 2)
MONDAY_MILLIS = 1748822400000
WEEK_MILLIS = 7 * 86_400_000


def test_log_lines_get_first_matching_status(spark, inputs, output):
    statuses = {
        "": "blank",
        "image_id,date,region": "header",
        ",x,": "no_id",
        "A, 5,North": "bad_date",
        "A,12345678901234,North": "bad_date",
        "├── notes.txt": "bad_date",
        "A,5": "no_region",
        " A,0005, North,checked,twice": "good",
    }
    inputs.add("image_log", enumerate(statuses))
    validated_df = imagery.screen_image_log(spark, inputs.dir, output)
    assert_rows_equal(
        validated_df.select("line_no", "status"), enumerate(statuses.values())
    )
    assert_rows_equal(
        validated_df.filter("status = 'good'"), [(7, " A", 5, " North", "good")]
    )
    quarantine_df = Workspace(spark, inputs.dir, output).read(LOG_QUARANTINE)
    assert_rows_equal(
        quarantine_df.select("csv_line", "status"), list(statuses.items())[:-1]
    )


def test_metadata_is_loaded_only_when_table_is_empty(spark, inputs, output):
    inputs.add("image_log", [(1, "A,pending,North"), (2, "A,5,North")])
    assert_rows_equal(imagery.init_image_metadata(spark, inputs.dir, output), [])
    inputs.add("image_log", [(3, "B,6,South")])
    assert_rows_equal(
        imagery.init_image_metadata(spark, inputs.dir, output), [("B", 6, "South", 3)]
    )
    files_before = read_data_files(output)
    inputs.add("image_log", [(4, "C,7,South")])
    imagery.init_image_metadata(spark, inputs.dir, output)
    assert read_data_files(output) == files_before


def test_shared_image_counts_for_first_region_in_features_and_all_in_coverage(
    spark, inputs
):
    lines = [
        f"A,{MONDAY_MILLIS},North",
        f"A,{MONDAY_MILLIS},South",
        f"B,{MONDAY_MILLIS},North",
    ]
    inputs.add("image_log", enumerate(lines * 2))
    features_df = imagery.update_image_features(spark, inputs.dir)
    assert_rows_equal(features_df.drop("feature_date"), [("North", MONDAY, 2)])
    coverage_df = imagery.count_shared_coverage(spark, inputs.dir)
    assert_rows_equal(coverage_df, [("North", MONDAY, 2, 1), ("South", MONDAY, 1, 1)])


def test_pivot_rejects_duplicate_counts(spark, inputs, output):
    counts_df = make_df(spark, ddl(IMAGE_FEATURES.columns), [("North", MONDAY, 1)] * 2)
    Workspace(spark, inputs.dir, output).write(IMAGE_FEATURES, counts_df)
    with pytest.raises(ValueError, match="weekly image counts"):
        imagery.pivot_image_counts(spark, inputs.dir, output)


def test_finds_first_scene_in_week_before_run_date(spark, inputs, output, caplog):
    inputs.add("states", [make_state("Alpha", 1), make_state("Beta", 2)])
    touching_bbox = (0, 0, 1.25, 0.25)
    covering_bbox = (0, 0, 9, 9)
    inputs.add(
        "image_catalogue",
        [
            ("too early", MONDAY_MILLIS - 1, "IW", *covering_bbox),
            ("too late", MONDAY_MILLIS + WEEK_MILLIS, "IW", *covering_bbox),
            ("a mode", MONDAY_MILLIS, "iw", *covering_bbox),
            ("a bound", MONDAY_MILLIS, "IW", None, 0, 9, 9),
            ("second", MONDAY_MILLIS, "IW", *touching_bbox),
            ("first", MONDAY_MILLIS, "IW", *touching_bbox),
        ],
    )
    expected = [("Alpha City", "first", MONDAY_MILLIS)]
    assert_rows_equal(imagery.find_first_scenes(spark, inputs.dir, output), expected)
    assert "Regions without a scene: Beta City" in caplog.text
    assert_rows_equal(
        imagery.find_first_scenes(spark, inputs.dir, output, date(2020, 1, 1)), []
    )
    assert_rows_equal(Workspace(spark, inputs.dir, output).read(FIRST_SCENES), expected)
