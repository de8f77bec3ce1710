"""Tests for lineage-based detection of stale outputs and the reruns that depend on it."""

from datetime import date, datetime
from functools import partial
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException

from freshet.origins import list_tracked_outputs
from freshet.plans import landuse, refresh, serving, training, weather
from freshet.sources import files
from freshet.sources.keyed import KeyedTable
from freshet.sources.outputs import BatchedTable, ParquetTable
from freshet.workspace import Workspace
from tests.support import (
    assert_rows_equal,
    read_data_files,
    make_poll,
    populate_small_country,
)

LINES = ParquetTable("made/lines", {"line_no": "bigint", "day": "date"})
TOTAL = ParquetTable("total", {"total": "bigint"})


@pytest.fixture
def chain(spark, inputs, output):
    """Return a workspace, an upstream job, its downstream job and a log of their runs."""
    runs = []

    def copy_lines(spark, input_dir, output_dir, day=date(2000, 1, 1)):
        runs.append("lines")
        ws = Workspace(spark, input_dir, output_dir, day=day)
        return ws.write(LINES, ws.table("image_log").selectExpr("*", f"'{day}' AS day"))

    def compute_total(spark, input_dir, output_dir):
        ws = Workspace(spark, input_dir, output_dir)
        (lines_df,) = ws.need({LINES: copy_lines})
        runs.append("total")
        return ws.write(TOTAL, lines_df.selectExpr("sum(line_no) AS total"))

    inputs.add("image_log", [(1, "")])
    return Workspace(spark, inputs.dir, output), copy_lines, compute_total, runs


def test_new_input_file_invalidates_all_downstream_outputs(
    spark, inputs, output, chain
):
    ws, _, compute_total, runs = chain
    assert_rows_equal(*ws.need({TOTAL: compute_total}), [(1,)])
    inputs.add("weather", [(1, "Unrelated")])
    assert_rows_equal(*ws.need({TOTAL: compute_total}), [(1,)])
    assert runs == ["lines", "total"]
    inputs.add("image_log", [(2, "")])
    assert_rows_equal(
        refresh.list_outdated_outputs(spark, inputs.dir, output),
        [(table.name, "the input image_log has changed") for table in (LINES, TOTAL)],
    )
    assert_rows_equal(*ws.need({TOTAL: compute_total}), [(3,)])
    assert runs == ["lines", "total"] * 2


def test_rerun_reuses_previous_options_unless_overridden(inputs, chain):
    ws, copy_lines, compute_total, runs = chain
    ws.need({TOTAL: compute_total})
    for _ in range(2):
        ws.need({LINES: partial(copy_lines, day=date(2024, 2, 29))})
    assert runs == ["lines", "total", "lines"] and not ws.is_current(TOTAL)
    inputs.add("image_log", [(2, "")])
    assert_rows_equal(
        *ws.need({LINES: copy_lines}), [(n, date(2024, 2, 29)) for n in (1, 2)]
    )


def test_write_all_invalidates_every_output_if_one_write_fails(spark, chain):
    ws, _, compute_total, _ = chain
    ws.need({TOTAL: compute_total})
    failing_df = spark.range(1).selectExpr("raise_error('disk full') AS total")
    lines_df = spark.sql("SELECT 5 AS line_no, NULL AS day")
    with pytest.raises(PySparkException, match="disk full"):
        ws.write_all({LINES: lines_df, TOTAL: failing_df})
    assert ws.has(LINES) and not ws.is_current(LINES)
    assert_rows_equal(*ws.need({TOTAL: compute_total}), [(1,)])


@pytest.mark.parametrize(
    "name", ["table/a", "table/year=2020/a"], ids=["flat", "nested"]
)
def test_directory_summary_changes_with_any_data_file(spark, inputs, name):
    summaries = []
    for path, text in (
        (name, "one"),
        ("table/_SUCCESS", "x"),
        (name, "three"),
        (f"{name}2", "ab"),
    ):
        inputs.write(path, text)
        summaries.append(files.summarize_files(spark, f"{inputs.dir}/table"))
    assert [summary[:3] for summary in summaries] == [
        (1, 3, 3),
        (1, 3, 3),
        (1, 5, 5),
        (2, 7, 5),
    ]
    assert len({summary.digest for summary in summaries}) == 3


def test_new_estimates_refresh_stored_areas(spark, inputs, output):
    populate_small_country(inputs)
    landuse.update_areas(spark, inputs.dir, output)
    inputs.add("socioeconomic", [("Beta", "forest", 5)])
    wide_df = landuse.pivot_areas(spark, inputs.dir, output, ["forest"])
    assert_rows_equal(wide_df.filter("location = 'beta'"), [("beta", 5.0)])


@pytest.mark.parametrize("keyed", [True, False], ids=["upsert", "stream batch"])
def test_crash_after_incremental_write_still_invalidates_downstream(
    spark, inputs, output, keyed
):
    columns = {"id": "bigint"}
    table = (
        KeyedTable("ids", columns, ["id"]) if keyed else BatchedTable("ids", columns)
    )

    def write_row(row_id):
        ws = Workspace(spark, inputs.dir, output)
        df = spark.range(row_id, row_id + 1)
        if keyed:
            ws.upsert(table, df)
        else:
            ws.write_batch(row_id, {table: df})

    def compute_total(spark, input_dir, output_dir):
        ws = Workspace(spark, input_dir, output_dir)
        return ws.write(TOTAL, ws.read(table).selectExpr("sum(id) AS total"))

    ws = Workspace(spark, inputs.dir, output)
    write_row(1)
    write_row(2)
    assert_rows_equal(*ws.need({TOTAL: compute_total}), [(3,)])
    assert ws.is_current(TOTAL)
    with patch.object(Workspace, "_record", side_effect=OSError), pytest.raises(
        OSError
    ):
        write_row(4)
    assert ws.is_current(table)
    assert_rows_equal(*ws.need({TOTAL: compute_total}), [(7,)])
    assert list(list_tracked_outputs(spark, output)) == ["ids", "total"]


def test_audit_terminates_on_cyclic_lineage(spark, inputs, output):
    first, second = (
        ParquetTable(name, {"id": "bigint"}) for name in ("first", "second")
    )
    Workspace(spark, inputs.dir, output).write(first, spark.range(1))
    for source, target in ((first, second), (second, first)):
        ws = Workspace(spark, inputs.dir, output)
        ws.write(target, ws.read(source))
    assert ws.audit().change("second") == "first has been rewritten"


def make_hourly_grid_rows(timestamp, celsius):
    kelvin = celsius + 273.15
    return [
        (timestamp, 0.5, 1.5, "accum", 0.002),
        (timestamp, 0.5, 1.5, "instant", None, kelvin, kelvin),
    ]


def test_incremental_refresh_ingests_new_weather_and_matches_full_rebuild(
    spark, inputs, output, tmp_path
):
    populate_small_country(inputs, leave_out="weather")
    inputs.add("weather_polls", [make_poll(1, 20)])
    inputs.add("weather_grid", make_hourly_grid_rows(datetime(2020, 1, 1), 30))
    inputs.add("stations", [])
    alpha_city = ("Alpha City", 1, 0, 0, 0, 1)
    assert_rows_equal(
        refresh.refresh_collected(spark, inputs.dir, output, date(2025, 6, 2)),
        [
            ("Alpha", 0, 1, 1, 0, 2, date(2020, 1, 1), 25.0, 1, 2.0),
            (*alpha_city, date(2025, 6, 1), 20.0, 0, None),
            ("Beta", 0, 0, 1, 0, 1, date(2020, 1, 1), 30.0, 1, 2.0),
        ],
    )
    files_before = read_data_files(output)
    refresh.refresh_collected(spark, inputs.dir, output, date(2025, 6, 2))
    assert read_data_files(output) == files_before

    inputs.add(
        "weather_polls",
        [make_poll(1, 20), make_poll(2, 10, fetched_at=datetime(2025, 6, 20))],
    )
    inputs.add("weather_grid", make_hourly_grid_rows(datetime(2019, 12, 30), 20))
    daily_obs = {"obs_date": date(2020, 1, 1), "tavg": 40.0, "prcp": 8.0}
    inputs.add("stations", [("S", 0.5, 1.5, [daily_obs])])
    assert_rows_equal(
        refresh.refresh_collected(spark, inputs.dir, output),
        [
            ("Alpha", 0, 2, 2, 1, 3, date(2019, 12, 30), 20.0, 2, 4.0),
            (*alpha_city, date(2025, 6, 20), 10.0, 0, None),
            ("Beta", 0, 0, 2, 0, 1, date(2019, 12, 30), 25.0, 1, 2.0),
        ],
    )
    files_after = read_data_files(output)
    unchanged_paths = [
        name for name in files_before if "poll_log" in name or "landuse" in name
    ]
    assert unchanged_paths and all(
        files_after[name] == files_before[name] for name in unchanged_paths
    )
    assert not any(
        "landuse" in name for name in files_after.keys() - files_before.keys()
    )
    rebuilt_df = training.merge_collected_features(
        spark, inputs.dir, str(tmp_path / "fresh")
    )
    assert_rows_equal(
        training.merge_collected_features(spark, inputs.dir, output),
        rebuilt_df.collect(),
    )
    assert read_data_files(output) == files_after


def test_partial_poll_log_is_backfilled_before_loading(spark, inputs, output):
    populate_small_country(inputs)
    inputs.add(
        "weather_polls", [make_poll(1), make_poll(2, fetched_at=datetime(2025, 5, 1))]
    )
    inputs.add("weather_grid", [])
    inputs.add("stations", [])
    weather.append_polls(spark, inputs.dir, output, before=date(2025, 5, 2))
    assert (
        weather.load_observations(spark, inputs.dir, output)
        .filter("city = 'Alpha'")
        .count()
        == 2
    )


def test_dashboard_views_reflect_latest_run(spark, inputs, output):
    populate_small_country(inputs)
    session = spark.newSession()
    client_session = spark.newSession()
    assert serving.register_views(session, inputs.dir, output, "default").count() == 6
    assert_rows_equal(
        session.sql("SELECT city, avg_precipitation_7d FROM records_weather_features"),
        [("Alpha", 0.0), ("Alpha City", 2.0)],
    )
    assert session.table("records_image_features").columns[-1] == "image_count"
    query = "SELECT location, area_sqm FROM serving_socioeconomic WHERE landuse_type = 'salt_pond'"
    assert_rows_equal(session.sql(query), [("alpha", 7.0), ("beta", 0.0)])
    inputs.add("socioeconomic", [("Beta", "Salt Pond", 3)])
    result_df = serving.query_views(spark, inputs.dir, output, query)
    for df in (result_df, session.sql(query), client_session.sql(query)):
        assert_rows_equal(df, [("alpha", 7.0), ("beta", 3.0)])
