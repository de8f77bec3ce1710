"""Tests for output formats, keyed tables and supporting Spark utilities."""

import shutil
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException

from freshet.functions.expressions import ddl
from freshet.operators.numbering import add_global_row_number
from freshet.operators.sizing import estimate_size_bytes
from freshet.reporting import ObservedMetrics
from freshet.session import (
    checkpoint,
    run_concurrently,
    get_scratch_dir,
    temporary_setting,
)
from freshet.sources import files, keyed
from freshet.sources.keyed import KeyedTable
from freshet.sources.outputs import (
    CsvFiles,
    CsvLog,
    JsonRecords,
    ParquetTable,
    WideCsvFiles,
)
from freshet.workspace import Workspace
from tests.support import assert_rows_equal, read_data_files, make_df

TABLE = KeyedTable("table", {"key": "string", "value": "int"}, keys=("key",))
TABLE_BY_KEY_LENGTH = KeyedTable(
    "by_length", TABLE.columns, TABLE.keys, period="length(key)"
)


@pytest.fixture
def ws(spark, inputs, output):
    return Workspace(spark, inputs.dir, output)


def make_key_value_df(ws, *rows):
    return make_df(ws.spark, ddl(TABLE.columns), rows)


@pytest.mark.parametrize("form", [CsvFiles, JsonRecords, ParquetTable])
def test_edge_case_values_round_trip(spark, ws, form):
    columns = {"text": "string", "x": "double", "day": "date", "at": "timestamp_ntz"}
    texts = [
        None,
        "",
        " a ",
        "\xa0",
        "a,b",
        '"q',
        'a\\"b\\',
        "a\nb",
        "a\r\nb",
        "#x",
        "é",
        "null",
    ]
    timestamp = datetime(2018, 11, 4, 0, 0, 0, 1)
    rows = [(text, 0.1 + 0.2, date(1999, 1, 2), timestamp) for text in texts]
    rows.append((None, None, None, None))
    dataset = form("values", columns)
    ws.write(dataset, make_df(spark, ddl(columns), [("replaced",)]))
    assert_rows_equal(ws.write(dataset, make_df(spark, ddl(columns), rows)), rows)


def test_empty_csv_output_has_header(ws):
    dataset = CsvFiles("nothing", TABLE.columns)
    ws.write(dataset, make_key_value_df(ws))
    assert list(read_data_files(ws.path(dataset)).values()) == [b"key,value\n"]


@pytest.mark.parametrize(
    "label, texts",
    [
        (
            'a,"b".`c`',
            [None, "", " a ", "\xa0", "a,b", '"q', 'a\\"b\\', "#x", "é", "null", "\t"],
        ),
        ("a", []),
        ("a\nb", ["plain"]),
        *(("a", ["plain", f"a{char}b"]) for char in "\n\r\x00\x01"),
    ],
)
def test_wide_csv_with_preformatted_fields_matches_plain_csv(spark, ws, label, texts):
    columns = {
        "day": "date",
        "text": "string",
        label: "double",
        "n": "bigint",
        "x": "double",
    }
    rows = [(date(1999, 1, 2), text, 1e7, 2, 1e-4 / 3, "1.0E7,2", "") for text in texts]
    rows += [(None, text) for text in texts]
    df = make_df(spark, f"{ddl(columns)}, pair string, nothing string", rows).coalesce(
        1
    )
    plain = CsvFiles("plain", columns)
    wide = WideCsvFiles("wide", columns, {"pair": [label, "n"], "nothing": []})
    ws.write_all({plain: df, wide: df})
    assert list(read_data_files(ws.path(wide)).values()) == list(
        read_data_files(ws.path(plain)).values()
    )


def test_csv_read_rejects_mismatched_column_order(ws):
    ws.write(
        CsvFiles("pairs", {"value": "int", "key": "string"}),
        make_key_value_df(ws, ("a", 1)),
    )
    with pytest.raises(Exception, match="CSV header does not conform"):
        ws.read(CsvFiles("pairs", TABLE.columns)).collect()


def test_csv_log_reads_whole_months(spark, ws):
    log = CsvLog("log", {"at": "timestamp_ntz"}, "at")
    rows = [
        (datetime(2025, 4, 30, 23, 59),),
        (datetime(2025, 5, 1),),
        (datetime(2025, 6, 1),),
    ]
    assert_rows_equal(ws.write(log, make_df(spark, "at timestamp_ntz", [])), [])
    for row in rows:
        log.append(make_df(spark, "at timestamp_ntz", [row]), ws.path(log))
    assert_rows_equal(ws.read(log), rows)
    may_df = log.read_months(spark, ws.path(log), date(2025, 5, 9), date(2025, 5, 10))
    assert_rows_equal(may_df, rows[1:2])


def test_upsert_updates_inserts_and_deletes(ws):
    assert not ws.has(TABLE)
    assert_rows_equal(ws.read(TABLE), [])
    ws.upsert(
        TABLE,
        make_key_value_df(ws, ("a", 1), ("b", 2), (None, 3), ("never", -1)),
        "value < 0",
    )
    ws.upsert(TABLE, make_key_value_df(ws, ("b", None), (None, 4), ("c", 5)))
    assert_rows_equal(ws.read(TABLE), [("a", 1), ("b", None), (None, 4), ("c", 5)])
    ws.upsert(
        TABLE,
        make_key_value_df(ws, ("a", -1), ("c", -1), (None, 6), ("d", None)),
        "value < 0",
    )
    assert_rows_equal(ws.read(TABLE), [("b", None), (None, 6), ("d", None)])


def test_failed_upsert_leaves_table_unchanged(ws):
    ws.upsert(TABLE, make_key_value_df(ws, ("a", 1)))
    failing_df = make_key_value_df(ws, ("a", 2), ("b", 3)).filter(
        "assert_true(key = 'a') IS NULL"
    )
    with pytest.raises(PySparkException):
        ws.upsert(TABLE, failing_df)
    uncommitted_dir = Path(ws.path(TABLE), "000000007-changes")
    uncommitted_dir.mkdir()
    (uncommitted_dir / "part-0.parquet").write_text(
        "made up: a file cut short by a crash"
    )
    assert_rows_equal(ws.read(TABLE), [("a", 1)])
    ws.upsert(TABLE, make_key_value_df(ws, ("b", 4)))
    assert_rows_equal(ws.read(TABLE), [("a", 1), ("b", 4)])


def test_change_sets_are_compacted_into_full_snapshot(ws, monkeypatch):
    monkeypatch.setattr(keyed, "MAX_CHANGE_SETS", 2)
    for value in range(3):
        ws.upsert(TABLE, make_key_value_df(ws, ("latest", value), (f"v{value}", value)))
    df = ws.read(TABLE)
    assert_rows_equal(df, [("latest", 2), ("v0", 0), ("v1", 1), ("v2", 2)])
    assert {Path(file).parent.name for file in df.inputFiles()} == {"000000003-full"}


def test_merge_writes_one_version_per_call(ws):
    ws.merge(TABLE, make_key_value_df(ws, ("a", 1), ("b", 2), (None, 3)))
    merged_df = ws.merge(TABLE, make_key_value_df(ws, ("b", None), (None, 4)))
    assert_rows_equal(merged_df, [("a", 1), ("b", None), (None, 4)])
    assert sum(entry.is_dir() for entry in Path(ws.path(TABLE)).iterdir()) == 2


def get_scanned_dirs(ws, table, df):
    return {
        file.split(ws.path(table))[1].rpartition("/")[0] for file in df.inputFiles()
    }


def test_partitions_are_read_and_compacted_independently(ws, monkeypatch):
    monkeypatch.setattr(keyed, "MAX_CHANGE_SETS", 2)
    ws.upsert(
        TABLE_BY_KEY_LENGTH, make_key_value_df(ws, ("a", 1), ("bb", 2), ("ccc", 3))
    )
    ws.upsert(
        TABLE_BY_KEY_LENGTH,
        make_key_value_df(ws, ("a", 4), ("ccc", -1), ("dddd", 5)),
        "value < 0",
    )
    ws.upsert(TABLE_BY_KEY_LENGTH, make_key_value_df(ws, ("e", 6)))
    assert_rows_equal(
        ws.read(TABLE_BY_KEY_LENGTH), [("a", 4), ("e", 6), ("bb", 2), ("dddd", 5)]
    )
    assert get_scanned_dirs(
        ws, TABLE_BY_KEY_LENGTH, ws.read_periods(TABLE_BY_KEY_LENGTH, [1, 2, 9])
    ) == {
        "/000000003-folded/period=1",
        "/000000000-full/period=2",
    }
    assert_rows_equal(ws.read_periods(TABLE_BY_KEY_LENGTH, []), [])


@pytest.mark.parametrize(
    "table", [TABLE, TABLE_BY_KEY_LENGTH], ids=["whole", "in periods"]
)
def test_removing_superseded_dirs_preserves_table_contents(
    ws, tmp_path, monkeypatch, table
):
    monkeypatch.setattr(keyed, "MAX_CHANGE_SETS", 2)
    ws.write(table, make_key_value_df(ws, ("dropped", 0)))
    ws.write(table, make_key_value_df(ws, ("a", 0), ("bb", 0)))
    for value in range(1, 4):
        ws.upsert(table, make_key_value_df(ws, ("a", value)))
    superseded_dirs = table.superseded(ws.spark, ws.path(table))
    pruned_ws = Workspace(ws.spark, ws.input_dir, str(tmp_path / "pruned"))
    shutil.copytree(
        ws.output_dir,
        pruned_ws.output_dir,
        ignore=lambda parent, names: [
            name for name in names if f"{parent}/{name}" in superseded_dirs
        ],
    )
    assert len(read_data_files(pruned_ws.output_dir)) == len(
        ws.read(table).inputFiles()
    )
    pruned_ws.upsert(table, make_key_value_df(ws, ("c", 9)))
    assert_rows_equal(pruned_ws.read(table), [("a", 3), ("bb", 0), ("c", 9)])


def count_read_fs_calls(ws, table):
    """Return the number of path lookups and directory listings made when reading the table."""
    with (
        patch.object(files, "_locate", wraps=files._locate) as locate_spy,
        patch.object(files, "list_names", wraps=files.list_names) as list_names_spy,
    ):
        ws.read(table)
    return locate_spy.call_count, list_names_spy.call_count


def test_read_fs_call_count_is_independent_of_version_count(ws):
    ws.upsert(TABLE_BY_KEY_LENGTH, make_key_value_df(ws, ("a", 0), ("bb", 0)))
    call_counts = []
    table_dir = Path(ws.path(TABLE_BY_KEY_LENGTH))
    for start, stop in ((1, 19), (20, 1999)):
        # Simulate a version history in which one partition has been compacted repeatedly.
        for version in range(start, stop):
            version_dir = table_dir / f"{version:09d}-folded"
            shutil.copytree(
                table_dir / "000000000-full/period=1", version_dir / "period=1"
            )
            (version_dir / "_SUCCESS").touch()
        ws.upsert(TABLE_BY_KEY_LENGTH, make_key_value_df(ws, ("c", stop)))
        assert_rows_equal(
            ws.read(TABLE_BY_KEY_LENGTH), [("a", 0), ("bb", 0), ("c", stop)]
        )
        call_counts.append(count_read_fs_calls(ws, TABLE_BY_KEY_LENGTH))
    assert call_counts == [(5, 0), (5, 0)]


@pytest.mark.parametrize(
    "table", [TABLE, TABLE_BY_KEY_LENGTH], ids=["whole", "in periods"]
)
def test_table_recovers_from_stale_or_truncated_manifest(ws, table):
    ws.upsert(table, make_key_value_df(ws, ("a", 1), ("bb", 2)))
    uncommitted_dir = Path(ws.path(table), "000000001-changes")
    uncommitted_dir.mkdir()
    with patch.object(files, "write_json", side_effect=OSError), pytest.raises(OSError):
        table.upsert(make_key_value_df(ws, ("a", 3)), ws.path(table))
    assert_rows_equal(ws.read(table), [("a", 3), ("bb", 2)])
    assert table.superseded(ws.spark, ws.path(table)) == []
    manifest = Path(ws.path(table), keyed.MANIFEST_FILE)
    manifest.write_bytes(manifest.read_bytes()[:20])
    ws.upsert(table, make_key_value_df(ws, ("c", 4)))
    assert_rows_equal(ws.read(table), [("a", 3), ("bb", 2), ("c", 4)])
    assert table.superseded(ws.spark, ws.path(table)) == [str(uncommitted_dir)]
    assert count_read_fs_calls(ws, table) == (5, 0)


def test_need_runs_job_only_if_output_is_missing(ws):
    runs = []

    def job(spark, input_dir, output_dir):
        runs.append(output_dir)
        return Workspace(spark, input_dir, output_dir).write(
            TABLE, make_key_value_df(ws, ("a", 1))
        )

    for _ in range(2):
        assert_rows_equal(*ws.need({TABLE: job}), [("a", 1)])
    assert runs == [ws.output_dir]


def test_default_output_dirs_are_unique_and_under_checkpoint_dir(spark, inputs):
    first, second = (Workspace(spark, inputs.dir).output_dir for _ in range(2))
    assert first != second
    assert first.startswith(spark.sparkContext.getCheckpointDir())


@pytest.mark.parametrize("master", ["local[2]", "yarn"])
@pytest.mark.parametrize(
    "setting, folder",
    [({}, "s3a://w/_scratch"), ({"spark.checkpoint.dir": "hdfs:/c"}, "hdfs:/c")],
)
def test_scratch_dir_uses_checkpoint_dir_or_falls_back_to_warehouse(
    master, setting, folder
):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    conf = {"spark.sql.warehouse.dir": "s3a://w", **setting}
    assert get_scratch_dir(SimpleNamespace(sparkContext=context, conf=conf)) == folder


@pytest.mark.parametrize(
    "master", ["yarn", "local-cluster[2,1,1024]", "spark://localhost:7077"]
)
def test_scratch_dir_rejects_driver_local_warehouse_on_cluster(master):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=None
    )
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": "file:/w"}
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_dir(session)


@pytest.mark.parametrize("rows", [0, 1, 5000])
def test_global_row_numbers_are_ordered_across_partitions(spark, configure, rows):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = add_global_row_number(
        spark.range(rows).selectExpr("id % 3 AS a", "id"), "n", "a", "id"
    )
    assert_rows_equal(
        numbered_df,
        [(*r, n) for n, r in enumerate(sorted((i % 3, i) for i in range(rows)))],
    )


def test_observed_metrics_are_available_when_plan_is_optimized_to_empty(spark):
    metrics = ObservedMetrics(spark.range(10), even="count_if(id % 2 = 0)")
    assert metrics.rows.filter("false").collect() == []
    assert metrics.values() == {"even": 5}


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]


@pytest.mark.parametrize(
    "name", ["spark.sql.shuffle.partitions", "spark.sql.broadcastTimeout"]
)
def test_temporary_setting_restores_value_after_error(spark, name):
    original_value = spark.conf.get(name, None)
    with pytest.raises(ValueError, match="^77$"), temporary_setting(spark, name, 77):
        raise ValueError(spark.conf.get(name))
    assert spark.conf.get(name, None) == original_value


def test_size_estimates_stay_bounded_across_iterative_joins(spark):
    df = spark.range(3)
    for _ in range(7):
        df = checkpoint(df.join(df, "id").join(df, "id"))
        assert estimate_size_bytes(df).bit_length() <= 512
    assert_rows_equal(df, [(0,), (1,), (2,)])
