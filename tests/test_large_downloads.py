"""Tests for splitting files across tasks and handling malformed records. All data is synthetic."""

import csv
import io
import json
import random
from datetime import datetime

import pytest
from pyspark.errors import PySparkException

from freshet.plans import landuse, weather
from freshet.sources import loads
from freshet.sources.geojson import parse_documents
from freshet.sources.schemas import INPUT_TABLES
from freshet.sources.splitting import (
    CSV_SYNTAX,
    LENIENT_CSV_SYNTAX,
    JSON_SYNTAX,
    split_records,
)
from freshet.sources.tables import read_table
from freshet.workspace import Workspace
from tests.support import assert_rows_equal
from tests.test_downloads import (
    CELLS,
    make_feature_collection,
    crs,
    make_feature,
    make_packed_netcdf,
)


@pytest.fixture
def small_splits(configure):
    """Return a function that configures Spark to split files every few hundred bytes."""

    def enable_small_splits():
        configure("spark.sql.files.maxPartitionBytes", "700")
        configure("spark.sql.files.maxPartitionNum", "8")
        configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")

    return enable_small_splits


def count_non_empty_partitions(df):
    return df.selectExpr("spark_partition_id()").distinct().count()


def generate_edge_case_texts(count):
    rng = random.Random(count)
    tokens = [
        "a",
        "é",
        '"',
        '""',
        ",",
        "\n",
        '",\n"',
        "\\",
        '\\"',
        "{",
        "}",
        "},{",
        "]",
        " ",
    ]
    return [
        "".join(rng.choices(tokens, k=rng.choice([1, 3, 9, 40]))) for _ in range(count)
    ]


@pytest.mark.parametrize("ending, has_ids", [("\n", True), ("\r\n", False)])
def test_multiline_csv_archive_is_split_across_tasks(
    spark, inputs, small_splits, ending, has_ids
):
    notes = [*generate_edge_case_texts(300), "7,looks,like a record\n" * 200]
    buffer = io.StringIO()
    rows = [("ID", "Country", "long", "lat", "Notes")]
    rows += [(n, "Nigeria", "n/a", n, note) for n, note in enumerate(notes, 1)]
    csv.writer(buffer, lineterminator=ending).writerows(
        row[not has_ids :] for row in rows
    )
    inputs.write("flood_archive.csv", "﻿" + buffer.getvalue())
    expected = [
        (n, None, "Nigeria", None, float(n), None, note)
        for n, note in enumerate(notes, 1)
    ]
    assert_rows_equal(read_table(spark, inputs.dir, "flood_archive"), expected)
    small_splits()
    split_df = read_table(spark, inputs.dir, "flood_archive")
    assert_rows_equal(split_df, expected)
    assert not has_ids or count_non_empty_partitions(split_df) > 3


def test_record_boundaries_match_stdlib_csv_reader(spark, inputs, small_splits):
    texts = {
        name: "".join(generate_edge_case_texts(size)) + "end"
        for name, size in (("a", 300), ("b", 9))
    }
    expected = []
    for name, text in texts.items():
        inputs.write(f"files/{name}", text)
        lines = text.splitlines(keepends=True)
        reader = csv.reader(lines)
        ends = [reader.line_num for _ in reader]
        records = ("".join(lines[start:end]) for start, end in zip([0, *ends], ends))
        expected += [(name, n, record) for n, record in enumerate(records)]
    small_splits()
    records = split_records(spark, f"{inputs.dir}/files", CSV_SYNTAX)
    assert_rows_equal(
        records.selectExpr("right(file, 1)", "record_no", "text"), expected
    )


def test_feature_collection_split_across_tasks_matches_unsplit_read(
    spark, inputs, small_splits
):
    names = generate_edge_case_texts(100)
    parcels = [
        make_feature({"id": n, "state": "a", "landuse": name})
        for n, name in enumerate(names)
    ]
    small_doc = make_feature_collection(*parcels[:6])
    members = {
        "sources": [{}, {"id": -5}, {"geometry": 1}],
        "features": parcels,
        "more": [{}, {}],
    }
    documents = {
        "one line": json.dumps(
            {**members, "crs": crs("EPSG:3857"), "type": "FeatureCollection"}
        ),
        "indented": small_doc,
        "empty": make_feature_collection(),
        "cut in a feature": small_doc[: len(small_doc) // 2],
        "cut after a feature": small_doc[:-5],
        "cut by one byte": small_doc[:-1],
        "broken inside": small_doc.replace('"id": 3', '"id" 3'),
        "mistyped inside": make_feature_collection(
            *parcels[:3], {"properties": 5}, *parcels[3:6]
        ),
        "other": small_doc.replace("FeatureCollection", "Topology"),
    }
    for name, text in documents.items():
        inputs.write(f"land_use.geojson/{name}", text)
    args = spark, f"{inputs.dir}/land_use.geojson", INPUT_TABLES["land_use"]
    unsplit_rows = parse_documents(*args).collect()
    assert [row.landuse for row in unsplit_rows if row.srid == 3857] == names
    assert (
        len(unsplit_rows),
        sum(row.problem == "malformed" for row in unsplit_rows),
    ) == (112, 5)
    small_splits()
    split_df = parse_documents(*args)
    assert_rows_equal(
        split_df.filter("problem IS NULL"),
        [row for row in unsplit_rows if not row.problem],
    )
    rejected_rows = [row[:2] for row in unsplit_rows if row.problem]
    assert_rows_equal(
        split_df.filter("problem IS NOT NULL").select("document", "problem"),
        rejected_rows,
    )
    assert count_non_empty_partitions(split_df.filter("srid = 3857")) > 3


def test_unbalanced_json_is_rejected_without_reassembling_its_text(
    spark, inputs, small_splits
):
    valid_doc = make_feature_collection(
        *(make_feature({"id": n, "state": "a"}) for n in range(20))
    )
    malformed_docs = {
        "quote": valid_doc.replace('"id": 3', '"id: 3'),
        "brace": valid_doc.replace('"id": 3', '"id": {"n": 3'),
        "start": '"' + valid_doc,
    }
    for name, text in {"sound": valid_doc, **malformed_docs}.items():
        inputs.write(f"maps/{name}", text)
    small_splits()
    records_df = split_records(spark, f"{inputs.dir}/maps", JSON_SYNTAX)
    assert_rows_equal(
        records_df.filter("NOT endswith(file, 'sound')").selectExpr(
            "right(file, 5)", "text"
        ),
        [(name, "") for name in malformed_docs],
    )
    parsed_df = parse_documents(spark, f"{inputs.dir}/maps", INPUT_TABLES["land_use"])
    assert_rows_equal(
        parsed_df.selectExpr("right(document, 5)", "problem"),
        [("sound", None)] * 20 + [(name, "malformed") for name in malformed_docs],
    )


def test_malformed_readings_are_quarantined_with_raw_text_and_counted(
    spark, inputs, output
):
    header = "id,city,timestamp,temperature,humidity,precipitation"
    malformed_lines = {
        "3,Town,2020-01-01,1,2": "bad_shape",
        "4,Town,never,2x.5,2,3,checked": "bad_shape",
        "5,Town,2020-01-01,2x.5,2,3": "bad_number",
        "6,,never,1,2,trace": "bad_number",
        "7,Town,2020-01-01,NaN,2,3": "bad_number",
        "8,Town,2020-01-01,1e999,2,3": "bad_number",
        "9,Town,2020-01-01,70F,2,3": "bad_number",
        '10,"",2019-02-30,1,2,3': "bad_time",
        "11,,2020-01-01,1,2,3": "no_city",
    }
    valid_lines = [
        '1," Town, ""Upper""\nSide",2020-01-01T01:02:03.000004,-1.5e1,,3',
        "2,A,2020-01-01,,,",
    ]
    inputs.write(
        "weather.csv/a.csv",
        "\n".join([header, *valid_lines, "", header, *malformed_lines]),
    )
    inputs.write("weather.csv/b.csv", header + "\r\n")
    timestamp = datetime(2020, 1, 1, 1, 2, 3, 4)
    assert_rows_equal(
        loads.load_weather_csv(spark, inputs.dir, output),
        [
            (1, "good", ' Town, "Upper"\nSide', timestamp, -15.0, None, 3.0),
            (2, "good", "A", datetime(2020, 1, 1), None, None, None),
            *(
                (n, status, *[None] * 5)
                for n, status in enumerate(malformed_lines.values(), 3)
            ),
        ],
    )
    ws = Workspace(spark, inputs.dir, output)
    _, quarantine_df, counts_df = map(ws.read, loads.get_csv_outputs("weather"))
    assert_rows_equal(
        quarantine_df.select("raw_text", "status"), malformed_lines.items()
    )
    expected_counts = {
        "good": 2,
        "bad_shape": 2,
        "bad_number": 5,
        "bad_time": 1,
        "no_city": 1,
    }
    assert_rows_equal(counts_df, expected_counts.items())
    assert weather.update_window_features(spark, f"{output}/loaded").count() == 2


def test_unclosed_quote_invalidates_only_its_own_line(
    spark, inputs, output, small_splits
):
    def make_valid_lines(ids):
        return [f"{n},Town,2020-01-01,1,2,3" for n in ids]

    header = "id,city,timestamp,temperature,humidity,precipitation"
    multiline_record = '1,"' + 'Upper ""Town"",\n' * 3000 + '",2020-01-01,1,2,3'
    unclosed = '2,"Town,2020-01-01,1,2,3'
    truncated = '400,Town,2020-01-01,1,2,"3'
    inputs.write(
        "weather.csv/a",
        "\n".join(
            [header, multiline_record, unclosed, *make_valid_lines(range(3, 300))]
        ),
    )
    inputs.write(
        "weather.csv/b",
        "\r\n".join([header, *make_valid_lines(range(300, 400)), truncated]),
    )
    inputs.write("weather.csv/c", "\n".join([header, '401,5" gauge,2020-01-01,1,"",3']))
    small_splits()
    assert_rows_equal(
        loads.load_weather_csv(spark, inputs.dir, output).select("obs_id", "status"),
        [(n, "bad_shape" if n in (2, 400) else "good") for n in range(1, 402)],
    )
    quarantine_df = Workspace(spark, inputs.dir, output).read(
        loads.get_csv_outputs("weather")[1]
    )
    assert_rows_equal(quarantine_df.select("raw_text"), [(unclosed,), (truncated,)])
    records_df = split_records(spark, f"{inputs.dir}/weather.csv/a", LENIENT_CSV_SYNTAX)
    assert_rows_equal(
        records_df.selectExpr("record_no", r"rtrim('\n', text)"),
        enumerate(
            [header, multiline_record, unclosed, *make_valid_lines(range(3, 300))]
        ),
    )


def test_malformed_number_fails_job_that_reads_raw_csv(spark, inputs):
    header = "id,city,timestamp,temperature,humidity,precipitation\n"
    inputs.write("weather.csv", header + "1,Town,2020-01-01,2x.5,2,3\n")
    with pytest.raises(Exception, match="2x.5"):
        weather.update_window_features(spark, inputs.dir)


def test_any_csv_download_with_header_can_be_validated(spark, inputs, output):
    inputs.write(
        "flood_archive.csv/a.csv",
        'Country,long,lat,Dead\nChad,1,2,5" rain\nMali,E,2,\n',
    )
    counts_df = loads.screen_csv_download(spark, inputs.dir, output, "flood_archive")
    assert_rows_equal(counts_df, [("good", 1), ("bad_number", 1)])
    loaded_df = read_table(spark, f"{output}/loaded", "flood_archive")
    assert_rows_equal(loaded_df, [(1, None, "Chad", 1.0, 2.0, None, None)])
    inputs.write("flood_archive.csv/b.csv", "Country,lat,long,Dead\n")
    with pytest.raises(PySparkException, match="header of the others"):
        loads.screen_csv_download(spark, inputs.dir, output, "flood_archive")
    inputs.write("flood_reports.csv", "location_ID,start\n")
    with pytest.raises(ValueError, match="no column end_time"):
        loads.screen_csv_download(spark, inputs.dir, output, "flood_reports")
    inputs.write("weather.csv", "")
    assert_rows_equal(loads.load_weather_csv(spark, inputs.dir), [])


def test_import_reprojects_utm_parcels_and_rejects_unsupported_crs(
    spark, inputs, output
):
    northing = 4982950.4002
    coords = [
        [
            [500_000, northing],
            [500_100, northing],
            [500_100, northing + 100],
            [500_000, northing],
        ]
    ]
    crs_names = ["EPSG:32632", "EPSG:26391", "local grid", "EPSG:32661"]
    for n, name in enumerate(crs_names):
        parcel = make_feature({"id": n, "state": "alpha"}, "Polygon", coords)
        inputs.write(
            f"land_use.geojson/{n}", make_feature_collection(parcel, crs=crs(name))
        )
    inputs.write(
        "land_use.geojson/degrees",
        make_feature_collection(make_feature({"id": 9, "state": "alpha"})),
    )
    assert_rows_equal(
        loads.import_land_use(spark, inputs.dir, output).drop("max_lon", "max_lat"),
        [
            (0, "alpha", None, 32632, 500_000.0, northing, 4, 9.0, 45.0),
            (9, "alpha", None, 4326, 1.0, 0.0, 5, 1.0, 0.0),
        ],
    )
    rejected_df = Workspace(spark, inputs.dir, output).read(loads.REJECTED_DOCUMENTS)
    assert_rows_equal(
        rejected_df.selectExpr("right(document, 1)", "substr(problem, 16)"),
        [("1", "EPSG:26391"), ("2", "an unnamed system"), ("3", "EPSG:32661")],
    )
    repaired_df = landuse.repair_land_use(spark, f"{output}/loaded")
    assert_rows_equal(repaired_df.select("status"), [("kept",)] * 2)


def test_grid_files_are_decoded_and_reported_independently(
    spark, inputs, output, caplog
):
    valid_netcdf = make_packed_netcdf(tp=CELLS)
    bad_contents = [
        None,
        b"",
        b"CD",
        b"<html>",
        b"CDF",
        valid_netcdf[:50],
        valid_netcdf[:-6],
        valid_netcdf,
    ]
    statuses = ["missing"] * 2 + ["foreign"] * 2 + ["cut_off"] * 3 + ["no_measure"]
    files = [(n, "a.nc", "instant", content) for n, content in enumerate(bad_contents)]
    # An extra variable named "time" must not be mistaken for the time axis.
    with_time_var = make_packed_netcdf("valid_time", time=CELLS, tp=CELLS)
    inputs.add("grid_files", [*files, (8, "b.nc", "accum", with_time_var)])
    cells_df = loads.decode_grid_files(spark, inputs.dir, output)
    assert_rows_equal(
        cells_df.selectExpr("file_id", "status", "hour(valid_time)", "longitude", "tp"),
        [(n, status, None, None, None) for n, status in enumerate(statuses)]
        + [
            (
                8,
                "good",
                hour,
                longitude,
                {(0, 3.0): 101.0, (1, 3.5): 102.0}.get((hour, longitude)),
            )
            for hour in (0, 1)
            for longitude in (3.0, 3.25, 3.5)
        ],
    )
    report_df = (
        Workspace(spark, inputs.dir, output)
        .read(loads.GRID_FILE_REPORT)
        .filter("file_id < 8")
    )
    assert_rows_equal(
        report_df["bytes", "status"],
        zip((len(file or b"") for file in bad_contents), statuses),
    )
    assert (
        "no good instant download" in caplog.text and "no good accum" not in caplog.text
    )
