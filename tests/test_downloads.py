"""Tests for reading raw provider formats. All file contents, valid or malformed, are synthetic."""

import json
import struct
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.errors import PySparkException

from freshet import streaming
from freshet.plans import floods, imagery, landuse, weather
from freshet.plans.landuse.state_files import USABLE_COUNTS, USABLE_LAYERS
from freshet.sources import loads, netcdf
from freshet.sources.tables import check_table, read_table
from freshet.workspace import Workspace
from tests.support import assert_rows_equal, make_state

SQUARE = [[[1, 0], [2, 0], [2, 1], [1, 1], [1, 0]]]


def make_feature(properties, geometry_type="Polygon", coordinates=SQUARE):
    geometry = geometry_type and {"type": geometry_type, "coordinates": coordinates}
    return {"type": "Feature", "properties": properties, "geometry": geometry}


def crs(name):
    return {"type": "name", "properties": {"name": name}}


def make_feature_collection(*features, **members):
    return json.dumps(
        {"type": "FeatureCollection", "features": features, **members}, indent=1
    )


def test_missing_table_or_column_raises(spark, inputs):
    with pytest.raises(FileNotFoundError, match="no table weather_grid"):
        read_table(spark, inputs.dir, "weather_grid")
    inputs.add("weather_grid", [], without=["d2m"])
    with pytest.raises(ValueError, match="d2m is missing, expected double"):
        check_table(spark, inputs.dir, "weather_grid")
    inputs.add("weather", [(1, "Town", "2020-01-01")], without=["precipitation"])
    for job in (weather.update_window_features, streaming.follow_readings):
        with pytest.raises(ValueError, match="precipitation is missing"):
            job(spark, inputs.dir)


def test_schema_check_rejects_wrong_type_but_allows_missing_optional_columns(
    spark, inputs
):
    wrong_type_df = spark.sql("SELECT 1 AS line_no, 'a' AS csv_line")
    wrong_type_df.write.parquet(f"{inputs.dir}/image_log.parquet")
    with pytest.raises(ValueError, match="line_no is int, expected bigint"):
        check_table(spark, inputs.dir, "image_log")
    inputs.add("flood_archive", [], without=["began", "severity"])
    check_table(spark, inputs.dir, "flood_archive")


def test_archive_csv_handles_quotes_line_breaks_and_extra_columns(spark, inputs):
    inputs.write(
        "flood_archive.csv",
        "Country,ID,Dead,lat,long,Began,Severity,Notes\r\n"
        '"Chad, Nigeria\xa0",7,3,6.5,3.4,2012-07-01,1.0,"a ""big"" one,\nsee C:\\x"\r\n'
        " ,8,,n/a,,01/07/2012,,\r\n",
    )
    assert_rows_equal(
        loads.load_flood_archive(spark, inputs.dir),
        [
            (
                7,
                date(2012, 7, 1),
                "Chad, Nigeria",
                3.4,
                6.5,
                "1.0",
                'a "big" one,\nsee C:\\x',
            ),
            (8, *[None] * 6),
        ],
    )


def test_gazetteer_tsv_preserves_leading_zeros_and_quotes(spark, inputs):
    inputs.write(
        "gazetteer.tsv", '007\t"Ọka \t\tx,y\t6.5\t3.4\t\t\t\t\t05\t\t\n8\tShort\n'
    )
    gazetteer_df = loads.load_gazetteer(spark, inputs.dir)
    assert_rows_equal(
        gazetteer_df,
        [("007", '"Ọka ', 6.5, 3.4, "05"), ("8", "Short", None, None, None)],
    )


def test_merges_flood_events_from_raw_files(spark, inputs):
    properties = {
        k: v
        for k, v in make_state("Alpha", 1).items()
        if k not in ("geom", "state_name")
    }
    inputs.write(
        "states.geojson",
        make_feature_collection(make_feature({"NAME_1": "Alpha", **properties})),
    )
    inputs.write("flood_archive.csv", "Country,long,lat\nNigeria,1.5,0.5\n")
    inputs.write("gazetteer.tsv", "1\tTown\t\t\t\t\t\t\t\t\t01\n")
    inputs.write(
        "flood_reports.csv",
        "location_ID,start,end\ng-1,2020-01-01,2020-01-09\ng-1,2020-01-01,2020-01-02\n",
    )
    assert_rows_equal(
        floods.merge_flood_events(spark, inputs.dir),
        [
            (None, "Alpha", "Nigeria", "Unknown"),
            (date(2020, 1, 1), "Alpha", "Nigeria", "High"),
        ],
    )


def test_readings_without_ids_are_loaded_in_file_order(spark, inputs):
    header = "city,timestamp,temperature,humidity,precipitation\n"
    inputs.write("weather.csv/1.csv", header + "Town,2020-01-01 00:00:00,1,2,3\n")
    inputs.write(
        "weather.csv/2.csv", header + "Town,2020-01-01,4,5,6\nTown,never,7,8,9\n"
    )
    first_reading = ("Town", datetime(2020, 1, 1), 1, 1.0, 2.0, 3.0, 2)
    assert_rows_equal(weather.deduplicate_readings(spark, inputs.dir), [first_reading])


def test_single_readings_file_is_split_across_partitions(spark, inputs, configure):
    configure("spark.sql.files.maxPartitionBytes", "2000")
    lines = [f'{n},"Town, Upper",2020-01-01,1,2,3\n' for n in range(300)]
    header = "id,city,timestamp,temperature,humidity,precipitation\n"
    inputs.write("weather.csv", header + "".join(lines))
    readings_df = read_table(spark, inputs.dir, "weather")
    assert readings_df.selectExpr("spark_partition_id()").distinct().count() > 3
    assert_rows_equal(
        readings_df,
        [(n, "Town, Upper", "2020-01-01", 1.0, 2.0, 3.0) for n in range(300)],
    )


def test_lines_are_numbered_in_file_order_across_splits(spark, inputs, configure):
    configure("spark.sql.files.maxPartitionBytes", "700")
    lines = [f"line {n}" if n % 50 else "" for n in range(1, 601)]
    inputs.write("image_log.csv/a.csv", "\n".join(lines[:101]))
    inputs.write("image_log.csv/b.csv", "\r\n".join(lines[101:]) + "\r\n")
    assert_rows_equal(read_table(spark, inputs.dir, "image_log"), enumerate(lines, 1))


def test_parses_image_metadata_from_text_log(spark, inputs):
    inputs.write(
        "image_log.csv", "image_id,date,region\nA,5,North\nA,6,South\n├── data\n"
    )
    assert_rows_equal(
        imagery.init_image_metadata(spark, inputs.dir), [("A", 5, "North", 2)]
    )


def test_land_use_load_records_rejected_documents(spark, inputs, output):
    multipolygon = [SQUARE, [[[5.5, 6.5, 99]]]]
    valid_document = make_feature_collection(
        make_feature({"id": 1, "state": "alpha", "landuse": "forêt", "srid": 4326}),
        make_feature(
            {"id": 2, "state": "alpha", "srid": None}, "MultiPolygon", multipolygon
        ),
        make_feature({"id": 3, "state": "alpha"}, None),
    )
    documents = {
        "good": valid_document,
        "empty": make_feature_collection(),
        "cut": valid_document[:-9],
        "other": valid_document.replace("FeatureCollection", "Topology"),
    }
    for name, text in documents.items():
        inputs.write(f"land_use.geojson/{name}", text)
    assert_rows_equal(
        loads.load_land_use(spark, inputs.dir, output),
        [
            (1, "alpha", "forêt", 4326, "Polygon", 1, 1, 5, 1.0, 1.0),
            (2, "alpha", None, None, "MultiPolygon", 2, 2, 6, 1.0, 6.5),
            (3, "alpha", None, 4326, None, 0, 0, 0, None, None),
        ],
    )
    rejected_df = Workspace(spark, inputs.dir, output).read(loads.REJECTED_DOCUMENTS)
    assert_rows_equal(
        rejected_df.selectExpr("substring_index(document, '/', -1)", "problem"),
        [("cut", "malformed"), ("other", "not a FeatureCollection")],
    )
    with pytest.raises(
        PySparkException, match="is (malformed|not a FeatureCollection)"
    ):
        read_table(spark, inputs.dir, "land_use").collect()


def test_parcels_are_reprojected_from_document_crs(spark, inputs):
    mercator_crs = {
        "type": "name",
        "properties": {"name": "urn:ogc:def:crs:EPSG::3857"},
    }
    inputs.write(
        "land_use.geojson/a",
        make_feature_collection(
            make_feature({"id": 1, "state": "a"}), crs=mercator_crs
        ),
    )
    inputs.write(
        "land_use.geojson/b",
        make_feature_collection({**make_feature({"state": "b"}), "id": 2}),
    )
    repaired_df = landuse.repair_land_use(spark, inputs.dir).select(
        "feature_id", "status", "max_lon"
    )
    assert_rows_equal(
        repaired_df, [(1, "kept", 2 / 111319.49079327357), (2, "kept", 2.0)]
    )


def test_srid_falls_back_to_document_crs_only_when_absent(spark, inputs):
    documents = {
        "null": make_feature_collection(make_feature({"srid": None})),
        "unknown": make_feature_collection(make_feature({}), crs=crs("local grid")),
        "linked": make_feature_collection(make_feature({}), crs={"type": "link"}),
        "lonlat": make_feature_collection(
            make_feature(None), crs=crs("urn:ogc:def:crs:OGC:1.3:CRS84")
        ),
        "versioned": make_feature_collection(
            make_feature({}), crs=crs("urn:ogc:def:crs:EPSG:6.6:4326")
        ),
    }
    for name, text in documents.items():
        inputs.write(f"land_use.geojson/{name}_landuse.geojson", text)
    repaired_df = landuse.repair_land_use(spark, inputs.dir).select(
        "state_label", "status"
    )
    assert_rows_equal(repaired_df, zip(documents, ["bad_srid"] * 3 + ["kept"] * 2))


def test_updates_areas_from_state_files_with_string_ids(spark, inputs, output, caplog):
    self_intersecting = [[[1, 0], [2, 1], [2, 0], [1, 1]]]
    collinear = [[[1, 0], [2, 0], [3, 0]]]
    polygons = {"farm": SQUARE, "wood": self_intersecting, "port": collinear}
    parcels = [
        {**make_feature({"landuse": k}, "Polygon", polygons[k]), "id": f"way/{k}"}
        for k in polygons
    ]
    inputs.write(
        "land_use.geojson/Cross River+_landuse.geojson",
        make_feature_collection(*parcels),
    )
    inputs.add(
        "socioeconomic",
        [
            *(("Cross River+", landuse_type, 7) for landuse_type in polygons),
            ("Ogun", "farm"),
        ],
    )
    baseline_areas = dict(
        landuse.update_areas(spark, inputs.dir).dropna().drop("state_name").collect()
    )
    assert baseline_areas == {
        "farm": pytest.approx(1.23e10, rel=0.01),
        "wood": 7,
        "port": 7,
    }
    expected = [
        ("Cross River+", "farm", 1, 0, baseline_areas["farm"]),
        ("Cross River+", "wood", 1, 1, baseline_areas["farm"] / 2),
        ("Cross River+", "port", 0, 0, 7.0),
        ("Ogun", "farm", 0, 0, None),
    ]
    assert_rows_equal(
        landuse.refresh_areas_from_files(spark, inputs.dir, output), expected, 1e-3
    )
    assert "States without a file keep their estimates: Ogun" in caplog.text
    ws = Workspace(spark, inputs.dir, output)
    assert_rows_equal(
        ws.read(USABLE_LAYERS).select("feature_id"), [("way/farm",), ("way/wood",)]
    )
    assert_rows_equal(ws.read(USABLE_COUNTS), [("cross river+", 1, 1, 1)])
    repaired_areas_df = landuse.update_areas(spark, inputs.dir, rescue=True)
    assert_rows_equal(repaired_areas_df, [(*row[:2], row[4]) for row in expected], 1e-3)


def test_parcel_without_state_raises(spark, inputs):
    inputs.write("land_use.geojson", make_feature_collection(make_feature({"id": 1})))
    with pytest.raises(PySparkException, match="a feature has no state"):
        landuse.repair_land_use(spark, inputs.dir)


def test_flood_jobs_accept_raw_borders_once_monitored_states_are_specified(
    spark, inputs, output
):
    mercator_coords = [[[111_320 * x, 111_320 * y] for x, y in SQUARE[0]]]
    borders = make_feature(
        {"NAME_1": "Ọ̀yọ́'s"}, "Polygon", mercator_coords
    ), make_feature({"NAME_1": "Speck"})
    inputs.write(
        "states.geojson", make_feature_collection(*borders, crs=crs("EPSG:3857"))
    )
    inputs.add(
        "flood_archive", [(1, None, "Nigeria", 1.5, 0.5), (2, None, "Nigeria", 1e-5, 0)]
    )
    inputs.add("gazetteer", [("1", "Town", 0.5, 1.5, "01")])
    inputs.add("flood_reports", [(1, "g-1", "2021-01-01")])
    with pytest.raises(PySparkException, match="a feature has no monitored"):
        check_table(spark, inputs.dir, "states")
    with pytest.raises(PySparkException, match="a feature has no monitored"):
        floods.extract_archive_floods(spark, inputs.dir)
    with pytest.raises(ValueError, match="no state named Oyo"):
        loads.load_state_borders(spark, inputs.dir, output, ["Oyo"])
    rings_df = loads.load_state_borders(spark, inputs.dir, output, ["Ọ̀yọ́'s"]).filter(
        "monitored"
    )
    assert_rows_equal(rings_df, [("Ọ̀yọ́'s", 1, 1, True, 5, 1.0, 0.0, 2.0, 1.0)], 1e-4)
    input_dirs = f"{output}/loaded,{inputs.dir}"
    assert_rows_equal(
        floods.merge_flood_events(spark, input_dirs).select("location"),
        [("Ọ̀yọ́'s",)] * 2,
    )
    with pytest.raises(PySparkException, match="capital is missing"):
        check_table(spark, input_dirs, "states")


@pytest.mark.parametrize(
    "document, complaint",
    [
        (make_feature_collection(make_feature({"name": "Alpha"})), "no NAME_1"),
        (
            make_feature_collection(
                make_feature({"NAME_1": "Alpha"}), crs=crs("EPSG:32631")
            ),
            "no shape in degrees",
        ),
    ],
    ids=["name", "coordinates"],
)
def test_invalid_borders_fail_the_load(spark, inputs, document, complaint):
    inputs.write("states.geojson", document)
    with pytest.raises(PySparkException, match=complaint):
        loads.load_state_borders(spark, inputs.dir)


def test_reads_parcels_from_newline_delimited_geojson(spark, inputs):
    inputs.write(
        "land_use.geojsonl", json.dumps(make_feature({"id": 1, "state": "a"})) + "\n"
    )
    assert_rows_equal(landuse.screen_land_use(spark, inputs.dir), [(1, "a", "kept", 5)])


def _pack_ints(*values):
    return struct.pack(f">{len(values)}i", *values)


def _pad_bytes(data):
    return data + bytes(-len(data) % 4)


def _pack_name(text):
    return _pack_ints(len(text)) + _pad_bytes(text.encode())


def make_packed_netcdf(time_dim="time", /, **grids):
    """Build a NetCDF file of 2 hours x 1 latitude x 3 longitudes, packed as 16-bit records."""
    packing_attrs = (
        _pack_name("scale_factor") + _pack_ints(6, 1) + struct.pack(">d", 0.5),
        _pack_name("add_offset") + _pack_ints(6, 1) + struct.pack(">d", 100),
        _pack_name("_FillValue") + _pack_ints(3, 1) + _pad_bytes(struct.pack(">h", -1)),
        _pack_name("missing_value")
        + _pack_ints(3, 1)
        + _pad_bytes(struct.pack(">h", -2)),
    )
    units_attr = (
        _pack_name("units")
        + _pack_ints(2)
        + _pack_name("hours since 1900-01-01 00:00:00.0")
    )
    data_offset = 1024
    variables = [
        _pack_name("latitude") + _pack_ints(1, 1, 0, 0, 5, 4, data_offset),
        _pack_name("longitude") + _pack_ints(1, 2, 0, 0, 5, 12, data_offset + 4),
        _pack_name(time_dim)
        + _pack_ints(1, 0, 12, 1)
        + units_attr
        + _pack_ints(4, 4, data_offset + 16),
    ] + [
        _pack_name(name)
        + _pack_ints(3, 0, 1, 2, 12, 4)
        + b"".join(packing_attrs)
        + _pack_ints(3, 8, data_offset + 20 + 8 * n)
        for n, name in enumerate(grids)
    ]
    header = b"CDF\x01" + _pack_ints(2, 10, 3) + _pack_name(time_dim) + _pack_ints(0)
    header += (
        _pack_name("latitude") + _pack_ints(1) + _pack_name("longitude") + _pack_ints(3)
    )
    header += _pack_ints(0, 0, 11, len(variables)) + b"".join(variables)
    content = header.ljust(data_offset, b"\0") + struct.pack(">4f", 6.5, 3.0, 3.25, 3.5)
    for step, hours in enumerate((999312, 999313)):
        content += _pack_ints(hours)
        content += b"".join(
            _pad_bytes(np.array(g[step], ">i2").tobytes()) for g in grids.values()
        )
    return content


CELLS = [[2, -1, -2], [-1, -1, 4]]


@pytest.mark.parametrize("bytes_per_task, tasks", [(2**24, 2), (500, 6)])
def test_decodes_packed_netcdf_files(spark, inputs, monkeypatch, bytes_per_task, tasks):
    monkeypatch.setattr(netcdf, "BYTES_PER_TASK", bytes_per_task)
    inputs.write("weather_grid.nc/2014 accum.nc", make_packed_netcdf(tp=CELLS))
    dew_points = [[0, -1, -1]] * 2
    inputs.write(
        "weather_grid.nc/2014-instant.nc", make_packed_netcdf(t2m=CELLS, d2m=dew_points)
    )
    assert read_table(spark, inputs.dir, "weather_grid").rdd.getNumPartitions() == tasks
    first_hour = datetime(2014, 1, 1, 0)
    second_hour = datetime(2014, 1, 1, 1)
    assert_rows_equal(
        loads.load_weather_grid(spark, inputs.dir),
        [
            (first_hour, 6.5, 3.0, "accum", 101.0, None, None),
            (first_hour, 6.5, 3.5, "accum", None, None, None),
            (second_hour, 6.5, 3.5, "accum", 102.0, None, None),
            (first_hour, 6.5, 3.0, "instant", None, 101.0, 100.0),
            (first_hour, 6.5, 3.5, "instant", None, None, None),
            (second_hour, 6.5, 3.0, "instant", None, None, 100.0),
            (second_hour, 6.5, 3.5, "instant", None, 102.0, None),
        ],
    )


def test_grid_files_load_keeps_latest_value_and_records_rejected_files(
    spark, inputs, output
):
    valid_file = make_packed_netcdf(tp=CELLS)
    updated_file = make_packed_netcdf(tp=[[6, -1, -1], [-1] * 3])
    contents = [
        valid_file,
        updated_file,
        valid_file[:-6],
        valid_file[:50],
        b"<html>",
        None,
        make_packed_netcdf(t2m=CELLS),
    ]
    inputs.add(
        "grid_files",
        [(n, "a.nc", "accum", content) for n, content in enumerate(contents)],
    )
    grid_df = loads.load_grid_files(spark, inputs.dir, output)
    assert_rows_equal(
        grid_df.select("longitude", "tp"), [(3.0, 103.0), (3.5, None), (3.5, 102.0)]
    )
    rejected_df = Workspace(spark, inputs.dir, output).read(loads.REJECTED_GRID_FILES)
    assert_rows_equal(
        rejected_df.selectExpr("file_id", "left(problem, 10)"),
        enumerate(
            ["the values", "the header", "not a clas", "the header", "no variabl"], 2
        ),
    )


def test_grid_load_requires_both_accum_and_instant_files(spark, inputs):
    inputs.write("weather_grid.nc/accum.nc", make_packed_netcdf(tp=CELLS))
    with pytest.raises(FileNotFoundError, match="no instant download"):
        loads.load_weather_grid(spark, inputs.dir)


@pytest.mark.parametrize(
    "content, complaint",
    [
        (make_packed_netcdf(t2m=CELLS), "no variable d2m"),
        (make_packed_netcdf(t2m=CELLS, d2m=CELLS)[:100], "header is cut off"),
        (make_packed_netcdf(t2m=CELLS, d2m=CELLS)[:-6], "instant.nc"),
        (b"\x89HDF\r\n", "not a classic NetCDF file"),
    ],
    ids=["variable", "header", "values", "format"],
)
def test_invalid_grid_file_fails_the_load(spark, inputs, content, complaint):
    inputs.write("weather_grid.nc/accum.nc", make_packed_netcdf(tp=CELLS))
    inputs.write("weather_grid.nc/instant.nc", content)
    with pytest.raises(PySparkException, match=complaint):
        loads.load_weather_grid(spark, inputs.dir)
