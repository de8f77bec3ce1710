"""Tests for the land-use jobs on small inputs with known results."""

import json

import pytest

from freshet.functions.outlines import rings_are_simple
from freshet.plans import landuse
from freshet.plans.landuse import cleaning
from freshet.sources import geojson
from freshet.workspace import Workspace
from tests.support import assert_rows_equal, read_data_files, make_rectangle, ring

SQUARE = make_rectangle(3.1, 6.1, 3.2, 6.2)
BOW_TIE = ring((0, 0), (2, 2), (2, 0), (0, 2))

# Each case is (geometry, status when validated as is, status after repair).
SHAPES = [
    ([[SQUARE]], "kept", "kept"),
    ([[SQUARE[:2] + SQUARE[1:]]], "kept", "kept"),
    ([[SQUARE[:-1]]], "invalid", "kept"),
    ([[SQUARE, SQUARE]], "kept", "kept"),
    ([[SQUARE], []], "invalid", "invalid"),
    ([[SQUARE, []]], "invalid", "invalid"),
    ([[SQUARE[:1]]], "invalid", "invalid"),
    ([[SQUARE], [BOW_TIE]], "invalid", "invalid"),
    ([[ring((0, 0), (1, 0), (2, 0))]], "invalid", "invalid"),
    ([[[]]], "empty", "empty"),
    ([], "empty", "empty"),
    (None, "empty", "empty"),
]


def make_parcel(feature_id, geom, kind="farmland", srid=4326, state="lagos"):
    return feature_id, state, kind, srid, geom


@pytest.fixture
def ws(spark, inputs, output):
    return Workspace(spark, inputs.dir, output)


def test_validation_writes_valid_geometries_unchanged(spark, inputs, ws):
    special_name = "ọsa/it's"
    inputs.add(
        "land_use",
        [make_parcel(n, case[0], state=special_name) for n, case in enumerate(SHAPES)],
    )
    validated_df = landuse.screen_land_use(spark, inputs.dir, ws.output_dir)
    assert_rows_equal(
        validated_df.select("feature_id", "status"),
        enumerate(case[1] for case in SHAPES),
    )
    valid_df = ws.table("land_use").filter("feature_id IN (0, 1, 3)")
    assert_rows_equal(
        ws.read(cleaning.VALIDATED_LAYERS).select(*valid_df.columns), valid_df.collect()
    )
    assert_rows_equal(ws.read(cleaning.VALIDATED_COUNTS), [(special_name, 12, 3, 9, 3)])


def test_repair_quarantines_unrepairable_parcels_and_is_idempotent(spark, inputs, ws):
    inputs.add("land_use", [make_parcel(n, case[0]) for n, case in enumerate(SHAPES)])
    inputs.add(
        "land_use",
        [make_parcel(12, [[SQUARE]], srid=None), make_parcel(13, None, srid=0)],
    )
    statuses = [*(case[2] for case in SHAPES), "bad_srid", "empty"]
    repaired_df = landuse.repair_land_use(spark, inputs.dir, ws.output_dir)
    assert_rows_equal(repaired_df.select("feature_id", "status"), enumerate(statuses))
    quarantine_df = ws.read(cleaning.QUARANTINED_PARCELS).select("feature_id", "status")
    assert_rows_equal(
        quarantine_df, [row for row in enumerate(statuses) if row[1] != "kept"]
    )
    written_df = ws.read(cleaning.REPAIRED_LAYERS).selectExpr("*", "4326 AS srid")
    assert_rows_equal(
        cleaning.repair_parcels(written_df),
        cleaning.load_parcels_by_status(ws).collect(),
    )


def test_empty_selection_is_logged_and_not_written(spark, inputs, ws, caplog):
    inputs.add("land_use", [make_parcel(1, [[make_rectangle(0, 0, 1, 1)]])])
    inputs.add("land_use", [make_parcel(2, [[SQUARE]], state="oyo")])
    assert_rows_equal(
        landuse.select_parcels_in_box(spark, inputs.dir, ws.output_dir), []
    )
    assert "nothing was written" in caplog.text
    assert not ws.has(cleaning.SELECTED_LAYERS)


def test_map_layers_are_geojson_with_right_hand_rule_winding(spark, inputs, ws):
    reversed_geom = [[make_rectangle(0, 0, 3, 3)[::-1], make_rectangle(1, 1, 2, 2)]]
    inputs.add("land_use", [make_parcel(1, reversed_geom, kind=None)])
    landuse.export_map_layers(spark, inputs.dir, ws.output_dir)
    ((name, content),) = read_data_files(ws.path(cleaning.PUBLISHED_LAYERS)).items()
    assert name.startswith("layer=lagos/")
    assert json.loads(content) == {
        "type": "Feature",
        "properties": {"id": 1, "landuse": None},
        "geometry": {
            "type": "Polygon",
            "coordinates": [
                [[0, 0], [3, 0], [3, 3], [0, 3], [0, 0]],
                [[1, 1], [1, 2], [2, 2], [2, 1], [1, 1]],
            ],
        },
    }


def test_large_layer_is_split_across_documents(spark, inputs, ws, monkeypatch):
    monkeypatch.setattr(geojson, "VERTICES_PER_DOCUMENT", 50 * len(SQUARE))
    inputs.add("land_use", [make_parcel(n, [[SQUARE]]) for n in range(200)])
    inputs.add("land_use", [make_parcel(200, [[SQUARE]], state="oyo")])
    assert landuse.export_map_documents(spark, inputs.dir, ws.output_dir).count() == 201
    documents = read_data_files(ws.path(cleaning.PUBLISHED_DOCUMENTS))
    assert sorted(name.split("/")[0] for name in documents) == ["layer=lagos"] * 4 + [
        "layer=oyo"
    ]
    assert all(len(json.loads(text)["features"]) < 75 for text in documents.values())


def test_geometry_rebuild_reports_rebuilt_and_collapsed_parcels(spark, inputs, ws):
    geoms = [[[SQUARE]], [[BOW_TIE[:-1]]], [[ring((0, 0), (1, 1))]]]
    inputs.add("land_use", [make_parcel(n, geom) for n, geom in enumerate(geoms)])
    assert_rows_equal(
        landuse.untangle_invalid_parcels(spark, inputs.dir, ws.output_dir),
        [
            (1, "rebuilt", 2.0, 0.0, 0.0, 2.0, 2.0, 2),
            (2, "collapsed", 0.0, *[None] * 4, 0),
        ],
    )
    rebuilt_df = ws.read(cleaning.REBUILT_SHAPES)
    assert_rows_equal(
        rebuilt_df.select("feature_id", rings_are_simple("geom")), [(1, True)]
    )


def test_rebuilt_sample_parcels_pass_validation(spark, sample, sample_output):
    outcomes_df = landuse.untangle_invalid_parcels(spark, sample, sample_output)
    rebuilt_df = Workspace(spark, sample, sample_output).read(cleaning.REBUILT_SHAPES)
    expected = (
        outcomes_df.filter("area_sq_deg > 0")
        .selectExpr("feature_id", "'kept'")
        .collect()
    )
    assert expected
    assert_rows_equal(
        cleaning.validate_parcels(rebuilt_df).select("feature_id", "status"), expected
    )


def test_area_update_adds_column_but_no_rows_and_is_idempotent(
    spark, inputs, output, caplog
):
    kinds = ["farmland", "farmland", "x"]
    inputs.add(
        "land_use", [make_parcel(n, [[SQUARE]], kind) for n, kind in enumerate(kinds)]
    )
    rows = [("Lagos", "farmland"), ("Lagos", "X"), ("Oyo", "farmland")]
    inputs.add("socioeconomic", rows, without=["area_sqm"])
    area = landuse.measure_parcels(spark, inputs.dir, output).first().area_sqm
    assert area == pytest.approx(11_058 * 11_068, rel=1e-3)
    for _ in range(2):
        updated_df = landuse.update_areas(spark, inputs.dir, output)
        assert_rows_equal(
            updated_df, [(*rows[0], 2 * area), (*rows[1], None), (*rows[2], None)]
        )
    assert "States without parcels keep their estimates: Oyo" in caplog.text


def test_area_update_can_exclude_parcels_with_ring_topology_errors(
    spark, inputs, output, caplog
):
    west = make_rectangle(3.1, 6.1, 3.16, 6.2)
    east = make_rectangle(3.14, 6.12, 3.2, 6.18)
    self_intersecting = ring((3.1, 6.1), (3.2, 6.2), (3.2, 6.1), (3.1, 6.2))
    cases = [
        ([[SQUARE]], "farmland"),
        ([[west], [east]], "farmland"),
        ([[SQUARE, make_rectangle(3.12, 6.12, 3.17, 6.17)]], "forest"),
        ([[west, make_rectangle(3.18, 6.12, 3.19, 6.13)]], "quarry"),
        ([[self_intersecting]], "meadow"),
    ]
    inputs.add("land_use", [make_parcel(n, *case) for n, case in enumerate(cases)])
    inputs.add(
        "socioeconomic", [("Lagos", kind, 7.0) for kind in {kind for _, kind in cases}]
    )
    square_area = 11_058.0 * 11_068

    def assert_areas(df, **expected):
        assert_rows_equal(df.drop("state_name"), expected.items(), tolerance=1e-3)

    validated_df = landuse.update_areas(
        spark, inputs.dir, output, rescue=True, screen_rings=True
    )
    assert_areas(
        validated_df,
        farmland=square_area,
        forest=0.75 * square_area,
        quarry=7.0,
        meadow=square_area / 2,
    )
    assert "faults between their rings: 2" in caplog.text

    inputs.add("land_use", [make_parcel(9, [[SQUARE]], "farmland")])
    recomputed_df = landuse.pivot_areas(
        spark, inputs.dir, output, types=["farmland", "quarry"]
    )
    assert_rows_equal(recomputed_df, [("lagos", 2 * square_area, 7.0)], tolerance=1e-3)

    default_df = landuse.update_areas(spark, inputs.dir, output)
    assert_areas(
        default_df.filter("landuse_type IN ('farmland', 'quarry')"),
        farmland=2.96 * square_area,
        quarry=0.59 * square_area,
    )


def test_pivot_rejects_duplicate_normalized_keys(spark, inputs):
    inputs.add("land_use", [])
    inputs.add(
        "socioeconomic", [("Lagos", "Salt Pond", 1.0), ("LAGOS", "salt_pond", 2.0)]
    )
    with pytest.raises(ValueError, match="salt_pond"):
        landuse.pivot_areas(spark, inputs.dir)
