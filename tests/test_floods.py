"""Tests for the flood jobs, using small inputs with known results."""

import random
from datetime import date, datetime, timedelta
from itertools import combinations

import pytest

from freshet.plans import floods
from freshet.plans.floods.archive import INSPECTION_EXPORT
from freshet.plans.floods.clusters import event_clusters
from freshet.plans.floods.events import EVENTS_CSV
from freshet.plans.floods.reports import REPORT_FLOODS
from freshet.workspace import Workspace
from tests.support import (
    assert_rows_equal,
    reference_connected_components,
    read_data_files,
    make_df,
    make_state,
)


@pytest.fixture
def country(inputs):
    """Return inputs with three adjacent states, west to east. The last is not monitored."""
    inputs.add(
        "states",
        [
            make_state("Beta", 1),
            make_state("Alpha", 2),
            make_state("Gamma", 3, monitored=False),
        ],
    )
    return inputs


def test_archive_extract_assigns_border_flood_to_both_states(
    spark, country, output, caplog
):
    country.add(
        "flood_archive",
        [
            (1, "2015-03-01", " NIGERIA\xa0", 2.0, 0.5, "1.5"),
            (2, "n/a", "Chad, Nigeria", 1.5, 0.5, "very-bad"),
            (3, "2015-03-01", "Nigeria", 3.5, 0.5, None),
            (4, "2015-03-01", "Nigeria", None, 0.5, None),
            (5, "2012-03-01", "Niger", 1.5, 0.5, "1.0"),
        ],
    )
    assert_rows_equal(
        floods.extract_archive_floods(spark, country.dir, output),
        [
            (1, date(2015, 3, 1), " NIGERIA\xa0", "Alpha", "Medium"),
            (1, date(2015, 3, 1), " NIGERIA\xa0", "Beta", "Medium"),
            (2, None, "Chad, Nigeria", "Beta", "Very-Bad"),
        ],
    )
    assert "No extracted flood is dated 2012" in caplog.text
    inspection_df = (
        Workspace(spark, country.dir, output)
        .read(INSPECTION_EXPORT)
        .filter("archive_id > 2")
    )
    assert_rows_equal(
        inspection_df.select("archive_id", "location"), [(3, "Gamma"), (4, "Unknown")]
    )


def test_archive_date_and_severity_columns_are_optional(spark, country):
    country.add(
        "flood_archive", [(1, None, "Nigeria", 9.0, 9.0)], without=["began", "severity"]
    )
    cleaned_df = floods.clean_located_floods(spark, country.dir)
    assert_rows_equal(cleaned_df, [(1, None, "Nigeria", "Unknown", "Unknown")])


def test_geocoding_prefers_monitored_admin_code_over_borders(spark, country):
    country.add(
        "gazetteer",
        [
            ("1", "code wins", 0.5, 2.5, "01"),
            ("2", "no leading zero", 0.5, 2.0, "1"),
            ("3", "unmonitored code", 0.5, 1.5, "03"),
            ("4", "at sea", 5.0, 5.0, None),
        ],
    )
    location_ids = ["g-1", "g-g-2", "3", "g-4", "s-1", None]
    country.add("flood_reports", [*enumerate(location_ids)] * 2)
    assert_rows_equal(
        floods.geocode_reports(spark, country.dir).drop("event_date", "duration_days"),
        [
            (0, "1", "Beta", "code"),
            (1, "2", "Alpha", "border"),
            (2, "3", "Beta", "border"),
            (3, "4", "Unknown", "none"),
            (4, None, "Unknown", "none"),
            (5, None, "Unknown", "none"),
        ],
    )


def test_empty_report_extract_writes_header_only(spark, country, output):
    country.add("gazetteer", [("1", "Town", None, None, "01")])
    country.add(
        "flood_reports", [(1, "g-1", "2013-12-31 23:59:59"), (2, "g-1", "2024-01-01")]
    )
    assert_rows_equal(floods.extract_report_floods(spark, country.dir, output), [])
    file_contents = set(read_data_files(f"{output}/{REPORT_FLOODS.name}").values())
    assert file_contents == {b"report_id,event_date,location,severity,country\n"}


def test_event_deduplication_prefers_archive_then_lowest_id(spark, country, output):
    country.add("gazetteer", [("1", "Town", None, None, "01")])
    country.add(
        "flood_archive",
        [
            (91, "2020-01-01", "nigeria", 1.5, 0.5, "3.0"),
            (92, "2020-01-01", "Nigeria", 1.5, 0.5, "2.0"),
            (94, None, "Nigeria", 1.5, 0.5, "2.0"),
            (93, "?", "Nigeria", 1.5, 0.5, "moderate"),
        ],
    )
    country.add(
        "flood_reports",
        [
            (1, "g-1", "2020-01-01", "2020-01-09"),
            (3, "g-1", "2020-01-02", "2020-01-08"),
            (2, "g-1", "2020-01-02 00:00:01", "2020-01-08"),
        ],
    )
    expected = [
        (date(2020, 1, 1), "Beta", "nigeria", "Unknown"),
        (date(2020, 1, 2), "Beta", "Nigeria", "Medium"),
        (None, "Beta", "Nigeria", "Medium"),
    ]
    assert_rows_equal(floods.merge_flood_events(spark, country.dir, output), expected)
    assert_rows_equal(Workspace(spark, country.dir, output).read(EVENTS_CSV), expected)


def test_overlapping_or_adjacent_reports_merge_into_one_episode(spark, inputs):
    inputs.add(
        "flood_reports",
        [
            *[(1, "g-1", "2020-01-01", "2020-01-04")] * 2,
            (2, "1", "2020-01-04", "2020-01-07"),
            (3, "g-1", "2020-01-02 12:00:00", None),
            (4, "g-1", "2020-01-07 00:00:00.000001", "2019-01-01"),
            (5, None, "2020-01-01", "2020-01-04"),
            (6, "g-1", "soon", "2020-01-04"),
        ],
    )
    next_episode_start = datetime(2020, 1, 7, 0, 0, 0, 1)
    assert_rows_equal(
        floods.merge_reports_into_episodes(spark, inputs.dir),
        [
            ("1", datetime(2020, 1, 1), datetime(2020, 1, 7), 3, "High"),
            ("1", next_episode_start, next_episode_start, 1, "Moderate"),
        ],
    )


def test_approx_place_count_is_within_tolerance_and_ignores_duplicates(spark, inputs):
    reports = [(n, f"g-{n}", "2020-01-01") for n in range(40_000)]
    reports += [
        (-1, "5", "2021-01-01"),
        (-2, "g-", "2021-01-01"),
        (-3, None, "2021-01-01"),
    ]
    inputs.add("flood_reports", [*reports, (-4, "g-1", "never")])
    baseline = {
        row.period: row
        for row in floods.estimate_flooded_places(spark, inputs.dir).collect()
    }
    row_counts = {period: row.row_count for period, row in baseline.items()}
    assert row_counts == {"2020": 40_000, "2021": 2, "all": 40_002}
    assert baseline["2021"].place_count == 2
    assert baseline["all"].place_count == pytest.approx(40_001, rel=0.03)
    inputs.add("flood_reports", reports[::-1])
    rerun_df = floods.estimate_flooded_places(spark, inputs.dir)
    assert_rows_equal(
        rerun_df,
        [(row.period, 2 * row.row_count, row.place_count) for row in baseline.values()],
    )


def test_event_clusters_match_brute_force(spark, inputs):
    state_names = ["Delta", "Beta", "Alpha", "Gamma", "Island"]
    positions = dict(zip(state_names, [-1, 0, 1, 2, 9]))
    inputs.add(
        "states", [make_state(name, position) for name, position in positions.items()]
    )
    rng = random.Random(10)
    days = [date(1972, 1, 1) + timedelta(n) for n in range(1000)]
    events = {(rng.choice(days), rng.choice(state_names[:4])) for _ in range(900)}
    events |= {(day, "Island") for day in days[400:]}
    edges = [
        (a, b)
        for a, b in combinations(events, 2)
        if abs((a[0] - b[0]).days) <= 1 and abs(positions[a[1]] - positions[b[1]]) <= 1
    ]
    expected = [
        (*event, *min(component), len(component), len({name for _, name in component}))
        for event, component in reference_connected_components(events, edges).items()
    ]
    df = make_df(spark, "event_date date, location string", [*events, (None, "Alpha")])
    assert_rows_equal(
        event_clusters(df, Workspace(spark, inputs.dir).table("states")), expected
    )
