"""Test the weather jobs on small inputs with known results."""

import json
import logging
import random
from datetime import date, datetime

import pytest

from freshet.plans import weather
from freshet.plans.weather.polls import POLL_LOG, parse_polls
from freshet.plans.weather.stations import STATION_HISTORY
from freshet.workspace import Workspace
from tests.support import (
    Inputs,
    assert_rows_equal,
    read_data_files,
    make_poll,
    make_state,
)

RUN_DATE = date(2025, 7, 1)


def test_valid_poll_requires_well_formed_json_with_numeric_measures(spark, inputs):
    main_field = '"main":{"temp":21.5,"humidity":80}'
    valid_payload = f"{{{main_field}}}"
    # Synthetic API responses, most deliberately corrupted. Valid ones map to their expected rainfall.
    expected_rain = {
        f'{{{main_field},"rain":{{"1h":0.25}}}}': 0.25,
        f' {{"rain":{{"1h":2}},{main_field}}}\n': 2.0,
        f'{{{main_field},"rain":{{"1h":1,"1h":1}}}}': 1.0,
        f'{{{main_field},"rain":{{"3h":9}}}}': 0.0,
        f'{{{main_field},"rain":{{"1h":"3"}}}}': 0.0,
        f'{{"rain":[1],{main_field},"broken":"x"}}': 0.0,
    }
    suffixes = [
        " trailing",
        "}",
        "]",
        ",",
        ",1",
        ',"name":"x"',
        ',"whole":true} junk',
        "]}",
        valid_payload,
    ]
    malformed = [valid_payload + suffix for suffix in suffixes] + [
        valid_payload[:-1],
        valid_payload.replace('"', "'"),
        valid_payload.replace("21.5", "NaN"),
        '{"main":"n/a"} junk',
        "<html>",
        "",
        None,
    ]
    no_measures = [
        valid_payload.replace("21.5", value)
        for value in ('"21.5"', '"NaN"', "null", "[1]")
    ] + [
        f"[{valid_payload}]",
        '{"main":"n/a"}',
        json.dumps(valid_payload),
        "7",
        "null",
    ]
    payloads_by_status = {
        "good": expected_rain,
        "malformed": malformed,
        "no_measures": no_measures,
    }
    expected = {
        payload: status
        for status, payloads in payloads_by_status.items()
        for payload in payloads
    }
    inputs.add("weather_polls", [make_poll(1, payload=payload) for payload in expected])
    parsed = parse_polls(Workspace(spark, inputs.dir).table("weather_polls")).collect()
    assert {row.payload: row.status for row in parsed} == expected
    assert {
        row.payload: row.precipitation for row in parsed if row.status == "good"
    } == expected_rain


def test_snapshot_keeps_latest_valid_poll_and_logs_skipped_counts(
    spark, inputs, caplog
):
    caplog.set_level(logging.INFO, "freshet")
    noon = datetime(2025, 6, 1, 12, 0, 0, 5)
    inputs.add(
        "weather_polls",
        [
            make_poll(1, fetched_at=noon, temperature=1),
            make_poll(2, fetched_at=noon, temperature=2, api_name="Alpha City"),
            make_poll(3, fetched_at=datetime(2025, 6, 2), http_status=None),
            make_poll(4, api_name=None),
        ],
    )
    assert_rows_equal(
        weather.collect_snapshot(spark, inputs.dir),
        [("Alpha City", noon, 2.0, 50.0, 0.0)],
    )
    assert "'no_name': 1, 'http_error': 1" in caplog.text


def test_append_preserves_existing_files_and_deduplicates_polls(spark, inputs, output):
    inputs.add(
        "states", [make_state("Alpha", 1), make_state("Beta", 2, monitored=False)]
    )
    inputs.add(
        "weather_polls",
        [make_poll(1), make_poll(1), make_poll(2, api_name="Beta City,NG")],
    )
    weather.append_polls(spark, inputs.dir, output)
    existing_files = read_data_files(f"{output}/{POLL_LOG.name}")
    inputs.add("weather_polls", [make_poll(1), make_poll(3)])
    assert_rows_equal(
        weather.append_polls(spark, inputs.dir, output).select("poll_id"), [(1,), (3,)]
    )
    assert (
        existing_files.items() <= read_data_files(f"{output}/{POLL_LOG.name}").items()
    )


def test_grid_series_breaks_ties_by_higher_coordinate_and_requires_instant_row(
    spark, inputs
):
    hours = [datetime(2014, 1, 1, hour) for hour in range(3)]
    inputs.add("states", [make_state("Alpha", 1)])
    inputs.add(
        "weather_grid",
        [
            (hours[0], 0, 1, "instant", None, 200, 200),
            *[(hours[0], 1, 2, "instant", None, 283.15, 290)] * 2,
            *[(hours[0], 1, 2, "accum", 0.002)] * 2,
            (hours[1], 1, 2, "instant", None, 293.15, None),
            (hours[2], 1, 2, "accum", 0.001),
        ],
    )
    assert_rows_equal(
        weather.collect_grid_series(spark, inputs.dir),
        [("Alpha", hours[0], 10.0, 100.0, 2.0), ("Alpha", hours[1], 20.0, None, None)],
    )


def test_grid_series_raises_on_missing_variable(spark, inputs):
    inputs.add("weather_grid", [], without=["tp"])
    with pytest.raises(ValueError, match="tp is missing"):
        weather.collect_grid_series(spark, inputs.dir)


def test_stations_are_assigned_greedily_in_state_order(spark, inputs, caplog):
    shared_location = {"capital_lon": 1.5}
    inputs.add(
        "states",
        [
            make_state(name, n, **shared_location)
            for n, name in enumerate(["C", "B", "A"])
        ],
    )
    in_range_date = date(2023, 12, 31)
    out_of_range_date = date(2024, 1, 1)
    inputs.add(
        "stations",
        [
            ("no data", 0.5, 1.5, [{"obs_date": out_of_range_date}]),
            (
                "near",
                0.5,
                1.6,
                [
                    {"obs_date": in_range_date, "tavg": 1},
                    {"obs_date": out_of_range_date},
                ],
            ),
            ("next", 0.5, 1.7, [{"obs_date": in_range_date, "prcp": 2, "rhum": 3}]),
            ("too far", 0.5, 2.0, [{"obs_date": in_range_date}]),
            ("nowhere", None, 1.5, [{"obs_date": in_range_date}]),
        ],
    )
    assert_rows_equal(
        weather.collect_station_history(spark, inputs.dir),
        [
            ("C", "near", in_range_date, 1.0, None, None),
            ("B", "next", in_range_date, None, 3.0, 2.0),
        ],
    )
    assert "States left without a station: A" in caplog.text


def test_stations_without_data_count_towards_candidate_limit(spark, inputs, output):
    inputs.add("states", [make_state("Alpha", 1)])
    inputs.add("stations", [(f"s{n}", 0.5, 1.5, None) for n in range(10)])
    inputs.add("stations", [("eleventh", 0.5, 1.6, [{"obs_date": date(2020, 1, 1)}])])
    assert_rows_equal(weather.collect_station_history(spark, inputs.dir, output), [])
    assert not Workspace(spark, inputs.dir, output).has(STATION_HISTORY)


READINGS = [
    (1, "Town", "2020-01-01 23:00:00", 10, 79.9, 1),
    (2, "Town", "2020-01-07T23:59:59.9", None, 79.9, None),
    (3, "Town", "2020-01-30", 30, 50, 5),
    (4, "Town", "2020-01-31", 30, 50, 100),
    (5, "Town", "2019-02-30", 99, 99, 99),
    (6, None, "2020-01-01", 99, 99, 99),
]


def test_windows_start_at_first_reading_date_and_skip_empty_weeks(
    spark, inputs, caplog
):
    caplog.set_level(logging.INFO, "freshet")
    inputs.add("weather", READINGS)
    assert_rows_equal(
        weather.update_window_features(spark, inputs.dir),
        [
            ("Town", date(2020, 1, 1), 0.5, 5.0, 79, 2.0, RUN_DATE),
            ("Town", date(2020, 1, 29), 52.5, 30.0, 50, 52.5, RUN_DATE),
        ],
    )
    assert "unreadable time: 1" in caplog.text
    gaps_df = weather.find_window_gaps(spark, inputs.dir)
    assert_rows_equal(gaps_df, [("Town", date(2020, 1, 8), 3, date(2020, 1, 30))])


def test_integer_mean_humidity_is_not_truncated_by_float_error(spark, inputs):
    humidities = [80.1, 80.3, 79.6]
    assert (humidities[0] + humidities[1] + humidities[2]) / 3 < 80
    inputs.add(
        "weather",
        [(n, "Town", "2020-01-01", 0, h, 0) for n, h in enumerate(humidities)],
    )
    assert (
        weather.update_window_features(spark, inputs.dir).first().avg_humidity_7d == 80
    )


def test_window_upsert_preserves_other_cities_and_adds_no_duplicates(
    spark, inputs, output, tmp_path
):
    other_inputs = Inputs(tmp_path / "elsewhere")
    other_inputs.add("weather", [(9, "Village", "2020-01-01", 1, 1, 1)])
    inputs.add("weather", READINGS)
    weather.update_window_features(spark, other_inputs.dir, output)
    weather.update_window_features(spark, inputs.dir, output)
    rerun_date = date(2026, 1, 1)
    stored_df = weather.update_window_features(
        spark, inputs.dir, output, run_date=rerun_date
    )
    assert_rows_equal(
        stored_df.select("city", "feature_date"),
        [("Village", RUN_DATE), ("Town", rerun_date), ("Town", rerun_date)],
    )


def test_approximate_quartiles_are_within_one_percent_rank_error(spark, inputs):
    rng = random.Random(9)
    values_by_city = {
        "Big": [rng.lognormvariate(0, 2) for _ in range(30_000)],
        "Small": [3.0],
    }
    for part in range(3):
        inputs.add(
            "weather",
            [
                (0, c, None, v)
                for c in values_by_city
                for v in values_by_city[c][part::3]
            ],
        )
    inputs.add("weather", [(0, None, None, 1.0), (0, "Blank")])
    profiles = weather.profile_measures(spark, inputs.dir).collect()
    assert sorted(row[:2] for row in profiles) == [
        (city, "temperature") for city in values_by_city
    ]
    for row in profiles:
        city_values, n = values_by_city[row.city], len(values_by_city[row.city])
        assert row[2:6] == pytest.approx(
            (n, min(city_values), max(city_values), sum(city_values) / n)
        )
        for quantile, estimate in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            assert (
                sum(value < estimate for value in city_values) <= (quantile + 0.01) * n
            )
            assert (
                sum(value <= estimate for value in city_values) >= (quantile - 0.01) * n
            )
