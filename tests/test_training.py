"""Test the training tables and baseline models."""

import csv
import io
import math
import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql.functions import udf

from freshet.functions.expressions import ddl
from freshet.plans import floods, serving, training
from freshet.plans.training import features, sql
from freshet.plans.training.features import FEATURE_SOURCES, FEATURE_TABLE
from freshet.plans.training.models import (
    HOLDOUT_START_DATE,
    build_daily_features,
    score_holdout,
)
from freshet.plans.training.table import TRAINING_TABLE
from freshet.workspace import Workspace
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    read_data_files,
    make_df,
    make_poll,
    populate_small_country,
)

DAILY_WEATHER_SCHEMA = "place string, obs_date date, temperature double, humidity double, precipitation double"
EVENTS_SCHEMA = "location string, event_date date, severity string"


def read_csv_rows(directory):
    texts = (content.decode() for content in read_data_files(directory).values())
    return [row for text in texts for row in csv.DictReader(io.StringIO(text))]


def area_under_curve(scored_df, label_col):
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol=label_col
    )
    return evaluator.evaluate(scored_df)


def test_exports_have_a_column_per_land_use_type_and_week(spark, inputs, output):
    populate_small_country(inputs)
    merged_df = training.merge_features(spark, inputs.dir, output)
    assert_rows_equal(
        merged_df.select(
            "location", "obs_id", "temperature", "area_farmland", "avg_temperature_7d"
        ),
        [
            ("alpha", 1, 0.0, 0.0, 20.0),
            ("alpha", 2, 1.0, 0.0, 20.0),
            ("beta", None, 0.5, 0.0, None),
        ],
    )
    train, test = (
        read_csv_rows(f"{output}/{FEATURE_TABLE.name}_{s}") for s in ("train", "test")
    )
    assert (len(train), len(test)) == (2, 1)
    exported_values = {
        (
            row["location"],
            row["area_salt_pond"],
            row["images_1969_12_29"],
            row["images_1970_01_05"],
        )
        for row in train + test
    }
    assert exported_values == {("alpha", "7.0", "2", "0"), ("beta", "0.0", "0", "0")}

    ws = Workspace(spark, inputs.dir, output)
    for table in FEATURE_SOURCES:
        original_df = ws.read(table)
        ws.write(table, original_df.union(original_df))
        with pytest.raises(ValueError, match="more than one row"):
            training.merge_features(spark, inputs.dir, output)
        ws.write(table, original_df)


def test_exports_and_serves_hundreds_of_weeks(spark, inputs, output):
    populate_small_country(inputs, leave_out="image_log")
    regions = ["Alpha", "Elsewhere", "Beta City"] * 150
    inputs.add(
        "image_log", [(n, f"I{n},{n * 604_800_000},{r}") for n, r in enumerate(regions)]
    )
    serving_df = serving.publish_serving_tables(spark, inputs.dir, output)
    week_columns = [
        f"images_{date(1969, 12, 29) + timedelta(weeks=n):%Y_%m_%d}" for n in range(450)
    ]
    for row in read_csv_rows(f"{output}/{FEATURE_TABLE.name}_train"):
        assert [name for name in row if name.startswith("images_")] == week_columns
        count_pattern = {"alpha": "100", "beta": "001"}[row["location"]]
        assert "".join(map(row.get, week_columns)) == count_pattern * 150
    image_totals_df = serving_df.filter("measure = 'image_count'").selectExpr(
        "count(*)", "sum(amount)"
    )
    assert_rows_equal(image_totals_df, [(2 * 450, 300.0)])


@pytest.mark.parametrize("broadcasts", [True, False])
def test_nearest_window_is_looked_up_once_per_event(
    spark, inputs, output, monkeypatch, request, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("no_broadcasts")
    populate_small_country(inputs)
    inputs.add(
        "weather", [(n, "Alpha", "2020-01-01", 20, 60, 0) for n in range(3, 101)]
    )
    original_lookup = features.with_nearest_window
    lookup_row_counts = []

    def spy_lookup(df, windows_df):
        lookup_row_counts.append(df.count())
        return original_lookup(df, windows_df)

    monkeypatch.setattr(features, "with_nearest_window", spy_lookup)
    merged_df = training.merge_features(spark, inputs.dir, output)
    assert lookup_row_counts == [2]
    assert_rows_equal(
        merged_df.groupBy("location", "avg_humidity_7d").count(),
        [("alpha", 60.0, 100), ("beta", None, 1)],
    )
    train, test = (
        read_csv_rows(f"{output}/{FEATURE_TABLE.name}_{s}") for s in ("train", "test")
    )
    exported = sorted((row["location"], row["avg_humidity_7d"]) for row in train + test)
    assert exported == [("alpha", "60.0")] * 100 + [("beta", "")]


def test_feature_table_is_not_written_when_row_count_check_fails(
    spark, inputs, output, monkeypatch
):
    populate_small_country(inputs)
    original_lookup = features.with_nearest_window
    monkeypatch.setattr(
        features,
        "with_nearest_window",
        lambda df, windows_df: original_lookup(df.union(df), windows_df),
    )
    with pytest.raises(RuntimeError, match="3 training rows into 6"):
        training.merge_features(spark, inputs.dir, output)
    assert not [
        name for name in read_data_files(output) if name.startswith("training/feature")
    ]


def test_merge_scans_training_table_once_besides_write_and_export(
    spark, inputs, output, monkeypatch
):
    populate_small_country(inputs)
    row_count = training.build_training_table(spark, inputs.dir, output).count()
    original_read = Workspace.read
    rows_read = spark.sparkContext.accumulator(0)

    @udf("boolean")
    def count_row(_):
        rows_read.add(1)
        return True

    def spy_read(ws, table):
        df = original_read(ws, table)
        return df.filter(count_row("obs_id")) if table is TRAINING_TABLE else df

    monkeypatch.setattr(Workspace, "read", spy_read)
    training.merge_features(spark, inputs.dir, output)
    assert rows_read.value == 3 * row_count


@pytest.mark.parametrize("copies", [0, 2])
def test_merge_preserves_null_keys_duplicates_and_control_characters(
    spark, inputs, output, copies
):
    populate_small_country(inputs)
    day = date(2020, 1, 1)
    # The corrupted strings are synthetic. Only one of the event's rows contains them.
    row_prefixes = [
        (day, "Alpha", 1, "Nigeria", "Low"),
        (day, "Alpha", 1, "Nige\nria", "Lo\x01w"),
        (None, "Alpha", 2, None, None),
        (day, None, None, "", "High"),
    ] * copies
    rows = [(*prefix, 0.0, 0.0, 0.0, 1, "train") for prefix in row_prefixes]
    ws = Workspace(spark, inputs.dir, output)
    ws.write(TRAINING_TABLE, make_df(spark, ddl(TRAINING_TABLE.columns), rows))
    assert_rows_equal(
        training.merge_features(spark, inputs.dir, output).select(
            "obs_id", "avg_temperature_7d"
        ),
        [(1, 20.0), (1, 20.0), (2, None), (None, None)] * copies,
    )
    exported = read_csv_rows(f"{output}/{FEATURE_TABLE.name}_train")
    exported_strings = sorted((row["country"], row["severity"]) for row in exported)
    assert exported_strings == sorted(
        (country or "", severity or "") for *_, country, severity in row_prefixes
    )


def test_feature_table_includes_collected_readings(spark, inputs, output):
    populate_small_country(inputs, leave_out="weather")
    midnight = datetime(2020, 1, 1)
    polled_at = datetime(2020, 1, 1, 9, 0, 0, 500)
    inputs.add(
        "weather_polls",
        [
            make_poll(1, 30, fetched_at=polled_at),
            make_poll(2, 30, fetched_at=polled_at),
        ],
    )
    inputs.add("weather_grid", [(midnight, 0.5, 1.5, "instant", None, 283.15, 283.15)])
    inputs.add(
        "stations", [("s", 0.5, 1.5, [{"obs_date": midnight.date(), "tavg": 20}])]
    )
    merged_df = training.merge_collected_features(spark, inputs.dir, output)
    assert merged_df.select("obs_id").distinct().count() == 6
    assert_rows_equal(
        merged_df.select(
            "location", "source", "obs_time", "temperature", "avg_temperature_7d"
        ),
        [
            ("alpha", "snapshot", polled_at, 1.0, 22.5),
            *[("alpha", "realtime", polled_at.replace(microsecond=0), 1.0, 22.5)] * 2,
            ("alpha", "grid", midnight, 0.0, 22.5),
            ("alpha", "station", midnight, 0.5, 22.5),
            ("beta", None, None, 0.75, 10.0),
        ],
    )


def test_uses_fill_values_when_weather_table_is_missing(spark, inputs, caplog):
    populate_small_country(inputs, leave_out="weather")
    training_df = training.build_training_table(spark, inputs.dir)
    assert_rows_equal(
        training_df.select("obs_id", "temperature", "flood_risk"), [(None, 0.0, 1)] * 2
    )
    assert "no weather table" in caplog.text


def test_splits_exclude_undated_and_pre_study_events(spark, inputs, output):
    populate_small_country(inputs)
    inputs.add(
        "flood_archive",
        [(2, None, "Nigeria", 1, 0), (3, "2013-12-31", "Nigeria", 1, 0)],
    )
    floods.merge_flood_events(spark, inputs.dir, output)
    expected = [(date(2020, 1, 1), "Alpha"), (date(2020, 2, 1), "Beta")]
    jobs = (
        training.split_events,
        training.build_without_weather,
        training.scale_on_train_rows,
    )
    for job in jobs:
        result_df = job(spark, inputs.dir, output)
        assert_rows_equal(
            result_df.select("event_date", "location").distinct(), expected
        )


def test_each_empty_store_yields_one_placeholder_row(spark, inputs):
    inputs.add("land_use", [])
    inputs.add("image_log", [(1, "")])
    expected = [(name, 0, 0, None, None) for name in ("land_use", "image_metadata")]
    assert_rows_equal(training.sample_stores(spark, inputs.dir), expected)


def test_events_only_table_has_constant_features(spark, sample, sample_output):
    events_df = training.build_without_weather(spark, sample, sample_output)
    assert_matches_sql(
        events_df.select(*events_df.columns[:4]), sample, sql.STUDY_EVENTS
    )
    assert_rows_equal(
        events_df.select(*events_df.columns[4:-1]).distinct(),
        [(25.0, 80.0, *[0.0] * 4, 1)],
    )
    exported = read_csv_rows(f"{sample_output}/training/events_only_test")
    assert len(exported) == math.ceil(events_df.count() / 5)


def test_scaling_fits_on_train_rows_and_preserves_split(spark, sample, sample_output):
    scaled_df = training.scale_on_train_rows(spark, sample, sample_output)
    key_and_split_columns = scaled_df.columns[:4]
    base_df = training.build_training_table(spark, sample, sample_output)
    assert_rows_equal(
        scaled_df.select(*key_and_split_columns),
        base_df.select(*key_and_split_columns).collect(),
    )
    rows = scaled_df.collect()
    for measure in ("temperature", "humidity", "precipitation"):
        train_values = [row[f"raw_{measure}"] for row in rows if row.split == "train"]
        low, high = min(train_values), max(train_values)
        expected = [(row[f"raw_{measure}"] - low) / (high - low) for row in rows]
        assert [row[measure] for row in rows] == pytest.approx(expected)


def test_stable_split_keeps_test_ratio_overall_by_state_and_by_year(
    spark, sample, sample_output
):
    events_df = training.split_events(spark, sample, sample_output)
    expected_sql = f"SELECT * EXCLUDE (country) FROM ({sql.STUDY_EVENTS})"
    assert_matches_sql(events_df.drop("split"), sample, expected_sql)
    group_expr = "explode(array('all', location, string(year(event_date)))) AS name"
    counts_df = (
        events_df.selectExpr(group_expr, "1 AS n", "int(split = 'test') AS test")
        .groupBy("name")
        .sum()
    )
    for _, row_count, test_count in counts_df.collect():
        assert row_count < 100 or abs(test_count - row_count / 5) <= 2 * math.sqrt(
            row_count
        )


@pytest.fixture
def rainy_years(spark):
    """Return four years of daily weather and flood events, with floods likely after heavy rain.

    Some days have null measurements.
    """
    rng = random.Random(11)
    weather_rows, event_rows = [], []
    for day in (date(2019, 1, 1) + timedelta(n) for n in range(4 * 365)):
        rain = rng.expovariate(0.2)
        weather_rows.append(
            ("Alpha", day) if rng.random() < 0.05 else ("Alpha", day, 25, 80, rain)
        )
        if rng.random() < (0.8 if rain > 10 else 0.01):
            event_rows.append(("Alpha", day, "High"))
    return make_df(spark, DAILY_WEATHER_SCHEMA, weather_rows), make_df(
        spark, EVENTS_SCHEMA, event_rows
    )


def test_model_learns_without_leaking_holdout_labels(rainy_years):
    weather_df, events_df = rainy_years
    scored_df = score_holdout(
        build_daily_features(weather_df, events_df),
        "severity IS NOT NULL",
        HOLDOUT_START_DATE,
    )
    assert scored_df.filter("probability BETWEEN 0 AND 1").count() == 364
    assert area_under_curve(scored_df, "label") > 0.85
    masked_df = build_daily_features(
        weather_df, events_df.filter("event_date < '2022-01-01'")
    )
    rescored_df = score_holdout(masked_df, "severity IS NOT NULL", HOLDOUT_START_DATE)
    expected = scored_df.select("obs_date", "probability").collect()
    assert_rows_equal(
        rescored_df.select("obs_date", "probability"), expected, tolerance=1e-6
    )


@pytest.mark.parametrize(
    "label, first_held_out, probability",
    [
        ("true", HOLDOUT_START_DATE, 1.0),
        ("false", HOLDOUT_START_DATE, 0.0),
        ("true", date(2000, 1, 1), 0.0),
    ],
)
def test_single_class_or_empty_training_set_gives_constant_probability(
    rainy_years, label, first_held_out, probability
):
    scored_df = score_holdout(build_daily_features(*rainy_years), label, first_held_out)
    assert_rows_equal(scored_df.select("probability").distinct(), [(probability,)])


def test_flood_risk_model_meets_auc_threshold_on_sample(spark, sample, sample_output):
    scored_df = training.predict_flood_risk(spark, sample, sample_output)
    assert_matches_sql(scored_df.drop("probability"), sample, sql.HOLDOUT_DAYS)
    assert area_under_curve(scored_df, "flood_risk") >= 0.78


def test_flood_severity_model_meets_auc_threshold_on_sample(
    spark, sample, sample_output
):
    scored_df = training.predict_flood_severity(spark, sample, sample_output)
    assert_matches_sql(scored_df.drop("probability"), sample, sql.HOLDOUT_FLOODS)
    assert area_under_curve(scored_df, "is_high") >= 0.65


def test_severity_model_uses_only_labelled_floods_with_readings(spark, inputs):
    populate_small_country(inputs)
    severity_by_date = {
        "2022-01-01": "2.0",
        "2022-01-02": None,
        "2022-01-03": "2.0",
        "2024-01-01": "2.0",
    }
    records = [
        (n, day, "Nigeria", 1.5, 0.5, severity_by_date[day])
        for n, day in enumerate(severity_by_date, 2)
    ]
    inputs.add("flood_archive", records)
    inputs.add(
        "weather",
        [(3, "Alpha", day) for day in severity_by_date if day != "2022-01-03"],
    )
    scored_df = training.predict_flood_severity(spark, inputs.dir)
    assert_rows_equal(scored_df, [(date(2022, 1, 1), "Alpha", 1, 0.0)])
