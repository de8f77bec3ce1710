"""Tests for the physical plan properties that the jobs rely on to scale to large tables."""

import re

import pytest

from freshet.operators import sizing, spatial
from freshet.operators.sizing import (
    broadcast_if_few_rows,
    broadcast_if_source_small,
    repartition_for_write,
    enable_skew_join,
)
from freshet.operators.untangle import rebuild_even_odd
from freshet.plans import floods, weather
from freshet.plans.imagery.scenes import find_distinct_scenes
from freshet.plans.landuse.cleaning import repair_parcels
from freshet.plans.weather.features import build_window_features
from freshet.plans.weather.polls import parse_polls
from freshet.sources.tables import read_table
from tests.support import get_executed_plan, sample_dir


def table(spark, name):
    return read_table(spark, sample_dir("sf0.001"), name)


def count_shuffles(plan):
    return len(re.findall(r"(?<!Broadcast)(?<!Reused)Exchange ", plan))


def test_window_features_aggregate_by_day_before_partitioning_by_city(spark):
    plan = get_executed_plan(build_window_features(table(spark, "weather")))
    partition_keys = [
        re.sub(r"#\d+", "", k)
        for k in re.findall(r"hashpartitioning\((.*), \d+\)", plan)
    ]
    assert partition_keys == ["city", "city, obs_date"]
    assert "obs_id" not in plan


def test_expensive_parsing_is_not_duplicated_in_filters(spark):
    polls = parse_polls(table(spark, "weather_polls"))
    filtered_plan = get_executed_plan(polls.filter("status = 'good'"))
    assert filtered_plan.count("from_json") == get_executed_plan(polls).count(
        "from_json"
    )
    assert filtered_plan.count("StructField(temp,") == 1
    assert (
        get_executed_plan(build_window_features(table(spark, "weather"))).count("RLIKE")
        == 1
    )


def test_repair_parcels_evaluates_udf_once_without_shuffle(spark):
    plan = get_executed_plan(
        repair_parcels(table(spark, "land_use")).filter("status = 'kept'")
    )
    assert plan.count("ArrowEvalPython") == 1
    assert count_shuffles(plan) == 0


def test_rebuild_even_odd_shuffles_once(spark):
    assert (
        count_shuffles(
            get_executed_plan(rebuild_even_odd(table(spark, "land_use"), "feature_id"))
        )
        == 1
    )


def test_point_in_polygon_join_shuffles_only_polygons(spark):
    plan = get_executed_plan(floods.locate_places(spark, sample_dir("sf0.001")))
    assert count_shuffles(plan) == 1
    assert "hashpartitioning(_band" in plan and "BroadcastHashJoin" in plan


def test_polygon_index_size_is_within_estimated_bound(spark):
    states = table(spark, "states")
    _, stats = sizing.materialize_lookup(
        spatial._build_polygon_index(states, "state_name")
    )
    max_bytes = spatial._estimate_max_index_bytes(states, "state_name")
    assert stats["_bytes"] <= max_bytes <= sizing.BROADCAST_LIMIT_MEMORY


def test_polygon_size_estimate_is_cached_per_dataframe(spark):
    places = table(spark, "gazetteer")
    states = table(spark, "states")
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup

    def triggers_spark_job(polygons):
        previous_job_ids = set(get_job_ids())
        spatial.with_containing_polygons(
            places, "longitude", "latitude", polygons, "state_name"
        )
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return bool(set(get_job_ids()) - previous_job_ids)

    assert list(map(triggers_spark_job, (states, states, table(spark, "states")))) == [
        True,
        False,
        True,
    ]


def test_nearest_stations_are_limited_to_ten_before_shuffle(spark):
    plan = get_executed_plan(
        weather.list_nearest_stations(spark, sample_dir("sf0.001"))
    )
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)
    assert "tavg" not in plan


def test_lookups_over_size_limit_are_not_broadcast(spark, no_broadcasts):
    places = table(spark, "gazetteer")
    states = table(spark, "states").select("admin1_code")
    for lookup in (
        broadcast_if_source_small(states, states),
        broadcast_if_few_rows(states),
    ):
        assert "Broadcast" not in get_executed_plan(places.join(lookup, "admin1_code"))


@pytest.mark.parametrize(
    "value", ["text", "array(struct(text))", "map(1, array(text))"]
)
def test_lookup_with_few_large_rows_is_not_broadcast(
    spark, configure, monkeypatch, value
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(sizing, "BROADCAST_LIMIT_MEMORY", 1000)
    for length, expect_broadcast in ((10, True), (600, False)):
        text_df = spark.range(2).selectExpr("id", f"repeat('x', {length}) AS text")
        lookup = broadcast_if_few_rows(text_df.selectExpr("id", f"{value} AS value"))
        assert (
            "Broadcast" in get_executed_plan(spark.range(9).join(lookup, "id"))
        ) == expect_broadcast


def test_scenes_are_filtered_by_broadcast_join_before_shuffle(spark):
    plan = get_executed_plan(
        find_distinct_scenes(table(spark, "image_catalogue"), table(spark, "states"))
    )
    assert count_shuffles(plan) == 1 and plan.index("Exchange hash") < plan.index(
        "BroadcastHashJoin"
    )


def test_skewed_output_partition_is_written_by_multiple_tasks(spark):
    df = spark.range(9000).selectExpr("id", "IF(id % 10 > 0, 0, id) AS folder")
    tasks_df = repartition_for_write(df, "folder", "id").selectExpr(
        "folder", "spark_partition_id() AS task"
    )
    task_count = tasks_df.filter("folder = 0").distinct().count()
    assert task_count >= spark.sparkContext.defaultParallelism // 2


def test_skew_join_splits_hot_key_when_lookup_is_grouped_by_join_key(
    spark, no_broadcasts, configure
):
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1KB")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1KB")
    skewed_key_expr = "IF(id % 20 > 0, 0, id) AS key"
    facts = spark.range(0, 20_000, numPartitions=8).selectExpr("id", skewed_key_expr)
    lookup = spark.range(2000).selectExpr("id % 1000 AS key").groupBy("key").count()
    assert "skew=true" not in get_executed_plan(facts.join(lookup, "key", "left"))
    assert "skew=true" in get_executed_plan(
        facts.join(enable_skew_join(lookup), "key", "left")
    )
