"""Tests for the relational operators. Non-trivial algorithms are checked against brute force."""

import math
import random
import statistics
from datetime import datetime, timedelta
from unittest.mock import patch

import numpy as np
import pytest

from freshet.operators import assignment, components, reshape, sizing, splits
from freshet.operators.asof import NearestLookup
from freshet.operators.intervals import merge_overlapping_spans
from freshet.operators.keys import (
    diff_by_key,
    keep_first,
    keep_last,
    require_unique,
    update_matching,
    anti_join_null_safe,
)
from freshet.operators.profiles import compare_schema, profile_columns
from freshet.operators.scaling import min_max_scale
from tests import support
from tests.support import assert_rows_equal, make_df


def test_deduplication_keeps_one_whole_row_per_key(spark):
    rows = [("a", 2, 5.0), ("a", 1, None), (None, 4, 1.0), (None, 3, 2.0)]
    df = make_df(spark, "key string, n int, value double", rows)
    assert_rows_equal(
        keep_first(df, ["key"], ["n"], "copies"), [("a", 1, None, 2), (None, 3, 2.0, 2)]
    )
    assert_rows_equal(keep_last(df, ["key"], ["n"]), [("a", 2, 5.0), (None, 4, 1.0)])


def test_require_unique_reports_duplicate_key(spark):
    df = make_df(spark, "key string, n int", [("a", 1), ("b", 1), ("b", 2)])
    require_unique(df, ["key", "n"], "pairs")
    with pytest.raises(ValueError, match="letters: more than one row for {'key': 'b'}"):
        require_unique(df, ["key"], "letters")


def test_anti_join_treats_null_keys_as_equal(spark):
    df = make_df(spark, "key string", [("a",), ("b",), (None,)])
    assert_rows_equal(
        anti_join_null_safe(df, df.filter("NOT key <=> 'a'"), ["key"]), [("a",)]
    )


def test_update_matching_overwrites_with_null_and_adds_no_rows(spark):
    target_df = make_df(spark, "key int, value double", [(1, 1.0), (2, 2.0), (3, 3.0)])
    updates_df = make_df(
        spark, "key int, value double", [(1, 9.0), (2, None), (4, 9.0)]
    )
    assert_rows_equal(
        update_matching(target_df, updates_df, ["key"], "value"),
        [(1, 9.0), (2, None), (3, 3.0)],
    )
    added_column_df = update_matching(
        target_df.drop("value"), updates_df, ["key"], "value"
    )
    assert_rows_equal(added_column_df, [(1, 9.0), (2, None), (3, None)])


def test_diff_by_key_returns_only_changed_rows(spark):
    old_df = make_df(spark, "key int, value int", [(1, 1), (2, 2), (3, 3), (5, None)])
    new_df = make_df(
        spark, "key int, value int", [(1, 1), (2, None), (4, 4), (5, None)]
    )
    assert_rows_equal(
        diff_by_key(old_df, new_df, ["key"]),
        [(2, None, False), (3, None, True), (4, 4, False)],
    )


@pytest.mark.parametrize("ties, sign", [("lower", 1), ("higher", -1)])
def test_nearest_lookup_matches_brute_force(spark, ties, sign):
    rng = random.Random(2)
    right_rows = {
        (rng.choice(["a", "a", "b", None]), 2 * rng.randrange(200)) for _ in range(150)
    }
    right_rows |= {("lonely", 7), ("a", None)}
    keys = ["a", "b", "lonely", "absent", None]
    left_rows = [(n, rng.choice(keys), rng.randrange(-300, 700)) for n in range(1500)]
    left_rows.append((-1, "a", None))

    def find_nearest(key, position):
        candidates = [
            at for k, at in right_rows if k == key and None not in (k, at, position)
        ]
        return min(
            candidates, key=lambda at: (abs(at - position), sign * at), default=None
        )

    left_df = make_df(spark, "n int, key string, position int", left_rows)
    right_df = make_df(spark, "key string, at int", right_rows)
    joined_df = NearestLookup(right_df, "key", "at").attach(
        left_df, "key", "position", ties
    )
    assert_rows_equal(joined_df, [(*row, find_nearest(*row[1:])) for row in left_rows])


def test_nearest_lookup_returns_null_when_right_side_is_empty(spark):
    left_df = make_df(spark, "position int", [(1,)])
    empty_lookup = NearestLookup(make_df(spark, "key int, at int", []), "key", "at")
    assert_rows_equal(empty_lookup.attach(left_df, "1", "position"), [(1, None)])


def assert_greedy_assignment(spark, preferences, block_turns):
    turn_by_item = {}
    for turn, ranked_items in sorted(preferences.items()):
        if available := [item for item in ranked_items if item not in turn_by_item]:
            turn_by_item[available[0]] = turn
    rows = [
        (turn, item, rank)
        for turn in preferences
        for rank, item in enumerate(preferences[turn])
    ]
    df = make_df(spark, "turn int, item int, rank int", rows)
    assigned_df = assignment.assign_greedily(df, "turn", "item", "rank", block_turns)
    assert_rows_equal(
        assigned_df,
        [
            (turn, item, preferences[turn].index(item))
            for item, turn in turn_by_item.items()
        ],
    )


@pytest.mark.parametrize("block_turns", [1, 4, assignment.TURNS_PER_BLOCK])
def test_assignment_matches_sequential_greedy(spark, block_turns):
    rng = random.Random(3)
    preferences = {turn: rng.sample(range(25), rng.randint(1, 4)) for turn in range(30)}
    preferences |= {
        100 + n: [100 + max(n - 1, 0), 101 + n][: 1 + bool(n)] for n in range(3)
    }
    assert_greedy_assignment(spark, preferences, block_turns)


def test_assignment_handles_large_input_skewed_to_one_item(spark, no_broadcasts):
    rng = random.Random(5)
    preferences = {
        turn: [0] * (turn % 3 == 0) + rng.sample(range(1, 9000), 3)
        for turn in range(-50, 3000)
    }
    assert_greedy_assignment(spark, preferences, assignment.TURNS_PER_BLOCK)


def test_cascading_conflicts_take_one_pass_per_block(spark):
    preferences = {0: [0]} | {turn: [turn - 1, turn] for turn in range(1, 128)}
    with patch.object(
        assignment, "_pick_in_blocks", wraps=assignment._pick_in_blocks
    ) as pick_spy:
        assert_greedy_assignment(spark, preferences, 32)
    assert pick_spy.call_count == 4


def test_assignment_handles_nulls_ties_duplicates_and_empty_input(spark):
    rows = [
        (None, 1, 0),
        (1, None, 0),
        (1, 8, 1),
        (1, 7, 1),
        (2, 7, 0),
        (2, 9, 1),
        (2, 9, 1),
    ]
    df = make_df(spark, "turn int, item int, rank int", rows)
    assert_rows_equal(
        assignment.assign_greedily(df, "turn", "item", "rank"), [(1, 7, 1), (2, 9, 1)]
    )
    assert_rows_equal(
        assignment.assign_greedily(df.limit(0), "turn", "item", "rank"), []
    )


@pytest.mark.parametrize("unit", [timedelta(hours=1), timedelta(seconds=150)], ids=str)
def test_merge_overlapping_spans_matches_sweep_line(spark, unit):
    rng = random.Random(4)
    spans = []
    for _ in range(900):
        start = datetime(2018, 10, 1) + 2 * rng.randrange(2500) * unit
        length = rng.choice([0, 0, 2, 2, 4, 6, 24, 24, 100]) * unit
        spans.append((rng.choice("aaab"), start, start + length, rng.randint(1, 3)))
    merged = []
    for key, start, end, weight in sorted(spans):
        if merged and merged[-1][0] == key and start <= merged[-1][2]:
            merged[-1][2:] = max(merged[-1][2], end), merged[-1][3] + weight
        else:
            merged.append([key, start, end, weight])
    schema = (
        "key string, span_start timestamp_ntz, span_end timestamp_ntz, weight bigint"
    )
    assert_rows_equal(
        merge_overlapping_spans(make_df(spark, schema, spans), "key"), merged
    )


def test_connected_components_across_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(components, "BLOCKS_PER_MERGE", 8)
    rng = random.Random(5)
    edges = [(n, n + rng.randint(1, 6)) for n in rng.choices(range(1000), k=900)]
    edges += [(n, n + 1) for n in range(1100, 3000)]
    component_by_node = support.reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    df = make_df(
        spark,
        "source long, target long, block long",
        [(a, b, a // 10) for a, b in edges],
    )
    components_df = components.connected_components(df)
    assert_rows_equal(
        components_df,
        [(node, min(component)) for node, component in component_by_node.items()],
    )


def test_pivot_and_unpivot_round_trip_with_special_character_labels(spark):
    rows = [
        ("a", "x.y", 1.0),
        ("a", "it's `q`", 2.0),
        ("b", "x.y", None),
        ("c", "unlisted", 3.0),
    ]
    df = make_df(spark, "key string, label string, value double", rows)
    labels = ["it's `q`", "unused", "x.y"]
    wide_df = reshape.pivot_sums(df, "key", "label", "value", labels, "p_")
    assert wide_df.columns == ["key", "p_it's `q`", "p_unused", "p_x.y"]
    assert_rows_equal(
        wide_df, [("a", 2.0, 0.0, 1.0), ("b", 0.0, 0.0, 0.0), ("c", 0.0, 0.0, 0.0)]
    )
    map_df = reshape.pivot_to_map(df, "key", "label", "value")
    assert_rows_equal(reshape.unpivot_map(map_df, "key", "label", "value"), rows)
    values_expr = reshape.sorted_map_values_expr(
        reshape.zero_fill_map_expr("value", labels)
    )
    column_exprs = reshape.array_to_column_exprs(values_expr, labels, "p_").values()
    expanded_df = map_df.filter("key < 'c'").selectExpr("key", *column_exprs)
    assert expanded_df.dtypes == wide_df.dtypes
    assert_rows_equal(expanded_df, wide_df.filter("key < 'c'").collect())


def test_pivot_without_labels_returns_only_key_column(spark):
    df = make_df(spark, "key string, label string, value double", [("a", None, 1.0)])
    labels = reshape.collect_distinct_labels(df, "label")
    assert_rows_equal(
        reshape.pivot_sums(df, "key", "label", "value", labels, "p_"), [("a",)]
    )
    assert_rows_equal(
        df.selectExpr(reshape.zero_fill_map_expr("NULL", labels)), [({},)]
    )


def test_collect_distinct_labels_has_no_cardinality_limit(spark):
    assert reshape.collect_distinct_labels(spark.range(20_000), "id") == list(
        range(20_000)
    )


def test_min_max_scaling(spark):
    df = make_df(
        spark,
        "n int, a double, b double",
        [(1, 2.0, 7.0), (2, 4.0, 7.0), (3, 8.0, None)],
    )
    assert_rows_equal(
        min_max_scale(df, ["a", "b"]), [(1, 0.0, 0.0), (2, 1 / 3, 0.0), (3, 1.0, None)]
    )
    unclipped_df = min_max_scale(df.drop("b"), ["a"], fit_on=df.filter("n < 3"))
    assert_rows_equal(unclipped_df, [(1, 0.0), (2, 1.0), (3, 3.0)])
    unfitted_df = min_max_scale(df.drop("b"), ["a"], fit_on=df.limit(0))
    assert_rows_equal(unfitted_df, [(1, 0.0), (2, 0.0), (3, 0.0)])


def _get_test_split_ids(df):
    return {row.id for row in df.filter("split = 'test'").collect()}


@pytest.mark.parametrize("rows", [0, 1, 5, 15, 352])
def test_exact_split_holds_out_20_percent_rounded_up(spark, rows):
    assert len(_get_test_split_ids(splits.split_exact(spark.range(rows), ["id"]))) == -(
        -rows // 5
    )


def test_exact_split_is_unchanged_by_histogram_path_and_row_order(spark, monkeypatch):
    df = spark.range(20_001)
    expected = _get_test_split_ids(splits.split_exact(df, ["id"]))
    monkeypatch.setattr(splits, "MAX_ROWS_TO_SORT", 10)
    monkeypatch.setattr(splits, "HISTOGRAM_BITS", 4)
    assert (
        _get_test_split_ids(splits.split_exact(df.repartition(3), ["id"])) == expected
    )
    assert _get_test_split_ids(splits.split_exact(df, ["id"], seed=7)) != expected


def test_stable_split_preserves_assignments_when_rows_are_added(spark):
    ids_before, ids_after = (
        _get_test_split_ids(splits.split_stable(spark.range(n), ["id"]))
        for n in (1000, 10_000)
    )
    assert ids_before == {n for n in ids_after if n < 1000}
    assert abs(len(ids_after) - 2000) <= 2 * math.sqrt(10_000)


@pytest.mark.parametrize("size", [2, 6, 7, 40_002])
def test_exact_profile_matches_numpy(spark, size):
    rng = np.random.default_rng(size)
    columns = {
        "smooth": rng.lognormal(size=size),
        "lumpy": rng.choice([0.0, 0, 0, 1, 5], size),
    }
    rows = [*zip(*columns.values(), [3.0] + [None] * size), ()]
    df = make_df(
        spark, "smooth double, lumpy double, single double, blank double", rows
    )
    expected = [
        (
            name,
            size,
            1,
            v.mean(),
            statistics.stdev(v),
            *np.quantile(v, [0, 0.25, 0.5, 0.75, 1]),
        )
        for name, v in columns.items()
    ]
    expected += [
        ("single", 1, size, 3.0, None, *[3.0] * 5),
        ("blank", 0, size + 1, *[None] * 7),
    ]
    assert_rows_equal(profile_columns(df, df.columns), expected)


def test_compare_schema_reports_type_mismatches_and_missing_columns(spark):
    df = make_df(spark, "a int, b string, extra int", [(1, None), (None, None)])
    assert_rows_equal(
        compare_schema(df, {"a": "int", "b": "date", "c": "int"}),
        [
            ("a", "int", "int", True, 2, 1),
            ("b", "date", "string", False, 2, 2),
            ("c", "int", None, False, 2, None),
        ],
    )


def test_salted_join_distributes_hot_and_null_keys_and_matches_plain_join(
    spark, no_broadcasts, configure
):
    configure("spark.sql.adaptive.enabled", "false")
    key_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id) END AS key"
    facts_df = spark.range(9000).selectExpr("id", key_expr)
    lookup_df = make_df(
        spark, "key string, value int", [("hot", 1), ("4", 2), ("unused", 3)]
    )
    hot_keys = sizing.find_hot_keys(facts_df.select("key"))
    assert "hot" in hot_keys and len(hot_keys) <= 100
    joined_df = sizing.salted_left_join(facts_df, lookup_df, "key", hot_keys)
    assert_rows_equal(joined_df, facts_df.join(lookup_df, "key", "left").collect())
    partition_counts_df = (
        joined_df.selectExpr("spark_partition_id() AS task", "value")
        .groupBy("task")
        .count()
    )
    assert max(row["count"] for row in partition_counts_df.collect()) < 9000 / 4
