"""Tests for Pfair source mixing, compared with a sequential reference scheduler."""

import heapq
import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit

from freshet.llm import deadlines, jobs, mixing
from freshet.llm.mixing import Mixture, mix_sources, schedule_sources, tempered_mixture
from tests.llm.corpus import assert_no_python_udfs
from tests.support import assert_rows_equal, get_executed_plan, make_df

DOCS_SCHEMA = "doc_id bigint, source string"


def make_sources_df(spark, sizes):
    return make_df(spark, DOCS_SCHEMA, enumerate(Counter(sizes).elements()))


def reference_quotas(weights, sizes, block_documents, budget=None):
    """Return the number of blocks each source contributes to the mix."""
    docs_per_weight = Fraction(
        budget or sum(sizes[source] for source in weights), sum(weights.values())
    )
    doc_counts = {
        source: min(sizes[source], math.ceil(docs_per_weight * w))
        for source, w in weights.items()
    }
    return {
        source: math.ceil(count / block_documents)
        for source, count in doc_counts.items()
    }


def reference_schedule(quotas):
    """Yield (slot, source, block, release, deadline) in earliest-deadline-first order.

    Also asserts the Pfair lag bound. A source is furthest behind just before it is scheduled
    and furthest ahead just after, so only those two points need checking.
    """
    num_slots = sum(quotas.values())
    sources = list(quotas)
    releases = [[] for _ in range(num_slots)]
    ready_queue = []
    for n, quota in enumerate(quotas.values()):
        for block in range(quota):
            release = block * num_slots // quota
            releases[release].append(
                (-(-(block + 1) * num_slots // quota), n, block, release)
            )
    for slot, released in enumerate(releases):
        for job in released:
            heapq.heappush(ready_queue, job)
        deadline, n, block, release = heapq.heappop(ready_queue)
        share = Fraction(quotas[sources[n]], num_slots)
        assert share * slot - block < 1 and block + 1 - share * (slot + 1) < 1
        yield slot, sources[n], block, release, deadline


def get_scheduled_blocks(schedule_df):
    return schedule_df.filter("in_mix")[
        "slot", "source", "block", "release", "deadline"
    ].distinct()


@pytest.mark.parametrize(
    "weights",
    [{"a": 50, "b": 30, "it's": 20}, {"a": 17, None: 11, **dict.fromkeys("cdefgh", 1)}],
    ids=["even", "two heavy sources that deadlines alone would let run ahead"],
)
def test_schedule_matches_earliest_deadline_first(spark, weights):
    sizes = {source: 13 * weight + 7 for source, weight in weights.items()}
    budget = 12 * sum(weights.values())
    schedule_df = schedule_sources(
        make_sources_df(spark, sizes), Mixture(weights), 3, budget=budget
    )
    assert_rows_equal(
        get_scheduled_blocks(schedule_df),
        reference_schedule({s: 4 * w for s, w in weights.items()}),
    )
    assert_rows_equal(
        schedule_df.filter("in_mix").select("position"), zip(range(budget))
    )
    assert schedule_df.filter("target_share = weight_share").count() == sum(
        sizes.values()
    )
    assert_no_python_udfs(get_executed_plan(schedule_df))


def test_mix_order_is_independent_of_partitioning(
    spark, configure, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(mixing, "_MIN_PLACES_PER_TASK", 10)
    docs_df = make_sources_df(spark, {"a": 300, "b": 40, "c": 30})
    mixture = Mixture({"a": 2}, others=1)
    schedule_df = schedule_sources(docs_df, mixture, 2, budget=210)
    ordered_rows = schedule_df.filter("in_mix").orderBy("position").collect()
    assert Counter(row.source for row in ordered_rows) == {"a": 140, "b": 40, "c": 30}
    configure("spark.sql.shuffle.partitions", "3")
    extra_columns = dict.fromkeys(
        ["row", "stream", "position", "in_mix", "identity", "copy"], lit(0)
    )
    mixed_df = mix_sources(
        docs_df.repartition(5).withColumns(extra_columns), mixture, 2, budget=210
    )
    assert mixed_df.collect() == [
        (row.doc_id, row.source, *[0] * 6) for row in ordered_rows
    ]


def test_handles_duplicate_and_null_ids_and_unweighted_sources(spark):
    rows = [(1, "a"), (1, "a"), (None, "a"), (2, "muted"), (3, "unlisted"), (4, None)]
    docs_df = make_df(spark, DOCS_SCHEMA, rows)
    schedule_df = schedule_sources(
        docs_df, Mixture({"a": 1, "muted": 0, "absent": 9}), 1
    )
    assert_rows_equal(
        schedule_df.select("source", "slot", "in_mix"),
        [("a", n, True) for n in range(3)]
        + [(source, None, False) for _, source in rows[3:]],
    )
    duplicates_df = make_df(spark, DOCS_SCHEMA, rows[:2])
    assert_rows_equal(
        mix_sources(duplicates_df, Mixture({"a": 1}), 1, budget=1), rows[:1]
    )
    with pytest.raises(ValueError, match="negative"):
        schedule_sources(docs_df, Mixture({"a": -1}))
    with pytest.raises(ValueError, match="more than one row"):
        schedule_sources(
            docs_df, make_df(spark, "source string, weight int", [("a", 1), ("a", 2)])
        )


def test_single_row_source_drops_at_most_one_block_per_source(spark):
    docs_df = spark.range(100_001).selectExpr(
        "id AS doc_id", "string(nullif(id, 0) % 20) AS source"
    )
    mixed_df = mix_sources(docs_df, tempered_mixture(docs_df))
    assert get_executed_plan(mixed_df).count("+- Exchange") == 1
    sizes = dict(mixed_df.groupBy("source").count().collect())
    assert sizes.pop(None) == 1 and len(sizes) == 20 and min(sizes.values()) >= 5000 - 4


@pytest.mark.parametrize(
    "small",
    [[*[150] * 19, 1], [random.Random(n).choice([1, 1, 2, 7]) for n in range(900)]],
    ids=["a stray row", "far more sources than a window holds"],
)
def test_window_size_is_bounded_with_distant_deadlines(spark, monkeypatch, small):
    max_window_sizes = []
    original_with_balances = deadlines._with_balances

    def record_window_sizes(*args):
        balances_df = original_with_balances(*args)
        max_window_sizes.append(
            balances_df.groupBy("stretch", "prefix")
            .count()
            .groupBy()
            .max("count")
            .first()
        )
        return balances_df

    monkeypatch.setattr(deadlines, "WINDOW_BLOCKS", 64)
    monkeypatch.setattr(deadlines, "_with_balances", record_window_sizes)
    sizes = {"large": 1200} | {f"small{n:03}": size for n, size in enumerate(small)}
    docs_df = make_sources_df(spark, sizes)
    mixture = tempered_mixture(docs_df)
    weights = dict(sorted(mixture.collect(), key=lambda row: (-row.weight, row.source)))
    schedule_df = schedule_sources(docs_df, mixture, block_documents=1)
    assert_rows_equal(
        get_scheduled_blocks(schedule_df),
        reference_schedule(reference_quotas(weights, sizes, 1)),
    )
    assert len(max_window_sizes) == 4 and max(max_window_sizes) == (2 * 64,)


def test_handles_empty_input(spark):
    empty_df = make_df(spark, DOCS_SCHEMA, [])
    assert_rows_equal(mix_sources(empty_df, tempered_mixture(empty_df)), [])


def test_tempering_downweights_large_sources_and_weights_each_small_source(spark):
    long_tail = dict.fromkeys(map(str, range(100)), 1)
    mixture = tempered_mixture(
        make_sources_df(spark, {"a": 900, None: 100, **long_tail}), exponent=0.5
    )
    assert_rows_equal(
        mixture,
        [("a", 30_000), (None, 10_000), *((source, 1000) for source in long_tail)],
    )
    mixture = tempered_mixture(
        make_sources_df(spark, {"a": 900, "b": 99, "stray": 1}), exponent=0.5
    )
    assert_rows_equal(mixture, [("a", 30_000), ("b", 9950), ("stray", 1000)])


@pytest.mark.parametrize(
    "small",
    [[30] * 200, [400, 90, *(45 - n // 10 for n in range(300))]],
    ids=["equal", "unequal"],
)
def test_preserves_shares_with_skewed_source_sizes(spark, small):
    sizes = {None: 3000} | {f"small{n:03}": size for n, size in enumerate(small)}
    docs_df = make_sources_df(spark, sizes)
    mixture = tempered_mixture(docs_df)
    rows = schedule_sources(docs_df, mixture).collect()
    total_weight = sum(size**0.7 for size in sizes.values())
    shares = {source: size**0.7 / total_weight for source, size in sizes.items()}
    assert {row.source: row.weight_share for row in rows} == pytest.approx(
        shares, rel=1e-3
    )
    assert len(rows) == sum(sizes.values())
    assert len({row.position for row in rows if row.in_mix}) == sum(
        row.in_mix for row in rows
    )

    # The reference scheduler also asserts the lag bound for every source.
    expected = reference_schedule(
        reference_quotas(sizes | dict(mixture.collect()), sizes, 4)
    )
    actual = {
        (r.slot, r.source, r.block, r.release, r.deadline) for r in rows if r.in_mix
    }
    assert actual == set(expected)


def test_handles_weights_table_with_very_large_values(spark, no_broadcasts):
    ratios = {"a": 41, "b": 29, "c": 13, "d": 3, "e": 2, "f": 1}
    weights = {source: ratio * 10**16 + ratio**9 for source, ratio in ratios.items()}
    sizes = {source: 30 * ratio for source, ratio in ratios.items()}
    weights_df = make_df(spark, "source string, weight bigint", weights.items())
    schedule_df = schedule_sources(
        make_sources_df(spark, {**sizes, "unlisted": 2}), weights_df, block_documents=1
    )
    assert_rows_equal(
        get_scheduled_blocks(schedule_df),
        reference_schedule(reference_quotas(weights, sizes, 1)),
    )


def test_job_stays_within_one_block_of_target_shares(spark, sample):
    rows = jobs.schedule_mix(spark, sample).collect()
    assert len(rows) == spark.read.parquet(f"{sample}/documents.parquet").count()
    shares = {row.source: row.target_share for row in rows}
    source_by_slot = {row.slot: row.source for row in rows if row.in_mix}
    block_counts = Counter()
    for slot in range(len(source_by_slot)):
        block_counts[source_by_slot[slot]] += 1
        assert all(
            abs(block_counts[s] - share * (slot + 1)) < 1 for s, share in shares.items()
        )
