"""Tests for URL rules and path templates. All hostnames are fictitious."""

import math
import random
from unittest.mock import patch

import pytest
from pyspark.sql.functions import lit

from freshet.llm import jobs, sql, url_filter
from freshet.llm.url_filter import Rule, TreeSettings, classify_urls
from tests.llm.corpus import assert_no_python_udfs
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_executed_plan,
    make_df,
)

PAGES_SCHEMA = "page_id bigint, url string, unwanted boolean"
NAMES = [a + b for a in "ghijklmn" for b in "pqrst"]


def make_pages_df(spark, rows):
    return make_df(spark, PAGES_SCHEMA, [(n, *row) for n, row in enumerate(rows)])


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = {
        "http://a.example.net/en/1?x=/y": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://EXAMPLE.Net/EN/1#f": ("example.net", "/EN/1", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://example.net?/": ("example.net", "", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "http://É.example.com/de/\nx": (
            "É.example.com",
            "/de/\nx",
            "example.com/de/",
            "block",
        ),
        "http://a.org/fr": ("a.org", "/fr", None, "allow"),
        "/go?to=ftp://b.org/fr/x://c": ("b.org", "/fr/x://c", "org/fr/", "allow"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rules = (*jobs.URL_RULES, Rule("block", "org", "/fr/"))
    classified_df = classify_urls(
        make_pages_df(spark, zip(expected)), rules, TreeSettings(1, reject_purity=1)
    )
    assert_rows_equal(
        classified_df.select("host", "path", "rule", "verdict"), expected.values()
    )


@pytest.fixture(scope="module")
def learned(spark):
    """Return classified pages for two main hosts, where only the first host's offers are unwanted.

    A quarter of the offer, post and language pages are unlabelled.
    """
    rows = []
    for n, name in enumerate(NAMES):
        unwanted_label, wanted_label = (None, None) if n % 4 == 0 else (True, False)
        rows += [
            (f"http://one.test/users/{name}/offers/{n}", unwanted_label),
            (f"http://one.test/users/{name}/posts/{n}.html", wanted_label),
            (f"http://one.test/{('en', 'de', 'fr')[n % 3]}/{n}", wanted_label),
            (f"http://one.test/files/{n:08x}-aaaa-bbbb-cccc", None),
            (f"http://two.test/users/{name}/offers/{n}", wanted_label),
        ]
    rows.append(("http://three.test/once", True))
    return classify_urls(
        make_pages_df(spark, rows), [Rule("allow", "one.test", "/users/gp/")]
    )


def test_merges_variable_and_similar_branches_but_not_dissimilar_ones(learned):
    assert_rows_equal(
        learned.groupBy("host", "template", "labelled", "template_verdict").count(),
        [
            ("one.test", "/users/*/offers/{n}", 31, "block", 40),
            ("one.test", "/users/*/posts/{n}.html", 31, "allow", 40),
            ("one.test", "/*/{n}", 30, "allow", 40),
            ("one.test", "/files/{id}", 0, "allow", 40),
            ("two.test", "/users/*/offers/{n}", 30, "allow", 40),
            ("three.test", "/once", 1, "allow", 1),
        ],
    )


def test_purity_is_smoothed_and_rule_overrides_template_verdict(learned):
    rows = {(row.host, row.path): row for row in learned.collect()}
    assert rows["three.test", "/once"].purity == pytest.approx((1 + 4 * 31 / 123) / 5)
    allowlisted_row = rows["one.test", "/users/gp/offers/0"]
    assert (allowlisted_row.template_verdict, allowlisted_row.verdict) == (
        "block",
        "allow",
    )
    assert rows["one.test", "/users/gt/offers/4"].verdict == "block"
    assert_no_python_udfs(get_executed_plan(learned))


def test_outlier_branches_merge_only_with_similar_outliers(spark, no_broadcasts):
    unwanted_percentages = {"ads": 100, "spam": 99, "blog": 20, "news": 0}
    rows = [
        (f"http://a.test/{section}", n < percentage)
        for section, percentage in unwanted_percentages.items()
        for n in range(100)
    ]
    assert_rows_equal(
        classify_urls(make_pages_df(spark, rows))
        .groupBy("template", "verdict")
        .count(),
        [("/*+", "block", 200), ("/blog", "allow", 100), ("/news", "allow", 100)],
    )


def test_rule_blocked_pages_count_as_template_labels(spark):
    urls = [f"http://a.test/tag/1{n}" for n in range(9)] + ["http://a.test//tag/7"]
    classified_df = classify_urls(
        make_pages_df(spark, zip(urls)), [Rule("block", "a.test", "/tag/1")]
    )
    assert_rows_equal(
        classified_df.filter("rule IS NULL").select("path", "verdict"),
        [("//tag/7", "block")],
    )


def test_distinguishes_variable_segment_from_suffix_at_any_depth(spark):
    prefixes = {"a.test": "/p/q/r/s/t", "b.test": "/x" * 500}
    rows = [
        (f"http://{host}{prefix}/{name}/{section}", section == "offers")
        for host, prefix in prefixes.items()
        for name in NAMES
        for section in ("offers", "posts")
    ]
    rows += [("http://b.test/x/x", False), ("http://c.test" + "/x" * 20_000, False)]
    assert_rows_equal(
        classify_urls(make_pages_df(spark, rows))
        .groupBy("template", "verdict")
        .count(),
        [(f"{prefix}/*/offers", "block", 40) for prefix in prefixes.values()]
        + [(f"{prefix}/*/posts", "allow", 40) for prefix in prefixes.values()]
        + [("/x/x", "allow", 1), ("/x" * 20_000, "allow", 1)],
    )


def z_score(branch_labels, all_labels):
    """Return the two-proportion z-score of a branch's unwanted rate against the other labels."""
    num_others = len(all_labels) - len(branch_labels)
    pooled_rate = sum(all_labels) / max(len(all_labels), 1)
    if not (branch_labels and num_others and 0 < pooled_rate < 1):
        return 0
    rate_diff = (
        sum(branch_labels) / len(branch_labels)
        - (sum(all_labels) - sum(branch_labels)) / num_others
    )
    return rate_diff / math.sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / len(branch_labels) + 1 / num_others)
    )


def reference_templates(pages, template=""):
    """Recursively yield each template with its pages, given as (id, segments, label) tuples."""
    branches, merged_branches = {}, {}
    for page_id, segments, label in pages:
        branches.setdefault(segments[0] if segments else None, []).append(
            (page_id, segments[1:], label)
        )
    yield template, branches.pop(None, [])
    labels = {
        name: [p[2] for p in branch_pages if p[2] is not None]
        for name, branch_pages in branches.items()
    }
    groups = {
        "*": [
            name
            for name, branch_pages in branches.items()
            if labels[name] or len(branch_pages) < 5
        ]
    }
    for wildcard in ("*", "*+", "*-"):
        siblings = groups.get(wildcard, [])
        for name in siblings:
            z = z_score(
                labels[name],
                [label for sibling in siblings for label in labels[sibling]],
            )
            if len(siblings) > 1 and abs(z) <= 2.58:
                merged_branches.setdefault(wildcard, []).extend(branches.pop(name))
            elif wildcard == "*" and abs(z) > 2.58:
                groups.setdefault("*+" if z > 0 else "*-", []).append(name)
    for name, branch_pages in (branches | merged_branches).items():
        yield from reference_templates(branch_pages, f"{template}/{name}")


def reference_verdicts(rows):
    all_labels = [label for _, label in rows if label is not None]
    pages = [(n, url.split("/")[2:], label) for n, (url, label) in enumerate(rows)]
    for host in {segments[0] for _, segments, _ in pages}:
        host_pages = [
            (n, segments[1:], label)
            for n, segments, label in pages
            if segments[0] == host
        ]
        for template, template_pages in reference_templates(host_pages):
            labels = [label for *_, label in template_pages if label is not None]
            purity = (sum(labels) + 4 * sum(all_labels) / len(all_labels)) / (
                len(labels) + 4
            )
            verdict = "block" if labels and purity >= 0.6 else "allow"
            yield from (
                (page_id, template, purity, verdict) for page_id, *_ in template_pages
            )


def test_templates_and_verdicts_match_reference(spark):
    rng, rows = random.Random(1), []
    for _ in range(3000):
        path = rng.choices(
            ["ads", "spam", "blog", "news", *NAMES], [60] * 4 + [1] * 40, k=4
        )
        path = path[: rng.randint(1, 4)]
        label = rng.random() < (0.9 if {"ads", "spam"} & set(path[::2]) else 0.1)
        url = f"http://{rng.choice('aaab')}.test/{'/'.join(path)}"
        rows.append((url, None if "news" in path[1:] or rng.random() < 0.3 else label))
    expected = list(reference_verdicts(rows))
    assert {"*", "*+", "*-", "news"} <= {
        name for row in expected for name in row[1].split("/")
    }
    classified_df = classify_urls(make_pages_df(spark, rows))
    assert_rows_equal(
        classified_df.select("page_id", "template", "purity", "verdict"), expected
    )


def test_crawler_trap_takes_one_pass_regardless_of_depth(spark):
    label_by_host = {"unlabelled.test": None, "labelled.test": True}
    rows = [
        (f"http://{host}{'/x' * n}/y", label_by_host[host])
        for host in label_by_host
        for n in range(200)
    ]
    with patch.object(url_filter, "_descend", wraps=url_filter._descend) as descend_spy:
        classified_df = classify_urls(make_pages_df(spark, rows))
    assert descend_spy.call_count == 1
    assert_rows_equal(
        classified_df.select("page_id", "template", "purity", "verdict"),
        reference_verdicts(rows),
    )


def test_preserves_all_edge_case_rows(spark):
    deep_url = "http://a.test" + "/x" * 20_000
    rows = [
        (1, deep_url),
        (1, deep_url),
        (None, "http://b.test/*/{n}"),
        (None, None, True),
    ]
    pages_df = make_df(spark, PAGES_SCHEMA, rows).withColumns(
        dict.fromkeys(["host", "shape", "rule"], lit(1))
    )
    assert_rows_equal(
        classify_urls(pages_df, settings=TreeSettings(levels=2)).select(
            "page_id", "template"
        ),
        [(1, "/x" * 20_000)] * 2 + [(None, "/%star/%bracen}"), (None, "/")],
    )
    assert_rows_equal(classify_urls(make_df(spark, PAGES_SCHEMA, [])), [])


def test_job_matches_sql_on_sample_data(spark, sample):
    classified_df = jobs.filter_page_urls(spark, sample).select(
        "page_id", "host", "path", "rule"
    )
    assert_matches_sql(classified_df, sample, sql.URL_PARTS_AND_RULES)
