"""URL classification using manual rules and path templates learned from labelled pages.

The paths of each host form a prefix tree, which is traversed top-down. Branches that are variable
segments, or whose label distribution is similar to their siblings', are merged into the wildcard
``*`` so that the next level is evaluated on their pooled pages. Outliers that are similar to each
other are merged into ``*+`` (higher unwanted rate) or ``*-`` (lower unwanted rate). The resulting
paths are templates, such as ``/*/tag/{n}``. Only built-in Spark functions are used, on counts
aggregated by host and normalized path (``shape``).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from freshet.functions.expressions import literal
from freshet.operators.sizing import enable_skew_join
from freshet.reporting import checkpoint_with_tally
from freshet.session import checkpoint


@dataclass(frozen=True)
class Rule:
    """An ``allow`` or ``block`` rule for a path prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TreeSettings:
    """Parameters for learning and classifying path templates.

    ``levels``: optional maximum depth. The last level holds the remainder of a longer path.
    ``fixed_pages``: a segment with fewer pages is treated as a variable, such as a username.
    ``z_score``: a branch is an outlier if its unwanted rate differs from its siblings' by more than
    this many standard errors.
    ``prior_labels``: number of pseudo-labels, at the global unwanted rate, used to smooth purity.
    ``reject_purity``: a template is blocked if its smoothed unwanted rate is at least this value.
    """

    levels: int | None = None
    fixed_pages: int = 5
    z_score: float = 2.58
    prior_labels: float = 4.0
    reject_purity: float = 0.6


HOST = (
    "translate(coalesce(regexp_extract(url, '://([^/?#]*)'), ''),"
    f" '{ascii_uppercase}', '{ascii_lowercase}')"
)
PATH = "coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)'), '')"

# Applied in order. The first two escape literal characters that could be mistaken for wildcards.
_PATH_REPLACEMENTS = {
    "[*]": "%star",
    "[{]": "%brace",
    "[0-9a-fA-F]{8}[0-9a-fA-F-]{8,}": "{id}",
    "[0-9]+": "{n}",
    "//+": "/",
}
_COUNT_COLUMNS = ("pages", "labelled", "unwanted")


def _normalize_path(path: str) -> str:
    """Build SQL that replaces numbers and hex ids with wildcards and trims the outer slashes."""
    for pattern, replacement in _PATH_REPLACEMENTS.items():
        path = f"regexp_replace({path}, '{pattern}', '{replacement}')"
    return f"trim(BOTH '/' FROM {path})"


def _longest_matching_rule(rules: Sequence[Rule]) -> str:
    """Build SQL for the name and verdict of the longest matching rule (the first on ties)."""
    cases = (
        f"IF(endswith(concat('.', host), {literal('.' + rule.host)})"
        f" AND startswith(path, {literal(rule.path)}),"
        f" array({literal(rule.host + rule.path)}, {literal(rule.verdict)}), NULL)"
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    )
    return f"coalesce({', '.join([*cases, 'CAST(NULL AS ARRAY<STRING>)'])})"


def _sum_counts(counts: DataFrame, *keys: str) -> DataFrame:
    return counts.groupBy(*keys).agg(
        *(expr(f"sum({name}) AS {name}") for name in _COUNT_COLUMNS)
    )


def _compare_with_peers(branches: DataFrame, settings: TreeSettings) -> DataFrame:
    """Test each branch against its peers, the siblings with the same candidate ``wildcard``.

    Adds the boolean columns ``has_peers``, ``differ`` (its unwanted rate is significantly different
    from theirs) and ``worse`` (its unwanted rate is higher).
    """
    group_keys = ["host", "node", "wildcard"]
    peer_stats = branches.groupBy(*group_keys).agg(
        expr("count(*) > 1 AS has_peers"),
        expr("double(sum(labelled)) AS n"),
        expr("double(sum(unwanted)) AS k"),
    )
    # Two-proportion z-test, squared and rearranged to avoid division.
    is_significant = (
        f"n * pow(unwanted * n - labelled * k, 2) > {literal(settings.z_score**2.0)}"
        " * labelled * (n - labelled) * k * (n - k)"
    )
    return branches.join(enable_skew_join(peer_stats), group_keys).selectExpr(
        "* EXCEPT (n, k)",
        f"{is_significant} AS differ",
        "unwanted * n > labelled * k AS worse",
    )


def _find_merged_branches(steps: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return each merged branch's ``wildcard`` and whether the merge combines subtrees (``pools``).

    A branch with many pages but no labels is left unmerged, as there is no evidence for merging it.
    """
    branch_keys = ["host", "node", "segment"]
    candidates = (
        steps.groupBy(*branch_keys)
        .agg(
            *(expr(f"sum({name}) AS {name}") for name in _COUNT_COLUMNS),
            expr("any(goes_on) AS goes_on"),
        )
        .filter(f"labelled > 0 OR pages < {settings.fixed_pages}")
        .withColumn("wildcard", lit("*"))
    )
    siblings = checkpoint(_compare_with_peers(candidates, settings).filter("has_peers"))
    outliers = siblings.filter("differ").selectExpr(
        *branch_keys, *_COUNT_COLUMNS, "goes_on", "IF(worse, '*+', '*-') AS wildcard"
    )
    compared = siblings.unionByName(_compare_with_peers(outliers, settings))
    merged = compared.filter("has_peers AND NOT differ")
    group_keys = ["host", "node", "wildcard"]
    pooling_flags = merged.groupBy(*group_keys).agg(
        expr("count_if(goes_on) > 1 AS pools")
    )
    return merged.join(enable_skew_join(pooling_flags), group_keys).select(
        *branch_keys, "wildcard", "pools"
    )


def _descend(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Move segments from each shape's ``rest`` to its template, using wildcards for merged ones.

    All levels are evaluated in one pass, assuming that no ancestor has been merged. That assumption
    holds down to the first merge that combines subtrees, so each shape advances up to that point.
    """
    # Each tree node is identified by a hash of its path from the root.
    ancestor_window = "PARTITION BY id ORDER BY ahead ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    node_expr = f"xxhash64(root, bit_xor(xxhash64(ahead, segment)) OVER ({ancestor_window})) AS node"
    base_columns = ("id", "host", *_COUNT_COLUMNS)
    segments = checkpoint(
        shapes.selectExpr(
            *base_columns, "rest", "xxhash64(template) AS root", "size(rest) AS length"
        )
        .selectExpr("* EXCEPT (rest)", "posexplode(rest) AS (ahead, segment)")
        .selectExpr(
            *base_columns,
            "ahead",
            "segment",
            "ahead + 1 < length AS goes_on",
            node_expr,
        )
    )
    merges = (
        segments.join(
            _find_merged_branches(segments, settings), ["host", "node", "segment"]
        )
        .groupBy("id")
        .agg(
            expr(
                "map_from_entries(collect_list(struct(ahead, wildcard))) AS wildcards"
            ),
            expr("min(IF(pools, ahead + 1, NULL)) AS stop"),
        )
    )
    num_resolved = "coalesce(stop, size(rest))"
    apply_wildcard = (
        "(segment, ahead) -> coalesce(try_element_at(wildcards, ahead), segment)"
    )
    return shapes.join(merges, "id", "left").selectExpr(
        *base_columns,
        "shape",
        f"concat_ws('/', template, transform(slice(rest, 1, {num_resolved}), {apply_wildcard})) AS template",
        f"slice(rest, {num_resolved} + 1, size(rest)) AS rest",
    )


def _grow_templates(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Apply ``_descend`` repeatedly until no shape has unprocessed segments."""
    completed = []
    while True:
        shapes, metrics = checkpoint_with_tally(
            _descend(shapes, settings), segments="max(size(rest))"
        )
        completed.append(shapes.filter("size(rest) = 0"))
        if not metrics["segments"]:
            return reduce(DataFrame.union, completed).drop("id", "rest")
        shapes = shapes.filter("size(rest) > 0")


def _learn_templates(pages: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return the template for each host and shape, with its label count and smoothed purity."""
    counts = pages.groupBy("host", "shape").agg(
        expr("count(*) AS pages"),
        expr("count(unwanted) AS labelled"),
        expr("count_if(unwanted) AS unwanted"),
    )
    segments_expr = f"split(shape, '/', {settings.levels or -1}) AS rest"
    shapes, metrics = checkpoint_with_tally(
        counts.selectExpr(
            "*", "'' AS template", segments_expr, "monotonically_increasing_id() AS id"
        ),
        rate="try_divide(sum(unwanted), sum(labelled))",
    )
    shapes = _grow_templates(shapes, settings)
    prior_weight = float(settings.prior_labels)
    templates = _sum_counts(shapes, "host", "template").selectExpr(
        "host",
        "template",
        "labelled",
        f"try_divide(unwanted + {literal(prior_weight * (metrics['rate'] or 0))},"
        f" labelled + {literal(prior_weight)}) AS purity",
    )
    return shapes.drop(*_COUNT_COLUMNS).join(
        enable_skew_join(templates), ["host", "template"]
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Allow or block each row of ``page_id``, ``url`` and ``unwanted`` (null if unlabelled).

    Returns ``page_id``, ``host``, ``path``, the matching ``rule`` (if any) and the ``verdict``,
    which comes from that rule and falls back to ``template_verdict``. The latter is derived from
    the page's ``template``, its number of ``labelled`` pages and their ``purity`` (the smoothed
    unwanted rate). A matching rule's verdict also overrides the page's label for template learning.

    A null or empty URL, or one without ``://``, has an empty host and path; long URLs are not
    truncated. If matching rules tie on length, the first is used. Templates with no labels are
    allowed. Duplicate rows and rows with null ids are all counted and returned. Other columns are
    ignored, and empty input returns no rows.
    """
    parsed = (
        pages.selectExpr(
            "page_id", f"{HOST} AS host", f"{PATH} AS path", "unwanted AS label"
        )
        .selectExpr(
            "*",
            f"{_normalize_path('path')} AS shape",
            f"{_longest_matching_rule(rules)} AS fit",
        )
        .selectExpr("*", "coalesce(fit[1] = 'block', boolean(label)) AS unwanted")
    )
    is_blocked = f"labelled > 0 AND purity >= {literal(settings.reject_purity)}"
    with_templates = parsed.join(
        enable_skew_join(_learn_templates(parsed, settings)), ["host", "shape"]
    )
    return with_templates.selectExpr(
        "*", f"IF({is_blocked}, 'block', 'allow') AS learned"
    ).selectExpr(
        "page_id",
        "host",
        "path",
        "fit[0] AS rule",
        "coalesce(fit[1], learned) AS verdict",
        "template",
        "labelled",
        "purity",
        "learned AS template_verdict",
    )
