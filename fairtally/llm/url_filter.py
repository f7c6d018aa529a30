"""Judging URLs by fixed rules and by a tree of path templates learned from labels, all in SQL."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    expr,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    translate,
    when,
)

from fairtally.functions.sql import aggregate, double
from fairtally.plans.joins import lookup_join
from fairtally.plans.staging import checkpoint, snapshot

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# A whole segment of hex digits and hyphens, long and with a digit, is a machine-made identifier.
_IDENTIFIER_PATTERN = r"(?<=/)(?=[a-fA-F-]*[0-9])[0-9a-fA-F-]{16,}(?=[/.]|\z)"

_OUTPUT_COLUMNS = ("host", "path", "rule", "verdict", "template", "purity")


class Rule(NamedTuple):
    """A verdict on a host and its subdomains, for the paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    def precedence(self) -> tuple[int, int, bool]:
        """Return a key that is highest for the rule that wins."""
        return len(self.host + self.path), len(self.host), self.verdict == BLOCK


@dataclass(frozen=True)
class TemplateTree:
    """How each host's paths are generalised into templates, and which of those are rejected.

    Numbers and identifiers are always variable. Going down the tree, so is any segment that
    fewer than ``min_pages`` pages have under its parent: it becomes ``*``, and the subtrees of
    all such segments become one. The tree goes on for as long as a branch has ``min_pages`` pages;
    at any level, the tails of one with fewer are ``**``. If a ``depth`` is given, so is all that
    lies deeper.

    Going up again, templates that differ in one segment and lean the same way merge into the
    best-labelled of them, if both have ``min_labels`` labels and a two-proportion test puts
    their shares of bad pages within ``max_z`` standard errors.

    A template's purity is its share of bad pages after ``smoothing`` more labels at the overall
    share have been added. It is rejected from ``reject_from`` on, if it has a bad page at all.
    """

    min_pages: int = 5
    depth: int | None = None
    min_labels: int = 5
    max_z: float = 2.0
    smoothing: float = 5.0
    reject_from: float = 0.8

    def __post_init__(self):
        depth = 1 if self.depth is None else self.depth
        if min(self.min_pages, depth, self.min_labels) < 1 or self.smoothing <= 0:
            raise ValueError(
                "min_pages, depth, min_labels and smoothing must be positive"
            )


def url_host() -> Column:
    """Return what follows the first ``://`` of ``url`` up to ``/``, ``?`` or ``#``, in a-z."""
    host = regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH_PATTERN, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path() -> Column:
    """Return what follows the host of ``url`` up to ``?`` or ``#``."""
    return regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH_PATTERN, 2)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    label: str = "bad",
    tree: TemplateTree | None = None,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` to each page.

    The boolean column ``label`` is true for pages known to be bad and null where nothing is
    known. Of the rules that fit, the longest decides; ties go to the longer host and then to
    ``block``. Without one, a page is blocked if its template is rejected. The rules are compiled
    into the plan, so they are meant to be a curated list and not millions of entries.

    Every row is judged and counts, a repeated one twice. A null URL, or one without ``://``, has
    an empty host and path. Other columns pass through, but those of the added names are replaced.
    """
    tree = tree or TemplateTree()
    parsed = pages.select(
        struct("*").alias("page"),
        url_host().alias("host"),
        url_path().alias("path"),
        col(label).cast("boolean").alias("is_bad"),
    ).withColumn("shape", _normalize_path_segments(tree.depth))

    judged = lookup_join(
        parsed, snapshot(_build_templates(parsed, tree)), ["host", "shape"], "left"
    )
    ruled = judged.withColumn("ruling", _match_rules(rules)).withColumns(
        {
            "rule": col("ruling.rule"),
            "verdict": coalesce(
                "ruling.verdict", when(col("rejected"), BLOCK), lit(ALLOW)
            ),
        }
    )
    kept = (
        col("page")[name].alias(name)
        for name in pages.columns
        if name.lower() not in _OUTPUT_COLUMNS
    )
    return ruled.select(*kept, *_OUTPUT_COLUMNS)


def _match_rules(rules: Sequence[Rule]) -> Column:
    if unknown := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(f"a rule must {ALLOW} or {BLOCK}, not {unknown.pop()}")
    ruling = when(lit(False), lit(None).cast("struct<rule string, verdict string>"))
    for verdict, host, path in sorted(rules, key=Rule.precedence, reverse=True):
        on_host = concat(lit("."), "host").endswith(f".{host.lower()}")
        outcome = struct(lit(host + path).alias("rule"), lit(verdict).alias("verdict"))
        ruling = ruling.when(on_host & col("path").startswith(path), outcome)
    return ruling


def _normalize_path_segments(depth: int | None) -> Column:
    """Return the path's segments, with identifiers, numbers and all past ``depth`` generalised."""
    masked = regexp_replace(
        regexp_replace("path", _IDENTIFIER_PATTERN, "{id}"), "[0-9]+", "{n}"
    )
    tidy = btrim(regexp_replace(masked, "//+", "/"), lit("/"))
    return (
        regexp_replace(tidy, f"(?s)^((?:[^/]++/){{{depth}}}).+", "$1**")
        if depth
        else tidy
    )


def _replace_segment_sql(level: int, segment: str) -> str:
    """Return SQL for ``template`` with one segment replaced."""
    replaced = f"transform(split(template, '/'), (old, i) -> IF(i = {level - 1}, '{segment}', old))"
    return f"array_join({replaced}, '/')"


def _build_templates(parsed: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return ``(host, shape, template, purity, rejected)``. A host is never gathered in a task."""
    counted = aggregate(
        parsed,
        ["host", "shape"],
        pages="count(*)",
        labelled="count(is_bad)",
        bad="count_if(is_bad)",
    )
    levels = "IF(shape = '', 0, size(split(shape, '/'))) AS levels"
    measured = snapshot(
        counted.selectExpr("*", "shape AS template", levels),
        deepest="coalesce(max(levels), 0)",
        usual="coalesce(try_divide(sum(bad), sum(labelled)), 0)",
    )
    leaves = measured.frame
    deepest = measured.metrics["deepest"]
    level = 1
    depth = min(tree.depth or deepest, deepest)
    visited = []
    while level is not None and level <= depth:
        leaves = _wildcard_rare_segments(leaves, level, tree)
        visited.append(level)
        leaves, level = (
            _prune_rare_branches(leaves, level, tree)
            if level < depth
            else (leaves, None)
        )
    for level in reversed(visited):
        leaves = _merge_similar_templates(leaves, level, tree)

    imagined = double(tree.smoothing * measured.metrics["usual"])
    purity = f"(sum(bad) + {imagined}) / (sum(labelled) + {double(tree.smoothing)})"
    scored = aggregate(
        leaves,
        ["host", "template"],
        purity=purity,
        rejected=f"sum(bad) > 0 AND {purity} >= {double(tree.reject_from)}",
    )
    return lookup_join(leaves, snapshot(scored), ["host", "template"]).selectExpr(
        "host", "shape", "concat('/', template) AS template", "purity", "rejected"
    )


def _wildcard_rare_segments(
    leaves: DataFrame, level: int, tree: TemplateTree
) -> DataFrame:
    """Turn the segments of one level into wildcards where their branch has too few pages."""
    branched = leaves.withColumn("branch", substring_index("template", "/", level))
    sizes = aggregate(
        branched.filter(f"levels >= {level}"), ["host", "branch"], size="sum(pages)"
    )
    fixed = snapshot(sizes.filter(f"size >= {tree.min_pages}"))
    stays = f"levels < {level} OR size IS NOT NULL"
    template = expr(f"IF({stays}, template, {_replace_segment_sql(level, '*')})")
    known = lookup_join(branched, fixed, ["host", "branch"], "left")
    return checkpoint(known.withColumn("template", template).select(*leaves.columns))


def _prune_rare_branches(
    leaves: DataFrame, level: int, tree: TemplateTree
) -> tuple[DataFrame, int | None]:
    """End the branches with too few pages below a level, and find the next level where one forks.

    Nothing can change at the levels between, so a long path costs no more steps than a short one.
    """
    branched = leaves.withColumn("branch", substring_index("template", "/", level))
    tails = aggregate(
        branched.filter(f"levels >= {level}"),
        ["host", "branch"],
        size="sum(pages)",
        low="min(split(template, '/'))",
        high="max(split(template, '/'))",
    )
    fork = "array_position(zip_with(low, high, (one, other) -> one <=> other), false) AS fork"
    tails = snapshot(
        tails.selectExpr("host", "branch", f"size < {tree.min_pages} AS rare", fork),
        next="min(IF(fork > 0 AND NOT rare, fork, NULL))",
    )
    ends = f"rare AND levels > {level}"
    changes = {
        "template": expr(f"IF({ends}, concat(branch, '/**'), template)"),
        "levels": expr(f"IF({ends}, {level}, levels)"),
    }
    ended = lookup_join(branched, tails, ["host", "branch"], "left").withColumns(
        changes
    )
    return checkpoint(ended.select(*leaves.columns)), tails.metrics["next"]


def _merge_similar_templates(
    leaves: DataFrame, level: int, tree: TemplateTree
) -> DataFrame:
    """Merge templates that differ only at one level, and whose labels do not tell them apart."""
    branches = aggregate(
        leaves.filter(f"levels >= {level}"),
        ["host", "template"],
        n="sum(labelled)",
        bad="sum(bad)",
    )
    family = f"concat(2 * bad > n, ' ', {_replace_segment_sql(level, '')}) AS family"
    branches = checkpoint(
        branches.filter(f"n >= {tree.min_labels}").selectExpr("*", family)
    )
    anchors = aggregate(
        branches,
        ["host", "family"],
        best="max(struct(n, template, bad))",
        members="count(*)",
    )
    anchors = anchors.filter("members > 1").selectExpr(
        "host",
        "family",
        "best.template AS anchor",
        "best.n AS anchor_n",
        "best.bad AS anchor_bad",
    )
    pooled = "((bad + anchor_bad) / (n + anchor_n))"
    error = f"sqrt({pooled} * (1 - {pooled}) * (1 / n + 1 / anchor_n))"
    similar = f"abs(bad / n - anchor_bad / anchor_n) <= {double(tree.max_z)} * {error}"
    merging = lookup_join(branches, snapshot(anchors), ["host", "family"]).filter(
        similar
    )
    renames = snapshot(
        merging.filter("template != anchor").select("host", "template", "anchor")
    )
    if not renames.rows:
        return leaves
    renamed = lookup_join(leaves, renames, ["host", "template"], "left")
    template = coalesce("anchor", "template")
    return checkpoint(renamed.withColumn("template", template).drop("anchor"))
