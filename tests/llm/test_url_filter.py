"""Tests for rule-based and template-based URL filtering. All URLs are synthetic."""

import math
import random
import re
from collections import defaultdict

import pytest

from fairtally.llm.queries import URL_RULES, url_verdicts
from fairtally.llm.url_filter import Rule, TemplateTree, classify_urls
from tests.llm.corpora import add_conflicting_columns, words
from tests.support import assert_rows_equal, collect_sorted_rows

PAGES_SCHEMA = "url string, bad boolean"
DEEP_PATH = "/seg" * 20_000

URL_RULE_CASES = [
    (None, "", "", None, "allow"),
    ("", "", "", None, "allow"),
    ("example.com/en/1", "", "", None, "allow"),
    ("http://example.com", "example.com", "", None, "allow"),
    ("http://example.com?q=/en/", "example.com", "", None, "allow"),
    ("http://COM/", "com", "/", "com/", "allow"),
    (
        "HTTP://M.Example.COM/en/A?x#y",
        "m.example.com",
        "/en/A",
        "example.com/en/",
        "block",
    ),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
    (
        "http://a.www.example.com/en/#/x",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("x://É.net/fr/\nb?u=http://a.com/", "É.net", "/fr/\nb", "net/fr/", "block"),
    ("http://a.net:80/es/", "a.net:80", "/es/", None, "allow"),
    ("http://a.net/es", "a.net", "/es", None, "allow"),
    (f"http://a.org{DEEP_PATH}", "a.org", DEEP_PATH, None, "allow"),
]


def make_labeled_urls(prefix, num_bad, num_good, num_unlabeled=1):
    labels = [True] * num_bad + [False] * num_good + [None] * num_unlabeled
    return [
        (f"https://{prefix}/{index}.html", label) for index, label in enumerate(labels)
    ]


def test_longest_matching_rule_applies_to_edge_case_urls(spark):
    rows = [*URL_RULE_CASES, URL_RULE_CASES[6]]
    pages_df = add_conflicting_columns(
        spark.createDataFrame([(row[0], None) for row in rows], PAGES_SCHEMA)
    )
    classified_df = classify_urls(
        pages_df.selectExpr("*", "1 AS host", "2 AS verdict"), URL_RULES
    )
    actual = classified_df.select(
        "url", "host", "path", "rule", "verdict", "shape", "page"
    ).collect()
    assert sorted(map(tuple, actual), key=str) == sorted(
        ((*r, "theirs", "theirs") for r in rows), key=str
    )


def test_templates_are_generalized_merged_and_blocked_by_smoothed_purity(spark):
    slug_rows = [(f"https://shop.org/deals/{slug}/buy", True) for slug in words(1, 30)]
    rows = [*slug_rows, ("https://shop.org/deals/never-seen/buy", None)]
    rows += [
        ("https://shop.org/file/0f8fad5b-d9cb-469f-a165-70867728950e.pdf", None)
    ] * 5
    rows += make_labeled_urls("shop.org/news", 2, 60) + make_labeled_urls(
        "shop.org/ads", 40, 0
    )
    rows += make_labeled_urls("shop.org/promo", 6, 0) + make_labeled_urls(
        "shop.org/forum", 12, 8
    )
    rows += make_labeled_urls("other.org/promo", 6, 0) + make_labeled_urls(
        "shop.org/ads/kept", 30, 0
    )
    classified_df = classify_urls(
        spark.createDataFrame(rows, PAGES_SCHEMA), [Rule("allow", "org", "/ads/kept/")]
    )
    unlabeled_rows = collect_sorted_rows(
        classified_df.filter("bad IS NULL").select(
            "host", "template", "verdict", "purity"
        )
    )

    def approx_purity(num_bad, num_labeled):
        return pytest.approx((num_bad + 5 * 126 / 194) / (num_labeled + 5))

    assert unlabeled_rows == [
        ("other.org", "/promo/{n}.html", "block", approx_purity(6, 6)),
        ("shop.org", "/ads/kept/{n}.html", "allow", approx_purity(30, 30)),
        *[("shop.org", "/ads/{n}.html", "block", approx_purity(46, 46))] * 2,
        ("shop.org", "/deals/*/buy", "block", approx_purity(30, 30)),
        *[("shop.org", "/file/{id}.pdf", "allow", approx_purity(0, 0))] * 5,
        ("shop.org", "/forum/{n}.html", "allow", approx_purity(12, 20)),
        ("shop.org", "/news/{n}.html", "allow", approx_purity(2, 62)),
    ]


def test_sparsely_labeled_template_is_blocked_only_with_similar_sibling(
    spark, either_plan
):
    rows = (
        make_labeled_urls("a.org/ads", 30, 0)
        + make_labeled_urls("a.org/promo", 5, 0)
        + make_labeled_urls("b.org/promo", 5, 0)
    )
    classified_df = classify_urls(
        spark.createDataFrame(
            rows + make_labeled_urls("b.org/news", 0, 200), PAGES_SCHEMA
        ),
        tree=TemplateTree(depth=1),
    )
    assert collect_sorted_rows(
        classified_df.filter("bad IS NULL").select("host", "template", "verdict")
    ) == [
        *[("a.org", "/ads/**", "block")] * 2,
        ("b.org", "/news/**", "allow"),
        ("b.org", "/promo/**", "allow"),
    ]


def test_splits_branches_at_any_depth_and_collapses_only_rare_suffixes(spark):
    short_prefix = "/seg" * 8
    long_prefix = "/seg" * 300
    rows = make_labeled_urls(f"a.org{short_prefix}/ads", 30, 0) + make_labeled_urls(
        f"a.org{short_prefix}/news", 0, 30
    )
    rows += make_labeled_urls(f"b.org{long_prefix}/ads", 30, 0) + make_labeled_urls(
        f"b.org{long_prefix}/news", 0, 30
    )
    rows += make_labeled_urls(f"b.org{long_prefix}/promo", 5, 0) + make_labeled_urls(
        f"c.org{long_prefix}", 0, 0
    )
    classified_df = classify_urls(spark.createDataFrame(rows, PAGES_SCHEMA))
    assert collect_sorted_rows(
        classified_df.filter("bad IS NULL").select("host", "template", "verdict")
    ) == [
        ("a.org", short_prefix + "/ads/{n}.html", "block"),
        ("a.org", short_prefix + "/news/{n}.html", "allow"),
        *[("b.org", long_prefix + "/ads/{n}.html", "block")] * 2,
        ("b.org", long_prefix + "/news/{n}.html", "allow"),
        ("c.org", "/*/**", "allow"),
    ]


def classify_with_reference_tree(rows, tree):
    """Classify ``(host, path, bad)`` rows with a recursive reference implementation."""
    labels = [bad for *_, bad in rows if bad is not None]
    rows_by_template = defaultdict(list)

    def assign_templates(template, pages):
        children, wildcard_pages = defaultdict(list), []
        for row, suffix in pages:
            if suffix and (len(pages) >= tree.min_pages or len(template) == 1):
                children[suffix[0]].append((row, suffix[1:]))
            else:
                rows_by_template[(*template, "**") if suffix else template].append(row)
        for segment, child_pages in children.items():
            if len(child_pages) >= tree.min_pages:
                assign_templates((*template, segment), child_pages)
            else:
                wildcard_pages += child_pages
        if wildcard_pages:
            assign_templates((*template, "*"), wildcard_pages)

    def count_labels(template):
        template_labels = [
            bad for *_, bad in rows_by_template[template] if bad is not None
        ]
        return len(template_labels), sum(template_labels)

    for host in {row[0] for row in rows}:
        host_rows = [row for row in rows if row[0] == host]
        assign_templates(
            (host,),
            [
                (row, re.findall("[^/]+", re.sub(r"\d+", "{n}", row[1])))
                for row in host_rows
            ],
        )
    for level in range(max(map(len, rows_by_template)), 0, -1):
        sibling_groups = defaultdict(list)
        for template in rows_by_template:
            n, n_bad = count_labels(template)
            if template[level:] and template[level] != "**" and n >= tree.min_labels:
                group_key = 2 * n_bad > n, template[:level], template[level + 1 :]
                sibling_groups[group_key].append(
                    (n, "/".join(template), n_bad, template)
                )
        for *siblings, (anchor_n, _, anchor_bad, anchor) in map(
            sorted, sibling_groups.values()
        ):
            for n, _, n_bad, template in siblings:
                pooled_rate = (n_bad + anchor_bad) / (n + anchor_n)
                std_error = math.sqrt(
                    pooled_rate * (1 - pooled_rate) * (1 / n + 1 / anchor_n)
                )
                if abs(n_bad / n - anchor_bad / anchor_n) <= tree.max_z * std_error:
                    rows_by_template[anchor] += rows_by_template.pop(template)
    for template, template_rows in rows_by_template.items():
        n, n_bad = count_labels(template)
        purity = (n_bad + tree.smoothing * sum(labels) / len(labels)) / (
            n + tree.smoothing
        )
        verdict = "block" if n_bad and purity >= tree.reject_from else "allow"
        yield from (
            (*row, "/" + "/".join(template[1:]), verdict, purity)
            for row in template_rows
        )


def test_random_urls_match_reference_tree(spark):
    rng, rows = random.Random(9), []
    for _ in range(3000):
        names = ["ads", "news", "x", "7", *words(rng.random(), 1)]
        segments = rng.choices(names, [9, 9, 3, 3, 2], k=5)
        path = "/" + "/".join(segments[: rng.randint(0, 5)])
        bad = rng.choice([None, rng.random() < (0.95 if "ads" in path else 0.2)])
        rows.append(
            (rng.choices(["a.org", "b.org", "c.org"], [500, 30, 1])[0], path, bad)
        )
    urls = [(f"http://{host}{path}", bad) for host, path, bad in rows]
    pages_df = spark.createDataFrame(urls, PAGES_SCHEMA)
    classified_df = classify_urls(pages_df).select(
        "host", "path", "bad", "template", "verdict", "purity"
    )
    assert_rows_equal(classified_df, classify_with_reference_tree(rows, TemplateTree()))


def test_report_blocks_template_with_documents_labeled_bad(spark, tmp_path):
    pages = [
        (n, f"http://a.org/{'news' if n % 2 else 'spam'}/{n}.html") for n in range(100)
    ]
    labels = [(n, int(n % 4 != 0), int(n % 4 == 2)) for n in range(60)]
    for name, rows, schema in [
        ("pages", pages, "page_id bigint, url string"),
        ("labels", labels, "doc_id bigint, quality int, toxic int"),
    ]:
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    verdicts_df = url_verdicts(spark, str(tmp_path)).select(
        "page_id", "rule", "verdict"
    )
    assert collect_sorted_rows(verdicts_df) == [
        (n, None, "allow" if n % 2 else "block") for n in range(100)
    ]


def test_handles_empty_input_and_rejects_unknown_verdict(spark):
    assert (
        collect_sorted_rows(classify_urls(spark.createDataFrame([], PAGES_SCHEMA)))
        == []
    )
    with pytest.raises(ValueError, match="not maybe"):
        classify_urls(
            spark.createDataFrame([], PAGES_SCHEMA), [Rule("maybe", "org", "/")]
        )
