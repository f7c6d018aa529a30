import random
from collections import defaultdict

import pyarrow as pa
import pytest

from fairtally.llm import line_dedup
from fairtally.llm.line_dedup import (
    LineDedupConfig,
    apply_bitmaps,
    drop_repeated_lines,
    build_keep_bitmaps,
)
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_sorted_rows

FOOTER = "All rights are reserved by the people who wrote this page."


def brute_force_dedup(rows, config):
    lines = {doc_id: (text or "").split("\n") for doc_id, text, *_ in rows}
    occurrences = defaultdict(dict)
    for doc_id, doc_lines in lines.items():
        for position, line in enumerate(doc_lines):
            occurrences[line.encode().strip().lower()].setdefault(doc_id, position)

    def should_keep(doc_id, position, line):
        key = line.encode().strip().lower()
        if (
            len(key.decode()) < config.min_chars
            or len(occurrences[key]) < config.min_docs
        ):
            return True
        keep_id = (min if config.keep == "first" else max)(occurrences[key])
        return doc_id == keep_id and (
            config.keep_repeats or position == occurrences[key][doc_id]
        )

    for doc_id, text, *_ in rows:
        kept_lines = [
            line for i, line in enumerate(lines[doc_id]) if should_keep(doc_id, i, line)
        ]
        yield doc_id, text and "\n".join(kept_lines), len(lines[doc_id]), len(
            lines[doc_id]
        ) - len(kept_lines)


def make_corpus():
    rng = random.Random(8)
    pool = [
        *(generate_text(seed, rng.randint(5, 12)) for seed in range(250)),
        *[FOOTER] * 100,
    ]
    pool += [
        "",
        "é" * 39,
        "é" * 40,
        "É" * 40,
        "😀" * 39,
        f" {FOOTER}",
        f"\x1c{FOOTER}",
    ] * 3

    def random_line():
        line = rng.choice(pool)
        return rng.choice([line, line, f" \t{line}\v\f\r", line.replace("a", "A")])

    texts = (
        "\n".join(random_line() for _ in range(rng.randint(1, 9))) for _ in range(300)
    )
    repetitive_doc = 50, "\n".join([FOOTER, "short", FOOTER] * 5000)
    return [*EDGE_CASE_DOCUMENTS, repetitive_doc, *enumerate(texts, 100)]


@pytest.mark.parametrize(
    "rule",
    [
        LineDedupConfig(keep="last"),
        LineDedupConfig(min_chars=0, min_docs=1, keep_repeats=False),
    ],
)
def test_kept_lines_match_brute_force(spark, either_plan, rule):
    deduped_df = drop_repeated_lines(
        make_documents_df(spark, make_corpus()).repartition(7), rule
    )
    assert_rows_equal(deduped_df.drop("source"), brute_force_dedup(make_corpus(), rule))


def test_bitmaps_encode_run_boundaries(spark):
    rows = [
        (1, f"{FOOTER}\n{FOOTER}"),
        (2, "\n".join(["a", "b", FOOTER, FOOTER, FOOTER, "c", FOOTER])),
        (3, "\n".join([FOOTER] * 1000)),
        (4, "nothing shared"),
    ]
    bitmaps_df = build_keep_bitmaps(
        make_documents_df(spark, rows), LineDedupConfig(min_docs=3)
    )
    assert collect_sorted_rows(bitmaps_df) == [(2, [2, 5, 6, 7]), (3, [0, 1000])]
    deduped_df = apply_bitmaps(make_documents_df(spark, rows), bitmaps_df).select(
        "doc_id", "text"
    )
    assert collect_sorted_rows(deduped_df) == [
        rows[0],
        (2, "a\nb\nc"),
        (3, ""),
        rows[3],
    ]


def test_map_side_combine_emits_one_aggregate_row_per_frequent_line():
    batch = pa.record_batch({"doc_id": range(3000), "text": [FOOTER] * 3000})
    combined = pa.Table.from_batches(
        line_dedup._combine_locally(LineDedupConfig(), iter([batch]))
    )
    assert len(combined) == 3000
    assert combined.drop_null().select(["doc_id", "docs"]).to_pylist() == [
        {"doc_id": 0, "docs": 3000}
    ]


def test_handles_duplicate_ids_null_ids_and_extra_columns(spark):
    rows = [(1, FOOTER), *[(2, f"é\n{FOOTER}")] * 2, (None, FOOTER), (3, None)]
    docs = add_conflicting_columns(
        make_documents_df(spark, rows).selectExpr("*", "-1 AS n_chars")
    )
    deduped_df = drop_repeated_lines(
        docs.selectExpr("*", "'theirs' AS n_lines"), LineDedupConfig(min_docs=2)
    )
    assert deduped_df.dtypes == [
        *docs.dtypes,
        ("n_lines", "bigint"),
        ("n_dropped", "bigint"),
    ]
    assert collect_sorted_rows(
        deduped_df.select("doc_id", "text", "n_chars", "n_dropped", "_flips")
    ) == [
        (None, FOOTER, -1, 0, "theirs"),
        (1, FOOTER, -1, 0, "theirs"),
        (2, "é", 1, 1, "theirs"),
        (3, None, -1, 0, "theirs"),
    ]
    assert (
        collect_sorted_rows(build_keep_bitmaps(docs, LineDedupConfig(min_docs=3))) == []
    )


@pytest.mark.parametrize("rows", [[], [(1, "short")]])
def test_input_without_long_lines_is_unchanged(spark, rows):
    assert (
        collect_sorted_rows(
            drop_repeated_lines(make_documents_df(spark, rows)).select("doc_id", "text")
        )
        == rows
    )


@pytest.mark.parametrize(
    "options", [{"min_docs": 0}, {"min_chars": -1}, {"keep": "all"}]
)
def test_rejects_invalid_arguments(options):
    with pytest.raises(ValueError, match="must be"):
        LineDedupConfig(**options)
