import random
from collections import defaultdict

import pytest

from fairtally.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpora import make_documents_df, generate_text, add_conflicting_columns
from tests.support import collect_sorted_rows

LONG_TEXT = generate_text(5, 200_000)
ROWS = [
    (1, "ab c"),
    (2, "a\tb\r\nc\v\f"),
    (3, "abc"),
    (4, "abd"),
    (5, "ab\u00a0c"),
    (6, None),
    (7, ""),
    (8, " "),
    (10, "é é"),
    (9, "éé "),
    (11, LONG_TEXT + "x"),
    (12, LONG_TEXT + "y"),
    (13, LONG_TEXT + " x"),
    (14, "ABC"),
]
DUPLICATE_GROUPS = {
    2: [1, 2, 3],
    4: [4],
    5: [5],
    8: [6, 7, 8],
    9: [9, 10],
    13: [11, 13],
    12: [12],
    14: [14],
}
EXPECTED = sorted(
    (i, keep_id, len(ids), i == keep_id)
    for keep_id, ids in DUPLICATE_GROUPS.items()
    for i in ids
)


def test_keeps_longest_duplicate_and_breaks_ties_by_smallest_id(spark, either_plan):
    assert (
        collect_sorted_rows(
            find_exact_duplicates(make_documents_df(spark, ROWS).repartition(3))
        )
        == EXPECTED
    )


def test_random_texts_match_in_memory_grouping(spark):
    rng, groups = random.Random(1), defaultdict(list)
    rows = [
        (n, "".join(rng.choices("aé😀 \n", k=rng.randint(0, 9)))) for n in range(2000)
    ]
    for doc_id, text in rows:
        groups["".join(text.split())].append((-len(text), doc_id))
    assert collect_sorted_rows(
        find_exact_duplicates(make_documents_df(spark, rows), prefix_chars=2)
    ) == sorted(
        (n, min(group)[1], len(group), n == min(group)[1])
        for group in groups.values()
        for _, n in group
    )


def test_duplicate_rows_count_once_and_null_ids_are_excluded(spark):
    docs = add_conflicting_columns(
        make_documents_df(spark, [*ROWS, ROWS[0], ROWS[3], (None, "abc")])
    )
    report_df = find_exact_duplicates(docs, prefix_chars=1, carry=["digest", "kept"])
    assert collect_sorted_rows(report_df) == [(*row, "theirs") for row in EXPECTED]


def test_drop_exact_duplicates_preserves_all_columns(spark):
    rows = [
        (1, "a b", None),
        (2, "ab", "x"),
        (1, "a b", None),
        (None, "ab", "y"),
        (3, None, "z"),
    ]
    docs = add_conflicting_columns(make_documents_df(spark, rows))
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert [row[:4] for row in collect_sorted_rows(deduped_df)] == [
        (*rows[i], "theirs") for i in (3, 0, 4)
    ]


def test_empty_input(spark):
    assert (
        collect_sorted_rows(find_exact_duplicates(make_documents_df(spark, []))) == []
    )


def test_rejects_zero_prefix_chars(spark):
    with pytest.raises(ValueError, match="prefix_chars"):
        find_exact_duplicates(make_documents_df(spark, []), prefix_chars=0)
