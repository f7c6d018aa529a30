"""Find exact duplicates by progressive refinement: length, then prefix hash, then full hash."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, lit, replace, sha2, struct, unhex, when

from fairtally.functions.sql import aggregate
from fairtally.llm.plans.ids import (
    add_bloom_filter_flag,
    select_id_and_text,
    join_by_id,
    deduplicate_by_id,
    text_or_empty,
)
from fairtally.plans.joins import lookup_join
from fairtally.plans.staging import checkpoint, snapshot

WHITE_SPACE = "\t\n\v\f\r "

_REPORT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def normalised_text(ignore: str = WHITE_SPACE) -> Column:
    """Return the ``text`` column with the characters in ``ignore`` removed."""
    text = text_or_empty()
    for character in ignore:
        text = replace(text, lit(character))
    return text


def find_exact_duplicates(
    docs: DataFrame,
    ignore: str = WHITE_SPACE,
    prefix_chars: int = 256,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept)`` and the ``carry`` columns per document.

    Texts are duplicates if they are identical after removing the characters in ``ignore``. In each
    group, the text with the most code points is kept, with ties broken by smallest id. Null, empty
    and blank texts form one group. Rows are deduplicated by id and rows with a null id are
    dropped. A ``carry`` column is omitted if its name collides with an output column.

    Documents are grouped by length, then by a hash of their first ``prefix_chars`` characters.
    Only the remaining duplicate candidates are hashed in full, with SHA-256, in a second scan.
    No text is shuffled, and groups are counted with map-side aggregation.
    """
    return _find_duplicate_groups(deduplicate_by_id(docs), ignore, prefix_chars, carry)


def drop_exact_duplicates(
    docs: DataFrame, ignore: str = WHITE_SPACE, prefix_chars: int = 256
) -> DataFrame:
    """Return the rows kept by :func:`find_exact_duplicates` and rows with a null id, unchanged."""
    docs = deduplicate_by_id(docs)
    duplicate_ids_df = (
        _find_duplicate_groups(docs, ignore, prefix_chars, ())
        .filter("NOT kept")
        .select("doc_id")
    )
    return join_by_id(docs, snapshot(duplicate_ids_df), "anti")


def _find_duplicate_groups(
    docs: DataFrame, ignore: str, prefix_chars: int, carry: Sequence[str]
) -> DataFrame:
    if prefix_chars < 1:
        raise ValueError("prefix_chars must be at least 1")
    passthrough = struct(
        *(name for name in carry if name.lower() not in _REPORT_COLUMNS)
    ).alias("carried")
    texts_df = select_id_and_text(docs, passthrough).filter("doc_id IS NOT NULL")
    normalised = normalised_text(ignore)

    candidates_df = checkpoint(
        texts_df.select("doc_id", normalised.alias("plain")).selectExpr(
            "doc_id",
            "octet_length(plain) AS length",
            f"xxhash64(left(plain, {prefix_chars})) AS prefix",
        )
    )
    for key_cols in (["length"], ["length", "prefix"]):
        duplicate_keys_df = (
            candidates_df.groupBy(*key_cols)
            .count()
            .filter("count > 1")
            .select(*key_cols)
        )
        candidates_df = lookup_join(
            candidates_df, snapshot(duplicate_keys_df), key_cols, "semi"
        )

    flagged_df = add_bloom_filter_flag(
        texts_df, snapshot(candidates_df.select("doc_id")), ["doc_id"], "suspect"
    )
    hashed_df = checkpoint(
        flagged_df.select(
            "doc_id",
            when(col("suspect"), unhex(sha2(normalised, 256))).alias("digest"),
            when(col("suspect"), length("text")).alias("code_points"),
            "carried",
        )
    )
    groups_df = aggregate(
        hashed_df.filter("digest IS NOT NULL"),
        ["digest"],
        keep_id="min(struct(-code_points, doc_id)).doc_id",
        group_size="count(*)",
    )
    return lookup_join(
        hashed_df, snapshot(groups_df.filter("group_size > 1")), ["digest"], "left"
    ).selectExpr(
        "doc_id",
        "coalesce(keep_id, doc_id) AS keep_id",
        "coalesce(group_size, 1) AS group_size",
        "coalesce(keep_id = doc_id, true) AS kept",
        "carried.*",
    )
