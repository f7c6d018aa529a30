"""Assign sequential line numbers that do not depend on how Spark splits the input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fairtally.functions.sql import aggregate
from fairtally.plans.joins import lookup_join
from fairtally.plans.limits import SORT_ROWS
from fairtally.plans.running import with_running_totals
from fairtally.plans.staging import snapshot


def read_numbered_lines(
    spark: SparkSession, paths: str | list[str]
) -> tuple[DataFrame, int]:
    """Return ``(number, file_name, line)`` rows and the total line count.

    Lines are numbered from 0 in file name order.
    """
    lines = spark.read.text(paths, recursiveFileLookup=True).selectExpr(
        "url_decode(replace(_metadata.file_path, '+', '%2B')) AS file_name",
        "_metadata.file_block_start AS split",
        "value AS line",
    )
    numbered, count = _assign_line_numbers(lines, ["file_name", "split"])
    return numbered.select("number", "file_name", "line"), count


def number_lines_by_partition(lines: DataFrame) -> tuple[DataFrame, int]:
    """Return the lines with a zero-based ``number`` in partition order, and the line count."""
    numbered, count = _assign_line_numbers(
        lines.selectExpr("*", "spark_partition_id() AS split"), ["split"]
    )
    return numbered.drop("split"), count


def _assign_line_numbers(
    lines: DataFrame, split_cols: Sequence[str]
) -> tuple[DataFrame, int]:
    """Number lines that are already ordered within each split.

    Large inputs avoid a global sort: only one summary row per split is sorted to compute offsets.
    """
    staged = snapshot(
        lines.selectExpr("*", "monotonically_increasing_id() AS position")
    )
    if staged.rows <= SORT_ROWS.of(lines):
        number_expr = f"row_number() OVER (ORDER BY {', '.join(split_cols)}, position) - 1L AS number"
        return staged.compact().selectExpr(number_expr, *lines.columns), staged.rows
    split_sizes = aggregate(
        staged.frame, split_cols, first="min(position)", size="count(*)"
    )
    ordered_splits = split_sizes.orderBy(*split_cols).selectExpr(
        "*", "monotonically_increasing_id() AS place"
    )
    cumulative_sizes = with_running_totals(
        ordered_splits, "place", lines_so_far=("sum", "size")
    )
    offsets = snapshot(
        cumulative_sizes.selectExpr(*split_cols, "lines_so_far - size - first AS shift")
    )
    with_offsets = lookup_join(staged.frame, offsets, split_cols)
    return (
        with_offsets.selectExpr("position + shift AS number", *lines.columns),
        staged.rows,
    )
