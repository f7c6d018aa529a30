"""Data quality profiles of raw input, to review before relying on a job's output."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fairtally.functions.parsing import parse_item_lines, parse_point_lines
from fairtally.functions.sql import aggregate
from fairtally.functions.vectors import group_count_aggregates


def audit_point_files(lines: DataFrame) -> DataFrame:
    """Report each file's invalid lines, dimension, group sizes and duplicate coordinates.

    Lines are aggregated by coordinates, then by dimension, then by file, so no single task has to
    process an entire large file. A file's dimension is its most frequent one; the smaller wins ties.
    """
    coordinate_counts = aggregate(
        parse_point_lines(lines), ["file_name", "features"], **group_count_aggregates()
    )
    metrics = {
        "n_points": "sum(n)",
        "n_a": "sum(n_a)",
        "n_b": "sum(n_b)",
        "n_places": "count(*)",
        "n_mixed": "count_if(n_a > 0 AND n_b > 0)",
    }
    with_dim = coordinate_counts.selectExpr("*", "array_size(features) AS dim")
    file_stats = aggregate(
        aggregate(with_dim, ["file_name", "dim"], **metrics),
        ["file_name"],
        n_lines="sum(n_points)",
        n_unparsed="sum(IF(dim IS NULL, n_points, 0))",
        main=f"""max_by(struct(dim, {", ".join(metrics)}), struct(n_points, -dim))
            FILTER (WHERE dim IS NOT NULL)""",
    )
    return file_stats.selectExpr(
        "file_name",
        "n_lines",
        "n_unparsed",
        "main.dim",
        "n_lines - n_unparsed - coalesce(main.n_points, 0) AS n_ragged",
        *(f"coalesce(main.{name}, 0) AS {name}" for name in metrics),
    )


def audit_item_lines(lines: DataFrame) -> DataFrame:
    """Count each batch's replayed duplicates, valid items and invalid lines by error type."""
    delivery_counts = aggregate(
        parse_item_lines(lines), ["batch_id", "seq", "fault"], copies="count(*)"
    )
    error_types = ("out_of_range", "empty", "malformed")
    return aggregate(
        delivery_counts,
        ["batch_id"],
        n_rows="sum(copies)",
        n_replayed="sum(copies - 1)",
        n_items="count_if(fault IS NULL)",
        **{
            f"n_{error_type}": f"count_if(fault = '{error_type}')"
            for error_type in error_types
        },
    )
