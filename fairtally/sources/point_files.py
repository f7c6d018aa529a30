"""Read headerless point files and validate the dimension of each line."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fairtally.functions.sql import aggregate
from fairtally.plans.joins import lookup_join
from fairtally.plans.staging import snapshot
from fairtally.sources.lines import read_numbered_lines
from fairtally.sources.tables import SCHEMAS


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(line_id, file_name, line)`` from text files or a ``.parquet`` table of lines."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(SCHEMAS["point_lines"]).parquet(path)
    return read_text_lines(spark, path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or directory, numbering the lines from 0 in file name order.

    The IDs do not depend on how Spark splits the files.
    """
    lines, _ = read_numbered_lines(spark, path)
    return lines.withColumnRenamed("number", "line_id")


def flag_dimension_mismatches(
    parsed: DataFrame, by: Sequence[str] = (), dimension: int | None = None
) -> DataFrame:
    """Set ``fault`` on otherwise valid lines that do not have the expected dimension.

    If ``dimension`` is omitted, the most frequent dimension in each ``by`` group is used, with
    ties going to the smaller one.
    """
    if dimension is None:
        dimensions = parsed.filter("fault IS NULL").selectExpr(
            *by, "array_size(features) AS dim"
        )
        counts = aggregate(dimensions, [*by, "dim"], n="count(*)")
        most_frequent = snapshot(
            aggregate(counts, by, _dimension="max_by(dim, struct(n, -dim))")
        )
        with_expected_dim = lookup_join(parsed, most_frequent, by, "left")
    else:
        with_expected_dim = parsed.selectExpr("*", f"{int(dimension)} AS _dimension")
    fault_expr = "coalesce(fault, IF(array_size(features) = _dimension, NULL, 'wrong_dimension'))"
    return with_expected_dim.withColumn("fault", expr(fault_expr)).drop("_dimension")
