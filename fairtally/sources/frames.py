"""Convert arbitrary DataFrames to the point and arrival schemas that the operators expect."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col

from fairtally.functions.vectors import is_valid_point


def to_points(
    df: DataFrame,
    id_column: str,
    features: str | Sequence[str],
    label_column: str,
    dimension: int | None = None,
) -> DataFrame:
    """Take the rows with finite coordinates as points.

    ``features`` names one column per coordinate, or one array column of the given ``dimension``.
    """
    if isinstance(features, str):
        if dimension is None:
            raise ValueError("an array column needs its dimension")
        vector = col(features)
    else:
        vector = array(*features)
        dimension = len(features)
    return df.select(
        col(id_column).cast("bigint").alias("id"),
        vector.cast("array<double>").alias("features"),
        col(label_column).alias("grp"),
    ).filter(is_valid_point("features", dimension))


def to_arrivals(
    df: DataFrame, seq_column: str, item_column: str, batch_column: str | None = None
) -> DataFrame:
    """Convert a DataFrame to the arrival schema.

    Without a batch column, each arrival is its own batch, so the operators behave like the per-item
    algorithms: they stop after exactly n items and count each item from when it is first sampled.
    """
    column_mapping = {
        "seq": seq_column,
        "batch_id": batch_column or seq_column,
        "item": item_column,
    }
    return df.select(
        *(
            col(source).cast("bigint").alias(target)
            for target, source in column_mapping.items()
        )
    )
