"""Helpers for building DataFrames from SQL expressions."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr


def aggregate(rows: DataFrame, by: Sequence[str], /, **columns: str) -> DataFrame:
    """Group by the ``by`` columns and compute each SQL aggregate, aliased to its keyword."""
    return rows.groupBy(*by).agg(
        *(expr(f"{sql} AS `{name}`") for name, sql in columns.items())
    )


def double(value: float) -> str:
    """Format a finite number as a SQL double literal; a bare 0.07 would parse as a decimal."""
    return f"{float(value)!r}D"


def create_parameter_df(
    spark: SparkSession, schema: str, /, **columns: Sequence
) -> DataFrame:
    """Create a DataFrame from lists of parameter values, one list per schema column."""
    return spark.createDataFrame(
        pa.table({k: list(v) for k, v in columns.items()}), schema
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer knows to be empty."""
    return spark.sql(f"SELECT inline(CAST(array() AS ARRAY<STRUCT<{schema}>>)) LIMIT 0")
