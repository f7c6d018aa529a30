"""Size thresholds at which operators switch from a single-step plan to a partitioned one.

Limits only affect plan selection, so changing one never changes a result.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


class Limit(NamedTuple):
    """A positive integer threshold that can be overridden in the session config."""

    setting: str
    default: int

    def of(self, df_or_spark: DataFrame | SparkSession) -> int:
        """Return the effective limit for a session, or for a DataFrame's session."""
        spark = (
            df_or_spark.sparkSession
            if isinstance(df_or_spark, DataFrame)
            else df_or_spark
        )
        value = int(spark.conf.get(self.setting, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.setting} must be at least 1, not {value}")
        return value


# Maximum size, in bytes, of a broadcast table.
BROADCAST_BYTES = Limit("spark.fairtally.broadcastBytes", 32 << 20)

# Maximum number of 8-byte values that a Python worker holds for one group of points.
TASK_VALUES = Limit("spark.fairtally.taskValues", 1 << 23)

# Maximum number of rows sorted in one task, whether for a single key or an entire small input.
SORT_ROWS = Limit("spark.fairtally.sortRows", 1 << 18)

# Approximate maximum batch size per commit: rows for an archive, bytes for a directory of files.
DELIVERY_ROWS = Limit("spark.fairtally.deliveryRows", 1 << 26)
DELIVERY_BYTES = Limit("spark.fairtally.deliveryBytes", 1 << 30)
