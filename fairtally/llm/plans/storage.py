"""Staging of intermediate tables whose rows can be megabytes in size."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from fairtally.plans.staging import Snapshot, new_scratch_path, snapshot

# Small row groups and frequent size checks limit the memory used by writers and readers.
LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1000",
    "parquet.enable.dictionary": "false",
}

# Spark sizes Arrow batches by row count, so batches of large rows reach tens of megabytes.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4000000"

# Target bytes per task when reading a staged table.
_READ_BYTES = 8 << 20


@contextmanager
def short_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit the Arrow batches sent to Python to a few megabytes each."""
    previous_value = spark.conf.get(_BATCH_SETTING)
    spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    try:
        yield
    finally:
        if previous_value != _BATCH_BYTES:
            spark.conf.set(_BATCH_SETTING, previous_value)


def stage_as_parquet(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write rows as Parquet to a new directory on shared storage and read them back.

    Unlike a checkpoint, this allows column pruning, so later passes can skip the wide columns.
    """
    path = path or new_scratch_path(rows.sparkSession, "tokens")
    rows.write.options(**LARGE_ROW_PARQUET_OPTIONS).parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stored(rows: DataFrame, **metrics: str) -> Snapshot:
    """Take a :func:`snapshot` and coalesce it based on its size and the number of cores.

    Spark combines small files when reading a table, but not a checkpoint. Without coalescing,
    every later pass would launch a task per file, each writing a shuffle block per partition.
    """
    staged = snapshot(rows, **metrics)
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(2 * num_cores, math.ceil(staged.size_bytes / _READ_BYTES))
    return replace(staged, frame=staged.frame.coalesce(num_partitions))
