"""Checkpointing and caching helpers that materialize a DataFrame and tolerate executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from fairtally.plans.limits import BROADCAST_BYTES, SORT_ROWS

CHECKPOINT_SETTING = "spark.checkpoint.dir"
CLEANUP_SETTING = "spark.cleaner.referenceTracking.cleanCheckpoints"

_CACHE_SETTING = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
_CACHE_SETTING_LOCK = threading.Lock()
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_CONCURRENT_ACTIONS = 8


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it gets a temporary folder, which is removed
    when the process ends.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        root = spark.conf.get(CHECKPOINT_SETTING, None)
        if not root and sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        if not root:
            root = tempfile.mkdtemp(prefix="fairtally-")
            atexit.register(shutil.rmtree, root, ignore_errors=True)
        sc.setCheckpointDir(root)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch directory path that all executors can access."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete each action's shuffle files as soon as it finishes, within this context.

    A chain of checkpoints then needs only enough disk space for its largest step. Otherwise,
    shuffle files accumulate until garbage collection runs on the driver.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def compact(frame: DataFrame, max_rows: int) -> DataFrame:
    """Coalesce a DataFrame known to be small to one partition, so grouping needs no shuffle."""
    return frame.coalesce(1) if max_rows <= SORT_ROWS.of(frame) else frame


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a large DataFrame within this context. One that is already cached stays cached."""
    if frame.is_cached:
        yield frame
        return
    try:
        yield _persist_coalesced(frame)
    finally:
        frame.unpersist()


def _persist_coalesced(frame: DataFrame) -> DataFrame:
    """Persist with partition coalescing enabled for this cache only, as many passes will scan it."""
    conf = frame.sparkSession.conf
    with _CACHE_SETTING_LOCK:
        previous_value = conf.get(_CACHE_SETTING)
        conf.set(_CACHE_SETTING, "true")
        try:
            return frame.persist()
        finally:
            conf.set(_CACHE_SETTING, previous_value)


@dataclass(frozen=True)
class Snapshot:
    """A checkpointed DataFrame and the statistics collected while it was written."""

    frame: DataFrame
    rows: int
    size_bytes: int
    columns_with_nulls: frozenset[str]
    metrics: dict[str, Any]

    @property
    def fits_broadcast(self) -> bool:
        return self.size_bytes <= BROADCAST_BYTES.of(self.frame)

    def join_side(self) -> DataFrame:
        """Return the DataFrame with a join hint: broadcast if it is small, otherwise sort-merge."""
        return (
            broadcast(self.frame) if self.fits_broadcast else self.frame.hint("merge")
        )

    def compact(self) -> DataFrame:
        """Return the DataFrame, coalesced to one partition if it is small."""
        return compact(self.frame, self.rows)


def snapshot(frame: DataFrame, **metrics: str) -> Snapshot:
    """Checkpoint the DataFrame, collecting its statistics and SQL aggregates in the same job."""
    row_size_sql = " + ".join(
        _value_size_sql(f"`{f.name}`", f.dataType) for f in frame.schema
    )
    non_null_aggs = {
        f"_filled_{i}": f"count(`{name}`)" for i, name in enumerate(frame.columns)
    }
    all_aggs = {
        "_rows": "count(*)",
        "_bytes": f"sum(16L + {row_size_sql})",
        **non_null_aggs,
        **metrics,
    }
    observed_df, observation = _attach_observation(frame, all_aggs)
    checkpointed_df = checkpoint(observed_df)
    stats = observation.get
    row_count = stats["_rows"]
    columns_with_nulls = frozenset(
        c
        for c, n in zip(frame.columns, non_null_aggs, strict=True)
        if stats[n] < row_count
    )
    return Snapshot(
        checkpointed_df,
        row_count,
        stats["_bytes"] or 0,
        columns_with_nulls,
        {m: stats[m] for m in metrics},
    )


def compute_metrics(frame: DataFrame, **metrics: str) -> dict[str, Any]:
    """Evaluate SQL aggregates in one job, without a shuffle."""
    observed_df, observation = _attach_observation(frame, metrics)
    observed_df.write.format("noop").mode("append").save()
    return observation.get


def _attach_observation(
    frame: DataFrame, metrics: dict[str, str]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    columns = (expr(f"{agg_sql} AS {name}") for name, agg_sql in metrics.items())
    return frame.observe(observation, *columns), observation


def _value_size_sql(value: str, kind: DataType) -> str:
    """Return SQL that estimates the size in bytes of a scalar, struct or numeric array."""
    if isinstance(kind, StructType):
        return " + ".join(
            ["16", *(_value_size_sql(f"{value}.`{f.name}`", f.dataType) for f in kind)]
        )
    if isinstance(kind, (StringType, BinaryType)):
        return f"8 + coalesce(octet_length({value}), 0)"
    if isinstance(kind, ArrayType):
        return f"24 + 8 * coalesce(array_size({value}), 0)"
    return "8"


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, in the caller's job group."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
