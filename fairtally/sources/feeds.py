"""Structured Streaming feeds for incremental jobs.

A feed dispatches its input to one or more jobs in deliveries of bounded size, and stops once all
jobs have finished.
"""

from __future__ import annotations

import logging
import re
import threading
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from typing import Protocol

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fairtally.plans.limits import DELIVERY_BYTES
from fairtally.plans.ranking import with_range
from fairtally.plans.staging import CLEANUP_SETTING, new_scratch_path
from fairtally.sources.deliveries import Delivery, split_into_loads
from fairtally.sources.files import UNLIMITED_FILE_AGE_OPTIONS, StorageDirectory
from fairtally.sources.lines import read_numbered_lines, number_lines_by_partition
from fairtally.sources.store import StateStore

log = logging.getLogger(__name__)

SOCKET_INTERVAL = "100 milliseconds"
_POLL_SECONDS = 0.1
_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class Consumer(Protocol):
    """The interface a job must implement to consume a feed."""

    @property
    def state_dir(self) -> str: ...

    @property
    def last_batch(self) -> int | None: ...

    @property
    def finished(self) -> bool: ...

    def highest_key(self) -> int | None: ...

    def absorb(self, delivery: Delivery) -> None: ...


class Feed(Protocol):
    """A stream that can be sent to jobs."""

    def send_to(self, *jobs: Consumer) -> None: ...


@dataclass(frozen=True)
class LiveFeed:
    """A feed over any streaming DataFrame, whose source options limit the micro-batch size.

    With an ``interval``, the feed runs until the jobs finish or ``timeout`` seconds pass; without
    one, it stops after processing the available input. Rows without a ``batch_id`` are assigned
    one per micro-batch, and those that also lack a ``seq`` are numbered in input order. A
    non-replayable source, such as a socket, is not ``resumable``: a restarted job keeps its state
    and continues with newly arriving data.
    """

    rows: DataFrame
    interval: str | None = None
    timeout: float | None = None
    resumable: bool = True

    def send_to(self, *jobs: Consumer) -> None:
        """Run the stream, checkpointing in the first job's state directory if resumable."""
        if _all_finished(jobs):
            return
        spark = self.rows.sparkSession
        base_dir = (
            jobs[0].state_dir if self.resumable else new_scratch_path(spark, "feed")
        )
        tracker = _OffsetTracker(StateStore(spark, f"{base_dir}/numbering"), jobs)

        def process_batch(rows: DataFrame, epoch: int) -> None:
            if "batch_id" in rows.columns:
                _dispatch_micro_batch(Delivery.of(rows), jobs)
            else:
                self._deliver_bare(rows, epoch, tracker)

        is_finished = partial(_all_finished, jobs)
        follow(
            self.rows,
            process_batch,
            f"{base_dir}/stream",
            self.interval,
            self.timeout,
            is_finished,
        )

    def _deliver_bare(
        self, rows: DataFrame, epoch: int, tracker: _OffsetTracker
    ) -> None:
        if not tracker.done(epoch):
            tracker.offer(
                *number_lines_by_partition(rows), epoch, parts=1, per_row=False
            )


@dataclass(frozen=True)
class TextFolderFeed(LiveFeed):
    """A feed that streams text file paths and delivers their lines; see :func:`read_text_lines`."""

    files_per_batch: int | None = None

    def _deliver_bare(
        self, rows: DataFrame, epoch: int, tracker: _OffsetTracker
    ) -> None:
        # Deduplicate: Spark lists a micro-batch's files repeatedly if a name has a glob character.
        pending_files = sorted(set(rows.collect()))[tracker.done(epoch) :]
        max_bytes = DELIVERY_BYTES.of(rows)
        per_row = self.files_per_batch is None
        paths, total_bytes = [], 0
        for count, (path, file_size) in enumerate(pending_files, 1):
            paths.append(re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", path))
            total_bytes += file_size
            is_full = (
                total_bytes >= max_bytes
                if per_row
                else len(paths) == self.files_per_batch
            )
            if is_full or count == len(pending_files):
                lines_and_count = read_numbered_lines(self.rows.sparkSession, paths)
                tracker.offer(*lines_and_count, epoch, len(paths), per_row)
                if _all_finished(tracker.jobs):
                    return
                paths, total_bytes = [], 0


@dataclass(frozen=True)
class ReplayFeed:
    """A feed that replays an unordered archive as whole batches in ascending ``batch_id`` order.

    ``deliveries`` is the minimum number of deliveries; see :func:`split_into_loads`. Regardless of
    that number, one scan computes the batch sizes and another stages the unprocessed batches in
    full-sized files. Each delivery is published to a file stream between micro-batches, so it is
    never read partially. A replay resumes from the jobs' last commits.
    """

    archive: DataFrame
    deliveries: int = 4
    growing: bool = False

    def send_to(self, *jobs: Consumer) -> None:
        """Run the stream until the archive is exhausted or the jobs finish."""
        pending_df = self.archive
        last_batches = [job.last_batch for job in jobs if not job.finished]
        if not last_batches:
            return
        if None not in last_batches:
            # Committed batches may have gained rows since the last run; jobs deduplicate by key.
            _dispatch_micro_batch(
                Delivery.of(pending_df.filter(f"batch_id <= {min(last_batches)}")), jobs
            )
            pending_df = pending_df.filter(f"batch_id > {min(last_batches)}")
        loads = split_into_loads(pending_df, self.deliveries, self.growing)
        if not loads:
            return
        staging_dir = StorageDirectory(
            pending_df.sparkSession, new_scratch_path(pending_df.sparkSession, "replay")
        )
        try:
            bucketed_df = with_range(
                pending_df, "batch_id", [load.last_batch for load in loads], "load"
            )
            bucketed_df = bucketed_df.hint("rebalance", "load")
            bucketed_df.write.parquet(f"{staging_dir.path}/waiting", partitionBy="load")
            self._release_in_turn(staging_dir, loads, jobs)
        finally:
            staging_dir.remove("")

    def _release_in_turn(
        self,
        folder: StorageDirectory,
        loads: Sequence[Delivery],
        jobs: Sequence[Consumer],
    ) -> None:
        def publish_load(index: int) -> None:
            if index < len(loads) and not _all_finished(jobs):
                folder.move(f"waiting/load={index}", f"released/{index}")

        def process_batch(rows: DataFrame, epoch: int) -> None:
            _dispatch_micro_batch(replace(loads[epoch], rows=rows), jobs)
            publish_load(epoch + 1)

        folder.make("released")
        publish_load(0)
        reader = self.archive.sparkSession.readStream.schema(self.archive.schema)
        stream = reader.option("recursiveFileLookup", True).parquet(
            f"{folder.path}/released"
        )
        with _running(
            stream.writeStream, process_batch, f"{folder.path}/stream"
        ) as query:
            query.processAllAvailable()


def follow(
    rows: DataFrame,
    deliver: Callable[[DataFrame, int], None],
    position: str,
    interval: str | None = None,
    timeout: float | None = None,
    is_finished: Callable[[], bool] = lambda: False,
) -> None:
    """Call ``deliver`` on each micro-batch until the stream ends, times out or ``is_finished``."""
    if interval and rows.sparkSession.conf.get(CLEANUP_SETTING, "false") != "true":
        log.warning(
            "set %s, or checkpoints will pile up while the feed runs", CLEANUP_SETTING
        )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    deadline = None if timeout is None else time.monotonic() + timeout
    with _running(rows.writeStream.trigger(**trigger), deliver, position) as query:
        while not query.awaitTermination(_POLL_SECONDS):
            if is_finished() or (deadline and time.monotonic() > deadline):
                break


def read_socket_lines(
    spark: SparkSession, host: str, port: int, timeout: float | None = None
) -> LiveFeed:
    """Stream text lines from a TCP socket in 100 ms micro-batches."""
    lines = spark.readStream.format("socket").options(host=host, port=port).load()
    return LiveFeed(lines.toDF("line"), SOCKET_INTERVAL, timeout, resumable=False)


def read_text_lines(
    spark: SparkSession,
    folder: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
    timeout: float | None = None,
) -> TextFolderFeed:
    """Stream new text files from a directory, ordering files discovered together by name.

    Each line gets the next ``seq`` and is its own batch, so results depend on line order and not
    on file, split or delivery boundaries. A delivery accumulates whole files until it reaches the
    byte limit. If ``files_per_batch`` is set, that many files form one batch and one delivery
    instead.
    """
    if files_per_batch is not None and files_per_batch < 1:
        raise ValueError(f"a batch needs at least one file, not {files_per_batch}")
    files = spark.readStream.load(
        str(folder), "binaryFile", _FILE_LISTING_SCHEMA, **UNLIMITED_FILE_AGE_OPTIONS
    )
    return TextFolderFeed(
        files.select("path", "length"), interval, timeout, True, files_per_batch
    )


class _OffsetTracker:
    """Track the next ``seq`` and ``batch_id`` and delivery progress of a stream without batch IDs.

    A delivery is marked open before the jobs commit it and closed afterwards. One left open by a
    crash is retried with the same offsets, so the jobs can deduplicate it. Otherwise, numbering
    continues from the last offsets the jobs processed.
    """

    def __init__(self, store: StateStore, jobs: Sequence[Consumer]):
        self._store, self.jobs = store, jobs

    def done(self, epoch: int) -> int:
        """Return how many parts of a micro-batch have been delivered."""
        progress = self._store.progress
        return progress["parts"] if progress.get("epoch") == epoch else 0

    def offer(
        self, lines: DataFrame, count: int, epoch: int, parts: int, per_row: bool
    ) -> None:
        """Deliver the next parts of a micro-batch; ``lines`` needs a zero-based ``number`` column."""
        progress = self._store.progress
        next_batch = _next_offset([job.last_batch for job in self.jobs])
        if not progress.get("open"):
            in_sync = progress.get("batch") == next_batch
            seq = (
                progress["seq"]
                if in_sync
                else _next_offset([j.highest_key() for j in self.jobs])
            )
            self._commit(open=True, seq=seq, batch=next_batch)
        seq = self._store.progress["seq"]
        first_batch = self._store.progress["batch"]
        last_batch = first_batch + (count if per_row else min(count, 1)) - 1
        if count:
            columns = [f"{first_batch}L + {'number' if per_row else 0} AS batch_id"]
            if "seq" in lines.columns:
                # A row with its own seq may be a duplicate of a row in any earlier batch.
                first_batch = -(2**63)
            else:
                columns.append(f"{seq}L + number AS seq")
            rows = lines.selectExpr("*", *columns).drop("number")
            _dispatch_micro_batch(
                Delivery(rows, first_batch, last_batch, count, per_row), self.jobs
            )
        parts += self.done(epoch)
        self._commit(
            open=False, seq=seq + count, batch=last_batch + 1, epoch=epoch, parts=parts
        )

    def _commit(self, **progress: int) -> None:
        with self._store.transaction():
            self._store.progress.update(progress)


def _next_offset(offsets: Sequence[int | None]) -> int:
    return max((offset for offset in offsets if offset is not None), default=-1) + 1


def _all_finished(jobs: Sequence[Consumer]) -> bool:
    return all(job.finished for job in jobs)


def _dispatch_micro_batch(delivery: Delivery | None, jobs: Sequence[Consumer]) -> None:
    if delivery:
        for job in jobs:
            job.absorb(delivery)


@contextmanager
def _running(
    writer: DataStreamWriter, deliver: Callable[[DataFrame, int], None], position: str
) -> Iterator[StreamingQuery]:
    """Run a streaming query within a ``with`` block, re-raising a job's original exception.

    On exit, an in-flight delivery is allowed to complete. Any later one fails rather than being
    skipped, so the stream retries it after a restart.
    """
    errors: list[Exception] = []
    delivery_lock = threading.Lock()
    stop_event = threading.Event()

    def process_batch(rows: DataFrame, epoch: int) -> None:
        with delivery_lock:
            if stop_event.is_set():
                raise InterruptedError("the feed is stopping")
            try:
                deliver(rows, epoch)
            except Exception as error:
                errors.append(error)
                raise

    query = (
        writer.foreachBatch(process_batch)
        .option("checkpointLocation", position)
        .start()
    )
    try:
        yield query
    except StreamingQueryException:
        if not errors:
            raise
    finally:
        stop_event.set()
        with delivery_lock:
            errors_before_stop = list(errors)
        query.stop()
    if errors_before_stop:
        raise errors_before_stop[0]
