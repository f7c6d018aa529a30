"""Parquet state store with atomic, exactly-once commits across multiple tables.

Plain Parquet has no atomic update, so every write goes to a new part directory. A small commit
file lists the parts of each table, along with the job's settings and progress::

    <root>/commits/0000000007.json
    <root>/<table>/<part>/*.parquet

Readers use the latest commit and never see a partial change. Upserts are merge-on-read: each
writes only its own rows, and rows with the same key are merged at read time until enough parts
accumulate to be compacted. The cost of a micro-batch therefore scales with its own size rather
than the table size. A store supports only one writer at a time.
"""

from __future__ import annotations

import json
import math
import uuid
from collections import deque
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fairtally.functions.sql import aggregate, empty_table
from fairtally.sources.files import StorageDirectory

# Compaction threshold: this many parts of one generation are merged into one part of the next.
_PARTS_PER_GENERATION = 8

# Number of commits to retain, which bounds how far a reader may lag behind the writer.
_COMMITS_KEPT = 20

# Rows per Parquet page in indexed tables. A lookup reads one page per value and part.
_INDEXED_PAGE_ROWS = 1024


class SettingsMismatchError(ValueError):
    """Raised when the stored settings differ from the requested settings."""


@dataclass(frozen=True)
class Table:
    """Definition of a stored table.

    For a table with a ``key``, ``combine`` maps each non-key column to the aggregate function
    used to merge rows. If ``index`` is set, parts are sorted by that column and written with
    small pages, so Parquet can skip pages that cannot contain a requested value.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    combine: Mapping[str, str] = field(default_factory=dict)
    index: str | None = None


class StateStore:
    """The tables, settings and progress of one job, as of its latest commit."""

    def __init__(self, spark: SparkSession, root: str, settings: Mapping | None = None):
        """Open a store. If ``settings`` are given, they must match those of an existing store."""
        self._spark = spark
        self._folder = StorageDirectory(spark, root)
        self._in_transaction = False
        self._own_parts: set[str] = set()
        self._own_commits: deque[tuple[str, set[str]]] = deque()
        requested = json.loads(json.dumps(settings or {}))
        self._state = {"number": 0, "settings": requested, "progress": {}, "parts": {}}
        if commits := self._folder.names("commits"):
            self._state = json.loads(self._folder.read_text(f"commits/{commits[-1]}"))
        if settings is not None and self.settings != requested:
            raise SettingsMismatchError(
                f"{root} was made with {self.settings}, not with {requested}"
            )

    @property
    def root(self) -> str:
        return self._folder.path

    @property
    def settings(self) -> dict:
        return self._state["settings"]

    @property
    def progress(self) -> dict:
        """JSON-serializable job metadata, committed atomically with the tables."""
        return self._state["progress"]

    def part_count(self, table: Table) -> int:
        """Return the current number of parts in the table."""
        return len(self._parts(table))

    def read(self, table: Table) -> DataFrame:
        """Return the table's rows, merged to one row per key for a keyed table."""
        return self._combined(table, self._parts(table))

    def read_parts(self, table: Table) -> DataFrame:
        """Return the unmerged rows, in which a key appears once per part that updated it."""
        return self._scan(table, self._parts(table))

    def leftovers(self, *tables: Table) -> list[str]:
        """List expired commits and the parts of ``tables`` that no recent commit references.

        A store instance deletes only files it wrote itself, so earlier or crashed runs can leave
        orphaned files. A retention job may delete the returned paths while no job is writing.
        """
        commits = [f"commits/{name}" for name in self._folder.names("commits")]
        recent_states = [
            json.loads(self._folder.read_text(name))
            for name in commits[-_COMMITS_KEPT:]
        ]
        referenced = {
            part["folder"]
            for state in recent_states
            for table_parts in state["parts"].values()
            for part in table_parts
        }
        parts = [
            f"{table.name}/{name}"
            for table in tables
            for name in self._folder.names(table.name)
        ]
        orphaned = [
            *commits[:-_COMMITS_KEPT],
            *(part for part in parts if part not in referenced),
        ]
        return [f"{self.root}/{name}" for name in orphaned]

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit the block's changes atomically. Reads in the block see its uncommitted writes."""
        committed_state = self._state
        self._state, self._in_transaction = deepcopy(committed_state), True
        try:
            yield
            self._state["number"] += 1
            commit_path = f"commits/{self._state['number']:010d}.json"
            self._folder.publish_text(commit_path, json.dumps(self._state))
        except BaseException:
            self._state = committed_state
            raise
        finally:
            self._in_transaction = False
        self._expire(commit_path)

    def add(
        self, table: Table, rows: DataFrame, expires: int | None = None
    ) -> DataFrame:
        """Append rows, or upsert one row per key into a keyed table, and return the written rows.

        ``expires`` is the time, on a caller-defined clock, from which the rows can be evicted.
        """
        part = self._write(table, rows, generation=0, expires=expires)
        parts = [*self._parts(table), part]
        while len(parts) >= _PARTS_PER_GENERATION:
            older_parts = parts[:-_PARTS_PER_GENERATION]
            newest_parts = parts[-_PARTS_PER_GENERATION:]
            generation = newest_parts[-1]["generation"]
            if newest_parts[0]["generation"] != generation:
                break
            max_expiry = max(newest_parts, key=_get_expiry).get("expires")
            compacted = self._write(
                table, self._combined(table, newest_parts), generation + 1, max_expiry
            )
            parts = [*older_parts, compacted]
        self._state["parts"][table.name] = parts
        return self._scan(table, [part])

    def evict(self, table: Table, now: int) -> None:
        """Drop parts whose rows have all expired. This is a metadata-only operation."""
        self._require_transaction(table)
        unexpired = [part for part in self._parts(table) if _get_expiry(part) > now]
        self._state["parts"][table.name] = unexpired

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return the written rows."""
        self._state["parts"][table.name] = [self._write(table, rows, generation=0)]
        return self.read(table)

    def _parts(self, table: Table) -> list[dict]:
        return self._state["parts"].get(table.name, [])

    def _scan(self, table: Table, parts: list[dict]) -> DataFrame:
        if not parts:
            return empty_table(self._spark, table.schema)
        paths = [f"{self.root}/{part['folder']}" for part in parts]
        return self._spark.read.schema(table.schema).parquet(*paths)

    def _combined(self, table: Table, parts: list[dict]) -> DataFrame:
        rows = self._scan(table, parts)
        if not table.key or len(parts) < 2:
            return rows
        if not table.combine:
            return rows.distinct()
        merge_exprs = {
            column: f"{function}({column})"
            for column, function in table.combine.items()
        }
        return aggregate(rows, table.key, **merge_exprs)

    def _require_transaction(self, table: Table) -> None:
        if not self._in_transaction:
            raise RuntimeError(
                f"table {table.name} can be changed only within a transaction"
            )

    def _write(
        self, table: Table, rows: DataFrame, generation: int, expires: int | None = None
    ) -> dict:
        self._require_transaction(table)
        folder = f"{table.name}/{uuid.uuid4().hex}"
        options = {}
        self._own_parts.add(folder)
        rows = rows.to(StructType.fromDDL(table.schema))
        if table.index:
            rows = rows.orderBy(table.index)
            options[f"parquet.enable.dictionary#{table.index}"] = "false"
            options["parquet.page.row.count.limit"] = str(_INDEXED_PAGE_ROWS)
        rows.write.options(**options).parquet(f"{self.root}/{folder}")
        return {"folder": folder, "generation": generation, "expires": expires}

    def _expire(self, commit_path: str) -> None:
        """Delete this instance's expired commits and parts that no recent commit references.

        Files written by earlier runs are not deleted.
        """
        referenced = {
            part["folder"] for parts in self._state["parts"].values() for part in parts
        }
        self._own_commits.append((commit_path, self._own_parts - referenced))
        self._own_parts &= referenced
        if len(self._own_commits) > _COMMITS_KEPT:
            old_commit, superseded = self._own_commits.popleft()
            for name in (old_commit, *superseded):
                self._folder.remove(name)


def _get_expiry(part: dict) -> float:
    return math.inf if part.get("expires") is None else part["expires"]
