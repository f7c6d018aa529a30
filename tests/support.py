"""Helpers for building inputs and comparing results."""

from __future__ import annotations

import math
from contextlib import contextmanager
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fairtally.plans.limits import BROADCAST_BYTES, SORT_ROWS, TASK_VALUES
from fairtally.sources.tables import SCHEMAS

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1
POINTS_SCHEMA = "id bigint, features array<double>, grp string"
ARRIVALS_SCHEMA = "seq bigint, batch_id bigint, item bigint"
LOW_LIMITS_CONF = {
    BROADCAST_BYTES.setting: 1,
    TASK_VALUES.setting: 200,
    SORT_ROWS.setting: 16,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 100,
}

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
    "array<float>": pa.list_(pa.float32()),
}


class ReportCase(NamedTuple):
    """A test case specifying a report, a dataset and a plan variant (default or split)."""

    report: str
    data: str
    plan: str = "one_step"


def parametrize_report_cases(names, centerless=(), split=()):
    """Parametrize a test that uses the ``case_dir`` and ``outcome`` fixtures over report cases."""
    cases = [ReportCase(name, "awkward", "split") for name in split]
    cases += [
        ReportCase(name, dataset)
        for name in names
        for dataset in ("sample", "awkward", "barren")
    ]
    cases += [ReportCase(name, "centerless") for name in centerless]
    return pytest.mark.parametrize("case", cases, ids="-".join)


def make_arrow_table(rows, schema: str) -> pa.Table:
    fields = [
        (name, _ARROW_TYPES[type_name])
        for name, type_name in map(str.split, schema.split(","))
    ]
    rows = list(rows)
    return pa.table(
        {n: pa.array([r[i] for r in rows], t) for i, (n, t) in enumerate(fields)}
    )


def frame(spark, rows, schema: str):
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_arrivals_df(spark, *batches):
    """Build an arrivals DataFrame from one list of items per batch."""
    rows = [
        (batch_id, item) for batch_id, batch in enumerate(batches) for item in batch
    ]
    return frame(spark, [(seq, *row) for seq, row in enumerate(rows)], ARRIVALS_SCHEMA)


def watched(df):
    """Return an instrumented DataFrame and an accumulator counting the rows read from it."""
    rows_scanned = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_scanned


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_duckdb_query(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        cursor = conn.execute(query)
        return [column[0] for column in cursor.description], cursor.fetchall()


def collect_sorted_rows(df) -> list[tuple]:
    """Collect rows as tuples, sorted so that the order does not depend on the query plan."""
    return _sort_rows(df.collect())


def assert_rows_equal(df, expected) -> None:
    """Assert that rows match in any order, tolerating floating-point summation error."""
    actual = collect_sorted_rows(df)
    expected = _sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert all(
            _values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), (actual_row, expected_row)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12)
    return actual == expected


def _sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])


@contextmanager
def settings(spark, values: dict):
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)
