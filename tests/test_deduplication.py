"""Tests for stateful deduplication: retained rows, late and invalid rows, and key eviction."""

import os
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from fairtally.sources.store import SettingsMismatchError
from fairtally.streaming.deduplication import DeduplicationJob
from tests.datasets import START_TIME
from tests.support import (
    make_arrow_table,
    assert_rows_equal,
    parametrize_report_cases,
    collect_sorted_rows,
    read_table_rows,
)
from tests.test_streaming import lose_power

SCHEMA = "id bigint, at timestamp_ntz"


def test_evicts_keys_and_reports_late_rows_across_crash_recovery(spark, tmp_path):
    def write_input_file(file_index, ids):
        rows = [(n, None if n < 0 else START_TIME + timedelta(seconds=n)) for n in ids]
        pq.write_table(
            make_arrow_table(rows, SCHEMA), tmp_path / "in" / f"{file_index}.parquet"
        )
        os.utime(
            tmp_path / "in" / f"{file_index}.parquet", (1_700_000_000 + file_index,) * 2
        )

    def make_job(delay_seconds=10):
        reader = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1)
        stream_df = reader.parquet(f"{tmp_path}/in")
        delay = timedelta(seconds=delay_seconds)
        return DeduplicationJob(stream_df, tmp_path / "state", ["id"], "at", delay)

    (tmp_path / "in").mkdir()
    write_input_file(0, [-1, -1, *range(0, 100, 2), *range(0, 100, 4)])
    make_job().run()
    assert collect_sorted_rows(make_job().remembered()) == [
        (n,) for n in range(80, 100, 2)
    ]

    write_input_file(1, [-1, 2, 3, 3, 95, 98, 500])
    failing_job = make_job()
    failing_job.store._folder.publish_text = lose_power
    with pytest.raises(OSError, match="power cut"):
        failing_job.run()
    write_input_file(2, [3, 87, 97, 499, 500])
    make_job().run()

    expected_kept = [(n, "kept") for n in (*range(0, 100, 2), 95, 97, 499, 500)]
    assert_rows_equal(
        make_job().result().drop("at"),
        [(-1, "invalid"), (3, "late"), (87, "late"), *expected_kept],
    )
    assert collect_sorted_rows(make_job().remembered()) == [(499,), (500,)]
    with pytest.raises(SettingsMismatchError):
        make_job(delay_seconds=11)


@parametrize_report_cases(["stream_deduplicated_arrivals"])
def test_drops_only_duplicates_from_single_file_archive(case, case_dir, outcome):
    distinct_rows = {
        tuple(row.values()) for row in read_table_rows(case_dir, "item_arrivals")
    }
    assert_rows_equal(
        outcome, [(*row, "kept" if row[3] else "invalid") for row in distinct_rows]
    )
