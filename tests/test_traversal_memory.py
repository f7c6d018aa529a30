"""Traversals keep only a small chunk of a partition in Python worker memory, regardless of partition size."""

import pytest

from fairtally.jobs.center_models import publish_fair_means
from fairtally.operators import traversal
from fairtally.operators.sites import extend_depots

LAST_ID = 599_999


@pytest.fixture
def line(spark):
    """Return about 20 MB of collinear points in a single partition."""
    ids_df = spark.range(LAST_ID + 1, numPartitions=1)
    return ids_df.selectExpr("id", "array(double(id), 0D) AS features", "'A' AS grp")


@pytest.fixture(autouse=True)
def small_chunks_only(monkeypatch):
    original_challengers = traversal.challengers

    def challengers_with_size_check(chunk, *args):
        if chunk.nbytes > 10 << 20:
            raise MemoryError(f"a worker holds {chunk.nbytes} bytes of points")
        return original_challengers(chunk, *args)

    monkeypatch.setattr(traversal, "challengers", challengers_with_size_check)


def test_fair_means_processes_large_partition_in_small_chunks(line, tmp_path):
    assignments_df = publish_fair_means(line, str(tmp_path), {"A": 2}, rounds=1)
    cluster_sizes = assignments_df.groupBy("center_rank").count().collect()
    assert sorted(cluster_sizes) == [(1, 300_000), (2, 300_000)]


def test_extend_depots_processes_large_partition_in_small_chunks(spark, line):
    depots_df = spark.sql("SELECT 1L AS depot_id, array(0D, 0D) AS features")
    sites_df = extend_depots(line, depots_df, {"A": 2}).select(
        "center_rank", "id", "dist", "radius"
    )
    assert sorted(sites_df.collect()) == [
        (1, LAST_ID, LAST_ID, 299_999),
        (2, 299_999, 299_999, 150_000),
    ]


def test_traversal_processes_large_partition_in_small_chunks(line):
    centers_df = traversal.fair_fft(line, {"A": 3}).select("center_rank", "id", "dist")
    assert sorted(centers_df.collect()) == [
        (1, 0, None),
        (2, LAST_ID, LAST_ID),
        (3, 299_999, 299_999),
    ]
