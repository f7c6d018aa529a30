"""Test that the cost of a micro-batch does not grow with the source archive or stored history."""

from fairtally.plans.joins import filter_new_rows
from fairtally.plans.limits import DELIVERY_ROWS
from fairtally.plans.staging import snapshot
from fairtally.queries.pickups import pickup_daily_centers
from fairtally.sources import tables
from fairtally.sources.deliveries import Delivery, split_into_loads
from fairtally.sources.feeds import ReplayFeed
from fairtally.sources.store import StateStore, Table
from fairtally.streaming.centers import DailyCentersJob
from fairtally.streaming.counters import NewItemsJob
from tests.support import collect_sorted_rows, settings


def test_daily_centers_scans_source_twice_regardless_of_load_count(
    spark, sample_dir, monkeypatch
):
    pickups_df = tables.read(spark, sample_dir, "pickups")
    load_sizes = []
    rows_scanned = spark.sparkContext.accumulator(0)
    total_rows = pickups_df.count()

    def count_scanned_rows(batches):
        for batch in batches:
            rows_scanned.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(
        tables,
        "read",
        lambda *_: pickups_df.mapInArrow(count_scanned_rows, pickups_df.schema),
    )
    monkeypatch.setattr(
        DailyCentersJob, "absorb", lambda _, load: load_sizes.append(load.rows.count())
    )
    for num_loads in (3, 12):
        rows_scanned.value, load_sizes[:] = 0, []
        with settings(spark, {DELIVERY_ROWS.setting: -(-total_rows // num_loads)}):
            pickup_daily_centers(spark, sample_dir)
        assert (len(load_sizes), sum(load_sizes), rows_scanned.value) == (
            num_loads,
            total_rows,
            2 * total_rows,
        )


def test_replay_writes_one_file_per_small_load_with_many_partitions(spark, tmp_path):
    job, files = NewItemsJob(spark, tmp_path), []
    job.absorb = lambda load: files.append(
        set(collect_sorted_rows(load.rows.selectExpr("input_file_name()")))
    )
    ReplayFeed(
        spark.range(0, 4000, 1, 20).selectExpr("id AS seq", "id % 8 AS batch_id")
    ).send_to(job)
    assert list(map(len, files)) == [1] * 4 and len(set.union(*files)) == 4


def test_growing_loads_scale_with_history_size(spark):
    with settings(spark, {DELIVERY_ROWS.setting: 100}):
        loads = split_into_loads(spark.range(100_000).toDF("batch_id"), growing=True)
    assert sum(load.size for load in loads) == 100_000
    assert sum(load.first_batch for load in loads) < 10 * 100_000


def test_small_micro_batch_reads_small_fraction_of_history(spark, tmp_path):
    job = NewItemsJob(spark, tmp_path)
    columns = (
        "id AS seq",
        "id DIV 1000000 AS batch_id",
        "1L AS port",
        "xxhash64(id) AS item",
    )
    job.absorb(Delivery.of(spark.range(1_000_000).selectExpr(*columns)))
    incoming = snapshot(spark.range(999_980, 1_000_003).selectExpr(*columns))

    def get_bytes_read():
        statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(fs_stats.getBytesRead() for fs_stats in statistics)

    with settings(spark, {"parquet.hadoop.vectored.io.enabled": "false"}):
        bytes_before = get_bytes_read()
        new_rows = collect_sorted_rows(
            filter_new_rows(incoming, job.result(), ["item"]).select("seq")
        )
        bytes_after_lookup = get_bytes_read()
        job.result().selectExpr("bit_xor(item)").collect()
    assert new_rows == [(1_000_000,), (1_000_001,), (1_000_002,)]
    # Each item lookup costs about one read buffer, regardless of history size.
    assert (
        bytes_after_lookup - bytes_before
        < incoming.rows * 80_000
        < (get_bytes_read() - bytes_after_lookup) / 4
    )


def test_expired_parts_are_evicted_and_compacted_parts_use_latest_expiry(
    spark, tmp_path
):
    store = StateStore(spark, tmp_path)
    table = Table("numbers", "id bigint")
    with store.transaction():
        for number in range(10):
            store.add(table, spark.range(number, number + 1), expires=number)
        store.add(table, spark.range(100, 101))
        for now, remaining in (6, [*range(10), 100]), (8, [9, 100]), (10**30, [100]):
            store.evict(table, now)
            assert [
                number for (number,) in collect_sorted_rows(store.read(table))
            ] == remaining
