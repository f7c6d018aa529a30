import pytest

from fairtally.sources import store as store_module
from fairtally.sources.store import SettingsMismatchError, StateStore, Table
from tests.support import frame, collect_sorted_rows

TOTALS = Table("totals", "key int, amount bigint", ("key",), {"amount": "sum"})
EVENTS = Table("events", "key int, amount bigint")


@pytest.fixture
def commit(spark):
    def commit_rows(store, write_fn, table, *rows):
        with store.transaction():
            write_fn(store, table, frame(spark, rows, table.schema))

    return commit_rows


def test_upserts_merge_by_key_and_appends_keep_duplicates(spark, tmp_path, commit):
    store = StateStore(spark, tmp_path)
    assert collect_sorted_rows(store.read(TOTALS)) == []
    for table in (TOTALS, EVENTS):
        commit(store, StateStore.add, table, (1, 5), (2, 1))
        commit(store, StateStore.add, table, (1, 5))
    reopened = StateStore(spark, tmp_path)
    assert collect_sorted_rows(reopened.read(TOTALS)) == [(1, 10), (2, 1)]
    assert collect_sorted_rows(reopened.read(EVENTS)) == [(1, 5), (1, 5), (2, 1)]


def test_uncommitted_changes_are_isolated_and_rolled_back(spark, tmp_path, commit):
    store = StateStore(spark, tmp_path)
    commit(store, StateStore.add, TOTALS, (1, 5))
    with pytest.raises(ZeroDivisionError), store.transaction():
        store.add(TOTALS, frame(spark, [(1, 1)], TOTALS.schema))
        store.progress["step"] = 2
        assert collect_sorted_rows(store.read(TOTALS)) == [(1, 6)]
        assert collect_sorted_rows(StateStore(spark, tmp_path).read(TOTALS)) == [(1, 5)]
        raise ZeroDivisionError
    for reader in (store, StateStore(spark, tmp_path)):
        assert (collect_sorted_rows(reader.read(TOTALS)), reader.progress) == (
            [(1, 5)],
            {},
        )


def test_write_requires_transaction(spark, tmp_path):
    with pytest.raises(RuntimeError, match="transaction"):
        StateStore(spark, tmp_path).add(TOTALS, frame(spark, [(1, 1)], TOTALS.schema))


def test_reader_keeps_its_snapshot_when_table_is_replaced(spark, tmp_path, commit):
    store = StateStore(spark, tmp_path)
    commit(store, StateStore.replace, EVENTS, (1, 1))
    before_df = store.read(EVENTS)
    commit(store, StateStore.replace, EVENTS, (2, 2))
    assert (
        collect_sorted_rows(before_df),
        collect_sorted_rows(store.read(EVENTS)),
    ) == ([(1, 1)], [(2, 2)])


def test_stale_writer_cannot_commit(spark, tmp_path, commit):
    first_writer = StateStore(spark, tmp_path)
    stale_writer = StateStore(spark, tmp_path)
    commit(first_writer, StateStore.add, TOTALS, (1, 1))
    with pytest.raises(FileExistsError):
        commit(stale_writer, StateStore.add, TOTALS, (1, 7))
    assert collect_sorted_rows(StateStore(spark, tmp_path).read(TOTALS)) == [(1, 1)]


def test_rejects_mismatched_settings(spark, tmp_path, commit):
    commit(
        StateStore(spark, tmp_path, {"pairs": (1, 2)}), StateStore.add, TOTALS, (1, 1)
    )
    assert StateStore(spark, tmp_path, {"pairs": (1, 2)}).settings == {"pairs": [1, 2]}
    with pytest.raises(SettingsMismatchError):
        StateStore(spark, tmp_path, {"pairs": (1, 3)})


def test_parts_are_compacted_and_only_current_run_files_are_deleted(
    spark, tmp_path, commit, monkeypatch
):
    monkeypatch.setattr(store_module, "_PARTS_PER_GENERATION", 2)
    monkeypatch.setattr(store_module, "_COMMITS_KEPT", 1)
    commit(StateStore(spark, tmp_path), StateStore.add, TOTALS, (0, 1))
    existing_paths = set(tmp_path.rglob("*"))
    store = StateStore(spark, tmp_path)
    for step in range(1, 9):
        commit(store, StateStore.add, TOTALS, (step % 2, 1))
    assert collect_sorted_rows(StateStore(spark, tmp_path).read(TOTALS)) == [
        (0, 5),
        (1, 4),
    ]
    assert store.part_count(TOTALS) == 2
    assert len(list((tmp_path / "totals").iterdir())) == 3
    assert existing_paths <= set(tmp_path.rglob("*"))


def test_orphaned_files_from_earlier_runs_are_listed_for_cleanup(
    spark, tmp_path, commit, monkeypatch
):
    monkeypatch.setattr(store_module, "_COMMITS_KEPT", 1)
    commit(StateStore(spark, tmp_path), StateStore.replace, EVENTS, (1, 1))
    first_run_paths = [
        str(*tmp_path.glob(pattern)) for pattern in ("commits/*.json", "events/*")
    ]
    commit(StateStore(spark, tmp_path), StateStore.replace, EVENTS, (2, 2))
    assert StateStore(spark, tmp_path).leftovers(EVENTS, TOTALS) == first_run_paths
