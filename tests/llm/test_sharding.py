import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from fairtally.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows


@examples(deadline=None)
@given(st.integers(0, 3000), st.integers(-(2**63), 2**63))
def test_permutation_is_bijective_and_invertible(size, seed):
    permutation = FeistelPermutation(size, seed)
    positions = permutation.forward(range(size))
    assert (
        sorted(positions)
        == permutation.backward(positions).tolist()
        == list(range(size))
    )


def test_permutation_spreads_consecutive_indices_uniformly_over_large_domain():
    size = 3 * 10**12
    positions = FeistelPermutation(size).forward(range(8000))
    assert (
        np.ptp(np.bincount(positions % 8))
        < 200
        > np.ptp(np.bincount(positions * 8 // size))
    )
    assert abs(np.corrcoef(positions[1:], positions[:-1])[0, 1]) < 0.05
    assert (positions != FeistelPermutation(size, seed=2).forward(range(8000))).all()
    with pytest.raises(ValueError, match="only numbers"):
        FeistelPermutation(size).forward([size])


def reference_position(index, size, seed):
    def mix64(value):
        for shift, factor in (
            (30, 0xBF58476D1CE4E5B9),
            (27, 0x94D049BB133111EB),
            (31, 1),
        ):
            value = (value ^ value >> shift) * factor % 2**64
        return value

    radix = next(2**bits for bits in range(33) if 4**bits >= size)
    left, right = divmod(index, radix)
    for round_number in range(1, 9):
        left, right = (
            right,
            left ^ mix64(right ^ mix64((mix64(seed) + round_number) % 2**64)) % radix,
        )
    index = right * radix + left
    return index if index < size else reference_position(index, size, seed)


@pytest.mark.parametrize("partitions", [1, 7])
def test_shard_and_slot_are_determined_by_id_rank(spark, partitions):
    ids = [n**3 - 500 for n in range(101)]
    docs = make_documents_df(spark, [(doc_id, "same") for doc_id in ids]).repartition(
        partitions
    )
    slots, shards = np.divmod(
        [reference_position(n, len(ids), 9) for n in range(len(ids))], 8
    )
    sharded_df = assign_shards(docs, 8, seed=9).select("doc_id", "shard", "slot")
    assert collect_sorted_rows(sharded_df) == list(zip(ids, shards, slots))


def test_edge_case_rows_get_unique_slots(spark):
    docs = make_documents_df(
        spark,
        [*EDGE_CASE_DOCUMENTS, *EDGE_CASE_DOCUMENTS[:3], (None, "a"), (None, None)],
    )
    sharded_df = assign_shards(
        add_conflicting_columns(docs).selectExpr("*", "'old' AS shard"), 3
    )
    positions = sorted(
        3 * slot + shard for shard, slot in sharded_df.select("shard", "slot").collect()
    )
    assert positions == list(range(14))
    assert collect_sorted_rows(
        sharded_df.select(*docs.columns, *CONFLICTING_COLUMNS)
    ) == collect_sorted_rows(add_conflicting_columns(docs))


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    sharded_df = assign_shards(
        make_documents_df(spark, [(n, str(n)) for n in range(25)]), 2
    )
    write_shards(sharded_df, f"{tmp_path}/shards", rows_per_file=5)
    (last_file,) = tmp_path.glob("shards/shard=0/slot_block=2/*.parquet")
    assert pq.ParquetFile(last_file).read()["slot"].to_pylist() == [10, 11, 12]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/shards").select(sharded_df.columns)
    ) == collect_sorted_rows(sharded_df)


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(assign_shards(make_documents_df(spark, []), 8)) == []
