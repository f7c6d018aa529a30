import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.errors import PythonException

from fairtally.llm.kernels.rans import SCALE_BITS, RansCoder, scale_frequencies
from fairtally.llm.token_files import read_token_files, write_token_files
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    pack_token_ids,
    generate_text,
    encode_text,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows

TOKENIZER = "word_bpe_49k.json"
ROWS = [*EDGE_CASE_DOCUMENTS, (None, "no id"), (7, "again"), (7, "again")]
ROWS += [(100 + n, generate_text(n, n)) for n in range(60)]


def build_coder(ids):
    unique_ids, counts = np.unique(ids, return_counts=True)
    return RansCoder(unique_ids, scale_frequencies(counts.tolist()))


def iter_expected_rows():
    start = 0
    for doc_id, text, *_ in sorted(
        ROWS, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    ):
        ids = encode_text(TOKENIZER, text, 2)
        yield doc_id, start, len(ids), pack_token_ids(ids)
        start += len(ids)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tokens") / "corpus"
    docs_df = add_conflicting_columns(make_documents_df(spark, ROWS)).repartition(3)
    write_token_files(
        docs_df,
        str(path),
        TOKENIZER,
        2,
        block_tokens=900,
        lanes=16,
        checkpoint_steps=20,
    )
    return path


@examples(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 1, 1, 255, 70_000]), min_size=1),
    st.integers(1, 9),
    st.integers(1, 9),
)
def test_segments_decode_independently(ids, lanes, steps):
    coder = build_coder(ids)
    payload, checkpoints = coder.encode(np.array(ids), lanes, steps)
    reversed_segments = [
        coder.decode(payload, checkpoint) for checkpoint in reversed(checkpoints)
    ]
    assert np.concatenate(reversed_segments[::-1]).tolist() == ids


def test_encoded_block_size_is_close_to_entropy():
    ids = np.random.default_rng(1).zipf(1.3, 200_000) % 5000
    payload, _ = build_coder(ids).encode(ids, 64, 4096)
    counts = np.unique(ids, return_counts=True)[1]
    assert 8 * len(payload) < 1.005 * (counts * np.log2(len(ids) / counts)).sum()


def test_rare_token_keeps_nonzero_scaled_frequency():
    assert scale_frequencies([1, 10**15]) == [1, (1 << SCALE_BITS) - 1]


def test_edge_case_rows_round_trip_in_doc_id_order(spark, folder):
    assert collect_sorted_rows(read_token_files(spark, str(folder))) == list(
        iter_expected_rows()
    )
    blocks = pa.concat_tables(
        map(pq.read_table, sorted(folder.glob("blocks/*/*.parquet")))
    )
    assert blocks["start"].to_pylist() == [
        0,
        *np.cumsum(blocks["n_tokens"].to_numpy())[:-1],
    ]


@pytest.mark.parametrize("between", [(120, 141), (-5, 7), (12, 99)])
def test_read_filters_by_doc_id_range(spark, folder, between):
    expected = [
        row
        for row in iter_expected_rows()
        if row[0] in range(between[0], between[1] + 1)
    ]
    assert (
        collect_sorted_rows(read_token_files(spark, str(folder), between)) == expected
    )


def test_read_fails_on_corrupt_payload(spark, folder, tmp_path):
    # Simulate corruption by overwriting one byte of each payload.
    blocks_df = spark.read.parquet(f"{folder}/blocks")
    corrupted_df = blocks_df.selectExpr(
        "* EXCEPT (payload)", "overlay(payload PLACING X'5A' FROM 9) AS payload"
    )
    corrupted_df.write.parquet(f"{tmp_path}/blocks")
    spark.read.parquet(f"{folder}/frequencies").write.parquet(f"{tmp_path}/frequencies")
    with pytest.raises(PythonException, match="corrupt"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_input_round_trips_and_existing_output_raises(spark, tmp_path):
    write_token_files(make_documents_df(spark, []), str(tmp_path), TOKENIZER, 2)
    assert collect_sorted_rows(read_token_files(spark, str(tmp_path))) == []
    with pytest.raises(FileExistsError, match="already exists"):
        write_token_files(
            make_documents_df(spark, [(1, "a")]), str(tmp_path), TOKENIZER, 2
        )
