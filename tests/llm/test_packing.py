from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from fairtally.llm import packing
from fairtally.llm.kernels.round_robin import DeficitRoundRobin, QueueState
from fairtally.llm.packing import pack_sequences
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    encode_text,
    unpack_token_ids,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows

TOKENIZER = "byte_bpe_50k.json"
MIXED_SOURCE_ROWS = [
    (n, generate_text(n, 5 + n % 60), ["web", "web", "code", "books"][n % 4])
    for n in range(200)
]
QUEUE_STRATEGY = st.tuples(
    st.integers(1, 300), st.floats(1e-6, 1e6), st.floats(0, 0.999)
)
QUEUE_LIST_STRATEGY = st.lists(QUEUE_STRATEGY, min_size=1, max_size=12)


def collect_packed_sequences(docs, **options):
    return sorted(pack_sequences(docs, TOKENIZER, end_id=1, **options).collect())


def assert_all_tokens_packed(sequences, rows, length):
    assert [sequence.sequence_id for sequence in sequences] == list(
        range(len(sequences))
    )
    assert {sequence.n_tokens for sequence in sequences[:-1]} <= {length}
    packed_tokens = Counter()
    for sequence in sequences:
        ids, offset = unpack_token_ids(sequence.ids), 0
        for piece in sequence.pieces:
            assert piece.offset == offset and piece.length > 0
            indexed_tokens = enumerate(ids[offset : offset + piece.length], piece.start)
            packed_tokens.update(
                (piece.doc_id, piece.source, piece.doc_tokens, *token)
                for token in indexed_tokens
            )
            offset += piece.length
        assert offset == sequence.n_tokens and ids[offset:] == [0] * (length - offset)
    encoded = [
        (doc_id, source, encode_text(TOKENIZER, text, 1))
        for doc_id, text, source in rows
    ]
    assert packed_tokens == Counter(
        (*doc, len(ids), *token) for *doc, ids in encoded for token in enumerate(ids)
    )


def count_source_tokens(sequences, source):
    return np.array(
        [sum(p.length for p in s.pieces if p.source == source) for s in sequences]
    )


def simulate_sequential_schedule(quanta, deficits, num_windows):
    order, deficits = [], list(deficits)
    for _ in range(num_windows):
        for queue, quantum in enumerate(quanta):
            num_tokens, deficits[queue] = divmod(deficits[queue] + quantum, 1)
            order += [queue] * int(num_tokens)
    return order


def get_scheduled_tokens(schedule, queues, start, end, *span_args):
    turns = zip(*schedule.turns(queues, start, end, *span_args))
    return sorted(
        (span, row, token) for row, span, *bounds in turns for token in range(*bounds)
    )


@pytest.mark.parametrize("deficits", [[0, 0, 0, 0], [0.5, 0.875, 0, 0.75]])
def test_schedule_matches_sequential_deficit_round_robin(deficits):
    quanta = [4.625, 2.25, 0.875, 0.25]
    order = simulate_sequential_schedule(quanta, deficits, 16)
    sizes = np.bincount(order)
    queues = QueueState(sizes, np.array(quanta), np.array(deficits))
    scheduled = get_scheduled_tokens(
        DeficitRoundRobin(sizes, quanta, 8), queues, 0 * sizes, sizes
    )
    assert [queue for _, queue, _ in scheduled] == order


@examples(deadline=None, max_examples=300)
@given(QUEUE_LIST_STRATEGY, st.integers(1, 40), st.integers(1, 9), st.integers(0, 3))
def test_schedules_each_token_once_and_is_consistent_across_spans(
    queue_specs, window, stride, margin
):
    queues = QueueState(*map(np.array, zip(*queue_specs)))
    schedule = DeficitRoundRobin(queues.size, queues.weight, window)
    scheduled = get_scheduled_tokens(schedule, queues, 0 * queues.size, queues.size)
    for queue, size in enumerate(queues.size):
        assert [
            token for _, token_queue, token in scheduled if token_queue == queue
        ] == list(range(size))
    drift = schedule.drift(len(queue_specs))
    assert all(
        abs(position // window - window_idx) <= drift
        for position, (window_idx, *_) in enumerate(scheduled)
    )
    assert get_scheduled_tokens(
        schedule, queues, 0 * queues.size, queues.size, stride, margin
    ) == sorted(
        {
            (neighbor_idx // stride, *token)
            for window_idx, *token in scheduled
            for neighbor_idx in range(
                max(0, window_idx - margin),
                min(window_idx + margin + 1, schedule.windows),
            )
        }
    )


def test_sequences_match_corpus_mixture_regardless_of_partitioning(spark):
    sequences = collect_packed_sequences(
        make_documents_df(spark, MIXED_SOURCE_ROWS), length=64
    )
    assert_all_tokens_packed(sequences, MIXED_SOURCE_ROWS, 64)
    cum_tokens = np.cumsum([sequence.n_tokens for sequence in sequences])
    for source in ("web", "code", "books"):
        cum_source_tokens = count_source_tokens(sequences, source).cumsum()
        assert (
            np.abs(
                cum_source_tokens - cum_tokens * cum_source_tokens[-1] / cum_tokens[-1]
            ).max()
            < 3
        )
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "9")
    assert (
        collect_packed_sequences(
            make_documents_df(other_session, MIXED_SOURCE_ROWS[::-1]).repartition(5),
            length=64,
        )
        == sequences
    )


def test_weights_apply_per_window_until_queue_is_exhausted(spark):
    weights = {"web": 1, "code": 6, "books": 1, "absent": 5}
    sequences = collect_packed_sequences(
        make_documents_df(spark, MIXED_SOURCE_ROWS),
        length=50,
        window=8,
        weights=weights,
    )
    assert_all_tokens_packed(sequences, MIXED_SOURCE_ROWS, 50)
    code_tokens, book_tokens = (
        np.add.reduceat(count_source_tokens(sequences, s), range(0, len(sequences), 8))
        for s in ("code", "books")
    )
    last_code_window = np.flatnonzero(code_tokens)[-1]
    assert (
        last_code_window > 5 and np.abs(code_tokens[:last_code_window] - 300).max() < 3
    )
    assert (
        np.abs(book_tokens[last_code_window + 1 : last_code_window + 6] - 200).max() < 3
    )


def test_packs_all_edge_case_rows(spark, split_plans):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        EDGE_CASE_DOCUMENTS[4],
        (None, "no id", None),
        (None, "so it", None),
    ]
    sequences = collect_packed_sequences(
        add_conflicting_columns(make_documents_df(spark, rows)), weights={None: 2}
    )
    assert_all_tokens_packed(sequences, rows, 2048)


def test_small_sources_keep_their_proportions_among_many_large_sources(spark):
    large_docs = [(generate_text(n, 100), f"large-{n}") for n in range(256)]
    small_docs = [("a b c", f"small-{n % 8}") for n in range(400)]
    singleton_docs = [("a b c", f"lone-{n}") for n in range(100)]
    rows = [
        (doc_id, *row)
        for doc_id, row in enumerate(large_docs + small_docs + singleton_docs)
    ]
    sequences = collect_packed_sequences(make_documents_df(spark, rows))
    assert_all_tokens_packed(sequences, rows, 2048)
    cum_tokens = np.cumsum([sequence.n_tokens for sequence in sequences])
    for n in range(8):
        cum_source_tokens = count_source_tokens(sequences, f"small-{n}").cumsum()
        share = cum_source_tokens[-1] / cum_tokens[-1]
        assert (
            np.abs(cum_source_tokens - cum_tokens * share).max() < 2048 * share + 1 < 8
        )
    assert (
        collect_packed_sequences(make_documents_df(spark, rows[::-1]).repartition(5))
        == sequences
    )


@pytest.mark.parametrize("count", [400, 5000])
def test_each_source_stays_within_one_quantum_of_sequential_schedule(spark, count):
    text, doc_tokens = " a" * 499, 500
    weights = {f"{n:04}": 1.0 for n in range(count)}
    docs = make_documents_df(
        spark, [(n, text, source) for n, source in enumerate(weights)]
    )
    packed_df = pack_sequences(docs, TOKENIZER, end_id=1, weights=weights)
    pieces_df = packed_df.selectExpr(
        "sequence_id", "inline(arrays_zip(pieces.doc_id, pieces.length))"
    )
    sequence_ids, source_ids, lengths = (
        column.to_numpy() for column in pieces_df.toArrow().columns
    )
    actual = np.zeros((sequence_ids.max() + 1, count), dtype=int)
    np.add.at(actual, (sequence_ids, source_ids), lengths)
    assert (actual.sum(axis=0) == doc_tokens).all() and (
        actual.sum(axis=1)[:-1] == 2048
    ).all()

    order = simulate_sequential_schedule(
        [2048 / count] * count, [0] * count, len(actual) + 3
    )[: count * doc_tokens]
    expected = np.zeros_like(actual)
    np.add.at(expected, (np.arange(len(order)) // 2048, order), 1)
    assert np.abs((actual - expected).cumsum(axis=0)).max() <= 2048 // count + 2


def test_missing_source_column_is_treated_as_single_source(spark):
    rows = [(doc_id, text, None) for doc_id, text, _ in MIXED_SOURCE_ROWS]
    assert_all_tokens_packed(
        collect_packed_sequences(
            make_documents_df(spark, rows).drop("source"), length=64
        ),
        rows,
        64,
    )


def test_empty_input(spark):
    assert (
        collect_sorted_rows(
            pack_sequences(make_documents_df(spark, []), TOKENIZER, end_id=1)
        )
        == []
    )


@pytest.mark.parametrize(
    "options", [{"length": 0}, {"window": 0}, {"weights": {"web": 0}}]
)
def test_rejects_invalid_arguments(spark, options):
    with pytest.raises(ValueError, match="must be"):
        collect_packed_sequences(make_documents_df(spark, []), **options)


def test_large_partition_is_tokenized_in_size_limited_batches(spark, monkeypatch):
    original_small_batches = packing.small_batches
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"

    def checked_small_batches(batches):
        for batch in batches:
            if batch.nbytes > 5 << 20:
                raise MemoryError(f"a worker holds {batch.nbytes} bytes of text")
            yield from original_small_batches([batch])

    monkeypatch.setattr(packing, "small_batches", checked_small_batches)
    text = generate_text(3, 1000)
    original_value = spark.conf.get(conf_key)
    docs = spark.range(1500, numPartitions=1).selectExpr(
        "id AS doc_id", f"'{text}' AS text"
    )
    (total_tokens,) = (
        pack_sequences(docs, TOKENIZER, end_id=1).selectExpr("sum(n_tokens)").first()
    )
    assert total_tokens == 1500 * len(encode_text(TOKENIZER, text, 1))
    assert spark.conf.get(conf_key) == original_value
