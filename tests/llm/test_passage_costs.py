"""Check that the per-word steps of passage search are batched. All texts are synthetic."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from fairtally.llm import hidden_sources
from fairtally.llm.kernels import arrays
from fairtally.llm.kernels.holders import ShingleIndex, PassageThreshold
from fairtally.llm.kernels.windows import RollingHasher, word_hashes, split_into_pages
from fairtally.llm.passages import PassageSearchConfig
from fairtally.llm.plans import first_holders
from fairtally.llm.shared_text import _extract_shingle_runs
from tests.llm.corpora import generate_text
from tests.support import LONG_MAX, LONG_MIN, collect_sorted_rows

THRESHOLD = PassageSearchConfig().threshold
WHITESPACE_STRATEGY = st.sampled_from([b" ", b"\n\n", b"\t\v\f\r "])
TEXTS_STRATEGY = st.lists(
    st.lists(st.binary(max_size=20) | WHITESPACE_STRATEGY, max_size=12).map(b"".join),
    min_size=1,
)


def reference_word_hashes(texts):
    return [list(map(xxhash.xxh3_64_intdigest, text.lower().split())) for text in texts]


def test_short_words_are_hashed_in_bulk(monkeypatch):
    text = f"{generate_text(1, 600)} {'x' * 17}"
    calls = []
    original_hash = xxhash.xxh3_64_intdigest
    (expected,) = reference_word_hashes([text.encode()])
    monkeypatch.setattr(
        xxhash,
        "xxh3_64_intdigest",
        lambda word: calls.append(word) or original_hash(word),
    )
    extents = pa.array([[(0, 597)]], pa.list_(pa.struct({"start": "i8", "size": "i8"})))
    (result,) = _extract_shingle_runs(
        THRESHOLD, [pa.record_batch(dict(doc_id=[1], text=[text], extents=extents))]
    )
    shingles = RollingHasher(5)(np.uint64(expected)).view(np.int64)
    assert result["shingles"].to_pylist() == [shingles.tolist()]
    assert calls == [b"x" * 17]


def test_word_hashes_match_xxh3_across_lengths_and_slices(monkeypatch):
    monkeypatch.setattr(arrays, "SLICE_BYTES", 500)
    rng = random.Random(1)
    texts = [rng.randbytes(size) for size in range(40) for _ in range(50)]
    actual = word_hashes(pa.array(texts)[7:])
    assert [hashes.tolist() for hashes in actual] == reference_word_hashes(texts[7:])


@examples(deadline=None)
@given(TEXTS_STRATEGY)
def test_split_into_pages_preserves_words_and_order(texts):
    row_indices, page_numbers, pages = split_into_pages(
        pa.array([b"Cut off", *texts])[1:], 3
    )
    assert list(
        zip(
            row_indices,
            page_numbers,
            (hashes.tolist() for hashes in word_hashes(pages)),
        )
    ) == [
        (n, start // 3, hashes[start : start + 3])
        for n, hashes in enumerate(reference_word_hashes(texts))
        for start in range(0, len(hashes), 3)
    ]
    assert all(
        len(page) <= len(b" ".join(page.split())) + 1 for page in pages.to_pylist()
    )


@pytest.mark.parametrize("blocks", [1, 7, 5000])
def test_entries_are_joined_to_first_occurrence_of_key(spark, blocks):
    rng = random.Random(2)
    occurrences = defaultdict(list)
    keys = [*[0] * 1100, *range(-300, 0), *rng.choices(range(1, 400), k=900)]
    rows = [
        (key, rng.choice([LONG_MIN, -1, 5, LONG_MAX]), rng.randrange(99))
        for key in keys
    ]
    for key, *occurrence in rows:
        occurrences[key].append(occurrence)
    entries_df = spark.createDataFrame(rows, "key bigint, doc_id bigint, place int")
    entries_df = entries_df.selectExpr("*", "key AS label")
    columns = {
        "doc_id": "i8",
        "place": "i4",
        "label": "i8",
        "source": "i8",
        "source_place": "i4",
    }
    schema = pa.schema({**columns, "uses": "i1"})
    result_df = first_holders.with_first_occurrences(
        entries_df,
        iter,
        {"label": "i8"},
        blocks,
        lambda joined: joined.to_batches(),
        schema,
    )
    assert sorted(collect_sorted_rows(result_df)) == sorted(
        (doc_id, position, key, *min(occurrences[key]), min(len(occurrences[key]), 127))
        for key, doc_id, position in rows
        if min(occurrences[key])[0] < max(occurrences[key])[0]
    )


def test_hot_key_is_distributed_evenly_across_blocks(spark):
    entries_df = spark.range(8000, numPartitions=2).selectExpr(
        "7L AS key", "id AS doc_id", "0 place"
    )
    column_types = {"doc_id": "i8", "place": "i4"}

    def measure_chunks(batches):
        for chunks in first_holders._summarize_chunks(iter, column_types, 8, batches):
            for chunk in chunks.to_pylist():
                size = sum(
                    len(value) for value in chunk.values() if isinstance(value, bytes)
                )
                yield pa.record_batch({"size": [size]})

    sizes = [
        size
        for (size,) in collect_sorted_rows(
            entries_df.mapInArrow(measure_chunks, "size bigint")
        )
    ]
    assert len(sizes) == 16 and max(sizes) < 1.01 * min(sizes)


def test_anchors_do_not_recompute_bounds_per_uncovered_run(monkeypatch):
    original_starts = PassageThreshold.starts
    calls = []
    monkeypatch.setattr(
        PassageThreshold,
        "starts",
        lambda *args: calls.append(1) or original_starts(*args),
    )
    frequencies = np.where(np.arange(5000) % 1000 < 200, 2, 0)
    _, ends = THRESHOLD.anchors(frequencies, np.arange(5004) % 10 == 0)
    assert ends.tolist() == np.flatnonzero(frequencies).tolist()
    assert len(calls) < 3


def test_unindexed_shingles_match_nothing():
    query = np.r_[-5, 0:60, 500, 1000]
    uncovered = np.ones(67, dtype=bool)
    index = ShingleIndex(THRESHOLD, np.r_[0:60, 700:760], np.array([0, 60, 120]))
    matches = index.passages(query, uncovered, np.array([-5, 7, 500, 1000]), 2)
    assert [passage for _, *passage in matches] == [[1, 64, 0, 0, 1.0]]
    assert not list(
        ShingleIndex(THRESHOLD, query[:0], np.array([0])).passages(
            query, uncovered, query, 0
        )
    )


def test_anchor_sources_are_found_in_one_scan(spark, split_plans, monkeypatch):
    rows = [(n, 0, list(range(60))) for n in range(10)]
    shared_df = spark.createDataFrame(
        rows, "doc_id bigint, start bigint, shingles array<bigint>"
    )
    queries_df = shared_df.selectExpr(
        "*", "array_repeat(true, 64) AS standing", "array(3L) AS anchors"
    )
    rows_read = spark.sparkContext.accumulator(0)
    original_in_blocks = hidden_sources._in_blocks
    scan_counts = []

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def spy_in_blocks(sources):
        result = original_in_blocks(sources)
        scan_counts.append(rows_read.value / len(rows))
        return result

    monkeypatch.setattr(hidden_sources, "_in_blocks", spy_in_blocks)
    passages_df = hidden_sources._find_covering_passages(
        queries_df, shared_df.mapInArrow(count_rows, shared_df.schema), THRESHOLD
    )
    assert scan_counts == [1]
    assert collect_sorted_rows(passages_df.drop("words")) == [
        (n, 0, 64, 0, 0, 1.0) for n in range(1, 10)
    ]


def test_marks_are_batched_into_few_rows_regardless_of_span_count(spark, monkeypatch):
    rows = [(n // 2, 100 * (n % 2), list(range(60))) for n in range(12)]
    rows += [
        (n, 0, list(range(100 * (n // 2), 100 * (n // 2) + 60))) for n in range(6, 400)
    ]
    shared_df = spark.createDataFrame(
        rows, "doc_id bigint, start bigint, shingles array<bigint>"
    )
    original_mark = hidden_sources._mark
    rows_emitted = spark.sparkContext.accumulator(0)

    def spy_mark(first_arg, *args):
        marks = original_mark(first_arg, *args)
        rows_emitted.add(len(marks))
        return marks

    monkeypatch.setattr(hidden_sources, "_mark", spy_mark)
    actual = hidden_sources._mark_seen_shingles(
        shared_df, 5 * hidden_sources._SLICE_VALUES, THRESHOLD
    ).collect()
    assert {(doc_id, start): sorted(marks) for doc_id, start, marks in actual} == {
        (n, start): [position << 32 | (12 if n < 6 else 2) for position in range(60)]
        for n, start, _ in rows
        if n % 2 or 0 < n < 6
    }
    assert rows_emitted.value <= 5 * 5
