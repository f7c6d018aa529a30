"""Check passage search cost and recall on clusters of similar and periodic synthetic texts."""

import random
from collections import Counter
from itertools import combinations

import numpy as np

from fairtally.llm import hidden_sources
from fairtally.llm.kernels import windows
from fairtally.llm.kernels.arrays import sizes_to_offsets
from fairtally.llm.kernels.holders import ShingleIndex
from fairtally.llm.passages import PassageSearchConfig
from tests.support import collect_sorted_rows

THRESHOLD = PassageSearchConfig().threshold


def spy_on_kernel(monkeypatch, name):
    """Patch a function in `windows` and return a list that records its return values."""
    original, results = getattr(windows, name), []

    def spy(*args):
        results.append(original(*args))
        return results[-1]

    monkeypatch.setattr(windows, name, spy)
    return results


def make_shingles_with_periodic_suffix(doc_id, num_unique):
    """Return a shared prefix, `num_unique` document-specific shingles and a repeating pair."""
    return np.r_[10:16, 1000 * doc_id + np.arange(num_unique), np.tile([1, 2], 300)]


def test_skips_alignment_of_sources_sharing_only_prefix_and_periodic_suffix(
    monkeypatch,
):
    texts = [
        *(make_shingles_with_periodic_suffix(n, 140) for n in range(1, 41)),
        make_shingles_with_periodic_suffix(41, 5),
    ]
    index = ShingleIndex(
        THRESHOLD, np.concatenate(texts), sizes_to_offsets(list(map(len, texts)))
    )
    query = make_shingles_with_periodic_suffix(42, 140)
    farthest_results = spy_on_kernel(monkeypatch, "_farthest")
    matches = index.passages(query, np.arange(750) < 146, np.arange(10, 16), len(texts))
    assert [(words.tolist(), *rest) for words, *rest in matches] == [
        (list(range(146)), 0, 750, 40, 0, 606 / 751)
    ]
    assert len(farthest_results) < 5


def test_long_run_is_compared_only_where_it_aligns_with_short_run(monkeypatch):
    candidate_batches = spy_on_kernel(monkeypatch, "_stretch_pairs")
    spans = windows.find_similar_spans(
        np.ones(5000, np.uint64), np.ones(200, np.uint64), 0, 46, 0.8
    )
    assert list(spans) == [(0, 250, 0, 0.8)]
    assert sum(pairs.shape[1] for pairs in candidate_batches) < 1000


def test_pruning_keeps_every_span_similar_to_a_source_span():
    def build_span_multisets(text, other):
        endpoints = [pos for pos, shingle in enumerate(text) if shingle in other]
        return {
            (a, b + 1): Counter(text[a : b + 1]) for a, b in combinations(endpoints, 2)
        }

    num_pruned = num_similar = 0
    for seed in range(60):
        rng, lines = random.Random(seed), [[1] * 4, [2, 3] * 2, [4, 5, 6], [7]]
        query, source = (
            sum(rng.choices([*lines, [unique_shingle]], k=6), [])
            for unique_shingle in (8, 9)
        )
        source_multisets = build_span_multisets(source, query).values()
        expected = {
            pos
            for (start, end), query_counts in build_span_multisets(
                query, source
            ).items()
            if end - start >= 7
            for source_counts in source_multisets
            if query[start] in source_counts and query[end - 1] in source_counts
            if 5 * (query_counts & source_counts).total()
            >= 4 * (query_counts | source_counts).total()
            for pos in range(start, end)
        }
        coverable = windows.TextPair(np.uint64(query), np.uint64(source)).coverable(
            7, 0.8
        )
        assert coverable[sorted(expected)].all()
        num_pruned = num_pruned + (~coverable).sum()
        num_similar = num_similar + len(expected)
    assert num_pruned > 100 and num_similar > 100


def test_skewed_block_is_split_across_tasks(spark, monkeypatch):
    rows = [(n, 0, list(range(60))) for n in range(80)]
    shared_df = spark.createDataFrame(
        rows, "doc_id bigint, start bigint, shingles array<bigint>"
    )
    covered_df = spark.sql(
        "SELECT -1L AS doc_id, array(struct(0L AS start, 0L AS length)) AS spans"
    )
    original_compare = hidden_sources._compare
    task_count = spark.sparkContext.accumulator(0)

    def spy_compare(threshold, queries, block):
        task_count.add(1)
        return original_compare(threshold, queries, block)

    monkeypatch.setattr(hidden_sources, "_compare", spy_compare)
    monkeypatch.setattr(hidden_sources, "_LANE_CELLS", 100_000)
    result_df = hidden_sources.find_edited_repeats(shared_df, covered_df, THRESHOLD)
    assert collect_sorted_rows(result_df) == [
        (n, 0, 64, 0, 0, 1.0) for n in range(1, 80)
    ]
    assert task_count.value == 4
