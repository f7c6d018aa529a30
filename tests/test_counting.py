"""Tests for the counting operators, using a stream small enough to verify by hand."""

from math import sqrt

import pytest

from fairtally.functions.hashing import LARGEST_PRIME, HashCoefficients, SketchShape
from fairtally.jobs import sketch_archive
from fairtally.jobs.item_reports import build_search_config
from fairtally.operators import alarms, count_min, distinct, frequency, sticky
from fairtally.operators.sticky import SamplingParams
from fairtally.sources.deliveries import Delivery
from fairtally.sources.frames import to_arrivals
from fairtally.sources.store import SettingsMismatchError
from fairtally.streaming.counters import CountMinJob
from tests.brute_force import get_sketch_cells
from tests.support import (
    LONG_MAX,
    LONG_MIN,
    make_arrivals_df,
    frame,
    collect_sorted_rows,
)

BATCHES = ([1, 1, 2, 5], [1, 2, 3, 6], [1, 1, 4, 4], [9, 9])
SAMPLING = SamplingParams(n=10, phi=0.25, epsilon=0.125, delta=0.5)
SHAPE = SketchShape((HashCoefficients(0, 1, 0),), width=4)


@pytest.fixture
def prefix(spark):
    return frequency.stream_prefix(make_arrivals_df(spark, *BATCHES), 10)


@pytest.mark.parametrize(("n", "kept"), [(0, 0), (1, 4), (8, 8), (9, 12), (99, 14)])
def test_stream_prefix_rounds_up_to_batch_boundary(spark, n, kept):
    assert frequency.stream_prefix(make_arrivals_df(spark, *BATCHES), n).count() == kept


def test_unbatched_stream_prefix_has_exactly_n_rows(spark):
    arrivals_df = to_arrivals(
        make_arrivals_df(spark, *BATCHES).toDF("at", "unused", "x"), "at", "x"
    )
    assert frequency.stream_prefix(arrivals_df, 9).count() == 9


def test_first_n_threshold_uses_requested_n_for_shorter_stream(spark):
    items_df = frequency.deduplicate_arrivals(make_arrivals_df(spark, *BATCHES), "item")
    assert collect_sorted_rows(
        frequency.first_n_frequent_items(items_df, 20, 0.25)
    ) == [(1, 5, 13)]


def test_exact_threshold_is_floor_of_phi_times_requested_n(prefix):
    assert collect_sorted_rows(distinct.summarize_distinct_items(prefix)) == [
        (12, 6, 6)
    ]
    assert collect_sorted_rows(frequency.exact_frequent_items(prefix, 0.25, 10)) == [
        (1, 5),
        (2, 2),
        (4, 2),
    ]


def test_thresholds_use_floating_point_arithmetic(spark):
    arrivals_df = make_arrivals_df(spark, [1] * 28 + list(range(100, 172)))
    assert collect_sorted_rows(frequency.exact_frequent_items(arrivals_df, 0.29)) == [
        (1, 28)
    ]
    assert SamplingParams(100, 0.07, 0.03, 0.1).frequent_from == 8


def test_later_hash_collisions_do_not_mark_item_frequent(prefix):
    sketch_df = count_min.build_sketch(prefix, SHAPE)
    assert collect_sorted_rows(sketch_df) == [
        (0, 0, 2),
        (0, 1, 6),
        (0, 2, 3),
        (0, 3, 1),
    ]
    assert (2, 3) in collect_sorted_rows(
        count_min.estimate_frequencies(
            distinct.distinct_items(prefix), sketch_df, SHAPE
        )
    )
    frequent_df = alarms.count_min_frequent_items(
        frequency.count_items_per_batch(prefix), SHAPE, 3
    )
    assert collect_sorted_rows(frequent_df) == [(1, 5), (5, 1), (6, 1)]


def test_zero_threshold_flags_every_item_on_first_occurrence(spark):
    arrivals_df = make_arrivals_df(spark, [7, 7], [8])
    counts_df = frequency.count_items_per_batch(arrivals_df)
    items_df = frequency.deduplicate_arrivals(arrivals_df, "item")
    assert collect_sorted_rows(
        alarms.count_min_frequent_items(counts_df, SHAPE, 0)
    ) == [(7, 2), (8, 1)]
    assert collect_sorted_rows(alarms.count_min_first_alarm(items_df, SHAPE, 0)) == [
        (7, 0, 0, 2),
        (8, 2, 2, 1),
    ]


def test_sampling_is_exact_when_rate_is_at_least_n(prefix):
    assert SAMPLING.rate == 17
    frequent_df = sticky.sticky_frequent_items(prefix, SAMPLING)
    assert collect_sorted_rows(frequent_df) == [(1, 5, 5), (2, 2, 2), (4, 2, 2)]


def test_first_sampled_batch_counts_only_sampled_rows(spark, monkeypatch):
    monkeypatch.setattr(SamplingParams, "drawn", "(seq = 1)")
    batched_df = make_arrivals_df(spark, [7, 7, 7], [7, 7, 8])
    assert collect_sorted_rows(sticky.sticky_sample(batched_df, SAMPLING)) == [
        (7, 0, 1, 3, 5)
    ]
    unbatched_df = to_arrivals(batched_df, "seq", "item")
    assert collect_sorted_rows(sticky.sticky_sample(unbatched_df, SAMPLING)) == [
        (7, 1, 1, 4, 5)
    ]


def test_sampling_has_expected_rate_and_no_long_gaps(spark):
    n, samples = 300_000, []
    arrivals_df = spark.range(n).selectExpr(
        "id", "id * 101 AS seq", "id DIV 500 AS batch_id"
    )
    for seed in (1234, 1235):
        sampled_df = arrivals_df.filter(
            SamplingParams(n, 0.015, 0.005, 0.1, seed).drawn
        )
        sampled_ids = sorted(row.id for row in sampled_df.collect())
        assert abs(len(sampled_ids) - 1301) < 4 * sqrt(1301)
        assert (
            max(b - a for a, b in zip([0, *sampled_ids], [*sampled_ids, n]))
            < 15 * n / 1301
        )
        samples.append(set(sampled_ids))
    assert len(samples[0] & samples[1]) < 25


@pytest.mark.parametrize("prime", [8191, LARGEST_PRIME])
def test_buckets_match_unbounded_integer_arithmetic(spark, prime):
    shape = SketchShape.from_seed(depth=4, width=1000, prime=prime)
    items = [LONG_MIN, -8192, -1, 0, 5, 5 + prime, LONG_MAX]
    cells_df = frame(spark, zip(items), "item bigint").selectExpr("item", shape.cells())
    assert collect_sorted_rows(cells_df) == [
        (item, *cell) for item in items for cell in get_sketch_cells(item, shape)
    ]
    assert shape == SketchShape.from_settings(shape.settings())


@pytest.mark.parametrize(
    "change",
    [
        {"n": 0},
        {"phi": 1.0},
        {"phi": float("nan")},
        {"epsilon": 0.0},
        {"epsilon": 0.015},
        {"delta": 0.0},
        {"delta": 1.0},
        {"d": 0},
        {"w": 0},
    ],
)
def test_rejects_invalid_search_arguments(change):
    valid_args = {"n": 1, "phi": 0.015, "epsilon": 0.005, "delta": 0.1, "d": 1, "w": 1}
    assert build_search_config(**valid_args)[0].rate == 1301
    with pytest.raises(ValueError):
        build_search_config(**valid_args | change)


def test_merging_stored_sketches_requires_matching_shapes(spark, tmp_path):
    arrivals_df = make_arrivals_df(spark, *BATCHES).selectExpr("*", "seq % 2 AS port")
    shapes = [
        SHAPE,
        SketchShape(SHAPE.pairs, 5),
        SketchShape((HashCoefficients(0, 2, 0),), 4),
    ]
    paths = [f"{tmp_path}/{i}" for i in range(4)]
    CountMinJob(spark, paths[0], SHAPE).absorb(
        Delivery.of(arrivals_df.filter("port = 0"))
    )
    for path, shape in zip(paths[1:], shapes):
        sketch_archive.save_port_sketches(arrivals_df.filter("port = 1"), path, shape)

    merged_df = sketch_archive.merge_port_sketches(spark, *paths[:2]).drop("n_ports")
    assert collect_sorted_rows(merged_df) == collect_sorted_rows(
        count_min.build_sketch(arrivals_df, SHAPE)
    )
    for mismatched_path in paths[2:]:
        with pytest.raises(SettingsMismatchError):
            sketch_archive.merge_port_sketches(spark, paths[0], mismatched_path)
    with pytest.raises(FileNotFoundError):
        sketch_archive.merge_port_sketches(spark, f"{tmp_path}/missing")
