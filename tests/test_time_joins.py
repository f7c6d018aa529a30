"""Test timelines, sessions, overlaps, and as-of and period joins against brute-force implementations."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest

from fairtally.functions.clock import from_micros, to_micros
from fairtally.operators.as_of import as_of_join, nearest_join
from fairtally.operators.overlaps import find_overlaps
from fairtally.operators.periods import period_join
from fairtally.operators.sessions import sessionize
from fairtally.plans.limits import SORT_ROWS
from fairtally.plans.timelines import Timelines
from tests.brute_force import group_by
from tests.datasets import START_TIME
from tests.support import (
    LONG_MAX,
    LONG_MIN,
    assert_rows_equal,
    frame,
    collect_sorted_rows,
    settings,
)

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)


def test_microsecond_round_trip_is_timezone_independent(spark):
    times = [
        datetime.min,
        EPOCH - MICROSECOND,
        START_TIME + timedelta(minutes=30),
        datetime.max,
    ]
    input_df = frame(spark, [(time,) for time in times], "at timestamp_ntz")
    round_trip_df = input_df.selectExpr(
        to_micros("at"), from_micros(to_micros("at")) + " = at"
    )
    assert collect_sorted_rows(round_trip_df) == [
        ((t - EPOCH) // MICROSECOND, True) for t in times
    ]


def test_hot_key_with_skewed_times_is_sorted_in_bounded_slices(spark):
    rng = random.Random(1)
    times = [
        LONG_MIN,
        LONG_MAX,
        *range(-300, 300),
        *rng.sample(range(1000, 10**12), 400),
    ]
    rows = [(None, time, rng.randrange(3), rng.randint(-9, 9)) for time in times]
    rows += [(key, time, 0, 1) for key in range(50) for time in range(key % 4)]
    input_df = frame(spark, rows, "key bigint, time bigint, side bigint, n bigint")
    with settings(spark, {SORT_ROWS.setting: 64}):
        timelines = Timelines.of(input_df, ["key"], "time")
        result_df = (
            timelines.before(best=("max", "n"))
            .through(["side"], total=("sum", "n"))
            .rows
        )
    assert (
        timelines.sliced.groupBy("key", "_slice").count().filter("count > 64").isEmpty()
    )

    def compute_running_aggregates(key, time, side, _):
        history = [row for row in rows if row[0] == key and row[1] <= time]
        previous_max = max((n for _, ts, _, n in history if ts < time), default=None)
        return previous_max, sum(n for *_, row_side, n in history if row_side == side)

    assert_rows_equal(
        result_df, [(*row, *compute_running_aggregates(*row)) for row in rows]
    )


@pytest.mark.parametrize(("gap", "sort_rows"), [(0, 1), (5, 1), (5, 4), (5, 1 << 18)])
def test_sessions_are_merged_across_blocks_of_any_size(spark, gap, sort_rows):
    rng = random.Random(2)
    offsets = [
        (rng.choice([1, 1, 1, 2, None]), rng.randrange(-1500, 1500))
        for _ in range(1500)
    ]
    offsets += [(3, offset) for offset in range(-500, 500, 5)] + [
        (4, offset) for offset in range(0, 600, 6)
    ]
    rows = [(key, EPOCH + offset * MICROSECOND) for key, offset in offsets]
    expected = []
    for key, key_rows in group_by(rows, lambda row: row[0]).items():
        for index, time in enumerate(sorted(time for _, time in key_rows)):
            if not index or time - expected[-1][2] > gap * MICROSECOND:
                expected.append([key, time, time, 0])
            expected[-1][2:] = time, expected[-1][3] + 1
    events_df = frame(spark, [*rows, (1, None)], "key bigint, at timestamp_ntz")
    with settings(spark, {SORT_ROWS.setting: sort_rows}):
        assert_rows_equal(
            sessionize(events_df, ["key"], "at", gap * MICROSECOND), expected
        )


@pytest.mark.parametrize(
    ("inclusive", "tolerance"),
    [(False, None), (True, timedelta(0)), (False, 2 * MICROSECOND)],
)
def test_as_of_join_matches_latest_preceding_event(spark, inclusive, tolerance):
    rng = random.Random(3)

    def draw_key_and_time():
        time = rng.choice([None, *[START_TIME + rng.randrange(200) * MICROSECOND] * 9])
        return rng.choice([0, 0, None, rng.randrange(40)]), time

    events, requests = (
        [(n, *draw_key_and_time()) for n in range(count)] for count in (400, 300)
    )

    def find_latest_event(key, until):
        candidates = [
            (ts, n)
            for n, event_key, ts in events
            if key is not None and key == event_key and ts
        ]
        if until:
            candidates = [
                (ts, n)
                for ts, n in candidates
                if ts < until or inclusive and ts == until
            ]
            candidates = [
                (ts, n)
                for ts, n in candidates
                if tolerance is None or until - ts <= tolerance
            ]
        return max(candidates, default=(None, None))[::-1]

    requests_df = frame(spark, requests, "id bigint, key bigint, until timestamp_ntz")
    events_df = frame(
        spark, events + events[:50], "n bigint, key bigint, at timestamp_ntz"
    )
    with settings(spark, {SORT_ROWS.setting: 32}):
        result_df = as_of_join(
            requests_df, events_df, ["key"], "until", ["at", "n"], inclusive, tolerance
        )
    assert result_df.columns == ["id", "key", "until", "last_n", "last_at"]
    assert_rows_equal(
        result_df, [(*row, *find_latest_event(*row[1:])) for row in requests]
    )


@pytest.mark.parametrize(("back", "ahead"), [(None, None), (0, None), (3, 1)])
def test_nearest_join_matches_closest_event_within_bounds(spark, back, ahead):
    rng = random.Random(4)

    def draw_key_and_time():
        typical_time = START_TIME + rng.randrange(600) * MICROSECOND
        time = rng.choice([None, datetime.min, datetime.max, *[typical_time] * 30])
        return rng.choice([0, 0, None, rng.randrange(40)]), time

    events, requests = (
        [(n, *draw_key_and_time()) for n in range(count)] for count in (400, 300)
    )

    def find_nearest_event(key, request_ts):
        if key is None or request_ts is None:
            return None
        candidates = [
            ((ts - request_ts) // MICROSECOND, n)
            for n, event_key, ts in events
            if ts and event_key == key
        ]
        candidates = [(gap, n) for gap, n in candidates if back is None or -back <= gap]
        candidates = [
            (abs(gap), gap, -n)
            for gap, n in candidates
            if ahead is None or gap <= ahead
        ]
        return -min(candidates)[2] if candidates else None

    requests_df = frame(spark, requests * 2, "id bigint, key bigint, at timestamp_ntz")
    events_df = frame(
        spark, events + events[:50], "n bigint, key bigint, at timestamp_ntz"
    )
    bounds = (
        None if micros is None else micros * MICROSECOND for micros in (back, ahead)
    )
    with settings(spark, {SORT_ROWS.setting: 32}):
        result_df = nearest_join(
            requests_df, events_df, ["key"], "at", ["at", "n"], *bounds
        )
    assert result_df.columns == ["id", "key", "at", "nearest_n", "nearest_at"]
    assert_rows_equal(
        result_df.select("id", "nearest_n"),
        [(n, find_nearest_event(*args)) for n, *args in requests * 2],
    )


@pytest.mark.parametrize(
    ("at_least", "sort_rows"), [(1, 1 << 18), (2, 16), (4, 1 << 18)]
)
def test_overlaps_match_brute_force_count_of_active_intervals(
    spark, at_least, sort_rows
):
    rng = random.Random(6)
    starts = [
        (rng.choice([1, 1, 1, 2, None]), rng.randrange(-200, 200)) for _ in range(300)
    ]
    intervals = [
        (key, start, start + rng.choice([-1, 0, 1, 3, 20])) for key, start in starts
    ]
    intervals += [(3, 0, 4), (3, 5, 9), (3, 9, 9)] * 2

    expected = []
    for key, key_intervals in group_by(intervals, lambda interval: interval[0]).items():
        current_overlap = []
        for time in (half_step / 2 for half_step in range(-400, 450)):
            active_ids = {
                i
                for i, (_, start, end) in enumerate(key_intervals)
                if start <= time <= end
            }
            if len(active_ids) >= at_least:
                current_overlap.append((EPOCH + time * MICROSECOND, active_ids))
            elif current_overlap:
                times, active_sets = zip(*current_overlap)
                counts = max(map(len, active_sets)), len(set().union(*active_sets))
                expected.append((key, times[0], times[-1], *counts))
                current_overlap = []

    rows = [
        (key, *(EPOCH + offset * MICROSECOND for offset in offsets))
        for key, *offsets in intervals
    ]
    rows += [(1, None, EPOCH), (1, EPOCH, None)]
    intervals_df = frame(
        spark, rows, "key bigint, since timestamp_ntz, until timestamp_ntz"
    )
    with settings(spark, {SORT_ROWS.setting: sort_rows}):
        assert_rows_equal(
            find_overlaps(intervals_df, ["key"], ("since", "until"), at_least), expected
        )


REQUESTS_SCHEMA = "key bigint, since timestamp_ntz, until timestamp_ntz, cnt string"
EVENTS_SCHEMA = "n bigint, key bigint, at timestamp_ntz, amount bigint"


@pytest.mark.parametrize("identity", [[], ["n"]])
def test_period_join_aggregates_events_in_each_period(spark, either_plan, identity):
    rng = random.Random(5)

    def draw_key():
        return rng.choice([0, 0, 0, None, rng.randrange(30)])

    def draw_time():
        typical_time = START_TIME + rng.randrange(120) * MICROSECOND
        return rng.choice(
            [None, None, datetime.min, datetime.max, *[typical_time] * 20]
        )

    events = [
        (n, draw_key(), draw_time(), rng.choice([None, rng.randint(-9, 9)]))
        for n in range(400)
    ]
    events += events[:60]
    requests = [
        (draw_key(), draw_time(), draw_time(), "replaced") for _ in range(300)
    ] * 2

    def aggregate_period(key, since, until, _):
        matched = [
            (ts, amount or 0)
            for _, event_key, ts, amount in (set(events) if identity else events)
            if key is not None and key == event_key and ts
            if (since is None or since <= ts) and (until is None or ts < until)
        ]
        times = sorted(ts for ts, _ in matched) or [None]
        return (
            key,
            since,
            until,
            len(matched),
            sum(amount for _, amount in matched),
            times[0],
            times[-1],
        )

    input_dfs = frame(spark, requests, REQUESTS_SCHEMA), frame(
        spark, events, EVENTS_SCHEMA
    )
    result_df = period_join(
        *input_dfs, ["key"], ("since", "until"), "at", {"total": "amount"}, identity
    )
    assert result_df.columns == [
        "key",
        "since",
        "until",
        "cnt",
        "total",
        "first_at",
        "last_at",
    ]
    actual = Counter(tuple(row.values()) for row in result_df.toArrow().to_pylist())
    assert actual == Counter(aggregate_period(*request) for request in requests)


@pytest.mark.parametrize("requests", [[], [(1, None, None, "")]])
def test_period_join_handles_empty_events(spark, requests):
    input_dfs = frame(spark, requests, REQUESTS_SCHEMA), frame(spark, [], EVENTS_SCHEMA)
    result_df = period_join(*input_dfs, ["key"], ("since", "until"), "at")
    assert collect_sorted_rows(result_df) == [
        (*request[:3], 0, None, None) for request in requests
    ]


def test_sessionize_rejects_negative_gap(spark):
    with pytest.raises(ValueError, match="length of time"):
        sessionize(frame(spark, [], "at timestamp_ntz"), [], "at", -MICROSECOND)
