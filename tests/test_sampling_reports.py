"""Test that randomized reports follow the sampling rules exactly, given the sampled rows."""

import re
from collections import Counter
from math import floor
from operator import itemgetter

from fairtally.operators.sticky import SamplingParams
from fairtally.sources import tables
from tests import brute_force
from tests.support import (
    LONG_MAX,
    LONG_MIN,
    assert_rows_equal,
    parametrize_report_cases,
    run_duckdb_query,
    read_table_rows,
)


def read_occurrences(data_dir):
    rows_by_seq = {
        row["seq"]: row for row in read_table_rows(data_dir, "item_arrivals")
    }
    return [row for _, row in sorted(rows_by_seq.items()) if row["item"] is not None]


def collect_sampled_seqs(spark, data_dir, n, epsilon=0.005, table="item_arrivals"):
    sampled_df = tables.read(spark, data_dir, table).filter(
        SamplingParams(n, 0.015, epsilon, 0.1).drawn
    )
    return {row.seq for row in sampled_df.select("seq").collect()}


def count_items(stream):
    return Counter(row["item"] for row in stream)


@parametrize_report_cases(["sticky_sample"])
def test_sticky_sample(spark, case_dir, outcome):
    stream = read_occurrences(case_dir)
    sample = brute_force.run_sticky_sampling_per_batch(
        stream, collect_sampled_seqs(spark, case_dir, len(stream))
    )
    expected = [(item, *entry) for item, entry in sample.items()]
    assert_rows_equal(outcome, expected)


@parametrize_report_cases(["sticky_frequent_items"])
def test_sticky_frequent_items(spark, case_dir, outcome):
    stream = read_occurrences(case_dir)
    n, counts = len(stream), count_items(stream)
    sample = brute_force.run_sticky_sampling_per_batch(
        stream, collect_sampled_seqs(spark, case_dir, n)
    )
    rows = [(item, count, counts[item]) for item, (_, _, count) in sample.items()]
    expected = [row for row in rows if row[1] >= (0.015 - 0.005) * n]
    assert_rows_equal(outcome, expected)


@parametrize_report_cases(["sticky_batch_size_sweep"])
def test_sticky_batch_size_sweep(spark, case_dir, outcome):
    stream = read_occurrences(case_dir)
    n = len(stream)
    sampled_seqs = collect_sampled_seqs(spark, case_dir, len(stream))
    expected = []
    for batch_span in (1, 10, 100, 1000, 10000):
        sample = brute_force.run_sticky_sampling_per_batch(
            stream, sampled_seqs, batch_span
        )
        for item, count in count_items(stream).items():
            entry = sample.get(item, (None, 0, 0))
            if count >= 0.015 * n:
                expected.append(
                    (batch_span, item, count, *entry, entry[2] >= (0.015 - 0.005) * n)
                )
    assert_rows_equal(outcome, expected)


@parametrize_report_cases(["sticky_epsilon_sweep"])
def test_sticky_epsilon_sweep(spark, case_dir, outcome):
    stream = read_occurrences(case_dir)
    n = len(stream)
    counts = count_items(stream)
    expected = []
    frequent = {item for item in counts if counts[item] >= 0.015 * n}
    for rate, epsilon in ((6503, 0.001), (2601, 0.0025), (1301, 0.005), (651, 0.01)):
        sample = brute_force.run_sticky_sampling_per_item(
            stream, collect_sampled_seqs(spark, case_dir, n, epsilon)
        )
        reported = {item for item in sample if sample[item][1] >= (0.015 - epsilon) * n}
        max_undercount = max(
            (counts[item] - sample.get(item, (0, 0))[1] for item in counts), default=0
        )
        sizes = map(len, (sample, reported, frequent, frequent - reported))
        expected.append((rate, epsilon, *sizes, max_undercount))
    assert_rows_equal(outcome, expected)


@parametrize_report_cases(["frequent_method_comparison"])
def test_frequent_method_comparison(spark, case_dir, outcome):
    stream = read_occurrences(case_dir)
    shape = tables.load_sketch_shape(spark, case_dir, 3, 64)
    n, counts = len(stream), count_items(stream)
    sketch, _ = brute_force.run_count_min(stream, shape, 0)
    estimates = {
        i: min(sketch[c] for c in brute_force.get_sketch_cells(i, shape))
        for i in counts
    }
    sample = brute_force.run_sticky_sampling_per_item(
        stream, collect_sampled_seqs(spark, case_dir, n)
    )
    frequent = {item for item in counts if counts[item] >= floor(0.015 * n)}
    borderline = {
        item for item in counts if counts[item] >= (0.015 - 0.005) * n
    } - frequent
    methods = {
        "count_min": {item for item in counts if estimates[item] >= 0.015 * n},
        "sticky": {item for item in sample if sample[item][1] >= (0.015 - 0.005) * n},
    }
    expected = [
        (
            method,
            *map(
                len,
                (
                    frequent,
                    reported & frequent,
                    reported & borderline,
                    reported - frequent - borderline,
                    frequent - reported,
                ),
            ),
        )
        for method, reported in methods.items()
    ]
    assert_rows_equal(outcome, expected)


@parametrize_report_cases(["stream_sticky_sampling"])
def test_stream_sticky_sampling(spark, case_dir, outcome):
    stream = sorted(read_occurrences(case_dir), key=itemgetter("batch_id", "seq"))
    sample = brute_force.run_sticky_sampling_per_item(
        stream, collect_sampled_seqs(spark, case_dir, len(stream))
    )
    threshold = (0.015 - 0.005) * len(stream)
    expected = [
        (item, seq, count, count >= threshold) for item, (seq, count) in sample.items()
    ]
    assert_rows_equal(outcome, expected)


@parametrize_report_cases(["stream_frequent_items"], split=["stream_frequent_items"])
def test_stream_frequent_items(spark, case_dir, outcome):
    lines = {
        row["seq"]: row for row in read_table_rows(case_dir, "item_lines")
    }.values()
    integer_rows = [
        row for row in lines if re.fullmatch("[+-]?[0-9]+", row["line"] or "")
    ]
    within_digit_limit = [
        row for row in integer_rows if len(row["line"].lstrip("+-0")) < 20
    ]
    parsed_rows = [{**row, "item": int(row["line"])} for row in within_digit_limit]
    stream = [row for row in parsed_rows if LONG_MIN <= row["item"] <= LONG_MAX]
    n = max(1, floor(0.75 * len(stream)))
    stream = brute_force.get_accepted_batches(stream, n)
    counts = count_items(stream)
    shape = tables.load_sketch_shape(spark, case_dir, 3, 64)
    sample = brute_force.run_sticky_sampling_per_batch(
        stream, collect_sampled_seqs(spark, case_dir, n, table="item_lines")
    )
    _, flagged_items = brute_force.run_count_min(stream, shape, 0.015 * n)
    methods = {
        "exact": ([item for item in counts if counts[item] >= floor(0.015 * n)], None),
        "sticky": (
            [item for item in sample if sample[item][2] >= (0.015 - 0.005) * n],
            len(sample),
        ),
        "count_min": (flagged_items, len(flagged_items)),
    }
    expected = [
        (method, item, counts.get(item), size)
        for method, (reported, size) in methods.items()
        for item in reported or [None]
    ]
    assert_rows_equal(outcome, expected)


@parametrize_report_cases(["stream_open_ended_frequent_items"])
def test_open_ended_estimates_stay_within_error_bounds(case_dir, outcome):
    streams = brute_force.group_by(read_occurrences(case_dir), itemgetter("port"))
    rows = outcome.collect()
    counts = {port: count_items(stream) for port, stream in streams.items()}
    for port, item, estimate, processed in rows:
        assert processed == len(streams[port])
        assert counts[port][item] - 0.005 * processed <= estimate <= counts[port][item]
        assert estimate >= (0.015 - 0.005) * processed
    frequent = {
        (p, i)
        for p in streams
        for i, n in counts[p].items()
        if n >= 0.015 * len(streams[p])
    }
    assert frequent <= {row[:2] for row in rows} and len(
        {row[:2] for row in rows}
    ) == len(rows)


@parametrize_report_cases(["approx_distinct_rollup"])
def test_distinct_rollup_is_exact_except_for_approx_distinct(case_dir, outcome):
    _, exact_rows = run_duckdb_query(
        case_dir,
        """SELECT port, date_trunc('minute', sent_at) AS minute, count(DISTINCT seq), max(item),
            count(DISTINCT item)
        FROM item_arrivals WHERE item IS NOT NULL AND sent_at IS NOT NULL
        GROUP BY CUBE (port, minute) HAVING count(*) > 0""",
    )
    expected = {row[:2]: row[2:] for row in exact_rows}
    rows = outcome.collect()
    assert len(rows) == len(expected)
    for row in rows:
        processed, largest_item, distinct_count = expected[row.port, row.minute_start]
        group_keys = {"port": row.port, "minute": row.minute_start}
        assert row.level == (
            "_".join(k for k, v in group_keys.items() if v is not None) or "all"
        )
        assert (row.processed, row.largest_item) == (processed, largest_item)
        assert abs(row.approx_distinct - distinct_count) <= max(
            2, 0.05 * distinct_count
        )
