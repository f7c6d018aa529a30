"""Parameter sweeps and comparisons for choosing and tuning a frequent-items method.

Each aggregates the stream to one row per item and evaluates all configurations on that result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from fairtally.functions.hashing import HashCoefficients, SketchShape
from fairtally.functions.sql import aggregate, double
from fairtally.operators.alarms import mark_alarms
from fairtally.operators.count_min import estimate_per_shape
from fairtally.operators.frequency import (
    count_occurrences,
    frequent_from,
    build_item_histogram,
    is_frequent_sql,
    with_total,
)
from fairtally.operators.sticky import SamplingParams, count_from_first_draw
from fairtally.plans.joins import lookup_join
from fairtally.plans.running import find_first_crossing
from fairtally.plans.staging import cached, checkpoint, snapshot


def threshold_sweep(arrivals: DataFrame, phis: Sequence[float]) -> DataFrame:
    """Return the number of frequent items and their total occurrences for each ``phi``."""
    row_specs = []
    for phi in phis:
        is_frequent = is_frequent_sql("true_freq", phi, "_total")
        row_specs.append(
            {
                "phi": double(phi),
                "threshold": frequent_from(phi, "coalesce(sum(true_freq), 0)"),
                "n_frequent": f"count_if({is_frequent})",
                "covered": f"coalesce(sum(IF({is_frequent}, true_freq, 0)), 0)",
                "min_freq": f"min(IF({is_frequent}, true_freq, NULL))",
            }
        )
    return _aggregate_report_rows(
        with_total(build_item_histogram(arrivals), "true_freq"), row_specs
    )


def sketch_size_sweep(
    arrivals: DataFrame, shapes: Sequence[SketchShape], phi: float
) -> DataFrame:
    """Return each shape's mean and maximum overestimate and its false positive count at ``phi``."""
    histogram = snapshot(
        build_item_histogram(arrivals), n="coalesce(sum(true_freq), 0)"
    )
    threshold = double(phi * histogram.metrics["n"])
    shapes_by_col = {f"estimate_{index}": shape for index, shape in enumerate(shapes)}
    row_specs = [
        {
            "d": len(shape.pairs),
            "w": shape.width,
            "mean_excess": f"avg({estimate_col} - true_freq)",
            "max_excess": f"max({estimate_col} - true_freq)",
            "n_false": f"count_if({estimate_col} >= {threshold} AND true_freq < {threshold})",
        }
        for estimate_col, shape in shapes_by_col.items()
    ]
    return _aggregate_report_rows(
        estimate_per_shape(histogram.frame, histogram.frame, shapes_by_col), row_specs
    )


def sticky_accuracy_sweep(
    arrivals: DataFrame, param_sets: Sequence[SamplingParams]
) -> DataFrame:
    """Return dictionary size, reported and missed counts and max undercount per parameter set."""
    row_specs = []
    for index, params in enumerate(param_sets):
        is_frequent = f"true_freq >= {params.frequent_from}"
        is_reported = f"counted_{index} >= {params.report_from}"
        row_specs.append(
            {
                "r": f"{params.rate}L",
                "epsilon": double(params.epsilon),
                "dict_size": f"count_if(counted_{index} > 0)",
                "n_reported": f"count_if({is_reported})",
                "n_frequent": f"count_if({is_frequent})",
                "n_missed": f"count_if({is_frequent} AND NOT {is_reported})",
                "max_undercount": f"coalesce(max(true_freq - counted_{index}), 0)",
            }
        )
    return _aggregate_report_rows(
        count_from_first_draw(arrivals, param_sets), row_specs
    )


def compare_methods(
    arrivals: DataFrame, params: SamplingParams, shape: SketchShape
) -> DataFrame:
    """Compare the final Count-Min sketch with Sticky Sampling.

    The items each method reports are classified as frequent, near-frequent or rare.
    """
    items = checkpoint(count_from_first_draw(arrivals, [params]))
    is_frequent = is_frequent_sql("true_freq", params.phi, params.n)
    is_near_frequent = f"true_freq >= {params.report_from}"
    report_predicates = {
        "count_min": f"estimate >= {params.frequent_from}",
        "sticky": f"counted_0 >= {params.report_from}",
    }
    row_specs = [
        {
            "method": f"'{method}'",
            "n_frequent": f"count_if({is_frequent})",
            "n_true": f"count_if({is_reported} AND {is_frequent})",
            "n_near": f"count_if({is_reported} AND NOT {is_frequent} AND {is_near_frequent})",
            "n_rare": f"count_if({is_reported} AND NOT {is_frequent} AND NOT {is_near_frequent})",
            "n_missed": f"count_if({is_frequent} AND NOT {is_reported})",
        }
        for method, is_reported in report_predicates.items()
    ]
    return _aggregate_report_rows(
        estimate_per_shape(items, items, {"estimate": shape}), row_specs
    )


def validate_runs(runs: DataFrame, max_depth: int) -> DataFrame:
    """Add a ``status`` to each run configuration: 'ok', or the first failed check. Nulls fail."""
    checks = {
        "bad_phi": "0 < phi AND phi < 1",
        "bad_epsilon": "0 < epsilon AND epsilon < phi",
        "bad_delta": "0 < delta AND delta < 1",
        "bad_size": f"n >= 1 AND w >= 1 AND d BETWEEN 1 AND {max_depth}",
    }
    cases = " ".join(
        f"WHEN ({predicate}) IS NOT TRUE THEN '{name}'"
        for name, predicate in checks.items()
    )
    return runs.selectExpr("*", f"CASE {cases} ELSE 'ok' END AS status")


def evaluate_runs(
    runs: DataFrame, arrivals: DataFrame, hash_coeffs: Sequence[HashCoefficients]
) -> DataFrame:
    """Evaluate all valid run configurations together, each on its port, and return result sizes.

    A run accepts whole batches until it has n items. Invalid configurations get null results.
    """
    validated = validate_runs(runs, len(hash_coeffs))
    valid_runs = validated.filter("status = 'ok' AND port IS NOT NULL")
    sizes = _compute_result_sizes(
        valid_runs.select("run_id", "port", "n", "phi", "d", "w"), arrivals, hash_coeffs
    )
    result_exprs = {
        "r": "ceil(ln(try_divide(1, delta * phi)) / epsilon)",
        "processed": "coalesce(processed, 0)",
        "n_exact": "coalesce(n_exact, 0)",
        "n_count_min": "coalesce(n_count_min, 0)",
    }
    return validated.join(sizes, "run_id", "left").selectExpr(
        "run_id",
        "status",
        *(f"IF(status = 'ok', {v}, NULL) AS {k}" for k, v in result_exprs.items()),
    )


def _compute_result_sizes(
    runs: DataFrame, arrivals: DataFrame, hash_coeffs: Sequence[HashCoefficients]
) -> DataFrame:
    with cached(count_occurrences(arrivals, ["port", "batch_id", "item"])) as counts:
        batch_sizes = aggregate(counts, ["port", "batch_id"], cnt="sum(cnt)")
        run_batches = lookup_join(batch_sizes, snapshot(runs), ["port"])
        cutoffs = find_first_crossing(run_batches, ["run_id"], ["batch_id"], "cnt", "n")
        cutoffs = cutoffs.selectExpr("run_id", "batch_id AS last_batch")
        runs_with_cutoff = snapshot(runs.join(cutoffs, "run_id", "left"))

        accepted = lookup_join(counts, runs_with_cutoff, ["port"]).filter(
            "(batch_id > last_batch) IS NOT TRUE"
        )
        cells_sql = ", ".join(
            f"struct({coeffs.hash_row}L, {coeffs.bucket('w')})"
            for coeffs in hash_coeffs
        )
        items = mark_alarms(
            accepted.drop("port", "last_batch"),
            f"inline(slice(array({cells_sql}), 1, d)) AS (hash_row, bucket)",
            "ceil(phi * n)",
            by=["run_id"],
        )
        sizes = aggregate(
            items,
            ["run_id"],
            processed="sum(true_freq)",
            n_exact="count_if(true_freq >= floor(phi * n))",
            n_count_min="count_if(alarmed)",
        )
        return checkpoint(sizes)


def _aggregate_report_rows(
    items: DataFrame, row_specs: Sequence[Mapping[str, object]]
) -> DataFrame:
    """Compute several rows of SQL aggregates, all with the same columns, in one pass."""
    structs = (
        ", ".join(f"{sql} AS {name}" for name, sql in spec.items())
        for spec in row_specs
    )
    report_sql = f"array({', '.join(f'struct({fields})' for fields in structs)})"
    return aggregate(items, [], report=report_sql).selectExpr("inline(report)")
