"""Persist sketches so they can be merged and queried without rescanning the input."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from fairtally.functions.hashing import SketchShape
from fairtally.operators.assignment import nearest_center
from fairtally.operators.churn import estimate_item_churn, sketch_items_per_minute
from fairtally.operators.count_min import build_sketch, estimate_periods, merge_sketches
from fairtally.operators.distinct import build_distinct_summaries, roll_up_summaries
from fairtally.operators.frequency import with_minute_start
from fairtally.operators.quantiles import build_daily_summaries
from fairtally.sources.store import SettingsMismatchError, StateStore, Table
from fairtally.streaming.counters import PORT_SKETCHES

MINUTE_SKETCHES = Table(
    "minute_sketches",
    "minute_start timestamp_ntz, hash_row bigint, bucket int, cnt bigint",
)
DISTINCT_SUMMARIES = Table(
    "distinct_summaries",
    "port bigint, minute_start timestamp_ntz, processed bigint, items binary, largest_item bigint",
)
ITEM_SETS = Table("item_sets", "minute_start timestamp_ntz, items binary")
DAILY_DISTANCES = Table(
    "daily_distances", "day date, scope string, n bigint, radius double, dists binary"
)


def save_port_sketches(arrivals: DataFrame, folder: str, shape: SketchShape) -> None:
    """Store one sketch per port."""
    _save_sketches(
        build_sketch(arrivals, shape, ["port"]), PORT_SKETCHES, folder, shape
    )


def save_minute_sketches(arrivals: DataFrame, folder: str, shape: SketchShape) -> None:
    """Store one sketch per clock minute of ``sent_at``."""
    sketches = build_sketch(with_minute_start(arrivals), shape, ["minute_start"])
    _save_sketches(sketches, MINUTE_SKETCHES, folder, shape)


def merge_port_sketches(
    spark: SparkSession, folder: str, *extra_folders: str
) -> DataFrame:
    """Merge port sketches written by this module or a streaming job. Shapes must match."""
    sketches, _ = _load_sketches(spark, PORT_SKETCHES, [folder, *extra_folders])
    return merge_sketches(sketches).withColumnRenamed("n_sketches", "n_ports")


def estimate_period_counts(
    probes: DataFrame, folder: str, *extra_folders: str
) -> DataFrame:
    """Estimate the count of each probe's item over its period from stored minute sketches."""
    sketches, shape = _load_sketches(
        probes.sparkSession, MINUTE_SKETCHES, [folder, *extra_folders]
    )
    return estimate_periods(probes, sketches, shape)


def save_distinct_summaries(arrivals: DataFrame, folder: str) -> None:
    """Store one distinct-items summary per port and clock minute."""
    store = StateStore(arrivals.sparkSession, folder)
    with store.transaction():
        store.replace(DISTINCT_SUMMARIES, build_distinct_summaries(arrivals))


def roll_up_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Return distinct item counts at every rollup level from the stored summaries."""
    return roll_up_summaries(StateStore(spark, folder).read(DISTINCT_SUMMARIES))


def save_item_sets(arrivals: DataFrame, folder: str) -> None:
    """Append a sketch of each clock minute's items to the store.

    Late arrivals can be appended at any time, and appending the same arrival is idempotent.
    """
    store = StateStore(arrivals.sparkSession, folder)
    with store.transaction():
        store.add(ITEM_SETS, sketch_items_per_minute(arrivals))


def estimate_stored_item_churn(
    spark: SparkSession, folder: str, minutes: int = 1
) -> DataFrame:
    """Estimate the number of items retained, gained and lost per period from stored sketches."""
    return estimate_item_churn(StateStore(spark, folder).read(ITEM_SETS), minutes)


def save_daily_distances(pickups: DataFrame, depots: DataFrame, folder: str) -> None:
    """Append daily summaries of the distance from each pickup to its nearest depot.

    Late pickups can be appended at any time, but each only once: the write is not idempotent.
    The write is rejected if ``depots`` differs from the set the store was created with.
    """
    (fingerprint,) = depots.selectExpr("bit_xor(xxhash64(depot_id, features))").first()
    store = StateStore(pickups.sparkSession, folder, {"depots": fingerprint})
    assignments = nearest_center(pickups, depots, ["day", "grp"], "depot_id")
    with store.transaction():
        store.add(DAILY_DISTANCES, build_daily_summaries(assignments))


def load_daily_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Load the stored summaries for use with :mod:`fairtally.operators.quantiles`."""
    return StateStore(spark, folder).read(DAILY_DISTANCES)


def _save_sketches(
    sketches: DataFrame, table: Table, folder: str, shape: SketchShape
) -> None:
    store = StateStore(sketches.sparkSession, folder, {"sketch": shape.settings()})
    with store.transaction():
        store.replace(table, sketches)


def _load_sketches(
    spark: SparkSession, table: Table, folders: list[str]
) -> tuple[DataFrame, SketchShape]:
    stores = [StateStore(spark, folder) for folder in folders]
    for store in stores:
        if not store.part_count(table):
            raise FileNotFoundError(f"no table {table.name} is stored in {store.root}")
    shapes = {SketchShape.from_settings(store.settings["sketch"]) for store in stores}
    if len(shapes) > 1:
        raise SettingsMismatchError(
            "sketches with different widths or hash pairs cannot be combined"
        )
    return (
        reduce(DataFrame.unionByName, (store.read(table) for store in stores)),
        shapes.pop(),
    )
