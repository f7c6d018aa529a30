"""Schemas, readers and row validation rules for the input tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fairtally.functions.hashing import DEFAULT_PRIME, HashCoefficients, SketchShape
from fairtally.functions.vectors import is_valid_point
from fairtally.plans.limits import DELIVERY_BYTES
from fairtally.sources.files import UNLIMITED_FILE_AGE_OPTIONS

_TEXT_LINES_SCHEMA = "line_id bigint, file_name string, line string"

SCHEMAS = {
    "depots": "depot_id bigint, lat double, lon double, grp string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "hash_pairs": "hash_row bigint, a bigint, b bigint",
    "item_arrivals": "seq bigint, batch_id bigint, port bigint, sent_at timestamp_ntz, item bigint",
    "item_lines": "seq bigint, batch_id bigint, line string",
    "item_probes": "probe_id bigint, item bigint, from_at timestamp_ntz, to_at timestamp_ntz",
    "labelled_points": "point_id bigint, batch_id bigint, features array<double>, grp string",
    "pickups": (
        "pickup_id bigint, batch_id bigint, picked_at timestamp_ntz, "
        "lat double, lon double, grp string"
    ),
    "point_lines": _TEXT_LINES_SCHEMA,
    "proposed_centers": "center_id bigint, plan_id bigint, features array<double>, grp string",
    "stream_runs": (
        "run_id bigint, n bigint, phi double, epsilon double, delta double, "
        "d int, w int, port bigint"
    ),
    "upload_lines": _TEXT_LINES_SCHEMA,
}

VALID_POINT_PREDICATE = is_valid_point("features", 8)
_VALID_EMBEDDING_PREDICATE = is_valid_point("embedding", 64)
_VALID_LOCATION_PREDICATE = "abs(lat) < double('inf') AND abs(lon) < double('inf')"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table's files in place, in micro-batches of whole files up to the byte limit."""
    max_bytes = DELIVERY_BYTES.of(spark)
    reader = spark.readStream.options(
        maxBytesPerTrigger=max_bytes, **UNLIMITED_FILE_AGE_OPTIONS
    )
    # Use a glob pattern so that single-file tables can be streamed too.
    return reader.schema(SCHEMAS[name]).parquet(f"{data_dir}/{{{name}.parquet}}")


def read_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw item arrivals, including duplicates and null items."""
    return read(spark, data_dir, "item_arrivals")


def points(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    """Return the labelled points that have eight finite coordinates."""
    valid_df = read(spark, data_dir, "labelled_points").filter(VALID_POINT_PREDICATE)
    return valid_df.selectExpr("point_id AS id", "features", "grp", *extra)


def proposed_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the proposed centers that have eight finite coordinates."""
    return read(spark, data_dir, "proposed_centers").filter(VALID_POINT_PREDICATE)


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the embeddings that have 64 finite values, as points with integer labels."""
    valid_df = read(spark, data_dir, "embeddings").filter(_VALID_EMBEDDING_PREDICATE)
    features_expr = "CAST(embedding AS ARRAY<DOUBLE>) AS features"
    return valid_df.selectExpr("vec_id AS id", features_expr, "label AS grp")


def depots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the depots that have a finite latitude and longitude."""
    valid_df = read(spark, data_dir, "depots").filter(_VALID_LOCATION_PREDICATE)
    return valid_df.selectExpr("depot_id", "array(lat, lon) AS features")


def to_pickup_points(
    uploads: DataFrame, *extra: str, copies: bool = False
) -> DataFrame:
    """Convert pickup uploads with valid coordinates to points, including the ``extra`` columns.

    Requesting ``day`` in ``extra`` drops pickups with a null timestamp. Callers that are not
    affected by duplicates can pass ``copies=True`` to skip deduplication and avoid a shuffle.
    """
    valid_df = uploads.filter(_VALID_LOCATION_PREDICATE)
    if "day" in extra:
        valid_df = valid_df.filter("picked_at IS NOT NULL").selectExpr(
            "*", "date(picked_at) AS day"
        )
    if not copies:
        valid_df = valid_df.select("pickup_id", "lat", "lon", "grp", *extra).distinct()
    return valid_df.selectExpr(
        "pickup_id AS id", "array(lat, lon) AS features", "grp", *extra
    )


def pickups(
    spark: SparkSession, data_dir: str, *extra: str, copies: bool = False
) -> DataFrame:
    """Return the pickups table as points."""
    return to_pickup_points(read(spark, data_dir, "pickups"), *extra, copies=copies)


def hash_pairs(
    spark: SparkSession, data_dir: str, depth: int
) -> tuple[HashCoefficients, ...]:
    """Return the first ``depth`` hash pairs, raising ``ValueError`` if there are fewer."""
    rows = read(spark, data_dir, "hash_pairs").orderBy("hash_row").take(depth)
    if len(rows) < depth:
        raise ValueError(
            f"{depth} hash pairs are needed, but the table has {len(rows)}"
        )
    return tuple(HashCoefficients(*row) for row in rows)


def load_sketch_shape(
    spark: SparkSession,
    data_dir: str,
    depth: int,
    width: int,
    prime: int = DEFAULT_PRIME,
) -> SketchShape:
    """Build a sketch shape from the first ``depth`` hash pairs."""
    return SketchShape(hash_pairs(spark, data_dir, depth), width, prime)
