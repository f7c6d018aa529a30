"""Fair k-center clustering, and frequent and distinct items in streams."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import timedelta
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from fairtally.functions.hashing import DEFAULT_SEED, SketchShape
from fairtally.jobs import item_reports, point_files
from fairtally.operators.areas import profile_areas, find_dense_areas
from fairtally.operators.lateness import compute_port_delays
from fairtally.operators.sticky import SamplingParams
from fairtally.plans.limits import DELIVERY_BYTES
from fairtally.plans.staging import new_scratch_path
from fairtally.queries import reports
from fairtally.session import build_session
from fairtally.sources.feeds import (
    Feed,
    LiveFeed,
    ReplayFeed,
    read_socket_lines,
    read_text_lines,
)
from fairtally.sources.files import UNLIMITED_FILE_AGE_OPTIONS
from fairtally.sources.frames import to_points
from fairtally.sources.point_files import read_lines
from fairtally.sources.tables import SCHEMAS
from fairtally.streaming.bursts import BurstsJob
from fairtally.streaming.ingest import IngestItemsJob
from fairtally.streaming.matches import CrossPortMatchesJob
from fairtally.streaming.recent import RecentCountsJob

_POINT_SOURCE_HELP = (
    "text file or folder of 'x1,...,xD,label' lines, or a .parquet table of such lines"
)
_ITEM_SOURCE_HELP = (
    "tcp://HOST:PORT, a folder of text files, or a .parquet archive of numbered lines"
)
_ARRIVAL_SOURCE_HELP = "Parquet archive of (seq, batch_id, port, sent_at, item)"


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and print or save its result."""
    parser = build_parser()
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        f"fairtally {args.command}"
    )
    try:
        result_df = args.run(spark, args)
    except ValueError as error:
        parser.exit(2, f"{parser.prog}: {error}\n")
    if args.save:
        result_df.write.parquet(args.save)
    else:
        _print_rows(result_df, args.show)


def _print_rows(df: DataFrame, max_rows: int | None) -> None:
    """Print rows sorted by the first two columns, fetching one partition at a time."""
    sorted_df = df.orderBy(*df.columns[:2])
    print("", *df.columns, "", sep="|")
    for row in (
        sorted_df if max_rows is None else sorted_df.limit(max_rows)
    ).toLocalIterator():
        print("", *("NULL" if value is None else value for value in row), "", sep="|")


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(prog="fairtally", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler) -> ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.add_argument(
            "--save", metavar="DIR", help="write the result to a new Parquet folder"
        )
        sub.add_argument(
            "--show", metavar="ROWS", type=int, help="print only so many rows"
        )
        sub.set_defaults(run=handler)
        return sub

    sub = add_command("cluster", _cluster)
    _add_point_source_args(sub)
    sub.add_argument("k_a", type=int, help="centers for group A")
    sub.add_argument("k_b", type=int, help="centers for group B")
    sub.add_argument("shards", type=int, help="shards of the first stage")
    sub.add_argument(
        "--output", metavar="DIR", help="where to keep the points and the quarantine"
    )
    sub.add_argument(
        "--seed", type=int, help="draw the shards and each first center at random"
    )
    sub.add_argument("--per-file", action="store_true", help="cluster every file alone")

    sub = add_command("load-points", _load_points)
    _add_point_source_args(sub)
    sub.add_argument("output", help="folder for the points and the quarantine")

    sub = add_command("frequent-items", _frequent_items)
    _add_search_args(sub, "items to take; the batch that crosses n counts whole")
    _add_item_source_args(sub)
    sub.add_argument(
        "--with-distinct", action="store_true", help="add the distinct-items report"
    )

    sub = add_command("text-reports", _text_reports)
    _add_search_args(sub, "items to expect; all lines are taken")
    sub.add_argument("folder", help="folder of text files with one integer per line")
    sub.add_argument("--state", metavar="DIR", help="folder to resume from")

    sub = add_command("distinct-items", _distinct_items)
    _add_item_source_args(sub)
    sub.add_argument("threshold", type=int, help="items to take")

    _add_item_source_args(add_command("ingest-items", _ingest_items), needs_state=True)

    sub = add_command("expiring-distinct", _expiring_distinct)
    _add_arrival_source_args(sub)
    sub.add_argument(
        "delay",
        type=_parse_seconds,
        help="seconds for which a silent item is remembered",
    )

    sub = add_command("bursts", _bursts)
    _add_arrival_source_args(sub)
    sub.add_argument(
        "gap", type=_parse_seconds, help="the most seconds of silence within a burst"
    )
    sub.add_argument(
        "delay", type=_parse_seconds, help="seconds by which an arrival may be late"
    )

    sub = add_command("cross-port-matches", _cross_port_matches)
    _add_arrival_source_args(sub)
    sub.add_argument(
        "window", type=_parse_seconds, help="seconds by which a partner may come first"
    )
    sub.add_argument(
        "delay", type=_parse_seconds, help="seconds by which an arrival may be late"
    )

    sub = add_command("recent-counts", _recent_counts)
    _add_arrival_source_args(sub)
    sub.add_argument("lookbacks", type=int, nargs="+", help="seconds to look back")
    sub.add_argument(
        "--horizon", type=int, default=300, help="the longest look-back ever wanted"
    )
    sub.add_argument(
        "--epsilon", type=float, default=0.05, help="the largest relative error"
    )

    sub = add_command("delays", _delays)
    sub.add_argument("source", help=_ARRIVAL_SOURCE_HELP)
    sub.add_argument(
        "permilles", type=int, nargs="+", help="shares to let in, from 1 to 1000"
    )

    sub = add_command("dense-areas", _dense_areas)
    sub.add_argument("source", help="Parquet table of points with unique ids")
    sub.add_argument(
        "radius", type=float, help="the distance up to which points are near"
    )
    sub.add_argument(
        "min_points", type=int, help="near points, itself included, of a core point"
    )
    sub.add_argument(
        "--columns", nargs=4, default=["id", "x", "y", "grp"], help="%(default)s"
    )
    sub.add_argument(
        "--profiles", action="store_true", help="describe the areas, not the points"
    )

    sub = add_command("report", _report)
    sub.add_argument(
        "name", choices=sorted(reports()), metavar="NAME", help="one of %(choices)s"
    )
    sub.add_argument("data_dir", help="folder of the input tables")
    return parser


def _add_point_source_args(parser: ArgumentParser) -> None:
    parser.add_argument("path", help=_POINT_SOURCE_HELP)
    parser.add_argument(
        "--dimension", type=int, help="coordinates per point (default: commonest)"
    )
    parser.add_argument("--strict", action="store_true", help="fail on any bad line")


def _add_search_args(parser: ArgumentParser, n_help: str) -> None:
    parser.add_argument("n", type=int, help=n_help)
    parser.add_argument(
        "phi", type=float, help="share of n that makes an item frequent"
    )
    parser.add_argument(
        "epsilon", type=float, help="accuracy of Sticky Sampling, below phi"
    )
    parser.add_argument(
        "delta", type=float, help="chance that Sticky Sampling misses an item"
    )
    parser.add_argument("d", type=int, help="rows of the Count-Min sketch")
    parser.add_argument("w", type=int, help="counters in each row")
    parser.add_argument(
        "--seed", type=int, default=DEFAULT_SEED, help="seed of draws and hashes"
    )


def _parse_search_args(args: Namespace) -> tuple[SamplingParams, SketchShape]:
    return item_reports.build_search_config(
        args.n, args.phi, args.epsilon, args.delta, args.d, args.w, args.seed
    )


def _add_item_source_args(parser: ArgumentParser, needs_state: bool = False) -> None:
    parser.add_argument("source", help=_ITEM_SOURCE_HELP)
    parser.add_argument(
        "--state", metavar="DIR", required=needs_state, help="folder to resume from"
    )
    parser.add_argument("--strict", action="store_true", help="fail on any bad line")
    parser.add_argument(
        "--timeout", metavar="SECONDS", type=float, help="stop a live source early"
    )
    parser.add_argument(
        "--interval", help="keep following a folder, for example every '5 seconds'"
    )
    parser.add_argument(
        "--files-per-batch", type=int, help="default: each line is a batch"
    )


def _build_item_feed(spark: SparkSession, args: Namespace) -> Feed:
    url = urlsplit(args.source)
    if url.scheme == "tcp":
        if not (url.hostname and url.port):
            raise ValueError(f"expected tcp://HOST:PORT, not {args.source}")
        return read_socket_lines(spark, url.hostname, url.port, args.timeout)
    if args.source.rstrip("/").endswith(".parquet"):
        return ReplayFeed(spark.read.schema(SCHEMAS["item_lines"]).parquet(args.source))
    return read_text_lines(
        spark, args.source, args.files_per_batch, args.interval, args.timeout
    )


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _add_arrival_source_args(parser: ArgumentParser) -> None:
    parser.add_argument("source", help=_ARRIVAL_SOURCE_HELP)
    parser.add_argument(
        "--state", metavar="DIR", required=True, help="folder to resume from"
    )
    parser.add_argument(
        "--interval", help="follow a folder whose files bring whole batches in order"
    )
    parser.add_argument(
        "--timeout", metavar="SECONDS", type=float, help="stop following it"
    )


def _build_arrival_feed(spark: SparkSession, args: Namespace) -> Feed:
    if not args.interval:
        return ReplayFeed(
            spark.read.schema(SCHEMAS["item_arrivals"]).parquet(args.source)
        )
    reader = spark.readStream.schema(SCHEMAS["item_arrivals"])
    reader = reader.options(
        maxBytesPerTrigger=DELIVERY_BYTES.of(spark), **UNLIMITED_FILE_AGE_OPTIONS
    )
    return LiveFeed(reader.parquet(args.source), args.interval, args.timeout)


def _cluster(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run fair k-center clustering on labelled points and report the covering radius."""
    job = (
        point_files.clustering_per_file
        if args.per_file
        else point_files.clustering_report
    )
    lines_df = read_lines(spark, args.path)
    output_dir = args.output or new_scratch_path(spark, "points")
    quotas = {"A": args.k_a, "B": args.k_b}
    return job(
        lines_df,
        output_dir,
        quotas,
        args.shards,
        args.seed,
        args.dimension,
        args.strict,
    )


def _load_points(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load point files into a typed table, quarantining malformed lines."""
    lines_df = read_lines(spark, args.path)
    return point_files.load_points(
        lines_df, args.output, dimension=args.dimension, strict=args.strict
    )


def _frequent_items(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find a stream's frequent items using exact counts, Sticky Sampling and Count-Min."""
    job = (
        item_reports.both_reports if args.with_distinct else item_reports.frequent_items
    )
    state_dir = args.state or new_scratch_path(spark, "frequent")
    return job(
        spark,
        _build_item_feed(spark, args),
        state_dir,
        *_parse_search_args(args),
        args.strict,
    )


def _text_reports(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report the frequent and distinct items in text files, accounting for every line."""
    state_dir = args.state or new_scratch_path(spark, "text-reports")
    return item_reports.text_reports(
        spark, args.folder, state_dir, *_parse_search_args(args)
    )


def _distinct_items(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report a stream's total item count, distinct item count and maximum item."""
    feed = _build_item_feed(spark, args)
    state_dir = args.state or new_scratch_path(spark, "distinct")
    return item_reports.distinct_items(
        spark, feed, state_dir, args.threshold, args.strict
    )


def _ingest_items(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest a stream of text lines into an item table, quarantining malformed lines."""
    job = IngestItemsJob(spark, args.state, args.strict)
    _build_item_feed(spark, args).send_to(job)
    return job.result()


def _expiring_distinct(spark: SparkSession, args: Namespace) -> DataFrame:
    """Deduplicate recent arrivals using bounded state and report each arrival's outcome."""
    return item_reports.expiring_distinct(
        spark, _build_arrival_feed(spark, args), args.state, args.delay
    )


def _bursts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Sessionize arrivals into bursts by item and port, closing bursts that have ended."""
    job = BurstsJob(spark, args.state, args.gap, args.delay)
    _build_arrival_feed(spark, args).send_to(job)
    return job.result()


def _cross_port_matches(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report arrivals whose item was sent by another port within the preceding time window."""
    job = CrossPortMatchesJob(spark, args.state, args.window, args.delay)
    _build_arrival_feed(spark, args).send_to(job)
    return job.result()


def _recent_counts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Estimate each item's arrival count over the given lookback windows."""
    job = RecentCountsJob(spark, args.state, args.horizon, args.epsilon)
    _build_arrival_feed(spark, args).send_to(job)
    return job.estimates(args.lookbacks)


def _delays(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute the watermark delay needed to accept a given fraction of archived arrivals."""
    arrivals_df = spark.read.schema(SCHEMAS["item_arrivals"]).parquet(args.source)
    return compute_port_delays(arrivals_df, args.permilles)


def _dense_areas(spark: SparkSession, args: Namespace) -> DataFrame:
    """Cluster 2D points into dense areas of arbitrary shape, marking outliers as noise."""
    id_col, *feature_cols, label_col = args.columns
    points_df = to_points(
        spark.read.parquet(args.source), id_col, feature_cols, label_col
    )
    assigned_df = find_dense_areas(points_df, args.radius, args.min_points)
    return profile_areas(assigned_df) if args.profiles else assigned_df


def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined report on a directory of tables."""
    return reports()[args.name](spark, args.data_dir)
