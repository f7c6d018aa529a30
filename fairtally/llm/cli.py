"""Corpus jobs that read a Parquet table and write the result to a new one."""

from __future__ import annotations

from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fairtally.llm.divergence import DivergenceConfig, source_divergence
from fairtally.llm.hard_negatives import (
    NegativeMiningConfig,
    mine_hard_negatives,
    build_training_examples,
)
from fairtally.llm.line_dedup import (
    LineDedupConfig,
    drop_repeated_lines,
    build_keep_bitmaps,
)
from fairtally.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its result."""
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        config = args.options(
            **{name: getattr(args, name) for name in asdict(args.options())}
        )
    except ValueError as error:
        parser.exit(2, f"{parser.prog}: {error}\n")
    spark = SparkSession.getActiveSession() or build_session(
        f"fairtally {args.command}"
    )
    args.run(spark.read.parquet(args.source), config, args).write.parquet(args.output)


def build_parser() -> ArgumentParser:
    """Build the argument parser. Each subcommand has a flag for every field of its config."""
    parser = ArgumentParser(prog="fairtally.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler, config_cls: type, columns: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            epilog=config_cls.__doc__,
        )
        subparser.add_argument("source", help=f"a Parquet table with {columns}")
        subparser.add_argument("output", help="a new folder for the result")
        for field, default in asdict(config_cls()).items():
            is_bool = isinstance(default, bool)
            kwargs = (
                {"action": BooleanOptionalAction}
                if is_bool
                else {"type": type(default)}
            )
            flag = f"--{field.replace('_', '-')}"
            subparser.add_argument(
                flag, default=default, help=f"default: {default}", **kwargs
            )
        subparser.set_defaults(run=handler, options=config_cls)
        return subparser

    add_command("divergence", _divergence, DivergenceConfig, "text, lang and source")

    subparser = add_command(
        "line-dedup", _line_dedup, LineDedupConfig, "doc_id and text"
    )
    subparser.add_argument(
        "--bitmaps", action="store_true", help="write the keep bitmaps, not texts"
    )

    subparser = add_command(
        "hard-negatives",
        _hard_negatives,
        NegativeMiningConfig,
        "vec_id, embedding and label",
    )
    subparser.add_argument(
        "--anchors", metavar="SQL", default="true", help="which rows are anchors"
    )
    subparser.add_argument(
        "--texts", metavar="TABLE", help="write examples with these (vec_id, text)"
    )
    return parser


def _divergence(docs: DataFrame, audit: DivergenceConfig, args: Namespace) -> DataFrame:
    """For each source, rank same-language sources by distance and list over-represented terms."""
    return source_divergence(docs, audit)


def _line_dedup(docs: DataFrame, rule: LineDedupConfig, args: Namespace) -> DataFrame:
    """Deduplicate lines shared by many documents, keeping each in only one document."""
    return (
        build_keep_bitmaps(docs, rule)
        if args.bitmaps
        else drop_repeated_lines(docs, rule)
    )


def _hard_negatives(
    vectors: DataFrame, mining: NegativeMiningConfig, args: Namespace
) -> DataFrame:
    """Mine hard negatives: rows with other labels scoring nearly as high as an anchor's positives."""
    negatives = mine_hard_negatives(vectors, expr(args.anchors), mining)
    if not args.texts:
        return negatives
    return build_training_examples(
        negatives, vectors.sparkSession.read.parquet(args.texts)
    )
