"""From raw documents to training sequences: filter, deduplicate three ways, and pack.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve their input columns, regardless of column names.

Null text is treated as empty but stays null, so only one null or blank document is retained. Ties
are broken by the smallest ``doc_id``. Rows with the same id are collapsed during exact
deduplication, and rows with a null id are never treated as duplicates. Empty input produces empty
output.
"""

from __future__ import annotations

import argparse
from collections.abc import Iterator, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from fairtally.llm import queries
from fairtally.llm.exact_dedup import drop_exact_duplicates
from fairtally.llm.passages import remove_repeated_passages
from fairtally.llm.simhash import drop_near_duplicates
from fairtally.llm.toxicity import drop_toxic
from fairtally.plans.staging import new_scratch_path
from fairtally.session import build_session
from fairtally.sources.store import StateStore, Table


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``."""
    return drop_toxic(
        docs, queries.train_toxicity_model(spark, sf_dir), queries.TOXIC_FROM
    )


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest."""
    return drop_exact_duplicates(docs)


def simhash_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each connected component of SimHash near-duplicates."""
    return drop_near_duplicates(docs, **queries.SIMHASH_PARAMS)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents left empty."""
    return remove_repeated_passages(docs, queries.PASSAGE_SEARCH)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences with a balanced source mix and return the packing index."""
    return queries.build_packing_index(docs)


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("simhash_dedup", simhash_dedup),
    ("substring_dedup", substring_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packing index.

    Each stage's output is written as Parquet to a new directory under ``spark.checkpoint.dir``.
    """
    *_, (_, packed_df) = stage_outputs(spark, sf_dir, new_scratch_path(spark, "corpus"))
    return packed_df


def stage_outputs(
    spark: SparkSession, sf_dir: str, state_dir: str
) -> Iterator[tuple[str, DataFrame]]:
    """Yield each stage's name and output, checkpointed to and read back from ``state_dir``.

    Stages committed by a previous run are skipped, so a crash loses at most one stage of work.
    A state directory is rejected if the stages, their parameters, or the input files' names, sizes
    or modification times have changed since it was created.
    """
    settings = {
        **{
            table: _hash_file_listing(spark, sf_dir, table)
            for table in ("documents", "labels")
        },
        "stages": [name for name, _ in STAGES],
        "toxicity": [queries.TOXIC_FROM, queries.HOLDOUT_PREDICATE],
        "simhash": queries.SIMHASH_PARAMS,
        "passages": asdict(queries.PASSAGE_SEARCH),
        "packing": queries.PACKING_PARAMS,
    }
    store = StateStore(spark, state_dir, settings)
    docs = queries.documents(spark, sf_dir)
    for name, stage in STAGES:
        if name not in store.progress:
            output_df = stage(spark, docs, sf_dir)
            with store.transaction():
                store.progress[name] = output_df.schema.toDDL()
                store.replace(Table(name, store.progress[name]), output_df)
        docs = store.read(Table(name, store.progress[name]))
        yield name, docs


def _hash_file_listing(spark: SparkSession, sf_dir: str, table: str) -> int | None:
    """Hash a table's file metadata without reading the file contents."""
    files_df = spark.read.load(
        f"{sf_dir}/{table}.parquet", "binaryFile", recursiveFileLookup=True
    )
    return files_df.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline from the command line, printing each stage's row count."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "state", help="the folder for each stage's output; name it again to resume"
    )
    parser.add_argument(
        "--save", help="a new folder for the packed pieces, as plain Parquet"
    )
    args = parser.parse_args(argv)
    for name, output_df in stage_outputs(
        build_session("corpus"), args.data, args.state
    ):
        print(f"{name}: {output_df.count()} rows")
    if args.save:
        output_df.write.parquet(args.save)


if __name__ == "__main__":
    main()
