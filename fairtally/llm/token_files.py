"""Token files: a corpus's token ids in document order, compressed with static range ANS (rANS).

The output directory holds two Parquet tables, so it works on any file system and is committed
like any other Spark output:

``blocks/part=N``
    One row per block of whole documents, in ascending order across partitions. ``start`` is the
    block's global token offset, ``doc_ids`` and ``doc_tokens`` index its documents, and
    ``payload`` is its stream of little-endian 32-bit words. Each entry in ``checkpoints`` holds
    the lane states and word offset at the start of a segment, and the CRC-32 of its token ids.
``frequencies``
    ``(id, frequency)``, the frequency table shared by all blocks. It is written last, so its
    presence marks the output as complete.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fairtally.functions.kernels.batches import coalesce_batches
from fairtally.functions.sql import aggregate, create_parameter_df
from fairtally.llm.kernels.arrays import (
    to_binary_array,
    flatten,
    sizes_to_offsets,
    small_batches,
    slice_by_budget,
)
from fairtally.llm.kernels.rans import (
    SCALE_BITS,
    Checkpoint,
    RansCoder,
    scale_frequencies,
)
from fairtally.llm.plans.ids import select_id_and_text
from fairtally.llm.plans.ordering import KeyRanges
from fairtally.llm.plans.storage import LARGE_ROW_PARQUET_OPTIONS, stage_as_parquet
from fairtally.llm.tokenizing import DocumentEncoder
from fairtally.plans.staging import new_scratch_path
from fairtally.sources.files import StorageDirectory

_INDEX_SCHEMA = (
    "part int, start bigint, n_tokens bigint, first_id bigint, last_id bigint, "
    "doc_ids array<bigint>, doc_tokens array<bigint>"
)
_RAW_BLOCK_SCHEMA = (
    f"{_INDEX_SCHEMA}, ids binary, used array<bigint>, uses array<bigint>"
)
_COMPRESSED_BLOCK_SCHEMA = (
    f"{_INDEX_SCHEMA}, payload binary, "
    "checkpoints array<struct<word bigint, states binary, n_tokens bigint, crc32 bigint>>"
)
_FREQUENCY_SCHEMA = "id bigint, frequency bigint"
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    block_tokens: int = 1 << 20,
    lanes: int = 1024,
    checkpoint_steps: int = 512,
) -> None:
    """Write each document's tokens, followed by ``end_id``, to a new directory in ``doc_id`` order.

    A block holds about ``block_tokens`` tokens, or more if a single document is longer. It
    interleaves up to ``lanes`` coders and stores a checkpoint every ``checkpoint_steps`` tokens
    per lane, at a cost of 8 bytes per lane. Frequencies are counted over all documents.

    Every row is written: null ids sort first, and rows with the same id are ordered by text. A
    null or empty text is encoded as just ``end_id``, and other columns are ignored. Texts are
    shuffled and tokenized only once.
    """
    if min(block_tokens, lanes, checkpoint_steps) < 1:
        raise ValueError("block_tokens, lanes and checkpoint_steps must be at least 1")
    spark = docs.sparkSession
    texts = select_id_and_text(docs)
    if StorageDirectory(spark, path).names():
        raise FileExistsError(f"{path} already exists and is not empty")
    encoder = DocumentEncoder(spark, tokenizer_file, end_id)
    ranges = KeyRanges(texts, "doc_id")
    sorted_df = ranges.partitioned("part").sortWithinPartitions("doc_id", "text")
    tokenized_df = sorted_df.mapInArrow(
        partial(_tokenize_into_blocks, encoder, block_tokens), _RAW_BLOCK_SCHEMA
    )

    scratch_dir = StorageDirectory(spark, new_scratch_path(spark, "token-blocks"))
    try:
        raw_df = stage_as_parquet(tokenized_df, scratch_dir.path)
        block_counts = raw_df.selectExpr("inline(arrays_zip(used, uses))")
        token_counts = (
            aggregate(block_counts, ["used"], n="sum(uses)")
            .toArrow()
            .sort_by("used")
            .to_pydict()
        )
        table = {
            "id": token_counts["used"],
            "frequency": scale_frequencies(token_counts["n"]),
        }
        partition_offset, _ = ranges.starts(
            raw_df.groupBy("part").sum("n_tokens"), "part"
        )

        broadcast_table = spark.sparkContext.broadcast(table)
        compress = partial(
            _compress_blocks, broadcast_table, encoder.dtype, lanes, checkpoint_steps
        )
        blocks_df = raw_df.withColumn("start", partition_offset + col("start")).drop(
            "used", "uses"
        )
        compressed_df = blocks_df.mapInArrow(
            compress, _COMPRESSED_BLOCK_SCHEMA
        ).sortWithinPartitions("part", "start")
        writer = compressed_df.write.options(**LARGE_ROW_PARQUET_OPTIONS).partitionBy(
            "part"
        )
        writer.parquet(f"{path}/blocks", compression="none")
        frequencies_df = create_parameter_df(spark, _FREQUENCY_SCHEMA, **table)
        frequencies_df.coalesce(1).write.parquet(f"{path}/frequencies")
    finally:
        scratch_dir.remove("")


def read_token_files(
    spark: SparkSession, path: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, ids)``, with little-endian unsigned 32-bit token ids.

    Blocks are decoded independently and without a shuffle; a checksum mismatch fails the job.
    If ``between`` gives an inclusive ``doc_id`` range, blocks outside it are skipped, and the
    rest are decoded starting from the checkpoint before the first requested document.
    """
    table = (
        spark.read.schema(_FREQUENCY_SCHEMA).parquet(f"{path}/frequencies").toArrow()
    )
    if table.num_rows and pc.sum(table["frequency"]).as_py() != 1 << SCALE_BITS:
        raise ValueError(f"the frequency table of {path} is corrupt")
    broadcast_table = spark.sparkContext.broadcast(table.sort_by("id").to_pydict())
    blocks_df = spark.read.schema(_COMPRESSED_BLOCK_SCHEMA).parquet(f"{path}/blocks")
    if between:
        blocks_df = blocks_df.filter(
            (col("last_id") >= between[0]) & (col("first_id") <= between[1])
        )
    return blocks_df.mapInArrow(
        partial(_decompress_blocks, broadcast_table, between), _DOCUMENT_SCHEMA
    )


def _tokenize_into_blocks(
    encoder: DocumentEncoder, block_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenize one sorted partition into blocks, with ``start`` relative to the partition."""
    tokenized_batches = (
        batch.drop_columns("text").append_column(
            "ids", to_binary_array(*encoder.encode(batch["text"]))
        )
        for batch in small_batches(batches)
    )
    start = 0
    for buffered in coalesce_batches(
        tokenized_batches, 8 * block_tokens * np.dtype(encoder.dtype).itemsize
    ):
        (docs,) = buffered.combine_chunks().to_batches()
        token_ids, offsets = flatten(docs["ids"], encoder.dtype)
        doc_tokens = np.diff(offsets)
        for doc_slice in slice_by_budget(doc_tokens, block_tokens):
            block = token_ids[offsets[doc_slice.start] : offsets[doc_slice.stop]]
            doc_ids = docs["doc_id"][doc_slice]
            token_counts = np.bincount(block)
            yield pa.record_batch(
                {
                    "part": docs["part"][:1],
                    "start": [start],
                    "n_tokens": [len(block)],
                    "first_id": pa.array([pc.min(doc_ids)]),
                    "last_id": pa.array([pc.max(doc_ids)]),
                    "doc_ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
                    "doc_tokens": [doc_tokens[doc_slice]],
                    "ids": [block.tobytes()],
                    "used": [np.flatnonzero(token_counts)],
                    "uses": [token_counts[token_counts > 0]],
                }
            )
            start += len(block)


def _compress_blocks(
    table: Broadcast,
    dtype: str,
    lanes: int,
    steps: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    coder = RansCoder(table.value["id"], table.value["frequency"])
    for batch in batches:
        for i, raw_ids in enumerate(batch["ids"]):
            token_ids = np.frombuffer(raw_ids.as_buffer(), dtype)
            # Use equal-sized segments and only as many lanes as they fill, to store fewer states.
            num_segments = max(1, round(len(token_ids) / (lanes * steps)))
            num_lanes = min(lanes, -(-len(token_ids) // steps))
            payload, checkpoints = coder.encode(
                token_ids, num_lanes, -(-len(token_ids) // (num_lanes * num_segments))
            )
            index_row = batch.drop_columns("ids")[i : i + 1]
            checkpoint_structs = pa.RecordBatch.from_pylist(
                [c._asdict() for c in checkpoints]
            ).to_struct_array()
            checkpoint_list = pa.ListArray.from_arrays(
                [0, len(checkpoint_structs)], checkpoint_structs
            )
            compressed_row = index_row.append_column("payload", pa.array([payload]))
            yield compressed_row.append_column("checkpoints", checkpoint_list)


def _decompress_blocks(
    table: Broadcast, between: tuple[int, int] | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    coder = RansCoder(table.value["id"], table.value["frequency"])
    for block in (block for batch in batches for block in batch.to_struct_array()):
        doc_ids = block["doc_ids"].values
        offsets = sizes_to_offsets(block["doc_tokens"].values.to_numpy())
        if between:
            non_null_ids = doc_ids.drop_null().to_numpy()
            first_doc = doc_ids.null_count + np.searchsorted(non_null_ids, between[0])
            end_doc = doc_ids.null_count + np.searchsorted(
                non_null_ids, between[1], "right"
            )
            if first_doc >= end_doc:
                continue
            doc_ids = doc_ids[first_doc:end_doc]
            offsets = offsets[first_doc : end_doc + 1]

        checkpoints = [Checkpoint(**fields) for fields in block["checkpoints"].as_py()]
        segment_offsets = sizes_to_offsets(
            [checkpoint.n_tokens for checkpoint in checkpoints]
        )
        first_segment = np.searchsorted(segment_offsets, offsets[0], "right") - 1
        end_segment = np.searchsorted(segment_offsets, offsets[-1])
        payload = block["payload"].as_py()
        token_ids = np.concatenate(
            [coder.decode(payload, c) for c in checkpoints[first_segment:end_segment]]
        )
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "start": block["start"].as_py() + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_binary_array(
                    token_ids[offsets[0] - segment_offsets[first_segment] :],
                    offsets - offsets[0],
                ),
            }
        )
