"""Measure how each source's term distribution diverges from its language and from other sources.

Strings are materialized late. Each task pre-aggregates its own texts, and terms are then counted,
filtered and scored as fixed-width digests. The minimum and maximum strings are compared only for
frequent digests; they differ exactly when the digest has a hash collision and must be split.
Term text is joined back only for rows that can still appear in the report.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fairtally.functions.kernels.batches import coalesce_batches, group_bounds
from fairtally.functions.sql import aggregate
from fairtally.llm.kernels.arrays import (
    to_binary_array,
    flatten,
    sizes_to_offsets,
    run_bounds,
    small_batches,
)
from fairtally.llm.plans.ids import add_bloom_filter_flag
from fairtally.llm.plans.ordering import get_shuffle_partitions
from fairtally.plans.joins import lookup_join
from fairtally.plans.limits import Limit
from fairtally.plans.ranking import top_n_per_group
from fairtally.plans.staging import (
    Snapshot,
    checkpoint,
    releasing_shuffles,
    new_scratch_path,
    snapshot,
)

# Approximate limits on the number of sources per side of a tile and of terms per tile.
TILE_SOURCES = Limit("spark.fairtally.tileSources", 128)
TILE_TERMS = Limit("spark.fairtally.tileTerms", 4096)

# Bytes of text that a task processes per batch when counting terms.
_TERM_COUNT_BATCH_BYTES = 12 << 20

# Lookup table that maps term bytes to their lower-case form and delimiter bytes to 0.
_TERM_BYTE_MAP = np.array(
    [b if b > 127 else ord(chr(b).lower()) * chr(b).isalpha() for b in range(256)],
    dtype=np.uint8,
)

_TERM_COUNTS_SCHEMA = (
    "lang string, term string, docs bigint, uses bigint, "
    "by_source array<struct<source string, cnt bigint>>"
)
_TERM_KEY = ["digest", "variant"]
_REPORT_COLUMNS = "lang", "source", "part", "item", "value", "rank"


@dataclass(frozen=True)
class DivergenceConfig:
    """Settings for vocabulary filtering, smoothing and report size.

    A language's vocabulary is the V terms that occur in at least ``min_docs`` of its documents.
    Out of N occurrences of those terms, a term that occurs ``count`` times has the integer share
    ``1 + floor(scale * (count + smoothing) / (N + smoothing * V))``. Lowering ``digest_bits``
    causes more hash collisions, which costs time but never changes the result.
    """

    min_docs: int = 30
    smoothing: int = 5
    scale: int = 10**9
    top_terms: int = 50
    digest_bits: int = 64

    def __post_init__(self):
        if min(self.min_docs, self.smoothing, self.top_terms) < 1:
            raise ValueError("min_docs, smoothing and top_terms must be at least 1")
        if not 1 <= self.digest_bits <= 64 or not 1 <= self.scale <= 10**12:
            raise ValueError(
                "digest_bits must be from 1 to 64, and scale from 1 to 10**12"
            )

    def share(self, count: str, total: str) -> str:
        """Return SQL for a share with vocabulary size ``terms``, using decimals to avoid overflow."""
        numerator = (
            f"CAST({count} + {self.smoothing} AS DECIMAL(19, 0)) * {self.scale}BD"
        )
        return f"(1 + {numerator} DIV greatest(1, {total} + {self.smoothing} * terms))"


def source_divergence(
    docs: DataFrame, config: DivergenceConfig | None = None
) -> DataFrame:
    """Return ``(lang, source, part, item, value, rank)`` for every source of every language.

    Where ``part`` is ``pair``, the item is another source in the same language and the value is
    the L1 distance between the two sources' shares. Where it is ``term``, the item is one of the
    source's most over-represented terms and the value is its share in the source minus its share
    in the language. Ranks start at 1 for the largest value, with ties broken by item in ascending
    UTF-8 order.

    A term is a run of ASCII letters and non-ASCII characters, with A-Z lower-cased. A null
    ``text``, ``lang`` or ``source`` is treated as empty, as is a missing ``lang`` or ``source``
    column. A source without terms has uniform shares, and all distances are 0 in a language with
    an empty vocabulary. Every row counts as a document, including duplicates, and other columns
    are ignored. Intermediate term counts are left in a table under ``spark.checkpoint.dir``.
    """
    input_cols = {"text", *(name.lower() for name in docs.columns)}
    texts = docs.selectExpr(
        *(
            f"make_valid_utf8(coalesce(string({name if name in input_cols else 'NULL'}), '')) AS {name}"
            for name in ("lang", "source", "text")
        )
    )
    with releasing_shuffles(docs.sparkSession):
        return _build_report(texts, config or DivergenceConfig())


def _build_report(texts: DataFrame, config: DivergenceConfig) -> DataFrame:
    sources = (
        texts.select("lang", "source").distinct().sortWithinPartitions("lang", "source")
    )
    sources = snapshot(sources.selectExpr("*", "monotonically_increasing_id() AS grp"))
    term_counts, vocabulary = _build_vocabulary(
        _materialize_term_counts(texts, config), config
    )

    exploded = term_counts.selectExpr(*_TERM_KEY, "lang", "inline(by_source)")
    exploded = lookup_join(exploded, sources, ["lang", "source"])
    counts = aggregate(exploded, [*_TERM_KEY, "grp"], cnt="sum(cnt)")
    counts = checkpoint(counts.join(vocabulary.select(*_TERM_KEY, "uses"), _TERM_KEY))
    source_stats = _add_source_totals(sources.frame, counts, vocabulary)
    shares = lookup_join(counts, source_stats, ["grp"]).selectExpr(
        "*", f"{config.share('cnt', 'total')} AS p"
    )

    pairs = _compute_source_distances(shares, source_stats.frame, config).selectExpr(
        "*",
        "'pair' AS part",
        "row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item) AS rank",
    )
    terms = _rank_overused_terms(shares, source_stats, vocabulary, config).selectExpr(
        "*", "'term' AS part"
    )
    return pairs.select(*_REPORT_COLUMNS).unionByName(terms.select(*_REPORT_COLUMNS))


def _materialize_term_counts(texts: DataFrame, config: DivergenceConfig) -> DataFrame:
    """Count terms once and write them to Parquet so later passes read only the data they need."""
    spark = texts.sparkSession
    path = new_scratch_path(spark, "term-tallies")
    digest_expr = f"xxhash64(lang, term) >>> {64 - config.digest_bits} AS digest"
    term_counts = texts.mapInArrow(_count_terms, _TERM_COUNTS_SCHEMA).selectExpr(
        "*", digest_expr
    )
    term_counts.write.parquet(path, compression="zstd")
    return spark.read.schema(term_counts.schema).parquet(path)


def _tokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split the texts into dictionary-encoded terms and return them with the row index of each."""
    content, offsets = flatten(texts)
    letters = np.append(_TERM_BYTE_MAP[content], np.uint8(0))
    in_term = letters != 0
    is_term_start = in_term & ~np.roll(in_term, 1)
    is_term_start[offsets] = in_term[offsets]
    letters = letters[in_term]
    terms = to_binary_array(
        letters, np.append(np.flatnonzero(is_term_start[in_term]), len(letters))
    )
    terms_per_row = np.diff(np.searchsorted(np.flatnonzero(is_term_start), offsets))
    return terms.dictionary_encode(), np.repeat(np.arange(len(texts)), terms_per_row)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts per language and term for each batch of a few megabytes of text."""
    for docs in coalesce_batches(small_batches(batches), _TERM_COUNT_BATCH_BYTES):
        docs = docs.sort_by(
            [("lang", "ascending"), ("source", "ascending")]
        ).combine_chunks()
        lang_ids, source_ids = (
            np.searchsorted(group_bounds(docs, keys), np.arange(len(docs)), "right")
            for keys in (["lang"], ["lang", "source"])
        )
        terms, row_idx = _tokenize(docs["text"].chunk(0))
        term_doc_keys = np.sort(
            terms.indices.to_numpy().astype(np.int64) * len(docs) + row_idx
        )
        term_doc_bounds = run_bounds(term_doc_keys)
        term_ids, row_idx = np.divmod(term_doc_keys[term_doc_bounds[:-1]], len(docs))
        lang_bounds = run_bounds(term_ids, lang_ids[row_idx])
        source_bounds = run_bounds(term_ids, source_ids[row_idx])
        by_source = pa.StructArray.from_arrays(
            [
                docs["source"].chunk(0).take(row_idx[source_bounds[:-1]]),
                np.diff(term_doc_bounds[source_bounds]),
            ],
            ["source", "cnt"],
        )
        yield pa.record_batch(
            {
                "lang": docs["lang"].chunk(0).take(row_idx[lang_bounds[:-1]]),
                "term": terms.dictionary.take(term_ids[lang_bounds[:-1]]).cast(
                    pa.string()
                ),
                "docs": np.diff(lang_bounds),
                "uses": np.diff(term_doc_bounds[lang_bounds]),
                "by_source": pa.ListArray.from_arrays(
                    source_bounds.searchsorted(lang_bounds), by_source
                ),
            }
        )


def _build_vocabulary(
    term_counts: DataFrame, config: DivergenceConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the counts of candidate terms, and the vocabulary with each term's ``uses``.

    Both have a ``digest`` and a ``variant``, which together identify exactly one vocabulary term.
    The variant is 0 unless the digest was split to resolve a collision. A collision can only raise
    a digest's document frequency, so filtering before the split never drops a vocabulary term.
    """
    min_docs_filter = f"docs >= {config.min_docs}"
    sum_aggs = {"docs": "sum(docs)", "uses": "sum(uses)"}
    frequent_digests = (
        aggregate(term_counts, ["digest"], docs="sum(docs)")
        .filter(min_docs_filter)
        .select("digest")
    )
    term_counts = add_bloom_filter_flag(
        term_counts, snapshot(frequent_digests), ["digest"], "likely"
    ).filter("likely")

    min_max_aggs = {func: f"{func}(struct(lang, term))" for func in ("min", "max")}
    digest_stats = aggregate(
        term_counts, ["digest"], **sum_aggs, **min_max_aggs
    ).filter(min_docs_filter)
    digest_stats = snapshot(digest_stats, collisions="count_if(min != max)")
    vocabulary = digest_stats.frame.filter("min = max").selectExpr(
        "*", "min.*", "0 AS variant"
    )
    vocabulary = vocabulary.select(*_TERM_KEY, "lang", "term", "uses")
    if not digest_stats.metrics["collisions"]:
        return term_counts.selectExpr("*", "0 AS variant"), vocabulary

    collisions = snapshot(digest_stats.frame.filter("min != max").select("digest"))
    split_terms = aggregate(
        lookup_join(term_counts, collisions, ["digest"]),
        ["digest", "lang", "term"],
        **sum_aggs,
    )
    variant_expr = (
        "row_number() OVER (PARTITION BY digest ORDER BY lang, term) AS variant"
    )
    split_terms = checkpoint(
        split_terms.filter(min_docs_filter).selectExpr("*", variant_expr).drop("docs")
    )
    variants = snapshot(split_terms.select("lang", "term", "variant"))
    term_counts = lookup_join(term_counts, variants, ["lang", "term"], "left").fillna(
        {"variant": 0}
    )
    return term_counts, vocabulary.unionByName(split_terms)


def _add_source_totals(
    sources: DataFrame, counts: DataFrame, vocabulary: DataFrame
) -> Snapshot:
    """Add each source's ``total`` and its language's ``lang_total``, ``terms`` and ``sources``."""
    totals = aggregate(counts, ["grp"], total="sum(cnt)")
    lang_stats = aggregate(
        vocabulary, ["lang"], terms="count(*)", lang_total="sum(uses)"
    )
    lang_stats = aggregate(sources, ["lang"], sources="count(*)").join(
        lang_stats, "lang", "left"
    )
    source_stats = sources.join(totals, "grp", "left").join(lang_stats, "lang")
    return snapshot(source_stats.fillna(0, ["total", "terms", "lang_total"]))


def _rank_overused_terms(
    shares: DataFrame,
    source_stats: Snapshot,
    vocabulary: DataFrame,
    config: DivergenceConfig,
) -> DataFrame:
    """Rank each source's terms. Text breaks ties, so join it for all terms that meet the cutoff."""
    excess_expr = f"p - {config.share('uses', 'lang_total')} AS value"
    excess = shares.selectExpr("grp", *_TERM_KEY, excess_expr).filter("value > 0")
    top_values = top_n_per_group(
        excess.select("grp", "value"), ["grp"], "value DESC", config.top_terms
    )
    cutoffs = snapshot(aggregate(top_values, ["grp"], bar="min(value)"))
    candidates = snapshot(lookup_join(excess, cutoffs, ["grp"]).filter("value >= bar"))
    with_text = vocabulary.selectExpr(*_TERM_KEY, "term AS item").join(
        candidates.join_side(), _TERM_KEY
    )
    ranked = top_n_per_group(
        with_text, ["grp"], "value DESC, item", config.top_terms, "rank"
    )
    return lookup_join(ranked, source_stats, ["grp"])


def _compute_source_distances(
    shares: DataFrame, source_stats: DataFrame, config: DivergenceConfig
) -> DataFrame:
    """Sum pairwise source distances over tiles, each covering two source blocks and a term slice.

    Only the terms that a source uses are shuffled. A header row gives each of its tiles the
    source's default share for unused terms. Each language has enough slices to occupy every task.
    """
    num_partitions = get_shuffle_partitions(shares)
    min_slices_expr = f"least(terms, ceil({num_partitions} / pow(ceil(sources / {TILE_SOURCES.of(shares)}), 2)))"
    num_slices_expr = (
        f"greatest(1, {min_slices_expr}, ceil(terms / {TILE_TERMS.of(shares)}))"
    )
    common_cols = "lang", "grp", f"ceil(sources / {TILE_SOURCES.of(shares)}) AS blocks"
    slice_expr = f"pmod(hash(digest, variant), {num_slices_expr}) AS slice"
    term_rows = shares.selectExpr(*common_cols, *_TERM_KEY, "p", slice_expr)
    headers = source_stats.selectExpr(
        *common_cols,
        "source",
        "terms",
        f"{config.share('0', 'total')} AS p",
        f"explode(sequence(0L, {num_slices_expr} - 1)) AS slice",
    )
    replicated = term_rows.unionByName(headers, allowMissingColumns=True).selectExpr(
        "*",
        "pmod(xxhash64(grp), blocks) AS block",
        "explode(sequence(0L, blocks - 1)) AS partner",
    )
    tile_key = "lang", "slice", "low", "high"
    block_pair_exprs = (
        "least(block, partner) AS low",
        "greatest(block, partner) AS high",
    )
    tiles = replicated.selectExpr("*", *block_pair_exprs).drop("blocks", "partner")
    partition_expr = (
        f"int(pmod(slice + hash(lang, low, high), {num_partitions})) AS task"
    )
    tiles = tiles.selectExpr("*", partition_expr).repartitionById(
        num_partitions, "task"
    )
    partial_distances = tiles.groupBy("task", *tile_key).applyInArrow(
        _compute_tile_distances, "lang string, source string, item string, value bigint"
    )
    return aggregate(partial_distances, ["lang", "source", "item"], value="sum(value)")


def _compute_tile_distances(tile: pa.Table) -> pa.Table:
    """Return one tile's partial distances, at a cost proportional to the number of used terms.

    Slice 0 contributes the baseline distance as if no term were used; each used term then adds
    a correction.
    """
    tile = tile.sort_by("grp")
    is_header = pc.is_valid(tile["source"])
    headers = tile.filter(is_header)
    term_rows = tile.filter(pc.invert(is_header))
    default_shares = headers["p"].to_numpy()
    term_shares = term_rows["p"].to_numpy()
    source_idx = headers["grp"].to_numpy().searchsorted(term_rows["grp"].to_numpy())
    _, digest_idx = np.unique(term_rows["digest"].to_numpy(), return_inverse=True)
    unique_terms, term_idx = np.unique(
        (digest_idx << 32) + term_rows["variant"].to_numpy(), return_inverse=True
    )
    share_matrix = np.tile(default_shares, (len(unique_terms), 1))
    share_matrix[term_idx, source_idx] = term_shares

    baseline = np.abs(default_shares[:, None] - default_shares)
    distances = baseline * (
        headers["terms"][0].as_py() if headers["slice"][0].as_py() == 0 else 0
    )
    bounds = sizes_to_offsets(np.bincount(source_idx, minlength=len(default_shares)))
    for i in np.flatnonzero(np.diff(bounds)):
        peer_shares = share_matrix[term_idx[bounds[i] : bounds[i + 1]]]
        source_shares = peer_shares[:, [i]]
        distances[:, i] += (np.abs(source_shares - default_shares) - baseline[i]).sum(
            axis=0
        )
        distances[i] += (
            np.abs(source_shares - peer_shares)
            - np.abs(default_shares[i] - peer_shares)
        ).sum(axis=0)

    is_diagonal = headers["low"][0] == headers["high"][0]
    group_ids = headers["grp" if is_diagonal else "block"].to_numpy()
    left_idx, right_idx = np.nonzero(group_ids[:, None] != group_ids)
    return pa.table(
        {
            "lang": headers["lang"].take(left_idx),
            "source": headers["source"].take(left_idx),
            "item": headers["source"].take(right_idx),
            "value": distances[left_idx, right_idx],
        }
    )
