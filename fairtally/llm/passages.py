"""Find near-duplicate passages across documents using compact windows (Peng, Wang and Deng, 2023).

1. For each of a few hash functions, the Cartesian tree of a document's shingle hashes groups all
   its passages into compact windows whose passages share a min-hash.
2. Each window is matched to the first occurrence of its min-hash, which resolves most repeats.
3. An interval join finds the passages for which enough functions agree on the source location.
4. Only the pages of text around those candidates are fetched to verify them.
5. If a passage's min-hashes occur in more than two windows (a collision region), the first
   occurrence may not be its source. If verification leaves a word of such a region uncovered,
   :mod:`fairtally.llm.crowds` picks a representative for its passage, and step 4 is repeated.
6. Min-hashes can disagree by chance, so :mod:`fairtally.llm.shared_text` marks all text that could
   contain a repeated passage. :mod:`fairtally.llm.hidden_sources` then compares the words still
   uncovered there with every earlier document that could cover them.

An exact repeat is therefore never missed: it is fully covered in all but one of the documents that
contain it. An edited repeat is found regardless of its min-hashes and of how many documents share
them, and every reported passage is verified. Steps 1 to 5 are linear in the size of the text. Step
6 scales with the unresolved spans times their candidate sources, and runs in tasks of bounded size.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, isnotnull, when
from pyspark.sql.pandas.types import from_arrow_schema

from fairtally.functions.hashing import DEFAULT_SEED
from fairtally.functions.kernels.batches import BLOCK, rebatch_by_group
from fairtally.functions.sql import aggregate
from fairtally.llm.crowds import find_single_edit_sources, find_exact_repeats
from fairtally.llm.hidden_sources import PASSAGE_FIELDS, find_edited_repeats
from fairtally.llm.kernels.arrays import (
    sizes_to_offsets,
    python_rows,
    run_bounds,
    mix64,
    derive_keys,
    small_batches,
)
from fairtally.llm.kernels.gaps import GappedPassageShape
from fairtally.llm.kernels.holders import PassageThreshold
from fairtally.llm.kernels.windows import (
    RollingHasher,
    compact_windows,
    find_weighted_overlaps,
    find_similar_spans,
    word_hashes,
    split_into_pages,
)
from fairtally.llm.plans.blocks import count_blocks
from fairtally.llm.plans.first_holders import with_first_occurrences
from fairtally.llm.plans.ids import (
    add_bloom_filter_flag,
    select_id_and_text,
    join_by_id,
    deduplicate_by_id,
    unique_column_name,
)
from fairtally.llm.plans.storage import short_batches, stored
from fairtally.llm.shared_text import (
    find_shared_extents,
    extract_shared_shingle_runs,
    join_texts,
)
from fairtally.plans.staging import releasing_shuffles

# Fetch text in pages to avoid copying the whole of a long, frequently quoted document.
_WORDS_PER_PAGE = 256

# A document's regions are verified together if they start in the same section of this many words.
_WORDS_PER_SECTION = 1 << 14

_WINDOWS_SCHEMA = "signature bigint, doc_id bigint, center int, low int, high int"
_REGIONS_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "low", "high", "source", "lag", "lead"], pa.int64())
)
_PAGES_SCHEMA = "doc_id bigint, page bigint, words binary"
_FINDINGS_SCHEMA = pa.schema(
    {
        **PASSAGE_FIELDS,
        "run": pa.list_(pa.int64()),
        "context": pa.list_(pa.int64()),
        "shingles": pa.list_(pa.int64()),
        "doubted": pa.list_(pa.bool_()),
    }
)


@dataclass(frozen=True)
class PassageSearchConfig:
    """Match thresholds and search settings for repeated passages.

    A passage has at least ``min_words`` words, which are split on ASCII whitespace and compared
    with A-Z lowercased. ``similarity`` is the Jaccard similarity of shingle multisets. A passage
    is a candidate if ``collisions`` of its ``hashes`` min-hashes agree. With the defaults, this
    holds for 97% of the shortest and least similar passages, and recall is higher for all others.

    A candidate is compared with the first occurrences of its min-hashes and, in a collision region,
    with the first text that differs by a single word. Any words still uncovered, in candidates or
    not, are then compared with every earlier text that exact bounds do not rule out. An
    ``exhaustive`` search first enumerates all colliding pairs, which uses disk space quadratic in
    the number of colliding windows.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hashes: int = 4
    collisions: int = 2
    seed: int = DEFAULT_SEED
    exhaustive: bool = False

    def __post_init__(self):
        if not 1 <= self.shingle_words <= self.min_words:
            raise ValueError("shingle_words must be from 1 to min_words")
        if not 1 <= self.collisions <= self.hashes or not 0 < self.similarity <= 1:
            raise ValueError(
                "collisions must be from 1 to hashes, and similarity in (0, 1]"
            )

    @property
    def min_shingles(self) -> int:
        return self.min_words - self.shingle_words + 1

    @property
    def threshold(self) -> PassageThreshold:
        return PassageThreshold(self.shingle_words, self.min_shingles, self.similarity)

    @property
    def single_edits(self) -> GappedPassageShape | None:
        """The shape of the shortest passage that still matches with one word changed, if any."""
        if self.similarity == 1:
            return None
        width = self.shingle_words
        min_shared = math.ceil(
            round(2 * width * self.similarity / (1 - self.similarity), 9)
        )
        return GappedPassageShape(width, max(2, min_shared, self.min_shingles - width))


def find_repeated_passages(
    docs: DataFrame, search: PassageSearchConfig | None = None
) -> DataFrame:
    """Return exact or near duplicates of passages in documents with a smaller id.

    The columns are ``(doc_id, start, length, source_doc_id, source_start, similarity)``, with
    zero-based positions and lengths in words. Passages may overlap. Documents without a match
    produce no rows; this includes null, empty and short texts and repeats within one document.
    Rows are deduplicated by id, rows with a null id are excluded, and other columns are ignored.
    """
    return _run_passage_search(deduplicate_by_id(docs), search or PassageSearchConfig())


def remove_repeated_passages(
    docs: DataFrame, search: PassageSearchConfig | None = None
) -> DataFrame:
    """Remove the passages found by :func:`find_repeated_passages`, keeping the first occurrence.

    Documents that lose all their words are dropped. ``n_chars``, if present, is updated for
    shortened texts. Everything else is unchanged, including rows with a null id or text.
    """
    docs = deduplicate_by_id(docs)
    spans_col = unique_column_name(docs, "_cuts")
    trimmed_col = unique_column_name(docs, "_rest")
    passages = _run_passage_search(docs, search or PassageSearchConfig())
    spans_by_doc = aggregate(
        passages,
        ["doc_id"],
        **{spans_col: "flatten(collect_list(array(start, length)))"},
    )

    @arrow_udf("string")
    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(texts.cast(pa.large_binary()), spans.to_pylist(), strict=True)
        return pa.array(
            [doc_spans and _cut(text.as_py(), doc_spans) for text, doc_spans in pairs],
            pa.string(),
        )

    # Mark the UDF nondeterministic so that Spark does not evaluate it again for the filter below.
    trimmed_text = remove_spans.asNondeterministic()(
        when(isnotnull(spans_col), col("text")), spans_col
    )
    joined = join_by_id(docs, stored(spans_by_doc), "left").withColumn(
        trimmed_col, trimmed_text
    )
    updates = {"text": coalesce(trimmed_col, "text")}
    if n_chars_type := dict(docs.dtypes).get("n_chars"):
        updates["n_chars"] = coalesce(
            F.length(trimmed_col).cast(n_chars_type), "n_chars"
        )
    return (
        joined.where(~col(trimmed_col).eqNullSafe(""))
        .withColumns(updates)
        .drop(spans_col, trimmed_col)
    )


def _cut(text: bytes, spans: list[int]) -> str:
    words = re.findall(rb"(?:^\s+)?\S+\s*", text)
    keep_mask = np.ones(len(words), dtype=bool)
    for start, length in zip(spans[::2], spans[1::2], strict=True):
        keep_mask[start : start + length] = False
    remaining = b"".join(compress(words, keep_mask.tolist()))
    return (remaining if keep_mask[-1] else remaining.rstrip()).decode(errors="replace")


def _run_passage_search(docs: DataFrame, search: PassageSearchConfig) -> DataFrame:
    with releasing_shuffles(docs.sparkSession), short_batches(docs.sparkSession):
        return _search_texts(
            select_id_and_text(docs).where("doc_id IS NOT NULL"), search
        )


def _search_texts(texts: DataFrame, search: PassageSearchConfig) -> DataFrame:
    num_blocks = count_blocks(texts)
    # Run the largest shuffle first, while nothing else is using disk space.
    extents = find_shared_extents(texts, search.threshold, num_blocks)
    passages = _search_by_minhash(
        texts, join_texts(stored(extents.select("doc_id")), texts), search, num_blocks
    )
    covered = stored(_collect_covered_spans(passages)).frame
    shared_runs = extract_shared_shingle_runs(texts, extents, covered, search.threshold)
    edited_repeats = find_edited_repeats(shared_runs, covered, search.threshold)
    return passages if edited_repeats is None else passages.unionByName(edited_repeats)


def _search_by_minhash(
    texts: DataFrame,
    candidate_texts: DataFrame,
    search: PassageSearchConfig,
    num_blocks: int,
) -> DataFrame:
    """Return the passages whose source can be found by min-hash matching.

    Only ``candidate_texts`` can contain a passage or its source. Any other text could only mask
    the true source by being the first occurrence of a min-hash.
    """
    regions = stored(
        _find_first_occurrence_regions(candidate_texts, search, num_blocks)
    ).frame
    sections = _with_pages(regions, texts, search)
    schema = from_arrow_schema(_FINDINGS_SCHEMA)
    findings = stored(
        sections.mapInArrow(partial(_verify_candidates, search), schema)
    ).frame
    verified = findings.where("similarity IS NOT NULL").select(*PASSAGE_FIELDS)
    passages = stored(
        verified.unionByName(find_exact_repeats(findings, search.min_words))
    ).frame

    collision_spans = findings.select("doc_id", "start", "shingles", "doubted").dropna()
    covered = _collect_covered_spans(passages)
    regions = _find_collision_regions(collision_spans, covered, search)
    if regions is not None:
        covered = covered.withColumnRenamed("doc_id", "reader").hint("merge")
        sections = _with_pages(stored(regions).frame, texts, search).join(
            covered, "reader", "left"
        )
        verified = sections.mapInArrow(
            partial(_verify_candidates, search), schema
        ).select(*PASSAGE_FIELDS)
        passages = stored(passages.unionByName(verified)).frame
    return passages


def _collect_covered_spans(passages: DataFrame) -> DataFrame:
    spans_expr = "sort_array(collect_list(struct(start, length, similarity)))"
    return aggregate(passages, ["doc_id"], spans=spans_expr)


def _find_collision_regions(
    collision_spans: DataFrame, covered: DataFrame, search: PassageSearchConfig
) -> DataFrame | None:
    """Return candidate regions that first-occurrence matching may have missed, or None if none."""
    if search.exhaustive:
        return _build_candidate_regions(
            _match_all_earlier_windows(collision_spans, search), search
        ).where("source IS NOT NULL")
    sources = search.single_edits and find_single_edit_sources(
        collision_spans, covered, search.single_edits
    )
    if sources is None:
        return None
    paged = sources.selectExpr("*", f"low DIV {_WORDS_PER_PAGE} AS page")
    spans = aggregate(
        paged, ["doc_id", "source", "shift", "page"], high="max(low)", low="min(low)"
    )
    return spans.selectExpr(
        "doc_id", "low", "high", "source", "shift AS lag", "shift AS lead"
    )


def _match_all_earlier_windows(
    collision_spans: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Join each window in a collision region to every earlier window with the same min-hash."""
    windows = collision_spans.mapInArrow(
        partial(_windows_from_spans, search), _WINDOWS_SCHEMA
    ).where("low <= high")
    windows = stored(windows).frame
    source_windows = windows.selectExpr(
        "signature", "doc_id AS source", "center AS source_center"
    )
    return (
        windows.join(source_windows, "signature")
        .where("source < doc_id")
        .selectExpr(
            "doc_id",
            "low",
            "high",
            "source",
            "source_center - center AS shift",
            "false AS crowded",
        )
    )


def _build_candidate_regions(
    matches: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    by_document = matches.repartition("doc_id").sortWithinPartitions("doc_id")
    return by_document.mapInArrow(
        partial(_merge_match_intervals, search), from_arrow_schema(_REGIONS_SCHEMA)
    )


def _find_first_occurrence_regions(
    texts: DataFrame, search: PassageSearchConfig, num_blocks: int
) -> DataFrame:
    """Match each window to the first occurrence of its min-hash and return the resulting regions.

    A match is flagged ``crowded`` if its min-hash occurs more than twice. Those matches are
    compared in a later step, as are passages whose min-hashes disagree.
    """

    def build_regions(windows: pa.Table) -> Iterator[pa.RecordBatch]:
        matches = (
            windows.select(["doc_id", "low", "high", "source"])
            .append_column(
                "shift", pc.subtract(windows["source_place"], windows["place"])
            )
            .append_column("crowded", pc.greater(windows["uses"], 2))
        )
        return _merge_match_intervals(
            search, matches.sort_by("doc_id").to_batches(BLOCK)
        )

    sorted_texts = texts.sortWithinPartitions("doc_id")
    build_windows = partial(_windows_from_texts, search)
    interval_dtypes = {"low": "i4", "high": "i4"}
    return with_first_occurrences(
        sorted_texts,
        build_windows,
        interval_dtypes,
        num_blocks,
        build_regions,
        _REGIONS_SCHEMA,
    )


def _windows_from_texts(
    search: PassageSearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the non-empty windows, keeping all windows of a document in the same batch."""
    shingle_hasher = RollingHasher(search.shingle_words)
    for batch in small_batches(batches):
        doc_shingles = list(map(shingle_hasher, word_hashes(batch["text"])))
        shingles = np.concatenate(doc_shingles)
        offsets = sizes_to_offsets(list(map(len, doc_shingles)))
        windows = _emit_windows(
            search, batch["doc_id"], np.zeros(len(batch), np.int64), shingles, offsets
        )
        windows = pa.Table.from_batches(windows).rename_columns(
            {"signature": "key", "center": "place"}
        )
        windows = windows.filter(pc.less_equal(windows["low"], windows["high"]))
        yield from windows.combine_chunks().to_batches()


def _windows_from_spans(
    search: PassageSearchConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shingles = batch["shingles"].flatten().to_numpy().view(np.uint64)
        offsets = sizes_to_offsets(batch["shingles"].value_lengths().to_numpy())
        yield from _emit_windows(
            search, batch["doc_id"], batch["start"].to_numpy(), shingles, offsets
        )


def _emit_windows(
    search: PassageSearchConfig,
    doc_ids: pa.Array,
    starts: np.ndarray,
    shingles: np.ndarray,
    offsets: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Yield each compact window as the interval of start positions of its shortest passages."""
    min_shingles = search.min_shingles
    for key in derive_keys(search.seed, search.hashes):
        hashes = mix64(shingles ^ key)
        row_idx, left, first, last, right = compact_windows(
            hashes, offsets, min_shingles
        )
        low = np.maximum(left, first - min_shingles + 1)
        high = np.minimum(last, right - min_shingles + 1)
        # A tied minimum emits two windows so that it is flagged ``crowded`` if it is shared.
        tied = np.flatnonzero(first < last)
        row_idx = np.r_[row_idx, row_idx[tied]]
        center = np.r_[first, last[tied]]
        yield pa.record_batch(
            {
                "signature": hashes[offsets[row_idx] + center].view(np.int64),
                "doc_id": doc_ids.take(row_idx),
                "center": (starts[row_idx] + center).astype(np.int32),
                "low": (starts[row_idx] + np.r_[low, first[tied] + 1]).astype(np.int32),
                "high": (
                    starts[row_idx] + np.r_[np.minimum(high, first), high[tied]]
                ).astype(np.int32),
            }
        )


def _merge_match_intervals(
    search: PassageSearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge each document's matches into regions of passage start positions to check.

    A candidate region has a ``source``, where it is offset by ``lag`` to ``lead`` words. If all
    three are null, all min-hashes are shared but too few reliably identify the source. If only
    ``source`` is null, it is a collision region: enough min-hashes are shared for a candidate, and
    at least one occurs more than twice. Both sides of any pair masked by a first occurrence lie in
    collision regions.
    """
    for matches in rebatch_by_group(batches, ["doc_id"]):
        matches = matches.sort_by(
            [(name, "ascending") for name in ("doc_id", "source", "shift")]
        )
        doc_ids, low, high, source, shift, crowded = (
            column.to_numpy() for column in matches.columns
        )

        shift_groups = np.cumsum(np.diff(shift, prepend=0) > search.min_shingles // 2)
        bounds = run_bounds(doc_ids, source, shift_groups)
        diagonal = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        is_earlier = (source < doc_ids).astype(np.int64)
        gap = 2 * search.min_words
        matched, *endpoints = find_weighted_overlaps(
            diagonal, low, high, is_earlier, search.collisions, gap
        )
        first = bounds[matched]
        last = bounds[matched + 1] - 1
        names = ["doc_id", "low", "high", "source", "lag", "lead"]
        shifts = shift[first].astype(np.int64), shift[last].astype(np.int64)
        yield pa.record_batch(
            [doc_ids[first], *endpoints, source[first], *shifts], names
        )

        bounds = run_bounds(doc_ids)
        base_weight = search.hashes + 1
        min_weight = base_weight * search.hashes + base_weight - search.collisions
        doc_group = np.repeat(bounds[:-1], np.diff(bounds))
        first, *endpoints = find_weighted_overlaps(
            doc_group, low, high, base_weight + crowded, min_weight, 0
        )
        yield pa.record_batch(
            [doc_ids[first], *endpoints, *[pa.nulls(len(first), pa.int64())] * 3], names
        )

        shared = find_weighted_overlaps(
            doc_group, low, high, np.ones_like(doc_group), search.collisions, 0
        )
        ambiguous = find_weighted_overlaps(
            doc_group, low, high, crowded.astype(np.int64), 1, 0
        )
        combined = [
            np.concatenate(arrays) for arrays in zip(shared, ambiguous, strict=True)
        ]
        first, *endpoints = find_weighted_overlaps(
            *combined, np.ones_like(combined[0]), 2, 3 * search.min_words
        )
        null_source = pa.nulls(len(first), pa.int64())
        zero_shift = np.zeros_like(first)
        yield pa.record_batch(
            [doc_ids[first], *endpoints, null_source, zero_shift, zero_shift], names
        )


def _with_pages(
    regions: DataFrame, texts: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Group regions by section, as word ranges, and attach the pages of text that they span."""
    min_words = search.min_words

    def build_span_expr(doc_col: str, low: str, high: str, margin: str | int) -> str:
        start = f"greatest(0, {low} - {margin})"
        end = f"greatest(1, {high} + {min_words} + {margin})"
        return f"struct({doc_col} AS doc_id, {start} AS start, {end} AS end)"

    spans = regions.selectExpr(
        "doc_id AS reader",
        f"low DIV {_WORDS_PER_SECTION} AS section",
        f"{build_span_expr('doc_id', 'low', 'high', f'IF(lag IS NULL, 0, {min_words})')} AS ours",
        f"{build_span_expr('source', 'low + lag', 'high + lead', min_words)} AS theirs",
        "(lag + lead) DIV 2 AS shift",
    )
    page_expr = f"explode(sequence(start DIV {_WORDS_PER_PAGE}, (end - 1) DIV {_WORDS_PER_PAGE})) AS page"
    section_keys = ["reader", "section"]
    word_ranges = spans.selectExpr(*section_keys, "inline(array(ours, theirs))").where(
        "doc_id IS NOT NULL"
    )
    required_pages = stored(
        word_ranges.selectExpr(*section_keys, "doc_id", page_expr).distinct()
    )

    if required_pages.fits_broadcast:
        pages = join_by_id(texts, required_pages, "semi").mapInArrow(
            _paginate_texts, _PAGES_SCHEMA
        )
    else:
        filtered_texts = add_bloom_filter_flag(
            texts, required_pages, ["doc_id"], "likely"
        ).where("likely")
        pages = filtered_texts.mapInArrow(_paginate_texts, _PAGES_SCHEMA)
        pages = add_bloom_filter_flag(
            pages, required_pages, ["doc_id", "page"], "likely"
        ).where("likely")
    # Above the broadcast limit, Spark's skew join spreads a frequently quoted page across tasks.
    section_pages = pages.join(required_pages.join_side(), ["doc_id", "page"])
    combined = section_pages.selectExpr(
        *section_keys, "struct(doc_id, page, words) AS page"
    ).unionByName(
        spans.selectExpr(*section_keys, "struct(ours, theirs, shift) AS region"),
        allowMissingColumns=True,
    )
    return aggregate(
        combined.repartition(*section_keys),
        section_keys,
        regions="collect_list(region)",
        pages="collect_list(page)",
    ).drop("section")


def _paginate_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        row_idx, page, words = split_into_pages(batch["text"], _WORDS_PER_PAGE)
        yield pa.record_batch(
            {"doc_id": batch["doc_id"].take(row_idx), "page": page, "words": words}
        )


def _verify_candidates(
    search: PassageSearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    hashers = RollingHasher(search.shingle_words), RollingHasher(search.min_words)
    for batch in batches:
        sections = python_rows(batch.drop_columns("pages").to_struct_array())
        pairs = zip(_hash_section_pages(batch["pages"]), sections, strict=True)
        rows = [
            row
            for pages, section in pairs
            for row in _verify_section(search, *hashers, pages, **section)
        ]
        yield pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(_FINDINGS_SCHEMA))
        )


def _hash_section_pages(sections: pa.Array) -> Iterator[dict]:
    """Yield the word hashes of each section's pages, keyed by ``(doc_id, page)``."""
    doc_ids, page_numbers, texts = sections.flatten().flatten()
    keys, texts = (
        zip(python_rows(doc_ids), python_rows(page_numbers)),
        texts.dictionary_encode(),
    )
    page_hashes = list(word_hashes(texts.dictionary))
    pages = [
        (key, page_hashes[text_idx])
        for key, text_idx in zip(keys, python_rows(texts.indices))
    ]
    for start, end in pairwise(
        sizes_to_offsets(sections.value_lengths().to_numpy()).tolist()
    ):
        yield dict(pages[start:end])


def _read_word_hashes(pages: dict, doc_id: int, start: int, end: int) -> np.ndarray:
    """Return the hashes of a document's words in ``[start, end)`` from the given pages."""
    page_numbers = range(start // _WORDS_PER_PAGE, (end - 1) // _WORDS_PER_PAGE + 1)
    page_hashes = [
        pages[doc_id, page] for page in page_numbers if (doc_id, page) in pages
    ]
    return np.concatenate(page_hashes or [np.empty(0, np.uint64)])[
        start % _WORDS_PER_PAGE :
    ][: end - start]


def _compare(
    search: PassageSearchConfig,
    shingle_hasher: RollingHasher,
    words: Callable[..., np.ndarray],
    covered: np.ndarray,
    ours: dict,
    theirs: dict,
    shift: int,
) -> Iterator[tuple]:
    """Yield ``(start, length, source, source_start, similarity)`` for one candidate region.

    Only passages with at least one uncovered word are considered. ``covered`` is updated in place.
    """
    uncovered = ~covered[ours["start"] : ours["end"]]
    width = search.shingle_words
    if not uncovered.any():
        return
    shingle_arrays = shingle_hasher(words(**ours)), shingle_hasher(words(**theirs))
    shift += ours["start"] - theirs["start"]
    span_filter = None if uncovered.all() else search.threshold.wanted(uncovered)
    similar_spans = find_similar_spans(
        *shingle_arrays, shift, search.min_shingles, search.similarity, span_filter
    )
    for start, end, source_offset, score in similar_spans:
        start, length = ours["start"] + start, end - start + width - 1
        if not covered[start : start + length].all():
            covered[start : start + length] = True
            yield start, length, theirs["doc_id"], theirs[
                "start"
            ] + source_offset, score


def _verify_section(
    search: PassageSearchConfig,
    shingle_hasher: RollingHasher,
    passage_hasher: RollingHasher,
    pages: dict,
    reader: int,
    regions: list[dict],
    spans: list[dict] | None = None,
) -> Iterator[tuple]:
    """Yield one section's verified passages, collision regions and unresolved spans.

    Sources are tried in order, on the words not covered by an earlier source or by ``spans``.
    Collision regions are the input to :func:`find_single_edit_sources`, and are skipped if they are
    exact copies. Unresolved spans are the input to :func:`find_exact_repeats`.
    """
    read_words, verified = partial(_read_word_hashes, pages), []
    covered = np.zeros(max(region["ours"]["end"] for region in regions), dtype=bool)
    for span in spans or []:
        covered[span["start"] : span["start"] + span["length"]] = True

    def sort_key(region: dict) -> tuple:
        return *region["theirs"].values(), *region["ours"].values(), region["shift"]

    candidates = (
        region for region in regions if region["theirs"]["doc_id"] is not None
    )
    for region in sorted(candidates, key=sort_key):
        verified += _compare(search, shingle_hasher, read_words, covered, **region)
    yield from ((reader, *passage, *[None] * 4) for passage in verified)

    shape = search.single_edits
    exact_spans = [
        (start, start + length) for start, length, *_, score in verified if score == 1
    ]
    for region in regions:
        if region["theirs"]["doc_id"] is None and region["shift"] is not None:
            region_words, start = read_words(**region["ours"]), region["ours"]["start"]
            if not any(
                low <= start and start + len(region_words) <= high
                for low, high in exact_spans
            ):
                unresolved_mask = shape and shape.touching(
                    ~covered[start : start + len(region_words)]
                )
                yield reader, start, *[None] * 6, shingle_hasher(region_words).view(
                    np.int64
                ), unresolved_mask

    covered_cumsum = sizes_to_offsets(covered)
    fully_covered = (
        covered_cumsum[search.min_words :] - covered_cumsum[: -search.min_words]
        == search.min_words
    )
    for word_range in (region["ours"] for region in regions if region["shift"] is None):
        bounds = run_bounds(
            fully_covered[
                word_range["start"] : word_range["end"] - search.min_words + 1
            ]
        )
        for start, end in pairwise((word_range["start"] + bounds).tolist()):
            if not fully_covered[start]:
                passage_hashes = passage_hasher(
                    read_words(reader, start, end + search.min_words - 1)
                )
                context_hashes = np.zeros_like(passage_hashes)
                context_hashes[1:-1] = mix64(passage_hashes[:-2]) ^ passage_hashes[2:]
                hashes = passage_hashes.view(np.int64), context_hashes.view(np.int64)
                yield reader, start, *[None] * 4, *hashes, None, None
