import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from fairtally.llm import hidden_sources, passages
from fairtally.llm.kernels import windows
from fairtally.llm.kernels.arrays import sizes_to_offsets
from fairtally.llm.kernels.holders import PassageThreshold
from fairtally.llm.kernels.windows import (
    compact_windows,
    find_weighted_overlaps,
    approx_word_hashes,
    find_similar_spans,
)
from fairtally.llm.passages import (
    PassageSearchConfig,
    remove_repeated_passages,
    find_repeated_passages,
)
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    add_conflicting_columns,
    words,
)
from tests.support import collect_sorted_rows

PASSAGE = generate_text(100, 60)


def iter_cartesian_tree_nodes(values, left, right, min_width):
    if right - left + 1 >= min_width:
        root = min(range(left, right + 1), key=values.__getitem__)
        yield from iter_cartesian_tree_nodes(values, left, root - 1, min_width)
        yield left, root, root, right
        yield from iter_cartesian_tree_nodes(values, root + 1, right, min_width)


def shingles(tokens, size=5):
    return Counter(tuple(tokens[i : i + size]) for i in range(len(tokens) - size + 1))


def jaccard(left, right):
    return (left & right).total() / (left | right).total()


def covered(matches):
    positions_by_doc = defaultdict(set)
    for row in matches:
        positions_by_doc[row.doc_id].update(range(row.start, row.start + row.length))
    return positions_by_doc


@examples(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 2**32 - 1), unique=True), min_size=1),
    st.integers(1, 9),
)
def test_compact_windows_match_cartesian_tree_nodes_of_min_width(sequences, min_width):
    values = np.array(
        [value << 32 for sequence in sequences for value in sequence], dtype=np.uint64
    )
    actual = compact_windows(
        values, sizes_to_offsets(list(map(len, sequences))), min_width
    )
    trees = (
        iter_cartesian_tree_nodes(sequence, 0, len(sequence) - 1, min_width)
        for sequence in sequences
    )
    assert list(zip(*actual)) == [
        (row, *node) for row, nodes in enumerate(trees) for node in nodes
    ]


def test_finds_and_merges_interval_overlaps_per_group():
    intervals = np.array(
        [
            (0, 0, 5),
            (0, 5, 9),
            (0, 8, 20),
            (0, 20, 20),
            (1, 0, 30),
            (2, 3, 4),
            (2, 5, 6),
        ]
    )
    weights = np.ones(len(intervals), dtype=np.int64)
    assert list(zip(*find_weighted_overlaps(*intervals.T, weights, 2, 0))) == [
        (0, 5, 5),
        (0, 8, 9),
        (0, 20, 20),
    ]
    assert list(zip(*find_weighted_overlaps(*intervals.T, weights, 2, 2))) == [
        (0, 5, 9),
        (0, 20, 20),
    ]


def test_finds_similar_span_in_heavily_edited_copy():
    source = np.arange(101, dtype=np.uint64)
    query = source.copy()
    for edit_pos in (10, 21, 52, 83, 94):
        query[edit_pos - 4 : edit_pos + 1] += np.uint64(1000)
    assert list(find_similar_spans(query, source, 0, 46, 0.8)) == [
        (22, 79, 22, 52 / 62)
    ]


def test_similar_span_coverage_matches_brute_force():
    for seed in range(200):
        rng = random.Random(seed)
        source, query = list(range(50)), []
        for value in source:
            edits = [value], [], [100 + value], [value, value], [rng.randrange(50)]
            query += rng.choices(edits, [30, 1, 3, 1, 1])[0]
        expected = set()
        for first, last in combinations(
            [n for n, value in enumerate(query) if value < 50], 2
        ):
            span = query[first : last + 1]
            shared = [value for value in span if value < 50]
            source_spans = (
                source[min(shared) : max(shared) + 1],
                source[span[0] : span[-1] + 1],
            )
            if len(span) >= 12 and any(
                jaccard(Counter(span), Counter(s)) >= 0.8 for s in source_spans
            ):
                expected.update(range(first, last + 1))
        actual = find_similar_spans(np.uint64(query), np.uint64(source), 0, 12, 0.8)
        assert {n for start, end, *_ in actual for n in range(start, end)} == expected


def test_finds_exact_passage_boundaries_without_false_positives(spark):
    edited = words(101, 200)
    edited[60], edited[140:141] = "changed", ["two", "words"]
    garbled = [
        f"x{n}" if n % 12 == 0 else word for n, word in enumerate(words(101, 200))
    ]
    rows = [
        (20, f"{generate_text(20, 300)} {PASSAGE} {generate_text(101, 200)}"),
        (
            21,
            f"{generate_text(21, 700)}\n{PASSAGE.replace('a', 'A').replace(' ', chr(9))} {generate_text(22, 9)}",
        ),
        (22, " ".join(words(100, 50))),
        (23, " ".join([*words(23, 30), *words(100, 49)])),
        (24, " ".join([*words(24, 10), *edited])),
        (25, " ".join(garbled)),
        (26, f"{generate_text(26, 80)} {generate_text(26, 80)} {'spam ' * 200}"),
        (27, generate_text(1, 40_000)),
    ]
    assert collect_sorted_rows(
        find_repeated_passages(
            make_documents_df(spark, [*EDGE_CASE_DOCUMENTS, *rows]).repartition(3)
        )
    ) == [
        (21, 700, 60, 20, 300, 1.0),
        (22, 0, 50, 20, 300, 1.0),
        (24, 10, 201, 20, 360, pytest.approx(186 / 207)),
        (27, 0, 40_000, 11, 0, 1.0),
    ]


def test_finds_all_verbatim_repeats_built_from_reused_lines(spark, either_plan):
    rng = random.Random(6)
    config = PassageSearchConfig(min_words=20, hashes=4, collisions=3)
    lines = [*(words(seed, 7) for seed in range(6)), ["la"] * 9, ["to", "fro"] * 5]
    texts = [sum(rng.choices(lines, k=rng.randint(1, 7)), []) for _ in range(150)]
    docs = make_documents_df(spark, enumerate(map(" ".join, texts)))
    matches = find_repeated_passages(docs.repartition(5), config).collect()

    covered_positions = covered(matches)
    docs_by_uncovered_ngram = defaultdict(set)
    for doc_id, text in enumerate(texts):
        for start in range(len(text) - 19):
            if not covered_positions[doc_id].issuperset(range(start, start + 20)):
                docs_by_uncovered_ngram[tuple(text[start : start + 20])].add(doc_id)
    assert len(matches) > 50 and max(map(len, docs_by_uncovered_ngram.values())) == 1
    for doc_id, start, length, source_id, _, similarity in matches:
        passage_shingles, source_shingles = shingles(
            texts[doc_id][start : start + length]
        ), shingles(texts[source_id])
        assert source_id < doc_id and length >= 20 and similarity >= 0.8
        assert (
            sum(
                count
                for shingle, count in passage_shingles.items()
                if shingle in source_shingles
            )
            >= 0.8 * passage_shingles.total()
        )


def test_finds_full_passage_when_earlier_document_has_all_its_shingles(spark):
    passage = words(102, 180)
    fragments = [
        [*passage[start : start + 12], *words(start, 40)] for start in range(0, 180, 8)
    ]
    rows = [
        (n, " ".join([*words(200 + n, 10 * n), *passage, *words(300 + n, 9)]))
        for n in (1, 2, 3)
    ]
    matches_df = find_repeated_passages(
        make_documents_df(spark, [(0, " ".join(sum(fragments, []))), *rows])
    )
    assert covered(matches_df.collect()) == {
        2: set(range(20, 200)),
        3: set(range(30, 210)),
    }
    sources_df = matches_df.selectExpr(
        "doc_id", "source_doc_id", "start - source_start", "similarity"
    )
    assert collect_sorted_rows(sources_df.distinct()) == [
        (2, 1, 10, 1.0),
        (3, 1, 20, 1.0),
    ]


def test_finds_edited_copies_when_earlier_documents_share_their_phrases(
    spark, either_plan
):
    phrase_rows, pair_rows = [], []
    for n in range(60):
        passage = words(5000 + n, 56)
        fragments = [
            [*passage[pos : pos + 12], *words(100 * n + pos, 40)]
            for pos in range(0, 56, 8)
        ]
        phrase_rows.append((n, sum(fragments, [])))
        pair_rows.append((100 + n, passage))
        pair_rows.append(
            (200 + n, [*passage[: 15 + n % 25], "changed", *passage[16 + n % 25 :]])
        )
    shingles_by_doc = {
        doc_id: shingles(text) for doc_id, text in phrase_rows + pair_rows
    }
    expected = {
        (doc_id, 0, 56, source_id, 0, score)
        for doc_id in shingles_by_doc
        for source_id in shingles_by_doc
        if source_id < doc_id
        and (score := jaccard(shingles_by_doc[doc_id], shingles_by_doc[source_id]))
        >= 0.8
    }

    def find_matches(rows):
        docs = make_documents_df(
            spark, [(doc_id, " ".join(text)) for doc_id, text in rows]
        )
        return set(collect_sorted_rows(find_repeated_passages(docs.repartition(3))))

    actual = find_matches(phrase_rows + pair_rows)
    assert len(expected) == 60 and len(actual) >= 57
    assert find_matches(pair_rows) <= actual <= expected


def make_near_duplicate_texts(num_copies, edit_fn):
    rng, texts = random.Random(5), []
    for _ in range(num_copies):
        text = words(7, 120)
        for pos in sorted(rng.sample(range(120), 3), reverse=True):
            text[pos : pos + 1] = edit_fn(rng, text[pos])
        texts.append(text)
    return texts


def changed(draw, word):
    return [draw.choice(["the", f"new{draw.getrandbits(40)}"])]


def brute_force_similar_words(texts):
    """Yield (doc_id, position) for each word in a span similar to an earlier text.

    Checks every span of every pair of texts. Assumes edits have not shifted word positions.
    """
    token_ids = np.unique(texts, return_inverse=True)[1].reshape(len(texts), -1)
    first, last = np.triu_indices(token_ids.shape[1] - 4, 45)
    for doc_id in range(1, len(texts)):
        is_equal = np.lib.stride_tricks.sliding_window_view(
            token_ids[:doc_id] == token_ids[doc_id], 5, 1
        )
        is_equal = is_equal.all(axis=2)
        overlap = is_equal.cumsum(axis=1, dtype=np.int16)
        overlap = overlap[:, last] - overlap[:, first] + 1
        meets_threshold = 5 * overlap >= 4 * (
            2 * (last - first + 1).astype(np.int16) - overlap
        )
        is_match = (meets_threshold & is_equal[:, first] & is_equal[:, last]).any(
            axis=0
        )
        deltas = np.bincount(first[is_match], None, 121) - np.bincount(
            last[is_match] + 5, None, 121
        )
        yield from ((doc_id, pos) for pos in np.flatnonzero(deltas.cumsum()).tolist())


def find_matched_words(spark, texts, config=None):
    matches = find_repeated_passages(
        make_documents_df(spark, enumerate(map(" ".join, texts))), config
    ).collect()
    return {
        (doc_id, pos)
        for doc_id, positions in covered(matches).items()
        for pos in positions
    }


def test_work_scales_linearly_with_near_duplicate_cluster_size(spark, monkeypatch):
    original_with_pages = passages._with_pages
    region_counts = Counter()

    def spy_with_pages(regions_df, *args):
        region_counts[num_copies] += regions_df.filter("source IS NOT NULL").count()
        return original_with_pages(regions_df, *args)

    monkeypatch.setattr(passages, "_with_pages", spy_with_pages)
    for num_copies in (250, 500):
        texts = make_near_duplicate_texts(num_copies, changed)
        expected = set(brute_force_similar_words(texts))
        actual = find_matched_words(spark, texts)
        assert actual <= expected and len(actual) >= 0.95 * len(expected)
    assert region_counts[500] < 2.3 * region_counts[250] < 2.3 * 250 * 5


def test_exhaustive_search_has_near_full_recall_against_brute_force(spark):
    texts = make_near_duplicate_texts(60, changed)
    expected = set(brute_force_similar_words(texts))
    actual = find_matched_words(spark, texts, PassageSearchConfig(exhaustive=True))
    assert actual <= expected and len(actual) >= 0.995 * len(expected)


def test_finds_source_with_one_word_edit_when_both_halves_occur_earlier(spark):
    texts, expected = [], set()
    for n, (source_middle, copy_middle) in enumerate(
        [(["a"], ["b"]), ([], ["added"]), (["lost"], [])] * 5
    ):
        left = words(400 + n, 20 + n)
        right = words(500 + n, 40 - n)
        texts += [[*left, *words(600 + n, 40)], [*words(700 + n, 40), *right]]
        texts += [[*left, *source_middle, *right], [*left, *copy_middle, *right]]
        expected.update((len(texts) - 1, pos) for pos in range(len(texts[-1])))
    assert find_matched_words(spark, texts) == expected


def make_texts_with_hidden_sources():
    """Return groups of four texts: one per passage half, the full passage and an edited copy."""
    texts = []
    for n in range(12):
        left = words(400 + n, 46)
        right = words(500 + n, 46)
        texts += [[*left, *words(600 + n, 40)], [*words(700 + n, 40), *right]]
        texts += [[*left, "a", "b", "c", *right], [*left, "x", "y", "z", *right]]
    return texts


def test_finds_source_with_multi_word_edit_when_both_halves_occur_earlier(
    spark, either_plan
):
    docs = make_documents_df(
        spark, enumerate(map(" ".join, make_texts_with_hidden_sources()))
    )
    expected = [(n, 0, 95, n - 1, 0, 84 / 98) for n in range(3, 48, 4)]
    assert collect_sorted_rows(find_repeated_passages(docs)) == expected


def test_near_duplicate_cluster_is_fully_covered_regardless_of_block_size(
    spark, monkeypatch
):
    texts = make_near_duplicate_texts(120, changed)
    docs = make_documents_df(spark, enumerate(map(" ".join, texts)))
    baseline = find_repeated_passages(docs).collect()
    matched_words = {
        (doc_id, pos)
        for doc_id, positions in covered(baseline).items()
        for pos in positions
    }
    assert matched_words == set(brute_force_similar_words(texts))

    monkeypatch.setattr(hidden_sources, "_BLOCK_VALUES", 2000)
    monkeypatch.setattr(hidden_sources, "_SLICE_VALUES", 300)
    assert sorted(find_repeated_passages(docs.repartition(3)).collect()) == sorted(
        baseline
    )


def test_long_near_duplicates_are_verified_in_sections(spark):
    texts = [words(8, 40_000) for _ in range(4)]
    for n, text in enumerate(texts):
        text[60 * n :: 240] = [f"edit{n}"] * len(text[60 * n :: 240])
    expected = {(n, pos) for n in (1, 2, 3) for pos in range(1, 40_000)}
    assert expected <= find_matched_words(spark, texts) <= expected | {(2, 0), (3, 0)}


def test_periodic_text_is_covered_by_few_passages(spark):
    rows = [(1, "la " * 60), (2, f"oh {'la ' * 5000} end")]
    matches = find_repeated_passages(make_documents_df(spark, rows)).collect()
    assert covered(matches) == {2: set(range(1, 5001))} and len(matches) <= 202


def test_finds_most_near_threshold_passages_regardless_of_partitioning(spark):
    rows = []
    for pair_id in range(100):
        passage = words(1000 + pair_id, 52)
        rows.append(
            (
                pair_id,
                " ".join(
                    [*words(2000 + pair_id, 70), *passage, *words(3000 + pair_id, 70)]
                ),
            )
        )
        passage[10 + pair_id % 30] = "changed"
        rows.append((100 + pair_id, " ".join([*words(4000 + pair_id, 70), *passage])))
    matches = collect_sorted_rows(
        find_repeated_passages(make_documents_df(spark, rows).coalesce(1))
    )
    assert len(matches) >= 93 and all(
        row[1:5] == (70, 52, row[0] - 100, 70) for row in matches
    )
    assert (
        collect_sorted_rows(
            find_repeated_passages(make_documents_df(spark, rows).repartition(4))
        )
        == matches
    )


def test_removal_keeps_first_occurrence_and_other_columns(spark):
    rows = [
        (1, f"first {PASSAGE}"),
        (2, f" Before\n{PASSAGE}  after é\n"),
        (3, f"\n{PASSAGE}\n"),
        (4, f"only this {PASSAGE}"),
        (4, f"only this {PASSAGE}"),
        (5, None),
        (6, ""),
        (None, PASSAGE),
    ]
    docs = add_conflicting_columns(
        make_documents_df(spark, rows).selectExpr("*", "-1L AS n_chars")
    )
    deduplicated_df = remove_repeated_passages(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_sorted_rows(
        deduplicated_df.select("doc_id", "text", "n_chars", "_cuts")
    ) == [
        (None, PASSAGE, -1, "theirs"),
        (*rows[0], -1, "theirs"),
        (2, " Before\nafter é\n", 16, "theirs"),
        (4, "only this", 9, "theirs"),
        (5, None, -1, "theirs"),
        (6, "", -1, "theirs"),
    ]


def test_removal_drops_edited_copy_when_source_is_not_first_occurrence(spark):
    rows = list(enumerate(map(" ".join, make_texts_with_hidden_sources())))
    deduplicated_df = remove_repeated_passages(make_documents_df(spark, rows))
    assert collect_sorted_rows(deduplicated_df.select("doc_id", "text")) == [
        row for row in rows if row[0] % 4 != 3
    ]


def make_near_threshold_pairs(num_pairs):
    """Return source rows with one short passage each, then copies with one word changed."""
    sources, copies = [], []
    for pair_id in range(num_pairs):
        passage = words(1000 + pair_id, 52)
        sources.append(
            [
                *words(2000 + pair_id, pair_id % 70),
                *passage,
                *words(3000 + pair_id, pair_id % 3),
            ]
        )
        copies.append(
            [*passage[: 10 + pair_id % 30], "changed", *passage[11 + pair_id % 30 :]]
        )
    return list(enumerate(map(" ".join, sources + copies)))


def test_removal_drops_edited_copies_with_different_minhashes(spark, either_plan):
    rows = make_near_threshold_pairs(400)
    deduplicated_df = remove_repeated_passages(
        make_documents_df(spark, rows).repartition(3)
    )
    assert collect_sorted_rows(deduplicated_df.select("doc_id", "text")) == rows[:400]


def test_finds_all_passages_when_minhash_yields_few_candidates(spark):
    config = PassageSearchConfig(hashes=16, collisions=16)
    matches_df = find_repeated_passages(
        make_documents_df(spark, make_near_threshold_pairs(90)), config
    )
    assert collect_sorted_rows(matches_df) == [
        (90 + n, 0, 52, n, n % 70, 43 / 53) for n in range(90)
    ]


def test_prefilter_keeps_every_span_with_enough_shared_shingles():
    threshold = PassageThreshold(3, 10, 0.8)
    rng = np.random.default_rng(1)
    shared_masks = [
        rng.random(rng.integers(1, 60)) < rng.random() ** 0.3 for _ in range(300)
    ]
    unshared_positions = [
        (n, pos)
        for n, mask in enumerate(shared_masks)
        for pos in (*np.flatnonzero(~mask), len(mask))
    ]
    retained = zip(*threshold.between(*np.array(unshared_positions).T), strict=True)
    retained = {
        (n, pos) for n, start, size in retained for pos in range(start, start + size)
    }
    expected = {
        (n, pos)
        for n, mask in enumerate(shared_masks)
        for first, last in combinations(np.flatnonzero(mask), 2)
        if 5 * mask[first : last + 1].sum() >= 4 * max(10, last - first + 1)
        for pos in range(first, last + 1)
    }
    assert expected <= retained and {n for n, _ in retained} == {n for n, _ in expected}


@examples(deadline=None)
@given(st.lists(st.text("aAé \t\n\v\f\r\x00\x08\x0e", max_size=8), min_size=1))
def test_approx_word_hashes_preserve_word_equality(texts):
    tokenized = [text.encode().lower().split() for text in texts]
    hashes, offsets = approx_word_hashes(pa.array(texts))
    assert np.diff(offsets).tolist() == list(map(len, tokenized))
    all_tokens = sum(tokenized, [])
    assert len(set(zip(all_tokens, hashes))) == len(set(all_tokens)) == len(set(hashes))


def test_span_is_compared_with_few_blocks_regardless_of_block_count(spark, monkeypatch):
    rows = [(n, 0, list(range(100 * (n % 12), 100 * (n % 12) + 60))) for n in range(96)]
    shared_df = spark.createDataFrame(
        rows, "doc_id bigint, start bigint, shingles array<bigint>"
    )
    covered_df = spark.sql(
        "SELECT -1L AS doc_id, array(struct(0L AS start, 0L AS length)) AS spans"
    )
    original_compare = hidden_sources._compare
    comparison_count = spark.sparkContext.accumulator(0)

    def spy_compare(threshold, queries, block):
        comparison_count.add(len(queries))
        return original_compare(threshold, queries, block)

    monkeypatch.setattr(hidden_sources, "_compare", spy_compare)
    monkeypatch.setattr(hidden_sources, "_BLOCK_VALUES", 1700)
    matches_df = hidden_sources.find_edited_repeats(
        shared_df, covered_df, PassageSearchConfig().threshold
    )
    assert collect_sorted_rows(matches_df) == [
        (n, 0, 64, n % 12, 0, 1.0) for n in range(12, 96)
    ]
    assert comparison_count.value == 84


def test_anchors_are_sparse_and_hit_every_passage():
    threshold = PassageSearchConfig().threshold
    rng = np.random.default_rng(2)
    assert len(threshold.anchors(np.full(500, 2), np.ones(504, dtype=bool))[0]) < 150
    for _ in range(300):
        frequencies = rng.choice([2, 2, 2, 3, 40], 200) * (
            rng.random(200) < rng.uniform(0.7, 1)
        )
        uncovered = np.repeat(rng.random(17) < rng.random(), 12)
        is_shared = frequencies > 0
        is_shared[threshold.anchors(frequencies, uncovered)[0]] = False
        first, last = np.triu_indices(200, 45)
        shared_cumsum = sizes_to_offsets(is_shared)
        uncovered_cumsum = sizes_to_offsets(uncovered)
        meets_threshold = 5 * (shared_cumsum[last + 1] - shared_cumsum[first]) >= 4 * (
            last - first + 1
        )
        has_uncovered = uncovered_cumsum[last + 5] > uncovered_cumsum[first]
        assert not (
            meets_threshold & has_uncovered & is_shared[first] & is_shared[last]
        ).any()


def test_moved_phrase_in_long_copy_does_not_trigger_quadratic_search(monkeypatch):
    source = np.arange(3000, dtype=np.uint64)
    pair_counts = []
    original_stretch_pairs = windows._stretch_pairs
    query = np.where(source % 30 < 5, source + 5000, source)
    query[-1] = source[0]

    def spy_stretch_pairs(*args):
        pairs = original_stretch_pairs(*args)
        pair_counts.append(pairs.shape[1])
        return pairs

    monkeypatch.setattr(windows, "_stretch_pairs", spy_stretch_pairs)
    assert list(find_similar_spans(query, source, 0, 60, 0.8)) == []
    assert sum(pair_counts) < 3 * len(query)


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(find_repeated_passages(make_documents_df(spark, []))) == []
    )


@pytest.mark.parametrize(
    "options", [{"min_words": 4}, {"collisions": 5}, {"similarity": 0}]
)
def test_rejects_invalid_config(options):
    with pytest.raises(ValueError, match="must be"):
        PassageSearchConfig(**options)
