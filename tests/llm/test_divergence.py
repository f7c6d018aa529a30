import random
import re
from collections import Counter, defaultdict

import pytest

from fairtally.llm.divergence import (
    TILE_SOURCES,
    TILE_TERMS,
    DivergenceConfig,
    source_divergence,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, add_conflicting_columns, words
from tests.support import assert_rows_equal, frame, collect_sorted_rows, settings

SCHEMA = "lang string, source string, text string"


def brute_force_divergence(rows, min_docs, top_terms):
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for lang, source, text in ([value or "" for value in row] for row in rows):
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        term_counts[lang][source].update(terms)
        doc_freqs[lang].update(set(terms))

    def compute_shares(counts, vocab):
        total = sum(counts[term] + 5 for term in vocab)
        return {term: 1 + 10**9 * (counts[term] + 5) // total for term in vocab}

    for lang, source_counts in term_counts.items():
        vocab = [
            term for term, doc_freq in doc_freqs[lang].items() if doc_freq >= min_docs
        ]
        baseline = compute_shares(sum(source_counts.values(), Counter()), vocab)
        source_shares = {
            source: compute_shares(counts, vocab)
            for source, counts in source_counts.items()
        }
        for source, shares in source_shares.items():
            others = source_shares.keys() - {source}
            pairs = {
                other: sum(abs(shares[t] - source_shares[other][t]) for t in vocab)
                for other in others
            }
            terms = {
                t: shares[t] - baseline[t]
                for t in vocab
                if source_counts[source][t] and shares[t] > baseline[t]
            }
            for part, values, limit in ("pair", pairs, None), (
                "term",
                terms,
                top_terms,
            ):
                ranked = sorted(
                    (-value, item.encode()) for item, value in values.items()
                )[:limit]
                for rank, (value, item) in enumerate(ranked, 1):
                    yield lang, source, part, item.decode(), -value, rank


def make_corpus():
    rng = random.Random(3)
    vocabulary = [*words(1, 150), "Éa", "éa", "ÉA", "￮", "😀", "a b", "İ"]
    rows = []
    for _ in range(300):
        source = rng.choice(["web"] * 6 + ["", None, "￮", "😀", "books", "news", "Web"])
        doc_words = rng.choices(
            vocabulary[len(source or "") * 9 :], k=rng.randint(0, 25)
        )
        text = "".join(
            word + rng.choice([" ", "_", "7", "\n", "@[`{", ""]) for word in doc_words
        )
        rows.append((rng.choice(["en", "en", "de", None, ""]), source, text))
    edge_cases = [("en", "odd", text) for text in EDGE_CASE_TEXTS]
    no_vocab_rows = [
        ("en", "silent", "12 34"),
        ("xx", "a", "rare"),
        ("xx", "b", None),
        ("yy", "a", ""),
    ]
    return [*rows, *rows[:5], *edge_cases, *no_vocab_rows]


@pytest.mark.parametrize("digest_bits", [64, 6])
def test_matches_brute_force_regardless_of_hash_collisions(spark, digest_bits):
    docs = add_conflicting_columns(frame(spark, make_corpus(), SCHEMA).repartition(3))
    config = DivergenceConfig(min_docs=4, top_terms=7, digest_bits=digest_bits)
    assert_rows_equal(
        source_divergence(docs, config), brute_force_divergence(make_corpus(), 4, 7)
    )


def test_matches_brute_force_with_small_tiles_and_shuffle_joins(spark, split_plans):
    config = DivergenceConfig(min_docs=4, top_terms=7, digest_bits=9)
    with settings(spark, {TILE_SOURCES.setting: 3, TILE_TERMS.setting: 40}):
        result_df = source_divergence(frame(spark, make_corpus(), SCHEMA), config)
        assert_rows_equal(result_df, brute_force_divergence(make_corpus(), 4, 7))


def test_breaks_ties_by_term_and_lang_column_is_optional(spark):
    docs = frame(spark, [("a", "d C b"), ("b", "z")], "source string, text string")
    config = DivergenceConfig(min_docs=1, smoothing=1, scale=1000, top_terms=2)
    assert collect_sorted_rows(source_divergence(docs, config)) == [
        ("", "a", "pair", "b", 3 * 85 + 258, 1),
        ("", "a", "term", "b", 35, 1),
        ("", "a", "term", "c", 35, 2),
        ("", "b", "pair", "a", 3 * 85 + 258, 1),
        ("", "b", "term", "z", 150, 1),
    ]


def test_shares_are_exact_for_large_counts(spark):
    count, total = 3 * 10**17 - 6, 9 * 10**17 - 15
    counts_df = frame(
        spark, [(count, total, 3)], "cnt bigint, total bigint, terms bigint"
    )
    share_df = counts_df.selectExpr(DivergenceConfig().share("cnt", "total"))
    assert collect_sorted_rows(share_df) == [(1 + 10**9 * (count + 5) // (total + 15),)]


def test_sources_without_terms_have_zero_distance(spark):
    result_df = source_divergence(
        frame(spark, [("en", "a", None), ("en", "b", "1, 2")], SCHEMA)
    )
    assert collect_sorted_rows(result_df) == [
        ("en", "a", "pair", "b", 0, 1),
        ("en", "b", "pair", "a", 0, 1),
    ]


def test_empty_input(spark):
    result_df = source_divergence(frame(spark, [], SCHEMA))
    assert (
        result_df.dtypes[-2:] == [("value", "bigint"), ("rank", "int")]
        and collect_sorted_rows(result_df) == []
    )


@pytest.mark.parametrize(
    "options", [{"min_docs": 0}, {"smoothing": 0}, {"digest_bits": 65}]
)
def test_rejects_invalid_arguments(options):
    with pytest.raises(ValueError, match="must be"):
        DivergenceConfig(**options)
