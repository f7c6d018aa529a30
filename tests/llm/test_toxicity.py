"""Tests for the toxicity classifier. All toxic terms are synthetic."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from fairtally.llm.kernels.boosting import fit_boosted_trees, fit_isotonic
from fairtally.llm.kernels.text_features import TokenizedTexts
from fairtally.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    sample_labelled_docs,
    score_toxicity,
)
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    add_conflicting_columns,
    words,
)
from tests.support import frame, collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, toxic int"
TOXIC_WORDS = ["zhowix", "quaxoy", "wyvoch", "cuzhox"]
VOCABULARY = words(0, 300)


def generate_labeled_text(seed, toxic):
    rng = random.Random(seed)
    tokens = rng.choices(VOCABULARY, k=rng.randint(10, 150))
    tokens += rng.choices(TOXIC_WORDS, k=rng.randint(1, 3) * toxic)
    return " ".join(rng.sample(tokens, len(tokens)))


@pytest.fixture(scope="module")
def model(spark):
    docs = [
        *EDGE_CASE_DOCUMENTS,
        *((n, generate_labeled_text(n, n % 5 == 0)) for n in range(100, 500)),
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(100, 500)]
    docs += [
        (n, f"{generate_labeled_text(1, True)} {generate_text(2, 99)} edit{n}")
        for n in range(600, 900)
    ]
    labels += [(n, 1) for n in range(600, 900)]
    labels += [(3, 0), (11, 0), (7, None), (None, 1), (100, 0), (9999, 1)]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, [*docs, docs[-1], (None, "stray")])
    )
    return fit_toxicity(docs_df, frame(spark, labels, LABELS_SCHEMA))


def test_lexicon_contains_only_toxic_words_despite_near_duplicates(model):
    assert sorted(model.lexicon.to_pylist()) == sorted(TOXIC_WORDS)


def test_classifies_unseen_texts(spark, model):
    docs_df = make_documents_df(
        spark, [(n, generate_labeled_text(n, n % 2)) for n in range(1000, 1200)]
    )
    assert all(
        (row.score >= 0.7) == row.doc_id % 2
        for row in score_toxicity(docs_df, model).collect()
    )


def test_detects_obfuscated_terms_and_terms_at_end_of_long_text(spark, model):
    toxic_rows = [
        (50, "you ZH0W!X, qu@x.o.y!!"),
        (51, f"{generate_text(1, 400_000)} wyvoch cuzhox"),
        (None, "zhowix"),
    ]
    clean_rows = [*EDGE_CASE_DOCUMENTS, EDGE_CASE_DOCUMENTS[4], (None, "fine", None)]
    filtered_df = drop_toxic(
        add_conflicting_columns(make_documents_df(spark, [*toxic_rows, *clean_rows])),
        model,
        0.7,
    )
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        add_conflicting_columns(make_documents_df(spark, clean_rows))
    )


def test_overwrites_existing_score_and_handles_empty_input(spark, model):
    docs_df = make_documents_df(spark, [(1, None), (2, "")]).selectExpr(
        "*", "'old' AS score"
    )
    assert collect_sorted_rows(score_toxicity(docs_df, model).select("score")) == [
        (0.0,),
        (0.0,),
    ]
    assert (
        collect_sorted_rows(score_toxicity(make_documents_df(spark, []), model)) == []
    )


def test_model_fitted_without_labels_scores_zero(spark):
    empty_model = fit_toxicity(
        make_documents_df(spark, []), frame(spark, [], LABELS_SCHEMA)
    )
    assert (
        score_toxicity(make_documents_df(spark, [(1, "zhowix")]), empty_model)
        .first()
        .score
        == 0
    )


def test_keeps_docs_with_shared_footer_and_learns_long_term(spark):
    footer = generate_text(3, 1000)
    toxic_term = "zhowix" * 20
    rows = [
        (n, f"{generate_labeled_text(n, False)} {toxic_term * (n % 5 == 0)} {footer}")
        for n in range(300)
    ]
    docs_df = make_documents_df(spark, rows)
    labels_df = frame(spark, [(n, int(n % 5 == 0)) for n, _ in rows], LABELS_SCHEMA)
    assert (
        collect_sorted_rows(
            sample_labelled_docs(docs_df, labels_df, 300).select("doc_id", "text")
        )
        == rows
    )
    assert sample_labelled_docs(docs_df, labels_df, 120).count() == 120
    fitted_model = fit_toxicity(docs_df, labels_df)
    assert fitted_model.lexicon[fitted_model.evidence.argmax()].as_py() == toxic_term


def test_boosting_matches_exhaustive_split_search():
    rng = random.Random(2)
    rows = [[rng.randint(0, 9) for _ in range(3)] for _ in range(150)]
    labels = [int(row[0] + row[2] + rng.randint(0, 6) > 12) for row in rows]
    weights = [rng.random() for _ in rows]
    toxic_weight = sum(weight * label for weight, label in zip(weights, labels))
    margins = [
        math.log((toxic_weight + 0.5) / (sum(weights) - toxic_weight + 0.5))
    ] * len(rows)

    def sum_grad_hess(indices):
        gradient = sum(weights[n] * (labels[n] - probs[n]) for n in indices)
        return gradient, 1 + sum(
            weights[n] * probs[n] * (1 - probs[n]) for n in indices
        )

    def grow_tree(indices, depth):
        if not depth:
            for n in indices:
                margins[n] += (
                    0.25 * sum_grad_hess(indices)[0] / sum_grad_hess(indices)[1]
                )
            return
        splits = [
            [
                [n for n in indices if (rows[n][feature] > threshold) == is_right]
                for is_right in (False, True)
            ]
            for feature in range(3)
            for threshold in range(9)
        ]
        splits = [split for split in splits if min(map(len, split)) >= 2] + [[indices]]
        for child in max(
            splits,
            key=lambda split: sum(g * g / h for g, h in map(sum_grad_hess, split)),
        ):
            grow_tree(child, depth - 1)

    for _ in range(4):
        probs = [1 / (1 + math.exp(-margin)) for margin in margins]
        grow_tree(range(len(rows)), 3)
    features = np.array(rows, dtype=float)
    trees = fit_boosted_trees(features, np.array(labels), np.array(weights), trees=4)
    assert trees.margins(features).tolist() == pytest.approx(margins)


def test_isotonic_calibration_matches_max_min_formula():
    rng = np.random.default_rng(5)
    margins = np.sort(rng.random(40))
    weights = rng.random(40)
    labels = (rng.random(40) < margins).astype(int)
    means = [
        [np.average(labels[i:j], None, weights[i:j]) for i in range(j)]
        for j in range(1, 41)
    ]
    expected = [
        max(min(row[i] for row in means[k:]) for i in range(k + 1)) for k in range(40)
    ]
    assert np.interp(margins, *fit_isotonic(margins, labels, weights)) == pytest.approx(
        expected
    )


def test_text_features_match_hand_computed_values():
    texts = pa.array(["YOU are a b4d, bad fool!", "bad", "you"])
    lexicon = pa.array(["bad", "fool"])
    evidence = np.array([[15.0, 4.0]])
    first, second, _ = (
        TokenizedTexts(texts).features(lexicon, evidence, np.zeros(3, np.intp)).tolist()
    )
    assert first[:10] == [3, 2, 0, 3 / 6, 2 / 6, 0, 2, 19, 15, 1]
    assert first[10:] == [1 / 6, 3, 3, 3 / 24, 0, 2 / 24, 1 / 24, 1 / 6, 1, 6]
    assert second[9:13] == [1000, 0, 0, 1000]


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(1).random((2000, 4))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 2] > 0.6)).astype(int)
    predictions = (
        fit_boosted_trees(features[:1500], labels[:1500]).margins(features[1500:]) > 0
    )
    assert (predictions == labels[1500:]).mean() > 0.94


def test_isotonic_calibration_pools_violators_and_ties():
    knots = fit_isotonic(np.array([1.0, 2, 3, 4, 4, 5]), np.array([0, 1, 0, 0, 1, 1]))
    assert np.interp([0, 1, 2, 3, 4, 4.5, 9], *knots).tolist() == [
        0,
        0,
        0.5,
        0.5,
        0.5,
        0.75,
        1,
    ]
