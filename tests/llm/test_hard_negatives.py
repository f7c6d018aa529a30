import math
import random

import pytest
from pyspark.sql.functions import expr

from fairtally.llm.hard_negatives import (
    NegativeMiningConfig,
    mine_hard_negatives,
    build_training_examples,
)
from tests.llm.corpora import add_conflicting_columns
from tests.support import (
    LONG_MAX,
    LONG_MIN,
    assert_rows_equal,
    frame,
    collect_sorted_rows,
)

SCHEMA = "vec_id bigint, embedding array<double>, label string"
HARD_NEGATIVES_SCHEMA = (
    "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, "
    "positive_score bigint, negative_score bigint"
)


def brute_force_hard_negatives(rows, anchor_stride, config):
    valid_vectors = {
        vec_id: ([math.floor(config.scale * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and abs(x) < 1e30 for x in vector)
    }
    for anchor_id in (
        vec_id for vec_id in valid_vectors if vec_id % anchor_stride == 0
    ):
        anchor_vector, anchor_label = valid_vectors[anchor_id]
        ranked = sorted(
            (
                -sum(x * y for x, y in zip(anchor_vector, vector)),
                vec_id,
                label == anchor_label,
            )
            for vec_id, (vector, label) in valid_vectors.items()
            if vec_id != anchor_id and len(vector) == len(anchor_vector)
        )
        for positive_score, positive_id in [
            (-s, n) for s, n, same_label in ranked if same_label
        ][: config.positives]:
            low, high = (
                config.low_percent * positive_score,
                config.high_percent * positive_score,
            )
            negatives = [
                (-s, n)
                for s, n, same_label in ranked
                if not same_label and low <= -100 * s <= high
            ]
            for rank, (negative_score, negative_id) in enumerate(
                negatives[: config.negatives], 1
            ):
                yield anchor_id, positive_id, rank, negative_id, positive_score, negative_score


def make_vectors():
    rng = random.Random(4)
    uniform = [[rng.uniform(-1, 1) for _ in range(4)] for _ in range(150)]
    tied = [[rng.randint(-2, 2) / 256 for _ in range(3)] for _ in range(120)]
    large = [
        [(2**30 + rng.randint(0, 3)) / 256, rng.randint(0, 3) / 256] for _ in range(30)
    ]
    edge_cases = [
        None,
        [],
        [0.0] * 4,
        [None] * 4,
        [math.nan] * 4,
        [-math.inf] * 4,
        [1e300] * 4,
    ] * 6
    vectors = [*uniform, *tied, *large, *edge_cases, *[uniform[0]] * 100]
    rows = [
        (n - 50, vector, rng.choice(["a", "a", "b", "", None]))
        for n, vector in enumerate(vectors)
    ]
    rare_label_rows = [
        (1000, uniform[1], "alone"),
        (1004, [1.0] * 4, "two"),
        (1005, [-1.0] * 4, "two"),
    ]
    extreme_id_rows = [
        (vec_id, uniform[2], "a") for vec_id in (LONG_MIN, LONG_MAX, None)
    ]
    return [*rows, *rows[:20], *rare_label_rows, *extreme_id_rows]


@pytest.mark.parametrize(
    "mining", [NegativeMiningConfig(), NegativeMiningConfig(9, 2, 30, 95)]
)
def test_triplets_match_brute_force(spark, either_plan, mining):
    vectors_df = add_conflicting_columns(
        frame(spark, make_vectors(), SCHEMA).repartition(3)
    )
    expected = list(brute_force_hard_negatives(make_vectors(), 4, mining))
    assert len(expected) > 500
    assert_rows_equal(
        mine_hard_negatives(vectors_df, expr("vec_id % 4 = 0"), mining), expected
    )


@pytest.mark.parametrize(
    "mining", [NegativeMiningConfig(), NegativeMiningConfig(1, 1, 0, 200)]
)
def test_handles_many_duplicate_and_near_duplicate_vectors_in_random_order(
    spark, mining
):
    rng = random.Random(8)
    near_duplicates = [
        [(100 + rng.randint(0, 2)) / 256 for _ in "xy"] for _ in range(1500)
    ]
    vectors = [
        *near_duplicates,
        *[[0.75, 0.0]] * 1500,
        *([rng.random(), -rng.random()] for _ in range(900)),
    ]
    rows = [(n, vector, rng.choice("aab")) for n, vector in enumerate(vectors)]
    rng.shuffle(rows)
    result_df = mine_hard_negatives(
        frame(spark, rows, SCHEMA), expr("vec_id % 50 = 0"), mining
    )
    expected = list(brute_force_hard_negatives(rows, 50, mining))
    assert len({row[0] for row in expected}) == 78
    assert_rows_equal(result_df, expected)


@pytest.mark.parametrize("labels", [2, 90])
def test_scores_are_exact_near_float32_precision_limit(spark, labels):
    rng = random.Random(9)
    vector_specs = [(1, 2880.0), (2, 2040.0), (3, 2365.0), (4, 5000.0)] * 150
    vectors = [
        [magnitude + rng.randrange(9) for _ in range(dim)]
        for dim, magnitude in vector_specs
    ]
    rows = [(n, vector, str(rng.randrange(labels))) for n, vector in enumerate(vectors)]
    vectors_df = frame(spark, rows, SCHEMA).repartition(7)
    config = NegativeMiningConfig(scale=1)
    result_df = mine_hard_negatives(vectors_df, expr("vec_id % 7 = 0"), config)
    assert_rows_equal(result_df, brute_force_hard_negatives(rows, 7, config))


def test_top_k_truncation_preserves_negatives_of_lower_score_range(spark):
    scores_by_label = {"a": [1, 100, 90], "b": [101, 99, 98, 97, 96, 90, 72, 71]}
    rows = [
        (score, label) for label, scores in scores_by_label.items() for score in scores
    ]
    vectors_df = frame(
        spark, [(n, [float(s)], label) for n, (s, label) in enumerate(rows)], SCHEMA
    )
    result_df = mine_hard_negatives(
        vectors_df, expr("vec_id = 0"), NegativeMiningConfig(negatives=3, scale=1)
    )
    assert collect_sorted_rows(
        result_df.select("positive_score", "rank", "negative_score")
    ) == [(90, 1, 90), (90, 2, 72), (100, 1, 99), (100, 2, 98), (100, 3, 97)]


@pytest.mark.parametrize("rows", [[], [(1, [1.0], "a")], [(0, [1.0], "a")]])
def test_returns_no_rows_when_no_triplet_exists(spark, either_plan, rows):
    assert (
        collect_sorted_rows(
            mine_hard_negatives(frame(spark, rows, SCHEMA), expr("vec_id = 0"))
        )
        == []
    )


def test_examples_join_texts_with_hot_key_and_missing_and_duplicate_ids(
    spark, either_plan
):
    texts = {
        **{n: f"text {n}" for n in range(60)},
        1: "",
        2: None,
        3: "long " * 50_000,
        99: "hub",
    }
    negatives = {n: [(1, 99, 8), (2, n + 30, 7)] for n in range(40)}
    rows = [
        (n, n + 1, rank, negative_id, 9, s)
        for n in negatives
        for rank, negative_id, s in negatives[n]
    ]
    text_rows = [
        *texts.items(),
        (99, "hub"),
        (5, "an earlier text"),
        (None, "nobody's"),
    ]
    texts_df = add_conflicting_columns(
        frame(spark, text_rows, "vec_id bigint, text string")
    )
    triplets_df = frame(spark, rows[::-1], HARD_NEGATIVES_SCHEMA).selectExpr(
        "*", "'theirs' AS text", "0 AS vec_id"
    )
    assert collect_sorted_rows(build_training_examples(triplets_df, texts_df)) == [
        (
            n,
            texts[n],
            n + 1,
            texts[n + 1],
            9,
            [(*negative, texts.get(negative[1])) for negative in anchor_negatives],
        )
        for n, anchor_negatives in negatives.items()
    ]
    assert (
        collect_sorted_rows(
            build_training_examples(frame(spark, [], HARD_NEGATIVES_SCHEMA), texts_df)
        )
        == []
    )


@pytest.mark.parametrize(
    "options", [{"positives": 0}, {"scale": 0}, {"low_percent": 101}]
)
def test_rejects_invalid_arguments(options):
    with pytest.raises(ValueError, match="must be"):
        NegativeMiningConfig(**options)
