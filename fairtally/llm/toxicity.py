"""Toxicity scores from gradient-boosted trees over dense features, with isotonic calibration.

The features are lexicon counts and densities, proximity of those terms to second-person pronouns,
and the rates of capitals, punctuation and obfuscated spellings. The lexicon is learned from the
labels, so it covers the languages and slang of the training corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, make_valid_utf8

from fairtally.functions.hashing import DEFAULT_SEED, seeded_hash
from fairtally.functions.sql import aggregate, double
from fairtally.llm.kernels.arrays import run_bounds, small_batches, text_slices
from fairtally.llm.kernels.boosting import TreeEnsemble, fit_boosted_trees, fit_isotonic
from fairtally.llm.kernels.text_features import TokenizedTexts
from fairtally.llm.plans.ids import select_id_and_text, join_by_id, text_or_empty
from fairtally.plans.joins import lookup_join
from fairtally.plans.staging import checkpoint, compute_metrics, snapshot

_NUM_FOLDS = 5

# Each toxic text contributes only its top-k terms to the lexicon, plus any term with at least
# this fraction of the top term's evidence score.
_TERMS_CREDITED, _SHARE_CREDITED = 2, 0.4

# Texts form a near-duplicate group (``family``) if they share this many word-bigram min-hashes
# and fall in the same length bucket of this many words.
_FAMILY_HASHES, _FAMILY_WORDS = 2, 16

# Total weight of a near-duplicate group. Integer weights keep sums independent of row order.
_FAMILY_WEIGHT = 1 << 30

_COUNT_COLUMNS = [
    f"{kind}_{fold}" for fold in range(_NUM_FOLDS) for kind in ("clean", "toxic")
]


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: lexicon, per-term evidence scores, tree ensemble and calibration knots."""

    lexicon: pa.Array
    evidence: np.ndarray
    trees: TreeEnsemble
    calibration: tuple[np.ndarray, np.ndarray]

    def score(self) -> Column:
        """Return the probability, from 0 to 1, that ``text`` as a whole is toxic."""

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            margins = np.empty(len(texts))
            for rows in text_slices(texts):
                variant = np.zeros(rows.stop - rows.start, dtype=np.intp)
                features = TokenizedTexts(texts[rows]).features(
                    self.lexicon, self.evidence[None], variant
                )
                margins[rows] = self.trees.margins(features)
            return pa.array(np.interp(margins, *self.calibration).clip(0, 1))

        return toxicity(make_valid_utf8(text_or_empty()))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column computed from each row's text only, treating null text as empty."""
    return docs.withColumn("score", model.score())


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows that score below the threshold, unchanged and regardless of their ids."""
    return docs.filter(model.score() < threshold)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 20_000,
    seed: int = DEFAULT_SEED,
) -> ToxicityModel:
    """Fit a model on the output of :func:`sample_labelled_docs`, limited only by ``sample_rows``.

    Texts stay on the executors; only the lexicon and one feature vector per text are collected
    to the driver. To avoid label leakage, features use an out-of-fold lexicon and calibration
    uses out-of-fold predictions. If there are no toxic examples, or no labels at all, every
    score is 0.
    """
    sample_df = sample_labelled_docs(docs, labels, sample_rows, seed)
    lexicon, evidence = _learn_lexicon(sample_df)

    schema = "doc_id bigint, toxic int, fold int, weight bigint, row array<double>"
    rows = sample_df.mapInArrow(partial(_extract_features, lexicon, evidence), schema)
    rows = rows.toArrow().sort_by("doc_id")
    num_features = (
        TokenizedTexts(pa.array([""]))
        .features(lexicon, evidence, np.zeros(1, np.intp))
        .shape[1]
    )
    features = (
        rows["row"].combine_chunks().flatten().to_numpy().reshape(-1, num_features)
    )
    targets = rows["toxic"].to_numpy()
    folds = rows["fold"].to_numpy()
    weights = rows["weight"].to_numpy() / _FAMILY_WEIGHT

    margins = np.empty(len(targets))
    for holdout in (folds == fold for fold in range(_NUM_FOLDS)):
        margins[holdout] = fit_boosted_trees(
            features[~holdout], targets[~holdout], weights[~holdout]
        ).margins(features[holdout])
    trees = fit_boosted_trees(features, targets, weights)
    calibration = fit_isotonic(margins, targets, weights)
    return ToxicityModel(lexicon, evidence[-1], trees, calibration)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, sample_rows: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample up to ``sample_rows`` documents with ``(doc_id, toxic)`` labels, by hashing the id.

    Returns ``(text, doc_id, toxic, fold, weight)`` for every sampled document. Likely near
    duplicates go to the same fold, and those with the same label split the weight of one text so
    that heavily duplicated content does not dominate training. Null ids and labels are ignored.
    Rows are deduplicated by id; a document is toxic if any of its labels is.
    """
    if sample_rows < 1:
        raise ValueError("sample_rows must be at least 1")
    texts_df = select_id_and_text(docs)
    labels_df = labels.selectExpr(
        "bigint(doc_id) AS doc_id", "int(boolean(toxic)) AS toxic"
    ).dropna()
    labels_df = aggregate(labels_df, ["doc_id"], toxic="max(toxic)")
    matched_df = labels_df.join(texts_df.select("doc_id").distinct(), "doc_id")
    sampled_labels = snapshot(
        matched_df.orderBy(expr(seeded_hash(seed, "doc_id"))).limit(sample_rows)
    )

    labelled_df = join_by_id(texts_df, sampled_labels, "inner").withColumn(
        "text", make_valid_utf8("text")
    )
    deduped_df = aggregate(labelled_df, ["doc_id", "toxic"], text="max(text)")
    bigrams_sql = "transform(words, (word, i) -> xxhash64(word, get(words, i + 1)))"
    minhash_sql = (
        f"slice(sort_array(array_distinct({bigrams_sql})), 1, {_FAMILY_HASHES})"
    )
    group_key_sql = f"{seeded_hash(seed, minhash_sql, f'size(words) DIV {_FAMILY_WORDS}')} AS family"
    keyed_df = deduped_df.selectExpr("*", "split(text, ' ') AS words").selectExpr(
        "*", group_key_sql
    )
    keyed_df = checkpoint(keyed_df.drop("words"))
    weights_df = aggregate(
        keyed_df, ["family", "toxic"], weight=f"{_FAMILY_WEIGHT} DIV count(*)"
    )
    return lookup_join(keyed_df, snapshot(weights_df), ["family", "toxic"]).selectExpr(
        "text", "doc_id", "toxic", f"int(pmod(family, {_NUM_FOLDS})) AS fold", "weight"
    )


def _learn_lexicon(sample_df: DataFrame) -> tuple[pa.Array, np.ndarray]:
    """Return terms and their evidence matrix: one row per held-out fold, then one for all folds.

    Only the top-scoring terms of each toxic text are kept, to exclude terms that merely co-occur.
    """
    total_sql = (
        f"coalesce(sum(IF(2 * fold + toxic = {{}}, weight, 0)), 0) / {_FAMILY_WEIGHT}"
    )
    class_totals = compute_metrics(
        sample_df,
        **{name: total_sql.format(i) for i, name in enumerate(_COUNT_COLUMNS)},
    )
    schema = ", ".join(["term string", *(f"{name} bigint" for name in _COUNT_COLUMNS)])
    counts_df = sample_df.mapInArrow(_count_terms, schema).filter("term != ''")
    totals_df = aggregate(
        counts_df,
        ["term"],
        **{n: f"sum({n}) / {_FAMILY_WEIGHT}" for n in _COUNT_COLUMNS},
    )
    variants_sql = ", ".join(
        _log_likelihood_ratio_sql(class_totals, fold) for fold in range(_NUM_FOLDS + 1)
    )
    evidence_df = totals_df.filter(
        f"{' + '.join(_COUNT_COLUMNS[1::2])} > 1"
    ).selectExpr("term", f"posexplode(array({variants_sql})) AS (variant, evidence)")

    toxic_terms_df = sample_df.filter("toxic = 1").mapInArrow(
        _explode_terms, "doc_id bigint, fold int, term string"
    )
    window_sql = "OVER (PARTITION BY doc_id, variant ORDER BY evidence DESC, term)"
    is_top_k = f"row_number() {window_sql} <= {_TERMS_CREDITED}"
    is_near_max = f"evidence >= {double(_SHARE_CREDITED)} * max(evidence) {window_sql}"
    candidates_df = lookup_join(
        toxic_terms_df, snapshot(evidence_df.filter("evidence > 0")), ["term"]
    )
    flagged_df = candidates_df.filter("fold != variant").selectExpr(
        "*", f"{is_top_k} OR {is_near_max} AS credited"
    )
    selected = (
        flagged_df.filter("credited")
        .select("term", "variant", "evidence")
        .distinct()
        .toArrow()
    )

    selected = selected.sort_by("term")
    terms = selected["term"].combine_chunks().dictionary_encode()
    evidence = np.zeros((_NUM_FOLDS + 1, len(terms.dictionary)))
    evidence[selected["variant"].to_numpy(), terms.indices.to_numpy()] = selected[
        "evidence"
    ]
    return terms.dictionary, evidence


def _log_likelihood_ratio_sql(class_totals: dict[str, float], holdout_fold: int) -> str:
    """Return SQL for the log-likelihood ratio of a term's toxic rate against the base rate.

    The result is 0 unless the term's weighted toxic count exceeds one near-duplicate group and
    its toxic rate is at least halfway from the base rate to 1.
    """
    folds = [fold for fold in range(_NUM_FOLDS) if fold != holdout_fold]
    toxic_count, clean_count = (
        f"({' + '.join(f'{kind}_{f}' for f in folds)})" for kind in ("toxic", "clean")
    )
    toxic_total, clean_total = (
        sum(class_totals[f"{kind}_{f}"] for f in folds) + 0.5
        for kind in ("toxic", "clean")
    )
    base_rate = double(toxic_total / (toxic_total + clean_total))
    term_rate = f"({toxic_count} / greatest({toxic_count} + {clean_count}, 1))"
    clean_llr = (
        f"coalesce({clean_count} * ln((1 - {term_rate}) / (1 - {base_rate})), 0)"
    )
    llr = f"{toxic_count} * ln({term_rate} / {base_rate}) + {clean_llr}"
    return f"IF({toxic_count} > 1 AND 2 * {term_rate} >= 1 + {base_rate}, {llr}, 0D)"


def _build_term_postings(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct terms, and the term and row indices of each distinct (term, row) pair."""
    tokenized = TokenizedTexts(texts)
    terms = tokenized.terms.dictionary_encode()
    codes = terms.indices.to_numpy().astype(np.int64)[tokenized.code]
    pairs = np.sort(codes * len(texts) + tokenized.row)
    return terms.dictionary, *np.divmod(pairs[run_bounds(pairs)[:-1]], len(texts))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each term's weighted document frequency by fold and label."""
    for batch in small_batches(batches):
        terms, term_idx, row_idx = _build_term_postings(batch["text"])
        bin_idx = (2 * batch["fold"].to_numpy() + batch["toxic"].to_numpy())[
            row_idx
        ] * len(terms) + term_idx
        counts = np.bincount(
            bin_idx,
            batch["weight"].to_numpy()[row_idx],
            len(_COUNT_COLUMNS) * len(terms),
        )
        columns = [terms, *np.split(counts.astype(np.int64), len(_COUNT_COLUMNS))]
        yield pa.record_batch(columns, ["term", *_COUNT_COLUMNS])


def _explode_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        terms, term_idx, row_idx = _build_term_postings(batch["text"])
        yield batch.select(["doc_id", "fold"]).take(row_idx).append_column(
            "term", terms.take(term_idx)
        )


def _extract_features(
    lexicon: pa.Array, evidence: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        features = TokenizedTexts(batch["text"]).features(
            lexicon, evidence, batch["fold"].to_numpy()
        )
        yield batch.drop_columns("text").append_column("row", pa.array(list(features)))
