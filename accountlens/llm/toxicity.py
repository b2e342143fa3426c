"""Toxicity scoring with a k-nearest-neighbours classifier.

Texts are TF-IDF vectors over words and their prefixes, which act as language-agnostic stems. With the full vocabulary,
similarity would mostly reflect topic, and a few insults in a long text would have almost no effect. A term therefore
gets its own dimension only if it is more frequent in toxic examples, and is weighted by its significance under
Dunning's log-likelihood ratio. All other words share one background dimension. It grows with the word count, since
long texts have more chance matches, but slowly enough that an insult still counts in a text of any length.

The exact nearest neighbours by cosine similarity cast inverse-distance-weighted votes. Platt scaling converts the vote
to a probability. It is fitted on examples held out from both the index and feature selection.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    arrow_udf,
    avg,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    expr,
    flatten,
    lit,
    log,
    lower,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from accountlens.llm.block_max import BlockMaxIndex, SparseVector
from accountlens.llm.frames import bounded_sample, hash_bucket, let, with_struct_fields
from accountlens.session import get_parallelism
from accountlens.workspace import materialize, passing_step

THRESHOLD = 0.3

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_STEM_LENGTHS = range(3, 9)
_BACKGROUND_WEIGHT = 4.0
# Added to every distance so that an exact match does not dominate the vote.
_DISTANCE_FLOOR = 0.05
_FOLDS = 4
_PREDICTION_SCHEMA = "score double, terms array<string>, evidence array<struct<doc_id: long, similarity: double, toxic: boolean>>"


class Example(NamedTuple):
    """A labelled text, represented by its word count and discriminative term counts."""

    doc_id: int
    toxic: bool
    fold: int
    words: int
    terms: Mapping[str, int]


class KnnClassifier:
    """A k-NN classifier that indexes labelled examples over the terms in ``weights``."""

    def __init__(
        self, examples: Sequence[Example], weights: Mapping[str, float], k: int
    ) -> None:
        self._dimensions = {
            term: (dim, weights[term])
            for dim, term in enumerate(sorted(weights), start=1)
        }
        self._index = BlockMaxIndex(
            [self.vector(ex.words, ex.terms) for ex in examples], len(weights) + 1
        )
        self._k = k
        self.doc_ids = np.array([ex.doc_id for ex in examples], np.int64)
        self.toxic = np.array([ex.toxic for ex in examples], bool)

    def vector(self, word_count: int, term_counts: Mapping[str, int]) -> SparseVector:
        """Return the L2-normalized sparse vector of a text. Dimension 0 is the background dimension."""
        entries = sorted(
            (*self._dimensions[term], count)
            for term, count in term_counts.items()
            if term in self._dimensions
        )
        background = _BACKGROUND_WEIGHT * math.sqrt(1 + math.log1p(word_count))
        weights = np.array(
            [background, *(weight * count for _, weight, count in entries)]
        )
        return np.array([0, *(dim for dim, _, _ in entries)]), weights / math.hypot(
            *weights
        )

    def poll(
        self, word_count: int, term_counts: Mapping[str, int]
    ) -> tuple[float, list[tuple[int, float, bool]]]:
        """Return the weighted toxic vote share and each neighbour's id, cosine similarity and label, nearest first."""
        indices, similarities = self._index.nearest(
            self.vector(word_count, term_counts), self._k
        )
        weights = similarities / (1 - similarities + _DISTANCE_FLOOR)
        vote = (
            float(weights @ self.toxic[indices] / weights.sum())
            if len(indices)
            else 0.0
        )
        return vote, list(
            zip(
                self.doc_ids[indices].tolist(),
                similarities.tolist(),
                self.toxic[indices].tolist(),
            )
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: the IDF of each discriminative term, the k-NN classifier and the Platt scaling coefficients."""

    idf: Mapping[str, float]
    voters: KnnClassifier
    slope: float
    intercept: float

    def judge(
        self, word_count: int, terms: Sequence[str]
    ) -> tuple[float, list[str], list[tuple[int, float, bool]]]:
        vote, neighbours = self.voters.poll(word_count, Counter(terms))
        return (
            float(_logistic(self.slope * vote + self.intercept)),
            sorted(set(terms)),
            neighbours,
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    k: int = 9,
    max_examples: int = 20_000,
    full_significance: float = 15.1,
    min_lift: float = 4.0,
) -> ToxicityModel:
    """Fit a toxicity model on at most ``max_examples`` labelled documents, sampled by id hash.

    A term is discriminative if it occurs in at least two toxic examples and is at least ``min_lift`` times as frequent
    in toxic examples as in non-toxic ones. All such terms are used. A term gets full weight once its log-likelihood
    ratio reaches ``full_significance`` (15.1 corresponds to p = 0.0001) and is down-weighted below that. Document
    frequencies are computed over all ``documents``, labelled or not.

    Null labels and labels with no matching document are ignored. Conflicting labels for an id resolve to toxic.
    Identical texts are deduplicated to one example with the majority label, with ties resolved to toxic. If there are
    no examples, every text scores 0.
    """
    texts_df = documents.select(
        col(id_column).cast("long"), col(text_column).cast("string")
    ).toDF("doc_id", "text")
    labels_df = labels.select(
        col(id_column).cast("long"), col(label_column).cast("boolean")
    ).toDF("doc_id", "toxic")
    with passing_step(documents.sparkSession):
        labelled_df = materialize(
            _sample_labelled_texts(texts_df, labels_df, max_examples)
        )
        *fold_strengths, term_strengths = _select_discriminative_terms(
            labelled_df, full_significance, min_lift
        )
        vocabulary = sorted(set(term_strengths).union(*fold_strengths))
        idf = _inverse_document_frequencies(texts_df, vocabulary)

        features_df = materialize(
            labelled_df.select(
                "doc_id",
                "toxic",
                "fold",
                _extract_features("text", vocabulary).alias("text"),
            )
        )
        examples = [
            Example(
                row.doc_id, row.toxic, row.fold, row.text.words, Counter(row.text.terms)
            )
            for row in sorted(features_df.collect())
        ]
        fold_classifiers = [
            KnnClassifier(
                [ex for ex in examples if ex.fold != fold], _weights(strengths, idf), k
            )
            for fold, strengths in enumerate(fold_strengths)
        ]
        calibration = (
            _calibrate(features_df, fold_classifiers) if examples else (0.0, -math.inf)
        )
    idf = {term: idf[term] for term in term_strengths}
    return ToxicityModel(
        idf, KnnClassifier(examples, _weights(term_strengths, idf), k), *calibration
    )


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add the probability ``score``, ``predicted`` (1 at or above ``threshold``, else 0) and explanation columns.

    ``terms`` holds the discriminative terms in the text. ``evidence`` lists the neighbours, nearest first, with ties
    broken by the smaller id. Null or empty text scores the same as any text with no discriminative terms. Each row is
    scored independently on its full text, without a shuffle.
    """

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict(profiles: pa.Array) -> pa.Array:
        neighbour_type = pa.struct(
            {"doc_id": pa.int64(), "similarity": pa.float64(), "toxic": pa.bool_()}
        )
        result_type = pa.struct(
            {
                "score": pa.float64(),
                "terms": pa.list_(pa.string()),
                "evidence": pa.list_(neighbour_type),
            }
        )
        index_by_key: dict[tuple, int] = {}
        indices = [
            index_by_key.setdefault(_unit_vector_key(profile), len(index_by_key))
            for profile in profiles.to_pylist()
        ]
        return pa.array([model.judge(*key) for key in index_by_key], result_type).take(
            indices
        )

    scored_df = with_struct_fields(
        documents, predict(_extract_features(text_column, list(model.idf)))
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _words(text_column: str) -> Column:
    return regexp_extract_all(
        lower(coalesce(col(text_column).cast("string"), lit(""))), lit(_WORD_PATTERN), 0
    )


def _extract_terms(word: Column) -> Column:
    return array_distinct(
        array(word, *[substring(word, 1, length) for length in _STEM_LENGTHS])
    )


def _extract_features(text_column: str, terms: list[str]) -> Column:
    """Return a struct of the word count (``words``) and matched ``terms``, each listed once per distinct matching word."""
    min_stem_length = _STEM_LENGTHS[0]
    prefixes = sorted({term[:min_stem_length] for term in terms})

    def build_features(words: Column) -> Column:
        candidate_words = array_distinct(
            _filter_by_terms(words, prefixes, f"substring(item, 1, {min_stem_length})")
        )
        matched_terms = _filter_by_terms(
            flatten(transform(candidate_words, _extract_terms)), terms
        )
        return struct(
            size(words).alias("words"), sort_array(matched_terms).alias("terms")
        )

    return let(_words(text_column), build_features)


def _filter_by_terms(items: Column, terms: list[str], key_expr: str = "item") -> Column:
    """Keep the items whose ``key_expr`` is in ``terms``.

    Uses a SQL ``IN`` list because ``isin`` makes one JVM call per term. Terms never contain quotes, so need no escaping.
    """
    in_list = "', '".join(terms)
    return call_function("filter", items, expr(f"item -> {key_expr} IN ('{in_list}')"))


def _unit_vector_key(profile: Mapping) -> tuple[int, tuple[str, ...]]:
    """Return a key for deduplicating texts with the same unit vector. Texts with no discriminative terms share one key."""
    return (profile["words"], tuple(profile["terms"])) if profile["terms"] else (0, ())


def _sample_labelled_texts(
    texts_df: DataFrame, labels_df: DataFrame, max_examples: int
) -> DataFrame:
    matched_df = labels_df.dropna().join(texts_df, "doc_id", "left_semi")
    matched_df = materialize(
        matched_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    sampled_df = broadcast(
        bounded_sample(matched_df, "doc_id", max_examples, matched_df.count())
    )
    return (
        texts_df.join(sampled_df, "doc_id")
        .groupBy("text")
        .agg(
            F.min("doc_id").alias("doc_id"),
            (avg(col("toxic").cast("int")) >= 0.5).alias("toxic"),
        )
        .withColumn("fold", hash_bucket(_FOLDS, "text"))
        .repartition(get_parallelism(texts_df.sparkSession), "doc_id")
    )


def _select_discriminative_terms(
    labelled_df: DataFrame, full_significance: float, min_lift: float
) -> list[dict[str, float]]:
    """Return discriminative term strengths (capped at 1): one mapping per held-out fold, then one for all examples."""
    word_stats_df = materialize(
        labelled_df.select(
            "doc_id",
            "toxic",
            "fold",
            explode(array_distinct(_words("text"))).alias("word"),
        )
        .groupBy("word", "toxic", "fold")
        .agg(
            F.count("*").alias("uses"),
            F.min("doc_id").alias("first"),
            F.max("doc_id").alias("last"),
        )
    )
    totals = (
        word_stats_df.groupBy("toxic", "fold")
        .agg(F.sum("uses").alias("uses"))
        .collect()
    )

    def log_likelihood_ratio(held_out_fold: int) -> Column:
        def training_value(toxic: bool, column: str) -> Column:
            return when(
                (col("toxic") == toxic) & (col("fold") != held_out_fold), col(column)
            )

        counts = [
            coalesce(F.sum(training_value(toxic, "uses")), lit(0))
            for toxic in (False, True)
        ]
        training_totals = [row for row in totals if row.fold != held_out_fold]
        class_totals = [
            1 + sum(row.uses for row in training_totals if row.toxic == toxic)
            for toxic in (False, True)
        ]
        pooled_rate = (counts[0] + counts[1]) / sum(class_totals)
        ratio = 2 * sum(
            when(n > 0, n * log(n / (pooled_rate * total))).otherwise(0.0)
            for n, total in zip(counts, class_totals)
        )
        in_multiple_toxic_docs = F.min(training_value(True, "first")) < F.max(
            training_value(True, "last")
        )
        meets_min_lift = (
            counts[1] / class_totals[1] >= min_lift * counts[0] / class_totals[0]
        )
        return when(in_multiple_toxic_docs & meets_min_lift & (ratio > 0), ratio)

    ratios_df = (
        word_stats_df.withColumn("term", explode(_extract_terms(col("word"))))
        .groupBy("term")
        .agg(array(*map(log_likelihood_ratio, range(_FOLDS + 1))).alias("ratios"))
    )
    selected_terms = ratios_df.filter(array_max("ratios").isNotNull()).collect()
    # Square the strength, because terms correlated with toxicity by chance far outnumber rare insults.
    return [
        {
            term: min(ratios[fold] / full_significance, 1.0) ** 2
            for term, ratios in selected_terms
            if ratios[fold] is not None
        }
        for fold in range(_FOLDS + 1)
    ]


def _weights(
    strengths: Mapping[str, float], idf: Mapping[str, float]
) -> dict[str, float]:
    return {term: strength * idf[term] for term, strength in strengths.items()}


def _inverse_document_frequencies(
    texts_df: DataFrame, terms: list[str]
) -> dict[str, float]:
    doc_terms_df = texts_df.select(
        explode(array_distinct(_extract_features("text", terms)["terms"])).alias("term")
    )
    doc_frequencies = dict(doc_terms_df.groupBy("term").count().collect())
    doc_count = texts_df.count()
    return {
        term: 1 + math.log((1 + doc_count) / (1 + doc_frequencies.get(term, 0)))
        for term in terms
    }


def _calibrate(
    features_df: DataFrame, fold_classifiers: list[KnnClassifier]
) -> tuple[float, float]:
    """Fit Platt scaling on out-of-fold votes and return the slope and intercept."""

    @arrow_udf("double")
    def predict_out_of_fold(folds: pa.Array, profiles: pa.Array) -> pa.Array:
        queries = list(
            zip(folds.to_pylist(), map(_unit_vector_key, profiles.to_pylist()))
        )
        votes = {
            (fold, key): fold_classifiers[fold].poll(key[0], Counter(key[1]))[0]
            for fold, key in set(queries)
        }
        return pa.array([votes[query] for query in queries], pa.float64())

    votes, toxic = np.array(
        sorted(
            features_df.select(predict_out_of_fold("fold", "text"), "toxic").collect()
        ),
        np.float64,
    ).T
    targets = np.where(
        toxic, (toxic.sum() + 1) / (toxic.sum() + 2), 1 / (len(toxic) - toxic.sum() + 2)
    )
    features = np.column_stack([votes, np.ones(len(votes))])
    coefficients = np.zeros(2)
    for _ in range(50):
        probabilities = _logistic(features @ coefficients)
        hessian = (
            features.T * (probabilities * (1 - probabilities))
        ) @ features + 0.01 * np.eye(2)
        coefficients += np.linalg.solve(hessian, features.T @ (targets - probabilities))
    return float(coefficients[0]), float(coefficients[1])


def _logistic(log_odds: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
