"""Language identification using a nearest-centroid classifier.

Each text is encoded as a unit TF-IDF vector of hashed character n-grams. Each language has several centroids, fitted
with spherical k-means, to cover different registers and scripts. A text is assigned the language of the centroid
with the highest cosine similarity, and is rejected if that similarity is too low.

Short texts score low against every centroid because they have few n-grams. Scores are therefore compared with a
per-language expected cosine, modelled as ``ceiling * sqrt(n / (n + half))`` for ``n`` distinct n-grams.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, length, lit, map_from_arrays

from accountlens.llm.frames import sampling_rate, uniform, with_struct_fields
from accountlens.llm.ragged import run_offsets

UNDETERMINED = "und"

_HASH_BITS = 16
_NUM_BUCKETS = 1 << _HASH_BITS
_MAX_NGRAM_LENGTH = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_ITERATIONS = 6
_HALF_LENGTHS = np.geomspace(10, 10_000, 31)
_CENTROID_SCHEMA = (
    "lang string, cluster long, centroid binary, ceiling double, half double"
)
_PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean"


class NgramCounter:
    """Counts character 2- to 4-grams in lowercased text, collapsing each run of non-letters into one separator."""

    def __init__(self) -> None:
        codepoints = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        self._letters = codepoints * np.char.isalpha(codepoints.view("<U1"))

    def counts(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram hash buckets and their counts. Both are empty if the text has no letters."""
        codepoints = self._letters.take(
            np.frombuffer(f"  {text or ''} ".lower().encode("utf-32-le"), np.uint32)
        )
        codepoints = codepoints[1:][(codepoints[1:] | codepoints[:-1]) != 0]
        codepoints = np.concatenate([np.zeros(1, np.uint32), codepoints])
        rolling_hash = (codepoints + 1) * _HASH_MULTIPLIER
        hashes = []
        for shift in range(1, _MAX_NGRAM_LENGTH):
            rolling_hash = (
                (rolling_hash[:-1] >> 7) ^ rolling_hash[:-1] ^ codepoints[shift:]
            ) * _HASH_MULTIPLIER
            hashes.append(rolling_hash)
        buckets = np.concatenate(hashes) >> (32 - _HASH_BITS)
        buckets.sort()
        offsets = run_offsets(buckets)
        return buckets.take(offsets[:-1]), offsets[1:] - offsets[:-1]

    def vector(
        self, text: str | None, idf: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the buckets and weights of the text's L2-normalized sparse TF-IDF vector."""
        buckets, counts = self.counts(text)
        weights = (1 + np.log(counts, dtype=np.float32)) * idf.take(buckets)
        return buckets, weights / np.sqrt(weights @ weights)


@dataclass(frozen=True)
class LanguageModel:
    """IDF weights and centroids (one per column), with each centroid's language and expected-cosine curve."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    curves: list[tuple[float, float]]

    def classify(
        self, buckets: np.ndarray, weights: np.ndarray, tolerance: float
    ) -> tuple[str, float, bool]:
        if not (len(buckets) and self.languages):
            return UNDETERMINED, 0.0, True
        cosines = weights @ self.centroids.take(buckets, axis=0)
        nearest = cosines.argmax()
        cosine = min(float(cosines[nearest]), 1.0)
        return (
            self.languages[nearest],
            cosine,
            bool(
                cosine
                < tolerance * _expected_cosine(len(buckets), *self.curves[nearest])
            ),
        )


def fit_language_model(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
    centroids_per_language: int = 4,
    examples_per_language: int = 2_000,
    max_languages: int = 256,
) -> LanguageModel:
    """Fit a model on the documents that have a language label and at least one letter in their text.

    Document frequencies use all of these documents. Centroids and curves are fitted on at most
    ``examples_per_language`` distinct texts, sampled by id hash, so class imbalance and duplicates do not skew the
    fit. Each centroid takes 256 KB, so more than ``max_languages`` languages raises ``ValueError`` to limit the size
    of the model sent to tasks. With no usable training data, the model has no languages.
    """
    labelled = documents.select(
        uniform(id_column).alias("draw"),
        col(language_column).cast("string"),
        col(text_column).cast("string"),
    ).toDF("draw", "lang", "text")
    language_counts = (
        labelled.dropna(subset="lang").groupBy("lang").count().take(max_languages + 1)
    )
    if len(language_counts) > max_languages:
        raise ValueError(
            f"{language_column} has more than {max_languages} values. Raise max_languages to allow that."
        )
    labelled = labelled.dropna()
    idf = _inverse_document_frequencies(labelled.select("text"))

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = NgramCounter()
        for batch in batches:
            buckets, weights = zip(
                *(counter.vector(text, idf) for text in _decode_texts(batch["text"]))
            )
            vectors = {
                "buckets": [arr.tobytes() for arr in buckets],
                "weights": [arr.tobytes() for arr in weights],
            }
            yield pa.record_batch(
                {"draw": batch["draw"], "lang": batch["lang"], **vectors}
            )

    def fit_language(examples: pa.Table) -> pa.Table:
        examples = examples.sort_by(
            [("draw", "ascending"), ("weights", "ascending")]
        ).slice(0, examples_per_language)
        vectors = [
            (
                np.frombuffer(row["buckets"], np.uint32),
                np.frombuffer(row["weights"], np.float32),
            )
            for row in examples.to_pylist()
        ]
        centroids, cosines = _spherical_k_means(vectors, centroids_per_language)
        ceiling, half_length = _fit_curve(
            np.array([len(buckets) for buckets, _ in vectors]), cosines
        )
        metadata = {
            "lang": examples["lang"][0].as_py(),
            "ceiling": ceiling,
            "half": half_length,
        }
        return pa.Table.from_pylist(
            [
                {**metadata, "cluster": i, "centroid": centroid.tobytes()}
                for i, centroid in enumerate(centroids.T)
            ]
        )

    sample_rate = lit(0.0)
    if language_counts:
        rates = [
            sampling_rate(examples_per_language, row["count"])
            for row in language_counts
        ]
        sample_rate = map_from_arrays(
            lit([row.lang for row in language_counts]), lit(rates)
        )[col("lang")]
    centroids_df = (
        labelled.filter(col("draw") < sample_rate)
        .mapInArrow(
            vectorize, "draw double, lang string, buckets binary, weights binary"
        )
        .filter(length("buckets") > 0)
        .groupBy("lang", "buckets", "weights")
        .agg(F.min("draw").alias("draw"))
        .groupBy("lang")
        .applyInArrow(fit_language, _CENTROID_SCHEMA)
    )
    rows = sorted(centroids_df.collect(), key=lambda row: (row.lang, row.cluster))
    centroids = np.frombuffer(
        b"".join(row.centroid for row in rows), np.float32
    ).reshape(len(rows), _NUM_BUCKETS)
    return LanguageModel(
        idf,
        centroids.T.copy(),
        [row.lang for row in rows],
        [(row.ceiling, row.half) for row in rows],
    )


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    text_column: str = "text",
    tolerance: float = 0.45,
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine similarity to the nearest centroid) and ``rejected`` columns.

    A text is rejected if its score is below ``tolerance`` times the expected cosine for its length; ``lang_pred``
    still holds the nearest language. Text that is null or has no letters is labelled ``und``, scored 0 and rejected,
    as is all text if the model has no languages. Ties are broken by language sort order. Each row is classified
    independently on its full text, without a shuffle.
    """

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = NgramCounter()
        result_type = pa.struct(
            {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
        )
        for texts in batches:
            vectors = (counter.vector(text, model.idf) for text in _decode_texts(texts))
            yield pa.array(
                [model.classify(*vector, tolerance) for vector in vectors], result_type
            )

    return with_struct_fields(documents, predict(col(text_column).cast("string")))


def _decode_texts(column: pa.Array) -> Iterator[str]:
    return (
        (value.as_py() or b"").decode(errors="replace")
        for value in column.cast(pa.large_binary())
    )


def _inverse_document_frequencies(texts: DataFrame) -> np.ndarray:
    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra slot after the last bucket holds the total number of documents that have n-grams.
        counter = NgramCounter()
        doc_counts = np.zeros(_NUM_BUCKETS + 1, np.int64)
        for batch in batches:
            for text in _decode_texts(batch["text"]):
                buckets, _ = counter.counts(text)
                doc_counts[buckets] += 1
                doc_counts[-1] += len(buckets) > 0
        nonzero_buckets = np.flatnonzero(doc_counts)
        yield pa.record_batch(
            {"bucket": nonzero_buckets, "documents": doc_counts[nonzero_buckets]}
        )

    totals = (
        texts.mapInArrow(count_documents, "bucket long, documents long")
        .groupBy("bucket")
        .sum("documents")
        .toArrow()
    )
    doc_counts = np.zeros(_NUM_BUCKETS + 1)
    doc_counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return (1 + np.log((1 + doc_counts[-1]) / (1 + doc_counts[:-1]))).astype(np.float32)


def _spherical_k_means(
    vectors: list[tuple[np.ndarray, np.ndarray]], num_clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return unit centroids (one per column) and each vector's highest leave-one-out cosine similarity.

    Centroids are smoothed towards the language mean, so a small cluster of outliers still represents its language.
    """
    smoothing = min(1.0, 20 / len(vectors))
    nearest = np.arange(len(vectors)) % num_clusters
    for _ in range(_ITERATIONS):
        _, assignments = np.unique(nearest, return_inverse=True)
        mixing_weights = (np.eye(assignments.max() + 1) + smoothing).astype(np.float32)
        sums = np.zeros((_NUM_BUCKETS, len(mixing_weights)), np.float32)
        for cluster, (buckets, weights) in zip(assignments, vectors):
            sums[buckets, cluster] += weights
        sums = sums @ mixing_weights
        squared_norms = np.square(sums).sum(axis=0)
        self_weights = mixing_weights[assignments]
        dot_products = np.array(
            [weights @ sums.take(buckets, axis=0) for buckets, weights in vectors]
        )
        cosines = (dot_products - self_weights) / np.sqrt(
            np.maximum(
                squared_norms - 2 * self_weights * dot_products + self_weights**2, 1e-3
            )
        )
        nearest = cosines.argmax(axis=1)
    return sums / np.sqrt(squared_norms), cosines.max(axis=1)


def _expected_cosine(
    num_ngrams: np.ndarray | int, ceiling: float, half_length: float
) -> np.ndarray:
    return ceiling * (num_ngrams / (num_ngrams + half_length)) ** 0.5


def _fit_curve(num_ngrams: np.ndarray, cosines: np.ndarray) -> tuple[float, float]:
    """Fit ``ceiling`` and ``half`` by minimizing absolute error, which is robust to mislabelled examples."""
    curves = [
        (
            float(np.median(cosines / _expected_cosine(num_ngrams, 1.0, half_length))),
            float(half_length),
        )
        for half_length in _HALF_LENGTHS
    ]
    return min(
        curves,
        key=lambda curve: np.abs(cosines - _expected_cosine(num_ngrams, *curve)).sum(),
    )
