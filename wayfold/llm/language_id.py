"""Nearest-centroid language identification with multiple TF-IDF centroids per language.

Each text is represented as a unit vector of hashed byte n-grams. Each language's training examples
are clustered with spherical k-means, so a language with several scripts or registers gets a
centroid for each. A text is assigned the language of the centroid with the highest cosine
similarity, unless its distance exceeds a threshold learned from that language's examples.
"""

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    explode,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from wayfold.llm.batches import sliced_udf
from wayfold.llm.corpus import text_or_empty, unpack_struct
from wayfold.operators.hot_keys import join_summary
from wayfold.session import spread
from wayfold.sources.scratch import materialize

UNDETERMINED = "und"
NGRAM_BYTES = (2, 3, 4)
FEATURE_BITS = 16
N_FEATURES = 1 << FEATURE_BITS
# The model is sent to every task, and this many centroids take 256 MB.
MAX_CENTROIDS = 1024

_MIN_CLUSTER_EXAMPLES = 20
# Margin on top of 2x oversampling, so that sampling variance does not leave a small sample short.
_EXTRA_SAMPLES = 30
_KMEANS_PASSES = 12
_CHUNK_BYTES = 1 << 20
# Knuth's multiplicative hash constant: 2^32 divided by the golden ratio.
_GOLDEN_RATIO_32 = np.uint32(0x9E3779B1)
_ASCII_NON_LETTERS_AS_SPACE = bytes(
    b if b > 127 or chr(b).isalpha() else 32 for b in range(256)
)

# A text's sparse vector: (feature indices, weights).
Vector = tuple[np.ndarray, np.ndarray]


@dataclasses.dataclass(frozen=True)
class LanguageModel:
    """Centroids stored as matrix columns, each with its language and that language's radius."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    radii: list[float]

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add three prediction columns, computed solely from each row's full ``text``.

        ``nearest`` is the language of the nearest centroid, with ties broken by name, and
        ``cosine`` is the similarity to it, from 0 to 1. ``language`` equals ``nearest``, or ``und``
        if the text is outside that language's radius. Both are ``und``, with cosine 0, if the text
        is null or has no letters, or if the model has no languages. Existing columns with these
        names are replaced.
        """
        result_type = "nearest string, cosine double, language string"
        return unpack_struct(
            docs, sliced_udf(self._identify_all, result_type)(text_or_empty())
        )

    def _identify_all(self, texts: pa.Array) -> pa.Array:
        columns = zip(*map(self._identify_one, texts.to_pylist()))
        return pa.StructArray.from_arrays(
            list(columns), ["nearest", "cosine", "language"]
        )

    def _identify_one(self, text: str) -> tuple[str, float, str]:
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, UNDETERMINED
        cosines = _cosine_similarities(_unit_vector(text, self.idf), self.centroids)
        best = int(cosines.argmax())
        nearest = self.languages[best]
        cosine = min(float(cosines[best]), 1.0)
        return (
            nearest,
            cosine,
            nearest if 1 - cosine <= self.radii[best] else UNDETERMINED,
        )


def fit_language_model(
    labelled: DataFrame,
    centroids_per_language: int = 4,
    max_examples_per_language: int = 1000,
    coverage: float = 0.99,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, ignoring rows with no language or no letters.

    Each language is fitted in its own task, on a deterministic sample of at most
    ``max_examples_per_language`` distinct full texts. Its radius is the ``coverage`` quantile
    of the cosine distances between those examples and their centroids.
    """
    examples = materialize(_sample_per_language(labelled, max_examples_per_language))
    idf = _inverse_document_frequencies(examples)

    def fit_language(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        vectors = {
            row["example_no"]: _unit_vector(row["text"], idf)
            for batch in batches
            for row in batch.to_pylist()
        }
        sorted_vectors = [vectors[example_no] for example_no in sorted(vectors)]
        centroids, distances = _spherical_kmeans(sorted_vectors, centroids_per_language)
        radius = float(np.quantile(distances, coverage)) if len(distances) else 1.0
        for cluster_id, centroid in enumerate(centroids.T):
            yield pa.record_batch(
                [[key[0].as_py()], [cluster_id], [radius], [centroid]],
                ["lang", "cluster", "radius", "centroid"],
            )

    schema = "lang string, cluster bigint, radius double, centroid array<float>"
    fitted = materialize(
        spread(examples, "lang").groupBy("lang").applyInArrow(fit_language, schema)
    )
    if fitted.count() > MAX_CENTROIDS:
        raise ValueError(
            f"more than {MAX_CENTROIDS} centroids; lower centroids_per_language"
        )
    table = fitted.toArrow().sort_by([("lang", "ascending"), ("cluster", "ascending")])
    centroids = (
        table["centroid"].combine_chunks().flatten().to_numpy().reshape(-1, N_FEATURES)
    )
    return LanguageModel(
        idf, centroids.T.copy(), table["lang"].to_pylist(), table["radius"].to_pylist()
    )


def _sample_per_language(labelled: DataFrame, limit: int) -> DataFrame:
    """Downsample each language before the shuffle, so no task receives all of a large language.

    The sampling rate is based on distinct texts, so duplicates and blanks cannot shrink the sample.
    """
    is_valid = col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    labelled = labelled.select("lang", "text").filter(is_valid)
    text_counts = labelled.groupBy("lang").agg(
        approx_count_distinct("text").alias("n_texts")
    )
    sample_key = shiftrightunsigned(xxhash64("text"), 11) / 2**53
    return (
        join_summary(labelled, text_counts, "lang")
        .filter(sample_key * col("n_texts") < 2 * limit + _EXTRA_SAMPLES)
        .select("lang", "text")
        .distinct()
        .withColumn(
            "example_no",
            row_number().over(Window.partitionBy("lang").orderBy(sample_key)),
        )
        .filter(col("example_no") <= limit)
    )


def _inverse_document_frequencies(examples: DataFrame) -> np.ndarray:
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array([_term_frequencies(text)[0] for text in texts.to_pylist()])

    feature = explode(sliced_udf(extract_features, "array<bigint>")("text")).alias(
        "feature"
    )
    doc_counts = spread(examples).select(feature).groupBy("feature").count().toArrow()
    frequencies = np.zeros(N_FEATURES)
    frequencies[doc_counts["feature"].to_numpy()] = doc_counts["count"].to_numpy()
    return (1 + np.log((1 + examples.count()) / (1 + frequencies))).astype(np.float32)


def _term_frequencies(text: str) -> Vector:
    """Return sublinear n-gram frequencies, so that a heavily repeated word does not dominate."""
    data = b" " + text.lower().encode().translate(_ASCII_NON_LETTERS_AS_SPACE) + b"   "
    byte_windows = np.ndarray(len(data) - 3, "<u4", data, strides=1)
    counts = 0
    for start in range(0, len(byte_windows), _CHUNK_BYTES):
        chunk = byte_windows[start : start + _CHUNK_BYTES].copy()
        ngrams = np.concatenate([chunk & np.uint32(256**n - 1) for n in NGRAM_BYTES])
        chunk_counts = np.bincount(
            ngrams * _GOLDEN_RATIO_32 >> (32 - FEATURE_BITS), minlength=N_FEATURES
        )
        counts = counts + chunk_counts if start else chunk_counts
    features = np.flatnonzero(counts > 0)
    return features, 1 + np.log(counts[features].astype(np.float32))


def _unit_vector(text: str, idf: np.ndarray) -> Vector:
    features, frequencies = _term_frequencies(text)
    weights = frequencies * idf[features]
    return features, weights / np.linalg.norm(weights)


def _cosine_similarities(vector: Vector, centroids: np.ndarray) -> np.ndarray:
    features, weights = vector
    return weights @ centroids.take(features, axis=0)


def _spherical_kmeans(
    vectors: list[Vector], max_clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run spherical k-means and return the centroids and the leave-one-out cosine distances.

    Excluding each example from its own centroid gives the distance it would have as unseen text.
    """
    n_clusters = max(1, min(max_clusters, len(vectors) // _MIN_CLUSTER_EXAMPLES))
    nearest = np.arange(len(vectors)) % n_clusters
    for _ in range(_KMEANS_PASSES):
        nonempty_clusters, labels = np.unique(nearest, return_inverse=True)
        sums = np.zeros((N_FEATURES, len(nonempty_clusters)))
        for (features, weights), cluster_id in zip(vectors, labels):
            sums[features, cluster_id] += weights
        norms = np.linalg.norm(sums, axis=0)
        centroids = (sums / norms).astype(np.float32)
        cosines = np.array(
            [_cosine_similarities(vector, centroids) for vector in vectors]
        )
        nearest = cosines.argmax(axis=1)
        if (nearest == labels).all():
            break

    non_singletons = np.flatnonzero(np.bincount(labels)[labels] > 1)
    cluster_norm = norms[labels[non_singletons]]
    dot_product = cosines[non_singletons, labels[non_singletons]] * cluster_norm
    return centroids, 1 - (dot_product - 1) / np.sqrt(
        cluster_norm**2 - 2 * dot_product + 1
    )
