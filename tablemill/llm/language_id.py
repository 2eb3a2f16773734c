"""Language identification by nearest centroid.

Each text is represented as an L2-normalized TF-IDF vector of hashed character n-grams. The
labelled texts of each language are clustered with spherical k-means (Dhillon and Modha, 2001), so
a language with several scripts or styles gets a centroid for each. A text is assigned the language
of the centroid with the highest cosine similarity, unless that similarity is far below what the
language's training texts reach.
"""

from __future__ import annotations

import math
import sys
import unicodedata
import zlib
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablemill.llm.batches import make_row_udf, find_run_bounds, utf8_bytes
from tablemill.llm.frames import (
    materialize_and_cleanup,
    hash_to_uniform,
    with_struct_fields,
)
from tablemill.operators.joins import skew_aware_join

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 3
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE_CODE_POINT = ord(" ")
_KMEANS_ITERATIONS = 10
_MAX_MODEL_BYTES = 1 << 30

# Reject a text whose cosine similarity is below _REJECTION_FACTOR times the similarity that 98% of
# the language's training texts reach.
_REJECTION_QUANTILE = 0.02
_REJECTION_FACTOR = 0.6

SparseVector = tuple[np.ndarray, np.ndarray]


class LanguageCentroids(NamedTuple):
    """A fitted nearest-centroid model.

    `centroids` has one row per feature; its columns align with `languages` and `min_cosines`.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    min_cosines: list[float]


def fit_centroids(
    labelled_df: DataFrame,
    rows_per_language: int = 1000,
    centroids_per_language: int = 4,
    feature_bits: int = 16,
) -> LanguageCentroids:
    """Fit centroids on `text` and `lang`, sampling at most `rows_per_language` rows per language.

    Rows with no label or no letters are ignored, and duplicate texts count once. The model uses
    4 * 2**`feature_bits` bytes per centroid. If it would exceed 1 GiB, a ValueError is raised
    rather than dropping languages.
    """
    valid_df = labelled_df.filter(
        F.isnotnull("lang") & F.col("text").rlike(r"\p{L}")
    ).select("lang", "text", hash_to_uniform("lang", "text").alias("draw"))
    cutoffs_df = materialize_and_cleanup(
        _compute_sample_cutoffs(valid_df, rows_per_language)
    )
    if (
        cutoffs_df.count() * centroids_per_language * 4 << feature_bits
        > _MAX_MODEL_BYTES
    ):
        raise ValueError(
            "too many languages for these feature_bits and centroids_per_language"
        )

    normalizer = _TextNormalizer(_build_unicode_category_table())
    count_ngrams_udf = make_row_udf(
        lambda data: _count_ngrams(normalizer.of(data), feature_bits),
        "features array<int>, counts array<int>",
    )
    sample_df = materialize_and_cleanup(
        valid_df.join(F.broadcast(cutoffs_df), "lang")
        .filter("draw <= last")
        .dropDuplicates(["lang", "draw"])
        .select("lang", "draw", count_ngrams_udf(utf8_bytes()).alias("vector"))
        .select("lang", "draw", "vector.*")
    )
    idf = _compute_idf(sample_df, feature_bits)
    clusters_df = sample_df.groupBy("lang").applyInArrow(
        lambda samples: _run_spherical_kmeans(samples, idf, centroids_per_language),
        "lang string, number bigint, min_cosine double, centroid binary",
    )
    cluster_rows = sorted(clusters_df.collect())
    centroids = np.frombuffer(
        b"".join(row.centroid for row in cluster_rows), np.float32
    )
    return LanguageCentroids(
        idf,
        centroids.reshape(len(cluster_rows), len(idf)).T.copy(),
        [row.lang for row in cluster_rows],
        [row.min_cosine for row in cluster_rows],
    )


def identify_languages(documents: DataFrame, model: LanguageCentroids) -> DataFrame:
    """Add the `nearest` language, its cosine similarity `score`, and the predicted `language`.

    `language` is `und` when the similarity is below the nearest centroid's threshold. If the text
    is null or has no letters, or the model is empty, both `nearest` and `language` are `und` and
    `score` is 0. Ties are broken by language name. Only the text is read, so ids may be duplicated
    or null.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(tuple(model))
    normalizer = _TextNormalizer(_build_unicode_category_table())

    def nearest_centroid(data: bytes) -> tuple[str, float, str]:
        idf, centroids, languages, min_cosines = broadcast_model.value
        vector = _count_ngrams(normalizer.of(data), len(idf).bit_length() - 1)
        if not len(vector[0]) or not languages:
            return UNDETERMINED, 0.0, UNDETERMINED
        cosines = _cosine_similarities(_build_tfidf_vector(*vector, idf), centroids)
        best = int(cosines.argmax())
        language = (
            languages[best] if cosines[best] >= min_cosines[best] else UNDETERMINED
        )
        return languages[best], min(float(cosines[best]), 1.0), language

    prediction = make_row_udf(
        nearest_centroid, "nearest string, score double, language string"
    )(utf8_bytes())
    return with_struct_fields(documents, prediction, ["nearest", "score", "language"])


def _compute_sample_cutoffs(df: DataFrame, count: int) -> DataFrame:
    """Return the largest of the `count` smallest distinct `draw` values for each language.

    The values are uniform, so a threshold filter first narrows each language to about `count`
    candidates plus a safety margin, and only those are ranked.
    """
    draws_df = materialize_and_cleanup(df.select("lang", "draw").distinct())
    oversample_size = count + 6 * math.sqrt(count) + 20
    candidates_df = skew_aware_join(
        draws_df, draws_df.groupBy("lang").count(), "lang"
    ).filter(f"draw * count <= {oversample_size}")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sampled_df = candidates_df.withColumn("rank", rank).filter(F.col("rank") <= count)
    return sampled_df.groupBy("lang").agg(F.max("draw").alias("last"))


@cache
def _build_unicode_category_table() -> bytes:
    """Return each code point's major Unicode category, compressed for shipping to executors."""
    major_categories = (
        unicodedata.category(chr(code_point))[0]
        for code_point in range(sys.maxunicode + 1)
    )
    return zlib.compress("".join(major_categories).encode())


class _TextNormalizer:
    """Normalizes text to lowercase words of letters and marks, delimited by single spaces."""

    def __init__(self, compressed_categories: bytes):
        self.compressed = compressed_categories
        self.categories = None

    def of(self, data: bytes) -> np.ndarray:
        """Return the normalized code points, or an empty array if the text has no letters."""
        if self.categories is None:
            self.categories = np.frombuffer(zlib.decompress(self.compressed), np.uint8)
        text = f" {data.decode(errors='replace').lower()} "
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        category = self.categories.take(code_points)
        is_letter = category == ord("L")
        if not is_letter.any():
            return code_points[:0]
        in_word = is_letter | (category == ord("M"))
        return np.where(in_word, code_points, _SPACE_CODE_POINT)[
            in_word | np.append(True, in_word[:-1])
        ]


def _count_ngrams(code_points: np.ndarray, feature_bits: int) -> SparseVector:
    hashes = code_points * _HASH_MULTIPLIER
    ngrams = []
    for length in range(1, _MAX_NGRAM_LENGTH + 1):
        ngrams.append(hashes >> np.uint32(32 - feature_bits))
        hashes = (
            (hashes ^ hashes >> np.uint32(15))[:-1] + code_points[length:]
        ) * _HASH_MULTIPLIER
    features = np.sort(np.concatenate(ngrams)).view(np.int32)
    bounds = find_run_bounds(features)
    return features[bounds[:-1]], np.diff(bounds).astype(np.int32)


def _build_tfidf_vector(
    features: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> SparseVector:
    weights = (1 + np.log(counts, dtype=np.float32)) * idf.take(features)
    return features, weights / np.linalg.norm(weights)


def _cosine_similarities(vector: SparseVector, centroids: np.ndarray) -> np.ndarray:
    features, weights = vector
    return weights @ centroids.take(features, axis=0)


def _compute_idf(sample_df: DataFrame, feature_bits: int) -> np.ndarray:
    features_df = sample_df.select(F.explode("features").alias("feature"))
    feature_counts = features_df.groupBy("feature").count().toArrow()
    doc_freq = np.zeros(1 << feature_bits)
    doc_freq[feature_counts["feature"].to_numpy()] = feature_counts["count"].to_numpy()
    return (1 + np.log((1 + sample_df.count()) / (1 + doc_freq))).astype(np.float32)


def _run_spherical_kmeans(
    samples: pa.Table, idf: np.ndarray, num_clusters: int
) -> pa.Table:
    """Run spherical k-means on one language's sample, seeded with its lowest-`draw` texts."""
    samples = samples.sort_by("draw")
    vectors = [
        _build_tfidf_vector(features.values.to_numpy(), counts.values.to_numpy(), idf)
        for features, counts in zip(samples["features"], samples["counts"])
    ]
    assignments = np.arange(min(num_clusters, len(vectors)))
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros((len(idf), num_clusters), np.float32)
        for (features, weights), cluster in zip(vectors, assignments):
            sums[features, cluster] += weights
        sums = sums.take(np.unique(assignments), axis=1)
        centroids = sums / np.linalg.norm(sums, axis=0)
        cosines = np.array(
            [_cosine_similarities(vector, centroids) for vector in vectors]
        )
        assignments = cosines.argmax(axis=1)
    quantile_cosine = float(np.quantile(cosines.max(axis=1), _REJECTION_QUANTILE))
    common_fields = {
        "lang": samples["lang"][0].as_py(),
        "min_cosine": _REJECTION_FACTOR * quantile_cosine,
    }
    return pa.Table.from_pylist(
        [
            {**common_fields, "number": cluster_id, "centroid": centroid.tobytes()}
            for cluster_id, centroid in enumerate(centroids.T)
        ]
    )
