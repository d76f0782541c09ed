"""Toxicity scores from a linear model over character n-grams scaled by naive Bayes log-count ratios.

This is the NB-weighted classifier of Wang and Manning (2012). N-grams are extracted within words, including symbols
and digits, so that inflected and obfuscated spellings share features. Each feature value is the square root of the
n-gram's frequency in the text, which makes long and short texts comparable.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DoubleType, IntegerType, StructType

from crawlsift import storage
from crawlsift.llm.arrays import lengths_to_offsets, iter_chunk_slices, expand_ranges
from crawlsift.llm.batches import CHUNK_BYTES, Batches, rebatch_by_size, map_batches
from crawlsift.llm.characters import iter_word_chunks
from crawlsift.llm.documents import text_or_empty

_NGRAM_SIZES = (3, 4, 5, 6, 7, 8)
_SENTENCE_MARKS = '.,;:!?"()[]“”«»'
_BUCKET_BITS = 22
_BUCKETS = 1 << _BUCKET_BITS
# Frequencies are per `_UNIT_WORDS` words. `_EXTRA_WORDS` smooths the word count to avoid extreme values in short texts.
_UNIT_WORDS, _EXTRA_WORDS = 100, 10
# Maximum features per toxic example. Beyond this, most would capture only the examples' language or topic.
_FEATURES_PER_EXAMPLE = 12


def _is_in_word(character: str) -> bool:
    return not (character.isspace() or character in _SENTENCE_MARKS)


def _compute_ngram_features(
    texts: pa.Array, bucket_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse hashed n-gram features as (text indices, buckets, values), restricted to `bucket_mask`."""
    keys = np.empty(0, np.int64)
    counts = np.empty(0)
    word_counts = np.zeros(len(texts))
    for words in iter_word_chunks(texts, _is_in_word):
        word_ids, hashes = map(np.concatenate, zip(*map(words.ngrams, _NGRAM_SIZES)))
        buckets = (hashes >> 64 - _BUCKET_BITS).astype(np.int64)
        selected = np.flatnonzero(bucket_mask[buckets])
        buckets_by_word = buckets[
            selected[np.argsort(word_ids[selected], kind="stable")]
        ]
        sizes = np.bincount(word_ids[selected], minlength=len(words.names))
        chunk_keys = buckets_by_word[
            expand_ranges(lengths_to_offsets(sizes)[words.kinds], sizes[words.kinds])
        ]
        chunk_keys |= np.repeat(words.texts << _BUCKET_BITS, sizes[words.kinds])
        new_keys, new_counts = np.unique(chunk_keys, return_counts=True)
        if len(keys):
            new_keys, inverse = np.unique(
                np.append(keys, new_keys), return_inverse=True
            )
            new_counts = np.bincount(inverse, np.append(counts, new_counts))
        keys, counts = new_keys, new_counts
        word_counts += np.bincount(words.texts, minlength=len(texts))
    rows = keys >> _BUCKET_BITS
    return (
        rows,
        keys % _BUCKETS,
        np.sqrt(counts * _UNIT_WORDS / (word_counts[rows] + _EXTRA_WORDS)),
    )


@dataclass(frozen=True)
class NgramFeatures:
    """A model's selected features: sorted n-gram `buckets` and their log-count `ratios`."""

    buckets: np.ndarray
    ratios: np.ndarray

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the texts' feature vectors as a sparse matrix in COO format: (rows, columns, values)."""
        bucket_mask = np.zeros(_BUCKETS, bool)
        bucket_mask[self.buckets] = True
        rows, buckets, values = _compute_ngram_features(texts, bucket_mask)
        columns = np.searchsorted(self.buckets, buckets)
        return rows, columns, values * self.ratios[columns]


@dataclass(frozen=True)
class ToxicityModel:
    features: NgramFeatures
    weights: np.ndarray
    intercept: float

    def predict(self, texts: pa.Array) -> np.ndarray:
        rows, columns, values = self.features.of(texts)
        margins = self.intercept + np.bincount(
            rows, values * self.weights[columns], len(texts)
        )
        return (1 + np.tanh(margins / 2)) / 2


def _sum_values_by_class(batches: Batches) -> Iterator[list]:
    """Sum feature values per bucket and class, in integer hundredths so the result is independent of row order."""
    sums = np.zeros((2, _BUCKETS), np.int64)
    all_buckets = np.ones(_BUCKETS, bool)
    for batch in rebatch_by_size(batches, "text"):
        rows, buckets, values = _compute_ngram_features(batch["text"], all_buckets)
        np.add.at(
            sums.ravel(),
            batch["toxic"].to_numpy()[rows] * _BUCKETS + buckets,
            np.ceil(100 * values).astype(int),
        )
    seen_buckets = np.flatnonzero(sums.any(axis=0))
    yield [seen_buckets, sums[0, seen_buckets], sums[1, seen_buckets]]


def _fit_ratios(sample: DataFrame, max_features: int, work_dir: str) -> NgramFeatures:
    """Compute smoothed log-count ratios and select the `max_features` buckets with the highest z-scores."""
    class_sums = map_batches(
        sample, _sum_values_by_class, "bucket int, clean long, toxic long"
    )
    smoothed = class_sums.groupBy("bucket").agg(
        *((F.sum(name) / 100 + 1).alias(name) for name in ("clean", "toxic"))
    )
    smoothed = storage.materialize(smoothed, "counts", work_dir)
    clean_total, toxic_total = smoothed.agg(F.sum("clean"), F.sum("toxic")).first()
    ratio = F.log((F.col("toxic") / toxic_total) / (F.col("clean") / clean_total))
    z_score = ratio / F.sqrt(1 / F.col("toxic") + 1 / F.col("clean"))
    top_buckets = (
        smoothed.orderBy(z_score.desc(), "bucket")
        .limit(max_features)
        .select("bucket", ratio.alias("ratio"))
    )
    return NgramFeatures(
        *(
            column.to_numpy()
            for column in top_buckets.toArrow().sort_by("bucket").columns
        )
    )


def _to_feature_vectors(sample: DataFrame, features: NgramFeatures) -> DataFrame:
    """Convert the sample to MLlib `label` and sparse `features` columns."""
    fields = list(to_arrow_type(VectorUDT()))

    def vectorize(batches: Batches) -> Iterator[list]:
        for batch in rebatch_by_size(batches, "text"):
            rows, columns, values = features.of(batch["text"])
            offsets = lengths_to_offsets(
                np.bincount(rows, minlength=len(batch))
            ).astype(np.int32)
            is_dense, size = np.zeros(len(batch), np.int8), np.full(
                len(batch), len(features.buckets), np.int32
            )
            lists = [
                pa.ListArray.from_arrays(offsets, entries)
                for entries in (columns.astype(np.int32), values)
            ]
            children = [
                pa.array(child).cast(field.type)
                for child, field in zip([is_dense, size, *lists], fields)
            ]
            yield [batch["toxic"], pa.StructArray.from_arrays(children, fields=fields)]

    return map_batches(
        sample,
        vectorize,
        StructType().add("label", IntegerType()).add("features", VectorUDT()),
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = 30_000,
    max_features: int = 8192,
    regularization: float = 1e-3,
) -> ToxicityModel:
    """Train on the documents in `labels` (`doc_id`, `toxic` 0 or 1), sampling at most `max_labels` of them by hash.

    Null IDs and other label values are ignored, and a document with conflicting labels counts as toxic. Null text is
    treated as empty, and duplicate document rows each count. If either class has no examples, the model predicts the
    smoothed toxic rate for every text, which is near 0 if there are no examples at all.
    """
    sampled_labels = (
        labels.select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labels)
    )
    sample = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    with storage.temporary_folder(docs.sparkSession, "toxicity-model") as work_dir:
        sample = storage.materialize(
            sample.hint("rebalance", "doc_id").select("text", "toxic"),
            "sample",
            work_dir,
        )
        total_count, toxic_count = sample.agg(
            F.count("*"), F.count_if(F.col("toxic") == 1)
        ).first()
        features = _fit_ratios(
            sample, min(max_features, _FEATURES_PER_EXAMPLE * toxic_count), work_dir
        )
        if toxic_count in (0, total_count) or not len(features.buckets):
            odds = (toxic_count + 0.01) / (total_count - toxic_count + 1)
            return ToxicityModel(
                features, np.zeros(len(features.buckets)), math.log(odds)
            )
        vectors = storage.materialize(
            _to_feature_vectors(sample, features).hint("rebalance"), "vectors", work_dir
        )
        # Square-root class weights partly correct the imbalance. Standardising the features would undo the NB scaling.
        weighted = vectors.withColumn(
            "weight",
            F.pow((total_count - toxic_count) / toxic_count, F.col("label") / 2),
        )
        estimator = LogisticRegression(
            weightCol="weight",
            regParam=regularization,
            standardization=False,
            maxIter=50,
        )
        lr_model = estimator.fit(weighted)
        return ToxicityModel(
            features, lr_model.coefficients.toArray(), lr_model.intercept
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add `score` (0 to 1, based only on the full text) and `predicted` (1 if `score` >= `threshold`, else 0).

    Null, empty and blank texts score the same as a text with no known n-grams. Duplicate rows get identical results.
    Runs in a single pass without a shuffle.
    """

    def predict_toxicity(texts: pa.Array) -> pa.Array:
        sizes = pc.binary_length(texts).to_numpy()
        return pa.array(
            np.concatenate(
                [
                    model.predict(texts[rows])
                    for rows in iter_chunk_slices(sizes, CHUNK_BYTES)
                ]
            )
        )

    # Mark the UDF nondeterministic so the optimizer does not duplicate the call in a filter on the score.
    score = F.arrow_udf(predict_toxicity, DoubleType()).asNondeterministic()(
        text_or_empty()
    )
    return docs.withColumn("score", score).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )
