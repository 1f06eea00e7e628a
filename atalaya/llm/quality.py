"""Classify document quality with a Naive Bayes SVM (NBSVM; Wang and Manning, 2012).

Each text is represented by hashed binary n-gram features over its words and word shapes. Each feature
is scaled by its log-count ratio between high-quality and low-quality texts. A linear hinge-loss
model is fitted to these vectors by dual coordinate descent (Hsieh et al., 2008).
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from atalaya.filesystem import materialize
from atalaya.llm.batches import (
    split_ranges_by_size,
    from_binary,
    map_batches,
    offsets_to_segment_ids,
    run_start_mask,
    make_text_udf,
    to_binary,
)
from atalaya.llm.words import Words, mix64
from atalaya.operators.groups import first_per_key

_FEATURE_BITS = 20
_WORD_GRAMS = (1, 2)
_SHAPE_GRAMS = (1, 2, 3)
# Scaled so that a text on the positive SVM margin scores 0.95.
_LOG_ODDS_PER_MARGIN = 3.0

# Byte classes for word shapes: lowercase or non-ASCII, uppercase, and digit. Other bytes map to themselves.
_CLASSES = {
    b"a": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    b"A": string.ascii_uppercase.encode(),
}
_CLASSES[b"0"] = string.digits.encode()
_BYTE_CLASS_TABLE = bytes.maketrans(
    b"".join(_CLASSES.values()), b"".join(k * len(v) for k, v in _CLASSES.items())
)


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings for the quality classifier.

    Training uses a random sample of at most ``max_examples`` labelled, untruncated documents, with at
    most ``max_indicators`` nonzero features in total. These limits bound the training task's memory use.
    """

    max_examples: int = 20_000
    max_indicators: int = 16_000_000
    smoothing: float = 1.0
    cost: float = 1.0
    max_epochs: int = 40
    tolerance: float = 0.05
    seed: int = 0


def _compute_word_shapes(words: Words) -> np.ndarray:
    """Hash each word's shape: its first, middle and last byte classes, and whether it repeats the previous word."""
    byte_classes = np.frombuffer(words.data.translate(_BYTE_CLASS_TABLE), np.uint8)
    shapes = (~(run_start_mask(words.hashes) | run_start_mask(words.owners))).astype(
        np.uint64
    )
    for positions in (
        words.starts,
        (words.starts + words.ends - 1) // 2,
        words.ends - 1,
    ):
        shapes = shapes << 8 | byte_classes[positions]
    return mix64(shapes)


def extract_binary_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct feature indices as one flat array, plus per-text offsets (CSR layout)."""
    words = Words.of(texts)
    key_type = np.min_scalar_type(len(texts) << _FEATURE_BITS)
    text_prefixes = words.owners.astype(key_type) << _FEATURE_BITS
    keys = np.concatenate(
        [
            (
                text_prefixes
                | (words.grams(n, hashes) >> (64 - _FEATURE_BITS)).astype(key_type)
            )[words.remaining >= n]
            for hashes, ngram_sizes in (
                (words.hashes, _WORD_GRAMS),
                (_compute_word_shapes(words), _SHAPE_GRAMS),
            )
            for n in ngram_sizes
        ]
    )
    keys.sort()
    keys = keys[run_start_mask(keys)]
    offsets = np.searchsorted(
        keys, np.arange(len(texts) + 1, dtype=key_type) << _FEATURE_BITS
    )
    return (keys & (2**_FEATURE_BITS - 1)).astype(np.int32), offsets


@dataclass(frozen=True)
class QualityModel:
    """A fitted NBSVM with a log-count ratio and a weight per feature. Its size is fixed at 8 MiB."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> pa.Array:
        features, offsets = extract_binary_features(texts)
        text_idx = offsets_to_segment_ids(offsets)
        values = self.ratios[features]
        norms = np.sqrt(np.bincount(text_idx, values * values, len(texts)))
        dot_products = np.bincount(
            text_idx, values * self.weights[features], len(texts)
        )
        margins = dot_products / np.where(norms > 0, norms, 1) + self.bias
        return pa.array((1 + np.tanh(_LOG_ODDS_PER_MARGIN * margins / 2)) / 2)

    def score_column(self, spark: SparkSession) -> Column:
        """Broadcast the model and return an expression that scores the ``text`` column."""
        broadcast_model = spark.sparkContext.broadcast(self)
        return make_text_udf(
            spark, lambda texts: broadcast_model.value.scores(texts), "double"
        )("text")


def compute_log_count_ratios(
    features: np.ndarray, offsets: np.ndarray, is_positive: np.ndarray, smoothing: float
) -> np.ndarray:
    """Return each feature's log ratio of smoothed positive-class to negative-class frequency, or 0 if unseen."""
    counts = np.zeros((2, 2**_FEATURE_BITS))
    for start, stop in split_ranges_by_size(np.diff(offsets), 2**_FEATURE_BITS):
        labels = np.repeat(
            is_positive[start:stop].astype(int), np.diff(offsets[start : stop + 1])
        )
        np.add.at(
            counts.ravel(),
            (labels << _FEATURE_BITS) + features[offsets[start] : offsets[stop]],
            1.0,
        )
    seen = counts.any(axis=0)
    smoothed = counts[:, seen] + smoothing
    negative_freqs, positive_freqs = smoothed / smoothed.sum(axis=1, keepdims=True)
    ratios = np.zeros(2**_FEATURE_BITS, np.float32)
    ratios[seen] = np.log(positive_freqs / negative_freqs)
    return ratios


def fit(
    features: np.ndarray,
    offsets: np.ndarray,
    is_positive: np.ndarray,
    config: TrainingConfig,
) -> QualityModel:
    """Fit the SVM by dual coordinate descent on scaled, L2-normalized features, plus a constant bias feature."""
    ratios = compute_log_count_ratios(features, offsets, is_positive, config.smoothing)
    weights, bias = np.zeros_like(ratios), 0.0
    signs = np.where(is_positive, 1.0, -1.0).tolist()
    duals = [0.0] * len(is_positive)
    rng = np.random.default_rng(config.seed)
    for _ in range(config.max_epochs):
        max_violation = 0.0
        for i in rng.permutation(len(is_positive)).tolist():
            feature_idx = features[offsets[i] : offsets[i + 1]].astype(np.intp)
            values = ratios[feature_idx]
            norm = float(np.sqrt(values @ values))
            values /= norm or 1.0
            curvature = 2.0 if norm else 1.0
            gradient = signs[i] * (float(weights[feature_idx] @ values) + bias) - 1
            step = (
                min(max(duals[i] - gradient / curvature, 0.0), config.cost) - duals[i]
            )
            if step:
                duals[i] += step
                weights[feature_idx] += step * signs[i] * values
                bias += step * signs[i]
                max_violation = max(max_violation, abs(gradient))
        if max_violation < config.tolerance:
            break
    return QualityModel(ratios, weights, bias)


def train_quality_model(
    docs_df: DataFrame, labels_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train a model on labelled documents. ``labels_df`` has ``doc_id`` and ``quality`` (1 is high, 0 is low).

    Label rows containing nulls and ids with conflicting labels are excluded. Documents are
    deduplicated to one text per id. With no training examples, every text scores 0.5; with only one
    class, every text is assigned to that class.
    """
    quality = col("quality").cast("int")
    label_ranges_df = labels_df.groupBy("doc_id").agg(
        F.min(quality).alias("lowest"), F.max(quality).alias("highest")
    )
    valid_labels_df = label_ranges_df.filter(
        "lowest = highest AND doc_id IS NOT NULL"
    ).selectExpr(
        "doc_id", "lowest > 0 AS good", f"xxhash64({config.seed}, doc_id) AS draw"
    )
    matched_labels_df = valid_labels_df.join(
        docs_df.select("doc_id").distinct(), "doc_id", "semi"
    )
    sampled_labels_df = matched_labels_df.orderBy("draw").limit(config.max_examples)
    sampled_docs_df = docs_df.select("doc_id", "text").join(
        broadcast(sampled_labels_df), "doc_id"
    )
    features_udf = make_text_udf(
        docs_df.sparkSession,
        lambda texts: to_binary(*extract_binary_features(texts)),
        "binary",
    )
    deduplicated_df = first_per_key(sampled_docs_df, ["draw"], xxhash64("text"))
    examples_df = materialize(
        deduplicated_df.select("draw", "good", features_udf("text").alias("features"))
    )

    running_feature_count = F.sum(octet_length("features") / 4).over(
        Window.orderBy("draw")
    )
    within_limit_df = examples_df.select(
        "draw", running_feature_count.alias("so_far")
    ).filter(col("so_far") <= config.max_indicators)
    train_df = (
        examples_df.join(broadcast(within_limit_df), "draw", "semi")
        .coalesce(1)
        .sortWithinPartitions("draw")
    )

    def fit_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if all_batches := list(batches):
            sample = pa.Table.from_batches(all_batches)
            model = fit(
                *from_binary(sample["features"], "<i4"),
                sample["good"].to_numpy(),
                config,
            )
            yield pa.record_batch(
                {
                    "vectors": [model.ratios.tobytes() + model.weights.tobytes()],
                    "bias": [model.bias],
                }
            )

    model_rows = map_batches(
        train_df, fit_sample, "vectors binary, bias double"
    ).collect()
    vectors, bias = model_rows[0] if model_rows else (bytes(8 * 2**_FEATURE_BITS), 0.0)
    return QualityModel(*np.frombuffer(vectors, np.float32).reshape(2, -1), bias)


def score_quality(docs_df: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id``, full-text ``score`` in [0, 1], and ``predicted`` (1 if score >= 0.5, else 0).

    Null or empty text has no features, so its score depends only on the model's bias. Rows are scored
    independently, including those with null or duplicate ids. Other columns are ignored. Empty input
    returns an empty DataFrame.
    """
    scored_df = docs_df.select(
        "doc_id", model.score_column(docs_df.sparkSession).alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def drop_low_quality(
    docs_df: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Filter to rows whose :func:`score_quality` score is at least ``min_score``, leaving them unchanged."""
    return docs_df.filter(model.score_column(docs_df.sparkSession) >= min_score)
