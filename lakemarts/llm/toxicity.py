"""A sparse linear toxicity classifier, trained with FTRL-proximal.

The update rule follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemarts.llm.arrays import (
    distinct,
    concat_arrays,
    mix64,
    lookup_sorted,
    rebatch_by_size,
)
from lakemarts.llm.runtime import prepare_workers, release_worker_memory, materialize
from lakemarts.llm.words import PUNCTUATION_TRANSLATION, split_words
from lakemarts.operators.joins import broadcast_if_small

THRESHOLD = 0.5

# Features are 32-bit hashes with the lowest bit set for unigrams. The bias term uses feature id 1.
_BIAS = 1
# Distances between paired words: bigrams and 1-skip bigrams.
_PAIR_DISTANCES = (1, 2)
# Pairs have a lower feature value than unigrams, so they need more evidence to overcome L1.
_PAIR_VALUE = 0.25
_BATCH_BYTES = 1 << 20
_FILTER_MASK = (1 << 22) - 1


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    ``alpha`` and ``beta`` control the per-coordinate learning rates; ``l1`` and ``l2`` are the
    regularisation strengths per epoch. ``toxic_weight`` upweights toxic examples to offset class
    imbalance. Each task trains on ``shard_bytes`` of text. If more than ``max_weights`` weights are
    non-zero, the largest by magnitude are kept, which bounds the broadcast (12 bytes per weight).
    """

    alpha: float = 3.0
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 0.0
    toxic_weight: float = 2.0
    epochs: int = 8
    shard_bytes: int = 24 << 20
    max_weights: int = 1_000_000


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model: ``features`` in ascending order and their ``weights``."""

    features: np.ndarray
    weights: np.ndarray

    @classmethod
    def from_table(
        cls, df: DataFrame, max_weights: int = TrainingConfig.max_weights
    ) -> Self:
        """Load a model from a DataFrame with ``feature`` and ``weight`` columns."""
        top_weights = df.orderBy(F.abs("weight").desc(), "feature").limit(max_weights)
        table = top_weights.toArrow().sort_by("feature")
        return cls(
            table["feature"].to_numpy().astype(np.uint32), table["weight"].to_numpy()
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Convert the model to a DataFrame for storage."""
        columns = {"feature": self.features.astype(np.int64), "weight": self.weights}
        return spark.createDataFrame(pa.table(columns))

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        text_idx, features = _extract_features(texts, self._may_have_weight)
        idx = lookup_sorted(self.features, features)
        margins = np.bincount(
            text_idx[idx >= 0], self.weights[idx[idx >= 0]], len(texts)
        )
        return (1 + np.tanh(margins / 2)) / 2

    @cached_property
    def _may_have_weight(self) -> np.ndarray:
        prefilter = np.zeros(_FILTER_MASK + 1, bool)
        prefilter[self.features & _FILTER_MASK] = True
        return prefilter


def labelled_examples(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Inner-join documents to their 0/1 labels. Conflicting labels resolve to 1."""
    doc_labels = labels.filter(F.col(label).cast("int").isin(0, 1)).groupBy(doc_id)
    doc_labels = materialize(
        doc_labels.agg(F.max(F.col(label).cast("int")).alias(label))
    )
    return documents.drop(label).join(broadcast_if_small(doc_labels), doc_id)


def train_toxicity_model(
    examples: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    label: str = "toxic",
    text: str = "text",
) -> ToxicityModel:
    """Fit a logistic regression on the presence of hashed unigrams, bigrams and skip-grams.

    Examples are randomly partitioned into shards, without sampling. Each task runs FTRL-proximal
    independently, and the resulting sparse weights are averaged. Unlabelled rows are ignored,
    duplicates count once per occurrence, and null texts are treated as empty. Empty input gives a
    model with no weights, which scores every text 0.5.
    """
    prepare_workers(examples.sparkSession)
    train_df = examples.select(
        F.col(text).alias("text"), (F.col(label).cast("int") > 0).alias("label")
    ).dropna(subset="label")
    (total_bytes,) = train_df.agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)
    ).first()
    num_shards = math.ceil((total_bytes or 1) / config.shard_bytes)

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, weights = _fit_shard(batches, config)
        yield pa.record_batch({"feature": features.astype(np.int64), "weight": weights})

    # Round-robin avoids skew: a content-based key would send all duplicates to one partition.
    sharded = train_df.repartition(num_shards).sortWithinPartitions(
        F.xxhash64("text"), "label"
    )
    shard_weights = sharded.mapInArrow(fit_partition, "feature long, weight double")
    averaged = shard_weights.groupBy("feature").agg(
        (F.sum("weight") / num_shards).alias("weight")
    )
    return ToxicityModel.from_table(averaged, config.max_weights)


def with_toxicity_score(
    documents: DataFrame, model: ToxicityModel, text: str = "text", out: str = "score"
) -> DataFrame:
    """Add a toxicity score from 0 to 1, computed independently from each row's full text.

    Null and empty texts are scored on the bias term alone. All rows, including duplicates, and all
    other columns are preserved; an existing ``out`` column is overwritten. Empty input gives empty
    output. No shuffle is required.
    """
    prepare_workers(documents.sparkSession)
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_model.value.scores(texts))

    return documents.withColumn(out, toxicity(text))


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Keep the rows that score below ``threshold``. A model with no weights keeps all rows."""
    if not len(model.weights):
        return documents
    scored = with_toxicity_score(documents, model, text, "__score")
    return scored.filter(F.col("__score") < threshold).drop("__score")


def _extract_features(
    texts: pa.Array, prefilter: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (text index, feature) pairs as two parallel arrays.

    ``prefilter`` is an optional boolean table of features to keep, indexed by their low bits.
    """
    words = split_words(texts, PUNCTUATION_TRANSLATION)
    text_idx = words.owners
    mixed_hashes = mix64(words.hashes).astype(np.uint32)
    unigrams = words.hashes.astype(np.uint32)

    def pack_features(features: np.ndarray, is_valid: np.ndarray) -> np.ndarray:
        if prefilter is not None:
            is_valid &= prefilter[features & _FILTER_MASK]
        valid_idx = np.flatnonzero(is_valid)
        return (text_idx[valid_idx] << 32) | features[valid_idx]

    packed = [
        (np.arange(len(texts)) << 32) | _BIAS,
        pack_features(unigrams | 1, text_idx >= 0),
    ]
    for gap in _PAIR_DISTANCES:
        pair_hashes = (
            mixed_hashes[:-gap] * np.uint32(2 * gap + 1) + unigrams[gap:]
        ) << 1
        packed.append(pack_features(pair_hashes, text_idx[:-gap] == text_idx[gap:]))
    deduplicated = distinct(np.concatenate(packed))
    return deduplicated >> 32, deduplicated.astype(np.uint32)


def _fit_shard(
    batches: Iterator[pa.RecordBatch], config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    release_worker_memory()
    chunks, labels = [], []
    for batch in rebatch_by_size(batches, "text", _BATCH_BYTES):
        text_idx, features = _extract_features(batch["text"])
        chunks.append((features, np.searchsorted(text_idx, np.arange(1, len(batch)))))
        labels += batch["label"].to_pylist()
    selected = _select_frequent_features(
        [features for features, _ in chunks], config.l1
    )
    rows = []
    while chunks:
        features, row_offsets = chunks.pop(0)
        feature_idx = lookup_sorted(selected, features).astype(np.int32)
        rows += [idx[idx >= 0] for idx in np.split(feature_idx, row_offsets)]
    weights = ftrl_proximal(
        rows, _feature_values(selected), labels, config
    ) * _feature_values(selected)
    return selected[weights != 0], weights[weights != 0]


def _feature_values(features: np.ndarray) -> np.ndarray:
    return np.where(features & 1, 1.0, _PAIR_VALUE)


def _select_frequent_features(occurrences: list[np.ndarray], l1: float) -> np.ndarray:
    """Select features that occur in enough examples for their gradients to exceed the L1 penalty.

    Counting is bucketed by the top four bits to avoid a second copy of all occurrences.
    """

    def select_in_bucket(prefix: int) -> np.ndarray:
        bucket = concat_arrays(
            (chunk[chunk >> 28 == prefix] for chunk in occurrences), np.uint32
        )
        features, counts = np.unique(bucket, return_counts=True)
        return features[counts * _feature_values(features) > l1]

    return concat_arrays(map(select_in_bucket, range(16)), np.uint32)


def ftrl_proximal(
    rows: list[np.ndarray],
    feature_values: np.ndarray,
    labels: list[bool],
    config: TrainingConfig,
) -> np.ndarray:
    """Learn one weight per entry of ``feature_values``. Rows list their active feature indices."""
    z = np.zeros(len(feature_values))
    n = np.zeros(len(feature_values))
    rng = np.random.default_rng(0)

    def compute_weights(
        z_i: np.ndarray, sqrt_n: np.ndarray, epoch: float
    ) -> np.ndarray:
        thresholded = np.clip(z_i, -config.l1 * epoch, config.l1 * epoch) - z_i
        return thresholded / ((config.beta + sqrt_n) / config.alpha + config.l2 * epoch)

    for epoch in range(config.epochs):
        for step, index in enumerate(rng.permutation(len(rows))):
            active = rows[index].astype(np.intp)
            inputs, z_i, n_i = feature_values[active], z[active], n[active]
            sqrt_n = np.sqrt(n_i)
            weights = compute_weights(z_i, sqrt_n, max(1, epoch + step / len(rows)))
            score = (1 + math.tanh(weights @ inputs / 2)) / 2
            gradient = (
                (score - 1) * config.toxic_weight if labels[index] else score
            ) * inputs
            updated_n = n[active] = n_i + gradient * gradient
            z[active] = (
                z_i + gradient - (np.sqrt(updated_n) - sqrt_n) / config.alpha * weights
            )
    return compute_weights(z, np.sqrt(n), config.epochs)
