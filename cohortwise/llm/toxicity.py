"""Toxicity classifier: logistic regression trained with FTRL-proximal (McMahan et al., 2013).

Features are hashed unigrams, bigrams and skip-grams. Each is scaled by its absolute log-count ratio between
the two classes (Wang and Manning, 2012), so a few discriminative words can stand out in a long, otherwise
non-toxic text. Every feature is trained in every epoch. L1 regularization alone selects the features with
non-zero weights, and only that sparse set is emitted by tasks or broadcast.
"""

import math
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.llm.learning import count_by_class, sample_per_class, sigmoid
from cohortwise.llm.tasks import (
    Columns,
    WorkerCachedBroadcast,
    apply_text_kernel,
    release_memory,
    with_struct_fields,
)
from cohortwise.llm.texts import Texts, byte_class, run_start_mask, mix64
from cohortwise.workspace import map_partitions, materialize

# Unigrams hash to the lower half of the feature space and word pairs to the upper, so the many pairs
# cannot collide with unigrams.
FEATURE_BITS = 22
_FIRST_PAIR = 2 ** (FEATURE_BITS - 1)
_BIAS = 2**FEATURE_BITS
# Maps the distance between a pair's words to the hash multiplier that distinguishes bigrams from skip-grams.
_PAIRS = {1: 3, 2: 5, 3: 5}
_PAIR_SCALE, _BIAS_SCALE = 0.3, 3.0
# Smoothing pseudo-count for every feature, split in proportion to the overall class frequencies.
_PRIOR_COUNT = 4
# Feature counts are partitioned into ranges. Each feature has three: non-toxic examples, toxic examples and shards.
_RANGES, _TALLIES = 64, 3
_SHARD_SCHEMA = "labels array<int>, features array<array<int>>"
_COUNTS_SCHEMA = "range int, counts binary"
_WORD_CHARS = byte_class(
    (string.digits + string.ascii_letters).encode() + bytes(range(0x80, 0x100))
)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. ``most_per_class`` caps the size of the labelled sample."""

    most_per_class: int = 8_000
    shard_rows: int = 2_000
    epochs: int = 4
    alpha: float = 2.0
    beta: float = 1.0
    l1_per_epoch: float = 0.3
    l2: float = 0.0

    def shrunk(self, z: np.ndarray) -> np.ndarray:
        """Soft-threshold the adjusted gradient sums ``z`` by one epoch's L1 penalty."""
        return z - z.clip(-self.l1_per_epoch, self.l1_per_epoch)

    def weights(self, thresholded_z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the closed-form weights. The squared gradient sums ``n`` set per-coordinate learning rates."""
        return -thresholded_z / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse logistic regression model: the intercept and the non-zero feature weights, in log odds."""

    bias: float
    features: np.ndarray
    weights: np.ndarray


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on ``resolve_binary_labels`` output, hash-sampling at most ``most_per_class`` documents per class.

    Examples are deduplicated by text and label. The shared state is a table of the coordinates with non-zero
    weights. In each epoch, every shard resumes from that state, and each coordinate is then averaged over the
    shards that contain it. If there are no labelled documents, every text scores 0.5.
    """
    spark = docs.sparkSession
    labels = materialize(labels)
    class_sizes = count_by_class(labels)
    sample_sizes = [min(size, training.most_per_class) for size in class_sizes]
    sample = F.broadcast(sample_per_class(labels, class_sizes, training.most_per_class))
    texts = (
        docs.select("doc_id", "text")
        .join(sample, "doc_id")
        .select("label", "text")
        .distinct()
    )
    features = apply_text_kernel(_build_feature_lists, "features array<int>")[
        "features"
    ].alias("features")
    examples = texts.select(F.xxhash64("text", "label").alias("lot"), "label", features)
    n_shards = max(1, math.ceil(sum(sample_sizes) / training.shard_rows))
    partitioned = examples.withColumn(
        "shard", F.pmod("lot", F.lit(n_shards)).cast("int")
    ).repartitionById(n_shards, F.col("shard"))
    shards = materialize(
        partitioned.groupBy("shard").applyInArrow(_pack_shard, _SHARD_SCHEMA)
    )
    counts = (
        map_partitions(shards, _count_features, _COUNTS_SCHEMA)
        .groupBy("range")
        .applyInArrow(_merge_counts, _COUNTS_SCHEMA)
    )
    scaling = WorkerCachedBroadcast(spark, _FeatureScaling, dict(counts.collect()))

    state = pa.schema(
        {"coordinate": pa.int64(), "z": pa.float64(), "n": pa.float64()}
    ).empty_table()
    for _ in range(training.epochs):
        epoch_fn = partial(
            _run_epoch, training, scaling, spark.sparkContext.broadcast(state)
        )
        shard_states = map_partitions(
            shards, epoch_fn, "coordinate long, share_of_z double, n double"
        )
        state = (
            shard_states.groupBy("coordinate")
            .agg(F.sum("share_of_z"), F.avg("n"))
            .toArrow()
            .sort_by("coordinate")
        )

    coordinates, z, n = (column.to_numpy() for column in state.columns)
    weights = training.weights(z, n) * scaling.get().scales[coordinates]
    is_feature = coordinates != _BIAS
    neg_sample_rate, pos_sample_rate = (
        max(sampled, 1) / max(size, 1)
        for sampled, size in zip(sample_sizes, class_sizes)
    )
    bias = weights[~is_feature].sum() + math.log(neg_sample_rate / pos_sample_rate)
    return ToxicityModel(float(bias), coordinates[is_feature], weights[is_feature])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= 0.5``, else 0) columns.

    Null or empty texts are scored using only the bias. Document IDs are ignored, and identical texts get
    identical scores.

    Long texts are processed in chunks without truncation, and empty input produces empty output. Other columns
    are preserved, unless an output column of the same name overwrites them.
    """
    weights = WorkerCachedBroadcast(
        docs.sparkSession, _to_dense_weights, (model.features, model.weights)
    )
    return with_struct_fields(
        docs,
        apply_text_kernel(
            partial(_score_texts, model.bias, weights), "score double, predicted int"
        ),
    )


def _hash_features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hashed feature index of every unigram and word pair."""
    words = texts.lower().words(_WORD_CHARS)
    hashes = words.hashes()
    text_indices = words.owners
    feature_groups = [(text_indices, hashes >> 65 - FEATURE_BITS)]
    for gap, multiplier in _PAIRS.items():
        pairs = (
            mix64(hashes[:-gap] * multiplier + hashes[gap:]) >> 65 - FEATURE_BITS
            | _FIRST_PAIR
        )
        same_text = text_indices[:-gap] == text_indices[gap:]
        feature_groups.append((text_indices[gap:][same_text], pairs[same_text]))
    text_indices, features = map(np.concatenate, zip(*feature_groups))
    return text_indices, features.view(np.int64)


def _distinct_features(
    texts: Texts, weights: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (text index, feature) pairs, filtered to non-zero ``weights`` if given."""

    def deduplicate(parts: list[np.ndarray]) -> np.ndarray:
        keys = np.sort(np.concatenate(parts))
        return keys[run_start_mask(keys)]

    key_arrays = []
    for stretch in texts.stretches(_WORD_CHARS, overlap=max(_PAIRS)):
        text_indices, features = _hash_features(stretch.texts)
        selected = (
            slice(None) if weights is None else np.flatnonzero(weights[features] != 0)
        )
        key_arrays.append(
            stretch.rows.start + text_indices[selected] << FEATURE_BITS
            | features[selected]
        )
        if sum(map(len, key_arrays[1:])) > 2**FEATURE_BITS:
            key_arrays = [deduplicate(key_arrays)]
    return np.divmod(deduplicate(key_arrays), 2**FEATURE_BITS)


def _build_feature_lists(texts: Texts) -> Columns:
    text_indices, features = _distinct_features(texts)
    return {
        "features": pa.ListArray.from_arrays(
            np.searchsorted(text_indices, np.arange(len(texts) + 1)), features
        )
    }


def _pack_shard(examples: pa.Table) -> pa.Table:
    """Pack a shard's examples into a single row, in training order."""
    examples = examples.sort_by("lot")
    columns = (examples[name].combine_chunks() for name in ("label", "features"))
    return pa.table(
        [pa.ListArray.from_arrays([0, len(column)], column) for column in columns],
        ["labels", "features"],
    )


def _unpack_shards(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[Iterator[tuple[int, np.ndarray]]]:
    """Yield an iterator of (label, features) examples for each shard."""
    for labels, features in (
        shard for batch in batches for shard in zip(*batch.columns)
    ):
        yield zip(
            labels.as_py(), (example.values.to_numpy() for example in features.values)
        )


def _compress_counts(counts: np.ndarray) -> bytes:
    return pa.compress(counts.tobytes(), "zstd", asbytes=True)


def _decompress_counts(counts: bytes) -> np.ndarray:
    size = np.int32().nbytes * _TALLIES * 2**FEATURE_BITS // _RANGES
    return np.frombuffer(pa.decompress(counts, size, "zstd"), np.int32).reshape(
        _TALLIES, -1
    )


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard in _unpack_shards(batches):
        counts = np.zeros((_TALLIES, 2**FEATURE_BITS), np.int32)
        for label, features in shard:
            counts[label, features] += 1
        counts[-1] = counts.any(axis=0)
        compressed_ranges = [
            _compress_counts(part) for part in np.split(counts, _RANGES, axis=1)
        ]
        yield pa.record_batch(
            {"range": np.arange(_RANGES, dtype=np.int32), "counts": compressed_ranges}
        )


def _merge_counts(parts: pa.Table) -> pa.Table:
    return pa.table(
        {
            "range": parts["range"][:1],
            "counts": [
                _compress_counts(sum(map(_decompress_counts, parts[1].to_pylist())))
            ],
        }
    )


class _FeatureScaling:
    """Per-coordinate scales (the feature's value when present) and the number of shards containing each."""

    def __init__(self, counts: dict[int, bytes]):
        self.scales = np.zeros(_BIAS + 1, np.float32)
        self.holders = np.zeros(_BIAS + 1, np.int32)
        negative, positive, _ = sum(
            (_decompress_counts(part).sum(axis=1) for part in counts.values()),
            np.zeros(_TALLIES),
        )
        positive_rate = (positive + 1) / (negative + positive + 2)
        for range_id, part in counts.items():
            feature_slice = slice(
                range_id * _BIAS // _RANGES, (range_id + 1) * _BIAS // _RANGES
            )
            negative, positive, self.holders[feature_slice] = _decompress_counts(part)
            ratio = (positive / positive_rate + _PRIOR_COUNT) / (
                negative / (1 - positive_rate) + _PRIOR_COUNT
            )
            self.scales[feature_slice] = np.abs(np.log(ratio)) * (
                1 if feature_slice.start < _FIRST_PAIR else _PAIR_SCALE
            )
        self.scales[_BIAS], self.holders[_BIAS] = _BIAS_SCALE, self.holders.max()


def _run_epoch(
    training: TrainingConfig,
    shared: WorkerCachedBroadcast[_FeatureScaling],
    state: Broadcast,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run one FTRL-proximal pass per shard and yield the state of its coordinates with non-zero weights."""
    coordinates, *initial_state = (column.to_numpy() for column in state.value.columns)
    for shard in _unpack_shards(batches):
        scaling, seen, (z, n) = (
            shared.get(),
            np.zeros(_BIAS + 1, bool),
            np.zeros((2, _BIAS + 1)),
        )
        z[coordinates], n[coordinates] = initial_state
        for label, features in shard:
            active = np.append(features, _BIAS)
            values = scaling.scales[active].astype(float)
            prev_z = z[active]
            prev_n = n[active]
            weights = training.weights(training.shrunk(prev_z), prev_n)
            gradient = (sigmoid(weights @ values) - label) * values
            n[active] = new_n = prev_n + gradient**2
            z[active] = (
                prev_z
                + gradient
                - (np.sqrt(new_n) - np.sqrt(prev_n)) / training.alpha * weights
            )
            seen[active] = True
        nonzero = np.flatnonzero(seen & (np.abs(z) > training.l1_per_epoch))
        share_of_z = training.shrunk(z[nonzero]) / scaling.holders[nonzero]
        yield pa.record_batch(
            {"coordinate": nonzero, "share_of_z": share_of_z, "n": n[nonzero]}
        )
    release_memory()


def _to_dense_weights(sparse: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    weights = np.zeros(2**FEATURE_BITS, np.float32)
    weights[sparse[0]] = sparse[1]
    return weights


def _score_texts(
    bias: float, shared: WorkerCachedBroadcast[np.ndarray], texts: Texts
) -> Columns:
    weights = shared.get()
    text_indices, features = _distinct_features(texts, weights)
    scores = sigmoid(bias + np.bincount(text_indices, weights[features], len(texts)))
    return {"score": scores, "predicted": (scores >= 0.5).astype(np.int32)}
