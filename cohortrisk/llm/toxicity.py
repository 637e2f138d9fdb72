"""A toxicity classifier: logistic regression trained with FTRL-proximal (McMahan et al., 2013).

The n-grams are words, word stems, bigrams and skip-bigrams. Each has two hashed binary features,
"present" and "repeated", so an insult has the same weight regardless of text length. The L1 penalty
leaves most weights at exactly zero, and only nonzero weights are stored and broadcast.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cohortrisk.llm import arrays
from cohortrisk.llm.frames import (
    split_batches_by_bytes,
    sanitize_text,
    with_computed_columns,
)
from cohortrisk.llm.learning import (
    SampleLimits,
    sample_labelled_documents,
    sigmoid,
    training_order,
)

STEM_LENGTHS = (4, 6, 8)
PAIR_DISTANCES = (1, 2)
PSEUDO_COUNT = 4.0

# Bit flag that distinguishes an n-gram's "repeated" feature from its "present" feature.
REPEAT_FLAG = 1

# Any non-alphanumeric ASCII character is a word delimiter.
WORDS_ONLY = np.array(
    [b if b >= 0x80 or chr(b).isalnum() else 32 for b in range(256)], np.uint8
)


class FtrlConfig(NamedTuple):
    """Learning rate scale and smoothing, regularization, epochs and minimum document frequency."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 0.1
    passes: int = 6
    min_documents: int = 2


class ToxicityModel(NamedTuple):
    """A sparse model of nonzero weights, bounded in size by the training sample's feature count."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        ngrams, offsets = hash_ngrams(texts)
        known_idx = np.flatnonzero(
            pc.is_in(ngrams, pa.array(self.features & ~REPEAT_FLAG))
        )
        active_features, offsets = ngrams_to_features(
            ngrams[known_idx], known_idx.searchsorted(offsets)
        )
        weights = pa.array(self.weights).take(
            pc.index_in(active_features, pa.array(self.features))
        )
        return sigmoid(
            self.bias + arrays.row_sums(weights.fill_null(0).to_numpy(), offsets)
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    *,
    bound: SampleLimits = SampleLimits(),
    ftrl: FtrlConfig = FtrlConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Fit the model on a labelled sample limited by ``bound``; see ``sample_labelled_documents``.

    With no labelled documents, the model predicts 0.5 for every text.
    """

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            features = arrays.to_list_array(
                *ngrams_to_features(*hash_ngrams(batch["text"]))
            )
            yield batch.select(["draw", "label"]).append_column("features", features)

    sample_df = sample_labelled_documents(
        docs, labels, label_col, bound, id_col, text_col
    )
    table = sample_df.mapInArrow(
        extract_features, "draw long, label double, features array<int>"
    ).toArrow()
    order = np.argsort(table["draw"].to_numpy())
    examples = [table["features"][row_idx].values.to_numpy() for row_idx in order]
    return train(examples, table["label"].to_numpy()[order], ftrl)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text_col: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that a text is toxic.

    Texts are never truncated, and null or empty texts are scored on the bias alone. Duplicate rows
    are each scored, empty input gives empty output, and an existing ``score`` column is replaced.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in split_batches_by_bytes(batches):
            yield [ToxicityModel(*broadcast_model.value).probabilities(batch["text"])]

    return with_computed_columns(
        docs, score_batches, "score double", text=sanitize_text(text_col)
    )


def hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return 32-bit hashes (low bit cleared) of the n-grams at each word, and per-text offsets."""
    data, offsets = arrays.text_bytes(pc.utf8_lower(texts))
    normalized = arrays.to_string_array(WORDS_ONLY.take(data), offsets)
    vocabulary, word_ids, offsets = arrays.split_words(normalized)
    word_hashes = arrays.hash_strings(vocabulary)[word_ids]
    hash_columns = [word_hashes]
    for length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(vocabulary, 0, length).dictionary_encode()
        stem_hashes = arrays.mix64(
            arrays.hash_strings(stems.dictionary) + np.uint64(length)
        )
        hash_columns.append(stem_hashes[stems.indices.to_numpy()][word_ids])
    words_remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
        len(word_hashes)
    )
    for distance in PAIR_DISTANCES:
        next_hashes = np.roll(word_hashes, -distance) * (words_remaining > distance)
        hash_columns.append(
            arrays.mix64(
                word_hashes * arrays.GOLDEN_GAMMA + next_hashes + np.uint64(distance)
            )
        )
    ngrams = np.column_stack(
        [column.astype(np.int32) for column in hash_columns]
    ).ravel()
    return ngrams & ~REPEAT_FLAG, offsets * len(hash_columns)


def ngrams_to_features(
    ngrams: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct features in ascending order, and per-text offsets."""
    ngrams, offsets, counts = arrays.distinct_per_row(ngrams, offsets)
    repeated_idx = np.flatnonzero(counts > 1)
    features = np.insert(ngrams, repeated_idx + 1, ngrams[repeated_idx] | REPEAT_FLAG)
    return features, offsets + repeated_idx.searchsorted(offsets)


def train(
    examples: list[np.ndarray], labels: np.ndarray, ftrl: FtrlConfig
) -> ToxicityModel:
    """Train a model with FTRL-proximal. Each example is an array of distinct features."""
    features, examples = _index_frequent_features(examples, ftrl.min_documents)
    bias_idx = len(features)
    scales = np.append(_compute_feature_scales(examples, labels, len(features)), 1.0)
    l1 = np.append(np.full(len(features), ftrl.l1), 0.0)
    z, grad_sq_sums = np.zeros((2, len(scales)))

    def compute_weights(active: np.ndarray | slice) -> np.ndarray:
        z_active, threshold = z[active], l1[active]
        inverse_rate = (
            ftrl.beta + np.sqrt(grad_sq_sums[active])
        ) / ftrl.alpha + ftrl.l2
        return (np.clip(z_active, -threshold, threshold) - z_active) / inverse_rate

    examples = [
        np.append(example[scales[example] > 0], bias_idx) for example in examples
    ]
    for row_idx in training_order(len(examples), ftrl.passes):
        active = examples[row_idx]
        weights = compute_weights(active)
        x = scales[active]
        old_sums = grad_sq_sums[active]
        gradient = (sigmoid(weights @ x) - labels[row_idx]) * x
        new_sums = grad_sq_sums[active] = old_sums + gradient**2
        z[active] += (
            gradient - (np.sqrt(new_sums) - np.sqrt(old_sums)) / ftrl.alpha * weights
        )
    final_weights = compute_weights(slice(None)) * scales
    nonzero_idx = np.flatnonzero(final_weights[:bias_idx])
    return ToxicityModel(
        features[nonzero_idx],
        final_weights[nonzero_idx],
        float(final_weights[bias_idx]),
    )


def _index_frequent_features(
    examples: list[np.ndarray], min_count: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the features in at least ``min_count`` examples, and each example as indices into them."""
    all_features = np.concatenate([np.empty(0, np.int32), *examples])
    all_features.sort()
    shifted = all_features[min_count - 1 :]
    is_last = np.append(shifted[1:] != shifted[:-1], True)[: len(shifted)]
    features = shifted[is_last & (shifted == all_features[: len(shifted)])]

    def to_indices(example: np.ndarray) -> np.ndarray:
        indices = features.searchsorted(example)
        return indices[features.searchsorted(example, "right") > indices].astype(
            np.int32
        )

    return features, list(map(to_indices, examples))


def _compute_feature_scales(
    examples: list[np.ndarray], labels: np.ndarray, n_features: int
) -> np.ndarray:
    """Compute each feature's scale from how strongly its frequency differs between the classes.

    A long text has thousands of features, of which only one or two matter. Scaling each by its
    log-count ratio (Wang and Manning, 2012), minus that ratio's standard error, prevents
    overfitting on the rest.
    """
    toxic, clean = np.zeros((2, n_features))
    for example, label in zip(examples, labels):
        toxic[example] += label
        clean[example] += 1 - label
    prior = (toxic.sum() + 1) / (toxic.sum() + clean.sum() + 2)
    toxic = toxic + PSEUDO_COUNT * prior
    clean = clean + PSEUDO_COUNT * (1 - prior)
    log_ratio = np.log(toxic / prior) - np.log(clean / (1 - prior))
    return np.maximum(np.abs(log_ratio) - np.sqrt(1 / toxic + 1 / clean), 0)
