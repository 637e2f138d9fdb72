"""Document quality classifier based on a factorisation machine (Rendle, 2010).

Features are hashed words, text statistics and metadata. Each feature has a linear weight and a
latent vector, and pairwise interactions are inner products of latent vectors. The sum over all
pairs equals half the difference between the squared sum and the sum of squares, so scoring is
linear in the number of features.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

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

WORD_BUCKETS = 1 << 16
METADATA_BUCKETS = 1 << 12
MAX_Z_SCORE = 6.0

# Byte classes whose relative frequencies are used as features. All other bytes form an extra class.
BYTE_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz" + bytes(range(0x80, 0x100)),
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t",
    b"\n",
    b".",
    b",;:",
    b"!?",
)
BYTE_TO_CLASS = {
    byte: index for index, byte_class in enumerate(BYTE_CLASSES) for byte in byte_class
}
BYTE_CLASS_LOOKUP = np.array(
    [BYTE_TO_CLASS.get(byte, len(BYTE_CLASSES)) for byte in range(256)]
)
NUM_STATISTICS = len(BYTE_CLASSES) + 7

EXAMPLES_SCHEMA = "draw long, label double, statistics array<float>, buckets array<int>, values array<float>"


class AdaGradConfig(NamedTuple):
    """Latent dimension and AdaGrad hyperparameters."""

    rank: int = 8
    rate: float = 0.2
    l2: float = 0.001
    passes: int = 4


class FeatureBatch(NamedTuple):
    """Dense text statistics and sparse hashed features for a batch of documents."""

    statistics: np.ndarray
    buckets: np.ndarray
    values: np.ndarray
    offsets: np.ndarray


class QualityModel(NamedTuple):
    """A fitted factorisation machine (2.5 MB at rank 8).

    Each row of ``parameters`` holds a feature's linear weight followed by its latent vector. Text
    statistics occupy the first rows; their values are standardised with ``centre`` and ``spread``.
    """

    metadata_cols: tuple[str, ...]
    centre: np.ndarray
    spread: np.ndarray
    bias: float
    parameters: np.ndarray

    def sparse_rows(
        self, features: FeatureBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the features in CSR format: indices into ``parameters``, values and offsets."""
        z_scores = (features.statistics - self.centre) / self.spread
        z_scores = z_scores.clip(-MAX_Z_SCORE, MAX_Z_SCORE)
        n_docs = len(z_scores)
        positions = np.repeat(features.offsets[:-1], NUM_STATISTICS)
        indices = np.insert(
            features.buckets + NUM_STATISTICS,
            positions,
            np.tile(range(NUM_STATISTICS), n_docs),
        )
        offsets = features.offsets + NUM_STATISTICS * np.arange(n_docs + 1)
        return indices, np.insert(features.values, positions, z_scores.ravel()), offsets

    def margins(self, features: FeatureBatch) -> np.ndarray:
        indices, values, offsets = self.sparse_rows(features)
        linear_terms, *factors = (
            column.take(indices) * values for column in self.parameters.T
        )
        margins = self.bias + arrays.row_sums(linear_terms, offsets).astype(float)
        for terms in factors:
            square_of_sum = arrays.row_sums(terms, offsets) ** 2
            margins += 0.5 * (square_of_sum - arrays.row_sums(terms**2, offsets))
        return margins


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    metadata_cols: Sequence[str] = (),
    *,
    bound: SampleLimits = SampleLimits(),
    descent: AdaGradConfig = AdaGradConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Fit a quality model on a sample limited by ``bound``; see ``sample_labelled_documents``.

    Each column in ``metadata_cols`` becomes a categorical feature, with numeric values binned on a
    log scale. If there are no labelled documents, the model scores every text 0.5.
    """

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            features = extract_features(batch["text"], batch["metadata"])
            columns = {
                "statistics": pa.array(list(features.statistics)),
                "buckets": arrays.to_list_array(features.buckets, features.offsets),
                "values": arrays.to_list_array(features.values, features.offsets),
            }
            yield pa.record_batch(
                {"draw": batch["draw"], "label": batch["label"], **columns}
            )

    metadata = _metadata_buckets(docs, metadata_cols).alias("metadata")
    sample = sample_labelled_documents(
        docs, labels, label_col, bound, id_col, text_col, [metadata]
    )
    table = sample.mapInArrow(featurise, EXAMPLES_SCHEMA).toArrow().sort_by("draw")
    statistics = arrays.from_list_array(table["statistics"])[0].reshape(
        -1, NUM_STATISTICS
    )
    buckets, _ = arrays.from_list_array(table["buckets"])
    features = FeatureBatch(
        statistics, buckets, *arrays.from_list_array(table["values"])
    )
    return train(features, table["label"].to_numpy(), descent, tuple(metadata_cols))


def score_quality(
    docs: DataFrame, model: QualityModel, *, text_col: str = "text"
) -> DataFrame:
    """Add ``score``, the predicted probability that a document is high quality.

    Texts are never truncated, and null text is treated as empty. Null metadata is a separate
    category. Duplicate rows are scored independently, empty input produces empty output, and an
    existing ``score`` column is overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in split_batches_by_bytes(batches):
            features = extract_features(batch["text"], batch["metadata"])
            yield [sigmoid(QualityModel(*broadcast_model.value).margins(features))]

    text = sanitize_text(text_col)
    metadata = _metadata_buckets(docs, model.metadata_cols)
    return with_computed_columns(
        docs, predict_batches, "score double", text=text, metadata=metadata
    )


def extract_features(texts: pa.Array, metadata: pa.ListArray) -> FeatureBatch:
    """Extract text statistics, hashed word features and metadata features.

    Word values are square roots of relative term frequencies, giving each text the same L2 norm.
    """
    words = arrays.split_words(pc.ascii_lower(texts))
    hashes = arrays.hash_strings(words.vocabulary)[words.places]
    buckets = (hashes % WORD_BUCKETS).astype(np.int32)
    buckets, offsets, counts = arrays.distinct_per_row(buckets, words.offsets)
    term_freqs = counts / np.repeat(np.diff(words.offsets), np.diff(offsets))
    statistics = _compute_text_statistics(
        texts, hashes, words.offsets, term_freqs, offsets
    )
    metadata_buckets, metadata_offsets = arrays.from_list_array(metadata)
    positions = offsets[1:][arrays.parent_indices(metadata_offsets)]
    values = np.insert(np.sqrt(term_freqs).astype(np.float32), positions, 1)
    return FeatureBatch(
        statistics,
        np.insert(buckets, positions, metadata_buckets),
        values,
        offsets + metadata_offsets,
    )


def train(
    features: FeatureBatch,
    labels: np.ndarray,
    descent: AdaGradConfig,
    metadata_cols: tuple[str, ...] = (),
) -> QualityModel:
    """Minimise the logistic loss with per-example AdaGrad updates."""
    shape = (
        NUM_STATISTICS + WORD_BUCKETS + METADATA_BUCKETS * len(metadata_cols),
        1 + descent.rank,
    )
    parameters = np.zeros(shape, np.float32)
    if not len(labels):
        identity_scaling = np.zeros(NUM_STATISTICS), np.ones(NUM_STATISTICS)
        return QualityModel(metadata_cols, *identity_scaling, 0.0, parameters)
    scaling = features.statistics.mean(axis=0), features.statistics.std(axis=0) + 0.01
    model = QualityModel(metadata_cols, *scaling, 0.0, parameters)
    indices, values, offsets = model.sparse_rows(features)
    observed = np.flatnonzero(np.bincount(indices))
    parameters[observed, 1:] = np.random.default_rng(0).normal(
        0, 0.01, (len(observed), descent.rank)
    )
    accumulators = np.full(shape, 0.1, np.float32)
    bias = np.log((labels.sum() + 1) / ((1 - labels).sum() + 1))
    bias_accumulator = 0.1
    for example in training_order(len(labels), descent.passes):
        feature_slice = slice(offsets[example], offsets[example + 1])
        active = indices[feature_slice]
        x = values[feature_slice]
        active_params = parameters.take(active, axis=0)
        sums = x @ active_params
        terms = active_params * x[:, None]
        margin = (
            bias + sums[0] + 0.5 * (sums[1:] @ sums[1:] - np.square(terms[:, 1:]).sum())
        )
        error = float(sigmoid(margin) - labels[example])
        term_gradients = sums - terms
        term_gradients[:, 0] = 1
        gradient = term_gradients * (error * x)[:, None] + descent.l2 * active_params
        sum_sq_gradients = accumulators[active] = (
            accumulators.take(active, axis=0) + gradient**2
        )
        parameters[active] = active_params - descent.rate * gradient / np.sqrt(
            sum_sq_gradients
        )
        bias_accumulator += error**2
        bias -= descent.rate * error / bias_accumulator**0.5
    return model._replace(bias=float(bias), parameters=np.asfortranarray(parameters))


def _metadata_buckets(docs: DataFrame, metadata_cols: Sequence[str]) -> Column:
    """Hash each metadata column into its own bucket range, following the word buckets."""

    def hash_column(index: int, name: str) -> Column:
        value = F.col(name)
        if isinstance(docs.schema[name].dataType, NumericType):
            value = F.rint(F.signum(value) * F.log1p(F.abs(value.cast("double"))))
        hashed = F.pmod(F.hash(value.cast("string")), F.lit(METADATA_BUCKETS))
        return WORD_BUCKETS + index * METADATA_BUCKETS + hashed

    return F.array(
        *(hash_column(index, name) for index, name in enumerate(metadata_cols))
    ).cast("array<int>")


def _compute_text_statistics(
    texts: pa.Array,
    word_hashes: np.ndarray,
    word_offsets: np.ndarray,
    term_freqs: np.ndarray,
    term_offsets: np.ndarray,
) -> np.ndarray:
    """Compute byte-class, text length, word length and repetition statistics for each text."""
    data, offsets = arrays.text_bytes(texts)
    n_classes = len(BYTE_CLASSES) + 1
    flat_indices = np.repeat(
        np.arange(len(texts)) * n_classes, np.diff(offsets)
    ) + BYTE_CLASS_LOOKUP.take(data)
    class_counts = np.bincount(flat_indices, minlength=len(texts) * n_classes).reshape(
        -1, n_classes
    )
    n_bytes = np.maximum(np.diff(offsets), 1)
    n_words = np.maximum(np.diff(word_offsets), 1)

    prev_hashes = np.append(np.uint64(0), word_hashes)
    prev_hashes[word_offsets] = 0
    prev_hashes = prev_hashes[:-1]
    _, bigram_offsets, _ = arrays.distinct_per_row(
        prev_hashes * arrays.GOLDEN_GAMMA + word_hashes, word_offsets
    )
    columns = [
        np.sqrt(class_counts / n_bytes[:, None]),
        np.log(n_words),
        n_words**-0.5,
        np.log(n_bytes / n_words),
        np.sqrt(arrays.row_sums(term_freqs**2, term_offsets)),
        np.diff(bigram_offsets) / n_words,
        arrays.row_sums((word_hashes == prev_hashes).astype(float), word_offsets)
        / n_words,
    ]
    return np.column_stack(columns).astype(np.float32)
