"""Language identification for multilingual documents (based on Lui, Lau and Baldwin, 2014).

Each language is modelled as a distribution over hashed byte n-grams. A document is split into short
segments, each drawn from one language, with mixture weights estimated by expectation-maximisation
(EM). Languages are added to a document's mixture greedily, and only if the log-likelihood gain
exceeds a penalty.
"""

from collections import defaultdict
from collections.abc import Collection, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortrisk.llm import arrays
from cohortrisk.llm.frames import (
    split_batches_by_bytes,
    sanitize_text,
    with_computed_columns,
    with_canonical_names,
)

UNDETERMINED = "und"
NGRAM_ORDERS = (2, 3, 4)
BUCKET_BITS = 18
SEGMENT_BYTES = 24
EM_ITERATIONS = 8

# Interpolation weights for the per-language, pooled and uniform distributions.
SMOOTHING = (0.98, 0.015, 0.005)

# Map ASCII bytes other than lowercase letters to spaces, since they carry little language signal.
LETTERS_ONLY = np.array(
    [b if b >= 0x80 or chr(b).islower() else 32 for b in range(256)], np.uint8
)


class LanguageModel(NamedTuple):
    """N-gram log-likelihoods, stored as one 1 MB row per language."""

    languages: list[str]
    log_likelihoods: np.ndarray


def fit_language_model(
    docs: DataFrame,
    *,
    label_col: str = "lang",
    text_col: str = "text",
    most_languages: int = 128,
) -> LanguageModel:
    """Fit a model from n-gram counts, ignoring rows with a null label or no letters.

    Raises ``ValueError`` for more than ``most_languages`` distinct labels, to limit model size.
    """
    examples = docs.select(
        F.col(label_col).cast("string").alias("label"),
        _pad_text(text_col).alias("text"),
    ).where(F.col("label").isNotNull())
    if examples.select("label").distinct().count() > most_languages:
        raise ValueError(f"{label_col} has more than {most_languages} values")
    ngram_counts = (
        examples.where(_has_letter(F.col("text")))
        .mapInArrow(_count_ngrams, "label string, bucket long, count long")
        .groupBy("label", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = sorted(ngram_counts["label"].unique().to_pylist())
    probs = np.zeros((len(languages), 1 << BUCKET_BITS), np.float32)
    if not languages:
        return LanguageModel(languages, probs)
    language_indices = pc.index_in(
        ngram_counts["label"], pa.array(languages)
    ).to_numpy()
    probs[language_indices, ngram_counts["bucket"].to_numpy()] = ngram_counts[
        "count"
    ].to_numpy()
    probs /= probs.sum(axis=1, keepdims=True)
    language_weight, pooled_weight, uniform_weight = SMOOTHING
    smoothed = (
        language_weight * probs
        + pooled_weight * probs.mean(axis=0)
        + uniform_weight / probs.shape[1]
    )
    # Each byte appears in several overlapping n-grams, so rescale to avoid overcounting evidence.
    log_likelihoods = np.log(smoothed) / sum(NGRAM_ORDERS)
    log_likelihoods[:, 0] = 0
    return LanguageModel(languages, log_likelihoods)


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    penalty: float = 8.0,
    text_col: str = "text",
) -> DataFrame:
    """Add ``languages`` (mixture weights), ``lang_pred`` (top language) and ``score`` (its weight).

    Each additional language must improve the log-likelihood by ``penalty`` times
    ``log1p(segment count)``; there is no other limit on the number of languages.

    Texts are never truncated. Null texts and texts with no letters get ``und`` with score 0, as do
    all texts if the model has no languages. Ties are broken by language name. Duplicate rows are
    scored independently, empty input produces empty output, and existing output columns are
    overwritten.
    """
    broadcast_log_likelihoods = docs.sparkSession.sparkContext.broadcast(
        model.log_likelihoods
    )
    labels = pa.array([UNDETERMINED, *model.languages])

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in split_batches_by_bytes(batches):
            weights = np.zeros((len(batch), len(labels)))
            if len(labels) > 1:
                segments = _score_segments(
                    batch["text"], broadcast_log_likelihoods.value
                )
                weights[:, 1:] = _select_languages(segments, penalty).T
            weights *= np.asarray(batch["has_letter"])[:, None]
            rows, label_indices = np.nonzero(weights)
            offsets = np.searchsorted(rows, np.arange(len(batch) + 1)).astype(np.int32)
            mixture = pa.MapArray.from_arrays(
                offsets, labels.take(label_indices), weights[rows, label_indices]
            )
            yield [labels.take(weights.argmax(axis=1)), weights.max(axis=1), mixture]

    schema = "lang_pred string, score double, languages map<string, double>"
    text = _pad_text(text_col)
    return with_computed_columns(
        docs, predict_batches, schema, text=text, has_letter=_has_letter(text)
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    wanted: Collection[str] | None = None,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep documents whose predicted language is in ``wanted`` and scores at least ``min_score``.

    ``wanted`` defaults to all of the model's languages. The output has the input's columns.
    """
    canonical_docs = with_canonical_names(docs, id_col, text_col)
    is_allowed = F.col("lang_pred").isin(
        list(model.languages if wanted is None else wanted)
    )
    filtered_docs = identify_languages(canonical_docs, model).where(
        is_allowed & (F.col("score") >= min_score)
    )
    return filtered_docs.select(canonical_docs.columns).toDF(*docs.columns)


def _pad_text(text_col: str) -> Column:
    return F.concat(F.lit(" "), sanitize_text(text_col), F.lit(" "))


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _ngram_buckets(texts: pa.Array) -> tuple[Iterator[np.ndarray], np.ndarray]:
    """Return the hash bucket at each byte position for each n-gram order, and the text offsets.

    N-grams that extend past the end of their text get bucket 0.
    """
    data, offsets = arrays.text_bytes(pc.utf8_lower(texts))
    data = LETTERS_ONLY.take(data)
    is_space = data == ord(" ")
    is_repeated_space = np.append(False, is_space[1:] & is_space[:-1])
    is_repeated_space[offsets[:-1]] = False
    offsets = offsets - np.flatnonzero(is_repeated_space).searchsorted(offsets)
    data = np.append(data[~is_repeated_space], np.zeros(3, np.uint8))
    four_grams = np.ndarray(offsets[-1], "<u4", data, strides=(1,)).copy()

    def hash_ngrams(order: int) -> np.ndarray:
        hashed = (four_grams & np.uint32(256**order - 1)) * arrays.GOLDEN_GAMMA
        hashed >>= 64 - BUCKET_BITS
        for bytes_from_end in range(1, order):
            hashed[np.maximum(offsets[1:] - bytes_from_end, offsets[:-1])] = 0
        return hashed.view(np.int64)

    return map(hash_ngrams, NGRAM_ORDERS), offsets


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_label = defaultdict(lambda: np.zeros(1 << BUCKET_BITS, np.int64))
    for batch in split_batches_by_bytes(batches):
        for label in batch["label"].unique():
            buckets_by_order, _ = _ngram_buckets(
                batch["text"].filter(pc.equal(batch["label"], label))
            )
            for buckets in buckets_by_order:
                np.add.at(counts_by_label[label], buckets, 1)
    for label, counts in counts_by_label.items():
        observed = np.flatnonzero(counts)
        columns = {
            "label": pa.repeat(label, len(observed)),
            "bucket": observed,
            "count": counts[observed],
        }
        yield pa.record_batch(columns)


class _Stretches(NamedTuple):
    """Per-language segment likelihoods, scaled so that each segment's maximum is 1."""

    likelihoods: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def of(self, doc_indices: np.ndarray) -> "_Stretches":
        counts = np.diff(self.offsets)[doc_indices]
        indices = arrays.concat_ranges(self.offsets[doc_indices], counts)
        return _Stretches(
            self.likelihoods[:, indices],
            self.lengths[indices],
            arrays.lengths_to_offsets(counts),
        )

    def joint(self, weights: np.ndarray) -> np.ndarray:
        return np.repeat(weights, np.diff(self.offsets), axis=1) * self.likelihoods

    def per_document(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.offsets[:-1], axis=-1)

    def estimate(self, language_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run EM over the allowed languages; return per-document weights and log-likelihoods."""
        weights = language_mask / language_mask.sum(axis=0)
        for _ in range(EM_ITERATIONS):
            joint = self.joint(weights)
            joint *= self.lengths / joint.sum(axis=0)
            weights = self.per_document(joint)
            weights /= weights.sum(axis=0)
        return weights, self.per_document(np.log(self.joint(weights).sum(axis=0)))


def _score_segments(texts: pa.Array, log_likelihoods: np.ndarray) -> _Stretches:
    buckets_by_order, offsets = _ngram_buckets(texts)
    counts = np.maximum(np.diff(offsets) // SEGMENT_BYTES, 1)
    starts = np.repeat(offsets[:-1], counts) + SEGMENT_BYTES * arrays.concat_ranges(
        0, counts
    )
    scores = np.zeros((len(log_likelihoods), len(starts)))
    for buckets in buckets_by_order:
        for language_scores, ngram_scores in zip(scores, log_likelihoods):
            language_scores += np.add.reduceat(ngram_scores.take(buckets), starts)
    lengths = np.diff(starts, append=offsets[-1])
    return _Stretches(
        np.exp(scores - scores.max(axis=0)), lengths, arrays.lengths_to_offsets(counts)
    )


def _select_languages(segments: _Stretches, penalty: float) -> np.ndarray:
    """Run greedy forward selection and return mixture weights of shape (languages, documents)."""
    monolingual_scores = segments.per_document(np.log(segments.likelihoods))
    language_indices = np.arange(len(monolingual_scores))[:, None]
    selected = language_indices == monolingual_scores.argmax(axis=0)
    weights = selected.astype(float)
    log_likelihood = monolingual_scores.max(axis=0)
    unrestricted_weights, upper_bound = segments.estimate(np.ones_like(selected))
    min_gain = penalty * np.log1p(np.diff(segments.offsets))
    ranked_candidates = np.argsort(
        np.where(selected, 1, -unrestricted_weights), axis=0, kind="stable"
    )
    for candidate in ranked_candidates[:-1]:
        # Skip documents where even the gain from using all languages would not exceed the penalty.
        active_docs = np.flatnonzero(upper_bound - min_gain > log_likelihood)
        if not len(active_docs):
            break
        candidate_mask = (selected | (language_indices == candidate))[:, active_docs]
        new_weights, new_log_likelihood = segments.of(active_docs).estimate(
            candidate_mask
        )
        improved = new_log_likelihood > (log_likelihood + min_gain)[active_docs]
        updated_docs = active_docs[improved]
        selected[:, updated_docs], weights[:, updated_docs] = (
            candidate_mask[:, improved],
            new_weights[:, improved],
        )
        log_likelihood[updated_docs] = new_log_likelihood[improved]
    return weights
