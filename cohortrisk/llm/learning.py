"""Shared sampling and training utilities for the text classifiers."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortrisk.llm.frames import sanitize_text
from cohortrisk.sources.tables import from_records

BYTES_PER_ROW = 256


class SampleLimits(NamedTuple):
    """Maximum document count and total text bytes for a training sample."""

    documents: int = 10_000
    text_bytes: int = 24 << 20


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    limits: SampleLimits,
    id_col: str,
    text_col: str,
    extra_cols: Sequence[Column] = (),
) -> DataFrame:
    """Return a deterministic training sample with ``text``, ``label``, ``draw`` and ``extra_cols``.

    Labels other than 0 and 1 are ignored, multiple labels per id are averaged, and duplicate rows
    are dropped. Ids are sampled first and only those are broadcast, to avoid shuffling the corpus.
    Texts are never truncated: documents that exceed the remaining byte budget are skipped.
    ``draw`` is a row hash to use as the sample's sort key.
    """
    spark = docs.sparkSession
    label = F.col(label_col).cast("double")
    join_key = F.col(id_col).cast("long").alias("id")
    sampled_labels = (
        labels.where(label.isin(0, 1) & F.col(id_col).isNotNull())
        .groupBy(join_key)
        .agg(F.avg(label).alias("label"))
        .join(docs.select(join_key), "id", "semi")
        .orderBy(F.xxhash64("id"), "id")
        .limit(limits.documents)
        .collect()
    )

    def join_texts(label_rows: list) -> DataFrame:
        broadcast_labels = F.broadcast(
            from_records(spark, label_rows, "id long, label double")
        )
        return docs.select(
            join_key, sanitize_text(text_col).alias("text"), *extra_cols
        ).join(broadcast_labels, "id")

    total_bytes = F.sum(F.octet_length("text") + BYTES_PER_ROW)
    bytes_by_id = dict(
        join_texts(sampled_labels).groupBy("id").agg(total_bytes).collect()
    )
    selected_labels = []
    remaining_bytes = limits.text_bytes
    for row in sampled_labels:
        if bytes_by_id[row.id] <= remaining_bytes:
            selected_labels.append(row)
            remaining_bytes -= bytes_by_id[row.id]
    sample = join_texts(selected_labels).distinct()
    return sample.withColumn("draw", F.xxhash64(*sample.columns)).drop("id")


def training_order(n_examples: int, n_epochs: int, seed: int = 0) -> Iterator[int]:
    rng = np.random.default_rng(seed)
    for _ in range(n_epochs):
        yield from rng.permutation(n_examples).tolist()


def sigmoid(margin: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margin)
