"""Stream deduplication by key, with no limit on how late a duplicate can arrive."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Deduplicate a streaming DataFrame on ``key_cols``.

    Spark's stateful deduplication shuffles every row by key, so a hot key can overload one task.
    To limit this skew, each Arrow batch of 10,000 rows is deduplicated before the shuffle and
    contributes at most one row per key.
    """
    key_cols = list(key_cols)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.table(batch.select(key_cols)).append_column(
                "place", [np.arange(len(batch))]
            )
            first_indices = keys.group_by(key_cols, use_threads=False).aggregate(
                [("place", "min")]
            )
            yield batch.take(first_indices["place_min"].combine_chunks())

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(key_cols)
