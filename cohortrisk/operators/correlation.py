"""Exact Pearson and Spearman correlations between numeric columns, in two passes over the data."""

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortrisk.operators.ordered import with_sum_before
from cohortrisk.runtime import cached
from cohortrisk.sources.scratch import materialize
from cohortrisk.sources.tables import from_records

MAX_BROADCAST_RANKS = 1_000_000

# Temporary column holding each row's input partition ID, used to salt skewed join keys.
ORIGIN_PARTITION_COLUMN = "origin_partition"

SCHEMA = "column_a string, column_b string, exam_count bigint, pearson double, spearman double"


def correlations(
    df: DataFrame, columns: Sequence[str], max_broadcast: int = MAX_BROADCAST_RANKS
) -> DataFrame:
    """Compute the Pearson and Spearman correlation for each pair of columns.

    The columns must not contain nulls. Both coefficients are null if either column is constant.
    """
    numeric_df = df.select(*[F.col(name).cast("double") for name in columns])
    ranks = mean_ranks(numeric_df)
    column_stats = ranks.groupBy("name").agg(
        F.sum("rows").alias("rows"),
        F.count("*").alias("distinct"),
        F.expr("sum(value * rows) / sum(rows) AS mean"),
    )
    column_stats = sorted(column_stats.collect())
    row_count = column_stats[0].rows if column_stats else 0
    non_constant_stats = [stats for stats in column_stats if stats.distinct > 1]

    numeric_df = numeric_df.withColumn(ORIGIN_PARTITION_COLUMN, F.spark_partition_id())
    centred_columns = []
    for name, _, distinct_count, mean in non_constant_stats:
        # At most max_broadcast values occur more often than this threshold.
        frequency_threshold = (
            0
            if distinct_count <= max_broadcast
            else row_count // (max_broadcast + 1) + 1
        )
        numeric_df = with_rank(
            numeric_df, name, ranks.where(F.col("name") == name), frequency_threshold
        )
        centred_columns += [
            F.col(name) - mean,
            F.col(f"{name}_rank") - (row_count + 1) / 2,
        ]

    matrix = (
        _correlation_matrix(numeric_df.select(*centred_columns))
        if centred_columns
        else None
    )
    offsets = {stats.name: 2 * index for index, stats in enumerate(non_constant_stats)}

    def get_coefficients(a: str, b: str) -> tuple[float | None, float | None]:
        if a not in offsets or b not in offsets:
            return None, None
        return matrix[offsets[a], offsets[b]], matrix[offsets[a] + 1, offsets[b] + 1]

    pairs = [
        (*pair, row_count, *get_coefficients(*pair))
        for pair in combinations(columns, 2)
    ]
    return from_records(df.sparkSession, pairs, SCHEMA)


def mean_ranks(numeric_df: DataFrame) -> DataFrame:
    """Return the frequency (``rows``) and average ``rank`` per column ``name`` and ``value``.

    Only distinct values are sorted, so frequent values add no sorting cost.
    """
    values = numeric_df.unpivot([], numeric_df.columns, "name", "value")
    with cached(
        values.groupBy("name", "value").agg(F.count("*").alias("rows"))
    ) as counts:
        rank = F.col("sum_before") + (F.col("rows") + 1) / 2
        ranked = with_sum_before(counts, "name", ["value"], "rows")
        return materialize(
            ranked.select("name", "value", "rows", rank.alias("rank")), "ranks"
        )


def with_rank(
    df: DataFrame, name: str, ranks: DataFrame, frequency_threshold: int
) -> DataFrame:
    """Add ``<name>_rank`` by joining ``ranks``, the ``mean_ranks`` output for that column.

    Values that occur more than ``frequency_threshold`` times use a broadcast join; the rest use a
    sort-merge join. To avoid skew in that shuffle, rows with frequent values are salted with
    ``ORIGIN_PARTITION_COLUMN``.
    """
    rank_column = f"{name}_rank"
    is_frequent = F.col("rows") > frequency_threshold
    frequent_ranks = (
        ranks.where(is_frequent).select("value", "rank").toDF(name, rank_column)
    )
    df = df.join(F.broadcast(frequent_ranks), name, "left")
    if not frequency_threshold:
        return df
    salt_column = f"{name}_salt"
    rare_rank_column = f"{name}_rare_rank"
    rare_ranks = (
        ranks.where(~is_frequent)
        .select("value", F.lit(-1), "rank")
        .toDF(name, salt_column, rare_rank_column)
    )
    # Wrap the salt in a struct, or the optimizer would turn the constant join key into a filter.
    join_key = F.struct(name, salt_column).alias(salt_column)
    return (
        df.withColumn(
            salt_column,
            F.when(F.col(rank_column).isNull(), -1).otherwise(
                F.col(ORIGIN_PARTITION_COLUMN)
            ),
        )
        .withColumn(salt_column, join_key)
        .join(
            rare_ranks.select(join_key, rare_rank_column).hint("merge"),
            salt_column,
            "left",
        )
        .withColumn(rank_column, F.coalesce(rank_column, rare_rank_column))
        .drop(salt_column, rare_rank_column)
    )


def _correlation_matrix(centred_df: DataFrame) -> np.ndarray:
    """Compute the correlation matrix of zero-mean columns from per-partition sums of products."""
    num_columns = len(centred_df.columns)

    def sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((num_columns, num_columns))
        for batch in batches:
            values = np.stack([column.to_numpy() for column in batch.columns])
            products += values @ values.T
        yield pa.record_batch(
            {"cell": np.arange(products.size), "product": products.ravel()}
        )

    renamed_df = centred_df.toDF(*[f"column_{index}" for index in range(num_columns)])
    partial_sums = renamed_df.mapInArrow(sum_products, "cell bigint, product double")
    totals = sorted(partial_sums.groupBy("cell").sum("product").collect())
    products = np.reshape([total for _, total in totals], (num_columns, num_columns))
    norms = np.sqrt(products.diagonal())
    return np.clip(products / np.outer(norms, norms), -1, 1)
