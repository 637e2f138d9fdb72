"""Exact top-k maximum inner product search using one ball tree per shard.

Vectors are partitioned into shards and queries into blocks, both of bounded size. Each block first
searches one shard. Each query's kth score there is a lower bound for pruning all other shards,
starting at the root node. A final ranking merges the small per-shard results.
"""

import io
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from cohortrisk.llm import arrays, ball_tree
from cohortrisk.llm.frames import checkpointed, stored
from cohortrisk.runtime import get_task_count

# Below this squared norm, no inner product or distance between two vectors overflows a double.
MAX_SQUARED_NORM = 1e300


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    shard_values: int = 1 << 19,
    block_values: int = 1 << 18,
    leaf_size: int = 128,
) -> DataFrame:
    """Return each query's top ``k`` inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Scores are doubles unless both inputs hold integers, in which case they are exact and clipped to
    the long range. A shard holds about ``shard_values`` components, a query block ``block_values``.

    Candidates with the query's own id are excluded, and ties go to the smaller id. Rows are
    deduplicated; distinct queries sharing an id are ranked together. Shorter or empty vectors are
    zero-padded. A row is dropped if its id, its vector or any component is null or non-finite, or
    if its squared norm would overflow a double. If either input is empty, so is the result. Other
    columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be positive")
    element_types = [
        df.schema[vector_col].dataType.elementType for df in (queries, candidates)
    ]
    value_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    vectors_df, n_shards = _partition_vectors(
        candidates, id_col, vector_col, value_type, shard_values
    )
    blocks_df, n_blocks = _partition_vectors(
        queries, id_col, vector_col, value_type, block_values
    )
    trees = vectors_df.groupBy("group").applyInArrow(
        lambda table: _build_shard_tree(table, leaf_size), "shard long, tree binary"
    )
    trees = checkpointed(trees)
    blocks_df = blocks_df.withColumnRenamed("group", "block")
    n_tasks = get_task_count(queries.sparkSession)

    def search(
        routed_queries: DataFrame, routed_trees: DataFrame, n_searches: int
    ) -> DataFrame:
        # Searches are expensive relative to their input size, so Spark must not coalesce partitions.
        left, right = (
            df.repartition(min(n_searches, n_tasks), "shard", "block").groupBy(
                "shard", "block"
            )
            for df in (routed_queries, routed_trees)
        )
        schema = f"query_id long, vec_id long, score {value_type}"
        return left.cogroup(right).applyInArrow(partial(_search_trees, k), schema)

    is_initial_shard = F.col("block") % n_shards == F.col("shard")
    replicated_trees = trees.withColumn("block", _explode_range(n_blocks))
    initial_queries = blocks_df.withColumns(
        {"shard": F.col("block") % n_shards, "floor": F.lit(None).cast(value_type)}
    )
    initial_matches = stored(
        search(initial_queries, replicated_trees.where(is_initial_shard), n_blocks),
        "first-matches",
    )

    kth_score = F.when(F.count("*") >= k, F.min("score")).alias("floor")
    fanout_queries = blocks_df.join(
        initial_matches.groupBy(F.col("query_id").alias("id")).agg(kth_score),
        "id",
        "left",
    )
    fanout_queries = fanout_queries.withColumn("shard", _explode_range(n_shards))
    remaining_matches = search(
        fanout_queries.where(~is_initial_shard),
        replicated_trees.where(~is_initial_shard),
        n_blocks * n_shards,
    )

    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked_df = initial_matches.union(remaining_matches).withColumn(
        "rank", F.row_number().over(rank_window)
    )
    return ranked_df.where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1).cast("long")))


def _partition_vectors(
    df: DataFrame, id_col: str, vector_col: str, value_type: str, values_per_group: int
) -> tuple[DataFrame, int]:
    """Return the distinct valid rows as ``id``, ``vector`` and ``group``, plus the group count."""
    df = df.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(vector_col).cast(f"array<{value_type}>").alias("vector"),
    )
    n_values = (
        df.where(F.col("vector").isNotNull())
        .agg(F.sum(F.size("vector") + 1))
        .first()[0]
    )
    n_groups = -(-(n_values or 1) // values_per_group)
    squared_norm = F.aggregate(
        F.col("vector").cast("array<double>"), F.lit(0.0), lambda acc, x: acc + x * x
    )
    valid_df = df.where(
        F.col("id").isNotNull() & (squared_norm < MAX_SQUARED_NORM)
    ).distinct()
    return (
        valid_df.withColumn(
            "group", F.pmod(F.xxhash64("id", "vector"), F.lit(n_groups))
        ),
        n_groups,
    )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    values, offsets = arrays.from_list_array(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max()), values.dtype)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = values
    return matrix


def _build_shard_tree(table: pa.Table, leaf_size: int) -> pa.Table:
    tree = ball_tree.build(
        table["id"].to_numpy(), _to_matrix(table["vector"]), leaf_size
    )
    buffer = io.BytesIO()
    np.savez(buffer, **tree._asdict())
    return pa.table({"shard": table["group"][:1], "tree": [buffer.getvalue()]})


def _search_trees(k: int, queries: pa.Table, trees: pa.Table) -> pa.Table:
    lower_bounds = queries["floor"]
    min_score = (
        np.iinfo(np.int64).min if pa.types.is_integer(lower_bounds.type) else -np.inf
    )
    query_ids = queries["id"].to_numpy()
    matches = ball_tree.TopKMatches(lower_bounds.fill_null(min_score).to_numpy(), k)
    if len(queries) and len(trees):
        tree = ball_tree.BallTree(**np.load(io.BytesIO(trees["tree"][0].as_py())))
        ball_tree.search(tree, query_ids, _to_matrix(queries["vector"]), matches)
    match_idx = np.nonzero(matches.found)
    columns = [
        query_ids[match_idx[0]],
        matches.ids[match_idx],
        matches.scores[match_idx],
    ]
    return pa.table(columns, ["query_id", "vec_id", "score"])
