"""Deployed random forests, stored as a table with one row per tree."""

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortrisk.models import ModelNotFoundError, leaf_index
from cohortrisk.models.leaf_index import LeafIndex, Leaves
from cohortrisk.runtime import pickle_module_by_value
from cohortrisk.schemas import FEATURES

SERVED_MODEL = "current"

# Ten times the maximum for 100 trees of depth 10. Caps the scoring index at about 150 MB.
MAX_NODES = 2_000_000

pickle_module_by_value(leaf_index.__name__)


class IndexedForest:
    """A forest that scores a row as the mean positive-class fraction of the leaves it reaches.

    It is broadcast once, so scoring needs no shuffle. ``inputs`` are its feature columns, in order.
    """

    def __init__(
        self,
        sc: SparkContext,
        leaves: Leaves,
        tree_count: int,
        inputs: Sequence[Column | str],
    ):
        self.tree_count = tree_count
        self._context = sc
        self._leaves = leaves
        self._inputs = inputs

    def probability(self, where: Column | None = None) -> Column:
        """Return the score as a column. Forests in the same projection share one Python call."""
        should_score = F.lit(True) if where is None else where.eqNullSafe(True)
        return (
            _leaf_sum(self._value_indexes, "double", should_score, self._inputs)
            / self.tree_count
        )

    def score(self, rows: DataFrame, where: Column | None = None) -> DataFrame:
        """Add a ``probability`` column, null if a feature is missing or ``where`` is not true."""
        return rows.withColumn("probability", self.probability(where))

    @cached_property
    def _value_indexes(self) -> Broadcast:
        return self._broadcast(self._leaves.value)

    def _broadcast(self, payload: np.ndarray) -> Broadcast:
        indexes = leaf_index.build_indexes(self._leaves, payload)
        # Broadcast plain tuples so executors can deserialise them without this library installed.
        return self._context.broadcast([tuple(index) for index in indexes])


class StoredForest(IndexedForest):
    """A forest loaded once from a tree table. Forests over ``MAX_NODES`` nodes are rejected."""

    def __init__(
        self, trees: DataFrame, tree_count: int, node_count: int, baseline: float
    ):
        if node_count > MAX_NODES:
            raise ValueError(
                f"A forest of {node_count} nodes is too large to broadcast"
            )
        sc = trees.sparkSession.sparkContext
        super().__init__(sc, _fetch_leaves(trees), tree_count, FEATURES)
        self.baseline = baseline

    def explain(self, rows: DataFrame) -> DataFrame:
        """Return one row per input row and ``feature``, with that feature's ``contribution``.

        A row's contributions and ``baseline`` sum to its score.
        """
        contribs = _leaf_sum(
            self._credit_indexes, "array<double>", F.lit(True), self._inputs
        )
        contribs_df = rows.withColumn("leaf_sum", contribs)
        return contribs_df.select(
            "*", F.posexplode("leaf_sum").alias("place", "credit")
        ).select(
            *rows.columns,
            F.get(F.lit(list(FEATURES)), "place").alias("feature"),
            (F.col("credit") / self.tree_count).alias("contribution"),
        )

    @cached_property
    def _credit_indexes(self) -> Broadcast:
        return self._broadcast(self._leaves.credits)


def load_forests(trees: DataFrame, *names: str) -> dict[str, StoredForest]:
    """Load the named models from a tree table, or all models if no names are given."""
    if names:
        trees = trees.where(F.col("model_name").isin(*names))
    stats_df = trees.groupBy("model_name").agg(
        F.count("*"),
        F.sum(F.size("nodes.sick")),
        F.expr("avg(nodes[0].sick / (double(nodes[0].sick) + nodes[0].healthy))"),
    )
    stats_by_model = {name: stats for name, *stats in sorted(stats_df.collect())}
    if missing := [name for name in names if name not in stats_by_model]:
        raise ModelNotFoundError(f"The tree table has no model named {missing[0]!r}")
    if not stats_by_model:
        raise ModelNotFoundError("The tree table is empty")
    return {
        name: StoredForest(trees.where(F.col("model_name") == name), *stats)
        for name, stats in stats_by_model.items()
    }


def load_forest(trees: DataFrame, name: str = SERVED_MODEL) -> StoredForest:
    """Load a single model from a tree table."""
    return load_forests(trees, name)[name]


def _fetch_leaves(trees_df: DataFrame) -> Leaves:
    trees = trees_df.select("tree_id", "nodes").toArrow().sort_by("tree_id")["nodes"]
    trees = trees.combine_chunks()
    nodes = trees.flatten()

    def read_field(field: str) -> np.ndarray:
        return nodes.field(field).fill_null(0).to_numpy()

    feature = (
        pc.index_in(nodes.field("feature"), pa.array(FEATURES)).fill_null(-1).to_numpy()
    )
    positive_rate = read_field("sick") / (
        read_field("sick") + read_field("healthy").astype(float)
    )
    split_fields = map(read_field, ("threshold", "left_child", "right_child"))
    tree_sizes = trees.value_lengths().to_numpy()
    return leaf_index.find_leaves(
        tree_sizes, feature, *split_fields, positive_rate, len(FEATURES)
    )


def _leaf_sum(
    indexes: Broadcast, kind: str, wanted: Column, inputs: Sequence
) -> Column:
    """Sum each row's leaf payloads; return null if ``wanted`` is false or a feature is missing."""

    def sum_over_trees(should_score: pa.Array, *features: pa.Array) -> pa.Array:
        columns = [feature.to_numpy(zero_copy_only=False) for feature in features]
        valid_mask = should_score.to_numpy(zero_copy_only=False) & ~np.isnan(
            columns
        ).any(axis=0)
        columns = [column[valid_mask] for column in columns]
        totals = sum(LeafIndex(*index).totals(columns) for index in indexes.value)
        results = pa.array(totals.ravel())
        if totals.ndim > 1:
            offsets = np.arange(len(totals) + 1, dtype=np.int32) * totals.shape[1]
            results = pa.ListArray.from_arrays(offsets, results)
        return results.take(pa.array(valid_mask.cumsum() - 1, mask=~valid_mask))

    # Mark the UDF nondeterministic so Spark doesn't inline it into filters and score rows twice.
    return F.arrow_udf(sum_over_trees, kind).asNondeterministic()(wanted, *inputs)
