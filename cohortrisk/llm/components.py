"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortrisk.llm.frames import stored


def connected_components(pairs: DataFrame) -> DataFrame:
    """Given edges ``(a, b)``, map each ``node`` to ``root``, the minimum node in its component.

    Roots have no row of their own. Each step aggregates a minimum and joins it back, so a node's
    neighbors are never collected. The number of iterations is roughly logarithmic.
    """
    edges = pairs.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    while True:
        edges = stored(
            edges.where(F.col("node") != F.col("root")).distinct(), "components"
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def with_root(
    df: DataFrame, components: DataFrame, node_col: str = "node"
) -> DataFrame:
    """Add the ``root`` of each row's ``node_col``, defaulting to the node itself if unmatched."""
    lookup = components.select(
        F.col("node").alias(node_col), F.col("root").alias("linked_root")
    )
    joined = df.join(lookup, node_col, "left")
    return joined.withColumn("root", F.coalesce("linked_root", node_col)).drop(
        "linked_root"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node points to exactly one root and no root has an outgoing edge."""
    sources = edges.select("node", F.lit(1).alias("points"), F.lit(0).alias("is_root"))
    endpoints = sources.union(edges.select("root", F.lit(0), F.lit(1)))
    role_counts = endpoints.groupBy("node").agg(
        (F.sum("points") + F.max("is_root")).alias("roles")
    )
    return role_counts.where(F.col("roles") > 1).count() == 0


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    """Return the minimum root that each node points to.

    The node is selected as an aggregate to force Spark to reshuffle the result for a join. Only
    then can it split the skewed join partition that holds all edges of a large star.
    """
    min_exprs = [F.min(name).alias(name) for name in ("node", "root")]
    return edges.groupBy(F.col("node").alias("key")).agg(*min_exprs).drop("key")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    return with_root(edges, _min_root_per_node(edges), "root").select("node", "root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum among them."""
    min_roots = _min_root_per_node(edges).withColumnRenamed("root", "least")
    new_source = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return edges.join(min_roots, "node").select(
        new_source.alias("node"), F.col("least").alias("root")
    )
