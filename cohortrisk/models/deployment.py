"""Export a random forest saved by the training job to a tree table.

The tree table format scores about ten times as fast and supports explaining predictions.
"""

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortrisk.models import ModelNotFoundError
from cohortrisk.schemas import FEATURES
from cohortrisk.sources.files import children


def export_tree_table(
    spark: SparkSession, model_path: str, model_name: str
) -> DataFrame:
    """Convert a saved model's Parquet files to one row per tree, in the ``forest_trees`` schema."""
    stage_paths = [
        f"{model_path}/stages/{name}"
        for name in children(spark, f"{model_path}/stages")
    ]
    if (
        len(stage_paths) != 2
        or "RandomForestClassifier" not in stage_paths[1].rpartition("/")[2]
    ):
        raise ModelNotFoundError(f"No random forest is stored at {model_path}")
    features = VectorAssembler.load(stage_paths[0]).getInputCols()
    if unknown_features := [name for name in features if name not in FEATURES]:
        raise ValueError(
            f"A tree table can't hold the features {', '.join(unknown_features)}"
        )
    split_fields = {
        "feature": F.get(F.lit(features), "split.featureIndex"),
        "threshold": F.get("split.leftCategoriesOrThreshold", 0),
        "left_child": F.col("leftChild"),
        "right_child": F.col("rightChild"),
    }
    node = F.struct(
        *[
            F.when(F.col("leftChild") >= 0, value).alias(name)
            for name, value in split_fields.items()
        ],
        F.get("impurityStats", 0).cast("bigint").alias("healthy"),
        F.get("impurityStats", 1).cast("bigint").alias("sick"),
    )
    # Each group is a single tree, so the size of the collected list is bounded by tree depth.
    sorted_nodes = F.array_sort(F.collect_list(F.struct("id", node.alias("node"))))[
        "node"
    ]
    return (
        spark.read.parquet(f"{stage_paths[1]}/data")
        .select((F.col("treeID") + 1).cast("bigint").alias("tree_id"), "nodeData.*")
        .groupBy("tree_id")
        .agg(F.lit(model_name).alias("model_name"), sorted_nodes.alias("nodes"))
    )
