"""Model serving: score submitted forms with a saved model."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from cohortrisk.jobs import ASSESSMENTS_TABLE
from cohortrisk.models import ModelNotFoundError, RiskModel
from cohortrisk.models.classifiers import FittedModel, sort_by_likeness
from cohortrisk.models.registry import ModelRegistry
from cohortrisk.models.stored_forest import SERVED_MODEL, StoredForest, load_forest
from cohortrisk.operators.assessment import assess, with_messages
from cohortrisk.schemas import FORM_SCHEMA, TABLE_SCHEMAS
from cohortrisk.sources.files import exists
from cohortrisk.sources.tables import from_records, read_table, replace_table

RESPONSE_COLUMNS = (
    "request_id",
    "valid",
    "probability_pct",
    "prediction",
    "verdict",
    "advice",
)


def load_stored_forest(
    spark: SparkSession, path: str, name: str = SERVED_MODEL
) -> StoredForest:
    """Load a model from a stored tree table."""
    if not exists(spark, path):
        raise ModelNotFoundError(
            f"There is no tree table at {path}; run the training job first"
        )
    return load_forest(
        spark.read.schema(TABLE_SCHEMAS["forest_trees"]).parquet(path), name
    )


def load_serving_model(spark: SparkSession, path: str) -> RiskModel:
    """Load the serving model from a tree table (``*.parquet``), a registry or a model directory."""
    if path.rstrip("/").endswith(".parquet"):
        return load_stored_forest(spark, path)
    return ModelRegistry(spark, path).serving() or FittedModel.load(spark, path)


def assess_table(
    spark: SparkSession, requests_path: str, model_path: str, output_dir: str
) -> DataFrame:
    """Score every form in the requests table and overwrite the assessments table."""
    model = load_serving_model(spark, model_path)
    requests_df = read_table(spark, requests_path, FORM_SCHEMA)
    if isinstance(model, FittedModel):
        requests_df = sort_by_likeness(requests_df)
    scored_df = with_messages(assess(model, requests_df)).select(
        *RESPONSE_COLUMNS, "violations", "message"
    )
    return replace_table(scored_df, output_dir, ASSESSMENTS_TABLE)


def forms_from_records(spark: SparkSession, records: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame from in-memory forms. ``request_id`` defaults to the 1-based position."""
    rows = [
        {"request_id": request_id, **record}
        for request_id, record in enumerate(records, 1)
    ]
    return from_records(spark, rows, FORM_SCHEMA)


def assess_records(
    spark: SparkSession, records: Iterable[Mapping], model: RiskModel
) -> DataFrame:
    """Score in-memory forms."""
    return assess(model, forms_from_records(spark, records))
