"""Streaming jobs that process scoring requests and their follow-up diagnoses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortrisk.models import RiskModel
from cohortrisk.operators.assessment import with_answer
from cohortrisk.operators.cleaning import is_labelled
from cohortrisk.operators.requests import get_valid_requests, validate
from cohortrisk.runtime import cached
from cohortrisk.schemas import FEATURES, LABEL, TABLE_SCHEMAS
from cohortrisk.sources.batch_tables import BatchTable
from cohortrisk.streaming.dedup import deduplicate_stream
from cohortrisk.streaming.job import StreamJob


class RequestAssessmentJob(StreamJob):
    """Scores each valid request once, and quarantines invalid requests with their violations."""

    inputs = ("score_requests",)

    def __init__(self, spark: SparkSession, path: str, model: RiskModel):
        super().__init__(spark, path)
        self.model = model
        self.assessments = BatchTable(
            spark,
            f"{path}/assessments",
            "request_id bigint, probability_pct double, verdict string, advice array<string>",
        )
        self.invalid = BatchTable(
            spark,
            f"{path}/invalid",
            f"{TABLE_SCHEMAS['score_requests']}, violations array<string>",
        )
        self.last_written = self.invalid

    def prepare(self, requests_df: DataFrame) -> DataFrame:
        return deduplicate_stream(requests_df, ["request_id"])

    def store(self, batch_df: DataFrame, batch_no: int) -> None:
        with cached(batch_df):
            scored_df = with_answer(self.model.score(get_valid_requests(batch_df)))
            scored_df = scored_df.select(
                "request_id", "probability_pct", "verdict", "advice"
            )
            self.assessments.append(batch_no, scored_df)
            self.invalid.append(
                batch_no, validate(batch_df).where(~F.col("valid")).drop("valid")
            )

    def result(self) -> DataFrame:
        return self.assessments.read()


class OutcomeMatchingJob(StreamJob):
    """Joins each labelled outcome to the prediction for its request, regardless of arrival order.

    The stream-stream join buffers both sides in the state store, so a batch looks up only its own
    requests. The join key is salted to avoid skew from a request with many outcomes: these are
    spread over ``n_salts`` keys, and the prediction is replicated to each. ``n_salts`` must not
    change once the job has started.
    """

    inputs = ("score_requests", "request_outcomes")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        model: RiskModel,
        within_days: int = 30,
        n_salts: int = 8,
    ):
        super().__init__(spark, path)
        self.model = model
        self.period = F.make_dt_interval(F.lit(within_days))
        self.salts = n_salts
        self.matches = self.last_written = BatchTable(
            spark,
            f"{path}/matches",
            "outcome_id bigint, request_id bigint, cardio int, probability_pct double, "
            "prediction int, correct boolean",
        )

    def prepare(self, requests_df: DataFrame, outcomes_df: DataFrame) -> DataFrame:
        valid_df = get_valid_requests(requests_df).select(
            "request_id", "submitted_at", *FEATURES
        )
        predictions_df = (
            with_answer(self.model.score(deduplicate_stream(valid_df, ["request_id"])))
            .select("request_id", "submitted_at", "probability_pct", "prediction")
            .withColumn("salt", F.explode(F.lit(list(range(self.salts)))))
        )
        salt = F.pmod(F.hash("outcome_id"), F.lit(self.salts)).alias("salt")
        diagnoses_df = outcomes_df.select(
            "outcome_id", "request_id", LABEL, "confirmed_at", salt
        )
        submitted_at = F.col("submitted_at")
        is_correct = (F.col("prediction") == F.col(LABEL)).alias("correct")
        return (
            deduplicate_stream(diagnoses_df.where(is_labelled()), ["outcome_id"])
            .join(predictions_df, ["request_id", "salt"])
            .where(
                F.col("confirmed_at").between(submitted_at, submitted_at + self.period)
            )
            .select(
                "outcome_id",
                "request_id",
                LABEL,
                "probability_pct",
                "prediction",
                is_correct,
            )
        )

    def store(self, batch_df: DataFrame, batch_no: int) -> None:
        self.matches.append(batch_no, batch_df)

    def result(self) -> DataFrame:
        return self.matches.read()
