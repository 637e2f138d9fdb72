"""Detect data drift between scoring requests and the training population."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortrisk.functions.columns import truncate_to_month
from cohortrisk.operators.rates import share_of_total, count_by_report
from cohortrisk.schemas import FEATURES

# Lower bound on category shares, which keeps PSI finite when a category is missing on one side.
MIN_SHARE = 0.0001


def find_out_of_range_features(
    requests: DataFrame, training_df: DataFrame
) -> DataFrame:
    """Return one row per request and feature whose value is outside the training range."""
    ranges = training_df.agg(
        *[F.array(F.min(name), F.max(name)) for name in FEATURES]
    ).first()
    comparisons = [
        F.struct(
            F.lit(name).alias("feature"),
            F.col(name).cast("double").alias("request_value"),
            F.lit(min_value).cast("double").alias("training_min"),
            F.lit(max_value).cast("double").alias("training_max"),
        )
        for name, (min_value, max_value) in zip(FEATURES, ranges, strict=True)
    ]
    # Deduplicate after filtering so that only the few outliers are shuffled.
    return (
        requests.select("request_id", F.inline(F.array(*comparisons)))
        .where("request_value < training_min OR request_value > training_max")
        .distinct()
    )


def psi_by_month(requests: DataFrame, baseline: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) of distinct requests per report and month.

    Each month starts from the PSI it would have if every baseline category were missing, then adds
    a correction per observed category. This avoids cross joining the baseline with the months.
    """
    min_share = F.lit(MIN_SHARE)

    def clipped_share(*partition_by: str) -> Column:
        return F.greatest(share_of_total("people", partition_by) / 100, min_share)

    def psi_term(p: Column, q: Column) -> Column:
        return (p - q) * F.log(p / q)

    aggregates = {"people": F.count("*")}
    expected = (
        count_by_report(baseline, aggregates)
        .withColumn("q", clipped_share("report"))
        .drop("people")
    )
    requests_with_month = requests.withColumn(
        "request_month", truncate_to_month("submitted_at")
    )
    observed = count_by_report(requests_with_month, aggregates, by=["request_month"])
    p, q = F.col("p"), F.coalesce("q", min_share)
    initial_psi = expected.groupBy("report").agg(
        F.sum(psi_term(min_share, q)).alias("start")
    )
    psi = F.abs(F.col("start") + F.col("correction"))
    return (
        observed.withColumn("p", clipped_share("report", "request_month"))
        .join(expected, ["report", "category"], "left")
        .groupBy("report", "request_month")
        .agg(
            F.sum("people").alias("requests"),
            F.sum(psi_term(p, q) - psi_term(min_share, q)).alias("correction"),
        )
        .join(initial_psi, "report", "left")
        .select("report", "request_month", "requests", psi.alias("stability_index"))
    )
