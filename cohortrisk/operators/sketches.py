"""Approximate aggregations for very large cohorts using fixed-size, mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortrisk.functions.columns import all_not_null, truncate_to_month
from cohortrisk.operators.cleaning import with_bands
from cohortrisk.schemas import LABEL
from cohortrisk.sources.tables import from_records


def estimate_measurement_percentiles(
    cleaned: DataFrame,
    measures: Sequence[str] = ("ap_hi", "ap_lo", "weight", "bmi"),
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
    accuracy: int = 1_000,
) -> DataFrame:
    """Estimate percentiles by gender and age band.

    Each estimate is an observed value with a relative rank error of at most ``1 / accuracy``.
    """
    group_cols = ["gender", "age_group"]
    quantiles = [percentile / 100 for percentile in percentiles]
    percentile_aggs = [
        F.percentile_approx(F.col(name).cast("double"), quantiles, accuracy).alias(name)
        for name in measures
    ]
    percentile_no = F.get(F.lit(list(percentiles)), "place").alias("percentile_no")
    return (
        with_bands(cleaned)
        .groupBy(group_cols)
        .agg(F.count("*").alias("exam_count"), *percentile_aggs)
        .unpivot([*group_cols, "exam_count"], list(measures), "measure", "estimates")
        .select("*", F.posexplode("estimates").alias("place", "estimate"))
        .select(*group_cols, "measure", percentile_no, "exam_count", "estimate")
    )


def estimate_distinct_patients(cleaned: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct examined and sick patients by month and pressure stage, with subtotals.

    Each HyperLogLog sketch has ``2 ** precision`` registers; 14 gives a standard error of 0.8%.
    Subtotals merge the per-group sketches to avoid rescanning the records.
    """
    group_cols = ["exam_month", "bp_category"]
    patient_id = F.col("patient_id")
    id_cols = {
        "patients": patient_id,
        "sick_patients": F.when(F.col(LABEL) == 1, patient_id),
    }
    group_sketches = (
        with_bands(cleaned.where(all_not_null(["patient_id", "examined_at"])))
        .withColumn("exam_month", truncate_to_month("examined_at"))
        .groupBy(group_cols)
        .agg(
            F.count("*").alias("exam_count"),
            *[
                F.hll_sketch_agg(id_col, precision).alias(name)
                for name, id_col in id_cols.items()
            ],
        )
    )
    # A zero-count placeholder guarantees a grand total row even when the input is empty.
    placeholder = from_records(cleaned.sparkSession, [(0,)], "exam_count bigint")
    return (
        group_sketches.unionByName(placeholder, allowMissingColumns=True)
        .cube(*group_cols)
        .agg(
            (F.grouping_id() == 0b11).alias("is_overall"),
            F.sum("exam_count").alias("exam_count"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name, True)).alias(name)
                for name in id_cols
            ],
        )
        .where("exam_count > 0 OR is_overall")
        .drop("is_overall")
    )
