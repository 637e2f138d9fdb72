"""Incremental maintenance of the nine reports, adding and retracting records without a recount."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortrisk.operators.rates import sum_aggregates, count_by_report, with_rate
from cohortrisk.schemas import LABEL
from cohortrisk.sources.batch_tables import BatchTable

# labelled_people distinguishes a category with zero cases from one whose labels are all null.
SCHEMA = (
    "report string, category string, total_people bigint, sick_people bigint, "
    "labelled_people bigint"
)


class RunningReports:
    """Persisted report counts, fully overwritten by each batch."""

    def __init__(self, spark: SparkSession, path: str):
        self.counts = BatchTable(spark, path, SCHEMA)

    def add(self, batch_no: int, cleaned_df: DataFrame) -> None:
        """Add new records to the counts."""
        self.apply(batch_no, cleaned_df.withColumn("sign", F.lit(1)))

    def apply(self, batch_no: int, changes_df: DataFrame) -> None:
        """Add (``sign`` 1) or retract (-1) cleaned records. Replaying a batch is a no-op."""
        sign = F.col("sign").cast("bigint")
        label = F.col(LABEL)
        aggregations = {
            "total_people": F.sum(sign),
            "sick_people": F.sum(sign * label),
            "labelled_people": F.sum(sign * label.isNotNull().cast("int")),
        }
        updated_df = (
            self.counts.read(before=batch_no)
            .unionByName(count_by_report(changes_df, aggregations))
            .groupBy("report", "category")
            .agg(*sum_aggregates(list(aggregations)))
            .where(F.col("total_people") > 0)
        )
        self.counts.replace(batch_no, updated_df)

    def read(self) -> DataFrame:
        """Return all reports as a single long-format DataFrame."""
        sick_count = F.when(F.col("labelled_people") > 0, F.col("sick_people"))
        return with_rate(
            self.counts.read()
            .withColumn("sick_people", sick_count)
            .drop("labelled_people")
        )
