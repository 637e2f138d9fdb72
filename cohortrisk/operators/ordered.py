"""Skew-tolerant window operations over the preceding rows of each key.

A standard window sends all rows of a key to one task. Here, skewed keys are split into contiguous
slices. Each slice is windowed independently, and a small table with one row per slice carries the
aggregates of earlier slices forward. Results are exact regardless of the slice boundaries.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from cohortrisk.functions.columns import row_index_in_partition
from cohortrisk.runtime import cached, get_task_count

MIN_SLICE_ROWS = 5_000
MAX_SLICES = 16_384
SAMPLES_PER_SLICE = 50
FULL_SAMPLE_LIMIT = 2_000

JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


class SlicePlan(NamedTuple):
    """Expressions for whether a row's key is split and, if so, which slice the row belongs to."""

    is_cut: Column
    slice_no: Column


def plan_slices(
    df: DataFrame, key: str, order_by: Sequence[str], min_rows: int = MIN_SLICE_ROWS
) -> SlicePlan | None:
    """Choose slice boundaries for keys too large for one task, or return None if there are none.

    As in range partitioning, boundaries come from a sample whose size depends on the task count.
    It is drawn in one pass without knowing the row count: the sampling rate decreases along each
    partition, the sample weights estimate the total, and the sample is then reduced to a uniform
    rate.
    """
    sample_weight = F.greatest(
        (row_index_in_partition() + 1) / FULL_SAMPLE_LIMIT, F.lit(1.0)
    )
    weighted_df = df.select(
        key, *order_by, F.rand(0).alias("draw"), sample_weight.alias("stands_for")
    )
    sort_key = F.struct(key, *order_by)
    with cached(
        weighted_df.where(F.col("draw") * F.col("stands_for") < 1)
    ) as weighted_df:
        estimated_rows = weighted_df.agg(F.sum("stands_for")).first()[0] or 0
        rows_per_slice = max(
            min_rows,
            estimated_rows / min(4 * get_task_count(df.sparkSession), MAX_SLICES),
        )
        if estimated_rows <= rows_per_slice:
            return None
        samples_per_slice = min(SAMPLES_PER_SLICE, int(rows_per_slice))
        samples = weighted_df.where(
            F.col("draw") < samples_per_slice / rows_per_slice
        ).select(key, *order_by)
        sample_no = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
        boundary_count, boundaries_json = (
            samples.withColumn("probe_no", sample_no)
            .where(F.col("probe_no") % samples_per_slice == 0)
            .agg(F.count("*"), F.to_json(F.collect_list(sort_key), JSON_OPTIONS))
            .first()
        )
    if not boundary_count:
        return None
    boundaries = F.sort_array(
        F.from_json(F.lit(boundaries_json), ArrayType(samples.schema), JSON_OPTIONS)
    )
    strides = F.lit(
        [2**power for power in reversed(range(boundary_count.bit_length()))]
    )

    def binary_search_step(offset: Column, stride: Column) -> Column:
        return offset + F.when(
            F.get(boundaries, offset + stride - 1) < sort_key, stride
        ).otherwise(0)

    return SlicePlan(
        is_cut=F.array_contains(F.array_distinct(boundaries[key]), F.col(key)),
        slice_no=F.aggregate(strides, F.lit(0), binary_search_step),
    )


def with_previous(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    value_column: str,
    min_rows: int = MIN_SLICE_ROWS,
) -> DataFrame:
    """Add ``previous``: the last non-null ``value_column`` in the preceding rows of the same key.

    The ``key`` and ``order_by`` columns must not be null. Rows that match on them must be exact
    duplicates, and are deduplicated.
    """
    previous_df = with_previous_values(df, key, order_by, [value_column], min_rows)
    return previous_df.withColumn("previous", F.col("previous")[value_column])


def with_previous_values(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    value_columns: Sequence[str],
    min_rows: int = MIN_SLICE_ROWS,
) -> DataFrame:
    """Like ``with_previous``, but ``previous`` is a struct with an independent field per column."""
    sort_key = F.struct(*order_by)

    def map_value_columns(build_expr: Callable[[str], Column]) -> list[Column]:
        return [build_expr(name).alias(name) for name in value_columns]

    def last_values(window: WindowSpec) -> Column:
        return F.struct(
            *map_value_columns(lambda name: F.last(name, ignorenulls=True).over(window))
        )

    slice_plan = plan_slices(df, key, order_by, min_rows)
    if slice_plan is None:
        # Duplicates are adjacent after sorting, so deduplication needs no extra shuffle.
        is_duplicate = (
            F.lag(sort_key)
            .over(Window.partitionBy(key).orderBy(*order_by))
            .eqNullSafe(sort_key)
        )
        window_columns = {
            "previous": last_values(_preceding_rows_window([key], order_by)),
            "copy": is_duplicate,
        }
        return df.withColumns(window_columns).where(~F.col("copy")).drop("copy")
    # Deduplicate first, since a large run of duplicates cannot be split across slices.
    slice_aggregates = map_value_columns(
        lambda name: F.max_by(name, F.when(F.col(name).isNotNull(), sort_key))
    )
    windowed_df = _with_preceding_aggregates(
        df.distinct(), key, order_by, slice_plan, last_values, slice_aggregates
    )
    previous = map_value_columns(
        lambda name: F.coalesce(F.col("in_slice")[name], F.col("handed_over")[name])
    )
    return windowed_df.select(*df.columns, F.struct(*previous).alias("previous"))


def with_sum_before(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    value_column: str,
    min_rows: int = MIN_SLICE_ROWS,
) -> DataFrame:
    """Add ``sum_before``: the exclusive running sum of ``value_column`` per key, starting at 0.

    The ``key`` and ``order_by`` columns must not be null, and together must be unique.
    """

    def sum_over(window: WindowSpec) -> Column:
        return F.coalesce(F.sum(value_column).over(window), F.lit(0))

    slice_plan = plan_slices(df, key, order_by, min_rows)
    if slice_plan is None:
        return df.withColumn(
            "sum_before", sum_over(_preceding_rows_window([key], order_by))
        )
    windowed_df = _with_preceding_aggregates(
        df,
        key,
        order_by,
        slice_plan,
        sum_over,
        [F.sum(value_column).alias(value_column)],
    )
    sum_before = F.col("in_slice") + F.coalesce("handed_over", F.lit(0))
    return windowed_df.select(*df.columns, sum_before.alias("sum_before"))


def _preceding_rows_window(
    partition_by: Sequence[str], order_by: Sequence[str]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _with_preceding_aggregates(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    slice_plan: SlicePlan,
    aggregate_over: Callable[[WindowSpec], Column],
    slice_aggregates: Sequence[Column],
) -> DataFrame:
    """Aggregate a slice's preceding rows (``in_slice``) and preceding slices (``handed_over``)."""
    slice_no = (
        F.when(slice_plan.is_cut, slice_plan.slice_no).otherwise(0).alias("slice_no")
    )
    # A plain filter would be pushed down into a separate scan. Filtering through a generator lets
    # Spark reuse the shuffle output from the window branch of the plan.
    skewed_df = df.select(
        F.inline(F.when(slice_plan.is_cut, F.array(F.struct(*df.columns))))
    )
    # One row per slice, so the broadcast size depends on MAX_SLICES rather than on data volume.
    carryover_df = (
        skewed_df.select("*", slice_no)
        .groupBy(key, "slice_no")
        .agg(*slice_aggregates)
        .select(
            key,
            "slice_no",
            aggregate_over(_preceding_rows_window([key], ["slice_no"])).alias(
                "handed_over"
            ),
        )
    )
    in_slice = aggregate_over(_preceding_rows_window([key, "slice_no"], order_by))
    sliced_df = df.select("*", slice_no).withColumn("in_slice", in_slice)
    return sliced_df.join(F.broadcast(carryover_df), [key, "slice_no"], "left")
