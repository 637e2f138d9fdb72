"""Check that window operators that split skewed keys match a sequential pass over each key."""

import random
from collections import Counter
from itertools import accumulate

import pandas as pd
import pytest

from cohortrisk.operators.correlation import (
    ORIGIN_PARTITION_COLUMN,
    correlations,
    mean_ranks,
    with_rank,
)
from cohortrisk.operators.ordered import plan_slices, with_previous, with_sum_before
from cohortrisk.plans.catalog import QUERIES, get_equivalent_sql
from cohortrisk.runtime import settings
from cohortrisk.sources.tables import from_records
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.executed import count_files_per_scan
from tests.made_up import day, make_exam, forest_trees, make_request, write_tables

SCHEMA = "key bigint, moment timestamp_ntz, id bigint, value bigint"
ORDER_COLUMNS = ["moment", "id"]


@pytest.fixture(scope="module")
def events():
    """Return skewed events: key 0 has half the rows, mostly at one timestamp, with long null runs."""
    rng = random.Random(1)
    return sorted(
        (
            rng.choice([0, 0, 1, rng.randrange(300)]),
            day(rng.choice([1, 1, 1, rng.random()])),
            id,
            id if rng.random() < 0.01 else None,
        )
        for id in range(4_000)
    )


@pytest.mark.parametrize("min_rows", [1, 10**6])
def test_with_previous_returns_previous_non_null_value(spark, events, min_rows):
    expected, last_value_by_key = [], {}
    for row in events:
        expected.append((*row, last_value_by_key.get(row[0])))
        if row[3] is not None:
            last_value_by_key[row[0]] = row[3]
    df = from_records(spark, events + events[::7] + events[100:101] * 2_000, SCHEMA)
    assert_same_rows(
        with_previous(df, "key", ORDER_COLUMNS, "value", min_rows).collect(), expected
    )


@pytest.mark.parametrize("min_rows", [1, 10**6])
def test_with_sum_before_returns_exclusive_running_total(spark, events, min_rows):
    expected = []
    for key in {row[0] for row in events}:
        key_rows = [row for row in events if row[0] == key]
        running_totals = accumulate((row[3] or 0 for row in key_rows), initial=0)
        expected += [(*row, total) for row, total in zip(key_rows, running_totals)]
    df = from_records(spark, events, SCHEMA)
    assert_same_rows(
        with_sum_before(df, "key", ORDER_COLUMNS, "value", min_rows).collect(), expected
    )


def test_skewed_keys_are_split_into_small_slices_despite_timestamp_ties(spark, events):
    df = from_records(spark, events, SCHEMA)
    slice_plan = plan_slices(df, "key", ORDER_COLUMNS, min_rows=1)
    slice_sizes = Counter(
        df.where(slice_plan.is_cut).select("key", slice_plan.slice_no).collect()
    )
    assert {key for key, _ in slice_sizes} == {0, 1}
    assert max(slice_sizes.values()) < len(events) / 15


def test_plan_slices_returns_none_without_skew(spark):
    df = from_records(spark, [(id, day(0), id, 1) for id in range(2_000)], SCHEMA)
    assert plan_slices(df, "key", ORDER_COLUMNS, min_rows=1) is None


def test_slicing_takes_one_planning_scan_and_one_main_scan(spark, events, tmp_path):
    from_records(spark, events, SCHEMA).write.parquet(str(tmp_path / "events"))
    events_df = spark.read.parquet(str(tmp_path / "events"))
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    assert plan_slices(
        events_df.mapInArrow(count_rows, SCHEMA), "key", ORDER_COLUMNS, min_rows=1
    )
    result = with_previous(events_df, "key", ORDER_COLUMNS, "value", min_rows=1)
    assert (
        len(result.collect()) == rows_read.value == len(events)
        and len(count_files_per_scan(result)) == 1
    )


@pytest.mark.parametrize(
    "name",
    [
        "pressure_band_transitions",
        "risk_change_since_last_exam",
        "impute_exam_features",
    ],
)
def test_history_queries_match_sql_with_skewed_patient_id(spark, tmp_path, name):
    rng = random.Random(2)

    def make_visit() -> dict:
        patient_id = rng.choice([1, 1, 1, None, rng.randrange(2_000)])
        return {"patient_id": patient_id, "ap_hi": rng.randrange(100, 170)}

    exams = [
        make_exam(id, examined_at=day(rng.randrange(9)), cardio=id % 2, **make_visit())
        | {"smoke": None if id % 3_000 else id, "gluc": rng.choice([None, 1, 2])}
        for id in range(30_000)
    ]
    requests = [
        make_request(id, submitted_at=day(rng.randrange(-1, 9)), **make_visit())
        for id in range(9_000)
    ]
    tables = {"exams": exams + exams[::9], "score_requests": requests + requests[::9]}
    data_dir = write_tables(tmp_path, tables | {"forest_trees": forest_trees()})
    assert_matches_sql(
        QUERIES[name](spark, data_dir), get_equivalent_sql(name), data_dir
    )


@pytest.mark.parametrize("max_broadcast", [10, 10**6])
def test_rank_correlation_with_high_cardinality_and_many_ties(spark, max_broadcast):
    rng = random.Random(3)
    values = [rng.choice([0.5, rng.random(), rng.random()]) for _ in range(30_000)]
    pdf = pd.DataFrame(
        {"a": values, "b": [round(x * x + rng.random()) for x in values], "c": 4}
    )
    result = correlations(
        spark.createDataFrame(pdf), ["a", "b", "c"], max_broadcast
    ).collect()
    pearson, spearman = (
        pdf.corr(method).loc["a", "b"] for method in ("pearson", "spearman")
    )
    constant_pairs = [(name, "c", 30_000, None, None) for name in "ab"]
    assert_same_rows(result, [("a", "b", 30_000, pearson, spearman), *constant_pairs])


def test_ranking_distributes_skewed_value_across_partitions(spark):
    numbers_df = spark.range(0, 9_000, 1, 32).selectExpr("if(id % 2 = 0, -1D, id) AS a")
    ranks = mean_ranks(numbers_df)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        tagged_df = numbers_df.selectExpr(
            "a", f"spark_partition_id() AS {ORIGIN_PARTITION_COLUMN}"
        )
        ranked_df = with_rank(tagged_df, "a", ranks, 100)
        rows = ranked_df.selectExpr(
            "a", "a_rank", "spark_partition_id() AS task"
        ).collect()
    assert len(rows) == 9_000
    assert all(
        row.a_rank == (2_250.5 if row.a < 0 else 4_501 + row.a // 2) for row in rows
    )
    assert len({row.task for row in rows if row.a < 0}) > 4
