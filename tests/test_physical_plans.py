"""Check the physical plan properties that queries rely on to scale."""

import re

import pytest

from cohortrisk.jobs.corrections import CorrectedExams
from cohortrisk.operators.rates import build_all_reports
from cohortrisk.plans.catalog import QUERIES
from cohortrisk.plans.inputs import load_cleaned_exams
from cohortrisk.runtime import settings
from cohortrisk.sources.arrivals import split_by_arrival
from cohortrisk.sources.tables import load_table

SCORED_TWICE = {
    "what_if_advice_followed",
    "risk_change_since_last_exam",
    "permutation_importances",
}
SCORED_BY_EACH_MODEL = {
    "stored_forest_metrics",
    "approx_forest_auc",
    "model_verdict_changes",
}


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df) -> str:
        capsys.readouterr()
        with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "clean_exams",
        "decode_exam_labels",
        "validate_requests",
        "assess_requests",
        "score_exams",
    ],
)
def test_row_level_queries_use_one_scan_and_no_shuffle(spark, small_dir, plan_of, name):
    plan = plan_of(QUERIES[name](spark, small_dir))
    assert plan.count("FileScan") == 1 and "Exchange" not in plan


def test_report_uses_predicate_pushdown_and_column_pruning(spark, small_dir, plan_of):
    plan = plan_of(QUERIES["risk_by_pressure"](spark, small_dir))
    assert (
        "GreaterThanOrEqual(ap_hi,70)" in plan
        and "LessThanOrEqual(weight,250.0)" in plan
    )
    assert (
        "ReadSchema: struct<height:int,weight:double,ap_hi:int,ap_lo:int,cardio:int>"
        in plan
    )


def test_all_reports_share_one_scan_and_expand_after_aggregation(
    spark, small_dir, plan_of
):
    plan = plan_of(build_all_reports(load_cleaned_exams(spark, small_dir)))
    assert plan.count("FileScan") == 1
    assert plan.index("Expand") < plan.index("partial_count")


def test_outreach_list_applies_window_group_limit_before_shuffle(
    spark, small_dir, plan_of
):
    plan = plan_of(QUERIES["clinic_outreach_list"](spark, small_dir))
    assert re.search(r"WindowGroupLimit .*, 10, Partial", plan)


def test_large_correction_batches_do_not_shuffle_base_table(
    spark, small_dir, plan_of, tmp_path
):
    store = CorrectedExams(spark, str(tmp_path))
    store.initialise(load_table(spark, small_dir, "exams"))
    for batch_no, batch in enumerate(
        split_by_arrival(load_table(spark, small_dir, "exam_corrections"))
    ):
        store.merge(batch_no, batch)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plans = [plan_of(store.read()), plan_of(store.effect_of(2))]
    for plan in plans:
        above_base_scan = plan[: plan.index("Bucketed: true")]
        assert "Exchange" not in above_base_scan[above_base_scan.rindex("Join") :]
