"""Check analytic queries against hand-calculated results on small synthetic datasets."""

import math
from datetime import date, datetime

import pytest

from cohortrisk.plans.catalog import QUERIES
from tests.comparing import assert_same_rows
from tests.made_up import (
    START,
    day,
    make_exam,
    make_leaf,
    make_outcome,
    make_request,
    split,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: QUERIES[name](spark, write_tables(tmp_path, tables))


def make_exams(*row_overrides: dict) -> list[dict]:
    return [make_exam(id, **overrides) for id, overrides in enumerate(row_overrides)]


# Three of four smokers and two of eight non-smokers have a positive label.
SMOKING_EXAMS = make_exams(
    *({"smoke": 1, "cardio": label} for label in (1, 1, 1, 0)),
    *({"smoke": 0, "cardio": label} for label in (1, 1, 0, 0, 0, 0, 0, 0)),
)


def test_relative_risk_and_odds_ratio(run):
    margin = math.exp(1.96 * math.sqrt(2))
    expected = ("risk_smoke", "1", 3, 1, 2, 6, 3.0, 9.0, 9 / margin, 9 * margin)
    result = run("relative_risks", exams=SMOKING_EXAMS).where("report = 'risk_smoke'")
    assert_same_rows(result.collect(), [expected])


def test_chi_square(run):
    chi_square = 12 * (3 * 6 - 1 * 2) ** 2 / (4 * 8 * 5 * 7)
    result = run("factor_association_tests", exams=SMOKING_EXAMS).where(
        "degrees_of_freedom > 0"
    )
    expected = ("risk_smoke", 12, chi_square, 1, math.sqrt(chi_square / 12))
    assert_same_rows(result.collect(), [expected])


def test_feature_drift_when_smoking_rate_increases(run):
    requests = [make_request(1, smoke=True), make_request(2), make_request(2)]
    result = run("request_feature_drift", exams=SMOKING_EXAMS, score_requests=requests)
    expected = ("risk_smoke", date(2024, 3, 1), 2, math.log(2) / 6)
    assert_same_rows(result.where("report = 'risk_smoke'").collect(), [expected])


def test_recalibration_pools_scores_that_violate_monotonicity(run):
    nodes = split(
        "ap_hi",
        110,
        make_leaf(3, 1),
        split("ap_hi", 130, make_leaf(1, 1), make_leaf(1, 3)),
    )
    cases = [(100, 1), (120, 0), (120, 0), (120, 1), (140, 1)]
    result = run(
        "recalibrate_scores",
        forest_trees=[{"tree_id": 1, "model_name": "current", "nodes": nodes}],
        score_requests=[
            make_request(id, ap_hi=ap_hi) for id, (ap_hi, _) in enumerate(cases)
        ],
        request_outcomes=[
            make_outcome(id, id, label) for id, (_, label) in enumerate(cases)
        ],
    )
    assert_same_rows(
        result.collect(), [(25, 1, 1, 0.5), (50, 3, 1, 0.5), (75, 1, 1, 1.0)]
    )


def test_rolling_rate_window_uses_calendar_months(run):
    months = [(1, 1), (1, 0), (3, 1), (4, 0), (7, None)]
    exams = make_exams(
        *({"examined_at": datetime(2024, m, 9), "cardio": c} for m, c in months)
    )
    result = run("monthly_risk_trend", exams=exams)
    expected = [(1, 2, 50.0), (3, 3, 200 / 3), (4, 2, 50.0), (7, 1, None)]
    assert_same_rows(
        [(row.exam_month.month, *row[-2:]) for row in result.collect()], expected
    )


def test_suggests_repairs_for_swapped_pressures_and_height_units(run):
    exams = make_exams(
        {"ap_hi": 75, "ap_lo": 115}, {"height": 1_650}, {"weight": 5.0}, {}
    )
    expected = [(0, "pressures_swapped"), (1, "height_in_millimetres")]
    result = run("suggest_exam_repairs", exams=exams).drop("clinic_id")
    assert_same_rows(result.collect(), [(*row, 165, 65.0, 115, 75) for row in expected])


def test_detects_duplicate_visits(run):
    same_patient = {"patient_id": 9}
    anonymous = {"patient_id": None}
    exams = make_exams(
        same_patient,
        same_patient,
        same_patient | {"weight": 66.0},
        same_patient,
        anonymous,
        anonymous,
    )
    result = run("double_entered_visits", exams=exams + exams[:3])
    assert_same_rows(result.collect(), [(0, 3, 3, 9, 1, START.date())])


def test_onset_curve(run):
    histories = [
        [(0, 0)],
        [(0, 0), (2.9, 1), (5, 0)],
        [(1, 0), (3, 0), (4, None)],
        [(0, 0), (7, 1)],
        [(0, 0), (9, 0)],
        [(0, 1), (3, 0)],
    ]
    visits = [
        {"patient_id": patient_id, "examined_at": day(day_offset), "cardio": label}
        for patient_id, history in enumerate(histories)
        for day_offset, label in history
    ]
    expected = [
        (0, 5, 0, 1, 1.0),
        (2, 4, 1, 1, 0.75),
        (7, 2, 1, 0, 0.375),
        (9, 1, 0, 1, 0.375),
    ]
    result = run("disease_onset_curves", exams=make_exams(*visits)).drop("bp_category")
    assert_same_rows(result.collect(), expected)


def test_imputation_forward_fills_then_falls_back_to_cohort(run):
    exams = make_exams(
        {"patient_id": 7, "examined_at": day(0), "gluc": None, "age": 14_610},
        {"patient_id": 7, "examined_at": day(1), "gluc": 3, "age": None},
        {"patient_id": 7, "examined_at": day(2), "gluc": None, "age": 21_915},
        {"patient_id": 7, "examined_at": None, "gluc": 2, "age": None},
    )
    result = run("impute_exam_features", exams=exams + exams[1:3])
    expected = [(0, 2, 40, [], ["gluc"]), (1, 3, 40, ["age_years"], [])]
    expected += [(2, 3, 60, ["gluc"], []), (3, 2, 40, [], ["age_years"])]
    columns = "id", "gluc", "age_years", "from_history", "from_cohort"
    assert_same_rows(result[columns].collect(), expected)
