"""Shared DuckDB SQL fragments for the ``*_SQL`` reference statements defined with the queries.

Those statements define each query's expected output, and the tests compare results against them.
Thresholds and labels are duplicated on purpose so the library's values are checked independently.
"""

FEATURE_LIST = "gender, height, weight, ap_hi, ap_lo, cholesterol, gluc, smoke, alco, active, age_years, bmi"
FEATURE_NAMES = FEATURE_LIST.split(", ")
FACTOR_NAMES = ["gender", "cholesterol", "gluc", "smoke", "alco", "active"]
REPORT_COLUMNS = {
    "risk_age": "age_group",
    "risk_bmi": "bmi_category",
    "risk_bp": "bp_category",
    **{f"risk_{name}": name for name in FACTOR_NAMES},
}
CLEANED_LIST = (
    "gender, height, weight, ap_hi, ap_lo, cholesterol, gluc, smoke, alco, active, cardio, "
    "age_years, bmi"
)


def round_two_places(expr: str) -> str:
    """Build SQL that rounds a double's shortest decimal representation half up to two places."""
    return f"round(({expr})::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE"


def union_all(selects) -> str:
    return "\nUNION ALL\n".join(selects)


IS_PLAUSIBLE_EXAM = """(ap_hi BETWEEN 70 AND 240 AND ap_lo BETWEEN 50 AND 150 AND ap_hi > ap_lo
    AND height BETWEEN 100 AND 220 AND weight BETWEEN 30 AND 250)"""
IS_VALID_REQUEST = """(age_years BETWEEN 1 AND 120 AND gender IN (1, 2) AND height BETWEEN 50 AND 250
    AND weight BETWEEN 10 AND 200 AND ap_hi BETWEEN 50 AND 250 AND ap_lo BETWEEN 30 AND 150
    AND cholesterol IN (1, 2, 3) AND gluc IN (1, 2, 3)
    AND smoke IS NOT NULL AND alco IS NOT NULL AND active IS NOT NULL)"""
HAS_ALL_FEATURES = " AND ".join(f"{name} IS NOT NULL" for name in FEATURE_NAMES)
IS_DANGEROUS_PRESSURE = "(ap_hi >= 140 OR ap_lo >= 90)"
BMI = "weight / nullif((height / 100) * (height / 100), 0)"

BANDS = """
    CASE WHEN age_years < 40 THEN '1. Duoi 40' WHEN age_years <= 50 THEN '2. 40-50 tuoi'
         WHEN age_years <= 60 THEN '3. 51-60 tuoi' ELSE '4. Tren 60' END AS age_group,
    CASE WHEN bmi < 18.5 THEN '1. Thieu can' WHEN bmi < 25 THEN '2. Binh thuong'
         WHEN bmi < 30 THEN '3. Thua can' ELSE '4. Beo phi' END AS bmi_category,
    CASE WHEN ap_hi < 120 AND ap_lo < 80 THEN '1. HA Binh thuong'
         WHEN ap_hi BETWEEN 120 AND 129 AND ap_lo < 80 THEN '2. HA Hoi cao'
         WHEN ap_hi BETWEEN 130 AND 139 OR ap_lo BETWEEN 80 AND 89 THEN '3. Tang HA Do 1'
         ELSE '4. Tang HA Do 2' END AS bp_category"""

RATE_AGGREGATES = f"""count(*) AS total_people, sum(cardio)::BIGINT AS sick_people,
    {round_two_places("sum(cardio)::DOUBLE / count(*) * 100")} AS risk_percentage"""

RULE_ADVICE = f"""list_filter([
    CASE WHEN {IS_DANGEROUS_PRESSURE} THEN 'bp_danger' WHEN ap_hi >= 130 OR ap_lo >= 85 THEN 'bp_elevated' END,
    CASE WHEN bmi >= 25 THEN 'weight' END,
    CASE WHEN greatest(cholesterol, gluc) > 1 THEN 'blood_chemistry' END,
    CASE WHEN smoke = 1 THEN 'smoking' END,
    CASE WHEN active = 0 THEN 'activity' END], lambda code: code IS NOT NULL)"""
ADVICE = f"if(len({RULE_ADVICE}) = 0 AND score < 0.5, ['all_clear'], {RULE_ADVICE})"
VERDICT = "CASE WHEN score > 0.5 THEN 'at_risk' WHEN score <= 0.5 THEN 'safe' END"


def cleaned(relation: str) -> str:
    """Build a subquery that keeps plausible exams and adds age, BMI and category columns."""
    return f"""(
        SELECT *, {BANDS}
        FROM (SELECT *, round(age / 365.25)::INT AS age_years, {round_two_places(BMI)} AS bmi
              FROM {relation} WHERE {IS_PLAUSIBLE_EXAM}))"""


DISTINCT_EXAMS = "(SELECT DISTINCT * FROM exams)"
CLEANED = cleaned("exams")
LABELLED = f"(SELECT * FROM {CLEANED} WHERE cardio IN (0, 1))"
EXAMPLES = f"(SELECT * FROM {LABELLED} WHERE {HAS_ALL_FEATURES})"
LATEST_EXAMS = f"""(
    SELECT * FROM {CLEANED} WHERE patient_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY patient_id ORDER BY examined_at DESC NULLS LAST, id DESC) = 1)"""
HISTORIES = f"""(
    SELECT * FROM {cleaned(DISTINCT_EXAMS)}
    WHERE patient_id IS NOT NULL AND examined_at IS NOT NULL)"""

VALID_REQUESTS = f"""(
    SELECT *, {BANDS}, date_trunc('month', submitted_at)::DATE AS request_month
    FROM (SELECT * REPLACE (smoke::INT AS smoke, alco::INT AS alco, active::INT AS active),
                 {BMI} AS bmi
          FROM score_requests WHERE {IS_VALID_REQUEST}))"""
DISTINCT_REQUESTS = f"(SELECT DISTINCT * FROM {VALID_REQUESTS})"
DIAGNOSES = """(
    SELECT request_id, cardio FROM request_outcomes WHERE cardio IN (0, 1)
    QUALIFY row_number() OVER (
        PARTITION BY request_id ORDER BY confirmed_at DESC, outcome_id DESC) = 1)"""

MAX_DEPTH = 10
NODES = """(
    SELECT model_name, tree_id, generate_subscripts(nodes, 1) - 1 AS node,
           unnest(nodes, recursive := true)
    FROM forest_trees)"""


def unpivot_categories(relation: str) -> str:
    """Build a subquery that unpivots each row into nine (``report``, ``category``) rows."""
    category_exprs = ", ".join(
        f"{column}::VARCHAR" for column in REPORT_COLUMNS.values()
    )
    return f"""(
        SELECT *, unnest({list(REPORT_COLUMNS)}) AS report, unnest([{category_exprs}]) AS category
        FROM {relation})"""


def risk_reports_sql(relation: str) -> str:
    return f"SELECT report, category, {RATE_AGGREGATES} FROM {unpivot_categories(relation)} GROUP BY ALL"


def tree_traversal_cte(
    relation: str, model_filter: str = "model_name = 'current'"
) -> str:
    """Build CTEs where ``step_<n>`` holds each ``cases`` row's node in each tree after n steps."""
    feature_branches = " ".join(
        f"WHEN {index} THEN {name}" for index, name in enumerate(FEATURE_NAMES, 1)
    )
    child_expr = f"if(CASE feature_no {feature_branches} END <= threshold, left_child, right_child)"
    step_ctes = ",".join(
        f"""
        step_{depth + 1} AS NOT MATERIALIZED (
            SELECT case_no, {FEATURE_LIST}, tree_id, coalesce({child_expr}, node) AS node,
                   feature AS tested, value AS parent_value
            FROM step_{depth} LEFT JOIN tree_nodes USING (tree_id, node))"""
        for depth in range(MAX_DEPTH)
    )
    return f"""
        WITH cases AS MATERIALIZED (SELECT *, row_number() OVER () AS case_no FROM {relation}),
        tree_nodes AS MATERIALIZED (
            SELECT *, sick / (sick + healthy) AS value,
                   list_position({FEATURE_NAMES}, feature) AS feature_no
            FROM {NODES} WHERE {model_filter}),
        step_0 AS NOT MATERIALIZED (
            SELECT case_no, {FEATURE_LIST}, tree_id, 0 AS node
            FROM cases JOIN forest_trees ON {model_filter} WHERE {HAS_ALL_FEATURES}),{step_ctes}"""


def with_forest_scores(
    relation: str, model_filter: str = "model_name = 'current'"
) -> str:
    """Add ``model_name``, ``trees`` and ``score`` to a relation; null if any feature is missing."""
    return f"""({tree_traversal_cte(relation, model_filter)}
        SELECT * EXCLUDE (case_no)
        FROM cases LEFT JOIN (
            SELECT case_no, model_name, count(*) AS trees, fsum(value) / count(*) AS score
            FROM step_{MAX_DEPTH} LEFT JOIN tree_nodes USING (tree_id, node)
            GROUP BY ALL) USING (case_no))"""


def with_mean_rank(relation: str, partition_by: str) -> str:
    """Add ``mean_rank``, each row's rank by score within its partition, with ties averaged."""
    return f"""(
        SELECT *, rank() OVER (PARTITION BY {partition_by} ORDER BY round(score, 9))
                  + (count(*) OVER (PARTITION BY {partition_by}, round(score, 9)) - 1) / 2 AS mean_rank
        FROM {relation})"""


ACCURACY = "100 * avg(((score > 0.5)::INT = cardio)::INT) AS accuracy_pct"
AUC = """100 * (sum(mean_rank * cardio) - sum(cardio) * (sum(cardio) + 1) / 2)
    / nullif(sum(cardio) * sum(1 - cardio), 0) AS auc_pct"""
