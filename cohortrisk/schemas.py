"""Column names and declared schemas of the screening service's tables."""

from collections.abc import Mapping


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())


LABEL = "cardio"
FLAGS = ("smoke", "alco", "active")
FACTORS = ("gender", "cholesterol", "gluc", *FLAGS)

# Exam record fields, in source file column order.
RECORD_TYPES = {
    "id": "bigint",
    "age": "int",
    "gender": "int",
    "height": "int",
    "weight": "double",
    "ap_hi": "int",
    "ap_lo": "int",
    "cholesterol": "int",
    "gluc": "int",
    "smoke": "int",
    "alco": "int",
    "active": "int",
    "cardio": "int",
}
RECORD_COLUMNS = tuple(RECORD_TYPES)
RECORD_SCHEMA = to_ddl(RECORD_TYPES)

CLEANED_TYPES = {
    **{
        name: dtype for name, dtype in RECORD_TYPES.items() if name not in ("id", "age")
    },
    "age_years": "int",
    "bmi": "double",
}
CLEANED_COLUMNS = tuple(CLEANED_TYPES)
CLEANED_SCHEMA = to_ddl(CLEANED_TYPES)

# Model features: every cleaned column except the label, in table order.
FEATURES = tuple(name for name in CLEANED_COLUMNS if name != LABEL)

# Exam record fields plus the patient, clinic and exam timestamp.
VISIT_TYPES = {
    **RECORD_TYPES,
    "patient_id": "bigint",
    "clinic_id": "bigint",
    "examined_at": "timestamp_ntz",
}
VISIT_COLUMNS = tuple(VISIT_TYPES)
VISIT_SCHEMA = to_ddl(VISIT_TYPES)

FORM_SCHEMA = (
    "request_id bigint, age_years int, gender int, height int, weight double, ap_hi int, "
    "ap_lo int, cholesterol int, gluc int, smoke boolean, alco boolean, active boolean"
)

TABLE_SCHEMAS = {
    "exams": f"{VISIT_SCHEMA}, received_at timestamp_ntz",
    "exam_lines": (
        "line_id bigint, file_name string, line_no int, line_text string, clinic_id bigint, "
        "received_at timestamp_ntz"
    ),
    "exam_corrections": (
        f"change_id bigint, change_kind string, changed_at timestamp_ntz, {VISIT_SCHEMA}, "
        "received_at timestamp_ntz"
    ),
    "score_requests": (
        f"{FORM_SCHEMA}, patient_id bigint, clinic_id bigint, submitted_at timestamp_ntz, "
        "received_at timestamp_ntz"
    ),
    "request_outcomes": (
        "outcome_id bigint, request_id bigint, cardio int, confirmed_at timestamp_ntz, "
        "received_at timestamp_ntz"
    ),
    "clinics": "clinic_id bigint, clinic_name string, province string, district string",
    "forest_trees": (
        "tree_id bigint, model_name string, nodes array<struct<feature: string, "
        "threshold: double, left_child: int, right_child: int, healthy: bigint, sick: bigint>>"
    ),
}
