"""Test data factories. All patients, clinics, files, models and data errors are synthetic."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortrisk.schemas import RECORD_COLUMNS, TABLE_SCHEMAS
from cohortrisk.sources.tables import from_records

NAN = float("nan")
INFINITY = float("inf")
INT_MAX = 2**31 - 1
HEADER = ";".join(RECORD_COLUMNS)

# One day before a local time that falls in New York's daylight saving time gap.
START = datetime(2024, 3, 9, 2, 30)


def day(offset: float) -> datetime:
    return START + timedelta(days=offset)


def make_exam(id: int, **overrides) -> dict:
    """Build a valid exam record for a healthy patient, with optional field overrides."""
    values = (id, 20_000, 1, 165, 65.0, 115, 75, 1, 1, 0, 0, 1, 0)
    metadata = {
        "patient_id": id,
        "clinic_id": 1,
        "examined_at": START,
        "received_at": START,
    }
    return {**dict(zip(RECORD_COLUMNS, values)), **metadata, **overrides}


def make_correction(
    change_id: int, id: int, kind: str = "upsert", at: float = 0, **overrides
) -> dict:
    record = (
        {"id": id, "received_at": START}
        if kind == "delete"
        else make_exam(id, **overrides)
    )
    return {
        "change_id": change_id,
        "change_kind": kind,
        "changed_at": day(at),
        **record,
    }


def make_request(request_id: int, **overrides) -> dict:
    """Build a valid score request that triggers no advice rules, with optional field overrides."""
    request = {
        "age_years": 50,
        "gender": 1,
        "height": 165,
        "weight": 65.0,
        "ap_hi": 120,
        "ap_lo": 80,
    }
    request |= {
        "cholesterol": 1,
        "gluc": 1,
        "smoke": False,
        "alco": False,
        "active": True,
    }
    request |= {"request_id": request_id, "submitted_at": START, "received_at": START}
    return request | overrides


def make_outcome(
    outcome_id: int, request_id: int, cardio: int | None = 1, at: float = 1
) -> dict:
    timestamps = {"confirmed_at": day(at), "received_at": day(at)}
    return {
        "outcome_id": outcome_id,
        "request_id": request_id,
        "cardio": cardio,
        **timestamps,
    }


def make_line(
    line_id: int, text: str, file_name: str = "a.csv", line_no: int | None = None
) -> dict:
    location = {
        "file_name": file_name,
        "line_no": line_id if line_no is None else line_no,
    }
    return {
        "line_id": line_id,
        **location,
        "line_text": text,
        "clinic_id": 1,
        "received_at": START,
    }


def make_leaf(healthy: int, sick: int) -> list[dict]:
    return [{"healthy": healthy, "sick": sick}]


def split(
    feature: str, threshold: float, left: list[dict], right: list[dict]
) -> list[dict]:
    """Build a tree's node list. The right subtree comes first, as only the root index is fixed."""

    def offset_child_indices(nodes: list[dict], offset: int) -> list[dict]:
        return [
            {
                key: value + offset if key.endswith("_child") else value
                for key, value in node.items()
            }
            for node in nodes
        ]

    root = {name: left[0][name] + right[0][name] for name in ("healthy", "sick")}
    root |= {"feature": feature, "threshold": threshold}
    root |= {"right_child": 1, "left_child": 1 + len(right)}
    return [
        root,
        *offset_child_indices(right, 1),
        *offset_child_indices(left, 1 + len(right)),
    ]


def forest_trees() -> list[dict]:
    """Build small forests whose scores are exact in floating point and include 0, 0.5 and 1."""
    age_subtree = split("age_years", 55, make_leaf(4, 4), make_leaf(0, 8))
    unreachable_leaf_subtree = split("bmi", 30, make_leaf(4, 0), make_leaf(1, 3))
    models = {
        "current": [
            split("ap_hi", 130, make_leaf(16, 0), age_subtree),
            split(
                "bmi",
                25,
                unreachable_leaf_subtree,
                split("smoke", 0, make_leaf(3, 5), make_leaf(0, 2)),
            ),
            split(
                "cholesterol",
                1.5,
                split("weight", 80.5, make_leaf(9, 0), make_leaf(7, 9)),
                make_leaf(0, 4),
            ),
            split(
                "ap_lo",
                85,
                split("active", 0.5, make_leaf(1, 1), make_leaf(2, 0)),
                make_leaf(0, 1),
            ),
        ],
        "previous": [
            split("gluc", 1, make_leaf(2, 2), make_leaf(2, 6)),
            make_leaf(5, 5),
        ],
        "Current": [split("gender", 1.5, make_leaf(3, 1), make_leaf(6, 2))],
    }
    trees = [(name, nodes) for name, forest in models.items() for nodes in forest]
    return [
        {"tree_id": -i, "model_name": name, "nodes": nodes}
        for i, (name, nodes) in enumerate(trees)
    ]


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return from_records(spark, rows, TABLE_SCHEMAS[name])


def write_rows(path: Path, name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every service table to a directory as Parquet. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        write_rows(output_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(output_dir)


def make_edge_case_tables(scale: int = 1) -> dict[str, list[dict]]:
    """Build tables with boundary values, outliers, nulls, ties, duplicates and hot keys (1/3 of rows)."""
    rng = random.Random(7)

    def sample_value(typical_values: list, edge_values: list):
        return rng.choice(edge_values if rng.random() < 0.06 else typical_values)

    def sample_timestamp() -> datetime:
        return day(
            rng.choice([0, 0, 1, 1.5, 2, 22.9, 30, 31, 115, 239, 240, 478, 479, 600])
        )

    def sample_measurements() -> dict:
        return {
            "gender": sample_value([1, 2], [None, 0, -1, 10]),
            "height": sample_value(
                [100, 160, 165, 200, 220], [None, 0, 49, 50, 99, 221, 250, -INT_MAX]
            ),
            "weight": sample_value(
                [30.0, 32.3, 64.0, 73.6, 74.0, 80.5, 100.0, 120.0, 125.0],
                [None, NAN, INFINITY, -INFINITY, 0.0, 10.0, 29.9, 200.0, 250.0, 250.1],
            ),
            "ap_hi": sample_value(
                [119, 120, 129, 130, 139, 140, 180], [None, 69, 70, 240, 250, INT_MAX]
            ),
            "ap_lo": sample_value(
                [50, 79, 80, 84, 85, 89, 90, 110], [None, 30, 49, 120, 150, 151]
            ),
            "cholesterol": sample_value([1, 1, 2, 3], [None, 0, 9, 10, -2]),
            "gluc": sample_value([1, 1, 2, 3], [None, 0, 4]),
            "patient_id": rng.choice([1, 1, 1, None, *rng.sample(range(2, 150), 5)]),
            "clinic_id": rng.choice([1, 1, 1, 2, 3, 4, 5, 6, 99]),
            "received_at": sample_timestamp()
            + timedelta(microseconds=rng.choice([0, 1])),
        }

    def sample_exam(id: int) -> dict:
        flags = {name: sample_value([0, 1], [None, 2]) for name in ("smoke", "active")}
        return make_exam(
            id,
            age=sample_value(
                [14_427, 14_428, 18_445, 18_446, 22_097, 22_098], [None, 0, 55, -9_000]
            ),
            cardio=sample_value([0, 1], [None, None, 2, -1]),
            examined_at=sample_value(
                [sample_timestamp()],
                [None, datetime(1969, 12, 31, 23, 59, 59, 999_999)],
            ),
            **flags,
            **sample_measurements(),
        )

    def sample_request(request_id: int) -> dict:
        flags = {
            name: sample_value([False, True], [None])
            for name in ("smoke", "alco", "active")
        }
        age = sample_value([1, 39, 40, 50, 51, 55, 61, 120], [None, 0, 121])
        return make_request(
            request_id,
            age_years=age,
            submitted_at=sample_timestamp(),
            **flags,
            **sample_measurements(),
        )

    def sample_correction(change_id: int) -> dict:
        kind = sample_value(["upsert", "upsert", "delete"], ["UPSERT", "delete ", ""])
        id = rng.choice([3, rng.randrange(100), rng.randrange(850, 950)])
        return {
            **make_correction(change_id, id, kind, rng.randrange(4)),
            **sample_exam(id),
        }

    def sample_outcome(outcome_id: int) -> dict:
        request_id = rng.choice(
            [0, rng.randrange(450 * scale), rng.randrange(450 * scale)]
        )
        delay = timedelta(microseconds=rng.choice([0, 0, 1]))
        timestamps = {
            "confirmed_at": sample_timestamp() + delay,
            "received_at": sample_timestamp(),
        }
        return (
            make_outcome(outcome_id, request_id, sample_value([0, 1], [None, 2]))
            | timestamps
        )

    def with_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 2)
        return rng.sample(rows, len(rows))

    exams = with_duplicates([make_exam(0), *map(sample_exam, range(1, 900 * scale))])
    duplicates_with_new_ids = [row | {"id": -i} for i, row in enumerate(exams[:40], 1)]
    return {
        "exams": exams + duplicates_with_new_ids,
        "exam_corrections": with_duplicates([*map(sample_correction, range(400))]),
        "score_requests": with_duplicates(
            [make_request(0), *map(sample_request, range(1, 400 * scale))]
        ),
        "request_outcomes": with_duplicates([*map(sample_outcome, range(600 * scale))]),
        "exam_lines": _make_edge_case_lines(rng, [*map(sample_exam, range(500))]),
        "forest_trees": forest_trees(),
        "clinics": [
            {
                "clinic_id": 1,
                "clinic_name": "Bình An",
                "province": "Hà",
                "district": "North",
            },
            {
                "clinic_id": 2,
                "clinic_name": "Bình An",
                "province": "Ha",
                "district": "North",
            },
            {"clinic_id": 3, "clinic_name": "", "province": "ha", "district": None},
            {
                "clinic_id": 4,
                "clinic_name": "x" * 999,
                "province": None,
                "district": "North",
            },
            {"clinic_id": 5, "clinic_name": "'; --", "province": "Ha ", "district": ""},
            {
                "clinic_id": 6,
                "clinic_name": "No area",
                "province": None,
                "district": None,
            },
            {
                "clinic_id": 7,
                "clinic_name": "Silent",
                "province": "Ha",
                "district": "North",
            },
        ],
    }


def make_learnable_tables() -> dict[str, list[dict]]:
    """Build edge-case tables where blood pressure, cholesterol, weight and smoking predict disease."""

    def sample_label(seed: int, features: dict) -> int:
        def exceeds(name: str, threshold: float) -> bool:
            return (features[name] or 0) > threshold

        minor_risk_count = (
            exceeds("cholesterol", 1) + exceeds("weight", 80) + exceeds("smoke", 0)
        )
        odds = math.exp(3 * exceeds("ap_hi", 135) + 1.6 * minor_risk_count - 4)
        return int(random.Random(seed).random() < odds / (1 + odds))

    tables = make_edge_case_tables(scale=4)
    requests_by_id = {
        request["request_id"]: request for request in tables["score_requests"]
    }
    for row in tables["exams"]:
        if row["cardio"] in (0, 1):
            row["cardio"] = sample_label(row["id"], row)
    for row in tables["request_outcomes"]:
        if row["cardio"] in (0, 1) and row["request_id"] in requests_by_id:
            row["cardio"] = sample_label(
                row["outcome_id"], requests_by_id[row["request_id"]]
            )
    return tables


EDGE_CASE_CELLS = [
    *(
        "",
        " ",
        '""',
        "NA",
        "72,5",
        "81.5",
        "72.",
        "-",
        "+120",
        "-0",
        "0000000000000000000000080",
    ),
    *(
        "2147483647",
        "2147483648",
        "-2147483648",
        "9223372036854775807",
        "9223372036854775808",
    ),
    *(
        "\t90\r",
        ' "90" ',
        '" 90"',
        "9 0",
        "٩٠",
        "90\N{NO-BREAK SPACE}",
        "90\N{LINE SEPARATOR}",
    ),
]
EDGE_CASE_HEADERS = {
    "plain.csv": HEADER,
    "Plain.csv": f"\N{ZERO WIDTH NO-BREAK SPACE}{HEADER.upper()}\r",
    "quoted é.csv": ";".join(f' "{name}"\t' for name in RECORD_COLUMNS),
    "renamed.csv": HEADER.replace("gender", "sex"),
    "kelvin.csv": HEADER.replace("k", "\N{KELVIN SIGN}"),
    "long/header.csv": f"{HEADER};",
    "reordered.csv": HEADER.replace("smoke;alco", "alco;smoke")
    + ';"Note" ;BMI;note;a.b c',
    "data first.csv": "1;20000;1;165;65;120;80;1;1;0;0;1;0",
}


def _make_edge_case_lines(rng: random.Random, exams: list[dict]) -> list[dict]:
    lines_by_file = {name: [header] for name, header in EDGE_CASE_HEADERS.items()}
    for record in exams + exams[:60]:
        cells = [str(record[name]).replace("None", "") for name in RECORD_COLUMNS]
        if rng.random() < 0.4:
            cells[rng.randrange(13)] = rng.choice(EDGE_CASE_CELLS)
        text = ";".join(cells)
        malformed_lines = [
            text[:20],
            f"{text};",
            f"{text};ghi chú;{'x' * 5000}",
            HEADER,
            "",
            " \t\r",
            ";",
        ]
        text = rng.choice(malformed_lines) if rng.random() < 0.15 else text
        lines_by_file[rng.choice(["plain.csv", "plain.csv", *lines_by_file])].append(
            text
        )
    numbered_lines = [
        (text, name, line_no)
        for name, lines in lines_by_file.items()
        for line_no, text in enumerate(lines, 1)
    ]
    numbered_lines += [
        (HEADER, "only header.csv", 1),
        (HEADER, "no first line.csv", 2),
        ("", "", 1),
    ]
    return [
        make_line(line_id, *line) | {"received_at": day(line_id % 5)}
        for line_id, line in enumerate(numbered_lines)
    ]
