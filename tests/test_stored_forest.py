"""Check scoring with a stored forest against brute-force tree traversal."""

import pickle
import random

import pytest

from cohortrisk.jobs.serving import assess_records, load_serving_model
from cohortrisk.models import ModelNotFoundError, leaf_index, stored_forest
from cohortrisk.models.stored_forest import load_forest
from cohortrisk.plans.requests import (
    advice_rows,
    assess_requests,
    request_feature_vectors,
    verdict_messages,
)
from cohortrisk.schemas import FEATURES
from cohortrisk.sources.tables import from_records
from tests.brute_force import forest_score
from tests.comparing import assert_same_rows
from tests.made_up import INFINITY, forest_trees, make_leaf, make_request, split, table

FEATURE_SCHEMA = ", ".join(f"{name} double" for name in FEATURES)


@pytest.fixture(scope="module")
def trees(spark):
    return table(spark, "forest_trees", forest_trees())


def random_tree(rng: random.Random, depth: int) -> list[dict]:
    if depth == 0 or rng.random() < 0.08:
        return make_leaf(rng.randrange(1, 9), rng.randrange(9))
    threshold = rng.choice([rng.randrange(10), rng.uniform(0, 9)])
    subtrees = [random_tree(rng, depth - 1) for _ in "lr"]
    return split(rng.choice(FEATURES), threshold, *subtrees)


@pytest.mark.parametrize(
    "bit_sets", [10**6, 40], ids=["one index", "indexes that part trees"]
)
def test_scores_match_traversal_for_deep_trees_with_unreachable_branches(
    spark, monkeypatch, bit_sets
):
    monkeypatch.setattr(leaf_index, "MAX_BIT_SETS", bit_sets)
    rng = random.Random(5)
    forest = [random_tree(rng, depth) for depth in (0, 1, 6, 7, 10, 10, 3)]
    tree_rows = [
        {"tree_id": n, "model_name": "current", "nodes": t}
        for n, t in enumerate(forest)
    ]
    values = [*map(float, range(10)), 4.5, INFINITY, -INFINITY]
    records = [{name: rng.choice(values) for name in FEATURES} for _ in range(3_000)]
    model = load_forest(table(spark, "forest_trees", tree_rows))
    contributions_df = model.explain(
        model.score(from_records(spark, records, FEATURE_SCHEMA))
    )
    rows = (
        contributions_df.groupBy(*FEATURES, "probability").sum("contribution").collect()
    )
    assert len(rows) == len(records)
    for row in rows:
        assert row.probability == pytest.approx(forest_score(forest, row), abs=1e-12)
        assert model.baseline + row[-1] == pytest.approx(row.probability, abs=1e-12)


def test_broadcast_size_is_proportional_to_node_count(spark, monkeypatch):
    rng, broadcast_sizes = random.Random(6), []

    def make_full_tree(depth: int) -> list[dict]:
        subtrees = [make_full_tree(depth - 1) for _ in "lr"] if depth else []
        return (
            split(rng.choice(FEATURES), rng.random(), *subtrees)
            if depth
            else make_leaf(1, 1)
        )

    tree_rows = [
        {"tree_id": n, "model_name": "current", "nodes": make_full_tree(10)}
        for n in range(100)
    ]
    trees_df = table(spark, "forest_trees", tree_rows)
    original_broadcast = spark.sparkContext.broadcast

    def spy_on_broadcast(value):
        broadcast_sizes.append(len(pickle.dumps(value)))
        return original_broadcast(value)

    monkeypatch.setattr(spark.sparkContext, "broadcast", spy_on_broadcast)
    model = load_forest(trees_df)
    features_df = from_records(spark, [[0.3] * 12], FEATURE_SCHEMA)
    assert [model.score(features_df).first().probability for _ in range(2)] == [
        0.5,
        0.5,
    ]
    assert len(broadcast_sizes) == 1 and broadcast_sizes[0] < 100 * 100 * 2_047
    monkeypatch.setattr(stored_forest, "MAX_NODES", 200_000)
    with pytest.raises(ValueError, match="too large"):
        load_forest(trees_df)


def test_batch_without_complete_rows_returns_null_scores(spark, trees):
    model = load_forest(trees)
    features_df = from_records(
        spark, [dict.fromkeys(FEATURES, 1.0) | {"alco": None}], FEATURE_SCHEMA
    )
    assert model.score(features_df).first().probability is None
    assert model.explain(features_df).isEmpty()


def test_missing_model_raises_model_not_found(spark, trees, tmp_path):
    with pytest.raises(ModelNotFoundError, match="CURRENT"):
        load_forest(trees, "CURRENT")
    for path in (tmp_path, tmp_path / "absent", tmp_path / "absent.parquet"):
        with pytest.raises(ModelNotFoundError, match="training job"):
            load_serving_model(spark, str(path))


def test_assesses_in_memory_records(spark, trees):
    payload = {
        key: value
        for key, value in make_request(0, smoke=True).items()
        if key != "request_id"
    }
    assessments_df = assess_records(
        spark, [payload, {"age_years": 40}], load_forest(trees)
    )
    assert [
        tuple(row)
        for row in assessments_df.select("request_id", "verdict", "advice").collect()
    ] == [
        (1, "safe", ["smoking"]),
        (2, None, None),
    ]


def test_advice_rows_has_one_message_per_request_and_code(spark, awkward_dir):
    vectors = request_feature_vectors(spark, awkward_dir).collect()
    bmi = {request_id: features[-1] for request_id, features in vectors}
    expected = {
        (
            row.request_id,
            advice_no,
            code,
            f"{bmi[row.request_id]:.1f}" if code == "weight" else None,
        )
        for row in assess_requests(spark, awkward_dir).where("valid").collect()
        for advice_no, code in enumerate(row.advice, 1)
    }
    rows = advice_rows(spark, awkward_dir).collect()
    assert_same_rows([row[:4] for row in rows], expected)
    assert all(row.bmi_text in row.message for row in rows if row.code == "weight")
    templates = {
        (row.code, row.message.replace(row.bmi_text or "\0", "")) for row in rows
    }
    assert len(templates) == len({message for _, message in templates if message}) == 7


def test_message_is_verdict_line_followed_by_advice(spark, awkward_dir):
    assessments = {
        row.request_id: row for row in assess_requests(spark, awkward_dir).collect()
    }
    advice_items = sorted(
        advice_rows(spark, awkward_dir)["request_id", "advice_no", "message"].collect()
    )
    rows = verdict_messages(spark, awkward_dir).collect()
    valid_ids = [id for id, assessment in assessments.items() if assessment.valid]
    assert sorted(row.request_id for row in rows) == sorted(valid_ids)
    for row in rows:
        assessment = assessments[row.request_id]
        advice = [
            item.message for item in advice_items if item.request_id == row.request_id
        ]
        assert row[1:3] == (assessment.verdict, f"{assessment.probability_pct:.2f}%")
        assert row.message.split("\n") == [row.verdict_line, *advice]
        assert row.probability_text in row.verdict_line and row.advice_count == len(
            assessment.advice
        )
