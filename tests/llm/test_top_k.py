"""Tests for top-k search, compared with brute-force scoring of all pairs."""

import math
import random
from operator import mul

import numpy as np
import pytest

from cohortrisk.llm import ball_tree
from cohortrisk.llm.top_k import top_k_inner_products
from cohortrisk.sources.tables import from_records
from tests.comparing import assert_same_rows
from tests.llm.made_up import with_conflicting_columns


def vectors(spark, rows, element_type="long"):
    df = from_records(spark, rows, f"vec_id long, embedding array<{element_type}>")
    return with_conflicting_columns(df, "score", "rank", "shard", "id")


def brute_force_top_k(queries, rows, k):
    for query_id, query in queries:
        scores = [
            (-sum(map(mul, query, vector)), id) for id, vector in rows if id != query_id
        ]
        for rank, (score, id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, id, -score


@pytest.mark.parametrize("scale", [1, 10**8 + 1], ids=["small", "beyond exact doubles"])
def test_sharded_search_matches_brute_force_with_ties_and_edge_cases(spark, scale):
    rng = random.Random(16)
    rows = [(id, [rng.randint(-3, 3) * scale for _ in range(4)]) for id in range(400)]
    rows += [(id, [3 * scale] * 4) for id in range(400, 600)]
    rows += [(600, []), (610, [0] * 4), (620, [scale]), (630, [-scale] * 7)]
    rows.append((640, [2**61 // scale + 1]))
    invalid_rows = [(700, None), (710, [9, None]), (None, [9] * 4)]
    df = vectors(spark, [*rows, *rows[::7], *invalid_rows])
    size_options = {"shard_values": 700, "block_values": 120, "leaf_size": 4}
    result_df = top_k_inner_products(df.where("vec_id % 10 = 0"), df, 5, **size_options)
    queries = [row for row in rows if row[0] % 10 == 0]
    assert_same_rows(result_df.collect(), brute_force_top_k(queries, rows, 5))


def test_handles_doubles_fewer_than_k_candidates_and_empty_inputs(spark):
    rows = [(1, [0.5, -1.0]), (2, [-2.0, 0.25]), (3, [1.5, 1.5])]
    df = vectors(spark, [*rows, (4, [math.nan, 1.0]), (5, [1.0, -math.inf])], "double")
    result_df = top_k_inner_products(df, df, 5, shard_values=2)
    assert_same_rows(result_df.collect(), brute_force_top_k(rows, rows, 5))
    assert top_k_inner_products(df, vectors(spark, [])).collect() == []
    assert top_k_inner_products(vectors(spark, []), df).collect() == []


def test_bounds_and_shared_score_thresholds_prune_clustered_vectors():
    rng = np.random.default_rng(2)
    points = rng.normal(size=(40, 8)).repeat(100, axis=0) + 0.02 * rng.normal(
        size=(4_000, 8)
    )
    ids = np.arange(len(points))
    tree = ball_tree.build(ids, points, 16)
    product_counts = []
    for min_score in (-np.inf, 1e3):
        matches = ball_tree.TopKMatches(np.full(40, min_score), 3)
        product_counts.append(
            ball_tree.search(tree, ids[::100], points[::100], matches)
        )
    assert product_counts[0] < 0.3 * 40 * len(points) and product_counts[1] == 0
