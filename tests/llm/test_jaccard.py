"""Test the Jaccard similarity join and connected components against an all-pairs comparison."""

import random

import pytest

from cohortrisk.llm.blocks import PartitionConfig
from cohortrisk.llm.components import connected_components
from cohortrisk.llm.jaccard import JaccardJoin
from cohortrisk.sources.tables import from_records
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    random_text,
    with_conflicting_columns,
    random_words,
)


@pytest.fixture(scope="module")
def rows():
    """Generate clusters of incrementally edited texts, so many pairs fall near the threshold."""
    rng = random.Random(4)
    texts = []
    for _ in range(12):
        cluster = [random_words(rng, rng.randrange(8, 90), "cc")]
        for _ in range(18):
            variant = list(rng.choice(cluster))
            for _ in range(rng.randint(1, 2)):
                pos = rng.randrange(len(variant) + 1)
                variant[pos : pos + rng.randrange(3)] = random_words(
                    rng, rng.randrange(3)
                )
            cluster.append(variant)
        texts += map(" ".join, cluster)
    long_text = random_text(rng, 20_000)
    texts += [
        *EDGE_CASE_TEXTS * 2,
        long_text,
        long_text[5_000:],
        "one",
        "ONE\n",
        "É",
        "é",
        "a b",
        "a  B",
    ]
    # The first two texts share three of four shingles, which is exactly at the threshold.
    texts += ["p q r s t u v w", "p q r s t u v", "a\u00a0b", *[texts[3]] * 40]
    return list(zip(rng.sample(range(-900, 900), len(texts)), texts))


@pytest.mark.parametrize(
    "percent, width, layout",
    [
        (75, 5, PartitionConfig(block_bytes=8_000, fan_out=4)),
        (60, 2, PartitionConfig()),
    ],
)
def test_pairs_and_components_match_brute_force(spark, rows, percent, width, layout):
    join = JaccardJoin(documents(spark, rows), percent / 100, width, layout=layout)
    edges = brute_force.find_jaccard_pairs(rows, percent, width)
    component_ids = brute_force.components(dict(rows), edges)
    expected = [
        (id, len(brute_force.shingles(text, width)), component_ids[id])
        for id, text in rows
    ]
    assert_same_rows(join.components().drop("text").collect(), expected)
    text_ids = {row.text_id for row in join.membership().collect()}
    expected_pairs = [
        (*pair, overlap) for pair, overlap in edges.items() if set(pair) <= text_ids
    ]
    assert_same_rows(join.pairs().drop("similarity").collect(), expected_pairs)
    degrees = [(id, sum(id in pair for pair in edges)) for id, _ in rows]
    assert_same_rows(join.link_counts()["doc_id", "n_links"].collect(), degrees)


def test_pair_verification_is_linear_for_large_near_duplicate_cluster(
    spark, monkeypatch
):
    rng = random.Random(5)
    verified_pairs = []
    original_verify = JaccardJoin._verify

    def record_and_verify(join, pairs_df):
        verified_pairs.extend(map(tuple, pairs_df["low", "high"].collect()))
        return original_verify(join, pairs_df)

    monkeypatch.setattr(JaccardJoin, "_verify", record_and_verify)
    base = random_words(rng, 200)
    edits = [(id, rng.randrange(200)) for id in range(600)]
    rows = [
        (id, " ".join([*base[:pos], f"edit{id}", *base[pos + 1 :]]))
        for id, pos in edits
    ]
    result_df = JaccardJoin(documents(spark, rows)).components()
    assert {row.component_id for row in result_df.collect()} == {0}
    assert len(set(verified_pairs)) == len(verified_pairs) < 10 * len(rows)


def test_deduplication_handles_null_or_duplicate_ids_and_conflicting_columns(spark):
    text_a, text_b, text_c = (random_text(random.Random(seed), 60) for seed in range(3))
    rows = [(5, text_a), (5, text_a), (7, text_a + " more"), (None, text_a + " else")]
    rows += [(5, text_b), (None, text_c), (8, None), (9, "")]
    docs = with_conflicting_columns(documents(spark, rows), "n_shingles")
    join = JaccardJoin(docs)
    deduplicated_df = join.deduplicated()
    expected = [(5, text_a), (5, text_b), (None, text_c), (8, None), (9, "")]
    assert_same_rows(deduplicated_df["doc_id", "text"].collect(), expected)
    assert deduplicated_df.columns == docs.columns
    assert_columns_preserved(join.membership(), docs, "n_shingles", "text_id")
    link_counts_df = join.link_counts()
    assert sorted(row.n_links for row in link_counts_df.collect()) == [0] * 4 + [3] * 4
    assert_columns_preserved(link_counts_df, docs, "n_shingles", "n_links")


def test_empty_input_returns_empty_result(spark):
    join = JaccardJoin(documents(spark, []))
    assert join.components().collect() == join.link_counts().collect() == []


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(6).sample(range(60), 60)
    edges = [*zip(path, path[1:]), *((500, leaf) for leaf in range(100, 400)), (7, 7)]
    actual = dict(
        connected_components(from_records(spark, edges, "a long, b long")).collect()
    )
    assert actual == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 400), 500], 100
    )
