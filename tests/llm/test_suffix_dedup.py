"""Test substring deduplication against a brute-force index of each byte window's first document."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortrisk.llm import suffix_dedup
from cohortrisk.llm.blocks import PartitionConfig
from cohortrisk.llm.suffix_dedup import find_repeats, remove_repeats
from cohortrisk.llm.suffix_index import SuffixLevels
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    random_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    source = random_text(rng, 2_000, "cc")
    line = random_text(rng, 14)

    def make_overlapping_text() -> str:
        starts = rng.sample(range(len(source)), 3)
        excerpts = [source[start : start + rng.randrange(30, 120)] for start in starts]
        return "".join(
            random_text(rng, rng.randrange(9)) + part for part in [*excerpts, line]
        )

    long_text = random_text(rng, 15_000, "bb")
    texts = [
        *(make_overlapping_text() for _ in range(150)),
        *EDGE_CASE_TEXTS * 2,
        long_text,
        long_text[9_000:] + "!",
    ]
    texts += [
        "x" * 49,
        "x" * 50,
        "x" * 51,
        "x" * 9_000,
        "y" * 49 + "\0",
        "y" * 49 + " ",
        line * 3,
    ]
    texts += [texts[0]] * 70
    ids = rng.sample(range(-500, 500), len(texts))
    text = random_text(rng, 30, "dd")
    return [
        *zip(ids, texts),
        (900, text),
        (900, text),
        (900, text + "!"),
        (None, text),
        (901, text),
    ]


def collect_dedup_results(df) -> list[tuple]:
    return [
        (*row[:2], list(map(tuple, row.spans)), bytes(row.kept)) for row in df.collect()
    ]


@pytest.mark.parametrize(
    "width, options",
    [
        (50, {}),
        (
            50,
            {
                "layout": PartitionConfig(block_bytes=6_000, fan_out=3),
                "crowded_above": 4,
            },
        ),
        (13, {"layout": PartitionConfig(block_bytes=40_000)}),
    ],
    ids=[
        "default",
        "small blocks, regrouped parcels and split anchors",
        "short strings",
    ],
)
def test_spans_and_kept_bytes_match_brute_force(
    spark, rows, monkeypatch, width, options
):
    monkeypatch.setattr(suffix_dedup, "SUFFIXES_PER_BATCH", 1_000)
    result_df = find_repeats(documents(spark, rows), width, **options)
    assert_same_rows(
        collect_dedup_results(result_df), brute_force.remove_repeated_spans(rows, width)
    )


def test_matches_do_not_cross_document_boundaries(spark):
    text = random_text(random.Random(2), 40)[:80]
    result_df = find_repeats(
        documents(spark, [(1, text[:40]), (2, text[40:]), (3, text)], 1)
    )
    assert not any(row.spans for row in result_df.collect())


def test_removal_preserves_multibyte_characters_and_other_columns(spark):
    shared = random_text(random.Random(3), 30)
    rows = [(1, f"é{shared}é"), (2, f"a©{shared}è"), (3, shared), (4, None), (5, "")]
    docs = with_conflicting_columns(documents(spark, rows), "spans", "kept")
    result_df = remove_repeats(docs).cache()
    assert dict(result_df["doc_id", "text"].collect()) == {
        1: rows[0][1],
        2: "a©è",
        4: None,
        5: "",
    }
    assert result_df.columns == docs.columns and result_df.first().kept == "kept"
    assert_columns_preserved(result_df, docs)


def test_empty_input_returns_expected_columns(spark):
    docs = with_conflicting_columns(documents(spark, []), "spans")
    assert_columns_preserved(find_repeats(docs), docs, "spans", "kept")


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 32, 200]), min_size=4, max_size=150), st.integers(1, 9)
)
def test_suffix_levels_find_first_occurrences_and_merge_in_powers_of_two(
    values, batch_size
):
    raw = bytes(values)
    index = SuffixLevels(np.array(values, np.uint8), 4)
    for n_batches, start in enumerate(range(0, len(raw) - 3, batch_size), 1):
        batch = np.arange(start, min(start + batch_size, len(raw) - 3))
        assert index.add(batch).tolist() == [
            raw.find(raw[pos : pos + 4]) for pos in batch
        ]
        expected_sizes = [
            1 << bit for bit in reversed(range(9)) if n_batches >> bit & 1
        ]
        assert [level.batches for level in index.levels] == expected_sizes
