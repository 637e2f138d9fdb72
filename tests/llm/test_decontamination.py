"""Test benchmark decontamination against a brute-force n-gram lookup."""

import random
import re

import pytest

from cohortrisk.llm.decontamination import drop_contaminated, find_contamination
from cohortrisk.sources.tables import from_records
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    random_text,
    with_conflicting_columns,
)

PASSAGE = "one two three four five six seven eight nine ten"


def make_benchmark_df(spark, items):
    return from_records(spark, items, "item_id long, text string")


@pytest.mark.parametrize(
    "broadcast_bytes", [64 << 20, 0], ids=["broadcast", "shuffled"]
)
def test_hit_counts_and_item_ids_match_brute_force(spark, broadcast_bytes):
    rng = random.Random(7)
    items = [(id, random_text(rng, rng.randrange(8, 30), "cc")) for id in range(2, 14)]
    items += [
        (20, "ΟΔΟΣ"),
        (21, "Straße ǅ"),
        (22, None),
        (23, "?!"),
        (24, "la " * 12),
        items[0],
    ]
    items += [(100, items[0][1]), (None, PASSAGE)]

    def make_text_with_excerpt() -> str:
        words = rng.choice(items[:12])[1].split()[
            rng.randrange(3) : rng.randrange(8, 30)
        ]
        change_case = rng.choice([str, str.upper, str.title])
        excerpt = change_case(rng.choice([" ", ",\n", "_"]).join(words))
        return f"{random_text(rng, rng.randrange(4), 'cc')} {excerpt}"

    texts = [
        make_text_with_excerpt() + " " + make_text_with_excerpt() for _ in range(120)
    ]
    texts += [*EDGE_CASE_TEXTS, "la " * 9, "LA " * 3_000, "ΟΔΟΣ.Α οδοσ", PASSAGE]
    texts.append(random_text(rng, 20_000, "cc"))
    rows = [*enumerate(texts), (0, texts[0]), (0, texts[1]), (None, items[1][1])]
    result_df = find_contamination(
        documents(spark, rows),
        make_benchmark_df(spark, items),
        broadcast_bytes=broadcast_bytes,
    )
    expected = [
        (id, *brute_force.measure_contamination(text, items)) for id, text in rows
    ]
    actual = result_df[
        "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    ].collect()
    assert_same_rows(actual, [(*row, row[2] > 0) for row in expected])


def test_lower_containment_threshold_allows_one_word_mismatch(spark):
    edited = [PASSAGE.replace(word, "other") for word in PASSAGE.split()]
    docs = documents(spark, enumerate([*edited, edited[2].replace("eight", "other")]))
    result_df = find_contamination(
        docs, make_benchmark_df(spark, [(1, PASSAGE)]), min_containment=0.75
    )
    hits = {row.doc_id: list(map(tuple, row.hits)) for row in result_df.collect()}
    assert hits == dict.fromkeys(range(10), [(0, 10)]) | {10: []}


def test_preserves_clean_documents_and_columns_without_python_udfs(spark, capsys):
    rows = [(1, PASSAGE.upper()), (2, PASSAGE[4:]), (3, None)]
    docs = with_conflicting_columns(documents(spark, rows), "contaminated")
    clean_df = drop_contaminated(docs, make_benchmark_df(spark, [(1, PASSAGE)]))
    assert dict(clean_df["doc_id", "contaminated"].collect()) == {
        2: "contaminated",
        3: "contaminated",
    }
    assert_columns_preserved(clean_df, docs)
    clean_df.explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_empty_tables(spark):
    result_df = find_contamination(
        documents(spark, [(1, PASSAGE)]), make_benchmark_df(spark, [])
    )
    assert_same_rows(result_df["n_words", "n_hit", "item_ids"].collect(), [(10, 0, [])])
    assert find_contamination(
        documents(spark, []), make_benchmark_df(spark, [(1, PASSAGE)])
    ).isEmpty()
