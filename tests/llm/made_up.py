"""Helpers for building small test corpora. All texts, addresses and insults are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortrisk.sources.tables import from_records

SYLLABLES = {
    "aa": "th er on an ing ed ou st wh ly".split(),
    "bb": "sch ung ei ü ich keit tz ö ach pf".split(),
    "cc": "é eau oi ç ment aux è ier que elle".split(),
    "dd": "жи ло ка ств ый не по ра ть ще".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "One",
    "12345 !!! ...",
    "a\x00b \x00",
    "ΟΔΟΣ οδος. İstanbul STRASSE straße ǅ ﬁn",
    "e\u0301 \u0301x\u00a0 y\u3000z\u2028 \x85 \x1c",
    "漢字かな交じり文 🙂🙂 🇩🇪",
    "it's <|endoftext|> they'LL<|startoftext|>x <|ENDOFTEXT|> </w> a</w>",
    "  two  spaces,and.dots..\n\n\nlines\r\n\r\n end ",
    "ab" * 3_000,
]


def random_words(rng: random.Random, count: int, language: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def random_text(rng: random.Random, count: int, language: str = "aa") -> str:
    return " ".join(random_words(rng, count, language))


def documents(spark: SparkSession, rows, num_partitions: int = 3) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows."""
    return from_records(spark, rows, "doc_id long, text string").repartition(
        num_partitions
    )


def with_conflicting_columns(df: DataFrame, *output_cols: str) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns and ``output_cols``."""
    names = "computed lookup row_key found leads digest set_size class_id other_1 address key to"
    return df.withColumns(
        {name: F.lit(name) for name in [*names.split(), "a.b c", *output_cols]}
    )


def assert_columns_preserved(
    result_df: DataFrame, source_df: DataFrame, *output_cols: str
) -> None:
    """Assert that each source and output column appears once and extra columns are unchanged."""
    assert sorted(result_df.columns) == sorted({*source_df.columns, *output_cols})
    extra_cols = with_conflicting_columns(source_df.select()).columns
    assert all(row[name] == name for row in result_df.collect() for name in extra_cols)
