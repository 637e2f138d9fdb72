"""Test the pipeline end to end with one injected case per stage, and each stage on edge cases."""

import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from cohortrisk.llm.chunks import tokenizer_path
from cohortrisk.llm.queries import WORD_TOKENIZER
from cohortrisk.sources.tables import from_records
from tests.llm.made_up import EDGE_CASE_TEXTS, random_text, with_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LEAKED_TEXT = random_text(random.Random(17), 12)
PARAMETRIZE_STAGES = pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)


def get_doc_language(doc_id: int) -> str:
    return "cc" if doc_id % 2 else "aa"


@pytest.fixture
def data_dir(spark, tmp_path):
    benchmark_df = from_records(spark, [(1, LEAKED_TEXT)], "item_id long, text string")
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_pipeline_applies_every_stage(spark, data_dir):
    rng = random.Random(18)
    texts = {id: random_text(rng, 200, get_doc_language(id)) for id in range(20)}
    unique_text = random_text(rng, 200)
    injected = {
        20: "404 ... 500",
        21: texts[1],
        22: texts[2].replace(" ", " edit ", 1),
        24: f"{unique_text}#{texts[4][:400]}",
        26: f"{random_text(rng, 50)} {LEAKED_TEXT.upper()}",
    }
    rows = [
        (id, text, get_doc_language(id), None, len(text))
        for id, text in (texts | injected).items()
    ]
    from_records(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
    expected = [
        (id, len(t), tokenizer.encode(t).ids)
        for id, t in (texts | {24: f"{unique_text}#"}).items()
    ]
    result_df = corpus_pipeline.run(spark, data_dir)["doc_id", "n_chars", "ids"]
    assert sorted(map(tuple, result_df.collect())) == expected


@PARAMETRIZE_STAGES
def test_stage_handles_edge_cases_and_conflicting_columns(spark, data_dir, name, stage):
    texts = [*EDGE_CASE_TEXTS, random_text(random.Random(19), 20_000)]
    rows = [(id, text, "aa", "web", 0) for id, text in enumerate(texts)]
    rows += [rows[3], (None, "no id", None, None, None)]
    docs = with_conflicting_columns(
        from_records(spark, rows, DOCUMENTS_SCHEMA), "score", "spans", "hits"
    )
    result_df = stage(spark, docs, data_dir)
    n_dropped = {"language_id": 4, "jaccard_join": 1}.get(name, 0)
    assert [(row.score, row.spans, row.hits) for row in result_df.collect()] == [
        ("score", "spans", "hits")
    ] * (len(rows) - n_dropped)
    assert name == "bpe_encoding" or result_df.dtypes == docs.dtypes


@PARAMETRIZE_STAGES
def test_stage_handles_empty_input(spark, data_dir, name, stage):
    assert (
        stage(spark, from_records(spark, [], DOCUMENTS_SCHEMA), data_dir).collect()
        == []
    )
