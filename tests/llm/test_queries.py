"""Test corpus queries on the sample tables against SQL, brute-force results and held-out labels."""

import re
import zlib
from hashlib import sha256
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from cohortrisk.llm import queries, sql
from cohortrisk.llm.chunks import tokenizer_path
from tests.comparing import DUCKDB_TYPES, assert_same_rows
from tests.llm import brute_force


def column(data_dir: str, table_name: str, col_name: str) -> dict:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet").sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table[col_name].to_pylist()))


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.url_verdicts, sql.URL_VERDICTS_SQL),
        (queries.nearest_vectors, sql.NEAREST_VECTORS_SQL),
        (queries.near_duplicate_components, sql.NEAR_DUPLICATE_COMPONENTS_SQL),
        (queries.benchmark_overlap, sql.BENCHMARK_OVERLAP_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, medium_dir, query, statement):
    result_df = query(spark, medium_dir)
    with duckdb.connect(
        config={"memory_limit": "4GB", "temp_directory": ""}
    ) as connection:
        for table in ("documents", "benchmark", "pages", "embeddings"):
            connection.read_parquet(f"{medium_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(statement)
        types = [DUCKDB_TYPES[str(dtype)] for dtype in expected.types]
        assert result_df.dtypes == list(zip(expected.columns, types))
        assert_same_rows(result_df.collect(), expected.fetchall())


def test_repeated_passages(spark, small_dir):
    reference = brute_force.remove_repeated_spans(
        list(column(small_dir, "documents", "text").items())
    )
    expected = [
        (
            id,
            size := len(text.encode()),
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for id, text, spans, kept_bytes in reference
    ]
    assert_same_rows(queries.repeated_passages(spark, small_dir).collect(), expected)


def test_token_file_index(spark, small_dir):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.BYTE_TOKENIZER))
    expected = []
    offset = 0
    for id, text in column(small_dir, "documents", "text").items():
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        expected.append((id, offset, len(ids), zlib.crc32(pack_token_ids(ids))))
        offset += len(ids)
    assert_same_rows(queries.token_file_index(spark, small_dir).collect(), expected)


def test_bpe_round_trip(spark, small_dir):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.WORD_TOKENIZER))
    expected = []
    for id, text in column(small_dir, "documents", "text").items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False).encode()
        digests = (
            sha256(value).hexdigest() for value in (pack_token_ids(ids), decoded)
        )
        expected.append((id, len(ids), *digests))
    assert_same_rows(queries.bpe_round_trip(spark, small_dir).collect(), expected)


@pytest.mark.parametrize(
    "query, table, label, guess, fold, accuracy",
    [
        (queries.document_languages, "documents", "lang", "lang_pred", (3, 1), 0.97),
        (queries.toxicity_scores, "labels", "toxic", "predicted", (3, 1), 0.93),
        (queries.quality_scores, "labels", "quality", "predicted", (5, 0), 0.93),
    ],
)
def test_held_out_accuracy(
    spark, medium_dir, query, table, label, guess, fold, accuracy
):
    rows = query(spark, medium_dir).collect()
    true_labels = column(medium_dir, table, label)
    assert sorted(row.doc_id for row in rows) == list(
        column(medium_dir, "documents", "lang")
    )
    for row in rows:
        assert row.held_out == (
            zlib.crc32(str(row.doc_id).encode()) % fold[0] == fold[1]
        )
        assert 0 <= row.score <= 1
    held_out = [row for row in rows if row.held_out and row.doc_id in true_labels]
    assert (
        np.mean([row[guess] == true_labels[row.doc_id] for row in held_out]) >= accuracy
    )


def test_documentation_example_runs(spark, small_dir, tmp_path):
    guide_path = Path(__file__).resolve().parents[2] / "docs" / "corpus.md"
    [example] = re.findall(
        r"```python\n(.*?)```", guide_path.read_text(encoding="utf-8"), re.S
    )
    namespace = {"spark": spark, "data_dir": small_dir, "output_dir": str(tmp_path)}
    exec(example, namespace)
    assert len(namespace["ids"]) == len(namespace["mask"]) == 2048
