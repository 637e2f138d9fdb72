"""Tests for BPE and token files, compared with the tokenizers library on unchunked texts."""

import json
import random
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cohortrisk.llm import bpe, chunks
from cohortrisk.llm.chunks import tokenizer_path
from cohortrisk.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from cohortrisk.llm.token_files import (
    PackingConfig,
    TokenFile,
    read_documents,
    write_token_files,
)
from cohortrisk.runtime import settings as session_settings
from cohortrisk.sources.tables import from_records
from tests.comparing import assert_same_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    random_text,
    with_conflicting_columns,
)

PARAMETRIZE_TOKENIZERS = pytest.mark.parametrize(
    "name", [WORD_TOKENIZER, BYTE_TOKENIZER]
)
TEXT_FRAGMENTS = [
    *"aaabest'  \n\n,.!=-01ÉéΣ\u00a0\u0301漢",
    "'ll",
    "<|endoftext|>",
    "the",
    "ing",
    "</w>",
]
TEXT_STRATEGY = st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=60).map(
    "".join
)


@cache
def tools(name: str):
    codec = bpe.load_codec(tokenizer_path(name))
    return Tokenizer.from_file(tokenizer_path(name)), codec, codec.batch_encoder()


def encode_with_reference(reference: Tokenizer, text: str | None) -> list[int]:
    return reference.encode(text or "", add_special_tokens=False).ids


def write_modified_tokenizer(tmp_path: Path, section: str, **overrides) -> str:
    spec = json.loads(Path(tokenizer_path(BYTE_TOKENIZER)).read_text(encoding="utf-8"))
    spec[section] |= overrides
    (tmp_path / "tokenizer.json").write_text(json.dumps(spec))
    return str(tmp_path / "tokenizer.json")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(9)
    texts = [
        random_text(rng, rng.randrange(90), rng.choice(["aa", "bb", "dd"]))
        for _ in range(60)
    ]
    texts += [*EDGE_CASE_TEXTS, random_text(rng, 20_000)]
    return list(zip(rng.sample(range(-99, 99), len(texts)), texts))


@PARAMETRIZE_TOKENIZERS
@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(TEXT_STRATEGY, max_size=5))
def test_encode_and_decode_match_reference(name, texts):
    reference, codec, encoder = tools(name)
    ids, offsets = encoder(pa.array(texts, pa.string()))
    expected = [encode_with_reference(reference, text) for text in texts]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected
    assert codec.decode(ids, offsets).to_pylist() == reference.decode_batch(
        expected, False
    )


@PARAMETRIZE_TOKENIZERS
def test_full_vocabulary_and_repeated_symbols_match_reference(name, monkeypatch):
    monkeypatch.setattr(chunks, "REMEMBERED_BYTES", 0)
    reference, codec, _ = tools(name)
    decoded_tokens = reference.decode_batch(
        [[id] for id in range(reference.get_vocab_size())]
    )
    repeated_symbols = [symbol * count for symbol in "a.-=!é" for count in range(70)]
    encoder = codec.batch_encoder()
    for text in (
        " ".join(decoded_tokens).replace("</w>", ""),
        " ".join(repeated_symbols),
    ):
        assert codec.cut and encoder(pa.array([text]))[
            0
        ].tolist() == encode_with_reference(reference, text)


def test_encodes_and_decodes_dataframes(spark, rows):
    path = tokenizer_path(WORD_TOKENIZER)
    reference = tools(WORD_TOKENIZER)[0]
    rows = [*rows, rows[0], (None, "no id")]
    docs_df = with_conflicting_columns(documents(spark, rows), "ids")
    result_df = bpe.decode(bpe.encode(docs_df, path), path).cache()
    ids = [encode_with_reference(reference, text) for _, text in rows]
    expected = zip((id for id, _ in rows), ids, reference.decode_batch(ids, False))
    assert_same_rows(result_df["doc_id", "ids", "decoded"].collect(), expected)
    assert_columns_preserved(result_df, docs_df, "decoded")
    edge_case_df = from_records(
        spark, [(None,), ([],), ([-1, 320, None, 99_999],)], "ids array<int>"
    )
    assert [row.decoded for row in bpe.decode(edge_case_df, path).collect()] == [
        "",
        "",
        "a</w>",
    ]
    assert bpe.round_trip(documents(spark, []), path).collect() == []


def test_rejects_unsupported_tokenizer(tmp_path):
    with pytest.raises(ValueError, match="dropout"):
        bpe.load_codec(write_modified_tokenizer(tmp_path, "model", dropout=0.1))


@pytest.mark.parametrize("prefix_space, end_id", [(False, 2), (True, 70_000)])
def test_token_files_round_trip_in_id_order(
    spark, rows, tmp_path, prefix_space, end_id
):
    path = write_modified_tokenizer(
        tmp_path, "pre_tokenizer", add_prefix_space=prefix_space
    )
    reference = Tokenizer.from_file(path)
    output_dir = str(tmp_path / "token files")
    sorted_rows = [*sorted([*rows, rows[0]]), (None, "no id")]
    docs_df = with_conflicting_columns(documents(spark, sorted_rows), "tie")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        manifest_df = write_token_files(
            docs_df, output_dir, path, end_id, PackingConfig(16, 5)
        )
    ids = [[*encode_with_reference(reference, text), end_id] for _, text in sorted_rows]
    offsets = np.cumsum([0, *map(len, ids)]).tolist()
    # Simulate a partial file left by a failed write attempt.
    Path(output_dir, "tokens-000000-lost.arrow").write_bytes(b"ARROW1")
    actual = [
        (*row[:2], np.frombuffer(row.packed_ids, "<u4").tolist())
        for row in read_documents(spark, output_dir).collect()
    ]
    assert_same_rows(actual, zip((id for id, _ in sorted_rows), offsets, ids))

    entries = manifest_df.orderBy("first_sequence").collect()
    token_stream = []
    for entry in entries:
        token_file, baseline_bytes = (
            TokenFile(f"{output_dir}/{entry.file}"),
            pa.total_allocated_bytes(),
        )
        sequences = [token_file[i] for i in range(len(token_file))]
        assert (
            pa.total_allocated_bytes() <= baseline_bytes
            and len(token_file) == entry.n_sequences
        )
        assert {len(array) for sequence in sequences for array in sequence} == {16}
        token_stream += [
            id for tokens, mask in sequences for id in tokens.filter(mask).to_pylist()
        ]
    assert len(entries) > 1 and token_stream == [
        id for doc_tokens in ids for id in doc_tokens
    ]


def test_empty_input_writes_no_token_files_and_overwrite_is_rejected(spark, tmp_path):
    args = documents(spark, []), str(tmp_path), tokenizer_path(BYTE_TOKENIZER), 2
    assert write_token_files(*args).isEmpty()
    assert read_documents(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(*args)
