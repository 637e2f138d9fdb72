"""Byte-pair encoding (BPE) via dynamic programming over prefixes, and the matching decoder.

A token sequence is the BPE encoding of its text if and only if the same holds for every adjacent
token pair (Berglund and van der Merwe, 2023). So among the tokens ending at a given position in a
word, exactly one is compatible with the last token of the preceding prefix. An Aho-Corasick
automaton finds the candidates, the compatible one is stored, and backtracking recovers the ids.

The tokenizers library only handles normalization and pre-tokenization, per the tokenizer file.
"""

import json
import math
import re
from collections.abc import Iterator
from functools import partial
from pathlib import Path
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.normalizers import Normalizer
from tokenizers.pre_tokenizers import ByteLevel, PreTokenizer

from cohortrisk.llm import arrays
from cohortrisk.llm.chunks import (
    ENCODED_AT_ONCE,
    ChunkEncoder,
    is_chunking_safe,
    get_worker_encoder,
)
from cohortrisk.llm.frames import (
    SLICE_BYTES,
    split_batches_by_bytes,
    sanitize_text,
    with_computed_columns,
)

# Code point offset that distinguishes an end-of-word symbol from a regular one.
WORD_END_SHIFT = 0x1000
PAIR_CACHE_SIZE = 1 << 17


class MergeTable(NamedTuple):
    """Maps each mergeable pair to its rank, and each token to its ``(rank, left, right)`` merge."""

    ranks: dict[tuple[int, int], int]
    origins: dict[int, tuple[int, int, int]]

    def compatible(self, left: int, right: int) -> bool:
        """Return whether BPE encodes the concatenated text of two tokens as those same tokens.

        Their merges are undone in reverse order. The pair is incompatible if, at any step, a merge
        across the token boundary would take priority over the one just undone.
        """
        rank_limit = math.inf
        while self.ranks.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_end = self.origins[left]
            right_rank, right_start, _ = self.origins[right]
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_end
            elif right_rank >= 0:
                # Merges of equal rank are applied left to right.
                rank_limit, right = right_rank + 1, right_start
            else:
                return True
        return False


class PairCache(dict):
    """Caches token pair compatibility, keyed by ``left << 32 | right``."""

    def __init__(self, merges: MergeTable):
        self._merges = merges

    def __missing__(self, pair: int) -> bool:
        if len(self) >= PAIR_CACHE_SIZE:
            self.clear()
        return self.setdefault(pair, self._merges.compatible(*divmod(pair, 1 << 32)))


class Codec(NamedTuple):
    """A byte-level BPE tokenizer whose fields can be broadcast."""

    merges: tuple[dict, dict]
    automaton: ahocorasick.Automaton
    marks_word_ends: bool
    normalizer: Normalizer | None
    pre_tokenizer: PreTokenizer
    added: dict[str, int]
    spellings: pa.Array
    separator: bytes
    cut: bool = False

    def encode_word(self, word: str, compatible: PairCache) -> list[int]:
        if self.marks_word_ends:
            word = _mark_word_end(word)
        # For each prefix: its last token and that token's start offset.
        backpointers: list[tuple[int, int] | None] = [None] * (len(word) + 1)
        for position, (token, length) in self.automaton.iter(word):
            if not backpointers[position + 1]:
                start = position + 1 - length
                if not start or compatible[backpointers[start][0] << 32 | token]:
                    backpointers[position + 1] = token, start
        ids, end = [], len(word)
        while end:
            token, end = backpointers[end]
            ids.append(token)
        return ids[::-1]

    def encode(self, texts: list[str], compatible: PairCache) -> Iterator[list]:
        added_pattern = (
            "|".join(map(re.escape, sorted(self.added, key=len, reverse=True)))
            or "(?!)"
        )
        split_on_added_tokens = re.compile(f"({added_pattern})").split
        for text in texts:
            ids = []
            for part in split_on_added_tokens(text):
                if part in self.added:
                    ids.append(self.added[part])
                    continue
                normalized = (
                    part
                    if self.normalizer is None
                    else self.normalizer.normalize_str(part)
                )
                for word, _ in self.pre_tokenizer.pre_tokenize_str(normalized):
                    ids += self.encode_word(word, compatible)
            yield ids

    def batch_encoder(self) -> ChunkEncoder:
        compatible = PairCache(MergeTable(*self.merges))
        return ChunkEncoder(partial(self.encode, compatible=compatible), self.cut)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        is_valid = (ids >= 0) & (ids < len(self.spellings))
        tokens = self.spellings.take(ids[is_valid].astype(np.int64))
        tokens_per_text = arrays.to_list_array(
            tokens, arrays.lengths_to_offsets(is_valid)[offsets]
        )
        joined = pc.binary_join(tokens_per_text, self.separator)
        return pa.array(
            [raw.decode(errors="replace") for raw in joined.to_pylist()], pa.string()
        )


def load_codec(path: str) -> Codec:
    """Read a ``tokenizer.json``. Its truncation, padding and post-processing are not used."""
    source = Path(path).read_text(encoding="utf-8")
    spec = json.loads(source)
    tokenizer = Tokenizer.from_str(source)
    _validate_tokenizer_spec(spec)
    vocabulary = spec["model"]["vocab"]
    suffix = spec["model"].get("end_of_word_suffix")
    symbols = {symbol: symbol for symbol in ByteLevel.alphabet()}
    if suffix:
        symbols |= {symbol + suffix: _mark_word_end(symbol) for symbol in symbols}
    if not symbols.keys() <= vocabulary.keys():
        raise ValueError("The vocabulary must have a token for every byte")
    patterns = {vocabulary[token]: pattern for token, pattern in symbols.items()}
    merges = MergeTable({}, {token: (-1, token, token) for token in patterns})
    merge_inputs = set()
    for rank, merge in enumerate(spec["model"]["merges"]):
        parts = merge.split(" ") if isinstance(merge, str) else merge
        left, right, token = (vocabulary[text] for text in (*parts, "".join(parts)))
        # Skip unreachable merges, whose parts can never be adjacent.
        if left in patterns and right in patterns and merges.compatible(left, right):
            if token in merge_inputs:
                raise ValueError(
                    "Each merge must come after the merges that make its parts"
                )
            merges.ranks[left, right], merges.origins[token] = rank, (rank, left, right)
            patterns[token] = patterns[left] + patterns[right]
        merge_inputs.update((left, right))

    automaton = ahocorasick.Automaton()
    for token, pattern in patterns.items():
        automaton.add_word(pattern, (token, len(pattern)))
    automaton.make_automaton()
    added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
    preprocessing = tokenizer.normalizer, tokenizer.pre_tokenizer, added_tokens
    codec = Codec(
        tuple(merges),
        automaton,
        bool(suffix),
        *preprocessing,
        *_build_decode_table(spec, added_tokens),
    )
    encode_unchunked = partial(codec.encode, compatible=PairCache(merges))
    return codec._replace(cut=is_chunking_safe(encode_unchunked, spec["added_tokens"]))


def encode(
    docs: DataFrame, tokenizer_path: str, *, text_col: str = "text"
) -> DataFrame:
    """Add an ``ids`` column matching the tokenizers library with ``add_special_tokens=False``.

    Null and empty texts produce no ids, and texts are never truncated. Duplicate rows are each
    encoded, empty input gives empty output, and an existing ``ids`` column is overwritten.
    """
    broadcast_codec = _broadcast_codec(docs, tokenizer_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        encoder = get_worker_encoder(
            broadcast_codec, lambda fields: Codec(*fields).batch_encoder()
        )
        for batch in split_batches_by_bytes(batches, ENCODED_AT_ONCE):
            ids, offsets = encoder(batch["text"])
            yield [arrays.to_list_array(ids.view(np.int32), offsets)]

    return with_computed_columns(
        docs, encode_batches, "ids array<int>", text=sanitize_text(text_col)
    )


def decode(df: DataFrame, tokenizer_path: str, *, ids_col: str = "ids") -> DataFrame:
    """Add a ``decoded`` column matching the tokenizers library, with special tokens preserved.

    Null and unknown ids are skipped, and a null list decodes to an empty string.
    """
    broadcast_codec = _broadcast_codec(df, tokenizer_path)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        codec = Codec(*broadcast_codec.value["tokenizer"])
        for batch in batches:
            counts = pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
            for row_slice in arrays.bounded_slices(counts, SLICE_BYTES):
                yield [codec.decode(*arrays.from_list_array(batch["ids"][row_slice]))]

    return with_computed_columns(
        df, decode_batches, "decoded string", ids=F.col(ids_col)
    )


def round_trip(
    docs: DataFrame, tokenizer_path: str, *, text_col: str = "text"
) -> DataFrame:
    """Run ``encode`` and ``decode`` in one pass to audit a tokenizer's effect on a corpus.

    Adds ``packed_ids`` (the ids as little-endian unsigned 32-bit integers) and ``decoded``.
    """
    broadcast_codec = _broadcast_codec(docs, tokenizer_path)

    def round_trip_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        codec = Codec(*broadcast_codec.value["tokenizer"])
        encoder = get_worker_encoder(broadcast_codec, lambda _: codec.batch_encoder())
        for batch in split_batches_by_bytes(batches, ENCODED_AT_ONCE):
            encoded = encoder(batch["text"])
            yield [arrays.to_binary_array(*encoded), codec.decode(*encoded)]

    schema = "packed_ids binary, decoded string"
    return with_computed_columns(
        docs, round_trip_batches, schema, text=sanitize_text(text_col)
    )


def _broadcast_codec(df: DataFrame, path: str) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(
        {"tokenizer": tuple(load_codec(path))}
    )


def _mark_word_end(word: str) -> str:
    return word[:-1] + chr(ord(word[-1]) + WORD_END_SHIFT)


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    added_tokens = spec["added_tokens"]
    unsupported = {
        "a model other than BPE": model.get("type") != "BPE",
        "pre-splitting not by bytes": '"ByteLevel"'
        not in json.dumps(spec["pre_tokenizer"]),
        "decoding not by bytes": spec["decoder"]
        and spec["decoder"]["type"] != "ByteLevel",
        "normalised added tokens": spec["normalizer"]
        and any(t["normalized"] for t in added_tokens),
    }
    for option in ("dropout", "continuing_subword_prefix", "ignore_merges"):
        unsupported[option] = model.get(option)
    for option in ("lstrip", "rstrip", "single_word"):
        unsupported[f"added tokens with {option}"] = any(
            token[option] for token in added_tokens
        )
    if violations := [name for name, present in unsupported.items() if present]:
        raise ValueError(f"Not supported in a tokenizer: {', '.join(violations)}")


def _build_decode_table(
    spec: dict, added_tokens: dict[str, int]
) -> tuple[pa.Array, bytes]:
    """Return the id-to-bytes lookup table and the separator used to join decoded tokens."""
    # The byte-level alphabet maps printable bytes to themselves and the rest to above U+00FF.
    alphabet = sorted(ByteLevel.alphabet())
    printable = [ord(symbol) for symbol in alphabet if ord(symbol) < 256]
    symbol_to_byte = dict(
        zip(alphabet, printable + sorted(set(range(256)) - set(printable)))
    )
    id_to_token = {
        token_id: token
        for token, token_id in (spec["model"]["vocab"] | added_tokens).items()
    }

    def decode_token(token: str) -> bytes:
        if spec["decoder"] and all(symbol in symbol_to_byte for symbol in token):
            return bytes(symbol_to_byte[symbol] for symbol in token)
        return token.encode()

    token_bytes = [
        decode_token(id_to_token.get(token_id, ""))
        for token_id in range(max(id_to_token) + 1)
    ]
    return pa.array(token_bytes, pa.binary()), b"" if spec["decoder"] else b" "
