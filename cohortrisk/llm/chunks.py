"""Cached tokenization that encodes each distinct word once rather than on every occurrence.

Common tokenizers never merge a visible character with the following whitespace, or a letter with a
comma or period. Texts are split into chunks at those boundaries and each chunk's ids are cached.
"""

import os
from array import array
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

from cohortrisk.llm import arrays

ENCODED_AT_ONCE = 2_500_000
REMEMBERED_BYTES = 48 << 20
MOST_PIECES = 256
CHUNKS_PER_CALL = 512

KNOWN = pa.schema({"chunk": pa.large_string(), "ids": pa.large_binary()})

Encode = Callable[[list[str]], Iterable[Sequence[int]]]

# Covers every type of chunk boundary, in contexts that tokenizers are known to special-case.
TRIAL_TEXT = "It's a trial, e.g. of café  menus.\n\nPrice:\t1,200.50!\r\n  end...  "


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def split_chunks(texts: pa.Array, cut: bool = True) -> arrays.TokenizedBatch:
    data, offsets = arrays.text_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    if cut:
        prev_byte, next_byte = data[:-1], data[1:]
        is_visible = (prev_byte > ord(" ")) & (prev_byte <= ord("~"))
        # Two-byte UTF-8 characters at or above U+00C0 are never whitespace.
        is_visible[1:] |= (prev_byte[:-1] >= 0xC3) & (prev_byte[:-1] <= 0xDF)
        is_boundary[1:-1] = is_visible & (
            (next_byte == ord(" ")) | (next_byte == ord("\n"))
        )
        is_letter = (prev_byte >= ord("a")) & (prev_byte <= ord("z"))
        is_boundary[1:-1] |= is_letter & (
            (next_byte == ord(",")) | (next_byte == ord("."))
        )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = arrays.to_string_array(data, boundaries).dictionary_encode()
    return arrays.TokenizedBatch(
        encoded.dictionary, encoded.indices.to_numpy(), boundaries.searchsorted(offsets)
    )


def is_chunking_safe(encode: Encode, added_tokens: list[dict]) -> bool:
    """Return whether chunked and unchunked encoding produce the same ids for a sample text."""
    if any(
        token[flag]
        for token in added_tokens
        for flag in ("lstrip", "rstrip", "single_word")
    ):
        return False
    text = TRIAL_TEXT + " ".join(token["content"] for token in added_tokens)
    [expected_ids] = encode([text])
    return ChunkEncoder(encode, True)(pa.array([text]))[0].tolist() == list(
        expected_ids
    )


class ChunkEncoder:
    """Encodes batches of texts, keeping each chunk's token ids in a size-bounded cache."""

    def __init__(self, encode: Encode, cut: bool):
        self._encode, self._cut = encode, cut
        self._known = KNOWN.empty_table()

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat uint32 array of token ids and each text's offsets into it."""
        cache = (
            self._known
            if self._known.nbytes <= REMEMBERED_BYTES
            else KNOWN.empty_table()
        )
        unique_chunks, chunk_indices, offsets = split_chunks(texts, self._cut)
        # Build the hash table on the batch and probe with the larger cache to keep it small.
        batch_indices = pc.index_in(cache["chunk"], unique_chunks)
        hits = batch_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(unique_chunks)), hits)
        new_entries = self._learn(unique_chunks.take(misses))
        self._known = pa.concat_tables([cache, new_entries])
        if self._known["chunk"].num_chunks > MOST_PIECES:
            self._known = self._known.combine_chunks()
        cached_ids = cache["ids"].filter(batch_indices.is_valid())
        ids = pa.concat_arrays(cached_ids.chunks + new_entries["ids"].chunks)
        entry_indices = np.empty(len(unique_chunks), np.int32)
        entry_indices[np.append(hits, misses)] = np.arange(len(unique_chunks))
        data, byte_offsets = arrays.text_bytes(ids.take(entry_indices[chunk_indices]))
        return data.view(np.uint32), byte_offsets[offsets] // 4

    def _learn(self, chunks: pa.Array) -> pa.Table:
        packed_ids = [
            array("I", ids).tobytes()
            for start in range(0, len(chunks), CHUNKS_PER_CALL)
            for ids in self._encode(chunks[start : start + CHUNKS_PER_CALL].to_pylist())
        ]
        return pa.table([chunks, packed_ids], schema=KNOWN)


def get_worker_encoder(
    shared: Broadcast, factory: Callable[[object], ChunkEncoder]
) -> ChunkEncoder:
    """Get or create this Python worker's encoder for a broadcast ``{"tokenizer": ...}``.

    A worker reuses its copy of a broadcast value across tasks, so the encoder is cached there.
    """
    if "encoder" not in shared.value:
        shared.value["encoder"] = factory(shared.value["tokenizer"])
    return shared.value["encoder"]
