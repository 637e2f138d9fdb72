"""Read and write token ids as Arrow files of fixed-length training sequences.

Documents are tokenized in id order, each followed by an end-of-document token, and packed
contiguously into sequences. Each row of a file is one sequence:

- ``ids`` and ``mask`` are fixed-size lists. Only a file's last sequence has padding.
- ``doc_ids`` and ``doc_ends`` list the documents that end in the sequence and their end offsets.

Files are uncompressed and use a fixed batch size, so a sequence can be located by division and
read directly from the memory-mapped file. The ``manifest`` table lists the files in order. It is
written last and never includes files from failed task attempts.
"""

import json
import os
from collections.abc import Iterator
from functools import partial
from itertools import chain, compress, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortrisk.llm import arrays, arrow_files
from cohortrisk.llm.chunks import (
    ENCODED_AT_ONCE,
    ChunkEncoder,
    is_chunking_safe,
    get_worker_encoder,
)
from cohortrisk.llm.frames import split_batches_by_bytes, sanitize_text
from cohortrisk.sources.files import exists, qualify_path
from cohortrisk.sources.tables import from_records

BYTE_LEVEL_SPACE = "Ġ"
MANIFEST_SCHEMA = "file string, n_tokens long, n_sequences long, first_token long, first_sequence long"


class PackingConfig(NamedTuple):
    sequence_length: int = 2048
    sequences_per_batch: int = 256
    pad_id: int = 0


def write_token_files(
    docs: DataFrame,
    directory: str,
    tokenizer_path: str,
    eod_id: int,
    packing: PackingConfig = PackingConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encode documents into a new folder that all executors share, and return its manifest.

    Ids take 16 bits where the vocabulary allows it, else 32. Each shuffle partition makes a file.
    A null or empty text is just the end id, and a long one runs over many sequences. Rows with
    the same id are all written, in an order fixed by their texts, and rows without an id come
    last. No rows give no files. Other columns are ignored.
    """
    spark = docs.sparkSession
    directory = qualify_path(spark, directory)
    if exists(spark, f"{directory}/manifest"):
        raise FileExistsError(f"{directory} holds token files already")
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    max_id = max(*tokenizer.get_vocab().values(), eod_id, packing.pad_id)
    id_dtype = np.uint16 if max_id < 2**16 else np.uint32
    can_chunk = is_chunking_safe(
        partial(_encode, tokenizer), json.loads(tokenizer.to_str())["added_tokens"]
    )
    broadcast_tokenizer = spark.sparkContext.broadcast({"tokenizer": tokenizer})

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = split_batches_by_bytes(batches, ENCODED_AT_ONCE)
        if (first := next(slices, None)) is None:
            return
        partition_id = TaskContext.get().partitionId()
        file_name = arrow_files.unique_file_name(f"tokens-{partition_id:06}")
        # Spark already runs a task on each core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = get_worker_encoder(
            broadcast_tokenizer, partial(_build_chunk_encoder, cut=can_chunk)
        )
        packer = _SequencePacker(packing, id_dtype)
        with arrow_files.create(f"{directory}/{file_name}", packer.schema) as writer:
            for batch in chain([first], slices):
                ids, offsets = encoder(batch["text"])
                ids_with_eod = np.insert(ids, offsets[1:], eod_id)
                packer.add(batch["doc_id"], ids_with_eod, np.diff(offsets) + 1)
                packer.drain(writer)
            packer.drain(writer, wholly=True)
        yield pa.record_batch(
            {"part": [partition_id], "file": [file_name], "n_tokens": [packer.n_tokens]}
        )

    sort_keys = F.asc_nulls_last("doc_id"), "tie"
    parts = sorted(
        docs.select(
            F.col(id_col).cast("long").alias("doc_id"),
            sanitize_text(text_col).alias("text"),
        )
        .withColumn("tie", F.xxhash64("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, "part long, file string, n_tokens long")
        .collect()
    )
    token_counts = [part.n_tokens for part in parts]
    sequence_counts = [-(-count // packing.sequence_length) for count in token_counts]
    start_offsets = (
        arrays.lengths_to_offsets(counts).tolist()
        for counts in (token_counts, sequence_counts)
    )
    entries = zip(
        (part.file for part in parts), token_counts, sequence_counts, *start_offsets
    )
    from_records(spark, entries, MANIFEST_SCHEMA).coalesce(1).write.parquet(
        f"{directory}/manifest"
    )
    return read_manifest(spark, directory)


def read_manifest(spark: SparkSession, directory: str) -> DataFrame:
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{directory}/manifest")


def read_documents(spark: SparkSession, directory: str) -> DataFrame:
    """Read token files into a DataFrame with one row per document.

    Returns ``doc_id``; ``start``, the document's global token offset excluding padding; and
    ``packed_ids``, its token ids and the end-of-document id as little-endian uint32 values.
    """
    directory = qualify_path(spark, directory)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from TokenFile(f"{directory}/{entry['file']}").documents(
                entry["first_token"]
            )

    manifest_df = read_manifest(spark, directory)
    repartitioned_df = manifest_df.repartition(max(1, manifest_df.count()))
    return repartitioned_df.mapInArrow(
        read_partition, "doc_id long, start long, packed_ids binary"
    )


class TokenFile:
    """Random-access reader for the sequences in one file. Does not require a Spark session."""

    def __init__(self, path: str):
        self._reader = arrow_files.open_mapped(path)
        self._per_batch = len(self._reader.get_batch(0))
        last_batch_idx = self._reader.num_record_batches - 1
        self._length = last_batch_idx * self._per_batch + len(
            self._reader.get_batch(last_batch_idx)
        )

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, index: int) -> tuple[pa.Array, pa.BooleanArray]:
        """Return a sequence's ids and mask as views of the memory-mapped file."""
        batch_idx, row_idx = divmod(range(self._length)[index], self._per_batch)
        batch = self._reader.get_batch(batch_idx)
        return batch["ids"][row_idx].values, batch["mask"][row_idx].values

    def documents(self, start: int = 0) -> Iterator[pa.RecordBatch]:
        carryover = np.empty(0, np.uint32)
        for batch in map(
            self._reader.get_batch, range(self._reader.num_record_batches)
        ):
            ends, offsets = arrays.from_list_array(batch["doc_ends"])
            ends = (
                len(carryover)
                + arrays.parent_indices(offsets) * batch["ids"].type.list_size
                + ends
            )
            unpadded = batch["ids"].flatten().filter(batch["mask"].flatten()).to_numpy()
            ids = np.concatenate([carryover, unpadded])
            doc_offsets = np.append(0, ends)
            columns = [
                batch["doc_ids"].flatten(),
                start + doc_offsets[:-1],
                arrays.to_binary_array(ids, doc_offsets),
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "packed_ids"])
            carryover = ids[doc_offsets[-1] :]
            start = start + doc_offsets[-1]


def _encode(tokenizer: Tokenizer, texts: list[str]) -> Iterator[list[int]]:
    return (
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    )


def _build_chunk_encoder(tokenizer: Tokenizer, cut: bool) -> ChunkEncoder:
    """Build an encoder that tokenizes many words as a single string, which halves encoding time.

    The resulting ids are split back into words at tokens with a leading space.
    """
    word_start_ids = {
        token_id
        for token, token_id in tokenizer.get_vocab().items()
        if token[0] == BYTE_LEVEL_SPACE
    }

    def encode_chunks(chunks: list[str]) -> Iterator[list[int]]:
        word_mask = [chunk[:1] == " " and chunk[1:].isalpha() for chunk in chunks]
        [ids] = _encode(tokenizer, ["".join(compress(chunks, word_mask))])
        starts = [i for i, token_id in enumerate(ids) if token_id in word_start_ids]
        if len(starts) != sum(word_mask):
            return _encode(tokenizer, chunks)
        word_ids = (ids[start:end] for start, end in pairwise([*starts, len(ids)]))
        non_word_ids = _encode(
            tokenizer,
            [chunk for chunk, is_word in zip(chunks, word_mask) if not is_word],
        )
        return (next(word_ids if is_word else non_word_ids) for is_word in word_mask)

    preserves_spaces = [
        token_id in word_start_ids for token_id in next(_encode(tokenizer, [" a"]))
    ] == [True]
    return ChunkEncoder(
        encode_chunks if cut and preserves_spaces else partial(_encode, tokenizer), cut
    )


class _SequencePacker:
    """Buffers token ids and writes them as full batches of packed sequences."""

    def __init__(self, packing: PackingConfig, id_dtype: type):
        length = packing.sequence_length
        self.schema = pa.schema(
            {
                "ids": pa.list_(pa.from_numpy_dtype(id_dtype), length),
                "mask": pa.list_(pa.bool_(), length),
                "doc_ids": pa.list_(pa.int64()),
                "doc_ends": pa.list_(pa.int32()),
            }
        )
        self.n_tokens, self._packing = 0, packing
        self._ids = np.empty(0, id_dtype)
        self._ends = np.empty(0, np.int64)
        self._doc_ids = pa.array([], pa.int64())

    def add(self, doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray) -> None:
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self._ends = np.append(self._ends, len(self._ids) + np.cumsum(doc_lengths))
        self._ids = np.append(self._ids, ids.astype(self._ids.dtype))
        self.n_tokens += len(ids)

    def drain(self, writer: pa.RecordBatchFileWriter, wholly: bool = False) -> None:
        tokens_per_batch = (
            self._packing.sequence_length * self._packing.sequences_per_batch
        )
        while len(self._ids) >= (1 if wholly else tokens_per_batch):
            writer.write(self._take(min(tokens_per_batch, len(self._ids))))

    def _take(self, count: int) -> pa.RecordBatch:
        length = self._packing.sequence_length
        ids = np.pad(
            self._ids[:count],
            (0, -count % length),
            constant_values=self._packing.pad_id,
        )
        list_offsets = np.searchsorted(
            self._ends, np.arange(0, len(ids) + 1, length), "right"
        )
        n_docs = list_offsets[-1]
        columns = [
            pa.FixedSizeListArray.from_arrays(ids, length),
            pa.FixedSizeListArray.from_arrays(np.arange(len(ids)) < count, length),
            arrays.to_list_array(self._doc_ids[:n_docs], list_offsets),
            arrays.to_list_array(
                ((self._ends[:n_docs] - 1) % length + 1).astype(np.int32), list_offsets
            ),
        ]
        self._ids, self._ends = self._ids[count:], self._ends[n_docs:] - count
        self._doc_ids = self._doc_ids[n_docs:]
        return pa.record_batch(columns, schema=self.schema)
