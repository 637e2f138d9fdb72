"""Split a corpus into blocks of a few megabytes and compute corpus-wide key counts.

Deduplication derives a key from every few bytes of text. Stored as individual rows, those keys
would be many times larger than the corpus, so they are shuffled as compressed Arrow batches, one
per sender and destination. Blocks are split by size alone, so no id, source or duplicate group
can cause skew, and each block pre-aggregates its keys before the shuffle.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortrisk.llm.arrays import (
    bounded_slices,
    byte_lengths,
    lengths_to_offsets,
    run_offsets,
)
from cohortrisk.llm.frames import checkpointed
from cohortrisk.sources.tables import from_records

SHUFFLE_SCHEMA = "address long, parcel binary"
COMPRESSION_LEVEL = 2

KEY_COUNTS = pa.schema(
    {"to": pa.int32(), "sender": pa.int32(), "key": pa.uint32(), "count": pa.uint32()}
)


class PartitionConfig(NamedTuple):
    """Partitioning settings. They bound per-task memory and never affect results."""

    block_bytes: int = 4 << 20
    fan_out: int = 1024


def serialize_table(rows: pa.Table | pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as writer:
        writer.write(rows)
    return zstandard.compress(sink.getvalue(), COMPRESSION_LEVEL)


def deserialize_tables(payloads: pa.Array | pa.ChunkedArray) -> pa.Table:
    streams = (
        pa.ipc.open_stream(zstandard.decompress(payload.as_buffer()))
        for payload in payloads
    )
    return pa.concat_tables(stream.read_all() for stream in streams).combine_chunks()


class ShuffleRouter(NamedTuple):
    """Routes serialized rows to one of ``places`` blocks or shards, based on the ``to`` column.

    With more destinations than ``fan_out``, payloads would shrink to a single row each. They are
    then regrouped in stages, as in a tree aggregation, to keep their size independent of the corpus.
    """

    places: int
    fan_out: int

    @property
    def hops(self) -> int:
        """Number of shuffles needed to route a row to its destination."""
        return max(1, math.ceil(math.log(self.places, self.fan_out)))

    def spans(self) -> list[int]:
        """Return the number of adjacent destinations that share a payload in each shuffle."""
        radix = math.ceil(self.places ** (1 / self.hops))
        return [radix**hop for hop in reversed(range(self.hops))]

    def place_of(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * np.uint64(self.places) >> 32).astype(np.int32)

    def send(self, rows: pa.Table, sender: int, hop: int = 0) -> pa.Table:
        span = self.spans()[hop]
        addresses = rows["to"].to_numpy() // span * span + sender % span
        order = np.argsort(addresses, kind="stable")
        rows, addresses = rows.take(order).combine_chunks(), addresses[order]
        offsets = run_offsets(addresses)
        payloads = [
            serialize_table(rows[start:end]) for start, end in zip(offsets, offsets[1:])
        ]
        columns = [
            addresses[offsets[:-1]].astype(np.int64),
            pa.array(payloads, pa.binary()),
        ]
        return pa.table(columns, ["address", "parcel"])

    def deliver(self, payloads: DataFrame, hop: int = 1) -> GroupedData:
        """Shuffle the payloads from ``send`` and group them by final destination."""
        if hop == self.hops:
            return payloads.groupBy("address")

        def regroup(group):
            return self.send(
                deserialize_tables(group["parcel"]), group["address"][0].as_py(), hop
            )

        return self.deliver(
            payloads.groupBy("address").applyInArrow(regroup, SHUFFLE_SCHEMA), hop + 1
        )

    def counted_as(self, hashes: np.ndarray) -> np.ndarray:
        """Return each hash's counter key: its shard id followed by its low 32 bits."""
        return self.place_of(hashes).astype(np.int64) << 32 | hashes.astype(np.uint32)

    def totals(self, hashes: np.ndarray, counts: pa.Table) -> np.ndarray:
        """Look up a block's hashes in its part of the ``BlockStore.count_keys`` output.

        Equal hashes get the same total in every block. Totals never undercount, and overcount only
        for the few hashes in ten thousand whose counter keys collide.
        """
        counter_keys = (
            counts["sender"].to_numpy().astype(np.int64) << 32
            | counts["key"].to_numpy()
        )
        indices = pc.index_in(self.counted_as(hashes), pa.array(counter_keys))
        return counts["count"].take(indices).fill_null(1).to_numpy()


class BlockStore:
    """Stores rows with a ``text`` column as numbered blocks, checkpointed to shared storage.

    A block id and an offset within that block identify a row even after an executor is lost.
    """

    def __init__(self, rows: DataFrame, layout: PartitionConfig):
        def serialize_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partition_id = TaskContext.get().partitionId()
            for index, block in enumerate(
                _rebatch_into_blocks(batches, layout.block_bytes)
            ):
                yield pa.record_batch(
                    {
                        "part": [partition_id],
                        "serial": [index],
                        "parcel": [serialize_table(block)],
                    }
                )

        blocks_df = checkpointed(
            rows.mapInArrow(serialize_blocks, "part long, serial long, parcel binary")
        )
        block_counts = sorted(blocks_df.groupBy("part").count().collect())
        offsets = lengths_to_offsets([count for _, count in block_counts]).tolist()
        offsets_df = from_records(
            rows.sparkSession,
            zip((part for part, _ in block_counts), offsets),
            "part long, first long",
        )
        self.router = ShuffleRouter(max(1, offsets[-1]), layout.fan_out)
        # Safe to broadcast: the offsets table has one row per input partition.
        self._blocks = blocks_df.join(F.broadcast(offsets_df), "part").select(
            (F.col("first") + F.col("serial")).alias("address"), "parcel"
        )

    def count_keys(self, hash_fn: Callable[[pa.Table], np.ndarray]) -> DataFrame:
        """Count 64-bit hashes across all blocks.

        Returns ``KEY_COUNTS`` payloads with the corpus-wide totals of each block's repeated hashes.
        The result is checkpointed to free the disk space used by the much larger all-key shuffles.
        """
        router = self.router

        def send_counts(destinations, sender, keys, counts):
            columns = [
                destinations,
                np.full(len(destinations), sender),
                keys,
                np.minimum(counts, 2**32 - 1),
            ]
            return router.send(pa.table(columns, schema=KEY_COUNTS), sender)

        def count_block_keys(group_key, block):
            keys = np.sort(
                router.counted_as(hash_fn(deserialize_tables(block["parcel"])))
            )
            offsets = run_offsets(keys)
            keys = keys[offsets[:-1]]
            return send_counts(
                keys >> 32,
                group_key[0].as_py(),
                keys.astype(np.uint32),
                np.diff(offsets),
            )

        def sum_shard_counts(group_key, payloads):
            _, senders, keys, counts = (
                c.to_numpy() for c in deserialize_tables(payloads["parcel"]).columns
            )
            key_indices = pa.array(keys).dictionary_encode().indices.to_numpy()
            totals = np.bincount(key_indices, counts).astype(np.int64)[key_indices]
            is_repeated = totals > 1
            return send_counts(
                senders[is_repeated],
                group_key[0].as_py(),
                keys[is_repeated],
                totals[is_repeated],
            )

        partial_counts = self._blocks.groupBy("address").applyInArrow(
            count_block_keys, SHUFFLE_SCHEMA
        )
        return checkpointed(
            router.deliver(partial_counts).applyInArrow(
                sum_shard_counts, SHUFFLE_SCHEMA
            )
        )

    def receive(
        self,
        payloads: DataFrame,
        payload_schema: pa.Schema,
        func: Callable[[int, pa.Table, pa.Table], pa.Table],
        schema: str | StructType,
    ) -> DataFrame:
        """Call ``func`` with each block's id, its rows, and the rows routed to it."""

        def process_block(group_key, block, incoming):
            received = (
                deserialize_tables(incoming["parcel"])
                if len(incoming)
                else payload_schema.empty_table()
            )
            return func(
                group_key[0].as_py(), deserialize_tables(block["parcel"]), received
            )

        cogrouped = self._blocks.groupBy("address").cogroup(
            self.router.deliver(payloads)
        )
        return cogrouped.applyInArrow(process_block, schema)


def _rebatch_into_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.Table]:
    """Rebatch a task's rows so only the last block is partial, regardless of input batch size."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_tables([*pending, pa.table(batch)])
        sizes = byte_lengths(rows["text"])
        sizes += (rows.nbytes - sizes.sum()) // len(rows)
        *full_slices, last_slice = bounded_slices(sizes, block_bytes)
        yield from (rows[row_slice] for row_slice in full_slices)
        pending = [rows[last_slice]]
    yield from pending
