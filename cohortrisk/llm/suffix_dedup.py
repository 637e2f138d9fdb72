"""Exact substring deduplication against earlier documents, using suffix arrays.

The index is sharded by content, so equal strings are co-located and no cross-shard comparison is
needed:

1. Each window of ``min_bytes`` has an anchor (minimizer): the minimum hash of its shorter
   substrings. Equal windows have equal anchors. A fragment is a run of windows with one anchor.
2. Anchors are counted over the corpus. A fragment whose anchor is unique to one document can't match.
3. The remaining fragments are shuffled to their anchor's shard and batched in document id order.
   Each batch's suffix array is merge-scanned against the existing levels, then added to the index.
4. Matches are routed back to their documents as spans.

Hashes only select the shard; matching always compares bytes. To mitigate skew, duplicate fragments
within a block are resolved before the shuffle, and the windows of a hot anchor are distributed
individually across all shards.

Fragments dominate disk usage because each shuffle hop writes them again. Anchors are therefore
processed in as many waves as there are hops, and each wave frees its disk before the next begins.
"""

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortrisk.llm import arrays
from cohortrisk.llm.blocks import (
    KEY_COUNTS,
    SHUFFLE_SCHEMA,
    BlockStore,
    PartitionConfig,
    ShuffleRouter,
    deserialize_tables,
)
from cohortrisk.llm.frames import checkpointed, with_canonical_names
from cohortrisk.llm.suffix_index import SuffixLevels

HASHED_AT_ONCE = 1 << 15
LONGEST_RUN = 1 << 12
SUFFIXES_PER_BATCH = 1 << 17

FRAGMENTS = pa.schema(
    dict.fromkeys(["to", "block", "row", "start", "windows"], pa.int32())
    | {"doc_id": pa.int64(), "text": pa.binary()}
)
SPANS = pa.schema(
    {"to": pa.int32(), "row": pa.int32(), "start": pa.int32(), "end": pa.int32()}
)
RESULTS = "spans array<struct<start: long, end: long>>, kept binary"


def find_repeats(
    docs: DataFrame,
    min_bytes: int = 50,
    *,
    whole_characters: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
    layout: PartitionConfig = PartitionConfig(),
    crowded_above: int = 8192,
) -> DataFrame:
    """Find substrings of at least ``min_bytes`` that also occur in a document with a smaller id.

    Adds ``spans``, the maximal duplicate ranges as half-open byte offsets into the UTF-8 text, and
    ``kept``, the remaining bytes. With ``whole_characters``, partially covered characters are
    retained. Anchors with more than ``crowded_above`` fragments are split across shards.

    Null, empty and short texts have no spans, and ``kept`` is empty for null text. Texts are never
    truncated. Rows with the same id never match each other, and rows with a null id are excluded
    from matching. Empty input gives empty output. Existing result columns are replaced.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    result_schema = StructType.fromDDL(RESULTS)
    docs = docs.drop(*result_schema.names)
    canonical_df = with_canonical_names(docs, id_col, text_col)
    blocks = BlockStore(canonical_df, layout)
    router = blocks.router
    anchor_counts = blocks.count_keys(
        lambda rows: _extract_fragments(rows, min_bytes).anchors
    )

    def index_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, spans in _match_in_shard(batches, min_bytes):
            yield from router.send(spans, shard).to_batches()

    def find_wave_spans(wave: int) -> DataFrame:
        route = partial(_route_fragments, router, min_bytes, crowded_above, wave)
        fragments_df = blocks.receive(anchor_counts, KEY_COUNTS, route, SHUFFLE_SCHEMA)
        return checkpointed(
            router.deliver(fragments_df).applyInArrow(index_shard, SHUFFLE_SCHEMA)
        )

    spans_df = reduce(DataFrame.union, map(find_wave_spans, range(router.hops)))
    schema = StructType([*canonical_df.schema, *result_schema])
    result_df = blocks.receive(spans_df, SPANS, partial(_cut, whole_characters), schema)
    return result_df.toDF(*docs.columns, *result_schema.names)


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 50,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from each text, preserving the input columns.

    Characters are never split. Fully duplicated documents are dropped; null or empty texts are kept.
    """
    canonical_df = with_canonical_names(docs, id_col, text_col)
    return (
        find_repeats(canonical_df, min_bytes, whole_characters=True)
        .where((F.size("spans") == 0) | (F.length("kept") > 0))
        .withColumn(
            "text", F.when(F.col("text").isNotNull(), F.col("kept").cast("string"))
        )
        .select(canonical_df.columns)
        .toDF(*docs.columns)
    )


class _Fragments(NamedTuple):
    """Runs of windows sharing an anchor, with their row indices, in-row offsets and window counts."""

    anchors: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    windows: np.ndarray

    def where(self, mask: np.ndarray) -> "_Fragments":
        return _Fragments(*(column[mask] for column in self))

    def counts_in_own_row(self) -> np.ndarray:
        """For each fragment, count the fragments with the same row and anchor."""
        keys = pa.array(self.anchors + self.rows.astype(np.uint64))
        group_ids = keys.dictionary_encode().indices.to_numpy()
        return np.bincount(group_ids)[group_ids]

    def single_windows(self) -> "_Fragments":
        anchors, rows = (
            np.repeat(column, self.windows) for column in (self.anchors, self.rows)
        )
        starts = arrays.concat_ranges(self.starts, self.windows)
        return _Fragments(anchors, rows, starts, np.ones_like(starts))


def _window_minimizers(data: np.ndarray, width: int) -> np.ndarray:
    """Return each window's minimum hash over substrings of 2/5 its width (at least 8 bytes)."""
    length = max(8, width * 2 // 5)
    words64 = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)).copy()
    hashes = np.zeros(len(data) - length + 1, np.uint64)
    for shift in (*range(0, length - 8, 8), length - 8):
        hashes += words64[shift : shift + len(hashes)]
        hashes *= arrays.GOLDEN_GAMMA
    covered, hashes_per_window = 1, width - length + 1
    while covered < hashes_per_window:
        step = min(covered, hashes_per_window - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered += step
    return hashes


def _extract_fragments(rows: pa.Table, width: int) -> _Fragments:
    """Group a block's windows into bounded-length fragments, skipping any that span two texts."""
    data, offsets = arrays.text_bytes(rows["text"])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[np.maximum(offsets - width + 1, 0)] = (
        is_boundary[::LONGEST_RUN]
    ) = True
    anchors = [np.empty(0, np.uint64)]
    for start in range(0, len(data) - width + 1, HASHED_AT_ONCE):
        minimizers = _window_minimizers(
            data[start : start + HASHED_AT_ONCE + width - 1], width
        )
        boundary_view = is_boundary[start : start + len(minimizers)]
        boundary_view[1:] |= minimizers[1:] != minimizers[:-1]
        anchors.append(minimizers[boundary_view])
    anchors = np.concatenate(anchors)
    boundaries = np.flatnonzero(is_boundary)[: len(anchors) + 1]
    starts = boundaries[:-1]
    row_idx = np.searchsorted(offsets, starts, "right") - 1
    valid = (starts + width <= offsets[row_idx + 1]) & rows[
        "doc_id"
    ].is_valid().to_numpy()[row_idx]
    starts = starts - offsets[row_idx]
    return _Fragments(
        arrays.mix64(anchors[valid]),
        row_idx[valid],
        starts[valid],
        np.diff(boundaries)[valid],
    )


def _route_fragments(
    router: ShuffleRouter,
    width: int,
    crowded_above: int,
    wave: int,
    block: int,
    rows: pa.Table,
    counts: pa.Table,
) -> pa.Table:
    """Build shuffle payloads of a block's fragments in ``wave`` that may occur in another document."""
    data, offsets = arrays.text_bytes(rows["text"])
    raw_bytes = data.tobytes()
    doc_ids = rows["doc_id"].cast(pa.int64())

    def to_table(subset: _Fragments) -> pa.Table:
        starts = offsets[subset.rows] + subset.starts
        bounds = zip(starts.tolist(), (starts + subset.windows + width - 1).tolist())
        texts = [raw_bytes[start:end] for start, end in bounds]
        location_columns = [
            np.full(len(texts), block),
            subset.rows,
            subset.starts,
            subset.windows,
        ]
        columns = [
            router.place_of(subset.anchors),
            *location_columns,
            doc_ids.take(subset.rows),
            texts,
        ]
        return pa.table(columns, schema=FRAGMENTS)

    fragments = _extract_fragments(rows, width)
    fragments = fragments.where(fragments.anchors % router.hops == wave)
    totals = router.totals(fragments.anchors, counts)
    is_shared = totals > fragments.counts_in_own_row()
    is_hot = totals > crowded_above
    regular, regular_duplicates = _split_duplicates(
        to_table(fragments.where(is_shared & ~is_hot))
    )

    hot = fragments.where(is_shared & is_hot)
    hot_table = to_table(hot)
    is_duplicate = _duplicate_mask(hot_table)
    windows, window_duplicates = _split_duplicates(
        to_table(hot.where(~is_duplicate).single_windows())
    )
    windows = windows.set_column(
        0, "to", [router.place_of(arrays.hash_strings(windows["text"]))]
    )

    # Known duplicates skip the index. Route them, without text, via the shard with this block's id.
    resolved = pa.concat_tables(
        [regular_duplicates, hot_table.filter(is_duplicate), window_duplicates]
    )
    resolved = resolved.set_column(0, "to", resolved["block"]).drop_columns("text")
    return router.send(
        pa.concat_tables([regular, windows, resolved], promote_options="default"), block
    )


def _duplicate_mask(fragments: pa.Table) -> np.ndarray:
    """Flag fragments whose text also appears in this table under a smaller document id."""
    group_ids = (
        fragments["text"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    doc_ids = fragments["doc_id"].to_numpy()
    min_doc_ids = np.full(len(doc_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, group_ids, doc_ids)
    return doc_ids > min_doc_ids[group_ids]


def _split_duplicates(fragments: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Split fragments into non-duplicates and duplicates."""
    is_duplicate = _duplicate_mask(fragments)
    return fragments.filter(~is_duplicate), fragments.filter(is_duplicate)


def _window_spans(
    fragments: pa.Table, offset: np.ndarray | int, n_windows: np.ndarray, width: int
):
    """Return the byte span of ``n_windows`` windows in each fragment, starting at ``offset``."""
    start = fragments["start"].to_numpy() + offset
    columns = [
        fragments["block"],
        fragments["row"],
        start,
        start + n_windows + width - 1,
    ]
    return pa.table(columns, schema=SPANS)


def _match_in_shard(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[int, pa.Table]]:
    """Yield the duplicate spans found in one shard.

    A hot anchor's window may arrive from every block, so single-window fragments are deduplicated
    as they stream in. All other fragments are bounded in number and are buffered in memory.
    """
    buffered, singles = [], FRAGMENTS.empty_table()
    for batch in batches:
        shard = batch["address"][0].as_py()
        received = deserialize_tables(batch["parcel"])
        resolved = received.filter(received["text"].is_null())
        pending = received.drop_null()
        is_single = pending["windows"].to_numpy() == 1
        buffered.append(pending.filter(~is_single))
        singles, duplicates = _split_duplicates(
            pa.concat_tables([singles, pending.filter(is_single)])
        )
        resolved = pa.concat_tables([resolved, duplicates])
        yield shard, _window_spans(resolved, 0, resolved["windows"].to_numpy(), width)
    if len(fragments := pa.concat_tables([singles, *buffered])):
        yield shard, _match_suffixes(fragments.sort_by("doc_id"), width)


def _match_suffixes(fragments: pa.Table, width: int) -> pa.Table:
    """Find duplicate spans with a suffix index. Fragments must be sorted by document id."""
    data, offsets = arrays.text_bytes(fragments["text"])
    doc_ids = fragments["doc_id"].to_numpy()
    n_windows = fragments["windows"].to_numpy()
    document_starts = offsets[np.searchsorted(doc_ids, doc_ids)]
    index, duplicates = SuffixLevels(data, width), []
    for batch in arrays.bounded_slices(n_windows, SUFFIXES_PER_BATCH):
        positions = arrays.concat_ranges(offsets[batch], n_windows[batch])
        is_duplicate = index.add(positions) < np.repeat(
            document_starts[batch], n_windows[batch]
        )
        duplicates.append(positions[is_duplicate])
    positions = np.concatenate(duplicates)
    runs = arrays.run_offsets(positions - np.arange(len(positions)))
    starts = positions[runs[:-1]]
    fragment_idx = np.searchsorted(offsets, starts, "right") - 1
    return _window_spans(
        fragments.take(fragment_idx),
        starts - offsets[fragment_idx],
        np.diff(runs),
        width,
    )


def _cut(
    whole_characters: bool, _block: int, rows: pa.Table, spans: pa.Table
) -> pa.Table:
    """Append each row's merged spans and the bytes outside them to a block's rows."""
    data, offsets = arrays.text_bytes(rows["text"])
    # Leave a one-byte gap between rows so that spans never merge across row boundaries.
    padded_offsets = offsets + np.arange(len(offsets))
    base = padded_offsets[spans["row"].to_numpy()]
    starts, ends = (np.sort(base + spans[name].to_numpy()) for name in ("start", "end"))
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    starts = np.append(starts[:1], starts[gaps + 1])
    ends = np.append(ends[gaps], ends[-1:])
    row_idx = np.searchsorted(padded_offsets, starts, "right") - 1
    starts, ends = starts - row_idx, ends - row_idx
    if whole_characters:
        is_continuation = np.append((data & 0xC0) == 0x80, False)
        for _ in range(3):
            starts = starts + is_continuation[starts]
            ends = ends - is_continuation[ends]
    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    span_offsets = np.searchsorted(row_idx, np.arange(len(offsets)))
    kept_bytes = arrays.to_binary_array(
        data[keep_mask],
        offsets - arrays.lengths_to_offsets(ends - starts)[span_offsets],
    )
    relative_bounds = [starts - offsets[row_idx], ends - offsets[row_idx]]
    merged_spans = arrays.to_list_array(
        pa.StructArray.from_arrays(relative_bounds, ["start", "end"]), span_offsets
    )
    return rows.append_column("spans", merged_spans).append_column("kept", kept_bytes)
