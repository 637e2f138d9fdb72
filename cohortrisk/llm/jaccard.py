"""Exact Jaccard self-join on word shingles using prefix filtering (PPJoin+; Xiao et al., 2008).

Shingle frequencies are computed over all distinct texts, and each shingle set is sorted rarest
first. Two sets can only be similar if their prefixes share a shingle, so prefix shingles are the
join key. Candidate pairs that pass the length and positional filters are deduplicated, checked
against the suffix filter and then verified.

Shingles are compared by 56-bit hash. For two 1,000-word texts, the probability that a collision
inflates their overlap by one is about 1 in 10^11.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortrisk.llm import arrays
from cohortrisk.llm.blocks import KEY_COUNTS, BlockStore, PartitionConfig, ShuffleRouter
from cohortrisk.llm.components import connected_components, with_root
from cohortrisk.llm.frames import stored, unique_column_name

WORD_CHARACTER = r"[^\x20\x09-\x0D]"
SUFFIX_PARTS = 16

# A node id identifies a distinct text: block id in the high bits, row index in the low bits.
ROW_BITS = 32
SHINGLE_SETS_SCHEMA = (
    "node long, digest binary, first_id long, size long, tokens array<long>"
)


class JaccardJoin:
    """Match documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle, and texts are never truncated. Null or blank
    texts have no shingles and match nothing. Each row is matched on its own text, even if its id
    is duplicated or null. Empty input produces empty results.
    """

    def __init__(
        self,
        docs: DataFrame,
        threshold: float = 0.75,
        shingle_words: int = 5,
        *,
        id_col: str = "doc_id",
        text_col: str = "text",
        layout: PartitionConfig = PartitionConfig(),
    ):
        if not 0 < threshold <= 1 or shingle_words < 1:
            raise ValueError("threshold must be in (0, 1] and shingle_words positive")
        self._docs = docs
        self._id = F.col(id_col).cast("long")
        self._text = F.col(text_col).cast("string")
        self._threshold = Fraction(threshold).limit_denominator(10_000)
        distinct_texts = (
            docs.where(self._text.rlike(WORD_CHARACTER))
            .groupBy(self._text.alias("text"))
            .agg(F.min(self._id).alias("first_id"))
            .withColumn("digest", _digest(F.col("text")))
        )
        blocks = BlockStore(distinct_texts, layout)
        counts = blocks.count_keys(
            lambda rows: _shingle_sets(rows["text"], shingle_words)[0]
        )
        sort_tokens = partial(
            _sort_tokens_by_frequency, blocks.router, shingle_words, self._threshold
        )
        self._sets = stored(
            blocks.receive(counts, KEY_COUNTS, sort_tokens, SHINGLE_SETS_SCHEMA),
            "shingle-sets",
        )

    def membership(self) -> DataFrame:
        """Add ``n_shingles`` and ``text_id``, the minimum id among documents with the same text."""
        texts = self._sets.select("digest", "size", "first_id")
        return self._per_document(texts, "text_id", self._id)

    def pairs(self) -> DataFrame:
        """Return each similar pair of distinct texts with its text ids, overlap and similarity.

        The pair count is quadratic in cluster size; ``components`` avoids enumerating all pairs.
        """
        edges = self._links()
        for side in "ab":
            column_names = side, f"id_{side}", f"size_{side}"
            edges = edges.join(
                self._sets.select("node", "first_id", "size").toDF(*column_names), side
            )
        union_size = F.col("size_a") + F.col("size_b") - F.col("overlap")
        return edges.select(
            F.least("id_a", "id_b").alias("text_id"),
            F.greatest("id_a", "id_b").alias("other_text_id"),
            "overlap",
            (F.col("overlap") / union_size).alias("similarity"),
        )

    def link_counts(self) -> DataFrame:
        """Add ``n_shingles`` and ``n_links``, the number of other rows each document matches.

        Exact duplicates are counted without pairing. Near-duplicates cost the same as in ``pairs``.
        """
        digest_counts = self._docs.groupBy(_digest(self._text).alias("digest")).count()
        texts = stored(
            self._sets.select("node", "digest", "size").join(digest_counts, "digest"),
            "copies",
        )
        near_duplicate_counts = (
            self._links()
            .selectExpr("stack(2, a, b, b, a) AS (node, partner)")
            .join(texts.selectExpr("node AS partner", "count"), "partner")
            .groupBy("node")
            .agg(F.sum("count").alias("near"))
        )
        n_links = F.col("count") - 1 + F.coalesce("near", F.lit(0))
        match_counts = texts.join(near_duplicate_counts, "node", "left").select(
            "digest", "size", n_links
        )
        return self._per_document(match_counts, "n_links", F.lit(0))

    def components(self) -> DataFrame:
        """Add ``n_shingles`` and ``component_id``, the minimum id in the connected component."""
        component_ids = self._with_leaders().select("digest", "size", "leader.first_id")
        return self._per_document(
            stored(component_ids, "text-components"), "component_id", self._id
        )

    def deduplicated(self) -> DataFrame:
        """Keep the minimum-id row per component, plus one copy of each null- or blank-text row."""
        docs = self._docs
        key_col = unique_column_name(docs, "row_key")
        is_canonical_col = unique_column_name(docs, "leads")
        canonical_keys = (
            self._with_leaders()
            .where(F.col("digest") == F.col("leader.digest"))
            .select(_row_key(F.col("first_id"), F.col("digest")).alias(key_col))
            .withColumn(is_canonical_col, F.lit(True))
        )
        return (
            docs.withColumn(key_col, _row_key(self._id, _digest(self._text)))
            .dropDuplicates([key_col])
            .join(stored(canonical_keys, "leaders"), key_col, "left")
            .where(
                F.col(is_canonical_col)
                | self._text.isNull()
                | ~self._text.rlike(WORD_CHARACTER)
            )
            .drop(key_col, is_canonical_col)
        )

    def _links(self) -> DataFrame:
        """Return each undirected edge of the similarity graph once."""
        postings = self._postings(self._sets)
        candidates = self._candidates(
            postings, postings, F.col("a.node") < F.col("b.node")
        )
        return self._verify(stored(candidates, "candidates"))

    def _per_document(
        self, texts: DataFrame, output_col: str, default: Column
    ) -> DataFrame:
        """Join the set size and result value in ``texts`` back to the documents on digest."""
        temp_cols = [
            unique_column_name(self._docs, name)
            for name in ("digest", "set_size", "found")
        ]
        _, size, value = map(F.col, temp_cols)
        results = {
            "n_shingles": F.coalesce(size, F.lit(0)),
            output_col: F.coalesce(value, default),
        }
        keyed_docs = self._docs.withColumn(temp_cols[0], _digest(self._text))
        return (
            keyed_docs.join(texts.toDF(*temp_cols), temp_cols[0], "left")
            .withColumns(results)
            .drop(*temp_cols)
        )

    def _with_leaders(self) -> DataFrame:
        """Return distinct texts with ``leader``, their component's canonical id and digest.

        A large near-duplicate cluster produces posting lists with too many pairs to enumerate. Each
        posting is therefore first compared only with its list's hub, the text with the lowest
        fraction of unique shingles. This connects such a cluster in linear time, and the full join
        then skips pairs that are already connected.
        """
        postings = self._postings(self._sets)
        hub = F.max(F.struct("typicality", "node", "size", "rest")).alias("hub")
        posting_lists = postings.groupBy("token").agg(hub, F.count("*").alias("length"))
        hubs = stored(
            posting_lists.where(F.col("length") > 1).select("token", "hub.*"), "hubs"
        )
        hub_pairs = self._candidates(postings, hubs, F.col("a.node") != F.col("b.node"))
        hub_pairs = stored(hub_pairs, "hub-pairs")
        components = connected_components(self._verify(hub_pairs))

        unverified_pairs = self._pairs_across(components).join(
            hub_pairs, ["low", "high"], "anti"
        )
        cross_edges = self._verify(stored(unverified_pairs, "candidates"))
        for side in "ab":
            cross_edges = (
                with_root(cross_edges, components, side)
                .withColumn(side, F.col("root"))
                .drop("root")
            )
        texts = with_root(self._sets.drop("tokens"), components)
        texts = with_root(texts, connected_components(cross_edges), "root")
        canonical_texts = texts.groupBy("root").agg(
            F.min(_canonical_sort_key()).alias("leader")
        )
        return texts.join(stored(canonical_texts, "component-leaders"), "root")

    def _pairs_across(self, components: DataFrame) -> DataFrame:
        """Return candidate pairs whose nodes belong to different components.

        At least one node of each pair is outside the largest component in its posting list.
        Restricting one side of the join to those nodes avoids self-joining the largest component.
        """
        postings = self._postings(with_root(self._sets, components))
        multi_component_tokens = (
            postings.groupBy("token", "root")
            .agg(F.count("*").alias("members"), F.min("size").alias("least_size"))
            .groupBy("token")
            .agg(
                F.max_by("root", "members").alias("largest"),
                F.min("least_size").alias("least_size"),
                F.count("*").alias("groups"),
            )
            .where(F.col("groups") > 1)
        )
        minority_postings = (
            postings.join(stored(multi_component_tokens, "mixed-lists"), "token")
            .where(F.col("root") != F.col("largest"))
            .where(self._may_suffice(F.col("rest"), F.col("size"), F.col("least_size")))
        )
        is_cross_component = F.col("a.root") != F.col("b.root")
        return self._candidates(
            postings, stored(minority_postings, "outsiders"), is_cross_component
        )

    def _may_suffice(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether ``overlap`` meets the threshold for these set sizes (positional filter)."""
        numerator, denominator = self._threshold.as_integer_ratio()
        return (numerator + denominator) * overlap.cast("long") >= numerator * (
            size + other_size
        )

    def _postings(self, shingle_sets: DataFrame) -> DataFrame:
        """Build an inverted index with one row per set and shared prefix shingle.

        ``rest`` is the number of shingles remaining in the set, including the current one.
        """
        numerator, denominator = self._threshold.as_integer_ratio()
        n_shared = F.size("tokens")
        min_overlap = F.expr(
            f"({numerator} * size + {denominator - 1}) div {denominator}"
        )
        prefix = F.slice("tokens", 1, (n_shared - min_overlap + 1).cast("int"))
        return (
            shingle_sets.where(n_shared > 0)
            .withColumns(
                {
                    "shared": n_shared,
                    "typicality": n_shared / F.col("size"),
                    "tokens": prefix,
                }
            )
            .select("*", F.posexplode("tokens").alias("place", "token"))
            .withColumn("rest", F.col("shared") - F.col("place"))
            .drop("tokens", "shared", "place", "digest", "first_id")
        )

    def _candidates(
        self, left: DataFrame, right: DataFrame, condition: Column
    ) -> DataFrame:
        """Return node pairs that share a prefix shingle and pass the length and positional filters.

        Pairs are deduplicated on ``low`` and ``high``; ``b`` is a member that came from ``right``.
        """
        numerator, denominator = self._threshold.as_integer_ratio()
        sizes = (F.col("a.size"), F.col("b.size"))
        nodes = ("a.node", "b.node")
        length_filter = denominator * F.least(*sizes) >= numerator * F.greatest(*sizes)
        positional_filter = self._may_suffice(F.least("a.rest", "b.rest"), *sizes)
        same_token = F.col("a.token") == F.col("b.token")
        return (
            left.alias("a")
            .join(
                right.alias("b"),
                same_token & condition & length_filter & positional_filter,
            )
            .groupBy(F.least(*nodes).alias("low"), F.greatest(*nodes).alias("high"))
            .agg(F.max("b.node").alias("b"))
        )

    def _verify(self, pairs: DataFrame) -> DataFrame:
        """Return the candidate pairs that meet the threshold, as ``a``, ``b`` and ``overlap``.

        The set of each candidate's ``b`` node is shuffled to the other node's block. A hub is thus
        sent once per block instead of once per pair, and a task only keeps the current block's
        sets in memory.
        """
        pairs = pairs.selectExpr("b AS node", "if(b = low, high, low) AS host")
        shingle_sets = self._sets.where(F.size("tokens") > 0).select(
            "node", "size", "tokens"
        )
        probes = pairs.groupBy(
            "node", F.shiftright("host", ROW_BITS).alias("block")
        ).agg(F.collect_list("host").alias("hosts"))
        return (
            shingle_sets.join(pairs.select(F.col("host").alias("node")), "node", "semi")
            .withColumn("block", F.shiftright("node", ROW_BITS))
            .unionByName(probes.join(shingle_sets, "node"), allowMissingColumns=True)
            .repartition("block")
            .sortWithinPartitions("block", F.col("hosts").isNotNull())
            .mapInArrow(
                partial(_verify_candidate_pairs, self._threshold),
                "a long, b long, overlap long",
            )
        )


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _row_key(doc_id: Column, digest: Column) -> Column:
    return F.concat_ws(":", doc_id, F.hex(digest))


def _canonical_sort_key() -> Column:
    return F.struct(F.col("first_id").isNull().alias("lacks_id"), "first_id", "digest")


def _shingle_sets(texts: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes and the row offsets. Texts must not be blank."""
    words = arrays.split_words(pc.ascii_lower(texts.combine_chunks()))
    counts = np.diff(words.offsets)
    # Zero-pad each text so that one shorter than the shingle width still yields a shingle.
    starts = words.offsets[:-1] + np.arange(len(counts)) * (width - 1)
    padded = np.zeros(len(words.places) + len(counts) * (width - 1), np.uint64)
    padded[arrays.concat_ranges(starts, counts)] = arrays.hash_strings(
        words.vocabulary
    )[words.places]
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for shift in range(width):
        hashes *= arrays.GOLDEN_GAMMA
        hashes += padded[shift : shift + len(hashes)]
    counts = np.maximum(counts - width + 1, 1)
    hashes = arrays.mix64(hashes[arrays.concat_ranges(starts, counts)])
    return arrays.distinct_per_row(hashes, arrays.lengths_to_offsets(counts))[:2]


def _sort_tokens_by_frequency(
    router: ShuffleRouter,
    width: int,
    threshold: Fraction,
    block: int,
    rows: pa.Table,
    counts: pa.Table,
) -> pa.Table:
    """Return each text's set size and ``tokens``: shingles shared with other texts, rarest first.

    A token's high bits hold its log-scaled frequency, so sorting by value sorts by frequency.
    A text with no shared shingle in its prefix cannot match any other and gets no tokens.
    """
    hashes, offsets = _shingle_sets(rows["text"], width)
    frequencies = router.totals(hashes, counts)
    sizes = np.diff(offsets)
    is_shared = frequencies > 1
    n_shared = np.diff(arrays.lengths_to_offsets(is_shared)[offsets])
    can_match = n_shared * threshold.denominator >= sizes * threshold.numerator
    token_mask = is_shared & np.repeat(can_match, sizes)
    log_frequencies = (3 * np.log2(frequencies[token_mask])).astype(np.int64)
    tokens = log_frequencies << 56 | (hashes[token_mask] >> 8).astype(np.int64)
    tokens, offsets, _ = arrays.distinct_per_row(
        tokens, arrays.lengths_to_offsets(n_shared * can_match)
    )
    return pa.table(
        {
            "node": (block << ROW_BITS) + np.arange(len(rows)),
            "digest": rows["digest"],
            "first_id": rows["first_id"],
            "size": sizes,
            "tokens": arrays.to_list_array(tokens, offsets),
        }
    )


def _overlap_upper_bound(left: np.ndarray, right: np.ndarray) -> int:
    """Bound the overlap by splitting both arrays at the same pivots and summing minimum lengths."""
    left_splits = np.arange(SUFFIX_PARTS + 1) * len(left) // SUFFIX_PARTS
    right_splits = np.append(right.searchsorted(left[left_splits[:-1]]), len(right))
    return np.minimum(
        left_splits[1:] - left_splits[:-1], right_splits[1:] - right_splits[:-1]
    ).sum()


def _verify_candidate_pairs(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Verify candidate pairs with a per-block hash join.

    Within each block, build-side rows (null ``hosts``) must precede probe-side rows.
    """
    numerator, denominator = threshold.as_integer_ratio()
    current_block, build_sets = None, {}
    for batch in batches:
        flat_tokens, offsets = arrays.from_list_array(batch["tokens"])
        columns = (
            batch[name].to_pylist() for name in ("block", "node", "size", "hosts")
        )
        edges = []
        for block, node, size, build_nodes, tokens in zip(
            *columns, np.split(flat_tokens, offsets[1:-1])
        ):
            if block != current_block:
                current_block, build_sets = block, {}
            if build_nodes is None:
                build_sets[node] = size, tokens.copy()
            for build_node in build_nodes or ():
                build_size, build_tokens = build_sets[build_node]
                min_overlap = -(
                    -numerator * (size + build_size) // (numerator + denominator)
                )
                if _overlap_upper_bound(tokens, build_tokens) >= min_overlap:
                    overlap = len(
                        np.intersect1d(tokens, build_tokens, assume_unique=True)
                    )
                    if overlap >= min_overlap:
                        edges.append((node, build_node, overlap))
        columns = np.array(edges, np.int64).reshape(-1, 3).T
        yield pa.record_batch(list(columns), ["a", "b", "overlap"])
