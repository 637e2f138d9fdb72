"""URL allowlist and blocklist filtering, backed by sorted arrays of 64-bit hashes.

A rule is a host followed by a path prefix, such as ``example.net/en/``. The index stores the rule
strings sorted by their xxhash64 keys. Tasks memory-map the index files, so all workers on a
machine share one copy and read only the parts they access. The URLs are never shuffled.
"""

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortrisk.llm import arrays, arrow_files
from cohortrisk.llm.frames import (
    ascii_lower,
    unique_column_name,
    sanitize_text,
    with_computed_columns,
)
from cohortrisk.sources.files import exists, qualify_path, read_json, write_json

HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


class UrlIndex(NamedTuple):
    """Index location, plus the host label counts and path lengths used to build lookup keys."""

    folder: str
    segments: list[str | None]
    host_labels: list[int]
    path_lengths: list[int]


def build_index(
    rules: DataFrame, folder: str, rules_per_segment: int = 1 << 20
) -> UrlIndex:
    """Index rules (``host``, ``path``, ``verdict``) in a new folder that all executors can read.

    A null path covers the whole host. Rules that cannot match any URL, or whose verdict is neither
    ``allow`` nor ``block``, are ignored. If a rule has both verdicts, ``block`` takes precedence.
    """
    spark = rules.sparkSession
    folder = qualify_path(spark, folder)
    if exists(spark, f"{folder}/index.json"):
        raise FileExistsError(f"{folder} holds an index already")
    host = ascii_lower(sanitize_text("host"))
    path = sanitize_text("path")
    valid_rules = rules.where(
        host.rlike(r"\A[^/?#]+\z")
        & ((path == "") | path.startswith("/"))
        & F.col("verdict").isin("allow", "block")
    )
    rule_count, label_counts, path_lengths = valid_rules.agg(
        F.count("*"), F.collect_set(_label_count(host)), F.collect_set(F.length(path))
    ).first()
    segment_count = max(1, -(-rule_count // rules_per_segment))

    def write_segment(group_key, entries):
        file_name = arrow_files.unique_file_name(f"rules-{group_key[0]}")
        entries = (
            entries.select(["key", "rule", "blocks"]).sort_by("key").combine_chunks()
        )
        with arrow_files.create(f"{folder}/{file_name}", entries.schema) as writer:
            writer.write(entries)
        return pa.table({"segment": [group_key[0].as_py()], "file": [file_name]})

    segment_files = dict(
        valid_rules.groupBy(F.concat(host, path).alias("rule"))
        .agg(F.bool_or(F.col("verdict") == "block").alias("blocks"))
        .withColumn("key", digest(F.col("rule")))
        .withColumn("segment", F.pmod("key", F.lit(segment_count)))
        .groupBy("segment")
        .applyInArrow(write_segment, "segment long, file string")
        .collect()
    )
    metadata = {
        "host_labels": sorted(label_counts),
        "path_lengths": sorted(path_lengths),
    }
    segments = [segment_files.get(segment) for segment in range(segment_count)]
    write_json(spark, f"{folder}/index.json", {"segments": segments, **metadata})
    return open_index(spark, folder)


def open_index(spark: SparkSession, folder: str) -> UrlIndex:
    return UrlIndex(
        qualify_path(spark, folder), **read_json(spark, f"{folder}/index.json")
    )


def classify_urls(
    pages: DataFrame, index: UrlIndex, default: str = "allow", *, url_col: str = "url"
) -> DataFrame:
    """Add each URL's ``host``, ``path``, best matching ``rule`` and ``verdict``.

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The
    longest match is used; ties prefer ``block``, then the longer host. Unmatched URLs get the
    ``default`` verdict. A null or empty URL, or one without ``://``, has an empty host and path and
    a null rule. Long URLs are not truncated, duplicate rows are preserved, empty input produces
    empty output, and existing columns with the output names are overwritten.
    """
    url = sanitize_text(url_col)
    host = ascii_lower(F.regexp_extract(url, HOST_AND_PATH, 1))
    path = F.regexp_extract(url, HOST_AND_PATH, 2)

    def add_candidates(url_parts: Column) -> Column:
        rules = _candidate_rules(url_parts["host"], url_parts["path"], index)
        return url_parts.withField("rules", rules).withField(
            "keys", F.transform(rules, digest)
        )

    def classify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        @cache
        def load_segment(file_name: str) -> pa.RecordBatch:
            return arrow_files.open_mapped(f"{index.folder}/{file_name}").get_batch(0)

        for batch in batches:
            hosts, paths, rules, keys = batch["lookup"].flatten()
            keys, offsets = arrays.from_list_array(keys)
            rules = rules.flatten()
            is_match, is_block = np.zeros((2, len(keys)), bool)
            segment_ids = keys % len(index.segments)
            for segment_id in np.unique(segment_ids):
                if file_name := index.segments[segment_id]:
                    idx = np.flatnonzero(segment_ids == segment_id)
                    is_match[idx], is_block[idx] = _probe_segment(
                        load_segment(file_name), keys[idx], rules.take(idx)
                    )
            best_indices = _best_rule_indices(rules, is_match, is_block, offsets)
            verdicts = pc.if_else(
                pa.array(is_block).take(best_indices), "block", "allow"
            )
            yield [hosts, paths, rules.take(best_indices), verdicts.fill_null(default)]

    parsed_url = F.array(F.struct(host.alias("host"), path.alias("path")))
    lookup_col = unique_column_name(pages, "lookup")
    # Explode a single-element array to keep the lambda expressions out of the Python UDF call.
    prepared_df = pages.withColumn(
        lookup_col, F.explode(F.transform(parsed_url, add_candidates))
    )
    schema = "host string, path string, rule string, verdict string"
    return with_computed_columns(
        prepared_df, classify_batches, schema, lookup=F.col(lookup_col)
    ).drop(lookup_col)


def digest(rule: Column) -> Column:
    return F.xxhash64(rule)


def _label_count(host: Column) -> Column:
    return F.size(F.split(host, r"\."))


def _candidate_rules(host: Column, path: Column, index: UrlIndex) -> Column:
    """Build a candidate rule for each indexed label count and path length, shorter hosts first."""
    label_counts, path_lengths = (
        F.lit(sizes).cast("array<int>") for sizes in index[2:]
    )
    label_counts = F.filter(label_counts, lambda count: count <= _label_count(host))
    path_lengths = F.filter(path_lengths, lambda length: length <= F.length(path))

    def build_suffix_rules(label_count: Column) -> Column:
        suffix = F.call_function("substring_index", host, F.lit("."), -label_count)
        return F.transform(
            path_lengths, lambda length: F.concat(suffix, F.left(path, length))
        )

    return F.flatten(F.transform(label_counts, build_suffix_rules))


def _probe_segment(
    segment: pa.RecordBatch, keys: np.ndarray, rules: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return match and block masks for the rules, comparing strings to resolve hash collisions."""
    stored_keys = segment["key"].to_numpy()
    starts = np.searchsorted(stored_keys, keys, "left")
    hit_counts = np.searchsorted(stored_keys, keys, "right") - starts
    probe_indices = np.repeat(np.arange(len(keys)), hit_counts)
    entries = segment.take(arrays.concat_ranges(starts, hit_counts))
    is_exact = np.asarray(pc.equal(entries["rule"], rules.take(probe_indices)))
    is_match, is_block = np.zeros((2, len(keys)), bool)
    is_match[probe_indices[is_exact]] = True
    is_block[probe_indices[is_exact]] = np.asarray(entries["blocks"])[is_exact]
    return is_match, is_block


def _best_rule_indices(
    rules: pa.Array, is_match: np.ndarray, is_block: np.ndarray, offsets: np.ndarray
):
    """Return the index of each URL's best matching rule, or null if none matches."""
    match_indices = np.flatnonzero(is_match)
    url_indices = arrays.parent_indices(offsets)[match_indices]
    lengths = pc.utf8_length(rules.take(match_indices)).to_numpy()
    run_ends = arrays.run_offsets(url_indices)[1:] - 1
    best_indices = np.full(len(offsets) - 1, -1)
    best_indices[url_indices[run_ends]] = match_indices[
        np.lexsort((is_block[match_indices], lengths, url_indices))
    ][run_ends]
    return pa.array(best_indices, mask=best_indices < 0)
