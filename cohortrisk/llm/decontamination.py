"""Detect benchmark contamination with a prefix-filtered set similarity join in pure Spark SQL.

Each benchmark item is split into sliding windows, each represented as a set of positional
shingles. Shingles are sorted by ascending corpus frequency. A document span that meets the
containment threshold must contain one of the window's first few shingles, so only that prefix is
joined. Each match determines a candidate offset for the window. Candidates that pass the length
and position filters are then verified against the document's words.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortrisk.llm.frames import (
    ascii_lower,
    stored,
    unique_column_name,
    with_canonical_names,
)

# Non-alphanumeric ASCII. Java's regex engine matches enumerated characters faster than ranges.
WORD_SEPARATOR_PATTERN = (
    "[" + "".join(rf"\x{b:02x}" for b in range(128) if not chr(b).isalnum()) + "]+"
)

# Conservative size estimate for a joined row, excluding its words and items.
BYTES_PER_ROW = 128


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    *,
    min_containment: float = 1.0,
    shingle_words: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    broadcast_bytes: int = 64 << 20,
) -> DataFrame:
    """Find document spans that match windows of the benchmark items (``item_id``, ``text``).

    A window is ``window_words`` consecutive words of an item, or all of a shorter item, with ASCII
    lowercased. It matches where at least ``min_containment`` of its shingles agree by position;
    the default requires identical words. Adds ``n_words``; ``hits``, the matches as end-exclusive
    word offsets; ``n_hit``, the number of words covered by any match; ``item_ids``, sorted as
    strings; and ``contaminated``. The benchmark is broadcast if its estimated size is at most
    ``broadcast_bytes`` and shuffled otherwise; the result is the same either way.

    Null and empty texts have no words, and texts are never truncated. Each row is checked on its
    own text, regardless of its id. Duplicate items count once, and items with a null id match but
    are omitted from ``item_ids``. An empty benchmark matches nothing, and empty ``docs`` gives
    empty output. Existing columns with the same names as the outputs are overwritten.
    """
    if not 0 < min_containment <= 1 or min(window_words, shingle_words) < 1:
        raise ValueError(
            "min_containment must be in (0, 1] and the numbers of words positive"
        )
    windows = stored(
        _build_benchmark_windows(
            benchmark, window_words, shingle_words, min_containment
        ),
        "windows",
    )
    row_bytes = BYTES_PER_ROW + 2 * F.octet_length(
        F.to_json(F.struct("words", "items"))
    )
    estimated_bytes, widths = windows.agg(
        F.sum(F.col("shingles") * row_bytes), F.collect_set("width")
    ).first()
    join_hint = "broadcast" if (estimated_bytes or 0) <= broadcast_bytes else "merge"
    widths = sorted(widths) or [shingle_words]

    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    # Key collisions only add candidates; each row is verified against its own words.
    row_key = F.xxhash64(id_col, text)
    shingles = _document_shingles(
        docs.select(row_key.alias("row"), text.alias("text")), widths
    )
    prefixes = stored(
        _select_prefix_shingles(windows, shingles, widths, join_hint), "window-prefixes"
    )

    start = F.col("position") - F.col("place")
    length_filter = F.size("words") <= F.col("n_words")
    position_filter = start.between(0, F.col("n_words") - F.size("words"))
    candidate = F.struct(
        start.alias("start"), "words", "width", "shingles", "needed", "items"
    )
    key_col = unique_column_name(docs, "row_key")
    matches_col = unique_column_name(docs, "found")
    candidates = (
        shingles.join(prefixes.hint(join_hint), "token")
        .where(length_filter & position_filter)
        .groupBy(F.col("row").alias(key_col))
        .agg(F.collect_set(candidate).alias(matches_col))
    )
    joined = docs.withColumn(key_col, row_key).join(
        stored(candidates, "candidates"), key_col, "left"
    )
    verified = joined.withColumn(
        matches_col, _verify_candidates(F.col(matches_col), text)
    )
    return verified.withColumns(_summarize_matches(F.col(matches_col), text)).drop(
        key_col, matches_col
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, preserving the input columns."""
    canonical_docs = with_canonical_names(docs, id_col, text_col)
    annotated_docs = find_contamination(canonical_docs, benchmark, window_words)
    return (
        annotated_docs.where(~F.col("contaminated"))
        .select(canonical_docs.columns)
        .toDF(*docs.columns)
    )


def _split_words(text: Column) -> Column:
    return F.array_remove(F.split(text, WORD_SEPARATOR_PATTERN), "")


def _build_benchmark_windows(
    benchmark: DataFrame, length: int, width: int, min_containment: float
) -> DataFrame:
    """Build distinct windows with item ids, shingle width, and total and required shingle counts."""
    numerator, denominator = (
        Fraction(min_containment).limit_denominator(10_000).as_integer_ratio()
    )
    items = benchmark.select(
        F.col("item_id").cast("string"),
        _split_words(ascii_lower(F.col("text"))).alias("all_words"),
    ).where(F.size("all_words") > 0)
    window_starts = F.sequence(
        F.lit(1), F.greatest(F.size("all_words") - length + 1, F.lit(1))
    )
    return (
        items.withColumn("first", F.explode(window_starts))
        .groupBy(F.slice("all_words", F.col("first"), length).alias("words"))
        .agg(F.collect_set("item_id").alias("items"))
        .withColumn("width", F.least(F.size("words"), F.lit(width)))
        .withColumn("shingles", F.size("words") - F.col("width") + 1)
        .withColumn(
            "needed",
            F.expr(f"({numerator} * shingles + {denominator - 1}) div {denominator}"),
        )
    )


def _case_folded_words(text: Column) -> Column:
    """Split text for the join. Full case folding is cheaper than ASCII-only and just adds candidates."""
    return _split_words(F.upper(text))


def _shingle_hash(words_col: str, start_col: str, width: int) -> Column:
    return F.xxhash64(
        *(F.get(words_col, F.col(start_col) + offset) for offset in range(width))
    )


def _document_shingles(docs: DataFrame, widths: list[int]) -> DataFrame:
    """Return one row per word position and shingle width. These rows are never materialized."""
    hashes = F.array(*(_shingle_hash("folded", "position", width) for width in widths))
    # An outer explode stops Spark from inferring a filter that would split each text again.
    return (
        docs.select("row", _case_folded_words(F.col("text")).alias("folded"))
        .select("*", F.posexplode_outer("folded").alias("position", "word"))
        .select(
            "row", "position", F.size("folded").alias("n_words"), hashes.alias("tokens")
        )
        .select("row", "position", "n_words", F.explode_outer("tokens").alias("token"))
    )


def _select_prefix_shingles(
    windows: DataFrame, corpus: DataFrame, widths: list[int], join_hint: str
) -> DataFrame:
    """Select enough of each window's rarest shingles that any match must contain at least one."""
    hashes_by_width = (
        F.when(F.col("width") == w, _shingle_hash("folded", "place", w)) for w in widths
    )
    shingles = (
        windows.withColumn("folded", _case_folded_words(F.array_join("words", " ")))
        .withColumn("place", F.explode(F.sequence(F.lit(0), F.col("shingles") - 1)))
        .withColumn("token", F.coalesce(*hashes_by_width))
        .drop("folded")
    )
    benchmark_hashes = shingles.select("token").hint(join_hint)
    frequencies = (
        corpus.join(benchmark_hashes, "token", "semi").groupBy("token").count()
    )
    rarest_first = Window.partitionBy("words").orderBy(
        F.asc_nulls_first("count"), "place"
    )
    return (
        shingles.join(frequencies, "token", "left")
        .withColumn("rank", F.row_number().over(rarest_first))
        .where(F.col("rank") <= F.col("shingles") - F.col("needed") + 1)
        .where(F.col("count").isNotNull())
        .drop("rank", "count")
    )


def _evaluate_once(value: Column, func) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _verify_candidates(candidates: Column, text: Column) -> Column:
    """Keep the candidates whose window matches the text at their start offset."""

    def is_match(words: Column, window: Column) -> Column:
        span = F.transform(
            window["words"], lambda _, i: F.get(words, window["start"] + i)
        )
        positions = F.sequence(F.lit(1), window["shingles"])
        width = window["width"]

        def match_shingles(span_words: Column) -> Column:
            return F.filter(
                positions,
                lambda i: F.slice(span_words, i, width)
                == F.slice(window["words"], i, width),
            )

        return (
            F.size(_evaluate_once(F.transform(span, ascii_lower), match_shingles))
            >= window["needed"]
        )

    verified = _evaluate_once(
        _split_words(text),
        lambda words: F.filter(candidates, lambda c: is_match(words, c)),
    )
    return F.when(candidates.isNull(), F.array()).otherwise(verified)


def _summarize_matches(matches: Column, text: Column) -> dict[str, Column]:
    def to_span(hit: Column) -> Column:
        end = hit["start"] + F.size(hit["words"])
        return F.struct(hit["start"].alias("start"), end.alias("end"))

    hits = F.array_sort(F.transform(matches, to_span))
    hit_positions = F.flatten(
        F.transform(hits, lambda hit: F.sequence(hit["start"], hit["end"] - 1))
    )
    return {
        "n_words": F.size(_split_words(text)).cast("long"),
        "hits": hits,
        "n_hit": F.size(F.array_distinct(hit_positions)).cast("long"),
        "item_ids": F.array_sort(F.array_distinct(F.flatten(matches["items"]))),
        "contaminated": F.size(matches) > 0,
    }
