"""Queries that run the corpus operators with production settings on a directory of Parquet tables.

Each query takes ``(spark, data_dir)``. The tables are ``documents`` (doc_id, text, lang,
source, n_chars), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text), ``pages``
(page_id, url) and ``embeddings`` (vec_id, embedding). Large outputs are reported as digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortrisk.llm import bpe, token_files, url_filter
from cohortrisk.llm.chunks import tokenizer_path
from cohortrisk.llm.decontamination import find_contamination
from cohortrisk.llm.jaccard import JaccardJoin
from cohortrisk.llm.language import fit_language_model, identify_languages
from cohortrisk.llm.quality import fit_quality, score_quality
from cohortrisk.llm.suffix_dedup import find_repeats
from cohortrisk.llm.top_k import top_k_inner_products
from cohortrisk.llm.toxicity import fit_toxicity, score_toxicity
from cohortrisk.sources.scratch import new_scratch_path
from cohortrisk.sources.tables import from_records, read_table, table_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2

# Each URL rule is a (verdict, host, path) tuple.
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)

TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.3
VECTOR_SCALE = 256
QUERY_STRIDE = 50


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, name))


def is_held_out(n_folds: int, fold: int) -> Column:
    """Return whether a document belongs to the fold held out from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule and allow/block verdict."""
    rules = from_records(spark, URL_RULES, "verdict string, host string, path string")
    index = url_filter.build_index(rules, new_scratch_path(spark, "url-index"))
    classified_pages = url_filter.classify_urls(
        read_corpus_table(spark, data_dir, "pages"), index
    )
    return classified_pages.select("page_id", "host", "path", "rule", "verdict")


def token_file_index(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files and read back each document's offset, length and checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    output_dir = new_scratch_path(spark, "tokens")
    tokenizer = tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    token_files.write_token_files(docs, output_dir, tokenizer, END_OF_DOCUMENT)
    return token_files.read_documents(spark, output_dir).select(
        "doc_id", "start", _token_count(), F.crc32("packed_ids").alias("ids_crc32")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's top language and its weight, training on two thirds of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = is_held_out(3, 1)
    predictions = identify_languages(docs, fit_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, training on two thirds of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = is_held_out(3, 1)
    model = fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").where(~held_out)
    )
    return _predictions(score_toxicity(docs, model), held_out, TOXICITY_THRESHOLD)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbours of every 50th vector, by inner product of quantised vectors."""

    def quantise(component: Column) -> Column:
        scaled = component.cast("double") * VECTOR_SCALE
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", F.transform("embedding", quantise).alias("embedding")
    )
    return top_k_inner_products(
        vectors.where(F.col("vec_id") % QUERY_STRIDE == 0), vectors, 5
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality, training on four fifths of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = is_held_out(5, 0)
    labels = read_corpus_table(spark, data_dir, "labels").where(~held_out)
    model = fit_quality(docs, labels, metadata_cols=["n_chars"])
    return _predictions(score_quality(docs, model), held_out, QUALITY_THRESHOLD)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return bpe.round_trip(docs, tokenizer_path(WORD_TOKENIZER, tokenizer_dir)).select(
        "doc_id",
        _token_count(),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 5-word shingles and Jaccard similarity >= 0.75."""
    join = JaccardJoin(read_corpus_table(spark, data_dir, "documents"), 0.75, 5)
    return join.components().select("doc_id", "n_shingles", "component_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document substring deduplication counts and a digest of the remaining text.

    A span is a duplicate if it repeats at least 50 bytes of an earlier document.
    """
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return find_repeats(docs, 50).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by 10-grams that occur in benchmark items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, 10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def _token_count() -> Column:
    return F.shiftright(F.length("packed_ids"), 2).cast("long").alias("n_tokens")


def _predictions(
    scored_docs: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored_docs.select("doc_id", held_out.alias("held_out"), "score", predicted)
