"""Pipeline that converts raw documents to token ids for language model training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
returns the input for the next stage. All stages but the last preserve the ``documents`` schema.

The first stage drops null texts and texts with no letters; later stages pass them through
unchanged. Texts are never truncated. The second stage deduplicates rows, breaking ties by the
smallest id. Nulls in other columns are preserved, as are extra columns regardless of their names.
Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortrisk.llm import bpe
from cohortrisk.llm.chunks import tokenizer_path
from cohortrisk.llm.decontamination import drop_contaminated
from cohortrisk.llm.frames import stored
from cohortrisk.llm.jaccard import JaccardJoin
from cohortrisk.llm.language import fit_language_model, filter_by_language
from cohortrisk.llm.queries import WORD_TOKENIZER, read_corpus_table
from cohortrisk.llm.suffix_dedup import remove_repeats


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that are at least 50% in one language, using a model trained on ``lang``.

    Unlabelled documents are also classified. If no document has a label, the result is empty.
    """
    return filter_by_language(docs, fit_language_model(docs), min_score=0.5)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return JaccardJoin(docs, threshold=0.75, shingle_words=5).deduplicated()


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 50+ bytes seen in an earlier document and drop fully duplicated documents."""
    text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return remove_repeats(docs, min_bytes=50).withColumn("n_chars", text_length)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), window_words=10
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``ids`` and ``n_tokens``, overwriting any columns with those names."""
    encoded_df = bpe.encode(docs, tokenizer_path(WORD_TOKENIZER))
    return encoded_df.withColumn("n_tokens", F.size("ids").cast("long")).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
