"""Test the classifiers on edge cases and on held-out rows with a known synthetic signal."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortrisk.llm import quality
from cohortrisk.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from cohortrisk.llm.learning import SampleLimits, sample_labelled_documents
from cohortrisk.llm.quality import fit_quality, score_quality
from cohortrisk.llm.toxicity import fit_toxicity, score_toxicity
from cohortrisk.sources.tables import from_records
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    assert_columns_preserved,
    documents,
    random_text,
    with_conflicting_columns,
)

PARAMETRIZE_SCORERS = pytest.mark.parametrize(
    "fit, score", [(fit_toxicity, score_toxicity), (fit_quality, score_quality)]
)


def make_labels_df(spark, rows):
    return from_records(spark, rows, "doc_id long, label int")


@pytest.fixture(scope="module")
def language_model(spark):
    rng = random.Random(10)
    rows = [
        (random_text(rng, 150, lang), lang) for lang in SYLLABLES for _ in range(12)
    ]
    rows += [(None, "aa"), ("123", "ee"), ("unlabelled", None)]
    return fit_language_model(from_records(spark, rows, "text string, lang string"))


def test_identifies_languages_and_proportions(spark, language_model):
    rng = random.Random(11)
    mixtures = [{lang: count} for lang in SYLLABLES for count in (3, 40, 20_000)]
    mixtures += [{"aa": 300, "cc": 100}, {"bb": 60, "dd": 200, "cc": 90}]
    parts = [
        {lang: random_text(rng, count, lang) for lang, count in mix.items()}
        for mix in mixtures
    ]
    docs = documents(
        spark, enumerate(" ".join(texts.values()).title() for texts in parts)
    )
    for row in identify_languages(docs, language_model).collect():
        n_bytes = len(row.text.encode())
        expected = {
            lang: len(text.encode()) / n_bytes
            for lang, text in parts[row.doc_id].items()
        }
        assert row.languages == pytest.approx(expected, abs=0.03)
        assert (row.score, row.lang_pred) == max(
            zip(row.languages.values(), row.languages)
        )


def test_identifies_any_number_of_languages_per_document(spark):
    rng = random.Random(20)
    alphabets = ["abc", "def", "ghi", "jkl", "mno", "pqr", "stu", "vwx"]

    def make_text(alphabet: str) -> str:
        return " ".join("".join(rng.choices(alphabet, k=5)) for _ in range(300))

    rows = [(make_text(alphabet), alphabet) for alphabet in alphabets]
    model = fit_language_model(from_records(spark, rows, "text string, lang string"))
    mixed_rows = [
        (count, " ".join(map(make_text, alphabets[:count]))) for count in (1, 7, 2, 8)
    ]
    for row in identify_languages(documents(spark, mixed_rows, 1), model).collect():
        expected = dict.fromkeys(alphabets[: row.doc_id], 1 / row.doc_id)
        assert row.languages == pytest.approx(expected, abs=0.01)


def test_penalty_suppresses_language_of_short_foreign_phrase(spark, language_model):
    rng = random.Random(12)
    docs = documents(
        spark, [(1, random_text(rng, 900) + " " + random_text(rng, 4, "cc"))]
    )
    results = [
        identify_languages(docs, language_model, penalty=p).first() for p in (8, 0.1)
    ]
    assert [sorted(row.languages) for row in results] == [["aa"], ["aa", "cc"]]


def test_language_identification_handles_edge_cases(spark, language_model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "One"), (None, "One")]
    docs = with_conflicting_columns(documents(spark, rows), "score")
    result_df = identify_languages(docs, language_model).cache()
    assert_columns_preserved(result_df, docs, "lang_pred", "languages")
    assert result_df.count() == len(rows) and language_model.languages == list(
        SYLLABLES
    )
    for row in result_df.collect():
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred != "und") == has_letter == (0 < row.score <= 1)
    filtered_df = filter_by_language(docs, language_model, wanted=["aa"])
    assert (
        filtered_df.columns == docs.columns
        and filtered_df.where("text = 'One' OR text IS NULL").count() == 3
    )
    assert identify_languages(documents(spark, []), language_model).collect() == []


def test_no_labels_predicts_undetermined_and_too_many_languages_raises(spark):
    docs = documents(spark, enumerate("abc"))
    model = fit_language_model(docs.withColumn("lang", F.lit(None)))
    assert {row.lang_pred for row in identify_languages(docs, model).collect()} == {
        "und"
    }
    with pytest.raises(ValueError, match="more than 2"):
        fit_language_model(docs, label_col="text", most_languages=2)


def test_sparse_toxicity_model_learns_words_stems_and_skip_grams(spark):
    rng = random.Random(13)

    def make_text(id: int) -> str:
        # Synthetic insults: a word, a stem with any suffix, and a skip-gram of two benign words.
        insults = [
            "Zorp!",
            f"blagh{random_text(rng, 1)}",
            f"go {random_text(rng, 1)} away",
        ]
        middle = (
            rng.choice(insults) if id % 4 == 0 else f"away {random_text(rng, 5)} go"
        )
        return f"{random_text(rng, 20_000 if id >= 898 else 30)} {middle} {random_text(rng, 9)}"

    docs = documents(spark, [(id, make_text(id)) for id in range(900)])
    labels_df = make_labels_df(spark, [(id, int(id % 4 == 0)) for id in range(700)])
    model = fit_toxicity(docs, labels_df, "label")
    held_out = score_toxicity(docs.where("doc_id >= 700"), model).collect()
    assert (
        np.mean([(row.score >= 0.7) == (row.doc_id % 4 == 0) for row in held_out])
        > 0.97
    )
    assert len(model.features) < 500 and model.weights.all()


def test_quality_model_learns_nonlinear_feature_interaction(spark):
    rng = random.Random(14)

    def make_row(id: int) -> tuple:
        text = random_text(rng, rng.randrange(20, 80))
        return id, text.upper() if id % 2 else text, "sign" if id % 4 < 2 else None

    docs = from_records(
        spark, map(make_row, range(800)), "doc_id long, text string, kind string"
    )
    labels_df = make_labels_df(
        spark, [(id, int(id % 4 in (1, 2))) for id in range(600)]
    )
    model = fit_quality(docs, labels_df, "label", ["kind"])
    held_out_df = score_quality(docs.where("doc_id >= 600"), model)
    assert (
        np.mean(
            [(r.score > 0.5) == (r.doc_id % 4 in (1, 2)) for r in held_out_df.collect()]
        )
        > 0.95
    )


def test_sum_of_squares_identity_matches_pairwise_sum():
    texts = pa.array(["a b b c", "", "D, e!"])
    features = quality.extract_features(texts, pa.array([[]] * 3, pa.list_(pa.int32())))
    shape = quality.NUM_STATISTICS + quality.WORD_BUCKETS, 4
    parameters = np.random.default_rng(1).normal(size=shape)
    model = quality.QualityModel((), 0.1, 2.0, 0.3, parameters)
    indices, values, offsets = model.sparse_rows(features)
    for margin, start, end in zip(model.margins(features), offsets, offsets[1:]):
        terms = parameters[indices[start:end]] * values[start:end, None]
        pairwise_sum = sum(
            left[1:] @ right[1:] for left, right in combinations(terms, 2)
        )
        assert margin == pytest.approx(0.3 + terms[:, 0].sum() + pairwise_sum)


@PARAMETRIZE_SCORERS
def test_edge_case_scores_depend_only_on_text(spark, fit, score):
    texts = [*EDGE_CASE_TEXTS, random_text(random.Random(15), 20_000)]
    rows = [*enumerate(texts * 2), (3, "One"), (None, "One")]
    docs = with_conflicting_columns(documents(spark, rows), "score", "label", "id")
    labels = [
        *((id, id % 2) for id in range(20)),
        (1, 0),
        (2, None),
        (4, 7),
        (None, 1),
        (99, 1),
    ]
    result_df = score(docs, fit(docs, make_labels_df(spark, labels), "label")).cache()
    assert_columns_preserved(result_df, docs)
    scores = {(row.text or "", row.score) for row in result_df.collect()}
    assert result_df.count() == len(rows) and len(scores) == len(texts) - 1
    assert all(0 <= value <= 1 for _, value in scores)


@PARAMETRIZE_SCORERS
def test_empty_tables(spark, fit, score):
    model = fit(documents(spark, []), make_labels_df(spark, []), "label")
    assert score(documents(spark, [(1, "any text")]), model).first().score == 0.5
    assert score(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "bound, size", [(SampleLimits(10), 10), (SampleLimits(90, 5_000), 5)]
)
def test_sample_respects_limits_regardless_of_partitioning(spark, bound, size):
    rows = [(id, f"{id:744}") for id in range(100)]
    labels = [(id, 1) for id in range(200)]
    args = make_labels_df(spark, labels), "label", bound, "doc_id", "text"
    samples = [
        sample_labelled_documents(documents(spark, rows, n), *args) for n in (1, 4)
    ]
    sample_a, sample_b = (sorted(sample.collect()) for sample in samples)
    assert sample_a == sample_b and len(sample_a) == size
