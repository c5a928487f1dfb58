import random

import pytest

from tests.llm.corpora import (
    assert_preserves_input,
    to_multiset,
    collect_by_id,
    create_documents,
    run_sql,
)
from tiffin.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from tiffin.llm.queries import document_languages

# Synthetic languages. Languages in the same family differ by only two syllables.
SYLLABLES = {
    "da": "sk en het or ig øj æb",
    "sv": "sk en het or ig ök äv",
    "nb": "sk en het or ig øy kj",
    "es": "la mi ra do ce ñe ll",
    "pt": "la mi ra do ce ão nh",
    "xx": "ზა მი ქო რე",
}


def speak(language: str, seed: int, size: int = 40) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=3)) for _ in range(size)
    )


@pytest.fixture(scope="module")
def model(spark):
    languages = list(SYLLABLES) * 20
    return fit_language_model(
        create_documents(spark, map(speak, languages, range(120)), lang=languages)
    )


def test_distinguishes_languages_within_a_family(spark, model):
    assert [
        (family.name, len(family.machines.weights)) for family in model.families
    ] == [
        ("Germanic", 3),
        ("Romance", 1),
        ("xx", 0),
    ]
    languages = list(SYLLABLES) * 10
    rows_by_id = collect_by_id(
        identify_languages(
            create_documents(spark, map(speak, languages, range(500, 560))), model
        )
    )
    assert [rows_by_id[doc_id].lang_pred for doc_id in range(60)] == languages
    assert all(0.8 < row.score <= 1 for row in rows_by_id.values())


def test_prediction_uses_full_text_and_ignores_case(spark, model):
    text = f"{speak('es', 1, 3_000)} {speak('sv', 2, 60_000).upper()}"
    assert (
        identify_languages(create_documents(spark, [text]), model).first().lang_pred
        == "sv"
    )


def test_rejects_texts_without_letters_or_in_unknown_script(spark, model):
    docs = create_documents(spark, ["12 345 — 😀 ²", "这是一个测试", speak("pt", 3)])
    assert collect_by_id(identify_languages(docs, model))[0].lang_pred == "und"
    assert list(collect_by_id(filter_by_language_score(docs, model))) == [2]


def test_query_is_accurate_on_the_held_out_fold(spark, sample_folder):
    labels = dict(run_sql("SELECT doc_id, lang FROM documents", sample_folder))
    rows = document_languages(spark, sample_folder).where("held_out").collect()
    assert 0.25 < len(rows) / len(labels) < 0.42
    assert sum(row.lang_pred == labels[row.doc_id] for row in rows) >= 0.98 * len(rows)


def test_handles_edge_case_rows(awkward):
    predictions_df = identify_languages(awkward, fit_language_model(awkward))
    assert_preserves_input(predictions_df, awkward)
    rows_by_id = collect_by_id(predictions_df.select("doc_id", "lang_pred", "score"))
    assert [rows_by_id[doc_id][1:] for doc_id in (1, 2, 3)] == [("und", 0)] * 3
    assert {rows_by_id[doc_id].lang_pred for doc_id in (4, 5, None)} <= {"en", "de"}


def test_handles_empty_training_and_scoring_input(awkward, model):
    empty_model = fit_language_model(awkward.limit(0))
    assert to_multiset(
        identify_languages(awkward, empty_model).select("lang_pred", "score")
    ) == {("und", 0): 9}
    assert filter_by_language_score(awkward, empty_model).count() == 6
    assert identify_languages(awkward.limit(0), model).isEmpty()
