from __future__ import annotations

import random

import pytest

from accountlens.llm import queries
from accountlens.llm.language import fit_language_model, identify_languages
from tests.helpers import make_df, rows
from tests.llm.corpus import generate_prose, make_documents_df, with_conflicting_columns

LABELLED_SCHEMA = "doc_id long, lang string, text string"
# Synthetic languages. Bresh is written in both Latin and Cyrillic script.
KALO = ["ka", "lo", "mi", "nu", "ta", "ki", "pa"]
BRESH_SYLLABLES = ["bre", "sh", "vor", "dz", "eg", "str"]
BRESH_CYRILLIC_SYLLABLES = ["бре", "ш", "вор", "дз", "ег", "стр"]
UNSEEN_SYLLABLES = ["qu", "oi", "wy", "ff", "ux", "cé"]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    language_syllables = [
        ("kalo", KALO),
        ("kalo", KALO),
        ("bresh", BRESH_SYLLABLES),
        ("bresh", BRESH_CYRILLIC_SYLLABLES),
    ] * 100
    examples = [
        (doc_id, lang, generate_prose(rng, syllables, rng.randint(3, 80)))
        for doc_id, (lang, syllables) in enumerate(language_syllables)
    ]
    examples += [
        (None, "kalo", "kalo"),
        (900, None, generate_prose(rng, UNSEEN_SYLLABLES, 50)),
    ]
    examples += [(901, "none", None), (902, "digits", "12")]
    examples += [(doc_id, "kalo", "ta ta ta") for doc_id in range(1_000, 1_200)]
    return fit_language_model(
        with_conflicting_columns(make_df(spark, LABELLED_SCHEMA, examples), "draw"),
        examples_per_language=150,
    )


def test_identifies_both_scripts_and_rejects_unseen_language(spark, model):
    rng = random.Random(2)
    texts = [
        generate_prose(rng, syllables, size)
        for syllables in (
            KALO,
            BRESH_SYLLABLES,
            BRESH_CYRILLIC_SYLLABLES,
            UNSEEN_SYLLABLES,
        )
        for size in (2, 60)
    ]
    predictions = sorted(
        identify_languages(make_documents_df(spark, texts), model).collect()
    )
    assert [row.lang_pred for row in predictions[:6]] == ["kalo"] * 2 + ["bresh"] * 4
    assert [row.rejected for row in predictions] == [False] * 6 + [True] * 2
    # A single centroid shared by the two scripts could not score above sqrt(0.5) on both.
    assert min(predictions[3].score, predictions[5].score) > 0.75
    assert set(model.languages) == {"kalo", "bresh"}


def test_handles_edge_case_texts(spark, model):
    rng = random.Random(3)
    long_text = f"{generate_prose(rng, BRESH_SYLLABLES, 20)} {generate_prose(rng, KALO, 100_000)}"
    input_df = with_conflicting_columns(
        make_documents_df(spark, [None, "", "12 ?! ½", long_text, "KALO", "kalo"]),
        "score",
        "_record",
    )
    predictions_df = identify_languages(input_df, model)
    predictions = sorted(
        predictions_df.select(
            "doc_id", "lang_pred", "score", "rejected", "_record"
        ).collect()
    )
    assert [row[1:] for row in predictions[:3]] == [("und", 0.0, True, "mine")] * 3
    assert predictions[3].lang_pred == "kalo" and not predictions[3].rejected
    assert predictions[4][1:] == predictions[5][1:]


def test_handles_empty_input_and_minimal_training_data(spark, model):
    assert identify_languages(make_documents_df(spark, []), model).collect() == []
    for examples, expected in (
        ([], "und"),
        ([(1, "b", "same"), (2, "a", "same")], "a"),
    ):
        minimal_model = fit_language_model(make_df(spark, LABELLED_SCHEMA, examples))
        assert rows(
            identify_languages(make_documents_df(spark, ["same"]), minimal_model),
            "lang_pred",
        ) == [(expected,)]


def test_predicts_language_of_held_out_documents(spark, tables):
    predictions_df = queries.document_languages(spark, tables).join(
        queries.read_table(spark, tables, "documents"), "doc_id"
    )
    held_out = predictions_df.where("held_out").toPandas()
    assert (held_out.lang_pred == held_out.lang).mean() >= 0.98
    assert held_out.rejected.mean() <= 0.01 and held_out.score.between(0, 1).all()
