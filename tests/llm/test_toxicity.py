from __future__ import annotations

import random

import numpy as np
import pytest

from accountlens.llm import queries
from accountlens.llm.block_max import BlockMaxIndex
from accountlens.llm.toxicity import fit_toxicity, score_toxicity
from tests.helpers import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_prose,
    make_documents_df,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"
SYLLABLES = ["ka", "lo", "mi", "nu", "ta", "ki", "pa"]
# Synthetic placeholders for insults that share a stem.
INSULTS = ["grobnik", "grobnak", "grobnuk", "zzvark"]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = [
        " ".join(
            [
                generate_prose(rng, SYLLABLES, 40),
                *rng.sample(INSULTS, 2 * (doc_id % 5 == 0)),
            ]
        )
        for doc_id in range(300)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)] + [
        (0, 0),
        (None, 1),
        (1, None),
        (999, 1),
        (300, 0),
        (301, 0),
    ]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, [*texts, None, ""]), "toxic", "fold"
    )
    return fit_toxicity(
        documents_df,
        with_conflicting_columns(make_df(spark, LABELS_SCHEMA, labels), "text"),
        max_examples=250,
    )


def test_block_max_index_is_exact_and_skips_blocks(monkeypatch):
    rng = np.random.default_rng(1)
    matrix = rng.integers(1, 4, (3_000, 200)) * (rng.random((3_000, 200)) < 0.01)
    matrix[:, 0] = 1
    sparse_vectors = [
        (np.flatnonzero(row), row[row > 0].astype(float)) for row in matrix
    ]
    index = BlockMaxIndex(sparse_vectors, 200, block_size=8)
    score_results = []
    original_score = index._score
    monkeypatch.setattr(
        index,
        "_score",
        lambda *segments: score_results.append(original_score(*segments))
        or score_results[-1],
    )
    for query, row in zip(sparse_vectors[:100], matrix):
        expected_rows = np.argsort(-(matrix @ row), kind="stable")[:5]
        rows, scores = index.nearest(query, 5)
        assert (
            rows.tolist() == expected_rows.tolist()
            and scores.tolist() == (matrix[expected_rows] @ row).tolist()
        )
    assert sum(len(rows) for rows, _ in score_results) < 0.2 * 100 * len(matrix)


def test_flags_unseen_insult_variant_with_evidence(spark, model):
    filler = generate_prose(random.Random(2), SYLLABLES, 40)
    clean, toxic = sorted(
        score_toxicity(
            make_documents_df(spark, [filler, f"{filler} GROBNOS, zzvarks!"]), model
        ).collect()
    )
    assert (
        (clean.predicted, toxic.predicted) == (0, 1)
        and clean.score < 0.05
        and toxic.score > 0.9
    )
    assert "grobn" in toxic.terms and clean.terms == []
    similarities = [neighbour.similarity for neighbour in toxic.evidence]
    assert all(
        neighbour.doc_id % 5 == 0 for neighbour in toxic.evidence
    ) and similarities == sorted(similarities, reverse=True)
    assert len(model.voters.doc_ids) == 250


def test_flags_insult_with_few_training_examples(spark):
    # Synthetic insults: one appears in four toxic examples, the other in the remaining toxic examples.
    rng = random.Random(3)
    insults = ["snarfle"] * 4 + ["grobnik"] * 26 + [""] * 120
    documents_df = make_documents_df(
        spark, [f"{generate_prose(rng, SYLLABLES, 20)} {insult}" for insult in insults]
    )
    fitted_model = fit_toxicity(
        documents_df,
        make_df(
            spark, LABELS_SCHEMA, [(doc_id, int(doc_id < 30)) for doc_id in range(150)]
        ),
    )
    clean, toxic = sorted(
        score_toxicity(
            make_documents_df(spark, ["ka lo mi", "ka lo snarfle"]), fitted_model
        ).collect()
    )
    assert "snarfle" in toxic.terms and {
        neighbour.doc_id for neighbour in toxic.evidence[:4]
    } == {0, 1, 2, 3}
    assert (clean.predicted, toxic.predicted) == (0, 1)


def test_retains_all_discriminative_terms(spark):
    # The numbers are synthetic placeholders for insults.
    insults = [str(n) for n in range(1_000, 5_200)]
    documents_df = make_documents_df(
        spark,
        [" ".join([*insults, suffix]) for suffix in "ab"]
        + [" ".join(f"w{n}" for n in range(9_000))],
    )
    assert set(insults) <= set(
        fit_toxicity(
            documents_df, make_df(spark, LABELS_SCHEMA, [(0, 1), (1, 1), (2, 0)])
        ).idf
    )


def test_handles_edge_case_texts(spark, model):
    input_df = with_conflicting_columns(
        make_documents_df(
            spark, [*EDGE_CASE_TEXTS, "kalo " * 100_000 + "grobnik zzvark"]
        ),
        "score",
        "_record",
    )
    predictions = sorted(
        score_toxicity(input_df, model)
        .select("doc_id", "predicted", "score", "_record")
        .collect()
    )
    assert [row.predicted for row in predictions] == [0] * len(EDGE_CASE_TEXTS) + [1]
    assert (
        len({row[2:] for row in predictions[:-1]}) == 1
        and predictions[0]["_record"] == "mine"
    )
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("labels", "predicted"), [([], 0), ([(n, 1) for n in range(8)], 1)]
)
def test_handles_empty_or_single_class_labels(spark, labels, predicted):
    documents_df = make_documents_df(spark, [f"text {n}" for n in range(8)])
    predictions = score_toxicity(
        documents_df, fit_toxicity(documents_df, make_df(spark, LABELS_SCHEMA, labels))
    ).collect()
    assert all(
        row.predicted == predicted and 0 <= row.score <= 1 for row in predictions
    )


def test_scores_are_calibrated_on_held_out_documents(spark, tables):
    predictions_df = queries.toxicity_scores(spark, tables).join(
        queries.read_table(spark, tables, "labels"), "doc_id"
    )
    held_out = (
        predictions_df.where("held_out")
        .select("score", "predicted", "toxic")
        .toPandas()
    )
    assert (
        2
        * (held_out.predicted & held_out.toxic).sum()
        / (held_out.predicted + held_out.toxic).sum()
        >= 0.8
    )
    assert held_out.score.mean() == pytest.approx(held_out.toxic.mean(), abs=0.05)
