from __future__ import annotations

import random
from pathlib import Path

import corpus_pipeline
from accountlens.llm.queries import read_table
from accountlens.workspace import materialize
from tests.helpers import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    encode_with_reference_tokenizer,
    generate_prose,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = ["ka", "lo", "mi", "nu", "ta", "ki", "pa"]


def write_tables(
    spark, data_dir: Path, documents: list[tuple], labels: list[tuple]
) -> str:
    make_df(spark, DOCUMENTS_SCHEMA, documents).write.parquet(
        str(data_dir / "documents.parquet")
    )
    make_df(spark, "doc_id long, toxic int", labels).write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


def test_each_stage_removes_expected_content(spark, tmp_path):
    rng = random.Random(1)
    bodies = {doc_id: generate_prose(rng, SYLLABLES, 60) for doc_id in range(200)}
    toxic_ids = set(range(0, 200, 8))
    footer = generate_prose(rng, SYLLABLES, 30)
    # The two nonsense words are synthetic placeholders for insults.
    texts_by_id = {
        doc_id: body
        + " grobnik zzvark" * (doc_id in toxic_ids)
        + f"\n{footer}" * (doc_id % 3 == 0)
        for doc_id, body in bodies.items()
    }
    # Document 302 is a near-duplicate of document 3 only after the latter's footer is removed.
    texts_by_id |= {300: "это совсем другой язык", 301: None, 302: f"{bodies[3]} kalo"}
    documents = [
        (doc_id, text, "kalo" if doc_id < 300 else None, f"site{doc_id % 2}", 0)
        for doc_id, text in texts_by_id.items()
    ]
    data_dir = write_tables(
        spark,
        tmp_path,
        documents,
        [(doc_id, int(doc_id in toxic_ids)) for doc_id in range(150)],
    )

    documents_df, expected_ids = read_table(spark, data_dir, "documents"), set(
        texts_by_id
    )
    *cleaning_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for (_, stage), removed_ids in zip(
        cleaning_stages, [{300, 301}, toxic_ids, set(), {302}], strict=True
    ):
        documents_df, expected_ids = (
            materialize(stage(spark, documents_df, data_dir)),
            expected_ids - removed_ids,
        )
        assert documents_df.columns == corpus_pipeline.DOCUMENT_COLUMNS
        assert sorted(row.doc_id for row in documents_df.collect()) == sorted(
            expected_ids
        )
    assert all(
        (row.text, row.n_chars) == (bodies[row.doc_id], len(row.text))
        for row in documents_df.collect()
    )

    expected_token_count = sum(
        map(
            len,
            encode_with_reference_tokenizer(
                "byte_bpe_50k.json", [bodies[doc_id] for doc_id in expected_ids], 1
            ),
        )
    )
    assert (
        sum(
            piece.length
            for piece in packing_stage(spark, documents_df, data_dir).collect()
        )
        == expected_token_count
    )


def test_each_stage_handles_edge_case_documents(spark, tmp_path):
    documents = [
        (doc_id, text, "odd", None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2 + [(None,) * 5]
    data_dir = write_tables(
        spark,
        tmp_path,
        documents,
        [(doc_id, 0) for doc_id in range(8)] + [(None, None)],
    )
    documents_df = with_conflicting_columns(
        read_table(spark, data_dir, "documents"),
        "rejected",
        "score",
        "predicted",
        "ids",
    )
    for name, stage in corpus_pipeline.STAGES:
        ids_without_letters = {None, 0, 1, 2} if name == "language_id" else set()
        assert {
            row.doc_id for row in stage(spark, documents_df, data_dir).collect()
        } == {None, *range(8)} - ids_without_letters


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).isEmpty()
