"""Five-stage pipeline that turns raw documents into packed training sequences.

    python corpus_pipeline.py TABLES OUTPUT

``TABLES`` holds the Parquet tables ``documents`` and ``labels``. Each stage's result is written to the shared folder
and read back by the next, so losing an executor only requires rerunning that executor's tasks.

Each stage handles nulls, empty and very long texts, duplicate rows and empty input as defined by its operator. Only the
first stage drops documents for having no text. Columns other than the five in ``DOCUMENT_COLUMNS`` are dropped.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from accountlens.llm.boilerplate import remove_boilerplate
from accountlens.llm.jaccard_join import drop_near_duplicates
from accountlens.llm.language import fit_language_model, identify_languages
from accountlens.llm.packing import pack_mixture
from accountlens.llm.queries import load_packing_vocabulary, read_table
from accountlens.llm.toxicity import fit_toxicity, score_toxicity
from accountlens.session import build_session
from accountlens.workspace import materialize

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the corpus languages or contain no letters."""
    return (
        identify_languages(docs, fit_language_model(docs))
        .filter(~col("rejected"))
        .select(DOCUMENT_COLUMNS)
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a nearest-neighbour vote over the labelled examples."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return (
        score_toxicity(docs, model)
        .filter(col("predicted") == 0)
        .select(DOCUMENT_COLUMNS)
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated across documents from the same source, and recompute ``n_chars``."""
    cleaned = remove_boilerplate(docs, host="source")
    return cleaned.withColumn("n_chars", length("text").cast("long")).select(
        DOCUMENT_COLUMNS
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs).select(DOCUMENT_COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk the documents, then pack the chunks into context windows using the corpus's source mixture."""
    return pack_mixture(docs, load_packing_vocabulary()).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("line_dedup", strip_boilerplate),
    ("near_duplicates", keep_one_of_each_group),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed chunks."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    for _, stage in cleaning_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output, compression="zstd")


if __name__ == "__main__":
    main()
