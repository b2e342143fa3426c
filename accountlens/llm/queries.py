"""Queries that run the corpus operators on full tables with default settings. Each takes ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables ``documents``, ``labels`` and ``embeddings``. Where an operator's output is
large, the query returns sizes and checksums that can be compared across runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    crc32,
    floor,
    length,
    lit,
    sha2,
    size,
    to_json,
    transform,
)

from accountlens.llm import (
    boilerplate,
    byte_bpe,
    exact_search,
    jaccard_join,
    language,
    multi_index,
    packing,
    sharding,
    token_files,
    toxicity,
)
from accountlens.llm.tokenization import Vocabulary, get_tokenizer_path
from accountlens.llm.vectors import filter_valid_vectors
from accountlens.sources import filesystem
from accountlens.workspace import generate_temp_path

SHARDS = 8

# DuckDB reference SQL defining the expected results of two of the queries.
LINE_DEDUP_SQL = """
WITH pages AS (
    SELECT doc_id, source, text, CASE WHEN text <> '' THEN string_split(text, chr(10)) ELSE [] END AS lines,
        count(*) OVER (PARTITION BY source) AS site_pages
    FROM documents
), lines AS (
    SELECT doc_id, source, site_pages, position, line, trim(line, ' ' || chr(9) || chr(13)) AS content
    FROM (SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1) AS position FROM pages)
), counted AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, content) AS line_pages FROM lines
), kept AS (
    SELECT doc_id, string_agg(line, chr(10) ORDER BY position) AS rest, count(*) AS n_kept
    FROM counted
    WHERE content = '' OR line_pages < 3 OR line_pages / site_pages <= 0.01
    GROUP BY doc_id
)
SELECT doc_id, source, CASE WHEN text IS NOT NULL THEN coalesce(rest, '') END AS text,
    len(lines) AS n_lines, len(lines) - coalesce(n_kept, 0) AS n_dropped
FROM pages LEFT JOIN kept USING (doc_id)
"""

EXACT_NEIGHBOURS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 100 = 0 AND c.vec_id <> q.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 10
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(filesystem.join(data_dir, f"{name}.parquet"))


def load_packing_vocabulary() -> Vocabulary:
    """Load the tokenizer and end token id used for sequence packing."""
    return Vocabulary.load(get_tokenizer_path("byte_bpe_50k.json"), end_id=1)


def is_held_out() -> Column:
    """Return a predicate matching the 25% of document ids held out from training for evaluation."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines, detected per source, from each document."""
    cleaned_df = boilerplate.remove_boilerplate(
        read_table(spark, data_dir, "documents"), host="source"
    )
    return cleaned_df.select("doc_id", "source", "text", "n_lines", "n_dropped")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model fitted on the training split."""
    documents = read_table(spark, data_dir, "documents")
    predictions_df = language.identify_languages(
        documents, language.fit_language_model(documents.filter(~is_held_out()))
    )
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with the multilingual byte-level BPE vocabulary."""
    ranks = byte_bpe.load_ranks(get_tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    return byte_bpe.encode(read_table(spark, data_dir, "documents"), ranks).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(btrim(to_json("ids"), lit("[]")), 256).alias("ids_sha256"),
        sha2(byte_bpe.decode("ids", ranks), 256).alias("decoded_sha256"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to eight shards and return each one's shard and slot, plus its shard if a ninth were added."""
    documents = read_table(spark, data_dir, "documents")
    sharded_df = sharding.write_shards(
        documents,
        generate_temp_path(spark, "shards"),
        "doc_id",
        SHARDS,
        identity=["doc_id"],
    )
    text_bytes = coalesce("text", lit("")).cast("binary")
    return sharded_df.select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
        "shard",
        "slot",
        sharding.shard_for_key(col("doc_id"), SHARDS + 1).alias("grown_shard"),
    )


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours of every 100th embedding by inner product, in fixed point (10 fractional bits)."""
    valid_df = filter_valid_vectors(
        read_table(spark, data_dir, "embeddings"), "vec_id", "embedding"
    )
    quantized_df = valid_df.withColumn(
        "vector", transform("vector", lambda x: floor(x.cast("double") * 1024))
    )
    return exact_search.exact_top_k(
        quantized_df, quantized_df.filter(col("id") % 100 == 0), 10, "id", "vector"
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to seekable token files, read them back, and return offsets, token counts and checksums."""
    vocabulary = Vocabulary.load(get_tokenizer_path("word_bpe_49k.json"), end_id=2)
    output_path = generate_temp_path(spark, "tokens")
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"), output_path, vocabulary
    )
    tokens_df = token_files.read_token_files(spark, output_path)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and contributing terms, using a model fitted on the training split."""
    documents = read_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    scored_df = toxicity.score_toxicity(documents, model)
    return scored_df.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        "predicted",
        "terms",
        "evidence",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences that each match the corpus's source mixture, and report the pieces."""
    return build_piece_report(
        packing.pack_mixture(
            read_table(spark, data_dir, "documents"), load_packing_vocabulary()
        )
    )


def build_piece_report(pieces: DataFrame) -> DataFrame:
    """Return the position of each packed piece and a checksum of its token ids."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using Jaccard similarity >= 0.75 on five-word shingles."""
    return jaccard_join.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 approximate nearest neighbours of every 20th embedding, using the multi-index."""
    embeddings = read_table(spark, data_dir, "embeddings")
    index = multi_index.build_index(embeddings)
    return multi_index.search_index(
        index, embeddings.filter(col("vec_id") % 20 == 0), 20
    )
