"""Store a tokenized corpus as seekable Zstandard files with random access to individual documents.

Tasks write files in parallel in the ``seekable.py`` format, each covering a range of document ids. The files are
listed in a Parquet manifest, which Spark commits last. Each task attempt uses unique file names, so orphaned files
from a lost executor never appear in the manifest and are never read. Any ``pyarrow.fs`` file system is supported.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from accountlens.llm.ragged import (
    to_binary_array,
    chunk_batches,
    lengths_to_offsets,
    run_offsets,
)
from accountlens.llm.seekable import FrameReader, FrameWriter
from accountlens.llm.tokenization import ID_FORMAT, Encoder, Vocabulary
from accountlens.operators.sequences import as_of_join
from accountlens.session import get_parallelism
from accountlens.sources import filesystem

MANIFEST = "manifest"

_FILES_SCHEMA = "file string, first_id long, last_id long, documents long, tokens long"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
# Sentinel value stored in place of a null document id.
_NO_ID = -(1 << 63)


def write_token_files(
    documents: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    id_column: str = "doc_id",
    text_column: str = "text",
    tokens_per_file: int = 1 << 27,
    level: int = 3,
) -> None:
    """Tokenize each document, append the end token, and write to a new directory in ascending document id order.

    Null or empty text is stored as just the end token. Null ids sort first. Documents with duplicate ids are all
    written to the same file, ordered by text. Documents are never split, regardless of length. Empty input
    produces an empty manifest. Extra columns are ignored.
    """
    spark = documents.sparkSession
    uri = filesystem.get_uri(spark, path)
    encoder = vocabulary.encoder_per_worker(spark)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        fs.create_dir(root)
        encoded_docs = _encode_batches(batches, encoder())
        pending_doc = next(encoded_docs, None)
        while pending_doc:
            file_name = f"tokens-{uuid.uuid4().hex}.zst"
            with fs.open_output_stream(
                f"{root}/{file_name}", compression=None, buffer_size=1 << 20
            ) as sink:
                writer = FrameWriter(sink, vocabulary.storage_format, level)
                remaining_docs, pending_doc = chain([pending_doc], encoded_docs), None
                for doc_id, ids in remaining_docs:
                    if (
                        writer.tokens >= tokens_per_file
                        and doc_id != writer.doc_ids[-1]
                    ):
                        pending_doc = doc_id, ids
                        break
                    writer.add(doc_id, ids)
                writer.finish()
            entry = {
                "file": file_name,
                "first_id": writer.doc_ids[0],
                "last_id": writer.doc_ids[-1],
            }
            yield pa.RecordBatch.from_pylist(
                [{**entry, "documents": len(writer.doc_ids), "tokens": writer.tokens}]
            )

    manifest_df = (
        documents.select(
            coalesce(col(id_column).cast("long"), lit(_NO_ID)),
            col(text_column).cast("string"),
        )
        .toDF("doc_id", "text")
        .repartitionByRange(get_parallelism(spark), "doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(write_partition, _FILES_SCHEMA)
    )
    # The unpartitioned window is safe because it only processes one row per file.
    start_offset = F.sum("tokens").over(Window.orderBy("first_id")) - col("tokens")
    manifest_df.withColumn("start", start_offset).write.parquet(
        filesystem.join(path, MANIFEST)
    )


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per file with its name, document id range, document and token counts, and start token offset."""
    return spark.read.schema(f"{_FILES_SCHEMA}, start long").parquet(
        filesystem.join(path, MANIFEST)
    )


def read_token_files(
    spark: SparkSession, path: str, doc_ids_df: DataFrame | None = None
) -> DataFrame:
    """Read all documents, or only those whose id is in the first column of ``doc_ids_df``.

    Returns ``doc_id``, ``start`` (token offset within the corpus), ``n_tokens`` and ``ids`` (little-endian unsigned
    32-bit integers). Only the frames of the requested documents are fetched and decompressed, and a checksum
    mismatch fails the job. Requested ids are deduplicated, and null or unknown ids are ignored.
    """
    uri = filesystem.get_uri(spark, path)
    requests_df = read_manifest(spark, path)
    if doc_ids_df is None:
        requests_df = requests_df.repartitionByRange(get_parallelism(spark), "start")
    else:
        distinct_ids_df = doc_ids_df.select(
            doc_ids_df[0].cast("long").alias("doc_id")
        ).distinct()
        matched_df = as_of_join(
            distinct_ids_df, requests_df, [], "doc_id", "first_id", "start"
        )
        requests_df = (
            matched_df.filter("doc_id <= last_id")
            .repartition("file")
            .sortWithinPartitions("doc_id")
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            for start, end in pairwise(run_offsets(batch["start"].to_numpy())):
                file_name = batch["file"][start].as_py()
                with fs.open_input_file(f"{root}/{file_name}") as source:
                    yield from _read_documents(
                        FrameReader(source, file_name), batch.slice(start, end - start)
                    )

    return requests_df.mapInArrow(read_partition, _DOCUMENTS_SCHEMA)


def _encode_batches(
    batches: Iterator[pa.RecordBatch], encoder: Encoder
) -> Iterator[tuple[int, np.ndarray]]:
    for chunk in chunk_batches(batches, "text"):
        ids, offsets = encoder.encode(chunk["text"])
        yield from zip(chunk["doc_id"].to_pylist(), np.split(ids, offsets[1:-1]))


def _read_documents(
    reader: FrameReader, requests: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    frame_indices = np.arange(len(reader.doc_ids))
    if "doc_id" in requests.schema.names:
        frame_indices = frame_indices[
            np.isin(reader.doc_ids, requests["doc_id"].to_numpy())
        ]
    for frame_range, ids in reader.read(frame_indices):
        doc_ids = reader.doc_ids[frame_range]
        starts = reader.token_offsets[frame_range]
        lengths = reader.token_offsets[frame_range + 1] - starts
        yield pa.record_batch(
            {
                "doc_id": pa.array(doc_ids, mask=doc_ids == _NO_ID),
                "start": requests["start"][0].as_py() + starts,
                "n_tokens": lengths,
                "ids": to_binary_array(
                    ids.astype(ID_FORMAT), lengths_to_offsets(lengths)
                ),
            }
        )
