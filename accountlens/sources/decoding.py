"""Decode many delivered files with different schemas in parallel.

Spark's readers require one schema for all files and fail on the first corrupt one. Here each file is a row holding
its binary content. Tasks split each file into *blocks* of records, and all further processing uses Spark expressions.
"""

from __future__ import annotations

import csv
import io
import lzma
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from itertools import chain, islice, pairwise
from xml.etree.ElementTree import ParseError

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    array_size,
    col,
    element_at,
    get,
    greatest,
    lit,
    posexplode,
    replace,
    split,
    struct,
    transform,
    url_decode,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from accountlens.sources import filesystem
from accountlens.sources.markers import MISSING_VALUE_MARKERS, null_if_marker
from accountlens.sources.workbook import iter_sheet_rows

# Spark reads thousands of blocks at a time, so each has to stay small.
RECORDS_PER_BLOCK = 128

_BLOCKS_PER_BATCH = 64
_RECORDS_TYPE = pa.list_(pa.list_(pa.string()))
_BLOCK_METADATA_TYPE = pa.struct(
    {
        "header": pa.list_(pa.string()),
        "row_count": pa.int64(),
        "problem": pa.string(),
        "rows_before": pa.int64(),
    }
)
_CORRUPT_FILE_ERRORS = (
    ValueError,
    LookupError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ParseError,
    csv.Error,
    lzma.LZMAError,
    zipfile.BadZipFile,
    zlib.error,
)


def scan_files(spark: SparkSession, path: str) -> DataFrame:
    """Scan ``path`` recursively, returning each file's ``file_id`` (URI), ``folder_id``, ``file_name`` and ``content``.

    ``folder_id`` is the file's parent folder, relative to ``path``.
    """
    binary_files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(str(path))
    )
    non_empty_files = binary_files.select(
        col("_metadata.file_path").alias("file_id"), "content"
    )
    # Spark lists empty files but returns no rows for them. Add them back so that they are not reported as missing.
    uris = [uri.replace(":///", ":/", 1) for uri in binary_files.inputFiles()]
    listed_files = spark.createDataFrame(
        pa.table({"file_id": pa.array(uris, pa.string())})
    )
    empty_files = listed_files.join(non_empty_files, "file_id", "left_anti").withColumn(
        "content", lit(b"")
    )
    return _with_folder_and_name(non_empty_files.unionByName(empty_files), path)


def stream_files(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream files arriving anywhere under ``path``, with the same columns as :func:`scan_files`.

    Spark does not report empty files in a stream.
    """
    rate_limit_options = (
        {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    )
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    file_stream = spark.readStream.load(
        str(path), "binaryFile", schema, recursiveFileLookup=True, **rate_limit_options
    )
    return _with_folder_and_name(
        file_stream.select(col("_metadata.file_path").alias("file_id"), "content"), path
    )


def _with_folder_and_name(files: DataFrame, root: str) -> DataFrame:
    segments = split(url_decode(replace("file_id", lit("+"), lit("%2B"))), "/+")
    root_depth = filesystem.get_uri_depth(files.sparkSession, root)
    folder_segments = F.slice(
        segments,
        root_depth + 1,
        greatest(array_size(segments) - root_depth - 1, lit(0)),
    )
    return files.select(
        "file_id",
        array_join(folder_segments, "/").alias("folder_id"),
        element_at(segments, -1).alias("file_name"),
        "content",
    )


def decode_files(files: DataFrame) -> DataFrame:
    """Replace each file's ``content`` with blocks of records, inferring CSV or XLSX format from ``file_name``.

    Every file yields at least one block. An unreadable file yields an empty block with the error in ``problem``.
    """
    block_fields = [
        StructField("heading", from_arrow_type(_BLOCK_METADATA_TYPE)),
        StructField("records", from_arrow_type(_RECORDS_TYPE)),
    ]
    schema = StructType([*files.drop("content").schema, *block_fields])
    return (
        files.mapInArrow(_decode_batches, schema)
        .select("*", "heading.*")
        .drop("heading")
    )


def get_file_outcomes(blocks: DataFrame) -> DataFrame:
    """Return one row per file, with its ``header`` and ``row_count``, or its ``problem`` if decoding failed."""
    return blocks.where(col("rows_before") == 0).drop("rows_before", "records")


def blocks_to_cells(
    blocks: DataFrame,
    keys: Sequence[str],
    markers: Sequence[str] = MISSING_VALUE_MARKERS,
) -> DataFrame:
    """Return one row per record and header column: ``row_no``, ``column_no``, ``column_name`` and ``value``."""
    cells = _explode_records(blocks).select(
        *keys, "row_no", "fields", posexplode("header").alias("index", "column_name")
    )
    value = null_if_marker(get("fields", "index"), markers)
    return cells.select(
        *keys,
        "row_no",
        (col("index") + 1).alias("column_no"),
        "column_name",
        value.alias("value"),
    )


def blocks_to_table(
    blocks: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    markers: Sequence[str] = MISSING_VALUE_MARKERS,
    rest: str | None = None,
) -> DataFrame:
    """Return one row per record, with ``row_no`` and ``columns`` resolved by name against its file's header.

    Duplicate names resolve to the first occurrence, and missing columns are null. If ``rest`` is given, a column of
    that name holds the record's remaining fields as an array of ``name`` and ``value`` structs.
    """

    def get_field(index: Column) -> Column:
        return null_if_marker(get("fields", index), markers)

    def get_named_field(index: Column) -> Column:
        return struct(
            get("header", index).alias("name"), get_field(index).alias("value")
        )

    column_indices = transform(
        lit(list(columns)), lambda name: array_position("header", name).cast("int") - 1
    )
    extra_indices = array_except(transform("header", lambda _, index: index), "places")
    values = [
        get_field(col("places")[index]).alias(name)
        for index, name in enumerate(columns)
    ]
    if rest:
        values.append(transform("other_places", get_named_field).alias(rest))
    indexed_blocks = blocks.withColumn("places", column_indices).withColumn(
        "other_places", extra_indices
    )
    return _explode_records(indexed_blocks).select(*keys, "row_no", *values)


def _explode_records(blocks: DataFrame) -> DataFrame:
    records = blocks.select("*", posexplode("records").alias("offset", "fields"))
    return records.withColumn("row_no", col("rows_before") + col("offset") + 1)


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        file_metadata = batch.drop_columns("content")
        files = enumerate(zip(batch["file_name"], batch["content"]))
        decoded_blocks = (
            (index, *block)
            for index, (name, content) in files
            for block in _blocks(name.as_py(), content.as_py())
        )
        while chunk := list(islice(decoded_blocks, _BLOCKS_PER_BATCH)):
            file_indices, block_metadata, records = zip(*chunk)
            metadata_batch = file_metadata.take(list(file_indices)).append_column(
                "heading", pa.array(block_metadata, _BLOCK_METADATA_TYPE)
            )
            yield metadata_batch.append_column("records", pa.concat_arrays(records))


def _blocks(file_name: str, content: bytes) -> Iterator[tuple[dict, pa.Array]]:
    """Yield a file's blocks, buffered as Arrow arrays until EOF because any corruption invalidates the whole file."""
    blocks, row_count = [], 0
    try:
        rows = (
            iter_sheet_rows(content)
            if file_name.endswith(".xlsx")
            else _iter_csv_rows(content)
        )
        header = next(rows, None)
        if not header:
            raise ValueError("the file has no header")
        while records := list(islice(rows, RECORDS_PER_BLOCK)):
            blocks.append(pa.array([records], _RECORDS_TYPE))
            row_count += len(records)
        metadata = {"header": header, "row_count": row_count}
    except _CORRUPT_FILE_ERRORS as error:
        blocks, metadata = [], {"problem": f"{type(error).__name__}: {error}"}
    for block_index, block in enumerate(blocks or [pa.array([[]], _RECORDS_TYPE)]):
        yield {**metadata, "rows_before": block_index * RECORDS_PER_BLOCK}, block


def _iter_csv_rows(content: bytes) -> Iterator[list[str]]:
    csv.field_size_limit(max(csv.field_size_limit(), len(content) + 1))
    lines = io.TextIOWrapper(io.BytesIO(content), encoding="utf-8-sig", newline="")
    # Append a blank sentinel line: it parses as an empty record unless an unclosed quoted field consumes it.
    reader = csv.reader(chain(lines, ["\n"]))
    num_fields, next_row = 0, []
    for row, next_row in pairwise(reader):
        num_fields = num_fields or len(row)
        if len(row) > num_fields:
            raise ValueError(
                f"a record before line {reader.line_num} has more fields than the header"
            )
        if row:
            yield row
    if next_row:
        raise ValueError("a quoted field is never closed")
