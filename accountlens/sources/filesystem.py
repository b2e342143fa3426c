"""Path utilities built on the Hadoop FileSystem API, for uniform access to local folders, HDFS and object stores."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


class Entry(NamedTuple):
    """A file or folder in a directory listing."""

    name: str
    path: str
    size: int


def join(folder: str, *segments: str) -> str:
    """Append segments to a path or URI."""
    return "/".join([str(folder).rstrip("/"), *segments])


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, including its file system scheme."""
    fs, hadoop_path = resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the OS path for a local or mounted ``path``, or None if it is on another file system."""
    fs, hadoop_path = resolve(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def get_uri_depth(spark: SparkSession, path: str) -> int:
    """Count the segments in the fully qualified URI of ``path``, including its scheme and host."""
    fs, hadoop_path = resolve(spark, path)
    return sum(
        1 for segment in fs.makeQualified(hadoop_path).toString().split("/") if segment
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, join(folder, SUCCESS_MARKER))


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Create the ``_SUCCESS`` marker to signal that all writes to ``folder`` have completed."""
    fs, hadoop_path = resolve(spark, join(folder, SUCCESS_MARKER))
    fs.create(hadoop_path, False).close()


def iter_entries(spark: SparkSession, path: str) -> Iterator[Entry]:
    """Lazily yield a folder's non-hidden entries in arbitrary order. If ``path`` is a file, yield that file."""
    fs, hadoop_path = resolve(spark, path)
    for status in fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ():
        full_path = status.getPath().toString()
        if not (name := full_path.rsplit("/", 1)[-1]).startswith(("_", ".")):
            yield Entry(name, full_path, status.getLen())


def entries(spark: SparkSession, path: str) -> list[Entry]:
    """Return all entries from :func:`iter_entries`, sorted by name."""
    return sorted(iter_entries(spark, path))


@contextmanager
def open_lines(spark: SparkSession, path: str) -> Iterator[Iterator[str]]:
    """Open a plain or compressed UTF-8 file as a lazy line iterator. Intended for reading the first few lines."""
    fs, hadoop_path = resolve(spark, path)
    codec = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        fs.getConf()
    ).getCodec(hadoop_path)
    stream = fs.open(hadoop_path)
    java_io = spark._jvm.java.io
    try:
        reader = java_io.InputStreamReader(
            codec.createInputStream(stream) if codec else stream, "UTF-8"
        )
        yield iter(java_io.BufferedReader(reader).readLine, None)
    finally:
        stream.close()
