"""Versioning for published results, so a run can replace earlier output without deleting anything.

Each write goes to a new, numbered subfolder of the result's folder and becomes visible once complete. Readers therefore
see the previous result while a run is in progress or after it fails. A ``version`` replaces the whole result, while
a ``patch`` replaces only the partitions it contains. Only one job may publish a given result at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from accountlens.errors import PublishError, reported_as
from accountlens.sources import filesystem

_VERSION_NAME_PATTERN = re.compile(r"(?P<kind>version|patch)-(?P<number>\d{8})")


@contextmanager
def next_version(
    spark: SparkSession, folder: str, name: str, is_patch: bool = False
) -> Iterator[str]:
    """Yield the output path for a result's next version. Raise if its folder contains anything other than versions."""
    if not name.strip("./"):
        raise ValueError("A result needs a name of its own inside the output folder")
    path = filesystem.join(folder, name)
    next_number = 0
    with reported_as(PublishError, f"Could not publish {name} to {path}"):
        for entry in filesystem.iter_entries(spark, path):
            if not (match := _VERSION_NAME_PATTERN.fullmatch(entry.name)):
                raise PublishError(
                    f"Could not publish {name}: {path} holds {entry.name}, which is no earlier result"
                )
            next_number = max(next_number, int(match["number"]) + 1)
        yield filesystem.join(
            path, f"{'patch' if is_patch else 'version'}-{next_number:08d}"
        )


def list_live_versions(
    spark: SparkSession, folder: str, name: str
) -> dict[str, list[str]]:
    """Map each live version of a result to the paths to read, newest first. Return an empty dict if there are none."""
    live_versions: dict[str, list[str]] = {}
    seen_partitions: set[str] = set()
    for kind, version_path in _list_versions_newest_first(spark, folder, name):
        if not filesystem.is_complete(spark, version_path):
            continue
        if kind == "version":
            return live_versions or {version_path: [version_path]}
        for partition in filesystem.iter_entries(spark, version_path):
            if partition.name not in seen_partitions:
                seen_partitions.add(partition.name)
                live_versions.setdefault(version_path, []).append(partition.path)
    return live_versions


def list_obsolete_versions(spark: SparkSession, folder: str, name: str) -> list[str]:
    """List the superseded and incomplete versions of a result, which are safe to delete while no job is running."""
    live_versions = list_live_versions(spark, folder, name)
    return sorted(
        path
        for _, path in _list_versions_newest_first(spark, folder, name)
        if path not in live_versions
    )


def _list_versions_newest_first(
    spark: SparkSession, folder: str, name: str
) -> list[tuple[str, str]]:
    entries = filesystem.iter_entries(spark, filesystem.join(folder, name))
    matches = (
        (_VERSION_NAME_PATTERN.fullmatch(entry.name), entry.path) for entry in entries
    )
    versions = [
        (match["number"], match["kind"], path) for match, path in matches if match
    ]
    return [(kind, path) for _, kind, path in sorted(versions, reverse=True)]
