"""Erase closed accounts from a versioned store of the three raw exports.

The store is a series of generations, each a data folder with the three tables and a cumulative erasure log.
The log is written last and acts as the generation's commit marker. A customer is therefore removed from all three
tables atomically, and an interrupted run can be resumed by rerunning it.

The job deletes no files. It logs the obsolete generations and result versions, which still contain the erased
rows, and their owner deletes them once no reader needs them.
"""

from __future__ import annotations

import logging
import re
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from accountlens.errors import NotPublishedError
from accountlens.functions.rules import DEFAULT_RULES, Rules
from accountlens.jobs.batch import Results, publish_results
from accountlens.plans.erasure import closed_accounts, exclude_customers
from accountlens.session import run_concurrently
from accountlens.sources import filesystem
from accountlens.sources.datasets import DATASETS, Sources
from accountlens.sources.discovery import load_sources
from accountlens.sources.versions import list_obsolete_versions
from accountlens.workspace import materialize, passing_step

logger = logging.getLogger(__name__)

_LOG_TABLE = "erasure_log"
_LOG_SCHEMA = (
    "customer_key string, customer_rows bigint, order_rows bigint, ticket_rows bigint"
)
_GENERATION = re.compile(r"generation-(\d{8})")


@dataclass(frozen=True)
class SourceStore:
    """Versioned store of the raw exports in ``folder``. Supports only one writer at a time."""

    spark: SparkSession
    folder: str

    def create(self, raw: Sources) -> None:
        """Write the exports as the first generation."""
        if self._complete():
            raise FileExistsError(f"{self.folder} holds a store already")
        self.write(raw, self.spark.createDataFrame([], _LOG_SCHEMA))

    def write(self, raw: Sources, log: DataFrame) -> None:
        """Write a new generation."""
        generation = filesystem.join(
            self.folder, f"generation-{max(self._generations(), default=-1) + 1:08d}"
        )
        paths = [
            filesystem.join(generation, f"{dataset.stem}.parquet")
            for dataset in DATASETS
        ]
        run_concurrently(
            self.spark,
            *[partial(table.write.parquet, path) for table, path in zip(raw, paths)],
        )
        log.write.parquet(filesystem.join(generation, _LOG_TABLE))

    def current(self) -> str:
        """Return the path of the latest committed generation."""
        if not (committed := self._complete()):
            raise NotPublishedError(f"No exports are stored in {self.folder}")
        return committed[-1]

    def log(self) -> DataFrame:
        """Read the erasure log: each erased ``customer_key`` and the number of rows removed from each table."""
        return self.spark.read.schema(_LOG_SCHEMA).parquet(
            filesystem.join(self.current(), _LOG_TABLE)
        )

    def retired(self) -> list[str]:
        """Return the paths of non-current generations, including uncommitted ones. They still contain erased rows."""
        return sorted(set(self._generations().values()) - {self.current()})

    def _generations(self) -> dict[int, str]:
        entries = filesystem.entries(self.spark, self.folder)
        matches = ((_GENERATION.fullmatch(entry.name), entry.path) for entry in entries)
        return {int(match[1]): path for match, path in matches if match}

    def _complete(self) -> list[str]:
        paths = self._generations().values()
        return [
            path
            for path in paths
            if filesystem.is_complete(self.spark, filesystem.join(path, _LOG_TABLE))
        ]


def erase_closed_accounts(
    store: SourceStore, cutoff: date, output_folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Erase inactive customers with no activity since ``cutoff`` and return the cumulative erasure log.

    The five batch job results are republished from the remaining rows.
    """
    spark = store.spark
    with passing_step(spark):
        raw = load_sources(spark, store.current())
        closed = materialize(
            closed_accounts(
                Sources(*(d.conform(t) for d, t in zip(DATASETS, raw))), cutoff, rules
            )
        )
        if not closed.isEmpty():
            log = (
                store.log()
                .unionByName(closed)
                .groupBy("customer_key")
                .sum()
                .toDF(*closed.columns)
            )
            store.write(
                Sources(*(exclude_customers(table, closed) for table in raw)), log
            )
        publish_results(load_sources(spark, store.current()), output_folder, rules)
    old_versions = [
        path
        for name in Results._fields
        for path in list_obsolete_versions(spark, output_folder, name)
    ]
    if obsolete_paths := store.retired() + old_versions:
        logger.warning(
            "Remove these folders to finish the erasure: %s", ", ".join(obsolete_paths)
        )
    return store.log()
