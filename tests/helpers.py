"""Helpers for building test inputs and comparing results."""

from __future__ import annotations

import csv
import io
import math
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from accountlens.queries.sql import load_sql
from accountlens.sources.datasets import SOURCE_ROW, Dataset
from accountlens.sources.stored import StoredTable


def make_df(spark: SparkSession, schema: str, records: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from a DDL schema and tuples."""
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, record)) for record in records], to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct)


def make_export_table(dataset: Dataset, records: Iterable[Mapping]) -> pa.Table:
    """Create an Arrow export table with the records numbered in order. Omitted columns are null."""
    numbered = [
        {SOURCE_ROW: row_number, **record}
        for row_number, record in enumerate(records, start=1)
    ]
    return pa.Table.from_pylist(numbered, to_arrow_schema(dataset.schema))


def make_export_df(
    spark: SparkSession, dataset: Dataset, records: Iterable[Mapping] = ()
) -> DataFrame:
    return spark.createDataFrame(make_export_table(dataset, records), dataset.schema)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, converting decimals to floats."""
    selected = df.select(*columns) if columns else df
    return _sort_records(tuple(row) for row in selected.collect())


def get_latest_version(output_folder: Path) -> Path:
    """Return the path of the latest version that has a ``_SUCCESS`` marker."""
    return max(output_folder.glob("*/_SUCCESS")).parent


def read_published_csv(output_folder: Path, subfolder: str = "") -> list[dict]:
    """Read the latest CSV output, or one group's subfolder, without Spark, as an external consumer would."""
    records = []
    for part_file in sorted(
        (get_latest_version(output_folder) / subfolder).glob("*.csv")
    ):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a tolerance of 1e-9."""
    actual = _sort_records(actual)
    expected = _sort_records(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def run_sql(statement: str, folder: str) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in a folder."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(statement))


def run_sql_to_pandas(name: str, folder: str) -> pd.DataFrame:
    """Run the named SQL query and return a pandas DataFrame, with decimals cast to floats."""
    table = run_sql(load_sql(name), folder)
    fields = [
        field.with_type(pa.float64()) if pa.types.is_decimal(field.type) else field
        for field in table.schema
    ]
    return table.cast(pa.schema(fields)).to_pandas()


def assert_matches_sql(df: DataFrame, name: str, folder: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the result of the named SQL query."""
    actual = df.toArrow()
    expected = run_sql(load_sql(name), folder)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(
        *(zip(*table.to_pydict().values()) for table in (actual, expected))
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return get_physical_plan(df).split("== Initial Plan ==")[0]


def count_scanned_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total output rows of its Parquet scans, according to Spark's SQL metrics."""
    listener_bus = spark._jsc.sc().listenerBus()
    status_store = spark._jsparkSession.sharedState().statusStore()

    def to_list(scala_seq) -> list:
        return [scala_seq.apply(index) for index in range(scala_seq.size())]

    def get_latest_execution_id() -> int:
        listener_bus.waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    previous_id, total = get_latest_execution_id(), 0
    action()
    for execution_id in range(previous_id + 1, get_latest_execution_id() + 1):
        metrics_text = status_store.executionMetrics(execution_id).mkString("\n")
        scans = [
            node
            for node in to_list(status_store.planGraph(execution_id).allNodes())
            if "Scan parquet" in node.name()
        ]
        for metric in (metric for scan in scans for metric in to_list(scan.metrics())):
            if metric.name() == "number of output rows":
                row_counts = re.findall(
                    rf"(?m)^{metric.accumulatorId()} -> ([\d,]+)", metrics_text
                )
                total += sum(int(value.replace(",", "")) for value in row_counts)
    return total


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_before_writing(name: str, batch_id: int) -> Iterator[None]:
    """Raise :class:`Stopped` just before batch ``batch_id`` is appended to the named table."""
    original_append = StoredTable.append

    def append_or_stop(
        table: StoredTable, current_batch_id: int, batch: DataFrame
    ) -> bool:
        if (table.name, current_batch_id) == (name, batch_id):
            raise Stopped
        return original_append(table, current_batch_id, batch)

    with mock.patch.object(StoredTable, "append", append_or_stop):
        yield


def _sort_records(records: Iterable[Sequence]) -> list[tuple]:
    def sort_key(record: tuple) -> tuple:
        non_numeric = [
            repr(value) for value in record if not isinstance(value, int | float)
        ]
        return (
            non_numeric,
            [value for value in record if isinstance(value, int)],
            [v for v in record if isinstance(v, float)],
        )

    normalized = (
        tuple(float(value) if isinstance(value, Decimal) else value for value in record)
        for record in records
    )
    return sorted(normalized, key=sort_key)


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, int | float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
