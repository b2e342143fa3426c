"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    transform,
    xxhash64,
)

from accountlens.functions.text import column_named


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, evaluating it once. Columns with the same name are overwritten."""
    name = unique_column_name(df, "_record")
    temp_df = df.withColumn(name, struct)
    return temp_df.withColumns(
        {field: col(name)[field] for field in temp_df.schema[name].dataType.names}
    ).drop(name)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise do so at each reference in a lambda."""
    return transform(array(value), lambda bound: func(bound))[0]


def serialize_columns(names: Sequence[str]) -> Column:
    """Serialize columns of any type to a hashable, sortable string array, with a sentinel for nulls."""
    return array(
        *[coalesce(column_named(name).cast("string"), lit("\0")) for name in names]
    )


def uniform(*keys: Column | str) -> Column:
    """Hash the keys to a uniform value strictly between 0 and 1 that is deterministic across task retries."""
    return (shiftrightunsigned(xxhash64(*keys), 12) + 0.5) / float(1 << 52)


def sampling_rate(size: int, num_rows: int) -> float:
    """Return the fraction of ``num_rows`` to sample to get slightly more than ``size`` rows with high probability."""
    return (size + 6 * math.sqrt(size) + 20) / max(num_rows, 1)


def bounded_sample(df: DataFrame, key: str, size: int, num_rows: int) -> DataFrame:
    """Sample the ``size`` rows with the lowest key hash out of ``num_rows``, prefiltering to keep the sort small."""
    return (
        df.filter(uniform(key) < sampling_rate(size, num_rows))
        .orderBy(uniform(key), *df.columns)
        .limit(size)
    )


def hash_bucket(num_buckets: Column | int, *keys: Column | str) -> Column:
    """Hash the keys to a bucket id in ``[0, num_buckets)``."""
    return pmod(xxhash64(*keys), lit(num_buckets)).cast("int")


def explode_buckets(num_buckets: Column | int) -> Column:
    """Replicate the row once per bucket id in ``[0, num_buckets)``."""
    return explode(sequence(lit(0), lit(num_buckets).cast("int") - 1))
