"""Entity resolution and version history for CRM customer records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    length,
    lit,
    max_by,
    nullif,
    struct,
    when,
)

from accountlens.functions.aggregates import total
from accountlens.functions.rules import DEFAULT_RULES, Rules, value_tier
from accountlens.functions.text import column_named, name_key, title_case, trim_key
from accountlens.operators.components import connected_components
from accountlens.operators.edit_distance import find_similar_pairs
from accountlens.operators.joins import lookup_join, salted_join
from accountlens.operators.sequences import scan_in_order
from accountlens.plans.cleaning import clean_customers
from accountlens.plans.profile import (
    SCORE_SUM_COLUMNS,
    mean_score,
    order_summary,
    score_sums,
)
from accountlens.sources.datasets import SOURCE_ROW
from accountlens.workspace import materialize

TRACKED_COLUMNS = ("region", "segment", "account_owner", "contract_tier", "active_flag")


def customer_version_history(
    customers: DataFrame, tracked_columns: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Build an SCD Type 2 history per customer id, starting a new version whenever a tracked column changes.

    A version is valid from the ``source_row`` that started it up to the one that started the next.
    """
    states = customers.dropna(subset="customer_id").select(
        "customer_id", SOURCE_ROW, struct(*tracked_columns).alias("state")
    )
    with_previous = scan_in_order(
        states, ["customer_id"], [SOURCE_ROW], previous={"state_before": "state"}
    )
    version_starts = with_previous.filter(~col("state").eqNullSafe(col("state_before")))

    # Each new version closes the previous one. A sentinel row per id, sorted last, emits the current version.
    is_current_flags = when(col("state_before").isNull(), lit([False, True])).otherwise(
        lit([False])
    )
    version_ends = scan_in_order(
        version_starts.select(
            "customer_id",
            explode(is_current_flags).alias("is_current"),
            SOURCE_ROW,
            struct("state.*", col(SOURCE_ROW).alias("valid_from_row")).alias("started"),
            lit(1).alias("one"),
        ),
        ["customer_id"],
        ["is_current", SOURCE_ROW],
        sums={"mark_no": "one"},
        previous={"ended": "started"},
    )
    return version_ends.filter(col("mark_no") > 1).select(
        "customer_id",
        (col("mark_no") - 1).cast("int").alias("version_no"),
        "ended.*",
        when(~col("is_current"), col(SOURCE_ROW)).alias("valid_to_row"),
        "is_current",
    )


def with_identity_keys(customers: DataFrame) -> DataFrame:
    """Add ``id_key`` (trimmed id) and ``name_key`` (normalized name) to raw CRM rows. Empty keys become null."""
    keys = {
        "id_key": trim_key(col("customer_id")),
        "name_key": name_key(col("customer_name")),
    }
    return customers.withColumns(
        {name: nullif(key, lit("")) for name, key in keys.items()}
    )


def find_similar_customer_names(
    customers: DataFrame, max_distance: int = 2, min_length: int = 8
) -> DataFrame:
    """Find pairs of name keys in the same country within ``max_distance`` edits, with the raw row count of each.

    Keys shorter than ``min_length`` are excluded because short names often match by chance.
    """
    name_counts = materialize(
        with_identity_keys(customers.dropna(subset="country"))
        .groupBy("country", "name_key")
        .count()
        .filter(length("name_key") >= min_length)
    )
    pairs = find_similar_pairs(name_counts, ["country"], "name_key", max_distance).toDF(
        "country", "key_a", "key_b", "distance"
    )
    for side in "ab":
        pairs = lookup_join(
            pairs,
            name_counts.toDF("country", f"key_{side}", f"rows_{side}"),
            ["country", f"key_{side}"],
        )
    return pairs


def cluster_customer_identities(customers: DataFrame) -> DataFrame:
    """Cluster raw CRM rows into companies by transitively matching on id, or on name within a country."""
    return with_company_size(_resolve_company_members(customers)).select(
        SOURCE_ROW, "customer_id", "company_row", "company_size"
    )


def build_company_profile(
    orders: DataFrame,
    customers: DataFrame,
    tickets: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build one profile per company from the cleaned orders and tickets of all trimmed ids in its raw CRM rows.

    The name comes from the latest row. Unlike in the customer profile, duplicate CRM rows cause no join fan-out.
    """
    ticket_summary = tickets.groupBy(trim_key(col("customer_id")).alias("id_key")).agg(
        count("ticket_id").alias("ticket_count"), *score_sums()
    )
    activity = (
        order_summary(orders)
        .withColumnRenamed("customer_id", "id_key")
        .join(ticket_summary, "id_key", "full")
    )
    member_ids = (
        _resolve_company_members(customers)
        .groupBy("company_row", "id_key")
        .agg(F.max(SOURCE_ROW).alias(SOURCE_ROW))
    )
    companies = (
        lookup_join(member_ids, activity, ["id_key"])
        .groupBy("company_row")
        .agg(
            F.max(SOURCE_ROW).alias(SOURCE_ROW),
            count("id_key").alias("customer_ids"),
            total("order_count").alias("order_count"),
            total("total_net_revenue").alias("total_net_revenue"),
            total("ticket_count").alias("ticket_count"),
            *[F.sum(name).alias(name) for name in SCORE_SUM_COLUMNS],
        )
        .withColumn("avg_satisfaction_score", mean_score())
        .drop(*SCORE_SUM_COLUMNS)
    )
    return companies.join(
        customers.select(SOURCE_ROW, "customer_name"), SOURCE_ROW
    ).select(
        "company_row",
        title_case(col("customer_name")).alias("customer_name"),
        *companies.drop("company_row", SOURCE_ROW).columns,
        value_tier(col("total_net_revenue"), rules).alias("value_tier"),
    )


def build_golden_records(customers: DataFrame) -> DataFrame:
    """Merge each company's raw CRM rows into one cleaned record, taking the latest non-null value per column.

    ``filled_columns`` lists the columns filled from an older row, and ``disputed_columns`` those with conflicting
    values; both are comma-separated. Values are trimmed and blanks are treated as null.
    """
    columns = customers.drop(SOURCE_ROW).columns
    trimmed = customers.withColumns(
        {name: nullif(trim_key(column_named(name)), lit("")) for name in columns}
    )
    members = with_company_row(
        clean_customers(trimmed),
        _build_shared_key_edges(_materialize_identity_keys(customers)),
    )

    latest_values = []
    filled_columns = []
    conflicting_columns = []
    for name in columns:
        value = column_named(name)
        non_null_row = when(value.isNotNull(), col(SOURCE_ROW))
        latest_values.append(max_by(value, non_null_row).alias(name))
        filled_columns.append(when(F.max(non_null_row) < F.max(SOURCE_ROW), name))
        conflicting_columns.append(when(F.min(value) != F.max(value), name))
    return members.groupBy("company_row").agg(
        count("*").alias("company_size"),
        *latest_values,
        concat_ws(",", *filled_columns).alias("filled_columns"),
        concat_ws(",", *conflicting_columns).alias("disputed_columns"),
    )


def with_company_row(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``company_row``: the lowest ``source_row`` in the row's connected component, or its own if isolated."""
    components = connected_components(edges).toDF(SOURCE_ROW, "company_row")
    return df.join(components, SOURCE_ROW, "left").withColumn(
        "company_row", coalesce("company_row", SOURCE_ROW)
    )


def with_company_size(members: DataFrame) -> DataFrame:
    """Add ``company_size``. Most companies have a single row, so only multi-row companies are aggregated."""
    non_root_members = members.filter(col(SOURCE_ROW) != col("company_row"))
    sizes = non_root_members.groupBy("company_row").agg(
        (count("*") + 1).alias("company_size")
    )
    return lookup_join(members, sizes, ["company_row"]).fillna({"company_size": 1})


def _resolve_company_members(customers: DataFrame) -> DataFrame:
    identity_keys = _materialize_identity_keys(customers)
    return with_company_row(identity_keys, _build_shared_key_edges(identity_keys))


def _materialize_identity_keys(customers: DataFrame) -> DataFrame:
    return materialize(
        with_identity_keys(customers).select(
            SOURCE_ROW, "customer_id", "id_key", "country", "name_key"
        )
    )


def _build_shared_key_edges(df: DataFrame) -> DataFrame:
    return _build_edges_by_keys(df, ["id_key"]).unionByName(
        _build_edges_by_keys(df, ["country", "name_key"])
    )


def _build_edges_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Link each row to the first row with the same keys, producing one edge per row rather than one per pair."""
    keyed = df.dropna(subset=list(keys))
    groups = keyed.groupBy(*keys).agg(
        F.min(SOURCE_ROW).alias("first_row"), count("*").alias("rows")
    )
    edges = salted_join(
        keyed, groups.filter(col("rows") > 1), keys, col(SOURCE_ROW), "inner"
    )
    return edges.select(SOURCE_ROW, "first_row")
