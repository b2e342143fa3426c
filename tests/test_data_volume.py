"""Tests that jobs avoid unnecessary shuffles, broadcasts and streaming state. All test data is synthetic."""

from __future__ import annotations

import re
from contextlib import suppress
from pathlib import Path
from unittest import mock

from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from accountlens.incremental.merge import merge_orders, get_orders_table
from accountlens.incremental.profile import refresh_profile, get_profile_table
from accountlens.models.matching import link_customers
from accountlens.models.recommendations import category_recommendations
from accountlens.operators.sequences import scan_in_order
from accountlens.plans.cleaning import clean_sources
from accountlens.plans.lifecycle import profile_snapshots
from accountlens.queries.profile import clean_orders
from accountlens.queries.warehouse import REPORTING_PERIOD
from accountlens.sources.csv_export import load_csv
from accountlens.sources.datasets import CUSTOMERS, ORDERS, TICKETS, Dataset, Sources
from accountlens.sources.published import write_csv_per_group
from accountlens.streaming.alerts import start_tier_alerts, tier_alerts
from accountlens.streaming.follow_ups import (
    start_tickets_after_orders,
    tickets_after_orders,
)
from accountlens.streaming.orders import (
    daily_region_revenue,
    get_emitted_orders_table,
    start_clean_orders,
    start_daily_region_revenue,
)
from accountlens.streaming.repeats import deduplicate_batch, get_seen_orders_table
from accountlens.streaming.runtime import read_landing_stream
from tests.helpers import (
    make_export_df,
    make_df,
    get_latest_version,
    get_physical_plan,
    rows,
)


def measure_shuffle_bytes(spark, action) -> tuple[int, object]:
    """Run ``action`` and return the total size of its shuffle files in bytes, along with its result."""
    local_dirs = [
        Path(local_dir)
        for local_dir in spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .getLocalDiskDirs()
    ]

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in local_dir.glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    result = action()
    shuffle_bytes = 0
    for path in list_shuffle_files() - existing_files:
        with suppress(FileNotFoundError):
            shuffle_bytes += path.stat().st_size
    return shuffle_bytes, result


def measure_max_broadcast_rows(spark, action) -> tuple[int, object]:
    """Run ``action`` and return the row count of its largest broadcast (from Spark metrics), along with its result."""
    listener_bus = spark._jsc.sc().listenerBus()
    status_store = spark._jsparkSession.sharedState().statusStore()

    def filter_by_name(scala_seq, name: str) -> list:
        return [
            item
            for item in map(scala_seq.apply, range(scala_seq.size()))
            if item.name() == name
        ]

    def get_latest_execution_id() -> int:
        listener_bus.waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    previous_execution_id, result, row_counts = (
        get_latest_execution_id(),
        action(),
        ["0"],
    )
    for execution_id in range(previous_execution_id + 1, get_latest_execution_id() + 1):
        metrics_text = status_store.executionMetrics(execution_id).mkString("\n")
        for exchange in filter_by_name(
            status_store.planGraph(execution_id).allNodes(), "BroadcastExchange"
        ):
            for metric in filter_by_name(exchange.metrics(), "number of output rows"):
                row_counts += re.findall(
                    rf"(?m)^{metric.accumulatorId()} -> ([\d,]+)", metrics_text
                )
    return max(int(count.replace(",", "")) for count in row_counts), result


def generate_export(spark, dataset: Dataset, count: int, **columns: str):
    """Generate an export with ``count`` rows from SQL expressions over ``id``. Unspecified columns are null."""
    column_exprs = [
        expr(columns.get(name, "null")).cast("string").alias(name)
        for name in dataset.columns
    ]
    return spark.range(count, numPartitions=2).select(
        col("id").alias("source_row"), *column_exprs
    )


def test_recommendations_do_not_shuffle_customer_category_scores(spark):
    orders_df = spark.range(15_000).selectExpr(
        "string(id % 3000) AS customer_id",
        "string(pmod(hash(id), 150)) AS product_category",
        "timestamp_ntz'2024-05-05' AS order_date",
    )
    period = REPORTING_PERIOD
    shuffle_bytes, result_df = measure_shuffle_bytes(
        spark, lambda: category_recommendations(orders_df, period, period.end)
    )
    assert (
        result_df.count() == 9_000
        and result_df.join(orders_df, ["customer_id", "product_category"]).isEmpty()
    )
    assert shuffle_bytes < 4_000_000


def test_record_linkage_does_not_shuffle_candidate_pairs_of_large_block(spark):
    customers_df = generate_export(
        spark,
        CUSTOMERS,
        1_500,
        customer_name="'Acme'",
        employee_count="id",
        country="id",
        industry="id",
    )
    shuffle_bytes, linked_rows = measure_shuffle_bytes(
        spark, lambda: link_customers(customers_df).orderBy("source_row").collect()
    )
    assert [row.best_match_row for row in linked_rows] == [1] + [0] * 1_499
    assert shuffle_bytes < 3_000_000


def test_local_partitioned_csv_matches_spark_writer_without_sidecar_files(
    spark, tmp_path
):
    texts = [
        " pad ",
        "a,b",
        'say "hi"',
        "two\nlines",
        "C:\\",
        "#x",
        "工房",
        "50%/x=y",
        "",
        None,
    ]
    records = [(key, n, text) for key in texts[:-2] for n, text in enumerate(texts)]
    df = make_df(spark, "key string, n int, text string", records)
    write_csv_per_group(df, df.select("key").distinct(), str(tmp_path), "own", ["n"])
    with mock.patch(
        "accountlens.sources.filesystem.mounted_path", return_value=None, create=True
    ):
        write_csv_per_group(
            df, df.select("key").distinct(), str(tmp_path), "sparks", ["n"]
        )

    def read_partitions(name: str) -> dict[str, bytes]:
        return {
            partition.name: b"".join(
                part.read_bytes().split(b"n,text\n")[1]
                for part in sorted(partition.glob("part-*"))
            )
            for partition in get_latest_version(tmp_path / name).glob("key=*")
        }

    assert len(read_partitions("own")) == 8 and read_partitions(
        "own"
    ) == read_partitions("sparks")
    assert not list(get_latest_version(tmp_path / "own").glob("key=*/.*"))


def test_loaded_csv_does_not_recompute_unquoting(spark, tmp_path):
    (tmp_path / "export.csv").write_text(
        'a,b\n"x ""y""",\n"","one\n,,plain,\n\n,\nend"\n'
    )
    loaded_df = load_csv(spark, str(tmp_path / "export.csv"), markers=())
    assert [row[1:] for row in loaded_df.orderBy("source_row").collect()] == [
        ('x "y"', None),
        ("", "one\n,,plain,\n\n,\nend"),
    ]
    assert "regexp_extract" not in get_physical_plan(loaded_df)


def test_redelivered_batch_is_detected_without_shuffling_its_rows(spark, tmp_path):
    batch_df = generate_export(
        spark,
        ORDERS,
        20_000,
        order_id="id",
        sales_rep="sha2(string(id), 512) || sha2(string(-id), 512)",
    )
    merge_orders(batch_df, str(tmp_path))
    shuffle_bytes, _ = measure_shuffle_bytes(
        spark, lambda: merge_orders(batch_df, str(tmp_path))
    )
    assert shuffle_bytes < 20_000 * 128
    assert get_orders_table(spark, str(tmp_path)).read().count() == 20_000


def round_trip_landing(df, landing_dir: Path):
    df.write.parquet(str(landing_dir))
    return read_landing_stream(df.sparkSession, str(landing_dir), df.schema)


def test_order_stream_keeps_no_ids_in_state_store(spark, tmp_path):
    orders_df = generate_export(spark, ORDERS, 30, order_id="nullif(id % 10, 0)")
    start_clean_orders(
        round_trip_landing(orders_df.union(orders_df), tmp_path / "orders"),
        str(tmp_path),
    ).awaitTermination()
    assert sorted(
        rows(get_emitted_orders_table(spark, str(tmp_path)).read(), "source_row")
    ) == [(n,) for n in range(10)]
    assert not list(tmp_path.glob("*_checkpoint/state/*"))


def test_revenue_stream_keeps_no_ids_in_state_store(spark, tmp_path):
    order_exprs = {
        "customer_id": "'K'",
        "order_date": "'2024-05-05'",
        "order_amount": "2",
    }
    stream = round_trip_landing(
        generate_export(spark, ORDERS, 30, order_id="id % 10", **order_exprs),
        tmp_path / "orders",
    )
    customers_df = make_export_df(
        spark, CUSTOMERS, [{"customer_id": "K", "region": "North"}]
    )
    start_daily_region_revenue(stream, customers_df, str(tmp_path)).awaitTermination()
    assert rows(
        daily_region_revenue(spark, str(tmp_path)).read(), "orders", "net_revenue"
    ) == [(10, 20.0)]
    assert not list(tmp_path.glob("*_checkpoint/state/*"))


def test_large_batch_ids_are_not_broadcast_even_if_highly_compressible(spark, tmp_path):
    seen_table = get_seen_orders_table(get_emitted_orders_table(spark, str(tmp_path)))
    deduplicate_batch(
        generate_export(spark, ORDERS, 10, order_id="nullif(id, 0)"), 0, seen_table
    )
    batch_df = generate_export(
        spark, ORDERS, 300_020, order_id="nullif(id % 300000, 0)"
    )
    agg_exprs = F.count("*"), F.min("source_row"), F.max("source_row")
    max_broadcast_rows, stats = measure_max_broadcast_rows(
        spark, lambda: rows(deduplicate_batch(batch_df, 1, seen_table).agg(*agg_exprs))
    )
    assert stats == [(299_990, 10, 299_999)]
    assert 0 < max_broadcast_rows < 1_000


def test_revenue_stream_does_not_broadcast_large_region_lookup(spark, tmp_path):
    order_exprs = {
        "order_id": "id",
        "customer_id": "id",
        "order_date": "'2024-05-05'",
        "order_amount": "id",
    }
    stream = round_trip_landing(
        generate_export(spark, ORDERS, 300_000, **order_exprs), tmp_path / "orders"
    )
    customers_df = generate_export(
        spark, CUSTOMERS, 300_000, customer_id="id", region="id % 2"
    )
    max_broadcast_rows, _ = measure_max_broadcast_rows(
        spark,
        lambda: start_daily_region_revenue(
            stream, customers_df, str(tmp_path)
        ).awaitTermination(),
    )
    revenue = rows(
        daily_region_revenue(spark, str(tmp_path)).read(),
        "region",
        "orders",
        "net_revenue",
    )
    assert revenue == [
        (str(region), 150_000, sum(range(region, 300_000, 2))) for region in (0, 1)
    ]
    assert max_broadcast_rows < 1_000


def test_ticket_stream_keeps_no_ids_in_state_store(spark, tmp_path):
    orders_df = generate_export(
        spark,
        ORDERS,
        10,
        order_id="id % 5",
        customer_id="id",
        order_date="'2024-05-05'",
    )
    tickets_df = generate_export(
        spark, TICKETS, 10, customer_id="id", created_date="'2024-05-08'"
    )
    streams = round_trip_landing(orders_df, tmp_path / "orders"), round_trip_landing(
        tickets_df, tmp_path / "tickets"
    )
    start_tickets_after_orders(*streams, str(tmp_path)).awaitTermination()
    assert rows(
        tickets_after_orders(spark, str(tmp_path)).read(),
        "tickets",
        "tickets_after_order",
    ) == [(10, 5)]
    assert not list(tmp_path.glob("*_checkpoint/state/*"))


def test_tier_alerts_scan_orders_once_for_both_tiers(spark, tmp_path):
    orders_df = generate_export(
        spark, ORDERS, 30, order_id="id", customer_id="'K'", order_amount="500"
    )
    scanned_row_counts = []

    def scan_spy(ordered_df, *args, **kwargs):
        scanned_row_counts.append(ordered_df.count())
        return scan_in_order(ordered_df, *args, **kwargs)

    with mock.patch("accountlens.streaming.alerts.scan_in_order", scan_spy):
        start_tier_alerts(
            round_trip_landing(orders_df, tmp_path / "orders"), str(tmp_path)
        ).awaitTermination()
    assert rows(
        tier_alerts(spark, str(tmp_path)).read(), "value_tier", "source_row"
    ) == [("High", 19), ("Medium", 1)]
    assert scanned_row_counts == [30]


def test_orders_with_unique_ids_are_cleaned_without_shuffle(spark, tmp_path):
    orders_df = generate_export(
        spark,
        ORDERS,
        20_010,
        order_id="nullif(id % 20000, 0)",
        sales_rep="sha2(string(id), 512)",
    )
    orders_df.write.parquet(str(tmp_path / "orders_source.parquet"))
    cleaned_df = clean_orders(spark, str(tmp_path))
    shuffle_bytes, arrow_table = measure_shuffle_bytes(spark, cleaned_df.toArrow)
    assert sorted(arrow_table["source_row"].to_pylist()) == list(range(20_000))
    assert shuffle_bytes < 20_000 * 64


def test_incremental_refresh_shuffles_order_ids_but_not_other_columns(spark, tmp_path):
    long_id_expr = (
        "concat_ws('', transform(sequence(1, 400), n -> md5(string(n * 10 + id % 10))))"
    )
    orders_df = generate_export(
        spark, ORDERS, 2_000, order_id="id", customer_id=long_id_expr
    )
    increment = Sources(
        orders_df,
        generate_export(spark, CUSTOMERS, 10, customer_id=long_id_expr),
        make_export_df(spark, TICKETS),
    )
    shuffle_bytes, _ = measure_shuffle_bytes(
        spark, lambda: refresh_profile(increment, 0, str(tmp_path))
    )
    assert (
        rows(get_profile_table(spark, str(tmp_path)).read(), "order_count")
        == [(200,)] * 10
    )
    assert shuffle_bytes < 4_000_000


def test_snapshots_stay_spread_across_partitions_even_if_highly_compressible(spark):
    orders_df = generate_export(
        spark, ORDERS, 1_000, order_id="id", customer_id="id", order_date="'2024-05-05'"
    )
    raw_sources = Sources(
        orders_df,
        generate_export(spark, CUSTOMERS, 1_000, customer_id="id"),
        make_export_df(spark, TICKETS),
    )
    snapshots_df = profile_snapshots(
        clean_sources(raw_sources), [REPORTING_PERIOD.start, REPORTING_PERIOD.end]
    )
    partition_ids = [
        row.task
        for row in snapshots_df.withColumn("task", spark_partition_id()).collect()
    ]
    assert (
        len(partition_ids) == 2_000
        and max(map(partition_ids.count, set(partition_ids))) < 500
    )
