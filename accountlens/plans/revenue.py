"""Revenue breakdowns and trends. All functions take cleaned tables.

Windows run over rows pre-aggregated by day, month or quarter, so the number of periods bounds their size.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    desc,
    floor,
    inline,
    lag,
    lead,
    lit,
    struct,
    when,
    year,
)

from accountlens.functions.aggregates import or_zero, safe_divide, total
from accountlens.functions.dates import Period, day_literal
from accountlens.functions.money import NARROW_TOTAL_TYPE
from accountlens.functions.text import normalize_token
from accountlens.operators.ranking import top_per_group
from accountlens.operators.reshape import fill_gaps
from accountlens.operators.sequences import scan_in_order
from accountlens.plans.profile import get_known_customer_ids, order_summary
from accountlens.workspace import materialize


def filter_orders_in_period(orders: DataFrame, period: Period) -> DataFrame:
    """Return the orders dated within the period that have a non-null customer id."""
    return orders.filter(
        period.holds(col("order_date")) & col("customer_id").isNotNull()
    )


def top_customers_by_region(
    orders: DataFrame, customers: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` customers by revenue in each region, with their share of the region's revenue.

    An id that the CRM lists in two regions is ranked in both.
    """
    customer_revenue = materialize(
        customers.select("region", "customer_id")
        .dropna()
        .distinct()
        .join(order_summary(orders), "customer_id", "left")
        .select(
            "region",
            "customer_id",
            or_zero("total_net_revenue").alias("total_net_revenue"),
        )
    )
    top_customers = top_per_group(
        customer_revenue, ["region"], [desc("total_net_revenue"), "customer_id"], top_n
    )
    region_totals = customer_revenue.groupBy("region").agg(
        F.sum("total_net_revenue").alias("region_revenue")
    )
    share = when(
        col("region_revenue") > 0, safe_divide("total_net_revenue", "region_revenue")
    )
    return top_customers.join(region_totals, "region").select(
        "region",
        "position",
        "customer_id",
        "total_net_revenue",
        share.alias("region_share"),
    )


def revenue_concentration(
    orders: DataFrame, customers: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank CRM customers with positive revenue and assign ABC classes by the cumulative share ranked above them.

    Class A covers the first ``a_percent`` of total revenue, B extends to ``b_percent``, and C is the remainder.
    """
    customer_revenue = (
        order_summary(orders)
        .filter(col("total_net_revenue") > 0)
        .join(get_known_customer_ids(customers), "customer_id")
        .select("customer_id", "total_net_revenue")
        .withColumns({"descending": -col("total_net_revenue"), "one": lit(1)})
    )
    ranked = scan_in_order(
        customer_revenue,
        [],
        ["descending", "customer_id"],
        sums={"position": "one", "cumulative": "total_net_revenue"},
    )
    ranked = ranked.withColumn(
        "all_revenue",
        ranked.agg(F.sum("total_net_revenue").cast(NARROW_TOTAL_TYPE)).scalar(),
    )
    preceding_revenue = col("cumulative").cast(NARROW_TOTAL_TYPE) - col(
        "total_net_revenue"
    ).cast(NARROW_TOTAL_TYPE)

    def is_preceding_share_below(percent: int) -> Column:
        return (
            preceding_revenue.cast(NARROW_TOTAL_TYPE) * 100
            < col("all_revenue") * percent
        )

    return ranked.select(
        "customer_id",
        "position",
        "total_net_revenue",
        safe_divide("cumulative", "all_revenue").alias("cumulative_share"),
        when(is_preceding_share_below(a_percent), "A")
        .when(is_preceding_share_below(b_percent), "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def compute_monthly_category_revenue(orders: DataFrame, period: Period) -> DataFrame:
    """Aggregate rows, non-null order ids and revenue per category and zero-based ``month``, including empty months."""
    monthly_totals = (
        orders.filter(
            period.holds(col("order_date")) & col("product_category").isNotNull()
        )
        .groupBy(
            "product_category", period.month_number(col("order_date")).alias("month")
        )
        .agg(
            count("*").alias("order_rows"),
            count("order_id").alias("orders"),
            total("net_revenue").alias("net_revenue"),
        )
    )
    return fill_gaps(
        monthly_totals, ["product_category"], "month", 0, period.months - 1
    )


def monthly_category_trend(orders: DataFrame, period: Period) -> DataFrame:
    """Compute monthly revenue per category with prior-month, prior-year and year-to-date revenue."""
    monthly_totals = compute_monthly_category_revenue(orders, period).withColumn(
        "order_month", period.month(col("month"))
    )
    category_window = Window.partitionBy("product_category").orderBy("month")
    ytd_window = Window.partitionBy("product_category", year("order_month")).orderBy(
        "month"
    )
    return monthly_totals.select(
        "product_category",
        "order_month",
        "orders",
        "net_revenue",
        lag("net_revenue", 1).over(category_window).alias("previous_month_revenue"),
        lag("net_revenue", 12).over(category_window).alias("previous_year_revenue"),
        F.sum("net_revenue").over(ytd_window).alias("year_to_date_revenue"),
    )


def revenue_movements(orders: DataFrame, period: Period) -> DataFrame:
    """Break down each quarter's revenue change by new, returning, grown, shrunk, flat and lost customers.

    Quarters are counted from the start of the period, and the first one only serves as a baseline.
    """
    quarter = col("quarter")
    revenue = col("revenue")
    customer_quarters = (
        filter_orders_in_period(orders, period)
        .groupBy(
            "customer_id",
            floor(period.month_number(col("order_date")) / 3).alias("quarter"),
        )
        .agg(total("net_revenue").alias("revenue"))
    )
    customer_window = Window.partitionBy("customer_id").orderBy("quarter")
    customer_quarters = customer_quarters.withColumns(
        {
            "is_new": lag(quarter).over(customer_window).isNull(),
            "before": when(
                lag(quarter).over(customer_window) == quarter - 1,
                lag(revenue).over(customer_window),
            ),
            "stays": lead(quarter).over(customer_window).eqNullSafe(quarter + 1),
        }
    )
    previous_revenue = col("before")
    movement_type = (
        when(col("is_new"), "new")
        .when(previous_revenue.isNull(), "returning")
        .when(revenue > previous_revenue, "grown")
        .when(revenue < previous_revenue, "shrunk")
        .otherwise("flat")
    )

    def build_movement_struct(*values: Column) -> Column:
        names = "quarter", "movement", "previous_revenue", "current_revenue"
        return struct(*[value.alias(name) for value, name in zip(values, names)])

    current_movement = build_movement_struct(
        quarter, movement_type, previous_revenue, revenue
    )
    churn_movement = when(
        ~col("stays"),
        build_movement_struct(quarter + 1, lit("lost"), revenue, lit(None)),
    )
    return (
        customer_quarters.select(inline(array(current_movement, churn_movement)))
        .filter((quarter > 0) & (quarter * 3 < period.months))
        .groupBy(period.month(quarter * 3).alias("quarter_start"), "movement")
        .agg(
            count("*").alias("customers"),
            total("previous_revenue").alias("previous_revenue"),
            total("current_revenue").alias("current_revenue"),
        )
    )


def discount_leakage(orders: DataFrame) -> DataFrame:
    """Compare each sales rep's effective discount rate in a channel with the channel's overall rate.

    Only orders with a positive amount and a discount from 0 to 100 percent are included.
    """
    rep_totals = (
        orders.dropna(subset=["sales_channel", "sales_rep"])
        .filter((col("order_amount") > 0) & col("discount_pct").between(0, 100))
        .groupBy("sales_channel", "sales_rep")
        .agg(
            count("*").alias("orders"),
            F.sum("order_amount").alias("gross_amount"),
            F.sum(col("order_amount") - col("net_revenue")).alias("discount_amount"),
        )
    )
    channel_window = Window.partitionBy("sales_channel")
    return rep_totals.withColumns(
        {
            "effective_pct": 100 * safe_divide("discount_amount", "gross_amount"),
            "channel_pct": 100
            * safe_divide(
                F.sum("discount_amount").over(channel_window),
                F.sum("gross_amount").over(channel_window),
            ),
        }
    )


def receivables_aging(orders: DataFrame, as_of: date) -> DataFrame:
    """Sum pending and overdue revenue per customer and currency, bucketed by order age on ``as_of``."""
    unpaid_orders = orders.filter(
        normalize_token(col("payment_status")).isin("pending", "overdue")
        & col("customer_id").isNotNull()
        & (col("net_revenue") > 0)
    ).withColumn("age", datediff(day_literal(as_of), col("order_date").cast("date")))
    age = col("age")
    buckets = {
        "up_to_30": age <= 30,
        "days_31_to_90": age.between(31, 90),
        "over_90": age > 90,
        "undated": age.isNull(),
    }
    return unpaid_orders.groupBy("customer_id", "currency").agg(
        count("*").alias("unpaid_orders"),
        *[
            total("net_revenue", where=in_bucket).alias(name)
            for name, in_bucket in buckets.items()
        ],
    )
