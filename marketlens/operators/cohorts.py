"""Customer acquisition cost payback by monthly cohort and channel."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.dates import month_id
from marketlens.functions.money import round_money, money_sum
from marketlens.labels import UNKNOWN
from marketlens.operators.relational import reconcile, sum_by_key
from marketlens.session import materialize

_COHORT_KEYS = ("cohort_month", "channel")


def cohort_payback(
    financials: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return one row per cohort and month, from acquisition to the latest month with any order.

    A customer's cohort is the month and channel of their first order. Contribution is already net
    of acquisition cost, so `paid_back` is true when the cumulative contribution is non-negative.
    """
    first_order = F.col("first_order")
    is_first_month = F.col("months_since") == 0
    cohort_activity = materialize(
        _monthly_customer_contribution(financials, orders, customers)
        .withColumn(
            "months_since",
            _month_number(F.col("month")) - _month_number(first_order.month),
        )
        .groupBy(
            first_order.month.alias("cohort_month"),
            first_order.channel.alias("channel"),
            "months_since",
        )
        .agg(
            F.count_if(is_first_month).alias("cohort_size"),
            money_sum(F.when(is_first_month, first_order.acquisition_cost)).alias(
                "cohort_cost"
            ),
            F.count("*").alias("active_buyers"),
            money_sum("contribution").alias("contribution"),
        )
    )
    start_month = _month_number(F.col("cohort_month"))
    latest_month = (
        cohort_activity.agg(F.max(start_month + F.col("months_since"))).first()[0] or 0
    )
    month_offsets = F.explode(F.sequence(F.lit(0), latest_month - start_month)).alias(
        "months_since"
    )
    month_spine = cohort_activity.filter(is_first_month).select(
        *_COHORT_KEYS, month_offsets
    )

    cohort_window = Window.partitionBy(*_COHORT_KEYS).orderBy("months_since")
    cumulative = round_money(F.sum("contribution").over(cohort_window))
    return reconcile(
        [cohort_activity, month_spine], [*_COHORT_KEYS, "months_since"]
    ).withColumns(
        {
            "cohort_size": F.first("cohort_size").over(cohort_window),
            "cohort_cost": F.first("cohort_cost").over(cohort_window),
            "cumulative_contribution": cumulative,
            "paid_back": cumulative >= 0,
        }
    )


def _monthly_customer_contribution(
    financials: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return each customer's `contribution` per `month`, with their overall `first_order`."""
    order_keys = ["order_id", "date_id", "marketing_channel"]
    customer_orders = (
        sum_by_key(financials, order_keys, ["acquisition_cost", "net_contribution"])
        .join(
            orders.select("order_id", "customer_id", "order_purchase_timestamp"),
            "order_id",
        )
        .join(customers, "customer_id")
        .withColumns(
            {"month": month_id(), "channel": F.coalesce(order_keys[-1], F.lit(UNKNOWN))}
        )
    )
    order_struct = F.struct(
        "order_purchase_timestamp", "order_id", "month", "channel", "acquisition_cost"
    )
    # The window runs after aggregation, on one row per customer and month regardless of order count.
    earliest_order = F.min("first_order").over(Window.partitionBy("customer_unique_id"))
    return (
        customer_orders.groupBy("customer_unique_id", "month")
        .agg(
            F.min(order_struct).alias("first_order"),
            F.sum("net_contribution").alias("contribution"),
        )
        .withColumn("first_order", earliest_order)
    )


def _month_number(month: Column) -> Column:
    """Convert a yyyyMM key to a month index, so that consecutive months differ by one."""
    return 12 * (month / 100).cast("int") + month % 100
