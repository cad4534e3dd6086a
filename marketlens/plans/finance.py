"""Queries for marketplace revenue and profit. Order channels are sourced from the ledger."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.jobs.closing import close_books
from marketlens.jobs.plan_history import load_history
from marketlens.operators import finance, reports, subscriptions
from marketlens.operators.cohorts import cohort_payback
from marketlens.operators.scenarios import region_rate
from marketlens.operators.warehouse import fact_orders, sold_orders
from marketlens.plans.inputs import InputTables, open_store
from marketlens.sources.views import run_sql


def item_financials(
    spark: SparkSession, data_dir: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Compute commission, SLA penalty, acquisition cost and net contribution per sold item."""
    data = InputTables(spark, data_dir)
    return finance.compute_item_financials(
        data.tracked_orders, data.items, data.sellers, data.feed, keep=keep
    )


def item_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's channel, price, acquisition cost, commission and net contribution."""
    return reports.select_item_economics(item_financials(spark, data_dir))


def daily_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily profit and loss (P&L), including ad spend with no attributed orders."""
    data = InputTables(spark, data_dir)
    pnl = finance.compute_daily_pnl(
        data.tracked_orders, data.items, data.sellers, data.feed
    )
    return pnl.orderBy("date_id")


def pnl_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily spend, acquisition cost, marketing waste and net profit or loss."""
    return reports.build_pnl_report(daily_pnl(spark, data_dir))


def close_financials(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write item financials, daily P&L and seller subscriptions; return the monthly statement."""
    data = InputTables(spark, data_dir)
    store = open_store(spark, store_dir)
    inputs = data.tracked_orders, data.items, data.sellers, data.feed
    return close_books(
        store,
        finance.compute_item_financials(*inputs),
        finance.compute_daily_pnl(*inputs),
    )


def sql_order_economics(
    spark: SparkSession, data_dir: str, text: str = reports.ORDER_ECONOMICS_QUERY
) -> DataFrame:
    """Run SQL against fact_financials and fact_daily_pnl, defaulting to per-order economics."""
    tables = {
        "fact_financials": item_financials(spark, data_dir),
        "fact_daily_pnl": daily_pnl(spark, data_dir),
    }
    return run_sql(spark, text, tables)


def channel_unit_cac(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the acquisition cost per order for each day and channel."""
    data = InputTables(spark, data_dir)
    return finance.unit_cac(sold_orders(data.tracked_orders, data.items), data.feed)


def monthly_waste(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each month's ad spend with no attributed orders."""
    data = InputTables(spark, data_dir)
    order_counts = finance.orders_per_channel_day(
        sold_orders(data.tracked_orders, data.items)
    )
    return reports.compute_monthly_waste(
        finance.split_daily_spend(order_counts, data.feed)
    )


def channel_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's monthly return on ad spend."""
    return reports.compute_channel_return(
        item_financials(spark, data_dir), InputTables(spark, data_dir).feed
    )


def seller_commission_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's deterministic commission tier and the regional rate for scenarios."""
    return finance.with_tier_rate(InputTables(spark, data_dir).sellers).select(
        "seller_id",
        "bucket",
        F.col("tier_rate").cast("decimal(3,2)"),
        region_rate().cast("decimal(3,2)").alias("region_rate"),
    )


def seller_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each seller's monthly plan and fee from their trailing three-month sales."""
    data = InputTables(spark, data_dir)
    return subscriptions.seller_subscriptions(fact_orders(data.orders, data.items))


def seller_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sellers by the marketplace profit they generate, including subscription fees."""
    return reports.rank_sellers_by_profit(item_financials(spark, data_dir))


def category_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products in each category by net contribution."""
    financials = item_financials(spark, data_dir, keep=["product_id"])
    return reports.get_top_products_by_category(
        financials, InputTables(spark, data_dir).products
    )


def late_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize late deliveries, SLA penalties and review scores by month and customer state."""
    data = InputTables(spark, data_dir)
    return reports.summarize_late_deliveries(
        data.orders, data.items, data.customers, data.reviews
    )


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose payment total does not match their item total."""
    data = InputTables(spark, data_dir)
    return reports.find_payment_mismatches(data.items, data.payments)


def acquisition_cohort_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute acquisition cost payback for customer cohorts by acquisition month and channel."""
    data = InputTables(spark, data_dir)
    return cohort_payback(item_financials(spark, data_dir), data.orders, data.customers)


def seller_plan_history(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 history of each seller's subscription plan."""
    return load_history(
        open_store(spark, store_dir), seller_subscriptions(spark, data_dir)
    )
