"""Queries that build the star schema's fact and dimension tables."""

from pyspark.sql import DataFrame, SparkSession

from marketlens.jobs import warehouse as jobs
from marketlens.operators import warehouse
from marketlens.plans.inputs import InputTables, open_store


def build_warehouse(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write the four dimension and three fact tables; report row counts, key counts and totals."""
    store = open_store(spark, store_dir)
    jobs.build_warehouse(store, InputTables(spark, data_dir))
    return jobs.warehouse_report(store)


def raw_integrity_report(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Quarantine and count raw rows the warehouse would drop, fill with defaults or duplicate."""
    return jobs.validate_raw_tables(
        open_store(spark, store_dir), InputTables(spark, data_dir)
    )


def order_item_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the item-level order fact table with order details, date key and total value."""
    data = InputTables(spark, data_dir)
    return warehouse.fact_orders(data.orders, data.items)


def payment_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the payment fact table with one row per source payment record."""
    return warehouse.build_fact_payments(InputTables(spark, data_dir).payments)


def review_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the review fact table, replacing newlines in messages with spaces."""
    return warehouse.fact_reviews(InputTables(spark, data_dir).reviews)


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension with English category names."""
    return InputTables(spark, data_dir).products


def seller_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the seller dimension with each seller's location."""
    return warehouse.dim_sellers(InputTables(spark, data_dir).sellers)


def customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension, mapping per-order IDs to unique customers and locations."""
    return warehouse.dim_customers(InputTables(spark, data_dir).customers)


def seasonal_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the calendar with media and scenario seasonality factors and actual order counts."""
    return warehouse.build_seasonal_calendar(
        warehouse.dim_date(spark), InputTables(spark, data_dir).orders
    )


def order_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate items to one row per order for order-level attribution and costing."""
    data = InputTables(spark, data_dir)
    return warehouse.build_order_rollup(data.orders, data.items)


def build_review_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each review to its order's products and the customer's location."""
    data = InputTables(spark, data_dir)
    reviews = warehouse.fact_reviews(data.reviews)
    order_facts = warehouse.fact_orders(data.orders, data.items)
    reviews_with_context = warehouse.review_context(
        reviews, order_facts, data.products, data.customers
    )
    return reviews_with_context.select(
        "review_id",
        "review_score",
        "review_comment_message",
        "order_id",
        "product_id",
        "category",
        "customer_state",
        "customer_city",
    )
