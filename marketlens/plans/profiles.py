"""Queries that profile the raw data and the customer base."""

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import profiling, segments, sketches
from marketlens.operators.warehouse import SIZE_COLUMNS, WEIGHT_COLUMN
from marketlens.plans.inputs import InputTables

DESCRIPTIVE_TABLES = ("raw_products", "raw_customers", "raw_payments", "raw_reviews")


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness of each column in the descriptive tables."""
    data = InputTables(spark, data_dir)
    return profiling.profile_table_completeness(
        {name: data[name] for name in DESCRIPTIVE_TABLES}
    )


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and exact quartiles for the main numeric columns."""
    data = InputTables(spark, data_dir)
    return profiling.describe(
        data["raw_products"].select(WEIGHT_COLUMN, *SIZE_COLUMNS),
        data.items.select("price", "freight_value"),
        data.payments.select("payment_value"),
        data.reviews.select("review_score"),
    )


def customer_city_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per raw city value, including nulls."""
    customers = InputTables(spark, data_dir).customers
    return profiling.value_counts(customers, "customer_city", "customer_count")


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute payment count, share and total value per payment method."""
    return profiling.compute_payment_mix(InputTables(spark, data_dir).payments)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign buyers to five segments by recency, frequency and monetary value (RFM)."""
    data = InputTables(spark, data_dir)
    return segments.with_segment(
        segments.compute_buyer_rfm(data.orders, data.items, data.customers)
    )


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyer counts for each category, per month and overall."""
    data = InputTables(spark, data_dir)
    return sketches.estimate_distinct_buyers(
        data.orders, data.items, data.customers, data.products
    )


def approx_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each seller's price range and approximate quartiles."""
    return sketches.estimate_price_quartiles(InputTables(spark, data_dir).items)


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that make up at least 0.2% of units sold, with approximate counts."""
    return sketches.estimate_best_sellers(InputTables(spark, data_dir).items)
