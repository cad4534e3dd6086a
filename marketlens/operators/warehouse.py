"""Star schema dimensions, fact tables and derived order-level views.

Duplicate rows are preserved throughout so that the audits can detect them.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.columns import zero_if_null
from marketlens.functions.dates import Period, is_weekend, to_date_id
from marketlens.functions.money import MONEY, round_money, money_sum
from marketlens.functions.seasonality import MEDIA_SEASONALITY, SCENARIO_SEASONALITY
from marketlens.functions.text import replace_newlines
from marketlens.labels import UNKNOWN
from marketlens.operators.relational import lookup

CALENDAR_PERIOD = Period(date(2016, 1, 1), date(2023, 12, 31))

WEIGHT_COLUMN = "product_weight_g"
SIZE_COLUMNS = ("product_length_cm", "product_height_cm", "product_width_cm")
ORDER_TIMESTAMP_COLUMNS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

# Natural keys: rows with the same key are duplicates.
ITEM_KEY = ("order_id", "order_item_id")
PAYMENT_KEY = ("order_id", "payment_sequential")
REVIEW_KEY = ("review_id", "order_id")


def dim_date(spark: SparkSession, period: Period = CALENDAR_PERIOD) -> DataFrame:
    """Build the date dimension with one row per calendar day."""
    day = F.date_add(
        F.lit(period.start.isoformat()).cast("date"), F.col("id").cast("int")
    )
    return spark.range(0, period.length, numPartitions=1).select(
        day.alias("date"),
        to_date_id(day).alias("date_id"),
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        F.quarter(day).alias("quarter"),
        F.date_format(day, "EEEE").alias("day_name"),
        is_weekend(day).alias("is_weekend"),
    )


def dim_sellers(sellers: DataFrame) -> DataFrame:
    return sellers.select(
        "seller_id", "seller_zip_code_prefix", "seller_state", "seller_city"
    )


def dim_customers(customers: DataFrame) -> DataFrame:
    return customers.select(
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_state",
        "customer_city",
    )


def dim_products(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Build the product dimension with English category names.

    The category falls back to the untranslated name, then to 'Unknown'.
    """
    category = F.coalesce(
        "product_category_name_english", "product_category_name", F.lit(UNKNOWN)
    )
    return products.join(translation, "product_category_name", "left").select(
        "product_id", category.alias("category"), WEIGHT_COLUMN, *SIZE_COLUMNS
    )


def with_purchase_day(orders: DataFrame) -> DataFrame:
    return orders.withColumn("date_id", to_date_id("order_purchase_timestamp"))


def fact_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Build the order fact table with one row per item row that has a matching order.

    The attribution columns are null placeholders, populated later by attribution.
    """
    return items.join(with_purchase_day(orders), "order_id").select(
        "order_id",
        "customer_id",
        "product_id",
        "seller_id",
        "order_item_id",
        "order_status",
        *ORDER_TIMESTAMP_COLUMNS,
        "date_id",
        "price",
        "freight_value",
        round_money(F.col("price") + F.col("freight_value")).alias("total_value"),
        F.lit(None).cast("string").alias("marketing_channel"),
        F.lit(None).cast(MONEY).alias("acquisition_cost"),
        F.lit(None).cast(MONEY).alias("net_profit"),
    )


def build_fact_payments(payments: DataFrame) -> DataFrame:
    return payments.select(
        *PAYMENT_KEY, "payment_type", "payment_installments", "payment_value"
    )


def fact_reviews(reviews: DataFrame) -> DataFrame:
    """Build the review fact table, replacing newlines in review messages."""
    return reviews.select(
        *REVIEW_KEY,
        "review_score",
        "review_comment_title",
        replace_newlines("review_comment_message").alias("review_comment_message"),
        F.col("review_creation_date").alias("review_date"),
    )


def sold_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Filter to orders with at least one item, using a semi join to avoid fan-out."""
    return orders.join(items.select("order_id").distinct(), "order_id", "left_semi")


def build_order_rollup(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Aggregate items to one row per order, with totals and the maximum seller and product IDs.

    Orders without items are excluded. Items are aggregated before the join, so even a very large
    order contributes only one row to it.
    """
    order_totals = items.groupBy("order_id").agg(
        F.max("seller_id").alias("seller_id"),
        F.max("product_id").alias("main_product_id"),
        money_sum("price").alias("price"),
        money_sum("freight_value").alias("freight_value"),
        F.count("*").alias("items_count"),
    )
    return orders.select("order_id", "date_id").join(order_totals, "order_id")


def count_daily_orders(orders: DataFrame) -> DataFrame:
    return orders.groupBy("date_id").agg(F.count("*").alias("order_count"))


def with_category(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add each row's product category, defaulting to 'Unknown' for unmatched products."""
    categories = products.select("product_id", "category")
    return lookup(df, categories, "product_id", defaults={"category": UNKNOWN})


def review_context(
    reviews: DataFrame, facts: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Join each review to its order's fact rows, adding product category and customer location.

    Reviews without a matching order, product or customer are dropped. Reviews are joined last so
    that their text is shuffled only once, before the join fans it out.
    """
    categorized_facts = facts.join(
        products.select("product_id", "category"), "product_id"
    )
    enriched_facts = categorized_facts.join(customers, "customer_id").select(
        *ITEM_KEY, "product_id", "category", "customer_state", "customer_city"
    )
    return lookup(enriched_facts, reviews, "order_id", "inner")


def build_seasonal_calendar(calendar: DataFrame, orders: DataFrame) -> DataFrame:
    """Add media and scenario seasonality factors and daily order counts to the calendar."""
    return calendar.join(count_daily_orders(orders), "date_id", "left").select(
        "date_id",
        *(name for name in calendar.columns if name != "date_id"),
        MEDIA_SEASONALITY.factor().cast("double").alias("media_season"),
        SCENARIO_SEASONALITY.factor().cast("double").alias("scenario_season"),
        zero_if_null("order_count").alias("order_count"),
    )
