"""Structured Streaming queries over the data directory.

Each query processes new files incrementally and returns its output table. Rerunning a query
with the same store resumes from its last checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.plans.inputs import InputTables, open_store
from marketlens.sources.store import MONTH_PARTITION_COLUMN
from marketlens.streaming import media, orders, reviews


def stream_order_facts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build the order fact table by joining the order and order item streams."""
    data = InputTables(spark, data_dir)
    store = open_store(spark, store_dir)
    sources = data.stream("raw_orders"), data.stream("raw_order_items")
    orders.start_order_facts_query(store, *sources).awaitTermination()
    return store[orders.ORDER_FACTS].drop(MONTH_PARTITION_COLUMN)


def stream_order_channels(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Update each order's current marketing channel from the order ledger stream."""
    data = InputTables(spark, data_dir)
    store = open_store(spark, store_dir)
    orders.start_order_channels_query(
        store, data.stream("order_ledger")
    ).awaitTermination()
    order_channels = store[orders.ORDER_CHANNELS]
    return order_channels.withColumn("channels_seen", F.size("channels")).drop(
        "channels"
    )


def stream_seller_plans(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Update each seller's latest subscription plan from the order item stream."""
    data = InputTables(spark, data_dir)
    store = open_store(spark, store_dir)
    items = data.stream("raw_order_items")
    orders.start_seller_plans_query(store, items, data.orders).awaitTermination()
    return store[orders.SELLER_PLANS]


def stream_channel_daily_media(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Aggregate daily spend and clicks per channel from the media feed stream."""
    data = InputTables(spark, data_dir)
    store = open_store(spark, store_dir)
    media.start_channel_daily_query(store, data.stream("media_feed")).awaitTermination()
    return store[media.CHANNEL_DAILY_MEDIA]


def stream_drift_monitor(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute daily drift between spend and booked cost from the media and ledger streams."""
    data = InputTables(spark, data_dir)
    store = open_store(spark, store_dir)
    sources = data.stream("order_ledger"), data.stream("media_feed")
    media.start_drift_query(store, *sources).awaitTermination()
    return store[media.DAILY_DRIFT]


def stream_campaign_adstock(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Update each paid campaign's latest adstock, handling out-of-order reports."""
    data = InputTables(spark, data_dir)
    store = open_store(spark, store_dir)
    media.start_campaign_adstock_query(
        store, data.stream("media_feed"), data.params
    ).awaitTermination()
    return store[media.CAMPAIGN_ADSTOCK]


def stream_review_sentiment(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Aggregate daily sentiment metrics from the review stream."""
    data = InputTables(spark, data_dir)
    store = open_store(spark, store_dir)
    reviews.start_sentiment_query(
        store, data.stream("raw_reviews"), data.lexicon
    ).awaitTermination()
    return store[reviews.DAILY_SENTIMENT]
