"""Queries for click supply and order-to-channel attribution."""

from pyspark.sql import DataFrame, SparkSession

from marketlens.jobs.attribution import attribute_stored_orders, merge_tracked_channels
from marketlens.operators import attribution, click_pools
from marketlens.operators.scenarios import EASY
from marketlens.operators.warehouse import ITEM_KEY, fact_orders, build_order_rollup
from marketlens.plans.inputs import InputTables, open_store
from marketlens.session import materialize
from marketlens.sources.store import with_month_partition

TRACKED_FACTS_TABLE = "tracked_order_facts"


def decayed_click_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute available clicks per channel and day over a three-day lookback with time decay."""
    return click_pools.decayed_pool(InputTables(spark, data_dir).feed)


def carryover_click_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute click inventory and its cost, spreading each day's clicks over three days."""
    return click_pools.carryover_pool(InputTables(spark, data_dir).feed)


def click_inventory_rollover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count consumed, carried-over and expired clicks, given a three-day click lifetime."""
    data = InputTables(spark, data_dir)
    return click_pools.inventory_rollover(data.sold_orders, data.feed)


def attribute_orders(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Sample each order's channel from the decayed pool and write it to the order fact table."""
    data = InputTables(spark, data_dir)
    store = open_store(spark, store_dir)
    if "fact_orders" not in store:
        store.replace(
            {"fact_orders": with_month_partition(fact_orders(data.orders, data.items))}
        )
    return attribute_stored_orders(store, data.feed)


def attribution_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each day's click supply covers its orders."""
    data = InputTables(spark, data_dir)
    return attribution.daily_coverage(data.sold_orders, data.feed)


def attribution_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total clicks, total orders, and the attributed and organic order counts."""
    data = InputTables(spark, data_dir)
    return attribution.attribution_totals(data.sold_orders, data.feed)


def expected_channel_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected attributed orders and GMV per channel and month."""
    data = InputTables(spark, data_dir)
    orders = attribution.with_daily_position(
        build_order_rollup(data.orders, data.items), ids=data.orders
    )
    return attribution.expected_credit(orders, data.feed)


def attribute_with_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute orders by consuming click inventory, applying organic share and funnel loss."""
    data = InputTables(spark, data_dir)
    pool = click_pools.carryover_pool(data.feed)
    return attribution.attribute_from_inventory(
        materialize(data.sold_orders),
        pool,
        EASY.organic_share,
        EASY.funnel_loss,
        EASY.seed,
    )


def merge_order_channels(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write the order facts, then merge in the ledger's initial channels and later corrections."""
    data = InputTables(spark, data_dir)
    store = open_store(spark, store_dir)
    facts = fact_orders(data.orders, data.items)
    store.replace(
        {
            TRACKED_FACTS_TABLE: facts.select(
                *ITEM_KEY, "date_id", "price", "marketing_channel"
            )
        }
    )
    return merge_tracked_channels(store, TRACKED_FACTS_TABLE, data.ledger)
