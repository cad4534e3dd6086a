"""Jobs that write marketing channel attribution to the order fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.attribution import (
    apply_channels,
    attribute_to_pool,
    attribution_totals,
    with_daily_position,
    get_tracked_channels,
)
from marketlens.session import broadcast_if_small, materialize, run_concurrently
from marketlens.sources.store import TableStore


def attribute_stored_orders(
    warehouse: TableStore, media_df: DataFrame, seed: int = 42
) -> DataFrame:
    """Sample a channel for each order in `fact_orders` and apply it to all of the order's rows.

    The assignments are written to `order_attribution` and returned. Click and order counts are
    written to `attribution_totals`. All three tables are committed in one transaction.
    """
    with warehouse.transaction() as txn:
        facts_df = txn["fact_orders"]
        orders_df = materialize(facts_df.select("order_id", "date_id").distinct())
        assignments_df = attribute_to_pool(
            with_daily_position(orders_df), media_df, seed
        )
        attribution_df = txn.replace("order_attribution", assignments_df)
        run_concurrently(
            warehouse.spark,
            lambda: txn.replace(
                "fact_orders", apply_channels(facts_df, attribution_df)
            ),
            lambda: txn.replace(
                "attribution_totals", attribution_totals(orders_df, media_df)
            ),
        )
    return attribution_df


def update_channels(store: TableStore, table: str, channels_df: DataFrame) -> DataFrame:
    """Update stored order facts' channels by key, saving the old values in `previous_channel`."""
    with store.transaction() as txn:
        updated_df = apply_channels(txn[table], channels_df, history="previous_channel")
        return txn.replace(table, updated_df)


def merge_tracked_channels(
    store: TableStore, table: str, ledger_df: DataFrame
) -> DataFrame:
    """Set each order's first tracked channel, then apply any later corrections."""
    tracked_df = materialize(get_tracked_channels(ledger_df))
    initial_df = tracked_df.select(
        "order_id", F.col("first_channel").alias("marketing_channel")
    )
    corrections_df = tracked_df.filter(
        F.col("marketing_channel") != F.col("first_channel")
    )
    update_channels(store, table, initial_df)
    return update_channels(store, table, broadcast_if_small(corrections_df))
