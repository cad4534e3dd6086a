"""Streaming queries on orders, items and the ledger: order facts, order channels and seller plans."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.functions.dates import month_start_id
from marketlens.functions.money import round_money
from marketlens.operators.ranking import top_per_group
from marketlens.operators.relational import lookup, union_by_name
from marketlens.operators.subscriptions import seller_subscriptions
from marketlens.operators.warehouse import ITEM_KEY, with_purchase_day
from marketlens.session import broadcast_if_small, materialize
from marketlens.sources.store import TableStore, Transaction
from marketlens.streaming.history import BatchKeys, append_new_rows
from marketlens.streaming.sink import start_foreach_batch_query

ORDER_FACTS = "live_order_facts"
KNOWN_ORDERS = "known_orders"
PENDING_ITEMS = "waiting_items"
ORDER_CHANNELS = "order_channels"
ORDER_MONTHS = "order_months"
SELLER_SALES = "seller_monthly_sales"
SELLER_PLANS = "seller_plans"


def start_order_facts_query(
    store: TableStore, orders: DataFrame, items: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a query that appends each item to the fact table exactly once, when its order is known.

    Either side can arrive arbitrarily late, so a stream-stream join would keep all rows in state
    indefinitely and process a very large order in a single task. State is stored in two tables
    instead: all orders seen so far, and only the items still waiting for their order.
    """
    order_headers = with_purchase_day(orders).select(
        "order_id", "customer_id", "order_status", "date_id"
    )
    total_value = round_money(F.col("price") + F.col("freight_value")).alias(
        "total_value"
    )
    line_items = items.select(*ITEM_KEY, "product_id", "seller_id", total_value)
    has_order = F.col("date_id").isNotNull()

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        new_orders = batch_df.filter(has_order).select(order_headers.columns)
        new_items = batch_df.filter(~has_order).select(line_items.columns)
        order_keys = BatchKeys(txn, batch_df.select("order_id"))
        pending_items = new_items.unionByName(
            order_keys.recall(PENDING_ITEMS, like=new_items)
        )
        known_orders = new_orders.unionByName(
            order_keys.recall(KNOWN_ORDERS, like=new_orders)
        )
        joined = materialize(lookup(pending_items.distinct(), known_orders, "order_id"))
        txn.append(KNOWN_ORDERS, txn.by_key(new_orders, order_keys.names))
        order_keys.replace(
            PENDING_ITEMS, joined.filter(~has_order).select(line_items.columns)
        )
        facts = joined.filter(has_order).select(
            *ITEM_KEY,
            "customer_id",
            "product_id",
            "seller_id",
            "order_status",
            "date_id",
            "total_value",
        )
        append_new_rows(txn, ORDER_FACTS, facts, ITEM_KEY)

    return start_foreach_batch_query(
        store,
        ORDER_FACTS,
        union_by_name([order_headers, line_items]),
        process_batch,
        every,
    )


def start_order_channels_query(
    store: TableStore, ledger: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains each order's latest non-null channel and distinct `channels`.

    The output table is the only state: each batch merges its ledger entries into it by order ID.
    """
    channel_entry_id = F.when(F.col("marketing_channel").isNotNull(), F.col("entry_id"))
    entries = ledger.select(
        "order_id",
        "marketing_channel",
        channel_entry_id.alias("channel_entry_id"),
        F.array("marketing_channel").alias("channels"),
    )

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        order_keys = BatchKeys(txn, batch_df.select("order_id"))
        merged = (
            batch_df.unionByName(order_keys.recall(ORDER_CHANNELS, like=batch_df))
            .withColumn("channel", F.explode_outer("channels"))
            .groupBy("order_id")
            .agg(
                F.max_by("marketing_channel", "channel_entry_id").alias(
                    "marketing_channel"
                ),
                F.max("channel_entry_id").alias("channel_entry_id"),
                F.sort_array(F.collect_set("channel")).alias("channels"),
            )
        )
        order_keys.replace(ORDER_CHANNELS, merged)

    return start_foreach_batch_query(
        store, ORDER_CHANNELS, entries, process_batch, every
    )


def start_seller_plans_query(
    store: TableStore, items: DataFrame, orders: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains each seller's subscription plan for their latest month.

    `orders` is a static table. The first batch stores an order-to-month lookup bucketed by order
    ID, so later batches only re-read `orders` for items whose order is missing from the lookup.
    """
    order_months = with_purchase_day(orders).select(
        "order_id", month_start_id().alias("date_id")
    )

    def with_order_month(txn: Transaction, batch_df: DataFrame) -> DataFrame:
        if ORDER_MONTHS not in txn:
            txn.replace(ORDER_MONTHS, txn.by_key(order_months, ["order_id"]))
        stored_months = BatchKeys(txn, batch_df.select("order_id")).recall(
            ORDER_MONTHS, like=order_months
        )
        joined = materialize(lookup(batch_df, stored_months, "order_id"))
        unmatched = joined.filter(F.col("date_id").isNull()).drop("date_id")
        if unmatched.isEmpty():
            return joined
        late_matches = order_months.join(broadcast_if_small(unmatched), "order_id")
        return materialize(
            joined.filter(F.col("date_id").isNotNull()).unionByName(late_matches)
        )

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        sales_with_month = with_order_month(txn, batch_df)
        seller_keys = BatchKeys(txn, sales_with_month.select("seller_id"))
        subscriptions = seller_subscriptions(
            seller_keys.add_up(SELLER_SALES, sales_with_month, "price")
        )
        latest_plans = top_per_group(
            subscriptions, ["seller_id"], [F.desc("date_id")], 1
        )
        seller_keys.replace(SELLER_PLANS, latest_plans.drop("gmv", "position"))

    sales = items.select("order_id", "seller_id", "price")
    return start_foreach_batch_query(store, SELLER_PLANS, sales, process_batch, every)
