"""Tests for the query plan properties needed to scale to large, skewed tables."""

import re

import pytest
from pyspark.sql import functions as F

from marketlens import session
from marketlens.cli import get_named_queries
from marketlens.operators import attribution, finance, warehouse
from marketlens.operators.click_pools import carryover_pool
from marketlens.plans import finance as finance_plans
from marketlens.plans import scenarios
from marketlens.plans.inputs import InputTables
from marketlens.sources.store import TableStore
from marketlens.streaming.history import BatchKeys
from tests.support import assert_same_rows, write_data_folder

ORDERS, ITEMS = 30_000, 90_000

# Simulate cluster scale: disable automatic broadcasts and lower AQE size thresholds to a few KB.
CLUSTER_SETTINGS = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture(scope="module")
def lopsided(spark, tmp_path_factory):
    """Build skewed inputs: a third of orders on one day, a third of items on each hot join key."""
    cluster_spark = spark.newSession()
    for name, value in CLUSTER_SETTINGS.items():
        cluster_spark.conf.set(name, value)
    feed = [
        {"date_id": 20180101 + day, "spend": 900, "clicks": 5000} for day in range(28)
    ]
    inputs = InputTables(
        cluster_spark,
        write_data_folder(tmp_path_factory.mktemp("lopsided"), {"media_feed": feed}),
    )
    row_id = F.col("id")

    def add_skew(value, remainder=0):
        return F.when(row_id % 3 == remainder, 0).otherwise(value)

    def populate_table(name, row_count, **columns):
        df = cluster_spark.range(row_count, numPartitions=16).withColumns(columns)
        typed_columns = [
            (F.col(field.name) if field.name in columns else F.lit(None)).cast(
                field.dataType
            )
            for field in inputs[name].schema
        ]
        df = df.select(typed_columns).toDF(*inputs[name].columns)
        df.write.parquet(f"{inputs.path}/{name}.parquet", mode="append")

    def hash_key(value):
        return F.md5(value.cast("string"))

    purchase_date = F.date_add(F.lit("2018-01-01"), add_skew(row_id % 28).cast("int"))
    id_columns = dict.fromkeys(
        ["order_id", "customer_id", "product_id", "review_id"], hash_key(row_id)
    )
    for name in ("raw_orders", "raw_customers", "raw_products", "raw_reviews"):
        populate_table(
            name, ORDERS, order_purchase_timestamp=purchase_date, **id_columns
        )
    populate_table("raw_sellers", 1000, seller_id=hash_key(row_id))
    channel = F.lit("A")
    populate_table(
        "order_ledger",
        ORDERS,
        order_id=hash_key(row_id),
        entry_id=row_id,
        marketing_channel=channel,
    )
    populate_table(
        "raw_order_items",
        ITEMS,
        order_id=hash_key(add_skew(F.floor(row_id / 3))),
        order_item_id=row_id,
        product_id=hash_key(add_skew(row_id % 5000, remainder=2)),
        seller_id=hash_key(add_skew(row_id % 1000, remainder=1)),
        price=row_id % 500,
        freight_value=row_id % 40,
    )
    return inputs


def compute_daily_positions(inputs):
    return attribution.with_daily_position(inputs.sold_orders, ids=inputs.orders)


ROW_LEVEL_RESULTS = {
    "order fact": lambda inputs: warehouse.fact_orders(inputs.orders, inputs.items),
    "item financials": lambda inputs: finance.compute_item_financials(
        inputs.tracked_orders, inputs.items, inputs.sellers, inputs.feed
    ),
    "channel update": lambda inputs: attribution.apply_channels(
        warehouse.fact_orders(inputs.orders, inputs.items),
        attribution.get_tracked_channels(inputs.ledger),
    ),
    "review context": lambda inputs: warehouse.review_context(
        inputs.reviews,
        warehouse.fact_orders(inputs.orders, inputs.items),
        inputs.products,
        inputs.customers,
    ),
    "pool attribution": lambda inputs: attribution.attribute_to_pool(
        compute_daily_positions(inputs), inputs.feed
    ),
    "inventory attribution": lambda inputs: attribution.attribute_from_inventory(
        inputs.sold_orders, carryover_pool(inputs.feed), 0.3, 0.2, seed=1
    ),
}


@pytest.mark.parametrize("name", ROW_LEVEL_RESULTS)
def test_hot_key_is_spread_across_partitions(lopsided, name):
    result = ROW_LEVEL_RESULTS[name](lopsided)
    partition_stats = result.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.max(F.hash(*result.columns))
    )
    rows_per_partition = [row_count for _, row_count, _ in partition_stats.collect()]
    assert sum(rows_per_partition) in (ORDERS, ITEMS)
    assert max(rows_per_partition) < sum(rows_per_partition) / 5


@pytest.mark.parametrize(
    "name",
    [
        "attribute_orders",
        "attribute_with_inventory",
        "audit_closed_books",
        "impute_dimension_medians",
        "raw_integrity_report",
        "repair_ledger",
    ],
)
def test_results_are_unchanged_when_broadcast_limit_is_exceeded(
    spark, small, monkeypatch, name
):
    query = get_named_queries()[name]
    with_broadcasts = query(spark, small.folder).toArrow()
    monkeypatch.setattr(session, "MAX_BROADCAST_BYTES", -1)
    assert_same_rows(query(spark, small.folder), with_broadcasts)


def test_small_batch_does_not_shuffle_stream_history(lopsided, tmp_path, plan_of):
    store = TableStore(lopsided.spark, str(tmp_path))
    batch = lopsided.items.filter("order_item_id < 30").select("order_id")
    with store.transaction() as txn:
        txn.replace("history", txn.by_key(lopsided.orders, ["order_id"]))
        matched_history = BatchKeys(txn, batch).recall("history", like=lopsided.orders)
    assert matched_history.count() == 10
    assert "hashpartitioning" not in plan_of(matched_history)


def test_daily_pnl_prunes_columns_and_scans_each_table_once(spark, small, plan_of):
    plan = plan_of(finance_plans.daily_pnl(spark, small.folder))
    read_schemas = re.findall("ReadSchema: (.*)", plan)
    assert len(read_schemas) == 5
    assert not re.search(
        "product_id|customer_id|seller_city|reported_at", str(read_schemas)
    )


def test_scenario_period_filter_is_pushed_down(spark, small, plan_of):
    orders_plan = plan_of(scenarios.scenario_order_costs(spark, small.folder))
    assert "GreaterThanOrEqual(order_purchase_timestamp,2017-01-01" in orders_plan
    media_plan = plan_of(scenarios.scenario_media(spark, small.folder))
    assert "LessThanOrEqual(date_id,20180831)" in media_plan


def test_top_products_apply_window_group_limit_before_shuffle(spark, small, plan_of):
    plan = plan_of(finance_plans.category_top_products(spark, small.folder))
    assert "row_number(), 5, Partial" in plan
