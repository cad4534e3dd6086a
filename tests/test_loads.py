"""Tests for full warehouse builds and incremental batch loads."""

import csv
import json

import pytest
from pyspark.errors import PySparkException

from marketlens.jobs import incremental, plan_history, warehouse
from marketlens.plans import finance
from marketlens.plans.finance_sql import SELLER_PLAN_HISTORY
from marketlens.sources.schemas import SCHEMAS
from marketlens.sources.store import MONTH_PARTITION_COLUMN, TableStore
from marketlens.sources.tables import DataFolder
from tests.support import assert_same_rows, collect_sorted_tuples


def test_failed_build_preserves_existing_warehouse(spark, store, awkward, small):
    warehouse.build_warehouse(store, DataFolder(spark, awkward.folder))
    report_before = warehouse.warehouse_report(store).toArrow()
    new_tables = {name: DataFolder(spark, small.folder)[name] for name in SCHEMAS}
    new_tables["raw_payments"] = new_tables["raw_payments"].filter(
        "raise_error('unreadable') IS NULL"
    )
    with pytest.raises(PySparkException):
        warehouse.build_warehouse(store, new_tables)
    assert_same_rows(warehouse.warehouse_report(store), report_before)
    assert spark.table(f"{store.namespace}.fact_orders").count() == 16


def test_rejected_rows_are_stored_with_failed_check_name(spark, store, awkward):
    warehouse.validate_raw_tables(store, DataFolder(spark, awkward.folder))
    orphans = [
        (row.check_name, row.occurrences)
        for row in store["rejected_rows"]
        .filter("table_name = 'raw_order_items'")
        .collect()
        if json.loads(row.record)["order_id"] == "orphan"
    ]
    assert sorted(orphans) == [("items_without_order", 1)] * 2 + [("repeated_items", 1)]


@pytest.fixture
def batches(spark):
    rows = [
        ("a", 1, 20180130, "shipped", 201801),
        ("a", 1, 20180130, "shipped", 201801),
        ("a", 1, 20180130, "delivered", 201803),
        ("a", 2, 20180130, "canceled", 201801),
        ("b", 1, 20180202, "delivered", 201802),
    ]
    schema = "order_id string, order_item_id int, date_id int, order_status string, batch int"
    return spark.createDataFrame(rows, schema)


LOADED_ROWS = [
    ("a", 1, 20180130, "delivered", 201801, 201803),
    ("a", 2, 20180130, "canceled", 201801, 201801),
    ("b", 1, 20180202, "delivered", 201802, 201802),
]


def test_upsert_batches_is_order_independent_and_idempotent(store, batches):
    for batch in (201803, 201801, 201802, 201801):
        incremental.upsert_batches(store, batches.filter(batches.batch == batch))
    assert (
        collect_sorted_tuples(store[incremental.TABLE].drop(MONTH_PARTITION_COLUMN))
        == LOADED_ROWS
    )
    assert incremental.get_applied_batches(store) == [201801, 201802, 201803]


def test_interrupted_load_resumes_with_unapplied_batches(spark, store, batches):
    incremental.load_new_batches(store, batches.filter("batch < 201803"))
    february_files = {
        path for path in store[incremental.TABLE].inputFiles() if "=201802" in path
    }
    reopened_store = TableStore(spark, store.root)
    incremental.load_new_batches(reopened_store, batches)
    assert (
        collect_sorted_tuples(
            reopened_store[incremental.TABLE].drop(MONTH_PARTITION_COLUMN)
        )
        == LOADED_ROWS
    )
    assert february_files <= set(reopened_store[incremental.TABLE].inputFiles())


def test_plan_history_is_unaffected_by_batch_size_and_replays(spark, store, small):
    bills = finance.seller_subscriptions(spark, small.folder)
    plan_history.load_history(store, bills, months_per_load=7)
    plan_history.apply_bills(store, bills.filter("date_id > 20170600"))
    history = store[plan_history.TABLE].drop("billed_until")
    assert_same_rows(history, small.sql(SELLER_PLAN_HISTORY))
