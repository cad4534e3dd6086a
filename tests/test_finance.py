"""Tests for single-day financials and seller billing against hand-calculated results."""

from dataclasses import replace
from decimal import Decimal

import pytest

from marketlens.operators import finance
from marketlens.plans import finance as plans
from marketlens.plans import finance_sql
from marketlens.plans.inputs import InputTables
from marketlens.sources.store import MONTH_PARTITION_COLUMN
from tests.support import assert_same_rows, collect_sorted_tuples, write_data_folder


@pytest.fixture(scope="module")
def one_day(tmp_path_factory):
    """One day of data: channel A spends 30 with two attributed orders; B spends 20 with none."""
    due_date = {"order_estimated_delivery_date": "2018-01-10"}
    tables = {
        "raw_orders": [
            {
                "order_id": "o1",
                "order_delivered_customer_date": "2018-01-12 12:00",
                **due_date,
            },
            {"order_id": "o2", "order_status": "canceled", **due_date},
            {
                "order_id": "o3",
                "order_delivered_customer_date": "2018-01-12 11:00",
                **due_date,
            },
        ],
        "raw_order_items": [
            {"order_id": "o1", "seller_id": "s2", "price": 100, "freight_value": 10},
            {"order_item_id": 2, "seller_id": "s3", "price": 50, "freight_value": 20},
            {"order_id": "o2", "seller_id": "s1", "price": 80, "freight_value": 10},
            {"order_id": "o3", "seller_id": "s1", "price": 40, "freight_value": 5},
        ],
        "raw_sellers": [{"seller_id": seller_id} for seller_id in ("s1", "s2", "s3")],
        "media_feed": [{"channel": "A", "spend": 30}, {"channel": "B", "spend": 20}],
        "order_ledger": [
            {"entry_id": 1, "order_id": "o1", "marketing_channel": "A"},
            {"entry_id": 2, "order_id": "o2", "marketing_channel": "A"},
            {"entry_id": 3, "order_id": "o3", "marketing_channel": "Direct/Organic"},
        ],
    }
    return write_data_folder(tmp_path_factory.mktemp("one_day"), tables)


def test_item_financials(spark, one_day):
    columns = (
        "acquisition_cost",
        "commission_revenue",
        "sla_penalty",
        "net_contribution",
    )
    assert collect_sorted_tuples(
        plans.item_financials(spark, one_day), "order_id", "order_item_id", *columns
    ) == [
        ("o1", 1, 10, 10, 5, -7.5),
        ("o1", 2, 5, 7.5, 10, -11),
        ("o2", 1, 15, 0, 0, -17.5),
        ("o3", 1, 0, 8, 0, 6),
    ]


def test_daily_pnl_includes_all_spend_and_reports_marketing_waste(spark, one_day):
    pnl = plans.daily_pnl(spark, one_day)
    assert collect_sorted_tuples(pnl) == [
        (20180105, 50, 25.5, -4.5, 6, 15, 30, 20, -50)
    ]


def test_daily_pnl_applies_custom_fee_schedule(spark, one_day):
    inputs = InputTables(spark, one_day)
    fee_schedule = replace(
        finance.STANDARD_FEE_SCHEDULE, grace_days=3, ops_cost_per_item=Decimal("0.25")
    )
    pnl = finance.compute_daily_pnl(
        inputs.tracked_orders, inputs.items, inputs.sellers, inputs.feed, fee_schedule
    )
    assert collect_sorted_tuples(pnl, "ops_cost", "sla_penalty", "net_profit_loss") == [
        (1, 0, -30)
    ]


def test_daily_pnl_is_sorted_by_date(spark, small):
    date_ids = [row.date_id for row in plans.daily_pnl(spark, small.folder).collect()]
    assert date_ids == sorted(date_ids)


def test_sql_order_economics_runs_custom_query(spark, one_day):
    query = """
        SELECT count(*), max(marketing_waste)
        FROM fact_financials JOIN fact_daily_pnl USING (date_id)"""
    assert collect_sorted_tuples(plans.sql_order_economics(spark, one_day, query)) == [
        (4, 20)
    ]


def test_close_financials_is_idempotent(spark, store, awkward):
    for _ in range(2):
        plans.close_financials(spark, awkward.folder, store.root)
    for name, sql in (
        ("fact_financials", finance_sql.ITEM_FINANCIALS),
        ("fact_daily_pnl", finance_sql.DAILY_PNL),
        ("fact_seller_subscriptions", finance_sql.SELLER_SUBSCRIPTIONS),
    ):
        assert_same_rows(store[name].drop(MONTH_PARTITION_COLUMN), awkward.sql(sql))


def test_gap_months_are_billed_and_thresholds_are_exclusive(spark, tmp_path):
    tables = {
        "raw_orders": [
            {},
            {"order_id": "april", "order_purchase_timestamp": "2018-04-30"},
        ],
        "raw_order_items": [
            {"seller_id": "gaps", "price": 12_000},
            {"seller_id": "gaps", "price": 3_000, "order_id": "april"},
            {"seller_id": "on-10000", "price": 10_000, "order_item_id": 2},
            {"seller_id": "on-2000", "price": 2_000, "order_item_id": 3},
        ],
    }
    assert collect_sorted_tuples(
        plans.seller_subscriptions(spark, write_data_folder(tmp_path, tables))
    ) == [
        ("gaps", 20180101, 12_000, 12_000, "Enterprise", 999.9),
        ("gaps", 20180201, 0, 6_000, "Pro", 199.9),
        ("gaps", 20180301, 0, 4_000, "Pro", 199.9),
        ("gaps", 20180401, 3_000, 1_000, "Basic", 49.9),
        ("on-10000", 20180101, 10_000, 10_000, "Pro", 199.9),
        ("on-2000", 20180101, 2_000, 2_000, "Basic", 49.9),
    ]
