"""Tests for click pools and the invariants of randomized attribution."""

import math
from collections import Counter, deque
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.functions.dates import shift_date_id
from marketlens.jobs.attribution import update_channels
from marketlens.operators import attribution, click_pools
from marketlens.plans import attribution as plans
from marketlens.plans import attribution_sql
from marketlens.plans.inputs_sql import CHANNEL_DAYS, SOLD_ITEMS, SOLD_ORDERS
from tests.support import assert_same_rows, table, collect_sorted_tuples


def make_daily_orders(spark, days, per_day):
    return spark.range(days * per_day).select(
        F.col("id").cast("string").alias("order_id"),
        shift_date_id(F.lit(20180101), (F.col("id") % days).cast("int")).alias(
            "date_id"
        ),
    )


def make_constant_click_pools(orders_df, **clicks_by_channel):
    pools = [
        F.struct(F.lit(channel), F.lit(count))
        for channel, count in clicks_by_channel.items()
    ]
    dates_df = orders_df.select("date_id", F.lit(2.0).alias("unit_cost")).distinct()
    return dates_df.select(
        "*", F.inline(F.array(*pools)).alias("channel", "pool_clicks")
    )


def is_within_sampling_error(observed, trials, prob):
    return (
        abs(observed - trials * prob) <= 5 * math.sqrt(trials * prob * (1 - prob)) + 1
    )


def test_click_pool_decays_over_three_days(spark):
    feed_df = table(spark, "media_feed", [{"date_id": 20180101, "clicks": 6}])
    attributed_df = attribution.attribute_to_pool(
        attribution.with_daily_position(make_daily_orders(spark, 4, 4)), feed_df
    )
    daily_counts_df = attributed_df.groupBy("date_id").agg(
        F.count_if(F.col("marketing_channel") == "A")
    )
    assert [count for _, count in collect_sorted_tuples(daily_counts_df)] == [
        4,
        3,
        2,
        0,
    ]


def test_carryover_truncates_each_contribution_and_preserves_its_cost(spark):
    daily_media = [(20180101, 15, 7.5), (20180102, 10, 10), (20180103, 0, 0)]
    feed_df = table(
        spark,
        "media_feed",
        [{"date_id": d, "clicks": c, "spend": s} for d, c, s in daily_media],
    )
    assert collect_sorted_tuples(
        click_pools.carryover_pool(feed_df), "date_id", "pool_clicks", "total_cost"
    ) == [
        (20180101, 9, 4.5),
        (20180102, 10, 8.0),
        (20180103, 4, 3.5),
    ]


def test_attributed_channels_match_order_positions_and_pool_shares(spark, dataset):
    actual = plans.attribute_orders(spark, dataset.folder).toArrow()
    expected = dataset.sql(
        f"""
        SELECT order_id, date_id,
               row_number() OVER (PARTITION BY date_id ORDER BY order_id) AS position,
               position <= attributed_orders AS is_attributed
        FROM {SOLD_ORDERS} JOIN ({attribution_sql.ATTRIBUTION_DAILY_SUMMARY}) USING (date_id)"""
    )
    assert_same_rows(actual.drop_columns("marketing_channel"), expected)

    orders = actual.to_pandas()
    pools = dataset.sql(attribution_sql.DECAYED_CLICK_POOL).to_pandas()
    assert set(orders.loc[~orders.is_attributed, "marketing_channel"]) == {
        "Direct/Organic"
    }
    candidates = orders[orders.is_attributed].merge(pools, on="date_id")
    assert (
        candidates.channel == candidates.marketing_channel
    ).sum() == orders.is_attributed.sum()
    for channel, group in candidates.groupby("channel"):
        std_dev = math.sqrt((group.pool_share * (1 - group.pool_share)).sum())
        attributed_count = (group.marketing_channel == channel).sum()
        assert abs(attributed_count - group.pool_share.sum()) <= 5 * std_dev + 1


def test_attribution_is_stored_per_item_and_deterministic(
    spark, store, sample, reshuffled_sample
):
    attributed_df = plans.attribute_orders(spark, sample.folder, store.root)
    facts_df = store["fact_orders"]
    expected = sample.sql(
        f"SELECT order_id, marketing_channel FROM {SOLD_ITEMS} JOIN drawn USING (order_id)",
        drawn=attributed_df,
    )
    assert_same_rows(facts_df.select("order_id", "marketing_channel"), expected)
    plans.attribute_orders(spark, sample.folder, store.root)
    assert_same_rows(store["fact_orders"], facts_df)
    assert_same_rows(
        plans.attribute_orders(spark, reshuffled_sample.folder), attributed_df
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_inventory_is_exactly_exhausted_when_orders_exceed_clicks(spark, seed):
    orders_df = make_daily_orders(spark, 1, 5)
    pool_df = make_constant_click_pools(orders_df, A=2, B=1, C=0)
    attributed_df = attribution.attribute_from_inventory(
        orders_df, pool_df, 0.0, 0.0, seed
    )
    assert Counter(
        collect_sorted_tuples(
            attributed_df, "outcome", "marketing_channel", "acquisition_cost"
        )
    ) == {
        ("converted", "A", 2): 2,
        ("converted", "B", 2): 1,
        ("no_click", "Direct/Organic", 0): 2,
    }


def test_inventory_sampling_has_hypergeometric_mean_and_variance(spark):
    orders_df = make_daily_orders(spark, days=3000, per_day=30)
    pool_df = make_constant_click_pools(orders_df, A=15, B=25)
    attributed_df = attribution.attribute_from_inventory(
        orders_df, pool_df, 0.0, 0.0, seed=3
    )
    daily_counts_df = attributed_df.groupBy("date_id").agg(
        F.count_if(F.col("click_channel") == "A")
    )
    counts = np.array([count for _, count in daily_counts_df.collect()])
    assert counts.mean() == pytest.approx(30 * 15 / 40, abs=0.1)
    assert counts.var() == pytest.approx(
        30 * (15 / 40) * (25 / 40) * (10 / 39), rel=0.1
    )


def test_inventory_attribution_satisfies_invariants(spark, dataset):
    actual = plans.attribute_with_inventory(spark, dataset.folder).toArrow()
    sold_orders = dataset.sql(f"SELECT order_id, date_id FROM {SOLD_ORDERS}")
    assert_same_rows(actual.select(sold_orders.column_names), sold_orders)
    pool_rows = dataset.sql(attribution_sql.CARRYOVER_CLICK_POOL).to_pylist()
    pools = {(pool["date_id"], pool["channel"]): pool for pool in pool_rows}
    remaining_clicks = Counter(
        {key: pool["pool_clicks"] for key, pool in pools.items()}
    )
    for _, date_id, outcome, click_channel, *channel_and_cost in (
        row.values() for row in actual.to_pylist()
    ):
        assert (click_channel is None) == (outcome in ("organic", "no_click"))
        if outcome == "converted":
            assert channel_and_cost == [
                click_channel,
                pytest.approx(pools[date_id, click_channel]["unit_cost"]),
            ]
        else:
            assert channel_and_cost == ["Direct/Organic", 0]
        remaining_clicks[date_id, click_channel] -= click_channel is not None
    assert min(remaining_clicks.values()) >= 0
    exhausted_dates = {
        row["date_id"] for row in actual.to_pylist() if row["outcome"] == "no_click"
    }
    assert not any(
        clicks
        for (date_id, _), clicks in remaining_clicks.items()
        if date_id in exhausted_dates
    )
    outcomes = Counter(actual["outcome"].to_pylist())
    assert is_within_sampling_error(outcomes["organic"], actual.num_rows, 0.3)
    assert is_within_sampling_error(
        outcomes["bounced"], outcomes["bounced"] + outcomes["converted"], 0.2
    )


def test_inventory_attribution_ignores_row_order(spark, sample, reshuffled_sample):
    assert_same_rows(
        plans.attribute_with_inventory(spark, sample.folder),
        plans.attribute_with_inventory(spark, reshuffled_sample.folder),
    )


def test_rollover_matches_fifo_queue_simulation(spark, dataset):
    clicks_by_date, orders_by_date = (
        dict(zip(*dataset.sql(query).to_pydict().values()))
        for query in (
            f"SELECT date_id, sum(greatest(clicks, 0))::BIGINT FROM {CHANNEL_DAYS} GROUP BY 1",
            f"SELECT date_id, count(*) FROM {SOLD_ORDERS} GROUP BY 1",
        )
    )
    start_date, end_date = (
        datetime.strptime(str(agg([*clicks_by_date, *orders_by_date])), "%Y%m%d")
        for agg in (min, max)
    )
    queue, expected = deque(), []
    for day_offset in range((end_date - start_date).days + 1):
        date_id = int(f"{start_date + timedelta(day_offset):%Y%m%d}")
        new_clicks, demand = clicks_by_date.get(date_id, 0), orders_by_date.get(
            date_id, 0
        )
        queue.extend([day_offset] * new_clicks)
        consumed = len([queue.popleft() for _ in range(demand) if queue])
        expired = len([queue.popleft() for _ in range(queue.count(day_offset - 2))])
        expected.append(
            (
                date_id,
                new_clicks,
                demand,
                consumed,
                demand - consumed,
                expired,
                len(queue),
            )
        )
    assert (
        collect_sorted_tuples(plans.click_inventory_rollover(spark, dataset.folder))
        == expected
    )


def test_channel_correction_is_idempotent(spark, store, awkward):
    plans.merge_order_channels(spark, awkward.folder, store.root)
    merged_df = store[plans.TRACKED_FACTS_TABLE]
    corrected_df = merged_df.where("previous_channel IS NOT NULL")
    corrections_df = corrected_df.select("order_id", "marketing_channel").distinct()
    assert collect_sorted_tuples(corrections_df) == [("o1", "A")]
    assert_same_rows(
        update_channels(store, plans.TRACKED_FACTS_TABLE, corrections_df), merged_df
    )


def test_attribution_stores_totals(spark, store, awkward):
    plans.attribute_orders(spark, awkward.folder, store.root)
    assert_same_rows(
        store["attribution_totals"], awkward.sql(attribution_sql.ATTRIBUTION_TOTALS)
    )
