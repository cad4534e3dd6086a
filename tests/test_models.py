"""Tests for adstock decay, customer segmentation and the marketing mix model."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketlens.operators.mix_model import aggregate_to_single_market, fit_mix_model
from marketlens.plans import profiles
from marketlens.plans.inputs_sql import SOLD_ITEMS, money_sum
from tests.support import (
    assert_same_rows,
    table,
    collect_sorted_tuples,
    write_data_folder,
)


def compute_expected_adstock(spend, decay):
    return pd.Series(spend).ewm(alpha=1 - decay, adjust=False).mean().to_numpy()


def test_customer_rfm_metrics_match_reference_sql(spark, dataset):
    expected = dataset.sql(f"""
        SELECT customer_unique_id, (max(max(day)) OVER () - max(day))::INT AS recency_days,
               count(DISTINCT order_id) AS order_count, {money_sum("price")} AS gmv
        FROM (SELECT *, order_purchase_timestamp::DATE AS day FROM {SOLD_ITEMS})
        JOIN raw_customers USING (customer_id) GROUP BY customer_unique_id""")
    assert_same_rows(
        profiles.customer_segments(spark, dataset.folder).drop("segment"), expected
    )


@pytest.mark.parametrize("size", ["small", "sample"])
def test_segments_form_compact_converged_clusters(spark, request, size):
    customers = profiles.customer_segments(
        spark, request.getfixturevalue(size).folder
    ).toPandas()
    unscaled = [
        customers.recency_days,
        np.log(customers.order_count),
        np.log1p(customers.gmv.astype(float)),
    ]
    features = np.column_stack(
        [(col - col.mean()) / col.std(ddof=0) for col in unscaled]
    )
    assert set(customers.segment) == set(range(5))
    centroids = np.array(
        [features[customers.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == customers.segment).mean() >= 0.95
    assert (
        squared_distances[customers.index, customers.segment].sum()
        <= 0.45 * (features**2).sum()
    )


def test_segments_do_not_depend_on_row_order(spark, sample, reshuffled_sample):
    assert_same_rows(
        profiles.customer_segments(spark, sample.folder),
        profiles.customer_segments(spark, reshuffled_sample.folder),
    )


def test_single_customer_forms_one_segment(spark, tmp_path):
    tables = {name: [{}] for name in ("raw_orders", "raw_order_items", "raw_customers")}
    customers = profiles.customer_segments(spark, write_data_folder(tmp_path, tables))
    assert collect_sorted_tuples(customers) == [("u1", 0, 1, 100, 0)]


def test_mix_model_recovers_simulated_effects(spark):
    rng = np.random.default_rng(7)
    days = pd.date_range("2017-01-01", periods=500)
    date_ids = [int(f"{day:%Y%m%d}") for day in days]
    true_params = {
        "quick": (0.2, 1.0, 60),
        "lasting": (0.7, 2.0, 90),
        "useless": (0.5, 1.0, 0),
    }
    baseline = 20 + np.arange(500) / 25 + 5 * (days.weekday == 0)
    feed = []
    effects = {}
    for channel, (decay, saturation_multiplier, max_effect) in true_params.items():
        spend = (rng.exponential(100, 500) * (rng.random(500) < 0.6)).round(2)
        adstock = compute_expected_adstock(spend, decay)
        effects[channel] = (
            max_effect * adstock / (adstock + saturation_multiplier * spend.mean())
        )
        feed += [
            {"channel": channel, "date_id": d, "spend": s}
            for d, s in zip(date_ids, spend)
        ]
    counts = (
        (baseline + sum(effects.values()) + rng.normal(0, 2, 500)).round().astype(int)
    )
    orders = spark.createDataFrame(
        list(zip(date_ids, counts.tolist())), "date_id int, n int"
    ).select("date_id", F.explode(F.sequence(F.lit(1), "n")))
    params = table(
        spark,
        "channel_params",
        [{"channel": name} for name in [*true_params, "unused"]],
    )
    fit_df = fit_mix_model(
        *aggregate_to_single_market(orders, table(spark, "media_feed", feed)), params
    )
    fits = {row.channel: row for row in fit_df.collect()}
    assert set(fits) == set(true_params)
    for channel in ("quick", "lasting"):
        assert fits[channel].adstock_decay == true_params[channel][0]
        assert fits[channel].added_orders == pytest.approx(
            effects[channel].sum(), rel=0.1
        )
    assert fits["useless"].order_share < 0.03
    quick_fit = fits["quick"]
    assert quick_fit.holdout_r2 > 0.95 > 0.5 > quick_fit.baseline_holdout_r2
    assert quick_fit.converged and not quick_fit.on_grid_edge
    assert quick_fit.cost_per_added_order == pytest.approx(
        float(quick_fit.spend) / quick_fit.added_orders
    )


def test_mix_model_pools_markets_of_different_sizes_and_flags_unreliable_fits(spark):
    rng = np.random.default_rng(3)
    date_ids = [
        int(f"{day:%Y%m%d}") for day in pd.date_range("2017-03-01", periods=150)
    ]
    order_rows, spend_rows, total_effect = [], [], 0
    for market_id, size in enumerate([1, 4, 20]):
        spend = (rng.exponential(100, 150) * (rng.random(150) < 0.4)).round(2)
        adstock = compute_expected_adstock(spend, 0.5)
        effect = size * 200 * adstock / (adstock + 40)
        total_effect += effect[10:].sum()
        for i, date_id in enumerate(date_ids):
            count = None if i < 10 else round(size * 300 + effect[i])
            order_rows += [
                {"market_id": market_id, "date_id": date_id, "order_count": count}
            ] * 2
            spend_rows.append(
                {"market_id": market_id, "date_id": date_id, "spend": spend[i]}
            )
            spend_rows += spend_rows[-1:] * (size - 1)
    order_rows += [
        {"market_id": 7, "order_count": 0},
        {"market_id": 8, "order_count": 3},
    ]
    tables = {
        "market_orders": order_rows,
        "market_spend": spend_rows,
        "channel_params": [{}],
    }
    inputs = [table(spark, name, rows) for name, rows in tables.items()]

    (fit,) = fit_mix_model(*inputs).collect()
    assert (fit.adstock_decay, fit.added_orders) == (
        0.5,
        pytest.approx(total_effect, rel=0.1),
    )
    (constrained_fit,) = fit_mix_model(
        *inputs, saturations=(4.0, 8.0, 16.0), max_sweeps=1
    ).collect()
    assert (
        constrained_fit.on_grid_edge
        and not constrained_fit.converged
        and constrained_fit.cost_per_added_order is None
    )


def compute_optimal_clicks(monthly_spend, channel_params):
    """Return the maximum clicks over all 400-step budget allocations, using dynamic programming."""
    spend_grid, max_clicks = np.linspace(
        0, float(monthly_spend.spend.sum()), 401
    ), np.zeros(401)
    for row in monthly_spend.itertuples():
        clicks = compute_monthly_clicks(
            spend_grid, row.month_id, channel_params.loc[row.channel]
        )
        max_clicks = np.array(
            [(max_clicks[n::-1] + clicks[: n + 1]).max() for n in range(401)]
        )
    return max_clicks[-1]


def compute_monthly_clicks(spend, month_id, channel):
    days = pd.Period(year=month_id // 100, month=month_id % 100, freq="M").days_in_month
    impressions = spend / days / float(channel.cpm) * 1000
    fatigue = (
        (impressions / channel.saturation_cap) ** 1.5
        if channel.saturation_cap > 0
        else 0
    )
    return days * impressions * channel.base_ctr / (1 + fatigue)
