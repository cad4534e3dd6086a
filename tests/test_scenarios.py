"""Tests for scenario costing, attribution and exports."""

import math
from decimal import Decimal
from pathlib import Path

import pandas as pd
import pytest

from marketlens.jobs.scenario import export_dimensions
from marketlens.operators import scenarios
from marketlens.operators.warehouse import dim_date
from marketlens.plans import scenarios as plans
from marketlens.plans.inputs_sql import PRODUCTS, money, money_sum
from marketlens.plans.scenarios_sql import SCENARIO_MEDIA, SCENARIO_ORDER_COSTS
from marketlens.sources.exports import ExportFolder
from tests.support import (
    assert_same_rows,
    table,
    collect_sorted_tuples,
    write_data_folder,
)


def read_export(export_dir):
    return pd.concat(
        pd.read_csv(path, dtype=str) for path in Path(export_dir).glob("*.csv")
    )


def test_funnel_loss_increases_with_inefficiency_and_is_capped():
    assert [preset.funnel_loss for preset in scenarios.PRESETS] == pytest.approx(
        [0.2, 0.3, 0.65]
    )
    assert scenarios.Preset("dire", base_burn=0.8, ad_eff=0.1).funnel_loss == 0.9


def test_unknown_preset_is_rejected():
    with pytest.raises(ValueError, match="Easy, Medium, Hard"):
        scenarios.get_preset("hard")


@pytest.mark.parametrize(
    ("bought", "weight", "expected"),
    [
        ("2018-01-05", 5000, (22.5, 48.58, 5.5, -1.58)),
        ("2018-01-06", 5001, (22.5, 75, 8.25, -30.75)),
    ],
)
def test_hard_preset_costs_for_two_item_order(
    spark, tmp_path, bought, weight, expected
):
    tables = {
        "raw_orders": [{"order_purchase_timestamp": bought}],
        "raw_order_items": [{}, {"order_item_id": 2, "price": 50, "freight_value": 20}],
        "raw_sellers": [{"seller_state": "MG"}],
        "raw_products": [
            {"product_category_name": "furniture", "product_weight_g": weight}
        ],
    }
    costs = plans.scenario_order_costs(spark, write_data_folder(tmp_path, tables))
    hard_costs = costs.where("scenario = 'Hard'")
    assert collect_sorted_tuples(
        hard_costs, "commission_revenue", "carrier_cost", "ops_cost", "margin"
    ) == [expected]


def test_run_respects_click_pool_limits_and_charges_per_click(spark, dataset):
    result = plans.scenario_run(spark, dataset.folder).toArrow()
    costs = dataset.sql(f"FROM ({SCENARIO_ORDER_COSTS}) WHERE scenario = 'Hard'")
    deterministic_columns = ["order_id", "date_id", "price", "carrier_cost", "ops_cost"]
    assert_same_rows(
        result.select(deterministic_columns), costs.select(deterministic_columns)
    )

    pools = dataset.sql(f"FROM ({SCENARIO_MEDIA}) WHERE scenario = 'Hard'").to_pandas()
    orders = result.to_pandas().merge(costs.select(["order_id", "margin"]).to_pandas())
    rounding_error = orders.margin - orders.acquisition_cost - orders.net_profit
    assert (abs(rounding_error) <= Decimal("0.01")).all()
    is_paid = orders.marketing_channel != "Direct/Organic"
    assert (orders.acquisition_cost[~is_paid] == 0).all()
    paid_orders = (
        orders[is_paid].rename(columns={"marketing_channel": "channel"}).merge(pools)
    )
    assert (
        len(paid_orders) == is_paid.sum()
        and (paid_orders.acquisition_cost == paid_orders.unit_cost).all()
    )
    conversions = paid_orders.groupby(["date_id", "channel"]).order_id.transform("size")
    assert (conversions <= paid_orders.pool_clicks).all()
    daily_clicks = orders.date_id.map(pools.groupby("date_id").pool_clicks.sum())
    uncapped_is_paid = is_paid[
        daily_clicks >= orders.groupby("date_id").order_id.transform("size")
    ]
    assert abs(uncapped_is_paid.sum() - 0.315 * len(uncapped_is_paid)) <= 5 * math.sqrt(
        len(uncapped_is_paid) * 0.315 * 0.685
    )


def test_each_run_writes_own_exports_and_overwrites_latest(spark, small, tmp_path):
    for preset in ("Easy", "Hard"):
        result = plans.scenario_run(
            spark, small.folder, None, preset, str(tmp_path / preset)
        )
    latest_dir = Path(spark.conf.get("spark.checkpoint.dir")) / "latest"
    reader = spark.read.options(header=True, recursiveFileLookup=True).schema(
        result.schema
    )
    assert_same_rows(reader.csv(str(latest_dir / "fact_financials")), result)
    for name in ("fact_financials", "fact_marketing_daily"):
        easy_rows, hard_rows, latest_rows = (
            sorted(read_export(export_dir / name).itertuples(index=False))
            for export_dir in (tmp_path / "Easy", tmp_path / "Hard", latest_dir)
        )
        assert latest_rows == hard_rows != easy_rows
    assert len(list(latest_dir.glob("dim_*"))) == 4
    dates = read_export(latest_dir / "dim_date")["date"]
    assert (dates.min(), dates.max(), len(dates)) == ("2017-01-01", "2018-08-31", 608)


def test_failed_dimension_export_keeps_previous_version_and_continues(spark, tmp_path):
    latest = ExportFolder(spark, str(tmp_path))
    latest.replace("dim_sellers", spark.range(1))
    failing_df = spark.range(1).where("raise_error('unreadable') IS NULL")
    tables = {"dim_sellers": failing_df, "dim_date": dim_date(spark)}
    assert export_dimensions(latest, tables) == ["dim_sellers"]
    assert [len(read_export(tmp_path / name)) for name in tables] == [1, 2922]


def test_cost_per_click_is_not_rounded(spark):
    feed = table(spark, "media_feed", [{}])
    params = table(spark, "channel_params", [{"cpc": 0.07}])
    media = scenarios.build_scenario_media(
        feed, params, [scenarios.Preset("sharp", ad_eff=3.0)]
    )
    assert float(media.first().unit_cost) == pytest.approx(0.07 / 3)


def test_recosting_changes_only_orders_with_imputed_products(spark, store, sample):
    actual = plans.recost_with_completed_products(
        spark, sample.folder, store.root
    ).toArrow()
    enriched_products = store["products_enriched"].toArrow()
    recosted_sql = SCENARIO_ORDER_COSTS.replace(PRODUCTS, "completed")
    expected_sql = f"""
        SELECT scenario, order_id, main_product_id, category, product_weight_g,
               coalesce(weight_imputed OR category_imputed, false) AS was_completed,
               coalesce(category ILIKE '%furniture%' AND product_weight_g > 5000, false) is_bulky,
               new.carrier_cost, new.margin, {money("new.margin - old.margin")} AS margin_change
        FROM ({recosted_sql}) new JOIN ({SCENARIO_ORDER_COSTS}) old USING (scenario, order_id)
        JOIN (SELECT order_id, max(product_id) AS main_product_id FROM raw_order_items GROUP BY 1)
             USING (order_id)
        LEFT JOIN completed ON product_id = main_product_id"""
    assert_same_rows(actual, sample.sql(expected_sql, completed=enriched_products))
    changed_sql = "SELECT DISTINCT was_completed FROM found WHERE margin_change <> 0"
    assert sample.sql(changed_sql, found=actual).to_pylist() == [
        {"was_completed": True}
    ]


def test_comparison_matches_aggregated_individual_runs(
    spark, sample, reshuffled_sample
):
    names = [preset.name for preset in scenarios.PRESETS]
    runs = {
        name: plans.scenario_run(spark, sample.folder, preset=name) for name in names
    }
    attribution_sql = " UNION ALL ".join(
        f"SELECT '{name}' AS scenario, date_id, marketing_channel, acquisition_cost FROM {name}"
        for name in runs
    )
    expected = sample.sql(
        f"""
        SELECT scenario, date_id // 100 AS month_id, count(order_id) AS order_count,
               {money_sum("price")} AS gmv, {money_sum("margin")} AS margin,
               {money_sum("spend")} AS spend,
               {money_sum("coalesce(margin, -spend)")} AS net_after_spend,
               count(*) FILTER (marketing_channel <> 'Direct/Organic') AS paid_orders,
               {money_sum("acquisition_cost")} AS acquisition_cost,
               {money_sum("coalesce(spend, -acquisition_cost)")} AS unconverted_spend
        FROM (({SCENARIO_ORDER_COSTS}) UNION ALL BY NAME ({SCENARIO_MEDIA})
              UNION ALL BY NAME ({attribution_sql}))
        GROUP BY scenario, month_id""",
        **runs,
    )
    assert_same_rows(plans.compare_scenarios(spark, reshuffled_sample.folder), expected)


def test_comparison_includes_months_without_activity(spark, empty):
    rows = collect_sorted_tuples(plans.compare_scenarios(spark, empty.folder))
    assert len(rows) == 3 * 20 and not any(value for row in rows for value in row[2:])
