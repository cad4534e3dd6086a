"""Queries that replay historical orders under the Easy, Medium and Hard market presets."""

from pyspark.sql import DataFrame, SparkSession

from marketlens.functions.money import round_money
from marketlens.jobs.enrichment import enrich_products
from marketlens.jobs.scenario import run_scenario, build_scenario_orders
from marketlens.operators import scenarios
from marketlens.plans.inputs import InputTables, open_store
from marketlens.session import (
    map_concurrently,
    materialize,
    new_scratch_path,
    get_shared_dir,
)
from marketlens.sources.exports import ExportFolder


def scenario_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily spend, paid clicks and click inventory per paid channel and preset."""
    data = InputTables(spark, data_dir)
    media = scenarios.build_scenario_media(data.feed, data.params)
    return media.withColumn("unit_cost", round_money("unit_cost"))


def scenario_order_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute commission, carrier cost and handling cost per order and preset."""
    return scenarios.compute_order_costs(
        build_scenario_orders(InputTables(spark, data_dir))
    )


def scenario_run(
    spark: SparkSession,
    data_dir: str,
    latest_dir: str | None = None,
    preset: str = "Hard",
    run_folder: str | None = None,
) -> DataFrame:
    """Run order attribution and costing for one preset, and export the results as CSV."""
    run_folder = run_folder or new_scratch_path(spark, "scenario")
    latest_export = ExportFolder(spark, latest_dir or f"{get_shared_dir(spark)}/latest")
    return run_scenario(latest_export, InputTables(spark, data_dir), preset, run_folder)


def compare_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly profit and unconverted spend across all presets."""
    data = InputTables(spark, data_dir)
    inputs = [
        build_scenario_orders(data),
        scenarios.build_scenario_media(data.feed, data.params),
    ]
    return scenarios.compare_presets(*map_concurrently(spark, materialize, inputs))


def recost_with_completed_products(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute the margin impact of imputed weights and categories per order and preset."""
    data = InputTables(spark, data_dir)
    enriched_products = enrich_products(open_store(spark, store_dir), data.products)
    return scenarios.recompute_order_costs(
        build_scenario_orders(data), enriched_products
    )
