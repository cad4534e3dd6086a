"""Run a scenario preset against actual orders and export the results as CSV."""

import logging
from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from marketlens.functions.dates import Period
from marketlens.jobs.publishing import export_tables
from marketlens.jobs.warehouse import build_dimensions
from marketlens.operators import scenarios
from marketlens.operators.warehouse import dim_products, with_purchase_day
from marketlens.session import map_concurrently, materialize
from marketlens.sources.exports import ExportFolder
from marketlens.sources.formats import CSV
from marketlens.sources.tables import Tables

log = logging.getLogger(__name__)


def build_scenario_orders(
    tables: Tables,
    period: Period = scenarios.SCENARIO_PERIOD,
    products: DataFrame | None = None,
) -> DataFrame:
    """Build scenario input orders from the raw tables. `products` overrides the product dimension."""
    if products is None:
        products = dim_products(
            tables["raw_products"], tables["raw_category_translation"]
        )
    return scenarios.scenario_orders(
        with_purchase_day(tables["raw_orders"]),
        tables["raw_order_items"],
        tables["raw_sellers"],
        products,
        period,
    )


def run_scenario(
    latest_exports: ExportFolder,
    tables: Tables,
    preset: scenarios.Preset | str,
    run_folder: str,
    period: Period = scenarios.SCENARIO_PERIOD,
    products: DataFrame | None = None,
) -> DataFrame:
    """Compute order attribution and costs under a preset, and return the order financials.

    The marketing and financial facts are archived in `run_folder`, which must be new to preserve
    earlier runs. They also overwrite the files in `latest_exports`, along with the dimensions.
    `products` overrides the product dimension; pass `products_enriched` to cost by predicted sizes.
    """
    presets = [scenarios.get_preset(preset) if isinstance(preset, str) else preset]
    feed = tables["media_feed"]
    params = tables["channel_params"]
    dimensions = build_dimensions(tables, calendar=period)
    if products is not None:
        dimensions["dim_products"] = products
    orders = build_scenario_orders(tables, period, products)
    media = scenarios.build_scenario_media(feed, params, presets, period)
    orders, media = map_concurrently(latest_exports.spark, materialize, [orders, media])
    financials = materialize(
        scenarios.compute_order_profit(orders, media, presets).drop("scenario")
    )
    marketing = media.select("date_id", "channel", "spend", "clicks")
    facts = {"fact_marketing_daily": marketing, "fact_financials": financials}
    export_facts(latest_exports, facts, run_folder)
    export_dimensions(latest_exports, dimensions)
    return financials


def export_facts(
    latest_exports: ExportFolder, tables: Mapping[str, DataFrame], run_folder: str
) -> None:
    """Write tables as CSV to `run_folder`, then overwrite their copies in `latest_exports`."""
    map_concurrently(
        latest_exports.spark,
        lambda name: CSV.write(tables[name], f"{run_folder}/{name}"),
        tables,
    )
    export_tables(latest_exports, tables)


def export_dimensions(
    latest_exports: ExportFolder, tables: Mapping[str, DataFrame]
) -> list[str]:
    """Export dimensions as CSV. Return the names of failed tables, which keep their previous export."""

    def try_export(name: str) -> bool:
        try:
            latest_exports.replace(name, tables[name])
        except (PySparkException, Py4JJavaError):
            log.exception("%s was not exported", name)
            return False
        return True

    results = map_concurrently(latest_exports.spark, try_export, tables)
    return [name for name, succeeded in zip(tables, results) if not succeeded]
