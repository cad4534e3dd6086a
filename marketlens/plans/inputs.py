"""Input tables and table store access shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators.attribution import with_tracked_channel
from marketlens.operators.warehouse import dim_products, sold_orders, with_purchase_day
from marketlens.session import new_scratch_path
from marketlens.sources.store import TableStore
from marketlens.sources.tables import DataFolder


class InputTables(DataFolder):
    """A data folder that exposes its tables as properties, with the schemas operators expect."""

    @property
    def orders(self) -> DataFrame:
        return with_purchase_day(self["raw_orders"])

    @property
    def sold_orders(self) -> DataFrame:
        """The `order_id` and `date_id` of orders with at least one item."""
        return sold_orders(self.orders, self.items).select("order_id", "date_id")

    @property
    def tracked_orders(self) -> DataFrame:
        """Orders enriched with their marketing channel from the ledger."""
        return with_tracked_channel(self.orders, self.ledger)

    @property
    def products(self) -> DataFrame:
        return dim_products(self["raw_products"], self["raw_category_translation"])

    @property
    def items(self) -> DataFrame:
        return self["raw_order_items"]

    @property
    def sellers(self) -> DataFrame:
        return self["raw_sellers"]

    @property
    def customers(self) -> DataFrame:
        return self["raw_customers"]

    @property
    def payments(self) -> DataFrame:
        return self["raw_payments"]

    @property
    def reviews(self) -> DataFrame:
        return self["raw_reviews"]

    @property
    def feed(self) -> DataFrame:
        return self["media_feed"]

    @property
    def ledger(self) -> DataFrame:
        return self["order_ledger"]

    @property
    def params(self) -> DataFrame:
        return self["channel_params"]

    @property
    def lexicon(self) -> DataFrame:
        return self["review_lexicon"]


def open_store(spark: SparkSession, store_dir: str | None) -> TableStore:
    return TableStore(spark, store_dir or new_scratch_path(spark, "store"))
