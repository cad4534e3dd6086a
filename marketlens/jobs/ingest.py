"""Jobs that load the marketplace's CSV exports into raw tables."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.columns import zero_if_null
from marketlens.operators.relational import union_by_name
from marketlens.operators.warehouse import fact_reviews
from marketlens.session import map_concurrently
from marketlens.sources import csv
from marketlens.sources.files import FileSystem
from marketlens.sources.formats import JSON
from marketlens.sources.schemas import EXPORT_SCHEMAS
from marketlens.sources.store import TableStore

log = logging.getLogger(__name__)

LOADED = "loaded"
MISSING = "missing"
FAILED = "failed"


@dataclass(frozen=True)
class Export:
    """A CSV file, or a directory of CSV files, to load into `table`.

    Fields may contain line breaks only if `free_text` is set. If `required` is false, the
    warehouse can be built without this export.
    """

    table: str
    file_name: str
    free_text: bool = True
    required: bool = True

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        schema = EXPORT_SCHEMAS.get(self.table)
        return csv.read_csv(spark, f"{folder}/{self.file_name}", schema, self.free_text)


LOCATION_EXPORT = Export("raw_geolocation", "geolocation.csv", required=False)
REVIEW_EXPORT = Export("raw_reviews", "reviews.csv")

MANIFEST = (
    Export("raw_orders", "orders.csv", free_text=False),
    Export("raw_order_items", "order_items.csv", free_text=False),
    Export("raw_customers", "customers.csv"),
    Export("raw_sellers", "sellers.csv"),
    Export("raw_products", "products.csv"),
    LOCATION_EXPORT,
    Export("raw_category_translation", "category_translation.csv"),
    Export("raw_payments", "payments.csv", free_text=False),
    REVIEW_EXPORT,
)


def ingest(
    raw_store: TableStore, folder: str, manifest: Sequence[Export] = MANIFEST
) -> dict[str, str]:
    """Overwrite each raw table with its uncleaned export and return each table's load status.

    A missing or unreadable export is logged and skipped, leaving the existing table in place.
    Products are also written as JSON records to `products_json`.
    """
    fs = FileSystem(raw_store.spark, folder)
    with raw_store.transaction() as txn:

        def load_table(export: Export) -> str:
            if not fs.names(f"{folder}/{export.file_name}"):
                log.warning(
                    "%s: there is no %s in %s", export.table, export.file_name, folder
                )
                return MISSING
            try:
                txn.replace(export.table, export.read(raw_store.spark, folder))
            except (csv.MissingColumnsError, PySparkException, Py4JJavaError):
                log.exception("%s: %s cannot be read", export.table, export.file_name)
                return FAILED
            return LOADED

        statuses = map_concurrently(raw_store.spark, load_table, manifest)
        if "raw_products" in txn:
            txn.replace("products_json", txn["raw_products"], JSON)
    return {export.table: status for export, status in zip(manifest, statuses)}


def ingest_report(raw_store: TableStore, statuses: Mapping[str, str]) -> DataFrame:
    """Report each table's load status, with row, null and character counts for loaded tables."""

    def profile_table(name: str, status: str) -> DataFrame:
        if status == LOADED:
            df = raw_store[name]
            null_count = sum(F.count("*") - F.count(column) for column in df.columns)
            string_columns = [
                column for column, dtype in df.dtypes if dtype == "string"
            ]
            char_count = sum(
                (zero_if_null(F.sum(F.length(column))) for column in string_columns),
                F.lit(0),
            )
            counts_df = df.agg(F.count("*"), null_count, char_count.cast("long"))
        else:
            counts_df = raw_store.spark.range(0, 1, numPartitions=1).select(
                [F.lit(None).cast("long")] * 3
            )
        return counts_df.toDF("row_count", "null_cells", "text_chars").select(
            F.lit(name).alias("table_name"), F.lit(status).alias("status"), "*"
        )

    return union_by_name(
        profile_table(name, status) for name, status in statuses.items()
    )


def load_reviews(
    warehouse: TableStore, folder: str, export: Export = REVIEW_EXPORT
) -> DataFrame:
    """Refresh `fact_reviews` directly from the review export and return it."""
    with warehouse.transaction() as txn:
        return txn.replace(
            "fact_reviews", fact_reviews(export.read(warehouse.spark, folder))
        )


def load_export(raw_store: TableStore, folder: str, export: Export) -> DataFrame:
    """Overwrite one raw table with its export and return it. Raises if the file is unreadable."""
    with raw_store.transaction() as txn:
        return txn.replace(export.table, export.read(raw_store.spark, folder))
